"""Identifier expressions: drug codes, retail barcodes, report keys,
submission numbers and stable document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Drug product/package code layouts found in free text, in the order they
# are tried at each position: 11 bare digits, 5-4-2, 5-3-2, 4-4-2, 5-4-1
# digit groups with dashes, then 10 bare digits. A code is bounded by
# non-digits on both sides.
NDC_LAYOUTS = [r"\d{11}", r"\d{5}-\d{4}-\d{2}", r"\d{5}-\d{3}-\d{2}",
               r"\d{4}-\d{4}-\d{2}", r"\d{5}-\d{4}-\d{1}", r"\d{10}"]
NDC_PATTERN = r"(?<![0-9])(?:" + "|".join(NDC_LAYOUTS) + r")(?![0-9])"

# Twelve digits in a run where single spaces or dashes may separate digits,
# bounded by non-digits (retail UPC-A barcodes as printed on labels).
BARCODE_PATTERN = r"(?<![0-9])\d(?:[ \-]?\d){11}(?![0-9])"


def extract_drug_codes(text: Column) -> Column:
    """Distinct drug codes found in the text, as written, sorted."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NDC_PATTERN), 0)
    return F.array_sort(F.array_distinct(found))


def barcode_candidates(text: Column) -> Column:
    """Cleaned 12-digit strings of every barcode-shaped run in the text."""
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(BARCODE_PATTERN), 0)
    return F.transform(found, lambda s: F.regexp_replace(s, r"[ \-]", ""))


def check_digit(payload: Column) -> Column:
    """Standard GS1 check digit of a digit string (weights 3 and 1
    alternating from the rightmost digit of the payload)."""
    n = F.length(payload)
    weighted = F.aggregate(
        F.sequence(F.lit(1), n),
        F.lit(0),
        lambda acc, i: acc + F.substring(payload, i, 1).cast("int")
        * F.when(((n - i) % 2) == 0, F.lit(3)).otherwise(F.lit(1)))
    return F.when(n > 0, (10 - weighted % 10) % 10)


def code_check_digit(code: Column) -> Column:
    """Expected check digit of a full code (all digits but the last)."""
    return check_digit(F.substring(code, 1, F.length(code) - 1))


def code_is_valid(code: Column) -> Column:
    """The last digit of the code equals its expected check digit."""
    return code.rlike(r"^\d{2,}$") & (F.substring(code, -1, 1).cast("int") == code_check_digit(code))


def barcode_kind(code: Column) -> Column:
    n = F.length(code)
    return (F.when(n == 12, "upc_a").when(n == 13, "ean_13").when(n == 8, "ean_8"))


def extract_barcodes(text: Column) -> Column:
    """Sorted distinct 12-digit barcodes in the text whose UPC-A check digit holds."""
    return F.array_sort(F.array_distinct(F.filter(barcode_candidates(text), code_is_valid)))


def clean_drug_code(code: Column) -> Column:
    """Keep only digits and dashes."""
    return F.regexp_replace(code, r"[^0-9\-]", "")


def drug_code_class(cleaned: Column) -> Column:
    """``product`` for 8 digits, ``package`` for 10 or 11, else NULL."""
    digits = F.length(F.regexp_replace(cleaned, r"[^0-9]", ""))
    return F.when(digits == 8, "product").when(digits.isin(10, 11), "package")


def product_part(cleaned: Column) -> Column:
    """Product part of a cleaned code: its first nine characters."""
    return F.substring(cleaned, 1, 9)


def repair_key(col: Column) -> Column:
    """Trim, and drop one trailing ``.0`` when the rest is all digits.

    ``' 123.0'`` becomes ``'123'`` so that keys written as floats join their
    master rows; ``'12.05'`` is left as it is (trimmed).
    """
    t = F.trim(col)
    return F.when(t.rlike(r"^\d+\.0$"), F.regexp_replace(t, r"\.0$", "")).otherwise(t)


def key_as_long(col: Column) -> Column:
    """Repaired key as a number; NULL when it is not all digits or too large."""
    r = repair_key(col)
    return F.when(r.rlike(r"^\d+$"), r.try_cast("long"))


# Premarket submission number prefixes: clearances and approvals. Numbers
# starting with G are exemptions and are dropped; the rest are "other".
CLEARANCE_PATTERN = r"^(K|BK|DEN)"
APPROVAL_PATTERN = r"^(P|N|D[0-9]|BP|H)"
DROPPED_PATTERN = r"^G"


def split_submissions(col: Column) -> Column:
    """``;``-separated submission numbers, trimmed, empties dropped."""
    return F.filter(F.transform(F.split(F.coalesce(col, F.lit("")), ";"), lambda x: F.trim(x)), lambda s: s != "")


def submission_class(number: Column) -> Column:
    return (F.when(number.rlike(CLEARANCE_PATTERN), "clearance")
            .when(number.rlike(APPROVAL_PATTERN), "approval")
            .when(number.rlike(DROPPED_PATTERN), F.lit(None).cast("string"))
            .otherwise("other"))


def sha256_hex(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of the columns concatenated with no separator."""
    return F.sha2(F.concat(*cols), 256)


def identifier_id(agency: Column, primary_id: Column) -> Column:
    """Document id of a device identifier record: lower-cased issuing agency,
    an underscore, and the primary identifier (``gs1_00844588018923``)."""
    return F.concat(F.lower(F.trim(agency)), F.lit("_"), F.trim(primary_id))


def report_id_without_check(report_id: Column) -> Column:
    """A report id with its trailing check digit part (``-N``) removed."""
    return F.regexp_replace(report_id, r"-\d$", "")


def upc_e_to_a(code: Column) -> Column:
    """Expand an 8-digit UPC-E code (number system, six digits, check digit)
    to its 12-digit UPC-A form, by the standard rule on the sixth digit:

    0-2: manufacturer d1 d2 d6 00, product 00 d3 d4 d5
    3:   manufacturer d1 d2 d3 00, product 000 d4 d5
    4:   manufacturer d1 d2 d3 d4 0, product 0000 d5
    5-9: manufacturer d1..d5, product 0000 d6
    """
    ns = F.substring(code, 1, 1)
    d = [F.substring(code, i + 1, 1) for i in range(1, 7)]
    last = d[5].cast("int")
    body = (F.when(last <= 2, F.concat(d[0], d[1], d[5], F.lit("0000"), d[2], d[3], d[4]))
            .when(last == 3, F.concat(d[0], d[1], d[2], F.lit("00000"), d[3], d[4]))
            .when(last == 4, F.concat(d[0], d[1], d[2], d[3], F.lit("00000"), d[4]))
            .otherwise(F.concat(d[0], d[1], d[2], d[3], d[4], F.lit("0000"), d[5])))
    return F.when(code.rlike(r"^[01]\d{7}$"), F.concat(ns, body, F.substring(code, 8, 1)))


def upc_a_to_e(code: Column) -> Column:
    """Compress a 12-digit UPC-A code to UPC-E when one of the standard
    patterns applies (number system 0 or 1), else NULL."""
    ns, m, p, chk = (F.substring(code, 1, 1), F.substring(code, 2, 5), F.substring(code, 7, 5),
                     F.substring(code, 12, 1))
    m3 = F.substring(m, 3, 3)
    e = (F.when(m3.isin("000", "100", "200") & (F.substring(p, 1, 2) == "00"),
                F.concat(F.substring(m, 1, 2), F.substring(p, 3, 3), F.substring(m, 3, 1)))
         .when((F.substring(m, 4, 2) == "00") & (F.substring(p, 1, 3) == "000"),
               F.concat(F.substring(m, 1, 3), F.substring(p, 4, 2), F.lit("3")))
         .when((F.substring(m, 5, 1) == "0") & (F.substring(p, 1, 4) == "0000"),
               F.concat(F.substring(m, 1, 4), F.substring(p, 5, 1), F.lit("4")))
         .when((F.substring(p, 1, 4) == "0000") & (F.substring(p, 5, 1).cast("int") >= 5),
               F.concat(m, F.substring(p, 5, 1))))
    return F.when(code.rlike(r"^[01]\d{11}$") & e.isNotNull(), F.concat(ns, e, chk))
