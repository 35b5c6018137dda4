"""Enforcement recalls: weekly report batches -> current recall table.

A recall (``recall_number``) is reported again in later weekly batches as
its status changes. The current row of a recall comes from its latest batch.
Each recall gets a stable hash id, parsed dates, its overflow code text
merged, and the drug product codes and retail barcodes found in its text.
One table serves the drug, device and food views through a fixed
product-type filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import search as S
from vigil.functions.codes import (barcode_candidates, barcode_kind, code_check_digit,
                                   code_is_valid, extract_drug_codes, sha256_hex)
from vigil.functions.dates import parse_date, parse_first
from vigil.operators.conform import merge_overflow
from vigil.operators.ranking import latest_by
from vigil.operators.upsert import KeyedTable
from vigil.session import new_run_dir
from vigil.sources.tables import read_table

TEXT_COLUMNS = ["product_description", "code_info", "more_code_info_1", "more_code_info_2"]

RECALL_COLUMNS = ["recall_number", "id", "product_type", "status", "classification",
                  "code_info_full", "recall_initiation_date", "report_date", "product_ndcs"]


def recall_text(df: DataFrame) -> Column:
    """Description and code text of one row joined by spaces, NULLs skipped."""
    return F.concat_ws(" ", *[F.col(c) for c in TEXT_COLUMNS])


def codes_per_recall(rows: DataFrame) -> DataFrame:
    """``(recall_number, product_ndcs, barcodes, barcode_candidates)`` over all
    rows of each recall.

    Codes are extracted row by row and only the distinct per-row code arrays
    are grouped (each task drops repeats before the shuffle), so a recall
    reported in many batches never builds one long text or one long list.
    Codes cannot span two rows' texts: they are separated by a space.
    """
    per_row = rows.select("recall_number", recall_text(rows).alias("_text"))
    per_row = per_row.select(
        "recall_number",
        extract_drug_codes(F.col("_text")).alias("_ndcs"),
        barcode_candidates(F.col("_text")).alias("_cands"))
    grouped = per_row.groupBy("recall_number").agg(
        F.flatten(F.collect_set("_ndcs")).alias("_ndcs"),
        F.flatten(F.collect_set("_cands")).alias("_cands"))
    cands = F.array_sort(F.array_distinct(F.col("_cands")))
    return grouped.select(
        "recall_number",
        F.array_sort(F.array_distinct("_ndcs")).alias("product_ndcs"),
        F.filter(cands, code_is_valid).alias("barcodes"),
        cands.alias("barcode_candidates"))


def current_recalls(rows: DataFrame) -> DataFrame:
    """Current row per recall: latest batch week, then greatest report date.

    The remaining columns only make the pick among exact ties repeatable.
    """
    order = [F.col("batch_week"), F.col("report_date")] + [
        F.col(c) for c in rows.columns if c not in ("recall_number", "batch_week", "report_date")]
    return latest_by(rows, ["recall_number"], order)


def recall_state(rows: DataFrame) -> DataFrame:
    """Per recall: the current row, its ordering, and the drug codes of all
    its rows so far. States of two sets of batches merge with
    :func:`merge_recall_state`, which gives the state of all of them.

    The current row and the codes come out of one aggregation, so the batch
    rows shuffle once by recall number.
    """
    row = F.struct(*[F.col(c) for c in rows.columns if c != "recall_number"])
    per_row = rows.select("recall_number", row.alias("_row"), recall_order(rows).alias("_order"),
                          extract_drug_codes(recall_text(rows)).alias("product_ndcs"))
    return merge_recall_state(per_row)


def recall_order(rows: DataFrame) -> Column:
    """Which row of a recall is current: latest batch week, then greatest
    report date; the other columns only make the pick among ties repeatable."""
    others = [c for c in rows.columns if c not in ("recall_number", "batch_week", "report_date")]
    return F.struct(*[F.col(c) for c in ["batch_week", "report_date"] + others])


def merge_recall_state(state: DataFrame) -> DataFrame:
    """Combine state rows of the same recall: greatest ordering wins, codes unite."""
    return state.groupBy("recall_number").agg(
        F.max_by("_row", "_order").alias("_row"), F.max("_order").alias("_order"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("product_ndcs")))).alias("product_ndcs"))


def recall_from_state(state: DataFrame) -> DataFrame:
    """The current recall table from a recall state."""
    out = state.select("recall_number", "_row.*", "product_ndcs")
    return out.select(
        "recall_number",
        sha256_hex(F.col("product_type"), F.col("recall_number")).alias("id"),
        "product_type", "status", "classification",
        merge_overflow(F.col("code_info"), F.col("more_code_info_1"),
                       F.col("more_code_info_2")).alias("code_info_full"),
        parse_first(F.col("recall_initiation_date"), ["yyyyMMdd", "MM/dd/yyyy"])
        .alias("recall_initiation_date"),
        parse_date(F.col("report_date"), "yyyyMMdd").alias("report_date"),
        F.when(F.col("product_type") == "Drugs", F.coalesce("product_ndcs", F.array().cast("array<string>")))
        .otherwise(F.array().cast("array<string>")).alias("product_ndcs"))


def recall_table(rows: DataFrame) -> DataFrame:
    """The current recall table built from the given batch rows."""
    return recall_from_state(recall_state(rows))


def view_filter(product_type: str) -> Column:
    """The fixed filter of one product-type view of the recall table."""
    return F.col("product_type") == F.lit(product_type)


def search_view(docs: DataFrame, user: Column, product_type: str) -> DataFrame:
    """Recalls matching the user filter inside a view: always ``(user) AND view``."""
    return docs.where(F.coalesce(user, F.lit(False)) & view_filter(product_type))


def match_totals(docs: DataFrame, predicate: Column, view_col: str = "product_type") -> DataFrame:
    """Exact number of matches per view value and over all documents.

    Views with no match keep a zero. One aggregation computes both levels
    (grouping sets), so the table is scanned once.
    """
    hit = F.count_if(F.coalesce(predicate, F.lit(False))).alias("total")
    per = docs.rollup(view_col).agg(hit, F.grouping(view_col).alias("_g"))
    return per.select(F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col(view_col)).alias("view"),
                      "total").where(F.col("view").isNotNull())


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "enforcement_recalls")


# ---------------------------------------------------------------- jobs


def recall_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current recall table from all weekly batches."""
    return recall_table(_rows(spark, base_dir))


def recall_ndc_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct drug product codes found in each recall's text."""
    return codes_per_recall(_rows(spark, base_dir)).select("recall_number", "product_ndcs")


def recall_barcode_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retail barcodes with a valid check digit found in each recall's text."""
    return codes_per_recall(_rows(spark, base_dir)).select("recall_number", "barcodes")


def audit_barcodes(codes: DataFrame, col: str = "code") -> DataFrame:
    """Kind, expected check digit and validity of each distinct code."""
    distinct = codes.select(F.col(col).alias("code")).where(F.col("code").isNotNull()).distinct()
    return distinct.select("code", barcode_kind(F.col("code")).alias("kind"),
                           code_check_digit(F.col("code")).cast("int").alias("expected_check"),
                           code_is_valid(F.col("code")).alias("valid"))


def barcode_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every barcode-like number in recall text checked as UPC-A and EAN-13."""
    rows = _rows(spark, base_dir)
    cands = rows.select(F.explode(barcode_candidates(recall_text(rows))).alias("code"))
    both = cands.select(F.explode(F.array(F.col("code"), F.concat(F.lit("0"), F.col("code"))))
                        .alias("code"))
    return audit_barcodes(both)


def recall_view_search(spark: SparkSession, base_dir: str, view: str = "Drugs") -> DataFrame:
    """Current recalls in a view matching ``classification = 'Class I' OR status = 'Ongoing'``."""
    docs = recall_ingest(spark, base_dir)
    user = S.combine(should=[S.match_exact(docs, "classification", "Class I"),
                             S.match_exact(docs, "status", "Ongoing")])
    return search_view(docs, user, view).select("recall_number")


def search_match_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count of current Class I recalls per view and overall."""
    docs = recall_ingest(spark, base_dir)
    return match_totals(docs, S.match_exact(docs, "classification", "Class I"))


def upsert_changed_documents(spark: SparkSession, base_dir: str, out_root: str | None = None,
                             split_week: str = "2020-01-01", batch_end: str = "2021-01-01"
                             ) -> DataFrame:
    """Upsert the recalls of the 2020 batches into the table built from earlier batches.

    The table lies under ``out_root``, by default a new folder in the shared one. Returns
    every recall of the table with what the batch did to it.
    """
    rows = _rows(spark, base_dir)
    week = F.col("batch_week")
    table = KeyedTable(spark, out_root or new_run_dir(spark, "recalls"), "id")
    table.upsert(recall_table(rows.where(week < split_week)))
    actions = table.upsert(recall_table(rows.where((week >= split_week) & (week < batch_end))))
    return table.read().join(actions, "id", "left").select(
        "id", "recall_number", F.coalesce("action", F.lit("keep")).alias("action"), "status")


# Firm address blocks: "name / street lines / City, ST 12345[-6789] / [country]".
CITY_LINE = r"^(.+?),\s*([A-Z]{2})\s+(\d{5}(?:-\d{4})?)$"


def split_address(block: Column) -> Column:
    """Firm address block -> struct of name, street, city, state, postal code,
    country and ``parsed``. When the block has no ``City, ST zip`` line the
    parts are NULL, ``parsed`` is false and the text is kept in ``raw``."""
    lines = F.filter(F.transform(F.split(F.coalesce(block, F.lit("")), r"\r?\n"), lambda x: F.trim(x)),
                     lambda x: x != "")
    n = F.size(lines)
    city_idx = F.array_position(F.transform(lines, lambda x: x.rlike(CITY_LINE)), F.lit(True)).cast("int")
    city_line = F.when(city_idx > 0, F.element_at(lines, F.greatest(city_idx, F.lit(1))))
    street = F.when(city_idx > 2, F.array_join(F.slice(lines, 2, F.greatest(city_idx - 2, F.lit(1))), ", "))
    country = F.when((city_idx > 0) & (n > city_idx), F.element_at(lines, F.greatest(n, F.lit(1))))
    return F.struct(
        F.when(n > 0, F.element_at(lines, 1)).alias("name"),
        street.alias("street"),
        F.regexp_extract(city_line, CITY_LINE, 1).alias("city"),
        F.regexp_extract(city_line, CITY_LINE, 2).alias("state"),
        F.regexp_extract(city_line, CITY_LINE, 3).alias("postal_code"),
        country.alias("country"),
        (city_idx > 0).alias("parsed"),
        block.alias("raw"))


def recall_firm_address_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each current recall's firm address block split into its parts."""
    current = current_recalls(_rows(spark, base_dir))
    parts = split_address(F.col("firm_address"))
    return current.select("recall_number", "recalling_firm", parts.alias("a")).select(
        "recall_number", "recalling_firm", "a.name", "a.street", "a.city", "a.state",
        "a.postal_code", "a.country", "a.parsed", F.col("a.raw").alias("firm_address"))


# ------------------------------------------------------- reference SQL
# DuckDB has no look-around in regular expressions, so code boundaries are
# made explicit: every character other than a digit or dash is doubled, and a
# match consumes one boundary character on each side.

_TEXT_SQL = "concat_ws(' ', product_description, code_info, more_code_info_1, more_code_info_2)"
_PADDED_SQL = f"' ' || regexp_replace({_TEXT_SQL}, '([^0-9-])', '\\1\\1', 'g') || ' '"
_UPC_PADDED_SQL = f"' ' || regexp_replace({_TEXT_SQL}, '([^0-9 -])', '\\1\\1', 'g') || ' '"
_NDC_RX = (r"(?:^|[^0-9])([0-9]{11}|[0-9]{5}-[0-9]{4}-[0-9]{2}|[0-9]{5}-[0-9]{3}-[0-9]{2}"
           r"|[0-9]{4}-[0-9]{4}-[0-9]{2}|[0-9]{5}-[0-9]{4}-[0-9]{1}|[0-9]{10})(?:[^0-9]|$)")
_UPC_RX = r"(?:^|[^0-9])([0-9](?:[ -]?[0-9]){11})(?:[^0-9]|$)"

_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY recall_number
    ORDER BY batch_week DESC, report_date DESC NULLS LAST, product_type DESC NULLS LAST,
      event_id DESC NULLS LAST, status DESC NULLS LAST, recalling_firm DESC NULLS LAST,
      firm_address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
      country DESC NULLS LAST, classification DESC NULLS LAST, product_description DESC NULLS LAST,
      code_info DESC NULLS LAST, more_code_info_1 DESC NULLS LAST, more_code_info_2 DESC NULLS LAST,
      product_quantity DESC NULLS LAST, reason_for_recall DESC NULLS LAST,
      recall_initiation_date DESC NULLS LAST) AS rn
  FROM {src}) WHERE rn = 1
"""

_CODES_SQL = f"""
SELECT recall_number,
  list_sort(list_distinct(flatten(list(regexp_extract_all({_PADDED_SQL}, '{_NDC_RX}', 1))))) AS product_ndcs,
  list_sort(list_distinct(flatten(list(list_transform(
      regexp_extract_all({_UPC_PADDED_SQL}, '{_UPC_RX}', 1),
      lambda s: regexp_replace(s, '[ -]', '', 'g')))))) AS cands
FROM {{src}} GROUP BY recall_number
"""

_VALID_SQL = """(CAST(substr({c}, length({c}), 1) AS INTEGER) = (10 - (list_sum(list_transform(
    range(1, length({c})), lambda i: CAST(substr({c}, i, 1) AS INTEGER)
      * CASE WHEN (length({c}) - 1 - i) % 2 = 0 THEN 3 ELSE 1 END)) % 10)) % 10)"""

NDC_EXTRACT_SQL = f"SELECT recall_number, product_ndcs FROM ({_CODES_SQL.replace('{src}', 'enforcement_recalls')})"

BARCODE_EXTRACT_SQL = f"""
SELECT recall_number, list_filter(cands, lambda c: {_VALID_SQL.format(c='c')}) AS barcodes
FROM ({_CODES_SQL.replace('{src}', 'enforcement_recalls')})
"""


def _table_sql(src: str) -> str:
    return f"""
SELECT c.recall_number, sha256(c.product_type || c.recall_number) AS id, c.product_type, c.status,
  c.classification,
  CASE WHEN c.code_info IS NULL AND c.more_code_info_1 IS NULL AND c.more_code_info_2 IS NULL THEN NULL
       ELSE concat_ws(' ', c.code_info, c.more_code_info_1, c.more_code_info_2) END AS code_info_full,
  coalesce(
    CASE WHEN regexp_full_match(trim(c.recall_initiation_date), '[0-9]{{8}}')
         THEN TRY_CAST(TRY_STRPTIME(trim(c.recall_initiation_date), '%Y%m%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(c.recall_initiation_date), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
         THEN TRY_CAST(TRY_STRPTIME(trim(c.recall_initiation_date), '%m/%d/%Y') AS DATE) END)
    AS recall_initiation_date,
  CASE WHEN regexp_full_match(trim(c.report_date), '[0-9]{{8}}')
       THEN TRY_CAST(TRY_STRPTIME(trim(c.report_date), '%Y%m%d') AS DATE) END AS report_date,
  CASE WHEN c.product_type = 'Drugs' THEN k.product_ndcs ELSE [] END AS product_ndcs
FROM ({_CURRENT_SQL.format(src=src)}) c
JOIN ({_CODES_SQL.replace('{src}', src)}) k USING (recall_number)
"""


RECALL_TABLE_SQL = _table_sql("enforcement_recalls")

BARCODE_AUDIT_SQL = f"""
WITH c AS (SELECT DISTINCT unnest([s, '0' || s]) AS code FROM (
  SELECT unnest(list_transform(regexp_extract_all({_UPC_PADDED_SQL}, '{_UPC_RX}', 1),
                lambda s: regexp_replace(s, '[ -]', '', 'g'))) AS s FROM enforcement_recalls))
SELECT code, CASE length(code) WHEN 12 THEN 'upc_a' WHEN 13 THEN 'ean_13' WHEN 8 THEN 'ean_8' END AS kind,
  CAST((10 - (list_sum(list_transform(range(1, length(code)), lambda i: CAST(substr(code, i, 1) AS INTEGER)
      * CASE WHEN (length(code) - 1 - i) % 2 = 0 THEN 3 ELSE 1 END)) % 10)) % 10 AS INTEGER) AS expected_check,
  {_VALID_SQL.format(c='code')} AS valid
FROM c
"""

RECALL_VIEW_SEARCH_SQL = f"""
SELECT recall_number FROM ({RECALL_TABLE_SQL})
WHERE (coalesce(classification = 'Class I', false) OR coalesce(status = 'Ongoing', false))
  AND product_type = 'Drugs'
"""

SEARCH_MATCH_TOTAL_SQL = f"""
WITH d AS ({RECALL_TABLE_SQL})
SELECT product_type AS view, count(*) FILTER (WHERE classification = 'Class I') AS total
FROM d WHERE product_type IS NOT NULL GROUP BY product_type
UNION ALL
SELECT 'all', count(*) FILTER (WHERE classification = 'Class I') FROM d
"""

UPSERT_SQL = f"""
WITH t AS ({_table_sql("(SELECT * FROM enforcement_recalls WHERE batch_week < '2020-01-01')")}),
b AS ({_table_sql("(SELECT * FROM enforcement_recalls WHERE batch_week >= '2020-01-01' AND batch_week < '2021-01-01')")})
SELECT coalesce(b.id, t.id) AS id, coalesce(b.recall_number, t.recall_number) AS recall_number,
  CASE WHEN t.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'keep'
       WHEN (b.recall_number, b.product_type, b.status, b.classification, b.code_info_full,
             b.recall_initiation_date, b.report_date, b.product_ndcs)
            IS NOT DISTINCT FROM
            (t.recall_number, t.product_type, t.status, t.classification, t.code_info_full,
             t.recall_initiation_date, t.report_date, t.product_ndcs) THEN 'unchanged'
       ELSE 'update' END AS action,
  CASE WHEN b.id IS NULL THEN t.status ELSE b.status END AS status
FROM t FULL OUTER JOIN b ON t.id = b.id
"""


def recall_report_date_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count request by date on recalls: current recalls per report day."""
    from vigil.operators.aggregate import count_by_day

    return count_by_day(recall_ingest(spark, base_dir), F.col("report_date"))


RECALL_REPORT_DATE_COUNTS_SQL = f"""
SELECT strftime(report_date, '%Y%m%d') AS time, count(*) AS count
FROM ({RECALL_TABLE_SQL}) WHERE report_date IS NOT NULL GROUP BY report_date ORDER BY report_date
"""
