"""String expressions: search tokens, name join keys, trimming and title case.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A search token is a maximal run of Unicode letters or digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"

# White space at either end of a value, including non-breaking and other
# Unicode space separators that Spark's ``trim`` leaves in place.
EDGE_SPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def tokens(col: Column) -> Column:
    """Lower-cased search tokens of a string column, in order."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def literal_tokens(text: str) -> list[str]:
    """Tokens of a search parameter, with the same rule as :func:`tokens`."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def strip_edges(col: Column) -> Column:
    """Remove white space (tabs, newlines, Unicode spaces) at both ends."""
    return F.regexp_replace(col, EDGE_SPACE_PATTERN, "")


def blank_to_null(col: Column) -> Column:
    """NULL for values that are empty or only white space."""
    return F.when(strip_edges(col) == "", F.lit(None).cast("string")).otherwise(col)


def name_key(col: Column) -> Column:
    """Join key for product names.

    The value is stripped of surrounding white space and lower-cased, then
    every character other than ASCII ``a``-``z``, space and hyphen is removed.
    Digits and dots are lost on purpose: ``HUMIRa.`` and ``humira`` share a key.
    """
    return F.regexp_replace(F.lower(strip_edges(col)), r"[^a-z \-]", "")


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Unlike ``initcap``, a letter after a hyphen or digit also starts a word
    (``anti-itch`` becomes ``Anti-Itch``).
    """
    lowered = F.lower(col)
    # Split into runs of letters and runs of anything else, then capitalise
    # each letter run; concatenating the parts restores the original text.
    parts = F.regexp_extract_all(lowered, F.lit(r"\p{L}+|[^\p{L}]+"), 0)
    cased = F.transform(
        parts,
        lambda p: F.when(p.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
        .otherwise(p))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
