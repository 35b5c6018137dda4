"""Drug safety reports: quarterly drops -> current case table, plus the
search, count, sort, page and coverage requests served from it.

A case (``safetyreportid``) arrives in several versions across quarterly
drops. The current case is the highest version, then the latest drop, then
the latest receipt date. Cases whose current row has no patient are not
served.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions import search as S
from vigil.functions.dates import parse_date
from vigil.functions.text import name_key
from vigil.operators.aggregate import approx_top_terms, count_by_day, count_terms
from vigil.operators.paging import SortKey, attach_total, page, page_after, traverse_pages, with_positions
from vigil.operators.ranking import latest_by
from vigil.sources.tables import read_table

# A decimal number as free text: optional sign, digits with an optional
# fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

CASE_COLUMNS = ["safetyreportid", "safetyreportversion", "source_quarter", "receivedate",
                "serious", "death", "sender_organization", "patient_onset_age", "n_drugs",
                "n_reactions"]


def version_number(col: Column) -> Column:
    """Report version as a number; NULL (oldest) when it is not all digits."""
    return F.when(col.rlike(r"^\d+$"), col.try_cast("decimal(38,0)"))


def decimal_or_null(col: Column) -> Column:
    t = F.trim(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))


def current_reports(raw: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Current row per case over all drops (patient may still be NULL).

    Highest version as an integer, then latest ``source_quarter``, then
    greatest ``receiptdate``, then a row with a patient; the remaining columns, and then those named in
    ``ties``, only make the pick of exact ties repeatable.
    """
    order = [version_number(F.col("safetyreportversion")), F.col("source_quarter"),
             F.col("receiptdate"), F.col("patient").isNotNull(), F.col("receivedate"), F.col("serious"),
             F.col("seriousnessdeath"), F.col("sender_organization"), F.col("companynumb"),
             F.col("occurcountry"), *map(F.col, ties)]
    return latest_by(raw, ["safetyreportid"], order)


# Columns that decide which row of a case is current.
ORDER_COLUMNS = ["safetyreportversion", "source_quarter", "receiptdate", "receivedate", "serious",
                 "seriousnessdeath", "sender_organization", "companynumb", "occurcountry"]


def slim_reports(raw: DataFrame, fields: list[str]) -> DataFrame:
    """The id, the ordering columns and only the requested fields of each
    report row, so the pick of the current row shuffles and reads no more
    than the request needs.

    ``fields`` are dotted paths; paths under ``patient`` keep a pruned
    ``patient`` struct that is NULL exactly when the report has no patient.
    """
    top = [f for f in fields if "." not in f and f != "patient"]
    sub = [f.split(".", 1)[1] for f in fields if f.startswith("patient.")]
    cols = ["safetyreportid"] + [c for c in ORDER_COLUMNS] + [c for c in top if c not in ORDER_COLUMNS]
    out = [F.col(c) for c in dict.fromkeys(cols)]
    if "patient" in fields:
        out.append(F.col("patient"))
    else:
        heads = list(dict.fromkeys(p.split(".", 1)[0] for p in sub))
        members = []
        for h in heads:
            leaves = [p.split(".", 1)[1] for p in sub if p.startswith(h + ".")]
            whole = h in sub or any("." in leaf for leaf in leaves)
            col = F.col(f"patient.{h}")
            if not whole and isinstance(_field_type(raw, h), T.ArrayType):
                # Only the requested leaves of each list element are kept.
                col = F.transform(col, _keep_leaves(list(dict.fromkeys(leaves))))
            members.append(col.alias(h))
        pruned = F.struct(*members) if members else F.lit(True)
        out.append(F.when(F.col("patient").isNotNull(), pruned).alias("patient"))
    return raw.select(*out)


def _keep_leaves(leaves: list[str]) -> Callable[[Column], Column]:
    def keep(element: Column) -> Column:
        return F.struct(*[element.getField(leaf).alias(leaf) for leaf in leaves])
    return keep


def _field_type(raw: DataFrame, head: str) -> T.DataType:
    return raw.schema["patient"].dataType[head].dataType


def current_documents(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Current cases that have a patient: the documents searches run over.

    With ``fields``, only those paths (plus the id and ordering columns) are
    carried; without, the whole report row.
    """
    rows = raw if fields is None else slim_reports(raw, fields)
    return current_reports(rows).where(F.col("patient").isNotNull())


def _typed(docs: DataFrame, onset: Column, n_drugs: Column, n_reactions: Column) -> DataFrame:
    return docs.select(
        "safetyreportid",
        version_number(F.col("safetyreportversion")).try_cast("int").alias("safetyreportversion"),
        "source_quarter",
        parse_date(F.col("receivedate"), "yyyyMMdd", strip=False).alias("receivedate"),
        F.when(F.col("serious").rlike(r"^\d{1,9}$"), F.col("serious").cast("int")).alias("serious"),
        F.coalesce(F.col("seriousnessdeath") == "1", F.lit(False)).alias("death"),
        "sender_organization",
        onset.alias("patient_onset_age"),
        n_drugs.alias("n_drugs"),
        n_reactions.alias("n_reactions"),
    )


def _onset(d: DataFrame) -> Column:
    return decimal_or_null(F.col("patient.patientonsetage"))


# List lengths are taken from one leaf of each list (same length as the
# list), so the Parquet scan reads that leaf instead of every field.
def _n_drugs(d: DataFrame) -> Column:
    return F.coalesce(F.size(F.col("patient.drug.medicinalproduct")), F.lit(0)).cast("int")


def _n_reactions(d: DataFrame) -> Column:
    return F.coalesce(F.size(F.col("patient.reaction.reactionmeddrapt")), F.lit(0)).cast("int")


def typed_cases(docs: DataFrame) -> DataFrame:
    """The served case columns, typed, from whole current documents."""
    return _typed(docs, _onset(docs), _n_drugs(docs), _n_reactions(docs))


def case_table(raw: DataFrame) -> DataFrame:
    """Current case table: one typed row per current case with a patient.

    The onset age and the drug and reaction counts are computed on every
    report row before the current row is picked, so the drug and reaction
    lists never shuffle.
    """
    docs = flagged_documents(raw, {"_onset": _onset, "_n_drugs": _n_drugs,
                                   "_n_reactions": _n_reactions})
    return _typed(docs, F.col("_onset"), F.col("_n_drugs"), F.col("_n_reactions"))


def with_receive_day(docs: DataFrame) -> DataFrame:
    return docs.withColumn("receive_day", parse_date(F.col("receivedate"), "yyyyMMdd", strip=False))


def _docs(spark: SparkSession, base_dir: str, fields: list[str] | None = None) -> DataFrame:
    return current_documents(read_table(spark, base_dir, "drug_event_reports"), fields)


# ---------------------------------------------------------------- jobs


def drug_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current case table from all quarterly drops."""
    return case_table(read_table(spark, base_dir, "drug_event_reports"))


def schema_enforce(raw: DataFrame) -> DataFrame:
    """Every raw row, typed, with the first failing check as ``reject_reason``."""
    day = parse_date(F.col("receivedate"), "yyyyMMdd", strip=False)
    reason = (F.when(F.col("patient").isNull(), "no_patient")
              .when(~F.coalesce(F.col("safetyreportversion").rlike(r"^\d+$"), F.lit(False)),
                    "bad_version")
              .when(day.isNull(), "bad_receivedate"))
    return raw.select("safetyreportid", "safetyreportversion", "source_quarter",
                      day.alias("receivedate"),
                      decimal_or_null(F.col("patient.patientonsetage")).alias("patient_onset_age"),
                      reason.alias("reject_reason"))


def drug_event_schema_enforce(spark: SparkSession, base_dir: str) -> DataFrame:
    return schema_enforce(read_table(spark, base_dir, "drug_event_reports"))


def split_accepted(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with reason) of :func:`schema_enforce`."""
    return (checked.where(F.col("reject_reason").isNull()).drop("reject_reason"),
            checked.where(F.col("reject_reason").isNotNull()))


def drug_name_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join key of every distinct product name in the reports."""
    raw = read_table(spark, base_dir, "drug_event_reports")
    names = (raw.select(F.explode(F.col("patient.drug.medicinalproduct")).alias("medicinalproduct"))
             .where(F.col("medicinalproduct").isNotNull()).distinct())
    return names.select("medicinalproduct", name_key(F.col("medicinalproduct")).alias("name_key"))


def reaction_values(docs: DataFrame) -> Column:
    """Reaction terms of a document, upper-cased and trimmed."""
    return F.transform(F.coalesce(F.col("patient.reaction"), F.array()),
                       lambda r: F.trim(F.upper(r.getField("reactionmeddrapt"))))


def reaction_term_counts(spark: SparkSession, base_dir: str, limit: int = 100) -> DataFrame:
    """Documents per reaction term, most frequent first."""
    docs = _docs(spark, base_dir, ["patient.reaction.reactionmeddrapt"])
    return count_terms(docs, reaction_values(docs), limit)


def top_terms_approx(spark: SparkSession, base_dir: str, limit: int = 100,
                     error: float = 0.01) -> DataFrame:
    """Top reaction terms with counts at most ``error`` x cases below the truth."""
    docs = _docs(spark, base_dir, ["patient.reaction.reactionmeddrapt"])
    return approx_top_terms(docs, reaction_values(docs), limit, error)


def drug_event_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _docs(spark, base_dir, [])
    return count_by_day(docs, parse_date(F.col("receivedate"), "yyyyMMdd", strip=False))


def search_daily_counts(spark: SparkSession, base_dir: str, product: str = "VELMOXANE") -> DataFrame:
    """Cases naming ``product`` exactly, counted per receive day."""
    raw = read_table(spark, base_dir, "drug_event_reports")
    docs = flagged_documents(
        raw, {"_hit": lambda d: S.match_exact(d, "patient.drug.medicinalproduct", product)})
    return count_by_day(docs.where(F.col("_hit")), parse_date(F.col("receivedate"), "yyyyMMdd", strip=False))


# Default order of served case lists: newest receive day first.
DEFAULT_ORDER = [SortKey("receive_day", descending=True)]


def _sortable(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_receive_day(_docs(spark, base_dir, [])).select(
        "safetyreportid", "receive_day", "serious", "sender_organization")


def sorted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every case with its 1-based position: serious asc, receive day desc, id."""
    docs = _sortable(spark, base_dir).withColumn(
        "serious_n", F.when(F.col("serious").rlike(r"^\d{1,9}$"), F.col("serious").cast("int")))
    keys = [SortKey("serious_n"), SortKey("receive_day", descending=True)]
    pos = with_positions(docs, keys, "safetyreportid")
    return pos.select("position", "safetyreportid", F.col("serious_n").alias("serious"),
                      F.col("receive_day").alias("receivedate"))


def skip_limit_page(spark: SparkSession, base_dir: str, skip: int = 200, limit: int = 100) -> DataFrame:
    docs = _sortable(spark, base_dir)
    rows = page(docs, DEFAULT_ORDER, "safetyreportid", skip, limit)
    return attach_total(rows, docs).select("position", "safetyreportid",
                                        F.col("receive_day").alias("receivedate"), "total")


def search_sort_page(spark: SparkSession, base_dir: str,
                     sender: str = "Velmora Pharmaceuticals Inc.", skip: int = 0,
                     limit: int = 1000) -> DataFrame:
    docs = _sortable(spark, base_dir)
    hits = docs.where(S.match_exact(docs, "sender_organization", sender))
    rows = page(hits, DEFAULT_ORDER, "safetyreportid", skip, limit)
    return attach_total(rows, hits).select("position", "safetyreportid", "total")


def cursor_page(spark: SparkSession, base_dir: str, cursor=("2018-06-30", "100000500"),
                limit: int = 100) -> DataFrame:
    import datetime as dt
    docs = _sortable(spark, base_dir)
    day = dt.date.fromisoformat(cursor[0]) if cursor[0] else None
    rows = page_after(docs, DEFAULT_ORDER, "safetyreportid", (day, cursor[1]), limit)
    return rows.select("position", "safetyreportid", F.col("receive_day").alias("receivedate"),
                       "next_cursor")


def cursor_traversal(spark: SparkSession, base_dir: str, page_size: int = 1000) -> DataFrame:
    docs = _sortable(spark, base_dir)
    return traverse_pages(docs, DEFAULT_ORDER, "safetyreportid", page_size).select(
        "page", "position", "safetyreportid")


def batch_report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cases per source drop."""
    docs = _docs(spark, base_dir, [])
    return docs.groupBy("source_quarter").agg(F.count(F.lit(1)).alias("cases"))


def drug_field_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with a value at each leaf of the current case schema.

    Presence is a property of a report row, so one flag per leaf is computed
    on every row before the current row is picked; the pick shuffles those
    flags, not the reports.
    """
    from vigil.functions.search import has_value, scalar_leaves

    raw = read_table(spark, base_dir, "drug_event_reports")
    paths = scalar_leaves(raw.schema)
    flags = {f"_c{i}": (lambda d, p=p: has_value(d, p)) for i, p in enumerate(paths)}
    docs = flagged_documents(raw, flags)
    wide = docs.agg(*[F.count_if(F.col(f"_c{i}")).alias(f"_c{i}") for i in range(len(paths))])
    stack = F.explode(F.array(*[F.struct(F.lit(p).alias("path"), F.col(f"_c{i}").alias("documents"))
                                for i, p in enumerate(paths)]))
    return wide.select(stack.alias("s")).select("s.path", "s.documents")


# ---------------------------------------------------------------- searches


def _ids(df: DataFrame) -> DataFrame:
    return df.select("safetyreportid")


def flagged_documents(raw: DataFrame, flags: dict[str, Callable[[DataFrame], Column]],
                      ties: Sequence[str] = ()) -> DataFrame:
    """Current cases with a patient, carrying only the id, the ordering
    columns and one column per flag.

    A flag is a predicate (or any expression) built on the report schema.
    The current document of a case is one of its report rows, so each flag
    is evaluated on every row before the current row is picked: the pick
    then shuffles a few small columns instead of whole reports. The flags
    named in ``ties`` decide between rows that are otherwise equally current.
    """
    cols = [F.col("safetyreportid"), *[F.col(c) for c in ORDER_COLUMNS],
            F.when(F.col("patient").isNotNull(), F.lit(True)).alias("patient")]
    cols += [build(raw).alias(name) for name, build in flags.items()]
    return current_reports(raw.select(*cols), ties).where(F.col("patient").isNotNull())


def _search(spark: SparkSession, base_dir: str,
            predicate: Callable[[DataFrame], Column]) -> DataFrame:
    raw = read_table(spark, base_dir, "drug_event_reports")
    return _ids(flagged_documents(raw, {"_hit": predicate}).where(F.col("_hit")))


def match_all_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current case: no search given."""
    return _ids(_docs(spark, base_dir, []).where(S.match_all()))


def term_search(spark: SparkSession, base_dir: str, text: str = "lisxanol TRIPRA",
                path: str = "patient.reaction.reactionmeddrapt") -> DataFrame:
    """Cases where any token of ``text`` is a token of a value at ``path``."""
    return _search(spark, base_dir, lambda d: S.match_terms(d, path, text))


def phrase_search(spark: SparkSession, base_dir: str, phrase: str = "kanulul tripra",
                  path: str = "patient.drug.drugindication") -> DataFrame:
    """Cases where one value at ``path`` holds the phrase's tokens in order."""
    return _search(spark, base_dir, lambda d: S.match_phrase(d, path, phrase))


def exact_value_search(spark: SparkSession, base_dir: str, value: str = "KANULUL TRIPRA",
                       path: str = "patient.reaction.reactionmeddrapt") -> DataFrame:
    """Cases where an upper-cased reaction term equals ``value``."""
    return _search(spark, base_dir, lambda d: S.match_exact(d, path, value, upper=True))


def wildcard_search(spark: SparkSession, base_dir: str, pattern: str = "*oxAne",
                    path: str = "patient.drug.medicinalproduct") -> DataFrame:
    """Cases where a token of a value at ``path`` fits the ``*`` pattern."""
    return _search(spark, base_dir, lambda d: S.match_wildcard(d, path, pattern))


def range_search(spark: SparkSession, base_dir: str, lower: str | None = "20150101",
                 upper: str | None = "20160101", include_lower: bool = True,
                 include_upper: bool = False) -> DataFrame:
    """Cases whose receive date lies in the range (open sides allowed)."""
    import datetime as dt

    def day(s):
        return dt.datetime.strptime(s, "%Y%m%d").date() if s else None

    docs = _docs(spark, base_dir, [])
    cond = S.in_range(docs, "receivedate", day(lower), day(upper), include_lower, include_upper,
                      convert=lambda v: parse_date(v, "yyyyMMdd"))
    return _ids(docs.where(cond))


def field_presence_search(spark: SparkSession, base_dir: str,
                          path: str = "patient.drug.drugindication") -> DataFrame:
    """Every current case with whether it has a value at ``path``."""
    raw = read_table(spark, base_dir, "drug_event_reports")
    docs = flagged_documents(raw, {"present": lambda d: S.has_value(d, path)})
    return docs.select("safetyreportid", "present")


def boolean_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """(term 'lisxanol' on reactions OR exact 'VELMOXANE' on products) AND NOT serious = '1'."""
    def cond(d: DataFrame) -> Column:
        either = S.combine(should=[
            S.match_terms(d, "patient.reaction.reactionmeddrapt", "lisxanol"),
            S.match_exact(d, "patient.drug.medicinalproduct", "VELMOXANE")])
        return S.combine(must=[either], must_not=[S.match_exact(d, "serious", "1")])

    return _search(spark, base_dir, cond)


def any_field_search(spark: SparkSession, base_dir: str, term: str = "velmoxane") -> DataFrame:
    """Cases where ``term`` is a token of any string value of the report."""
    return _search(spark, base_dir, lambda d: S.match_any_field(d, term))


def array_element_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two predicates on one array path, each satisfied by any element."""
    return _search(spark, base_dir, lambda d: S.combine(must=[
        S.match_exact(d, "patient.drug.medicinalproduct", "VELMOXANE"),
        S.match_exact(d, "patient.drug.drugcharacterization", "1")]))


# ------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views by name) that
# state the same results independently of the Spark code; tests compare.

CURRENT_REPORTS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY safetyreportid
    ORDER BY CASE WHEN regexp_full_match(safetyreportversion, '[0-9]{1,18}')
                  THEN CAST(safetyreportversion AS BIGINT) END DESC NULLS LAST,
             source_quarter DESC, receiptdate DESC, patient IS NOT NULL DESC, receivedate DESC NULLS LAST,
             serious DESC NULLS LAST, seriousnessdeath DESC NULLS LAST,
             sender_organization DESC NULLS LAST, companynumb DESC NULLS LAST,
             occurcountry DESC NULLS LAST) AS _rn
  FROM drug_event_reports) WHERE _rn = 1
"""

CURRENT_DOCUMENTS_SQL = f"SELECT * FROM ({CURRENT_REPORTS_SQL}) WHERE patient IS NOT NULL"

_DAY_SQL = ("CASE WHEN regexp_full_match(receivedate, '[0-9]{8}') "
            "THEN TRY_CAST(TRY_STRPTIME(receivedate, '%Y%m%d') AS DATE) END")

CASE_TABLE_SQL = f"""
SELECT safetyreportid,
  CAST(CASE WHEN regexp_full_match(safetyreportversion, '[0-9]{{1,18}}')
       THEN CAST(safetyreportversion AS BIGINT) END AS INTEGER) AS safetyreportversion,
  source_quarter,
  {_DAY_SQL} AS receivedate,
  CASE WHEN regexp_full_match(serious, '[0-9]{{1,9}}') THEN CAST(serious AS INTEGER) END AS serious,
  coalesce(seriousnessdeath = '1', false) AS death,
  sender_organization,
  CASE WHEN regexp_full_match(trim(patient.patientonsetage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN CAST(trim(patient.patientonsetage) AS DOUBLE) END AS patient_onset_age,
  CAST(coalesce(len(patient.drug), 0) AS INTEGER) AS n_drugs,
  CAST(coalesce(len(patient.reaction), 0) AS INTEGER) AS n_reactions
FROM ({CURRENT_DOCUMENTS_SQL})
"""

SCHEMA_ENFORCE_SQL = f"""
SELECT safetyreportid, safetyreportversion, source_quarter, {_DAY_SQL} AS receivedate,
  CASE WHEN regexp_full_match(trim(patient.patientonsetage), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN CAST(trim(patient.patientonsetage) AS DOUBLE) END AS patient_onset_age,
  CASE WHEN patient IS NULL THEN 'no_patient'
       WHEN NOT coalesce(regexp_full_match(safetyreportversion, '[0-9]+'), false) THEN 'bad_version'
       WHEN {_DAY_SQL} IS NULL THEN 'bad_receivedate' END AS reject_reason
FROM drug_event_reports
"""

NAME_KEY_SQL = r"""
SELECT m AS medicinalproduct,
  regexp_replace(lower(regexp_replace(m, '^[\s\x{a0}\p{Z}]+|[\s\x{a0}\p{Z}]+$', '', 'g')),
                 '[^a-z \-]', '', 'g') AS name_key
FROM (SELECT DISTINCT unnest(patient.drug).medicinalproduct AS m FROM drug_event_reports)
WHERE m IS NOT NULL
"""

REACTION_TERM_COUNTS_SQL = f"""
WITH t AS (
  SELECT DISTINCT safetyreportid, trim(upper(r.reactionmeddrapt)) AS term
  FROM (SELECT safetyreportid, unnest(patient.reaction) AS r FROM ({CURRENT_DOCUMENTS_SQL}))
), c AS (SELECT term, count(*) AS count FROM t WHERE term IS NOT NULL AND term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count
FROM c ORDER BY count DESC, term LIMIT 100
"""

DAILY_COUNTS_SQL = f"""
SELECT strftime(d, '%Y%m%d') AS time, count(*) AS count FROM (
  SELECT {_DAY_SQL} AS d FROM ({CURRENT_DOCUMENTS_SQL})) WHERE d IS NOT NULL
GROUP BY d ORDER BY d
"""

SEARCH_DAILY_COUNTS_SQL = f"""
SELECT strftime(d, '%Y%m%d') AS time, count(*) AS count FROM (
  SELECT {_DAY_SQL} AS d FROM ({CURRENT_DOCUMENTS_SQL})
  WHERE list_contains(list_transform(patient.drug, lambda x: x.medicinalproduct), 'VELMOXANE')) WHERE d IS NOT NULL
GROUP BY d ORDER BY d
"""

_SORTABLE_SQL = f"SELECT safetyreportid, {_DAY_SQL} AS receivedate, serious, sender_organization FROM ({CURRENT_DOCUMENTS_SQL})"

SORTED_DOCUMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY s NULLS LAST, receivedate DESC NULLS LAST, safetyreportid) AS position,
  safetyreportid, s AS serious, receivedate
FROM (SELECT *, CASE WHEN regexp_full_match(serious, '[0-9]{{1,9}}') THEN CAST(serious AS INTEGER) END AS s
      FROM ({_SORTABLE_SQL}))
"""

SKIP_LIMIT_PAGE_SQL = f"""
WITH d AS ({_SORTABLE_SQL}),
p AS (SELECT row_number() OVER (ORDER BY receivedate DESC NULLS LAST, safetyreportid) AS position,
        safetyreportid, receivedate FROM d)
SELECT position, safetyreportid, receivedate, (SELECT count(*) FROM d) AS total
FROM p WHERE position > 200 AND position <= 300
"""

SEARCH_SORT_PAGE_SQL = f"""
WITH d AS (SELECT * FROM ({_SORTABLE_SQL}) WHERE sender_organization = 'Velmora Pharmaceuticals Inc.'),
p AS (SELECT row_number() OVER (ORDER BY receivedate DESC NULLS LAST, safetyreportid) AS position,
        safetyreportid FROM d)
SELECT position, safetyreportid, (SELECT count(*) FROM d) AS total FROM p WHERE position <= 1000
"""

CURSOR_PAGE_SQL = f"""
WITH d AS (SELECT * FROM ({_SORTABLE_SQL})
  WHERE receivedate IS NULL OR receivedate < DATE '2018-06-30'
     OR (receivedate = DATE '2018-06-30' AND safetyreportid > '100000500')),
p AS (SELECT row_number() OVER (ORDER BY receivedate DESC NULLS LAST, safetyreportid) AS position,
        safetyreportid, receivedate FROM d),
pg AS (SELECT * FROM p WHERE position <= 100)
SELECT position, safetyreportid, receivedate,
  CASE WHEN (SELECT count(*) FROM pg) = 100
       THEN (SELECT safetyreportid FROM pg WHERE position = 100) END AS next_cursor
FROM pg
"""

CURSOR_TRAVERSAL_SQL = f"""
SELECT CAST((position - 1) // 1000 + 1 AS INTEGER) AS page, position, safetyreportid FROM (
  SELECT row_number() OVER (ORDER BY receivedate DESC NULLS LAST, safetyreportid) AS position,
         safetyreportid FROM ({_SORTABLE_SQL}))
"""

BATCH_REPORT_COUNTS_SQL = f"""
SELECT source_quarter, count(*) AS cases FROM ({CURRENT_DOCUMENTS_SQL}) GROUP BY source_quarter
"""

_TOKENS = "regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{N}}]+')"

MATCH_ALL_SQL = f"SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})"

TERM_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE coalesce(list_has_any(flatten(list_transform(patient.reaction,
        lambda r: {_TOKENS.format(x='r.reactionmeddrapt')})), ['lisxanol', 'tripra']), false)
"""

PHRASE_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE coalesce(list_bool_or(list_transform(patient.drug,
  lambda d: coalesce(contains(' ' || array_to_string({_TOKENS.format(x='d.drugindication')}, ' ') || ' ',
                         ' kanulul tripra '), false))), false)
"""

EXACT_VALUE_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE coalesce(list_bool_or(list_transform(patient.reaction,
  lambda r: coalesce(upper(r.reactionmeddrapt) = 'KANULUL TRIPRA', false))), false)
"""

WILDCARD_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE coalesce(list_bool_or(list_transform(patient.drug,
  lambda d: coalesce(list_bool_or(list_transform({_TOKENS.format(x='d.medicinalproduct')},
                lambda t: regexp_full_match(t, '.*oxane'))), false))), false)
"""

RANGE_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE {_DAY_SQL} >= DATE '2015-01-01' AND {_DAY_SQL} < DATE '2016-01-01'
"""

FIELD_PRESENCE_SQL = f"""
SELECT safetyreportid,
  coalesce(len(list_filter(patient.drug, lambda d: d.drugindication IS NOT NULL)) > 0, false) AS present
FROM ({CURRENT_DOCUMENTS_SQL})
"""

BOOLEAN_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE (coalesce(list_contains(flatten(list_transform(patient.reaction,
          lambda r: {_TOKENS.format(x='r.reactionmeddrapt')})), 'lisxanol'), false)
       OR coalesce(list_contains(list_transform(patient.drug, lambda x: x.medicinalproduct), 'VELMOXANE'), false))
  AND NOT coalesce(serious = '1', false)
"""

ARRAY_ELEMENT_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE coalesce(list_contains(list_transform(patient.drug, lambda x: x.medicinalproduct), 'VELMOXANE'), false)
  AND coalesce(list_contains(list_transform(patient.drug, lambda x: x.drugcharacterization), '1'), false)
"""

_ANY_FIELD_LEAVES = [
    "[safetyreportid]", "[safetyreportversion]", "[source_quarter]", "[receivedate]",
    "[receiptdate]", "[serious]", "[seriousnessdeath]", "[companynumb]",
    "[sender_organization]", "[occurcountry]", "[primarysource.qualification]",
    "[primarysource.reportercountry]", "[patient.patientonsetage]",
    "[patient.patientonsetageunit]", "[patient.patientsex]",
    "list_transform(patient.reaction, lambda x: x.reactionmeddrapt)", "list_transform(patient.reaction, lambda x: x.reactionoutcome)",
    "list_transform(patient.drug, lambda x: x.medicinalproduct)", "list_transform(patient.drug, lambda x: x.drugcharacterization)",
    "list_transform(patient.drug, lambda x: x.drugadministrationroute)", "list_transform(patient.drug, lambda x: x.drugindication)",
    "list_transform(patient.drug, lambda x: x.drugstartdate)", "list_transform(patient.drug, lambda x: x.drugenddate)"]

ANY_FIELD_SEARCH_SQL = f"""
SELECT safetyreportid FROM ({CURRENT_DOCUMENTS_SQL})
WHERE list_contains(flatten(list_transform(list_concat({', '.join(_ANY_FIELD_LEAVES)}),
        lambda v: {_TOKENS.format(x='v')})), 'velmoxane')
"""


def load_checked_reports(spark: SparkSession, base_dir: str, out_root: str) -> tuple[str, str]:
    """Write the typed accepted report rows and the rejected rows with their
    reason (the quarantine table) under ``out_root``."""
    from vigil.operators.sinks import write_split

    return write_split(drug_event_schema_enforce(spark, base_dir), out_root)
