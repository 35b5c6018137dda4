"""Food and dietary supplement adverse event reports.

The source file has one row per product of a report, with the report's
dates, consumer fields, reactions and outcomes repeated on every row. The
job consolidates the rows of a report into one document with a list of
products and distinct reactions and outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import search as S
from vigil.functions.dates import parse_date, parse_first
from vigil.functions.text import blank_to_null
from vigil.operators.aggregate import count_terms
from vigil.operators.conform import split_multivalue
from vigil.sources.tables import read_table

# Layouts found in the report date columns, tried in this order.
DATE_FORMATS = ["MM/dd/yyyy", "yyyyMMdd", "yyyy-MM-dd", "yyyyMM"]


def split_terms(col: Column) -> Column:
    """``', '``-separated list -> trimmed, non-empty values."""
    return split_multivalue(col, ",")


def consolidate_reports(rows: DataFrame) -> DataFrame:
    """One document per report from its product rows, in one aggregation.

    The dates are the latest valid dates over the rows; consumer fields take
    a non-empty value of one row; products keep every row (copies included);
    reactions and outcomes are the distinct split values over all rows.
    """
    product = F.struct(F.col("product_type").alias("role"), F.col("product").alias("name"),
                       F.col("product_code").alias("industry_code"),
                       F.col("description").alias("industry_name"))
    g = rows.groupBy("report_id").agg(
        F.max(parse_date(F.col("date_first_received_report"), "MM/dd/yyyy")).alias("date_received"),
        F.max(parse_date(F.col("date_event"), "MM/dd/yyyy")).alias("date_event"),
        F.max(blank_to_null(F.col("patient_age"))).alias("age"),
        F.max(blank_to_null(F.col("age_units"))).alias("age_units"),
        F.max(blank_to_null(F.col("sex"))).alias("sex"),
        F.sort_array(F.collect_list(product)).alias("products"),
        # Every row of a report repeats its reactions and outcomes: distinct
        # lists are collected, so repeats are dropped before the shuffle.
        F.flatten(F.collect_set(split_terms(F.col("case_meddra_preferred_terms")))).alias("_r"),
        F.flatten(F.collect_set(split_terms(F.col("case_outcome")))).alias("_o"))
    return g.select("report_id", "date_received", "date_event", "age", "age_units", "sex", "products",
                    F.array_sort(F.array_distinct("_r")).alias("reactions"),
                    F.array_sort(F.array_distinct("_o")).alias("outcomes"))


def food_event_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One consolidated document per food or supplement report."""
    return consolidate_reports(read_table(spark, base_dir, "food_event_rows"))


def food_date_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct report date text with its calendar date (junk gives NULL)."""
    rows = read_table(spark, base_dir, "food_event_rows")
    raw = (rows.select(F.explode(F.array("date_first_received_report", "date_event")).alias("raw"))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", parse_first(F.col("raw"), DATE_FORMATS).alias("parsed"))


def search_count_terms(spark: SparkSession, base_dir: str, industry: str = "Soft Drink/Water",
                       reaction: str = "NOLVENU NUGASO", limit: int = 100) -> DataFrame:
    """Search reports by industry and reaction, then count reactions among the matches."""
    docs = food_event_ingest(spark, base_dir)
    hits = docs.where(S.combine(must=[S.match_exact(docs, "products.industry_name", industry),
                                      S.match_exact(docs, "reactions", reaction)]))
    return count_terms(hits, F.col("reactions"), limit)


# ------------------------------------------------------- reference SQL

_MDY_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            "THEN TRY_CAST(TRY_STRPTIME(trim({c}), '%m/%d/%Y') AS DATE) END")
_SPLIT_SQL = ("list_filter(list_transform(string_split(coalesce({c}, ''), ','), "
              "lambda x: regexp_replace(x, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), lambda x: x <> '')")
_NB_SQL = "CASE WHEN trim({c}) = '' THEN NULL ELSE {c} END"

FOOD_EVENT_SQL = f"""
SELECT report_id, max({_MDY_SQL.format(c='date_first_received_report')}) AS date_received,
  max({_MDY_SQL.format(c='date_event')}) AS date_event,
  max({_NB_SQL.format(c='patient_age')}) AS age, max({_NB_SQL.format(c='age_units')}) AS age_units,
  max({_NB_SQL.format(c='sex')}) AS sex,
  list({{'role': product_type, 'name': product, 'industry_code': product_code, 'industry_name': description}}
       ORDER BY product_type NULLS FIRST, product NULLS FIRST, product_code NULLS FIRST, description NULLS FIRST) AS products,
  list_sort(list_distinct(flatten(list({_SPLIT_SQL.format(c='case_meddra_preferred_terms')})))) AS reactions,
  list_sort(list_distinct(flatten(list({_SPLIT_SQL.format(c='case_outcome')})))) AS outcomes
FROM food_event_rows GROUP BY report_id
"""

FOOD_DATE_SQL = """
SELECT raw, coalesce(
  CASE WHEN regexp_full_match(trim(raw), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN TRY_CAST(TRY_STRPTIME(trim(raw), '%m/%d/%Y') AS DATE) END,
  CASE WHEN regexp_full_match(trim(raw), '[0-9]{8}') THEN TRY_CAST(TRY_STRPTIME(trim(raw), '%Y%m%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim(raw), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(trim(raw), '%Y-%m-%d') AS DATE) END,
  CASE WHEN regexp_full_match(trim(raw), '[0-9]{6}') THEN TRY_CAST(TRY_STRPTIME(trim(raw) || '01', '%Y%m%d') AS DATE) END
) AS parsed
FROM (SELECT date_first_received_report AS raw FROM food_event_rows UNION SELECT date_event FROM food_event_rows)
WHERE raw IS NOT NULL
"""

SEARCH_COUNT_TERMS_SQL = f"""
WITH d AS ({FOOD_EVENT_SQL}),
m AS (SELECT report_id, reactions FROM d
      WHERE list_contains(list_transform(products, lambda p: p.industry_name), 'Soft Drink/Water')
        AND list_contains(reactions, 'NOLVENU NUGASO')),
t AS (SELECT DISTINCT report_id, unnest(reactions) AS term FROM m),
c AS (SELECT term, count(*) AS count FROM t WHERE term IS NOT NULL AND term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY count DESC, term) AS INTEGER) AS rank, term, count
FROM c ORDER BY count DESC, term LIMIT 100
"""


def load_food_events(spark: SparkSession, base_dir: str, out_root: str) -> str:
    """Full reload of the food event table under ``out_root``."""
    from vigil.operators.sinks import replace_table

    return replace_table(spark, food_event_ingest(spark, base_dir), out_root)


def food_event_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count request by date on food reports: reports per receive day."""
    from vigil.operators.aggregate import count_by_day

    return count_by_day(food_event_ingest(spark, base_dir), F.col("date_received"))


FOOD_DAILY_COUNTS_SQL = f"""
SELECT strftime(date_received, '%Y%m%d') AS time, count(*) AS count
FROM ({FOOD_EVENT_SQL}) WHERE date_received IS NOT NULL GROUP BY date_received ORDER BY date_received
"""
