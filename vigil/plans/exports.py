"""Bulk exports of the current drug case table.

Cases are cut into half-open calendar quarters by receive date (undated or
out-of-range cases go to ``all_other``); each quarter is cut into numbered
chunks of at most ``chunk_rows`` documents, each written as a zipped JSON
file with a ``meta`` envelope. A manifest summarizes the files for the
download listing, and a per-partition content fingerprint lets a new export
skip partitions that did not change.

Chunk numbers come from positions within each quarter computed over a range
partitioned sort (no single-task window), so a quarter holding a large share
of all cases is still written by many tasks, each chunk by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.dates import parse_date, quarter_end, quarter_label
from vigil.operators.paging import SortKey, positions_within
from vigil.plans.drug_events import current_documents, with_receive_day
from vigil.session import new_run_dir
from vigil.sources.tables import read_table
from vigil.sources.zipped_json import DOCUMENT_FIELDS, FILE_FIELDS, LISTING, ZippedJson

CATCH_ALL = "all_other"
DEFAULT_START = "2012-01-01"
DEFAULT_END = "2025-01-01"
# Documents per file of the drug event export.
DRUG_EVENT_CHUNK_ROWS = 12000


def quarter_partition(day: Column, start: dt.date, end: dt.date) -> Column:
    """``2014q1`` for a date in ``[start, end)``, else ``all_other`` (also for NULL)."""
    inside = day.isNotNull() & (day >= F.lit(start)) & (day < F.lit(end))
    return F.when(inside, quarter_label(day)).otherwise(F.lit(CATCH_ALL))


def with_partition(cases: DataFrame, date_col: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    return cases.withColumn("partition", quarter_partition(
        F.col(date_col), dt.date.fromisoformat(start), dt.date.fromisoformat(end)))


def chunk_listing(parts: DataFrame, chunk_rows: int, prefix: str) -> DataFrame:
    """The files an export writes, from partition sizes alone.

    Partition ``p`` of ``total`` documents gets ``N = ceil(total / chunk_rows)``
    files ``<prefix>-iiii-of-NNNN.json.zip``; file ``i`` starts after
    ``skip = (i - 1) * chunk_rows`` documents.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be positive")
    totals = parts.groupBy("partition").agg(F.count(F.lit(1)).alias("total"))
    n = F.ceil(F.col("total") / F.lit(chunk_rows)).cast("int")
    files = totals.select("partition", "total", n.alias("n"),
                          F.explode(F.sequence(F.lit(1), n)).alias("i"))
    skip = ((F.col("i") - 1) * F.lit(chunk_rows)).cast("long")
    return files.select(
        "partition",
        F.format_string(f"{prefix}-%04d-of-%04d.json.zip", F.col("i"), F.col("n")).alias("file_name"),
        skip.alias("skip"),
        F.least(F.lit(chunk_rows).cast("long"), F.col("total") - skip).alias("records"),
        F.col("total").cast("long").alias("total"))


def display_name(partition: Column) -> Column:
    """Listing name of a partition: ``2014 Q1``, or ``All other data``."""
    return F.when(partition == CATCH_ALL, F.lit("All other data")).otherwise(
        F.concat(F.substring(partition, 1, 4), F.lit(" Q"), F.substring(partition, 6, 1)))


def manifest(files: DataFrame) -> DataFrame:
    """Files, records and size in MB per partition, from ``(partition, records, bytes)`` rows."""
    g = files.groupBy("partition").agg(F.count(F.lit(1)).cast("int").alias("files"),
                                       F.sum("records").cast("long").alias("records"),
                                       F.sum("bytes").alias("_bytes"))
    return g.select("partition", display_name(F.col("partition")).alias("display_name"), "files",
                    "records", F.round(F.col("_bytes") / (1024 * 1024), 2).alias("size_mb"))


def content_fingerprint(parts: DataFrame, cols: list[str]) -> DataFrame:
    """Per partition: row count and two independent sums of row hashes.

    Sums are taken as decimals, so they never overflow, and they do not
    depend on row order; a changed, added or removed row changes them.
    """
    doc = F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"})
    return parts.groupBy("partition").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64(doc).cast("decimal(38,0)")).alias("_h1"),
        F.sum(F.hash(doc).cast("decimal(38,0)")).alias("_h2"))


def changed_partitions(previous: DataFrame, current: DataFrame, cols: list[str]) -> DataFrame:
    """Partitions whose content differs between two exports (present in either)."""
    a = content_fingerprint(previous, cols).select(
        "partition", F.struct("_n", "_h1", "_h2").alias("_old"))
    b = content_fingerprint(current, cols).select(
        "partition", F.struct("_n", "_h1", "_h2").alias("_new"))
    j = a.join(b, "partition", "full_outer")
    return j.select("partition", (~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"))


# ---------------------------------------------------------------- writing


def write_schema(df: DataFrame, path: str) -> None:
    """Write the table's schema as one JSON document under ``path``."""
    schema = df.sparkSession.createDataFrame([(df.schema.json(),)], "schema string")
    schema.coalesce(1).write.mode("errorifexists").text(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "partition") -> None:
    """Write one folder per partition value, with the schema as JSON alongside."""
    df.write.partitionBy(partition_col).mode("errorifexists").json(f"{path}/data")
    write_schema(df, f"{path}/schema")


def write_chunks(docs: DataFrame, id_col: str, out_dir: str, chunk_rows: int, prefix: str) -> DataFrame:
    """Write each partition of ``docs`` as numbered zipped JSON files under the new folder ``out_dir``.

    ``docs`` has a ``partition`` column. Within a partition documents are
    ordered by ``id_col``; file ``i`` holds positions ``(i-1)*chunk_rows+1``
    onward as one JSON object with ``meta`` and ``results``. Documents become
    JSON text inside the JVM and are compressed as they arrive, so a task
    holds no whole file in memory. The documents' schema is written to
    ``out_dir/schema``. Returns one row per file, with its size in bytes.
    """
    spark = docs.sparkSession
    body = docs.drop("partition")
    write_schema(body, f"{out_dir}/schema")
    rows = docs.select("partition", F.col(id_col).alias("_id"),
                       F.to_json(F.struct(*[F.col(f"`{c}`") for c in body.columns])).alias("document"))
    totals = rows.groupBy("partition").agg(F.count(F.lit(1)).alias("total"))
    number = F.floor((F.col("position") - 1) / chunk_rows)
    skip = number * chunk_rows
    files = positions_within(rows, "partition", [SortKey("_id")]).join(totals, "partition").select(
        "partition", F.format_string(f"{prefix}-%04d-of-%04d.json.zip", number + 1,
                                     F.ceil(F.col("total") / chunk_rows)).alias("file_name"),
        skip.alias("skip"), F.least(F.lit(chunk_rows), F.col("total") - skip).alias("records"), "total", "document", "position")
    spark.dataSource.register(ZippedJson)
    (files.repartition("partition", "file_name").sortWithinPartitions("partition", "file_name", "position")
     .select(*T.StructType.fromDDL(DOCUMENT_FIELDS).names).write.format("zipped_json").mode("append").save(out_dir))
    return spark.read.schema(FILE_FIELDS).json(f"{out_dir}/{LISTING}")


# ---------------------------------------------------------------- jobs


def _partitioned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole current drug reports with their export partition."""
    docs = with_receive_day(current_documents(read_table(spark, base_dir, "drug_event_reports")))
    return with_partition(docs, "receive_day").drop("receive_day")


def quarter_partitioned_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the current drug cases in one folder per quarter; returns each case's partition.

    ``out_dir`` is a new folder, by default one in the shared folder.
    """
    out_dir = out_dir or new_run_dir(spark, "drug-event-quarters")
    docs = _partitioned_documents(spark, base_dir)
    write_partitioned(docs, out_dir)
    return spark.read.schema("safetyreportid string, partition string").json(f"{out_dir}/data")


def chunked_json_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        chunk_rows: int = DRUG_EVENT_CHUNK_ROWS) -> DataFrame:
    """Write the current drug cases as numbered zipped JSON files; returns one row per file.

    ``out_dir`` is a new folder, by default one in the shared folder.
    """
    return _written_files(spark, base_dir, out_dir, chunk_rows).drop("bytes")


def _written_files(spark: SparkSession, base_dir: str, out_dir: str | None, chunk_rows: int) -> DataFrame:
    return write_chunks(_partitioned_documents(spark, base_dir), "safetyreportid",
                        out_dir or new_run_dir(spark, "drug-event-export"), chunk_rows, "drug-event")


def export_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    chunk_rows: int = DRUG_EVENT_CHUNK_ROWS) -> DataFrame:
    """Export the current drug cases; returns the download listing: name, files, records and size per partition."""
    return manifest(_written_files(spark, base_dir, out_dir, chunk_rows))


def changed_partition_detect(spark: SparkSession, base_dir: str,
                             previous_through: str = "2022q4") -> DataFrame:
    """Export partitions changed between drops up to ``previous_through`` and all drops.

    The two row hashes of the fingerprint are functions of a report row, so
    they are computed on every row before the current row is picked; the
    pick then moves two numbers per row instead of whole reports.
    """
    from vigil.plans.drug_events import flagged_documents

    rows = read_table(spark, base_dir, "drug_event_reports")
    cols = rows.columns

    def doc(d: DataFrame) -> Column:
        return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"})

    def fingerprint(raw: DataFrame) -> DataFrame:
        docs = flagged_documents(raw, {"_h1": lambda d: F.xxhash64(doc(d)),
                                       "_h2": lambda d: F.hash(doc(d))}, ties=["_h1", "_h2"])
        docs = with_partition(docs.withColumn("_day", parse_date(F.col("receivedate"), "yyyyMMdd", strip=False)),
                              "_day")
        return docs.groupBy("partition").agg(F.struct(
            F.count(F.lit(1)).alias("_n"),
            F.sum(F.col("_h1").cast("decimal(38,0)")).alias("_h1"),
            F.sum(F.col("_h2").cast("decimal(38,0)")).alias("_h2")).alias("_fp"))

    old = fingerprint(rows.where(F.col("source_quarter") <= previous_through)).withColumnRenamed("_fp", "_old")
    new = fingerprint(rows).withColumnRenamed("_fp", "_new")
    j = old.join(new, "partition", "full_outer")
    return j.select("partition", (~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed"))


def dataset_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest data date per dataset, for the last-updated notice."""
    drugs = read_table(spark, base_dir, "drug_event_reports").agg(
        quarter_end(F.max("source_quarter")).alias("last_updated")).select(
        F.lit("drug_event").alias("dataset"), "last_updated")
    recalls = read_table(spark, base_dir, "enforcement_recalls").agg(
        parse_date(F.max("batch_week"), "yyyy-MM-dd").alias("last_updated")).select(
        F.lit("recall").alias("dataset"), "last_updated")
    stamp = F.regexp_extract(F.col("file_name"), r"(\d{8})", 1)
    devices = read_table(spark, base_dir, "device_event_lines").agg(
        parse_date(F.max(F.when(stamp != "", stamp)), "yyyyMMdd").alias("last_updated")).select(
        F.lit("device_event").alias("dataset"), "last_updated")
    return drugs.unionByName(recalls).unionByName(devices)


# ------------------------------------------------------- reference SQL

def _quarter_sql(day: str) -> str:
    return (f"CASE WHEN {day} >= DATE '2012-01-01' AND {day} < DATE '2025-01-01' "
            f"THEN CAST(year({day}) AS VARCHAR) || 'q' || CAST(quarter({day}) AS VARCHAR) "
            f"ELSE 'all_other' END")


def _sql():
    from vigil.plans.drug_events import CASE_TABLE_SQL, CURRENT_DOCUMENTS_SQL

    quarter = f"SELECT safetyreportid, {_quarter_sql('receivedate')} AS partition FROM ({CASE_TABLE_SQL})"
    listing = f"""
WITH t AS (SELECT partition, count(*) AS total FROM ({quarter}) GROUP BY partition),
f AS (SELECT partition, total, CAST(ceil(total / 12000) AS INTEGER) AS n,
        unnest(range(1, CAST(ceil(total / 12000) AS INTEGER) + 1)) AS i FROM t)
SELECT partition, printf('drug-event-%04d-of-%04d.json.zip', i, n) AS file_name,
  CAST((i - 1) * 12000 AS BIGINT) AS skip, CAST(least(12000, total - (i - 1) * 12000) AS BIGINT) AS records,
  CAST(total AS BIGINT) AS total
FROM f
"""
    day = ("CASE WHEN regexp_full_match(receivedate, '[0-9]{8}') "
           "THEN TRY_CAST(TRY_STRPTIME(receivedate, '%Y%m%d') AS DATE) END")
    old_docs = CURRENT_DOCUMENTS_SQL.replace(
        "FROM drug_event_reports", "FROM drug_event_reports WHERE source_quarter <= '2022q4'")
    changed = f"""
WITH o AS (SELECT {_quarter_sql(day)} AS partition, d AS doc FROM ({old_docs}) d),
n AS (SELECT {_quarter_sql(day)} AS partition, d AS doc FROM ({CURRENT_DOCUMENTS_SQL}) d),
diff AS ((SELECT * FROM o EXCEPT SELECT * FROM n) UNION ALL (SELECT * FROM n EXCEPT SELECT * FROM o)),
p AS (SELECT partition FROM o UNION SELECT partition FROM n)
SELECT partition, partition IN (SELECT partition FROM diff) AS changed FROM p
"""
    freshness = """
SELECT 'drug_event' AS dataset,
  last_day(make_date(CAST(substr(max(source_quarter), 1, 4) AS INTEGER),
                     CAST(substr(max(source_quarter), 6, 1) AS INTEGER) * 3, 1)) AS last_updated
FROM drug_event_reports
UNION ALL SELECT 'recall', TRY_CAST(max(batch_week) AS DATE) FROM enforcement_recalls
UNION ALL SELECT 'device_event',
  TRY_CAST(TRY_STRPTIME(max(nullif(regexp_extract(file_name, '([0-9]{8})', 1), '')), '%Y%m%d') AS DATE)
FROM device_event_lines
"""
    return quarter, listing, changed, freshness


QUARTER_EXPORT_SQL, CHUNK_LISTING_SQL, CHANGED_PARTITIONS_SQL, FRESHNESS_SQL = _sql()
