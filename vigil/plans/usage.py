"""Service usage from the request log of the public query and download API:
download counts per dataset, a usage report per endpoint, and endpoint
health.

All three are single-pass aggregations. They combine on the map side, so a
client or endpoint that sends a large share of all requests adds one partial
counter per task rather than a hot shuffle partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.tables import read_table

# User agents of crawlers, matched case-insensitively as substrings.
BOT_PATTERNS = ["bot", "spider", "crawler"]

# Query endpoints reported by name in the usage report; any other path is
# counted under "others".
KNOWN_ENDPOINTS = [
    "/drug/event.json", "/drug/label.json", "/drug/ndc.json", "/drug/enforcement.json",
    "/device/event.json", "/device/classification.json", "/device/recall.json",
    "/food/event.json", "/food/enforcement.json",
]

# Health thresholds: more than this many errors is YELLOW, resp. RED.
YELLOW_ERRORS = 1
RED_ERRORS = 3


def is_bot(user_agent: Column, patterns: list[str] = BOT_PATTERNS) -> Column:
    ua = F.lower(user_agent)
    hit = F.lit(False)
    for p in patterns:
        hit = hit | ua.contains(p.lower())
    return F.coalesce(hit, F.lit(False))


def endpoint_of(path: Column) -> Column:
    """The endpoint a request path names: the path without a trailing ``/``."""
    return F.regexp_replace(path, "/$", "")


def download_counts(requests: DataFrame, patterns: list[str] = BOT_PATTERNS) -> DataFrame:
    """Successful non-bot download requests and bytes per dataset."""
    ok = requests.where((F.col("method") == "GET") & F.col("status").between(200, 299)
                        & F.col("path").startswith("/download/") & ~is_bot(F.col("user_agent"), patterns))
    parts = F.split(F.col("path"), "/")
    dataset = F.concat_ws("/", F.get(parts, 2), F.get(parts, 3))
    return (ok.select(dataset.alias("dataset"), "bytes_sent")
            .groupBy("dataset").agg(F.count(F.lit(1)).alias("downloads"),
                                    F.sum("bytes_sent").cast("long").alias("bytes")))


def usage_report(requests: DataFrame, start: dt.date, end: dt.date,
                 known: list[str] = KNOWN_ENDPOINTS) -> DataFrame:
    """Hits per (day, endpoint), per endpoint over the range, and in total.

    One aggregation with grouping sets computes all three levels.
    """
    day = F.to_date("ts")
    # The day range as a half-open range on the timestamp itself, so the
    # filter reaches the Parquet scan (row groups outside it are skipped).
    ts_type = dict(requests.dtypes)["ts"]
    lo = F.lit(dt.datetime.combine(start, dt.time())).cast(ts_type)
    hi = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast(ts_type)
    rows = requests.where((F.col("ts") >= lo) & (F.col("ts") < hi)).select(
        day.alias("day"),
        F.when(F.col("path").isin(*known), F.col("path")).otherwise(F.lit("others")).alias("endpoint"))
    agg = rows.groupingSets([["day", "endpoint"], ["endpoint"], []], "day", "endpoint").agg(
        F.count(F.lit(1)).alias("hits"), F.grouping("endpoint").alias("g"))
    return agg.select("day", F.when(F.col("g") == 1, F.lit("total")).otherwise(F.col("endpoint"))
                      .alias("endpoint"), "hits")


def endpoint_health(requests: DataFrame) -> DataFrame:
    """Requests, mean latency, server errors and a traffic-light status per endpoint."""
    errors = F.count_if(F.col("status").between(500, 599))
    g = requests.groupBy(endpoint_of(F.col("path")).alias("endpoint")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg("latency_ms").alias("mean_latency_ms"),
        errors.alias("errors"))
    status = (F.when(F.col("errors") > RED_ERRORS, "RED")
              .when(F.col("errors") > YELLOW_ERRORS, "YELLOW").otherwise("GREEN"))
    return g.withColumn("status", status)


def download_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful non-bot downloads per dataset."""
    return download_counts(read_table(spark, base_dir, "api_requests"))


def api_usage_report(spark: SparkSession, base_dir: str, start: str = "2023-01-01",
                     end: str = "2023-01-31") -> DataFrame:
    """Usage per known endpoint (others bucketed) over a date range."""
    return usage_report(read_table(spark, base_dir, "api_requests"),
                        dt.date.fromisoformat(start), dt.date.fromisoformat(end))


def dataset_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Health of every endpoint from the request log."""
    return endpoint_health(read_table(spark, base_dir, "api_requests"))


# ------------------------------------------------------- reference SQL

DOWNLOAD_STATS_SQL = """
SELECT split_part(path, '/', 3) || '/' || split_part(path, '/', 4) AS dataset,
  count(*) AS downloads, CAST(sum(bytes_sent) AS BIGINT) AS bytes
FROM api_requests
WHERE method = 'GET' AND status BETWEEN 200 AND 299 AND starts_with(path, '/download/')
  AND NOT coalesce(contains(lower(user_agent), 'bot') OR contains(lower(user_agent), 'spider')
                   OR contains(lower(user_agent), 'crawler'), false)
GROUP BY 1
"""

API_USAGE_SQL = """
WITH r AS (SELECT CAST(ts AS DATE) AS day,
  CASE WHEN path IN ('/drug/event.json', '/drug/label.json', '/drug/ndc.json', '/drug/enforcement.json',
                     '/device/event.json', '/device/classification.json', '/device/recall.json',
                     '/food/event.json', '/food/enforcement.json') THEN path ELSE 'others' END AS endpoint
  FROM api_requests WHERE CAST(ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31')
SELECT day, endpoint, count(*) AS hits FROM r GROUP BY day, endpoint
UNION ALL SELECT NULL, endpoint, count(*) FROM r GROUP BY endpoint
UNION ALL SELECT NULL, 'total', count(*) FROM r
"""

DATASET_STATUS_SQL = """
SELECT regexp_replace(path, '/$', '') AS endpoint, count(*) AS requests, avg(latency_ms) AS mean_latency_ms,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
  CASE WHEN count(*) FILTER (WHERE status BETWEEN 500 AND 599) > 3 THEN 'RED'
       WHEN count(*) FILTER (WHERE status BETWEEN 500 AND 599) > 1 THEN 'YELLOW' ELSE 'GREEN' END AS status
FROM api_requests GROUP BY 1
"""


def downloads_from_logs(cdn: DataFrame, object_store: DataFrame, datasets: DataFrame,
                        cutoff: str | None = None, patterns: list[str] = BOT_PATTERNS) -> DataFrame:
    """Successful non-bot downloads per dataset from both download log kinds.

    Both logs are read as ``date, method, path, status, bytes, user_agent``
    (see :func:`vigil.sources.raw.read_access_logs`). Object store lines
    dated after ``cutoff`` (``yyyy-MM-dd``) are ignored, since the CDN log
    covers that period. ``datasets`` holds ``(dataset, prefix)``: a request
    counts for the dataset whose path prefix (ending in ``/``, prefixes not
    nested in one another) it starts with. Each path yields its own folder
    prefixes, so the match is an equi-join on the prefix.
    """
    store = object_store if cutoff is None else object_store.where(F.col("date") <= cutoff)
    logs = cdn.select("date", "method", "path", "status", "bytes", "user_agent").unionByName(
        store.select("date", "method", "path", "status", "bytes", "user_agent"))
    ok = logs.where((F.col("method") == "GET") & F.col("status").cast("int").between(200, 299)
                    & ~is_bot(F.col("user_agent"), patterns))
    parts = F.split(F.col("path"), "/")
    folders = F.transform(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1))),
                          lambda i: F.concat(F.array_join(F.slice(parts, 1, i + 1), "/"), F.lit("/")))
    candidates = ok.select("bytes", F.explode(folders).alias("prefix"))
    matched = candidates.join(datasets, "prefix")
    return matched.groupBy("dataset").agg(F.count(F.lit(1)).alias("downloads"),
                                          F.sum(F.col("bytes").cast("long")).alias("bytes"))
