"""Key resolution, backfill and lookups with a fallback.

No join here or elsewhere has a size hint: Spark broadcasts a side whose bytes are below
``spark.sql.autoBroadcastJoinThreshold``, also once it has seen them at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_keys(df: DataFrame, crosswalk: DataFrame, key: str, target: str,
                 keep_unmatched: bool = True) -> DataFrame:
    """Replace ``key`` by the crosswalk's ``target`` for it.

    With ``keep_unmatched`` an unmatched row keeps its own key (report id ->
    case number, falling back to the id); without, it is dropped (label id ->
    set id). The crosswalk is reduced to one row per key first, so no row is
    duplicated.
    """
    one = crosswalk.groupBy(key).agg(F.min(target).alias("_target"))
    how = "left" if keep_unmatched else "inner"
    joined = df.join(one, key, how)
    resolved = F.coalesce(F.col("_target"), F.col(key)) if keep_unmatched else F.col("_target")
    return joined.withColumn(key, resolved).drop("_target")


def backfill_fields(df: DataFrame, legacy: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Fill NULL (or empty array) fields of ``df`` from a legacy table by key;
    values already present win. The legacy table is reduced to one row per key."""
    one = legacy.groupBy(key).agg(*[F.first(f, ignorenulls=True).alias(f"_legacy_{f}") for f in fields])
    joined = df.join(one, key, "left")
    for f in fields:
        cur = F.col(f)
        old = F.col(f"_legacy_{f}")
        dtype = dict(joined.dtypes)[f]
        empty = cur.isNull() | (F.size(cur) == 0) if dtype.startswith("array") else cur.isNull()
        joined = joined.withColumn(f, F.when(empty, F.coalesce(old, cur)).otherwise(cur))
    return joined.drop(*[f"_legacy_{f}" for f in fields])


def lookup_with_fallback(df: DataFrame, id_col: str, names_col: str, primary: DataFrame,
                         fallback: DataFrame, sep: str = ";") -> DataFrame:
    """Match each ``sep``-separated name by lower-cased name to ``primary``
    ``(name, value)``, else to ``fallback`` ``(name, value)``; regroup the
    distinct matched values per row id as ``matches``.

    Both lookups are reduced to one row per lower-cased name before the
    joins.
    """
    names = df.select(id_col, F.explode(F.split(F.col(names_col), sep)).alias("_n")).select(
        id_col, F.lower(F.trim("_n")).alias("_key")).where(F.col("_key") != "")

    def table(t: DataFrame, tag: str) -> DataFrame:
        return t.select(F.lower(F.trim("name")).alias("_key"), F.col("value")).groupBy("_key").agg(
            F.min("value").alias(tag))

    m = names.join(table(primary, "_p"), "_key", "left").join(table(fallback, "_f"), "_key", "left")
    per = m.groupBy(id_col).agg(F.array_sort(F.array_distinct(F.collect_list(F.coalesce("_p", "_f"))))
                                .alias("matches"))
    return df.join(per, id_col, "left").withColumn(
        "matches", F.coalesce("matches", F.array().cast("array<string>")))
