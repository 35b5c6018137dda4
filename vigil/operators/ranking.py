"""Picking current rows: latest version per key, de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Uses ``max_by`` in a grouped aggregation rather than a ranking window:
    the aggregate combines partially on the map side, so a key holding a
    large share of all rows is reduced before the shuffle instead of landing
    whole in one task. Exact copies collapse naturally; remaining ties pick
    one of the tied rows.
    """
    cols = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), ordering).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.`{c}`").alias(c) for c in cols])


def deduplicate(df: DataFrame, keys: Sequence[str] | None = None,
                order: Sequence[Column] | None = None) -> DataFrame:
    """Remove identical rows, or keep one row per key by ``order``."""
    if not keys:
        return df.distinct()
    return latest_by(df, keys, order or [F.lit(0)])


def merge_deltas(base: DataFrame, adds: DataFrame, changes: DataFrame, keys: Sequence[str],
                 inherit: Sequence[str] = ()) -> DataFrame:
    """Next base table: a change beats an add, which beats the base row.

    There are no deletes: keys only in the base survive. A column in
    ``inherit`` that is NULL or blank in the winning row takes the value of
    the key's base row (a change file that leaves the narrative empty keeps
    the base narrative). One aggregation picks the winner and the base value
    together, so every input row shuffles once by key.
    """
    tagged = (base.withColumn("_rank", F.lit(0))
              .unionByName(adds.withColumn("_rank", F.lit(1)))
              .unionByName(changes.withColumn("_rank", F.lit(2))))
    cols = [c for c in tagged.columns if c not in keys and c != "_rank"]
    aggs = [F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]), F.col("_rank")).alias("_row")]
    for c in inherit:
        aggs.append(F.max(F.when(F.col("_rank") == 0, F.col(c))).alias(f"_base_{c}"))
    g = tagged.groupBy(*keys).agg(*aggs)
    out = []
    for c in cols:
        v = F.col(f"_row.`{c}`")
        if c in inherit:
            blank = v.isNull() | (F.trim(v.cast("string")) == "")
            v = F.when(blank, F.coalesce(F.col(f"_base_{c}"), v)).otherwise(v)
        out.append(v.alias(c))
    return g.select(*keys, *out)
