"""Count requests and other aggregations over documents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.search import has_value, scalar_leaves

MAX_COUNT_LIMIT = 1000


def _ranked(counts: DataFrame, term: str, limit: int) -> DataFrame:
    order = [F.col("count").desc(), F.col(term).asc()]
    top = counts.orderBy(*order).limit(limit)
    # At most ``limit`` (<= 1,000) rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      F.col(term), F.col("count"))


def count_terms(df: DataFrame, values: Column, limit: int = 100, term: str = "term") -> DataFrame:
    """Documents per value, most frequent first, ties by value (code point).

    ``values`` is an array of the document's values at the counted path. A
    value repeated within one document counts once; NULL and empty values are
    ignored. The count is exact: the group-by combines on the map side, so a
    very common value costs one partial counter per task, not a hot shuffle.
    """
    if limit < 1 or limit > MAX_COUNT_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_COUNT_LIMIT}")
    per_doc = df.select(F.explode(F.array_distinct(
        F.filter(values, lambda v: v.isNotNull() & (v != "")))).alias(term))
    counts = per_doc.groupBy(term).agg(F.count(F.lit(1)).alias("count"))
    return _ranked(counts, term, limit)


def count_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Documents per day as ``(time 'yyyyMMdd', count)``, ascending, no empty days."""
    days = df.select(day.alias("_day")).where(F.col("_day").isNotNull())
    counts = days.groupBy("_day").agg(F.count(F.lit(1)).alias("count"))
    return (counts.orderBy("_day")
            .select(F.date_format("_day", "yyyyMMdd").alias("time"), F.col("count")))


def count_matches(df: DataFrame, predicate: Column, by: str | None = None) -> DataFrame:
    """Exact number of matching documents, overall or per ``by`` value
    (groups with no match are kept with a zero)."""
    agg = F.count_if(predicate).alias("total")
    if by is None:
        return df.agg(agg)
    return df.groupBy(by).agg(agg)


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Floating-point sum per key."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("double")).alias(value))


def collect_by_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                   name: str = "rows") -> DataFrame:
    """Sorted list of row structs per key."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))


def field_coverage(df: DataFrame) -> DataFrame:
    """Documents having a value at every scalar leaf, in one scan.

    All ``count_if`` aggregates run in a single pass over the table; the
    wide result row is then unpivoted to ``(path, documents)``.
    """
    paths = scalar_leaves(df.schema)
    aggs = [F.count_if(has_value(df, p)).alias(f"c{i}") for i, p in enumerate(paths)]
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(p).alias("path"), F.col(f"c{i}").alias("documents"))
        for i, p in enumerate(paths)]))
    return wide.select(stack.alias("s")).select("s.path", "s.documents")


def approx_top_terms(df: DataFrame, values: Column, limit: int = 100,
                     error: float = 0.01, term: str = "term") -> DataFrame:
    """Approximate top values by document count with a bounded error.

    Each task counts its documents' values exactly and keeps only values
    whose count in that task exceeds ``error`` times the task's document
    count; everything smaller is dropped before the shuffle. A value thus
    loses at most ``error`` times the documents of each task, so every
    reported count is at most ``error * documents`` below the true count and
    never above it, and the shuffle carries at most ``1/error`` times the
    average values per document entries per task, whatever the vocabulary.
    """
    if not 0 < error < 1:
        raise ValueError("error must be between 0 and 1")
    docs = df.select(F.array_distinct(F.filter(values, lambda v: v.isNotNull() & (v != "")))
                     .alias("vals"))
    schema = T.StructType([T.StructField(term, T.StringType()), T.StructField("count", T.LongType())])

    def prune(batches):
        import pandas as pd
        parts = []
        n_docs = 0
        for pdf in batches:
            n_docs += len(pdf)
            exploded = pdf["vals"].explode().dropna()
            if len(exploded):
                parts.append(exploded.value_counts())
        if not parts:
            return
        counts = pd.concat(parts).groupby(level=0).sum()
        threshold = math.floor(error * n_docs)
        kept = counts[counts > threshold]
        yield pd.DataFrame({term: kept.index.astype(str), "count": kept.values.astype("int64")})

    partial = docs.mapInPandas(prune, schema)
    counts = partial.groupBy(term).agg(F.sum("count").alias("count"))
    return _ranked(counts, term, limit).select(term, "count")
