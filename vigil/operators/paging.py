"""Sorting, skip/limit pages, cursor pages and whole-table traversal.

Pages are small (a page holds at most 1,000 documents and may start at most
25,000 in), so a page is planned as a top-k (``TakeOrderedAndProject``)
instead of a full sort. Positions over a whole table come from a range
partitioned sort plus per-partition row counts, never from a window without
a partition key, so the work stays spread over all executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import shared_dir

MAX_LIMIT = 1000
MAX_SKIP = 25000


@dataclass(frozen=True)
class SortKey:
    """One sort key: a column name and its direction. Missing values go last.

    With ``over_elements`` the column is an array and sorts by its smallest
    element ascending or its largest element descending; an empty or NULL
    array counts as missing.
    """
    column: str
    descending: bool = False
    over_elements: bool = False

    def value(self) -> Column:
        c = F.col(self.column)
        if self.over_elements:
            return F.array_max(c) if self.descending else F.array_min(c)
        return c

    def expr(self) -> Column:
        v = self.value()
        return v.desc_nulls_last() if self.descending else v.asc_nulls_last()


def sort_exprs(keys: Sequence[SortKey], id_col: str) -> list[Column]:
    """Sort expressions, always finishing with the id so the order is total."""
    out = [k.expr() for k in keys if k.column != id_col]
    out.append(F.col(id_col).asc_nulls_last())
    return out


def check_page(skip: int, limit: int) -> None:
    if limit < 0 or limit > MAX_LIMIT:
        raise ValueError(f"limit must be between 0 and {MAX_LIMIT}")
    if skip < 0 or skip > MAX_SKIP:
        raise ValueError(f"skip must be between 0 and {MAX_SKIP}")


def _number(rows: DataFrame, order: list[Column], first: int) -> DataFrame:
    # ``rows`` is a top-k result of at most skip+limit rows, so numbering it
    # in one partition is bounded by the page window, not by the data.
    w = Window.orderBy(*order)
    return rows.withColumn("position", (F.row_number().over(w) + (first - 1)).cast("long"))


def page(df: DataFrame, keys: Sequence[SortKey], id_col: str, skip: int = 0,
         limit: int = 1) -> DataFrame:
    """Rows ``skip+1 .. skip+limit`` of the sorted table, with ``position``."""
    check_page(skip, limit)
    order = sort_exprs(keys, id_col)
    if limit == 0:
        return _number(df.limit(0), order, 1)
    top = df.orderBy(*order).limit(skip + limit)
    numbered = _number(top, order, 1)
    return numbered.where(F.col("position") > skip)


def _after(keys: Sequence[SortKey], id_col: str, cursor: Sequence) -> Column:
    """Rows strictly after a cursor tuple (one value per sort key, id last)."""
    full = [k for k in keys if k.column != id_col] + [SortKey(id_col)]
    if len(cursor) != len(full):
        raise ValueError("cursor must give one value per sort key, id last")
    return _strictly_after(full, cursor)


def page_after(df: DataFrame, keys: Sequence[SortKey], id_col: str, cursor: Sequence | None,
               limit: int) -> DataFrame:
    """The ``limit`` rows strictly after ``cursor`` (``None`` = from the start),
    with ``position`` (1-based within the page) and ``next_cursor``: the id of
    the last row when the page is full, else NULL."""
    check_page(0, limit)
    order = sort_exprs(keys, id_col)
    rows = df if cursor is None else df.where(_after(keys, id_col, cursor))
    top = _number(rows.orderBy(*order).limit(limit), order, 1)
    n = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    last_id = F.max_by(F.col(id_col), F.col("position")).over(Window.partitionBy(F.lit(1)))
    return top.withColumn("next_cursor", F.when(n == limit, last_id))


def _strictly_after(keys: Sequence[SortKey], values: Sequence) -> Column:
    """Null-aware lexicographic "row comes strictly after ``values``" for a
    full sort order. Missing values sort after all values in both
    directions, matching ``asc_nulls_last`` / ``desc_nulls_last``."""
    cond = F.lit(False)
    eq = F.lit(True)
    for key, value in zip(keys, values):
        c = key.value()
        if value is None:
            # A missing value ties only with missing values; no present
            # value comes after it.
            beyond = F.lit(False)
            same = c.isNull()
        else:
            v = F.lit(value)
            beyond = c.isNull() | ((c < v) if key.descending else (c > v))
            same = c.isNotNull() & (c == v)
        cond = cond | (eq & beyond)
        eq = eq & same
    return cond


def number_rows(df: DataFrame, keys: Sequence[SortKey], group_col: str | None = None,
                partitions: int | None = None) -> DataFrame:
    """Add the 1-based ``position`` of every row in the total order ``keys``
    (which must end with a unique id), overall or within ``group_col``.

    The rows are range partitioned, sorted within each partition and checkpointed
    once in the shared folder, which fixes their places. A position is the place in
    the partition plus the row counts of the partitions before it.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order = [k.expr() for k in ([SortKey(group_col), *keys] if group_col else keys)]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint().select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_place"))
    # One row per partition.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    out = placed.join(offsets, "_part").withColumn("position", F.col("_offset") + F.col("_place") + 1)
    if group_col:
        first = out.groupBy(F.col(group_col).alias("_group")).agg(F.min("position").alias("_first"))
        out = (out.join(first, F.col(group_col).eqNullSafe(F.col("_group")))
               .withColumn("position", F.col("position") - F.col("_first") + 1).drop("_group", "_first"))
    return out.drop("_part", "_place", "_offset")


def with_positions(df: DataFrame, keys: Sequence[SortKey], id_col: str,
                   partitions: int | None = None) -> DataFrame:
    """Add the 1-based ``position`` of every row in the order ``keys`` then id."""
    full = [k for k in keys if k.column != id_col] + [SortKey(id_col)]
    return number_rows(df, full, None, partitions)


def attach_total(rows: DataFrame, source: DataFrame, name: str = "total") -> DataFrame:
    """Put the exact row count of ``source`` on every row of ``rows``.

    The count is a scalar subquery: one partial count per task, combined into
    a single value, with no join.
    """
    return rows.withColumn(name, source.select(F.count(F.lit(1))).scalar())


def traverse_pages(df: DataFrame, keys: Sequence[SortKey], id_col: str,
                   page_size: int = MAX_LIMIT) -> DataFrame:
    """Every row once with its cursor ``page`` (1-based) and ``position``.

    Equal to chaining :func:`page_after` from the start until a short page:
    page ``p`` holds positions ``(p-1)*page_size+1 .. p*page_size``.
    """
    check_page(0, page_size)
    if page_size == 0:
        raise ValueError("page_size must be positive")
    pos = with_positions(df, keys, id_col)
    return pos.withColumn("page", (F.floor((F.col("position") - 1) / page_size) + 1).cast("int"))


def positions_within(df: DataFrame, group_col: str, keys: Sequence[SortKey],
                     partitions: int | None = None) -> DataFrame:
    """Add the 1-based ``position`` of every row within its group, in ``keys``
    (ending with a unique id); see :func:`number_rows`."""
    return number_rows(df, keys, group_col, partitions)
