"""Bloom filters as DataFrames: bitmaps in blocks, built by aggregation and broadcast to test rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 2
BITS_PER_ROW = 16
MAX_BITS = 1 << 30  # for each hash; bounds a filter to 256 MB


def filter_size(n_rows: int) -> int:
    """Bits for each hash: a power of two, about ``BITS_PER_ROW`` a row up to ``MAX_BITS``.

    A filter that is too small for its input lets more rows pass, and never loses one.
    """
    return min(MAX_BITS, 1 << max(15, (BITS_PER_ROW * n_rows - 1).bit_length()))


def _bits(value: Column, size: int) -> list[Column]:
    """Bit positions of a value, each hash in a range of its own."""
    key = F.xxhash64(value)
    return [F.shiftrightunsigned(key, 32 * i).bitwiseAND(F.lit(size - 1)) + F.lit(i * size) for i in range(HASHES)]


def filter_of(rows: DataFrame, value: Column, size: int, least: int = 1) -> DataFrame:
    """Filter (``block``, ``bits``) of the bits that at least ``least`` rows set."""
    return (rows.select(F.explode(F.array(*_bits(value, size))).alias("bit"))
            .groupBy("bit").count().where(F.col("count") >= least)
            .groupBy(F.expr("bitmap_bucket_number(bit)").alias("block"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit))").alias("bits")))


def flag(rows: DataFrame, value: Column, blocks: DataFrame, size: int, name: str) -> DataFrame:
    """Add the boolean ``name``: whether all bits of ``value`` are set in the filter."""
    columns = rows.columns
    for i, bit in enumerate(_bits(value, size)):
        side = blocks.select(F.col("block").alias(f"_block{i}"), F.col("bits").alias(f"_bits{i}"))
        # At most HASHES * MAX_BITS / 8 bytes, whatever the input.
        rows = (rows.withColumn(f"_bit{i}", bit)
                .join(F.broadcast(side), F.expr(f"bitmap_bucket_number(_bit{i}) = _block{i}"), "left")
                .withColumn(f"_at{i}", F.expr(f"cast(bitmap_bit_position(_bit{i}) as int)"))
                .withColumn(f"_byte{i}", F.expr(f"cast(conv(hex(substring(_bits{i}, _at{i} div 8 + 1, 1)), 16, 10) as int)"))
                .withColumn(f"_set{i}", F.expr(f"coalesce(shiftright(_byte{i}, _at{i} % 8) & 1 = 1, false)"))
                .select(*columns, *(f"_set{j}" for j in range(i + 1))))
    every = F.lit(True)
    for i in range(HASHES):
        every = every & F.col(f"_set{i}")
    return rows.select(*columns, every.alias(name))
