"""Even shards by extendible hashing.

A directory maps prefixes of a hash to shards. It starts with one shard; a
shard above its byte limit splits on the next bit of the hash, and only such
shards do, until each fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.staging import staged
from vigil.sources.tables import read_table

SHARD_BYTES = 64 << 20
BITS_PER_ROUND = 12
HASH_BITS = 60


def _prefix(depth: int | Column) -> Column:
    """The first ``depth`` bits of the 60-bit hash, as text of 0 and 1."""
    return F.substring("_hash", F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def _hash(key: Column) -> Column:
    return F.substring(F.lpad(F.bin(F.xxhash64(key)), 64, "0"), 1, HASH_BITS)


def shard_directory(rows: DataFrame, limit: int) -> DataFrame:
    """Shards as (``shard``, ``depth``, ``shard_bytes``, ``shard_rows``).

    ``rows`` has ``_hash`` and ``_bytes``. Each round looks ``BITS_PER_ROUND`` bits
    further, at the rows of oversized shards only, which are first summed by
    prefix; the work on the sums does not depend on the number of rows.
    """
    done, open_shards, depth = None, None, 0
    while True:
        below = min(depth + BITS_PER_ROUND, HASH_BITS)
        part = rows if open_shards is None else rows.withColumn("shard", _prefix(depth)).join(
            open_shards.select("shard"), "shard", "left_semi")
        sums = staged(part.groupBy(_prefix(below).alias("prefix")).agg(
            F.sum("_bytes").alias("b"), F.count("*").alias("n")), "shard-prefixes")
        levels = (sums.select("b", "n", "prefix", F.explode(F.sequence(F.lit(depth), F.lit(below))).alias("depth"))
                  .groupBy("depth", F.substring("prefix", F.lit(1), F.col("depth")).alias("shard"))
                  .agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows")))
        # A bucket is a shard if it fits and the bucket above it does not.
        large = levels.where((F.col("shard_bytes") > limit) & (F.col("shard_rows") > 1))
        fits = levels.where((F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1))
        parents = large.select((F.col("depth") + 1).alias("depth"), F.col("shard").alias("_above"))
        leaves = fits.withColumn("_above", F.expr("substring(shard, 1, depth - 1)")).join(
            parents, ["depth", "_above"], "left_semi").drop("_above")
        if depth == 0:
            leaves = leaves.unionByName(fits.where("depth = 0"))
        at_end = large.where(F.col("depth") == below)
        if below == HASH_BITS:  # rows with one hash cannot be told apart by more bits
            leaves = leaves.unionByName(at_end)
        leaves = staged(leaves.select("shard", "depth", "shard_bytes", "shard_rows"), "shards")
        done = leaves if done is None else done.union(leaves)
        open_shards = staged(at_end.select("shard"), "open-shards")
        if below == HASH_BITS or open_shards.isEmpty():
            return done
        depth = below


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, key: str = "doc_id") -> DataFrame:
    """Assign every row to a shard of at most ``limit`` bytes of text.

    Returns ``key``, ``text_bytes``, ``shard`` (its hash prefix; empty if one shard
    holds all), ``depth``, ``shard_bytes`` and ``shard_rows``. Null texts count as
    empty. A row longer than the limit gets a shard of its own; rows that repeat
    one key share a hash and so a shard, which may then exceed the limit.
    """
    rows = staged(docs.select(key, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes"),
                              _hash(F.col(key)).alias("_hash")), "shard-input")
    directory = staged(shard_directory(rows, limit), "shard-directory")
    depths = sorted(r[0] for r in directory.select("depth").distinct().collect())  # at most 61
    # A row matches the directory at exactly one of its prefixes.
    prefixes = F.array(*(_prefix(depth) for depth in depths or [0]))
    return (rows.withColumn("shard", F.explode(prefixes)).join(directory, "shard")
            .select(key, F.col("_bytes").alias("text_bytes"), "shard", "depth", "shard_bytes", "shard_rows"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` to ``path``, one folder per shard, each written by one task."""
    shards = assign_shards(docs, limit).select("doc_id", F.concat(F.lit("s"), "shard").alias("shard"))
    (docs.join(shards, "doc_id").repartition("shard")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign all stored documents to shards of at most 64 MB of text."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
