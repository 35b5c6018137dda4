"""Exact duplicate texts by two-pass Bloom filtering.

The first pass counts, per bit of a Bloom filter, how many documents set it.
The bits set at least twice form a compact bitmap. The second pass tests every
document against it: if one of its bits was set only once, its text occurs
nowhere else and the row passes straight through. Only the remaining rows, the
possible repeats, are shuffled and compared exactly by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bloom import filter_of, filter_size, flag
from vigil.llm.staging import staged
from vigil.sources.tables import read_table

def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents with identical texts; one row per document.

    ``docs`` has ``doc_id`` and ``text`` (null counts as empty; other columns are
    ignored). Returns ``doc_id``, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and ``text_sha256``. An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = filter_size(docs.count())
    repeats = staged(filter_of(texts, F.col("text"), size, least=2), "repeated-bits")
    hashed = staged(flag(texts, F.col("text"), repeats, size, "repeat")
                    .select("doc_id", F.sha2("text", 256).alias("text_sha256"), "repeat"), "text-hashes")
    groups = staged(hashed.where("repeat").groupBy("text_sha256")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                    "text-groups")
    single = hashed.where("not repeat").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    shared = hashed.where("repeat").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", "text_sha256")
    return single.union(shared).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of identical texts, the one with the largest id.

    All columns of ``docs`` stay. Rows whose text surely occurs once are not
    shuffled; of the possible repeats, the dropped ones leave by a semi join. A row
    that is repeated whole, id included, stays once.
    """
    size = filter_size(docs.count())
    text = F.coalesce("text", F.lit(""))
    repeats = staged(filter_of(docs, text, size, least=2), "repeated-bits")
    marked = flag(docs, text, repeats, size, "_repeat")
    hashed = staged(marked.where("_repeat").select("doc_id", F.sha2(text, 256).alias("_sha")), "repeat-hashes")
    keep = staged(hashed.groupBy("_sha").agg(F.max("doc_id").alias("doc_id")), "kept-repeats")
    once = marked.where("not _repeat").select(docs.columns)
    kept = marked.where("_repeat").withColumn("_sha", F.sha2(text, 256)).join(keep, ["_sha", "doc_id"], "left_semi")
    return once.union(kept.dropDuplicates(["_sha"]).select(docs.columns))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all stored documents by identical text and mark the one of each group that stays."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
