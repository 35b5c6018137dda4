"""Tables that take batches of documents by key and rewrite only what changed.

Documents lie in buckets by the hash of their key, one folder each. A batch is compared
with the stored documents by a checksum of their whole content; only the buckets that get
a new or changed document are written again, all others keep their files. At any size a
batch costs one comparison by key and the buckets it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import new_run_dir

BUCKETS = 64


def checksum(cols: Sequence[str]) -> Column:
    """SHA-1 over the JSON form of the given columns, NULL fields included."""
    doc = F.struct(*[F.col(f"`{c}`") for c in cols])
    return F.sha1(F.to_json(doc, {"ignoreNullFields": "false"}))


class KeyedTable:
    """Documents under ``root``, one per value of ``key``, which is never null.

    ``buckets`` counts when the table is made; choose it so that a bucket is a good file.
    A batch that was interrupted can simply be applied again.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    def read(self) -> DataFrame | None:
        """All documents; None before the first batch."""
        stored = self._stored()
        return None if stored is None else stored.drop("_bucket")

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/data")
        except AnalysisException:
            return None

    def _n_buckets(self) -> int:
        """Number of buckets that the table was made with; notes it before the first batch."""
        layout = f"{self.root}/layout"
        try:
            return int(self.spark.read.text(layout).first()[0])
        except AnalysisException:
            self.spark.createDataFrame([(str(self.buckets),)], "value string").coalesce(1).write.text(layout)
            return self.buckets

    def upsert(self, docs: DataFrame) -> DataFrame:
        """Insert new documents and replace changed ones; stored ones that ``docs`` lacks stay.

        ``docs`` has one row per key and always the same columns. Returns each key with its
        ``action``: ``insert``, ``update`` or ``unchanged``.
        """
        cols, key = docs.columns, F.col(f"`{self.key}`")
        bucket = F.pmod(F.xxhash64(key), F.lit(self._n_buckets())).cast("int")
        batch = docs.select(key.alias("_key"), bucket.alias("_bucket"), F.struct("*").alias("doc"), checksum(cols).alias("new"))
        stored = self._stored()
        if stored is None:
            compared = batch.withColumn("action", F.lit("insert"))
        else:
            if sorted(stored.columns) != sorted([*cols, "_bucket"]):
                raise ValueError("the documents have other columns than the table")
            known = stored.select(key.alias("_key"), "_bucket", checksum(cols).alias("old"))
            compared = batch.join(known, ["_key", "_bucket"], "left").withColumn(
                "action", F.when(F.col("old").isNull(), "insert").when(F.col("old") == F.col("new"), "unchanged").otherwise("update"))
        # Equal documents are not written again, here neither.
        run = new_run_dir(self.spark, "upsert")
        compared.select("_key", "_bucket", "action", F.when(F.col("action") != "unchanged", F.col("doc")).alias("doc")).write.parquet(run)
        compared = self.spark.read.parquet(run)
        changed = compared.where("action != 'unchanged'")
        touched = [r[0] for r in changed.select("_bucket").distinct().collect()]  # at most one row per bucket
        if touched:
            rows = changed.select("doc.*", "_bucket")
            if stored is not None:
                rows = rows.unionByName(stored.where(F.col("_bucket").isin(touched))
                                        .join(changed.select(F.col("_key").alias(self.key)), self.key, "left_anti"))
            (rows.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("_bucket").parquet(f"{self.root}/data"))
        return compared.select(F.col("_key").alias(self.key), "action")


def upsert_into(spark: SparkSession, docs: DataFrame, key: str, root: str) -> DataFrame:
    """Upsert ``docs`` into the table under ``root``; returns the number of documents per action."""
    return KeyedTable(spark, root, key).upsert(docs).groupBy("action").count()
