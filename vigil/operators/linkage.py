"""Groups of records that share keys, directly or through other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import new_run_dir


def _written(df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def group_by_shared_keys(members: DataFrame) -> DataFrame:
    """``(node, group, group_size)`` for every node of a group of two or more.

    ``members`` has a ``node`` and a ``key`` per row; nodes that share a key are in one
    group, named after its smallest node. Rows with a null, and repeated rows, do not matter.

    Each round, a node takes the smallest name known under any of its keys and then that
    name's own name, so names travel twice as far from round to round. Keys and names are
    reduced by minima, which combine before the shuffle: a key that very many nodes share
    is never held in one place, and pairs of nodes are never formed.
    """
    shared = members.groupBy("key").agg(F.min("node").alias("least")).join(members, "key")
    # A key with one node alone links nothing.
    linking = shared.where("node != least").select("key").distinct()
    links = _written(members.where("node is not null").distinct().join(linking, "key", "left_semi"), "linkage-keys")
    names = _written(links.groupBy("node").agg(F.min("node").alias("group")), "linkage-names")
    while True:
        least = links.join(names, "node").groupBy("key").agg(F.min("group").alias("group"))
        nearer = _written(links.join(least, "key").groupBy("node").agg(F.min("group").alias("group")), "linkage-names")
        further = nearer.select(F.col("node").alias("group"), F.col("group").alias("next"))
        renamed = _written(nearer.join(further, "group").select("node", F.col("next").alias("group")), "linkage-names")
        settled = renamed.join(names.withColumnRenamed("group", "before"), "node").where("group != before").isEmpty()
        names = renamed
        if settled:
            break
    return names.join(names.groupBy("group").agg(F.count("*").alias("group_size")), "group").select("node", "group", "group_size")
