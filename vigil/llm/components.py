"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node: (``node``, ``component``).

    ``edges`` has two columns of ids; direction, repeats and loops do not matter, and
    edges with a null are ignored. Nodes without an edge to another node are not returned.

    Alternates two steps until every node hangs on its smallest one: connect the larger
    neighbours of each node to its smallest neighbour, then its smaller ones. No step holds
    the neighbours of a node together, so a node of any degree is no burden.
    """
    a, b = edges.columns
    links = staged(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .distinct(), "component-links")
    while not _is_flat(links):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = staged(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "component-least")
        links = staged(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .distinct(), "component-links")
        least = staged(links.groupBy("u").agg(F.min("v").alias("m")), "component-least")
        links = staged(links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least).distinct(), "component-links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _is_flat(links: DataFrame) -> bool:
    """Whether every larger node has one link, to a node that is no larger node itself."""
    roles = (links.select(F.col("u").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down"))
             .union(links.select("v", F.lit(0), F.lit(1))))
    return (roles.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 or (up = 1 and down = 1)").isEmpty())
