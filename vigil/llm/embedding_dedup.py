"""Near-duplicate embeddings with an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells. Every vector is
stored in the cell of its nearest codewords. A search visits cells from the nearest on, in
the order of the summed distances of both halves, and compares with all vectors there by
exact cosine. How many cells it visits follows from the true neighbours of sampled vectors,
which are compared with all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.llm.staging import staged
from vigil.sources.tables import read_table

SIMILARITY = 0.95
TARGET_RECALL = 0.98
SAMPLE = 8_192       # vectors that the codebooks and the trial use
CELL_VECTORS = 200   # vectors in a cell on average
MOST_CODEWORDS = 512
BLOCK = 2_048        # vectors of a cell that one task compares at once
TRIAL_BLOCK = 1_024  # vectors compared at once with the sampled ones
LEAST_LINKS = 200    # found links that the trial trusts by themselves


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """``size`` cluster centres of ``points``."""
    draw = np.random.default_rng(0)
    centres = points[draw.choice(len(points), size, replace=len(points) < size)]
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None],
                           points[draw.integers(len(points), size=size)])
    return centres


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)


class MultiIndex:
    """Two codebooks, and the number of cells that a search visits: all, until it is set."""

    def __init__(self, sample: np.ndarray, codewords: int):
        self.half = sample.shape[1] // 2
        self.books = [codebook(sample[:, :self.half], codewords), codebook(sample[:, self.half:], codewords)]
        self.codewords, self.visits = codewords, codewords ** 2

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [squared_distances(part, book) for part, book in zip((vectors[:, :self.half], vectors[:, self.half:]), self.books)]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The cell that stores each vector."""
        first, second = (distance.argmin(axis=1) for distance in self.distances(vectors))
        return first * self.codewords + second

    def ranks(self, vectors: np.ndarray, asked: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """How many cells a search from ``vectors[asked]`` visits before each of ``cells``; ``asked`` ascends."""
        each, start = np.unique(asked, return_index=True)
        ranks = np.zeros(len(cells), np.int64)
        for one, two, a, b in zip(*self.distances(vectors[each]), start, np.append(start[1:], len(asked))):
            i, j = np.divmod(cells[a:b], self.codewords)
            nearer = one[i] + two[j] - 1e-9  # so that a cell does not come before itself
            ranks[a:b] = np.searchsorted(np.sort(two), nearer[:, None] - one).sum(axis=1)
        return ranks

    def cells(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest cells of each vector, nearest first."""
        near, best = [], []
        for distance in self.distances(vectors):
            order = np.argsort(distance, axis=1, kind="stable")
            near.append(order)
            best.append(np.take_along_axis(distance, order, axis=1))
        # The n-th nearest cell is among those with (i + 1) * (j + 1) <= n.
        i, j = np.divmod(np.arange(self.codewords ** 2), self.codewords)
        i, j = (x[(i + 1) * (j + 1) <= n] for x in (i, j))
        first = np.argsort(best[0][:, i] + best[1][:, j], axis=1, kind="stable")[:, :n]
        return np.take_along_axis(near[0][:, i] * self.codewords + near[1][:, j], first, axis=1)


def unit_vectors(column: pa.Array | pd.Series) -> np.ndarray:
    """Vectors from little-endian doubles, one row each."""
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``: each usable vector at length 1, as the bytes of its doubles.

    Null, empty and zero vectors and those with null or non-finite parts are left out.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            ids, units = [], []
            for vec_id, vector in zip(batch["vec_id"], batch["embedding"]):
                parts = np.array(vector.values.to_numpy(zero_copy_only=False), np.float64)
                most = np.abs(parts).max(initial=0)
                if most > 0 and np.isfinite(most):
                    parts = parts / most
                    ids.append(vec_id)
                    units.append((parts / np.linalg.norm(parts)).astype("<f8").tobytes())
            yield pa.record_batch({"vec_id": pa.array([i.as_py() for i in ids], batch.schema.field("vec_id").type),
                                   "unit": pa.array(units, pa.binary())})

    whole = vectors.where("embedding is not null and not exists(embedding, x -> x is null or isnan(x))")
    return whole.select("vec_id", "embedding").mapInArrow(run, f"vec_id {kind}, unit binary")


def visits_needed(groups: DataFrame, index: MultiIndex, ids: np.ndarray, sample: np.ndarray,
                  similarity: float, recall: float) -> int:
    """Cells to visit so that searches from the sampled vectors find the share ``recall`` of their links.

    Their links are found by comparison with all vectors. If they are few, the cells must also
    do for made-up neighbours, each on the way from a sampled vector to another.
    """
    shared = groups.sparkSession.sparkContext.broadcast((index, ids, sample))

    def run(batches):
        index, ids, sample = shared.value
        single, n_cells = sample.astype(np.float32), index.codewords ** 2
        for batch in batches:
            for start in range(0, batch.num_rows, TRIAL_BLOCK):
                part = batch.slice(start, TRIAL_BLOCK)
                units = unit_vectors(part["unit"].to_pylist())
                a, b = np.nonzero(single @ units.astype(np.float32).T >= similarity)
                other = ids[a] != part["first"].to_numpy()[b]
                pairs, times = np.unique(a[other] * n_cells + index.home(units)[b[other]], return_counts=True)
                yield pa.record_batch({"rank": index.ranks(sample, *np.divmod(pairs, n_cells)), "n": times})

    # No more rows than cells.
    found = (groups.select("first", "unit").mapInArrow(run, "rank long, n long")
             .groupBy("rank").agg(F.sum("n").alias("n")).toPandas().sort_values("rank"))
    visits, links = 1, found["n"].sum()
    if links:
        visits = 1 + int(found["rank"].iloc[np.searchsorted(found["n"].cumsum(), recall * links)])
    if links < LEAST_LINKS:
        draw = np.random.default_rng(1)
        away = sample[draw.permutation(len(sample))]
        away = away - (away * sample).sum(axis=1)[:, None] * sample
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
        cosine = draw.uniform(similarity, 1, len(sample))[:, None]
        home = index.home(sample * cosine + away * np.sqrt(1 - cosine ** 2))
        visits = max(visits, 1 + int(np.quantile(index.ranks(sample, np.arange(len(sample)), home), recall)))
    return visits


def _compare(similarity: float):
    """Links of one block: the number of links of each vector; and edges that connect all linked ones.

    ``cells`` has the own cell of a vector that asks, and all cells that a stored one visits. If
    these lack the cell of the asking vector, the link is found here alone and counts for both.
    """

    def run(block: pa.Table) -> pa.Table:
        asked = block["asked"].to_numpy()
        ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
        units = unit_vectors(block["unit"].to_pylist())
        left, right = np.flatnonzero(asked), np.flatnonzero(~asked)
        a, b = np.nonzero(units[left] @ units[right].T >= similarity)
        other = ids[left[a]] != ids[right[b]]
        a, b = a[other], b[other]
        cells = block["cells"].combine_chunks()
        homes, home = np.unique(cells.take(pa.array(left)).flatten().to_numpy(), return_inverse=True)
        visited = cells.take(pa.array(right)).flatten().to_numpy()
        place = np.minimum(np.searchsorted(homes, visited), len(homes) - 1)
        known = np.flatnonzero(homes[place] == visited) if len(homes) else np.empty(0, np.int64)
        mutual = np.zeros((len(right), len(homes)), bool)
        mutual[known // max(1, len(visited) // max(1, len(right))), place[known]] = True
        once = ~mutual[b, home[a]]
        n = np.zeros(len(ids), np.int64)
        n[left] = np.bincount(a, copies[right[b]], len(left))
        n[right] = np.bincount(b[once], copies[left[a[once]]], len(right))
        nodes, place = np.unique(np.concatenate([ids[left[a]], ids[right[b]]]), return_inverse=True)
        a, b = place[:len(a)], place[len(a):]
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
        linked = n > 0
        return pa.table({"vec_id": np.concatenate([ids[linked], nodes]),
                         "other": np.concatenate([ids[linked], nodes[label]]),
                         "n": np.concatenate([n[linked], np.zeros(len(nodes), np.int64)])})

    return run


def link_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """Link all vectors whose cosine is at least ``similarity``; one row per vector.

    ``vectors`` has a whole number ``vec_id`` and an array ``embedding`` of one length.
    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept``. Vectors that are null, zero or hold null
    or non-finite parts link with nothing. Equal vectors are searched once and counted as
    often as they occur.
    """
    units = staged(usable_vectors(vectors), "unit-vectors")
    groups = staged(units.groupBy("unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")),
                    "vector-groups")
    total = groups.count()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    if not total:
        return alone
    drawn = groups.orderBy(F.xxhash64("first")).limit(SAMPLE).toPandas()
    sample = unit_vectors(drawn["unit"])
    codewords = int(min(MOST_CODEWORDS, max(1, (total / CELL_VECTORS) ** 0.5)))
    built = MultiIndex(sample, codewords)
    if codewords > 1:
        built.visits = visits_needed(groups, built, drawn["first"].to_numpy(), sample, similarity, recall)
    index = vectors.sparkSession.sparkContext.broadcast(built)

    def visit(batches):
        for batch in batches:
            if len(batch):
                cells = index.value.cells(unit_vectors(batch["unit"].to_pylist()), index.value.visits)
                yield batch.append_column("cells", pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32())))

    placed = staged(groups.select(F.col("first").alias("vec_id"), "copies", "unit")
                    .mapInArrow(visit, "vec_id long, copies long, unit binary, cells array<int>"), "vector-cells")
    # A cell of any size is compared in blocks: each part of its vectors with each part of those that ask.
    stored = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    asking = (placed.select(F.explode("cells").alias("cell")).groupBy("cell")
              .agg(F.ceil(F.count("*") / BLOCK).alias("askers")))
    sizes = staged(stored.join(asking, "cell"), "cell-sizes")
    part = F.abs(F.xxhash64("vec_id"))
    columns = ["cell", "part", "asker", "asked", "vec_id", "copies", "unit", "cells"]
    base = (placed.withColumn("cell", F.col("cells")[0]).join(sizes, "cell")
            .withColumn("part", part % F.col("parts")).withColumn("asked", F.lit(False))
            .withColumn("asker", F.explode(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1))).select(columns))
    ask = (placed.withColumn("cell", F.explode("cells")).join(sizes, "cell")
           .withColumn("asker", part % F.col("askers")).withColumn("asked", F.lit(True))
           .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .withColumn("cells", F.slice("cells", 1, 1)).select(columns))
    links = staged(base.union(ask).groupBy("cell", "part", "asker")
                   .applyInArrow(_compare(similarity), "vec_id long, other long, n long"), "vector-links")
    reach = connected_components(links.select("vec_id", "other"))
    counts = links.groupBy("vec_id").agg(F.sum("n").alias("n"))
    found = staged(groups.join(counts, F.col("first") == counts["vec_id"], "left").drop("vec_id")
                   .join(reach, F.col("first") == F.col("node"), "left")
                   .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("component", "first").alias("component_id")), "vector-results")
    results = staged(units.join(found, "unit").select("vec_id", "n_links", "component_id"), "vector-rows")
    return (vectors.select("vec_id").join(results, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all stored embeddings with a cosine of 0.95 or more, whatever their labels."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
