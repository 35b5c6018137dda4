"""Exact ranked search of words by ball trees over sparse document vectors.

A document's score for a query is the inner product of the query's word weights with the
document's saturated word frequencies, all whole numbers. Documents are read in blocks, and
each block becomes a tree of balls: a centre and a radius around the documents below. By
the inequality of Cauchy and Schwarz, centre and radius bound the score of every document
in a ball. Balls are opened from the highest bound down, until none can hold a document
that belongs to the best; the documents of opened leaves are scored exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.staging import staged
from vigil.llm.words import small_batches, terms_of
from vigil.sources.tables import read_table

BEST = 10
QUERY_BYTES = 1 << 17  # queries searched at once
TREE, LEAF = 1024, 32  # documents
SLACK = 1e-9  # more than the rounding of a sum of a million products
LAST_ID = 2**63 - 1  # sorts documents without an id behind all others


class Queries(NamedTuple):
    """A block of queries: ``times[i, t]`` is how often query ``ids[i]`` has the term with hash ``terms[t]``."""

    ids: list
    terms: np.ndarray
    times: np.ndarray


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """All queries that have a term, in blocks of about ``QUERY_BYTES``."""
    ids, texts, size = [], [], 0
    for query, text in queries.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(query)
        texts.append(text)
        size += len(text.encode())
        if size >= QUERY_BYTES:
            yield _block(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _block(ids, texts)


def _block(ids: list, texts: list[str]) -> Queries:
    slices = [(words.keys, words.texts() + words.first) for words in terms_of(pa.array(texts, pa.string()))]
    keys, owner = (np.concatenate(column) for column in zip(*slices))
    terms, each = np.unique(keys, return_inverse=True)
    times = np.zeros((len(ids), len(terms)), np.int64)
    np.add.at(times, (owner, each), 1)
    return Queries(ids, terms, times)


def count_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Length of each document in terms and how often it has each of ``terms``: (``doc_id``, ``n``, ``term``, ``tf``)."""

    def run(batches):
        for batch in small_batches(batches):
            for words in terms_of(batch["text"]):
                place = np.minimum(np.searchsorted(terms, words.keys), len(terms) - 1)
                known = terms[place] == words.keys
                held, tf = np.unique((words.texts() * len(terms) + place)[known], return_counts=True)
                bounds = pa.array(np.searchsorted(held, np.arange(words.last - words.first + 1) * len(terms)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(words.first, words.last - words.first),
                    "n": pa.array(np.diff(words.bounds), pa.int64()),
                    "term": pa.ListArray.from_arrays(bounds, pa.array(held % len(terms), pa.int32())),
                    "tf": pa.ListArray.from_arrays(bounds, pa.array(tf, pa.int64()))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, term array<int>, tf array<long>")


class BallTree:
    """Documents as rows of sparse vectors, ordered so that each ball holds a run of them.

    ``weights`` scale the space: bounds are tightest if every term counts by its weight.
    """

    def __init__(self, ids: np.ndarray, counts: np.ndarray, term: np.ndarray, value: np.ndarray, weights: np.ndarray):
        self.weights = np.sqrt(weights)
        self.n_terms = len(weights)
        self.ids, self.counts, self.term, self.value = ids, counts, term, value
        self.scaled = value * self.weights[term]
        self.spans, self.children = [], []
        self._order(self._split(np.arange(len(ids))))
        self._measure()

    def _split(self, rows: np.ndarray) -> np.ndarray:
        """Rows in the order of the tree; notes the span of every ball and its two halves."""
        ball, start = len(self.spans), self.placed if self.spans else 0
        self.spans.append((start, start + len(rows)))
        self.children.append(None)
        if len(rows) <= LEAF:
            self.placed = start + len(rows)
            return rows
        # Halve by nearness to two documents that lie far apart.
        away = self._distance(rows, rows[0])
        one = rows[np.argmax(away)]
        from_one = self._distance(rows, one)
        other = rows[np.argmax(from_one)]
        order = np.argsort(from_one - self._distance(rows, other), kind="stable")
        half = len(rows) // 2
        self.placed = start
        left = len(self.spans)
        near = self._split(rows[order[:half]])
        right = len(self.spans)
        far = self._split(rows[order[half:]])
        self.children[ball] = (left, right)
        return np.concatenate([near, far])

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rows' entries, and the row (by its place in ``rows``) of each."""
        starts = np.cumsum(self.counts) - self.counts
        many = self.counts[rows]
        return (np.arange(many.sum()) + np.repeat(starts[rows] - (np.cumsum(many) - many), many),
                np.repeat(np.arange(len(rows)), many))

    def _distance(self, rows: np.ndarray, row: int) -> np.ndarray:
        """Squared distance to one document, less that document's own square."""
        point = np.zeros(self.n_terms)
        own, _ = self._entries(np.array([row]))
        point[self.term[own]] = self.scaled[own]
        at, of = self._entries(rows)
        value = self.scaled[at]
        return np.bincount(of, value * (value - 2 * point[self.term[at]]), len(rows))

    def _order(self, rows: np.ndarray) -> None:
        at, _ = self._entries(rows)
        self.ids, self.counts = self.ids[rows], self.counts[rows]
        self.term, self.value, self.scaled = self.term[at], self.value[at], self.scaled[at]
        self.starts = np.append(0, np.cumsum(self.counts))

    def _measure(self) -> None:
        """Centre, terms and radius of each ball; the radius is rounded up."""
        self.centres = np.zeros((len(self.spans), self.n_terms))
        self.held = np.zeros((len(self.spans), self.n_terms))
        self.radii = np.zeros(len(self.spans))
        square = np.add.reduceat(self.scaled**2, self.starts[:-1])
        for ball, (first, end) in enumerate(self.spans):
            part = slice(self.starts[first], self.starts[end])
            term, value = self.term[part], self.scaled[part]
            centre = np.bincount(term, value, self.n_terms) / (end - first)
            length = centre @ centre
            dot = np.add.reduceat(value * centre[term], self.starts[first:end] - self.starts[first])
            away = square[first:end] - 2 * dot + length + SLACK * (square[first:end] + length)
            self.centres[ball], self.radii[ball] = centre, math.sqrt(max(away.max(), 0.0)) * (1 + SLACK)
            self.held[ball, term] = 1

    def bounds(self, times: np.ndarray) -> np.ndarray:
        """No document of a ball (column) has a higher score for a query (row)."""
        scaled = times * self.weights
        reach = np.sqrt(scaled**2 @ self.held.T)  # terms that no document of the ball has do not count
        return (scaled @ self.centres.T + reach * self.radii) * (1 + SLACK) + 1

    def search(self, weighed: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Put this tree's documents among the ``best`` of one query, a heap of (score, -id)."""
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, ball = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                return
            if self.children[ball]:
                for child in self.children[ball]:
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            first, end = self.spans[ball]
            a, b = self.starts[first], self.starts[end]
            scores = np.add.reduceat(weighed[self.term[a:b]] * self.value[a:b], self.starts[first:end] - a)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                found = (int(scores[i]), -int(self.ids[first + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _search_block(counted: DataFrame, queries: Queries, k: int) -> DataFrame:
    """Best documents of each task for each query of a block: (``query``, ``doc_id``, ``score``)."""
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(queries.terms), np.int64)
    for term, df in counted.select(F.explode("term").alias("term")).groupBy("term").count().collect():  # terms of the block
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    times = queries.times

    def trees(batches) -> Iterator[BallTree]:
        for batch in small_batches(batches, TREE):
            counts = pa.compute.list_value_length(batch["term"]).to_numpy(zero_copy_only=False).astype(np.int64)
            n = np.repeat(batch["n"].to_numpy(), counts)
            term, tf = batch["term"].flatten().to_numpy(), batch["tf"].flatten().to_numpy()
            value = 1_000_000_000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))
            ids = batch["doc_id"].fill_null(LAST_ID).to_numpy()
            if len(ids):
                yield BallTree(ids, counts, term, value, weights)

    def run(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in times]
        weighed = times * weights
        for tree in trees(batches):
            bounds = tree.bounds(times)
            least = np.array([found[0][0] if len(found) == k else 0 for found in best])
            for query in np.flatnonzero(bounds[:, 0] >= least).tolist():
                tree.search(weighed[query], bounds[query].tolist(), best[query], k)
        rows = [(query, -doc, score) for query, found in enumerate(best) for score, doc in found]
        query, doc, score = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_pydict({"query": pa.array(query, pa.int32()), "doc_id": pa.array(doc, pa.int64()),
                                          "score": pa.array(score, pa.int64())})

    return counted.where(F.size("term") > 0).mapInArrow(run, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each query: (``item_id``, ``rank``, ``doc_id``, ``score``).

    Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A to Z
    are lower-cased. With N documents that have a term, L terms in all of them and n in this
    one, a term that df documents hold weighs ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A
    document with the term tf times adds ``w * (10**9 tf div (1000 tf + 8m))`` for each time
    the query has it, where ``m = 25 + 75nN div L``. Scores are exact.

    ``doc_id`` is a whole number; equal scores rank by it, null last. Repeated rows rank once
    each. Queries and documents that are null or have no term find nothing. Terms are told
    apart by 64-bit hashes. The documents are read once for each block of queries.
    """
    session, found = docs.sparkSession, None
    item = queries.schema["item_id"]
    for block in query_blocks(queries):
        if not len(block.terms):
            continue
        counted = staged(count_terms(docs, block.terms), "term-counts")
        ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = session.createDataFrame(list(enumerate(block.ids)), f"query int, item_id {item.dataType.simpleString()}")
        best = (_search_block(counted, block, k).withColumn("rank", ranked).where(F.col("rank") <= k)
                .join(names, "query")
                .select("item_id", "rank", F.when(F.col("doc_id") < LAST_ID, F.col("doc_id")).alias("doc_id"), "score"))
        found = best if found is None else found.union(best)
    if found is None:
        return session.createDataFrame([], f"item_id {item.dataType.simpleString()}, rank int, doc_id long, score long")
    return found


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
