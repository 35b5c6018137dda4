"""Near-duplicate documents by consistent weighted sampling.

A document is its five-word shingles, weighted by TF-IDF. Improved consistent weighted
sampling draws samples that two documents share with the probability of their weighted
Jaccard similarity. The shingles are dealt to bins and each bin draws one sample, so every
shingle is drawn for once. Bands of samples put similar documents into common buckets, and
the pairs found there are verified by their exact weighted Jaccard similarity.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.bloom import filter_of, filter_size, flag
from vigil.llm.components import connected_components
from vigil.llm.staging import staged
from vigil.llm.words import BASE, Words, mix, powers, words_of
from vigil.llm.worker_memory import release
from vigil.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 6
BINS = BANDS * ROWS
FREQUENCY_BITS = 18  # document frequencies are counted for this many bits of a shingle's hash
HALVES = -(-BINS // 64)  # 64-bit numbers that hold one bit of every sample
PLANES = 4           # bits kept of each sample to compare documents by
BLOCK = 512          # texts of a bucket that one task compares with as many others
CERTAIN = 3.0        # standard deviations that a pair's samples may differ more than expected


class Shingles(NamedTuple):
    """Distinct shingles of a slice of texts, ordered by text and hash, and how often each occurs."""

    owner: np.ndarray
    keys: np.ndarray
    times: np.ndarray


def shingles(words: Words) -> Shingles:
    """Hashes (32 bits) of all runs of five words; a shorter text is one run."""
    owner, keys = words.texts(), words.keys
    padded = np.append(keys, np.zeros(SHINGLE - 1, np.uint64))
    runs = np.zeros(len(keys), np.uint64)
    lengths = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], lengths) - np.arange(len(keys))
    for i in range(SHINGLE):
        runs = runs * np.uint64(BASE) + np.where(left > i, padded[i:i + len(keys)], np.uint64(0))
    first = np.arange(len(keys)) == np.repeat(words.bounds[:-1], lengths)
    whole = (left >= SHINGLE) | first
    both = np.sort((owner[whole].astype(np.uint64) << np.uint64(32)) | (mix(runs[whole]) >> np.uint64(32)))
    at = np.flatnonzero(np.append(True, both[1:] != both[:-1])) if len(both) else np.empty(0, np.int64)
    return Shingles((both[at] >> np.uint64(32)).astype(np.int64), both[at].astype(np.uint32),
                    np.diff(np.append(at, len(both))))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Documents per value of the first ``FREQUENCY_BITS`` bits of a shingle's hash, and all documents."""
    size, part = 1 << FREQUENCY_BITS, 1 << 12

    def count(batches):
        release()
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for words in words_of(batch["text"], fold=True):
                counts += np.bincount(shingles(words).keys >> np.uint32(32 - FREQUENCY_BITS), minlength=size)
        yield pa.record_batch({"part": pa.array(np.arange(size // part), pa.int32()),
                               "counts": pa.array(list(counts.reshape(-1, part)), pa.list_(pa.int64()))})

    def add(batch: pa.Table) -> pa.Table:
        total = batch["counts"].combine_chunks().flatten().to_numpy().reshape(-1, part).sum(axis=0)
        return pa.table({"part": batch["part"][:1], "counts": pa.array([total], pa.list_(pa.int64()))})

    fields = "part int, counts array<bigint>"
    sums = docs.select("text").mapInArrow(count, fields).groupBy("part").applyInArrow(add, fields).toPandas()
    table = np.zeros((size // part, part), np.int64)
    for place, counts in zip(sums["part"], sums["counts"]):
        table[place] = counts
    return table.ravel(), docs.count()


def inverse_frequencies(counts: np.ndarray, n_docs: int) -> np.ndarray:
    """Weights from 1 for a rare shingle down to 1/2 for one in every document.

    A logarithm would make the passages that a large group of copies shares nearly
    worthless against the few words in which they differ, and so split the group.
    """
    return n_docs / (n_docs + np.minimum(counts, n_docs)) if n_docs else np.ones(len(counts))


def weights(keys: np.ndarray, times: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return times * idf[keys >> np.uint32(32 - FREQUENCY_BITS)]


def samples(found: Shingles, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """One consistent weighted sample for each text and bin."""
    def uniform(i: int) -> np.ndarray:
        return ((mix(found.keys + np.uint64(i << 32)) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)

    r, c, beta = -np.log(uniform(1) * uniform(2)), -np.log(uniform(3) * uniform(4)), uniform(5)
    t = np.floor(np.log(weight) / r + beta)
    rank = (np.log(c) - r * (t - beta) - r).astype(np.float32).view(np.uint32)
    rank = np.where(rank >> 31, ~rank, rank | np.uint32(1 << 31))  # orders as the numbers do
    place = found.owner * BINS + (mix(found.keys + np.uint64(6 << 32)) % np.uint64(BINS)).astype(np.int64)
    order = np.argsort((place.astype(np.uint64) << np.uint64(32)) | rank)
    places, first = np.unique(place[order], return_index=True)
    chosen = order[first]
    drawn = np.zeros(n_texts * BINS, np.uint64)
    drawn[places] = mix(found.keys[chosen].astype(np.uint64) * np.uint64(BASE) + t[chosen].astype(np.int64).view(np.uint64)) | np.uint64(1)
    # An empty bin takes the sample of the next bin that has one.
    twice = np.tile(drawn.reshape(n_texts, BINS), 2)[:, ::-1]
    last = np.maximum.accumulate(np.where(twice > 0, np.arange(2 * BINS), 0), axis=1)
    return np.take_along_axis(twice, last, axis=1)[:, ::-1][:, :BINS]


def signatures(docs: DataFrame, idf: np.ndarray) -> DataFrame:
    """``doc_id``, ``words`` (hash of all words in order), ``n`` shingles, ``bands`` and sample bits."""
    table = docs.sparkSession.sparkContext.broadcast(idf)  # 2 MB
    deal = np.random.default_rng(0).permutation(BINS)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        release()
        for batch in batches:
            for words in words_of(batch["text"], fold=True):
                n_texts = words.last - words.first
                found = shingles(words)
                weight = weights(found.keys, found.times, table.value)
                drawn = samples(found, weight, n_texts)
                bands = np.zeros((n_texts, BANDS), np.uint64)
                for column in drawn[:, deal].reshape(n_texts, BANDS, ROWS).transpose(2, 0, 1):
                    bands = mix(bands * np.uint64(BASE) + column)
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                planes = [np.packbits((drawn >> np.uint64(i + 1) & np.uint64(1)).astype(np.uint8), axis=1) for i in range(PLANES)]
                bits = np.hstack([np.pad(plane, ((0, 0), (0, -plane.shape[1] % 8))).view(np.int64) for plane in planes])
                place = np.arange(len(words.keys)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
                terms = np.append(0, np.cumsum(mix(words.keys + powers(BASE, int(place.max(initial=0)) + 1)[place]), dtype=np.uint64))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(words.first, n_texts),
                    "words": pa.array((terms[words.bounds[1:]] - terms[words.bounds[:-1]]).view(np.int64)),
                    "n": pa.array(np.bincount(found.owner, minlength=n_texts), pa.int32()),
                    "weight": pa.array(np.bincount(found.owner, weight, n_texts), pa.float64()),
                    "bands": pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    "bits": pa.array(list(bits), pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, words long, n int, weight double, bands array<long>, bits array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with its shingles as the bytes of their hashes and of how often each occurs."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        release()
        for batch in batches:
            for words in words_of(batch["text"], fold=True):
                found = shingles(words)
                at = np.searchsorted(found.owner, np.arange(words.last - words.first + 1))
                times = found.times.astype(np.uint32)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(words.first, words.last - words.first),
                    "keys": pa.array([found.keys[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                    # Left out if no shingle repeats, as in most texts.
                    "times": pa.array([times[a:b].tobytes() if times[a:b].max(initial=1) > 1 else None
                                       for a, b in zip(at[:-1], at[1:])], pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, keys binary, times binary")


def needed_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the documents in ``ids`` and a few more; only these are cut into shingles."""
    size = filter_size(ids.count())
    needed = staged(filter_of(ids, F.col("doc_id"), size), "needed-documents")
    return shingle_sets(flag(docs.select("doc_id", "text"), F.col("doc_id"), needed, size, "needed").where("needed"))


class WeightedSet:
    """Shingles of one document, in ascending order, with their weights."""

    def __init__(self, keys: bytes, times: bytes | None, idf: np.ndarray):
        self.keys = np.frombuffer(keys, np.uint32)
        self.weights = weights(self.keys, np.frombuffer(times, np.uint32) if times else 1, idf)
        self.total = self.weights.sum()

    def is_close(self, other: WeightedSet, similarity: float) -> bool:
        """Whether the weighted Jaccard similarity is at least ``similarity``."""
        at = np.minimum(np.searchsorted(other.keys, self.keys), len(other.keys) - 1)
        common = other.keys[at] == self.keys
        shared = np.minimum(self.weights[common], other.weights[at[common]]).sum()
        # Sums in another order differ in the last digits, which must not decide a tie.
        return bool(shared * (1 + 1e-9) >= similarity * (self.total + other.total - shared))


def verify(docs: DataFrame, pairs: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose weighted Jaccard similarity is high enough."""
    table = docs.sparkSession.sparkContext.broadcast(idf)
    sets = needed_sets(docs, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct())

    def run(batches):
        release()
        for batch in batches:
            close = [WeightedSet(ka, ta, table.value).is_close(WeightedSet(kb, tb, table.value), similarity)
                     for ka, ta, kb, tb in zip(*(batch[c].to_pylist() for c in ("keys_a", "times_a", "keys_b", "times_b")))]
            yield pa.record_batch({"a": batch["a"], "b": batch["b"]}).filter(pa.array(close, pa.bool_()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), F.col("keys").alias(f"keys_{name}"), F.col("times").alias(f"times_{name}"))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, f"a {kind}, b {kind}")


def near_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents linked by a weighted Jaccard similarity of ``similarity`` or more.

    ``docs`` has a unique ``doc_id`` and ``text``. Returns ``doc_id``, ``group_id`` (smallest
    id of the group) and ``kept`` (true for that document). White space and the case of A to Z
    do not count; texts of the same words, those without a word included, are one group.
    """
    idf = inverse_frequencies(*document_frequencies(docs))
    signed = staged(signatures(docs, idf), "signatures")
    # Texts of the same words take part once, as the document with the smallest id.
    texts = staged(signed.groupBy("words", "n").agg(
        F.min("doc_id").alias("id"), F.first("weight").alias("weight"), F.first("bands").alias("bands"), F.first("bits").alias("bits")),
        "distinct-texts")
    banded = texts.where("n > 0").select("id", F.explode("bands").alias("bucket"))
    buckets = staged(banded.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("size"))
                     .where("size > 1").drop("size"), "buckets")
    members = staged(banded.join(buckets, "bucket"), "bucket-members")
    # First each text against one of its bucket, which joins the large groups of copies.
    pairs = staged(members.where("id != pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")
    links = staged(verify(docs, pairs, idf, similarity), "links")
    links = links.union(staged(link_groups(docs, members, texts, connected_components(links), idf, similarity), "more-links"))
    groups = staged(texts.join(connected_components(links), F.col("id") == F.col("node"), "left")
                    .select("words", "n", F.coalesce("component", "id").alias("group_id")), "text-groups")
    return (signed.select("doc_id", "words", "n").join(groups, ["words", "n"])
            .select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept")))


def link_groups(docs: DataFrame, members: DataFrame, texts: DataFrame, groups: DataFrame, idf: np.ndarray,
                similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between texts that share a bucket but are not in one group yet.

    Buckets whose texts are all in one group are done, as those of large groups of copies.
    The others are compared in blocks of at most about ``BLOCK`` by ``BLOCK`` texts, each
    within one task: pairs whose samples look similar are verified exactly, unless links
    found before already connect them.
    """
    placed = staged(members.select("bucket", "id").join(groups, F.col("id") == F.col("node"), "left")
                    .select("bucket", "id", F.coalesce("component", "id").alias("group")), "bucket-groups")
    split = (placed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("parts"), F.min("group").alias("g0"),
                                          F.max("group").alias("g1")).where("g0 != g1").select("bucket", "parts"))
    rows = staged(placed.join(staged(split, "split-buckets"), "bucket"), "split-members")
    sets = needed_sets(docs, rows.select(F.col("id").alias("doc_id")).distinct())
    part = F.col("part")
    blocks = (rows.join(texts.select("id", "n", "weight", "bits"), "id").join(sets.withColumnRenamed("doc_id", "id"), "id")
              .withColumn("part", F.abs(F.xxhash64("id")) % F.col("parts"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("low", F.least(part, "other")).withColumn("high", F.greatest(part, "other")))
    table = docs.sparkSession.sparkContext.broadcast(idf)
    expected = (1 - similarity) * (1 - 0.5 ** PLANES)  # share of samples in which such a pair differs
    spread = CERTAIN * np.sqrt(expected * (1 - expected))

    def compare(block: pa.Table) -> pa.Table:
        n, weight, group, parts = (block[name].to_numpy() for name in ("n", "weight", "group", "part"))
        bits = np.array(block["bits"].to_pylist(), np.int64).reshape(len(n), PLANES, HALVES)
        filled = BINS * (1 - np.exp(-n / BINS))  # a short document fills few bins, so its samples vary more
        within = block["low"][0].as_py() == block["high"][0].as_py()
        above, found = np.arange(len(n)), []

        @cache
        def set_of(i: int) -> WeightedSet:
            return WeightedSet(block["keys"][i].as_py(), block["times"][i].as_py(), table.value)

        def top(i: int) -> int:
            while above[i] != i:
                above[i] = above[above[i]]
                i = above[i]
            return i

        known = {g: i for i, g in enumerate(group.tolist())}
        above[:] = [known[g] for g in group.tolist()]
        for i in range(len(n)):
            others = np.arange(i + 1, len(n)) if within else np.flatnonzero((parts > parts[i]))
            others = others[(group[others] != group[i])
                            & (np.minimum(weight[others], weight[i]) * (1 + 1e-9) >= similarity * np.maximum(weight[others], weight[i]))]
            different = np.bitwise_count(np.bitwise_or.reduce(bits[others] ^ bits[i], axis=1)).sum(axis=1)
            limit = BINS * (expected + spread / np.sqrt(np.minimum(filled[others], filled[i])))
            for j in others[different <= limit].tolist():
                if top(i) != top(j):
                    if set_of(i).is_close(set_of(j), similarity):
                        above[top(i)] = top(j)
                        found.append((i, j))
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": block["id"].take(pa.array(a)), "b": block["id"].take(pa.array(b))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("bucket", "low", "high").applyInArrow(compare, f"a {kind}, b {kind}")


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each group of near copies, with all its columns."""
    dropped = staged(near_groups(docs, similarity).where("not kept").select("doc_id"), "near-copies")
    size = filter_size(dropped.count())
    blocks = staged(filter_of(dropped, F.col("doc_id"), size), "near-copy-bits")
    marked = flag(docs, F.col("doc_id"), blocks, size, "_maybe")
    return (marked.where("not _maybe").select(docs.columns)
            .union(marked.where("_maybe").join(dropped, "doc_id", "left_anti").select(docs.columns)))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all stored documents that are near copies of each other."""
    return near_groups(read_table(spark, tables_dir, "documents"))
