"""Language identification by prediction by partial matching.

Each language has a byte context tree: how often each byte followed each context
of up to ``ORDER`` bytes inside a word. A byte never seen after a context costs an
escape and is coded by the next shorter context. The statistics are frozen after
training, so the exact code length of a word under every language is a fixed number,
and the language with the shortest code for the whole text is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigil.llm.words import WordCache, words_of
from vigil.llm.worker_memory import keep as keep_in_worker
from vigil.sources.tables import read_table

ORDER = 5
TEXTS_PER_LANGUAGE = 300  # bound of the training sample
UNDETERMINED = "und"


def contexts(spelled: list[bytes], order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each context length up to ``order``: its keys with and without the byte that follows.

    A word is coded as its bytes and a final space, after a starting space. Keys
    pack the bytes into 64 bits; positions with a shorter history keep zeros there.
    Yields longest contexts first.
    """
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled)) + 1
    coded = np.frombuffer(b" ".join(spelled) + b" " if spelled else b"", np.uint8).astype(np.uint64)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(coded)) - np.repeat(starts, lengths)
    history = np.zeros(len(coded), np.uint64)
    before = []
    for back in range(1, order + 1):
        byte = np.zeros(len(coded), np.uint64)
        byte[back:] = coded[:-back]
        byte[place < back] = 0
        byte[place == back - 1] = 32
        history = history | (byte << np.uint64(8 * back))
        before.append(history)
    for length in range(order, 0, -1):
        yield length, before[length - 1] | coded, before[length - 1]
    yield 0, coded, np.zeros(len(coded), np.uint64)


class ContextTrees:
    """Frozen code lengths, in bits, of bytes in context, for all languages at once."""

    def __init__(self, languages: list[str], words: list[bytes], counts: np.ndarray):
        """``counts[i, k]``: occurrences of ``words[i]`` in language ``k``."""
        self.languages, self.levels = languages, []
        if not languages:
            return
        owner = np.repeat(np.arange(len(words)), [len(w) + 1 for w in words])
        weights = counts.astype(np.float64)
        shorter_keys, shorter_bits = np.arange(256, dtype=np.uint64), np.full((256, len(languages)), 8.0)
        for length in range(ORDER + 1):
            _, followed, _ = next(contexts(words, length))  # one length at a time, to hold less
            keys, each = np.unique(followed, return_inverse=True)
            seen = np.stack([np.bincount(each, weights[owner, k], len(keys)) for k in range(len(languages))], 1)
            parents, parent = np.unique(keys & ~np.uint64(255) if length else np.zeros(len(keys), np.uint64),
                                        return_inverse=True)
            total = np.stack([np.bincount(parent, seen[:, k], len(parents)) for k in range(len(languages))], 1)
            kinds = np.stack([np.bincount(parent, seen[:, k] > 0, len(parents)) for k in range(len(languages))], 1)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                hit = np.log2((total + kinds)[parent] / seen)
            # The key one byte shorter always exists: it was counted at the level before.
            mask = np.uint64((1 << (8 * length)) - 1) if length else np.uint64(255)
            below = shorter_bits[np.searchsorted(shorter_keys, keys & mask)]
            bits = np.where(seen > 0, hit, escape[parent] + below)
            self.levels.insert(0, (keys, bits.astype(np.float32), parents, escape.astype(np.float32)))
            shorter_keys, shorter_bits = keys, bits

    def code_lengths(self, words: list[bytes]) -> np.ndarray:
        """Bits to code each word, one column per language."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        bits = np.zeros((int(lengths.sum()), len(self.languages)), np.float32)
        left = np.arange(len(bits))
        for (_, followed, context), (keys, known, parents, escape) in zip(contexts(words, ORDER), self.levels):
            wanted = followed[left]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            found = keys[place] == wanted
            bits[left[found]] += known[place[found]]
            left = left[~found]
            above = np.minimum(np.searchsorted(parents, context[left]), len(parents) - 1)
            bits[left] += np.where((parents[above] == context[left])[:, None], escape[above], 0)
        bits[left] += 8
        return np.add.reduceat(bits, np.cumsum(lengths) - lengths, axis=0) if len(words) else bits


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees:
    """Context trees from at most ``per_language`` texts of each language.

    ``labelled`` has ``text``, ``lang`` and an id ``doc_id`` that orders the choice.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.where("lang is not null and text is not null")
              .select("doc_id", "lang", "text", F.row_number().over(order).alias("_nth"))
              .where(F.col("_nth") <= per_language))
    # Word counts of the bounded sample.
    counted = (chosen.select("lang", F.explode(F.split(F.lower("text"), r"[\x20\x09-\x0D]+")).alias("word"))
               .where("word != ''").groupBy("lang", "word").count().toPandas())
    languages = sorted(counted["lang"].unique())
    if not languages:
        return ContextTrees([], [], np.empty((0, 0)))
    table = counted.pivot_table(index="word", columns="lang", values="count", fill_value=0)[languages].sort_index()
    return ContextTrees(languages, [w.encode() for w in table.index], table.to_numpy())


def _cache(trees: ContextTrees) -> WordCache:
    """The worker's cache of word code lengths for this model."""
    key = hash((tuple(trees.languages), *(level[1].tobytes() for level in trees.levels)))
    return keep_in_worker(("code lengths", key), lambda: WordCache(
        lambda words, at: trees.code_lengths([w.lower().encode() for w in words.spell(at)])))


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, trees: ContextTrees, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred`` and ``score`` for every whole text.

    ``score`` is the posterior probability of the prediction if all languages are
    equally likely at first. A text that is null or has no letter gets ``und`` and 0,
    and so do all texts if the model knows no language.
    """
    keep = [name for name in keep if name not in ("lang_pred", "score")]
    if not trees.languages:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = docs.sparkSession.sparkContext.broadcast(trees)  # bounded by the training sample

    def run(batches):
        trees = model.value
        bits = _cache(trees)
        names = np.array([*trees.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = [], []
            for words in words_of(batch["text"]):
                rows, each = bits(words)
                owner, n = words.texts(), words.last - words.first
                total = np.stack([np.bincount(owner, rows[each, k], n) for k in range(len(trees.languages))], 1)
                least = total.min(axis=1)
                best.append(total.argmin(axis=1))
                score.append(1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(axis=1))
            best, score = np.concatenate(best or [[]]).astype(int), np.concatenate(score or [[]])
            letters = batch["_has_letter"].to_numpy(zero_copy_only=False)
            yield pa.record_batch({
                **{name: batch[name] for name in keep},
                "lang_pred": pa.array(names[np.where(letters, best, len(names) - 1)], pa.string()),
                "score": pa.array(np.where(letters, score, 0.0), pa.float64())})

    schema = docs.select(keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"]), has_letter().alias("_has_letter")).mapInArrow(run, schema)


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """Keep the documents whose language can be told, with all their columns.

    If no document has both a language and a word to learn from, only texts that are null
    or have no letter are dropped.
    """
    trees = train(docs)
    if not trees.languages:
        return docs.where(has_letter())
    given = {name: f"_given_{name}" for name in ("lang_pred", "score")}
    renamed = docs.withColumnsRenamed(given)
    return (predict(renamed, trees, keep=renamed.columns).where(F.col("lang_pred") != UNDETERMINED)
            .drop(*given).withColumnsRenamed({new: name for name, new in given.items()}))


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that is kept from training, to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every stored document, learning from the labelled ones not held out."""
    docs = read_table(spark, tables_dir, "documents")
    trees = train(docs.where(~held_out(F.col("doc_id"))))
    return predict(docs, trees).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
