"""Toxicity scores by FTRL-proximal logistic regression.

Features are hashed single words, word pairs and pairs with one word skipped; a
text has a feature or not. FTRL-proximal gives each weight its own learning rate and
sets most weights to exactly zero, so the model is a small vector that is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import Words, mix, words_of
from vigil.sources.tables import read_table

FEATURE_BITS = 20
TEXTS_PER_CLASS = 5_000  # bound of the training sample
EPOCHS = 4
ALPHA, BETA, L1, L2 = 0.1, 1.0, 1.0, 1.0


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of a slice and the text each belongs to, repeats included."""
    owner, keys = words.texts(), words.keys
    kept, texts = [keys], [owner]
    for gap, salt in ((1, 0xA0761D6478BD642F), (2, 0xE7037ED1A0B428DB)):
        together = owner[gap:] == owner[:-gap]
        kept.append(mix(keys[:-gap] * np.uint64(salt) + keys[gap:])[together])
        texts.append(owner[gap:][together])
    return (np.concatenate(kept) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(texts)


def fit(examples: list[np.ndarray], labels: np.ndarray, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias from the distinct features of each example and its label."""
    size = 1 << FEATURE_BITS
    z, n, w = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at = np.append(examples[i], size)  # the bias is a feature of every text
            zi, ni = z[at], n[at]
            shrink = np.where(at == size, 0.0, L1)
            wi = np.where(np.abs(zi) <= shrink, 0.0,
                          (np.sign(zi) * shrink - zi) / ((BETA + np.sqrt(ni)) / ALPHA + L2))
            gradient = 1 / (1 + np.exp(-np.clip(wi.sum(), -35, 35))) - labels[i]
            z[at] = zi + gradient - (np.sqrt(ni + gradient ** 2) - np.sqrt(ni)) / ALPHA * wi
            n[at] = ni + gradient ** 2
    shrink = np.append(np.full(size, L1), 0.0)
    w = np.where(np.abs(z) <= shrink, 0.0, (np.sign(z) * shrink - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))
    return w[:-1].astype(np.float32), float(w[-1])


def training_features(texts: DataFrame) -> DataFrame:
    """Distinct feature numbers of each text as 32-bit integers in ``features``."""

    def run(batches):
        for batch in batches:
            rows = []
            for words in words_of(batch["text"], fold=True):
                feature, owner = features(words)
                pairs = np.unique((owner << FEATURE_BITS) | feature)
                bounds = np.searchsorted(pairs >> FEATURE_BITS, np.arange(words.last - words.first + 1))
                flat = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
                rows += [flat[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.record_batch({"toxic": batch["toxic"], "features": pa.array(rows, pa.binary())})

    return texts.select("toxic", "text").mapInArrow(run, "toxic int, features binary")


def train(docs: DataFrame, labels: DataFrame, per_class: int = TEXTS_PER_CLASS) -> tuple[np.ndarray, float]:
    """Fit on at most ``per_class`` labelled texts of each class, chosen by hash of the id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null labels are ignored). If the bound cuts
    one class more than the other, the bias is corrected to the shares among all labels, so
    that scores do not depend on the size of the table. Without any labelled text nothing
    speaks for label 1, and all scores are next to 0.
    """
    counts = dict(labels.where("toxic in (0, 1)").groupBy(F.col("toxic").cast("int")).count().collect())
    chosen = None
    for toxic in (0, 1):
        part = (labels.where(F.col("toxic") == toxic).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = part if chosen is None else chosen.union(part)
    sample = training_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toPandas()
    if sample.empty:
        return np.zeros(1 << FEATURE_BITS, np.float32), -np.inf
    weights, bias = fit([np.frombuffer(f, np.int32) for f in sample["features"]], sample["toxic"].to_numpy())
    if len(counts) == 2:
        clean, toxic = (min(1.0, per_class / counts[label]) for label in (0, 1))  # drawn share of each class
        bias += float(np.log(clean / toxic))
    return weights, bias


def score(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """``doc_id``, ``score`` (probability of label 1) and ``predicted`` for every whole text.

    Null and empty texts have no feature; their score is that of the bias alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB

    def run(batches):
        weight = model.value
        for batch in batches:
            sums = []
            for words in words_of(batch["text"], fold=True):
                feature, owner = features(words)
                active = weight[feature] != 0
                pairs = np.unique((owner[active] << FEATURE_BITS) | feature[active])
                sums.append(np.bincount(pairs >> FEATURE_BITS, weight[pairs & ((1 << FEATURE_BITS) - 1)],
                                        words.last - words.first))
            total = np.concatenate(sums or [[]]) + bias
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "score": pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))), pa.float64())})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels are kept from training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document, learning from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return (score(docs, *train(docs, labels))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
