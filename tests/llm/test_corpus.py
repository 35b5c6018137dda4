"""Corpus operators on small tables that each test makes up, odd rows included."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vigil.llm import (components, elias_fano, embedding_dedup, exact_dedup, language_id, language_model, mixing,
                       near_dedup, packing, sharding, token_counts, tokens, toxicity, words)

SCHEMA = "doc_id long, text string, lang string, source string, copies int, size string"
ODD = [None, "", "  \n", "a", "1 2 3", "same text", "same text", "é" * 30, "word " * 30_000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, None, None, i, "x") for i, t in enumerate(ODD)], SCHEMA).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def made_up(n: int, seed: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


def test_components_match_a_plain_search(spark):
    draw = random.Random(1)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(40)]
    least = {n: n for e in edges for n in e}
    for _ in range(400):
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {n: found.get(n, n) for n in least} == least


def test_exact_groups(odd_docs, no_docs):
    rows = {r["doc_id"]: r for r in exact_dedup.exact_groups(odd_docs).collect()}
    assert len(rows) == len(ODD)
    assert [rows[i]["keep_id"] for i in range(len(ODD))] == [1, 1, 2, 3, 4, 6, 6, 7, 8]
    assert rows[5]["group_size"] == 2 and not rows[5]["kept"] and rows[6]["kept"]
    assert rows[7]["text_sha256"] == hashlib.sha256(("é" * 30).encode()).hexdigest()
    assert exact_dedup.exact_groups(no_docs).count() == 0
    kept = exact_dedup.drop_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8]
    whole = exact_dedup.drop_copies(odd_docs.union(odd_docs))
    assert sorted(r["doc_id"] for r in whole.collect()) == [1, 2, 3, 4, 6, 7, 8]


def test_near_copies_are_grouped_and_others_left_alone(spark, odd_docs, no_docs):
    base = made_up(300, 5).split()
    texts = [" ".join(base), " ".join([*base[:150], "changed", *base[151:]]), " ".join(base[:200]) + " " + made_up(200, 6),
             made_up(300, 7), " ".join(base).upper()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(docs).collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 0}
    odd = {r["doc_id"]: r["group_id"] for r in near_dedup.near_groups(odd_docs).collect()}
    assert odd == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    assert near_dedup.near_groups(no_docs).count() == 0


def test_links_of_embeddings_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 16))
    points = centres[draw.integers(0, 40, 600)] + draw.normal(size=(600, 16)) * 0.15
    points[5] = points[6]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(600, None), (601, [0.0] * 16), (602, [None] + [1.0] * 15), (603, [float("nan")] + [1.0] * 15),
             (604, [float("inf")] + [1.0] * 15)]
    found = {r["vec_id"]: r for r in embedding_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    np.fill_diagonal(links, False)
    assert len(found) == 605 and all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(600, 605))
    counts = np.array([found[i]["n_links"] for i in range(600)])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.9 * links.sum()


def test_links_across_many_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 10)
    draw = np.random.default_rng(4)
    points = draw.normal(size=(6000, 6)) @ draw.normal(size=(6, 32))  # vary in 6 directions only
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum() - len(unit)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    assert 0.97 * links <= embedding_dedup.link_vectors(vectors).agg(F.sum("n_links")).first()[0] <= links
    # Links found from one side only count for both vectors.
    few = embedding_dedup.link_vectors(vectors, recall=0.1).toPandas()
    joined = few.groupby("component_id")["vec_id"].transform("size") > 1
    assert joined.any() and (few["n_links"][joined] > 0).all() and few["n_links"].sum() % 2 == 0


def test_shards_fit_their_limit(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(3000)], "doc_id long, text string")
    rows = sharding.assign_shards(docs, limit=2_000).toPandas()
    assert len(rows) == 3000 and rows.groupby("shard")["text_bytes"].sum().max() <= 2_000
    assert (rows.groupby("shard")["text_bytes"].sum() == rows.groupby("shard")["shard_bytes"].first()).all()
    prefixes = sorted(rows["shard"].unique())
    assert not any(b.startswith(a) for a, b in zip(prefixes, prefixes[1:]))
    assert sharding.assign_shards(odd_docs, limit=100).count() == len(ODD)
    assert sharding.assign_shards(no_docs).count() == 0


def test_packing_round_trip(odd_docs, no_docs):
    rows = packing.pack(odd_docs, capacity=64).toPandas()
    encode = tokens.encoder(tokens.default_tokenizer()).tokenizer.encode
    for doc_id, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == [*encode(ODD[doc_id] or "", add_special_tokens=False).ids, packing.END_ID]
    assert rows["doc_id"].nunique() == len(ODD)
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        ends = pieces["length"].cumsum()
        assert (pieces["offset"] == ends - pieces["length"]).all()
        assert ends.iloc[-1] <= 64 and ends.iloc[-1] & (ends.iloc[-1] - 1) == 0
    assert packing.pack(no_docs).count() == 0


def test_languages(spark, odd_docs, no_docs):
    rows = [(i, made_up(60, i, "abcde" if i % 2 else "efghi"), "x" if i % 2 else "y") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train(docs.where("doc_id < 40"))
    found = language_id.predict(docs.where("doc_id >= 40"), trees, keep=("doc_id", "lang")).collect()
    assert all(r["lang"] == r["lang_pred"] and 0.5 < r["score"] <= 1 for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(odd_docs, trees).collect()}
    assert [odd[i] for i in (0, 1, 2, 4)] == ["und"] * 4 and odd[8] in ("x", "y")
    assert language_id.drop_undetermined(no_docs).count() == 0


def test_texts_stay_if_no_language_is_known(odd_docs):
    kept = language_id.drop_undetermined(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 5, 6, 7, 8]


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rows = [(i, "w " * (1 + i % 40), ["a", "b", "c", None][min(i % 9, 3)]) for i in range(2000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert len(mixed) == 2000 and (mixed["taken"] <= 2 * mixed["size"]).all()
    sums = mixed.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 40).all()
    assert mixing.mix(odd_docs).count() == len(ODD) and mixing.mix(no_docs).count() == 0
    assert mixing.mixed_documents(odd_docs).columns == odd_docs.columns


def test_elias_fano_finds_successors():
    values = np.sort(np.random.default_rng(0).integers(0, 1 << 40, 5000))
    coded = elias_fano.EliasFano.of(values)
    assert (coded[np.arange(5000)] == values).all()
    asked = np.sort(np.concatenate([values[::3], values[::5] + 1, [0, 1 << 41]]))
    place, found = coded.successor(asked)
    assert (place == np.searchsorted(values, asked)).all() and (found == np.isin(asked, values)).all()


def test_language_model_scores(odd_docs, no_docs):
    model = language_model.train(odd_docs)
    rows = {r["doc_id"]: r for r in language_model.score(odd_docs, model).collect()}
    assert len(rows) == len(ODD)
    assert model.n_tokens == sum(len((t or "").split()) + 1 for t in ODD)
    assert rows[0]["n_tokens"] == 1 and rows[8]["n_tokens"] == 30_001 and rows[8]["n_known"] == 30_001
    assert rows[8]["base_score"] < rows[8]["score"] < 0
    assert language_model.score(no_docs, language_model.train(no_docs)).count() == 0


def test_word_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "red fox"), (1, "old dog")], "doc_id long, text string")
    asked = spark.createDataFrame([(0, "red fox"), (1, "red dog")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language_model.score(asked, language_model.train(docs)).collect()}
    assert rows[0]["base_score"] == pytest.approx(rows[1]["base_score"])
    assert rows[0]["score"] > rows[1]["score"] + 0.1


def test_toxicity_held_out_accuracy(spark, odd_docs):
    # Made-up texts; "rude" stands for an insult.
    texts = [(i, made_up(50, i) + (" rude" if i % 2 else "")) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    weights, bias = toxicity.train(docs, labels.where("doc_id < 300"))
    scored = toxicity.score(docs.where("doc_id >= 300"), weights, bias).toPandas()
    assert (scored["predicted"] == scored["doc_id"] % 2).mean() > 0.95
    assert toxicity.score(odd_docs, weights, bias).where("score between 0 and 1").count() == len(ODD)


def test_toxicity_without_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(odd_docs, labels)
    assert [r["predicted"] for r in toxicity.score(odd_docs, *model).collect()] == [0] * len(ODD)
    assert toxicity.score(no_docs, *toxicity.train(no_docs, labels)).count() == 0


def test_toxicity_scores_keep_the_share_of_labels(spark):
    # Made-up texts that say nothing about their label; a tenth is labelled toxic.
    docs = spark.createDataFrame([(i, made_up(5, i)) for i in range(2000)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    for per_class in (100, 5_000):
        scored = toxicity.score(docs, *toxicity.train(docs, labels, per_class))
        assert 0.05 < scored.agg(F.avg("score")).first()[0] < 0.2


def test_counts_follow_edits(spark, odd_docs):
    draw = random.Random(4)
    rows = [(i, made_up(draw.randint(0, 90), i),
             [(draw.randint(0, 400), draw.randint(0, 40), draw.choice(["", " ", "new words", "é.", None])) for _ in range(6)])
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start int, length int, replacement string>>")
    encode = tokens.encoder(tokens.default_tokenizer()).tokenizer.encode
    for row in token_counts.apply_edits(token_counts.count_tokens(docs)).collect():
        assert row["tokens"][1] == len(encode(row["text"], add_special_tokens=False).ids)
        assert row["chars"][1] == len(row["text"])
    counted = {r["doc_id"]: r["tokens"][1] for r in token_counts.count_tokens(odd_docs).collect()}
    assert counted[0] == counted[1] == 0 and counted[8] == 30_000


def test_words_end_at_text_bounds():
    import pyarrow as pa
    found = list(words.words_of(pa.array(["ab", "cd ef", None, " x "])))
    assert [w.spell(np.arange(len(w.starts))) for w in found] == [["ab", "cd", "ef", "x"]]
    assert found[0].bounds.tolist() == [0, 1, 3, 3, 4]
