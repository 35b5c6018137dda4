"""Ranked search against a plain version, on documents that the tests make up."""

import math
import random
import re
from collections import Counter

import numpy as np

from vigil.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", "...", "Ab ab AB", "É é", "ab-cd_ef", "word " * 5000, "same text", "same text"]


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in TERM.findall(text or "")]


def plain_search(docs, items, k):
    counts = [(i, Counter(terms(text)), len(terms(text))) for i, text in docs if terms(text)]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    held = Counter(term for _, tf, _ in counts for term in tf)
    found = []
    for item, text in items:
        scored = []
        for i, tf, n in counts:
            m = 25 + 75 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m)) for t in terms(text) if t in tf)
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


def test_search_equals_a_plain_version(spark, monkeypatch):
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeÉ1", k=draw.randint(1, 3))) for _ in range(400)]
    made_up = [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(400)], k=draw.randint(1, 60))) for _ in range(3000)]
    texts = list(enumerate(ODD + made_up + made_up[:5]))
    items = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 20)))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "--"), (43, "ab " * 50), (44, "absent"), (45, made_up[7].upper()), (None, "same text")]
    docs = spark.createDataFrame([(*row, 1) for row in texts], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame(items, "item_id int, text string")
    expected = plain_search(texts, [(-1 if item is None else item, text) for item, text in items], 10)
    for size in (lexical_search.QUERY_BYTES, 300):
        monkeypatch.setattr(lexical_search, "QUERY_BYTES", size)
        rows = [tuple(r) for r in lexical_search.search(docs, queries).collect()]
        assert sorted((-1 if item is None else item, *found) for item, *found in rows) == expected


def test_most_balls_stay_closed():
    """Documents of separate topics: a query opens the leaves of its own topic only."""
    topic = np.repeat(np.arange(16), 64)
    term = (topic[:, None] * 8 + np.arange(8)).ravel()
    tree = lexical_search.BallTree(np.arange(1024), np.full(1024, 8), term, np.full(len(term), 1000), np.full(128, 50))
    times = np.zeros((1, 128), np.int64)
    times[0, 24:32] = 1
    best = []
    tree.search(times[0] * 50, tree.bounds(times)[0].tolist(), best, 10)
    assert sorted(-i for _, i in best) == list(range(192, 202))
    leaves = [b for b, c in enumerate(tree.children) if c is None]
    assert sum(tree.bounds(times)[0][leaves] >= best[0][0]) <= 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert lexical_search.search(docs, queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a"), (3, "a")], docs.schema)
    assert [r[1:3] for r in lexical_search.search(docs, queries).orderBy("rank").collect()] == [(1, 3), (2, None)]
