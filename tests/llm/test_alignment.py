"""Alignment of two tokenizers against a plain version, on texts that the tests make up."""

import random
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vigil.llm import alignment, perfect_hash, pieces

SIGNS = ["a", "e", "th", "ing", " ", "  ", "\n", "\r\n", "\t", "\xa0", "　", "0", "12", "é", "中", "\U0001f600", "==",
         "<|endoftext|>", "<s>", ");", "'s", "the", ".", " word", " the", "\x85", "ab", "ba"]
ODD = [None, "", " ", "  a", "a  ", "\n", "a ▁ b", "x" * 3000, "ab" * 2000, "word " * 3000, "same", "same"]


def token_bytes() -> tuple[list[bytes], list[bytes]]:
    """Bytes of all ids, from the libraries' own tables."""
    first, second = Tokenizer.from_file(alignment.default_tokenizer()), SentencePieceProcessor(model_file=pieces.default_model())
    keep = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = [b for b in range(256) if b not in keep]
    sign = {chr(b): b for b in keep} | {chr(256 + i): b for i, b in enumerate(other)}
    a = [bytes(sign[c] for c in first.id_to_token(i)) for i in range(first.get_vocab_size())]
    b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
         for i in range(second.get_piece_size())]
    return a, b


def plain_alignment(texts):
    first, second = Tokenizer.from_file(alignment.default_tokenizer()), SentencePieceProcessor(model_file=pieces.default_model())
    first.encode_special_tokens = True
    spelled, documents, found = token_bytes(), Counter(), []
    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = [first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")]
        groups = []
        if text and all(b"".join(names[i] for i in ids) == whole for ids, names in zip(sides, spelled)):
            ends = [np.cumsum([len(names[i]) for i in ids]).tolist() for ids, names in zip(sides, spelled)]
            start = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                stop = [side.index(end) + 1 for side in ends]
                groups.append([ids[a:b] for ids, a, b in zip(sides, start, stop)])
                start = stop
        links = [(a, b) for left, right in groups for a in left for b in right]
        documents.update(set(links))
        found.append((groups, links))
    most = defaultdict(int)
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    return [(sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
             sum(documents[link] == most[link[0]] for link in links), sum(documents[link] for link in links),
             ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)) for groups, links in found]


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(4)
    letters = "etaoinshrdlucm   "
    return ["".join(draw.choices(SIGNS if i % 2 else letters, k=draw.randint(1, 120))) for i in range(n)]


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    texts = ODD + made_up_texts(700)
    expected = plain_alignment(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string").repartition(5)
    rows = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(docs).collect()}
    assert [rows[i] for i in range(len(texts))] == expected
    monkeypatch.setattr(alignment, "TURN_PAIRS", 900)  # several turns give the same
    some = docs.where("doc_id < 80")
    rows = {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(some).collect()}
    assert [rows[i] for i in range(80)] == plain_alignment(texts[:80])


def test_empty_table_and_texts_without_tokens(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokenizers(none).count() == 0
    blank = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in alignment.align_tokenizers(blank).collect()] == [(0, 0, 0, 0, 0, 0, "")] * 3


def test_perfect_hash_gives_each_key_its_own_place():
    for n in (0, 1, 2, 1000, 200_000):
        keys = np.unique(np.random.default_rng(n).integers(0, 1 << 40, n))
        assert sorted(perfect_hash.PerfectHash(keys)(keys).tolist()) == list(range(len(keys)))
