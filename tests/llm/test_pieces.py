"""Piece encoding against the SentencePiece library, on texts that the tests make up."""

import random

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vigil.llm import pieces

SIGNS = ["a", "e", "th", "ing", " ", "  ", "\n", "\r", "\t", "\x00", "\xa0", "　", "▁", "0", "12", "é", "中", "\U0001f600",
         "==", "<s>", "<unk>", "<0x41>", "</", ");\r\n", "'s", "ſ", "́", "the", "."]
ODD = [None, "", " ", "  a", "a  ", "\n", "▁", "<s>", "x" * 20_000, "word " * 30_000, "same", "same"]


def made_up_texts(n: int) -> list[str]:
    draw = random.Random(3)
    letters = "etaoinshrdlucm "
    return ["".join(draw.choices(SIGNS if i % 2 else letters, k=draw.randint(1, 40))) for i in range(n)]


def test_ids_and_texts_equal_the_library(spark):
    model = SentencePieceProcessor(model_file=pieces.default_model())
    texts = ODD + made_up_texts(6000)
    docs = spark.createDataFrame([(i, t, [7], "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids array<int>, decoded string").repartition(4)
    encoded = pieces.encode_pieces(docs)
    assert encoded.columns == ["doc_id", "text", "decoded", "ids"]
    rows = {r["doc_id"]: r for r in pieces.decode_pieces(encoded).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = model.encode(text or "")
        assert rows[i]["ids"] == ids, repr(text)[:80]
        assert rows[i]["decoded"] == model.decode(ids), repr(text)[:80]


def test_empty_table_and_foreign_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode_pieces(pieces.encode_pieces(none)).count() == 0
    ids = spark.createDataFrame([(1, None), (2, []), (3, [None, -4, 40_000, 1, 2]), (4, [0xC3 + 3])], "doc_id long, ids array<int>")
    found = pieces.decode_pieces(ids).select("doc_id", F.col("decoded")).collect()
    assert dict(map(tuple, found)) == {1: "", 2: "", 3: "", 4: "�"}
