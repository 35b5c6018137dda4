"""Byte-pair encoding of text with a SentencePiece model, by a table of last pieces.

The encoding of a text's prefix is the encoding of a shorter prefix and one more piece.
That last piece is unique for every prefix: of the pieces that end there, it is the one
that may follow the last piece of the prefix before it. An automaton finds the pieces that
end at each place, and two pieces may follow each other if encoding both together would
not merge anything across their border. The ids are then read off from the end backwards.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from vigil.llm.tokens import IdStore
from vigil.llm.words import small_batches, spaced_words_of
from vigil.llm.worker_memory import keep
from vigil.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN = " \u2047 "  # how the unknown id reads
BREAKS = re.compile(rf"[\t\n {SPACE}]")
NONE = float("-inf")
KNOWN_WORDS, KNOWN_BORDERS = 1_000_000, 500_000


def default_model() -> str:
    """Path of the SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def open_model(path: str) -> SentencePieceProcessor:
    """The library's model, if words with the space before them can be encoded apart."""
    model = SentencePieceProcessor(model_file=path)
    for i in range(model.get_piece_size()):
        if BREAKS.search(model.id_to_piece(i).lstrip(SPACE)):
            raise ValueError(f"piece {i} goes on over a space, so words cannot be encoded apart")
    return model


class PieceTable:
    """Pieces of a model of type BPE with byte fallback, and the merges that form them."""

    def __init__(self, path: str):
        model = open_model(path)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.byte_ids = byte_ids(model)
        own = {i for i in range(len(self.names)) if model.is_control(i) or model.is_unknown(i)} | set(self.byte_ids)
        self.scores = {name: model.get_score(i) for i, name in enumerate(self.names) if i not in own}
        self.lengths = [len(name) for name in self.names]
        self.steps: dict[int, list[tuple[float, str, str]]] = {}
        self.borders: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i, name in enumerate(self.names):
            if i not in own:
                steps = self._merges(name)
                if len(name) == 1 or steps and steps[-1][1] == name:  # others never come out of an encoding
                    self.steps[i] = steps
                    self.automaton.add_word(name, i)
        self.automaton.make_automaton()

    def _merges(self, text: str) -> list[tuple[float, str, str]]:
        """Score of each merge in turn, best and then leftmost first, with the first and last symbol after it."""
        symbols, steps = list(text), []
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, NONE) for a, b in zip(symbols, symbols[1:])]
            best = max(scores)
            if best == NONE:
                break
            at = scores.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            steps.append((best, symbols[0], symbols[-1]))
        return steps

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two pieces stay apart when their texts are encoded as one."""
        before, after = iter(self.steps[left]), iter(self.steps[right])
        end, start = self.names[left][-1], self.names[right][0]
        done = (NONE, "", "")
        mine, theirs = next(before, done), next(after, done)
        while True:
            across = self.scores.get(end + start, NONE)
            if across > mine[0] and across >= theirs[0]:  # of equal scores, the leftmost pair merges first
                return False
            if mine is done and theirs is done:
                return True
            if mine[0] >= theirs[0]:
                end, mine = mine[2], next(before, done)
            else:
                start, theirs = theirs[1], next(after, done)

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as ``SPACE``, without a space added in front."""
        lengths, borders = self.lengths, self.borders
        if len(borders) > KNOWN_BORDERS:
            borders.clear()
        last = [0] * (len(text) + 1)  # 0 stays where no piece has the character; its bytes are ids then
        for end, piece in self.automaton.iter(text):
            if not last[end + 1]:
                left = last[end + 1 - lengths[piece]]
                if left:
                    border = left << 32 | piece
                    fits = borders.get(border)
                    if fits is None:
                        fits = borders[border] = self.may_follow(left, piece)
                    if not fits:
                        continue
                last[end + 1] = piece
        place, ids = len(text), []
        while place:
            piece = last[place]
            if piece:
                ids.append(piece)
                place -= lengths[piece]
            else:
                place -= 1
                ids += [self.byte_ids[byte] for byte in reversed(text[place].encode())]
        ids.reverse()
        return ids


class PieceEncoder(IdStore):
    """Ids of words with the space before them."""

    def __init__(self, path: str):
        super().__init__(KNOWN_WORDS)
        self.table = PieceTable(path)

    def ids_of(self, words: list[str]) -> list[list[int]]:
        return [self.table.encode(word.replace(" ", SPACE)) for word in words]


class TokenBytes:
    """What each id of a vocabulary stands for."""

    def __init__(self, spelled: list[bytes]):
        lengths = np.fromiter(map(len, [*spelled, b""]), np.int64)
        self.data = np.frombuffer(b"".join(spelled), np.uint8)
        self.places = np.stack([np.cumsum(lengths) - lengths, lengths], 1)

    def __call__(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids in order, and the number of bytes before each id (and the total).

        Ids that the model lacks stand for nothing.
        """
        nothing = len(self.places) - 1
        starts, lengths = self.places[np.where((ids >= 0) & (ids < nothing), ids, nothing)].T
        ends = np.append(0, np.cumsum(lengths))
        return self.data[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends


def piece_bytes(path: str) -> TokenBytes:
    """What the ids of a model file stand for; control ids stand for nothing."""
    model = SentencePieceProcessor(model_file=path)
    spelled = [b"" if model.is_control(i) else model.id_to_piece(i).replace(SPACE, " ").encode()
               for i in range(model.get_piece_size())]
    for byte, i in enumerate(byte_ids(model)):
        spelled[i] = bytes([byte])
    spelled[model.unk_id()] = UNKNOWN.encode()
    return TokenBytes(spelled)


def byte_ids(model: SentencePieceProcessor) -> list[int]:
    """Ids that stand for the single bytes 0 to 255."""
    return [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]


def piece_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a model file."""
    return keep(("pieces", path), lambda: PieceEncoder(path))


def with_space(texts: pa.Array) -> pa.Array:
    """The texts with one space in front, which the model's encoding adds; null and empty texts are empty."""
    texts = texts.fill_null("")
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise("", texts, " "))


def encode_pieces(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``ids``, the model's token ids of each whole ``text``, without begin and end ids.

    ``model`` is a SentencePiece model of type BPE with byte fallback that every executor
    can open. All other columns stay; a column named ``ids`` is replaced. A null or empty
    text has no ids.
    """
    path = model or default_model()
    kept = docs.drop("ids")

    def run(batches):
        encode = piece_encoder(path).encode
        for batch in small_batches(batches):
            parts = []
            # The model reads its own sign for a space like a space.
            texts = with_space(pc.replace_substring(batch["text"], SPACE, " "))
            for words in spaced_words_of(texts):
                ids, bounds = encode(words)
                parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32))))
            ids = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return kept.mapInArrow(run, StructType([*kept.schema]).add("ids", ArrayType(IntegerType())))


def decode_pieces(encoded: DataFrame, model: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that each row's ``ids`` stand for; null ids give an empty text.

    Leaves out the space that encoding adds in front. Bytes that are no valid text, which
    only ids from elsewhere can hold, are replaced by U+FFFD. Ids that are null or not in
    the model read as nothing. All other columns stay.
    """
    path = model or default_model()
    kept = encoded.drop("decoded")

    def run(batches):
        bytes_of = keep(("piece bytes", path), lambda: piece_bytes(path))
        for batch in small_batches(batches):
            lists = batch["ids"].fill_null([])
            ids, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            ids = ids.fill_null(-1).to_numpy()
            data, ends = bytes_of(ids)
            edges = ends[np.append(0, np.cumsum(counts))]
            texts = []
            whole = data.tobytes()
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                texts.append(whole[start + (whole[start:start + 1] == b" " and end > start):end].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, StructType([*kept.schema]).add("decoded", "string"))


def round_trip_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all stored documents; returns counts and digests of ids and of decoded texts."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs).drop("text")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
