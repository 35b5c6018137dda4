"""Alignment of two tokenizers on the same texts, and how often their tokens meet.

Both tokenizers cut a text into bytes. Where tokens of both end at the same byte, a group
ends; every token of the first that shares a group with a token of the second is linked to
it. The number of documents that hold a pair of ids linked is counted over the whole
corpus: a first pass collects the distinct pairs, a minimal perfect hash gives each a place
in dense vectors of counts, and these are added up as a tree. A second pass aligns the
documents again and looks up the counts of their links.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from tokenizers import Tokenizer

from vigil.llm.perfect_hash import PerfectHash
from vigil.llm.pieces import SPACE, TokenBytes, default_model, open_model, piece_bytes, with_space
from vigil.llm.staging import staged
from vigil.llm.words import WordCache, Words, small_batches, spaced_words_of
from vigil.llm.worker_memory import keep
from vigil.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
KNOWN_WORDS = 500_000
HELD_PAIRS = 4_000_000  # counted in a task before they are written
TURN_PAIRS = 4_000_000  # whose counts are sent to all tasks at once
BLOCK = 1 << 18  # counts in one row of a vector
BRANCHES = 64
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
LOOKED_UP = ("n_best", "count_sum")


def default_tokenizer() -> str:
    """Path of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_level_bytes(tokenizer: Tokenizer) -> TokenBytes:
    """What the ids of a byte-level vocabulary stand for.

    Its entries write printable bytes as themselves and the others, in order, as the
    characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    byte_of = dict(zip(map(chr, printable), printable)) | {chr(256 + i): byte for i, byte in enumerate(others)}
    return TokenBytes([bytes(map(byte_of.get, tokenizer.id_to_token(i))) if all(c in byte_of for c in tokenizer.id_to_token(i))
                       else tokenizer.id_to_token(i).encode() for i in range(tokenizer.get_vocab_size())])


class Links(NamedTuple):
    """Alignment of some words: ``numbers`` has a row of ``NUMBERS`` and whether both tokenizers keep all bytes.

    Links are (``word``, ``pair``) with the number of ``times``, by word; a pair is the first id
    times the size of the second vocabulary plus the second id. ``ids``, ``side`` and ``group`` are
    the tokens in the order of groups, those of the first tokenizer before those of the second,
    and ``owner`` is their word.
    """

    numbers: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    times: np.ndarray
    ids: np.ndarray
    side: np.ndarray
    group: np.ndarray
    owner: np.ndarray


class Aligner:
    """Aligns words with the space before them; groups never go on from one word to the next."""

    def __init__(self, tokenizer: str, model: str):
        self.first = Tokenizer.from_file(tokenizer)
        self.first.encode_special_tokens = True
        self.second = open_model(model)
        self.spelled = byte_level_bytes(self.first), piece_bytes(model)
        self.size = self.second.get_piece_size()
        self.space = self.second.piece_to_id(SPACE)

    def pieces_of(self, words: list[str]) -> list[list[int]]:
        """Ids of the second model, which adds a space of its own to what it encodes."""
        found = self.second.encode([word.removeprefix(" ") for word in words], num_threads=1)
        for i, word in enumerate(words):
            if word == " ":
                found[i] = [self.space]
            elif word[0] != " ":
                found[i] = found[i][1:]  # no piece joins a space with the tab or line feed that the word starts with
        return found

    def __call__(self, words: list[str]) -> Links:
        raw = [word.encode() for word in words]
        lists = ([e.ids for e in self.first.encode_batch_fast(words, add_special_tokens=False)],
                 self.pieces_of(words))
        tokens, whole = [], np.ones(len(words), bool)
        for ids, spelled in zip(lists, self.spelled):
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for some in ids for i in some), np.int64, int(counts.sum()))
            data, ends = spelled(flat)
            edges, data = ends[np.append(0, np.cumsum(counts))].tolist(), data.tobytes()
            whole &= np.fromiter((data[a:b] == word for a, b, word in zip(edges, edges[1:], raw)), bool, len(raw))
            tokens.append((flat, np.diff(ends), np.repeat(np.arange(len(ids)), counts)))
        # Bytes are counted through all words that both tokenizers keep.
        tokens = [tuple(column[whole[owner]] for column in (flat, size, owner)) for flat, size, owner in tokens]
        ends = [np.cumsum(size) for _, size, _ in tokens]
        common = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(common, end) for end in ends]
        sizes = [np.bincount(group, minlength=len(common)) for group in groups]
        home = np.zeros(len(common), np.int64)
        home[groups[0]] = tokens[0][2]
        numbers = np.stack([np.bincount(tokens[0][2], minlength=len(words)), np.bincount(tokens[1][2], minlength=len(words)),
                            np.bincount(home, minlength=len(words)),
                            np.bincount(home, sizes[0] * sizes[1], len(words)).astype(np.int64), whole], 1)
        # Equal ids of a group are linked together, so a long run of one token is one link.
        of, a, n_a = _distinct_ids(groups[0], tokens[0][0])
        partner_of, b, n_b = _distinct_ids(groups[1], tokens[1][0])
        partners = np.bincount(partner_of, minlength=len(common))
        repeat = partners[of]
        at = np.arange(repeat.sum()) + np.repeat((np.cumsum(partners) - partners)[of] - (np.cumsum(repeat) - repeat), repeat)
        side, group = np.repeat([0, 1], list(map(len, groups))), np.concatenate(groups)
        order = np.argsort(group * 2 + side, kind="stable")
        return Links(numbers, home[np.repeat(of, repeat)], np.repeat(a, repeat) * self.size + b[at],
                     np.repeat(n_a, repeat) * n_b[at], np.concatenate([ids for ids, *_ in tokens])[order],
                     side[order], group[order], home[group[order]])


def _distinct_ids(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, id and number of the distinct ids of each group."""
    found, times = np.unique(group << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class PairStore:
    """Distinct pairs of each word, from a store that grows with the words met."""

    def __init__(self, align: Aligner):
        self.align = align
        self.clear()

    def clear(self) -> None:
        self.cache, self.pairs, self.used = WordCache(self._rows, KNOWN_WORDS), np.empty(1 << 20, np.int64), 0

    def _rows(self, words: Words, at: np.ndarray) -> np.ndarray:
        links = self.align(words.spell(at))
        if self.used + len(links.pair) > len(self.pairs):
            self.pairs = np.concatenate([self.pairs[:self.used], np.empty(len(self.pairs) + len(links.pair), np.int64)])
        self.pairs[self.used:self.used + len(links.pair)] = links.pair
        many = np.bincount(links.word, minlength=len(at))
        start = self.used + np.cumsum(many) - many
        self.used += len(links.pair)
        return np.stack([start, many, links.numbers[:, -1]], 1)

    def documents_of(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of a slice of texts, and how many of the texts hold each."""
        if self.used > 16 * KNOWN_WORDS:
            self.clear()
        rows, each = self.cache(words)
        owner = words.texts()
        lost = np.bincount(owner, rows[each, 2] == 0, words.last - words.first) > 0
        held = _distinct((owner * len(rows) + each)[~lost[owner]])
        owner, (start, many, _) = held // len(rows), rows[held % len(rows)].T
        at = np.arange(many.sum()) + np.repeat(start - (np.cumsum(many) - many), many)
        room = int(self.pairs[:self.used].max(initial=0)) + 1
        pairs = self.pairs[at]
        if room > 2**62 // max(len(lost), 1):
            raise ValueError("vocabularies too large")
        return np.unique(_distinct(np.repeat(owner, many) * room + pairs) % room, return_counts=True)


def count_pairs(docs: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """First pass: (``a``, ``pair``, ``n``), the documents of one task that hold each pair of ids linked."""

    def run(batches):
        store = keep(("pairs", tokenizer, model), lambda: PairStore(Aligner(tokenizer, model)))
        held: list[tuple[np.ndarray, np.ndarray]] = []
        waiting = 0
        for batch in small_batches(batches):
            for words in spaced_words_of(with_space(batch["text"])):
                held.append(store.documents_of(words))
                waiting += len(held[-1][0])
            if waiting > HELD_PAIRS:
                held = [_summed(held)]
                if len(held[0][0]) > HELD_PAIRS // 2:
                    yield from _rows_of_pairs(held.pop(), store.align.size)
                waiting = sum(len(pairs) for pairs, _ in held)
        if held:
            yield from _rows_of_pairs(_summed(held), store.align.size)

    return docs.select("text").mapInArrow(run, "a int, pair long, n long")


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, each = np.unique(np.concatenate([pairs for pairs, _ in held]), return_inverse=True)
    return pairs, np.bincount(each, np.concatenate([n for _, n in held]), len(pairs)).astype(np.int64)


def _rows_of_pairs(counted: tuple[np.ndarray, np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
    pairs, n = counted
    table = pa.table({"a": pa.array((pairs // size).astype(np.int32)), "pair": pa.array(pairs), "n": pa.array(n)})
    yield from table.to_batches(max_chunksize=1 << 16)


class PairCounts(NamedTuple):
    """Documents per pair at the place that ``hash`` gives it, and whether no pair of its first id has more."""

    hash: PerfectHash
    pairs: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    def find(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of each pair and whether they are the most; 0 and false for unknown pairs."""
        if not len(self.pairs):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        place = self.hash(pairs)
        known = self.pairs[place] == pairs
        return np.where(known, self.documents[place], 0), known & self.best[place]


def turns(distinct: DataFrame) -> list[tuple[int, int]]:
    """Ranges of first ids (the end is exclusive) that have at most ``TURN_PAIRS`` pairs, or one id."""
    found, start, held = [], 0, 0
    for a, n in distinct.groupBy("a").count().orderBy("a").collect():  # a row for each id of the vocabulary at most
        if held and held + n > TURN_PAIRS:
            found.append((start, a))
            start, held = a, 0
        held += n
    return [*found, (start, 2**31 - 1)]


def pair_counts(counted: DataFrame, distinct: DataFrame, first: int, end: int) -> PairCounts:
    """Counts over all tasks for the pairs whose first id lies in a range."""
    inside = F.col("a").between(first, end - 1)
    keys = distinct.where(inside).toArrow()
    a, pairs = keys["a"].to_numpy(), keys["pair"].to_numpy()
    place_of = PerfectHash(pairs)
    shared = counted.sparkSession.sparkContext.broadcast(place_of)
    fields = "branch int, block int, sums binary"
    room = -(-max(len(pairs), 1) // BLOCK) * BLOCK

    def vector(batches):
        sums = np.zeros(room, np.int64)
        for batch in batches:
            np.add.at(sums, shared.value(batch["pair"].to_numpy()), batch["n"].to_numpy())
        branch = TaskContext.get().partitionId() % BRANCHES
        for block, part in enumerate(sums.reshape(-1, BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"branch": pa.array([branch], pa.int32()), "block": pa.array([block], pa.int32()),
                                                  "sums": pa.array([part.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, last = np.zeros(BLOCK, np.int64), None
        for batch in batches:
            for row in batch["sums"]:
                sums += np.frombuffer(row.as_buffer(), np.int64)
            last = batch
        yield pa.RecordBatch.from_arrays([last["branch"][:1], last["block"][:1], pa.array([sums.tobytes()], pa.binary())],
                                         names=["branch", "block", "sums"])

    added = (counted.where(inside).select("pair", "n").mapInArrow(vector, fields)
             .groupBy("branch", "block").applyInArrow(add, fields).groupBy("block").applyInArrow(add, fields))
    documents = np.zeros(room, np.int64)
    for block, sums in added.select("block", "sums").toLocalIterator():
        documents[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(sums, np.int64)
    shared.unpersist()
    place = place_of(pairs)
    most = np.zeros(int(a.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, a, documents[place])
    by_place, best = np.empty(len(pairs), np.int64), np.empty(len(pairs), bool)
    by_place[place], best[place] = pairs, documents[place] == most[a]
    return PairCounts(place_of, by_place, documents[:len(pairs)], best)


class LinkStore:
    """Numbers and groups of each word, with the counts of its links looked up."""

    def __init__(self, align: Aligner, counts: PairCounts):
        self.align, self.counts = align, counts
        # Ids with what follows them: the next id of the same side, the other side, or the next group.
        self.n_ids = max(align.first.get_vocab_size(), align.size)
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.n_ids)]
        self.sizes = np.fromiter(map(len, self.written), np.int64)
        self.clear()

    def clear(self) -> None:
        self.cache, self.text = WordCache(self._rows, KNOWN_WORDS), bytearray()

    def _rows(self, words: Words, at: np.ndarray) -> np.ndarray:
        links = self.align(words.spell(at))
        documents, best = self.counts.find(links.pair)
        looked_up = [np.bincount(links.word, values * links.times, len(at)).astype(np.int64) for values in (best, documents)]
        same_group, same_side = (np.append(x[1:] == x[:-1], False) for x in (links.group, links.side))
        written = links.ids + self.n_ids * np.where(same_group, np.where(same_side, 0, 1), 2)
        sizes = np.bincount(links.owner, self.sizes[written], len(at)).astype(np.int64)
        ends = len(self.text) + np.cumsum(sizes)
        self.text += "".join(map(self.written.__getitem__, written.tolist())).encode()
        return np.column_stack([links.numbers, *looked_up, ends - sizes, ends])

    def __call__(self, words: Words) -> tuple[np.ndarray, list[str]]:
        """A row of ``NUMBERS`` and ``LOOKED_UP`` for each text of a slice, and its groups as text."""
        if len(self.text) > 64 * KNOWN_WORDS:
            self.clear()
        rows, each = self.cache(words)
        spelled = [bytes(self.text[a:b]) for a, b in rows[:, -2:].tolist()]
        sums = np.zeros((len(each) + 1, rows.shape[1] - 2), np.int64)
        np.cumsum(rows[each, :-2], axis=0, out=sums[1:])
        totals = np.diff(sums[words.bounds], axis=0)
        kept = totals[:, len(NUMBERS)] == np.diff(words.bounds)
        each, bounds = each.tolist(), words.bounds.tolist()
        groups = [b"".join([spelled[i] for i in each[a:b]])[:-1].decode() if keep_ else ""
                  for a, b, keep_ in zip(bounds, bounds[1:], kept.tolist())]
        return np.delete(totals, len(NUMBERS), 1) * kept[:, None], groups


def align_tokenizers(docs: DataFrame, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Align all documents: (``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups``).

    ``tokenizer`` is a byte-level tokenizer file, ``model`` a SentencePiece model of type BPE;
    every executor can open both. ``n_links`` counts pairs of occurrences, ``count_sum`` adds up
    the documents that hold each link's pair of ids, and ``n_best`` counts the links that no
    other partner of their first id beats. ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or whose bytes one of the tokenizers does not keep, has
    zeros and no groups. Repeated rows count and return once each. Other columns are ignored.
    """
    tokenizer, model = tokenizer or default_tokenizer(), model or default_model()
    counted = staged(count_pairs(docs, tokenizer, model), "token-pairs")
    distinct = staged(counted.select("a", "pair").distinct(), "distinct-token-pairs")
    found = docs.select("doc_id", "text", *(F.lit(0).cast("long").alias(name) for name in LOOKED_UP))
    ranges = turns(distinct)
    for i, (first, end) in enumerate(ranges):
        found = _with_counts(found, pair_counts(counted, distinct, first, end), tokenizer, model, i == len(ranges) - 1)
        if i < len(ranges) - 1:
            found = staged(found, "aligned-documents")
    return found


def _with_counts(docs: DataFrame, counts: PairCounts, tokenizer: str, model: str, last: bool) -> DataFrame:
    """Second pass: add what ``counts`` knows to ``LOOKED_UP``; the last turn returns the alignment, the others the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    schema = StructType([docs.schema["doc_id"]])
    for name in (*NUMBERS, *LOOKED_UP) if last else LOOKED_UP:
        schema.add(name, LongType())
    schema.add("groups" if last else "text", StringType())
    job = uuid.uuid4().hex

    def run(batches):
        look_up = keep(("links", job), lambda: LinkStore(Aligner(tokenizer, model), shared.value))
        for batch in small_batches(batches):
            numbers, groups = [np.empty((0, len(NUMBERS) + len(LOOKED_UP)), np.int64)], []
            for words in spaced_words_of(with_space(batch["text"])):
                more, spelled = look_up(words)
                numbers.append(more)
                groups += spelled
            columns = dict(zip((*NUMBERS, *LOOKED_UP), np.concatenate(numbers).T))
            for name in LOOKED_UP:
                columns[name] = columns[name] + batch[name].to_numpy()
            values = {"doc_id": batch["doc_id"], "text": batch["text"], "groups": pa.array(groups, pa.string())}
            values |= {name: pa.array(column) for name, column in columns.items()}
            yield pa.RecordBatch.from_pydict({name: values[name] for name in schema.names})

    return docs.mapInArrow(run, schema)


def alignment_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align all stored documents; returns the numbers and a digest of the groups."""
    aligned = align_tokenizers(read_table(spark, tables_dir, "documents"))
    return aligned.select("doc_id", *NUMBERS, *LOOKED_UP,
                          F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
