"""Text scores from a word n-gram model in Elias-Fano tries.

The model gives each word a smoothed probability and corrects it by the word before. It
is cut by hash of the earlier word into parts of bounded size. The first level of a part
holds its words in ascending order, with their counts; monotone pointers lead from a word
to its successors on the second level, whose corrections are stored in 16 bits. A lookup
searches for the successor relative to where the word's own range starts.

Texts go to the model, not the model to the texts: each pair of words is sent to the part
that holds its first word, and what the parts answer is added up for each block of texts. A
task maps one part into memory at a time, and the work grows with the texts alone.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.elias_fano import EliasFano
from vigil.llm.staging import scratch_folder, staged
from vigil.llm.words import BASE, mix, words_of
from vigil.llm.worker_memory import release
from vigil.sources.tables import read_table

KEY_BITS = 48
END, START = 1, 0            # keys of the end of a text and of the place before its first word
SMOOTHING = 0.1
DISCOUNT = 0.75
PART_BYTES = 16 << 20        # text behind one part of the model
COUNTED_BYTES = 8 << 20      # text behind one group of counted pairs
TOKENS_AT_ONCE = 1_000_000
TASK_SHIFT = 40              # blocks of a task are numbered from its partition number times 2 ** 40 on
STEP = 1 / 4096              # of the stored corrections, in powers of ten


def word_pairs(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of a slice with the word before it, and its text; each text ends with ``END``."""
    n_texts = words.last - words.first
    keys = np.maximum(words.keys >> np.uint64(64 - KEY_BITS), np.uint64(2))
    ends = words.bounds[1:]
    tokens = np.insert(keys, ends, np.uint64(END))
    before = np.append(np.uint64(START), tokens[:-1])
    before[before == END] = START
    return before, tokens, np.repeat(np.arange(n_texts), np.diff(words.bounds) + 1)


def pair_hash(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(BASE) + tokens)


def group_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """One of ``parts`` equal ranges of hashes, ascending with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """The ``KEY_BITS`` of each key, without the empty bytes above them."""
    return np.ascontiguousarray(keys.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8].tobytes()


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts in the least width that holds them all, told by the number of bytes."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpack_keys(blocks: Iterable[pa.Scalar]) -> np.ndarray:
    packed = np.frombuffer(b"".join(x.as_py() for x in blocks), np.uint8).reshape(-1, KEY_BITS // 8)
    keys = np.zeros((len(packed), 8), np.uint8)
    keys[:, :KEY_BITS // 8] = packed
    return keys.view("<u8").ravel()


def unpack_counts(blocks: Iterable[pa.Scalar], keys: Iterable[pa.Scalar]) -> np.ndarray:
    """``keys`` has the packed keys that the counts belong to."""
    sizes = ((raw.as_py(), len(key.as_buffer()) * 8 // KEY_BITS) for raw, key in zip(blocks, keys))
    return np.concatenate([np.frombuffer(raw, f"<u{len(raw) // n}").astype(np.int64) for raw, n in sizes])


def count_pairs(docs: DataFrame, groups: int, parts: int) -> DataFrame:
    """Counts of all pairs, however rare, in packed blocks for each of ``parts`` ranges of first words.

    A block has ``before``, ``token``, ``n`` (how often the pair occurs) and ``alone`` (how often its
    token does). The sums of ``n_tokens`` and ``n_distinct`` are those of the texts.

    Pairs are first dealt by hash of the whole pair, so that a frequent word is spread over all
    groups while its pairs still repeat, and then by token.
    """
    def blocks(group: np.ndarray, **columns) -> dict:
        """Blocks of the rows of each group; ``group`` ascends."""
        edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        bounds = list(zip(edges, np.append(edges[1:], len(group))))
        return {"part": pa.array(group[edges], pa.int32()), **{
            name: pa.array([(pack_keys if name in ("before", "token") else pack_counts)(x[a:b]) for a, b in bounds], pa.binary())
            for name, x in columns.items()}}

    def count(batches):
        def grouped(held):
            before, tokens = (np.concatenate(x) for x in zip(*held))
            # In order of their hash, so that each group's pairs lie side by side.
            hashes, first, times = np.unique(pair_hash(before, tokens), return_index=True, return_counts=True)
            found = pa.RecordBatch.from_pydict(blocks(group_of(hashes, groups), before=before[first], token=tokens[first], n=times))
            for i in range(found.num_rows):
                yield found.slice(i, 1)

        release()
        held, size = [], 0
        for batch in batches:
            for words in words_of(batch["text"], fold=True):
                before, tokens, _ = word_pairs(words)
                held.append((before, tokens))
                size += len(tokens)
                if size >= TOKENS_AT_ONCE:
                    yield from grouped(held)
                    held, size = [], 0
        if held:
            yield from grouped(held)
        del held
        release()

    def merge(block: pa.Table) -> pa.Table:
        release()
        before, tokens, times = unpack_keys(block["before"]), unpack_keys(block["token"]), unpack_counts(block["n"], block["before"])
        hashes = pair_hash(before, tokens)
        order = np.argsort(hashes, kind="stable")  # merges the ordered runs
        hashes = hashes[order]
        at = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        before, tokens, times = before[order[at]], tokens[order[at]], np.add.reduceat(times[order], at)
        order = np.argsort(tokens)
        tokens = tokens[order]
        return pa.table(blocks(group_of(tokens << np.uint64(64 - KEY_BITS), groups), before=before[order], token=tokens, n=times[order]))

    def add_alone(block: pa.Table) -> pa.Table:
        release()
        before, tokens, times = unpack_keys(block["before"]), unpack_keys(block["token"]), unpack_counts(block["n"], block["before"])
        distinct, each = np.unique(tokens, return_inverse=True)
        alone = np.bincount(each, times).astype(np.int64)
        part = group_of(before << np.uint64(64 - KEY_BITS), parts)
        order = np.lexsort((each, part))  # equal tokens side by side take less room
        found = blocks(part[order], before=before[order], token=tokens[order], n=times[order], alone=alone[each[order]])
        none = [0] * (len(found["part"]) - 1)
        return pa.table({**found, "n_tokens": pa.array([int(alone.sum()), *none], pa.int64()),
                         "n_distinct": pa.array([len(distinct), *none], pa.int64())})

    packed = "part int, before binary, token binary, n binary"
    return (docs.select("text").mapInArrow(count, packed).groupBy("part").applyInArrow(merge, packed)
            .groupBy("part").applyInArrow(add_alone, f"{packed}, alone binary, n_tokens long, n_distinct long"))


class Part:
    """Words from one range of keys with their counts, and the corrections for what follows them."""

    ARRAYS = {"counts": np.int64, "unseen": np.int16, "corrections": np.int16}
    SERIES = ("words", "pointers", "followers")

    def __init__(self, fields: dict):
        self.__dict__.update(fields)

    @classmethod
    def build(cls, words, counts, unseen, owner, followers, corrections) -> Part:
        """``owner`` is the place of each follower's first word; followers ascend within a word."""
        pointers = np.searchsorted(owner, np.arange(len(words) + 1))
        # Each word's followers go on from the last number of the word before.
        last = np.zeros(len(words) + 1, np.uint64)
        some = np.flatnonzero(np.diff(pointers))
        last[some + 1] = followers[pointers[some + 1] - 1] + np.uint64(1)
        base = np.cumsum(last)[:-1]
        return cls({"words": EliasFano.of(words), "pointers": EliasFano.of(pointers),
                    "followers": EliasFano.of(followers + base[owner]), "counts": counts,
                    "unseen": unseen, "corrections": corrections})

    def to_bytes(self) -> bytes:
        """A list of sizes, then all arrays one after the other, each from a multiple of 8 bytes on."""
        series = [getattr(self, name) for name in self.SERIES]
        arrays = [getattr(self, name).astype(kind) for name, kind in self.ARRAYS.items()]
        arrays += [bits for one in series for bits in (one.low, one.high)]
        sizes = np.array([*map(len, arrays), *(x for one in series for x in (one.width, one.n))], np.int64)
        return b"".join(raw + bytes(-len(raw) % 8) for raw in (a.tobytes() for a in (sizes, *arrays)))

    @classmethod
    def load(cls, data: bytes) -> Part:
        """Map a stored part into memory, from a temporary file that ends with its use."""
        with tempfile.TemporaryFile() as file:
            file.write(data)
            file.flush()
            whole = np.memmap(file, np.uint8, "r")
        kinds = [*cls.ARRAYS.values(), *[np.uint64] * 2 * len(cls.SERIES)]
        sizes = whole[:8 * (len(kinds) + 2 * len(cls.SERIES))].view(np.int64).tolist()
        arrays, at = [], 8 * len(sizes)
        for kind, size in zip(kinds, sizes):
            n_bytes = size * np.dtype(kind).itemsize
            arrays.append(whole[at:at + n_bytes].view(kind))
            at += n_bytes + -n_bytes % 8
        fields, bits, shape = dict(zip(cls.ARRAYS, arrays)), arrays[len(cls.ARRAYS):], sizes[len(kinds):]
        for i, name in enumerate(cls.SERIES):
            fields[name] = EliasFano(*bits[2 * i:2 * i + 2], *shape[2 * i:2 * i + 2])
        return cls(fields)

    def count(self, words: np.ndarray) -> np.ndarray:
        """Training count of each word, 0 if unseen."""
        place, found = self.words.successor(words)
        return np.where(found, self.counts[np.minimum(place, len(self.counts) - 1)], 0)

    def correction(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Log10 of how much likelier each token is after ``before`` than by itself.

        ``before`` ascends; ``tokens`` are follower keys.
        """
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1])[:len(before)])
        heads = before[first]
        start, end, base, unseen = (np.zeros(len(heads), kind) for kind in (np.int64, np.int64, np.uint64, np.float64))
        place, known = self.words.successor(heads)
        at, place = np.flatnonzero(known), place[known]
        unseen[at] = self.unseen[place] * STEP
        start[at], end[at] = self.pointers[place], self.pointers[place + 1]
        later = at[start[at] > 0]
        base[later] = self.followers[start[later] - 1] + np.uint64(1)
        each = np.repeat(np.arange(len(heads)), np.diff(np.append(first, len(before))))
        out = unseen[each]
        some = np.flatnonzero((start < end)[each])
        each = each[some]
        place, found = self.followers.successor(base[each] + tokens[some])
        found &= (place >= start[each]) & (place < end[each])
        out[some[found]] = self.corrections[place[found]] * STEP
        return out


def follower_key(tokens: np.ndarray) -> np.ndarray:
    """32 bits that tell the followers of one word apart."""
    return mix(tokens) >> np.uint64(32)


class Model(NamedTuple):
    """``parts`` has ``part`` (one of ``n_parts`` ranges of words), ``share`` and ``model``.

    ``shares`` are the numbers of tasks among which the questions to each part are dealt, more
    than one if its words are frequent. ``n_tokens`` and ``n_distinct`` are those of the training texts.
    """

    parts: DataFrame
    n_parts: int
    n_tokens: int
    n_distinct: int
    shares: np.ndarray

    def first_tasks(self) -> np.ndarray:
        """Number of the first task of each part, and of all tasks."""
        return np.append(0, np.cumsum(self.shares))


def train(docs: DataFrame) -> Model:
    """Learn from the whole column ``text``; null counts as empty."""
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    with scratch_folder(docs.sparkSession, "word-pairs") as folder:
        pairs = staged(count_pairs(docs, 1 + size // COUNTED_BYTES, parts), "word-pairs", folder)
        n_tokens, n_distinct = pairs.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("n_tokens", "n_distinct"))).first()

        def build(block: pa.Table) -> pa.Table:
            release()
            # A word is followed by something each time it occurs, and a text ends as often as it starts.
            words, owner = np.unique(unpack_keys(block["before"]), return_inverse=True)
            times = unpack_counts(block["n"], block["before"])
            counts = np.bincount(owner, times).astype(np.int64)
            left = DISCOUNT * np.bincount(owner) / counts  # for words that never followed
            alone = (unpack_counts(block["alone"], block["before"]) + SMOOTHING) / (n_tokens + SMOOTHING * (n_distinct + 1))
            more = (times - DISCOUNT) / counts[owner] / alone + left[owner]
            unseen, value = (np.clip(np.round(np.log10(x) / STEP), -32767, 32767).astype(np.int16) for x in (left, more))
            del times, alone, more
            keys = follower_key(unpack_keys(block["token"]))
            order = np.argsort(owner.astype(np.uint64) << np.uint64(32) | keys)
            part = Part.build(words, counts, unseen, owner[order], keys[order], value[order])
            share = 1 + int(counts.sum()) * parts // n_tokens
            return pa.table({"part": block["part"][:1], "share": pa.array([share], pa.int64()),
                             "model": pa.array([part.to_bytes()], pa.binary())})

        built = staged(pairs.groupBy("part").applyInArrow(build, "part int, share long, model binary"), "model-parts")
    shares = np.ones(parts, np.int64)  # one number for every PART_BYTES of text
    for part, share in built.select("part", "share").toLocalIterator():
        shares[part] = share
    return Model(built, parts, n_tokens, n_distinct, shares)


def questions(docs: DataFrame, model: Model) -> DataFrame:
    """What texts ask of each model part: blocks of words, each with the words that follow it.

    ``texts`` are the places in the ``block`` of the texts that have such words; ``owner`` is the
    text of each of the ``followers``, and ``times`` is how many of them each of ``heads`` has.
    ``ids`` has each ``doc_id`` of the block, in the question to the first part alone.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    n_parts, shares, first = model.n_parts, model.shares, model.first_tasks()

    def deal(held, block: int, turn: int):
        ids, slices = pa.concat_arrays([x[0] for x in held]), [x[1] for x in held]
        shift = np.cumsum([0, *(len(x[0]) for x in held)])
        before, tokens, owner = (np.concatenate(x) for x in zip(*slices))
        owner += np.repeat(shift[:-1], [len(x[2]) for x in slices])
        order = np.argsort(before, kind="stable")
        before, followers, owner = before[order], follower_key(tokens[order]), owner[order]
        parts, starts = np.unique(group_of(before << np.uint64(64 - KEY_BITS), n_parts), return_index=True)
        for part, a, b in zip(parts.tolist(), starts, np.append(starts[1:], len(before))):
            texts, each = np.unique(owner[a:b], return_inverse=True)
            heads, times = np.unique(before[a:b], return_counts=True)
            raw = {"texts": texts.astype("<u4"), "owner": each.astype(np.min_scalar_type(len(texts))),
                   "followers": followers[a:b].astype("<u4")}
            yield pa.record_batch({
                "part": pa.array([part], pa.int32()), "task": pa.array([first[part] + turn % shares[part]], pa.int32()),
                "block": pa.array([block], pa.int64()),
                # The first part holds START, which every text has.
                "ids": pa.nulls(1, pa.list_(ids.type)) if part else pa.ListArray.from_arrays([0, len(ids)], ids),
                "heads": pa.array([pack_keys(heads)], pa.binary()), "times": pa.array([pack_counts(times)], pa.binary()),
                **{name: pa.array([values.tobytes()], pa.binary()) for name, values in raw.items()}})

    def run(batches):
        release()
        task = TaskContext.get().partitionId()
        block, turn, held, size = task << TASK_SHIFT, task, [], 0
        for batch in batches:
            for words in words_of(batch["text"], fold=True):
                pairs = word_pairs(words)
                held.append((batch["doc_id"].slice(words.first, words.last - words.first), pairs))
                size += len(pairs[0])
                if size >= TOKENS_AT_ONCE:
                    yield from deal(held, block, turn)
                    block, turn, held, size = block + 1, turn + 1, [], 0
        if held:
            yield from deal(held, block, turn)
        del held
        release()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"part int, task int, block long, ids array<{kind}>, heads binary, times binary, texts binary, owner binary, followers binary")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every whole text: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    Tokens are the words, with A to Z in lower case, and one end; a null text is just the
    end. Both scores are sums of log10 probabilities, ``base_score`` without the word before.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    whole = model.n_tokens + SMOOTHING * (model.n_distinct + 1)

    def answer(batches):
        release()
        number = part = None
        for batch in batches:
            for i in range(batch.num_rows):
                if batch["model"][i].is_valid:
                    number, part = batch["part"][i], Part.load(batch["model"][i].as_py())
                    continue
                heads, times = unpack_keys([batch["heads"][i]]), unpack_counts([batch["times"][i]], [batch["heads"][i]])
                followers = np.frombuffer(batch["followers"][i].as_py(), "<u4")
                owner = batch["owner"][i].as_py()
                owner = np.frombuffer(owner, f"<u{len(owner) // len(followers)}")
                n_texts = len(batch["texts"][i].as_py()) // 4
                counts, more = np.zeros(len(heads), np.int64), np.zeros(len(followers))
                if batch["part"][i] == number:  # else no training text has a word of this part
                    counts, more = part.count(heads), part.correction(np.repeat(heads, times), followers.astype(np.uint64))
                # Every token of a text comes before another once, if its end counts as its start.
                base = np.where(counts > 0, np.log10((counts + SMOOTHING) / whole), 0)
                sums = [np.bincount(owner, each, n_texts) for each in (
                    np.ones(len(owner)), np.repeat(counts > 0, times), np.repeat(base, times), more)]
                yield pa.record_batch({**{name: batch[name].slice(i, 1) for name in ("block", "ids", "texts")},
                                       "sums": pa.array([np.stack(sums).tobytes()], pa.binary())})

    def add(block: pa.Table) -> pa.Table:
        ids = block["ids"].combine_chunks().flatten()
        total = np.zeros((4, len(ids)))
        for texts, sums in zip(block["texts"].to_pylist(), block["sums"].to_pylist()):
            total[:, np.frombuffer(texts, "<u4")] += np.frombuffer(sums).reshape(4, -1)
        n_tokens, n_known = total[:2].astype(np.int64)
        return pa.table({"doc_id": ids, "n_tokens": n_tokens, "n_known": n_known, "base": total[2], "more": total[3]})

    # Each share has a task of its own; the part comes before the questions to it, which then pass by block after block.
    first = model.first_tasks()
    places = docs.sparkSession.createDataFrame([(part, int(at)) for part, at in enumerate(first[:-1])], "part int, first int")
    parts = model.parts.join(F.broadcast(places), "part").select(  # eight bytes for every PART_BYTES of text
        "part", F.explode(F.sequence("first", (F.col("first") + F.col("share") - 1).cast("int"))).alias("task"), "model")
    answers = (questions(docs, model).unionByName(parts, allowMissingColumns=True).repartitionById(int(first[-1]), F.col("task"))
               .sortWithinPartitions(F.col("model").isNull())
               .mapInArrow(answer, f"block long, ids array<{kind}>, texts binary, sums binary"))
    # A block has about a million tokens, and its sums no more numbers than four times that.
    scored = answers.groupBy("block").applyInArrow(add, f"doc_id {kind}, n_tokens long, n_known long, base double, more double")
    base = F.col("base") + (F.col("n_tokens") - F.col("n_known")) * F.log10(F.lit(SMOOTHING / whole))
    return scored.select("doc_id", "n_tokens", "n_known", base.alias("base_score"), (base + F.col("more")).alias("score"))


def held_out(doc_id: Column) -> Column:
    """The tenth of the documents that the model does not learn from."""
    return F.crc32(doc_id.cast("string")) % 10 == 0


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all stored documents with a model of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
