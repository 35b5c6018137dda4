"""Harmonic packing of documents into token sequences of one capacity.

A document is cut into pieces whose lengths are the capacity divided by 1, 2, 4, 8 and
so on. Each length is a class, and a sequence of the class for ``capacity / k`` takes
exactly ``k`` pieces, so every task fills its own sequences without looking at others
and without padding. The few pieces left at the end of a task, less than one sequence
of each class, are put together from the longest to the shortest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.tokens import default_tokenizer, encoder
from vigil.llm.words import words_of
from vigil.sources.tables import read_table

CAPACITY = 2048
END_ID = 1
TASK_SHIFT = 40  # sequence numbers of a task start at its partition number times 2 ** 40


def cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and length of each piece of documents with these lengths, in document order."""
    whole = lengths // capacity
    sizes = capacity >> np.arange(1, capacity.bit_length())
    rest = (lengths % capacity)[:, None] & sizes
    times = np.concatenate([whole[:, None], rest > 0], axis=1).ravel()
    pieces = np.repeat(np.tile(np.append(capacity, sizes), len(lengths)), times)
    return np.repeat(np.repeat(np.arange(len(lengths)), len(sizes) + 1), times), pieces


class TaskPacker:
    """Fills sequences class by class; holds less than one sequence of each class."""

    def __init__(self, capacity: int, first: int):
        self.capacity, self.next, self.open = capacity, first, {}

    def add(self, pieces: pa.Table):
        """Place new pieces; yields those of sequences that are now full."""
        lengths = pieces["length"].to_numpy()
        for size in np.unique(lengths).tolist():
            waiting = pieces.take(np.flatnonzero(lengths == size))
            if size in self.open:
                waiting = pa.concat_tables([self.open[size], waiting])
            each = self.capacity // size
            full = len(waiting) // each
            if full:
                slots = np.arange(full * each)
                yield self._placed(waiting.slice(0, full * each), self.next + slots // each, slots % each * size)
                self.next += full
            # A copy, so that the batch it came from can be freed.
            self.open[size] = waiting.take(np.arange(full * each, len(waiting)))

    def finish(self):
        """Place what is left: full sequences first, then one for each power of two that remains."""
        left = [self.open[size] for size in sorted(self.open, reverse=True) if len(self.open[size])]
        if not left:
            return
        pieces = pa.concat_tables(left)
        ends = np.cumsum(pieces["length"].to_numpy())
        starts = ends - pieces["length"].to_numpy()
        total = int(ends[-1])
        full, rest = total // self.capacity, total % self.capacity
        edges = np.append(np.arange(full + 1) * self.capacity,
                          [total - rest % bit for bit in (1 << b for b in range(rest.bit_length() - 1, -1, -1))
                           if rest & bit]).astype(np.int64)
        sequence = np.searchsorted(edges, starts, side="right") - 1
        yield self._placed(pieces, self.next + sequence, starts - edges[sequence])

    @staticmethod
    def _placed(pieces: pa.Table, sequence: np.ndarray, offset: np.ndarray) -> pa.Table:
        return (pieces.append_column("sequence_id", pa.array(sequence, pa.int64()))
                .append_column("offset", pa.array(offset, pa.int64())))


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Cut all documents into pieces and place them in sequences of ``capacity`` tokens.

    ``capacity`` is a power of two; ``tokenizer`` is a tokenizer file that every
    executor can open. Each document is its token ids and then the end id; a null text
    is just the end id. Returns per piece ``doc_id``, ``start``, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset``.
    All sequences are full or a power of two long. Other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encode = encoder(path).encode
        packer = TaskPacker(capacity, TaskContext.get().partitionId() << TASK_SHIFT)
        for batch in batches:
            for words in words_of(batch["text"], stops=True):
                ids, bounds = encode(words)
                ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
                lengths = np.diff(bounds) + 1
                owner, length = cut(lengths, capacity)
                ends = np.cumsum(length)
                before = np.cumsum(lengths) - lengths
                pieces = pa.table({
                    "doc_id": batch["doc_id"].take(pa.array(owner + words.first)),
                    "start": pa.array(ends - length - before[owner], pa.int64()),
                    "length": pa.array(length, pa.int64()),
                    "ids": pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), len(length),
                        [None, pa.py_buffer(np.append(0, ends).astype(np.int64) * 4), pa.py_buffer(ids)]
                    ).cast(pa.binary()),
                    "doc_tokens": pa.array(lengths[owner], pa.int64())})
                for placed in packer.add(pieces):
                    yield from placed.combine_chunks().to_batches()
        for placed in packer.finish():
            yield from placed.combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all stored documents into sequences of 2,048 tokens, with a checksum of each piece's ids."""
    return pack(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
