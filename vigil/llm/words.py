"""Words of whole text columns as numpy arrays.

A word is a maximal run of bytes other than ASCII white space. Texts are
handled in slices of about ``SLICE`` bytes whose words are found and hashed
with array operations, so the cost per word does not include a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

LETTER, STOP = 1, 4
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(65, 91), *range(97, 123)]] = LETTER
KINDS[[ord(","), ord(".")]] = STOP

IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
IS_TERM = np.arange(256) >= 128
IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[9, 10, 32]] = True
MAYBE_SPACE = np.zeros(256, bool)
MAYBE_SPACE[[0xC2, 0x80, 0x81, 0x9A, 0xA0]] = True  # second last bytes of white space beyond ASCII


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all their bits (one-to-one)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_KEYS = BYTE_KEYS.copy()
FOLDED_KEYS[65:91] = BYTE_KEYS[97:123]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * SLICE), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


class Words(NamedTuple):
    """Words of the texts ``first`` to ``last`` (exclusive) of a column.

    ``starts`` and ``ends`` are byte positions in ``data``; ``bounds[i]`` is the
    number of words before text ``first + i``; ``keys`` are 64-bit hashes.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    def texts(self) -> np.ndarray:
        """Index of each word's text, counted from ``first``."""
        return np.repeat(np.arange(self.last - self.first), np.diff(self.bounds))

    def spell(self, at: np.ndarray) -> list[str]:
        """The words at these positions, as strings."""
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace")
                for a, b in zip(self.starts[at].tolist(), self.ends[at].tolist())]


def words_of(texts: pa.Array, fold: bool = False, stops: bool = False, size: int = SLICE) -> Iterator[Words]:
    """Words of a string column, slice by slice; null counts as empty.

    With ``fold``, the letters A to Z hash like a to z. With ``stops``, words also
    end between an ASCII letter and a full stop or comma. A slice has about ``size`` bytes.
    """
    for first, last, data, offsets in _slices(texts, size):
        yield _words(first, last, data, offsets, fold, stops)


def terms_of(texts: pa.Array, size: int = SLICE) -> Iterator[Words]:
    """Runs of ASCII letters and digits and of characters beyond ASCII; A to Z hash like a to z."""
    for first, last, data, offsets in _slices(texts, size):
        yield _hashed(first, last, data, offsets, *_runs(IS_TERM[data], offsets), True)


def spaced_words_of(texts: pa.Array, size: int = SLICE) -> Iterator[Words]:
    """Words with the white space before them, which cover each text without a gap.

    Texts are cut before each space, tab or line feed that follows another character than
    white space. Tokenizers that never join a character and the white space after it give
    the same tokens for these parts as for the whole text.
    """
    for first, last, data, offsets in _slices(texts, size):
        cut = np.zeros(len(data), bool)
        before = data[:-1]
        cut[1:] = IS_BREAK[data[1:]] & (before > 32)
        # A character of several bytes before the cut may be white space itself.
        cut[2:] &= ~((before[1:] >= 128) & MAYBE_SPACE[data[:-2]])
        cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(cut)
        yield _hashed(first, last, data, offsets, starts, np.append(starts[1:], len(data))[:len(starts)], False)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is derived from a batch stays small."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _slices(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last text (exclusive) of each slice, its bytes, and where each text starts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, places, raw = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _words(first: int, last: int, data: np.ndarray, offsets: np.ndarray, fold: bool, stops: bool) -> Words:
    inside = IS_WORD[data]
    cuts = offsets
    if stops:
        kinds = KINDS[data]
        cuts = np.append(offsets, np.flatnonzero(kinds[1:] + kinds[:-1] == LETTER + STOP) + 1)
    starts, ends = _runs(inside, cuts)
    return _hashed(first, last, data, offsets, starts, ends, fold)


def _runs(inside: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are ``inside``, which also end at each cut."""
    edge = np.empty(len(inside) + 1, bool)
    np.logical_not(inside, out=edge[:-1])
    edge[cuts] = True
    ends = np.flatnonzero(inside & edge[1:]) + 1
    edge[1:] = ~inside
    edge[cuts] = True
    return np.flatnonzero(inside & edge[:-1]), ends


def _hashed(first: int, last: int, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
            fold: bool) -> Words:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((FOLDED_KEYS if fold else BYTE_KEYS)[data] * powers(BASE, len(data)), out=sums[1:])
    keys = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    return Words(first, last, data, offsets, starts, ends, np.searchsorted(starts, offsets), keys)


class WordCache:
    """Values computed once per distinct word and looked up afterwards.

    ``compute`` turns the words at some positions of a slice into an array of
    rows. The cache lives as long as its worker and starts again when it holds
    ``limit`` words, so its memory is bounded; the results do not depend on it.
    """

    def __init__(self, compute, limit: int = 3_000_000):
        self.compute, self.limit = compute, limit
        self.keys, self.rows = np.empty(0, np.uint64), None

    def __call__(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the slice's distinct words, and each word's index in them."""
        distinct, at, each = np.unique(words.keys, return_index=True, return_inverse=True)
        place = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inner = place < len(self.keys)
        known[inner] = self.keys[place[inner]] == distinct[inner]
        if not known.all() or self.rows is None:
            new = self.compute(words, at[~known])
            if self.rows is None or len(self.keys) > self.limit:
                rows = np.empty((len(distinct), *new.shape[1:]), new.dtype)
                if known.any():
                    rows[known] = self.rows[place[known]]
                rows[~known] = new
                self.keys, self.rows = distinct, rows
                return rows, each
            self.keys = np.insert(self.keys, place[~known], distinct[~known])
            self.rows = np.insert(self.rows, place[~known], new, axis=0)
            place = np.searchsorted(self.keys, distinct)
        return self.rows[place], each
