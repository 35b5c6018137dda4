"""Token ids of whole texts, encoding each distinct word once.

The tokenizer must drop white space and treat runs of letters apart from full stops
and commas, as lower-casing word vocabularies with end-of-word marks do. Then the ids
of a text are those of its words, cut with ``words_of(texts, stops=True)``.
"""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from vigil.llm.words import WordCache, Words
from vigil.llm.worker_memory import keep

TOKENIZER_FILE = "word_bpe_49k.json"


def default_tokenizer() -> str:
    """Path of the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class IdStore:
    """Ids per distinct word, in a store that grows with the words met."""

    def __init__(self, limit: int = 3_000_000):
        self.cache = WordCache(self._encode, limit)
        self.ids, self.used = np.empty(1 << 20, np.uint32), 0

    def ids_of(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word."""
        raise NotImplementedError

    def _encode(self, words: Words, at: np.ndarray) -> np.ndarray:
        """Start and length in the store of each word's ids."""
        encoded = self.ids_of(words.spell(at))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(lengths.sum()))
        if self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(len(self.ids) + len(flat), np.uint32)])
        self.ids[self.used:self.used + len(flat)] = flat
        starts = self.used + np.cumsum(lengths) - lengths
        self.used += len(flat)
        return np.stack([starts, lengths], 1)

    def counts(self, words: Words) -> np.ndarray:
        """Number of ids of each word of a slice."""
        rows, each = self._rows(words)
        return rows[each, 1]

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice in order, and the number of ids before each text (and the total)."""
        rows, each = self._rows(words)
        lengths = rows[each, 1]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        place = np.arange(total) + np.repeat(rows[each, 0] - (ends - lengths), lengths)
        return self.ids[place], np.append(0, ends)[words.bounds]

    def _rows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        if self.used > 8 * self.cache.limit:  # start again rather than grow without end
            self.cache, self.used = WordCache(self._encode, self.cache.limit), 0
        return self.cache(words)


class Encoder(IdStore):
    """Ids of words by a tokenizer file."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def ids_of(self, words: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]


def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
    return keep(("encoder", path), lambda: Encoder(path))
