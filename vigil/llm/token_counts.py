"""Token counts that follow edits without encoding whole texts again.

A text is cut into leaves of ``LEAF_WORDS`` words. Two segment trees over them hold the
characters and the tokens below each node. An edit looks up the leaves it touches by
character position, encodes only their new text, and updates the sums above them. A leaf
always ends in white space, so its tokens do not depend on its neighbours; where an edit
removes that white space, the next leaf joins the region that is encoded.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigil.llm.tokens import default_tokenizer, encoder
from vigil.llm.words import words_of

LEAF_WORDS = 16
KNOWN_WORDS = 1_000_000
WORD = re.compile(r"[^\t-\r ]+")
TREES = "chars array<int>, tokens array<int>"


def leaf_sums(values: np.ndarray, leaves: np.ndarray) -> list[np.ndarray]:
    """Segment trees over runs of ``values``: text ``i`` has the next ``leaves[i]`` of them.

    A tree is an array in heap order: node ``k`` is the sum of nodes ``2k`` and ``2k + 1``,
    node 1 the whole text, and the last half are the leaves.
    """
    trees: list = [None] * len(leaves)
    starts = np.cumsum(leaves) - leaves
    widths = 1 << np.ceil(np.log2(np.maximum(leaves, 1))).astype(int)
    for width in np.unique(widths).tolist():
        mine = np.flatnonzero(widths == width)
        grid = np.zeros((len(mine), 2 * width), np.int32)
        place = np.arange(width)
        inside = place < leaves[mine, None]
        grid[:, width:][inside] = values[(starts[mine, None] + place)[inside]]
        for node in range(width - 1, 0, -1):
            grid[:, node] = grid[:, 2 * node] + grid[:, 2 * node + 1]
        for i, tree in zip(mine.tolist(), grid):
            trees[i] = tree
    return trees


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the trees ``chars`` and ``tokens`` to ``docs``; ``tokens[1]`` is the count of the text.

    All columns stay. A null or empty text has trees of zeros.
    """
    path = tokenizer or default_tokenizer()

    def run(batches):
        counts_of = encoder(path).counts
        for batch in batches:
            chars, tokens = [], []
            for words in words_of(batch["text"], stops=True):
                # Leaves start at every 16th word that follows white space, and at the text's start.
                after_space = np.isin(words.data[np.maximum(words.starts - 1, 0)], [9, 10, 11, 12, 13, 32])
                place = np.arange(len(words.starts)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
                spaced = np.cumsum(after_space)
                group = spaced - np.repeat(np.append(0, spaced)[words.bounds[:-1]], np.diff(words.bounds))
                opens = np.flatnonzero(after_space & (group % LEAF_WORDS == 0) & (place > 0))
                owner = words.texts()[opens]
                edges = np.sort(np.append(words.starts[opens], words.offsets[:-1]), kind="stable")
                leaves = np.bincount(owner, minlength=words.last - words.first) + 1
                letters = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
                sizes = np.diff(letters[np.append(edges, words.offsets[-1])])
                before = np.append(0, np.cumsum(counts_of(words)))
                sums = np.diff(before[np.searchsorted(words.starts, np.append(edges, words.offsets[-1]))])
                chars += leaf_sums(sizes, leaves)
                tokens += leaf_sums(sums, leaves)
            added = [pa.array(trees, pa.list_(pa.int32())) for trees in (chars, tokens)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "chars", "tokens"])

    kept = docs.drop("chars", "tokens")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, {TREES}")


class Text:
    """One text with its trees; ``encoded`` counts the characters that edits made it encode."""

    def __init__(self, text: str, chars: np.ndarray, tokens: np.ndarray, count):
        self.text, self.chars, self.tokens, self.count, self.encoded = text, chars.copy(), tokens.copy(), count, 0

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Leaf node that holds a character position, and the position where it starts."""
        node, start, width = 1, 0, len(self.chars) // 2
        while node < width:
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace ``length`` characters from ``start``."""
        first, begin = self.leaf_at(start)
        last, end = first, begin + int(self.chars[first])
        while end < start + length or (end < len(self.text) and not self._ends_in_space(begin, end, start, length, replacement)):
            last += 1
            end += int(self.chars[last])
        region = self.text[begin:start] + replacement + self.text[start + length:end]
        self.text = self.text[:begin] + region + self.text[end:]
        self.encoded += len(region)
        self._set(first, len(region), self.count(region))
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)

    def _ends_in_space(self, begin: int, end: int, start: int, length: int, replacement: str) -> bool:
        """Whether the region that ends at ``end`` is empty or ends in white space after the edit."""
        last = self.text[start + length:end][-1:] or replacement[-1:] or self.text[begin:start][-1:]
        return not last or last in "\t\n\x0b\x0c\r "

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more, ids = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more
            self.tokens[node] += ids
            node //= 2


@cache
def _region_counter(path: str):
    """Counts the tokens of short texts, remembering a bounded number of words."""
    tokenizer, known = encoder(path).tokenizer, {}

    def count(region: str) -> int:
        total = 0
        for word in WORD.findall(region):
            if word not in known:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                known[word] = len(tokenizer.encode(word, add_special_tokens=False).ids)
            total += known[word]
        return total

    return count


def apply_edits(counted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and trees, encoding only what they touch.

    ``counted`` comes from ``count_tokens`` and has ``edits``, an array of (``start``,
    ``length``, ``replacement``) that apply one after the other; positions count characters
    from 0 and are cut to the text. Null edits, null parts and null texts change nothing.
    Returns all other columns with the new ``text`` and trees, and ``encoded_chars``.
    """
    path = tokenizer or default_tokenizer()
    kept = counted.drop("encoded_chars")

    def run(batches):
        count = _region_counter(path)
        for batch in batches:
            columns = {name: batch[name] for name in batch.schema.names}
            texts, chars, tokens, encoded = [], [], [], []
            for text, sizes, sums, edits in zip(batch["text"], batch["chars"], batch["tokens"], batch["edits"].to_pylist()):
                state = Text(text.as_py(), sizes.values.to_numpy(), sums.values.to_numpy(), count)
                for edit in edits or []:
                    if state.text is not None and edit and None not in edit.values():
                        start = min(max(edit["start"], 0), len(state.text))
                        length = min(max(edit["length"], 0), len(state.text) - start)
                        state.edit(start, length, edit["replacement"])
                texts.append(state.text)
                chars.append(state.chars)
                tokens.append(state.tokens)
                encoded.append(state.encoded)
            columns |= {"text": pa.array(texts, pa.string()), "chars": pa.array(chars, pa.list_(pa.int32())),
                        "tokens": pa.array(tokens, pa.list_(pa.int32())), "encoded_chars": pa.array(encoded, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{fields}, encoded_chars long")
