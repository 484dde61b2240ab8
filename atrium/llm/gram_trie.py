"""A compact trie of word n-grams: Elias-Fano pointers and quantised smoothed probabilities.

The first level holds words, the second the words that follow each of them, the third those that
follow each pair.  A level is one array; monotone pointers tell where the followers of each entry of
the level above begin.  An n-gram is found level by level, by searching among the followers of its
context only.  The levels are written to a file that is mapped into memory, so only what is asked for
is read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

DISCOUNT = 0.75
# Codes from 1 up stand for probabilities that fall by this many steps per power of two; 0 is none.
STEPS = 1400


def quantised(p: np.ndarray) -> np.ndarray:
    """16-bit codes of probabilities down to 2^-46, each within 0.025 % of its value; 0 stays 0."""
    codes = np.zeros(len(p), np.uint16)
    some = p > 0
    codes[some] = np.clip(np.rint(-np.log2(p[some]) * STEPS), 0, 65534).astype(np.uint16) + 1
    return codes


def restored(codes: np.ndarray) -> np.ndarray:
    return np.where(codes > 0, np.exp2((1 - codes.astype(np.float64)) / STEPS), 0.0)


def coded_pointers(values: np.ndarray) -> dict[str, np.ndarray]:
    """Rising numbers from 0 in Elias-Fano form: their lower bits as they are, the upper ones in unary."""
    n, top = len(values), int(values[-1])
    low_bits = max(0, (top // n).bit_length() - 1)
    upper = (values >> low_bits) + np.arange(n)
    high = np.zeros((int(upper[-1]) // 64 + 1) * 64, np.uint8)
    high[upper] = 1
    low = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
    return {"shape": np.array([n, low_bits]), "high": np.packbits(high, bitorder="little").view("<u8"),
            "low": np.append(np.packbits(low, bitorder="little"), np.zeros(8, np.uint8))}


class Pointers:
    """Reads single numbers of :func:`coded_pointers`."""

    def __init__(self, shape: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.n, self.low_bits = shape.tolist()
        self.high, self.low = high, np.ndarray(max(len(low) - 7, 1), "<u8", low, strides=(1,))
        self.ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, i, side="right")
        bits = self.high[word]
        rank = i - self.ones[word] + np.bitwise_count(bits)
        at = np.zeros(len(i), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            above = rank >= below
            rank -= below * above
            at += width * above
            bits = bits >> (above * np.uint64(width))
        value = word * 64 + at - i << self.low_bits
        if self.low_bits:
            first = i * self.low_bits
            value |= (self.low[first >> 3] >> (first & 7).astype(np.uint64) & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)
        return value


def successors(level: np.ndarray, begin: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted word stands in ``level`` between its own bounds, or -1."""
    low, high = begin.copy(), end.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        middle = low[open_] + high[open_] >> 1
        right = level[middle] < wanted[open_]
        low[open_[right]] = middle[right] + 1
        high[open_[~right]] = middle[~right]
        open_ = open_[low[open_] < high[open_]]
    found = low < end
    found[found] = level[low[found]] == wanted[found]
    return np.where(found, low, -1)


def build(words: np.ndarray, pairs: tuple[np.ndarray, ...], triples: tuple[np.ndarray, ...],
          shared: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    """The levels of the trie as flat arrays.

    ``pairs`` has each pair's first word, its second as 32 bits, and a count; ``triples`` the place
    in ``pairs`` of the first two words, the third as 32 bits, and a count.  Both may repeat n-grams,
    whose counts add up; those that sum to 0 were only asked about and must not be passed.  ``words``
    are the first words in order.  ``shared`` has words whose followers lie in several tries, with
    their counts over all of them.
    """
    first, second, n = pairs
    keys, pair = np.unique(np.searchsorted(words, first).astype(np.uint64) << np.uint64(32) | second, return_inverse=True)
    n = np.bincount(pair, n, len(keys))
    context = (keys >> np.uint64(32)).astype(np.int64)
    total = np.bincount(context, n, len(words)).astype(np.int64)
    _, here, there = np.intersect1d(words, shared[0], assume_unique=True, return_indices=True)
    total[here] = shared[1][there]
    above, third, m = triples
    keys3, triple = np.unique(pair[above].astype(np.uint64) << np.uint64(32) | third, return_inverse=True)
    m = np.bincount(triple, m, len(keys3))
    context3 = (keys3 >> np.uint64(32)).astype(np.int64)
    total3, followers3 = np.bincount(context3, m, len(keys)), np.bincount(context3, minlength=len(keys))
    trie = {"words": words, "total": total, "second": keys.astype(np.uint32), "p2": quantised((n - DISCOUNT) / total[context]),
            "backoff": quantised(DISCOUNT * followers3 / np.maximum(total3, 1)),
            "third": keys3.astype(np.uint32), "p3": quantised((m - DISCOUNT) / total3[context3])}
    for name, contexts, size in (("to2", context, len(words)), ("to3", context3, len(keys))):
        begins = np.concatenate([[0], np.cumsum(np.bincount(contexts, minlength=size))])
        trie |= {f"{name}_{part}": values for part, values in coded_pointers(begins).items()}
    return trie


class Trie:
    """Looks n-grams up in the arrays of :func:`build`."""

    def __init__(self, levels: dict[str, np.ndarray]):
        self.levels = levels
        self.to2, self.to3 = (Pointers(*(levels[f"{name}_{part}"] for part in ("shape", "high", "low"))) for name in ("to2", "to3"))

    def _below(self, pointers: Pointers, level: str, context: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        # Pointers are read once per context, however many words are asked for after it.
        known, bounds = np.flatnonzero(context >= 0), np.zeros((2, len(context)), np.int64)
        bounds[:, known] = pointers[context[known]], pointers[context[known] + 1]
        return successors(self.levels[level], *np.repeat(bounds, sizes, axis=1), wanted)

    def _values(self, name: str, at: np.ndarray) -> np.ndarray:
        values = np.zeros(len(at), self.levels[name].dtype)
        values[at >= 0] = self.levels[name][at[at >= 0]]
        return values

    def followers(self, at: np.ndarray) -> np.ndarray:
        """How many different words follow each word, given by its place in the first level."""
        found = np.zeros(len(at), np.int64)
        known = at[at >= 0]
        found[at >= 0] = self.to2[known + 1] - self.to2[known]
        return found

    def look_up(self, words: np.ndarray, n2: np.ndarray, second: np.ndarray, n3: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, ...]:
        """(count and followers of each word, codes of each pair and its backoff, codes of each triple).

        ``n2`` says how many of the ``second`` words are asked for after each word, ``n3`` how many
        of the ``third`` after each pair.
        """
        own = self.levels["words"]
        at = np.searchsorted(own, words)
        known = at < len(own)
        known[known] = own[at[known]] == words[known]
        at = np.where(known, at, -1)
        pair = self._below(self.to2, "second", at, n2, second)
        triple = self._below(self.to3, "third", pair, n3, third)
        return self._values("total", at), self.followers(at), self._values("p2", pair), self._values("backoff", pair), self._values("p3", triple)


@contextmanager
def mapped(levels: dict[str, np.ndarray], folder: str) -> Iterator[Trie]:
    """The trie, its levels read from a memory-mapped file in ``folder``, which is removed afterwards."""
    files, root = fs.FileSystem.from_uri(folder)
    if isinstance(files, fs.LocalFileSystem):
        files = fs.LocalFileSystem(use_mmap=True)
    files.create_dir(root)
    path = os.path.join(root, f"{uuid.uuid4().hex}.arrow")
    row = pa.record_batch([pa.array([values.tobytes()], pa.large_binary()) for values in levels.values()], names=list(levels))
    try:
        with files.open_output_stream(path) as out, pa.ipc.new_file(out, row.schema) as writer:
            writer.write_batch(row)
        del row
        with files.open_input_file(path) as file:
            stored = pa.ipc.open_file(file).get_batch(0)
            yield Trie({name: np.frombuffer(stored.column(name)[0].as_buffer(), values.dtype) for name, values in levels.items()})
    finally:
        if files.get_file_info(path).type != fs.FileType.NotFound:
            files.delete_file(path)
