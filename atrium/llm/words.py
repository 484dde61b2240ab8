"""Hashes of words and word windows, for many documents at once in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_STEP = np.uint64(0x9E3779B97F4A7C15)
# Masks that keep the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers, so that any of their bits can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Word hashes of several documents in a row; document d has the words first[d] to first[d + 1]."""

    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` words from each word on; the last ``size - 1`` places are missing.
        Windows may run into the next document: see :meth:`whole`."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        total, factor = np.zeros(n, np.uint64), np.uint64(1)
        with np.errstate(over="ignore"):
            for i in range(size):
                total += self.hashes[i:i + n] * factor
                factor *= _STEP
        return mixed(total)

    def document(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def whole(self, size: int) -> np.ndarray:
        """Whether the window from each place on (as in :meth:`windows`) lies in one document."""
        document = self.document()
        return document[:len(document) - size + 1] == document[size - 1:] if len(document) >= size else np.zeros(0, bool)


def hash_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """The words of every text, cut at the six ASCII blanks; null has none.  ``fold_case`` lower-cases A-Z."""
    parts = [t.encode() if t else b"" for t in texts.to_pylist()]
    data = b"\n".join(parts) + b"\n" * 9
    if fold_case:
        data = data.lower()
    codes = np.frombuffer(data, np.uint8)
    blank = (codes == 32) | (codes - np.uint8(9) < 5)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    if not blank[0]:
        edges = np.append(0, edges)
    starts, left = edges[::2], edges[1::2] - edges[::2]
    first = np.searchsorted(starts, np.cumsum([0] + [len(p) + 1 for p in parts]))
    # The eight bytes from each place on, read as one number.
    eights = np.ndarray(len(codes) - 7, "<u8", data, strides=(1,))
    hashes = mixed((eights[starts] & _FIRST_BYTES[np.minimum(left, 8)]) + left.astype(np.uint64) * _STEP)
    longer, at = np.flatnonzero(left > 8), 8
    while len(longer):
        more = eights[starts[longer] + at] & _FIRST_BYTES[np.minimum(left[longer] - at, 8)]
        hashes[longer] = mixed(hashes[longer] * _STEP + more)
        at += 8
        longer = longer[left[longer] > at]
    return Words(hashes, first)
