"""Words of whole texts as 64-bit hashes, computed on Arrow batches.

Texts are read as UTF-8 bytes.  A word is a run of bytes that are not
separators; every byte of a multi-byte character counts as a word byte, so the
words are those that the matching regular expression over characters finds.
The hash of a word is a polynomial over its bytes, taken from running sums, so
a batch is hashed by a few array operations and no word becomes a Python
object.  Two different words share a hash with a probability of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and letters.
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

#: Bytes hashed at a time; bounds the working memory for texts of any length.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finalizer)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class WordHasher:
    """Hashes of the words of texts; ASCII capitals count as small letters."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.values = mix(np.arange(1, 257, dtype=np.uint64))
        self.values[65:91] = self.values[97:123]
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self._grow(PIECE)

    def _grow(self, n: int) -> None:
        self.power = _powers(_BASE, n)
        self.inverse = _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all words in order, index of each text's first word, with the total at the end)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        begin, end, hashes, places = int(at[0]), int(at[-1]), [], []
        while begin < end:
            stop = self._stop(data, at, begin, end)
            found, start = self._piece(data[begin:stop], at[np.searchsorted(at, begin) : np.searchsorted(at, stop)] - begin)
            hashes.append(found)
            places.append(start + begin)
            begin = stop
        if not hashes:
            return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
        return np.concatenate(hashes), np.searchsorted(np.concatenate(places), at)

    def _stop(self, data: np.ndarray, at: np.ndarray, begin: int, end: int) -> int:
        """The end of the next piece, which cuts no word."""
        n = PIECE
        while begin + n < end:
            stop = begin + n
            if at[np.searchsorted(at, stop)] == stop:
                return stop
            gaps = np.flatnonzero(~self.is_word[data[begin:stop]])
            if len(gaps):
                return begin + int(gaps[-1]) + 1
            n *= 2
        return end

    def _piece(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(data) > len(self.power):
            self._grow(len(data))
        word = self.is_word[data]
        joined = np.zeros(len(data) + 1, bool)  # joined[i]: bytes i - 1 and i belong to one word
        joined[1:-1] = word[1:] & word[:-1]
        joined[text_starts] = False
        start = np.flatnonzero(word & ~joined[:-1])
        last = np.flatnonzero(word & ~joined[1:])
        value = self.values[data] * self.power[: len(data)]
        total = np.cumsum(value, dtype=np.uint64)
        return mix((total[last] - total[start] + value[start]) * self.inverse[start]), start

    def words(self, text: str) -> np.ndarray:
        """Hashes of the words of one text."""
        return self(pa.array([text]))[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``limit`` bytes, or one text each if it is longer."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        group = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def windows(hashes: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word windows inside the texts, and each text's first window, with the total at the end."""
    counts = np.maximum(np.diff(at) - n + 1, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if not starts[-1]:
        return np.zeros(0, np.uint64), starts
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total += hashes[i : i + len(total)] * np.uint64(pow(_BASE, i + 1, 1 << 64))
    places = np.arange(starts[-1]) + np.repeat(at[:-1] - starts[:-1], counts)
    return mix(total[places]), starts
