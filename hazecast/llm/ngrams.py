"""Hashed word and character n-gram features of whole texts, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHAR_SIZES = (3, 5)
BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
#: Features of a slice of bytes: bucket numbers, and each piece's first and last-but-one position among them.
Family = tuple[np.ndarray, np.ndarray, np.ndarray]


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of all texts in blocks of about ``size`` bytes, without copying them.

    Yields the bytes with the start, the end and the text number of each piece
    in them. Texts longer than ``size`` become several pieces, cut at white space
    where there is some, so memory does not grow with the longest text.
    """
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    pieces: list[tuple[int, int, int]] = []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, owners = np.array(pieces, dtype=np.int64).T
        return data[starts[0] : ends[-1]], starts - starts[0], ends - starts[0], owners

    for owner, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        while start < end:
            stop = end
            if end - start > size:
                spaces = np.flatnonzero(_SPACE[data[start + size // 2 : start + size]])
                stop = start + size // 2 + int(spaces[-1]) + 1 if len(spaces) else start + size
            if pieces and stop - pieces[0][0] > size:
                yield block()
                pieces = []
            pieces.append((start, stop, owner))
            start = stop
    if pieces:
        yield block()


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class NGrams:
    """Hashes character n-grams, words, and whether a word repeats the one before, to ``2 ** bits`` buckets."""

    def __init__(self, bits: int):
        self.bits = bits
        self._up = _powers(_BASE, 2 * BLOCK_BYTES)
        self._down = _powers(pow(_BASE, -1, 1 << 64), 2 * BLOCK_BYTES)

    def features(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[Family]:
        families = []
        for size in CHAR_SIZES:
            n = max(len(data) - size + 1, 0)
            hashed = np.full(n, size, dtype=np.uint32)
            for k in range(size):
                hashed *= np.uint32(0x01000193)
                hashed ^= data[k : k + n]
            hashed *= np.uint32(0x9E3779B1)
            hashed >>= np.uint32(32 - self.bits)
            families.append((hashed, np.minimum(starts, n), np.maximum(np.minimum(ends - size + 1, n), np.minimum(starts, n))))
        begins, words = self.words(data, starts, ends)
        first, last = np.searchsorted(begins, starts), np.searchsorted(begins, ends)
        families.append(((words * _MIX >> np.uint64(64 - self.bits)).astype(np.uint32), first, last))
        again = np.zeros(len(words), dtype=np.uint32)
        again[1:] = words[1:] == words[:-1]
        again[first[first < len(again)]] = 0
        families.append((again, first, last))
        return families

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the words of a block begin, and a 64-bit hash of each; no word crosses pieces."""
        visible = ~_SPACE[data]
        first = np.ones(len(data), dtype=bool)
        first[1:] = ~visible[:-1]
        first[starts[starts < len(data)]] = True
        last = np.ones(len(data), dtype=bool)
        last[:-1] = first[1:] | ~visible[1:]
        begins, stops = np.flatnonzero(visible & first), np.flatnonzero(visible & last) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self._up[: len(data)], dtype=np.uint64)])
        return begins, (sums[stops] - sums[begins]) * self._down[begins] * _MIX

    def counted(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text's buckets and their shares of all its features, for training."""
        found: list[list[np.ndarray]] = [[] for _ in texts]
        for data, starts, ends, owners in text_blocks(texts):
            for hashed, first, last in self.features(data, starts, ends):
                for owner, a, b in zip(owners.tolist(), first.tolist(), last.tolist()):
                    found[owner].append(hashed[a:b])
        counted = []
        for parts in found:
            buckets, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *parts]), return_counts=True)
            counted.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32)))
        return counted

    def averages(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """The mean of ``weights`` over all features of each text; 0 for a text without any."""
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for data, starts, ends, owners in text_blocks(texts):
            for hashed, first, last in self.features(data, starts, ends):
                running = np.concatenate([[0.0], np.cumsum(weights[hashed], dtype=np.float64)])
                np.add.at(sums, owners, running[last] - running[first])
                np.add.at(counts, owners, last - first)
        return sums / np.maximum(counts, 1)
