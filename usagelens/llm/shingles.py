"""Sets of five-word shingles of whole texts, as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WORDS = 5
#: Bytes of text that are hashed together.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _chunk(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    joined = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = (joined == 32) | ((joined >= 9) & (joined <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # A word's hash is a difference of running sums, brought to the same power wherever the word stands.
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined + np.uint64(1)) * _powers(_BASE, len(joined)), out=sums[1:])
    words = _mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(joined))[starts])
    shingles = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
    for k, factor in enumerate(_FACTORS):
        shingles += words[k:k + len(shingles)] * factor
    shingles = _mixed(shingles)
    limits = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
    for first, last in zip(limits[:-1].tolist(), limits[1:].tolist()):
        if last - first >= WORDS:
            yield np.unique(shingles[first:last - WORDS + 1])
        elif last > first:
            yield _mixed((words[first:last] * _FACTORS[:last - first]).sum(keepdims=True) + np.uint64(last - first))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    Words are parted by space and the control characters 9 to 13, and A-Z count
    as lower case.  A text with fewer than five words has one shingle, its
    whole sequence; a null text or one without words has none.
    """
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass").lower())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield from _chunk(chunk)
            chunk, size = [], 0
    if chunk:
        yield from _chunk(chunk)
