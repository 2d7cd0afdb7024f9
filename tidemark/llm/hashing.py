"""Rabin-Karp hashes of words and word windows, vectorised over whole texts.

A word is a run of bytes other than the six ASCII white-space characters.  All
hashes are polynomials modulo 2**64 passed through a bit mixer, so equal word
sequences have equal hashes in every process and two different ones collide
with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes hashed at once; bounds the temporary arrays to about 10 MB.
CHUNK_BYTES = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls up to a chunk."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        size = max(n, CHUNK_BYTES + 2)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        known = np.cumprod(factors, dtype=np.uint64)
        if size == CHUNK_BYTES + 2:
            _POWERS[base] = known
    return known[:n]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(values: np.ndarray, base: int) -> np.ndarray:
    """Prefix sums of values[i] * base**i, led by a zero."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=out[1:])
    return out


def hash_chunk(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of every word of ``data``."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = _sums(raw.astype(np.uint64) + np.uint64(1), _BYTE_BASE)
    shifts = _powers(_inverse(_BYTE_BASE), len(raw) + 1)
    return mix((sums[ends] - sums[starts]) * shifts[starts]), starts


def cut_text(data: bytes) -> Iterator[bytes]:
    """The text in pieces of about the chunk size, cut at white space."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK_BYTES, len(data))
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def hash_words(texts: Sequence[bytes | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash the words of many texts, a bounded number of bytes at a time.

    Yields ``(first, hashes, offsets)`` for successive runs of texts: the words
    of ``texts[first + i]`` have ``hashes[offsets[i]:offsets[i + 1]]``.  A null
    text has no words.
    """
    first = 0
    while first < len(texts):
        if len(texts[first] or b"") > CHUNK_BYTES:
            hashes = np.concatenate([hash_chunk(piece)[0] for piece in cut_text(texts[first])])
            yield first, hashes, np.array([0, len(hashes)])
            first += 1
            continue
        last, size = first, 0
        while last < len(texts) and size + len(texts[last] or b"") <= CHUNK_BYTES:
            size += len(texts[last] or b"") + 1
            last += 1
        last = max(last, first + 1)
        group = [text or b"" for text in texts[first:last]]
        hashes, starts = hash_chunk(b"\n".join(group))
        begins = np.cumsum([0] + [len(text) + 1 for text in group])
        yield first, hashes, np.searchsorted(starts, begins)
        first = last


def hash_windows(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; none if there are
    fewer words."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    sums = _sums(words, _WORD_BASE)
    shifts = _powers(_inverse(_WORD_BASE), len(words) - length + 1)
    return mix((sums[length:] - sums[:-length]) * shifts)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values
