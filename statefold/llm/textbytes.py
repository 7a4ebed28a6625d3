"""Words and word hashes of many texts at once, computed on their UTF-8 bytes.

Texts arrive as Arrow columns, so a batch is one byte buffer with offsets.
Working on that buffer with numpy avoids one Python object per text or word.
Chunks are cut by bytes, so memory does not depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def byte_class(separators: bytes) -> np.ndarray:
    """Table over the 256 byte values: True for bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
NON_WHITESPACE = byte_class(WHITESPACE)
# ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(bytes(b for b in range(0x80) if not chr(b).isalnum()))


def row_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``chunk_bytes`` of text each; a longer text is a range of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes + 1)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + chunk_bytes, side="right")))
        yield start, stop
        start = stop


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, a space after each, and the n + 1 offsets where texts begin. Null is empty."""
    empty, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
    texts = pc.binary_join_element_wise(pc.fill_null(column, "").cast(pa.large_string()), empty, space)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_spans(data: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word: the longest runs of ``word_bytes``."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = word_bytes[data]
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    ends = np.flatnonzero(edges == -1)
    return starts, ends if len(ends) == len(starts) else np.append(ends, len(data))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """A random value per byte; A-Z share the values of a-z."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    table[65:91] = table[97:123]
    return table


_BASE = 0x5851F42D4C957F2D
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd number and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()

        def powers(base: int) -> np.ndarray:
            out = np.full(size, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        _powers = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, A-Z read as a-z; equal spans have equal hashes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_letters()[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the text each belongs to.

    ``firsts`` holds n + 1 positions: the words of text i are
    ``words[firsts[i]:firsts[i + 1]]``. A text of fewer words, but not none,
    has one shingle of all its words.
    """
    counts = np.diff(firsts)
    n_shingles = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), n_shingles)
    local = np.arange(len(owner)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    at = firsts[:-1][owner] + local
    room = firsts[1:][owner] - at
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        word = padded[at + k]
        total += np.where(room > k, word, np.uint64(0)) * np.uint64(pow(_BASE, k + 1, 1 << 64))
    return mix(total), owner
