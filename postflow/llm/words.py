"""Words and word windows of a batch of texts as 64-bit hashes.

The operators on word sequences (shingle joins, fingerprints) need the words
of every text but never the words themselves. These helpers hash all words of
an Arrow string column with a few numpy passes over its byte buffer, so a text
is never turned into Python strings. Two words count as equal when their 64-bit
hashes are equal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: bounds the temporary arrays, whatever the batch holds.
SLICE_BYTES = 1 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def byte_table(separators: bytes) -> np.ndarray:
    """For every byte, a non-zero code after lower-casing A-Z, or 0 for a separator."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    codes = mix(codes + np.uint64(1)) | np.uint64(1)
    codes[np.frombuffer(separators, dtype=np.uint8)] = 0
    return codes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, others stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_SEPARATED = byte_table(bytes([32, 9, 10, 11, 12, 13]))
# Everything in ASCII but digits and letters.
LETTERS_DIGITS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts in them (one more entry than texts)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    if texts.null_count:  # a null may span bytes; give it none
        texts = texts.fill_null("" if not pa.types.is_binary(texts.type) else b"")
        return utf8(texts)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def word_hashes(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words of the texts, in order, as hashes, and where each text's words start.

    ``table`` says which bytes part words and lower-cases A-Z. A null text has no words.
    """
    raw, at = utf8(texts)
    inner = at[1:-1]
    found: list[np.ndarray] = []
    starts: list[np.ndarray] = []
    lo, size = 0, len(raw)
    powers = np.ones(64, np.uint64)
    while lo < size:
        hi = min(size, lo + SLICE_BYTES)
        # end the slice between two words: at a separator or where a text ends
        while hi < size:
            gaps = np.flatnonzero(table[raw[hi : hi + 4096]] == 0)
            nxt = inner[np.searchsorted(inner, hi)] if len(inner) and inner[-1] >= hi else size
            stop = min(hi + int(gaps[0]) if len(gaps) else hi + 4096, int(nxt), size)
            done = len(gaps) > 0 or stop < hi + 4096
            hi = stop
            if done:
                break
        codes = table[raw[lo:hi]]
        inside = codes != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cut = inner[np.searchsorted(inner, lo) : np.searchsorted(inner, hi)] - lo
        first[cut] = inside[cut]
        begin = np.flatnonzero(first)
        if len(begin):
            place = np.arange(len(codes))
            word = np.cumsum(first) - 1
            place -= begin[np.maximum(word, 0)]
            place[~inside] = 0
            longest = int(place.max()) + 1
            while len(powers) < longest:
                powers = np.concatenate([powers, powers])
                powers[:] = np.cumprod(np.r_[np.uint64(1), np.full(len(powers) - 1, _PRIME)])
            if powers[1] != _PRIME:
                powers[:] = np.cumprod(np.r_[np.uint64(1), np.full(len(powers) - 1, _PRIME)])
            found.append(mix(np.add.reduceat(codes * powers[place], begin)))
            starts.append(begin + lo)
        lo = hi
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), at)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words of one word sequence (texts are not told apart here)."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * _PRIME + words[i : i + len(out)]
    return mix(out)


def in_slices(function: Callable[[pa.Array], pa.Array], size: int = 4 << 20, rows: int = 1024) -> Callable[[pa.Array], pa.Array]:
    """``function`` on a string column, a few rows at a time, so that its temporary arrays stay small.

    A slice has at most ``rows`` texts and ``size`` bytes, or one longer text.
    """

    def run(texts: pa.Array) -> pa.Array:
        ends, parts, lo = np.cumsum(np.diff(utf8(texts)[1])), [], 0
        while lo < len(texts):
            before = int(ends[lo - 1]) if lo else 0
            hi = min(lo + rows, max(lo + 1, int(np.searchsorted(ends, before + size, "right"))))
            parts.append(function(texts.slice(lo, hi - lo)))
            lo = hi
        return pa.concat_arrays(parts) if parts else function(texts)

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return run
