"""Word and n-gram hashes of whole Arrow batches of text, computed with NumPy.

Words are runs of bytes other than the ASCII white space characters (space,
tab, line feed, vertical tab, form feed, carriage return); A-Z are lowered.
UTF-8 never uses those bytes inside a longer character, so the work is done
on the raw bytes of a whole batch at once.  Every hash is 64 bits wide: two
different n-grams of one comparison collide with a chance of about 2**-60.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_BLOCK = 1 << 17


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _BLOCK), _powers(pow(_BASE, -1, 2**64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows (null: no bytes)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each row the index of its first word (n + 1 values).

    ``between`` says of each of the 256 bytes whether it lies between words.
    """
    solid = ~between[data]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    rows = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[rows] = solid[rows]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    ends = rows[1:] - 1
    last[ends] = solid[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, from running sums of byte codes times powers of an odd base.

    Works through the bytes in blocks that fit the processor's cache; only a
    single word longer than a block makes its block longer.
    """
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(i + 1, int(np.searchsorted(stops, begin + _BLOCK, "right")))
        codes = _BYTE_CODES[data[begin : stops[j - 1]]]
        up, down = (_UP, _DOWN) if len(codes) <= _BLOCK else (_powers(_BASE, len(codes)), _DOWN)
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=sums[1:])
        a = starts[i:j] - begin
        out[i:j] = (sums[stops[i:j] - begin] - sums[a]) * down[a]
        i = j
    return mix(out)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one flat word list (runs may cross rows)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = (out + words[k : k + n]) * np.uint64(_STEP)
    return mix(out)


def sequence_hash(words: np.ndarray) -> int:
    """One hash of a whole word sequence, whatever its length."""
    h = len(words)
    for w in words.tolist():
        h = ((h ^ w) * _STEP + 1) & (2**64 - 1)
    return h


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in one flat array, and the n + 1 offsets of the texts in it."""
    data, offsets = text_bytes(texts)
    starts, stops, firsts = word_spans(data, offsets)
    return word_hashes(data, starts, stops), firsts


def ngram_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text its distinct ``size``-word n-gram hashes, ascending.

    A text with fewer words has one entry for its whole word sequence; a text
    without words (or null) has an empty set.
    """
    words, firsts = hashed_words(texts)
    grams = window_hashes(words, size)
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= size:
            gram = np.sort(grams[a : b - size + 1])
            out.append(gram[np.concatenate(([True], gram[1:] != gram[:-1]))])
        elif b > a:
            out.append(np.array([sequence_hash(words[a:b])], dtype=np.uint64))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out
