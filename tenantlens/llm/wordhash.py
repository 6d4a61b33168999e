"""Word and word-shingle hashes of whole Arrow batches, computed with numpy.

Words are maximal runs of bytes other than ASCII white space; A-Z count as a-z.
The texts are hashed straight from the Arrow buffer, so no Python object is made
per word. Hashes have 64 bits and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 400_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[ord("A"): ord("Z") + 1] = _BYTE_CODES[ord("a"): ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _position_codes(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number for so many places, and their inverses."""
    global _powers
    if len(_powers[0]) < length:
        inverse = np.uint64(pow(int(_ODD), -1, 2**64))
        _powers = tuple(np.cumprod(np.full(length, odd, np.uint64), dtype=np.uint64) for odd in (_ODD, inverse))
    return _powers


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive runs of texts; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the number of words of each text.

    ``breaks`` marks the byte values that separate words. A word's hash is a
    polynomial in its bytes: those of all words are summed with powers that count
    from the start of the data, and each sum is brought back to its word's start.
    """
    inside = ~breaks[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    starts[borders] = inside[borders]
    first = np.flatnonzero(starts)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    up, down = _position_codes(len(data))
    codes = np.where(breaks, np.uint64(0), _BYTE_CODES)[data]
    codes *= up[: len(data)]
    return mix(np.add.reduceat(codes, first) * down[first]), np.diff(np.searchsorted(first, offsets))


def distinct_values(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values and drop repeats; returns the rest and their number in each text. Changes ``values``."""
    ends = np.cumsum(counts)
    for begin, end in zip((ends - counts).tolist(), ends.tolist()):
        values[begin:end].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[(ends - counts)[counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[ends] - kept[ends - counts]


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and their number in each text.

    A text with fewer words, but at least one, has its whole word sequence as its only shingle.
    """
    ends = np.cumsum(counts)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    short = (counts > 0) & (counts < size)
    number = np.where(short, 1, np.maximum(counts - size + 1, 0))
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k in range(size):
        sums += padded[k: k + len(words)] * factors[k]
    keep = np.repeat(ends, counts) - np.arange(len(words)) >= size
    for row in np.flatnonzero(short):
        begin, n = ends[row] - counts[row], counts[row]
        sums[begin] = (words[begin: begin + n] * factors[:n]).sum(dtype=np.uint64) + np.uint64(n)
        keep[begin] = True
    return mix(sums[keep]), number
