"""Context-triggered piecewise hashes of texts, and their likeness.

A rolling hash over seven bytes decides where chunks end, so an edit changes only
the chunks around it. One character stands for each chunk. A fingerprint holds the
signatures for two block sizes, "block:signature:signature at twice the block":
chunk ends of the larger block are among those of the smaller one. The block size is
the smallest power of two that gives about 64 chunks or fewer over the whole text. A
text that repeats itself can have many more; all of them are in its signature, since a
larger block size often leaves such a text with no chunk end at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.wordhash import text_slices

WINDOW = 7
CHUNKS = 64
LEAST_BLOCK = 4
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_CODES = np.random.default_rng(5).integers(1, 2**32, 256, dtype=np.uint32) | np.uint32(1)


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the seven bytes that end at each position."""
    codes = _CODES[data]
    total = codes.copy()
    factor = np.uint32(1)
    for back in range(1, min(WINDOW, len(data))):
        factor = np.uint32(int(factor) * 0x01000193 & 0xFFFFFFFF)
        total[back:] += codes[:-back] * factor
    total ^= total >> np.uint32(15)
    total *= np.uint32(0x2C1B3C6D)
    total ^= total >> np.uint32(13)
    return total


def _signature(data: np.ndarray, ends: np.ndarray) -> str:
    view, begin, found = memoryview(data), 0, []
    for end in [*(ends + 1).tolist(), len(data)]:
        if end > begin:
            found.append(_LETTERS[xxhash.xxh3_64_intdigest(view[begin:end]) & 63])
        begin = end
    return "".join(found)


def text_fingerprints(texts: pa.Array) -> Iterator[str]:
    """The fingerprint of each text, in order; empty and null texts have empty signatures."""
    for _, data, offsets in text_slices(texts):
        for begin, end in zip(offsets[:-1], offsets[1:]):
            own = np.ascontiguousarray(data[begin:end])
            if not len(own):
                yield f"{LEAST_BLOCK}::"
                continue
            rolled = _rolling(own)
            rolled[: WINDOW - 1] = 0
            block = LEAST_BLOCK
            while block * CHUNKS < len(own):
                block *= 2
            ends = np.flatnonzero((rolled & np.uint32(block - 1)) == block - 1)
            wider = ends[(rolled[ends] & np.uint32(2 * block - 1)) == 2 * block - 1]
            yield f"{block}:{_signature(own, ends)}:{_signature(own, wider)}"


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprint columns: ``columns`` maps text column to its fingerprint's name.

    All other columns are kept as they are.
    """
    kept = [f for f in rows.schema.fields if f.name not in columns]
    names = [f.name for f in kept]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(list(text_fingerprints(batch.column(text))), pa.string()) for text in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *found], [*names, *columns.values()])

    schema = type(rows.schema)(kept)
    for name in columns.values():
        schema = schema.add(name, "string")
    return rows.mapInArrow(describe, schema)


def likeness(a: Column, b: Column) -> Column:
    """Similarity of two fingerprints from 0 to 1, by edit distance at a block size that both have.

    Equal fingerprints give 1, block sizes more than a factor of two apart 0, a null fingerprint null.
    """
    x, y = F.split(a, ":"), F.split(b, ":")
    p, q = x[0].cast("long"), y[0].cast("long")

    def near(s: Column, t: Column) -> Column:
        longest = F.greatest(F.length(s), F.length(t))
        return F.when(longest > 0, 1 - F.levenshtein(s, t) / longest).otherwise(F.lit(0.0))

    return (F.when(a == b, F.lit(1.0)).when(p == q, F.greatest(near(x[1], y[1]), near(x[2], y[2])))
            .when(p == 2 * q, near(x[1], y[2])).when(q == 2 * p, near(x[2], y[1])).when(a.isNotNull() & b.isNotNull(), F.lit(0.0)))
