"""Fill-in-the-middle training texts: a text is cut in three and its middle moved to the end.

Both cuts fall between units: characters (code points), words or lines. Every byte of
a text gets a class that says which units begin there. A wavelet matrix over these
classes counts the units before any byte, and bisection on the counts finds both cuts
of all texts of a batch at once. Lengths and cuts are drawn from a hash of the doc_id,
so a rerun makes the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.wavelet import WaveletMatrix
from tenantlens.llm.wordhash import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The least class of a byte at which such a unit begins. Class 0 continues a character.
UNITS = {"characters": 1, "words": 2, "lines": 3}
#: Of 100 texts, about so many are rearranged, and of 100 rearranged ones so many have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20


def _classes(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """3 where a line begins, 2 where a word begins, 1 for other characters, 0 within a character."""
    before = np.concatenate([[10], data[:-1]]).astype(np.uint8)
    before[begins[begins < len(data)]] = 10
    blank = np.isin(data, (9, 10, 11, 12, 13, 32))
    classes = ((data & 0xC0) != 0x80).astype(np.uint8)
    classes[np.isin(before, (9, 11, 12, 13, 32)) & ~blank] = 2
    classes[before == 10] = 3
    return classes


class UnitCounts:
    """Counts and finds the units of texts that lie one after another in ``data``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str):
        self.begins, self.ends = offsets[:-1], offsets[1:]
        self.least = UNITS[unit]
        self.matrix = WaveletMatrix(_classes(data, self.begins), 2)
        self.first = self._begun(self.begins)
        self.sizes = self._begun(self.ends) - self.first

    def _begun(self, positions: np.ndarray) -> np.ndarray:
        """Units that begin before each position."""
        return sum(self.matrix.rank(value, positions) for value in range(self.least, 4))

    def cuts(self, counts: np.ndarray) -> np.ndarray:
        """Where each text has had so many units: the last position with no more of them before it."""
        low, high = self.begins.copy(), self.ends.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            fits = self._begun(half) - self.first <= counts
            low, high = np.where(fits, half, low), np.where(fits, high, half - 1)
        return low


def fill_in_middle(docs: DataFrame, unit: str = "characters", seed: int = 1) -> DataFrame:
    """Rearrange the texts of ``docs`` (doc_id, text), read whole.

    Returns for every row doc_id, n (units of the text), form, prefix_units,
    middle_units and output. The form is "psm" (prefix, suffix, middle), "spm" (suffix
    first) or "plain" for texts left as they are: about one in ten, empty and null
    ones, and those that already hold a marker. Plain texts have null prefix_units and
    middle_units. A null text counts as empty. Equal rows get equal results, a null
    doc_id is drawn like any other, and other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    names = ["doc_id", "n", "form", "prefix_units", "middle_units", "output"]

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch.column(f"draw{k}").to_numpy() for k in range(4)])
            for first, data, offsets in text_slices(batch.column("text")):
                own = draws[:, first: first + len(offsets) - 1]
                units = UnitCounts(data, offsets, unit)
                ends = np.sort(own[:2] % (units.sizes + 1), axis=0)
                places = zip(units.begins.tolist(), units.cuts(ends[0]).tolist(), units.cuts(ends[1]).tolist(), units.ends.tolist())
                view, forms, outputs = memoryview(np.ascontiguousarray(data)), [], []
                for (begin, one, two, end), whether, order in zip(places, own[2] % 100, own[3] % 100):
                    text = bytes(view[begin:end])
                    if not text or whether >= REARRANGED or any(mark.encode() in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    prefix = PREFIX.encode() + view[begin:one]
                    suffix = SUFFIX.encode() + view[two:end]
                    forms.append("spm" if order < SUFFIX_FIRST else "psm")
                    outputs.append(b"".join([*((suffix, prefix) if forms[-1] == "spm" else (prefix, suffix)), MIDDLE.encode(), view[one:two]]))
                plain = np.array(forms) == "plain"
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(forms)), pa.array(units.sizes), pa.array(forms),
                     pa.array(ends[0], mask=plain), pa.array(ends[1] - ends[0], mask=plain), pa.array(outputs, pa.string())], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), *draws)
    return rows.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_units long, middle_units long, output string")


def restored_text(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # nothing stands before the first marker
    part = lambda k: F.get(parts, F.lit(k))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the rearranged documents and of the texts restored from them."""
    found = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", F.col("prefix_units").alias("prefix_chars"), F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
