"""Rearranged texts against a plain version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tenantlens.llm.fill_middle import UNITS, UnitCounts, fill_in_middle, restored_text
from tenantlens.llm.wavelet import WaveletMatrix
from tenantlens.llm.wordhash import text_slices

ODD = [None, "", " ", "a", "é", "😀", "日本語 😀 it's", "holds <M> already", "<P", "\n\n", "<S><S", "ab" * 70_000, "two words\nnext  line\n"]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(1)
    return ODD + ["".join(pick.choices("abc <PSM>é日😀\n", k=pick.randrange(90))) for _ in range(400)]


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, whether, order = (int(digest[k: k + 8], 16) for k in range(0, 32, 8))
    one, two = sorted((a % (len(text) + 1), b % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or whether % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, suffix = f"<P>{text[:one]}", f"<S>{text[two:]}"
    form = "spm" if order % 100 < 20 else "psm"
    return len(text), form, one, two - one, (suffix + prefix if form == "spm" else prefix + suffix) + f"<M>{text[one:two]}"


def test_texts_are_rearranged_and_restored(spark, texts):
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(None, "text without an id", "y"), (5, texts[5], "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_in_middle(docs)
    found = found.withColumn("restored", restored_text(found.output, found.form)).collect()
    key = lambda row: (row[0] is None, row[0] or 0)
    expected = sorted(((k, *plain_version(k, text), text or "") for k, text, _ in rows), key=key)
    assert sorted(map(tuple, found), key=key) == expected
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit", UNITS)
def test_cuts_fall_where_units_begin(texts, unit):
    places = {"characters": "(?s).", "words": r"(?a:(?<![^ \n])[^ \n])|(?m:^)(?=(?s:.))", "lines": "(?m:^)(?=(?s:.))"}[unit]
    for first, data, offsets in text_slices(pa.array(texts)):
        units = UnitCounts(data, offsets, unit)
        for row, text in enumerate(texts[first: first + len(offsets) - 1]):
            text = text or ""
            starts = [len(text[: m.start()].encode()) for m in re.finditer(places, text)] + [len(text.encode())]
            assert units.sizes[row] == len(starts) - 1
            for count in {0, len(starts) // 2, len(starts) - 1}:
                cut = units.cuts(np.minimum(count, units.sizes))[row] - units.begins[row]
                assert cut == starts[count]


def test_ranks_equal_counts():
    classes = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    matrix = WaveletMatrix(classes, 3)
    places = np.arange(1001)
    for value in range(8):
        assert (matrix.rank(value, places) == np.concatenate([[0], np.cumsum(classes == value)])).all()
