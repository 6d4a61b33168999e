"""Licence labels against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from tenantlens.llm.license_notices import NOTICES, PHRASES
from tenantlens.llm.license_scan import license_labels, license_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, labels string"


def plain_places(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for label, phrase in PHRASES for k in range(len(words)) if words[k: k + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_equal_plain_search(spark):
    pick = random.Random(1)
    some = ["MIT", "mit", "License", "license", "general", "Public", "apache", "of", "é", "K", "K", "x1"]
    texts = ["".join(pick.choice(some) + pick.choice([" ", "-", ", ", "\n"]) for _ in range(pick.randrange(1, 40))) for _ in range(300)]
    texts += [None, "", "!?", "mit license " * 3000, "mit", "license", "MIT license", "the general public", "mit license"]
    rows = [(k, text, "x") for k, text in enumerate(texts)] + [(None, "Apache License", None), (7, texts[7], "again"), (7, "another text: mit license", "x")]
    found = license_labels(spark.createDataFrame(rows, DOCS)).collect()
    expected = []
    for k, text, _ in rows:
        n_words, places = plain_places(text)
        starts = [place for place, _ in places]
        expected.append((k, n_words, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    assert sorted(map(repr, (tuple(row)[:6] for row in found))) == sorted(map(repr, expected))
    assert all(set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1 for row in found)
    assert license_labels(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("label, text", [notice for notice in NOTICES if len(notice[1].split()) > 20])
def test_long_notices_are_found_with_changes(spark, label, text):
    words = text.split()
    changed = words[:10] + ["really"] + words[10:18] + words[19:-6] + ["other"] + words[-5:]
    rows = [(1, " ".join(["some words before"] + changed + ["and after"]), ""), (2, " ".join(words[: len(words) // 3]), ""), (3, " ".join(sorted(words)), "")]
    found = {row.doc_id: row for row in license_labels(spark.createDataFrame(rows, DOCS)).collect()}
    assert label in found[1].labels.split(",") and found[1].score >= 0.8
    assert found[2].labels in ("", found[2].base_labels) and found[3].labels in ("", found[3].base_labels)


def test_spans_say_where_a_notice_begins(spark):
    rows = [(1, "one two three. Licensed under CC BY-NC 4.0. Later: licensed under CC BY-NC 4.0!", "")]
    spans = license_spans(spark.createDataFrame(rows, DOCS)).where("verified").collect()
    assert sorted((row.label, row.first_word, row.share) for row in spans) == [("cc-by-nc", 3, 1.0), ("cc-by-nc", 11, 1.0)]
