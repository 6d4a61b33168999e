"""Operators checked against brute force and their laws on small built rows."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import types as T
from tenantlens.operators.reshape import conform, flatten, flatten_structs
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.operators.text import chunk_documents


def test_latest_per_key_newest_wins_and_ignores_partitioning(spark):
    rows = [("k1", "2025-01-01", "a"), ("k1", "2025-02-01", "b"), ("k1", "2025-02-01", "c"),
            ("k2", "2025-01-05", "x"), (None, "2025-03-01", "n")]
    df = spark.createDataFrame(rows, "k string, d string, v string")
    for parts in (1, 3, 7):
        got = sorted(tuple(r) for r in latest_per_key(df.repartition(parts), ["k"], ["d", "v"]).collect())
        assert got == [("k1", "2025-02-01", "c"), ("k2", "2025-01-05", "x")]


def test_flatten_family_law_rows_per_parent(spark):
    rows = [(1, [("a", 1), ("b", 2)], ["x"], {"m": 1}), (2, None, [], None), (3, [None], None, {})]
    schema = "id int, items array<struct<name:string,n:int>>, tags array<string>, attrs map<string,int>"
    family = flatten(spark.createDataFrame(rows, schema))
    assert set(family) == {"root", "root_items", "root_tags", "root_attrs"}
    items = family["root_items"].collect()
    per_id = {}
    for r in items:
        per_id[r.id] = per_id.get(r.id, 0) + 1
    assert per_id == {1: 2, 2: 1, 3: 1}
    assert {r.items_pos for r in items if r.id == 2} == {None}
    assert [r.items_name for r in items if r.id == 3] == [None]
    assert set(family["root_attrs"].columns) >= {"attrs_pos", "attrs_key", "attrs_value"}
    assert family["root"].count() == 3


def test_flatten_structs_raises_on_collision(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_structs(df)


def test_conform_missing_fields_become_typed_nulls(spark):
    df = spark.createDataFrame([("7", "x", "extra")], "n string, s string, e string")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("s", T.StringType()),
                           T.StructField("missing", T.DateType())])
    out = conform(df, schema)
    assert out.columns == ["n", "s", "missing"]
    assert tuple(out.first()) == (7, "x", None)


def _bfs(edges):
    adj = {}
    for s, d, g in edges:
        adj.setdefault(s, []).append((d, g))
    out = {}
    for root in adj:
        seen = {}
        q = deque((d, g, 1) for d, g in adj[root])
        while q:
            node, is_group, depth = q.popleft()
            if node in seen:
                continue
            seen[node] = (is_group, depth)
            if is_group:
                q.extend((d, g, depth + 1) for d, g in adj.get(node, []))
        for node, (is_group, depth) in seen.items():
            out[(root, node)] = (is_group, depth)
    return out


def test_chunks_rebuild_the_text(spark):
    texts = ["", None, "a" * 1000, "b" * 1001, "c" * 1900, "d" * 1901,
             "ünïcødé ✓ " * 250, "".join(chr(0x1F600 + i % 50) for i in range(2500))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    chunks = chunk_documents(df).orderBy("doc_id", "chunk_no").collect()
    by_doc = {}
    for c in chunks:
        by_doc.setdefault(c.doc_id, []).append(c)
    assert 0 not in by_doc and 1 not in by_doc
    for doc_id, parts in by_doc.items():
        text = texts[doc_id]
        rebuilt = parts[0].content + "".join(p.content[100:] for p in parts[1:])
        assert rebuilt == text
        assert all(len(p.content) <= 1000 for p in parts)
        assert [p.chunk_no for p in parts] == list(range(len(parts)))
        assert parts[0].id == f"{doc_id}-0"
    assert len(by_doc[2]) == 1 and len(by_doc[3]) == 2 and len(by_doc[4]) == 2 and len(by_doc[5]) == 3
