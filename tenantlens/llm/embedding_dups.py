"""Near-duplicate vectors by random-hyperplane hashing and exact cosines.

The signs of a vector against random hyperplanes make a code; similar vectors often
share one. Several tables of codes give a link of the least similarity a chance of at
least ``RECALL`` to be found. Vectors with one code are compared in blocks of bounded
size by exact double-precision cosines, so a code that very many vectors share is
spread over many tasks and no pair is skipped. A block returns one row for each
linked vector, not one for each pair. Equal vectors are compared once, with their
number as weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.components import connected_components
from tenantlens.llm.scratch import stored

LEAST_COSINE = 0.9
RECALL = 0.97
#: Vectors that a code should hold on average, and that one block compares.
CODE_VECTORS, BLOCK_VECTORS = 64, 1000


def hashing_plan(vectors: int) -> tuple[int, int]:
    """(bits in a code, tables) for so many vectors."""
    bits = max(6, round(math.log2(max(vectors, 1) / CODE_VECTORS)))
    same = (1 - math.acos(LEAST_COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - same))


def _usable(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix) of the vectors of each length that are finite and not zero."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    begins = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = values[begins[rows][:, None] + np.arange(size)]
        good = np.isfinite(matrix).all(1) & (matrix != 0).any(1)
        yield rows[good], matrix[good]


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(float)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _digests(vectors: DataFrame) -> DataFrame:
    """(vec_id, digest): equal vectors have equal digests; unusable ones have none."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes | None] = [None] * batch.num_rows
            for rows, matrix in _usable(batch.column("embedding")):
                for row, vector in zip(rows.tolist(), matrix + 0.0):  # + 0.0 makes -0.0 equal to 0.0
                    found[row] = xxhash.xxh3_128_digest(vector.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(found, pa.binary())], ["vec_id", "digest"])

    return vectors.mapInArrow(describe, "vec_id long, digest binary")


def _codes(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """(vec_id, digest, copies, size, vector, codes) of the rows whose vector has the digest given with it."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits)
        for batch in batches:
            for rows, matrix in _usable(batch.column("embedding")):
                planes = np.random.default_rng(matrix.shape[1]).normal(size=(matrix.shape[1], bits * tables))
                codes = ((_unit(matrix) @ planes > 0).reshape(-1, tables, bits) @ weights).astype(np.int32)
                taken, values = batch.take(pa.array(rows)), [v.tobytes() for v in matrix + 0.0]
                found = pa.RecordBatch.from_arrays(
                    [taken.column("vec_id"), taken.column("digest"), taken.column("copies"), pa.array(np.full(len(rows), matrix.shape[1], np.int32)),
                     pa.array(values, pa.binary()), pa.array(list(codes), pa.list_(pa.int32()))],
                    ["vec_id", "digest", "copies", "size", "vector", "codes"])
                yield found.filter(pa.array([xxhash.xxh3_128_digest(v) == digest for v, digest in zip(values, taken.column("digest").to_pylist())], pa.bool_()))

    return vectors.mapInArrow(describe, "vec_id long, digest binary, copies long, size int, vector binary, codes array<int>")


def _groups(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row that it is connected with."""
    label = np.full(len(near), -1)
    for row in np.flatnonzero(near.any(1)):
        if label[row] < 0:
            edge = np.array([row])
            while len(edge):
                label[edge] = row
                edge = np.flatnonzero(near[edge].any(0) & (label < 0))
    return label


def _compare(block: pa.Table) -> pa.Table:
    """Links within one block: each linked vector with its number of links and the smallest vector it is connected with here."""
    block = block.sort_by("vec_id")
    ids, copies, chunks = (block.column(c).to_numpy() for c in ("vec_id", "copies", "chunk"))
    table, first, second = (block.column(c)[0].as_py() for c in ("table", "first", "second"))
    units = _unit(np.frombuffer(b"".join(block.column("vector").to_pylist()), "<f8").reshape(len(ids), -1))
    codes = np.array(block.column("codes").to_pylist())
    near = units @ units.T >= LEAST_COSINE
    np.fill_diagonal(near, False)
    if first != second:
        near &= chunks[:, None] != chunks[None, :]
    label = _groups(near)
    a, b = np.nonzero(near)
    new = ~(codes[a, :table] == codes[b, :table]).any(1) if table else np.ones(len(a), bool)  # counted in the first table they share
    links = np.bincount(a[new], weights=copies[b[new]], minlength=len(ids)).astype(np.int64)
    linked = label >= 0
    return pa.table({"vec_id": ids[linked], "digest": block.column("digest").filter(pa.array(linked)), "links": links[linked], "near_id": ids[label[linked]]})


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Links of every vector with a cosine of at least 0.9.

    ``vectors`` has vec_id (bigint) and embedding (array of numbers). Returns one row
    for each of its rows: vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable) and kept (vec_id = component_id). Vectors that are
    null, empty, zero, or hold null or non-finite components link with nothing, and so
    do vectors of different lengths. A null vec_id never links. Rows that repeat a vec_id
    and its vector count once; different vectors under one vec_id count each, and what
    links with one of them is reachable from all.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    digests = stored(_digests(vectors), "vector-digests")
    same = stored(digests.where("digest is not null and vec_id is not null").groupBy("digest")
                  .agg(F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("copies")), "vector-copies")
    bits, tables = hashing_plan(same.count())
    distinct = vectors.join(same.select(F.col("first_id").alias("vec_id"), "digest", "copies"), "vec_id")
    codes = stored(_codes(distinct, bits, tables).dropDuplicates(["vec_id", "digest"]), "vector-codes")
    rows = codes.select("*", F.posexplode("codes").alias("table", "code"))
    code = ["size", "table", "code"]
    sizes = rows.groupBy(code).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("chunks"), F.count("*").alias("members")).where("members > 1")
    chunk = F.pmod(F.xxhash64("vec_id"), "chunks").cast("int")
    dealt = rows.join(sizes.drop("members"), code).withColumn("chunk", chunk)
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    blocks = dealt.withColumn("other", other).select(
        "*", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second")).drop("other", "chunks")
    found = stored(blocks.groupBy(*code, "first", "second").applyInArrow(_compare, "vec_id long, digest binary, links long, near_id long"), "vector-links")
    copies = digests.join(same, "digest").select("vec_id", "first_id", "copies")
    edges = found.select(F.col("vec_id").alias("u"), F.col("near_id").alias("v")).unionByName(copies.select(F.col("vec_id").alias("u"), F.col("first_id").alias("v")))
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    links = found.groupBy("digest").agg(F.sum("links").alias("links"))
    result = digests.join(same, "digest", "left").join(links, "digest", "left").join(components, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    n_links = F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
    return result.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
