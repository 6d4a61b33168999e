"""Tokenised corpora as compact binary files, written and read by Spark.

A file holds segments: consecutive documents in ascending order of doc_id, their
numbers of ids, and the ids themselves as coded blocks (see ``token_coder``). Whole
documents stay together, so any segment can be read alone. Spark stores the segments
as rows of Parquet files, which works on every store that the session can reach and
replaces the output of a lost task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.token_coder import decode_ids, encode_ids
from tenantlens.llm.word_tokens import tokenizer_path, word_encoder
from tenantlens.session import scratch_dir

END_ID = 1
#: A segment is closed once it has this many ids; a longer document is a segment of its own.
SEGMENT_IDS = 4_000_000
SEGMENT_SCHEMA = "part int, start long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary"


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Tokenise documents, end each with an end id, and write them to ``path`` in ascending order of doc_id.

    A null text is an empty one; a null doc_id comes first. ``start`` in the files
    counts the ids before a segment within its part; parts are ranges of doc_id.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
        part, start, doc_ids, lengths, waiting = TaskContext.get().partitionId(), 0, [], [], []

        def segment() -> pa.RecordBatch:
            payload = encode_ids(np.frombuffer(b"".join(waiting), "<u4"))
            columns = [[part], [start], [sum(lengths)], [doc_ids], [lengths], [payload]]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "start", "n_ids", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = batch.slice(begin, 500)
                for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoder.encode_all(rows.column("text").to_pylist())):
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) // 4 + 1)
                    waiting += ids, end
                    if sum(map(len, waiting[-2:])) > 4 * SEGMENT_IDS or len(doc_ids) % 64 == 0 and sum(lengths) >= SEGMENT_IDS:
                        yield segment()
                        start += sum(lengths)
                        doc_ids, lengths, waiting = [], [], []
        if doc_ids:
            yield segment()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.crc32("text")))
    ordered.mapInArrow(code, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every document's ids back: doc_id, start (ids of all documents before it), ids (little-endian unsigned 32-bit)."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before, starts = 0, {}
    for part, n in sorted(segments.groupBy("part").agg(F.sum("n_ids")).collect()):  # one row a part
        starts[part] = before
        before += n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, _, doc_ids, lengths, payload = (batch.column(k)[row] for k in range(6))
                data = decode_ids(payload.as_py()).astype("<u4").tobytes()
                ends = np.cumsum(np.asarray(lengths.as_py(), np.int64))
                begins = np.concatenate([[0], ends[:-1]])
                first = starts[part.as_py()] + start.as_py()
                ids = [data[4 * a: 4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
                for at in range(0, len(ids), 2000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids.values[at: at + 2000]), pa.array(first + begins[at: at + 2000]), pa.array(ids[at: at + 2000], pa.binary())],
                        ["doc_id", "start", "ids"])

    return segments.mapInArrow(read, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents table as token files and describe what is read back from them."""
    path = scratch_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path(), path)
    return read_token_files(spark, path).select("doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
