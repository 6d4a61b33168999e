"""Packing of tokenised documents into sequences of a fixed length.

Only the histogram of piece lengths matters for a good packing, and it has at most
as many entries as a sequence has tokens. The configuration linear program over it
asks for the fewest sequences, each filled by one configuration (how many pieces of
which length). It is solved by multiplicative weights: lengths that lag behind in
being packed grow dearer, a knapsack dynamic program finds the most valuable
configuration at these prices, and whole sequences of it are taken at once, which
rounds the solution as it grows. What is too little for that is packed by best fit,
longest pieces first.

The plan names places for the first, second, ... piece of each length. Ranking the
pieces within their length is the only distributed step that depends on it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.llm.scratch import stored
from tenantlens.llm.word_tokens import tokenizer_path, word_encoder

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Rounds of pricing, and how strongly prices answer to a lag.
ROUNDS, PRICE_RATE = 400, 0.5
#: Share of the possible sequences of a configuration taken in one round.
SHARE_TAKEN = 0.3
#: Parts in which the pieces of one length are ranked.
RANK_PARTS = 256


def dearest_configuration(prices: np.ndarray) -> dict[int, int]:
    """Length -> number of pieces with the highest total price that fit one sequence.

    ``prices`` has one entry for each length from 0; lengths with price 0 are not used.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(prices)
    value, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fitting = lengths[: np.searchsorted(lengths, room, "right")]
        if len(fitting):
            offers = value[room - fitting] + prices[fitting]
            best = int(offers.argmax())
            if offers[best] > value[room]:
                value[room], taken[room] = offers[best], fitting[best]
        if value[room - 1] > value[room]:
            value[room], taken[room] = value[room - 1], 0
    found: dict[int, int] = {}
    room = capacity
    while room:
        length = int(taken[room])
        if length:
            found[length] = found.get(length, 0) + 1
        elif value[room] == 0:
            break
        room -= length or 1
    return found


def best_fit(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """(sequences, configuration) for all pieces, longest first, each into the fullest sequence that has room.

    Sequences with equal content are handled together, so time depends on the number of lengths.
    """
    capacity = len(counts) - 1
    open_by_room: dict[int, list[list]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_by_room if r >= length):
            groups = open_by_room[room]
            while left and groups:
                number, content = groups.pop()
                each = min(room // length, left)
                full = min(number, left // each)
                if number > full:
                    groups.append([number - full, content])
                open_by_room.setdefault(room - each * length, []).append([full, content | {length: each}])
                left -= full * each
            if not left:
                break
        each = capacity // length
        if left >= each:
            open_by_room.setdefault(capacity - each * length, []).append([left // each, {length: each}])
        if left % each:
            open_by_room.setdefault(capacity - left % each * length, []).append([1, {length: left % each}])
    return [(number, content) for groups in open_by_room.values() for number, content in groups]


def plan_sequences(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """(sequences, configuration) that together hold exactly ``counts[l]`` pieces of each length l."""
    capacity = len(counts) - 1
    left, lengths = counts.astype(np.int64).copy(), np.arange(capacity + 1)
    plan = []
    for _ in range(ROUNDS):
        # Only lengths with enough pieces for any configuration take part, so one of the chosen kind always exists.
        plenty = (left > 0) & (left >= capacity // np.maximum(lengths, 1))
        if not plenty.any():
            break
        lag = np.where(plenty, left / np.maximum(counts, 1), 0)
        prices = np.where(plenty, lengths / capacity * np.exp(PRICE_RATE * (lag - lag[plenty].mean()) * lengths / capacity), 0)
        found = dearest_configuration(prices)
        possible = min(int(left[length]) // n for length, n in found.items())
        times = max(1, int(SHARE_TAKEN * possible))
        for length, n in found.items():
            left[length] -= times * n
        plan.append((times, found))
    return plan + best_fit(left)


def token_pieces(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise documents, end each with an end id, and cut those that exceed a sequence.

    Returns doc_id, piece (from 0), start (ids of the document before the piece),
    length and ids_crc32. A null text is an empty one: its only id is the end id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode_all(part.column("text").to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at: at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, counting from 0 the pieces of each length, without gathering a length in one task."""
    row = ["doc_id", "piece", "start", "ids_crc32"]
    parts = pieces.withColumn("part", F.pmod(F.xxhash64(*row), F.lit(RANK_PARTS)).cast("int"))
    sizes = parts.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy(*row)) - 1
    return (parts.withColumn("within", within).join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("within")).drop("part", "within", "before"))


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign all tokens of all documents to as few sequences of ``capacity`` tokens as the plan finds.

    ``docs`` has doc_id and text; ``path`` is a tokenizers file that every worker can
    read. Returns the pieces of ``token_pieces`` with sequence_id and offset, their
    gapless place there. Repeated rows are packed as often as they occur; no
    documents give no rows.
    """
    pieces = stored(token_pieces(docs, path, capacity), "token-pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row a length
        counts[length] = n
    places, first_sequence, seen = [], 0, np.zeros(capacity + 1, np.int64)
    for times, content in plan_sequences(counts):
        offset = 0
        for length, copies in content.items():
            places.append((length, seen[length], copies, first_sequence, offset))
            seen[length] += times * copies
            offset += length * copies
        first_sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            _, first, copies, sequence, offset = table[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence + (rank - first) // copies), pa.array(offset + (rank - first) % copies * length)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return _ranked(pieces).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack the documents table into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_path())
