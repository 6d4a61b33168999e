"""Exact Jaccard self-join of documents on their five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least
0.8. The join uses relations between sets twice:

* Answers are derived, not recomputed. Equal sets are joined once. In an index
  list one set leads: the sets that link to the leader take over its component,
  and no two sets of one component are compared again. Only sets that the leader
  does not explain go on to the next round.
* Index lists are skipped by position. Each set is indexed under the first fifth
  of its shingles, rare ones first. An entry keeps the shingle's position and the
  set's size; entries lie in blocks by size, and only blocks whose sizes and
  positions still allow a similarity of 0.8 meet.

Candidates are first compared by parity sketches: one bit for each of many classes of
shingles, which changes at most once for each shingle that only one set has. Those
left are verified on the full sets, so the links are exact. The order of
shingles only decides how much work there is: shingles in the fullest of a fixed
number of counters, counted over all documents, come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.components import connected_components
from tenantlens.llm.scratch import stored
from tenantlens.llm.wordhash import distinct_values, shingle_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
#: Shingle counters, by the leading bits of the hash; and how many of the fullest count as frequent.
COUNTER_BITS = 20
FREQUENT_COUNTERS = 1 << 16
#: A task reports at most this many counters, its fullest.
REPORTED_COUNTERS = 1 << 12
#: A sketch has at least this many bits. The next power of two above the set's size is taken if that is more.
LEAST_SKETCH_BITS = 1024
#: Blocks of an index list hold sets whose sizes differ by less than this factor.
BLOCK_FACTOR = 1.25
#: A further round with leaders is worth its cost if more pairs than this are left for each entry, and the last round at least halved them.
PAIRS_PER_ENTRY = 5


def _shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_slices(texts):
        words, counts = word_hashes(data, offsets)
        yield first, *shingle_hashes(words, counts, SHINGLE_WORDS)


def _frequent(texts: DataFrame) -> np.ndarray:
    """One flag a counter: whether it is among the fullest over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, hashes, _ in _shingles(batch.column("text")):
                total += np.bincount((hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        top = np.argpartition(total, -REPORTED_COUNTERS)[-REPORTED_COUNTERS:]
        top = top[total[top] > 1]
        yield pa.RecordBatch.from_pydict({"counter": top.astype(np.int32), "n": total[top]})

    counters = texts.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    flags = np.zeros(1 << COUNTER_BITS, bool)
    for row in counters.orderBy(F.desc("n"), "counter").limit(FREQUENT_COUNTERS).toLocalIterator():
        flags[row.counter] = True
    return flags


def _ordered_sets(texts: pa.Array, frequent: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as signed numbers, rare shingles first."""
    for _, hashes, number in _shingles(texts):
        late = frequent[(hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
        values, number = distinct_values((hashes >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63)), number)
        ends = np.cumsum(number)
        for begin, end in zip((ends - number).tolist(), ends.tolist()):
            yield values[begin:end]


def _index_entries(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(doc_id, n, set_key, sketch, prefix): set size, digest and parity sketch of the whole set, shingles to index."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, prefixes = [], [], [], []
            for values in _ordered_sets(batch.column("text"), frequent):
                n = len(values)
                sizes.append(n)
                keys.append(xxhash.xxh3_128_digest(values.tobytes()) if n else None)
                bits = max(LEAST_SKETCH_BITS, 1 << n.bit_length())
                parity = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(parity.astype(bool)).view(np.int64))
                prefixes.append(values[: n - (4 * n + 4) // 5 + 1 if n else 0].view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.list_(pa.int64())),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["doc_id", "n", "set_key", "sketch", "prefix"])

    return texts.mapInArrow(describe, "doc_id long, n long, set_key binary, sketch array<long>, prefix array<long>")


def _full_sets(texts: DataFrame, frequent: np.ndarray, wanted: DataFrame) -> DataFrame:
    """(doc_id, shingles) of the documents in ``wanted``, and possibly of a few others.

    A bitmap of fixed size, built from the hashes of the wanted ids, lets most other
    documents be skipped before their texts are hashed or moved.
    """
    bits = 1 << 24
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(bits)).alias("slot")
    # Spark counts bitmap values and parts from 1.
    maps = (wanted.select((slot + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    flags = np.zeros(bits // 8, np.uint8)
    for row in maps.toLocalIterator():
        part = np.frombuffer(row.bits, np.uint8)
        flags[(row.part - 1) * len(part): row.part * len(part)] = part

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((flags[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1))
            for begin in range(0, batch.num_rows, 1000):
                part = batch.slice(begin, 1000)
                sets = [s.view(np.int64) for s in _ordered_sets(part.column("text"), frequent)]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["doc_id", "shingles"])

    return texts.where("doc_id is not null").select("doc_id", "text", slot).mapInArrow(
        describe, "doc_id long, shingles array<long>")


def _may_link(a: str, b: str) -> F.Column:
    """Whether sizes and positions of a common shingle still allow a similarity of 0.8."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    left = F.least(n - F.col(f"{a}.pos"), m - F.col(f"{b}.pos"))
    return (5 * n >= 4 * m) & (5 * m >= 4 * n) & (9 * left >= 4 * (n + m))


def _verified(pairs: DataFrame, entries: DataFrame, texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The pairs (u, v) whose full sets have a Jaccard similarity of at least 0.8."""
    a, b = (entries.select(F.col("doc_id").alias(k), F.col("n").alias(f"{k}_n"), F.col("sketch").alias(f"{k}_sketch")) for k in "uv")

    def folded(sketch: str, other: str) -> F.Column:
        """The sketch, brought to half its bits if the other one has no more."""
        half = (F.size(sketch) / 2).cast("int")
        fold = F.zip_with(F.slice(sketch, F.lit(1), half), F.slice(sketch, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(sketch) > F.size(other), fold).otherwise(F.col(sketch))

    changes = F.zip_with(folded("u_sketch", "v_sketch"), folded("v_sketch", "u_sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    near = 9 * F.aggregate(changes, F.lit(0), lambda total, x: total + x) <= F.col("u_n") + F.col("v_n")
    pairs = stored(pairs.distinct().join(a, "u").join(b, "v").where(near).select("u", "v").distinct(), "shingle-pairs")
    sets = stored(_full_sets(texts, frequent, pairs.select(F.explode(F.array("u", "v")).alias("doc_id"))), "shingle-sets")
    a, b = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "uv")
    both = pairs.join(a, "u").join(b, "v")
    common = F.size(F.array_intersect("u_set", "v_set"))
    return stored(both.where(9 * common >= 4 * (F.size("u_set") + F.size("v_set"))).select("u", "v"), "shingle-links")


def _index_lists(entries: DataFrame) -> DataFrame:
    """(shingle, doc_id, n, pos): index entries of the shingles that at least two sets are indexed under.

    Most shingles have one entry. Entries arrive sorted by shingle, so those of lone
    shingles are dropped as they pass, whatever the length of a list.
    """
    def drop_lone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, shared = None, False  # the last entry so far, and whether the one before has its shingle
        for batch in batches:
            if not batch.num_rows:
                continue
            if waiting is not None:
                batch = pa.concat_batches([waiting, batch])
            shingles = batch.column("shingle").to_numpy()
            same = shingles[1:] == shingles[:-1]
            keep = np.concatenate([[shared and waiting is not None], same]) | np.concatenate([same, [False]])
            yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1]))
            waiting, shared = batch.slice(batch.num_rows - 1), bool(keep[-1])
        if shared:
            yield waiting

    rows = entries.select(F.explode(F.arrays_zip("prefix", F.sequence(F.lit(0), F.size("prefix") - 1).alias("pos"))).alias("entry"), "doc_id", F.col("n").cast("int").alias("n"))
    rows = rows.select(F.col("entry.prefix").alias("shingle"), "doc_id", "n", F.col("entry.pos").alias("pos"))
    return rows.repartition("shingle").sortWithinPartitions("shingle").mapInArrow(drop_lone, "shingle long, doc_id long, n int, pos int")


def _links(texts: DataFrame, entries: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Links (u, v) that connect whatever the exact join connects."""
    lists = stored(_index_lists(entries), "shingle-lists")
    found, before = None, None
    while True:
        # The text that others were made from shares most of its shingles, its edited copies fewer. It links to most of them.
        shared = lists.groupBy("doc_id").agg(F.count("*").alias("shared"))
        leaders = lists.join(shared, "doc_id").groupBy("shingle").agg(F.max(F.struct("shared", "n", "doc_id", "pos")).alias("leader"))
        # Other texts under the leader's id stay in the list: what links with them may not be listed with the leader elsewhere.
        led = lists.select("shingle", F.struct("doc_id", "n", "pos").alias("b")).join(
            leaders.select("shingle", F.struct("leader.doc_id", "leader.n", "leader.pos").alias("a")), "shingle").where("a <> b")
        led = stored(led, "shingle-led")
        links = _verified(led.where(_may_link("a", "b") & (F.col("a.doc_id") != F.col("b.doc_id"))).select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")), entries, texts, frequent)
        found = links if found is None else found.unionByName(links)
        known = connected_components(found).withColumnRenamed("node", "doc_id")
        rest = led.select("shingle", "b.*").join(known, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        rest = stored(rest, "shingle-rest")
        open_lists = rest.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members")).where("low < high")
        entries_left, pairs_left = open_lists.agg(F.sum("members"), F.sum(F.col("members") * F.col("members") / 2)).first()
        if not entries_left:
            return found
        rest = stored(rest.join(open_lists.select("shingle"), "shingle"), "shingle-open")
        if pairs_left <= PAIRS_PER_ENTRY * entries_left or (before and pairs_left > before / 2):
            break
        before, lists = pairs_left, rest.drop("component")
    rest = rest.withColumn("block", F.floor(F.log("n") / F.log(F.lit(BLOCK_FACTOR))))
    near = rest.withColumn("block", F.explode(F.array(F.col("block") - 1, F.col("block"), F.col("block") + 1)))
    pairs = (rest.alias("a").join(near.alias("b"), ["shingle", "block"])
             .where((F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component")) & _may_link("a", "b"))
             .select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")))
    return found.unionByName(_verified(pairs, entries, texts, frequent))


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """Shingle-set size and link component of every document.

    Returns one row for each row of ``docs`` (doc_id bigint, text): doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links. Texts that
    are null or hold no words have no shingles and link with nothing. Rows that
    repeat a doc_id are one node of the link graph; a null doc_id links with nothing.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    frequent = _frequent(texts)
    described = stored(_index_entries(texts, frequent), "shingle-index")
    usable = described.where("n > 0 and doc_id is not null")
    same = usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    copies = usable.select("doc_id", "set_key").join(same, "set_key").where("doc_id <> first_id")
    copies = stored(copies.select(F.col("doc_id").alias("u"), F.col("first_id").alias("v"), "set_key"), "shingle-copies")
    distinct = usable.join(copies.select(F.col("u").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_anti")
    links = _links(texts, distinct, frequent).unionByName(copies.drop("set_key"))
    components = connected_components(links).withColumnRenamed("node", "doc_id")
    return described.select("doc_id", F.col("n").alias("n_shingles")).join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that link, directly or not, with a document of smaller doc_id."""
    found = near_duplicate_components(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.alias("own").join(found.alias("repeat"), F.col("own.doc_id") == F.col("repeat.doc_id"), "left_anti")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicate_components(spark.read.parquet(f"{root}/documents.parquet"))
