"""Removal of repeated and nearly repeated lines across all documents.

This is an exact set-similarity join in DataFrame functions. A line is the set of its
lower-case words. Two lines match when the sets have a Jaccard similarity of at least
0.8; every line that matches an earlier one (by doc_id, then place) is removed.

Words are ordered by rarity, so that matching lines must share one of their first few
words (prefix filter). Places of that word and the sizes of the sets rule out most
lines that share it (positional and length filters), and the parity of hashed words
rules out nearly all others, since it changes by at most one bit for each word that
only one line has. What remains is verified on the words themselves.

One match is enough to remove a line. So each line is first compared with the most
repeated line among those that share one of its rarest words, if they are many: that is
the line that edited copies were made from. Lines that match it are settled, and the join only looks
for matches of the others: a large group of near copies makes few pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.scratch import stored

#: Smaller sets of words match equal sets only, which grouping brings together without the join.
LEAST_JOINED = 4
#: Counters for word frequencies, over all documents.
COUNTERS = 1 << 16
#: Bits of the map of lines to look at again. It has at most 8 MB, however many lines there are.
MAP_BITS = 1 << 26
#: Parity bits of a line: 64 in the first column, or 256 in all four for lines with more than this many words.
PARITY, SHORT_LINE = ["parity0", "parity1", "parity2", "parity3"], 100
#: Columns that are equal for lines with equal sets of words.
LINE = ["key", "n", *PARITY]
#: White space other than blanks and line ends: all of it, and what there is of it in ASCII.
OTHER_SPACE, ASCII_SPACE = r"(?U)[\s&&[^ \n]]", "\t\v\f\r"
#: Words of a line, rarest first, under which it can lead others, and under which it looks for a leader.
#: The latter are more, since every edit may bring in a rare word of its own.
LEADING_WORDS, LED_WORDS = 3, 8
#: A word has a leader if it is among the rarest of at least this many lines. Fewer lines make few pairs.
LED_LINES = 32
#: There are at most this many leaders, those of the words in most lines, so that they can be sent to all lines.
MOST_LEADERS = 200_000


def _plain(text: Column) -> Column:
    """Lower-case text whose only white space are blanks and line ends."""
    plain = F.length(text) == F.octet_length(text)
    for space in ASCII_SPACE:
        plain &= ~F.contains(text, F.lit(space))
    # The pattern takes much longer than these tests, which most texts pass.
    return F.lower(F.when(plain, text).otherwise(F.regexp_replace(text, OTHER_SPACE, " ")))


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, place, line) of all lines, in lower case and with blanks between words."""
    return docs.select("doc_id", F.posexplode(F.split(_plain(F.col("text")), "\n")).alias("place", "line"))


def _hashed_lines(lines: DataFrame) -> DataFrame:
    """(doc_id, place, words) of lines: the hash of each word, in the order of the text."""
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    return lines.select("doc_id", "place", F.array_remove(hashes, F.xxhash64(F.lit(""))).alias("words"))


def _counter(word: Column) -> Column:
    return word.bitwiseAND(F.lit(COUNTERS - 1)).cast("int")


def _rarity(docs: DataFrame) -> list[int]:
    """One number for each counter: the logarithm of how often its words occur in all texts."""
    words = docs.select(F.explode(F.split(F.replace(_plain(F.col("text")), F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    table = [0] * COUNTERS
    for row in words.groupBy(_counter(F.xxhash64("word")).alias("counter")).agg(F.count("*").alias("n")).toLocalIterator():  # at most one row a counter
        table[row.counter] = min(127, 1 + int(3 * math.log2(row.n)))
    return table


def _parity(values: Column, part: int | None = None) -> Column:
    """64 bits, each changed by every value that falls on it; only by the values of one of four parts, if it is named."""
    def change(bits: Column, value: Column) -> Column:
        own = F.lit(1) if part is None else F.shiftright(value, 6).bitwiseAND(F.lit(3)) == part
        return bits.bitwiseXOR(F.call_function("shiftleft", own.cast("long"), value.bitwiseAND(F.lit(63)).cast("int")))

    return F.aggregate(values, F.lit(0).cast("long"), change)


def _described(docs: DataFrame, rarity: list[int]) -> DataFrame:
    """Each line that has words: (doc_id, place, key, n, four parity columns, prefix)."""
    table = F.split(F.lit(",".join(map(str, rarity))), ",").cast("array<long>")

    def ranked(word: Column) -> Column:
        """Rarity in the leading bits, a hash of the word in the others."""
        return F.shiftleft(F.coalesce(F.get(table, _counter(word)), F.lit(0).cast("long")), 56).bitwiseOR(F.shiftrightunsigned(word, 8))

    # A condition on the words would have Spark hash them twice.
    lines = _lines(docs).where(F.trim("line") != "")
    sets = _hashed_lines(lines).select("doc_id", "place", F.sort_array(F.transform(F.array_distinct("words"), ranked)).alias("values"))
    n, values = F.size("values"), F.col("values")
    parity = [F.when(n > SHORT_LINE, _parity(values, k)).otherwise(F.lit(0).cast("long") if k else _parity(values)).alias(name) for k, name in enumerate(PARITY)]
    # Half of the hash is enough to bring lines together; a false meeting is found out like any other.
    prefix = F.transform(F.slice(values, F.lit(1), n - F.floor((4 * n + 4) / 5).cast("int") + 1), lambda value: F.shiftright(F.shiftleft(value, 32), 32).cast("int"))
    return sets.select("doc_id", "place", F.xxhash64("values").alias("key"), n.alias("n"), *parity, prefix.alias("prefix"))


def _apart(a: str, b: str) -> Column:
    """Parity bits that differ, at most as many as there are words that only one line has."""
    change = [F.col(f"{a}.{name}").bitwiseXOR(F.col(f"{b}.{name}")) for name in PARITY]
    long = (F.abs(f"{a}.n") > SHORT_LINE) & (F.abs(f"{b}.n") > SHORT_LINE)
    return F.when(long, sum(map(F.bit_count, change[1:]), F.bit_count(change[0]))).otherwise(
        F.bit_count(change[0].bitwiseXOR(change[1]).bitwiseXOR(change[2]).bitwiseXOR(change[3])))


def _may_match(a: str, b: str) -> Column:
    """Whether sizes and parities allow a similarity of 0.8, and a is the earlier line. A negative b.n allows none."""
    n, m = F.abs(f"{a}.n"), F.col(f"{b}.n")
    doc, other = F.col(f"{a}.doc_id"), F.col(f"{b}.doc_id")
    earlier = (doc < other) | ((doc == other) & (F.col(f"{a}.place") < F.col(f"{b}.place")))
    return earlier & (5 * n >= 4 * m) & (5 * m >= 4 * n) & (9 * _apart(a, b) <= n + m)


def _wanted_lines(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(at, words) of the lines whose place ``at`` is in ``wanted``.

    A bitmap of their hashed places is sent to all lines. Few others pass it, so that
    hardly any text has to move to meet the list of places.
    """
    slot = F.pmod(F.xxhash64("at"), F.lit(MAP_BITS))
    # Bits are set after the places of a part have come together, so that no task holds many parts of few bits.
    maps = (wanted.select((slot + 1).alias("slot")).select(F.bitmap_bucket_number("slot").alias("part"), F.bitmap_bit_position("slot").alias("bit"))
            .repartition("part").groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    lines = _lines(docs).select(F.struct("doc_id", "place").alias("at"), "line").withColumn("slot", slot + 1)
    lines = lines.withColumn("part", F.bitmap_bucket_number("slot")).withColumn("bit", F.bitmap_bit_position("slot").cast("int"))
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.shiftright("bit", 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("shiftright", byte, F.col("bit").bitwiseAND(F.lit(7))).bitwiseAND(F.lit(1)) == 1
    found = lines.join(F.broadcast(maps), "part").where(marked).select("at", "line").join(wanted, "at")
    return found.select("at", F.array_distinct(F.array_remove(F.split("line", " "), "")).alias("words"))


def _verified(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Lines (doc_id, place) that have a similarity of 0.8 with the earlier line of a pair (first, later)."""
    pairs = stored(pairs, "line-pairs")
    words = stored(_wanted_lines(docs, pairs.select(F.explode(F.array("first", "later")).alias("at")).distinct()), "line-words")
    both = (pairs.join(words.select(F.col("at").alias("first"), F.col("words").alias("first_words")), "first")
            .join(words.select(F.col("at").alias("later"), F.col("words").alias("later_words")), "later"))
    common = F.size(F.array_intersect("first_words", "later_words"))
    return both.where(9 * common >= 4 * (F.size("first_words") + F.size("later_words"))).select("later.*").distinct()


def _led(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """Lines (doc_id, place) that match the most repeated line under one of their rarest words, if many lines share it."""
    def under(words: int, *more: str) -> DataFrame:
        return distinct.select("doc_id", "place", "n", *PARITY, *more, F.explode(F.slice("prefix", 1, words)).alias("word"))

    first = F.min(F.struct((-F.col("copies")).alias("order"), "doc_id", "place", "n", *PARITY)).alias("leader")
    leaders = under(LEADING_WORDS, "copies").groupBy("word").agg(first, F.count("*").alias("lines")).where(F.col("lines") >= LED_LINES)
    leaders = stored(leaders.select("word", "lines", "leader.*"), "line-leaders")
    least, number = 0, 0
    for row in leaders.groupBy(F.floor(F.log2("lines")).alias("level")).count().orderBy(F.desc("level")).collect():  # one row a power of two
        number += row["count"]
        if number > MOST_LEADERS:
            least = 2 << row.level
            break
    pairs = F.broadcast(leaders.where(F.col("lines") >= least)).alias("a").join(under(LED_WORDS).alias("b"), "word").where(_may_match("a", "b"))
    nearest = F.min(F.struct(_apart("a", "b").alias("apart"), F.struct("a.doc_id", "a.place").alias("first"))).alias("nearest")
    return _verified(docs, pairs.groupBy(F.struct("b.doc_id", "b.place").alias("later")).agg(nearest).select("nearest.first", "later"))


def _similar(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """First occurrences (doc_id, place) of lines that match the first occurrence of an earlier, different line."""
    led = stored(_led(docs, distinct), "line-led")
    # Settled lines can still match later ones. Their size is made negative, so that both sides of the join read one shuffle.
    marked = distinct.join(led.withColumn("settled", F.lit(True)), ["doc_id", "place"], "left")
    entries = marked.select("doc_id", "place", F.when(F.col("settled"), -F.col("n")).otherwise(F.col("n")).alias("n"), *PARITY,
                            F.posexplode("prefix").alias("rank", "word")).repartition("word")
    a, b = entries.alias("a"), entries.alias("b")
    n, m = F.abs("a.n"), F.abs("b.n")
    left = F.least(n - F.col("a.rank"), m - F.col("b.rank"))
    pairs = a.join(b, "word").where((9 * left >= 4 * (n + m)) & _may_match("a", "b"))
    pairs = pairs.select(F.struct("a.doc_id", "a.place").alias("first"), F.struct("b.doc_id", "b.place").alias("later")).distinct()
    return led.unionByName(_verified(docs, pairs))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, place) of every line that matches an earlier line, some of them twice. ``docs`` has doc_id (bigint) and text."""
    lines = stored(_described(docs, _rarity(docs)), "lines")
    sets = lines.groupBy(LINE).agg(F.min(F.struct("doc_id", "place")).alias("at"), F.any_value("prefix").alias("prefix"), F.count("*").alias("copies"))
    sets = stored(sets.select("at.*", *LINE, "prefix", "copies"), "line-sets")
    # All copies but the first go, whether or not the first does.
    copied = stored(sets.where("copies > 1").select(*LINE, F.struct("doc_id", "place").alias("at")), "line-copied")
    copies = lines.join(copied, LINE).where(F.struct("doc_id", "place") != F.col("at")).select("doc_id", "place")
    return copies.unionByName(_similar(docs, sets.where(F.col("n") >= LEAST_JOINED)))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with repeated lines taken out of ``text``.

    Lines of every length count; only blank ones always stay. Null texts stay null; a
    text whose lines all repeat earlier ones becomes empty. Rows that share a doc_id
    count as one document, whose equal lines in equal places do not remove each other.
    Rows without a doc_id are returned as they are. ``docs`` needs doc_id and text.
    """
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    gone = repeated_lines(known).groupBy("doc_id").agg(F.map_from_entries(F.collect_set(F.struct("place", F.lit(True)))).alias("places"))
    joined = docs.alias("own").join(gone.alias("gone"), F.col("own.doc_id") == F.col("gone.doc_id"), "left")
    places = F.col("gone.places")
    kept = F.filter(F.split("own.text", "\n"), lambda line, place: F.try_element_at(places, place).isNull())
    text = F.when(places.isNull(), F.col("own.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return joined.select(*(text if name == "text" else F.col(f"own.`{name}`") for name in docs.columns))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """The documents table without repeated lines."""
    return without_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
