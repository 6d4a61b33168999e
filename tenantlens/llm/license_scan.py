"""Licences named or quoted in texts, found by diagonal voting.

Known phrases and notices are templates. The hashes of all rolling word k-grams of the
texts are joined with the places of the same k-grams in the templates. A quotation puts
its matches on one diagonal (place in the text less place in the template), so matches
are gathered by diagonal. Inserted or missing words shift the rest of a quotation to a
neighbouring diagonal; near ones are merged for long templates. Each span is verified by
the share of its template's words that it holds.

All steps are DataFrame functions. The templates are a fixed, small table and are
broadcast; only matches are shuffled, by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.llm.license_notices import NOTICES, PHRASES

#: Words in a k-gram: phrases have as few as two, notices need more to stand out from ordinary text.
PHRASE_GRAM, NOTICE_GRAM = 2, 4
#: Templates with fewer words must be found whole. Of longer ones this share is enough.
LONG_NOTICE, LEAST_SHARE = 20, 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: str, size: int) -> Column:
    """Hash of the words that begin at each place. The last ones are hashed with fewer words."""
    return F.transform(words, lambda word, place: F.xxhash64(word, *(F.get(words, place + k) for k in range(1, size))))


def _templates(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row for each k-gram of each template: gram, at (its place) and the template's own columns."""
    rows = [(k, label, text, k < len(phrases)) for k, (label, text) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "template int, label string, text string, phrase boolean")
    table = table.withColumn("template_words", _words(F.col("text"))).withColumn("size", F.size("template_words"))
    long = ~F.col("phrase") & (F.col("size") >= LONG_NOTICE)
    table = table.withColumn("needed", F.when(long, F.ceil(LEAST_SHARE * F.col("size"))).otherwise(F.col("size")).cast("int"))
    table = table.withColumn("slack", F.when(long, F.floor(F.col("size") / 10)).otherwise(0).cast("int"))
    grams = F.when(F.col("phrase"), _grams("template_words", PHRASE_GRAM)).otherwise(_grams("template_words", NOTICE_GRAM))
    length = F.when(F.col("phrase"), PHRASE_GRAM).otherwise(NOTICE_GRAM)
    table = table.select("*", length.alias("length"), F.posexplode(grams).alias("at", "gram"))
    return table.where("at + length <= size").drop("text", "template_words")


def _votes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Matches by document, template and diagonal, with the template places that matched."""
    texts = docs.withColumn("words", _words(F.col("text"))).drop("text")
    texts = texts.withColumn("grams", F.concat(_grams("words", PHRASE_GRAM), _grams("words", NOTICE_GRAM)))
    # Spark would filter texts without words before a plain posexplode, and evaluate the split for every word to do so.
    rows = texts.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode_outer("grams").alias("place", "gram"))
    rows = rows.join(F.broadcast(templates), "gram")
    diagonal = (F.pmod("place", "n_words") - F.col("at")).alias("diagonal")
    same = ["doc_id", "text_key", "template", "label", "phrase", "size", "needed", "slack", "length"]
    return rows.groupBy(*same, diagonal).agg(F.collect_set("at").alias("places"))


def license_spans(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """Where ``docs`` (doc_id, text) name or quote a template.

    Returns doc_id, text_key (hash of the text), template, label, phrase (whether it is
    one of ``phrases``), first_word, share (of the template's words, 0 to 1) and
    verified. Spans that are not verified hold less of their template than needed.
    Repeated rows give one set of spans; null and empty texts give none.
    """
    votes = _votes(_keyed(docs), _templates(docs.sparkSession, phrases, notices))
    span = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(span) > F.col("slack"), F.lit(True))
    votes = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(span))
    merged = votes.groupBy("doc_id", "text_key", "template", "label", "phrase", "size", "needed", "length", "span").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + F.col("length") - 1)))))
    return merged.select("doc_id", "text_key", "template", "label", "phrase", F.col("first_word").cast("long").alias("first_word"),
                         (covered / F.col("size")).alias("share"), (covered >= F.col("needed")).alias("verified"))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def license_labels(docs: DataFrame) -> DataFrame:
    """Licences of every row of ``docs`` (doc_id, text), read whole.

    Returns doc_id, n_words, n_base (places of the phrases), first_word and last_word
    (their smallest and largest start, counted in words from 0; null without any),
    base_labels (of the phrases) and labels (of the notices too), each distinct, sorted
    and joined by commas, and score: the largest share of a notice or phrase that the
    text holds. Null and empty texts have no words, no labels and score 0. Rows that
    are equal, or lack a doc_id, get results like any others; other columns are not read.
    """
    spans = license_spans(docs).where(F.col("verified") | ~F.col("phrase"))
    base, verified = F.col("phrase") & F.col("verified"), F.col("verified")
    joined = lambda wanted: F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("label")))), ",")
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"), joined(base).alias("base_labels"),
        joined(verified).alias("labels"), F.max("share").alias("score"))
    texts = _keyed(docs).select("doc_id", "text_key", F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    rows = texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
    return rows.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in the documents table."""
    return license_labels(spark.read.parquet(f"{root}/documents.parquet"))
