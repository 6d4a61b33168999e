"""Prepares the documents table for language-model training, stage by stage.

1. toxicity: documents that the trained model finds toxic are rejected;
2. line_dedup: lines that repeat an earlier line, exactly or nearly, are taken out;
3. near_duplicates: of each group of near-duplicate documents, the one with the
   smallest doc_id stays;
4. personal_data: e-mail and IP addresses, card and phone numbers are masked;
5. packing: the remaining texts are tokenised and packed into training sequences.

Every stage takes (spark, docs, root), where root is the folder of all tables, and
returns a frame with the columns of ``docs``; the last returns pieces of documents
with their places in sequences. A document that loses all its lines stays as a row
with an empty text, so that no stage but the first and third changes which documents
there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.line_dedup import without_repeated_lines
from tenantlens.llm.packing import pack_documents
from tenantlens.llm.pii import without_personal_data
from tenantlens.llm.scratch import stored
from tenantlens.llm.shingle_join import without_near_duplicates
from tenantlens.llm.toxicity import fit, held_out, without_toxic
from tenantlens.llm.word_tokens import tokenizer_path


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with the text, where there is such a column."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def reject_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score below 0.5. One fold of the labels is left out of training, for tests."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out(F.col("doc_id"), 5, 0))
    return without_toxic(docs, fit(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that repeat earlier ones."""
    return _with_length(without_repeated_lines(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, and all others."""
    return without_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _with_length(without_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before has written."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
