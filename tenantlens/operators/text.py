"""Cutting document text into overlapping chunks for search indexing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def chunk_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 1000, overlap: int = 100) -> DataFrame:
    """Numbered chunks of at most ``size`` characters, each starting ``size - overlap``
    after the previous one, until a chunk reaches the end of the text.

    Characters are Unicode code points; the text is neither trimmed nor
    normalised. Null or empty text gives no chunk. Chunk ``k`` starts at
    ``k * (size - overlap)``; chunks are made while the start is below the
    length and stop after the first one that reaches the end. Each document
    is cut inside one task into an array of its chunks (``transform`` over
    the chunk starts), which is then exploded, so each output row carries
    only its own chunk: no shuffle, copying linear in the text length, and
    any document length is handled whole.
    """
    if not 0 <= overlap < size:
        raise ValueError("need 0 <= overlap < size")
    step = size - overlap
    n = F.char_length(text_col)
    # the last start index k*step with k*step < n that is needed: stop once k*step + size >= n
    last = F.greatest(F.ceil((n - size) / F.lit(step)), F.lit(0)).cast("int")
    text = F.col(text_col)
    chunks = F.transform(F.sequence(F.lit(0), last), lambda k: F.substring(text, k * step + 1, F.lit(size)))
    rows = docs.where(text.isNotNull() & (n > 0)).select(
        id_col, F.posexplode(chunks).alias("chunk_no", "content"))
    return rows.select(
        id_col, F.col("chunk_no").cast("int").alias("chunk_no"),
        F.concat(F.col(id_col).cast("string"), F.lit("-"), F.col("chunk_no").cast("string")).alias("id"),
        "content")
