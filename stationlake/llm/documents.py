"""Helpers for converting document tables to and from the schemas that operators use internally.

A document table has ``doc_id`` and ``text`` columns. Other columns may have any name: operators either ignore
them or nest them in a single struct to avoid name collisions with their own columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# The key is never null, and distinguishes rows with the same (or a null) doc_id but different text.
DOCUMENT_KEY_TYPE = "struct<id: long, version: long>"


def to_keyed_documents(docs: DataFrame) -> DataFrame:
    """Return key, doc_id, text and ``others``, a struct that ``from_keyed_documents`` uses to rebuild the row."""
    doc_id = col("doc_id").cast("long")
    key = struct(
        coalesce(doc_id, lit(0)).alias("id"), xxhash64(doc_id, "text").alias("version")
    )
    # Match the type the key has when read back from storage, so joins avoid a cast and the extra shuffle it causes.
    key = key.cast(DOCUMENT_KEY_TYPE)
    other_cols = struct("*").dropFields("text")
    return docs.select(
        key.alias("key"), doc_id.alias("doc_id"), "text", other_cols.alias("others")
    )


def from_keyed_documents(keyed_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore rows of ``to_keyed_documents(docs)`` to the columns of ``docs``, keeping their current text."""
    return keyed_docs.select(
        *(
            col(name) if name.lower() == "text" else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select only doc_id (cast to long) and text."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
