"""Helpers for joining results computed on narrow projections back to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key(*content: Column) -> Column:
    """Build the ``row`` join key from the document ID and a content hash.

    The hash distinguishes rows with null or duplicate IDs and is deterministic across task retries.
    """
    return F.struct(doc_id(), F.xxhash64(*content).alias("content")).alias("row")


def join_to_documents(
    documents: DataFrame, join_key: Column, results: DataFrame
) -> DataFrame:
    """Left-join the documents with ``results``, which must be unique on ``row``.

    The original document columns are nested in the ``doc`` struct to avoid name collisions.
    """
    return documents.select(F.struct("*").alias("doc"), join_key).join(
        results, "row", "left"
    )
