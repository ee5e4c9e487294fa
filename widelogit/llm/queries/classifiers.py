"""Queries that train a classifier on part of the corpus and score every document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.llm.language import fit_language_model
from widelogit.llm.rows import doc_id
from widelogit.llm.tables import read_corpus_table
from widelogit.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity_model, flag_toxic


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels for evaluation.

    ``predicted`` uses a threshold of 0.5, and ``flagged`` uses the per-language threshold.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return flag_toxic(documents, labels, fit_toxicity_model(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text, holding out a third for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_language_model(documents.filter(~held_out))
    predictions = documents.select(
        doc_id(), held_out.alias("held_out"), model.predict().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC-32 of the id as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
