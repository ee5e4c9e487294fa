"""Queries for assembling a training dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.llm.bpe import round_trip
from widelogit.llm.merkle import build_manifest
from widelogit.llm.mixing import cyclic_weights, plan_mix
from widelogit.llm.tables import read_corpus_table

STANDARD_MIX = {"weights": [5, 2, 1], "budget": 1.5, "max_repeats": 2}


def plan_cyclic_mix(
    documents: DataFrame, weights: Sequence[float], **settings
) -> DataFrame:
    """Plan a mix with the weights assigned to sources round-robin."""
    return plan_mix(documents, cyclic_weights(*weights), **settings)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for the standard mix.

    Sources are weighted 5, 2, 1 round-robin and share a budget of 150% of the corpus word count,
    with at most two copies per document.
    """
    plan = plan_cyclic_mix(
        read_corpus_table(spark, data_dir, "documents"), **STANDARD_MIX
    )
    exploded = plan.select("*", F.explode(F.sequence(F.lit(1), "rows")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return exploded.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def summarize_tokenization(documents: DataFrame) -> DataFrame:
    """Return each row's token count, token ids, and SHA-256 hashes of the ids and decoded text."""
    return round_trip(documents).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document to count tokens and show that tokenization is lossless."""
    return summarize_tokenization(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's Merkle root and an inclusion proof for each document."""
    return build_manifest(read_corpus_table(spark, data_dir, "documents"))
