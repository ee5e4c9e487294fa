"""From raw documents to a tokenized training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. All stages
handle texts of any length without truncation and return an empty result for empty input.
"""

import argparse
import hashlib
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.llm.bpe import resolve_vocabulary_path
from widelogit.llm.expressions import text_or_empty
from widelogit.llm.jaccard import drop_near_duplicates
from widelogit.llm.language import fit_language_model, filter_by_language
from widelogit.llm.line_dedup import (
    apply_bitmaps,
    build_keep_bitmaps,
    texts_before_dedup,
)
from widelogit.llm.mixing import apply_mix
from widelogit.llm.queries.assembly import (
    STANDARD_MIX,
    plan_cyclic_mix,
    summarize_tokenization,
)
from widelogit.llm.stages import run_stage
from widelogit.llm.tables import read_corpus_table
from widelogit.session import build_session
from widelogit.storage import files
from widelogit.storage.scratch import new_output_path

# Operator arguments for each stage. Saved output is reused only if its settings match.
SETTINGS = {
    "language_id": {"min_score": 0.2},
    "line_dedup": {"min_chars": 40, "min_documents": 5},
    "jaccard_join": {"threshold": 0.8, "width": 5},
    "source_mix": STANDARD_MIX,
}


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that match none of the languages labeled in the corpus.

    Drops texts that are null or have no letters, and texts where no language reaches ``min_score``.
    Reports both counts and the rows retained per language. If no row has a ``lang``, every text
    containing a letter is retained. Duplicate rows and rows with nulls in other columns are
    filtered by their text like any other row.
    """
    return filter_by_language(docs, fit_language_model(docs), **SETTINGS["language_id"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines, keeping each in only one document.

    Recomputes ``n_chars`` for modified texts. No rows are dropped, and null texts stay null. Rows
    that share an ID are treated as one document, as are all rows with a null ID.
    """
    updated_doc = F.col("doc").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    doc = (
        F.when(F.col("n_dropped") > 0, updated_doc).otherwise(F.col("doc")).alias("doc")
    )
    bitmaps = build_keep_bitmaps(docs, **SETTINGS["line_dedup"])
    return apply_bitmaps(docs, bitmaps).select(doc).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, clustering at 80% Jaccard similarity on five-word shingles.

    Keeps one row per cluster: the document with the most lines, breaking ties by lowest ID. Null
    and blank texts never match, and rows with a null ID are always retained.

    Line deduplication reduces a large cluster to one full text plus fragments that no longer match
    it, so documents are also clustered by their original texts in ``sf_dir``, if available.
    """
    original_texts = None
    if files.exists(spark, f"{sf_dir}/documents.parquet"):
        original_texts = texts_before_dedup(
            docs, read_corpus_table(spark, sf_dir, "documents")
        )
    n_lines = F.size(F.array_remove(F.split(text_or_empty(), "\n"), ""))
    return drop_near_duplicates(
        docs, n_lines, original_texts, **SETTINGS["jaccard_join"]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their ID.

    A null source is treated as its own source. Texts with no words are dropped, and identical rows
    are sampled identically.
    """
    return apply_mix(docs, plan_cyclic_mix(docs, **SETTINGS["source_mix"]))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with digests of the IDs and of the decoded text.

    Null and empty texts produce no tokens. Document IDs may be null or duplicated.
    """
    return summarize_tokenization(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to ``<output_dir>/<stage>`` and read back for the next stage. Its
    counts are written to ``<output_dir>/<stage>.json``. Stages that already completed there with
    the same input and settings are skipped, so an interrupted run can be resumed.
    """
    output_dir = output_dir or new_output_path(spark, "corpus_pipeline")
    vocabulary_hash = hashlib.sha256(resolve_vocabulary_path().read_bytes()).hexdigest()
    settings = SETTINGS | {"bpe": {"vocabulary_sha256": vocabulary_hash}}
    source = f"{sf_dir}/documents.parquet"
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        target = f"{output_dir}/{name}"
        run_stage(
            spark, partial(stage, spark, docs, sf_dir), source, target, settings[name]
        )
        source, docs = target, spark.read.parquet(target)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("widelogit").setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.data_dir, args.output)
