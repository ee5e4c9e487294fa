"""Toxicity scoring with a convolutional network and per-language thresholds.

The network is trained on a bounded sample with text as its only input. Thresholds are calibrated
on all labelled documents, each scored by a network that was not trained on its text.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widelogit.llm.batching import limit_arrow_batch_bytes
from widelogit.llm.expressions import text_or_empty
from widelogit.llm.rows import doc_id
from widelogit.llm.sampling import Sample, draw_sample, text_summary_columns
from widelogit.llm.text_cnn import TextCnn
from widelogit.plans.layout import create_local_table
from widelogit.plans.lookup import prepare_join_side
from widelogit.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.5
# Thresholds are multiples of 1 / SCORE_BINS.
SCORE_BINS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the out-of-fold scores of its training texts, keyed by ``text_key``."""

    network: TextCnn
    unseen_scores: dict[int, float]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
    num_folds: int = 3,
) -> ToxicityModel:
    """Fit a model of ``labels.toxic`` on a ``draw_sample`` of at most ``max_rows`` full texts.

    In-sample scores are too overconfident for threshold calibration, so the sample is also split
    into ``num_folds`` folds, each scored by a network trained on the remaining folds.

    Labels other than 0 and 1 are ignored, and a document with both labels counts as toxic. If there
    are no labels, the model flags nothing as toxic.
    """
    candidates = documents.select(doc_id(), *text_summary_columns()).join(
        _aggregate_labels(labels), "doc_id"
    )
    sample = draw_sample(documents, candidates, max_rows, max_bytes)
    return ToxicityModel(
        TextCnn().fit(sample.texts, sample.labels),
        _score_out_of_fold(sample, num_folds),
    )


def toxicity_score(network: TextCnn, column: str = "text") -> Column:
    """Score each full text in a column from 0 to 1, treating null as an empty string."""

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    limit_arrow_batch_bytes(SparkSession.active())
    return score_texts(F.make_valid_utf8(text_or_empty(column)))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_toxic: int = 20
) -> DataFrame:
    """Return the F1-optimal ``threshold`` per ``lang`` with at least ``min_toxic`` toxic documents.

    Ties go to the threshold closest to 0.5.
    """
    bin_lower_bound = F.floor(F.col("score") * SCORE_BINS) / SCORE_BINS
    bins = scored.join(_aggregate_labels(labels), "doc_id").groupBy(
        "lang", bin_lower_bound.alias("lowest")
    )
    bins = bins.agg(F.sum("label").alias("toxic"), F.count("*").alias("documents"))

    desc_window = Window.partitionBy("lang").orderBy(F.desc("lowest"))
    total_toxic = F.sum("toxic").over(Window.partitionBy("lang"))
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("documents").over(desc_window) + total_toxic)
    )
    next_bin_upper_bound = F.coalesce(
        F.lead("lowest").over(desc_window) + 1 / SCORE_BINS, F.lit(0.0)
    )
    threshold = F.least(
        "lowest", F.greatest(next_bin_upper_bound, F.lit(DEFAULT_THRESHOLD))
    )
    candidates = bins.withColumns(
        {"all_toxic": total_toxic, "f1": f1, "threshold": threshold}
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return (
        candidates.filter(F.col("all_toxic") >= min_toxic)
        .groupBy("lang")
        .agg(F.max_by("threshold", ranking_key).alias("threshold"))
    )


def flag_toxic(
    documents: DataFrame, labels: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and ``flagged`` per input row.

    The threshold defaults to 0.5 if the language is null or has too few toxic labels. Rows are
    scored independently, so ids may be null or duplicated. Empty input produces no rows.
    """
    language = F.col("lang").cast("string").alias("lang")
    score = toxicity_score(model.network).alias("score")
    scored = materialize(
        documents.select(doc_id(), language, text_summary_columns()[0], score)
    )
    oof_scores = model.unseen_scores.items()
    oof_scores = create_local_table(
        documents.sparkSession, oof_scores, "text_key long, unseen double"
    )
    out_of_sample = scored.join(F.broadcast(oof_scores), "text_key", "left")
    out_of_sample = out_of_sample.withColumn("score", F.coalesce("unseen", "score"))
    return (
        scored.join(
            prepare_join_side(calibrate_thresholds(out_of_sample, labels)),
            "lang",
            "left",
        )
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .selectExpr("doc_id", "score", "threshold", "score >= threshold AS flagged")
    )


def _score_out_of_fold(sample: Sample, num_folds: int) -> dict[int, float]:
    # Stratify the folds by sorting on label and assigning texts round-robin.
    order = sorted(range(len(sample.keys)), key=sample.labels.__getitem__)
    scores = {}
    for fold in range(min(num_folds, len(order))):
        holdout_indices = order[fold::num_folds]
        train_indices = sorted(set(order) - set(holdout_indices))
        network = TextCnn().fit(
            *([column[i] for i in train_indices] for column in sample[:2])
        )
        fold_scores = network.scores(
            pa.array([sample.texts[i] for i in holdout_indices], pa.string())
        )
        scores.update(
            zip((sample.keys[i] for i in holdout_indices), fold_scores.tolist())
        )
    return scores


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(doc_id(), F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
