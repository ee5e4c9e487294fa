"""Queries that train models on typed samples using gradient descent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.jobs import resumable
from widelogit.jobs.training import table_training_job
from widelogit.operators.featurize import dense_to_sparse, hash_word_features
from widelogit.operators.samples import deduplicate_feed, labelled
from widelogit.queries import sql_parts as sql
from widelogit.queries.inputs import (
    read_daily_samples,
    read_live_weights,
    step_size_for,
    read_training_samples,
    training_step_size,
)
from widelogit.sources import loss_file
from widelogit.sources.tables import read_table, write_table
from widelogit.storage.scratch import materialize, new_output_path
from widelogit.training import fitting
from widelogit.training.minibatch import train_minibatches
from widelogit.training.multiclass import fit_predict_one_vs_rest

_TRAINING_RUN = f"{sql.samples('train_samples')}, {sql.single_run_cte(f'1 / {sql.TRAIN_ROW_COUNT}')}"


def train(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train for ten iterations on the training table and write the model and its loss curve."""
    samples = read_table(spark, data_dir, "train_samples")
    output = output or new_output_path(spark, "train")
    return table_training_job(samples, 10, step_size_for(samples), output).weights


TRAIN_SQL = f"WITH {_TRAINING_RUN}, {sql.gradient_descent_ctes(9)} SELECT feature_id, weight FROM w9"


def write_loss_curve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train for three iterations, write the loss curve to a file and read it back."""
    path = f"{output or new_output_path(spark, 'write_loss_curve')}/loss.txt"
    fit_result = fitting.train(
        read_training_samples(spark, data_dir), 3, training_step_size(spark, data_dir)
    )
    loss_file.write_loss_curve(fit_result.curve, path)
    return loss_file.read_loss_curve(spark, path)


WRITE_LOSS_CURVE_SQL = f"""
WITH {_TRAINING_RUN}, {sql.gradient_descent_ctes(2)}
SELECT iteration, printf('%.12g', train_loss)::DOUBLE AS loss FROM losses
"""


def resume_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train for ten iterations across two runs, resuming from the first run's checkpoint."""
    samples = read_training_samples(spark, data_dir)
    step_size = training_step_size(spark, data_dir)
    output = output or new_output_path(spark, "resume_training")
    resumable.resumable_training(samples, 10, step_size, output, stop_after=3)
    return resumable.resumable_training(samples, 10, step_size, output)


RESUME_TRAINING_SQL = f"""
WITH {_TRAINING_RUN}, {sql.gradient_descent_ctes(9)}
SELECT iteration, if(iteration <= 3, 1, 2) AS run_no, step_size, loss FROM ({sql.LOSS_CURVE})
"""


def train_until_converged(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train until loss improves by less than 0.5%, write the model and return the loss curve."""
    samples = read_training_samples(spark, data_dir)
    step_size = training_step_size(spark, data_dir)
    fit_result = fitting.train_until_converged(samples, 30, step_size, tolerance=0.005)
    write_table(
        fit_result.weights, output or new_output_path(spark, "train_until_converged")
    )
    return fit_result.curve


def warm_start_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run five updates on the feed from the live weights and write them, including new features."""
    samples = deduplicate_feed(labelled(read_table(spark, data_dir, "sample_feed")))
    weights = fitting.warm_start(
        samples, read_live_weights(spark, data_dir), 5, step_size_for(samples)
    )
    return write_table(weights, output or new_output_path(spark, "warm_start_training"))


_WARM_START = """
    SELECT 0 AS run, feature_id, coalesce(weight, 1e-3) AS weight
    FROM live FULL JOIN (SELECT DISTINCT feature_id FROM entries) USING (feature_id)"""

WARM_START_TRAINING_SQL = f"""
WITH {sql.samples("sample_feed")}, {sql.WEIGHTS}, {sql.single_run_cte("1 / count(*) OVER ()")},
{sql.gradient_descent_ctes(5, start=_WARM_START)}
SELECT feature_id, w5.weight, live.weight IS NULL AS is_new
FROM w5 LEFT JOIN live USING (feature_id)
"""


def per_source_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and write one model per source, running five updates on that source's samples."""
    samples = read_training_samples(spark, data_dir, "source_id")
    weights = fitting.train_groups(samples, "source_id", 5, 1 / F.col("samples"))
    return write_table(weights, output or new_output_path(spark, "per_source_models"))


PER_SOURCE_MODELS_SQL = f"""
WITH {sql.samples("train_samples")},
cases AS (
    SELECT source_id AS run, sample_id, y, true AS learns,
        1 / count(*) OVER (PARTITION BY source_id) AS step, 1e-2 AS reg
    FROM samples WHERE source_id IS NOT NULL),
{sql.gradient_descent_ctes(5)}
SELECT run AS source_id, feature_id, weight FROM w5
"""


def minibatch_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for three epochs of four mini-batches each and return the weights."""
    samples = read_training_samples(spark, data_dir)
    step_size = training_step_size(spark, data_dir)
    return train_minibatches(samples, batches=4, epochs=3, step_size=4 * step_size)


MINIBATCH_TRAINING_SQL = f"""
WITH {_TRAINING_RUN},
{sql.gradient_descent_ctes(12, rate="4 * pow(0.95, {t} // 4)", visits="sample_id & 3 = {t} % 4")}
SELECT feature_id, weight FROM w12
"""


def daily_incremental_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a saved model once per day of feed data and return each day's pre-update loss."""
    output = output or new_output_path(spark, "daily_incremental_training")
    return resumable.daily_training(read_daily_samples(spark, data_dir), output)


def train_document_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-iteration loss curve of a document quality model on hashed word features."""
    labels = read_table(spark, data_dir, "labels").filter(F.col("quality").isin(0, 1))
    labelled_docs = read_table(spark, data_dir, "documents").join(labels, "doc_id")
    text_samples = labelled_docs.withColumnsRenamed(
        {"doc_id": "sample_id", "quality": "label"}
    )
    samples = materialize(hash_word_features(text_samples))
    return fitting.train(samples, 3, min(2e-5, 0.1 * step_size_for(samples))).curve


TRAIN_DOCUMENT_CURVE_SQL = f"""
WITH samples AS (
    SELECT doc_id AS sample_id, quality AS y, text
    FROM documents JOIN labels USING (doc_id) WHERE quality IN (0, 1)),
words AS (SELECT sample_id, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM samples),
entries AS (
    SELECT sample_id, ('0x' || md5(lower(word))[:15])::BIGINT % 1048576 AS feature_id,
        log10(1 + count(*)) AS value
    FROM words GROUP BY 1, 2),
{sql.single_run_cte("least(2e-5, 1e-1 / count(*) OVER ())")}, {sql.gradient_descent_ctes(2)}
{sql.LOSS_CURVE}
"""


def one_vs_rest_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one binary model per class for five updates, then classify every embedding."""
    samples = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("sample_id"),
        "label",
        dense_to_sparse("embedding").alias("features"),
    )
    step_size = min(0.01, 20 * step_size_for(samples.filter(F.isnotnull("label"))))
    return fit_predict_one_vs_rest(samples, 5, step_size).withColumnRenamed(
        "sample_id", "vec_id"
    )


ONE_VS_REST_TRAINING_SQL = f"""
WITH entries AS (
    FROM (SELECT vec_id AS sample_id, generate_subscripts(embedding, 1) AS feature_id,
              unnest(embedding)::DOUBLE AS value
          FROM embeddings)
    WHERE isfinite(value)),
cases AS (
    SELECT run, vec_id AS sample_id, (label = run)::INT AS y, label IS NOT NULL AS learns,
        least(1e-2, 20 / (SELECT count(label) FROM embeddings)) AS step, 1e-2 AS reg
    FROM (SELECT *, unnest((SELECT list(DISTINCT label) FROM embeddings)) AS run FROM embeddings)
    WHERE run IS NOT NULL),
{sql.gradient_descent_ctes(5)}
SELECT DISTINCT ON (sample_id) sample_id AS vec_id, run AS predicted_label, coalesce(z, 0) AS margin
FROM cases LEFT JOIN z5 USING (run, sample_id) ORDER BY sample_id, round(margin, 9) DESC, run
"""
