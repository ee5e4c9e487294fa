"""Tests that partition sizes stay bounded as the input grows."""

from pyspark.sql import functions as F

from tests.frames import make_weights_df
from widelogit.operators.attribution import compute_contributions
from widelogit.operators.featurize import hash_word_features


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_feature_hashing_bounds_partition_size(spark):
    text_bytes = 50_000
    texts = spark.range(2000).selectExpr(
        "id AS sample_id", f"rpad('a b a', {text_bytes}) AS text"
    )
    assert max_partition_rows(hash_word_features(texts)) * text_bytes < 12 << 20


def test_contribution_window_bounds_partition_size(spark):
    features_expr = (
        "transform(sequence(0L, 99L), i -> struct(i AS feature_id, 1d AS value))"
    )
    samples = spark.range(30_000).selectExpr(
        "id AS sample_id", f"{features_expr} AS features"
    )
    weights = make_weights_df(spark, dict.fromkeys(range(100), 0.5))
    assert max_partition_rows(compute_contributions(samples, weights)) < 600_000
