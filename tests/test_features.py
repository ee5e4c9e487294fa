"""Tests for feature ID remapping, feature drift and pairwise interaction screening."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.frames import make_samples_df, make_weights_df
from widelogit.functions.values import entry
from widelogit.operators.dictionary import build_feature_dictionary, remap_feature_ids
from widelogit.operators.drift import feature_drift
from widelogit.operators.interactions import LONG_SAMPLE_THRESHOLD, screen_pairs
from widelogit.operators.samples import labelled
from widelogit.queries.features import compact_feature_space
from widelogit.queries.inputs import read_training_samples
from widelogit.training.fitting import train

NAN, INF = float("nan"), float("inf")


def test_remap_preserves_order_and_duplicates_and_counts_unknown_entries(spark):
    known_entries = [(1 << 40, 2.0), (7, 0.0), (3, NAN), (None, 1.0), (-2, 1.0)]
    dictionary = build_feature_dictionary(make_samples_df(spark, [(1, known_entries)]))
    assert_rows_equal(dictionary, [(-2, 0), (7, 1), (1 << 40, 2)])

    vector = [(1 << 40, 5.0), (3, 1.0), None, (7, 4.0), (3, 0.0), (9, INF), (7, -1.0)]
    assert_rows_equal(
        remap_feature_ids(
            make_samples_df(spark, [(None, vector), (5, None), (-1, [])]), dictionary
        ),
        [
            (0, None, [2, 1, 1], [5.0, 4.0, -1.0], 2),
            (1, 5, [], [], 0),
            (2, -1, [], [], 0),
        ],
    )


def test_empty_dictionary_treats_all_entries_as_unknown(spark):
    dictionary = build_feature_dictionary(make_samples_df(spark, []))
    assert_rows_equal(
        remap_feature_ids(make_samples_df(spark, [(1, [(4, 1.0)])]), dictionary),
        [(0, 1, [], [], 1)],
    )


def test_compaction_overwrites_output_and_preserves_training_results(
    spark, data_dir, odd_dir, tmp_path
):
    compact_feature_space(spark, data_dir, str(tmp_path))
    compacted = compact_feature_space(spark, odd_dir, str(tmp_path))
    compact_ids = spark.read.parquet(str(tmp_path / "dictionary")).select("compact_id")
    assert_rows_equal(
        compact_ids,
        [(compact_id,) for compact_id in range(compacted.first().num_features)],
    )

    vectors = F.zip_with("feature_ids", "feature_values", entry).alias("features")
    samples = labelled(
        compacted.filter("split = 'train'").select("sample_id", "label", vectors)
    )
    _, expected = train(
        read_training_samples(spark, odd_dir), iterations=3, step_size=1e-3
    )
    assert_rows_equal(
        train(samples, iterations=3, step_size=1e-3)[1], collect_rows(expected)
    )


def test_drift_counts_each_sample_once_and_sums_all_entries_in_margin(spark):
    baseline = make_samples_df(
        spark, [(1, [(1, 1.0), (2, -INF), (2, 3.0), (2, 1.0)]), (7, [(1, 0.0)])]
    )
    current = make_samples_df(
        spark, [(0, [(3, 1), None, (1, 2), (2, NAN)]), (0, [(1, 1), (3, 1)])]
    )
    assert_rows_equal(
        feature_drift(
            baseline, current, make_weights_df(spark, {1: 2.0, 2: -0.5, 9: 1.0})
        ),
        [
            (1, 2, 2, None, 1.0, 3.0),
            (2, 1, 0, -2 / 3**0.5, -1.0, 0.0),
            (3, 0, 2, 2.0, 0.0, 0.0),
        ],
    )


def test_drift_score_is_null_when_either_input_is_empty(spark):
    samples = make_samples_df(spark, [(1, [(1, 3.0)]), (1, None)])
    empty = make_samples_df(spark, [])
    weights = make_weights_df(spark, {1: 1.0})
    assert_rows_equal(
        feature_drift(samples, empty, weights), [(1, 1, 0, None, 1.5, 0.0)]
    )
    assert_rows_equal(
        feature_drift(empty, samples, weights), [(1, 0, 1, None, 0.0, 1.5)]
    )


def brute_force_screen_pairs(samples, weights, min_samples):
    """Yield the expected ``screen_pairs`` rows by enumerating every feature pair in every sample."""
    terms_by_pair = defaultdict(list)
    for label, entries in samples:
        p = 1 / (1 + math.exp(-sum(value * weights.get(i, 0) for i, value in entries)))
        values = Counter()
        for feature_id, value in entries:
            values[feature_id] += value
        for a, b in combinations(sorted(values), 2):
            x = values[a] * values[b]
            terms_by_pair[a, b].append(((label - p) * x, p * (1 - p) * x * x + 0.01))
    for pair, terms in terms_by_pair.items():
        gradient, curvature = map(sum, zip(*terms))
        if len(terms) >= min_samples:
            yield *pair, len(terms), gradient, curvature, gradient**2 / (2 * curvature)


def test_screen_pairs_multiplies_summed_values_and_counts_zeros(spark):
    samples = [(1, [(2, 1.0), (1, 3.0), (2, 1.0)]), (0, [(1, 0.0), (2, 5.0), (3, 1.0)])]
    screened = screen_pairs(
        make_samples_df(spark, samples), make_weights_df(spark, {}), 2
    )
    assert_rows_equal(screened, [(1, 2, 2, 3.0, 9.02, 9 / 18.04)])


@pytest.mark.parametrize("long_samples", [0, 3, 7])
def test_screen_pairs_matches_brute_force_with_long_samples(
    spark, as_if_huge, long_samples
):
    rng = random.Random(long_samples)
    feature_ids = range(LONG_SAMPLE_THRESHOLD + 40)

    def make_sample(ids):
        return rng.randint(0, 1), [
            (feature_id, rng.uniform(-1, 2)) for feature_id in ids
        ]

    samples = [make_sample(rng.choices(feature_ids, k=20)) for _ in range(300)]
    samples += [
        make_sample(rng.sample(feature_ids, LONG_SAMPLE_THRESHOLD + 20))
        for _ in range(long_samples)
    ]
    weights = {feature_id: rng.gauss(0, 0.1) for feature_id in feature_ids[::2]}
    expected = list(brute_force_screen_pairs(samples, weights, 6))
    assert expected
    screened = screen_pairs(
        make_samples_df(spark, samples), make_weights_df(spark, weights), 6
    )
    assert_rows_equal(screened, expected)


def test_screen_pairs_returns_no_rows_for_empty_input(spark):
    assert_rows_equal(
        screen_pairs(make_samples_df(spark, []), make_weights_df(spark, {1: 1.0}), 5),
        [],
    )
