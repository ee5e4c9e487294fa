"""Tests for delivery deduplication and gradient corrections after label changes."""

from datetime import UTC, datetime

from tests.comparing import assert_rows_equal
from widelogit.operators.deliveries import label_corrections, summarize_deliveries
from widelogit.plans.layout import create_local_table
from widelogit.schemas import FEATURES_TYPE

SCHEMA = f"delivery_id long, sample_id long, received_at timestamp, label int, features {FEATURES_TYPE}"
EARLY = datetime(2025, 1, 1, tzinfo=UTC)
LATE = datetime(2025, 1, 9, tzinfo=UTC)


def test_deliveries_are_ordered_by_time_and_then_by_id(spark):
    rows = [
        (1, 7, LATE, 1, []),
        (2, 7, LATE, None, []),
        (3, 7, EARLY, 0, []),
        (4, 8, LATE, 1, []),
    ]
    assert_rows_equal(
        summarize_deliveries(create_local_table(spark, rows, SCHEMA)),
        [(7, 3, EARLY, 3, 0, LATE, 2, None), (8, 1, LATE, 4, 1, LATE, 4, 1)],
    )


def test_corrects_gradient_only_when_class_changes(spark):
    label_histories = [
        ([0, 1], [(5, 2.0), (5, 1.0), (6, float("nan"))]),
        ([1, 1, -1], [(5, 0.5), (6, 4.0)]),
        ([1, 0], None),
        *(
            (labels, [(5, 100.0)])
            for labels in ([1], [0, -1], [1, 0, 1], [1, None], [2, 1])
        ),
    ]
    rows = [
        (10 * sample_id + delivery_index, sample_id, EARLY, label, features)
        for sample_id, (labels, features) in enumerate(label_histories)
        for delivery_index, label in enumerate(labels)
    ]
    assert_rows_equal(
        label_corrections(create_local_table(spark, rows, SCHEMA)),
        [(5, 2, 2.5), (6, 1, -4.0)],
    )


def test_label_corrections_returns_no_rows_for_empty_input(spark):
    assert_rows_equal(label_corrections(create_local_table(spark, [], SCHEMA)), [])
