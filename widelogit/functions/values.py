"""Column expressions to validate and normalize numbers, sparse vector entries and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(column: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(column) < float("inf")


def is_valid_entry() -> Column:
    """Return true for entry rows with a non-null ``feature_id`` and a finite ``value``."""
    return F.isnotnull("feature_id") & is_finite("value")


def filter_valid_features(features: Column | str = "features") -> Column:
    """Return the valid entries of a sparse vector in order, treating a null vector as empty."""
    valid_entries = F.filter(
        features, lambda e: e["feature_id"].isNotNull() & is_finite(e["value"])
    )
    return F.coalesce(valid_entries, F.array())


def binary_label(label: Column) -> Column:
    """Normalize a label to 1 (for 1), 0 (for 0 or -1) or null (for anything else)."""
    return F.when(label == 1, 1).when(label.isin(0, -1), 0)


def entry(feature_id: Column, value: Column) -> Column:
    """Build a sparse vector entry as a ``(feature_id, value)`` struct."""
    return F.struct(
        feature_id.cast("bigint").alias("feature_id"),
        value.cast("double").alias("value"),
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))
