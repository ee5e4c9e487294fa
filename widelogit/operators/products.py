"""Sparse matrix products for scoring and training: per-sample and per-feature sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.functions.values import is_finite, is_valid_entry, sum_or_zero
from widelogit.operators.samples import sample_metadata_columns
from widelogit.plans.lookup import lookup_join


def sample_sums(
    samples: DataFrame,
    lookup_table: DataFrame,
    terms: Mapping[str, Column],
    max_table_rows: int | None = None,
) -> DataFrame:
    """Replace each sample's vector with the sums of ``terms`` over its valid entries.

    A term can reference the entry's ``value`` and the columns of ``lookup_table``, which are null
    for unmatched features. Samples must be unique. Partial aggregation reduces a sample's entries
    to one small row before the shuffle.
    """
    metadata_cols = sample_metadata_columns(samples)
    entries = samples.select(*metadata_cols, F.inline_outer("features"))
    entries = entries.withColumn(
        "feature_id", F.when(is_finite("value"), F.col("feature_id"))
    )
    joined = lookup_join(entries, lookup_table, "left", max_table_rows=max_table_rows)
    is_valid = F.isnotnull("feature_id")
    return joined.groupBy(metadata_cols).agg(
        *(
            sum_or_zero(F.when(is_valid, term)).alias(name)
            for name, term in terms.items()
        )
    )


def compact_features(samples: DataFrame) -> DataFrame:
    """Replace ``features`` with two primitive arrays, halving its shuffle and cache size.

    A null sentinel is appended to the ids. Every sample, even an empty one, then explodes to
    exactly one row with a null ``feature_id``, which ``feature_sums`` uses for per-sample totals.
    """
    ids = F.concat(F.coalesce("features.feature_id", F.array()), F.array(F.lit(None)))
    arrays = {"feature_ids": ids, "values": F.col("features.value")}
    return samples.withColumns(arrays).drop("features")


def explode_compacted(compacted: DataFrame) -> DataFrame:
    """Explode compacted samples into their valid entries plus one sentinel row per sample."""
    exploded = compacted.selectExpr(
        "*", "posexplode_outer(feature_ids) AS (_slot, feature_id)"
    )
    return (
        exploded.selectExpr("*", "get(values, _slot) AS value")
        .filter(is_valid_entry() | F.expr("_slot = size(feature_ids) - 1"))
        .drop("feature_ids", "values", "_slot")
    )


def feature_sums(
    compacted: DataFrame,
    terms: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
    group: Sequence[str] = (),
) -> DataFrame:
    """Sum ``terms`` over the entries of each feature within each group.

    The same pass sums ``totals`` over the samples into one extra row per group with a null
    ``feature_id``, so a single scan yields both the gradient and the loss. Use
    ``filter_feature_rows`` and ``filter_total_rows`` to separate the two row types.
    """
    is_sentinel = F.isnull("feature_id")
    total_terms = {
        name: F.when(is_sentinel, total) for name, total in (totals or {}).items()
    }
    agg_exprs = [
        F.sum(term).alias(name) for name, term in {**terms, **total_terms}.items()
    ]
    return explode_compacted(compacted).groupBy(*group, "feature_id").agg(*agg_exprs)


def filter_feature_rows(sums: DataFrame) -> DataFrame:
    """Return the per-feature rows of a ``feature_sums`` result."""
    return sums.filter(F.isnotnull("feature_id"))


def filter_total_rows(sums: DataFrame) -> DataFrame:
    """Return the per-group total rows of a ``feature_sums`` result."""
    return sums.filter(F.isnull("feature_id"))
