"""Exact dataset profiles, feature statistics and model feature coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.functions.values import sum_or_zero, filter_valid_features
from widelogit.operators.models import ModelSet, Panel
from widelogit.operators.samples import explode_features
from widelogit.plans.layout import create_local_table, union_all

# Kinds of values emitted per line: a line-count marker, the label, the vector length, the number
# of entries with a feature id, and each of those ids.
_LINE, _LABEL, _LENGTH, _ENTRIES, _FEATURE = range(5)


def dataset_profile(classified: DataFrame) -> DataFrame:
    """Count lines, samples, entries and features in classified lines, per file and overall (``*``).

    ``num_features`` is the largest 1-based id in the source text, which is the feature dimension
    to declare for training.
    """
    is_total, kind = F.col("is_total"), F.col("kind")
    # Emit each row for both its file and the overall total, so one scan computes both.
    scoped = _count_file_values(classified).withColumn(
        "is_total", F.explode(F.lit([False, True]))
    )
    # Features are already distinct per file, so only the overall total needs one row per feature.
    is_file_feature = (kind == _FEATURE) & ~is_total
    value_counts = scoped.groupBy(
        "is_total",
        F.when(is_total, "*").otherwise(F.col("file_name")).alias("file_name"),
        "kind",
        F.when(is_file_feature, 0).otherwise(F.col("value")).alias("value"),
    ).agg(
        F.sum(F.when(is_file_feature, 1).otherwise(F.col("lines"))).alias("tally"),
        F.max(F.when(is_file_feature, F.col("value"))).alias("largest"),
    )
    # Each feature counts once in the total; a file's aggregated feature row uses its largest id.
    count = F.greatest("tally", F.lit(1))
    value = F.coalesce("largest", "value")
    # Ensure the total row exists even when the input is empty.
    empty_total = create_local_table(
        classified.sparkSession,
        [(True, "*")],
        "is_total boolean not null, file_name string",
    )
    grouped = union_all([value_counts, empty_total]).groupBy("is_total", "file_name")
    return grouped.agg(
        sum_or_zero(F.when(kind == _LINE, count)).alias("lines"),
        sum_or_zero(F.when(kind == _LABEL, count)).alias("samples"),
        sum_or_zero(F.when((kind == _LABEL) & (value == 1), count)).alias("positives"),
        sum_or_zero(F.when(kind == _ENTRIES, count * value)).alias("entries"),
        sum_or_zero(F.when(kind == _FEATURE, count)).alias("distinct_features"),
        F.max(F.when(kind == _LENGTH, value)).cast("int").alias("max_entries"),
        (F.max(F.when(kind == _FEATURE, value)) + 1).alias("num_features"),
    )


def feature_statistics(samples: DataFrame, *, rescan: bool = False) -> DataFrame:
    """Compute each feature's frequency, source count, class balance and value range.

    Expects labelled samples. Counting distinct sources shuffles every (feature, source) pair, so
    that no task has to hold all sources of a common feature. With ``rescan``, the pairs are
    shuffled without other columns, and a second scan aggregates the remaining statistics by
    feature only. This suits file scans, but not samples that are shuffled or costly to compute.
    """
    sorted_vectors = samples.withColumn(
        "features", F.sort_array(filter_valid_features())
    )
    # For an inner explode, Spark would infer a filter that sorts every vector a second time.
    entries = sorted_vectors.select(
        "source_id",
        "label",
        "features",
        F.posexplode_outer("features").alias("slot", "entry"),
    ).filter(F.isnotnull("slot"))
    feature_id = F.col("entry.feature_id")
    value = F.col("entry.value")
    # Sorting makes duplicate features adjacent, so samples can be counted without a distinct.
    is_first = ~feature_id.eqNullSafe(
        F.get("features", F.col("slot") - 1)["feature_id"]
    )
    terms = entries.select(
        feature_id.alias("feature_id"),
        "source_id",
        value.alias("value_min"),
        value.alias("value_max"),
        (value * value).alias("squares"),
        F.lit(1).alias("entries"),
        is_first.cast("int").alias("samples"),
        (is_first & F.col("label").eqNullSafe(1)).cast("int").alias("positive_samples"),
    )
    count_cols = ("entries", "samples", "positive_samples")
    agg_exprs = [
        F.min("value_min").alias("value_min"),
        F.max("value_max").alias("value_max"),
        *(F.sum(name).alias(name) for name in ("squares", *count_cols)),
    ]
    if rescan:
        samples_with_source = samples.filter(F.isnotnull("source_id")).select(
            "source_id", "features"
        )
        pairs = (
            explode_features(samples_with_source)
            .select("feature_id", "source_id")
            .distinct()
        )
        partial_stats = union_all([terms.drop("source_id"), pairs])
    else:
        partial_stats = terms.groupBy("feature_id", "source_id").agg(*agg_exprs)
    per_feature = partial_stats.groupBy("feature_id").agg(
        *agg_exprs, F.count("source_id").alias("sources")
    )
    value_rms = F.sqrt(F.col("squares") / F.col("entries")).alias("value_rms")
    return per_feature.select(
        "feature_id", *count_cols, "sources", "value_min", "value_max", value_rms
    )


def unseen_feature_coverage(
    samples: DataFrame, models: ModelSet, group: Sequence[str]
) -> DataFrame:
    """Count features with no weight, and the affected entries and samples, per model and group."""
    samples = samples.select("sample_id", "features", *group)
    usage = explode_features(samples).groupBy(*group, "feature_id").count()

    def count_unseen(panel: Panel) -> DataFrame:
        per_sample = panel.sample_sums(
            samples, unseen=lambda w: F.isnull(w).cast("int")
        ).select(
            *group,
            F.lit(1).alias("samples"),
            panel.stack(
                unseen_entries=lambda w: F.col(f"{w}_unseen"),
                affected_samples=lambda w: F.least(f"{w}_unseen", F.lit(1)),
            ),
        )
        per_feature = usage.join(panel.weights, "feature_id", "left").select(
            *group,
            F.col("count").alias("entries"),
            panel.stack(unseen_features=lambda w: F.isnull(w).cast("int")),
        )
        return union_all([per_sample, per_feature])

    count_cols = (
        "samples",
        "entries",
        "unseen_entries",
        "unseen_features",
        "affected_samples",
    )
    return (
        models.map_panels(count_unseen)
        .groupBy("model_name", *group)
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
    )


def _count_file_values(classified: DataFrame) -> DataFrame:
    """Count the ``lines`` for each distinct ``(kind, value)`` pair in each file.

    The count is left at 0 for feature rows. These numerous rows then differ only in their keys,
    so they compress well in a shuffle.
    """
    lines = classified.withColumn("ids", F.array_compact("features.feature_id"))
    line_stats = F.array(
        F.lit(1), "label", F.array_size("features"), F.array_size("ids")
    )
    # Prepend the line-level statistics to the feature ids so the text is parsed only once.
    line_values = F.concat(line_stats, F.coalesce("ids", F.array()))
    exploded = lines.select(
        "file_name", F.posexplode_outer(line_values).alias("slot", "value")
    )
    return (
        exploded.filter(F.isnotnull("value"))
        .groupBy("file_name", F.least("slot", F.lit(_FEATURE)).alias("kind"), "value")
        .agg(F.count_if(F.col("slot") < _FEATURE).alias("lines"))
    )
