"""Measure feature drift between training data and new samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.operators.samples import explode_with_first_flag


def feature_drift(train: DataFrame, feed: DataFrame, weights: DataFrame) -> DataFrame:
    """Return sample counts and mean margin contributions for each feature in either dataset.

    ``drift_score`` is the two-proportion z statistic, positive if the feature has become more
    common. It is null if every sample contains the feature or either dataset is empty. Each input
    row counts as one sample. Weights are joined after aggregating by feature, never to the entries.
    """
    sizes = {"train": train.count(), "feed": feed.count()}
    vectors = train.select(F.lit(True).alias("in_train"), "features").unionByName(
        feed.select(F.lit(False).alias("in_train"), "features")
    )
    aggregations = []
    for dataset, in_dataset in {
        "train": F.col("in_train"),
        "feed": ~F.col("in_train"),
    }.items():
        aggregations.append(
            F.count_if(in_dataset & F.col("is_first")).alias(f"{dataset}_count")
        )
        aggregations.append(
            F.sum(F.when(in_dataset, F.col("value"))).alias(f"{dataset}_sum")
        )

    def compute_mean_contribution(dataset: str) -> Column:
        mean = F.try_divide(F.col(f"{dataset}_sum"), F.lit(sizes[dataset]))
        return F.zeroifnull(mean * F.col("weight")).alias(f"{dataset}_contribution")

    return (
        explode_with_first_flag(vectors)
        .groupBy("feature_id")
        .agg(*aggregations)
        .join(weights.filter(F.col("weight") != 0), "feature_id", "left")
        .select(
            "feature_id",
            "train_count",
            "feed_count",
            _z_score(sizes["train"], sizes["feed"]).alias("drift_score"),
            *map(compute_mean_contribution, sizes),
        )
    )


def _z_score(train_size: int, feed_size: int) -> Column:
    if not train_size or not feed_size:
        return F.lit(None).cast("double")
    train_count = F.col("train_count")
    feed_count = F.col("feed_count")
    pooled_rate = (train_count + feed_count) / (train_size + feed_size)
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / train_size + 1 / feed_size)
    )
    return F.try_divide(
        feed_count / feed_size - train_count / train_size, standard_error
    )
