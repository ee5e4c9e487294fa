"""Handle feeds where a sample may be redelivered days later with a different label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from widelogit.functions.values import binary_label
from widelogit.operators.samples import explode_with_first_flag
from widelogit.plans.lookup import prepare_join_side


def summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each sample's ``deliveries`` count and the id, time and label of the first and last.

    Deliveries are ordered by ``received_at``, then ``delivery_id``. Feature vectors are not read,
    and partial aggregation reduces even a frequently redelivered sample to one row per task.
    """
    fields = ["received_at", "delivery_id", "label"]
    summary = deliveries.groupBy("sample_id").agg(
        F.count("*").alias("deliveries"),
        F.min(F.struct(fields)).alias("first"),
        F.max(F.struct(fields)).alias("last"),
    )
    flat_columns = [
        summary[prefix][name].alias(f"{prefix}_{name}")
        for prefix in ("first", "last")
        for name in fields
    ]
    return summary.select("sample_id", "deliveries", *flat_columns)


def label_corrections(deliveries: DataFrame) -> DataFrame:
    """Compute the deltas that update a first-delivery gradient to use each sample's latest label.

    The gradient is linear in the labels, so ``correction`` is valid for any weights. It sums over
    the first-delivery vectors of the ``samples`` that changed class. Changes to or from a
    non-binary label are ignored.
    """
    label_delta = binary_label(F.col("last_label")) - binary_label(F.col("first_label"))
    relabelled = summarize_deliveries(deliveries).filter(label_delta != 0)
    relabelled = relabelled.select("first_delivery_id", label_delta).toDF(
        "delivery_id", "change"
    )
    vectors = deliveries.select("delivery_id", "features").join(
        prepare_join_side(relabelled), "delivery_id"
    )
    return (
        explode_with_first_flag(vectors)
        .groupBy("feature_id")
        .agg(
            F.count_if("is_first").alias("samples"),
            F.sum(F.col("change") * F.col("value")).alias("correction"),
        )
    )
