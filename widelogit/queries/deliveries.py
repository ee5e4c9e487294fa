"""Queries for duplicate sample deliveries and label changes between them."""

from pyspark.sql import DataFrame, SparkSession

from widelogit.operators import deliveries
from widelogit.queries import sql_parts as sql
from widelogit.sources.tables import read_table


def settle_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's first and last delivery, showing redelivery lag and the final label."""
    return deliveries.summarize_deliveries(
        read_table(spark, data_dir, "sample_deliveries")
    )


SETTLE_DELIVERIES_SQL = """
WITH placed AS (
    SELECT *, count(*) OVER (PARTITION BY sample_id) AS deliveries,
        row_number() OVER (PARTITION BY sample_id ORDER BY received_at, delivery_id) AS place
    FROM sample_deliveries)
SELECT sample_id, a.deliveries,
    a.received_at AS first_received_at, a.delivery_id AS first_delivery_id, a.label AS first_label,
    z.received_at AS last_received_at, z.delivery_id AS last_delivery_id, z.label AS last_label
FROM placed a JOIN placed z USING (sample_id) WHERE a.place = 1 AND z.place = z.deliveries
"""


def label_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature gradient corrections for samples that were relabelled after use.

    A job that trains on each sample's first delivery can add these instead of retraining.
    """
    return deliveries.label_corrections(
        read_table(spark, data_dir, "sample_deliveries")
    )


LABEL_CORRECTIONS_SQL = f"""
WITH settled AS ({SETTLE_DELIVERIES_SQL}),
samples AS (
    SELECT settled.sample_id, features, (last_label = 1)::INT - (first_label = 1)::INT AS change
    FROM settled JOIN sample_deliveries ON delivery_id = first_delivery_id
    WHERE first_label IN (1, 0, -1) AND last_label IN (1, 0, -1) AND change <> 0),
{sql.ENTRIES}
SELECT feature_id, count(DISTINCT sample_id) AS samples, sum(change * value) AS correction
FROM entries JOIN samples USING (sample_id) GROUP BY feature_id
"""
