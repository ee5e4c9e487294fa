"""Skew-aware joins to numeric lookup tables that may be too large to broadcast.

Feature frequencies follow a power law: one feature is in nearly every sample and most are in
very few. Shuffling by feature would send all rows of a hot key to a single task, and broadcasting
the whole model fails once it exceeds executor memory. The table is therefore broadcast only if
its row count fits the broadcast budget. Otherwise as many hot keys as fit use a broadcast join,
and only the rows with cold keys are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.storage.scratch import ScratchTable, materialize

BROADCAST_BUDGET_SETTING = "spark.widelogit.broadcastBytes"
DEFAULT_BUDGET_BYTES = 64 << 20
# Default when automatic broadcast joins are disabled: only large enough for hot keys.
CONSERVATIVE_BUDGET_BYTES = 256 << 10

# Fraction of rows sampled to detect hot keys. It only affects the join strategy used for a row,
# never the result.
PROBE_FRACTION = 0.05
# Salt buckets are sized so that this many add up to the input of an average task.
SLICES_PER_TASK = 16


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    how: str = "inner",
    *,
    key: str = "feature_id",
    max_table_rows: int | None = None,
) -> DataFrame:
    """Inner- or left-join ``rows`` to ``table``, a numeric lookup table with one row per key.

    The table is counted unless the caller provides an upper bound in ``max_table_rows``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or left join, not {how!r}")
    limit = broadcast_row_limit(rows.sparkSession, len(table.columns))
    table_rows = table.count() if max_table_rows is None else max_table_rows
    if table_rows <= limit:
        return rows.join(F.broadcast(table), key, how)

    sampled_counts = _count_keys(rows.select(key).sample(PROBE_FRACTION, seed=0))
    if sampled_counts.count() <= PROBE_FRACTION * limit:
        # A small batch uses few keys, so filter the table with a semi join to avoid shuffling it.
        keys = _count_keys(rows.select(key))
        if keys.count() <= limit:
            return rows.join(
                F.broadcast(table.join(F.broadcast(keys), key, "left_semi")), key, how
            )

    hot = sampled_counts.filter(
        F.col("count") >= frequency_cutoff(sampled_counts, "count", limit)
    )
    hot_keys = F.broadcast(hot.select(key, F.lit(True).alias("_is_hot")))
    hot_table = F.broadcast(table.join(hot_keys, key, "left_semi"))
    flagged = rows.join(hot_keys, key, "left")
    # Null keys never match, but they would all be shuffled to the same partition.
    use_broadcast = F.isnotnull("_is_hot") | F.isnull(key)
    hot_joined = flagged.filter(use_broadcast).join(hot_table, key, how)
    cold_joined = flagged.filter(~use_broadcast).join(
        hint_shuffle_hash(table, table_rows), key, how
    )
    return hot_joined.unionByName(cold_joined).drop("_is_hot")


def hint_shuffle_hash(table: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting if one partition of ``table`` fits the budget."""
    spark = table.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fits_budget = max_rows <= num_partitions * broadcast_row_limit(
        spark, len(table.columns)
    )
    return table.hint("shuffle_hash") if fits_budget else table


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and hint a broadcast if its measured size fits the budget.

    If it only fits per partition, hint a shuffle hash join, which shuffles the other side but
    avoids sorting it. This suits evenly distributed keys; use ``skew_join`` for skewed keys.
    """
    return _materialize_with_join_hint(df)[0]


def skew_join(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to a table with few rows per key.

    Unlike in ``lookup_join``, table rows may be of any width. If the table exceeds the broadcast
    budget, keys larger than a fraction of a task are salted: their rows are spread over several
    salt buckets and the matching table rows are replicated to each. Identical rows share a salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"copied table rows rule out a {how!r} join")
    key = [key] if isinstance(key, str) else list(key)
    table, is_broadcast = _materialize_with_join_hint(table)
    if is_broadcast:
        return rows.join(table, key, how)

    # Key types may differ between the two sides, so cast to string to get matching hashes.
    key_hash = F.xxhash64(*(F.col(name).cast("string") for name in key)).alias("_key")
    counts = ScratchTable(
        rows.groupBy(key_hash).count(), measures=[F.sum("count").alias("total")]
    )
    num_buckets = SLICES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salts = F.ceil(F.col("count") * num_buckets / (counts.measured.total or 1))
    # Fewer than ``num_buckets`` keys can exceed the size of one salt bucket.
    hot = counts.rows.select("_key", F.least(salts, "count").alias("_salts")).filter(
        "_salts > 1"
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(
            F.broadcast(hot), "_key", "left"
        )
        return with_salt_counts.fillna({"_salts": 1}).select(
            *df.columns, salt.alias("_salt")
        )

    salted_rows = add_salt(rows, F.pmod(F.xxhash64(*rows.columns), F.col("_salts")))
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_rows.join(replicated_table, [*key, "_salt"], how).drop("_salt")


def broadcast_budget(spark: SparkSession) -> int:
    """Return the session's maximum size for a single broadcast, in bytes."""
    auto_broadcast_disabled = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    default = (
        CONSERVATIVE_BUDGET_BYTES if auto_broadcast_disabled else DEFAULT_BUDGET_BYTES
    )
    return int(spark.conf.get(BROADCAST_BUDGET_SETTING, str(default)))


def broadcast_row_limit(spark: SparkSession, num_columns: int) -> int:
    """Return how many rows of ``num_columns`` fixed-width columns fit the broadcast budget."""
    return broadcast_budget(spark) // (16 + 8 * num_columns)


def frequency_cutoff(counts: DataFrame, count_col: str, limit: int) -> int:
    """Return the smallest power of two with at most ``limit`` positive counts at or above it."""
    histogram = counts.groupBy(F.length(F.bin(count_col))).count().collect()
    cumulative_keys = 0
    for bit_length, num_keys in sorted(histogram, reverse=True):
        cumulative_keys += num_keys
        if cumulative_keys > limit:
            return 1 << bit_length
    return 1


def _materialize_with_join_hint(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df``, choose a join hint by size and return ``(hinted_df, is_broadcast)``.

    Row size is estimated from the JSON length, which is close to the size in Spark's format.
    """
    size_bytes = F.zeroifnull(
        F.sum(F.octet_length(F.to_json(F.struct(df.columns))) + 16)
    )
    table = ScratchTable(df, measures=[size_bytes.alias("size")])
    budget_ratio = table.measured.size / max(broadcast_budget(df.sparkSession), 1)
    if budget_ratio <= 1:
        return F.broadcast(table.rows), True
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        table.rows.hint("shuffle_hash")
        if budget_ratio <= num_partitions
        else table.rows
    ), False


def _count_keys(keys: DataFrame) -> DataFrame:
    return materialize(keys.groupBy(keys.columns).count())
