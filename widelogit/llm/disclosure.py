"""Find terms that disclose entities, using a set overlap join on the rows they occur in.

Terms are counted by *form*. A form discloses an entity if they co-occur in enough rows. Enumerating
all pairs costs entities times terms per row, which is expensive for rows such as address
directories. Four optimisations avoid that without changing the result:

1. A form that has the same row set as an entity, and discloses it, needs no further candidates.
2. Prefix filtering: a form skips the rows with the most entities, as long as those rows alone are
   too few to disclose anything. Only candidate pairs from its other rows are looked up there.
3. Each row's pairs are evaluated in tiles with a bounded number of entities, spread across tasks.
4. A pair is pruned unless the sizes and 64-bit sketches of its two row sets allow enough overlap.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.llm.expressions import bit_mask
from widelogit.plans.lookup import skew_join
from widelogit.storage.scratch import ScratchTable, materialize

# Approximate number of entities per tile. Rows with more are counted as ``directories``.
TILE_ENTITIES = 128

_PAIR_COLUMNS = ["entity", "form", "with_entity", "with_form"]


@dataclass(frozen=True)
class DisclosureLimit:
    """Disclosure threshold for a form that occurs in ``with_form`` of ``total`` rows."""

    limit: float
    min_documents: int
    total: int

    def exceeded(self, with_both: Column, with_entity: Column) -> Column:
        """Check whether the disclosure score exceeds the limit.

        The score increases with ``with_both`` and is higher for rarer entities.
        """
        surprisal = F.log(F.col("with_form") / F.least(with_both, "with_form"))
        disclosure = 1 - F.try_divide(surprisal, F.log(self.total / with_entity))
        return (with_both >= self.min_documents) & (disclosure > self.limit)

    def least_share(self, with_entity: Column) -> Column:
        """Return just under the minimum fraction of a form's rows that must contain the entity."""
        return F.pow(with_entity / self.total, 1 - self.limit) * (1 - 1e-9)

    def in_reach(self, with_both: Column, min_fraction: Column) -> Column:
        """Return a cheaper prefilter condition for ``exceeded`` with no false negatives."""
        return (with_both >= self.min_documents) & (
            with_both >= F.col("with_form") * min_fraction
        )


def find_entity_rows(mentions: DataFrame, disclosure: DisclosureLimit) -> DataFrame:
    """Return distinct ``(row, rows, entity)`` and ``with_entity`` for disclosable entities.

    Entities with identical row sets are disclosed by the same forms, so only one of them is kept.
    """
    holders = materialize(mentions.distinct())
    entities = (
        holders.groupBy("entity")
        .agg(F.sum("rows").alias("with_entity"), *_row_set_aggregates())
        .filter(
            F.col("with_entity").between(disclosure.min_documents, disclosure.total - 1)
        )
        .groupBy("with_entity", "row_set", F.col("sketch").alias("entity_sketch"))
        .agg(F.min("entity").alias("entity"))
    )
    return materialize(skew_join(holders, entities, "entity"))


def find_disclosing_occurrences(
    uses: DataFrame, holders: DataFrame, disclosure: DisclosureLimit
) -> DataFrame:
    """Return each ``(row, form)`` in ``uses`` that exceeds the limit for an entity in that row.

    ``uses`` must include each form's total row count, ``with_form``, and the number of those rows
    that appear in ``holders``, ``with_any``.
    """
    entity_counts = holders.groupBy("row", "rows").agg(F.count("*").alias("load"))
    entity_counts = ScratchTable(
        entity_counts,
        measures=[F.count_if(_exceeds_entity_limit()).alias("directories")],
    )
    uses = materialize(uses.join(entity_counts.rows, "row"))
    uses = skew_join(uses, _profile_forms(uses, holders, disclosure), "form")
    unresolved = uses.filter(~F.col("settled"))
    is_skipped = F.col("load") >= F.col("skips_from")

    prefix_uses = unresolved.filter(F.isnull("skips_from") | ~is_skipped)
    pairs = _meetings(
        prefix_uses, holders.join(entity_counts.rows.drop("rows"), "row"), disclosure
    )
    if entity_counts.measured.directories:
        pairs = pairs.union(
            _lookup_skipped_cooccurrences(
                pairs, unresolved.filter(is_skipped), holders, disclosure
            )
        )
    pair_counts = pairs.groupBy(_PAIR_COLUMNS).agg(F.sum("rows").alias("with_both"))
    verified = pair_counts.filter(
        disclosure.exceeded(F.col("with_both"), F.col("with_entity"))
    )
    matches = skew_join(
        pairs, verified.select("entity", "form"), ["entity", "form"], "left_semi"
    )
    resolved = uses.filter("settled").select("row", "form")
    return materialize(matches.select("row", "form").distinct().union(resolved))


def _exceeds_entity_limit() -> Column:
    return F.col("load") > TILE_ENTITIES


def _row_set_aggregates() -> list[Column]:
    """Aggregate distinct rows into a ``row_set`` hash and a ``sketch`` with a bit set per row."""
    row_hash = F.xxhash64("row")
    bit_index = F.pmod(row_hash, F.lit(64)).cast("int")
    return [
        F.bit_xor(row_hash).alias("row_set"),
        F.bit_or(bit_mask(bit_index)).alias("sketch"),
    ]


def _profile_forms(
    uses: DataFrame, holders: DataFrame, disclosure: DisclosureLimit
) -> DataFrame:
    """Compute the pruning statistics for each form.

    ``settled`` marks forms that disclose an entity with the same row set. ``skips_from`` is the
    entity count at which rows start being skipped, and ``skipped`` is the number of such rows.
    """
    keys = ["form", "with_form", "with_any"]
    tiers = uses.groupBy(*keys, "load").agg(
        F.sum("rows").alias("rows"), *_row_set_aggregates()
    )
    running_rows = F.sum("rows").over(
        Window.partitionBy("form").orderBy(F.desc("load"))
    )
    can_skip = _exceeds_entity_limit() & ~disclosure.in_reach(
        running_rows, disclosure.least_share(running_rows)
    )
    forms = tiers.withColumn("skips", can_skip).groupBy(keys)
    forms = forms.agg(
        F.bit_xor("row_set").alias("row_set"),
        F.bit_or("sketch").alias("sketch"),
        F.min(F.when(F.col("skips"), F.col("load"))).alias("skips_from"),
        F.sum(F.when(F.col("skips"), F.col("rows")).otherwise(0)).alias("skipped"),
    )
    entity_row_sets = holders.selectExpr(
        "row_set", "with_entity AS with_any", "true AS has_twin"
    ).distinct()
    is_resolved = F.col("has_twin") & disclosure.exceeded(
        F.col("with_any"), F.col("with_any")
    )
    return forms.join(entity_row_sets, ["row_set", "with_any"], "left").select(
        "form",
        "sketch",
        "skips_from",
        "skipped",
        is_resolved.eqNullSafe(True).alias("settled"),
    )


def _meetings(
    uses: DataFrame, holders: DataFrame, disclosure: DisclosureLimit
) -> DataFrame:
    """Generate each row's candidate form-entity pairs that could exceed the disclosure limit."""
    n_partitions = int(uses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tiles = F.ceil(F.col("load") / TILE_ENTITIES)
    uses = uses.withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
    holders = holders.select(
        *("row", "entity", "with_entity", "entity_sketch"),
        F.pmod("entity", n_tiles).alias("tile"),
        disclosure.least_share(F.col("with_entity")).alias("least_share"),
    )

    def overlap_bound(count: str, sketch: str, other_sketch: str) -> Column:
        return F.col(count) - F.bit_count(
            F.col(sketch).bitwiseAND(F.bitwise_not(other_sketch))
        )

    max_overlap = F.least(
        overlap_bound("with_any", "sketch", "entity_sketch"),
        overlap_bound("with_entity", "entity_sketch", "sketch"),
    )
    # Input size does not reflect the cost of this join, so set the partition count explicitly.
    pairs = uses.repartition(n_partitions, "row", "tile").join(
        holders.hint("merge"), ["row", "tile"]
    )
    pairs = pairs.filter(disclosure.in_reach(max_overlap, F.col("least_share")))
    return materialize(pairs.select("row", "rows", *_PAIR_COLUMNS, "skipped"))


def _lookup_skipped_cooccurrences(
    pairs: DataFrame,
    skipped_uses: DataFrame,
    holders: DataFrame,
    disclosure: DisclosureLimit,
) -> DataFrame:
    """Find co-occurrences in skipped rows for pairs that could still exceed the limit."""
    bounds = pairs.filter(F.col("skipped") > 0).groupBy(*_PAIR_COLUMNS, "skipped")
    bounds = bounds.agg((F.sum("rows") + F.col("skipped")).alias("at_most"))
    can_exceed = disclosure.in_reach(
        F.col("at_most"), disclosure.least_share(F.col("with_entity"))
    )
    candidates = skew_join(
        bounds.filter(can_exceed), skipped_uses.select("form", "row", "rows"), "form"
    )
    return materialize(
        candidates.join(holders, ["row", "entity"], "left_semi").select(pairs.columns)
    )
