"""Mitigate skew in the Jaccard join by splitting skewed cells into subtrees of the trie.

Pages built from one template share shingles with many other pages but match few. Most sets in
their cells lie outside the cell's largest known component (``is_stray``), and each block of those
sets would have to be compared with every block. Such cells are instead partitioned by the first
shingles that a pair has in common.

Shingles that occur in roughly the same sets form a *bundle*, which acts as one trie edge. Within a
cell, bundles are ordered by ascending frequency. As in prefix filtering, a set is assigned to each
of its bundles until it has skipped too many shingles to match any set, so two similar sets are both
assigned to their first common bundle. Bundles that occur in most of the cell's sets are not
selective, so they share one final branch.

Pages from one template each appear in several skewed cells, so cells that share sets are first
merged into a *pool*, which is split once for all of them. Cells are then split level by level.
Each step is applied only where it significantly reduces the number of shuffled shingles, and
neither loses a match.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.llm.arrays import unpack
from widelogit.llm.components import connected_components
from widelogit.plans.layout import union_all
from widelogit.plans.lookup import prepare_join_side, lookup_join
from widelogit.storage.scratch import ScratchTable, materialize

# Shingles are bundled when the sets containing them agree on this many MinHashes.
BUNDLE_HASHES = 3
# Split a cell only if its cost drops below this fraction of the unsplit cost.
MAX_COST_RATIO = 0.75

_MEMBER_COLUMNS = ["class_id", "n", "component_id"]


class BlockSize(NamedTuple):
    """Approximate limits on the number of sets and shingles in one block of a cell."""

    sets: int
    shingles: int

    def blocks(self, n_sets: Column, n_shingles: Column) -> Column:
        """Return the number of blocks needed for the given set and shingle counts."""
        n_blocks = F.ceil(F.greatest(n_sets / self.sets, n_shingles / self.shingles))
        return F.least(n_blocks, n_sets).cast("int")


def split_skewed_cells(
    places: DataFrame, sets: DataFrame, threshold: Fraction, size: BlockSize
) -> DataFrame | None:
    """Split skewed cells and return the new set-to-cell assignments.

    Any two similar sets from different components that shared a cell still share one.

    ``places`` has ``cell``, ``class_id``, the set's size ``n`` and its ``component_id``. The result
    has ``cell``, ``class_id``, ``is_stray`` and the cell's ``blocks`` and ``stray_blocks``. Returns
    None if no cell contains more than one component.
    """
    members = places.select(F.col("cell").alias("parent"), "cell", *_MEMBER_COLUMNS)
    members = materialize(members.withColumn("missed", F.lit(0)))
    cells = _estimate_cell_costs(members, size)
    ranked_bundles = None
    completed_levels = []
    is_skewed = F.col("stray_blocks") > 1
    metrics = [F.count("*").alias("cells"), F.count_if(is_skewed).alias("crowded")]
    while (cells := ScratchTable(cells, measures=metrics)).measured.cells:
        cell_stats = cells.rows.drop("parent", "cost")
        members = lookup_join(
            members, cell_stats, key="cell", max_table_rows=cells.measured.cells
        )
        members = materialize(members)
        if not cells.measured.crowded:
            completed_levels.append(members)
            break
        skewed_members = members.filter(is_skewed)
        if ranked_bundles is None:
            completed_levels.append(members.filter(~is_skewed))
            members, ranked_bundles = _regroup_members(
                _assign_pools(skewed_members), sets, threshold, size
            )
            cells = _estimate_cell_costs(members, size)
            continue
        ranked_bundles = materialize(
            _rank_bundles(
                materialize(_get_remaining_bundles(skewed_members, ranked_bundles))
            )
        )
        subtree_members = _assign_subtrees(ranked_bundles, threshold)
        subtrees = materialize(_estimate_cell_costs(subtree_members, size))

        cells_to_split = _worth_splitting(cells.rows.filter(is_skewed), subtrees)
        join_options = {"max_table_rows": cells.measured.crowded}
        flagged_members = lookup_join(
            members, cells_to_split, "left", key="cell", **join_options
        )
        completed_levels.append(flagged_members.filter(F.isnull("is_split")))
        members = subtree_members
        cells = lookup_join(
            subtrees,
            cells_to_split.selectExpr("cell AS parent"),
            key="parent",
            **join_options,
        )

    is_stray = (F.col("component_id") != F.col("largest")).alias("is_stray")
    columns = ["cell", "class_id", is_stray, "blocks", "stray_blocks"]
    return (
        union_all(level.select(columns) for level in completed_levels)
        if completed_levels
        else None
    )


def _assign_pools(members: DataFrame) -> DataFrame:
    """Set ``parent`` to each member's pool ID: the minimum cell connected through shared sets."""
    min_cell = F.min("cell").over(Window.partitionBy("class_id")).alias("first")
    pools = connected_components(members.select("cell", min_cell).distinct())
    members = lookup_join(members, pools.toDF("cell", "pool"), "left", key="cell")
    pool = F.coalesce("pool", "cell").alias("parent")
    return materialize(members.select(pool, "cell", *_MEMBER_COLUMNS, "missed"))


def _regroup_members(
    members: DataFrame, sets: DataFrame, threshold: Fraction, size: BlockSize
) -> tuple[DataFrame, DataFrame]:
    """Split pools into subtrees where it lowers cost; return the members and ranked bundles.

    Members of unsplit pools stay in their original cells.
    """
    pooled_members = materialize(members.withColumn("cell", F.col("parent")).distinct())
    pooled_members = lookup_join(
        pooled_members,
        materialize(_estimate_cell_costs(pooled_members, size).drop("parent", "cost")),
        key="cell",
    )
    ranked_bundles = materialize(
        _rank_bundles(materialize(_explode_bundles(pooled_members, sets)))
    )
    subtree_members = _assign_subtrees(ranked_bundles, threshold)
    pools_to_split = _worth_splitting(
        _sum_costs_by_parent(_estimate_cell_costs(members, size)),
        _estimate_cell_costs(subtree_members, size),
    )
    pools_to_split = pools_to_split.withColumnRenamed("cell", "parent")

    # Sets in unsplit pools have consumed no bundles, so rank 0 keeps all of them for later splits.
    root_ranks = ranked_bundles.filter(F.isnull("bundle")).selectExpr(
        "class_id", "n", "set_key", "0 AS rank"
    )
    unsplit_members = lookup_join(members, pools_to_split, "left", key="parent").filter(
        F.isnull("is_split")
    )
    member_dfs = [
        lookup_join(subtree_members, pools_to_split, key="parent"),
        unsplit_members.join(root_ranks, ["class_id", "n"]),
    ]
    return materialize(union_all(member_dfs).drop("is_split")), ranked_bundles


def _worth_splitting(cells: DataFrame, subtrees: DataFrame) -> DataFrame:
    """Return cells, flagged ``is_split``, with a split cost ratio below ``MAX_COST_RATIO``."""
    split_costs = _sum_costs_by_parent(subtrees).withColumnRenamed("cost", "after")
    reduces_cost = F.zeroifnull("after") < MAX_COST_RATIO * F.col("cost")
    cells_to_split = cells.join(split_costs, "cell", "left").filter(reduces_cost)
    return materialize(cells_to_split.select("cell", F.lit(True).alias("is_split")))


def _sum_costs_by_parent(cells: DataFrame) -> DataFrame:
    return cells.groupBy(F.col("parent").alias("cell")).agg(F.sum("cost").alias("cost"))


def _estimate_cell_costs(members: DataFrame, size: BlockSize) -> DataFrame:
    """Return multi-component cells with their estimated join ``cost``, in shuffled shingles."""
    components = members.groupBy("parent", "cell", "component_id").agg(
        F.count("*").alias("sets"),
        F.sum("n").alias("shingles"),
        F.min("n").alias("smallest"),
    )
    largest_component = F.max(F.struct("sets", "component_id", "shingles"))
    n_sets = F.sum("sets")
    n_shingles = F.sum("shingles").cast("double")
    n_stray_sets = n_sets - largest_component["sets"]
    n_stray_shingles = n_shingles - largest_component["shingles"]
    n_blocks = size.blocks(n_sets, n_shingles)
    n_stray_blocks = size.blocks(n_stray_sets, n_stray_shingles)
    cells = components.groupBy("parent", "cell").agg(
        n_sets.alias("sets"),
        F.min("smallest").alias("smallest"),
        largest_component["component_id"].alias("largest"),
        n_blocks.alias("blocks"),
        n_stray_blocks.alias("stray_blocks"),
        (n_shingles * n_stray_blocks + n_stray_shingles * n_blocks).alias("cost"),
    )
    return cells.filter(F.col("stray_blocks") > 0)


def _explode_bundles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return one row per member and ``bundle`` in its set, with the shingle count as ``weight``.

    ``set_key`` distinguishes different sets that share an ID.
    """

    def unpack_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, offsets = unpack(batch["items"], np.int64)
            yield batch.set_column(2, "items", pa.ListArray.from_arrays(offsets, items))

    member_sets = sets.join(
        prepare_join_side(members.select("class_id").distinct()),
        "class_id",
        "left_semi",
    )
    keyed_sets = member_sets.select(
        "class_id", F.xxhash64("class_id", "items").alias("set_key"), "items"
    )
    unpacked_sets = materialize(
        keyed_sets.mapInArrow(
            unpack_items, "class_id long, set_key long, items array<long>"
        )
    )
    postings = unpacked_sets.selectExpr(
        "class_id", "set_key", "size(items) AS n", "explode(items) AS item"
    )
    min_hashes = (
        F.min(F.xxhash64(F.lit(seed), "set_key")) for seed in range(BUNDLE_HASHES)
    )
    bundles = materialize(
        postings.groupBy("item").agg(F.xxhash64(*min_hashes).alias("bundle"))
    )
    set_bundles = lookup_join(postings, bundles, key="item").groupBy(
        "class_id", "n", "set_key", "bundle"
    )
    return members.join(
        set_bundles.agg(F.count("*").alias("weight")), ["class_id", "n"]
    )


def _get_remaining_bundles(members: DataFrame, ranked_bundles: DataFrame) -> DataFrame:
    """Return one row per member and bundle ranked after the one that assigned it to its cell."""
    set_bundles = ranked_bundles.filter(F.isnotnull("bundle"))
    set_bundles = set_bundles.selectExpr(
        "cell AS parent", "set_key", "bundle", "weight", "rank AS later"
    )
    return (
        members.join(set_bundles, ["parent", "set_key"])
        .filter("later > rank")
        .drop("later", "rank")
    )


def _rank_bundles(member_bundles: DataFrame) -> DataFrame:
    """Add each bundle's ``rank`` within its set, ordered by ascending frequency in the cell.

    ``missed`` counts the shingles skipped if this is a pair's first common bundle. A null bundle
    represents the final branch and ranks between the rare and the frequent bundles.
    """
    member_bundles = member_bundles.withColumn("edge", F.xxhash64("cell", "bundle"))
    frequencies = materialize(
        member_bundles.groupBy("edge").agg(F.count("*").cast("double").alias("holders"))
    )
    last_branch = member_bundles.drop("edge", "bundle", "weight").distinct()
    last_branch = last_branch.withColumns(
        {"weight": F.lit(0), "holders": _last_branch_sort_key()}
    )
    frequency_window = Window.partitionBy("cell", "set_key").orderBy(
        "holders", "bundle"
    )
    missed = F.col("missed") + F.sum("weight").over(frequency_window) - F.col("weight")
    edges = union_all(
        [lookup_join(member_bundles, frequencies, key="edge").drop("edge"), last_branch]
    )
    return edges.withColumns(
        {"rank": F.row_number().over(frequency_window), "missed": missed}
    )


def _assign_subtrees(ranked_bundles: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to the subtrees where enough shingles remain to match the cell's smallest set."""
    n = F.col("n")
    n_remaining = F.col("n") - F.col("missed")
    min_union_size = F.greatest(n, n + F.col("smallest") - n_remaining)
    can_match = (
        n_remaining * threshold.denominator >= min_union_size * threshold.numerator
    )
    is_branch = (F.col("holders") > 1) & (F.col("holders") <= _last_branch_sort_key())
    cell_columns = F.col("cell").alias("parent"), F.xxhash64("cell", "bundle").alias(
        "cell"
    )
    return ranked_bundles.filter(is_branch & can_match).select(
        *cell_columns, *_MEMBER_COLUMNS, "set_key", "rank", "missed"
    )


def _last_branch_sort_key() -> Column:
    """Return a key that sorts the final branch after bundles in at most half the cell's sets."""
    return F.col("sets") / 2 + 0.25
