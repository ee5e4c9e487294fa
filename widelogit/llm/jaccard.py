"""Exact Jaccard similarity self-join on word shingle sets, using prefix trees.

1. A single scan hashes each set to group identical sets into equivalence classes, and counts
   frequent shingles. The counts define a global order with the frequent shingles last.
2. Similar sets share several shingles in their prefixes under that order. All documents with a
   given prefix shingle are assigned to the *cell* keyed by their minimum id, so near-duplicates
   are grouped into a few cells. Assignments due to incidental overlap are pruned, and most sets
   end up in no cell.
3. Cells are partitioned into *tiles* of bounded size, and each tile is joined using a prefix tree.
   A skewed cell is first split into the upper subtrees of that tree; see ``crowds``.

The order only affects performance. The result is exact up to collisions of 63-bit shingle hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.llm.arrays import counts_to_offsets, pack, concat_ranges, unpack
from widelogit.llm.batching import limit_arrow_batch_bytes, split_batch
from widelogit.llm.components import connected_components
from widelogit.llm.crowds import BlockSize, split_skewed_cells
from widelogit.llm.expressions import text_or_empty
from widelogit.llm.prefix_tree import Tile
from widelogit.llm.rows import doc_id
from widelogit.llm.shingles import apply_global_order, iter_shingle_sets
from widelogit.plans.layout import union_all
from widelogit.plans.lookup import frequency_cutoff, prepare_join_side, lookup_join
from widelogit.storage.scratch import ScratchTable, materialize

# A shingle is only counted in chunks of the corpus where at least this many documents contain it.
MIN_LOCAL_COUNT = 3
# Extend the minimal prefix by one shingle per this many shingles in the set. Each extension raises
# the guaranteed prefix overlap of similar sets by one (Wang, Li and Feng, 2012).
SHINGLES_PER_EXTENSION = 12
BUCKETS_PER_BLOCK = 8


class JaccardJoin:
    """Similarity self-join of ``documents``. The constructor eagerly runs steps 1 and 2.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Each text is represented by its
    set of ``width``-word shingles, or by a single shingle if it has fewer words. Two sets are
    linked if their Jaccard similarity is at least ``threshold``.

    Null or blank texts have empty sets and no links. Rows with a null id have no links either.
    Rows sharing an id are treated as one document with the links of all their texts. Texts are
    never truncated, and empty input produces no rows.

    At most ``max_common`` frequent shingles are broadcast. Each block of a cell is limited to
    roughly ``block_sets`` sets and ``block_shingles`` shingles. None of these affects the result.

    Attributes:
        membership: ``doc_id``, ``n_shingles`` and ``class_id`` for each input row, where
            ``class_id`` is the minimum id among documents with the same set.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        *,
        max_common: int = 500_000,
        block_sets: int = 512,
        block_shingles: int = 500_000,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError("threshold must be in (0, 1] and width must be positive")
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._block_size = BlockSize(block_sets, block_shingles)
        limit_arrow_batch_bytes(documents.sparkSession)
        texts = documents.select(doc_id(), text_or_empty().alias("text"))
        profiles = materialize(_profile_shingle_sets(texts, width))
        order = documents.sparkSession.sparkContext.broadcast(
            _compute_global_order(profiles, max_common)
        )

        self.membership = materialize(_assign_equivalence_classes(profiles))

        texts = texts.filter(F.isnotnull("doc_id"))
        assignments = _assign_prefix_cells(texts, width, self._threshold, order).join(
            self.membership, "doc_id"
        )
        assignments = assignments.groupBy(
            "cell", "class_id", F.col("n_shingles").alias("n")
        )
        assignments = self._in_company(assignments.agg(F.max("shared").alias("shared")))
        self._places = materialize(self._in_company(self._necessary(assignments)))

        candidate_ids = prepare_join_side(
            self._places.select(F.col("class_id").alias("doc_id")).distinct()
        )
        sets = _build_ordered_sets(
            texts.join(candidate_ids, "doc_id", "left_semi"), width, order
        )
        self._sets = materialize(sets.distinct())

    def links(self) -> DataFrame:
        """Return all similar class pairs (``left_id`` < ``right_id``) with their ``similarity``."""
        is_split = F.col("blocks") > 1
        tiles = _bucket_cells(self._places.filter(~is_split))
        skewed = self._places.filter(is_split).withColumn(
            "component_id", F.col("class_id")
        )
        if (split_assignments := self._split_crowds(skewed)) is not None:
            tiles = tiles.unionByName(self._crossed(split_assignments))
        pairs = self._join_tiles(tiles, spanning=False)
        return pairs.groupBy("left_id", "right_id").agg(
            F.max("similarity").alias("similarity")
        )

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``n_shingles`` and its component's minimum id.

        Only searches for links that merge connected components. A large cell is first joined in
        small buckets, which merges a cluster of near-duplicates in linear time. After that, only
        sets outside the cell's largest component need to be compared with the rest, and only in
        subtrees where they can match.
        """
        duplicate_edges = self.membership.select("class_id", "doc_id")
        bucket_edges = self._join_tiles(_bucket_cells(self._places), spanning=True)
        roots = connected_components(
            duplicate_edges.union(bucket_edges.drop("similarity"))
        )

        skewed = _with_component(
            self._places.filter(F.col("blocks") > 1), roots, "class_id"
        )
        if (split_assignments := self._split_crowds(skewed)) is not None:
            cross_edges = self._join_tiles(
                self._crossed(split_assignments), spanning=True
            )
            roots = connected_components(roots.union(cross_edges.drop("similarity")))
        return _with_component(self.membership, roots, "doc_id").drop("class_id")

    def _in_company(self, assignments: DataFrame) -> DataFrame:
        """Drop singleton cells and add each remaining cell's ``blocks`` count and ``anchor``.

        The ``anchor`` is the set with the highest fraction of its shingles shared in the cell,
        such as the original that the other sets were copied from.
        """
        assignments = materialize(assignments)
        anchor = F.max_by(
            "class_id", F.struct(F.col("shared") / F.col("n"), "class_id")
        )
        blocks = self._block_size.blocks(F.count("*"), F.sum("n"))
        cell_stats = assignments.groupBy("cell").agg(
            F.count("*").alias("sets"), blocks.alias("blocks"), anchor.alias("anchor")
        )
        return lookup_join(
            assignments,
            materialize(cell_stats.filter(F.col("sets") > 1).drop("sets")),
            key="cell",
        )

    def _necessary(self, assignments: DataFrame) -> DataFrame:
        """Prune cell assignments that can be dropped without missing a link.

        A set shares at least ``min_overlap`` prefix shingles with each match, so a set with fewer
        across all its cells has no matches. Any other set can skip cells totalling less than half
        of ``min_overlap``: its match also skips less than half, so they still share a cell.
        """
        min_match_size = F.ceil(
            F.col("n") * self._threshold.numerator / self._threshold.denominator
        )
        min_overlap = 1 + F.floor(min_match_size / SHINGLES_PER_EXTENSION)
        set_window = Window.partitionBy("class_id", "n")
        running_total = F.sum("shared").over(set_window.orderBy("shared", "cell"))
        is_required = (F.sum("shared").over(set_window) >= min_overlap) & (
            2 * running_total >= min_overlap
        )
        return (
            assignments.withColumn("stays", is_required)
            .filter("stays")
            .drop("stays", "blocks", "anchor")
        )

    def _split_crowds(self, assignments: DataFrame) -> DataFrame | None:
        return split_skewed_cells(
            assignments, self._sets, self._threshold, self._block_size
        )

    @staticmethod
    def _crossed(assignments: DataFrame) -> DataFrame:
        """Build tiles in which each block of ``is_stray`` sets probes every block of its cell."""
        outliers = assignments.filter("is_stray")
        build_side = _assign_tiles(
            assignments,
            F.explode(_all_block_ids("stray_blocks")),
            _block_id("blocks"),
            probes=False,
        )
        probe_side = _assign_tiles(
            outliers,
            _block_id("stray_blocks"),
            F.explode(_all_block_ids("blocks")),
            stored=False,
        )
        roles = (F.bool_or(role).alias(role) for role in ("stored", "probes"))
        return (
            build_side.union(probe_side)
            .groupBy("class_id", "cell", "down", "across")
            .agg(*roles)
        )

    def _join_tiles(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        threshold = self._threshold

        def join(tile: pa.Table) -> pa.Table:
            return _join_tile(tile, threshold, spanning)

        sets_by_tile = self._sets.join(prepare_join_side(tiles), "class_id").groupBy(
            "cell", "down", "across"
        )
        return sets_by_tile.applyInArrow(
            join, "left_id long, right_id long, similarity double"
        )


def drop_near_duplicates(
    documents: DataFrame,
    priority: Column | None = None,
    previous_texts: DataFrame | None = None,
    **settings,
) -> DataFrame:
    """Keep the document with the highest ``priority`` per component, breaking ties by lowest id.

    ``previous_texts`` holds ``(doc_id, text)`` from before an edit that may have masked duplicates.
    Its components are deduplicated first. They are not merged with the components of the current
    texts, because distinct documents that became identical after the edit would connect them.

    All columns are preserved. Rows sharing an id are deterministically reduced to one. Rows with a
    null id are always kept.
    """
    priority = F.max(F.lit(0) if priority is None else priority).alias("merit")
    ids = documents.groupBy(doc_id()).agg(priority, F.count("*").alias("rows"))
    ids = ids.filter(F.isnotnull("doc_id")).withColumn("goes", F.lit(False))
    for texts in [documents] if previous_texts is None else [previous_texts, documents]:
        ids = _mark_duplicates(ids, JaccardJoin(texts, **settings).components())
    duplicate_ids = prepare_join_side(
        ids.filter(F.col("goes") | (F.col("rows") > 1)).select("doc_id", "goes")
    )
    flagged = documents.select(F.struct("*").alias("doc"), doc_id()).join(
        duplicate_ids, "doc_id", "left"
    )
    deduplicated = flagged.filter(F.isnull("goes")).select("doc")
    if not duplicate_ids.filter(~F.col("goes")).isEmpty():
        rows_by_id = flagged.filter(~F.col("goes")).groupBy("doc_id")
        deduplicated = deduplicated.union(
            rows_by_id.agg(F.max_by("doc", F.to_json("doc"))).drop("doc_id")
        )
    return deduplicated.select("doc.*")


def _mark_duplicates(ids: DataFrame, components: DataFrame) -> DataFrame:
    """Flag all but the top-ranked remaining document in each component for removal."""
    components = components.select("doc_id", "component_id").distinct()
    ids = materialize(ids.join(components, "doc_id", "left"))
    best_id = F.min(F.struct(-F.col("merit"), "doc_id"))["doc_id"].alias("best")
    groups = (
        ids.filter(~F.col("goes"))
        .groupBy("component_id")
        .agg(best_id, F.count("*").alias("n"))
    )
    duplicate_groups = materialize(groups.filter(F.col("n") > 1).drop("n"))
    is_duplicate = F.col("goes") | (F.coalesce("best", "doc_id") != F.col("doc_id"))
    joined = lookup_join(ids, duplicate_groups, "left", key="component_id")
    return joined.withColumn("goes", is_duplicate).drop("component_id", "best")


def _profile_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return each set's size, hash and the locally frequent shingles that first occur in it."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in iter_shingle_sets(batches, width):
            shingles, counts, first_sets = sets.repeated(MIN_LOCAL_COUNT)
            by_set = np.argsort(first_sets)
            common = pa.ListArray.from_arrays(
                counts_to_offsets(np.bincount(first_sets, minlength=len(sets.ids))),
                pa.StructArray.from_arrays(
                    [shingles[by_set], counts[by_set]], ["shingle", "n"]
                ),
            )
            key = pa.StructArray.from_arrays(
                [sets.checksums(0), sets.checksums(1)], ["a", "b"]
            )
            yield pa.record_batch(
                {
                    "doc_id": sets.ids,
                    "n_shingles": sets.sizes,
                    "set_key": key,
                    "common": common,
                }
            )

    return texts.mapInArrow(
        profile,
        "doc_id long, n_shingles long, set_key struct<a: long, b: long>,"
        " common array<struct<shingle: long, n: long>>",
    )


def _compute_global_order(
    profiles: DataFrame, max_common: int
) -> tuple[np.ndarray, ...]:
    """Return the top shingles sorted by hash, their ranks (rarest first) and each rank's cell."""
    counts = profiles.select("doc_id", F.inline("common")).groupBy("shingle")
    cell = F.coalesce(F.min("doc_id"), F.lit(0)).alias("cell")
    counts = materialize(counts.agg(F.sum("n").alias("n"), cell))
    common = counts.filter(
        F.col("n") >= frequency_cutoff(counts, "n", max_common)
    ).toArrow()
    common = common.sort_by(
        [("n", "ascending"), ("cell", "ascending"), ("shingle", "ascending")]
    )
    shingles = common["shingle"].to_numpy()
    ranks = np.argsort(shingles)
    return shingles[ranks], ranks, common["cell"].to_numpy()


def _assign_equivalence_classes(profiles: DataFrame) -> DataFrame:
    classes = profiles.filter(F.col("n_shingles") > 0).groupBy("set_key")
    classes = classes.agg(F.min("doc_id").alias("class_id"), F.count("*").alias("rows"))
    classes = materialize(classes.filter(F.col("rows") > 1).drop("rows"))
    return lookup_join(profiles.drop("common"), classes, "left", key="set_key").select(
        "doc_id",
        "n_shingles",
        F.when(F.isnotnull("doc_id"), F.coalesce("class_id", "doc_id")).alias(
            "class_id"
        ),
    )


def _assign_prefix_cells(
    texts: DataFrame, width: int, threshold: Fraction, order: Broadcast
) -> DataFrame:
    """Count the ``shared`` prefix shingles per ``doc_id`` and ``cell``.

    Frequent shingles get their cell from the broadcast. The rest are aggregated to their minimum
    and maximum document id, which usually covers every occurrence. Shingles in more than two
    documents are resolved with a lookup join, so posting lists are never collected.
    """

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ranks, cells = order.value
        for sets in iter_shingle_sets(batches, width):
            sets, sizes = apply_global_order(sets, common, ranks), sets.sizes
            min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
            lengths = np.minimum(
                sizes - min_overlap + 1 + sizes // SHINGLES_PER_EXTENSION, sizes
            )
            items = sets.items[concat_ranges(sets.offsets[:-1], lengths)]
            ids = np.repeat(sets.ids.to_numpy(), lengths)
            is_rare = items < 0
            nulls = pa.nulls(len(items), pa.int64())
            for columns in (
                [ids[is_rare], nulls.filter(is_rare), items[is_rare]],
                [ids[~is_rare], cells[items[~is_rare]], nulls.filter(~is_rare)],
            ):
                yield from split_batch(
                    pa.record_batch(columns, ["doc_id", "cell", "shingle"])
                )

    table = ScratchTable(
        texts.mapInArrow(extract_prefixes, "doc_id long, cell long, shingle long")
    )
    rare = table.rows.filter(F.isnotnull("shingle")).drop("cell")
    id_bounds = F.min("doc_id").alias("cell"), F.max("doc_id").alias("last")
    shingle_stats = rare.groupBy("shingle").agg(
        *id_bounds, (F.count("*") == 2).alias("is_pair")
    )
    shingle_stats = materialize(shingle_stats.filter(F.col("cell") != F.col("last")))
    pair_rows = shingle_stats.filter("is_pair").selectExpr(
        "explode(array(cell, last)) AS doc_id", "cell"
    )
    lookup_rows = lookup_join(
        rare,
        shingle_stats.filter("NOT is_pair").select("shingle", "cell"),
        key="shingle",
    )
    shared = union_all([pair_rows, lookup_rows, table.rows.filter(F.isnull("shingle"))])
    cells = materialize(
        shared.groupBy("doc_id", "cell").agg(F.count("*").alias("shared"))
    )
    table.drop()
    return cells


def _build_ordered_sets(texts: DataFrame, width: int, order: Broadcast) -> DataFrame:
    def sort_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in iter_shingle_sets(batches, width):
            sets = apply_global_order(sets, *order.value[:2])
            items = pack(sets.items, sets.offsets)
            yield from split_batch(
                pa.record_batch({"class_id": sets.ids, "items": items})
            )

    return texts.mapInArrow(sort_and_pack, "class_id long, items binary").filter(
        F.length("items") > 0
    )


def _block_id(count_col: str, *salt: str) -> Column:
    return F.pmod(F.xxhash64("class_id", *salt), F.col(count_col)).cast("int")


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _assign_tiles(
    assignments: DataFrame,
    tile_row: Column,
    tile_col: Column,
    stored: bool = True,
    probes: bool = True,
) -> DataFrame:
    roles = F.lit(stored).alias("stored"), F.lit(probes).alias("probes")
    return assignments.select(
        "class_id", "cell", tile_row.alias("down"), tile_col.alias("across"), *roles
    )


def _bucket_cells(assignments: DataFrame) -> DataFrame:
    """Assign one tile to each single-block cell and hash larger cells into small buckets.

    Buckets only need to establish connectivity, and the cost per set grows with bucket size. Sets
    are hashed twice with different salts so that buckets overlap. The anchor is replicated to every
    bucket, since near-duplicates may match their original without matching each other.
    """
    is_split = F.col("blocks") > 1
    salted = assignments.select(
        "*",
        F.when(is_split, F.col("blocks") * BUCKETS_PER_BLOCK)
        .otherwise(1)
        .alias("piles"),
        F.explode(F.when(is_split, F.lit([0, 1])).otherwise(F.lit([0]))).alias("deal"),
    )
    anchor_buckets = F.when(
        F.col("class_id") == F.col("anchor"), _all_block_ids("piles")
    )
    buckets = F.coalesce(anchor_buckets, F.array(_block_id("piles", "deal")))
    return _assign_tiles(salted, F.col("deal"), F.explode(buckets))


def _with_component(df: DataFrame, roots: DataFrame, join_key: str) -> DataFrame:
    joined = df.join(roots.toDF(join_key, "component_id"), join_key, "left")
    return joined.withColumn("component_id", F.coalesce("component_id", join_key))


def _join_tile(rows: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return a tile's links or, if ``spanning``, link each set to its component's minimum id."""
    ids = rows["class_id"].to_numpy()
    tile = Tile(*unpack(rows["items"].combine_chunks(), np.int64), threshold)
    component_ids = ids.copy()
    edges = [(ids[:0], ids[:0], np.zeros(0))]
    roles = rows["stored"].to_numpy(), rows["probes"].to_numpy()
    for probe, matches, overlaps in tile.join(*roles):
        if not spanning:
            similarity = overlaps / (tile.sizes[matches] + tile.sizes[probe] - overlaps)
            edges.append((ids[matches], np.full(len(matches), ids[probe]), similarity))
        elif (component_ids[matches] != component_ids[probe]).any():
            merged_ids = np.append(component_ids[matches], component_ids[probe])
            component_ids[np.isin(component_ids, merged_ids)] = merged_ids.min()
    edges.append((component_ids, ids, np.full(len(ids), np.nan)))
    left, right, similarity = map(np.concatenate, zip(*edges))
    links = pa.table({"left_id": left, "right_id": right, "similarity": similarity})
    return links.filter(left < right)
