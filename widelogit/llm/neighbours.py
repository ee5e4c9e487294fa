"""Approximate nearest neighbour search by Euclidean distance, with calibrated recall.

A k-means tree is fitted on a bounded sample, and every vector is assigned to a leaf. Queries probe
leaves in best-bin-first order. The probe count is tuned automatically: it grows until a sample of
the queries reaches the target recall against ground truth from one exact scan. Queries and vectors
are then cogrouped by leaf in tiles of bounded size, so a skewed leaf is split across many tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from widelogit.llm.kmeans_tree import KMeansForest, KMeansTree
from widelogit.plans.layout import create_local_table
from widelogit.plans.windows import top_k
from widelogit.storage.scratch import materialize

# Maximum vectors and queries per tile. Approximate, because rows are assigned to tiles by hash.
TILE_VECTORS = 4096
TILE_QUERIES = 1024
# Maximum number of queries whose exact neighbours are computed to calibrate a search.
CALIBRATION_QUERIES = 256

_TILING_SCHEMA = "leaf int, down int, across int"
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, leaf int, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of leaves to probe and the resulting recall on the sampled queries."""

    visits: int
    recall: float


class VectorIndex:
    """An index that assigns each valid ``(vec_id, embedding)`` row to a leaf of a k-means tree.

    A candidate or query row is invalid if its id or vector is null, or if the vector is zero or
    has a null or non-finite component. Finite components may have any magnitude. Distance is only
    defined between vectors of the same dimension, so each dimension gets its own tree. The trees
    are fitted on at most ``max_sample`` vectors in total; ``n`` rows get about ``sqrt(n) / 3``
    leaves.
    """

    def __init__(
        self, embeddings: DataFrame, max_sample: int = 20_000, branching: int = 8
    ):
        vectors = _filter_valid_embeddings(embeddings)
        # Safe to collect: the number of distinct dimensions is bounded by the largest dimension.
        counts = dict(sorted(vectors.groupBy(F.size("vector")).count().collect()))
        samples = _group_by_dimension(
            _sample_by_hash(vectors, sum(counts.values()), max_sample)
        )
        trees = {}
        for dim, n_rows in counts.items():
            sample = _matrix(samples[dim]) if dim in samples else np.zeros((1, dim))
            leaf_size = math.ceil(4 * len(sample) / math.sqrt(n_rows))
            trees[dim] = KMeansTree.fit(sample, leaf_size, branching)
        forest = self.forest = KMeansForest(trees)

        @F.arrow_udf("int")
        def assign_leaf(batch: pa.Array) -> pa.Array:
            leaves = np.zeros(len(batch), np.int32)
            indexed = pa.table({"number": np.arange(len(batch)), "vector": batch})
            for rows in _group_by_dimension(indexed).values():
                leaves[rows["number"].to_numpy()] = forest.leaves_of(_matrix(rows))
            return pa.array(leaves)

        self.rows = materialize(vectors.withColumn("leaf", assign_leaf("vector")))
        self._leaf_sizes = dict(self.rows.groupBy("leaf").count().collect())

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id, rank, vec_id, score``.

        ``queries`` has the same columns as the indexed table. Results exclude the query's own id,
        include all other rows if there are fewer than ``k``, and break ties by id. Duplicate
        candidates count separately; queries are deduplicated by id, keeping the vector that sorts
        first. The result is empty if there are no queries or no candidates.
        """
        queries = self._queries(queries)
        probes = materialize(
            self._probes(queries, k, self._calibrate(queries, k, recall).visits)
        )
        # Safe to collect: one row per leaf, and the leaf count is bounded by the sample size.
        tiling = [
            (
                leaf,
                math.ceil(self._leaf_sizes[leaf] / TILE_VECTORS),
                math.ceil(n / TILE_QUERIES),
            )
            for leaf, n in probes.select(F.explode("leaves"))
            .groupBy("col")
            .count()
            .collect()
        ]
        tiling = F.broadcast(
            create_local_table(queries.sparkSession, tiling, _TILING_SCHEMA)
        )
        query_tiles = probes.select(
            "vec_id", "vector", F.explode("leaves").alias("leaf")
        )
        query_tiles = _group_by_tile(query_tiles.join(tiling, "leaf"), "across", "down")
        index_tiles = _group_by_tile(self.rows.join(tiling, "leaf"), "down", "across")

        def search_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _nearest_in_block(tile_queries, candidates, k)

        return _rank_neighbours(
            query_tiles.cogroup(index_tiles).applyInArrow(
                search_tile, _NEIGHBOURS_SCHEMA
            ),
            k,
        ).drop("leaf")

    def calibrate(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95
    ) -> Calibration:
        """Return how many leaves ``search`` probes for these queries, and the measured recall."""
        return self._calibrate(self._queries(queries), k, recall)

    def _queries(self, queries: DataFrame) -> DataFrame:
        return materialize(
            _filter_valid_embeddings(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )

    def _calibrate(self, queries: DataFrame, k: int, recall: float) -> Calibration:
        """Probe more leaves until sample recall minus two standard errors reaches ``recall``."""
        sample = _sample_by_hash(queries, queries.count(), CALIBRATION_QUERIES)

        def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries_by_dim = _group_by_dimension(sample)
            for batch in batches:
                for dim, candidates in _group_by_dimension(pa.table(batch)).items():
                    if dim in queries_by_dim:
                        yield from _nearest_in_block(
                            queries_by_dim[dim], candidates, k
                        ).to_batches()

        ground_truth = _rank_neighbours(
            self.rows.mapInArrow(exact_search, _NEIGHBOURS_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return Calibration(1, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        leaves = ground_truth["leaf"].to_numpy()
        probe_ranks = []
        for query_id, vector in zip(
            sample["vec_id"].to_numpy(), sample["vector"].to_numpy()
        ):
            non_empty = (
                leaf
                for leaf in self.forest.best_bins(vector)
                if leaf in self._leaf_sizes
            )
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(non_empty)}
            if ranks := [rank_by_leaf[leaf] for leaf in leaves[query_ids == query_id]]:
                probe_ranks.append(np.array(ranks))
        visits = 1
        while True:
            recalls = np.array([(ranks < visits).mean() for ranks in probe_ranks])
            if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
                recall, 1
            ):
                return Calibration(visits, float(recalls.mean()))
            visits = math.ceil(visits * 1.1)

    def _probes(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Add the ``leaves`` each query probes, exceeding ``visits`` if they hold too few rows."""
        forest, leaf_sizes = self.forest, self._leaf_sizes

        def select_leaves(query: np.ndarray) -> list[int]:
            leaves, n_candidates = [], 0
            for leaf in filter(leaf_sizes.__contains__, forest.best_bins(query)):
                leaves.append(leaf)
                n_candidates += leaf_sizes[leaf]
                if len(leaves) >= visits and n_candidates > 2 * k:
                    break
            return leaves

        @F.arrow_udf("array<int>")
        def select_leaves_udf(batch: pa.Array) -> pa.Array:
            vectors = batch.to_numpy(zero_copy_only=False)
            return pa.array(
                [select_leaves(vector) for vector in vectors], pa.list_(pa.int32())
            )

        return queries.withColumn("leaves", select_leaves_udf("vector"))


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _sample_by_hash(vectors: DataFrame, n_rows: int, limit: int) -> pa.Table:
    """Sample the rows with the smallest id hashes, pre-filtering so one task can select them."""
    id_hash = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 62))
    candidates = vectors.filter(id_hash <= 2.0**63 * limit / max(n_rows, 1))
    return candidates.orderBy(id_hash, "vector").limit(limit).toArrow()


def _group_by_dimension(rows: pa.Table) -> dict[int, pa.Table]:
    dims = rows["vector"].combine_chunks().value_lengths().to_numpy()
    return {dim: rows.filter(dims == dim) for dim in np.unique(dims).tolist()}


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _group_by_tile(rows: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
    """Group rows by tile, bucketing along ``hash_axis`` and replicating along ``replica_axis``."""
    bucket = F.pmod(F.xxhash64(F.lit(hash_axis), "vec_id"), F.col(hash_axis)).cast(
        "int"
    )
    replica = F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
    tiles = rows.select(
        "vec_id", "vector", "leaf", bucket.alias(hash_axis), replica.alias(replica_axis)
    )
    return tiles.groupBy("leaf", "down", "across")


def _nearest_in_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates. All vectors must have the same dimension.

    Candidates are shortlisted with a matrix product, allowing for rounding error and overflow.
    Exact distances are then computed for the shortlist.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    result_query_ids = [vec_ids[:0]]
    result_indices = [vec_ids[:0]]
    scores = [np.zeros(0)]
    if len(query_ids) and len(vec_ids):
        query_vectors = _matrix(queries)
        vectors = _matrix(candidates)
        with np.errstate(over="ignore", invalid="ignore"):
            sq_norms = (vectors**2).sum(axis=1)
            products = query_vectors @ vectors.T
        for query_id, query, query_products in zip(query_ids, query_vectors, products):
            indices = np.flatnonzero(vec_ids != query_id)
            if len(indices) > k:
                indices = indices[
                    _shortlist_candidates(
                        query, sq_norms[indices], query_products[indices], k
                    )
                ]
            distances = _compute_distances(vectors[indices], query)
            nearest = np.lexsort((vec_ids[indices], distances))[:k]
            result_query_ids.append(np.full(len(nearest), query_id))
            result_indices.append(indices[nearest])
            scores.append(distances[nearest])
    neighbours = candidates.select(["vec_id", "leaf"]).take(
        np.concatenate(result_indices)
    )
    neighbours = neighbours.add_column(
        0, "query_id", [np.concatenate(result_query_ids)]
    )
    return neighbours.append_column("score", [np.concatenate(scores)])


def _shortlist_candidates(
    query: np.ndarray, sq_norms: np.ndarray, products: np.ndarray, k: int
) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        estimate = sq_norms - 2 * products
        error = 1e-10 * (sq_norms + query @ query) + 1e-300
        upper_bound = np.where(np.isfinite(estimate + error), estimate + error, np.inf)
        return np.isinf(upper_bound) | (
            estimate - error <= np.partition(upper_bound, k - 1)[k - 1]
        )


def _compute_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        differences = vectors - query
        distances = np.sqrt((differences**2).sum(axis=1))
        # Fall back to the slower hypot where squaring overflows or underflows a double.
        out_of_range = np.isinf(distances) | (
            (distances < 1e-140) & differences.any(axis=1)
        )
        distances[out_of_range] = np.hypot.reduce(
            np.abs(differences[out_of_range]), axis=1
        )
    return distances


def _rank_neighbours(neighbours: DataFrame, k: int) -> DataFrame:
    nearest = top_k(neighbours, ["query_id"], ["score", "vec_id"], k)
    return nearest.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score", "leaf"
    )
