"""A hierarchical k-means tree and its best-bin-first traversal (Muja and Lowe, 2014)."""

import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

LLOYD_ITERATIONS = 10
# Vector components are clipped to this magnitude so that sums of squares cannot overflow.
MAX_ABS_COMPONENT = 1e140


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored as per-node centres and children. Node 0 is the root."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int, branching: int) -> "KMeansTree":
        """Split the sample until each leaf has at most ``leaf_size`` vectors or all are equal."""
        rng = np.random.default_rng(0)
        sample = _clip_vectors(sample)
        centres = [sample.mean(axis=0)]
        children = [range(0)]
        stack = [(0, sample)]
        while stack:
            node, vectors = stack.pop()
            n_clusters = min(branching, math.ceil(len(vectors) / leaf_size))
            child_centres, nearest = _k_means(vectors, n_clusters, rng)
            if len(child_centres) > 1:
                child_ids = children[node] = range(
                    len(centres), len(centres) + len(child_centres)
                )
                centres.extend(child_centres)
                children.extend([range(0)] * len(child_centres))
                stack.extend(
                    (child, vectors[nearest == i]) for i, child in enumerate(child_ids)
                )
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest child at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        vectors = _clip_vectors(vectors)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if (child_ids := self.children[node]) and len(rows):
                nearest = _find_nearest_centres(vectors[rows], self.centres[child_ids])
                stack.extend(
                    (child, rows[nearest == i]) for i, child in enumerate(child_ids)
                )
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent pushes its unexplored branches onto a priority queue, and the next descent
        starts from the branch whose centre is nearest to the query.
        """
        queue, query = [(0.0, 0)], _clip_vectors(query)
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = (
                    (self.centres[child_ids.start : child_ids.stop] - query) ** 2
                ).sum(axis=1)
                (_, node), *unexplored = sorted(zip(distances.tolist(), child_ids))
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


class KMeansForest:
    """One tree per vector dimensionality, with node ids offset to be unique across trees."""

    def __init__(self, trees: Mapping[int, KMeansTree]):
        offsets = accumulate((len(tree.children) for tree in trees.values()), initial=0)
        self._trees = dict(zip(trees, zip(trees.values(), offsets)))

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf. A tree must exist for the vectors' dimensionality."""
        tree, offset = self._trees[vectors.shape[1]]
        return offset + tree.leaves_of(vectors)

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves best-bin-first from the tree for the query's dimensionality, if any."""
        if len(query) in self._trees:
            tree, offset = self._trees[len(query)]
            yield from (offset + leaf for leaf in tree.best_bins(query))


def _clip_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors.clip(-MAX_ABS_COMPONENT, MAX_ABS_COMPONENT)


def _find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin(
        [((vectors - centre) ** 2).sum(axis=1) for centre in centres], axis=0
    )


def _k_means(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` centres, initialized with k-means++, and each vector's cluster index."""
    centres = [vectors[rng.integers(len(vectors))]]
    sq_distances = np.inf
    while len(centres) < k:
        sq_distances = np.minimum(
            sq_distances, ((vectors - centres[-1]) ** 2).sum(axis=1)
        )
        if not sq_distances.any():
            break
        centres.append(
            vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())]
        )
    for _ in range(LLOYD_ITERATIONS if len(centres) > 1 else 1):
        cluster_ids, nearest = np.unique(
            _find_nearest_centres(vectors, centres), return_inverse=True
        )
        centres = np.array(
            [vectors[nearest == i].mean(axis=0) for i in range(len(cluster_ids))]
        )
    return centres, nearest
