"""Word shingle sets and a global shingle ordering that sorts frequent shingles last."""

from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from widelogit.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_words,
    mix64,
    counts_to_offsets,
    concat_ranges,
    iter_text_chunks,
)
from widelogit.llm.expressions import WHITESPACE

# Bytes of text hashed per batch, small enough for the arrays to fit in the CPU cache.
HASH_BATCH_BYTES = 512 << 10
# Number of shingles a task buffers before emitting a batch.
BATCH_SHINGLES = 1_000_000
_PREFILTER_SIZE = 1 << 22

_TRANSLATION = bytes.maketrans(
    (ascii_uppercase + WHITESPACE).encode(),
    (ascii_lowercase + " " * len(WHITESPACE)).encode(),
)


class ShingleSets(NamedTuple):
    """Sorted sets of longs. The set for ``ids[i]`` is ``items[offsets[i]:offsets[i + 1]]``."""

    ids: pa.Array
    items: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of items in each set."""
        return np.diff(self.offsets)

    def checksums(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each set."""
        prefix_sums = counts_to_offsets(
            mix64(self.items.view(np.uint64) + np.uint64(seed)).view(np.int64)
        )
        return np.diff(prefix_sums[self.offsets])

    def repeated(self, min_count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the items in at least ``min_count`` sets, their counts and first set indices."""
        sorted_items = np.sort(self.items)
        shifted = sorted_items[min_count - 1 :]
        items, match_counts = np.unique(
            shifted[shifted == sorted_items[: len(shifted)]], return_counts=True
        )
        positions, item_indices = find_sorted(items, self.items)
        first_positions = np.full(len(items), len(self.items))
        np.minimum.at(first_positions, item_indices, positions)
        return (
            items,
            match_counts + min_count - 1,
            np.searchsorted(self.offsets, first_positions, "right") - 1,
        )


def iter_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[ShingleSets]:
    """Yield shingle sets for ``(doc_id, text)`` records in batches of bounded size.

    A shingle is a negative 63-bit hash of ``width`` consecutive words with A-Z lower-cased. A text
    with fewer words produces one shingle, and a text with no words produces none.
    """
    chunks, buffered_size = [], 0

    def flush() -> ShingleSets:
        ids, items, sizes = zip(*chunks)
        chunks.clear()
        return ShingleSets(
            pa.concat_arrays(ids),
            np.concatenate(items),
            counts_to_offsets(np.concatenate(sizes)),
        )

    for batch in batches:
        for rows in iter_text_chunks(batch["text"], HASH_BATCH_BYTES):
            chunks.append(
                (batch["doc_id"][rows], *_hash_shingles(batch["text"][rows], width))
            )
            buffered_size += max(len(chunks[-1][1]), batch["text"][rows].nbytes // 8)
            if buffered_size >= BATCH_SHINGLES:
                buffered_size = 0
                yield flush()
    if chunks:
        yield flush()


def apply_global_order(
    sets: ShingleSets, frequent_shingles: np.ndarray, ranks: np.ndarray
) -> ShingleSets:
    """Replace ``frequent_shingles`` (a sorted array) with their ranks, which sort after hashes."""
    positions, rank_indices = find_sorted(frequent_shingles, sets.items)
    items = sets.items.copy()
    items[positions] = ranks[rank_indices]
    changed = np.diff(np.searchsorted(positions, sets.offsets)) > 0
    _sort_runs(items, sets.offsets[:-1][changed], sets.offsets[1:][changed])
    return sets._replace(items=items)


def find_sorted(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in a sorted table and return the match indices in ``hashes`` and ``table``."""
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[table & (_PREFILTER_SIZE - 1)] = True
    hash_indices = np.flatnonzero(prefilter[hashes & (_PREFILTER_SIZE - 1)])
    table_indices = np.minimum(
        np.searchsorted(table, hashes[hash_indices]), len(table) - 1
    )
    found = table[table_indices] == hashes[hash_indices]
    return hash_indices[found], table_indices[found]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles in one flat array, and the count per text."""
    words = hash_words(texts, _TRANSLATION)
    n_words = np.diff(words.offsets)
    # Zero-pad each text so shingles never cross text boundaries and short texts fill a shingle.
    starts = counts_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes
    rolling_hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    counts = np.maximum(n_words - width + 1, n_words > 0)
    items = (
        mix64(rolling_hashes[concat_ranges(starts[:-1], counts)]) | np.uint64(1 << 63)
    ).view(np.int64)
    offsets = counts_to_offsets(counts)
    _sort_runs(items, offsets[:-1], offsets[1:])
    is_first = np.ones(len(items), bool)
    is_first[1:] = items[1:] != items[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    duplicate_counts = np.diff(np.searchsorted(np.flatnonzero(~is_first), offsets))
    return items[is_first], counts - duplicate_counts


def _sort_runs(items: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
    for start, stop in zip(starts.tolist(), stops.tolist()):
        items[start:stop].sort()
