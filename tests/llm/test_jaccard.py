"""Test the prefix-tree Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from widelogit.llm import crowds
from widelogit.llm.arrays import counts_to_offsets
from widelogit.llm.components import connected_components
from widelogit.llm.jaccard import JaccardJoin, drop_near_duplicates
from widelogit.llm.prefix_tree import Tile
from widelogit.llm.queries.similarity import JACCARD_COMPONENTS_SQL, jaccard_components
from widelogit.llm.shingles import iter_shingle_sets
from widelogit.plans.layout import create_local_table


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    for (left_id, a), (right_id, b) in combinations(sorted(sets.items()), 2):
        if a and len(a & b) >= threshold * len(a | b):
            yield left_id, right_id, len(a & b) / len(a | b)


def expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst, *_ in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_edge_case_corpus():
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
    ]
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 80)
    long_text = generate_text(3, 30_000)
    texts += [base_text] * 40 + [
        replace_random_words(base_text, 1 + seed % 4, seed) for seed in range(70)
    ]
    texts += [
        f"{generate_text(100 + seed, seed % 25)} {boilerplate}" for seed in range(50)
    ]
    texts += [
        long_text,
        replace_random_words(long_text, 500, 0),
        replace_random_words(long_text, 900, 1),
    ]
    chain = generate_text(4, 400).split()
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    for length in (5, 10, 60, 100):
        words = generate_text(length, length + 4).split()
        # Boundary cases: exactly at the threshold, and one shingle below it.
        texts += [" ".join(words[offset:]) for offset in (0, length // 5)]
        texts.append(" ".join(words[: -(length // 5) - 1]))
    random.Random(0).shuffle(texts)
    return {7 * i - 300: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    ("threshold", "width", "limits"),
    [
        ("0.8", 5, {"block_sets": 8}),
        ("0.5", 2, {"max_common": 0, "block_shingles": 3000}),
    ],
)
def test_links_and_components_match_brute_force(spark, threshold, width, limits):
    corpus = make_edge_case_corpus()
    sets = {doc_id: shingles(text, width) for doc_id, text in corpus.items()}
    join = JaccardJoin(
        make_documents_df(spark, corpus.items()), float(threshold), width, **limits
    )

    component_ids = expected_components(
        sets, brute_force_similar_pairs(sets, Fraction(threshold))
    )
    assert_rows_equal(
        join.components(), [(i, len(sets[i]), component_ids[i]) for i in sets]
    )
    min_id_by_set = {
        items: doc_id for doc_id, items in sorted(sets.items(), reverse=True)
    }
    assert_rows_equal(
        join.links(),
        brute_force_similar_pairs(
            {i: s for s, i in min_id_by_set.items()}, Fraction(threshold)
        ),
    )


def test_drop_near_duplicates_handles_null_and_duplicate_ids(spark, as_if_huge):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (6, replace_random_words(text_a, 1, 0)),
        (None, text_a),
        (None, text_a),
    ]
    rows += [(7, text_b), (8, text_b), (8, "linked by its id"), (9, "LINKED by its id")]
    rows += [(10, None), (11, None)]
    documents = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    expected = [
        (5, text_a),
        (None, text_a),
        (None, text_a),
        (7, text_b),
        (10, None),
        (11, None),
    ]
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_variants_similar_only_to_original_are_merged_in_linear_time(
    spark, monkeypatch
):
    original = generate_text(0, 300)
    rows = [
        *((seed, replace_random_words(original, 6, seed)) for seed in range(600)),
        (600, original),
    ]
    monkeypatch.delattr(JaccardJoin, "_crossed")
    components = JaccardJoin(make_documents_df(spark, rows), block_sets=32).components()
    assert_rows_equal(
        components.select("doc_id", "component_id"), [(i, 0) for i in range(601)]
    )


def make_templated_pages(count):
    """Yield pages from a template with twelve slots, each filled with one of eight values."""
    rng = random.Random(0)
    segments = [generate_text(slot, 6) for slot in range(12)]
    for _ in range(count):
        yield " ".join(
            f"{words} v{slot}x{rng.randrange(8)}" for slot, words in enumerate(segments)
        )


def force_cells_over_pools(monkeypatch):
    """Patch the first ``_worth_splitting`` call so that cells are chosen over their pools."""
    original_worth_splitting = crowds._worth_splitting

    def reject_first_split(cells, subtrees):
        monkeypatch.setattr(crowds, "_worth_splitting", original_worth_splitting)
        return original_worth_splitting(cells.limit(0), subtrees)

    monkeypatch.setattr(crowds, "_worth_splitting", reject_first_split)


@pytest.mark.parametrize(("pooled", "rows_per_page"), [(True, 6), (False, 20)])
def test_splitting_templated_pages_into_subtrees_preserves_components(
    spark, monkeypatch, pooled, rows_per_page
):
    if not pooled:
        force_cells_over_pools(monkeypatch)
    pages = list(make_templated_pages(1500))
    pages += [re.sub(f"v{n % 12}x.", f"v{n % 12}x{n % 8}", pages[n]) for n in range(60)]
    original_crossed = JaccardJoin._crossed
    tile_row_counts = []

    def crossed_spy(placements):
        tile_row_counts.append(original_crossed(placements).count())
        return original_crossed(placements)

    monkeypatch.setattr(JaccardJoin, "_crossed", staticmethod(crossed_spy))
    actual = JaccardJoin(
        make_documents_df(spark, enumerate(pages)), block_sets=48
    ).components()
    sets = {i: frozenset(map(hash, shingles(page))) for i, page in enumerate(pages)}
    component_ids = expected_components(
        sets, brute_force_similar_pairs(sets, 0.8 - 1e-9)
    )
    assert_rows_equal(actual.drop("n_shingles"), component_ids.items())
    # Cross-joining the blocks of unsplit cells produces about 90 rows per page.
    assert tile_row_counts[0] < rows_per_page * len(pages)


def test_empty_input_has_no_components(spark):
    assert_rows_equal(JaccardJoin(make_documents_df(spark, [])).components(), [])


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        jaccard_components(spark, data_dir), data_dir, JACCARD_COMPONENTS_SQL
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = list(range(300))
    random.Random(0).shuffle(nodes)
    edges = [(a, b) for i, (a, b) in enumerate(zip(nodes, nodes[1:])) if i % 100]
    edges_df = create_local_table(
        spark, [*edges, *edges[:5], (1, 1), (None, 2)], "a long, b long"
    )
    component_ids = expected_components(nodes, edges)
    assert_rows_equal(
        connected_components(edges_df),
        [row for row in component_ids.items() if row[0] != row[1]],
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.frozensets(st.integers(-6, 6), min_size=1), st.booleans()),
        min_size=1,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_tile_pruning_keeps_all_similar_pairs(members, threshold):
    sets, probe_mask = zip(*members)
    items = np.concatenate([sorted(items) for items in sets])
    tile = Tile(items, counts_to_offsets(list(map(len, sets))), threshold)
    actual = {
        (member, match, overlap)
        for member, matches, overlaps in tile.join([True] * len(sets), probe_mask)
        for match, overlap in zip(matches, overlaps)
    }
    assert actual == {
        (i, j, len(a & b))
        for i, a in enumerate(sets)
        for j, b in enumerate(sets)
        if i != j and probe_mask[j] and len(a & b) >= threshold * len(a | b)
    }


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([*" \n\x0b\x00aAÉé\xa0", "b" * 8])).map("".join))
)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    hashed_sets = [
        set(items)
        for sets in iter_shingle_sets([batch], 2)
        for items in np.split(sets.items, sets.offsets[1:-1])
    ]
    reference_sets = [shingles(text, 2) for text in texts]
    overlaps = [
        [len(a & b) for a in sets for b in sets]
        for sets in (hashed_sets, reference_sets)
    ]
    assert overlaps[0] == overlaps[1]
