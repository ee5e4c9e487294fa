"""Tests for the suffix automaton and decontamination against brute-force n-gram matching."""

import math
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.frames import get_executed_plan_nodes
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from widelogit.llm import suffix_automaton
from widelogit.llm.arrays import counts_to_offsets
from widelogit.llm.decontamination import find_contamination, remove_contamination
from widelogit.llm.queries.cleaning import (
    BENCHMARK_CONTAMINATION_SQL,
    benchmark_contamination,
)
from widelogit.llm.suffix_automaton import SuffixAutomaton

BENCHMARK_SCHEMA = "item_id long, text string"
COLUMNS = ["row.doc_id", "n_words", "n_hit", "item_ids", "spans.start", "spans.end"]
SEQUENCES = st.lists(st.lists(st.integers(0, 2), max_size=25), max_size=4)


def sliding_windows(words, width):
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def expected_findings(text, items, window, coverage):
    """Return the total and matched word counts, matched item IDs and span byte offsets."""

    def tokenize(content):
        return list(
            re.finditer(rb"[0-9a-z\x80-\xff]+", (content or "").encode().lower())
        )

    tokens = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        words = [match[0] for match in tokenize(item)]
        width = min(window, math.ceil(Fraction(coverage) * len(words)))
        item_ngrams = set(sliding_windows(words, width))
        for i, ngram in enumerate(
            sliding_windows([match[0] for match in tokens], width) if words else ()
        ):
            if ngram in item_ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    starts = [
        tokens[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        tokens[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    return (
        len(tokens),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        starts,
        ends,
    )


def flatten_with_offsets(sequences):
    return np.array(sum(sequences, []), np.int64), counts_to_offsets(
        list(map(len, sequences))
    )


@settings(max_examples=300, deadline=None)
@given(
    SEQUENCES,
    SEQUENCES,
    st.lists(st.integers(1, 5), min_size=4),
    st.sampled_from([1, 3, 64]),
)
def test_automaton_finds_longest_matches_and_all_ngrams(
    items, texts, widths, lane_words
):
    automaton = SuffixAutomaton.build(*flatten_with_offsets(items), widths)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_automaton, "LANE_WORDS", lane_words)
        states, lengths = automaton.match(*flatten_with_offsets(texts))

    item_ngrams = {
        ngram
        for item in items
        for width in range(26)
        for ngram in sliding_windows(item, width)
    } | {()}
    prefixes = [tuple(text[: end + 1]) for text in texts for end in range(len(text))]
    suffixes = [[prefix[i:] for i in range(len(prefix) + 1)] for prefix in prefixes]
    assert lengths.tolist() == [
        max(len(ngram) for ngram in candidates if ngram in item_ngrams)
        for candidates in suffixes
    ]
    occurrences = zip(*automaton.occurrences(states, lengths))
    assert {
        (end, item)
        for end, marker in occurrences
        for item in automaton.items_of([marker])
    } == {
        (end, item_idx)
        for end, prefix in enumerate(prefixes)
        for item_idx, (item, width) in enumerate(zip(items, widths))
        if prefix[-width:] in sliding_windows(item, width)
    }
    assert len(automaton.lengths) <= 2 * sum(map(len, items)) + 1


@pytest.mark.parametrize(
    "window, coverage, block_words", [(10, "1", 250_000), (6, "0.7", 40)]
)
def test_edge_cases_match_reference_in_single_or_multiple_blocks(
    spark, window, coverage, block_words
):
    rng = random.Random(0)
    passages = [
        generate_text(seed, length) for seed, length in enumerate([70, 30, 12, 10, 9])
    ]
    items = [
        *enumerate(passages, 8),
        (8, "Ünï CODE"),
        (None, "no id here"),
        (2, passages[1]),
    ]
    items += [(3, None), (4, "?!"), (5, "x"), (6, "so " * 15), items[0]]
    parts = [
        *EDGE_CASE_TEXTS[1:],
        "ÜNï, code",
        "ünï code",
        "No ID_here",
        "so " * 9,
        generate_text(50, 20),
    ]
    for passage in passages * 6:
        words, start = passage.split(), rng.randrange(4)
        parts.append(", ".join(words[start : start + rng.randint(5, 60)]).upper())
    texts = [
        *EDGE_CASE_TEXTS,
        *parts,
        *(" ".join(rng.sample(parts, 4)) for _ in range(60)),
    ]
    texts += [
        passages[3][:30],
        passages[3][30:],
        f"{generate_text(60, 100_000)}\n{passages[0]}",
    ]
    rows = [*enumerate(texts), (None, passages[0]), (20, texts[20]), (20, passages[2])]

    input_dfs = make_documents_df(spark, rows), make_documents_df(
        spark, items, BENCHMARK_SCHEMA
    )
    findings_df = find_contamination(*input_dfs, window, float(coverage), block_words)
    expected = [
        (doc_id, *expected_findings(text, items, window, coverage))
        for doc_id, text in rows
    ]
    assert_rows_equal(findings_df.select(COLUMNS), expected)


def test_removes_contaminated_spans_without_creating_new_matches(spark, as_if_huge):
    item_a = "a b c d"
    item_b = "é f g h"
    filler = generate_text(0, 20)
    expected_by_text = {
        f"{filler} a b (É é f-g H!) c d": f"{filler} a b (É …!) c d",
        f"{item_a} {item_b} {filler} {item_a}": f"… {filler} …",
        filler: filler,
        None: None,
    }
    rows = [
        *enumerate(expected_by_text),
        (0, next(iter(expected_by_text))),
        (9, f"mostly {item_a}"),
    ]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = make_documents_df(
        spark, enumerate([item_a, item_b]), BENCHMARK_SCHEMA
    )
    cleaned_df = remove_contamination(
        documents_df, find_contamination(documents_df, benchmark_df)
    )
    assert cleaned_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        [(i, expected_by_text[text]) for i, text in rows[:-1]],
    )
    rescanned_df = find_contamination(cleaned_df, benchmark_df)
    assert rescanned_df.selectExpr("max(n_hit)", "max(longest_match)").first() == (0, 2)


def test_handles_empty_benchmark_and_documents(spark):
    documents_df = make_documents_df(spark, [(1, "some words")])
    empty_benchmark_df = make_documents_df(spark, [], BENCHMARK_SCHEMA)
    assert_rows_equal(
        find_contamination(documents_df, empty_benchmark_df).select(COLUMNS),
        [(1, 2, 0, [], [], [])],
    )
    assert_rows_equal(
        find_contamination(make_documents_df(spark, []), empty_benchmark_df), []
    )


def test_query_matches_sql_without_joins_or_aggregations(spark, data_dir):
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_sql(result_df, data_dir, BENCHMARK_CONTAMINATION_SQL)
    assert not result_df.filter("contaminated").isEmpty()
    assert not any(
        "Join" in node or "Aggregate" in node
        for node in get_executed_plan_nodes(result_df)
    )
