"""Tests for Order MinHash: agreement with a reference implementation and sensitivity to edits."""

import heapq
import random
import struct
from collections import Counter
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    uses_python_worker,
)
from widelogit.llm.expressions import WORD_PATTERN
from widelogit.llm.fingerprints import (
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
    with_signature,
)
from widelogit.plans.layout import create_local_table


def chained_hash(*parts):
    """Compute Spark's ``xxhash64`` over multiple values, each passed as bytes."""
    digest = 42
    for part in parts:
        digest = xxhash.xxh64_intdigest(part, digest)
    return struct.unpack("<q", struct.pack("<Q", digest))[0]


def hash_kmer_occurrence(kmer, occurrence):
    return chained_hash(struct.pack("<q", kmer << 32 | occurrence)) >> 32


def minimal_tuples(text, k, tuple_size, places, token_pattern):
    """Yield the hashes of each bin's lowest-ranked occurrence-numbered k-mers, in text order."""
    tokens = (text or "").encode().split() if token_pattern else text or ""
    windows = (tokens[i : i + k] for i in range(max(len(tokens) - k + 1, 1)))
    hash_inputs = (
        window if token_pattern else [window.encode("utf-32-be")] for window in windows
    )
    kmers = [chained_hash(*parts) >> 32 for parts in hash_inputs]
    counts = Counter()
    ranks = []
    for kmer in kmers:
        ranks.append(hash_kmer_occurrence(kmer, counts[kmer]) if counts[kmer] else kmer)
        counts[kmer] += 1
    bin_edges = [2**32 * bin_idx // places - 2**31 for bin_idx in range(places + 1)]
    for bin_idx, (low, high) in enumerate(pairwise(bin_edges)):
        keys = [
            (
                (0, rank)
                if low <= rank < high
                else (1, hash_kmer_occurrence(rank, bin_idx))
            )
            for rank in ranks
        ]
        min_indices = heapq.nsmallest(tuple_size, range(len(kmers)), keys.__getitem__)
        yield [keys[i][1] % 2**32 for i in sorted(min_indices)]


def compute_similarities(spark, pairs, **settings):
    df = create_local_table(spark, pairs, "one string, other string")
    for name in df.columns:
        df = with_signature(df, F.col(name), name, **settings)
    return [
        row[0]
        for row in df.select(
            signature_similarity(F.col("one"), F.col("other"))
        ).collect()
    ]


@pytest.mark.parametrize(
    "values", [(8, 2, 64, None), (2, 2, 64, WORD_PATTERN), (1, 3, 5, WORD_PATTERN)]
)
def test_signatures_match_reference(spark, values):
    settings = dict(zip(("k", "tuple_size", "places", "token_pattern"), values))
    long_text = generate_text(1, 30_000 if settings["token_pattern"] else 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a b a a",
        generate_text(0, 300, "a b"),
        long_text,
    ]
    rows = [*enumerate(texts), (None, "a b c"), (0, "a b c"), (0, "a b c")]
    actual_df = fingerprint_documents(make_documents_df(spark, rows), **settings)
    tuples = [(i, list(minimal_tuples(text, **settings))) for i, text in rows]
    expected_df = create_local_table(
        spark, tuples, "doc_id long, tuples array<array<long>>"
    )
    assert_rows_equal(
        actual_df,
        expected_df.selectExpr("doc_id", "transform(tuples, t -> hash(t))").collect(),
    )
    assert not uses_python_worker(actual_df)


def test_similarity_decreases_with_more_edits(spark):
    text = generate_text(0, 2000)
    variants = [
        *(replace_random_words(text, n_edits, 1) for n_edits in (0, 60, 300, 900)),
        generate_text(1, 2000),
    ]
    scores = compute_similarities(
        spark, [(text, variant) for variant in variants], places=256
    )
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1
    assert scores[-1] < 0.02


def test_order_and_frequency_affect_similarity_of_equal_token_sets(spark):
    words = [f"w{i}" for i in range(1000)]
    text = " ".join(words)
    shuffled = " ".join(random.Random(0).sample(words, len(words)))
    pairs = [
        (text, " ".join(words[::-1])),
        (text, shuffled),
        ("a " * 99 + "b", "a " + "b " * 99),
    ]
    reversed_score, shuffled_score, swapped_counts_score = compute_similarities(
        spark, pairs, k=1, token_pattern=WORD_PATTERN
    )
    assert reversed_score == 0
    assert 0.3 < shuffled_score < 0.7
    assert swapped_counts_score < 0.2


def test_text_without_spaces_stays_similar_after_single_edit(spark):
    text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5A00), k=5000)))
    assert (
        min(
            compute_similarities(
                spark, [(text, f"x{text}"), (text, f"{text[:99]}x{text[100:]}")]
            )
        )
        > 0.9
    )


def test_short_texts_with_shared_prefix_have_expected_similarity(spark):
    pairs = [
        (
            generate_text(n, 20)[:40],
            generate_text(n, 20)[:20] + generate_text(-n - 99, 20)[:20],
        )
        for n in range(50)
    ]
    scores = compute_similarities(spark, pairs)
    # Each pair shares 13 of 53 k-mers. A bin matches if its two lowest-ranked k-mers are shared.
    assert sum(scores) / len(scores) == pytest.approx(13 * 12 / (53 * 52), rel=0.25)
    assert scores.count(0) <= 2


def test_hex_signature_has_fixed_width(spark):
    assert (
        spark.range(1).select(signature_to_hex(F.lit([-1, 10]))).first()[0]
        == "ffffffff0000000a"
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(fingerprint_documents(make_documents_df(spark, [])), [])
