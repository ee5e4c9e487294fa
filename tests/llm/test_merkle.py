"""Test Merkle proofs built by pointer jumping against a single-process reference tree."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.frames import simulate_executor_loss
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    uses_python_worker,
)
from tests.llm.plain_merkle import (
    compute_reference_root,
    leaf_of,
    build_reference_manifest,
    sha256,
)
from widelogit.llm import merkle
from widelogit.llm.merkle import (
    build_manifest,
    diff_manifest,
    compute_root_from_proof,
    proof_digest,
    verify,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def assert_matches_reference(manifest, rows, arity):
    proof = F.col("proof")
    digests = proof_digest(proof), compute_root_from_proof(F.col("leaf"), proof)
    expected = [
        (*row[:2], leaf, subroot, root, sha256(*map("".join, steps)), root)
        for row, leaf, subroot, root, steps in build_reference_manifest(rows, arity)
    ]
    assert_rows_equal(manifest.select(*manifest.columns[:5], *digests), expected)


def test_manifest_handles_edge_cases_and_skewed_sources_in_few_pointer_jumps(
    spark, as_if_huge, monkeypatch
):
    # Sorting by UTF-16 code units would swap the last two sources.
    source_sizes = {
        None: 4,
        "": 1,
        "B": 2,
        "a": 3,
        "hot": 82,
        "\uffff": 9,
        "\U0001f600": 10,
    }
    rows = [
        (7 - i, s, "aa", i, f"text {i}")
        for s, size in source_sizes.items()
        for i in range(size)
    ]
    rows += [
        (None, "odd", None, None, text)
        for text in (*EDGE_CASE_TEXTS, "-", generate_text(0, 100_000))
    ]
    rows += [(5, "odd", "", -1, "twice")] * 2
    original_join, jump_flags = merkle.skew_join, []

    def join_after_executor_loss(nodes, table, key, how="inner"):
        jump_flags.append(key == "up")
        simulate_executor_loss(spark)
        return original_join(nodes, table, key, how)

    monkeypatch.setattr(merkle, "skew_join", join_after_executor_loss)
    manifest = build_manifest(make_documents_df(spark, rows, SCHEMA))
    assert_matches_reference(manifest, rows, 3)
    assert sum(jump_flags) == 3
    assert not uses_python_worker(manifest)


@pytest.mark.parametrize("sources", ["", "a", "aaa", "abc"])
def test_tiny_binary_trees(spark, sources):
    rows = [(i, source, "aa", 1, "x") for i, source in enumerate(sources)]
    assert_matches_reference(
        build_manifest(make_documents_df(spark, rows, SCHEMA), arity=2), rows, 2
    )


def test_verify_rejects_changed_or_missing_documents_and_corrupted_proofs(spark):
    rows = [(i or None, "ab"[i % 2], "aa", 3, f"a\n{i}") for i in range(6)]
    manifest = build_manifest(make_documents_df(spark, rows, SCHEMA))
    # Simulate tampering.
    changed = {0: (None, "a", "aa", 3, None), 1: (1, "a", "aa", 3, "a\n1")}
    tampered_rows = [
        *changed.values(),
        *rows[3:],
        rows[5],
        (99, "a", "aa", 1, "unlisted"),
    ]
    corrupted_proof = F.when(F.col("doc_id") == 3, F.reverse("proof")).otherwise(
        F.col("proof")
    )
    actual = verify(
        make_documents_df(spark, tampered_rows, SCHEMA),
        manifest.withColumn("proof", corrupted_proof),
    )

    expected = []
    for row, leaf, _, root, proof in build_reference_manifest(rows):
        index = row[0] or 0
        if index in changed:
            expected.append(
                (
                    row[0],
                    "changed",
                    compute_reference_root(leaf_of(changed[index]), proof),
                    False,
                )
            )
        elif index == 2:
            expected.append((2, "missing", None, False))
        else:
            expected_root = (
                compute_reference_root(leaf, proof[::-1]) if index == 3 else root
            )
            expected.append((index, "intact", expected_root, index != 3))
    assert_rows_equal(
        actual.select("doc_id", "status", "folded_root", "verified"), expected
    )


def test_diff_detects_added_rows_and_missing_duplicates_when_all_proofs_verify(spark):
    unique = (1, "a", "aa", 1, "x")
    duplicated = (None,) * 5
    original = (2, "b", "aa", 1, "y")
    rows = [unique, duplicated, duplicated, original]
    manifest = build_manifest(make_documents_df(spark, rows, SCHEMA))

    def make_input_df(input_rows):
        conflicting_columns = {
            "leaf": F.lit("own"),
            "listed": F.lit(7),
            "is_listed": F.lit(True),
        }
        return make_documents_df(spark, input_rows, SCHEMA).withColumns(
            conflicting_columns
        )

    def assert_differences(input_rows, counts):
        expected = [(row[0], leaf_of(row), *count) for row, count in counts.items()]
        assert_rows_equal(diff_manifest(make_input_df(input_rows), manifest), expected)

    # Simulate tampering.
    added = (9, "a", "aa", 5, "added")
    edited = (2, "b", "aa", 1, "z")
    tampered_rows = [unique, unique, duplicated, original, added]
    assert (
        verify(make_input_df(tampered_rows), manifest).filter("NOT verified").isEmpty()
    )
    assert_differences(
        tampered_rows, {unique: (1, 2), duplicated: (2, 1), added: (0, 1)}
    )
    assert_differences([*rows[:3], edited], {original: (1, 0), edited: (0, 1)})
    assert_differences([], {unique: (1, 0), duplicated: (2, 0), original: (1, 0)})
    assert_differences(rows[::-1], {})
