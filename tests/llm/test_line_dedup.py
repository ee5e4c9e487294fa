"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    uses_python_worker,
)
from widelogit.llm import line_dedup as operator
from widelogit.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from widelogit.llm.queries.cleaning import LINE_DEDUP_SQL, line_dedup

FOOTER = "This footer is Long enough to count as boilerplate: é"


def expected_dedup_rows(rows, min_chars=40, min_documents=5):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(line, doc_id):
        ids = doc_ids_by_line[normalize(line)]
        is_boilerplate = len(normalize(line)) >= min_chars and len(ids) >= min_documents
        return not is_boilerplate or doc_id == max(ids - {None})

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def run(documents, **options):
    result = apply_bitmaps(documents, build_keep_bitmaps(documents, **options))
    assert not uses_python_worker(result)
    assert result.select("doc.*").dtypes == documents.dtypes
    return result.select("doc.doc_id", "n_lines", "n_dropped", "kept_text")


def test_edge_case_rows_and_lines_spanning_range_partitions(spark, as_if_huge):
    rng = random.Random(0)
    variants = [
        FOOTER,
        f" \t{FOOTER}\r",
        FOOTER.replace("L", "l"),
        FOOTER.upper(),
        f"\xa0{FOOTER}",
    ]
    line_pool = [
        *variants,
        "x" * 39,
        "é" * 39,
        "y" * 40,
        "",
        *(generate_text(seed, 12) for seed in range(60)),
    ]
    weights = [30] * 9 + [1] * 60
    rows = [
        (i, "\n".join(rng.choices(line_pool, weights, k=15))) for i in range(-20, 80)
    ]
    rows += [(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[0], rows[99], (3, rows[5][1]), (None, FOOTER), (None, rows[7][1])]
    rows.append((-50, "\n".join(rng.choices(line_pool, k=20_000))))
    assert_rows_equal(run(make_documents_df(spark, rows)), expected_dedup_rows(rows))


def test_threshold_counts_distinct_documents_not_occurrences(spark):
    rows = [(i, f"{FOOTER}\n{FOOTER}") for i in (1, 2, 3, 4, 4)]
    documents = make_documents_df(spark, rows)
    assert build_keep_bitmaps(documents).isEmpty()
    expected = [
        (1, 2, 2, ""),
        (2, 2, 2, ""),
        (3, 2, 2, ""),
        *[(4, 2, 0, rows[0][1])] * 2,
    ]
    assert_rows_equal(run(documents, min_documents=4), expected)


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    lines = ["own"] * 200
    lines[1] = lines[191] = FOOTER
    documents = make_documents_df(spark, [(1, "\n".join(lines)), (2, FOOTER)])
    (bitmap,) = build_keep_bitmaps(documents, min_documents=2).collect()
    assert (bitmap.row.doc_id, bitmap.n_dropped, bitmap.keep) == (
        1,
        2,
        {0: ~2, 2: 2**63 - 1},
    )


def test_hot_line_is_spread_across_range_partitions(spark, as_if_huge, monkeypatch):
    captured_dfs = []
    original_fn = operator._with_first_documents
    monkeypatch.setattr(
        operator,
        "_with_first_documents",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    build_keep_bitmaps(
        spark.range(8000).select(
            F.col("id").alias("doc_id"), F.lit(FOOTER).alias("text")
        )
    )
    assert (
        captured_dfs[0].groupBy("range").count().agg(F.max("count")).first()[0] < 2000
    )


def test_empty_input(spark):
    assert_rows_equal(run(make_documents_df(spark, [])), [])


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(line_dedup(spark, data_dir), data_dir, LINE_DEDUP_SQL)
