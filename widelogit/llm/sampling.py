"""Bounded, reproducible samples of labelled texts, for fitting small classifiers."""

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from widelogit.llm.expressions import text_or_empty
from widelogit.plans.layout import create_local_table
from widelogit.plans.lookup import prepare_join_side
from widelogit.storage.scratch import materialize


class Sample(NamedTuple):
    """Untruncated texts with their labels and ``text_key`` values."""

    texts: list[str]
    labels: list
    keys: list[int]


def text_summary_columns() -> list[Column]:
    """Return the ``text_key`` and ``bytes`` columns, used instead of the text during sampling."""
    text = text_or_empty()
    return [F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("bytes")]


def draw_sample(
    documents: DataFrame, candidates: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a stratified sample of full texts, limited to ``max_rows`` and ``max_bytes`` in total.

    ``candidates`` has the ``text_summary_columns`` and ``label`` of the eligible documents. Texts
    are deduplicated, and those with null or conflicting labels are dropped. Labels are roughly
    balanced, so a rare label keeps all its texts. The sample depends only on texts and labels.

    If the byte budget is exceeded, the labels using the most bytes lose their longest texts. Each
    label keeps at least one text, so ``max_bytes`` may be exceeded by one text per label.
    """
    texts = candidates.groupBy("text_key", "bytes").agg(
        F.min("label").alias("label"),
        (F.min("label") == F.max("label")).alias("agreed"),
    )
    texts = materialize(texts.filter("agreed"))
    # Hashes are uniformly distributed, so this approximates a text's rank within its label.
    approx_rank = (F.col("text_key") / 2.0**64 + 0.5) * F.col("count")
    with_counts = texts.join(prepare_join_side(texts.groupBy("label").count()), "label")
    sampled_rows = (
        with_counts.filter(approx_rank <= 2 * max_rows)
        .orderBy(approx_rank, "text_key")
        .limit(max_rows)
        .collect()
    )
    label_by_key = {
        row.text_key: row.label
        for row in _limit_to_byte_budget(sampled_rows, max_bytes)
    }

    keys = create_local_table(
        documents.sparkSession, zip(label_by_key), "text_key long"
    )
    keyed_texts = documents.select(
        text_summary_columns()[0], text_or_empty().alias("text")
    )
    sampled_texts = keyed_texts.join(
        F.broadcast(keys), "text_key", "left_semi"
    ).distinct()
    sampled_texts = sampled_texts.withColumn(
        "text", F.make_valid_utf8("text")
    ).toArrow()
    text_by_key = dict(
        zip(sampled_texts["text_key"].to_pylist(), sampled_texts["text"].to_pylist())
    )
    return Sample(
        [text_by_key[key] for key in label_by_key],
        list(label_by_key.values()),
        list(label_by_key),
    )


def _limit_to_byte_budget(rows: Sequence[Row], max_bytes: int) -> list[Row]:
    # A text's cost is its label's running byte total, shortest text first. The shortest text of
    # each label has zero cost, so it is always kept.
    bytes_by_label, costs = Counter(), {}
    for row in sorted(rows, key=lambda row: row.bytes):
        is_shortest = row.label not in bytes_by_label
        bytes_by_label[row.label] += row.bytes
        costs[row] = 0 if is_shortest else bytes_by_label[row.label]
    sorted_rows = sorted(rows, key=costs.get)
    totals = accumulate(row.bytes for row in sorted_rows)
    selected = {
        row
        for row, total in zip(sorted_rows, totals)
        if total <= max_bytes or not costs[row]
    }
    return [row for row in rows if row in selected]
