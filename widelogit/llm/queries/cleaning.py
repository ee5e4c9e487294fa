"""Reports on what cleaning would change in each document and conversation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widelogit.llm.conversations import ConversationRepair
from widelogit.llm.decontamination import find_contamination
from widelogit.llm.identifiers import PATTERNS
from widelogit.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from widelogit.llm.sanitize import TERM, sanitize
from widelogit.llm.tables import read_corpus_table


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    bitmaps = build_keep_bitmaps(documents, min_chars=40, min_documents=5)
    return apply_bitmaps(documents, bitmaps).select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT keyed.*, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII identifiers by kind and list all spans as ``kind:start:end``.

    ``base_sha256`` is the hash of the span list, excluding terms that only reveal an identifier.
    """

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    identifiers = F.filter("spans", lambda span: span["kind"] != TERM)
    return sanitize(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        F.sha2(format_spans(identifiers), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM),
        F.sha2("sanitized", 256).alias("sanitized_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by word 10-grams from benchmark items.

    Shorter items must match in full. ``items_sha256`` is the hash of all matched item ids.
    """
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables, window=10, item_coverage=1.0).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH worded AS MATERIALIZED (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT is_item, id, width, generate_subscripts(runs, 1) AS start, unnest(runs) AS run
    FROM (SELECT *, [array_to_string(words[i + 1:i + width], ' ')
                     FOR i IN range(len(words) - width + 1)] AS runs
          FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 10))
), hits AS (
    SELECT document.id, item.id::VARCHAR AS item_id,
           unnest(range(document.start, document.start + document.width)) AS place
    FROM runs document JOIN runs item USING (run) WHERE item.is_item AND NOT document.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN found USING (id) WHERE NOT is_item
"""


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair conversations with the minimum-cost edits that make user and assistant alternate."""
    return ConversationRepair(
        read_corpus_table(spark, data_dir, "conversations")
    ).repaired()
