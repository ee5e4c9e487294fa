"""Deduplicate boilerplate lines, such as menus, footers and licences, across documents.

Only line hashes are shuffled. They are range-partitioned evenly and sorted by document and
position, so a very frequent line is spread over many tasks instead of causing skew. Each task scans
its partition and keeps each line's first document. The result is a small bitmap per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.llm.expressions import (
    WHITESPACE,
    ascii_lower,
    bind,
    bit_mask,
    text_or_empty,
)
from widelogit.llm.rows import join_to_documents, doc_id, row_key
from widelogit.plans.lookup import prepare_join_side
from widelogit.storage.scratch import ScratchTable, materialize

WORD_BITS = 64
# The two halves of a line's 128-bit hash.
HASH_COLUMNS = ["high", "low"]


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``row``, ``n_dropped`` and a ``keep`` bitmap for each document with lines to drop.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in
    the one with the largest ``doc_id``, which retains all its occurrences.

    ``keep`` maps word index ``i`` to the bits for the 64 lines starting at ``64 * i``, least
    significant bit first. Words with all bits set are omitted.

    Rows sharing an id count as one document, as do all rows with a null id, which rank last. Texts
    and lines can be of any length, and empty input produces no rows.
    """
    ranges = _materialize_line_occurrences(documents, min_chars).repartitionByRange(
        *HASH_COLUMNS, *_dedup_sort_order()
    )
    # Range bounds come from a random sample, so materialize to give all readers the same ranges.
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()))
    dropped = _with_first_documents(ranges).filter(
        (F.col("documents") >= min_documents)
        & ~F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    drop_masks = dropped.groupBy(
        F.struct("doc_id", "content").alias("row"),
        (F.col("position") / WORD_BITS).cast("int").alias("word"),
    ).agg(F.bit_or(bit_mask(F.col("position") % WORD_BITS)).alias("bits"))
    entries = F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("bits"))))
    return drop_masks.groupBy("row").agg(
        F.sum(F.bit_count("bits")).alias("n_dropped"),
        F.map_from_entries(entries).alias("keep"),
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as struct ``doc``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A null or empty text counts as one empty line. If all lines are dropped, ``kept_text`` is empty.
    """
    text = text_or_empty("doc.text")
    lines = F.split(text, "\n")
    filtered_text = F.array_join(
        bind(lines, lambda bound: _filter_lines_by_bitmap(bound, F.col("keep"))), "\n"
    )
    return join_to_documents(
        documents, row_key(text_or_empty()), prepare_join_side(bitmaps)
    ).select(
        "doc",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        F.when(F.isnull("keep"), text).otherwise(filtered_text).alias("kept_text"),
    )


def texts_before_dedup(documents: DataFrame, originals: DataFrame) -> DataFrame | None:
    """Return ``doc_id`` and ``text`` of originals that match ``documents`` except for dropped lines.

    Originals with a null id, or with a matching id but different lines, are excluded. Returns None
    if no document had lines dropped. The comparison only shuffles line hashes.
    """
    text = text_or_empty()
    lines = F.when(text == "", F.array()).otherwise(F.split(text, "\n"))
    hashes = F.transform(lines, lambda line: F.hash(line))
    current_hashes = documents.select(doc_id(), hashes.alias("now")).dropna().distinct()
    original_hashes = originals.select(
        doc_id(), row_key(text), hashes.alias("before")
    ).dropna()
    is_source = F.coalesce(F.size(F.array_except("now", "before")) == 0, F.lit(False))
    is_longer = is_source & (F.size("before") > F.size("now"))
    comparison = original_hashes.join(current_hashes, "doc_id", "left").groupBy(
        "doc_id", "row"
    )
    comparison = comparison.agg(
        F.max(is_source).alias("is_source"), F.max(is_longer).alias("longer")
    )
    comparison = ScratchTable(
        comparison, measures=[F.count_if("longer").alias("shortened")]
    )
    if not comparison.measured.shortened:
        return None
    unmatched = prepare_join_side(
        comparison.rows.filter(~F.col("is_source")).select("row")
    )
    texts = originals.select(doc_id(), row_key(text), text.alias("text")).dropna()
    return texts.join(unmatched, "row", "left_anti").drop("row")


def _dedup_sort_order() -> list[Column]:
    return [F.desc_nulls_last("doc_id"), F.asc("content"), F.asc("position")]


def _materialize_line_occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash and location of each line with at least ``min_chars`` characters.

    The result is materialized because range partitioning reads it twice.
    """
    text = text_or_empty()
    stripped = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    lines = documents.select(row_key(text), stripped.alias("lines")).select(
        "row.*", F.posexplode("lines").alias("position", "line")
    )
    normalized = lines.filter(F.length("line") >= min_chars).withColumn(
        "line", ascii_lower(F.col("line"))
    )
    hashes = [F.xxhash64(F.lit(name), "line").alias(name) for name in HASH_COLUMNS]
    return materialize(normalized.select(*hashes, "doc_id", "content", "position"))


def _with_first_documents(ranges: DataFrame) -> DataFrame:
    """Add each line's document frequency (``documents``) and first document id (``first_id``)."""
    line_window = Window.partitionBy("range", *HASH_COLUMNS).orderBy(
        *_dedup_sort_order()
    )
    full_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    document = F.struct("doc_id")
    is_new_document = ~F.lag(document).over(line_window).eqNullSafe(document)
    local_stats = (
        ranges.repartitionById(max(len(ranges.inputFiles()), 1), "range")
        .withColumn("opens", is_new_document.cast("long"))
        .withColumn("local_documents", F.sum("opens").over(full_window))
        .withColumn("local_first_id", F.first("doc_id").over(full_window))
    )
    return local_stats.join(
        F.broadcast(_aggregate_boundary_lines(ranges)), HASH_COLUMNS, "left"
    ).withColumns(
        {name: F.coalesce(name, f"local_{name}") for name in ("documents", "first_id")}
    )


def _aggregate_boundary_lines(ranges: DataFrame) -> DataFrame:
    """Compute global totals for the last line of each range, as only these can span partitions."""
    last_hashes = ranges.groupBy("range").agg(F.max("high").alias("high"))
    return (
        ranges.join(F.broadcast(last_hashes), "high", "left_semi")
        .groupBy(*HASH_COLUMNS)
        .agg(
            F.count_distinct(F.struct("doc_id")).alias("documents"),
            F.max("doc_id").alias("first_id"),
        )
    )


def _filter_lines_by_bitmap(lines: Column, keep: Column) -> Column:
    def filter_chunk(word_index: Column) -> Column:
        chunk = F.slice(lines, word_index * WORD_BITS + 1, WORD_BITS)
        return bind(
            F.coalesce(F.try_element_at(keep, word_index), F.lit(-1)),
            lambda bits: F.filter(
                chunk, lambda _, bit_index: F.getbit(bits, bit_index) == 1
            ),
        )

    word_indices = F.sequence(F.lit(0), (F.size(lines) / WORD_BITS).cast("int"))
    return F.flatten(F.transform(word_indices, filter_chunk))
