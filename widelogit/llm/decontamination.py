"""Detect and remove benchmark contamination in training documents.

The benchmark items are indexed by word in a generalised suffix automaton, and each task streams
its documents through it. A match counts as contamination once it is long enough or covers enough
of an item. The scan does not shuffle document text. A benchmark that is too large for one
automaton is split into blocks, each of which requires one scan of the documents.

Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lower-cased.
They are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.llm.arrays import Words, hash_words, counts_to_offsets, iter_text_chunks
from widelogit.llm.batching import BATCH_BYTES, limit_arrow_batch_bytes
from widelogit.llm.expressions import bind, text_or_empty
from widelogit.llm.rows import join_to_documents, row_key
from widelogit.llm.suffix_automaton import SuffixAutomaton
from widelogit.plans.layout import union_all
from widelogit.plans.lookup import prepare_join_side
from widelogit.plans.windows import running_totals
from widelogit.storage.scratch import ScratchTable, materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Placeholder for a removed span. It counts as a word, so no new match can form across the gap.
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"

_WORD_BYTES = set((ascii_letters + digits).encode()) | set(range(128, 256))
_TRANSLATION = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_FINDINGS_SCHEMA = (
    "row struct<doc_id: long, content: long>, n_words long, longest_match long,"
    " spans array<struct<first_word: long, end_word: long, start: long, end: long>>,"
    " item_ids array<string>"
)
_AUTOMATON_SCHEMA = ", ".join(
    f"{name} array<{'long' if name in ('vocabulary', 'arcs') else 'int'}>"
    for name in SuffixAutomaton._fields
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    block_words: int = 250_000,
) -> DataFrame:
    """Find the overlap between each row of ``documents`` and benchmark items ``(item_id, text)``.

    Items are matched by word n-grams, where n is the smaller of ``window`` and ``item_coverage``
    times the item's word count. A document word is a hit if it falls inside a matching n-gram.

    Returns one row per input row with its ``row`` key, ``n_words``, ``n_hit``, the sorted
    ``item_ids`` as strings, the ``longest_match`` in words (even if below the threshold), and the
    ``spans`` of matched words, with end-exclusive offsets in both words and UTF-8 bytes.

    Null and empty texts have no words, and long texts are not truncated. Rows are evaluated
    independently, so ids may be null or duplicated. Items with a null id still match but are not
    listed, and duplicate item ids are listed once. Empty input returns no rows, and an empty
    benchmark produces no hits.

    A block holds fewer than twice ``block_words`` words at about 100 bytes each, which bounds the
    broadcast size. In the output, ``block_words`` only affects ``longest_match``, and only for
    items longer than that limit.
    """
    if not (1 <= window <= block_words and 0 < item_coverage <= 1):
        raise ValueError(
            "window must be from 1 to block_words, and item_coverage in (0, 1]"
        )
    limit_arrow_batch_bytes(documents.sparkSession)
    texts = documents.select(_key(), text_or_empty().alias("text"))
    blocks = _broadcast_automata(
        _pieces(benchmark, window, item_coverage, block_words), block_words
    )
    findings = _scan(texts, next(blocks))
    extra_findings = []
    for block in blocks:
        extra_findings.append(
            materialize(_scan(texts, block).filter(F.col("longest_match") > 0))
        )
        block.destroy()
    if extra_findings:
        findings = _merge_findings(findings, union_all(extra_findings))
    span_lengths = F.transform(
        "spans", lambda span: span["end_word"] - span["first_word"]
    )
    n_hit = F.aggregate(
        span_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return findings.withColumn("n_hit", n_hit)


def remove_contamination(
    documents: DataFrame, findings: DataFrame, max_hit_share: float = 0.5
) -> DataFrame:
    """Replace each contaminated span with an ellipsis, preserving all document columns.

    A document is dropped if the fraction of matched words exceeds ``max_hit_share``. Clean rows,
    including those with null text, are returned unchanged.
    """
    should_drop = (F.col("n_hit") > max_hit_share * F.col("n_words")).alias("goes")
    contaminated = (
        findings.filter(F.col("n_hit") > 0)
        .select("row", "spans", should_drop)
        .distinct()
    )

    def redact_spans(content: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end"), 0)
        ends = F.array_append(F.col("spans.start"), F.length(content))
        gaps = F.zip_with(
            starts, ends, lambda pos, end: F.substring(content, pos + 1, end - pos)
        )
        return F.array_join(gaps.cast("array<string>"), ELLIPSIS)

    redacted = F.col("doc").withField(
        "text", bind(F.col("doc.text").cast("binary"), redact_spans)
    )
    doc = F.when(F.isnull("spans"), F.col("doc")).otherwise(redacted).alias("doc")
    retained = join_to_documents(
        documents, _key(), prepare_join_side(contaminated)
    ).filter(F.isnull("goes") | ~F.col("goes"))
    return retained.select(doc).select("doc.*")


def _key() -> Column:
    return row_key(text_or_empty())


def _pieces(
    benchmark: DataFrame, window: int, coverage: float, max_words: int
) -> DataFrame:
    """Split items into chunks of at most ``max_words``, overlapping so that no n-gram is lost."""
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0).alias("words")
    items = benchmark.select(F.col("item_id").cast("string"), words).filter(
        F.size("words") > 0
    )
    ratio = Fraction(coverage).limit_denominator(1_000_000)
    size = F.size("words")
    coverage_words = F.ceil(size.cast("long") * ratio.numerator / ratio.denominator)
    width = F.least(F.greatest(coverage_words, F.lit(1)), F.lit(window)).cast("int")
    chunk_start = F.explode(
        F.sequence(F.lit(1), size - width + 1, F.lit(max_words - window + 1))
    )
    chunks = items.select("*", width.alias("width"), chunk_start.alias("first"))
    chunks = chunks.withColumn(
        "words", F.slice("words", F.col("first"), F.lit(max_words))
    )
    text = F.array_join("words", " ").alias("text")
    return chunks.select("item_id", "width", size.alias("size"), text).distinct()


def _broadcast_automata(chunks: DataFrame, block_words: int) -> Iterator[Broadcast]:
    """Build each block's automaton in a task, then broadcast them one at a time with item ids."""

    def build_automaton(block: pa.Table) -> pa.Table:
        words = _tokenize_and_hash(block["text"].combine_chunks())
        automaton = SuffixAutomaton.build(
            words.hashes, words.offsets, block["width"].to_pylist()
        )
        arrays = {"item_ids": block["item_id"].combine_chunks(), **automaton._asdict()}
        lists = {
            name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()
        }
        return pa.table({"block": block["block"][:1], **lists})

    size = F.col("size")
    order = ["item_id", F.xxhash64("text")]
    totals = running_totals(
        chunks.withColumn("all", F.lit(0)), ["all"], order, {"words": size}
    )
    blocks = totals.withColumn(
        "block", F.floor((F.col("running_words") - size) / block_words)
    )
    schema = f"block long, item_ids array<string>, {_AUTOMATON_SCHEMA}"
    automata = blocks.groupBy("block").applyInArrow(build_automaton, schema)
    automata = ScratchTable(automata, measures=[F.count("*").alias("blocks")])
    # An empty benchmark still yields one block, with empty arrays.
    for block_id in range(max(automata.measured.blocks, 1)):
        row = automata.rows.filter(F.col("block") == block_id).drop("block").toArrow()
        arrays = [column.combine_chunks().flatten() for column in row.columns]
        yield chunks.sparkSession.sparkContext.broadcast(
            [a.to_numpy(False) for a in arrays]
        )


def _scan(texts: DataFrame, block: Broadcast) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, *tables = block.value
        automaton = SuffixAutomaton(*tables)
        if not len(item_ids):
            automaton = SuffixAutomaton.build(
                automaton.vocabulary, counts_to_offsets([]), []
            )
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"], 2 * BATCH_BYTES):
                findings = _match_benchmark_items(
                    _tokenize_and_hash(batch["text"][chunk]), automaton, item_ids
                )
                yield pa.record_batch({"row": batch["row"][chunk], **findings})

    return texts.mapInArrow(scan_partition, _FINDINGS_SCHEMA)


def _tokenize_and_hash(texts: pa.Array) -> Words:
    words = hash_words(texts, _TRANSLATION)
    return words._replace(hashes=words.hashes.view(np.int64))


def _match_benchmark_items(
    words: Words, automaton: SuffixAutomaton, item_ids: np.ndarray
) -> dict:
    n_words = np.diff(words.offsets)
    doc_index = np.repeat(np.arange(len(n_words)), n_words)
    states, lengths = automaton.match(words.hashes, words.offsets)
    longest = np.zeros(len(n_words), np.int64)
    longest[n_words > 0] = np.maximum.reduceat(lengths, words.offsets[:-1][n_words > 0])

    ends, marks = automaton.occurrences(states, lengths)
    starts = ends - automaton.widths[marks] + 1
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    marks = marks[order]
    bounds = np.searchsorted(starts, words.offsets)
    matched_ids = [[]] * len(n_words)
    for doc in np.flatnonzero(np.diff(bounds)).tolist():
        items = automaton.items_of(marks[bounds[doc] : bounds[doc + 1]])
        matched_ids[doc] = sorted(set(item_ids[items]) - {None})

    # Merge overlapping or adjacent matches within a document into one span.
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1] + 1) | (
        doc_index[starts[1:]] != doc_index[ends[:-1]]
    )
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    word_base = words.offsets[doc_index[starts]]
    byte_base = words.text_starts[doc_index[starts]]
    word_offsets = [starts - word_base, ends + 1 - word_base]
    byte_offsets = [words.starts[starts] - byte_base, words.ends[ends] - byte_base]
    spans = pa.StructArray.from_arrays(word_offsets + byte_offsets, _SPAN_FIELDS)
    return {
        "n_words": n_words,
        "longest_match": longest,
        "spans": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.offsets), spans
        ),
        "item_ids": pa.array(matched_ids, pa.list_(pa.string())),
    }


def _merge_findings(findings: DataFrame, extra_findings: DataFrame) -> DataFrame:
    """Merge the findings from the remaining blocks into those from the first block."""
    extra_by_row = extra_findings.groupBy("row").agg(
        F.max("longest_match").alias("other_match"),
        F.flatten(F.collect_set("spans")).alias("other_spans"),
        F.flatten(F.collect_set("item_ids")).alias("other_ids"),
    )
    item_ids = F.array_union("item_ids", F.coalesce("other_ids", F.array()))
    return findings.join(extra_by_row, "row", "left").select(
        "row",
        "n_words",
        F.greatest("longest_match", "other_match").alias("longest_match"),
        _merge_spans(F.concat("spans", F.coalesce("other_spans", F.array()))).alias(
            "spans"
        ),
        F.sort_array(item_ids).alias("item_ids"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def sort_endpoints(word: str, byte: str) -> Column:
        endpoints = F.transform(
            spans, lambda s: F.struct(s[word].alias("word"), s[byte].alias("byte"))
        )
        return F.sort_array(endpoints)

    def make_span(start: Column, end: Column) -> Column:
        values = start["word"], end["word"], start["byte"], end["byte"]
        return F.struct(
            *(value.alias(name) for value, name in zip(values, _SPAN_FIELDS))
        )

    def merge(starts: Column, ends: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = F.get(starts, index)["word"] > F.get(ends, index - 1)["word"]
            return F.coalesce(has_gap, F.lit(True))

        span_starts = F.filter(starts, lambda _, i: has_gap_before(i))
        return F.zip_with(
            span_starts, F.filter(ends, lambda _, i: has_gap_before(i + 1)), make_span
        )

    return bind(
        sort_endpoints("first_word", "start"),
        lambda starts: bind(
            sort_endpoints("end_word", "end"), lambda ends: merge(starts, ends)
        ),
    )
