"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an address is ineffective if it can be inferred from a rare name next to it. Each distinct
identifier is therefore treated as a protected entity. A term's disclosure risk is estimated from
the corpus as its pointwise mutual information with the entity, divided by the entity's information
content. A term above the threshold is generalised to a prefix, or redacted if the prefix also
exceeds the threshold.

A term and an entity co-occur if they appear in the same document, at any distance. Pairs are only
pruned when this provably does not affect the result; see ``disclosure``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widelogit.llm.disclosure import (
    DisclosureLimit,
    find_entity_rows,
    find_disclosing_occurrences,
)
from widelogit.llm.expressions import bind, text_or_empty
from widelogit.llm.identifiers import (
    PATTERNS,
    find_identifiers,
    locate_matches,
    extract_matches,
)
from widelogit.llm.rows import row_key
from widelogit.plans.lookup import broadcast_row_limit, prepare_join_side, lookup_join
from widelogit.storage.scratch import materialize

TERM = "term"
# Span kinds, in tie-breaking order for spans with the same start offset.
KINDS = [*PATTERNS, TERM]
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
GENERALISED_CHARS = 3
REMOVED = "[REMOVED]"
# Page size, in code points, used to split a text for span replacement.
PAGE_CHARS = 1024


def sanitize(
    documents: DataFrame, max_disclosure: float = 0.9, min_documents: int = 2
) -> DataFrame:
    """Return ``doc_id``, the PII ``spans`` and the ``sanitized`` text for each input row.

    A span has ``start`` and ``end`` offsets in code points, a ``kind`` and a ``replacement``. Every
    occurrence of a term in a document becomes a span if the term discloses more than
    ``max_disclosure`` of an identifier in that document and co-occurs with it in at least
    ``min_documents`` rows. Texts without identifiers are never modified.

    Null texts are treated as empty, and long texts are processed without truncation. Rows with
    null or duplicate IDs are processed normally, and each duplicate row counts towards the
    statistics. Empty input produces an empty result.
    """
    if not 0 <= max_disclosure <= 1:
        raise ValueError("max_disclosure is a share, from 0 to 1")
    text = text_or_empty()
    texts = documents.select(row_key(text), text.alias("text"))
    pii_texts = materialize(find_identifiers(texts))
    mentions = materialize(locate_matches(pii_texts, F.col("found")))
    limit = DisclosureLimit(max_disclosure, min_documents, texts.count())
    disclosing_forms = _find_disclosing_forms(texts, pii_texts, mentions, limit)

    identifier_spans = mentions.withColumn(
        "replacement", F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    )
    term_spans = _find_term_spans(pii_texts, disclosing_forms)
    columns = ["row", "start", "end", "kind", "replacement"]
    spans = _group_spans_by_document(
        identifier_spans.select(columns).unionByName(term_spans.select(columns))
    )
    ordered_spans = F.coalesce("ordered", F.array())
    return texts.join(prepare_join_side(spans), "row", "left").select(
        "row.doc_id",
        F.transform(
            ordered_spans, lambda span: span.dropFields("order", "covered")
        ).alias("spans"),
        _replace_spans(F.col("text"), ordered_spans).alias("sanitized"),
    )


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, GENERALISED_CHARS), F.lit("*"))


def _normalize_term(term: Column) -> Column:
    """Return the case-insensitive hash used to count a term or generalisation."""
    return F.xxhash64(F.lower(term))


def _extract_forms(text: Column) -> Column:
    """Explode a text into one ``form`` per distinct term or generalisation, both scored alike."""
    forms = bind(
        F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)),
        lambda terms: F.transform(
            F.concat(terms, F.transform(terms, _generalise_term)), _normalize_term
        ),
    )
    return F.explode(F.array_distinct(forms)).alias("form")


def _normalize_entity() -> Column:
    """Hash an identifier into an ``entity`` key, ignoring case and insignificant punctuation."""
    is_number = F.col("kind").isin("card", "phone")
    normalized = F.when(is_number, F.regexp_replace("value", "[^0-9]", "")).otherwise(
        F.lower("value")
    )
    return F.xxhash64("kind", normalized).alias("entity")


def _find_disclosing_forms(
    texts: DataFrame, pii_texts: DataFrame, mentions: DataFrame, limit: DisclosureLimit
) -> DataFrame:
    """Find ``(row, form)`` pairs that exceed the disclosure limit for an entity in that row."""
    entity_rows = find_entity_rows(
        mentions.select("row", "rows", _normalize_entity()), limit
    )
    entity_texts = pii_texts.join(
        prepare_join_side(entity_rows.select("row").distinct()), "row", "left_semi"
    )
    forms = entity_texts.select("row", _extract_forms(F.col("text")))
    # Upper bound: assume all of a form's co-occurrences are with the same, rarest possible entity.
    can_disclose = limit.exceeded(F.col("with_any"), F.lit(max(limit.min_documents, 1)))
    candidates = materialize(
        _count_forms(texts, forms, limit.min_documents).filter(can_disclose)
    )
    return find_disclosing_occurrences(
        lookup_join(forms, candidates, key="form").distinct(), entity_rows, limit
    )


def _count_forms(texts: DataFrame, forms: DataFrame, min_documents: int) -> DataFrame:
    """Count each ``form`` in ``forms`` (``with_any``) and across all texts (``with_form``)."""
    form_counts = forms.groupBy("form").agg(F.count("*").alias("with_any"))
    form_counts = materialize(form_counts.filter(F.col("with_any") >= min_documents))
    occurrences = texts.select(_extract_forms(F.col("text")))
    if form_counts.count() <= broadcast_row_limit(texts.sparkSession, 1):
        # Prefilter to avoid shuffling counts that the join below would discard.
        occurrences = occurrences.join(F.broadcast(form_counts), "form", "left_semi")
    return (
        occurrences.groupBy("form")
        .agg(F.count("*").alias("with_form"))
        .join(form_counts, "form")
    )


def _find_term_spans(texts: DataFrame, disclosing_forms: DataFrame) -> DataFrame:
    """Return a span for each term occurrence whose ``(row, form)`` is in ``disclosing_forms``."""
    texts = texts.join(
        prepare_join_side(disclosing_forms.select("row").distinct()), "row", "left_semi"
    )
    # Deduplication partitions the texts by row, so locating their terms needs no further shuffle.
    texts = texts.select("row", "text").dropDuplicates(["row"])
    terms = locate_matches(
        texts, extract_matches(F.col("text"), TERM, F.lit(TERM_PATTERN))
    )
    disclosing_forms = prepare_join_side(disclosing_forms)
    generalised = _generalise_term(F.col("value"))
    return (
        terms.withColumn("form", _normalize_term(F.col("value")))
        .join(disclosing_forms, ["row", "form"], "left_semi")
        .withColumn("form", _normalize_term(generalised))
        .join(
            disclosing_forms.withColumn("removal", F.lit(REMOVED)),
            ["row", "form"],
            "left",
        )
        .withColumn("replacement", F.coalesce("removal", generalised))
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans in order. ``covered`` is the maximum end of preceding spans."""
    span_window = Window.partitionBy("row").orderBy("start", "order")
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    # A term may overlap an identifier, and its visible prefix must not leak any of that identifier.
    prefix_end = F.least("end", F.col("start") + GENERALISED_CHARS)
    overlaps = (F.col("start") < F.col("covered")) | (
        F.lead("start").over(span_window) < prefix_end
    )
    redaction = F.when((F.col("kind") == TERM) & overlaps, REMOVED)
    span = F.struct("start", "order", "end", "kind", "replacement", "covered")
    return (
        spans.withColumn("order", F.array_position(F.lit(KINDS), F.col("kind")))
        .withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .withColumn("replacement", F.coalesce(redaction, "replacement"))
        .filter((F.col("kind") != TERM) | (F.col("end") > F.col("covered")))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("ordered"))
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Return the text with its spans replaced.

    Spark locates a code point by scanning from the start of the string. Splitting the text into
    fixed-size pages first avoids quadratic time on inputs such as a long list of addresses.
    """

    def slice_pages(pages: Column, start: Column, end: Column) -> Column:
        first_page, last_page = (
            (offset / PAGE_CHARS).cast("int") for offset in (start, end)
        )
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return F.substring(page_text, start % PAGE_CHARS + 1, end - start)

    def render_segment(pages: Column, span: Column) -> Column:
        preceding_text = slice_pages(
            pages, span["covered"], F.greatest(span["start"], span["covered"])
        )
        return F.when(
            span["end"] > span["covered"], F.concat(preceding_text, span["replacement"])
        )

    segments = bind(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0),
        lambda pages: F.transform(spans, lambda span: render_segment(pages, span)),
    )
    suffix = F.substr(text, F.array_max(spans["end"]) + 1)
    return F.when(
        F.size(spans) > 0, F.concat(F.array_join(segments, ""), suffix)
    ).otherwise(text)
