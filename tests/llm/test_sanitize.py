"""Test PII redaction against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from tests import plain
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    uses_python_worker,
)
from widelogit.llm import disclosure
from widelogit.llm.queries.cleaning import personal_data
from widelogit.llm.sanitize import sanitize

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FILLER = " ".join(["and so on"] * 40)


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * d, 10)) for d in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected_identifier_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_detects_identifiers_in_random_and_edge_case_texts(spark, as_if_huge):
    rng = random.Random(0)
    fragments = [
        *"  ..--@+_1\né\U0001f600",
        "ab",
        "255",
        "256",
        "007",
        "a@b.example",
        "10.0.0.1",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "000000000000",
        "+1 (555) 010-0199",
        "99999999999",
    ]
    texts = [
        "".join(rng.choices(fragments, k=30)) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    result = sanitize(make_documents_df(spark, rows))
    assert not uses_python_worker(result)
    actual = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if s.kind != "term"])
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((i, expected_identifier_spans(t)) for i, t in rows), key=repr
    )


def test_long_character_runs_do_not_overflow_or_hang(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "x@" + "y." * 100_000 + "z"]
    rows = [(i, f"{run}, ann@mail.example") for i, run in enumerate(runs)]
    expected = [(i, f"{run}, [EMAIL]") for i, run in enumerate([*runs[:3], "[EMAIL]"])]
    assert_rows_equal(sanitize(make_documents_df(spark, rows)).drop("spans"), expected)


def test_terms_that_disclose_identifiers_are_generalised_or_removed(spark):
    changes = {
        "write to Zyxwort Balakin at z@mail.example": "write to [REMOVED] Bal* at [EMAIL]",
        "Z@mail.example is zyxwort balakin ba ba ba ba ba ba ba, or ZYXWORT, not zyxworts": (
            "[EMAIL] is [REMOVED] bal* ba ba ba ba ba ba ba, or [REMOVED], not zyxworts"
        ),
        # Co-occurrence in a single document does not establish an association.
        "call Quorn on +1 (555) 010-0199": "call Quorn on [PHONE]",
        # A card number inside a phone number.
        "+0000 0000 0000 ends": "[PHONE] ends",
    }
    clean_texts = [
        f"write to {generate_text(seed, 5)} balance at noon is all"
        for seed in range(60)
    ]
    expected = changes | dict(zip(clean_texts, clean_texts))
    result = sanitize(make_documents_df(spark, enumerate(expected)))
    assert_rows_equal(result.drop("spans"), enumerate(expected.values()))


def test_identifier_in_every_document_has_no_disclosing_terms(spark):
    rows = [(i, "sent from 10.0.0.1") for i in range(4)]
    expected = [(i, "sent from [IP]") for i in range(4)]
    assert_rows_equal(sanitize(make_documents_df(spark, rows)).drop("spans"), expected)


def test_empty_input(spark):
    assert_rows_equal(sanitize(make_documents_df(spark, [])), [])


def test_query_returns_identifier_counts_and_span_digests(spark, data_dir):
    rows_by_id = {row.doc_id: row for row in personal_data(spark, data_dir).collect()}
    for document in plain.read_rows(data_dir, "documents"):
        spans, row = expected_identifier_spans(document["text"]), rows_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            s for s in row.spans.split(",") if s and not s.startswith("term")
        ] == serialized_spans
        assert serialized_spans or not row.spans
    assert not rows_by_id


def test_redacts_long_address_list_across_page_boundaries(spark):
    # Synthetic addresses, separated by runs of multibyte text both shorter and longer than a page.
    gaps = [
        "é\U0001f600\n" * (1500 if i % 1000 == 0 else i % 7 + 1) for i in range(20_000)
    ]
    text = "".join(f"{gap}user{i}@example.org" for i, gap in enumerate(gaps))
    result = sanitize(
        make_documents_df(spark, [(1, text + " end"), (2, text)]), min_documents=3
    )
    masked = "[EMAIL]".join([*gaps, ""])
    assert dict(result.select("doc_id", "sanitized").collect()) == {
        1: masked + " end",
        2: masked,
    }


def assert_changes(spark, changes):
    """Check sanitized output in a corpus where ``FILLER`` and a few other words are common."""
    clean_texts = [f"Dear balance, {FILLER} 12/29 or {i}" for i in range(60)]
    expected = changes | dict(zip(clean_texts, clean_texts))
    result = sanitize(make_documents_df(spark, enumerate(expected)))
    assert_rows_equal(result.drop("spans"), enumerate(expected.values()))


def test_redacts_disclosing_terms_at_any_distance_from_identifier(spark):
    # Synthetic names and addresses.
    changes = {
        # The term is never near the address.
        f"Dear Zyxwort, {FILLER} z@a.example": f"Dear [REMOVED], {FILLER} [EMAIL]",
        f"z@a.example {FILLER} Zyxwort": f"[EMAIL] {FILLER} [REMOVED]",
        # The term is near the address in half of the documents.
        "Balakin 10.0.0.1": "Bal* [IP]",
        "10.0.0.1 Balakin": "[IP] Bal*",
        f"Balakin {FILLER} 10.0.0.1": f"Bal* {FILLER} [IP]",
        f"10.0.0.1 {FILLER} Balakin": f"[IP] {FILLER} Bal*",
        # The term is near the address in all but one document.
        **{f"Quorn q@b.example {i}": f"[REMOVED] [EMAIL] {i}" for i in range(9)},
        f"Quorn {FILLER} q@b.example": f"[REMOVED] {FILLER} [EMAIL]",
    }
    assert_changes(spark, changes)


# Synthetic names and numbers. The first address varies by document, so only the second is disclosed.
@pytest.mark.parametrize(
    ("text", "masked"),
    [
        ("Zyxwort Balakin 12/29, 4111 1111 1111 1111", "[REMOVED] Bal* 12/29, [CARD]"),
        ("Zyxwort a{}@x.example b@y.example", "[REMOVED] [EMAIL] [EMAIL]"),
        (f"Zyxwort{' ' * 200}b@y.example", f"[REMOVED]{' ' * 200}[EMAIL]"),
    ],
    ids=["date", "other identifier", "wide gap"],
)
def test_intervening_text_does_not_break_term_identifier_association(
    spark, text, masked
):
    assert_changes(
        spark, {f"{text.format(n)} or {n}": f"{masked} or {n}" for n in range(2)}
    )


def test_generalised_term_does_not_leak_part_of_identifier(spark):
    # Synthetic numbers, concatenated with letters to form terms with common three-character prefixes.
    texts = {"x10.0.0.1": "[REMOVED][IP]", "4111 1111 1111 1111th": "[CARD][REMOVED]"}
    changes = {
        f"{text} or {n}": f"{masked} or {n}"
        for text, masked in texts.items()
        for n in "12"
    }
    common_prefix_texts = [f"x100 1110 or {i}" for i in range(20)]
    assert_changes(spark, changes | dict(zip(common_prefix_texts, common_prefix_texts)))


def expected_term_spans(texts):
    """Return the offsets of each text's disclosing terms by checking every entity-term pair."""
    terms = [list(re.finditer(r"[^\W_]+", text)) for text in texts]
    docs_by_term = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for i, text in enumerate(texts):
        for term in terms[i]:
            docs_by_term[term[0].lower()].add(i)
        for _, start, end in expected_identifier_spans(text):
            docs_by_entity[text[start:end]].add(i)
    spans = [set() for _ in texts]
    for entity_docs, (normalized_term, term_docs) in itertools.product(
        docs_by_entity.values(), docs_by_term.items()
    ):
        shared_docs = entity_docs & term_docs
        if (
            len(shared_docs) >= 2
            and len(shared_docs) / len(term_docs)
            > (len(entity_docs) / len(texts)) ** 0.1
        ):
            for i in shared_docs:
                spans[i] |= {
                    term.span()
                    for term in terms[i]
                    if term[0].lower() == normalized_term
                }
    return [
        sorted(
            s
            for s in doc_spans
            if not any(a <= s[0] < b for _, a, b in expected_identifier_spans(text))
        )
        for text, doc_spans in zip(texts, spans)
    ]


@pytest.mark.parametrize("tile", [1, disclosure.TILE_ENTITIES])
def test_term_spans_with_pruning_match_brute_force(
    spark, as_if_huge, monkeypatch, tile
):
    monkeypatch.setattr(disclosure, "TILE_ENTITIES", tile)
    # Synthetic names and addresses with a long-tailed frequency distribution.
    rng, rows = random.Random(0), []
    for doc_id in range(300):
        words = [f"{rng.choice('nNİ')}ame{int(400 ** rng.random())}" for _ in range(12)]
        words += [f"u{int(60 ** rng.random())}@a.example" for _ in range(doc_id % 4)]
        rows.append(
            (doc_id if doc_id % 10 else None, " ".join(rng.sample(words, len(words))))
        )
    rows += rows[:60]
    expected = expected_term_spans([text for _, text in rows])
    assert sum(map(len, expected)) > 100
    actual = [
        (row.doc_id, [(s.start, s.end) for s in row.spans if s.kind == "term"])
        for row in sanitize(make_documents_df(spark, rows)).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        zip((i for i, _ in rows), expected), key=repr
    )


def test_duplicated_contact_list_avoids_cross_join_of_names_and_addresses(spark):
    # Synthetic names and addresses.
    text = " ".join(f"name{i} user{i}@example.org" for i in range(20_000))
    masked = " ".join(["[REMOVED] [EMAIL]"] * 20_000)
    assert_changes(spark, {text: masked, f"Dear {text}": f"Dear {masked}"})


@pytest.mark.parametrize(
    "layout", ["overlapping halves", "one directory and small pages"]
)
def test_contact_lists_generate_few_candidate_pairs(spark, monkeypatch, layout):
    # Synthetic names and addresses.
    rng = random.Random(0)
    entries = [f"name{i} user{i}@example.org" for i in range(2000)]
    if layout == "overlapping halves":
        texts = [" ".join(rng.sample(entries, 1000)) for _ in range(14)]
    else:
        # Each name also appears on a page without its address, so no two share the same set of rows.
        pages = (f"{entry} name{(i + 1) % 2000}" for i, entry in enumerate(entries))
        texts = [" ".join(entries), *pages]
    original_meetings = disclosure._meetings
    pair_counts = []

    def meetings_spy(occurrences, *args):
        pair_counts.append(occurrences.selectExpr("coalesce(sum(load), 0)").first()[0])
        return original_meetings(occurrences, *args)

    monkeypatch.setattr(disclosure, "_meetings", meetings_spy)
    result = sanitize(make_documents_df(spark, enumerate([*texts, *[FILLER] * 60])))
    name_counts = Counter(
        name for text in texts for name in re.findall(r"name\d+", text)
    )
    unredacted_names = re.findall(
        r"name\d+", result.filter("doc_id = 0").first().sanitized
    )
    assert unredacted_names == [
        name for name in texts[0].split() if name_counts[name] == 1
    ]
    assert pair_counts[0] < 100 * len(entries)
