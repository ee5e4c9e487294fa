"""Tests for byte-level BPE, using tiktoken as the reference."""

import base64
import hashlib
import itertools
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from widelogit.llm import bpe, word_windows
from widelogit.llm.queries.assembly import bpe_round_trip


def load_tiktoken_encoder(path):
    lines = path.read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def packed_ids():
    return load_tiktoken_encoder(bpe.resolve_vocabulary_path())


@pytest.fixture(scope="module")
def codec():
    with duckdb.connect(config={"threads": 1}) as conn:
        yield bpe.Codec(conn, *bpe.read_vocabulary())


def assert_matches_tiktoken(codec, packed_ids, texts):
    ids = codec.encode(pa.array(["unused", *texts], pa.string())[1:])
    assert ids.to_pylist() == [packed_ids(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [*"   \n\t\r\x1c\x85\xa0\u2003\u3000'!1²aasé中\u0301", "'ll", "the"]
            )
        ).map("".join)
    )
)
def test_whitespace_and_contractions_match_tiktoken(codec, packed_ids, texts):
    assert_matches_tiktoken(codec, packed_ids, texts)


def test_assigned_unicode_characters_match_tiktoken(codec, packed_ids):
    characters = [
        c for c in map(chr, range(0x20000)) if c.isprintable() or c < "\u3001"
    ]
    texts = [
        "a" + "s ".join(characters[i : i + 500]) for i in range(0, len(characters), 500)
    ]
    assert_matches_tiktoken(codec, packed_ids, texts)


def test_long_words_match_tiktoken_in_single_or_multiple_windows(codec, packed_ids):
    limit = word_windows.WINDOW_BYTES
    letters = generate_text(0, 15_000).replace(" ", "")
    long_words = (
        letters,
        "a" * 9999,
        " " * 9999,
        "x" + "abc" * 3333,
        "=" * 300 + "-" * 700,
    )
    texts = [
        word[:length]
        for word in long_words
        for length in (limit, limit + 1, 1025, 9999)
    ]
    assert_matches_tiktoken(codec, packed_ids, [*texts, letters])


@pytest.mark.parametrize("seed", range(4))
def test_windowed_encoding_is_exact_for_random_merge_ranks(tmp_path, monkeypatch, seed):
    monkeypatch.setattr(word_windows, "WINDOW_BYTES", 6)
    monkeypatch.setattr(word_windows, "OVERLAP_BYTES", 2)
    rng = random.Random(seed)
    merged = [
        bytes(t)
        for length in range(2, 6)
        for t in itertools.product(b"ab", repeat=length)
    ]
    tokens = [*(bytes([byte]) for byte in range(256)), *rng.sample(merged, 40)]
    lines = (
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    texts = ["".join(rng.choices("ab", k=length)) for length in range(1, 80)]
    with duckdb.connect(config={"threads": 1}) as conn:
        codec = bpe.Codec(conn, *bpe.read_vocabulary(f"{tmp_path}/ranks"))
        assert_matches_tiktoken(codec, load_tiktoken_encoder(tmp_path / "ranks"), texts)


def test_encodes_texts_across_multiple_query_batches(codec, packed_ids, monkeypatch):
    monkeypatch.setattr(bpe, "QUERY_ROWS", 64)
    assert_matches_tiktoken(
        codec, packed_ids, ["", generate_text(0, 200), "", "", *["a"] * 130, ""]
    )


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="4294967295"):
        codec.decode(pa.array([b"\0\0\0\0\xff\xff\xff\xff"]))


def test_edge_case_rows_round_trip(spark, packed_ids):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "<|endoftext|>")]
    rows += [(9, "a"), (9, "a"), (9, generate_text(0, 200_000))]
    encoded_df = bpe.encode(make_documents_df(spark, rows))
    assert_rows_equal(
        encoded_df, [(i, len(packed_ids(t)) // 4, packed_ids(t)) for i, t in rows]
    )
    assert_rows_equal(
        bpe.decode(encoded_df), [(i, (text or "").encode()) for i, text in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(bpe.round_trip(make_documents_df(spark, [])), [])


def test_query_returns_digests_of_token_ids_and_decoded_bytes(
    spark, data_dir, packed_ids
):
    expected = []
    for row in plain.read_rows(data_dir, "documents"):
        payloads = packed_ids(row["text"]), (row["text"] or "").encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(payloads[0]) // 4, *digests))
    assert_rows_equal(bpe_round_trip(spark, data_dir), expected)
