"""Byte-level BPE tokenization with a pretrained vocabulary, run in DuckDB inside each Spark task.

Texts are split into words, and each chunk's distinct words are exploded into (token, position)
rows. A recursive query joins them to the merge table and merges the leftmost lowest-ranked pair in
each word until no mergeable pairs remain. Decoding is an ordered aggregation. No shuffle is needed.
Long words go through the same merge query as overlapping windows; see ``word_windows``.

Each text's token IDs are packed into one binary value of little-endian unsigned 32-bit integers,
the format that training jobs read.
"""

import base64
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widelogit.llm import word_windows
from widelogit.llm.arrays import counts_to_offsets, pack, iter_text_chunks, unpack
from widelogit.llm.batching import (
    coalesce_batches,
    limit_arrow_batch_bytes,
    split_batch,
)
from widelogit.llm.expressions import text_or_empty
from widelogit.llm.rows import doc_id

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per chunk (words are deduplicated within a chunk), and rows per DuckDB query.
CHUNK_BYTES = 4_000_000
QUERY_ROWS = 100_000
# Limits of the bit-packed (rank, position, length) sort key that the merge query uses for pairs.
MAX_RANK = (1 << 21) - 1
MAX_TOKEN_BYTES = (1 << 11) - 1

# Use one thread per task, disable spilling, and return freed memory to the executor immediately.
DATABASE_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    "allocator_flush_threshold": "1MB",
    "allocator_bulk_deallocation_flush_threshold": "1MB",
}

# Each row holds a token covering bytes [start, stop) of a word, plus the next token. Merging a
# pair drops its left row, writes the merged token to its right row and updates the preceding row's
# next_token. The pair with the minimum packed (rank, start, length) key is merged first.
BPE_MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, next_token, done) AS (
    SELECT word, start, start + 1, token, next_token, false FROM symbols
    UNION ALL
    SELECT word,
           CASE WHEN start = pair_middle THEN pair_start ELSE start END,
           stop,
           CASE WHEN start = pair_middle THEN merged ELSE token END,
           CASE WHEN stop = pair_start THEN merged ELSE next_token END,
           merged IS NULL
    FROM (FROM tokens WHERE NOT done)
    LEFT JOIN (
        SELECT word,
               (best >> 42)::INT AS merged,
               (best >> 11 & 2147483647)::INT AS pair_start,
               pair_start + (best & 2047)::INT AS pair_middle
        FROM (
            SELECT word, min((rank << 42) + (start::BIGINT << 11) + (stop - start)) AS best
            FROM tokens JOIN merges ON token = left_token AND next_token = right_token
            WHERE NOT done
            GROUP BY word
        )
    ) USING (word)
    WHERE start IS DISTINCT FROM pair_start
)
SELECT word, token FROM tokens WHERE done ORDER BY word, start
"""

# As in tiktoken, a word in the vocabulary maps directly to its token, even if no merges produce it.
WHOLE_WORD_LOOKUP_SQL = """
SELECT coalesce(token, -1) FROM words LEFT JOIN spellings USING (content) ORDER BY word
"""

# Spellings are Latin-1 (one character per byte), since DuckDB aggregates strings but not binaries.
DECODE_TOKENS_SQL = """
SELECT coalesce(string_agg(spelling, '' ORDER BY position), '')
FROM ids JOIN spellings USING (token)
"""

_TOKEN_LIST_TYPE = pa.list_(pa.int32())


def encode(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and ``ids``.

    The output matches tiktoken's encoding of ordinary text. Null or empty text yields no tokens,
    and texts and words may be any length. Rows are processed independently, so document IDs may be
    null or duplicated. Empty input returns no rows.

    ``ranks_path`` is a local ``.tiktoken`` file, needed only on the driver. It defaults to the
    multilingual vocabulary in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    return _with_token_count(
        _map_with_codec(
            documents,
            _valid_utf8_text(),
            ranks_path,
            lambda codec, texts: [codec.encode(texts)],
            "ids",
        )
    )


def decode(encoded_df: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``decoded`` bytes. Null ``ids`` decode as empty; unknown IDs raise."""
    ids = F.coalesce("ids", F.lit(b""))
    return _map_with_codec(
        encoded_df, ids, ranks_path, lambda codec, ids: [codec.decode(ids)], "decoded"
    )


def round_trip(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode in a single pass, returning the ``encode`` columns plus ``decoded``."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    return _with_token_count(
        _map_with_codec(
            documents,
            _valid_utf8_text(),
            ranks_path,
            encode_and_decode,
            "ids",
            "decoded",
        )
    )


def resolve_vocabulary_path(path: str | None = None) -> Path:
    """Return ``path`` if given, otherwise the default rank file in ``TOKENIZER_DIR``."""
    return Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def read_vocabulary(path: str | None = None) -> tuple[pa.Table, pa.Table]:
    """Read a rank file into a token lookup table and a table of all valid pair merges."""
    path = resolve_vocabulary_path(path)
    lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
    ranks = {
        base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines
    }
    if not all(chr(byte) in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    if max(ranks.values()) > MAX_RANK or max(map(len, ranks)) > MAX_TOKEN_BYTES:
        raise ValueError(
            f"{path} exceeds rank {MAX_RANK} or {MAX_TOKEN_BYTES} bytes in a token"
        )
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    left, right, rank = np.array(merges, np.int32).reshape(-1, 3).T
    tokens = pa.array(ranks.values(), pa.int32())
    contents = [t.encode("latin-1") for t in ranks]
    return (
        pa.table({"token": tokens, "spelling": list(ranks), "content": contents}),
        pa.table(
            {"left_token": left, "right_token": right, "rank": rank.astype(np.int64)}
        ),
    )


class Codec:
    """BPE encoder and decoder backed by a task-local, in-memory DuckDB database."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, spellings: pa.Table, merges: pa.Table
    ):
        self._database = database
        for name, table in (("spellings", spellings), ("merges", merges)):
            database.register("given", table)
            database.execute(f"CREATE TABLE {name} AS FROM given")
        tokens = spellings["token"].to_numpy()
        content, offsets = unpack(spellings["content"].combine_chunks())
        is_byte = np.diff(offsets) == 1
        self._byte_tokens = tokens[is_byte][np.argsort(content[offsets[:-1][is_byte]])]
        # The last element is a sentinel for all out-of-range token IDs.
        self._lengths = np.full(tokens.max() + 2, -1)
        self._lengths[tokens] = np.diff(offsets)
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as packed token IDs."""
        phrases, phrase_offsets = _split_phrases(texts)
        unique_phrases = phrases.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        phrase_words = pa.array(
            map(self._split, unique_phrases),
            pa.list_(pa.binary()),
            size=len(unique_phrases),
        )
        words = phrase_words.flatten().dictionary_encode()
        word_tokens = self._merge(words.dictionary).take(words.indices)
        phrase_tokens = pa.ListArray.from_arrays(
            word_tokens.offsets.take(phrase_words.offsets), word_tokens.values
        )
        ordered_tokens = phrase_tokens.take(phrases.indices)
        return pack(
            ordered_tokens.values.to_numpy(),
            ordered_tokens.offsets.to_numpy()[phrase_offsets],
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode non-null packed token IDs to bytes."""
        ids, offsets = unpack(packed_ids, "<u4")
        decoded = bytearray()
        byte_offsets = np.zeros_like(offsets)
        for start in range(0, len(ids), QUERY_ROWS):
            tokens = ids[start : start + QUERY_ROWS]
            lengths = self._lengths.take(tokens, mode="clip")
            if lengths.min() < 0:
                raise ValueError(
                    f"id {tokens[lengths.argmin()]} is not in the vocabulary"
                )
            in_batch = (offsets > start) & (offsets <= start + len(tokens))
            byte_offsets[in_batch] = (
                len(decoded) + counts_to_offsets(lengths)[offsets[in_batch] - start]
            )
            positions = np.arange(len(tokens), dtype=np.int32)
            rows = pa.table({"position": positions, "token": tokens.view(np.int32)})
            decoded += (
                self._query(DECODE_TOKENS_SQL, "ids", rows)[0][0]
                .as_py()
                .encode("latin-1")
            )
        return pack(np.frombuffer(decoded, np.uint8), byte_offsets)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word."""

        def merge_windows(windows: list[bytes]) -> list[list[int]]:
            return self._contract(pa.array(windows, pa.binary())).to_pylist()

        indexed_words = pa.table({"word": np.arange(len(words)), "content": words})
        whole_word_ids = self._query(WHOLE_WORD_LOOKUP_SQL, "words", indexed_words)[
            0
        ].to_numpy()
        is_long = pc.binary_length(words).to_numpy() > word_windows.WINDOW_BYTES
        masks = (
            whole_word_ids >= 0,
            (whole_word_ids < 0) & ~is_long,
            (whole_word_ids < 0) & is_long,
        )
        known_words, short_words, long_words = indices = list(
            map(np.flatnonzero, masks)
        )
        long_words = words.take(long_words).to_pylist()
        lengths = memoryview(self._lengths)
        parts = [
            pa.ListArray.from_arrays(
                np.arange(len(known_words) + 1), whole_word_ids[known_words]
            ),
            self._contract(words.take(short_words)),
            pa.array(
                word_windows.contract_in_windows(long_words, merge_windows, lengths),
                _TOKEN_LIST_TYPE,
            ),
        ]
        return pa.concat_arrays(parts).take(np.argsort(np.concatenate(indices)))

    def _contract(self, words: pa.Array) -> pa.ListArray:
        token_chunks = [
            self._contract_some(words[chunk])
            for chunk in iter_text_chunks(words, QUERY_ROWS)
        ]
        return pa.chunked_array(token_chunks, _TOKEN_LIST_TYPE).combine_chunks()

    def _contract_some(self, words: pa.Array) -> pa.ListArray:
        content, offsets = unpack(words)
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        start = (np.arange(len(content)) - offsets[word]).astype(np.int32)
        token = self._byte_tokens[content]
        next_token = np.roll(token, -1)
        next_token[offsets[1:] - 1] = -1
        symbols = pa.table(
            {"word": word, "start": start, "token": token, "next_token": next_token}
        )
        merged = self._query(BPE_MERGE_SQL, "symbols", symbols)
        counts = np.bincount(merged["word"].to_numpy())
        return pa.ListArray.from_arrays(
            counts_to_offsets(counts), merged["token"].combine_chunks()
        )

    def _query(self, statement: str, name: str, rows: pa.Table) -> pa.Table:
        self._database.register(name, rows)
        return self._database.sql(statement).to_arrow_table()


def _split_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into phrases, returning them dictionary-encoded with each text's start offset.

    Splits occur before spaces followed by non-whitespace. ``SPLIT_PATTERN`` always starts a word
    there, so it only needs to run once per distinct phrase.
    """
    content, offsets = unpack(texts)
    spaces = np.flatnonzero(content[:-1] == ord(" "))
    next_bytes = content[spaces + 1]
    # Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
    is_non_whitespace = (next_bytes > ord(" ")) & ~np.isin(
        next_bytes, (0xC2, 0xE1, 0xE2, 0xE3)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[spaces[is_non_whitespace]] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(content, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    n_tokens = F.shiftright(F.length("ids"), 2).cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, *encoded_df.columns[1:])


def _map_with_codec(
    rows: DataFrame,
    value: Column,
    ranks_path: str | None,
    transform: Callable[[Codec, pa.Array], list[pa.Array]],
    *output_columns: str,
) -> DataFrame:
    """Apply ``transform`` to chunks of a column, returning ``doc_id`` and binary output columns."""
    limit_arrow_batch_bytes(rows.sparkSession)
    vocabulary = rows.sparkSession.sparkContext.broadcast(read_vocabulary(ranks_path))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with duckdb.connect(config=DATABASE_SETTINGS) as database:
            codec = None
            for chunk in coalesce_batches(batches, CHUNK_BYTES):
                codec = codec or Codec(database, *vocabulary.value)
                doc_ids, values = chunk.columns
                yield from split_batch(
                    pa.record_batch(
                        [doc_ids, *transform(codec, values)],
                        ["doc_id", *output_columns],
                    )
                )
                pa.default_memory_pool().release_unused()

    schema = ", ".join(["doc_id long", *(f"{name} binary" for name in output_columns)])
    return rows.select(doc_id(), value.alias("value")).mapInArrow(
        process_partition, schema
    )
