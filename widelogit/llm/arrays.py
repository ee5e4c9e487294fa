"""NumPy views of Arrow batches for vectorized text processing inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """A tokenized batch of texts; the words of text ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    # The first eight bytes of each word, as a little-endian integer.
    heads: np.ndarray
    offsets: np.ndarray
    # Byte offsets of word starts, word ends and text starts within a shared buffer.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def iter_chunks(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of segments up to ``max_size`` elements; larger segments are yielded alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of texts totalling at most ``max_bytes``; larger texts are yielded alone."""
    return iter_chunks(counts_to_offsets(pc.binary_length(texts).to_numpy()), max_bytes)


def unpack(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data array and row offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = np.frombuffer(data[offsets[0] : offsets[-1]] if data else b"", dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def pack(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from flat data and row offsets; the inverse of ``unpack``."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * content.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize non-null texts and compute a 64-bit hash of each word.

    ``translation_table`` is applied with ``bytes.translate``, and the result is split into words
    on spaces.
    """
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    content, text_offsets = unpack(pc.binary_join_element_wise(empty, texts, space))
    padded = content.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(padded, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    prefixes = uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix64(prefixes + lengths.view(np.uint64) * GOLDEN_RATIO_64)

    long_words = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, block_counts)
    block_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
    masks = _LOW_BYTE_MASKS.take(lengths[word_idx] - block_offsets, mode="clip")
    blocks = uint64_windows[starts[word_idx] + block_offsets] & masks
    np.add.at(hashes, word_idx, mix64(blocks + mix64(block_offsets.view(np.uint64))))
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        hashes, prefixes, offsets, starts, boundaries[1::2], text_offsets[:-1] + 1
    )
