"""BPE-encode very long words in overlapping windows, exactly matching whole-word encoding.

Applying one merge per pass is quadratic in word length, but windows are short and can be encoded
in one batch. A token sequence is the BPE encoding of its bytes if and only if the same holds for
every adjacent pair, since the first merge across any boundary would also occur in that pair alone.
Two encodings can therefore be spliced wherever they have the same token at the same byte offset.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

WINDOW_BYTES = 128
OVERLAP_BYTES = 32


def contract_in_windows(
    words: Sequence[bytes],
    encode_batch: Callable[[list[bytes]], list[list[int]]],
    token_lengths: Sequence[int],
) -> list[list[int]]:
    """Tokenize each word by encoding its windows with ``encode_batch`` and splicing the results."""
    cache: dict[bytes, list[int]] = {}
    encodings: list[list[int]] = [[] for _ in words]
    active_splicers = [
        _splice_windows(word, tokens, cache, token_lengths)
        for word, tokens in zip(words, encodings)
    ]
    pending_windows = list(
        {word[start:stop] for word in words for start, stop in _window_bounds(word)}
    )
    while active_splicers:
        cache.update(zip(pending_windows, encode_batch(pending_windows)))
        requests = {
            splicer: window
            for splicer in active_splicers
            if (window := next(splicer, None))
        }
        active_splicers, pending_windows = list(requests), list(set(requests.values()))
    return encodings


def _window_bounds(word: bytes) -> Iterator[tuple[int, int]]:
    starts = range(0, max(len(word) - OVERLAP_BYTES, 1), WINDOW_BYTES - OVERLAP_BYTES)
    return ((start, start + WINDOW_BYTES) for start in starts)


def _splice_windows(
    word: bytes,
    tokens: list[int],
    cache: dict[bytes, list[int]],
    token_lengths: Sequence[int],
) -> Iterator[bytes]:
    """Fill ``tokens`` window by window, yielding uncached windows for the caller to add to ``cache``.

    A window may share no token with the encoding so far, for example when it is misaligned within
    a run of one character. It is then retried from exponentially earlier token boundaries.
    """
    offsets: list[int] = []
    for start, stop in _window_bounds(word):
        lookback = 1
        while True:
            if (window := word[start:stop]) not in cache:
                yield window
            window_tokens = cache[window]
            window_offsets = list(
                accumulate(
                    (token_lengths[token] for token in window_tokens[:-1]),
                    initial=start,
                )
            )
            overlap = range(bisect_left(offsets, start), len(offsets))
            lookup = {(offsets[index], tokens[index]): index for index in overlap}
            splice_points = (
                (lookup[key], i)
                for i, key in enumerate(zip(window_offsets, window_tokens))
                if key in lookup
            )
            if splice_point := next(splice_points, None) if start else (0, 0):
                num_kept, num_skipped = splice_point
                offsets[num_kept:], tokens[num_kept:] = (
                    window_offsets[num_skipped:],
                    window_tokens[num_skipped:],
                )
                break
            lookback *= 2
            start = offsets[max(len(offsets) - lookback, 0)]
