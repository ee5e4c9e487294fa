"""A generalised suffix automaton over words (Blumer et al., 1987), stored in flat arrays.

It recognizes every word n-gram in the indexed items. Streaming a text through it gives the length
of the longest match ending at each word. *Marks* identify the n-grams to report, called windows,
and record which items contain each one.

For ``n`` words there are at most ``2n`` states, ``3n`` transitions and ``n`` marks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from widelogit.llm.arrays import counts_to_offsets, concat_ranges
from widelogit.llm.shingles import find_sorted

ROOT = 0
# Sentinel for an out-of-vocabulary word or a missing state or mark.
NONE = -1
# Words per lane. The input is split into lanes that advance together in each vectorized step.
LANE_WORDS = 64


class SuffixAutomaton(NamedTuple):
    """A suffix automaton over a set of items. A word's *token* is its index in ``vocabulary``."""

    # Sorted hashes of the words in the indexed items.
    vocabulary: np.ndarray
    # Per transition, sorted by key: the key ``state * len(vocabulary) + token`` and target state.
    arcs: np.ndarray
    targets: np.ndarray
    # Per state: longest n-gram length, suffix link, and the widest mark on it or on a suffix of it.
    lengths: np.ndarray
    links: np.ndarray
    first_marks: np.ndarray
    # Per mark: width in words, the next shorter mark that is its suffix, and items containing it.
    widths: np.ndarray
    next_marks: np.ndarray
    owner_offsets: np.ndarray
    owners: np.ndarray

    @classmethod
    def build(
        cls, hashes: np.ndarray, offsets: np.ndarray, widths: Sequence[int]
    ) -> "SuffixAutomaton":
        """Index each item ``hashes[offsets[i]:offsets[i + 1]]`` with window width ``widths[i]``."""
        vocabulary, tokens = np.unique(hashes, return_inverse=True)
        items = [item.tolist() for item in np.split(tokens, offsets[1:-1])]
        builder = _AutomatonBuilder()
        for item in items:
            builder.add(item)
        owners = defaultdict(set)
        for item_index, (item, width) in enumerate(zip(items, widths)):
            for state in builder.windows(item, width):
                owners[width, state].add(item_index)
        marks = sorted(owners)
        first_marks, next_marks = builder.chain(marks)

        n_arcs = list(map(len, builder.arcs))
        arcs = np.repeat(np.arange(len(n_arcs)) * len(vocabulary), n_arcs)
        arcs += np.fromiter(
            (token for outgoing in builder.arcs for token in outgoing), np.int64
        )
        targets = np.fromiter(
            (state for outgoing in builder.arcs for state in outgoing.values()),
            np.int32,
        )
        order = np.argsort(arcs)
        tables = [
            *(builder.lengths, builder.links, first_marks),
            *([width for width, _ in marks], next_marks),
            counts_to_offsets([len(owners[mark]) for mark in marks]),
            [item_index for mark in marks for item_index in owners[mark]],
        ]
        int32_tables = (np.array(table, np.int32) for table in tables)
        return cls(vocabulary, arcs[order], targets[order], *int32_tables)

    def match(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each word in a batch of texts.

        Each lane starts at the root, so it misses matches that begin earlier. To recover them, the
        previous lane continues past the boundary for as long as its own match is longer.
        """
        tokens = np.full(len(hashes), NONE)
        known_positions, known_tokens = find_sorted(self.vocabulary, hashes)
        tokens[known_positions] = known_tokens
        # Insert an out-of-vocabulary separator so matches cannot cross text boundaries.
        tokens = np.insert(tokens, offsets[1:], NONE)
        states = np.zeros(len(tokens), np.int64)
        lengths = np.full(len(tokens), -1)

        positions = np.arange(0, len(tokens), LANE_WORDS)
        state = np.full(len(positions), ROOT)
        length = np.zeros(len(positions), np.int64)
        while len(positions):
            state, length = self._advance(state, length, tokens[positions])
            is_longer = length > lengths[positions]
            states[positions[is_longer]], lengths[positions[is_longer]] = (
                state[is_longer],
                length[is_longer],
            )
            is_active = is_longer & (positions + 1 < len(tokens))
            positions = positions[is_active] + 1
            state = state[is_active]
            length = length[is_active]
        separators = offsets[1:] + np.arange(len(offsets) - 1)
        return np.delete(states, separators), np.delete(lengths, separators)

    def occurrences(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and mark of each window occurrence in ``match`` output."""
        positions = np.flatnonzero(self.first_marks[states] != NONE)
        marks = self.first_marks[states[positions]]
        ends, matched_marks = [positions[:0]], [marks[:0]]
        while len(positions):
            is_match = self.widths[marks] <= lengths[positions]
            ends.append(positions[is_match])
            matched_marks.append(marks[is_match])
            marks = self.next_marks[marks]
            positions = positions[marks != NONE]
            marks = marks[marks != NONE]
        return np.concatenate(ends), np.concatenate(matched_marks)

    def items_of(self, marks: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the items that contain any of the marked windows."""
        marks = np.unique(marks)
        starts = self.owner_offsets[marks]
        return np.unique(
            self.owners[concat_ranges(starts, self.owner_offsets[marks + 1] - starts)]
        )

    def _advance(
        self, state: np.ndarray, length: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each lane by one token, following suffix links until a transition exists."""
        next_state = np.full_like(state, ROOT)
        next_length = np.zeros_like(length)
        lanes = np.flatnonzero(tokens != NONE)
        state, length = state[lanes], length[lanes]
        # The root has a transition for every token, so no lane falls back beyond it.
        while len(lanes):
            arc_keys = state * len(self.vocabulary) + tokens[lanes]
            arc_indices = np.minimum(
                np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1
            )
            found = self.arcs[arc_indices] == arc_keys
            next_state[lanes[found]] = self.targets[arc_indices[found]]
            next_length[lanes[found]] = length[found] + 1
            lanes = lanes[~found]
            state = self.links[state[~found]].astype(np.int64)
            length = self.lengths[state]
        return next_state, next_length


class _AutomatonBuilder:
    """Builds a suffix automaton incrementally, one word at a time."""

    def __init__(self):
        self.lengths = [0]
        self.links = [NONE]
        self.arcs = [{}]

    def add(self, item: Sequence[int]) -> None:
        last = ROOT
        for token in item:
            if token in self.arcs[last]:
                last = self._solid_target(last, token)
                continue
            state = last
            last = self._new_state(self.lengths[last] + 1, ROOT, {})
            while state != NONE and token not in self.arcs[state]:
                self.arcs[state][token] = last
                state = self.links[state]
            if state != NONE:
                self.links[last] = self._solid_target(state, token)

    def windows(self, item: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state for each window of ``width`` words in a previously added item."""
        state = ROOT
        for n_words, token in enumerate(item, 1):
            state = self.arcs[state][token]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if n_words >= width:
                yield state

    def chain(self, marks: Sequence[tuple[int, int]]) -> tuple[list[int], list[int]]:
        """Link sorted ``(width, state)`` marks; return each state's first and each mark's next."""
        marks_by_state = defaultdict(list)
        for mark, (_, state) in enumerate(marks):
            marks_by_state[state].append(mark)
        first_marks = [NONE] * len(self.lengths)
        next_marks = [NONE] * len(marks)
        for state in np.argsort(self.lengths)[1:].tolist():
            widest_mark = first_marks[self.links[state]]
            for mark in marks_by_state.get(state, ()):
                next_marks[mark], widest_mark = widest_mark, mark
            first_marks[state] = widest_mark
        return first_marks, next_marks

    def _solid_target(self, state: int, token: int) -> int:
        """Return the transition target, cloning it unless its length is ``lengths[state] + 1``."""
        target = self.arcs[state][token]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._new_state(
            self.lengths[state] + 1, self.links[target], dict(self.arcs[target])
        )
        self.links[target] = clone
        while state != NONE and self.arcs[state].get(token) == target:
            self.arcs[state][token] = clone
            state = self.links[state]
        return clone

    def _new_state(self, length: int, link: int, arcs: dict[int, int]) -> int:
        self.lengths.append(length)
        self.links.append(link)
        self.arcs.append(arcs)
        return len(self.lengths) - 1
