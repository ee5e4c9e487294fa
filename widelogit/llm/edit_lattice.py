"""Build the lattice of conversation repair edits as layers for the auction solver.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. States track progress
through that pattern, and each row is a layer whose arcs are its possible edits. The solver only
uses a row's *kind*: a two-character code for its role and its fault status.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple, Self

from widelogit.llm.auction import Arc, Layer, contract_layers

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = STATES = range(5)

# The first character of a kind is one of these role initials, or ``OTHER``.
INITIALS, OTHER = "sua", "?"
# The second character of a kind: valid, truncated or unusable.
SOUND, CUT_SHORT, UNUSABLE = "+", "~", "-"
# The kind of the sentinel row that ends a conversation.
CLOSING = "$$"

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# Maximum number of summaries cached per worker, at about 2 KB each.
SUMMARY_CACHE_SIZE = 4096


class Costs(NamedTuple):
    """Edit costs and the penalty for retaining a truncated row. Keeping a valid row is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def checked(self) -> Self:
        """Validate that these costs allow a minimum-cost repair to be found, and return them."""
        if min(self) < 0 or self.insert == 0:
            raise ValueError(
                "costs must not be negative, and an insertion must cost something"
            )
        return self


class Edit(NamedTuple):
    """A one-letter edit code and the ``role`` it assigns, if any."""

    edit: str
    role: str | None = None


@functools.cache
def layers_by_kind(costs: Costs) -> dict[str, Layer]:
    """Build the layer for each row kind, with arcs labelled and sorted by their edits."""
    kinds = [
        role + fault
        for role in INITIALS + OTHER
        for fault in (SOUND, CUT_SHORT, UNUSABLE)
    ]

    def iter_arcs(state: int, kind: str) -> Iterator[Arc]:
        for insertion in _insertion_arcs(state, costs) if state != END else ():
            for edit in _row_edit_arcs(insertion.target, kind, costs):
                yield Arc(
                    edit.target,
                    insertion.cost + edit.cost,
                    insertion.label + edit.label,
                )

    def get_edit_codes(arc: Arc) -> list[str]:
        return [step.edit for step in arc.label]

    return {
        kind: [sorted(iter_arcs(state, kind), key=get_edit_codes) for state in STATES]
        for kind in (*kinds, CLOSING)
    }


def build_layers(kinds: str, costs: Costs) -> list[Layer]:
    """Build the layers for consecutive rows from their concatenated kinds."""
    by_kind = layers_by_kind(costs)
    return [by_kind[kinds[i : i + 2]] for i in range(0, len(kinds), 2)]


@functools.lru_cache(SUMMARY_CACHE_SIZE)
def summary_of(kinds: str, costs: Costs) -> Layer:
    """Reduce consecutive rows to one layer by applying ``contract_layers`` recursively to halves.

    The auction retraces its path after every price increase, so its cost is quadratic in the number
    of layers. Divide and conquer makes it linear, and short sequences recur in every conversation,
    so they cache well.
    """
    middle = len(kinds) // 4 * 2
    if not middle:
        return contract_layers(build_layers(kinds, costs))
    return contract_layers(
        [summary_of(kinds[:middle], costs), summary_of(kinds[middle:], costs)]
    )


def _next_role_and_state(state: int) -> tuple[str, int]:
    """Return the next expected role and the resulting state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _insertion_arcs(state: int, costs: Costs) -> Iterator[Arc]:
    """Yield arcs for zero to two insertions; a third would reach the same state as the first."""
    edits: tuple[Edit, ...] = ()
    for count in range(3):
        yield Arc(state, count * costs.insert, edits)
        role, state = _next_role_and_state(state)
        edits += (Edit(INSERT, role),)


def _row_edit_arcs(state: int, kind: str, costs: Costs) -> Iterator[Arc]:
    if kind == CLOSING:
        if state in (START, AFTER_ASSISTANT):
            yield Arc(END, 0, ())
        return
    role_initial, fault = kind
    yield Arc(state, costs.delete, (Edit(DELETE),))
    if fault != UNUSABLE:
        (role, next_state), penalty = _next_role_and_state(state), costs.truncated * (
            fault == CUT_SHORT
        )
        if role_initial == role[0]:
            yield Arc(next_state, penalty, (Edit(KEEP),))
        else:
            yield Arc(next_state, penalty + costs.rerole, (Edit(REROLE, role),))
        if (state, role_initial) == (START, "s"):
            yield Arc(AFTER_SYSTEM, penalty, (Edit(KEEP),))
