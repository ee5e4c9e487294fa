"""Tests for the auction algorithm and conversation repair against exhaustive search.

All conversation turns are synthetic.
"""

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.frames import simulate_executor_loss
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.plain_repair import find_min_cost_repair, build_repair_report
from widelogit.llm.auction import Arc, Auction, contract_layers
from widelogit.llm.conversations import ConversationRepair
from widelogit.llm.edit_lattice import (
    CLOSING,
    END,
    START,
    Costs,
    layers_by_kind,
    summary_of,
)

SCHEMA = "conv_id long, turn long, role string, text string"
ARCS = st.lists(
    st.builds(Arc, st.integers(0, 2), st.integers(0, 4), st.none()), max_size=3
)
LATTICES = st.lists(st.lists(ARCS, min_size=3, max_size=3), min_size=1, max_size=5)
KINDS = st.tuples(st.sampled_from("suua?"), st.sampled_from("+++~-"))
COSTS = st.builds(
    Costs, st.integers(0, 4), st.integers(0, 9), st.integers(1, 4), st.integers(0, 4)
)


def enumerate_routes(layers, state):
    """Yield ``(cost, choices, final state)`` for every path starting at ``state``."""
    if not layers:
        yield 0, (), state
    for choice, arc in enumerate(layers[0][state] if layers else ()):
        for cost, choices, final_state in enumerate_routes(layers[1:], arc.target):
            yield arc.cost + cost, (choice, *choices), final_state


@settings(max_examples=300, deadline=None)
@given(LATTICES, st.integers(0, 2))
def test_auction_finds_first_min_cost_route_with_feasible_prices(layers, goal):
    auction = Auction(layers, goal)
    for origin in range(3):
        routes = [
            route[:2] for route in enumerate_routes(layers, origin) if route[2] == goal
        ]
        actual = auction.route(origin)
        assert (actual and (actual.cost, actual.choices)) == min(routes, default=None)
    for layer, (prices, next_prices) in zip(layers, itertools.pairwise(auction.prices)):
        for price, arcs in zip(prices, layer):
            assert all(price <= arc.cost + next_prices[arc.target] for arc in arcs)


@settings(max_examples=300, deadline=None)
@given(st.lists(KINDS, min_size=1), COSTS, st.integers(0, 100))
def test_full_and_split_lattices_find_min_cost_repair(kinds, costs, split_idx):
    faults = [{"+": None, "~": "truncated", "-": "blank"}[fault] for _, fault in kinds]
    kind_to_layer = layers_by_kind(costs)
    layers = [kind_to_layer[kind] for kind in (*map("".join, kinds), CLOSING)]
    route = Auction(layers, END).route(START)
    edit_script = "".join(step.edit for arc in route.arcs for step in arc.label)
    rows = [(0, role, "") for role, _ in kinds]
    assert (route.cost, edit_script) == find_min_cost_repair(rows, faults, costs)[:2]

    split_idx = 1 + split_idx % len(kinds)
    split_route = Auction(
        [contract_layers(layers[:split_idx]), contract_layers(layers[split_idx:])], END
    ).route(START)
    assert (split_route.cost, split_route.arcs[0].target) == (
        route.cost,
        route.arcs[split_idx - 1].target,
    )


@settings(max_examples=100, deadline=None)
@given(
    st.lists(KINDS, min_size=1, max_size=24), st.integers(1, 3), COSTS, st.booleans()
)
def test_recursive_summary_matches_single_pass_contraction(
    kinds, repeats, costs, has_closing
):
    kinds = [*map("".join, kinds * repeats), *[CLOSING] * has_closing]
    expected = contract_layers([layers_by_kind(costs)[kind] for kind in kinds])
    assert summary_of("".join(kinds), costs) == expected


def make_malformed_conversations():
    rng = random.Random(0)
    roles = [*["user", "assistant"] * 5, "system", "agent", "User", "tool", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Again.",
        "Again.",
        "Done!\t\n",
        "Cut. short",
        "Wide。",
        "Sure?\xa0",
    ]

    def make_row(turn):
        text = rng.choice([f"{generate_text(turn, 3)}."] * 14 + texts)
        return rng.choice([turn] * 8 + [turn - 1, None]), rng.choice(roles), text

    conversations = {
        i: [make_row(2 * turn) for turn in range(rng.randint(1, 9))] for i in range(60)
    }
    conversations[None] = [
        (0, "user", generate_text(0, 100_000)),
        *[(1, "assistant", "Same.")] * 30,
    ]
    conversations[-1] = [(None, "system", "Alone.")]
    conversations[-2] = [(turn, "user", None) for turn in range(11)]
    return conversations | {1000: [make_row(turn) for turn in range(200)]}


@pytest.mark.parametrize("piece_rows, plans", [(1000, None), (4, "as_if_huge")])
def test_repair_is_independent_of_chunk_size(spark, request, piece_rows, plans):
    if plans:
        request.getfixturevalue(plans)
    conversations = make_malformed_conversations()
    rows = [
        (conv_id, *row)
        for conv_id, conv_rows in conversations.items()
        for row in conv_rows
    ]
    random.Random(1).shuffle(rows)
    repair = ConversationRepair(
        make_documents_df(spark, rows, SCHEMA), piece_rows=piece_rows
    )
    simulate_executor_loss(spark)

    expected = {
        conv_id: build_repair_report(
            [(turn, role or "", text or "") for turn, role, text in conv_rows]
        )
        for conv_id, conv_rows in conversations.items()
    }
    assert_rows_equal(
        repair.report(),
        [(conv_id, *report) for conv_id, (report, _) in expected.items()],
    )
    assert_rows_equal(
        repair.repaired().select("conv_id", "turn", "role", "text"),
        [
            (i, turn, *row)
            for i, (_, repaired) in expected.items()
            for turn, row in enumerate(repaired)
        ],
    )


def test_repaired_rows_include_provenance(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Why"),
        ("user", "Because."),
        ("user", " "),
    ]
    rows = [
        (7, 10 * turn, *row)
        for turn, row in enumerate([*messages, ("user", "Thanks!")])
    ]
    repair = ConversationRepair(make_documents_df(spark, rows, SCHEMA), Costs(delete=5))
    assert_rows_equal(
        repair.repaired().drop("conv_id"),
        [
            (0, "system", "Be brief.", "K", 0, None),
            (1, "user", "Why", "K", 10, "truncated"),
            (2, "assistant", "", "I", None, None),
            (3, "user", "Because.", "K", 20, None),
            (4, "assistant", "Thanks!", "R", 40, None),
        ],
    )


@pytest.mark.parametrize("costs", [Costs(insert=0), Costs(delete=-1)])
def test_rejects_costs_with_no_optimal_repair(spark, costs):
    with pytest.raises(ValueError, match="costs must not be negative"):
        ConversationRepair(make_documents_df(spark, [], SCHEMA), costs)


def test_empty_input_returns_no_rows(spark):
    repair = ConversationRepair(make_documents_df(spark, [], SCHEMA))
    assert_rows_equal(repair.report(), [])
    assert_rows_equal(repair.repaired(), [])
