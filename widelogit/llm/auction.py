"""The auction algorithm for shortest paths (Bertsekas, 1991), on a lattice with integer costs.

A node's price never exceeds the cost of any outgoing arc plus the price of that arc's target. An
arc is *tight* if the two are equal. A path from the origin is extended along tight arcs. If there
is none, the last node's price is raised to its maximum feasible value and the path contracts. Once
the path reaches the goal, the prices solve the dual problem: all shortest paths are tight.
"""

import math
from collections.abc import Sequence
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """A directed edge from a state in one layer to state ``target`` in the next."""

    target: int
    cost: int
    label: Any = None


# Adjacency list: the outgoing arcs of each state, highest priority first.
Layer = Sequence[Sequence[Arc]]


class Route(NamedTuple):
    """A path through all layers. Routes from one state sort lexicographically by arc priority."""

    # For each layer, the index of the chosen arc in its state's adjacency list.
    choices: tuple[int, ...]
    arcs: tuple[Arc, ...]

    @property
    def cost(self) -> int:
        """The total cost of the arcs."""
        return sum(arc.cost for arc in self.arcs)


class Auction:
    """Shortest-path solver for paths through a sequence of layers that end in state ``goal``.

    Attributes:
        prices: Lower bounds on the remaining cost to the goal, indexed by layer and state. Each
            layer's minimum arc cost is subtracted, since every path incurs it.
    """

    def __init__(self, layers: Sequence[Layer], goal: int):
        self._layers = layers
        self._tolls = [
            min((arc.cost for arcs in layer for arc in arcs), default=0)
            for layer in layers
        ]
        states = range(len(layers[0]))
        self.prices = [[0] * len(states) for _ in layers]
        self.prices.append([0 if state == goal else math.inf for state in states])

    def route(self, origin: int) -> Route | None:
        """Return the minimum-cost route from ``origin``, or None if the goal is unreachable.

        Ties are broken by always taking the first tight arc. An earlier arc cannot become tight
        later, because its target's price only increases while its source's price is unchanged. The
        result is therefore the lexicographically first tight path. Prices are reused across calls.
        """
        layers, prices = self._layers, self.prices
        states, choices = [origin], []
        while len(choices) < len(layers):
            depth, state = len(choices), states[-1]
            arcs, next_prices, min_cost = (
                layers[depth][state],
                prices[depth + 1],
                self._tolls[depth],
            )
            bids = [arc.cost - min_cost + next_prices[arc.target] for arc in arcs]
            best_bid = min(bids, default=math.inf)
            if best_bid == math.inf and not choices:
                return None
            if best_bid == prices[depth][state]:
                choices.append(bids.index(best_bid))
                states.append(arcs[choices[-1]].target)
                continue
            prices[depth][state] = best_bid
            if choices:
                del states[-1], choices[-1]
        arcs = (
            layer[state][choice]
            for layer, state, choice in zip(layers, states, choices)
        )
        return Route(tuple(choices), tuple(arcs))


def contract_layers(layers: Sequence[Layer]) -> Layer:
    """Merge layers into one, with an arc for the best route between each connected state pair."""
    auctions = [Auction(layers, goal) for goal in range(len(layers[0]))]
    return [
        [
            Arc(route.arcs[-1].target, route.cost)
            for route in sorted(filter(None, routes))
        ]
        for routes in (
            [auction.route(origin) for auction in auctions]
            for origin in range(len(auctions))
        )
    ]
