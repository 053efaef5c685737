"""Minimum-cost flow solver for the transportation problem."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np


def solve_min_cost_flow(
    supplies: Sequence[int], capacities: Sequence[int], costs: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each origin (row) to each destination (column).

    `costs` are non-negative integers per unit. Origins with identical costs are grouped into one
    node so the solver scales to many files. A group's flow is then allocated to its origins in order.
    """
    supply = np.array(supplies, np.int64)
    capacity = np.array(capacities, np.int64)
    if (capacity < 0).any() or supply.sum() > capacity.sum():
        raise ValueError(
            f"capacities of {capacity.tolist()} cannot take {supply.sum()}"
        )
    if (costs < 0).any():
        raise ValueError("costs must not be negative")
    origins_by_costs = defaultdict(list)
    for origin, origin_costs in enumerate(costs):
        origins_by_costs[origin_costs.tobytes()].append(origin)
    groups = list(origins_by_costs.values())
    group_supply = np.array([supply[group].sum() for group in groups], np.int64)
    flow = np.zeros(costs.shape, np.int64)
    for group, group_flow in zip(
        groups,
        _solve_min_cost_flow(
            group_supply, capacity, costs[[group[0] for group in groups]]
        ),
    ):
        origin_supply = supply[group, None]
        cumulative_flow = (
            group_flow.cumsum() - (origin_supply.cumsum(axis=0) - origin_supply)
        ).clip(0, origin_supply)
        flow[group] = np.diff(cumulative_flow, prepend=0)
    return flow


def _solve_min_cost_flow(
    supply: np.ndarray, capacity: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Route all supply over zero-cost edges first, then along successive shortest paths.

    Paths may reroute earlier flow, so the result is optimal. Mutates `supply` and `capacity`.
    """
    flow = np.zeros(costs.shape, np.int64)

    def augment_flow(origins: Sequence[int], destinations: Sequence[int]) -> None:
        """Add the path's bottleneck flow to its forward edges and subtract it on its reverse edges."""
        reverse_edges = origins[1:], destinations[:-1]
        bottleneck = min(
            supply[origins[0]], capacity[destinations[-1]], *flow[reverse_edges]
        )
        flow[origins, destinations] += bottleneck
        flow[reverse_edges] -= bottleneck
        supply[origins[0]] -= bottleneck
        capacity[destinations[-1]] -= bottleneck

    for origin, destination in np.argwhere(costs == 0):
        augment_flow([origin], [destination])
    while supply.any():
        augment_flow(*_shortest_path(supply > 0, capacity > 0, flow > 0, costs))
    return flow


def _shortest_path(
    has_supply: np.ndarray,
    has_capacity: np.ndarray,
    has_flow: np.ndarray,
    costs: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Return the origins and destinations on the cheapest augmenting path, using Bellman-Ford."""
    origin_dist = np.where(has_supply, 0, np.inf)
    destination_dist = np.full(len(has_capacity), np.inf)
    origin_pred = np.full(len(has_supply), -1)
    destination_pred = np.full(len(has_capacity), -1)

    def relax(
        distances: np.ndarray, predecessors: np.ndarray, candidate_dist: np.ndarray
    ) -> bool:
        is_shorter = candidate_dist.min(axis=0) < distances
        distances[is_shorter] = candidate_dist[:, is_shorter].min(axis=0)
        predecessors[is_shorter] = candidate_dist[:, is_shorter].argmin(axis=0)
        return is_shorter.any()

    while relax(destination_dist, destination_pred, origin_dist[:, None] + costs):
        relax(
            origin_dist,
            origin_pred,
            np.where(has_flow, destination_dist - costs, np.inf).T,
        )

    origins, destinations = [], []
    destination = np.where(has_capacity, destination_dist, np.inf).argmin()
    while destination >= 0:
        destinations.insert(0, destination)
        origins.insert(0, destination_pred[destination])
        destination = origin_pred[origins[0]]
    return origins, destinations
