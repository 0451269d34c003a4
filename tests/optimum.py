"""An exact solver for small transportation problems, used as a reference for evaluating shipment plans."""

import numpy as np


def solve_max_gain_flow(
    gain: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the integer flow with maximum total gain, subject to supply and demand constraints.

    Uses successive shortest paths: for each source in turn, find the cheapest augmenting path to a sink
    with residual capacity. The path may pass through saturated sinks by rerouting their inflow. A dummy
    sink with unlimited capacity and zero gain absorbs unshipped supply.
    """
    cost = np.column_stack([np.where(gain > 0, -gain, np.inf), np.zeros(len(supply))])
    residual = np.append(demand, supply.sum())
    flow = np.zeros(cost.shape, dtype=np.int64)
    potential = np.zeros(len(residual))
    for source, remaining_supply in enumerate(supply):
        while remaining_supply:
            distance = cost[source] + potential
            visited = np.zeros(len(residual), dtype=bool)
            prev_source = np.full(len(residual), source)
            prev_sink = np.full(len(residual), -1)
            while not residual[sink := np.where(visited, np.inf, distance).argmin()]:
                visited[sink] = True
                for supplier in np.flatnonzero(flow[:, sink]):
                    candidate = (
                        cost[supplier]
                        + potential
                        + (distance[sink] - cost[supplier, sink] - potential[sink])
                    )
                    shorter = ~visited & (candidate < distance)
                    distance[shorter], prev_source[shorter], prev_sink[shorter] = (
                        candidate[shorter],
                        supplier,
                        sink,
                    )
            potential[visited] += distance[sink] - distance[visited]

            path = [sink]
            while prev_sink[path[-1]] >= 0:
                path.append(prev_sink[path[-1]])
            reverse_edges = prev_source[path[:-1]], path[1:]
            bottleneck = flow[reverse_edges].min(
                initial=min(remaining_supply, residual[sink])
            )
            flow[prev_source[path], path] += bottleneck
            flow[reverse_edges] -= bottleneck
            residual[sink] -= bottleneck
            remaining_supply -= bottleneck
    return flow[:, :-1]
