"""Minimum-cost binary labelling of a graph's nodes via max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def minimum_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink side.

    A positive terminal capacity is the capacity from the source to the node, and a negative one is the capacity from
    the node to the sink. An edge ``(u, v, capacity)`` is the cost of giving the two nodes different labels.

    Each node pushes its excess along shortest augmenting paths. Once no path remains, every node it can still reach in
    the residual graph is permanently disconnected from the sink and is skipped in later searches.
    """
    excess = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment_path(residual, excess, predecessors, node)
                    break
                for neighbour, residual_capacity in residual[node].items():
                    if (
                        residual_capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment_path(
    residual: list[dict[int, int]],
    excess: list[int],
    predecessors: dict[int, int],
    end: int,
) -> None:
    path, start = [], end
    while predecessors[start] != start:
        path.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
