"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return labels that maximize the total gain of true nodes minus the weight of cut edges.

    A positive gain is the capacity from the source to a node; a negative gain is the capacity from
    the node to the sink (Greig et al., 1989). Flow is pushed along shortest augmenting paths until
    none remain. Nodes still reachable from the source are labelled true, which gives the optimal
    labelling with the fewest true nodes.
    """
    excess = list(gains)
    capacity: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        capacity[u][v] = capacity[v][u] = capacity[u].get(v, 0) + weight

    is_source_side = [False] * len(gains)
    for start in range(len(gains)):
        while excess[start] > 0 and not is_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, capacity, is_source_side
            )
            if end is None:
                # No later augmenting path can leave these nodes, so skip them in future searches.
                for node in parents:
                    is_source_side[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            bottleneck = min(capacity[u][v] for u, v in path)
            flow = min(excess[start], bottleneck, -excess[end])
            excess[start] -= flow
            excess[end] += flow
            for u, v in path:
                capacity[u][v] -= flow
                capacity[v][u] += flow
    return is_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    capacity: list[dict[int, int]],
    is_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, residual in capacity[node].items():
            if residual and neighbour not in parents and not is_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
