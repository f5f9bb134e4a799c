"""Two-way labelling of a small graph by minimum cut."""

from __future__ import annotations

from collections import defaultdict, deque


def cut_labels(leaning: list[float], links: dict[tuple[int, int], float]) -> list[bool]:
    """Labels with the least total cost.

    A node pays ``abs(leaning)`` for a label against its leaning (positive:
    True), and a link pays its weight when its ends differ.  A node that leans
    by more than all its links together keeps its label in every best solution,
    so it is settled first and passed on to its neighbours; max-flow decides the
    rest.
    """
    near: list[dict[int, float]] = [{} for _ in leaning]
    for (a, b), weight in links.items():
        near[a][b] = near[b][a] = weight
    lean, labels = list(leaning), [None] * len(leaning)
    waiting = deque(range(len(lean)))
    while waiting:
        node = waiting.popleft()
        if labels[node] is None and abs(lean[node]) >= sum(near[node].values()):
            labels[node] = lean[node] > 0
            for other, weight in near[node].items():
                del near[other][node]
                lean[other] += weight if labels[node] else -weight
                waiting.append(other)
            near[node] = {}
    left = [k for k, label in enumerate(labels) if label is None]
    content = _source_side(left, lean, near) if left else set()
    return [k in content if label is None else label for k, label in enumerate(labels)]


def _source_side(nodes: list[int], lean: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes that the source still reaches once a maximum flow runs.

    Positive leanings are capacities from the source, negative ones to the sink.
    """
    source, sink = -1, -2
    room: dict[int, dict[int, float]] = defaultdict(dict)
    for k in nodes:
        room[k].update(near[k])
        a, b = (source, k) if lean[k] > 0 else (k, sink)
        room[a][b], room[b][a] = abs(lean[k]), 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            for b, free in room[a := queue.popleft()].items():
                if free > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return set(came)
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
