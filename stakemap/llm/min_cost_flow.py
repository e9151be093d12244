"""Min-cost max-flow solver for networks with a few nodes per shard."""

from collections import defaultdict, deque
from collections.abc import Hashable
from dataclasses import dataclass, field


@dataclass(eq=False)
class Arc:
    """An arc to ``head`` with residual capacity ``room`` and a per-unit ``cost``."""

    head: Hashable
    room: int
    cost: int
    reverse: "Arc" = field(init=False, repr=False)

    @property
    def flow(self) -> int:
        """The current flow on this arc."""
        return self.reverse.room


class FlowNetwork:
    """A flow network solved by successive shortest paths, saturating all tied paths per search."""

    def __init__(self):
        self._arcs: dict[Hashable, list[Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> Arc:
        """Add and return an arc from ``tail`` to ``head``. ``cost`` must be non-negative."""
        arc = Arc(head, capacity, cost)
        reverse = Arc(tail, 0, -cost)
        arc.reverse, reverse.reverse = reverse, arc
        self._arcs[tail].append(arc)
        self._arcs[head].append(reverse)
        return arc

    def send(self, source: Hashable, sink: Hashable) -> None:
        """Push the maximum flow from ``source`` to ``sink`` at minimum cost."""
        while sink in (distances := self._distances(source)):
            admissible_arcs = {
                node: [
                    arc
                    for arc in reversed(self._arcs[node])
                    if arc.room and distances[arc.head] == (cost + arc.cost, hops + 1)
                ]
                for node, (cost, hops) in distances.items()
            }
            while path := _find_augmenting_path(admissible_arcs, source, sink):
                bottleneck = min(arc.room for arc in path)
                for arc in path:
                    arc.room -= bottleneck
                    arc.reverse.room += bottleneck

    def _distances(self, source: Hashable) -> dict[Hashable, tuple[int, int]]:
        """Run Bellman-Ford, breaking cost ties by hop count so the shortest-path graph is acyclic."""
        distances = {source: (0, 0)}
        queue = deque([source])
        in_queue = {source}
        while queue:
            node = queue.popleft()
            in_queue.remove(node)
            cost, hops = distances[node]
            for arc in self._arcs[node]:
                new_distance = (cost + arc.cost, hops + 1)
                if arc.room and (
                    arc.head not in distances or new_distance < distances[arc.head]
                ):
                    distances[arc.head] = new_distance
                    if arc.head not in in_queue:
                        in_queue.add(arc.head)
                        queue.append(arc.head)
        return distances


def _find_augmenting_path(
    arcs: dict[Hashable, list[Arc]], source: Hashable, sink: Hashable
) -> list[Arc]:
    """Return an augmenting path or an empty list, pruning saturated arcs and dead ends in place."""
    path: list[Arc] = []
    while (node := path[-1].head if path else source) != sink:
        if arcs[node] and arcs[node][-1].room:
            path.append(arcs[node][-1])
        elif arcs[node]:
            arcs[node].pop()
        elif path:
            arcs[path.pop().reverse.head].pop()
        else:
            break
    return path
