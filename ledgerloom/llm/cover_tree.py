"""All pairs of unit vectors within a distance, by a dual walk through cover trees.

A tree has nested levels: the nodes of a level hold the vectors within its radius
of their centre, the next level has half the radius, and a centre stays a centre
further down.  Each node keeps how far its vectors really reach.  Two nodes whose
centres are further apart than both reaches and the distance sought hold no pair;
nodes that are close enough as a whole are linked without a look inside.  Levels end
where they rule out little: at the distance sought, or at nodes of few vectors.
Matrix products compare those.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Nodes of at most so many vectors are compared directly.
FEW = 512
#: Distances are bounded this much more loosely than computed, so that rounding never decides.
SLACK = 1e-7
#: Nodes or vectors that are compared with others at once.
STRIP = 256
#: Links are reduced to a forest once this many have been found.
MANY_LINKS = 1 << 18


@dataclass
class Node:
    centre: int
    reach: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between all unit vectors of two matrices."""
    return np.sqrt(np.maximum(2 - 2 * (points @ others.T), 0))


def grow(points: np.ndarray, within: float) -> Node:
    """The cover tree of ``points`` (unit vectors, one at least), down to nodes of about the radius ``within``."""
    root = Node(0, float(distances(points[:1], points).max()), np.arange(len(points)))
    level, radius = [root], 1.0
    while level and radius >= within:
        below = []
        for node in level:
            if len(node.members) <= FEW:
                continue
            if node.reach <= radius:  # this level has the same node again
                below.append(node)
                continue
            rest = node.members  # the first one is the centre
            while len(rest):
                tried = rest[: points.shape[1]]  # their distances take no more room than the vectors
                apart = distances(points[tried], points[rest])
                left = np.ones(len(rest), dtype=bool)
                for i, far in enumerate(apart):
                    if left[i]:
                        near = left & (far <= radius)
                        near[i] = True  # whatever the rounding
                        node.children.append(Node(int(rest[i]), float(far[near].max()), rest[near]))
                        left &= ~near
                rest = rest[left]
            below += node.children
        level, radius = below, radius / 2
    return root


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same vectors as ``a`` with ``b``: one from each vector to the smallest in its component."""
    low = np.arange(max(a.max(initial=-1), b.max(initial=-1)) + 1)
    while True:
        smaller = np.minimum(low[a], low[b])
        new = low.copy()
        for side in (a, b):
            np.minimum.at(new, side, smaller)
            np.minimum.at(new, low[side], smaller)
        new = new[new]
        if np.array_equal(new, low):
            break
        low = new
    linked = np.zeros(len(low), dtype=bool)
    linked[a] = linked[b] = True
    return np.flatnonzero(linked), low[linked]


class Meeting:
    """Links between two sets of unit vectors (or within one) of a cosine of at least ``cosine``.

    ``weights`` say for how many vectors each one stands; ``counts`` are the
    summed weights that each vector is linked with.  Vectors are numbered
    through, those of the second set after those of the first.
    """

    def __init__(self, points: np.ndarray, others: np.ndarray | None, weights: np.ndarray, other_weights: np.ndarray | None, cosine: float):
        self.alone = others is None
        self.points, self.others = points, points if self.alone else others
        self.weights, self.other_weights = weights, weights if self.alone else other_weights
        self.cosine, self.within = cosine, float(np.sqrt(2 - 2 * cosine))
        self.shift = 0 if self.alone else len(points)
        self.counts = np.zeros(self.shift + len(self.others), dtype=np.int64)
        self.links: list[tuple[np.ndarray, np.ndarray]] = []
        self.open = 0
        left = grow(points, self.within)
        self.meet([left], [left] if self.alone else [grow(others, self.within)])

    def meet(self, left: list[Node], right: list[Node]) -> None:
        """Compare the vectors under every node of ``left`` with those under every node of ``right``; the same list meets itself once."""
        to = self.others[[n.centre for n in right]]
        reach = np.array([n.reach for n in right])
        for start in range(0, len(left), STRIP):
            strip = left[start : start + STRIP]
            apart = distances(self.points[[n.centre for n in strip]], to)
            both = np.array([n.reach for n in strip])[:, None] + reach
            for i, j in np.argwhere(apart - both <= self.within + SLACK).tolist():
                if left is right and j < start + i:
                    continue
                self.pair(strip[i], right[j], apart[i, j] + both[i, j] <= self.within - SLACK)

    def pair(self, a: Node, b: Node, near: bool) -> None:
        """Compare two nodes; ``near`` tells that every vector of one is close enough to every one of the other."""
        if near:
            self.link_all(a, b)
        elif not a.children and not b.children:
            self.compare(a, b)
        else:
            self.meet(a.children or [a], b.children or [b])

    def compare(self, a: Node, b: Node) -> None:
        """Link the pairs of two nodes one by one, by their exact cosines."""
        to = self.others[b.members].T
        for start in range(0, len(a.members), STRIP):
            strip = a.members[start : start + STRIP]
            i, j = np.nonzero(self.points[strip] @ to >= self.cosine)
            x, y = strip[i], b.members[j]
            if a is b:
                x, y = x[x < y], y[x < y]
            self.count(x, self.other_weights[y])
            self.count(y + self.shift, self.weights[x])
            self.keep(x, y + self.shift)

    def link_all(self, a: Node, b: Node) -> None:
        """Link each vector of ``a`` with each of ``b``."""
        if a is b:
            self.counts[a.members] += self.weights[a.members].sum() - self.weights[a.members]
        else:
            self.counts[a.members] += self.other_weights[b.members].sum()
            self.counts[b.members + self.shift] += self.weights[a.members].sum()
        self.keep(a.members, np.full(len(a.members), b.centre + self.shift))
        self.keep(np.full(len(b.members), a.centre), b.members + self.shift)

    def count(self, at: np.ndarray, weights: np.ndarray) -> None:
        np.add.at(self.counts, at, weights)

    def keep(self, a: np.ndarray, b: np.ndarray) -> None:
        self.links.append((a, b))
        self.open += len(a)
        if self.open > MANY_LINKS:
            self.links = [self.forest()]
            self.open = len(self.links[0][0])

    def forest(self) -> tuple[np.ndarray, np.ndarray]:
        """Every linked vector with the smallest one that links lead to."""
        if not self.links:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return forest(*(np.concatenate([link[side] for link in self.links]) for side in (0, 1)))
