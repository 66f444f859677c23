"""Pairs of similar sets by a dual walk through a tree of signatures.

Every set has a bitmap of its members.  A node of the tree combines the
bitmaps below it by OR and keeps the range of set sizes.  Two sets under nodes
X and Y share at most as many members as their bitmaps share bits, plus the
members that fell on one bit within a set; when even that is too few, or the
sizes are too far apart, no pair under X and Y is looked at.

Only links that connect something new are checked, as what counts is which
sets are linked through any chain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAN_OUT = 128


@dataclass
class Below:
    """What bounds the overlap with each child of a node, one row or number a child."""

    bits: np.ndarray
    doubled: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    member: np.ndarray
    leaves: bool


@dataclass
class Node:
    bits: np.ndarray
    doubled: int
    smallest: int
    largest: int
    member: int
    children: list[Node]
    below: Below | None
    joined: bool  # all sets below are known to be linked


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of at least ``percent``."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


class SignatureTree:
    """Links among ``sets`` (sorted arrays of uint64) of a similarity of at least ``percent``."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.group = np.arange(len(sets))  # equal for sets known to be linked through some chain
        self.members = [[i] for i in range(len(sets))]
        self.links: list[tuple[int, int]] = []
        width = max(10, int(max(map(len, sets), default=1) * 8).bit_length())
        order = sorted(range(len(sets)), key=lambda i: (sets[i][:1].tolist(), len(sets[i])))
        level = [self.leaf(i, width) for i in order]
        while len(level) > 1:
            level = [self.above(level[i : i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)]
        if level:
            self.within(level[0])

    def leaf(self, i: int, width: int) -> Node:
        marks = np.zeros(1 << width, dtype=bool)
        marks[self.sets[i] & np.uint64((1 << width) - 1)] = True
        size = len(self.sets[i])
        return Node(np.packbits(marks).view(np.uint64), size - int(marks.sum()), size, size, i, [], None, True)

    def above(self, nodes: list[Node]) -> Node:
        below = Below(np.stack([n.bits for n in nodes]), *(np.array([getattr(n, name) for n in nodes]) for name in ("doubled", "smallest", "largest", "member")), not any(n.children for n in nodes))
        for node, bits in zip(nodes, below.bits, strict=True):
            node.bits = bits  # the same memory
        joined = len(nodes) == 1 and nodes[0].joined
        return Node(np.bitwise_or.reduce(below.bits), int(below.doubled.max()), int(below.smallest.min()), int(below.largest.max()), nodes[0].member, nodes, below, joined)

    def link(self, a: int, b: int) -> None:
        """Note a link between sets of two groups; the smaller group joins the larger one."""
        self.links.append((a, b))
        small, large = sorted((self.group[a], self.group[b]), key=lambda g: len(self.members[g]))
        self.group[self.members[small]] = large
        self.members[large] += self.members[small]

    def is_joined(self, node: Node) -> bool:
        if not node.joined:
            node.joined = all(map(self.is_joined, node.children)) and bool((self.group[node.below.member] == self.group[node.member]).all())
        return node.joined

    def possible(self, x: Below, y: Node) -> np.ndarray:
        """The children in ``x`` below which a set could be similar enough to one under ``y``, and not known to be linked to it."""
        apart = self.group[x.member] != self.group[y.member] if x.leaves and not y.children else np.ones(len(x.member), dtype=bool)
        if not apart.any():
            return np.flatnonzero(apart)
        sizes = 100 * np.minimum(x.largest, y.largest) >= self.percent * np.maximum(x.smallest, y.smallest)
        overlap = np.bitwise_count(x.bits & y.bits).sum(1, dtype=np.int64) + np.minimum(x.doubled, y.doubled)
        return np.flatnonzero(apart & sizes & ((100 + self.percent) * overlap >= self.percent * (x.smallest + y.smallest)))

    def within(self, node: Node) -> None:
        for i, child in enumerate(node.children):
            self.within(child)
            for other in self.possible(node.below, child):
                if other < i:
                    self.between(node.children[other], child)

    def between(self, x: Node, y: Node) -> None:
        if self.group[x.member] == self.group[y.member] and self.is_joined(x) and self.is_joined(y):
            return
        if x.children or y.children:
            wide, other = (x, y) if len(x.children) >= len(y.children) else (y, x)
            for i in self.possible(wide.below, other):
                self.between(wide.children[i], other)
        elif similar(self.sets[x.member], self.sets[y.member], self.percent):
            self.link(x.member, y.member)
