"""A tree of split points over vectors, with distance ranges that rule out whole subtrees.

Every node has several split points; a vector goes down to the one it is nearest to. For each
split point the node also knows how near and how far the vectors below each of its siblings
are. By the triangle inequality these ranges tell which subtrees can hold anything at the
distances that a query asks for. The others are never looked at, and nothing is missed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Split points of a node.
WAYS = 8
#: Sampled vectors that a node needs to be split further.
LEAST_SAMPLE = 4 * WAYS


class Node(NamedTuple):
    """``children`` has the number of a node, or ``-1 - leaf``, for each split point.

    ``near[i, j]`` and ``far[i, j]`` bound the distances from split point i to what lies
    below split point j; an empty subtree has ``near`` infinite.
    """

    points: np.ndarray
    children: list[int]
    near: np.ndarray
    far: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def _apart(sample: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Split points: of some vectors drawn, those that are far from each other."""
    some = sample[draw.choice(len(sample), min(len(sample), 3 * WAYS), replace=False)]
    chosen, gap = [0], distances(some, some[:1])[:, 0]
    while len(chosen) < WAYS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, distances(some, some[chosen[-1:]])[:, 0])
    return some[chosen]


def build(sample: np.ndarray, rows: int, leaf_rows: int, seed: int = 0) -> list[Node]:
    """A tree for ``rows`` vectors like those of ``sample``, without ranges yet.

    A subtree is split while more than ``leaf_rows`` are to be expected in it and the sample has
    enough vectors there. The tree is no larger than the sample, whatever ``rows`` is. A tree
    without nodes has one leaf, number 0.
    """
    draw, nodes, leaves = np.random.default_rng(seed), [], 0
    waiting = [(sample, None, 0)]
    while waiting:
        here, parent, place = waiting.pop()
        points = _apart(here, draw) if len(here) >= LEAST_SAMPLE and rows * len(here) > leaf_rows * len(sample) else here[:0]
        if len(points) > 1:
            number = len(nodes)
            nearest = distances(here, points).argmin(1)
            size = (len(points),) * 2
            nodes.append(Node(points, [0] * len(points), np.full(size, np.inf), np.full(size, -np.inf)))
            waiting += [(here[nearest == i], number, i) for i in range(len(points))]
        else:
            number, leaves = -1 - leaves, leaves + 1
        if parent is not None:
            nodes[parent].children[place] = number
    return nodes


def descend(nodes: list[Node], vectors: np.ndarray) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """The leaf of each vector, and the ranges that these vectors take up in each node passed."""
    leaves, ranges = np.zeros(len(vectors), np.int64), {}
    waiting = [(0, np.arange(len(vectors)))] if nodes else []
    while waiting:
        number, rows = waiting.pop()
        node = nodes[number]
        apart = distances(vectors[rows], node.points)
        nearest = apart.argmin(1)
        near, far = np.full_like(node.near, np.inf), np.full_like(node.far, -np.inf)
        for j, child in enumerate(node.children):
            below = nearest == j
            if not below.any():
                continue
            near[:, j], far[:, j] = apart[below].min(0), apart[below].max(0)
            if child >= 0:
                waiting.append((child, rows[below]))
            else:
                leaves[rows[below]] = -1 - child
        ranges[number] = (near, far)
    return leaves, ranges


def reachable(nodes: list[Node], queries: np.ndarray, near: np.ndarray, far: np.ndarray, slack: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each leaf that some queries must look at, with the numbers of these queries.

    A query looks for vectors in any of its rings, from ``near`` to ``far`` away (one column for
    each ring; a ring that ends before it begins is none). ``slack`` allows for rounding.
    """
    found = [] if nodes else [(0, np.flatnonzero((near <= far).any(1)))]
    waiting = [(0, np.arange(len(queries)))] if nodes else []
    while waiting:
        number, rows = waiting.pop()
        node = nodes[number]
        apart = distances(queries[rows], node.points)[:, :, None]
        least = np.maximum(apart - node.far, node.near - apart).max(1)
        most = (apart + node.far).min(1)
        inner, outer = near[rows][:, None] - slack[rows, None, None], far[rows][:, None] + slack[rows, None, None]
        alive = ((least[:, :, None] <= outer) & (most[:, :, None] >= inner) & (near <= far)[rows][:, None]).any(2)
        for j, child in enumerate(node.children):
            some = rows[alive[:, j]]
            if len(some):
                if child >= 0:
                    waiting.append((child, some))
                else:
                    found.append((-1 - child, some))
    return found
