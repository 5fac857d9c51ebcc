"""A prefix tree of sets in one global order, and the links between similar sets in it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _common_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


class PrefixTree:
    """Different, non-empty sets as paths from their last element, which many sets share, to their first.

    Elements ascend in every set. Nodes are kept in depth-first order: ``skip`` is the next node outside a node's
    subtree, ``low`` and ``high`` the range of its sets in path order, and ``start`` and ``depth`` the ends of its edge.
    """

    def __init__(self, sets: list[np.ndarray]):
        known = np.unique(np.concatenate(sets))
        paths = [(len(known) - 1 - np.searchsorted(known, s))[::-1] for s in sets]
        # Big-endian bytes sort as the numbers do, and a path before its continuations.
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
        self.paths = [paths[i] for i in self.order]
        self.sizes = np.array([len(p) for p in self.paths])
        self.marked = np.zeros(len(known), dtype=bool)
        found, open_nodes = [], [(0, 0)]
        for at, path in enumerate([*self.paths, None]):
            shared = _common_length(self.paths[at - 1], path) if at and path is not None else 0
            low = at
            while open_nodes[-1][0] > shared:
                depth, low = open_nodes.pop()
                found.append((low, depth, at, max(shared, open_nodes[-1][0])))
            if open_nodes[-1][0] < shared:
                open_nodes.append((shared, low))
            if path is not None:
                open_nodes.append((len(path), at))
        self.low, self.depth, self.high, self.start = np.array(sorted(found)).T
        self.skip = np.searchsorted(self.low, self.high)
        self.smallest = [int(self.sizes[a:b].min()) for a, b in zip(self.low, self.high)]
        self.largest = [int(self.sizes[a:b].max()) for a, b in zip(self.low, self.high)]

    def similar(self, query: int, percent: int, ignored: np.ndarray) -> Iterator[int]:
        """Sets whose Jaccard similarity to set ``query`` is ``percent`` or more, outside the ``ignored`` nodes."""
        path, at = self.paths[query], 0
        size = len(path)
        self.marked[path] = True
        overlap_at = {0: 0}  # by depth, on the way to the current node
        while at < len(self.low):
            if ignored[at]:
                at = int(self.skip[at])
                continue
            low, start, depth = int(self.low[at]), int(self.start[at]), int(self.depth[at])
            edge = self.paths[low][start:depth]
            overlap = overlap_at[start] + int(np.count_nonzero(self.marked[edge]))
            rest = size - int(np.searchsorted(path, edge[-1], side="right"))
            # Of the sets below, one that has just the query's remaining elements left could be the most similar.
            best = min(max(depth + rest, self.smallest[at]), self.largest[at])
            most = overlap + min(rest, best - depth)
            if 100 * most < percent * (size + best - most):
                at = int(self.skip[at])
                continue
            if self.sizes[low] == depth and 100 * overlap >= percent * (size + depth - overlap):
                yield low
            overlap_at[depth] = overlap
            at += 1
        self.marked[path] = False


def spanning_links(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between similar sets, as few as connect all sets that similarity connects.

    Sets of equal ``labels`` count as connected already.
    """
    tree = PrefixTree(sets)
    label = np.unique(labels, return_inverse=True)[1][tree.order]
    waiting, links = np.ones(len(sets), dtype=bool), []
    while waiting.any():
        counts = np.bincount(label[waiting])
        others = np.flatnonzero(waiting & (label != counts.argmax()))
        if not len(others):  # those left are connected with each other, and were compared with all the rest
            break
        query = int(others[0])
        changes = np.concatenate(([0], np.cumsum(label[1:] != label[:-1])))
        alike = changes[tree.low] == changes[tree.high - 1]
        near = np.array(list(tree.similar(query, percent, alike & (label[tree.low] == label[query]))), dtype=int)
        near = near[label[near] != label[query]]
        joined, first = np.unique(label[near], return_index=True)
        links += [(tree.order[query], tree.order[near[i]]) for i in first]
        label[np.isin(label, joined)] = label[query]
        waiting[query] = False
    return links
