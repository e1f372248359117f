"""A prefix tree of globally ordered sets that finds all sets similar to a probe."""

from __future__ import annotations

import numpy as np


class PrefixTree:
    """Sets of 64-bit tokens, stored so that common beginnings are kept and compared once.

    Tokens are ordered by how many of the sets hold them, most first, which
    gives similar sets long common beginnings.  Each set adds one segment:
    the part of its ordered tokens that the path before it does not cover,
    hanging from the segment where it branches off.  Tokens that only one set
    holds can match nothing and count for its length only.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        place = np.empty(len(count), dtype=np.int64)
        place[np.lexsort((np.arange(len(count)), -count))] = np.arange(len(count))
        shared = count[token] > 1
        token, owner = place[token[shared]], owner[shared]
        token = token[np.lexsort((token, owner))]
        cuts = np.searchsorted(owner, np.arange(len(sets) + 1))
        self.ordered = [token[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        self.n_tokens = int((count > 1).sum())
        self._grow()

    def _grow(self) -> None:
        n = len(self.ordered)
        self.sets_in_order = sorted(range(n), key=lambda i: self.ordered[i].astype(">u4").tobytes())
        branch, parent, level = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64)
        path: list[int] = []
        before = np.zeros(0, np.int64)
        segments = []
        for k, i in enumerate(self.sets_in_order):
            mine = self.ordered[i]
            m = min(len(mine), len(before))
            differs = np.flatnonzero(mine[:m] != before[:m])
            depth = int(differs[0]) if len(differs) else m
            while path and (branch[path[-1]] >= depth):
                path.pop()
            if path:
                parent[k], level[k] = path[-1], level[path[-1]] + 1
            branch[k] = depth
            segments.append(mine[depth:])
            path.append(k)
            before = mine
        self.branch, self.parent = branch, parent
        self.length = np.array([len(s) for s in segments])
        self.at = np.concatenate(([0], np.cumsum(self.length)))
        self.tokens = np.concatenate(segments)
        self.leaf_size = self.sizes[self.sets_in_order]
        smallest, deepest = self.leaf_size.copy(), branch + self.length
        for k in range(n - 1, -1, -1):
            if (p := parent[k]) >= 0:
                smallest[p], deepest[p] = min(smallest[p], smallest[k]), max(deepest[p], deepest[k])
        self.smallest, self.deepest = smallest, deepest
        self.levels = [np.flatnonzero(level == v) for v in range(level.max() + 1)]
        self.set_of_leaf = np.array(self.sets_in_order)

    def similar(self, probe: int, percent: int) -> np.ndarray:
        """The other sets whose Jaccard similarity with set ``probe`` is at least ``percent`` in 100.

        Walks the tree level by level with the overlap reached so far.  A
        subtree is left as soon as its longest remaining path cannot give the
        overlap that even its smallest set needs.
        """
        mark = np.zeros(self.n_tokens, dtype=np.int64)
        mark[self.ordered[probe]] = 1
        left, size = len(self.ordered[probe]), self.sizes[probe]
        over = np.zeros(len(self.branch), np.int64)
        alive = np.zeros(len(self.branch), bool)
        sums = np.zeros(len(self.tokens) + 1, np.int64)
        found = []
        for ids in self.levels:
            up = self.parent[ids]
            rooted = up < 0
            ids, up = ids[rooted | alive[up]], up[rooted | alive[up]]
            part = self.at[up] + self.branch[ids] - self.branch[up]
            base = np.where(up < 0, 0, over[up] + np.where(part > self.at[up], sums[part - 1], 0))
            can = base + np.minimum(self.deepest[ids] - self.branch[ids], left - base)
            going = (100 + percent) * can >= percent * (size + self.smallest[ids])
            ids, base = ids[going], base[going]
            if not len(ids):
                break
            alive[ids], over[ids] = True, base
            length = self.length[ids]
            ends = np.cumsum(length)
            where = np.arange(ends[-1]) + np.repeat(self.at[ids] - ends + length, length)
            run = np.concatenate(([0], np.cumsum(mark[self.tokens[where]])))
            sums[where] = run[1:] - np.repeat(run[ends - length], length)
            total = base + run[ends] - run[ends - length]
            found.append(ids[(100 + percent) * total >= percent * (size + self.leaf_size[ids])])
        out = self.set_of_leaf[np.concatenate(found)] if found else np.zeros(0, np.int64)
        return out[out != probe]


def forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by pairs of at least ``percent`` similarity, one fewer than sets per group."""
    tree = PrefixTree(sets)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i in range(len(sets)):
        for j in tree.similar(i, percent).tolist():
            if (a := find(i)) != (b := find(j)):
                root[max(a, b)] = min(a, b)
                links.append((i, j))
    return links
