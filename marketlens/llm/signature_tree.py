"""Signature tree: finds overlapping sets by pruning pairs of subtrees.

Leaves are token sets. Every inner node has the OR of its members' token
bitmaps and the ranges of their sizes, so the largest overlap that any two
members of two nodes can have is known before the members are looked at.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
#: Sets whose bitmaps are made at once.
BLOCK = 512
#: Pairs that are compared at once; each takes up to 1.5 KB.
PAIRS = 8192


class SignatureTree:
    """Tree over sets of 64-bit tokens, each sorted and distinct.

    ``numerator / denominator`` is the least Jaccard similarity of a link.
    ``groups`` tells sets apart that can't link; those of one group lie side
    by side in the tree.
    """

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray, numerator: int, denominator: int):
        self.num, self.den = numerator, denominator
        size = np.array([len(s) for s in sets], dtype=np.int64)
        self.order = np.lexsort((size, groups))
        self.size = size[self.order]
        sets = [sets[i] for i in self.order]
        self.start = np.concatenate([[0], np.cumsum(self.size)])
        tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
        values, self.token = np.unique(tokens, return_inverse=True)
        self.seen = np.zeros(len(values), dtype=np.int32)
        bits = 1 << int(np.clip(np.ceil(np.log2(4 * max(1, np.median(size) if len(size) else 1))), 8, 12))
        signature = np.zeros((len(sets), bits // 64), dtype=np.uint64)
        for a in range(0, len(sets), BLOCK):
            lengths = self.size[a:a + BLOCK]
            part = tokens[self.start[a]:self.start[a + len(lengths)]]
            map_ = np.zeros((len(lengths), bits), dtype=bool)
            map_[np.repeat(np.arange(len(lengths)), lengths), (part >> np.uint64(20)).astype(np.int64) & (bits - 1)] = True
            signature[a:a + BLOCK] = np.packbits(map_, axis=1).view(np.uint64)
        group = np.unique(groups[self.order], return_inverse=True)[1] if len(sets) else np.zeros(0, np.int64)
        level = {"or": signature, "bits": np.bitwise_count(signature).sum(axis=1, dtype=np.int64),
                 "least": self.size, "most": self.size, "from": group, "to": group}
        self.levels = [level]
        while len(level["or"]) > FANOUT:
            cut = np.arange(0, len(level["or"]), FANOUT)
            level = {k: how.reduceat(level[k], cut) for k, how in (
                ("or", np.bitwise_or), ("bits", np.minimum), ("least", np.minimum),
                ("most", np.maximum), ("from", np.minimum), ("to", np.maximum))}
            self.levels.append(level)

    def _possible(self, depth: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether two members, one below each node, may be similar enough."""
        x = self.levels[depth]
        keep = (x["from"][i] <= x["to"][j]) & (x["from"][j] <= x["to"][i])
        keep &= (self.num * x["least"][i] <= self.den * x["most"][j]) & (self.num * x["least"][j] <= self.den * x["most"][i])
        i, j = i[keep], j[keep]
        shared = np.bitwise_count(x["or"][i] & x["or"][j]).sum(axis=1, dtype=np.int64)
        apart = np.maximum(x["bits"][i] - shared, 0) + np.maximum(x["bits"][j] - shared, 0)
        keep[keep] = apart * (self.den + self.num) <= (self.den - self.num) * (x["most"][i] + x["most"][j])
        return keep

    def _link(self, i: np.ndarray, j: np.ndarray, label: np.ndarray) -> None:
        """Compare the sets of each pair that isn't connected yet."""
        order = np.argsort(i, kind="stable")
        i, j = i[order], j[order]
        cut = np.flatnonzero(np.diff(i, prepend=-1))
        for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(i)]):
            x, others = int(i[a]), j[a:b]
            others = others[label[others] != label[x]]
            if not len(others):
                continue
            self.seen[self.token[self.start[x]:self.start[x + 1]]] = 1
            lengths = self.size[others]
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1]) + np.repeat(self.start[others] - ends + lengths, lengths)
            common = np.add.reduceat(self.seen[self.token[at]], ends - lengths)
            self.seen[self.token[self.start[x]:self.start[x + 1]]] = 0
            linked = others[self.den * common >= self.num * (self.size[x] + lengths - common)]
            if len(linked):
                merged = np.unique(label[np.append(linked, x)])
                label[np.isin(label, merged)] = merged[0]

    def components(self, at_once: int = PAIRS) -> np.ndarray:
        """For each set, in the order given, the number of a set in its component."""
        count = len(self.size)
        label = np.arange(count)
        top = len(self.levels) - 1
        i, j = np.triu_indices(len(self.levels[top]["or"]))
        todo = [(top, i, j)]
        while todo:
            depth, i, j = todo.pop()
            most = max(1, at_once // FANOUT**2) if depth else at_once
            if len(i) > most:
                todo += [(depth, i[k:k + most], j[k:k + most]) for k in range(0, len(i), most)]
                continue
            if not depth:
                apart = (i != j) & (label[i] != label[j])
                i, j = i[apart], j[apart]
            keep = self._possible(depth, i, j)
            i, j = i[keep], j[keep]
            if not len(i):
                continue
            if not depth:
                self._link(i, j, label)
                continue
            below = len(self.levels[depth - 1]["or"])
            child = np.arange(FANOUT)
            p = np.repeat(i[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
            q = np.tile(j[:, None] * FANOUT + child, FANOUT).ravel()
            real = (p <= q) & (p < below) & (q < below)
            todo.append((depth - 1, p[real], q[real]))
        found = np.empty(count, dtype=np.int64)
        found[self.order] = self.order[label]
        return found
