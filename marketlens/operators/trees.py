"""Regression trees over binned features: growing one from rows, and walking it.

Feature values are small whole numbers, the bins between candidate cuts. A
split sends values up to its cut to the left child; the right child comes next.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import factorial

import numpy as np

#: Nodes of fewer rows are split by sorting them instead of by histograms; the splits are the same. At most 64.
FEW_ROWS = 48
#: Feature values of small nodes that are sorted at once.
TOGETHER = 200_000
_POISSON = np.cumsum([np.exp(-1) / factorial(k) for k in range(16)])


def draws(hashes: np.ndarray, seed: int) -> np.ndarray:
    """How often a tree's bootstrap sample holds each row: a Poisson number of mean 1, by the row's hash."""
    x = hashes.astype(np.int64).view(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_POISSON, (x >> np.uint64(11)) * 2.0 ** -53, side="right")


@dataclass
class Tree:
    """Nodes as arrays; a leaf has feature -1."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    TYPES = (np.int32, np.int16, np.int32, np.float64)

    @classmethod
    def of(cls, *columns) -> Tree:
        return cls(*(np.asarray(c, t) for c, t in zip(columns, cls.TYPES)))

    @classmethod
    def from_bytes(cls, *columns: bytes) -> Tree:
        return cls(*(np.frombuffer(c, t) for c, t in zip(columns, cls.TYPES)))

    def to_bytes(self) -> list[bytes]:
        return [c.tobytes() for c in (self.feature, self.cut, self.left, self.value)]

    def depth(self) -> int:
        level, depth = np.zeros(1, np.int64), -1
        while level.size:
            below = self.left[level[self.feature[level] >= 0]]
            level, depth = np.concatenate([below, below + 1]), depth + 1
        return depth


def histogram(codes: np.ndarray, weight: np.ndarray, y: np.ndarray, bins: int) -> np.ndarray:
    """Weight and weighted sum of y in each bin of each feature."""
    count = codes.shape[1]
    at = (codes + np.arange(count) * bins).ravel()
    return np.stack([np.bincount(at, np.repeat(v, count), count * bins).reshape(count, bins) for v in (weight, weight * y)])


def _best(n: np.ndarray, s: np.ndarray, total_n: np.ndarray, total_s: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """For each node, where the squared error falls most, given weights and sums left of each place; -1 if nowhere.

    Nodes lie along the first axis, features and places along the others.
    """
    whole, total_n, total_s = total_s * total_s / total_n, total_n[:, None, None], total_s[:, None, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where(allowed, s * s / n + (total_s - s) ** 2 / (total_n - n), -1.0).reshape(len(n), -1)
    best = gain.argmax(axis=1)
    return np.where(gain[np.arange(len(gain)), best] > whole * (1 + 1e-12), best, -1)


def best_split(tally: np.ndarray, least: int) -> tuple[int, int] | None:
    """Feature and cut of the best split of a histogram, if any lowers the error."""
    n, s = tally.cumsum(axis=2)[:, None]
    total = n[:, 0, -1]
    best = int(_best(n, s, total, s[:, 0, -1], (n >= least) & (total[:, None, None] - n >= least))[0])
    return None if best < 0 else divmod(best, n.shape[2])


def _split_few(codes: np.ndarray, weight: np.ndarray, y: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature (-1 if none) and cut of the best split of each of many nodes with equally many rows."""
    nodes, rows = weight.shape
    # a bin and the place of its row in one number, so that sorting keeps equal bins in order
    ranked = codes.transpose(0, 2, 1).astype(np.int32) << 6 | np.arange(rows, dtype=np.int32)
    ranked.sort(axis=2)
    order = (ranked & 63) + (np.arange(nodes) * rows)[:, None, None]
    ranked >>= 6
    n, s = weight.ravel()[order].cumsum(axis=2), (weight * y).ravel()[order].cumsum(axis=2)
    total, left = n[:, 0, -1], n[:, :, :-1]
    allowed = (ranked[:, :, 1:] > ranked[:, :, :-1]) & (left >= least) & (total[:, None, None] - left >= least)
    best = _best(left, s[:, :, :-1], total, s[:, 0, -1], allowed)
    feature, place = np.divmod(best, rows - 1)
    return np.where(best < 0, -1, feature), np.where(best < 0, 0, ranked[np.arange(nodes), feature, place])


def grow(codes: np.ndarray, weight: np.ndarray, y: np.ndarray, bins: int, max_depth: int, least: int) -> Tree:
    """Split until a node's rows agree, can't be told apart or are too few, or the depth is reached.

    A tree has about as many nodes as rows, most of them small, so small nodes
    of one level and size are split together.
    """
    weight, width = weight.astype(np.float64), codes.shape[1]
    rows, sizes, levels, count = np.arange(len(y)), np.array([len(y)]), [], 0
    for depth in range(max_depth + 1):
        starts = np.cumsum(sizes) - sizes
        feature, cut, value = np.full(len(sizes), -1), np.zeros(len(sizes), np.int64), np.zeros(len(sizes))
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            together = max(1, TOGETHER // (size * width)) if size < FEW_ROWS else 1
            for nodes in (same[k:k + together] for k in range(0, len(same), together)):
                at = rows[starts[nodes][:, None] + np.arange(size)]
                w, target = weight[at], y[at]
                value[nodes] = (w * target).sum(axis=1) / w.sum(axis=1)
                mixed = np.flatnonzero(target.min(axis=1) < target.max(axis=1))
                if depth == max_depth or not len(mixed):
                    continue
                if size < FEW_ROWS:
                    feature[nodes[mixed]], cut[nodes[mixed]] = _split_few(codes[at[mixed]], w[mixed], target[mixed], least)
                elif split := best_split(histogram(codes[at[0]], w[0], target[0], bins), least):
                    feature[nodes], cut[nodes] = split
        inner = feature >= 0
        count += len(sizes)
        levels.append((feature, cut, np.where(inner, count + 2 * (np.cumsum(inner) - 1), -1), value))
        if not inner.any():
            break
        node = np.repeat(np.arange(len(sizes)), sizes)
        rows, node = rows[inner[node]], node[inner[node]]
        child = 2 * (np.cumsum(inner) - 1)[node] + (codes[rows, feature[node]] > cut[node])
        rows, sizes = rows[np.argsort(child, kind="stable")], np.bincount(child, minlength=2 * inner.sum())
    return Tree.of(*map(np.concatenate, zip(*levels)))


def route(codes: np.ndarray, splits: dict[int, tuple[int, int]]) -> np.ndarray:
    """Number of the node that each row reaches by these splits; the children of node i are 2i and 2i + 1."""
    node = np.ones(len(codes), np.int64)
    for number in sorted(splits):
        feature, cut = splits[number]
        here = np.flatnonzero(node == number)
        node[here] = 2 * number + (codes[here, feature] > cut)
    return node


def graft(splits: dict[int, tuple[int, int]], parts: dict[int, Tree]) -> Tree:
    """One tree of the upper ``splits`` and the parts grown below them."""
    numbers, nodes = [1], []
    for number in numbers:
        if number in splits:
            nodes.append((*splits[number], len(numbers), 0.0))
            numbers += [2 * number, 2 * number + 1]
        else:
            nodes.append((-1, 0, -1, 0.0))
    pieces, size = [Tree.of(*zip(*nodes))], len(nodes)
    for slot, number in enumerate(numbers):
        if number not in splits:
            part = parts[number]
            left = np.where(part.feature >= 0, part.left + size - 1, -1)
            for whole, column in zip((pieces[0].feature, pieces[0].cut, pieces[0].left, pieces[0].value), (part.feature, part.cut, left, part.value)):
                whole[slot] = column[0]
            pieces.append(Tree(part.feature[1:], part.cut[1:], left[1:], part.value[1:]))
            size += len(left) - 1
    return Tree.of(*(np.concatenate([getattr(p, c) for p in pieces]) for c in ("feature", "cut", "left", "value")))


def leaf_values(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """Prediction for each row."""
    at, live = np.zeros(len(codes), np.int32), np.arange(len(codes))
    while live.size:
        node = at[live]
        feature = tree.feature[node]
        inner = feature >= 0
        live, node, feature = live[inner], node[inner], feature[inner]
        at[live] = tree.left[node] + (codes[live, feature] > tree.cut[node])
    return tree.value[at]


def add_shuffled(tree: Tree, codes: np.ndarray, others: np.ndarray, groups: np.ndarray, value: np.ndarray, change: np.ndarray) -> None:
    """Add each row's prediction to ``value``, and to ``change`` how it differs when a group of features takes the other row's values.

    A group changes a path only from the first node on where the other row's
    value goes the other way, so only such paths are walked, from there.
    """
    seen = np.zeros(change.shape, bool)
    at, live, turns = np.zeros(len(codes), np.int32), np.arange(len(codes)), []
    while live.size:
        node = at[live]
        feature = tree.feature[node]
        inner = feature >= 0
        live, node, feature = live[inner], node[inner], feature[inner]
        cut, left = tree.cut[node], tree.left[node]
        own, other = codes[live, feature] > cut, others[live, feature] > cut
        turned = np.flatnonzero(own != other)
        row, group = live[turned], groups[feature[turned]]
        new = ~seen[row, group]
        row, group = row[new], group[new]
        seen[row, group] = True
        turns.append((row, group, (left + other)[turned[new]]))
        at[live] = left + own
    own_value = tree.value[at]
    value += own_value
    row, group, at = (np.concatenate(x) for x in zip(*turns))
    live = np.arange(len(row))
    while live.size:
        node = at[live]
        feature = tree.feature[node]
        inner = feature >= 0
        live, node, feature = live[inner], node[inner], feature[inner]
        source = row[live]
        x = np.where(groups[feature] == group[live], others[source, feature], codes[source, feature])
        at[live] = tree.left[node] + (x > tree.cut[node])
    change[row, group] += tree.value[at] - own_value[row]
