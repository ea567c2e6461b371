"""A small classification forest in NumPy, fitted inside one Spark task per bag.

The jobs fit thousands of forests on small class-balanced bags; starting one
MLlib job per bag would cost about a second each. Spark groups the bags and
this helper fits each group's forest in its task.

The forest follows the usual random-forest recipe: bootstrap samples, Gini
splits over ``floor(sqrt(p))`` randomly chosen features per node, trees grown
until their leaves are pure or cannot be split, and a majority vote of the
trees (an even split votes 0). Only features that vary in the bag count and are
drawn; a node in which none of its drawn features varies draws again, so sparse
features do not end trees early. A leaf with an even class split takes a class
drawn from the forest's seeded generator at fit time, so scoring is
deterministic.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, replace

import numpy as np

TREES = 20
#: Steps down the trees between two looks at which rows have reached a leaf.
STEPS = 8
#: Pairs of a node and a feature that are looked at together when a forest is fitted.
BLOCK_CELLS = 1 << 19
#: A node with so many samples, and a quarter as many as there are bins at least, keeps its counts by feature and value.
LARGE_NODE = 300
#: A node of a serialized forest. All forests of a model are read before scoring, so their bytes are used as they are.
_NODE = np.dtype([("feat", "<i4"), ("thr", "<f8"), ("left", "<i4"), ("right", "<i4"), ("cls", "i1")])


def forest_seed(seed: int, *key) -> np.random.Generator:
    """A generator seeded by ``seed`` and a key, identical in every process."""
    tag = zlib.crc32("|".join(str(k) for k in key).encode("utf-8"))
    return np.random.default_rng([int(seed) & 0xFFFFFFFF, tag])


def dense_matrix(idx_lists, val_lists, n_features: int) -> np.ndarray:
    """Rows of (indices, values) pairs as a dense float matrix (missing cells are 0)."""
    n = len(idx_lists)
    X = np.zeros((n, n_features), dtype=np.float64)
    if n == 0:
        return X
    lens = np.fromiter((len(a) for a in idx_lists), dtype=np.int64, count=n)
    if lens.sum() == 0:
        return X
    rows = np.repeat(np.arange(n), lens)
    cols = np.concatenate([np.asarray(a, dtype=np.int64) for a in idx_lists])
    vals = np.concatenate([np.asarray(a, dtype=np.float64) for a in val_lists])
    X[rows, cols] = vals
    return X


class _Nodes:
    """Growable node arrays shared by all trees of a forest (node ``t`` is the root of tree ``t``)."""

    def __init__(self, roots: int):
        cap = max(64, 4 * roots)
        self.feat = np.full(cap, -1, dtype=np.int32)
        self.thr = np.zeros(cap, dtype=np.float64)
        self.left = np.full(cap, -1, dtype=np.int32)
        self.right = np.full(cap, -1, dtype=np.int32)
        self.cls = np.zeros(cap, dtype=np.int8)
        self.n = roots

    def add(self, count: int) -> np.ndarray:
        need = self.n + count
        if need > len(self.feat):
            cap = max(need, 2 * len(self.feat))
            for name, fill in (("feat", -1), ("thr", 0.0), ("left", -1), ("right", -1), ("cls", 0)):
                old = getattr(self, name)
                grown = np.full(cap, fill, dtype=old.dtype)
                grown[: len(old)] = old
                setattr(self, name, grown)
        ids = np.arange(self.n, need)
        self.n = need
        return ids


def _distinct_rows(X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the distinct rows, and for every row the number of its distinct row."""
    if not X.size:
        return np.arange(min(1, len(X))), np.zeros(len(X), np.int64)
    whole = np.ascontiguousarray(X).view(np.dtype((np.void, X.itemsize * X.shape[1]))).ravel()
    _, first, same = np.unique(whole, return_index=True, return_inverse=True)
    return first, same


class _Cells:
    """Distinct rows, each cell as the place of its value among all values: places are small and compare as the values do."""

    def __init__(self, X: np.ndarray):
        self.n_columns = X.shape[1]
        self.values = np.unique(np.append(X[X != 0], 0.0))
        self.zero = int(np.searchsorted(self.values, 0.0))
        self.places = np.full(X.shape, self.zero, np.min_scalar_type(len(self.values)))
        self.places[X != 0] = np.searchsorted(self.values, X[X != 0])

        # The bins: every value that a feature takes, by feature and in ascending order, zero always among them.
        row, column = np.nonzero(X)
        size, every = len(self.values), np.arange(self.n_columns)
        self.count = np.bincount(row, minlength=len(X))
        self.start = np.cumsum(self.count) - self.count
        keys = np.concatenate((column * size + self.places[row, column], every * size + self.zero))
        bins, place = np.unique(keys, return_inverse=True)
        self.bin, self.zero_bin = place[: len(row)], place[len(row) :]
        self.bin_column, self.bin_value = bins // max(1, size), self.values[bins % max(1, size)]
        self.first_bin = np.searchsorted(self.bin_column, every)
        self.large = max(LARGE_NODE, len(bins) // 4)

    def of(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return self.places.ravel().take(rows * self.n_columns + columns)

    def binned(self, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The weight of the rows in every bin."""
        count = self.count[rows]
        cell = np.arange(count.sum()) + np.repeat(self.start[rows] + count - np.cumsum(count), count)
        out = np.bincount(self.bin[cell], np.repeat(weight, count), len(self.bin_column))
        out[self.zero_bin] = weight.sum() - np.add.reduceat(out, self.first_bin)
        return out


@dataclass
class _LargeNode:
    """A node that keeps its counts in every bin. The larger child's are what the smaller child's leave of them."""

    at: int
    rows: np.ndarray
    weight: np.ndarray
    ys: np.ndarray
    n: np.ndarray
    pos: np.ndarray

    def split(self, cells: _Cells, feature: int, place: int, children: int) -> tuple[list[_LargeNode], list[tuple]]:
        """The children at ``children`` and after it: those that are large, and the samples of the others."""
        right = cells.of(self.rows, feature) > place
        parts = [(children + i, self.rows[x], self.weight[x], self.ys[x]) for i, x in enumerate((~right, right))]
        parts.sort(key=lambda x: len(x[1]))
        (small, large), nodes = parts, []
        if len(large[1]) < cells.large:
            return [], parts
        n, pos = cells.binned(small[1], small[2]), cells.binned(small[1], small[3])
        nodes.append(_LargeNode(*large, self.n - n, self.pos - pos))
        if len(small[1]) < cells.large:
            return nodes, [small]
        return [*nodes, _LargeNode(*small, n, pos)], []


def _feature_orders(rng: np.random.Generator, n_nodes: int, p: int) -> np.ndarray:
    """The features in a random order for each node."""
    keys = rng.random((n_nodes, p))
    if p > 1 << 11:
        return np.argsort(keys, axis=1)
    # A key has 53 bits. With the feature in the other 11, sorting numbers does what sorting positions would.
    whole = (keys * 2.0**53).astype(np.uint64) << np.uint64(11) | np.arange(p, dtype=np.uint64)
    whole.sort(axis=1)
    return (whole & np.uint64((1 << 11) - 1)).astype(np.int64)


def _split_level(cells: _Cells, rows, weight, ys, node_of, cnt, pos, rng, mtry, large=()):
    """Best Gini split of every node of one level: (feature, threshold, impurity) per node; feature -1 if none.

    ``node_of`` gives each sample's local node in ascending order; every node holds
    both classes. The samples of ``large`` nodes are not among these; their counts
    are used instead. Each node goes through the features in an order of its own,
    ``mtry`` at a time, until one of them can split it. Nodes are taken in blocks, so
    memory does not follow their number.
    """
    n_nodes, p = len(cnt), cells.n_columns
    out = feat, thr, best = np.full(n_nodes, -1), np.zeros(n_nodes), np.full(n_nodes, np.inf)
    if not p:
        return out
    ends = np.searchsorted(node_of, np.arange(n_nodes + 1))
    at = 0
    while at < n_nodes:
        # A block has few nodes and few samples, but one node at least.
        to = min(at + max(1, BLOCK_CELLS // p), int(np.searchsorted(ends, ends[at] + BLOCK_CELLS // mtry, "right")) - 1)
        to = min(max(to, at + 1), n_nodes)
        orders = _feature_orders(rng, to - at, p)
        counted = [x for x in large if at <= x.at < to]
        step = max(1, BLOCK_CELLS // len(cells.bin_column))
        for i in range(0, len(counted), step):
            part = counted[i : i + step]
            own = np.array([x.at for x in part])
            for whole, found in zip(out, _best_of_counts(cells, part, cnt[own], pos[own], orders[own - at], mtry)):
                whole[own] = found
        # Samples of a node differ in some feature, so only a node with a single one has no split.
        left = np.flatnonzero(np.diff(ends[at : to + 1]) > 1)
        for turn in range(0, p, mtry):
            if not len(left):
                break
            count = ends[at + left + 1] - ends[at + left]
            local = np.repeat(np.arange(len(left)), count)
            own = np.arange(len(local)) + (ends[at + left + 1] - np.cumsum(count))[local]
            found, *split = _best_of(cells, rows[own], weight[own], ys[own], local, cnt[at + left], pos[at + left], orders[left, turn : turn + mtry])
            for whole, part in zip(out, split):
                whole[at + left[found]] = part
            left = np.delete(left, found)
        at = to
    return out


def _between(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Thresholds that part two neighbouring values, also where no number lies between them."""
    middle = (low + high) / 2.0
    return np.where(middle < high, middle, low)


def _best_of_counts(cells: _Cells, nodes: list[_LargeNode], cnt, pos, orders, mtry):
    """Best split of large nodes by their counts: (feature, threshold, impurity) per node."""
    n, column = np.stack([x.n for x in nodes]), cells.bin_column
    # The bins of every feature sum up to the node.
    n_left = np.cumsum(n, axis=1) - column * cnt[:, None]
    y_left = np.cumsum(np.stack([x.pos for x in nodes]), axis=1) - column * pos[:, None]
    node, at = np.nonzero((n > 0) & (n_left < cnt[:, None]))
    place = np.empty_like(orders)
    np.put_along_axis(place, orders, np.arange(orders.shape[1])[None, :], axis=1)
    drawn = place[node, column[at]]
    turn = np.minimum.reduceat(drawn, np.searchsorted(node, np.arange(len(nodes)))) // mtry
    own = np.flatnonzero(drawn // mtry == turn[node])
    node, at, drawn = node[own], at[own], drawn[own]
    nl, lp = n_left[node, at], y_left[node, at]
    nr, rp = cnt[node] - nl, pos[node] - lp
    imp = lp * (nl - lp) / nl + rp * (nr - rp) / nr
    best = np.minimum.reduceat(imp, np.searchsorted(node, np.arange(len(nodes))))
    # Ties go to the feature drawn first, then to its lowest value.
    hit = np.flatnonzero(imp == best[node])
    hit = hit[np.lexsort((at[hit], drawn[hit], node[hit]))]
    at = at[hit[np.append(True, node[hit][1:] != node[hit][:-1])]]
    after = np.argmax((n > 0) & (np.arange(len(column)) > at[:, None]), axis=1)
    return column[at], _between(cells.bin_value[at], cells.bin_value[after]), best


def _best_of(cells: _Cells, rows, weight, ys, node_of, cnt, pos, drawn):
    """Best split over the ``drawn`` features of each node: the nodes that have one, then as :func:`_split_level`.

    Most cells are zero, so only the others are looked at: the samples of a node
    with a zero are those that are left of the node.
    """
    m = drawn.shape[1]
    places = cells.of(rows[:, None], drawn[node_of]).ravel()
    filled = np.flatnonzero(places != cells.zero)
    owner = filled // m
    # Columns are numbered in the order of node and draw; zeros are one value more of a column.
    column = filled + (node_of - np.arange(len(node_of)))[owner] * m
    w, wy = weight[owner], ys[owner]
    n_columns = len(cnt) * m
    zeros = np.repeat(cnt, m) - np.bincount(column, w, n_columns)
    zeros_y = np.repeat(pos, m) - np.bincount(column, wy, n_columns)
    seen = np.zeros(n_columns, bool)
    seen[column] = True
    with_zeros = np.flatnonzero(seen & (zeros > 0))
    size = len(cells.values)
    at = np.concatenate((column * size + places[filled], with_zeros * size + cells.zero))
    order = np.argsort(at)
    at = at[order]
    n_left = np.cumsum(np.concatenate((w, zeros[with_zeros]))[order])
    y_left = np.cumsum(np.concatenate((wy, zeros_y[with_zeros]))[order])
    last = np.flatnonzero(np.append(at[1:] != at[:-1], True)) if len(at) else np.zeros(0, np.int64)
    at, n_left, y_left = at[last], n_left[last], y_left[last]
    column = at // size
    inner = np.flatnonzero(column[1:] == column[:-1])
    if not len(inner):
        return [np.zeros(0, np.int64)] * 4
    # A column's sums start where those of the columns before it end.
    node = column // m
    first = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    start = np.repeat(first, np.diff(np.append(first, len(column))))[inner] - 1
    before_n, before_y = np.where(start < 0, 0.0, n_left[start]), np.where(start < 0, 0.0, y_left[start])
    cn = node[inner]
    nl, lp = n_left[inner] - before_n, y_left[inner] - before_y
    nr, rp = cnt[cn] - nl, pos[cn] - lp
    imp = lp * (nl - lp) / nl + rp * (nr - rp) / nr
    # Ties go to the feature drawn first, then to its lowest value.
    first = np.flatnonzero(np.append(True, cn[1:] != cn[:-1]))
    best = np.minimum.reduceat(imp, first)
    hit = np.flatnonzero(imp == np.repeat(best, np.diff(np.append(first, len(cn)))))
    hit = hit[np.append(True, cn[hit][1:] != cn[hit][:-1])]
    chosen = inner[hit]
    return cn[first], drawn.ravel()[column[chosen]], _between(cells.values[at[chosen] % size], cells.values[at[chosen + 1] % size]), best


def fit_forest(X: np.ndarray, y: np.ndarray, rng: np.random.Generator, n_trees: int = TREES) -> bytes:
    """Fit a forest on a dense matrix and 0/1 labels; return it serialized.

    Trees are grown level by level, all trees at once: each level splits every
    open node of every tree in a handful of vectorized steps.
    """
    n, p = X.shape
    varying = np.flatnonzero(X.max(0) > X.min(0)) if n else np.zeros(0, np.int64)
    X = X[:, varying]
    mtry = max(1, int(np.floor(np.sqrt(len(varying)))))
    gains = np.zeros(p)
    nodes = _Nodes(n_trees)
    # Samples of a tree with equal features are one sample with a weight.
    distinct, same = _distinct_rows(X)
    cells = _Cells(X[distinct])
    sample = (same[rows := rng.integers(0, n, size=(n_trees, n))] + np.arange(n_trees)[:, None] * len(distinct)).ravel()
    size = n_trees * len(distinct)
    weight, ys = np.bincount(sample, minlength=size).astype(np.float64), np.bincount(sample, y[rows].ravel(), size)
    drawn = np.flatnonzero(weight)
    node_of, rows = np.divmod(drawn, max(1, len(distinct)))
    weight, ys = weight[drawn], ys[drawn]
    large = []
    if len(varying):
        for tree in np.flatnonzero(np.bincount(node_of) >= cells.large):
            r, w, q = (x[node_of == tree] for x in (rows, weight, ys))
            large.append(_LargeNode(tree, r, w, q, cells.binned(r, w), cells.binned(r, q)))
        small = ~np.isin(node_of, [x.at for x in large])
        rows, weight, ys, node_of = rows[small], weight[small], ys[small], node_of[small]
    ids, depth = np.arange(n_trees), 0
    while True:
        # ``ids`` are the nodes of this level; samples of nodes that are not large lie in their order.
        cnt, pos = np.bincount(node_of, weight, len(ids)), np.bincount(node_of, ys, len(ids))
        for x in large:
            cnt[x.at], pos[x.at] = x.weight.sum(), x.ys.sum()
        pure = (pos == 0) | (pos == cnt)
        nodes.cls[ids[pure]] = (pos[pure] == cnt[pure]).astype(np.int8)
        open_nodes = np.flatnonzero(~pure)
        if len(open_nodes) == 0:
            break
        keep, number = ~pure[node_of], np.cumsum(~pure) - 1
        rows, weight, ys, node_of = rows[keep], weight[keep], ys[keep], number[node_of[keep]]
        large = [replace(x, at=number[x.at]) for x in large if not pure[x.at]]
        ids, c, q = ids[open_nodes], cnt[open_nodes], pos[open_nodes]
        f, t, imp = _split_level(cells, rows, weight, ys, node_of, c, q, rng, mtry, large)
        ok = (f >= 0) & (imp < q * (c - q) / c - 1e-12)
        stuck = np.flatnonzero(~ok)
        if len(stuck):
            half = 2 * q[stuck] == c[stuck]
            cls = np.where(half, rng.integers(0, 2, len(stuck)), (2 * q[stuck] > c[stuck]).astype(np.int64))
            nodes.cls[ids[stuck]] = cls.astype(np.int8)
        split = np.flatnonzero(ok)
        if len(split) == 0:
            break
        parents, ids = ids[split], nodes.add(2 * len(split))
        f, t = f[split], t[split]
        nodes.feat[parents], nodes.thr[parents] = varying[f], t
        np.add.at(gains, varying[f], 2 * (q * (c - q) / c - imp)[split] / n)
        nodes.left[parents], nodes.right[parents] = ids[0::2], ids[1::2]
        depth += 1
        place = np.searchsorted(cells.values, t, side="right") - 1
        go, number = ok[node_of], np.cumsum(ok) - 1
        rows, weight, ys, s = rows[go], weight[go], ys[go], number[node_of[go]]
        parts = [(2 * s + (cells.of(rows, f[s]) > place[s]), rows, weight, ys)]
        grown = []
        for x in large:
            if ok[x.at]:
                s = number[x.at]
                still_large, others = x.split(cells, f[s], place[s], 2 * s)
                grown += still_large
                parts += [(np.full(len(rest[0]), at), *rest) for at, *rest in others]
        large = grown
        node_of, rows, weight, ys = map(np.concatenate, zip(*parts))
        order = np.argsort(node_of)
        node_of, rows, weight, ys = node_of[order], rows[order], weight[order], ys[order]
    k = nodes.n
    packed = np.zeros(k, _NODE)
    for name in _NODE.names:
        packed[name] = getattr(nodes, name)[:k]
    return np.array([n_trees, p, depth], "<i8").tobytes() + gains.astype("<f8").tobytes() + packed.tobytes()


def _unpacked(blob: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(trees, features, depth), the gains of the features, and the nodes of a serialized forest."""
    head = np.frombuffer(blob, "<i8", 3)
    gains = np.frombuffer(blob, "<f8", int(head[1]), 24)
    return head, gains, np.frombuffer(blob, _NODE, offset=24 + 8 * len(gains))


class Forest:
    """A loaded forest packed for vectorized scoring: all trees' nodes in one array.

    Node ``t`` is the root of tree ``t``. A right child follows its left sibling, and
    leaves point to themselves. Values are compared by the number of thresholds below
    them (:meth:`codes`), so that a node's left child, feature and threshold fit into
    one number and one look-up.
    """

    def __init__(self, blob: bytes):
        head, _, nodes = _unpacked(blob)
        self.n_trees, self.n_features, self.depth = map(int, head)
        self.is_leaf = nodes["feat"] < 0
        self.cls = nodes["cls"].astype(bool)
        inner = ~self.is_leaf
        self.thresholds, place = np.unique(nodes["thr"][inner], return_inverse=True)
        code = np.full(len(nodes), len(self.thresholds), np.int64)  # no value lies above the code of a leaf
        code[inner] = place
        self.code_bits, self.feature_bits = len(self.thresholds).bit_length(), self.n_features.bit_length()
        left = np.where(inner, nodes["left"], np.arange(len(nodes)))
        self.nodes = (left << self.feature_bits | np.where(inner, nodes["feat"], 0)) << self.code_bits | code

    def codes(self, values: np.ndarray) -> np.ndarray:
        """A value is above the threshold of a node exactly if its code is above the node's."""
        return np.searchsorted(self.thresholds, values).astype(np.min_scalar_type(len(self.thresholds)))


def load_forest(blob: bytes) -> Forest:
    """Deserialize a forest written by :func:`fit_forest`."""
    return Forest(blob)


def split_gains(blob: bytes) -> np.ndarray:
    """Decrease in Gini impurity by splits on each feature, weighted by the share of examples split, over all trees."""
    return _unpacked(blob)[1]


def node_count(blob: bytes) -> int:
    return len(_unpacked(blob)[2])


def predict_forest(forest: Forest, X: np.ndarray) -> np.ndarray:
    """Majority class (0/1) of a loaded forest for each row of ``X``; an even split gives 0."""
    return predict_codes(forest, forest.codes(X))


def predict_codes(forest: Forest, codes: np.ndarray) -> np.ndarray:
    """:func:`predict_forest` for rows whose values are given as the forest's codes.

    Every (tree, row) pair walks down its tree. Pairs that have reached a leaf leave
    the working set every few steps, so the work follows the paths' lengths, not the
    deepest leaf.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    cells = np.ascontiguousarray(codes).ravel()
    node = np.repeat(np.arange(forest.n_trees), n)
    at = np.tile(np.arange(n), forest.n_trees)
    votes = np.zeros(n, np.int64)
    of_feature, of_code = (1 << forest.feature_bits) - 1, (1 << forest.code_bits) - 1
    while len(node):
        cell = at * codes.shape[1]
        for _ in range(STEPS):
            test = forest.nodes.take(node)
            value = cells.take(cell + (test >> forest.code_bits & of_feature))
            node = (test >> forest.code_bits + forest.feature_bits) + (value > (test & of_code))
        done = forest.is_leaf[node]
        votes += np.bincount(at[done & forest.cls[node]], minlength=n)
        node, at = node[~done], at[~done]
    return (2 * votes > forest.n_trees).astype(np.int64)
