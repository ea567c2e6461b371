"""The split search of forests against every possible split."""

import numpy as np

from nextbuy.operators import trees


def test_split_search_over_filled_cells_finds_the_best_split():
    rng = np.random.default_rng(4)
    X = rng.integers(-2, 3, size=(60, 5)) * (rng.random((60, 5)) < 0.5).astype(float)
    y = rng.integers(0, 2, 60)
    cells = trees._Cells(X)
    one = np.ones(60)
    feat, thr, best = trees._split_level(cells, np.arange(60), one, y.astype(float), np.zeros(60, np.int64), np.array([60.0]), np.array([float(y.sum())]), rng, 5)
    impurity = lambda side: side.sum() * (len(side) - side.sum()) / len(side)
    tried = {(f, (a + b) / 2): impurity(y[X[:, f] <= a]) + impurity(y[X[:, f] > a]) for f in range(5) for v in [np.unique(X[:, f])] for a, b in zip(v, v[1:])}
    assert best[0] == min(tried.values()) == tried[int(feat[0]), float(thr[0])]


def test_a_forest_is_the_same_whether_large_nodes_keep_counts_or_not(monkeypatch):
    rng = np.random.default_rng(6)
    X = np.round(rng.normal(size=(600, 12)) * 2, 1) * (rng.random((600, 12)) < 0.4)
    y = rng.integers(0, 2, 600)
    forests = []
    for size in (10, 10**9):
        monkeypatch.setattr(trees, "LARGE_NODE", size)
        forests.append(trees.fit_forest(X, y, trees.forest_seed(1, "t", 1)))
    assert forests[0] == forests[1] and trees.load_forest(forests[0]).depth > 5


def test_neighbouring_numbers_are_parted():
    low, high = 1.0, np.nextafter(1.0, 2.0)
    X = np.array([[low], [high]] * 20)
    y = np.array([0, 1] * 20)
    forest = trees.load_forest(trees.fit_forest(X, y, trees.forest_seed(1, "t", 1)))
    assert (trees.predict_forest(forest, X) == y).all()


def test_rows_walk_down_as_their_values_say():
    rng = np.random.default_rng(7)
    X = np.round(rng.normal(size=(200, 4)), 1)
    blob = trees.fit_forest(X, rng.integers(0, 2, 200), trees.forest_seed(1, "t", 1))
    (n_trees, *_), _, nodes = trees._unpacked(blob)

    def leaf(at, x):
        node = nodes[at]
        return node["cls"] if node["feat"] < 0 else leaf(node["left"] if x[node["feat"]] <= node["thr"] else node["right"], x)

    new = np.vstack((X, rng.normal(size=(100, 4))))
    votes = [sum(int(leaf(t, x)) for t in range(n_trees)) for x in new]
    assert trees.predict_forest(trees.load_forest(blob), new).tolist() == [int(2 * v > n_trees) for v in votes]
