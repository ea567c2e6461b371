"""The store predictor's reports against counts made in plain Python from its own tables."""

import itertools
from collections import Counter, defaultdict

import pytest

from nextbuy.operators.store_features import feature_columns
from nextbuy.plans import pattern_jobs, store_jobs
from nextbuy.plans.store import StorePredictor, score_store_file


@pytest.fixture(scope="module")
def predictor(spark, data_root):
    return StorePredictor.from_tables(spark, f"{data_root}/odd")


@pytest.fixture(scope="module")
def votes(predictor):
    return predictor.forest_votes().collect()


@pytest.fixture(scope="module")
def bought(predictor):
    rows = predictor.activity.filter("source = 'order' and dates >= '2015-10-01' and dates < '2015-11-01'").select("storeid", "userid").distinct().collect()
    users = {r[0] for r in predictor.scoring_table().select("userid").collect()}
    return {tuple(r) for r in rows if r["userid"] in users}


def test_predictions_are_the_unanimous_votes(predictor, votes):
    agreed = {(r.userid, r.storeid) for r in votes if r.votes == r.bags}
    assert agreed and {tuple(r) for r in predictor.predictions().collect()} == agreed
    flags = {r["userid"]: r for r in predictor.prediction_flags().collect()}
    assert {(u, str(int(c[-2:]))) for u, r in flags.items() for c in r.asDict() if c != "userid" and r[c]} == agreed


def test_vote_curve(predictor, votes, bought):
    got = {(r.storeid, r.level): (r.predicted, r.actual, r.hits) for r in predictor.vote_curve([10, 55, 100]).collect()}
    want = {}
    for store, level in itertools.product(predictor.settings.stores, (10, 55, 100)):
        found = {(r.storeid, r.userid) for r in votes if r.storeid == store and r.votes * 100 >= level * r.bags}
        actual = {x for x in bought if x[0] == store}
        want[store, level] = (len(found), len(actual), len(found & actual))
    assert got == want
    assert {r.storeid: (r.predicted, r.actual, r.hits) for r in predictor.backtest().collect()} == {s: v for (s, level), v in want.items() if level == 100}


def test_confusion_matrix_scores_every_training_row(predictor):
    from nextbuy.plans.modeling import vote

    table = predictor.training_table()
    users = predictor._vectors(table, feature_columns(table)).withColumnRenamed("ex", "key")
    bags = {r.storeid: r.bags for r in predictor.bag_plan().collect() if r.status == "fitted"}
    labels = {r["userid"]: r for r in table.collect()}
    want = Counter()
    for r in vote(users, predictor.models()).collect():
        want[r.target, str(labels[r.key][f"y_s{int(r.target):02d}"]), str(int(r.votes == bags[r.target]))] += 1
    assert {(r.storeid, r.real, r.fit): r.n for r in predictor.confusion_matrix().collect()} == dict(want)


def test_feature_importance_is_a_share(predictor):
    rows = predictor.feature_importance().collect()
    per_store = defaultdict(list)
    for r in rows:
        per_store[r.storeid].append(r)
    assert set(per_store) == {r.storeid for r in predictor.bag_plan().collect() if r.status == "fitted"}
    table = predictor.training_table()
    values = table.select(feature_columns(table)).toPandas().nunique()
    varies = set(values[values > 1].index)
    for of_store in per_store.values():
        assert len({(r.feature_storeid, r.source, r.lag) for r in of_store}) == 78 and abs(sum(r.importance for r in of_store) - 1) < 1e-9
        assert all(r.importance == 0 for r in of_store if f"f_s{int(r.feature_storeid):02d}_l{r.lag}_{r.source}" not in varies)


def test_repeated_seed_changes_no_prediction(spark, data_root, predictor):
    same = store_jobs.prediction_stability(spark, f"{data_root}/odd", (42, 42)).collect()
    counts = Counter(r.storeid for r in predictor.predictions().collect())
    users = predictor.scoring_table().count()
    assert {tuple(r) for r in same} == {(s, users, counts[s], counts[s]) for s in predictor.settings.stores}


def test_written_lines_are_scored_from_the_file(predictor, bought, tmp_path):
    # Lines made up for the test, with every kind of unreadable one.
    users = sorted({u for _, u in bought})[:3]
    a, b, c = users
    lines = [f"{a}^1,2,2", f"{a}^3", f"{b}^13", "no separator", "^1", f"{b}^1,,2", f"{b}^01", f"{b}^14", f"{b}^", "", "x^y^5", "\u5546\u5e97^7"]
    (tmp_path / "lines.txt").write_bytes(b"\n".join([*(x.encode("big5") for x in lines), b"\xff\xff^1"]) + b"\n")
    predicted = {(a, "1"), (a, "2"), (a, "3"), (b, "13"), ("x^y", "5"), ("\u5546\u5e97", "7")}
    month = predictor.activity.filter("source = 'order' and dates = '2015-10-01' and storeid <> ''").select("userid", "storeid").collect()
    actual = {tuple(r) for r in month}
    want = {u: tuple(sum(x[0] == u for x in s) for s in (predicted, actual, predicted & actual)) for u, _ in predicted | actual}
    assert {r[0]: tuple(r[1:]) for r in score_store_file(predictor, str(tmp_path / "lines.txt")).collect()} == want


def test_bundles_equal_a_count_of_all_subsets(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/order_lines_raw.parquet").collect()
    baskets = defaultdict(set)
    for r in lines:
        if r.order_no and r.store_id and r.cat1 and r.cat2:
            baskets[r.order_no].add(f"{r.store_id}.{r.cat1}.{r.cat2}")
    counts = Counter(c for b in baskets.values() for n in range(1, len(b) + 1) for c in itertools.combinations(sorted(b), n))
    want = {
        (tuple(x for x in c if x != adds), adds, n, counts[tuple(x for x in c if x != adds)], counts[(adds,)], len(baskets))
        for c, n in counts.items() if n >= 5 and len(c) > 1 for adds in c
    }
    got = pattern_jobs.category_bundles(spark, f"{data_root}/odd").collect()
    assert {(tuple(r.given), *r[1:]) for r in got} == want and len(got) == len(want)
