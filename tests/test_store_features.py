import datetime as dt

from pyspark.sql import functions as F

from nextbuy.operators import store_features as sf
from nextbuy.plans.store import StorePredictor, rule_predictions
from nextbuy.operators.submission import store_lines
from tests.fixtures import refined_logs


def store_logs(spark):
    orders, views = refined_logs(spark)
    cut = F.col("dates") < F.lit(dt.date(2015, 10, 1))
    return orders.filter(cut).select("userid", "storeid", "dates"), views.filter(cut).select("userid", "storeid", "dates")


def test_lag_counts_and_training_rows(spark):
    o, v = store_logs(spark)
    t = sf.store_training_table(sf.store_activity(o, v))
    rows = {r.userid: r.asDict() for r in t.collect()}
    assert set(rows) == {"u1", "u2", "u5", "u6"}  # u3 only buys in September: no training row
    u1 = {k: x for k, x in rows["u1"].items() if k.startswith("f_") and x}
    assert u1 == {"f_s01_l1_view": 1, "f_s01_l2_order": 1, "f_s01_l3_order": 2, "f_s01_l3_view": 1}
    u2 = {k: x for k, x in rows["u2"].items() if k.startswith("f_") and x}
    assert u2 == {"f_s01_l1_order": 1, "f_s01_l2_view": 2, "f_s11_l2_order": 1}
    assert rows["u1"]["y_s01"] == 1 and rows["u2"]["y_s02"] == 1 and rows["u5"]["y_s01"] == 0
    # Every store, lag and source has a column, also without events.
    assert [c for c in t.columns if c.startswith("f_")] == sf.feature_names(sf.STORES) and len(sf.feature_names(sf.STORES)) == 78
    assert len([c for c in t.columns if c.startswith("y_")]) == 13


def test_stores_with_empty_months_keep_their_features(spark):
    o, v = store_logs(spark)
    assert tuple(StorePredictor(o, v).feature_match().first()) == (78, 78, True)


def test_bag_plan(spark):
    o, v = store_logs(spark)
    p = StorePredictor(o, v)
    plan = {r.storeid: r for r in p.bag_plan().collect()}
    assert (plan["1"].positives, plan["1"].negatives, plan["1"].distinct_negatives, plan["1"].bags) == (1, 3, 2, 2)
    assert (plan["2"].positives, plan["2"].distinct_negatives, plan["2"].bags, plan["2"].status) == (1, 2, 2, "fitted")
    assert (plan["11"].bags, plan["11"].status) == (0, "no_positives")
    assert len(plan) == 13


def test_bag_members_are_balanced_and_distinct(spark):
    o, v = store_logs(spark)
    p = StorePredictor(o, v)
    m = p.bag_members().filter(F.col("storeid") == "1").collect()
    for bag in (1, 2):
        rows = [r for r in m if r.bag == bag]
        assert sorted(r.userid for r in rows if r.label == 1) == ["u1"]
        neg = [r.userid for r in rows if r.label == 0]
        assert len(neg) == 1 and neg[0] in {"u2", "u5", "u6"}


def test_rule_lines_sort_stores_numerically(spark):
    scoring = spark.createDataFrame(
        [("u1", 1, 0, 2), ("u2", 0, 0, 0)], "userid string, f_s02_l1_order long, f_s03_l1_order long, f_s10_l1_order long"
    )
    lines = store_lines(rule_predictions(scoring, ["2", "3", "10"])).collect()
    assert [r.line for r in lines] == ["u1^2,10"]


def test_sorted_stores_numeric_then_text(spark):
    orders = spark.createDataFrame([("10",), ("2",), ("x",), ("1",), ("",), (None,), ("2",)], "storeid string")
    got = [(r.storeid, r.position) for r in sf.sorted_stores(orders).orderBy("position").collect()]
    assert got == [("1", 1), ("2", 2), ("10", 3), ("x", 4)]


def test_feature_match_reports_differences(spark):
    a = spark.createDataFrame([("u", 1, 2, 0)], "userid string, f_s01_l1_order long, f_s01_l1_view long, y_s01 int")
    b = spark.createDataFrame([("u", 1, 2)], "userid string, f_s01_l1_view long, f_s01_l1_order long")
    (r,) = sf.feature_match(a, a.drop("y_s01")).collect()
    assert (r.training_features, r.scoring_features, r.matches) == (2, 2, True)
    (r,) = sf.feature_match(a, b).collect()
    assert r.matches is False
