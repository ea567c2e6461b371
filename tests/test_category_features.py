import datetime as dt

from pyspark.sql import functions as F

from nextbuy.operators import activity as act
from nextbuy.plans.category import CategoryPredictor
from nextbuy.operators.submission import category_lines
from tests.fixtures import refined_logs


def D(s):
    return dt.date.fromisoformat(s)


def test_training_rows_of_store_1(spark):
    orders, views = refined_logs(spark)
    rows = act.category_training_rows(act.covariate_response_windows(act.usable_activity(orders, views)))
    got = {
        (r.period, r.userid, r.target_id): (float(r.spend), r.views, r.label)
        for r in rows.filter(F.col("storeid") == "1").collect()
    }
    assert got[(D("2015-06-01"), "u1", "1.10.100")] == (150.0, 1, 1)
    assert got[(D("2015-07-01"), "u1", "1.10.100")] == (30.0, 0, 0)
    assert got[(D("2015-07-01"), "u2", "1.10.101")] == (0.0, 2, 1)
    assert got[(D("2015-08-01"), "u3", "1.10.100")] == (0.0, 0, 1)
    assert got[(D("2015-09-01"), "u4", "1.10.100")] == (0.0, 0, 1)
    assert got[(D("2015-08-01"), "u5", "1.10.100")] == (0.0, 1, 0)
    # store 11 is left out of the category model
    assert rows.filter(F.col("storeid") == "11").count() == 0


def test_bag_plan_matches_hand_counts(spark):
    orders, views = refined_logs(spark)
    plan = {r.target_id: r for r in CategoryPredictor(orders, views).bag_plan().collect()}
    p = plan["1.10.100"]
    assert (p.positives, p.negatives, p.distinct_positives, p.distinct_negatives, p.bags, p.status) == (4, 7, 3, 6, 2, "fitted")
    p = plan["1.10.101"]
    assert (p.positives, p.negatives, p.distinct_positives, p.distinct_negatives, p.bags) == (1, 10, 1, 7, 7)
    assert plan["1.10.102"].status == "no_positives"
    assert (plan["2.20.200"].bags, plan["2.20.200"].status) == (1, "fitted")
    assert plan["10.30.300"].status == "few_negatives"
    assert "11.40.400" not in plan


def test_scoring_rows(spark):
    orders, views = refined_logs(spark)
    rows = act.category_scoring_rows(act.usable_activity(orders, views))
    got = {(r.storeid, r.userid, r.target_id): (float(r.spend), r.views) for r in rows.collect()}
    assert got == {
        ("1", "u3", "1.10.100"): (0.0, 1),
        ("1", "u4", "1.10.100"): (60.0, 0),
        ("1", "u5", "1.10.102"): (0.0, 1),
        ("2", "u1", "2.20.200"): (0.0, 3),
        ("10", "u1", "10.30.300"): (5.0, 2),
    }


def test_support_and_lines(spark):
    orders, views = refined_logs(spark)
    support = act.interaction_support(orders, views)
    injected = spark.createDataFrame(
        [("u1", "1.10.100"), ("u1", "10.30.300"), ("u1", "2.20.200"), ("u2", "1.10.101"), ("u3", "1.10.100")],
        "userid string, target_id string",
    )
    lines = category_lines(act.keep_supported(injected, support))
    assert sorted(r.line for r in lines.collect()) == ["u1^1-10-100,10-30-300,2-20-200", "u2^1-10-101"]


def test_one_unreadable_amount_zeroes_the_cell(spark):
    rows = spark.createDataFrame(
        [("order", "1", "a", "b", "u", D("2015-06-01"), "10", "1.a.b"), ("order", "1", "a", "b", "u", D("2015-06-02"), None, "1.a.b")],
        "source string, storeid string, catid_1 string, catid_2 string, userid string, dates date, amt string, target_id string",
    ).withColumn("amt", F.col("amt").cast("decimal(18,2)")).withColumn("period", F.trunc("dates", "month"))
    (r,) = act.spend_by_target(rows).collect()
    assert float(r.spend) == 0.0 and r.orders == 2


def test_windows_serve_two_roles(spark):
    orders, views = refined_logs(spark)
    w = act.covariate_response_windows(act.usable_activity(orders, views))
    july = w.filter((F.col("userid") == "u1") & (F.col("dates") == D("2015-07-02"))).collect()
    assert sorted((r.period, r.role) for r in july) == [(D("2015-06-01"), "response"), (D("2015-07-01"), "covariate")]
