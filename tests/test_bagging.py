"""Sampler and forest properties on small made-up training sets."""

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from nextbuy.operators import bagging, trees
from nextbuy.plans import modeling
from nextbuy.workspace import session_conf


def toy_examples(spark, n_neg=60, n_pos=6):
    # Negatives have distinct one-feature vectors; positives share two vectors.
    rows = [("g", f"n{i:03d}", f"n{i:03d}", [0], [float(i + 1)]) for i in range(n_neg)]
    rows += [("g", f"p{i}", f"p{i % 2}", [1], [float(i % 2 + 1)]) for i in range(n_pos)]
    ex = spark.createDataFrame(rows, "grp string, ex string, vid string, idx array<int>, val array<double>")
    pos = spark.createDataFrame([("g", f"p{i}", "T") for i in range(n_pos)], "grp string, ex string, target string")
    return ex, pos


def plan_for(spark, es, bags, k):
    counts = bagging.class_counts(es, spark.createDataFrame([("g", "T")], "grp string, target string"))
    return counts.select("grp", "target", F.lit(bags).alias("bags"), F.lit(k).alias("k"), "distinct_negatives")


def test_class_counts(spark):
    ex, pos = toy_examples(spark)
    es = bagging.example_set(ex, pos)
    (r,) = bagging.class_counts(es, spark.createDataFrame([("g", "T")], "grp string, target string")).collect()
    assert (r.positives, r.negatives, r.distinct_positives, r.distinct_negatives) == (6, 60, 2, 60)


def draws(spark, es, seed, margin=8.0, bags=5, k=4):
    d = bagging.draw_negatives(es, plan_for(spark, es, bags, k), seed, margin)
    return sorted((r.bag, r.vid) for r in d.collect())


def test_each_bag_has_k_distinct_negatives_and_is_repeatable(spark):
    ex, pos = toy_examples(spark)
    es = bagging.example_set(ex, pos)
    a = draws(spark, es, 42)
    assert a == draws(spark, es, 42)
    assert a != draws(spark, es, 7)
    for b in range(1, 6):
        vids = [v for bag, v in a if bag == b]
        assert len(vids) == 4 and len(set(vids)) == 4 and all(v.startswith("n") for v in vids)


def test_short_bags_fall_back_to_the_exact_draw(spark):
    ex, pos = toy_examples(spark)
    es = bagging.example_set(ex, pos)
    # A negative margin leaves most bags short of candidates; the redraw must give the same bags.
    assert draws(spark, es, 42, margin=-1.9) == draws(spark, es, 42)


def test_draw_does_not_depend_on_partitioning(spark):
    ex, pos = toy_examples(spark)
    a = draws(spark, bagging.example_set(ex.repartition(7), pos), 42)
    b = draws(spark, bagging.example_set(ex.coalesce(1), pos), 42)
    assert a == b


def test_forest_separates_a_planted_feature():
    rng = np.random.default_rng(0)
    X = rng.integers(0, 5, size=(200, 10)).astype(float)
    y = (X[:, 3] >= 3).astype(int)
    blob = trees.fit_forest(X, y, trees.forest_seed(1, "t", 1))
    forest = trees.load_forest(blob)
    assert (trees.predict_forest(forest, X) == y).mean() > 0.97
    assert trees.fit_forest(X, y, trees.forest_seed(1, "t", 1)) == blob


def test_draw_is_exact_when_a_bag_is_ranked_in_bins(spark, monkeypatch):
    ex, pos = toy_examples(spark)
    es = bagging.example_set(ex, pos)
    whole = draws(spark, es, 42, bags=3, k=25)
    monkeypatch.setattr(bagging, "RANKED_ROWS", 4)
    assert draws(spark, es, 42, bags=3, k=25) == whole


def test_vectors_are_named_by_their_exact_amounts(spark):
    cells = "array<struct<i: int, v: decimal(28,2)>>"
    rows = [([(0, Decimal(v))],) for v in ("90000000000000.01", "90000000000000.02", "90000000000000.010")] + [([(1, Decimal("90000000000000.01"))],), ([],)]
    names = [r[0] for r in spark.createDataFrame(rows, f"e {cells}").select(bagging.vector_id(F.col("e"))).collect()]
    assert names[0] == names[2] and len(set(names)) == 4 and all(len(n) == 32 for n in names)


def test_forest_finds_a_signal_among_constant_features():
    rng = np.random.default_rng(1)
    X = np.zeros((160, 78))
    X[:, 5], X[:, 40] = rng.integers(0, 30, 160), np.arange(160) % 2
    blob = trees.fit_forest(X, (X[:, 40] == 1).astype(int), trees.forest_seed(1, "t", 1))
    assert (trees.predict_forest(trees.load_forest(blob), X) == X[:, 40]).all()
    gains = trees.split_gains(blob)
    assert gains[40] > gains[5] >= 0 and gains.sum() == gains[5] + gains[40]


def test_a_large_bag_is_sampled_and_a_small_one_is_not(spark):
    rows = spark.range(20_000).select(F.lit("T").alias("target"), F.lit(1).alias("bag"), F.col("id").cast("string").alias("ex"), (F.col("id") % 2).alias("label"), F.lit(10_000).alias("k"))
    kept = {r["label"]: r["count"] for r in bagging.bounded_bags(rows, 4_000, 42).groupBy("label").count().collect()}
    assert all(1_800 < n < 2_200 for n in kept.values()) and len(kept) == 2
    assert bagging.bounded_bags(rows, 20_000, 42).count() == 20_000


def made_up_bags(spark, n_bags=3):
    rng = np.random.default_rng(3)
    rows = []
    for grp in ("g1", "g2"):
        for bag in range(1, n_bags + 1):
            for i in range(40):
                x = rng.integers(0, 4, size=3).astype(float)
                rows.append((grp, f"T{grp}", bag, f"e{i:02d}", int(x[0] + x[2] >= 4), [0, 1, 2], x.tolist(), 3))
    return spark.createDataFrame(
        rows, "grp string, target string, bag int, ex string, label int, idx array<int>, val array<double>, n_features int"
    )


def test_models_carry_the_split_gains_of_their_forests(spark):
    models = bagging.fit_bag_forests(made_up_bags(spark), 7).collect()
    assert models and all(r.gains == trees.split_gains(bytes(r.model)).tolist() for r in models)


def test_bags_of_a_single_group_meet_their_feature_count_without_a_cartesian_product(spark, monkeypatch, capsys):
    ex, pos = toy_examples(spark)
    es = bagging.example_set(ex, pos)
    members = es.members.select(F.lit("g").alias("grp"), F.lit("T").alias("target"), F.lit(1).alias("bag"), "vid", "ex", F.col("ex").startswith("p").cast("int").alias("label"), F.lit(33).alias("k"))
    cut = modeling.cut
    monkeypatch.setattr(modeling, "cut", lambda df: (df.explain(), cut(df))[1])
    sizes = spark.createDataFrame([("g", 2)], "grp string, n_features int")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as for tables too large to be sent by themselves
        assert modeling.fit_models(members, es, sizes, modeling.ForestSettings()).count() == 1
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "CartesianProduct" not in plans


def test_only_vectors_with_a_positive_smallest_example_are_looked_up(spark):
    # 200 examples share one vector. The two smallest bought A, the second one also every other target.
    ex = spark.createDataFrame([("g", f"e{i:03d}", "v", [0], [1.0]) for i in range(200)], "grp string, ex string, vid string, idx array<int>, val array<double>")
    others = [f"T{i}" for i in range(20)]
    pos = spark.createDataFrame([("g", "e000", "A"), ("g", "e001", "A")] + [("g", "e001", t) for t in others], "grp string, ex string, target string")
    es = bagging.example_set(ex, pos)
    drawn = spark.createDataFrame([("g", t, 1, "v", "e000") for t in ["A", *others]], "grp string, target string, bag int, vid string, rep string")
    assert [r.target for r in bagging.positive_representatives(es, drawn).collect()] == ["A"]
    found = {r.target: r.ex for r in bagging.negative_representatives(es, drawn, pos).collect()}
    assert found == {"A": "e002"} | dict.fromkeys(others, "e000")
