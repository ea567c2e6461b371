"""The category confusion matrix and skipped-target report against brute-force counts."""

import pytest
from pyspark.sql import functions as F

from nextbuy.plans.category import CategoryPredictor, example_key
from nextbuy.plans.modeling import vote


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_confusion_matrix_matches_scoring_every_example(spark, data_root, folder):
    p = CategoryPredictor.from_tables(spark, f"{data_root}/{folder}")
    got = {(r.target_id, r.real, r.fit): r.n for r in p.confusion_matrix().collect()}

    # Brute force: score every training example, repeats included, and compare with its own labels.
    examples = p._vectors(p.training_rows(), ["storeid", "period", "userid"]).select(
        F.col("storeid").alias("grp"), example_key().alias("key"), "vid", "idx", "val"
    )
    votes = vote(examples, p.models()).drop("grp")
    fitted = p.bag_plan().filter(F.col("status") == "fitted").select(F.col("target_id").alias("target"), "storeid", "bags")
    labels = p.training_rows().filter(F.col("label") == 1).select(
        F.col("storeid"), example_key().alias("key"), F.col("target_id").alias("target"), F.lit("1").alias("real")
    )
    brute = (
        votes.join(fitted, ["target"])
        .join(examples.select(F.col("grp").alias("storeid"), "key"), ["storeid", "key"])
        .join(labels, ["storeid", "key", "target"], "left")
        .groupBy(
            "target",
            F.coalesce("real", F.lit("0")).alias("real"),
            F.when(F.col("votes") == F.col("bags"), "1").otherwise("0").alias("fit"),
        )
        .count()
    )
    want = {(r.target, r.real, r.fit): r["count"] for r in brute.collect()}
    assert got == want

    plan = {r.target_id: r for r in p.bag_plan().filter(F.col("status") == "fitted").collect()}
    assert {t for t, _, _ in got} == set(plan)
    for t, row in plan.items():
        assert sum(n for (tt, real, _), n in got.items() if tt == t and real == "1") == row.positives
        assert sum(n for (tt, real, _), n in got.items() if tt == t and real == "0") == row.negatives


def test_skipped_targets_are_the_unfitted_plan_rows(spark, data_root):
    p = CategoryPredictor.from_tables(spark, f"{data_root}/odd")
    skipped = p.skipped_targets().collect()
    assert all(r.status in ("no_positives", "few_negatives", "ratio_over_100") for r in skipped)
    plan = p.bag_plan()
    assert len(skipped) + plan.filter(F.col("status") == "fitted").count() == plan.count()
