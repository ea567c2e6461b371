"""One-vs-rest examples, class counts, balanced bags, and the forests fitted on them.

Both predictors share this core. Their inputs are three tables:

* examples ``(grp, ex, vid, idx, val)``: one feature vector per training example,
  stored sparse (sorted indices of the non-zero cells and their values), so a
  missing cell equals a zero; ``vid`` names the vector (see :func:`vector_id`);
* positives ``(grp, ex, target)``: the examples labelled 1 for a target;
* targets ``(grp, target)``: every target to plan, also those never bought.

``grp`` names the examples a target is learnt from: the store for the category
model, one shared group for the store model. Targets, groups and bags are
grouping keys, never driver loops. The labels are sparse, so class counts are
computed from the positive (vector, target) pairs only, and the one-vs-rest
fan-out of examples x targets is never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.operators import trees
from nextbuy.workspace import cut, sent_if_small, ship_code

_TWO53 = float(2**53)
#: About how many candidates of a bag one task sorts at a time.
RANKED_ROWS = 10_000


def uniform_hash(*cols) -> Column:
    """A uniform number in [0, 1) from a 64-bit hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11).cast("double") / F.lit(_TWO53)


def vector_id(cells: Column) -> Column:
    """A 128-bit name of a vector's non-zero cells, an array of (index, exact value) structs.

    Equal vectors have equal names, so vectors are grouped and joined by one
    short column instead of their arrays.
    """
    return F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(seed), cells)), 16, "0") for seed in (1, 2)])


@dataclass
class ExampleSet:
    """Distinct vectors of a training set and the positive (target, vector) pairs."""

    vectors: DataFrame  # grp, vid, rep, c, idx, val: one row per distinct vector; rep = its smallest example
    members: DataFrame  # grp, ex, vid: the vector of each example
    touched: DataFrame  # grp, target, vid, p, c, pos_rep: vectors with a positive example for the target
    sizes: DataFrame  # grp, n_examples, n_vectors


def example_set(examples: DataFrame, positives: DataFrame) -> ExampleSet:
    """Group equal vectors and count positives per vector and target."""
    examples = cut(examples)
    vectors = cut(
        examples.groupBy("grp", "vid").agg(
            F.count(F.lit(1)).alias("c"), F.min("ex").alias("rep"), F.first("idx").alias("idx"), F.first("val").alias("val")
        )
    )
    members = examples.select("grp", "ex", "vid")
    touched = cut(
        positives.join(members, ["grp", "ex"])
        .groupBy("grp", "target", "vid")
        .agg(F.count(F.lit(1)).alias("p"), F.min("ex").alias("pos_rep"))
        .join(vectors.select("grp", "vid", "c"), ["grp", "vid"])
    )
    sizes = vectors.groupBy("grp").agg(F.sum("c").alias("n_examples"), F.count(F.lit(1)).alias("n_vectors"))
    return ExampleSet(vectors, members, touched, sizes)


def class_counts(es: ExampleSet, targets: DataFrame) -> DataFrame:
    """Per target: positive and negative examples, and distinct vectors in each class.

    A vector is a distinct negative for a target unless every example with it
    is positive for that target.
    """
    per_target = es.touched.groupBy("grp", "target").agg(
        F.sum("p").alias("positives"),
        F.count(F.lit(1)).alias("distinct_positives"),
        F.count_if(F.col("p") == F.col("c")).alias("pure"),
    )
    out = (
        targets.join(per_target, ["grp", "target"], "left")
        .join(sent_if_small(es.sizes), ["grp"], "left")
        .fillna(0, ["positives", "distinct_positives", "pure", "n_examples", "n_vectors"])
    )
    return out.select(
        "grp",
        "target",
        F.col("positives").cast("bigint").alias("positives"),
        (F.col("n_examples") - F.col("positives")).cast("bigint").alias("negatives"),
        F.col("distinct_positives").cast("bigint").alias("distinct_positives"),
        (F.col("n_vectors") - F.col("pure")).cast("bigint").alias("distinct_negatives"),
    )


def smallest_keys(rows: DataFrame, group: list[str], tie: str) -> DataFrame:
    """The ``k`` rows of each group with the smallest ``u``, ties by ``tie``; ``k`` and ``thr`` are columns.

    Keys are uniform in [0, thr). They are dealt into bins of about
    ``RANKED_ROWS`` wanted rows; counting the bins tells which are taken whole, and
    only the bin that holds the k-th key drops rows. No task sorts a whole group.
    """
    binned = cut(rows.withColumn("bin", F.floor(F.col("u") / F.col("thr") * F.ceil(F.col("k") / RANKED_ROWS))))
    before = Window.partitionBy(*group).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    counts = binned.groupBy(*group, "bin").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.select(*group, "bin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("taken"))
    inside = Window.partitionBy(*group, "bin").orderBy("u", tie)
    ranked = binned.join(counts, [*group, "bin"]).filter(F.col("taken") < F.col("k")).withColumn("place", F.row_number().over(inside))
    return ranked.filter(F.col("taken") + F.col("place") <= F.col("k")).select(*rows.columns)


def draw_negatives(es: ExampleSet, plan: DataFrame, seed: int, margin: float = 8.0) -> DataFrame:
    """For each planned bag, ``k`` distinct negative vectors drawn without replacement: ``grp, target, bag, vid, rep``.

    ``plan`` has ``grp, target, bags, k, distinct_negatives`` for the fitted
    targets. Each (target, bag, vector) gets a seeded uniform key; a bag takes the
    ``k`` negatives with the smallest keys, ties by vector id. That is the same as
    ranking the whole pool, but candidates are pre-filtered on a key threshold set
    ``margin`` standard deviations above ``k``, so only about ``k`` rows per bag
    reach the shuffle. A bag left short by the threshold is redrawn from its whole
    pool, so the result is exact.
    """
    wanted = F.col("k") + F.lit(margin) * F.sqrt("k") + F.lit(16.0)
    plan = plan.select("grp", "target", "bags", "k", "distinct_negatives").withColumn(
        "thr", F.least(F.lit(1.0), wanted / F.col("distinct_negatives").cast("double"))
    )
    bags = cut(plan.select("grp", "target", F.explode(F.sequence(F.lit(1), F.col("bags"))).alias("bag"), "k", "thr"))
    pure = es.touched.filter(F.col("p") == F.col("c")).select("grp", "target", "vid")

    def top_k(b: DataFrame) -> DataFrame:
        # One row per target with its bags is joined. Its bags are spread out and tried in one pass, which keeps only candidates.
        drawn = sent_if_small(b.groupBy("grp", "target", "k", "thr").agg(F.collect_list("bag").alias("bag_list")))
        tried = es.vectors.select("grp", "vid", "rep").join(drawn, ["grp"]).select("grp", "target", "vid", "rep", "k", "thr", F.explode("bag_list").alias("bag"))
        few = tried.withColumn("u", uniform_hash(F.lit(seed), "target", "bag", "vid")).filter("u < thr")
        candidates = few.join(pure, ["grp", "target", "vid"], "left_anti")
        return smallest_keys(candidates, ["grp", "target", "bag"], "vid").select("grp", "target", "bag", "vid", "rep")

    first = cut(top_k(bags))
    got = first.groupBy("grp", "target", "bag").agg(F.count(F.lit(1)).alias("n"))
    short = cut(bags.join(got, ["grp", "target", "bag"], "left").filter(F.coalesce(F.col("n"), F.lit(0)) < F.col("k")).drop("n"))
    if short.isEmpty():
        return first
    redone = top_k(short.withColumn("thr", F.lit(1.0)))
    return cut(first.join(short, ["grp", "target", "bag"], "left_anti").unionByName(redone))


def positive_representatives(es: ExampleSet, drawn: DataFrame) -> DataFrame:
    """Drawn vectors whose smallest example is positive for the target although others are not: ``(grp, target, vid)``."""
    mixed = es.touched.filter(F.col("p") < F.col("c")).select("grp", "target", "vid", "pos_rep")
    pairs = drawn.select("grp", "target", "vid", "rep").distinct().join(mixed, ["grp", "target", "vid"])
    return pairs.filter(F.col("rep") == F.col("pos_rep")).select("grp", "target", "vid")


def negative_representatives(es: ExampleSet, drawn: DataFrame, positives: DataFrame) -> DataFrame:
    """An example of each drawn vector that is negative for the target: ``(grp, target, bag, vid, ex)``.

    A vector is represented by its smallest example unless that one is positive for
    the target. Only then the smallest of its examples that is not positive is looked
    up. So a vector that very many examples share does not meet all of them once for
    every target that one of them bought.
    """
    need = positive_representatives(es, drawn)
    alt = (
        es.members.join(need, ["grp", "vid"])
        .join(positives.select("grp", "ex", "target"), ["grp", "ex", "target"], "left_anti")
        .groupBy("grp", "target", "vid")
        .agg(F.min("ex").alias("alt_ex"))
    )
    return (
        drawn.join(alt, ["grp", "target", "vid"], "left")
        .select("grp", "target", "bag", "vid", F.coalesce("alt_ex", "rep").alias("ex"))
    )


# ---------------------------------------------------------------- fitting

MODEL_SCHEMA = "grp string, target string, bag int, n_features int, n_nodes long, gains array<double>, model binary"
#: Rows of bags that a task fits forests on; a larger bag has a task of its own.
ROWS_PER_TASK = 20_000


def _fit_group(seed: int, n_trees: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ex", kind="stable").reset_index(drop=True)
        target, bag, grp = pdf["target"].iloc[0], int(pdf["bag"].iloc[0]), pdf["grp"].iloc[0]
        p = int(pdf["n_features"].iloc[0])
        X = trees.dense_matrix(pdf["idx"].tolist(), pdf["val"].tolist(), p)
        y = pdf["label"].to_numpy(dtype=np.int64)
        blob = trees.fit_forest(X, y, trees.forest_seed(seed, target, bag), n_trees)
        return pd.DataFrame(
            {
                "grp": [grp],
                "target": [target],
                "bag": [bag],
                "n_features": [p],
                "n_nodes": [trees.node_count(blob)],
                "gains": [trees.split_gains(blob)],
                "model": [blob],
            }
        )

    return fit


def bounded_bags(members: DataFrame, most_rows: int, seed: int) -> DataFrame:
    """Keep about ``most_rows`` rows of each bag: those with the smallest seeded keys.

    ``members`` has ``k``, the rows of each of its two classes. Smaller bags stay
    whole: every key lies below their limit.
    """
    key = uniform_hash(F.lit(seed), F.lit("fit"), "target", "bag", "ex")
    return members.filter(key * F.col("k") * 2 < most_rows)


def fit_bag_forests(bag_rows: DataFrame, seed: int, n_trees: int = trees.TREES) -> DataFrame:
    """One forest per (target, bag) on rows ``grp, target, bag, ex, label, idx, val, n_features``.

    ``ex`` identifies the example; rows are ordered by it before the bootstrap,
    so a forest does not depend on the order in which the shuffle delivers rows.

    Spark shuffles the bag rows by (target, bag) and each group's forest is
    fitted in its task. The rows are few bytes but much compute, so the number of
    tasks follows the rows, a few per core at least, and adaptive execution does not
    merge them. A bag must fit in a task's memory (see :func:`bounded_bags`).
    ``gains`` has what :func:`trees.split_gains` reads from the forest, for reports that
    need nothing else of it.
    """
    spark = bag_rows.sparkSession
    ship_code(spark)
    tasks = max(4 * spark.sparkContext.defaultParallelism, bag_rows.count() // ROWS_PER_TASK)
    spread = bag_rows.repartition(tasks, "target", "bag")
    return spread.groupBy("target", "bag").applyInPandas(_fit_group(seed, n_trees), MODEL_SCHEMA)
