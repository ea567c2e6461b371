"""Fitting and scoring the bag forests of a planned training set, shared by both predictors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.operators import bagging, trees
from nextbuy.operators.voting import votes_for_vectors
from nextbuy.workspace import cut, sent_if_small


@dataclass
class ForestSettings:
    """How forests are fitted.

    ``max_rows_per_bag``: a forest learns from about this many rows of its bag at
    most, half of each class; larger bags are sampled by a seeded key.
    """

    seed: int = 42
    n_trees: int = trees.TREES
    max_rows_per_bag: int = 50_000


def fit_models(members: DataFrame, es: bagging.ExampleSet, n_features: DataFrame, settings: ForestSettings) -> DataFrame:
    """Model table ``grp, target, bag, n_features, n_nodes, gains, model``: a forest for every bag.

    ``members`` has ``grp, target, bag, vid, ex, label, k``; ``n_features`` has ``grp, n_features``.
    """
    kept = bagging.bounded_bags(members, settings.max_rows_per_bag, settings.seed).drop("k")
    rows = kept.join(es.vectors.select("grp", "vid", "idx", "val"), ["grp", "vid"]).join(sent_if_small(n_features), ["grp"])
    return cut(bagging.fit_bag_forests(cut(rows), settings.seed, settings.n_trees))


def vote(users: DataFrame, models: DataFrame, unanimous: bool = False) -> DataFrame:
    """Votes ``grp, target, key, votes`` of all forests of each group for the group's users.

    ``users`` has ``grp, key, vid, idx, val`` and may have ``wanted``, the targets to
    score for the user. Users with equal vectors get equal votes, so each distinct
    vector is scored once and its votes are handed to every user that carries it.
    With ``unanimous``, only pairs for which every forest votes are returned, and
    only those meet the users.
    """
    users = cut(users)
    vectors = users.groupBy("grp", "vid").agg(F.first("idx").alias("idx"), F.first("val").alias("val"))
    if "wanted" not in users.columns:
        return votes_for_vectors(vectors, models, unanimous).join(users.select("grp", "vid", "key"), ["grp", "vid"]).select("grp", "target", "key", "votes")
    pairs = users.select("grp", "vid", "key", F.explode("wanted").alias("target"))
    asked = pairs.groupBy("grp", "vid").agg(F.collect_set("target").alias("wanted"))
    votes = votes_for_vectors(vectors.join(asked, ["grp", "vid"]), models, unanimous)
    return votes.join(pairs, ["grp", "vid", "target"]).select("grp", "target", "key", "votes")


def confusion_matrix(es: bagging.ExampleSet, models: DataFrame, plan: DataFrame) -> DataFrame:
    """``grp, target, real, fit, n``: labels of all examples against unanimous forests, cells above 0.

    ``plan`` has ``grp, target, bags, positives, negatives``. Only vectors that all
    of a target's bags vote for are looked up, weighted by their examples; the
    others are the rest of the class.
    """
    agreed = votes_for_vectors(es.vectors.select("grp", "vid", "idx", "val"), models, unanimous=True)
    found = (
        agreed.join(plan.select("grp", "target", "bags"), ["grp", "target"])
        .filter(F.col("votes") == F.col("bags"))
        .join(es.vectors.select("grp", "vid", "c"), ["grp", "vid"])
        .join(es.touched.select("grp", "target", "vid", "p"), ["grp", "target", "vid"], "left")
        .groupBy("grp", "target")
        .agg(F.sum(F.coalesce("p", F.lit(0))).alias("hits"), F.sum(F.col("c") - F.coalesce("p", F.lit(0))).alias("false"))
    )
    cells = plan.join(found, ["grp", "target"], "left").fillna(0, ["hits", "false"])
    cell = lambda real, fit, n: F.struct(F.lit(real).alias("real"), F.lit(fit).alias("fit"), n.cast("bigint").alias("n"))
    of_target = F.array(
        cell("1", "1", F.col("hits")),
        cell("0", "1", F.col("false")),
        cell("1", "0", F.col("positives") - F.col("hits")),
        cell("0", "0", F.col("negatives") - F.col("false")),
    )
    return cells.select("grp", "target", F.explode(of_target).alias("cell")).select("grp", "target", "cell.*").filter("n > 0")
