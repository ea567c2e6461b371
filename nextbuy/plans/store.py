"""The store predictor: from three months of store orders and views, the stores a user orders from next.

Recipe: count each user's orders and views per store and month lag, label the
training rows with the anchor month's orders, collapse equal negative rows,
draw class-balanced bags per store, fit a 20-tree forest per bag, and predict
a store only when every bag's forest votes for it.
"""

from __future__ import annotations

import copy
import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.functions.columns import label_column, nonempty
from nextbuy.operators import bagging
from nextbuy.operators.refine import decode_store_orders
from nextbuy.operators.store_features import (
    LABEL_MONTH,
    LAGS,
    SOURCES,
    STORES,
    add_months,
    feature_columns,
    feature_match,
    sparse_vector,
    store_activity,
    store_purchase_labels,
    store_scoring_table,
    store_training_table,
    store_views,
)
from nextbuy.operators.submission import checked_store_lines, score_store_lines, store_flags, store_lines, write_submission
from nextbuy.plans.modeling import ForestSettings, confusion_matrix, fit_models, vote
from nextbuy.sources import tables
from nextbuy.sources.big5 import read_big5_lines
from nextbuy.workspace import cut, new_run_id, output_root, sent_if_small

GROUP = "*"


@dataclass
class StoreSettings:
    """Settings of the store predictor; the defaults reproduce the original job.

    ``fixed_bags``: stores whose bag count is fixed rather than derived from
    the class ratio (store 11 always gets 50 bags).
    """

    stores: list[str] = field(default_factory=lambda: list(STORES))
    label_month: dt.date = LABEL_MONTH
    fixed_bags: dict[str, int] = field(default_factory=lambda: {"11": 50})
    forest: ForestSettings = field(default_factory=ForestSettings)


class StorePredictor:
    """The store job over decoded store orders and store views, with its intermediate tables."""

    def __init__(self, orders: DataFrame, views: DataFrame, settings: StoreSettings | None = None):
        self.settings = settings or StoreSettings()
        self.activity = cut(store_activity(orders, views))
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, settings: StoreSettings | None = None) -> "StorePredictor":
        orders, _ = decode_store_orders(tables.store_order_lines(spark, data_dir))
        views = store_views(tables.store_view_log(spark, data_dir))
        return cls(orders, views, settings)

    def with_settings(self, settings: StoreSettings) -> "StorePredictor":
        """Another predictor on the same activity, with the same tables where only the forests' settings differ."""
        other = copy.copy(self)
        shared = ("training", "scoring", "examples", "plan") if replace(settings, forest=self.settings.forest) == self.settings else ()
        other.settings, other._cache = settings, {k: v for k, v in self._cache.items() if k in shared}
        return other

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # ------------------------------------------------------------ features
    def training_table(self) -> DataFrame:
        return self._memo("training", lambda: cut(store_training_table(self.activity, self.settings.label_month, self.settings.stores)))

    def scoring_table(self) -> DataFrame:
        anchor = add_months(self.settings.label_month, 1)
        return self._memo("scoring", lambda: cut(store_scoring_table(self.activity, anchor, self.settings.stores)))

    def feature_match(self) -> DataFrame:
        return feature_match(self.training_table(), self.scoring_table())

    def check_features(self) -> list[str]:
        """Feature names shared by training and scoring; raises before any fit if they differ."""
        a, b = feature_columns(self.training_table()), feature_columns(self.scoring_table())
        if a != b:
            raise ValueError(f"training and scoring features differ: {len(a)} vs {len(b)} columns")
        return a

    def _vectors(self, table: DataFrame, names: list[str]) -> DataFrame:
        rows = table.select(F.lit(GROUP).alias("grp"), F.col("userid").alias("ex"), sparse_vector(names).alias("e"))
        return rows.select("grp", "ex", bagging.vector_id(F.col("e")).alias("vid"), F.col("e.i").alias("idx"), F.col("e.v").cast("array<double>").alias("val"))

    # ------------------------------------------------------------ plan
    def example_set(self) -> bagging.ExampleSet:
        def build():
            t = self.training_table()
            return bagging.example_set(self._vectors(t, feature_columns(t)), self.positives())

        return self._memo("examples", build)

    def positives(self) -> DataFrame:
        t = self.training_table()
        ys = F.array(*[F.when(F.col(label_column(s)) == 1, F.lit(s)) for s in self.settings.stores])
        return t.select(F.lit(GROUP).alias("grp"), F.col("userid").alias("ex"), F.explode(F.array_compact(ys)).alias("target"))

    def bag_plan(self) -> DataFrame:
        """Per store: positives, negatives, distinct negatives, planned bags and status."""

        def build():
            spark = self.activity.sparkSession
            targets = spark.createDataFrame([(GROUP, s) for s in self.settings.stores], "grp string, target string")
            counts = bagging.class_counts(self.example_set(), targets)
            fixed = F.lit(None).cast("int")
            for s, b in self.settings.fixed_bags.items():
                fixed = F.when(F.col("target") == s, F.lit(b)).otherwise(fixed)
            status = (
                F.when(F.col("positives") == 0, F.lit("no_positives"))
                .when(F.col("distinct_negatives") < F.col("positives"), F.lit("few_negatives"))
                .otherwise(F.lit("fitted"))
            )
            ratio = F.floor(F.col("distinct_negatives") / F.col("positives")).cast("int")
            return cut(
                counts.select(
                    F.col("target").alias("storeid"),
                    "positives",
                    "negatives",
                    "distinct_negatives",
                    F.when(status == "fitted", F.coalesce(fixed, ratio)).otherwise(F.lit(0)).cast("int").alias("bags"),
                    status.alias("status"),
                )
            )

        return self._memo("plan", build)

    def _fitted(self) -> DataFrame:
        return (
            self.bag_plan()
            .filter(F.col("status") == "fitted")
            .select(F.lit(GROUP).alias("grp"), F.col("storeid").alias("target"), "bags", F.col("positives").alias("k"), "distinct_negatives")
        )

    # ------------------------------------------------------------ bags
    def bag_members(self) -> DataFrame:
        """``storeid, bag, userid, label``: every positive user plus ``positives`` distinct negatives per bag."""

        def build():
            es = self.example_set()
            fitted = self._fitted()
            drawn = bagging.draw_negatives(es, fitted, self.settings.forest.seed)
            neg = bagging.negative_representatives(es, drawn, self.positives()).select(
                F.col("target").alias("storeid"), "bag", F.col("ex").alias("userid"), F.lit(0).alias("label")
            )
            pos = self.positives().join(sent_if_small(fitted.select("target", "bags")), ["target"]).select(
                F.col("target").alias("storeid"),
                F.explode(F.sequence(F.lit(1), F.col("bags"))).alias("bag"),
                F.col("ex").alias("userid"),
                F.lit(1).alias("label"),
            )
            return cut(pos.unionByName(neg))

        return self._memo("members", build)

    def models(self) -> DataFrame:
        """Model table: one forest per (store, bag)."""

        def build():
            es = self.example_set()
            members = (
                self.bag_members()
                .select(F.lit(GROUP).alias("grp"), F.col("storeid").alias("target"), "bag", F.col("userid").alias("ex"), "label")
                .join(es.members, ["grp", "ex"])
                .join(sent_if_small(self._fitted().select("target", "k")), ["target"])
            )
            n = self.activity.sparkSession.createDataFrame([(GROUP, len(self.check_features()))], "grp string, n_features int")
            return fit_models(members, es, n, self.settings.forest)

        return self._memo("models", build)

    # ------------------------------------------------------------ scoring
    def _votes(self, unanimous: bool) -> DataFrame:
        """``storeid, userid, bags, votes`` for scoring users; only pairs with every planned bag's vote if ``unanimous``."""
        users = self._vectors(self.scoring_table(), self.check_features()).withColumnRenamed("ex", "key")
        plan = sent_if_small(self._fitted().select("target", "bags"))
        votes = vote(users, self.models(), unanimous).join(plan, ["target"])
        if unanimous:
            votes = votes.filter(F.col("votes") == F.col("bags"))
        return cut(votes.select(F.col("target").alias("storeid"), F.col("key").alias("userid"), "bags", "votes"))

    def forest_votes(self) -> DataFrame:
        """Per fitted store and scoring user: planned bags and bags voting 1."""
        return self._memo("votes", lambda: self._votes(unanimous=False))

    def predictions(self) -> DataFrame:
        """``userid, storeid`` where every planned bag voted 1."""
        return self._memo("unanimous", lambda: self._votes(unanimous=True)).select("userid", "storeid")

    def confusion_matrix(self) -> DataFrame:
        """In-sample counts of (real, fit) per fitted store over all training rows."""
        plan = self.bag_plan().filter(F.col("status") == "fitted").withColumnsRenamed({"storeid": "target"}).withColumn("grp", F.lit(GROUP))
        cells = confusion_matrix(self.example_set(), self.models(), plan.select("grp", "target", "bags", "positives", "negatives"))
        return cells.select(F.col("target").alias("storeid"), "real", "fit", "n")

    def _buyers(self) -> DataFrame:
        """``storeid, userid``: scoring users who ordered there in the predicted month."""
        month = add_months(self.settings.label_month, 1)
        return store_purchase_labels(self.activity, month).join(self.scoring_table().select("userid"), ["userid"], "left_semi")

    def _store_list(self) -> DataFrame:
        return self.activity.sparkSession.createDataFrame([(s,) for s in self.settings.stores], "storeid string")

    def vote_curve(self, levels: list[int]) -> DataFrame:
        """Per store and level: users predicted when ``level`` percent of the bags must agree, buyers, and hits.

        Users are first counted by their number of votes; every level then reads those few counts.
        """
        bought = self._buyers().withColumn("bought", F.lit(1))
        tally = self.forest_votes().join(bought, ["storeid", "userid"], "left").groupBy("storeid", "bags", "votes").agg(
            F.count(F.lit(1)).alias("users"), F.count("bought").alias("buyers")
        )
        reached = lambda c, level: F.coalesce(F.sum(F.when(F.col("votes") * 100 >= F.col("bags") * level, F.col(c))), F.lit(0))
        rows = F.array(*[F.struct(F.lit(n).alias("level"), reached("users", n).alias("predicted"), reached("buyers", n).alias("hits")) for n in levels])
        curve = tally.groupBy("storeid").agg(rows.alias("rows")).select("storeid", F.explode("rows").alias("r")).select("storeid", "r.*")
        actual = self._buyers().groupBy("storeid").agg(F.count(F.lit(1)).alias("actual"))
        grid = self._store_list().withColumn("level", F.explode(F.array(*map(F.lit, levels))))
        full = grid.join(curve, ["storeid", "level"], "left").join(actual, ["storeid"], "left").fillna(0)
        return full.select("storeid", "level", *[F.col(c).cast("bigint") for c in ("predicted", "actual", "hits")])

    def feature_importance(self) -> DataFrame:
        """Share of each lag count in the impurity that a fitted store's forests remove: 78 rows per store."""
        gains = self.models().select(F.col("target").alias("storeid"), F.posexplode("gains").alias("i", "gain"))
        summed = gains.groupBy("storeid", "i").agg(F.sum("gain").alias("gain"))
        keys = [(s, source, lag) for s in self.settings.stores for lag in LAGS for source in SOURCES]
        names = F.array(*[F.struct(F.lit(s).alias("feature_storeid"), F.lit(source).alias("source"), F.lit(lag).alias("lag")) for s, source, lag in keys])
        whole = F.sum("gain").over(Window.partitionBy("storeid"))
        return summed.select("storeid", F.get(names, F.col("i")).alias("f"), F.when(whole > 0, F.col("gain") / whole).otherwise(0.0).alias("importance")).select("storeid", "f.*", "importance")

    def prediction_flags(self) -> DataFrame:
        return store_flags(self.predictions(), self.settings.stores)

    def lines(self) -> DataFrame:
        return store_lines(self.predictions())

    def backtest(self) -> DataFrame:
        """Per modelled store: users predicted, users who did order there in the predicted month, and hits."""
        actual, pred, stores = self._buyers(), self.predictions(), self._store_list()
        a = actual.groupBy("storeid").agg(F.count(F.lit(1)).alias("actual"))
        p = pred.groupBy("storeid").agg(F.count(F.lit(1)).alias("predicted"))
        h = pred.join(actual, ["userid", "storeid"]).groupBy("storeid").agg(F.count(F.lit(1)).alias("hits"))
        return (
            stores.join(p, ["storeid"], "left")
            .join(a, ["storeid"], "left")
            .join(h, ["storeid"], "left")
            .fillna(0, ["predicted", "actual", "hits"])
            .select("storeid", F.col("predicted").cast("bigint"), F.col("actual").cast("bigint"), F.col("hits").cast("bigint"))
        )


def rule_predictions(scoring: DataFrame, stores: list[str]) -> DataFrame:
    """Stand-in predictor: the stores a scoring user ordered from in the month before the anchor."""
    cols = [c for c in (f"f_s{int(s):02d}_l1_order" for s in stores) if c in scoring.columns]
    picks = F.array(*[F.when(F.col(c) >= 1, F.lit(str(int(c[3:5])))) for c in cols])
    return scoring.select("userid", F.explode(F.array_compact(picks)).alias("storeid"))


# ---------------------------------------------------------------- jobs over a data folder


def _predictor(spark: SparkSession, data_dir: str) -> StorePredictor:
    return StorePredictor.from_tables(spark, data_dir)


def predict_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's stores per user and write ``output.txt`` (BIG5, ordered by user)."""
    p = _predictor(spark, data_dir)
    p.check_features()
    lines = cut(p.lines())
    run = new_run_id()
    root = output_root(spark)
    write_submission(lines, f"{root}/store_submission/run={run}/output.txt")
    p.bag_plan().filter(F.col("status") != "fitted").write.parquet(f"{root}/store_skipped/run={run}")
    p.confusion_matrix().write.parquet(f"{root}/store_confusion/run={run}")
    return lines


def _write_rule_submission(p: StorePredictor) -> tuple[DataFrame, str]:
    spark = p.activity.sparkSession
    lines = cut(store_lines(rule_predictions(p.scoring_table(), p.settings.stores)))
    path = f"{output_root(spark)}/store_rule_submission/run={new_run_id()}/output.txt"
    write_submission(lines, path)
    return lines, path


def store_submission_from_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission wiring with a fixed rule instead of forests; writes BIG5 lines."""
    return _write_rule_submission(_predictor(spark, data_dir))[0]


def score_store_file(p: StorePredictor, path: str) -> DataFrame:
    """Score a written store submission, whichever tool made it, against the orders of the predicted month.

    Unreadable lines count for nothing and are set aside with the reason, under
    ``quarantine/store_submission`` in the output root.
    """
    spark = p.activity.sparkSession
    lines = cut(checked_store_lines(read_big5_lines(spark, path), p.settings.stores))
    lines.filter("reason is not null").select("text", "reason").write.parquet(f"{output_root(spark)}/quarantine/store_submission/run={new_run_id()}")
    actual = store_purchase_labels(p.activity, add_months(p.settings.label_month, 1)).filter(nonempty("storeid"))
    return score_store_lines(lines.filter("reason is null"), actual)


def score_submission_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule's submission file, then score it from the file: predicted, actual and hit stores per user."""
    p = _predictor(spark, data_dir)
    return score_store_file(p, _write_rule_submission(p)[1])


def store_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every store bag's forest and save the model table; returns it."""
    p = _predictor(spark, data_dir)
    path = f"{output_root(spark)}/store_models/run={new_run_id()}"
    p.models().select(F.col("target").alias("storeid"), "bag", "n_features", "n_nodes", "model").write.parquet(path)
    return spark.read.parquet(path)
