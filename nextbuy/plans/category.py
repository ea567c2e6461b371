"""The category predictor: from one month of spend and views, the store categories a user buys next month.

Recipe: per store (store 11 left out) and monthly window, a user's spend and
views on every target of the store are the features, and next month's orders
the labels. Equal examples are collapsed per class, each target gets
class-balanced bags (skipped when it has no positives, too few negatives or a
ratio above 100), a 20-tree forest is fitted per bag, and a target is
predicted when every bag votes for it and the user has enough past activity
with it.
"""

from __future__ import annotations

import copy
import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.operators import activity as act
from nextbuy.operators import bagging
from nextbuy.operators.refine import refine_orders, refine_views
from nextbuy.operators.submission import category_lines, write_submission
from nextbuy.plans.modeling import ForestSettings, confusion_matrix, fit_models, vote
from nextbuy.sources import tables
from nextbuy.workspace import cut, latest_run, new_run_id, output_root, sent_if_small


@dataclass
class CategorySettings:
    """Settings of the category predictor; the defaults reproduce the original job."""

    windows: list[dt.date] = field(default_factory=lambda: list(act.CATEGORY_WINDOWS))
    scoring_month: dt.date = act.CATEGORY_SCORING_MONTH
    excluded_stores: tuple[str, ...] = act.CATEGORY_EXCLUDED_STORES
    max_ratio: int = 100
    support_threshold: int = 2
    support_before: dt.date | None = None
    forest: ForestSettings = field(default_factory=ForestSettings)


def example_key(period: str = "period", userid: str = "userid") -> F.Column:
    """Key of a training example: ``yyyy-MM-dd|userid``."""
    return F.concat(F.date_format(F.col(period), "yyyy-MM-dd"), F.lit("|"), F.col(userid))


def split_example_key(key: str = "ex") -> list[F.Column]:
    k = F.col(key)
    return [
        F.to_date(F.substring(k, 1, 10), "yyyy-MM-dd").alias("period"),
        F.expr(f"substr({key}, 12)").alias("userid"),
    ]


class CategoryPredictor:
    """The category job over refined orders and views, with its intermediate tables."""

    def __init__(self, orders: DataFrame, views: DataFrame, settings: CategorySettings | None = None):
        self.settings = settings or CategorySettings()
        self.orders, self.views = orders, views
        self.activity = cut(act.usable_activity(orders, views))
        self._cache: dict[str, object] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, settings: CategorySettings | None = None) -> "CategoryPredictor":
        orders = refine_orders(tables.order_lines_raw(spark, data_dir))
        views = refine_views(tables.page_views_raw(spark, data_dir))
        return cls(orders, views, settings)

    def with_targets(self, index: DataFrame) -> "CategoryPredictor":
        """A predictor on the same activity whose features take the places in ``index`` (as :meth:`target_index`)."""
        other = copy.copy(self)
        other._cache = {k: v for k, v in self._cache.items() if k in ("catalog", "training", "scoring")} | {"index": index}
        return other

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    # ------------------------------------------------------------ features
    def catalog(self) -> DataFrame:
        return self._memo("catalog", lambda: cut(act.target_catalog(self.orders, self.views)))

    def target_index(self) -> DataFrame:
        """Catalogue-sized: position of every target in its store's feature vector."""
        return self._memo("index", lambda: cut(act.store_target_index(self.catalog(), self.settings.excluded_stores)))

    def windows(self) -> DataFrame:
        return act.covariate_response_windows(self.activity, self.settings.windows, self.settings.excluded_stores)

    def training_rows(self) -> DataFrame:
        return self._memo("training", lambda: cut(act.category_training_rows(self.windows())))

    def scoring_rows(self) -> DataFrame:
        return self._memo(
            "scoring",
            lambda: cut(act.category_scoring_rows(self.activity, self.settings.scoring_month, self.settings.excluded_stores)),
        )

    def _vectors(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Sparse vectors per ``keys``: spend at ``2 * pos`` and views at ``2 * pos + 1`` of each target.

        They are named by their exact amounts and only then turned into doubles for the forests.
        """
        exact = lambda c: F.col(c).cast("decimal(28,2)").alias("v")
        entries = F.filter(
            F.array(F.struct((F.col("pos") * 2).alias("i"), exact("spend")), F.struct((F.col("pos") * 2 + 1).alias("i"), exact("views"))),
            lambda e: e["i"].isNotNull() & (e["v"] != 0),
        )
        agg = (
            rows.join(sent_if_small(self.target_index()), ["storeid", "target_id"], "left")
            .groupBy(*keys)
            .agg(F.array_sort(F.flatten(F.collect_list(entries))).alias("e"))
        )
        return agg.select(*keys, bagging.vector_id(F.col("e")).alias("vid"), F.col("e.i").alias("idx"), F.col("e.v").cast("array<double>").alias("val"))

    # ------------------------------------------------------------ plan
    def positives(self) -> DataFrame:
        return self.training_rows().filter(F.col("label") == 1).select(
            F.col("storeid").alias("grp"), example_key().alias("ex"), F.col("target_id").alias("target")
        )

    def example_set(self) -> bagging.ExampleSet:
        def build():
            v = self._vectors(self.training_rows(), ["storeid", "period", "userid"])
            ex = v.select(F.col("storeid").alias("grp"), example_key().alias("ex"), "vid", "idx", "val")
            return bagging.example_set(ex, self.positives())

        return self._memo("examples", build)

    def bag_plan(self) -> DataFrame:
        """Per catalogue target of the modelled stores: class sizes, bags and status."""

        def build():
            targets = self.target_index().select(F.col("storeid").alias("grp"), F.col("target_id").alias("target"))
            counts = bagging.class_counts(self.example_set(), targets)
            dp, dn = F.col("distinct_positives"), F.col("distinct_negatives")
            bags = F.when(dp > 0, F.floor(dn / dp)).otherwise(F.lit(0)).cast("int")
            status = (
                F.when(dp == 0, F.lit("no_positives"))
                .when(bags == 0, F.lit("few_negatives"))
                .when(bags > self.settings.max_ratio, F.lit("ratio_over_100" if self.settings.max_ratio == 100 else "ratio_over_limit"))
                .otherwise(F.lit("fitted"))
            )
            return cut(
                counts.select(
                    F.col("grp").alias("storeid"),
                    F.col("target").alias("target_id"),
                    "positives",
                    "negatives",
                    "distinct_positives",
                    "distinct_negatives",
                    bags.alias("bags"),
                    status.alias("status"),
                )
            )

        return self._memo("plan", build)

    def _fitted(self) -> DataFrame:
        return self.bag_plan().filter(F.col("status") == "fitted").select(
            F.col("storeid").alias("grp"),
            F.col("target_id").alias("target"),
            "bags",
            F.col("distinct_positives").alias("k"),
            "distinct_negatives",
        )

    # ------------------------------------------------------------ bags
    def _members(self) -> DataFrame:
        """``grp, target, bag, vid, ex, label`` for every bag of every fitted target."""

        def build():
            es = self.example_set()
            fitted = self._fitted()
            drawn = bagging.draw_negatives(es, fitted, self.settings.forest.seed)
            neg = bagging.negative_representatives(es, drawn, self.positives()).withColumn("label", F.lit(0))
            pos = es.touched.join(sent_if_small(fitted.select("grp", "target", "bags")), ["grp", "target"]).select(
                "grp",
                "target",
                F.explode(F.sequence(F.lit(1), F.col("bags"))).alias("bag"),
                "vid",
                F.col("pos_rep").alias("ex"),
                F.lit(1).alias("label"),
            )
            return cut(pos.unionByName(neg.select("grp", "target", "bag", "vid", "ex", "label")))

        return self._memo("members", build)

    def bag_members(self) -> DataFrame:
        """``target_id, bag, period, userid, label``."""
        return self._members().select(F.col("target").alias("target_id"), "bag", *split_example_key("ex"), "label")

    def models(self) -> DataFrame:
        def build():
            sizes = sent_if_small(self._fitted().select("grp", "target", "k"))
            n = self.target_index().select(F.col("storeid").alias("grp"), (F.col("n_targets") * 2).cast("int").alias("n_features")).distinct()
            return fit_models(self._members().join(sizes, ["grp", "target"]), self.example_set(), n, self.settings.forest)

        return self._memo("models", build)

    # ------------------------------------------------------------ scoring
    def scoring_vectors(self) -> DataFrame:
        v = self._vectors(self.scoring_rows(), ["storeid", "userid"])
        return v.select(F.col("storeid").alias("grp"), F.col("userid").alias("key"), "vid", "idx", "val")

    def forest_votes(self) -> DataFrame:
        """Per fitted target and scoring user of its store: planned bags and bags voting 1."""
        return self._memo("votes", lambda: cut(self.votes_with(self.models(), self._fitted())))

    def votes_with(self, models: DataFrame, plan: DataFrame) -> DataFrame:
        votes = vote(self.scoring_vectors(), models)
        return votes.join(sent_if_small(plan.select("target", "bags")), ["target"]).select(
            F.col("target").alias("target_id"), F.col("key").alias("userid"), "bags", "votes"
        )

    def skipped_targets(self) -> DataFrame:
        """Catalogue targets left without forests, with the reason and their class sizes."""
        return self.bag_plan().filter(F.col("status") != "fitted")

    def confusion_matrix(self) -> DataFrame:
        """In-sample counts of (real, fit) per fitted target over every training example of its store.

        Equal vectors get equal votes, so each distinct vector is scored once and
        weighted by its example count ``c`` and its positive count ``p`` for the target.
        """
        plan = self.bag_plan().filter(F.col("status") == "fitted").withColumnsRenamed({"storeid": "grp", "target_id": "target"})
        cells = confusion_matrix(self.example_set(), self.models(), plan.select("grp", "target", "bags", "positives", "negatives"))
        return cells.withColumnsRenamed({"grp": "storeid", "target": "target_id"})

    def support(self) -> DataFrame:
        o, v = self.orders, self.views
        before = self.settings.support_before
        if before is not None:
            o = o.filter(F.col("dates") < F.lit(before))
            v = v.filter(F.col("dates") < F.lit(before))
        return act.interaction_support(o, v, self.settings.support_threshold)

    def predictions(self) -> DataFrame:
        """Kept ``userid, target_id`` predictions: unanimous bags and a supported pair.

        Support is looked up first, so forests only see the pairs that can be kept.
        """
        return self._memo("predictions", self._predictions)

    def _predictions(self) -> DataFrame:
        supported = self.support().groupBy(F.col("userid").alias("key")).agg(F.collect_set("target_id").alias("wanted"))
        votes = vote(self.scoring_vectors().join(supported, ["key"]), self.models(), unanimous=True)
        plan = sent_if_small(self._fitted().select("grp", "target", "bags"))
        agreed = votes.join(plan, ["grp", "target"]).filter(F.col("votes") == F.col("bags"))
        return cut(agreed.select(F.col("key").alias("userid"), F.col("target").alias("target_id")))

    def lines(self) -> DataFrame:
        return category_lines(self.predictions())


def _predictor(spark: SparkSession, data_dir: str, settings: CategorySettings | None = None) -> CategoryPredictor:
    return CategoryPredictor.from_tables(spark, data_dir, settings)


def predict_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's categories and write ``result_<yyyyMMddHHmmss>.txt`` (BIG5, by user)."""
    p = _predictor(spark, data_dir)
    lines = cut(p.lines())
    run = new_run_id()
    root = output_root(spark)
    write_submission(lines, f"{root}/category_submission/run={run}/result_{run[:14]}.txt")
    p.skipped_targets().write.parquet(f"{root}/category_skipped/run={run}")
    return lines


def category_submission_from_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submission wiring with a fixed rule: predict the targets a user viewed in the scoring month."""
    p = _predictor(spark, data_dir)
    picks = p.scoring_rows().filter(F.col("views") >= 1).select("userid", "target_id")
    lines = cut(category_lines(act.keep_supported(picks, p.support())))
    write_submission(lines, f"{output_root(spark)}/category_rule_submission/run={new_run_id()}/result.txt")
    return lines


def category_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one month earlier from logs cut before the target month, and score against its orders."""
    base = CategorySettings()
    target_month = base.scoring_month
    settings = CategorySettings(
        windows=base.windows[:-1], scoring_month=base.windows[-1], support_before=target_month
    )
    orders = refine_orders(tables.order_lines_raw(spark, data_dir))
    views = refine_views(tables.page_views_raw(spark, data_dir))
    cut_orders = orders.filter(F.col("dates") < F.lit(target_month))
    cut_views = views.filter(F.col("dates") < F.lit(target_month))
    p = CategoryPredictor(cut_orders, cut_views, settings)
    pred = p.predictions().join(p.target_index().select("storeid", "target_id"), ["target_id"])

    full = act.usable_activity(orders, views)
    hi = dt.date(target_month.year + (target_month.month == 12), target_month.month % 12 + 1, 1)
    active = (
        full.filter((F.col("period") == F.lit(settings.scoring_month)))
        .filter(~F.col("storeid").isin(*settings.excluded_stores))
        .select("storeid", "userid")
        .distinct()
    )
    actual = (
        full.filter((F.col("source") == "order") & (F.col("dates") >= F.lit(target_month)) & (F.col("dates") < F.lit(hi)))
        .filter(~F.col("storeid").isin(*settings.excluded_stores))
        .select("storeid", "userid", "target_id")
        .distinct()
        .join(active, ["storeid", "userid"], "left_semi")
    )
    stores = full.select("storeid").filter(~F.col("storeid").isin(*settings.excluded_stores)).distinct()
    p_n = pred.groupBy("storeid").agg(F.count(F.lit(1)).alias("predicted"))
    a_n = actual.groupBy("storeid").agg(F.count(F.lit(1)).alias("actual"))
    h_n = pred.join(actual, ["storeid", "userid", "target_id"]).groupBy("storeid").agg(F.count(F.lit(1)).alias("hits"))
    return (
        stores.join(p_n, ["storeid"], "left")
        .join(a_n, ["storeid"], "left")
        .join(h_n, ["storeid"], "left")
        .fillna(0, ["predicted", "actual", "hits"])
        .select("storeid", *[F.col(c).cast("bigint") for c in ("predicted", "actual", "hits")])
    )


def _model_table_path(spark: SparkSession, data_dir: str) -> str:
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/category_models/input={tag}"


def save_forests(predictor: CategoryPredictor, root: str) -> str:
    """Write the forests with the targets and feature places they were fitted on, as a new run; returns its id."""
    run = new_run_id()
    targets = predictor.target_index().join(predictor.bag_plan().select("storeid", "target_id", "bags", "status"), ["storeid", "target_id"])
    targets.write.parquet(f"{root}/targets/run={run}")
    forests = predictor.models().drop("gains").withColumnsRenamed({"grp": "storeid", "target": "target_id"})
    forests.write.parquet(f"{root}/forests/run={run}")
    return run


def score_with_saved(predictor: CategoryPredictor, root: str, run: str) -> DataFrame:
    """``target_id, userid, bags, votes, predicted`` of the saved forests for the predictor's scoring rows.

    Features take the places that the forests know. A target that has joined the
    catalogue since then has no place and is passed over.
    """
    spark = predictor.activity.sparkSession
    saved = spark.read.parquet(f"{root}/targets/run={run}")
    forests = spark.read.parquet(f"{root}/forests/run={run}").withColumnsRenamed({"storeid": "grp", "target_id": "target"})
    plan = saved.filter("status = 'fitted'").select(F.col("target_id").alias("target"), "bags")
    votes = predictor.with_targets(saved.drop("bags", "status")).votes_with(forests, plan)
    return votes.withColumn("predicted", (F.col("votes") == F.col("bags")).cast("int"))


def category_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every category bag's forest and save the model table (a new run each time); returns it."""
    root = _model_table_path(spark, data_dir)
    return spark.read.parquet(f"{root}/forests/run={save_forests(_predictor(spark, data_dir), root)}")


def score_saved_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score October rows with the latest saved category forests of this input (saving them first if none)."""
    root, p = _model_table_path(spark, data_dir), _predictor(spark, data_dir)
    return score_with_saved(p, root, latest_run(spark, root, "forests") or save_forests(p, root))
