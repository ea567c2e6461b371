"""Jobs over the store feeds: lag counts, labels, wide tables, bags, forests and reports.

Each job takes a Spark session and the folder holding the store order feed
(BIG5 lines) and the store view log, and returns a DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.operators import store_features as sf
from nextbuy.operators.refine import decode_store_orders
from nextbuy.operators.spend_forecast import forecast_spend, monthly_spend
from nextbuy.plans.store import StorePredictor, StoreSettings
from nextbuy.sources import tables


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, _ = decode_store_orders(tables.store_order_lines(spark, data_dir))
    return sf.store_activity(orders, sf.store_views(tables.store_view_log(spark, data_dir)))


def _predictor(spark: SparkSession, data_dir: str) -> StorePredictor:
    return StorePredictor.from_tables(spark, data_dir)


def store_lag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and views per user, store and month lag (1..3) before September 2015."""
    return sf.store_lag_counts(_activity(spark, data_dir))


def store_purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and the stores they ordered from in September 2015."""
    return sf.store_purchase_labels(_activity(spark, data_dir))


def sorted_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores with decoded orders, ranked by number."""
    orders, _ = decode_store_orders(tables.store_order_lines(spark, data_dir))
    return sf.sorted_stores(orders)


def store_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide training table: 78 lag counts per user and 13 store labels."""
    return _predictor(spark, data_dir).training_table()


def store_scoring_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide scoring table: the same 78 lag counts one month later."""
    return _predictor(spark, data_dir).scoring_table()


def store_feature_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether training and scoring tables carry the same features in the same order."""
    return _predictor(spark, data_dir).feature_match()


def store_bag_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives, negatives, distinct negatives, bags and status per store."""
    return _predictor(spark, data_dir).bag_plan()


def store_bag_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-balanced bags of every fitted store (seed 42)."""
    return _predictor(spark, data_dir).bag_members()


def store_forest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bags voting for each fitted store, per scoring user."""
    return _predictor(spark, data_dir).forest_votes()


def store_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample (real, fit) counts per fitted store."""
    return _predictor(spark, data_dir).confusion_matrix()


def store_prediction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags ``store01`` .. ``store13`` per predicted user."""
    return _predictor(spark, data_dir).prediction_flags()


def store_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted, actual and hit users per store for the predicted month."""
    return _predictor(spark, data_dir).backtest()


def store_vote_curve(spark: SparkSession, data_dir: str, levels: tuple[int, ...] = tuple(range(10, 101, 10))) -> DataFrame:
    """October buyers found when 10, 20, ... 100 percent of a store's bags must agree."""
    return _predictor(spark, data_dir).vote_curve(list(levels))


def store_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which past orders and views drive each fitted store's predictions."""
    return _predictor(spark, data_dir).feature_importance()


def prediction_stability(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Per store: scoring users, and those predicted under any and under every one of the seeds.

    The log is read once; bags and forests are drawn anew for each seed.
    """
    base = _predictor(spark, data_dir)
    runs = []
    for seed in dict.fromkeys(seeds):
        settings = StoreSettings(forest=replace(base.settings.forest, seed=seed))
        runs.append(base.with_settings(settings).predictions())
    found = reduce(DataFrame.unionByName, runs).groupBy("storeid", "userid").agg(F.count(F.lit(1)).alias("times"))
    per_store = found.groupBy("storeid").agg(F.count(F.lit(1)).alias("predicted_any"), F.count_if(F.col("times") == len(runs)).alias("predicted_all"))
    stores = spark.createDataFrame([(s,) for s in base.settings.stores], "storeid string")
    return stores.join(per_store, ["storeid"], "left").fillna(0).select("storeid", F.lit(base.scoring_table().count()).cast("bigint").alias("users"), "predicted_any", "predicted_all")


def forecast_store_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each user active from July to September is expected to spend in October, next to September and October."""
    orders, _ = decode_store_orders(tables.store_order_lines(spark, data_dir))
    monthly = monthly_spend(orders, sf.store_views(tables.store_view_log(spark, data_dir)))
    return forecast_spend(monthly, sf.add_months(sf.LABEL_MONTH, 1))
