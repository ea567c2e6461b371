"""Monthly activity of the category feeds: catalogue, spend and view cells, windows, labels.

The refined orders and views are stacked into one long activity table told
apart by ``source``. Every aggregate here groups by a key that includes the
user, so Spark's partial (map-side) aggregation collapses a very active
account before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.functions.columns import SPEND_TYPE, month_start, nonempty, target_key

# The monthly training windows of the category model (month m predicts m + 1),
# the month it scores, and the store it leaves out.
CATEGORY_WINDOWS = [dt.date(2015, 6, 1), dt.date(2015, 7, 1), dt.date(2015, 8, 1), dt.date(2015, 9, 1)]
CATEGORY_SCORING_MONTH = dt.date(2015, 10, 1)
CATEGORY_EXCLUDED_STORES = ("11",)
# The five modelled months of the catalogue grid.
MODELLED_MONTHS = [dt.date(2015, 6, 1), dt.date(2015, 7, 1), dt.date(2015, 8, 1), dt.date(2015, 9, 1), dt.date(2015, 10, 1)]

ACTIVITY_COLUMNS = ["source", "storeid", "catid_1", "catid_2", "userid", "dates", "amt", "target_id"]


def stack_activity(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Refined orders and views as one table with ``source`` = 'order' / 'view'."""
    o = orders.select(F.lit("order").alias("source"), *ACTIVITY_COLUMNS[1:])
    v = views.select(
        F.lit("view").alias("source"),
        "storeid",
        "catid_1",
        "catid_2",
        "userid",
        "dates",
        F.lit(None).cast("decimal(18,2)").alias("amt"),
        "target_id",
    )
    return o.unionByName(v)


def usable_activity(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Activity that can feed features: a non-empty user, a parsed day and a store."""
    act = stack_activity(orders, views)
    return act.filter(nonempty("userid") & F.col("dates").isNotNull() & F.col("storeid").isNotNull()).withColumn(
        "period", month_start("dates")
    )


def spend(cond: Column) -> Column:
    """Sum of ``amt`` over the rows matching ``cond``, but 0 if one of them has no amount."""
    n = F.count(F.when(cond, F.lit(1)))
    n_amt = F.count(F.when(cond, F.col("amt")))
    total = F.sum(F.when(cond, F.col("amt")))
    return F.when(n == n_amt, F.coalesce(total, F.lit(0))).otherwise(F.lit(0)).cast(SPEND_TYPE)


def target_catalog(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Distinct observed (storeid, catid_1, catid_2) triples of either log, with their target key."""
    cols = ["storeid", "catid_1", "catid_2"]
    return (
        orders.select(*cols)
        .unionByName(views.select(*cols))
        .filter(F.col("storeid").isNotNull())
        .distinct()
        .withColumn("target_id", target_key("storeid", "catid_1", "catid_2"))
    )


def months_frame(spark, months: list[dt.date]) -> DataFrame:
    return spark.createDataFrame([(m,) for m in months], "period date")


def catalog_month_grid(catalog: DataFrame, months: list[dt.date] = MODELLED_MONTHS) -> DataFrame:
    """Every catalogue triple in every modelled month (the month list is a handful of rows)."""
    return catalog.crossJoin(F.broadcast(months_frame(catalog.sparkSession, months)))


def spend_by_target(activity: DataFrame) -> DataFrame:
    """Monthly spend and order count per user and target (any month, every store)."""
    return (
        activity.filter(F.col("source") == "order")
        .groupBy("period", "userid", "target_id")
        .agg(spend(F.lit(True)).alias("spend"), F.count(F.lit(1)).alias("orders"))
    )


def views_by_target(activity: DataFrame) -> DataFrame:
    """Monthly view count per user and target (any month, every store)."""
    return (
        activity.filter(F.col("source") == "view")
        .groupBy("period", "userid", "target_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def _window_bounds(windows: list[dt.date]) -> tuple[dt.date, dt.date]:
    last = max(windows)
    end = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    end = dt.date(end.year + (end.month == 12), end.month % 12 + 1, 1)
    return min(windows), end


def covariate_response_windows(
    activity: DataFrame,
    windows: list[dt.date] = CATEGORY_WINDOWS,
    excluded_stores: tuple[str, ...] = CATEGORY_EXCLUDED_STORES,
) -> DataFrame:
    """Each activity row once per window it serves: its own month as covariate, the month before as response.

    Only orders serve as response. A July order gives a June 'response' row and a
    July 'covariate' row. The date range is filtered first, so rows outside the
    windows never reach the explode.
    """
    lo, hi = _window_bounds(windows)
    win = F.array(*[F.lit(w) for w in windows])
    roles = F.array(
        F.struct(F.col("period").alias("w"), F.lit("covariate").alias("role")),
        F.struct(F.add_months("period", -1).alias("w"), F.lit("response").alias("role")),
    )
    served = F.filter(
        roles,
        lambda r: F.array_contains(win, r["w"]) & ((r["role"] == "covariate") | (F.col("source") == "order")),
    )
    return (
        activity.filter((F.col("dates") >= F.lit(lo)) & (F.col("dates") < F.lit(hi)))
        .filter(~F.col("storeid").isin(*excluded_stores))
        .select("*", F.explode(served).alias("r"))
        .select(
            "source",
            F.col("r.w").alias("period"),
            F.col("r.role").alias("role"),
            "storeid",
            "userid",
            "target_id",
            "dates",
            "amt",
        )
    )


def category_labels(windows: DataFrame) -> DataFrame:
    """Distinct (storeid, period, userid, target_id) bought in the month after the window."""
    return windows.filter(F.col("role") == "response").select("storeid", "period", "userid", "target_id").distinct()


def category_training_rows(windows: DataFrame) -> DataFrame:
    """Per store, window, user and target: covariate spend and views, and the next-month label."""
    cov = F.col("role") == "covariate"
    return windows.groupBy("storeid", "period", "userid", "target_id").agg(
        spend(cov & (F.col("source") == "order")).alias("spend"),
        F.count(F.when(cov & (F.col("source") == "view"), F.lit(1))).alias("views"),
        F.max(F.when(F.col("role") == "response", F.lit(1)).otherwise(F.lit(0))).alias("label"),
    )


def category_scoring_rows(
    activity: DataFrame,
    month: dt.date = CATEGORY_SCORING_MONTH,
    excluded_stores: tuple[str, ...] = CATEGORY_EXCLUDED_STORES,
) -> DataFrame:
    """Spend and views of the scoring month per store, user and target."""
    lo, hi = _window_bounds([month])
    hi = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return (
        activity.filter((F.col("dates") >= F.lit(lo)) & (F.col("dates") < F.lit(hi)))
        .filter(~F.col("storeid").isin(*excluded_stores))
        .groupBy("storeid", "userid", "target_id")
        .agg(
            spend(F.col("source") == "order").alias("spend"),
            F.count(F.when(F.col("source") == "view", F.lit(1))).alias("views"),
        )
    )


def interaction_support(orders: DataFrame, views: DataFrame, threshold: int = 2) -> DataFrame:
    """User-target pairs with more than ``threshold`` order and view rows over all dates."""
    pairs = orders.select("userid", "target_id").unionByName(views.select("userid", "target_id"))
    return (
        pairs.filter(F.col("userid").isNotNull())
        .groupBy("userid", "target_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > F.lit(threshold))
    )


def keep_supported(predictions: DataFrame, support: DataFrame) -> DataFrame:
    """Predictions whose (userid, target_id) is a supported pair."""
    return predictions.join(support.select("userid", "target_id"), ["userid", "target_id"], "left_semi")


def anchor_month(orders: DataFrame, views: DataFrame) -> DataFrame:
    """One row: the latest month with any order or view, and the month after it."""
    days = orders.select("dates").unionByName(views.select("dates"))
    return days.agg(F.max(month_start("dates")).alias("last_month")).select(
        "last_month", F.add_months("last_month", 1).alias("anchor")
    )


def store_target_index(catalog: DataFrame, excluded_stores: tuple[str, ...] = CATEGORY_EXCLUDED_STORES) -> DataFrame:
    """Position of each distinct target within its store, in target-key order.

    Feature ``2 * pos`` of a store's vector is the spend on the target and
    ``2 * pos + 1`` its views.
    """
    from pyspark.sql import Window

    t = catalog.filter(~F.col("storeid").isin(*excluded_stores)).select("storeid", "target_id").distinct()
    w = Window.partitionBy("storeid").orderBy("target_id")
    return t.select(
        "storeid",
        "target_id",
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
        F.count(F.lit(1)).over(Window.partitionBy("storeid")).cast("int").alias("n_targets"),
    )
