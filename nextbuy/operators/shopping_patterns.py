"""How shoppers move between a store's categories: conversion, lead times and categories bought by the same people."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.functions.columns import month_start, nonempty
from nextbuy.operators.bagging import vector_id
from nextbuy.workspace import cut

#: A similarity of 1 in recommendation scores.
SIMILARITY_UNIT = 1_000_000
#: Categories of a basket that are paired with its others in one go.
PAIRED_AT_ONCE = 64


def next_month_conversion(activity: DataFrame, windows: list[dt.date], excluded_stores: tuple[str, ...]) -> DataFrame:
    """Per store, window month and target: viewers, buyers, next month's buyers, and how many were viewers or buyers before.

    One aggregation notes the months of each user's views and orders of a target
    as bits; every count is read off those bits, so a user counts once.
    """
    months = [*windows, (max(windows).replace(day=28) + dt.timedelta(days=4)).replace(day=1)]
    rows = activity.filter(F.col("period").isin(months) & ~F.col("storeid").isin(*excluded_stores))
    bit = F.coalesce(*[F.when(F.col("period") == m, F.lit(1 << i)) for i, m in enumerate(months)])
    seen = rows.groupBy("storeid", "userid", "target_id").agg(
        F.bit_or(F.when(F.col("source") == "view", bit).otherwise(0)).alias("viewed"), F.bit_or(F.when(F.col("source") == "order", bit).otherwise(0)).alias("bought")
    )
    has = lambda column, i: F.col(column).bitwiseAND(F.lit(1 << i)) > 0
    per_window = F.array(*[F.struct(F.lit(m).alias("period"), has("viewed", i).alias("v"), has("bought", i).alias("b"), has("bought", i + 1).alias("n")) for i, m in enumerate(windows)])
    used = F.filter(per_window, lambda w: w["v"] | w["b"] | w["n"])
    count = lambda condition, name: F.count_if(condition).alias(name)
    v, b, n = F.col("w.v"), F.col("w.b"), F.col("w.n")
    return seen.select("storeid", "target_id", F.explode(used).alias("w")).groupBy("storeid", F.col("w.period").alias("period"), "target_id").agg(
        count(v, "viewers"), count(b, "buyers"), count(n, "next_buyers"), count(v & n, "viewers_next"), count(b & n, "buyers_next")
    )


def order_lead_times(activity: DataFrame, excluded_stores: tuple[str, ...]) -> DataFrame:
    """Per store, target, order month and lead: purchases whose buyer last viewed the target that many days before.

    Each user's rows first collapse to one per target and day, so a very active
    account leaves at most one row a day to order by date.
    """
    key = ["storeid", "userid", "target_id"]
    days = activity.filter(~F.col("storeid").isin(*excluded_stores)).groupBy(*key, "dates").agg(
        F.max(F.col("source") == "order").alias("ordered"), F.max(F.col("source") == "view").alias("viewed")
    )
    earlier = Window.partitionBy(*key).orderBy("dates").rowsBetween(Window.unboundedPreceding, -1)
    last_view = F.last(F.when(F.col("viewed"), F.col("dates")), ignorenulls=True).over(earlier)
    purchases = days.withColumn("lead_days", F.date_diff("dates", last_view)).filter("ordered")
    return purchases.groupBy("storeid", "target_id", month_start("dates").alias("period"), "lead_days").agg(F.count(F.lit(1)).alias("purchases"))


def category_similarity(baskets: DataFrame) -> DataFrame:
    """(target_id, other, similarity): share of buyers of either target who bought both, in millionths, both ways round.

    ``baskets`` has ``targets`` (sorted array) and ``buyers``, its number of users.
    The pairs of a long basket are made a few of its targets at a time in different
    tasks, and counts are added up before they are shuffled.
    """
    parts = baskets.select("buyers", "targets", F.explode(F.sequence(F.lit(1), F.size("targets"), F.lit(PAIRED_AT_ONCE))).alias("start")).filter("size(targets) > 1")
    spread = parts.repartition("targets", "start")
    firsts = spread.select("buyers", "targets", F.explode(F.slice("targets", F.col("start"), PAIRED_AT_ONCE)).alias("target_id"))
    both = firsts.select("buyers", "target_id", F.explode("targets").alias("other")).filter("target_id != other").groupBy("target_id", "other").agg(F.sum("buyers").alias("both"))
    each = cut(baskets.select("buyers", F.explode("targets").alias("target_id")).groupBy("target_id").agg(F.sum("buyers").alias("n")))
    counted = both.join(each, "target_id").join(each.select(F.col("target_id").alias("other"), F.col("n").alias("n_other")), "other")
    return counted.select("target_id", "other", F.expr(f"both * {SIMILARITY_UNIT} div (n + n_other - both)").alias("similarity"))


def recommend_new_categories(activity: DataFrame, excluded_stores: tuple[str, ...], k: int = 5) -> DataFrame:
    """``userid, rank, target_id, score``: up to ``k`` targets that a buyer never touched but similar buyers bought.

    The score is the sum of the target's similarities to all that the user bought.
    Users with equal baskets share one ranking, long enough for the one of them who
    viewed most; each user then passes over what they have already seen.
    """
    named = nonempty("userid") & nonempty("storeid") & nonempty("catid_1") & nonempty("catid_2")
    rows = activity.filter(named & ~F.col("storeid").isin(*excluded_stores))
    bought = F.array_sort(F.collect_set(F.when(F.col("source") == "order", F.col("target_id")))).alias("targets")
    users = rows.groupBy("userid").agg(bought, F.collect_set("target_id").alias("touched")).filter("size(targets) > 0")
    users = cut(users.withColumn("basket", vector_id(F.col("targets"))))
    baskets = cut(users.groupBy("basket").agg(F.first("targets").alias("targets"), F.count(F.lit(1)).alias("buyers"), F.max(F.size("touched") - F.size("targets")).alias("passed_over")))

    near = cut(category_similarity(baskets.select("targets", "buyers")))
    scored = baskets.select("basket", F.explode("targets").alias("target_id")).join(near, "target_id").groupBy("basket", "other").agg(F.sum("similarity").alias("score"))
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("lost"), F.col("other").alias("target_id")))).alias("ranked")
    open_ = scored.filter("score > 0").join(baskets.select("basket", "targets", "passed_over"), "basket").filter(~F.array_contains("targets", F.col("other")))
    ranked = open_.groupBy("basket").agg(best_first, F.first("passed_over").alias("passed_over")).select("basket", F.slice("ranked", F.lit(1), F.col("passed_over") + k).alias("ranked"))
    unseen = F.slice(F.filter("ranked", lambda x: ~F.array_contains("touched", x["target_id"])), 1, k)
    return users.join(ranked, "basket").select("userid", F.posexplode(unseen).alias("place", "pick")).select(
        "userid", (F.col("place") + 1).alias("rank"), "pick.target_id", (-F.col("pick.lost")).alias("score")
    )


def category_bundles(orders: DataFrame, min_orders: int = 5) -> DataFrame:
    """``given, adds, orders, given_orders, adds_orders, all_orders`` for every member of every set of targets ordered together.

    ``orders`` has ``order_no, target_id``. Sets that at least ``min_orders`` orders
    hold are found by MLlib's FP-growth, which parts the orders by their frequent
    targets. All parts of such a set are frequent too, so their counts are at hand.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = cut(orders.groupBy("order_no").agg(F.collect_set("target_id").alias("items")).select("items"))
    total = baskets.count()
    # FP-growth takes a share and rounds up; half an order less keeps rounding away from the bound.
    share = min(1.0, (min_orders - 0.5) / total) if total else 1.0
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    sets = cut(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")))
    members = sets.filter("size(items) > 1").select("items", "orders", F.explode("items").alias("adds"))
    rules = members.select(F.array_remove("items", F.col("adds")).alias("given"), "adds", "orders")
    given = sets.select(F.col("items").alias("given"), F.col("orders").alias("given_orders"))
    adds = sets.filter("size(items) = 1").select(F.col("items")[0].alias("adds"), F.col("orders").alias("adds_orders"))
    return rules.join(given, "given").join(adds, "adds").select("given", "adds", "orders", "given_orders", "adds_orders", F.lit(total).cast("bigint").alias("all_orders"))
