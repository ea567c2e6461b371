"""Forecast of what active users will spend at the stores next month.

Users are alike if they ordered in as many of the last three months and spent about
as much. What such users spent one month after the same signs, a month earlier, is
what they are expected to spend now. Both windows end before the month they predict.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.functions.columns import SPEND_TYPE, month_start, nonempty
from nextbuy.operators.store_features import add_months
from nextbuy.workspace import cut, sent_if_small

#: Most users of a group spend nothing in a month, so a forecast somewhat below the group's mean is nearer to most of them.
CAUTION = 0.8
HISTORY = 3


def monthly_spend(orders: DataFrame, views: DataFrame) -> DataFrame:
    """``userid, month, orders, amt`` per user and month with an order or view; unreadable amounts are skipped."""
    o = orders.select("userid", "dates", "amt", F.lit(1).alias("ordered"))
    v = views.select("userid", "dates", F.lit(None).cast("decimal(18,2)").alias("amt"), F.lit(0).alias("ordered"))
    rows = o.unionByName(v).filter(nonempty("userid") & F.col("dates").isNotNull())
    amount = F.coalesce(F.sum("amt"), F.lit(0)).cast(SPEND_TYPE).alias("amt")
    return rows.groupBy("userid", month_start("dates").alias("month")).agg(F.sum("ordered").alias("orders"), amount)


def _profiles(monthly: DataFrame, month: dt.date) -> DataFrame:
    """Users active in the months before ``month``: ``months, level`` (their group), last month's and the month's own spend."""
    past, before = F.col("month") < F.lit(month), add_months(month, -1)
    window = monthly.filter((F.col("month") >= F.lit(add_months(month, -HISTORY))) & (F.col("month") <= F.lit(month)))
    spent = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amt"))), F.lit(0)).cast(SPEND_TYPE)
    per_user = window.groupBy("userid").agg(
        F.count_if(past).alias("active"), F.count_if(past & (F.col("orders") > 0)).alias("months"), spent(past).alias("total"),
        spent(F.col("month") == F.lit(before)).alias("last_month"), spent(F.col("month") == F.lit(month)).alias("actual"),
    )
    # A step of the level is a factor of four in spend.
    level = F.floor(F.log2(F.greatest(F.col("total").cast("double"), F.lit(1.0))) / 2)
    return per_user.filter("active > 0").select("userid", "months", level.alias("level"), "last_month", "actual")


def forecast_spend(monthly: DataFrame, month: dt.date) -> DataFrame:
    """``userid, expected, last_month, actual`` for users active in the three months before ``month``.

    A group that no user was in a month earlier is forecast the mean of all.
    """
    monthly = cut(monthly)
    earlier = cut(_profiles(monthly, add_months(month, -1)))
    groups = earlier.groupBy("months", "level").agg(F.avg("actual").cast("double").alias("mean"))
    overall = earlier.agg(F.avg("actual").cast("double")).first()[0] or 0.0
    expected = F.greatest(F.coalesce("mean", F.lit(overall)) * CAUTION, F.lit(0.0))
    users = _profiles(monthly, month).join(sent_if_small(groups), ["months", "level"], "left")
    return users.select("userid", expected.alias("expected"), "last_month", "actual")
