"""Store-level features: monthly lag counts per store, next-month labels, wide tables.

A user's store features are the numbers of orders and views at each store in
each of the three months before an anchor month. Counting happens in the long
form ``(userid, storeid, source, lag, n)``; the wide tables pivot it with
explicit column names, so training and scoring share one column order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.functions.columns import feature_column, label_column, month_lag, month_start, nonempty

# The modelled stores, the month whose orders label the training rows, and the feature lags.
STORES = ["1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12", "13"]
LABEL_MONTH = dt.date(2015, 9, 1)
LAGS = (1, 2, 3)
SOURCES = ("order", "view")


def add_months(d: dt.date, n: int) -> dt.date:
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def store_views(view_log: DataFrame) -> DataFrame:
    """The typed store view feed with text store ids: ``userid, storeid, dates``."""
    return view_log.select(
        F.col("user_id").alias("userid"), F.col("store_id").cast("string").alias("storeid"), F.col("view_date").alias("dates")
    )


def store_activity(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Store orders and views per user, store and month: ``source, userid, storeid, dates, n``; ``dates`` is the month's first day.

    Rows without user or day are dropped. Everything the store model asks of the logs
    is a matter of whole months, so a very active account is a few rows from here on.
    """
    o = orders.select(F.lit("order").alias("source"), "userid", "storeid", "dates")
    v = views.select(F.lit("view").alias("source"), "userid", "storeid", "dates")
    usable = o.unionByName(v).filter(nonempty("userid") & F.col("dates").isNotNull())
    return usable.groupBy("source", "userid", "storeid", month_start("dates").alias("dates")).agg(F.count(F.lit(1)).alias("n"))


def store_lag_counts(activity: DataFrame, anchor: dt.date = LABEL_MONTH, lags=LAGS) -> DataFrame:
    """Rows per (userid, storeid, source, lag) for lags 1..3 months before the anchor month."""
    lo, hi = add_months(anchor, -max(lags)), anchor
    return (
        activity.filter((F.col("dates") >= F.lit(lo)) & (F.col("dates") < F.lit(hi)))
        .withColumn("lag", month_lag("dates", F.lit(anchor)))
        .filter(F.col("lag").isin(*lags))
        .select("userid", "storeid", "source", "lag", "n")
    )


def store_purchase_labels(activity: DataFrame, month: dt.date = LABEL_MONTH) -> DataFrame:
    """Distinct (userid, storeid) with a store order dated in the label month."""
    return (
        activity.filter(
            (F.col("source") == "order") & (F.col("dates") >= F.lit(month)) & (F.col("dates") < F.lit(add_months(month, 1)))
        )
        .select("userid", "storeid")
        .distinct()
    )


def sorted_stores(orders: DataFrame) -> DataFrame:
    """Stores with orders, ranked by numeric value; non-numeric ids after, by text.

    The distinct store list is catalogue-sized, so the final ranking runs on a
    handful of rows.
    """
    s = orders.select("storeid").filter(nonempty("storeid")).distinct()
    num = F.when(F.col("storeid").rlike(r"^[+-]?[0-9]+$"), F.col("storeid").try_cast("decimal(38,0)"))
    w = Window.orderBy(num.asc_nulls_last(), F.col("storeid"))
    return s.select("storeid", F.row_number().over(w).cast("int").alias("position"))


def feature_names(stores: list[str], lags=LAGS, sources=SOURCES) -> list[str]:
    """Feature columns in their fixed order: store, then lag, then source."""
    return [feature_column(s, lag, src) for s in stores for lag in lags for src in sources]


def wide_features(lag_counts: DataFrame, stores: list[str], lags=LAGS) -> DataFrame:
    """One row per user and one zero-filled column per (store, lag, source), also for combinations without events."""
    names = feature_names(stores, lags)
    keyed = lag_counts.filter(F.col("storeid").isin(*stores)).withColumn(
        "feature", F.format_string("f_s%02d_l%d_%s", F.col("storeid").cast("int"), F.col("lag"), F.col("source"))
    )
    return keyed.groupBy("userid").pivot("feature", names).agg(F.sum("n")).fillna(0, names)


def store_training_table(activity: DataFrame, anchor: dt.date = LABEL_MONTH, stores: list[str] = STORES) -> DataFrame:
    """Features of the three months before ``anchor`` with 0/1 labels ``y_sSS`` from its orders.

    Users come from the feature side: a buyer with no earlier activity has no row.
    """
    feats = wide_features(store_lag_counts(activity, anchor), stores)
    labels = store_purchase_labels(activity, anchor)
    ys = labels.groupBy("userid").agg(
        *[F.max(F.when(F.col("storeid") == s, F.lit(1))).alias(label_column(s)) for s in stores]
    )
    y_cols = [label_column(s) for s in stores]
    return feats.join(ys, ["userid"], "left").fillna(0, y_cols).select(
        *feats.columns, *[F.col(c).cast("int").alias(c) for c in y_cols]
    )


def store_scoring_table(activity: DataFrame, anchor: dt.date = add_months(LABEL_MONTH, 1), stores: list[str] = STORES) -> DataFrame:
    """The same features over the three months before the scoring anchor."""
    return wide_features(store_lag_counts(activity, anchor), stores)


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c != "userid" and not c.startswith("y_")]


def feature_match(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """One row: feature counts of both tables and whether names agree position by position."""
    a, b = feature_columns(training), feature_columns(scoring)
    spark = training.sparkSession
    return spark.createDataFrame(
        [(len(a), len(b), a == b)], "training_features int, scoring_features int, matches boolean"
    )


def sparse_vector(names: list[str]) -> F.Column:
    """The non-zero feature columns as an array of (i, v): position and exact count."""
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.col(n).alias("v")) for i, n in enumerate(names)])
    return F.filter(entries, lambda e: e["v"] != 0)
