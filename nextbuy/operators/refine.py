"""Refining the raw category feeds, and checks of the raw feeds.

Refining is a pure projection (one output row per input row, repeats kept),
so it pipelines into whatever reads it and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.functions.columns import (
    SPEND_TYPE,
    compact_date,
    decimal_amount,
    iso_date,
    month_start,
    nonempty,
    target_key,
    trimmed_decimal,
)
from nextbuy.sources.big5 import decode_checked

ORDER_COLUMNS = ["storeid", "catid_1", "catid_2", "amt", "userid", "dates", "target_id"]
VIEW_COLUMNS = ["dates", "storeid", "catid_1", "catid_2", "userid", "target_id"]


def refine_orders(raw: DataFrame) -> DataFrame:
    """Raw order lines to refined orders: parsed amount, order day and target key."""
    return raw.select(
        F.col("store_id").alias("storeid"),
        F.col("cat1").alias("catid_1"),
        F.col("cat2").alias("catid_2"),
        decimal_amount("amt").alias("amt"),
        F.col("user_id").alias("userid"),
        compact_date("order_time").alias("dates"),
        target_key("store_id", "cat1", "cat2").alias("target_id"),
    )


def refine_views(raw: DataFrame) -> DataFrame:
    """Raw page views to refined views: parsed day and target key."""
    return raw.select(
        iso_date("view_date").alias("dates"),
        F.col("store_id").alias("storeid"),
        F.col("cat1").alias("catid_1"),
        F.col("cat2").alias("catid_2"),
        F.col("user_id").alias("userid"),
        target_key("store_id", "cat1", "cat2").alias("target_id"),
    )


def _first_failure(checks: list[tuple[str, object]]):
    expr = None
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)) if expr is None else F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def reject_orders(raw: DataFrame) -> DataFrame:
    """Raw order lines that cannot feed features or spend, with the first failing check.

    Checks, in order: no_user, no_store, bad_date, bad_amount. Re-delivered
    lines are identical, so one row is kept per ``order_line_id``; the filter
    runs before the de-duplication, so only the rejected lines are shuffled.
    """
    reason = _first_failure(
        [
            ("no_user", ~nonempty("user_id")),
            ("no_store", ~nonempty("store_id")),
            ("bad_date", compact_date("order_time").isNull()),
            ("bad_amount", decimal_amount("amt").isNull()),
        ]
    )
    return (
        raw.select(
            "order_line_id",
            reason.alias("reason"),
            F.col("order_time").alias("raw_time"),
            F.col("amt").alias("raw_amt"),
        )
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["order_line_id"])
    )


def reject_views(raw: DataFrame) -> DataFrame:
    """Raw page views that cannot feed features: no_user, no_store or bad_date, first failing."""
    reason = _first_failure(
        [
            ("no_user", ~nonempty("user_id")),
            ("no_store", ~nonempty("store_id")),
            ("bad_date", iso_date("view_date").isNull()),
        ]
    )
    return (
        raw.select("view_id", reason.alias("reason"), F.col("view_date").alias("raw_date"))
        .filter(F.col("reason").isNotNull())
        .dropDuplicates(["view_id"])
    )


def redelivery_stats(raw: DataFrame, id_col: str, table_name: str) -> DataFrame:
    """Rows, distinct ids, repeated rows, and whether rows sharing an id are identical.

    Rows are grouped by id once; each group's distinct digests of whole rows tell
    whether its copies are verbatim (NULLs compare equal, and differ from empty
    text). Long texts stay out of the shuffle, and partial aggregation keeps a
    hot id from landing in one task with all of its copies.
    """
    row = F.to_json(F.struct(*[F.col(c) for c in raw.columns if c != id_col]))
    per_id = raw.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.sha2(row, 256)).alias("variants"),
    )
    return per_id.agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_ids"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        (F.coalesce(F.max("variants"), F.lit(1)) <= 1).alias("identical"),
    )


def monthly_activity(orders: DataFrame, views: DataFrame) -> DataFrame:
    """Rows, users and spend per source and calendar month of the refined logs."""
    o = orders.select(F.lit("order").alias("source"), "dates", "userid", "amt")
    v = views.select(F.lit("view").alias("source"), "dates", "userid", F.lit(None).cast("decimal(18,2)").alias("amt"))
    return (
        o.unionByName(v)
        .groupBy("source", month_start("dates").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("userid").alias("users"),
            F.sum("amt").cast(SPEND_TYPE).alias("amt_total"),
        )
    )


STORE_FEED_FIELDS = ["userid", "storeid", "datestime", "amt", "channel"]


def decode_store_orders(lines: DataFrame, header: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Decode the BIG5 store order feed into typed orders, and set aside undecodable lines.

    ``lines`` has ``line_no`` and ``line`` (BIG5 bytes). The line with the lowest
    ``line_no`` is the header; its field names give the positions of the five
    fields (pass ``header`` to skip reading it). Fields are split on every
    comma, quotes included; missing or empty fields are NULL.

    Returns ``(orders, quarantine)``: orders have ``line_no, userid, storeid,
    dates, amt, channel``; quarantine has ``line_no, line`` of the lines whose
    bytes are not valid BIG5.
    """
    header_no = lines.agg(F.min("line_no")).first()[0]
    if header is None:
        head = lines.filter(F.col("line_no") == F.lit(header_no)).select("line").first()
        raw = bytes(head["line"]) if head is not None and head["line"] is not None else b""
        header = raw.decode("ascii", errors="replace").strip().split(",")
    pos = {name.strip(): i for i, name in enumerate(header)}
    missing = [f for f in STORE_FEED_FIELDS if f not in pos]
    if missing:
        raise ValueError(f"store order feed header lacks {missing}: {header}")

    body = lines.filter(F.col("line_no") != F.lit(header_no))
    checked = decode_checked(body, "line", "text", "valid")
    fields = F.split(F.col("text"), ",", -1)

    def field(name: str):
        v = F.get(fields, pos[name])
        return F.when(v != F.lit(""), v)

    orders = checked.filter(F.col("valid") & (F.length("line") > 0)).select(
        "line_no",
        field("userid").alias("userid"),
        field("storeid").alias("storeid"),
        compact_date(field("datestime")).alias("dates"),
        trimmed_decimal(field("amt")).alias("amt"),
        field("channel").alias("channel"),
    )
    quarantine = checked.filter(~F.col("valid")).select("line_no", "line")
    return orders, quarantine
