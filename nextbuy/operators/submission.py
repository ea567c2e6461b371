"""Submission lines: ``userid^item,item`` per user, store flags, and the BIG5 files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.functions.columns import dash_target, submission_line
from nextbuy.sources.big5 import write_big5_lines


def store_lines(predictions: DataFrame) -> DataFrame:
    """One row per user: predicted stores ascending by number, unpadded (``1,5,13``).

    ``predictions`` has ``userid, storeid``; a user's list is bounded by the store catalogue.
    """
    per_user = predictions.groupBy("userid").agg(
        F.array_sort(F.collect_set(F.col("storeid").try_cast("int"))).alias("s")
    )
    stores = F.array_join(F.transform("s", lambda x: x.cast("string")), ",")
    return per_user.select("userid", stores.alias("stores")).withColumn("line", submission_line("userid", "stores"))


def category_lines(predictions: DataFrame) -> DataFrame:
    """One row per user: distinct dashed target keys sorted bytewise (``10-…`` before ``2-…``)."""
    per_user = predictions.groupBy("userid").agg(F.array_sort(F.collect_set(dash_target("target_id"))).alias("t"))
    return per_user.select("userid", F.array_join("t", ",").alias("targets")).withColumn(
        "line", submission_line("userid", "targets")
    )


def store_flags(predictions: DataFrame, stores: list[str]) -> DataFrame:
    """One row per predicted user with a 0/1 ``storeSS`` column per modelled store."""
    cols = [F.max(F.when(F.col("storeid") == s, F.lit(1)).otherwise(F.lit(0))).alias(f"store{int(s):02d}") for s in stores]
    return predictions.groupBy("userid").agg(*cols)


def write_submission(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as BIG5 text ordered by ``userid``, no header."""
    write_big5_lines(lines.select("userid", "line"), path, "line", order_by="userid")




def checked_store_lines(lines: DataFrame, stores: list[str]) -> DataFrame:
    """``text, userid, items, reason`` of written store lines (text, valid); ``reason`` says why a line is unreadable.

    The last ``^`` parts the user from the stores, which are numbers joined with
    commas, written as in ``stores``.
    """
    cut_at = F.char_length("text") - F.locate("^", F.reverse("text")) + 1
    found = lines.withColumns({"userid": F.substring("text", F.lit(1), cut_at - 1), "items": F.split(F.substring("text", cut_at + 1, F.char_length("text")), ",")})
    reason = (
        F.when(~F.col("valid"), "not BIG5")
        .when(~F.col("text").contains("^"), "no separator")
        .when(F.col("userid") == "", "no user")
        .when(~F.forall("items", lambda i: i.isin(*stores)), "not a store")
    )
    return found.select("text", "userid", "items", reason.alias("reason"))


def score_store_lines(lines: DataFrame, actual: DataFrame) -> DataFrame:
    """``userid, predicted, actual, hits``: stores per user in readable lines (userid, items) and in ``actual`` (userid, storeid)."""
    predicted = lines.select("userid", F.explode("items").alias("storeid"), F.lit(True).alias("p"), F.lit(False).alias("a"))
    pairs = predicted.union(actual.select("userid", "storeid", F.lit(False), F.lit(True))).groupBy("userid", "storeid").agg(F.max("p").alias("p"), F.max("a").alias("a"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    return pairs.groupBy("userid").agg(count(F.col("p"), "predicted"), count(F.col("a"), "actual"), count(F.col("p") & F.col("a"), "hits"))
