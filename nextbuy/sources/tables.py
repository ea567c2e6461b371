"""The four raw feeds, read from parquet with their columns as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES_RAW = "order_lines_raw"
PAGE_VIEWS_RAW = "page_views_raw"
STORE_ORDER_LINES = "store_order_lines"
STORE_VIEW_LOG = "store_view_log"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def order_lines_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order lines of the category feed (all text columns, one row per delivered line)."""
    return read_table(spark, data_dir, ORDER_LINES_RAW)


def page_views_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw page views of the category feed."""
    return read_table(spark, data_dir, PAGE_VIEWS_RAW)


def store_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-level order feed: BIG5 text lines with their position."""
    return read_table(spark, data_dir, STORE_ORDER_LINES)


def store_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-level view feed, with typed columns."""
    return read_table(spark, data_dir, STORE_VIEW_LOG)
