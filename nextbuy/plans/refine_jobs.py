"""Jobs over the raw category feeds: refining, quarantines and feed checks.

Each job takes a Spark session and the folder holding the feeds' parquet
tables, and returns a DataFrame. Jobs that write (CSV folders, quarantine
tables) write a new ``run=<id>`` folder under the output root and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.operators import refine as ops
from nextbuy.sources import tables
from nextbuy.sources.csv import read_csv, write_csv
from nextbuy.workspace import new_run_id, output_root, publish

# Refined orders in DuckDB SQL over the raw table, as a cross-check of refine_orders.
REFINED_ORDERS_SQL = r"""
SELECT store_id AS storeid, cat1 AS catid_1, cat2 AS catid_2,
       CASE WHEN regexp_full_match(trim(amt), '[+-]?[0-9]+(\.[0-9]{1,2})?')
            THEN TRY_CAST(trim(amt) AS DECIMAL(18, 2)) END AS amt,
       user_id AS userid,
       CASE WHEN regexp_full_match(substr(order_time, 1, 8), '[0-9]{8}')
            THEN CAST(try_strptime(substr(order_time, 1, 8), '%Y%m%d') AS DATE) END AS dates,
       coalesce(store_id, '') || '.' || coalesce(cat1, '') || '.' || coalesce(cat2, '') AS target_id
FROM order_lines_raw
"""

# Refined views in DuckDB SQL over the raw table, as a cross-check of refine_views.
REFINED_VIEWS_SQL = r"""
SELECT CASE WHEN regexp_full_match(view_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(view_date, '%Y-%m-%d') AS DATE) END AS dates,
       store_id AS storeid, cat1 AS catid_1, cat2 AS catid_2, user_id AS userid,
       coalesce(store_id, '') || '.' || coalesce(cat1, '') || '.' || coalesce(cat2, '') AS target_id
FROM page_views_raw
"""

# Rejected raw order lines with their first failing check.
REJECTED_ORDERS_SQL = r"""
WITH r AS (
  SELECT order_line_id, order_time, amt AS raw_amt, user_id, store_id,
         CASE WHEN regexp_full_match(substr(order_time, 1, 8), '[0-9]{8}')
              THEN CAST(try_strptime(substr(order_time, 1, 8), '%Y%m%d') AS DATE) END AS dates,
         CASE WHEN regexp_full_match(trim(amt), '[+-]?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(trim(amt) AS DECIMAL(18, 2)) END AS amt
  FROM order_lines_raw)
SELECT DISTINCT order_line_id,
       CASE WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
            WHEN store_id IS NULL OR store_id = '' THEN 'no_store'
            WHEN dates IS NULL THEN 'bad_date'
            ELSE 'bad_amount' END AS reason,
       order_time AS raw_time, raw_amt
FROM r
WHERE user_id IS NULL OR user_id = '' OR store_id IS NULL OR store_id = '' OR dates IS NULL OR amt IS NULL
"""

# Rejected raw page views with their first failing check.
REJECTED_VIEWS_SQL = r"""
WITH r AS (
  SELECT view_id, view_date, user_id, store_id,
         CASE WHEN regexp_full_match(view_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              THEN CAST(try_strptime(view_date, '%Y-%m-%d') AS DATE) END AS dates
  FROM page_views_raw)
SELECT DISTINCT view_id,
       CASE WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
            WHEN store_id IS NULL OR store_id = '' THEN 'no_store'
            ELSE 'bad_date' END AS reason,
       view_date AS raw_date
FROM r
WHERE user_id IS NULL OR user_id = '' OR store_id IS NULL OR store_id = '' OR dates IS NULL
"""

# Re-delivery statistics of the two raw feeds with source ids.
REDELIVERED_ROWS_SQL = """
SELECT 'order_lines_raw' AS table_name, count(*) AS rows, count(DISTINCT order_line_id) AS distinct_ids,
       count(*) - count(DISTINCT order_line_id) AS repeated_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines_raw)) = count(DISTINCT order_line_id) AS identical
FROM order_lines_raw
UNION ALL
SELECT 'page_views_raw', count(*), count(DISTINCT view_id), count(*) - count(DISTINCT view_id),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM page_views_raw)) = count(DISTINCT view_id)
FROM page_views_raw
"""

# Rows, users and spend per source and calendar month of the refined logs.
MONTHLY_ACTIVITY_SQL = f"""
WITH o AS ({REFINED_ORDERS_SQL}), v AS ({REFINED_VIEWS_SQL})
SELECT 'order' AS source, CAST(date_trunc('month', dates) AS DATE) AS month, count(*) AS rows,
       count(DISTINCT userid) AS users, CAST(sum(amt) AS DECIMAL(28, 2)) AS amt_total
FROM o GROUP BY 1, 2
UNION ALL
SELECT 'view', CAST(date_trunc('month', dates) AS DATE), count(*), count(DISTINCT userid), CAST(NULL AS DECIMAL(28, 2))
FROM v GROUP BY 1, 2
"""


def refine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined orders: one row per raw order line, with amount, day and target key."""
    return ops.refine_orders(tables.order_lines_raw(spark, data_dir))


def refine_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined views: one row per raw page view, with day and target key."""
    return ops.refine_views(tables.page_views_raw(spark, data_dir))


def refine_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write refined orders and views as headed UTF-8 CSV folders; one row per output with its row count.

    ``refined/orders`` and ``refined/views`` under the output root always hold one
    run: a rerun replaces both once it is complete. Row counts are read back from
    the files.
    """
    counts = [(name, read_csv(spark, path).count()) for name, path in _write_refined(spark, data_dir).items()]
    return spark.createDataFrame(counts, "output string, rows bigint")


def _write_refined(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Write both refined logs and publish them; their paths by output name."""
    root, run = f"{output_root(spark)}/refined", new_run_id()
    logs = {"orders": refine_orders(spark, data_dir).select(*ops.ORDER_COLUMNS), "views": refine_views(spark, data_dir).select(*ops.VIEW_COLUMNS)}
    for name, log in logs.items():
        write_csv(log, f"{root}/_runs/{run}/{name}")
    for name in logs:
        publish(spark, f"{root}/_runs/{run}/{name}", f"{root}/{name}")
    return {name: f"{root}/{name}" for name in logs}


def load_refined_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the refined logs, then load the written files as one typed activity log.

    ``source`` is ``order`` or ``view``; views have no amount. Null and empty
    text are both NULL here, since both are written as an empty field.
    """
    paths = _write_refined(spark, data_dir)
    orders = read_csv(spark, paths["orders"]).withColumns({"source": F.lit("order"), "amt": F.col("amt").cast("decimal(18,2)")})
    views = read_csv(spark, paths["views"]).withColumns({"source": F.lit("view"), "amt": F.lit(None).cast("decimal(18,2)")})
    log = orders.unionByName(views).withColumn("dates", F.col("dates").cast("date"))
    return log.select("source", "storeid", "catid_1", "catid_2", "amt", "userid", "dates", "target_id")


def reject_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot feed features or spend, written to a quarantine table."""
    path = f"{output_root(spark)}/quarantine/orders/run={new_run_id()}"
    ops.reject_orders(tables.order_lines_raw(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def reject_raw_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views that cannot feed features, written to a quarantine table."""
    path = f"{output_root(spark)}/quarantine/views/run={new_run_id()}"
    ops.reject_views(tables.page_views_raw(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def decode_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed store orders from the BIG5 feed; undecodable lines go to a quarantine table."""
    orders, quarantine = ops.decode_store_orders(tables.store_order_lines(spark, data_dir))
    quarantine.write.parquet(f"{output_root(spark)}/quarantine/store_order_lines/run={new_run_id()}")
    return orders


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verbatim re-deliveries in the two raw feeds that carry source ids."""
    o = ops.redelivery_stats(tables.order_lines_raw(spark, data_dir), "order_line_id", "order_lines_raw")
    v = ops.redelivery_stats(tables.page_views_raw(spark, data_dir), "view_id", "page_views_raw")
    return o.unionByName(v)


def monthly_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined rows, users and spend per source and calendar month."""
    return ops.monthly_activity(refine_orders(spark, data_dir), refine_views(spark, data_dir))
