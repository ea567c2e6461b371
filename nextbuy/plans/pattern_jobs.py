"""Jobs over the category feeds that show how shoppers move between categories, each with its result in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextbuy.functions.columns import nonempty, target_key
from nextbuy.operators import activity as act
from nextbuy.operators import shopping_patterns as patterns
from nextbuy.operators.refine import refine_orders, refine_views
from nextbuy.plans.category_jobs import ACTIVITY_CTE
from nextbuy.sources import tables

# Distinct users per target who viewed or ordered in a month, and who of them ordered in the next.
NEXT_MONTH_CONVERSION_SQL = f"""WITH {ACTIVITY_CTE},
d AS (SELECT DISTINCT source, period, storeid, userid, target_id FROM u WHERE storeid <> '11'),
m AS (SELECT unnest([DATE '2015-06-01', DATE '2015-07-01', DATE '2015-08-01', DATE '2015-09-01']) AS period),
f AS (SELECT m.period, storeid, target_id, userid,
             bool_or(d.period = m.period AND source = 'view') AS v,
             bool_or(d.period = m.period AND source = 'order') AS b,
             bool_or(d.period = m.period + INTERVAL 1 MONTH AND source = 'order') AS n
      FROM m JOIN d ON d.period = m.period OR (d.period = m.period + INTERVAL 1 MONTH AND source = 'order')
      GROUP BY ALL)
SELECT storeid, period, target_id, count(*) FILTER (v) AS viewers, count(*) FILTER (b) AS buyers, count(*) FILTER (n) AS next_buyers,
       count(*) FILTER (v AND n) AS viewers_next, count(*) FILTER (b AND n) AS buyers_next
FROM f GROUP BY storeid, period, target_id"""

# Days from each distinct purchase back to its buyer's latest earlier view of the target.
ORDER_LEAD_TIMES_SQL = f"""WITH {ACTIVITY_CTE},
p AS (SELECT DISTINCT userid, storeid, target_id, dates FROM u WHERE source = 'order' AND storeid <> '11'),
s AS (SELECT DISTINCT userid, storeid, target_id, dates FROM u WHERE source = 'view'),
l AS (SELECT p.storeid, p.target_id, p.userid, p.dates, max(s.dates) AS seen
      FROM p LEFT JOIN s ON s.userid = p.userid AND s.storeid = p.storeid AND s.target_id = p.target_id AND s.dates < p.dates GROUP BY ALL)
SELECT storeid, target_id, CAST(date_trunc('month', dates) AS DATE) AS period, CAST(dates - seen AS INTEGER) AS lead_days, count(*) AS purchases
FROM l GROUP BY ALL"""

# Untouched targets ranked by their summed similarity to everything the user bought.
RECOMMEND_NEW_CATEGORIES_SQL = f"""WITH {ACTIVITY_CTE},
t AS (SELECT DISTINCT source, userid, target_id FROM a WHERE userid <> '' AND storeid <> '' AND catid_1 <> '' AND catid_2 <> '' AND storeid <> '11'),
b AS (SELECT userid, target_id FROM t WHERE source = 'order'),
n AS (SELECT target_id, count(*) AS n FROM b GROUP BY target_id),
s AS (SELECT x.target_id AS t1, y.target_id AS t2, 1000000 * count(*) // (any_value(n1.n) + any_value(n2.n) - count(*)) AS sim
      FROM b x JOIN b y ON x.userid = y.userid AND x.target_id <> y.target_id
      JOIN n n1 ON n1.target_id = x.target_id JOIN n n2 ON n2.target_id = y.target_id GROUP BY x.target_id, y.target_id),
c AS (SELECT b.userid, s.t2 AS target_id, CAST(sum(s.sim) AS BIGINT) AS score FROM b JOIN s ON s.t1 = b.target_id
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.userid = b.userid AND t.target_id = s.t2) GROUP BY b.userid, s.t2 HAVING sum(s.sim) > 0),
r AS (SELECT userid, CAST(row_number() OVER (PARTITION BY userid ORDER BY score DESC, target_id) AS INTEGER) AS rank, target_id, score FROM c)
SELECT * FROM r WHERE rank <= 5"""


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return refine_orders(tables.order_lines_raw(spark, data_dir)), refine_views(tables.page_views_raw(spark, data_dir))


def next_month_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store category and month, how many of its viewers and buyers order it in the following month."""
    return patterns.next_month_conversion(act.usable_activity(*_logs(spark, data_dir)), act.CATEGORY_WINDOWS, act.CATEGORY_EXCLUDED_STORES)


def order_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days before an order its buyer last viewed the category, by order month."""
    return patterns.order_lead_times(act.usable_activity(*_logs(spark, data_dir)), act.CATEGORY_EXCLUDED_STORES)


def recommend_new_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer, up to five categories they never touched that buyers of the same categories also bought."""
    return patterns.recommend_new_categories(act.stack_activity(*_logs(spark, data_dir)), act.CATEGORY_EXCLUDED_STORES)


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories that at least five orders hold together, as rules for what to offer with a basket."""
    lines = tables.order_lines_raw(spark, data_dir)
    named = nonempty("order_no") & nonempty("store_id") & nonempty("cat1") & nonempty("cat2")
    return patterns.category_bundles(lines.filter(named).select("order_no", target_key("store_id", "cat1", "cat2").alias("target_id")))
