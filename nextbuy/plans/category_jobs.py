"""Jobs over the category feeds: catalogue, monthly cells, windows, training and scoring rows, bags and forests.

Each job takes a Spark session and the folder holding the raw feeds, refines
them, and returns a DataFrame. The SQL constants state the same results in
DuckDB over the raw tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.operators import activity as act
from nextbuy.operators.refine import refine_orders, refine_views
from nextbuy.plans import category as cat
from nextbuy.plans.refine_jobs import REFINED_ORDERS_SQL, REFINED_VIEWS_SQL
from nextbuy.sources import tables
from nextbuy.workspace import new_run_id, output_root

# Usable activity of both refined logs: a non-empty user, a parsed day and a store.
ACTIVITY_CTE = f"""
o AS ({REFINED_ORDERS_SQL}),
v AS ({REFINED_VIEWS_SQL}),
a AS (SELECT 'order' AS source, storeid, catid_1, catid_2, userid, dates, amt, target_id FROM o
      UNION ALL
      SELECT 'view', storeid, catid_1, catid_2, userid, dates, CAST(NULL AS DECIMAL(18, 2)), target_id FROM v),
u AS (SELECT *, CAST(date_trunc('month', dates) AS DATE) AS period FROM a
      WHERE userid IS NOT NULL AND userid <> '' AND dates IS NOT NULL AND storeid IS NOT NULL)
"""

# Covariate and response rows of the June..September windows, store 11 left out.
WINDOWS_CTE = ACTIVITY_CTE + """,
w AS (SELECT source, period, 'covariate' AS role, storeid, userid, target_id, dates, amt FROM u
      WHERE storeid <> '11' AND period IN (DATE '2015-06-01', DATE '2015-07-01', DATE '2015-08-01', DATE '2015-09-01')
      UNION ALL
      SELECT source, CAST(period - INTERVAL 1 MONTH AS DATE), 'response', storeid, userid, target_id, dates, amt FROM u
      WHERE storeid <> '11' AND source = 'order'
        AND period IN (DATE '2015-07-01', DATE '2015-08-01', DATE '2015-09-01', DATE '2015-10-01'))
"""

# Per store, window, user and target: covariate spend (0 if an amount is missing), views and label.
TRAINING_CTE = WINDOWS_CTE + """,
tr AS (
  SELECT storeid, period, userid, target_id,
         CAST(CASE WHEN count(CASE WHEN role = 'covariate' AND source = 'order' THEN 1 END)
                      = count(CASE WHEN role = 'covariate' AND source = 'order' THEN amt END)
                   THEN coalesce(sum(CASE WHEN role = 'covariate' AND source = 'order' THEN amt END), 0)
                   ELSE 0 END AS DECIMAL(28, 2)) AS spend,
         count(CASE WHEN role = 'covariate' AND source = 'view' THEN 1 END) AS views,
         max(CASE WHEN role = 'response' THEN 1 ELSE 0 END) AS label
  FROM w GROUP BY storeid, period, userid, target_id)
"""

# October spend and views per store, user and target, store 11 left out.
SCORING_CTE = ACTIVITY_CTE + """,
sc AS (
  SELECT storeid, userid, target_id,
         CAST(CASE WHEN count(CASE WHEN source = 'order' THEN 1 END) = count(CASE WHEN source = 'order' THEN amt END)
                   THEN coalesce(sum(CASE WHEN source = 'order' THEN amt END), 0) ELSE 0 END AS DECIMAL(28, 2)) AS spend,
         count(CASE WHEN source = 'view' THEN 1 END) AS views
  FROM u WHERE period = DATE '2015-10-01' AND storeid <> '11'
  GROUP BY storeid, userid, target_id)
"""

# Observed catalogue triples of either refined log (over the CTEs o and v).
CATALOG_CTE = """
cat AS (SELECT DISTINCT storeid, catid_1, catid_2,
               coalesce(storeid, '') || '.' || coalesce(catid_1, '') || '.' || coalesce(catid_2, '') AS target_id
        FROM (SELECT storeid, catid_1, catid_2 FROM o UNION ALL SELECT storeid, catid_1, catid_2 FROM v) t
        WHERE storeid IS NOT NULL)
"""

# User-target pairs with more than two order and view rows over all dates (over the CTEs o and v).
SUPPORT_CTE = """
sup AS (SELECT userid, target_id, count(*) AS n
        FROM (SELECT userid, target_id FROM o UNION ALL SELECT userid, target_id FROM v) t
        WHERE userid IS NOT NULL GROUP BY userid, target_id HAVING count(*) > 2)
"""

LOGS_CTE = f"o AS ({REFINED_ORDERS_SQL}), v AS ({REFINED_VIEWS_SQL})"

TARGET_CATALOG_SQL = f"WITH {LOGS_CTE}, {CATALOG_CTE} SELECT * FROM cat"

CATALOG_MONTH_GRID_SQL = f"""WITH {LOGS_CTE}, {CATALOG_CTE}
SELECT cat.*, CAST(m AS DATE) AS period FROM cat
CROSS JOIN (VALUES (DATE '2015-06-01'), (DATE '2015-07-01'), (DATE '2015-08-01'), (DATE '2015-09-01'), (DATE '2015-10-01')) t(m)"""

SPEND_BY_TARGET_SQL = f"""WITH {ACTIVITY_CTE}
SELECT period, userid, target_id,
       CAST(CASE WHEN count(amt) = count(*) THEN coalesce(sum(amt), 0) ELSE 0 END AS DECIMAL(28, 2)) AS spend,
       count(*) AS orders
FROM u WHERE source = 'order' GROUP BY period, userid, target_id"""

VIEWS_BY_TARGET_SQL = f"""WITH {ACTIVITY_CTE}
SELECT period, userid, target_id, count(*) AS views FROM u WHERE source = 'view' GROUP BY period, userid, target_id"""

COVARIATE_RESPONSE_WINDOWS_SQL = f"WITH {WINDOWS_CTE} SELECT * FROM w"

CATEGORY_LABELS_SQL = f"WITH {WINDOWS_CTE} SELECT DISTINCT storeid, period, userid, target_id FROM w WHERE role = 'response'"

CATEGORY_TRAINING_ROWS_SQL = f"WITH {TRAINING_CTE} SELECT * FROM tr"

CATEGORY_SCORING_ROWS_SQL = f"WITH {SCORING_CTE} SELECT * FROM sc"

INTERACTION_SUPPORT_SQL = f"WITH {LOGS_CTE}, {SUPPORT_CTE} SELECT * FROM sup"

ANCHOR_MONTH_SQL = f"""WITH o AS ({REFINED_ORDERS_SQL}), v AS ({REFINED_VIEWS_SQL})
SELECT CAST(max(date_trunc('month', dates)) AS DATE) AS last_month,
       CAST(max(date_trunc('month', dates)) + INTERVAL 1 MONTH AS DATE) AS anchor
FROM (SELECT dates FROM o UNION ALL SELECT dates FROM v) t"""

KEEP_SUPPORTED_PAIRS_SQL = f"""WITH {SCORING_CTE}, {SUPPORT_CTE}
SELECT p.userid, p.target_id, sup.n FROM (SELECT DISTINCT userid, target_id FROM sc) p
JOIN sup ON sup.userid = p.userid AND sup.target_id = p.target_id"""

CATEGORY_ONE_VS_REST_EXAMPLES_SQL = f"""WITH {TRAINING_CTE}, {CATALOG_CTE},
ex AS (SELECT DISTINCT storeid, period, userid FROM tr),
ts AS (SELECT DISTINCT storeid, target_id FROM cat WHERE storeid <> '11')
SELECT ts.target_id, ex.storeid, ex.period, ex.userid, coalesce(tr.label, 0) AS label
FROM ex JOIN ts ON ts.storeid = ex.storeid
LEFT JOIN tr ON tr.storeid = ex.storeid AND tr.period = ex.period AND tr.userid = ex.userid AND tr.target_id = ts.target_id"""

# Class sizes per target by brute force: every example against every target of its store.
CATEGORY_BAG_PLAN_SQL = f"""WITH {TRAINING_CTE}, {CATALOG_CTE},
ts AS (SELECT DISTINCT storeid, target_id FROM cat WHERE storeid <> '11'),
vec AS (SELECT storeid, period, userid,
               coalesce(string_agg(CASE WHEN spend <> 0 OR views <> 0
                                        THEN target_id || '=' || CAST(spend AS VARCHAR) || '/' || CAST(views AS VARCHAR) END,
                                   ';' ORDER BY target_id), '') AS fv
        FROM tr GROUP BY storeid, period, userid),
lab AS (SELECT storeid, period, userid, target_id FROM tr WHERE label = 1),
c AS (SELECT ts.storeid, ts.target_id,
             count(*) FILTER (WHERE lab.userid IS NOT NULL) AS positives,
             count(*) FILTER (WHERE lab.userid IS NULL) AS negatives,
             count(DISTINCT CASE WHEN lab.userid IS NOT NULL THEN vec.fv END) AS distinct_positives,
             count(DISTINCT CASE WHEN lab.userid IS NULL THEN vec.fv END) AS distinct_negatives
      FROM ts LEFT JOIN vec ON vec.storeid = ts.storeid
      LEFT JOIN lab ON lab.storeid = vec.storeid AND lab.period = vec.period AND lab.userid = vec.userid
                   AND lab.target_id = ts.target_id
      GROUP BY ts.storeid, ts.target_id),
b AS (SELECT *, CAST(CASE WHEN distinct_positives = 0 THEN 0
                          ELSE floor(distinct_negatives / distinct_positives) END AS INTEGER) AS bags FROM c)
SELECT storeid, target_id, positives, negatives, distinct_positives, distinct_negatives, bags,
       CASE WHEN distinct_positives = 0 THEN 'no_positives' WHEN bags = 0 THEN 'few_negatives'
            WHEN bags > 100 THEN 'ratio_over_100' ELSE 'fitted' END AS status
FROM b"""

# Targets without forests: the bag plan's rows whose status is not 'fitted'.
CATEGORY_TARGETS_SKIPPED_SQL = f"""WITH plan AS ({CATEGORY_BAG_PLAN_SQL})
SELECT * FROM plan WHERE status <> 'fitted'"""

CATEGORY_SUBMISSION_FROM_RULE_SQL = f"""WITH {SCORING_CTE}, {SUPPORT_CTE},
k AS (SELECT DISTINCT sc.userid, replace(sc.target_id, '.', '-') AS t FROM sc
      JOIN sup ON sup.userid = sc.userid AND sup.target_id = sc.target_id WHERE sc.views >= 1)
SELECT userid, array_to_string(list_sort(list(t)), ',') AS targets,
       userid || '^' || array_to_string(list_sort(list(t)), ',') AS line
FROM k GROUP BY userid"""


def _predictor(spark: SparkSession, data_dir: str) -> cat.CategoryPredictor:
    return cat.CategoryPredictor.from_tables(spark, data_dir)


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return refine_orders(tables.order_lines_raw(spark, data_dir)), refine_views(tables.page_views_raw(spark, data_dir))


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.usable_activity(*_logs(spark, data_dir))


def target_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed (store, cat1, cat2) triples of either refined log, with their target key."""
    return act.target_catalog(*_logs(spark, data_dir))


def catalog_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue triple in each of the five modelled months."""
    return act.catalog_month_grid(target_catalog(spark, data_dir))


def spend_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend and orders per user and target."""
    return act.spend_by_target(_activity(spark, data_dir))


def views_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly views per user and target."""
    return act.views_by_target(_activity(spark, data_dir))


def covariate_response_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows tagged with the training windows they serve."""
    return act.covariate_response_windows(_activity(spark, data_dir))


def category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month purchases per store, window, user and target."""
    return act.category_labels(covariate_response_windows(spark, data_dir))


def category_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked training cells of the category model."""
    return act.category_training_rows(covariate_response_windows(spark, data_dir))


def category_scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """October scoring cells of the category model."""
    return act.category_scoring_rows(_activity(spark, data_dir))


def interaction_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-target pairs with more than two order and view rows."""
    return act.interaction_support(*_logs(spark, data_dir))


def anchor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest month with activity and the month after it."""
    return act.anchor_month(*_logs(spark, data_dir))


def keep_supported_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring pairs, as stand-in predictions, that pass the support filter, with their count."""
    orders, views = _logs(spark, data_dir)
    pairs = act.category_scoring_rows(act.usable_activity(orders, views)).select("userid", "target_id").distinct()
    return pairs.join(act.interaction_support(orders, views), ["userid", "target_id"])


def category_one_vs_rest_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training example against every catalogue target of its store, with its 0/1 label.

    Each example first gathers the targets it is positive for, so the fan-out
    needs no further lookup of labels.
    """
    p = _predictor(spark, data_dir)
    bought = F.collect_set(F.when(F.col("label") == 1, F.col("target_id"))).alias("bought")
    examples = p.training_rows().groupBy("storeid", "period", "userid").agg(bought)
    return examples.join(p.target_index().select("storeid", "target_id"), "storeid").select(
        "target_id", "storeid", "period", "userid", F.array_contains("bought", F.col("target_id")).cast("int").alias("label")
    )


def _training_matrix(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Lists of spend, views and labels per (storeid, period, userid), in the order of ``pos`` in the store's targets."""
    cell = F.struct("pos", F.struct("spend", "views", "label"))
    cells = rows.join(index, ["storeid", "target_id"]).groupBy("storeid", "period", "userid").agg(
        F.map_from_entries(F.collect_list(cell)).alias("cells")
    )
    places = index.groupBy("storeid").agg(F.array_sort(F.collect_list("pos")).alias("places"))

    def entries(field: str, kind: str):
        return F.transform("places", lambda i: F.coalesce(F.try_element_at("cells", i)[field], F.lit(0)).cast(kind))

    return cells.join(places, "storeid").select(
        "storeid", "period", "userid",
        entries("spend", "decimal(28,2)").alias("spend"), entries("views", "bigint").alias("views"), entries("label", "int").alias("labels"),
    )


def category_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, views and next-month labels of every training example, one list entry per target of its store.

    The targets and their list positions (from 0) are written next to the
    matrix, under ``category_matrix/targets`` in the output root.
    """
    p = _predictor(spark, data_dir)
    root, run = f"{output_root(spark)}/category_matrix", new_run_id()
    p.target_index().select("storeid", "target_id", "pos").write.parquet(f"{root}/targets/run={run}")
    _training_matrix(p.training_rows(), p.target_index()).write.parquet(f"{root}/matrix/run={run}")
    return spark.read.parquet(f"{root}/matrix/run={run}")


def category_wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training matrix with a column per list entry: ``order_<i>``, ``view_<i>`` and ``label_<i>``.

    ``i`` is the target's position in its store's catalogue, which
    :func:`category_training_matrix` writes as a table. Positions that a store
    does not have are NULL.
    """
    matrix = category_training_matrix(spark, data_dir)
    width = matrix.agg(F.max(F.size("spend"))).first()[0] or 0
    lists = {"order": "spend", "view": "views", "label": "labels"}
    return matrix.select("storeid", "period", "userid", *[F.get(c, F.lit(i)).alias(f"{kind}_{i}") for kind, c in lists.items() for i in range(width)])


def category_bag_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes after de-duplication, planned bags and status per catalogue target."""
    return _predictor(spark, data_dir).bag_plan()


def category_bag_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-balanced bags of every fitted target (seed 42)."""
    return _predictor(spark, data_dir).bag_members()


def category_forest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bags voting for each fitted target, per October scoring user of its store."""
    return _predictor(spark, data_dir).forest_votes()



def category_targets_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets left without forests (no positives, too few negatives, ratio over 100), with class sizes."""
    return _predictor(spark, data_dir).skipped_targets()


def category_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample (real, fit) counts per fitted target: how often unanimous bags agree with the labels."""
    return _predictor(spark, data_dir).confusion_matrix()
