"""Each job with a DuckDB statement of its result matches it on the odd tables (nulls, repeats, hot keys)."""

import datetime as dt
import decimal

import duckdb
import pytest

from nextbuy.plans import category_jobs as cj
from nextbuy.plans import pattern_jobs as pj
from nextbuy.plans import refine_jobs as rj

TABLES = ["order_lines_raw", "page_views_raw", "store_order_lines", "store_view_log"]

CASES = {
    "refine_orders": (rj.refine_orders, rj.REFINED_ORDERS_SQL),
    "refine_views": (rj.refine_views, rj.REFINED_VIEWS_SQL),
    "reject_raw_orders": (rj.reject_raw_orders, rj.REJECTED_ORDERS_SQL),
    "reject_raw_views": (rj.reject_raw_views, rj.REJECTED_VIEWS_SQL),
    "redelivered_rows": (rj.redelivered_rows, rj.REDELIVERED_ROWS_SQL),
    "monthly_activity_summary": (rj.monthly_activity_summary, rj.MONTHLY_ACTIVITY_SQL),
    "target_catalog": (cj.target_catalog, cj.TARGET_CATALOG_SQL),
    "catalog_month_grid": (cj.catalog_month_grid, cj.CATALOG_MONTH_GRID_SQL),
    "spend_by_target": (cj.spend_by_target, cj.SPEND_BY_TARGET_SQL),
    "views_by_target": (cj.views_by_target, cj.VIEWS_BY_TARGET_SQL),
    "covariate_response_windows": (cj.covariate_response_windows, cj.COVARIATE_RESPONSE_WINDOWS_SQL),
    "category_labels": (cj.category_labels, cj.CATEGORY_LABELS_SQL),
    "category_training_rows": (cj.category_training_rows, cj.CATEGORY_TRAINING_ROWS_SQL),
    "category_scoring_rows": (cj.category_scoring_rows, cj.CATEGORY_SCORING_ROWS_SQL),
    "interaction_support": (cj.interaction_support, cj.INTERACTION_SUPPORT_SQL),
    "anchor_month": (cj.anchor_month, cj.ANCHOR_MONTH_SQL),
    "keep_supported_pairs": (cj.keep_supported_pairs, cj.KEEP_SUPPORTED_PAIRS_SQL),
    "category_one_vs_rest_examples": (cj.category_one_vs_rest_examples, cj.CATEGORY_ONE_VS_REST_EXAMPLES_SQL),
    "category_bag_plan": (cj.category_bag_plan, cj.CATEGORY_BAG_PLAN_SQL),
    "category_targets_skipped": (cj.category_targets_skipped, cj.CATEGORY_TARGETS_SKIPPED_SQL),
    "next_month_conversion": (pj.next_month_conversion, pj.NEXT_MONTH_CONVERSION_SQL),
    "order_lead_times": (pj.order_lead_times, pj.ORDER_LEAD_TIMES_SQL),
    "recommend_new_categories": (pj.recommend_new_categories, pj.RECOMMEND_NEW_CATEGORIES_SQL),
}


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()[:10]
    return v


def duck_rows(sql, data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    d = f"{data_root}/{folder}"
    df = job(spark, d)
    cols, rows = duck_rows(sql, d)
    assert df.columns == cols
    got = sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
    assert got == want
