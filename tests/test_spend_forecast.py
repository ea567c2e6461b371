"""The spend forecast against plain rules of thumb, and its independence of the month it predicts."""

import datetime as dt

from pyspark.sql import functions as F

from nextbuy.operators import store_features as sf
from nextbuy.operators.refine import decode_store_orders
from nextbuy.operators.spend_forecast import forecast_spend, monthly_spend
from nextbuy.plans.store_jobs import forecast_store_spend
from nextbuy.sources import tables

OCTOBER = dt.date(2015, 10, 1)


def test_forecast_beats_last_month_and_the_mean(spark, data_root):
    rows = forecast_store_spend(spark, f"{data_root}/sf0.01").collect()
    actual, last = [float(r.actual) for r in rows], [float(r.last_month) for r in rows]
    off = lambda guess: sum(abs(g - a) for g, a in zip(guess, actual, strict=True)) / len(rows)
    expected = [r.expected for r in rows]
    assert len(rows) >= 1000 and None not in expected
    assert off(expected) < 0.95 * min(off(last), off([sum(last) / len(last)] * len(last)))
    assert 0.5 < sum(expected) / sum(actual) < 2


def test_forecast_does_not_see_the_month_it_predicts(spark, data_root):
    folder = f"{data_root}/odd"
    orders, _ = decode_store_orders(tables.store_order_lines(spark, folder))
    views = sf.store_views(tables.store_view_log(spark, folder))
    known = lambda df: df.filter(F.col("dates") < F.lit(OCTOBER))
    read = lambda o, v: {(r.userid, r.expected, r.last_month) for r in forecast_spend(monthly_spend(o, v), OCTOBER).collect()}
    whole = read(orders, views)
    assert whole == read(known(orders), known(views)) and "" not in {u for u, *_ in whole}
