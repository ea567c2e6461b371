import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

import pytest

from nextbuy.functions import columns as C
from nextbuy.operators import refine as R
from nextbuy.sources.big5 import write_big5_lines

RAW_ORDER = "order_line_id long, store_id string, cat1 string, cat2 string, order_no string, order_time string, amt string, user_id string, loaded_at timestamp_ntz"
RAW_VIEW = "view_id long, view_date string, session_ref string, store_id string, cat1 string, cat2 string, user_id string, loaded_at timestamp_ntz"
T0 = dt.datetime(2015, 6, 1)


def raw_orders(spark, rows):
    return spark.createDataFrame([(i, *r, T0) for i, r in enumerate(rows)], RAW_ORDER)


def test_refined_order_fields(spark):
    df = raw_orders(
        spark,
        [
            ("1", "10", "100", "x", "20150605123000", "100", "007"),
            ("1", None, "100", None, "20150231000000", " 120", "u"),
            ("2", "", "", None, "2015061", "1,200", None),
            ("3", "a", "b", None, "20150605", "-12.5", "u"),
            ("3", "a", "b", None, None, "NaN", "u"),
            ("3", "a", "b", None, "20150605", "1.234", ""),
        ],
    )
    got = R.refine_orders(df).collect()
    assert got[0].userid == "007" and got[0].amt == Decimal("100.00") and got[0].dates == dt.date(2015, 6, 5)
    assert got[0].target_id == "1.10.100"
    assert got[1].dates is None and got[1].amt == Decimal("120.00") and got[1].target_id == "1..100"
    assert got[2].dates is None and got[2].amt is None and got[2].target_id == "2.."
    assert got[3].amt == Decimal("-12.50") and got[3].dates == dt.date(2015, 6, 5)
    assert got[4].dates is None and got[4].amt is None
    assert got[5].amt is None


@pytest.mark.parametrize(
    "text, day",
    [
        ("2015-6-1", dt.date(2015, 6, 1)),
        ("2015-06-01", dt.date(2015, 6, 1)),
        ("2015-02-30", None),
        ("", None),
        ("N/A", None),
        ("2015/07/04", None),
        ("15-7-4", None),
        (None, None),
    ],
)
def test_iso_dates(spark, text, day):
    (r,) = spark.createDataFrame([(text,)], "s string").select(C.iso_date("s").alias("d")).collect()
    assert r.d == day


def test_rejections_take_the_first_failing_check(spark):
    df = raw_orders(
        spark,
        [
            (None, "a", "b", None, "bad", "x", None),
            ("", "a", "b", None, "20150601", "1", "u"),
            ("1", "a", "b", None, "20150631", "1", " "),
            ("1", "a", "b", None, "20150601", "x", "u"),
            ("1", "a", "b", None, "20150601", "1", "u"),
        ],
    )
    got = {r.order_line_id: r.reason for r in R.reject_orders(df).collect()}
    assert got == {0: "no_user", 1: "no_store", 2: "bad_date", 3: "bad_amount"}


def test_redelivery_stats(spark):
    rows = [(1, "1", "a", "b", None, "20150601", "1", "u", T0)] * 3 + [(2, "1", "a", "b", None, None, None, "v", T0)] * 2
    df = spark.createDataFrame(rows, RAW_ORDER)
    (r,) = R.redelivery_stats(df, "order_line_id", "order_lines_raw").collect()
    assert (r.rows, r.distinct_ids, r.repeated_rows, r.identical) == (5, 2, 3, True)
    changed = df.unionByName(spark.createDataFrame([(2, "9", "a", "b", None, None, None, "v", T0)], RAW_ORDER))
    (r,) = R.redelivery_stats(changed, "order_line_id", "x").collect()
    assert r.identical is False


def big5_lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line binary")


def test_decode_store_feed(spark):
    header = b"userid,storeid,datestime,amt,channel"
    lines = [
        header,
        "0000000001,1,20150922001657,1007,許願清單".encode("big5"),
        b'0000000002,2,20150231000000,"1,200",app',
        b"0000000003,3,2015",
        b"",
        b"0000000004,4,20150701000000,12,\xff\x30",
    ]
    orders, quarantine = R.decode_store_orders(big5_lines(spark, lines))
    got = {r.line_no: r for r in orders.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].channel == "許願清單" and got[1].amt == Decimal("1007.00") and got[1].dates == dt.date(2015, 9, 22)
    assert got[2].dates is None and got[2].amt is None and got[2].channel == '200"'
    assert got[3].dates is None and got[3].amt is None and got[3].channel is None
    assert [r.line_no for r in quarantine.collect()] == [5]


def test_big5_sink_bytes_and_unencodable_text(spark):
    out = tempfile.mkdtemp(prefix="nextbuy-test-")
    df = spark.createDataFrame([("u", "許^1,2")], "userid string, line string")
    write_big5_lines(df, f"{out}/a", order_by="userid")
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{out}/a/part-*")))
    assert data == bytes.fromhex("B35C5E312C320A")
    # An emoji has no BIG5 code, so the write must fail instead of writing '?'.
    bad = spark.createDataFrame([("u", "x\U0001F600")], "userid string, line string")
    with pytest.raises(Exception):
        write_big5_lines(bad, f"{out}/b", order_by="userid")
    assert not os.path.exists(f"{out}/b/_SUCCESS")


def test_monthly_summary_is_year_aware(spark):
    orders = spark.createDataFrame(
        [(dt.date(2014, 6, 3), "u", Decimal("1")), (dt.date(2015, 6, 3), "u", None), (None, "v", Decimal("2"))],
        "dates date, userid string, amt decimal(18,2)",
    )
    views = spark.createDataFrame([(dt.date(2015, 6, 9), "")], "dates date, userid string")
    got = {(r.source, r.month): (r.rows, r.users, r.amt_total) for r in R.monthly_activity(orders, views).collect()}
    assert got[("order", dt.date(2014, 6, 1))] == (1, 1, Decimal("1.00"))
    assert got[("order", dt.date(2015, 6, 1))] == (1, 1, None)
    assert got[("order", None)] == (1, 1, Decimal("2.00"))
    assert got[("view", dt.date(2015, 6, 1))] == (1, 1, None)


def test_target_key_never_null(spark):
    (r,) = spark.createDataFrame([(None, None, "x")], "a string, b string, c string").select(C.target_key("a", "b", "c").alias("k")).collect()
    assert r.k == "..x"


def test_amount_column_parser(spark):
    vals = ["10", "10.5", "10.55", "+3", "-0.01", "10.555", "1e3", " 7 ", "", None]
    got = [r.a for r in spark.createDataFrame([(v,) for v in vals], "s string").select(C.decimal_amount("s").alias("a")).collect()]
    assert got == [Decimal("10.00"), Decimal("10.50"), Decimal("10.55"), Decimal("3.00"), Decimal("-0.01"), None, None, Decimal("7.00"), None, None]


