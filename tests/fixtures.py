"""Small refined logs with hand-checked features, classes, support and output lines.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

ORDER_SCHEMA = "storeid string, catid_1 string, catid_2 string, amt decimal(18,2), userid string, dates date, target_id string"
VIEW_SCHEMA = "dates date, storeid string, catid_1 string, catid_2 string, userid string, target_id string"

ORDERS = [
    ("1", "10", "100", "100", "u1", "2015-06-05"),
    ("1", "10", "100", "50", "u1", "2015-06-20"),
    ("1", "10", "100", "30", "u1", "2015-07-02"),
    ("11", "40", "400", "9", "u2", "2015-07-07"),
    ("1", "10", "101", "70", "u2", "2015-08-15"),
    ("2", "20", "200", "10", "u2", "2015-09-01"),
    ("1", "10", "100", "20", "u1", "2015-09-09"),
    ("1", "10", "100", "40", "u3", "2015-09-30"),
    ("1", "10", "100", "60", "u4", "2015-10-03"),
    ("10", "30", "300", "5", "u1", "2015-10-10"),
]

# The repeated rows are deliberate.
VIEWS = [
    ("2015-06-01", "1", "10", "100", "u1"),
    ("2015-07-10", "1", "10", "101", "u2"),
    ("2015-07-11", "1", "10", "101", "u2"),
    ("2015-08-02", "1", "10", "100", "u5"),
    ("2015-08-03", "1", "10", "100", "u6"),
    ("2015-08-31", "1", "10", "100", "u1"),
    ("2015-10-04", "1", "10", "102", "u5"),
    ("2015-10-05", "1", "10", "100", "u3"),
    ("2015-10-06", "10", "30", "300", "u1"),
    ("2015-10-06", "10", "30", "300", "u1"),
    ("2015-10-07", "2", "20", "200", "u1"),
    ("2015-10-07", "2", "20", "200", "u1"),
    ("2015-10-07", "2", "20", "200", "u1"),
]


def day(s):
    return dt.date.fromisoformat(s)


def refined_logs(spark):
    orders = spark.createDataFrame(
        [(s, c1, c2, Decimal(a), u, day(d), f"{s}.{c1}.{c2}") for s, c1, c2, a, u, d in ORDERS], ORDER_SCHEMA
    )
    views = spark.createDataFrame([(day(d), s, c1, c2, u, f"{s}.{c1}.{c2}") for d, s, c1, c2, u in VIEWS], VIEW_SCHEMA)
    return orders, views
