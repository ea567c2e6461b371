from pathlib import Path

import pytest
from pyspark.sql import functions as F

from nextbuy.functions.columns import decimal_amount, iso_date
from nextbuy.operators.submission import store_flags, store_lines, write_submission
from nextbuy.sources.big5 import decode_checked, write_big5_lines
from nextbuy.sources.csv import write_csv


def test_every_decodable_big5_line_is_valid(spark):
    codes = [bytes.fromhex(c) for c in ("A15A", "A1FE", "A240", "A2CC", "A2CE", "A440")]
    lines = spark.createDataFrame([*[(b"1," + c,) for c in codes], (b"1,\xff\xff",), (b"",), (None,)], "line binary")
    assert [r.valid for r in decode_checked(lines, "line").collect()] == [True] * 6 + [False, True, False]


def test_sinks_keep_blanks_commas_and_quotes(spark, tmp_path):
    values = [" u ", "A ", "a,b", 'say "x"']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    write_csv(df, f"{tmp_path}/csv")
    back = spark.read.csv(f"{tmp_path}/csv", header=True)
    assert sorted(r.value for r in back.collect()) == sorted(values)
    write_big5_lines(spark.createDataFrame([(" b^1",), (" a^2,3",)], "line string"), f"{tmp_path}/lines", order_by="line")
    assert lines_in_file_order(f"{tmp_path}/lines") == [" a^2,3", " b^1"]


def lines_in_file_order(folder):
    """Lines of the part files, read by name as a user would join them."""
    return [line for part in sorted(Path(folder).glob("part-*")) for line in part.read_text("big5").splitlines()]


def test_submission_files_are_in_order_of_users(spark, tmp_path):
    predictions = spark.createDataFrame([(f"u{i * 37 % 500:03d}", str(store)) for i in range(500) for store in (10, 2)], "userid string, storeid string")
    lines = store_lines(predictions.repartition(7))
    assert {r.stores for r in lines.collect()} == {"2,10"}
    write_submission(lines, f"{tmp_path}/output.txt")
    assert lines_in_file_order(f"{tmp_path}/output.txt") == [f"u{i:03d}^2,10" for i in range(500)]


def test_store_flags_name_every_store(spark):
    flags = store_flags(spark.createDataFrame([("a", "2"), ("a", "10"), ("b", "10")], "userid string, storeid string"), ["1", "2", "10"])
    assert flags.columns == ["userid", "store01", "store02", "store10"]
    assert sorted(map(tuple, flags.collect())) == [("a", 0, 1, 1), ("b", 0, 0, 1)]


@pytest.mark.parametrize("parse, text", [(decimal_amount, "120"), (iso_date, "2015-6-1")])
def test_a_line_break_is_not_part_of_a_value(spark, parse, text):
    rows = spark.createDataFrame([(text,), (text + "\n",)], "t string").select(parse(F.col("t")).alias("v")).collect()
    assert rows[0].v is not None and rows[1].v is None
