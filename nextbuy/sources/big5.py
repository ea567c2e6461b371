"""BIG5 text: decoding the store order feed and writing BIG5 submission files.

Spark 4 only accepts the BIG5 charset with ``spark.sql.legacy.javaCharsets``.
``decode``/``encode`` capture that setting when the expression is built, so it
is switched on only while the expressions are created (see
:func:`nextbuy.workspace.session_conf`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.workspace import session_conf

CHARSET = "Big5"
_LEGACY = {"spark.sql.legacy.javaCharsets": "true"}
# Replace undecodable bytes instead of failing, so bad lines can be detected and set aside.
_LENIENT = {"spark.sql.legacy.javaCharsets": "true", "spark.sql.legacy.codingErrorAction": "true"}


def decode_checked(df: DataFrame, binary_col: str, text_col: str = "text", ok_col: str = "valid") -> DataFrame:
    """Decode a BIG5 binary column and flag whether the bytes were valid BIG5.

    Undecodable bytes turn into the replacement character U+FFFD, which BIG5
    itself does not have; a line without it is valid.
    """
    spark = df.sparkSession
    with session_conf(spark, _LENIENT):
        text = F.decode(F.col(binary_col), CHARSET)
        out = df.withColumn(text_col, text).withColumn(
            ok_col, F.coalesce(~F.col(text_col).contains("\ufffd"), F.lit(False))
        )
    return out


def with_big5_bytes(df: DataFrame, c: str, out: str) -> DataFrame:
    """Add the BIG5 bytes of a text column; evaluating them fails on a character BIG5 cannot encode."""
    with session_conf(df.sparkSession, _LEGACY):
        return df.withColumn(out, F.encode(F.col(c), CHARSET))


def read_big5_lines(spark: SparkSession, path: str) -> DataFrame:
    """``text, valid`` for every line of BIG5 text files that is not empty; see :func:`decode_checked`.

    Spark's readers decode whole files, so each byte is first read as one character.
    """
    options = {"encoding": "ISO-8859-1", "sep": "\u0001", "quote": "", "escape": "", "lineSep": "\n", "maxCharsPerColumn": "-1"}
    raw = spark.read.schema("value string").csv(path, **options)
    return decode_checked(raw.select(F.encode("value", "ISO-8859-1").alias("line")), "line").drop("line")


def write_big5_lines(df: DataFrame, path: str, line_col: str = "line", order_by: str | None = None) -> None:
    """Write one text line per row, BIG5-encoded, no header, in parallel part files.

    With ``order_by`` the rows are range-partitioned and sorted, so reading the
    part files in name order gives the lines in that order. A character BIG5
    cannot encode makes the write fail rather than turning into ``?``.
    An empty input writes no lines.
    """
    spark = df.sparkSession
    with session_conf(spark, _LEGACY):
        guard = F.encode(F.col(line_col), CHARSET)
        out = df.select(F.when(F.length(guard) >= 0, F.col(line_col)).alias("value"), *([order_by] if order_by else []))
    if order_by:
        out = out.orderBy(order_by)
    out = out.select("value")
    with session_conf(spark, _LEGACY):
        (
            out.write.option("header", "false")
            .option("encoding", CHARSET)
            .option("sep", "\t")
            .option("quote", "")
            .option("escape", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .mode("errorifexists")
            .csv(path)
        )
