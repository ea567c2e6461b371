"""CSV files of the refined logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder written by :func:`write_csv`, every column as text named by the header; empty fields are NULL.

    Values may hold line breaks, so each part file is read by one task.
    """
    return spark.read.csv(path, header=True, multiLine=True, lineSep="\n")


def write_csv(df: DataFrame, path: str) -> None:
    """Write headed UTF-8 CSV part files; dates as yyyy-MM-dd, empty text as an empty field.

    Values holding a comma, quote or line break are quoted, so a CSV reader
    recovers them. The target folder must not exist yet.
    """
    (
        df.write.option("header", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .mode("errorifexists")
        .csv(path)
    )
