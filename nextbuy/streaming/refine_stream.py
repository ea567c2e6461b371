"""Refine raw order lines and page views as they land.

The raw feed folder is read as a file stream: each new parquet file becomes
part of a micro-batch, in the order the files arrived. Rows are refined with
the same expressions as the batch jobs and appended to a parquet sink. The
sink's commit log and the query checkpoint make delivery exactly-once: a
stopped job restarted on the same checkpoint resumes after the last committed
batch, so no row is lost or written twice. Nothing is dropped for lateness,
because refining is stateless and has no event-time window.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from nextbuy.operators.refine import ORDER_COLUMNS, VIEW_COLUMNS, refine_orders, refine_views
from nextbuy.sources.tables import ORDER_LINES_RAW, PAGE_VIEWS_RAW
from nextbuy.workspace import checkpoint_dir, output_root


def raw_stream(spark: SparkSession, feed_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``<feed_dir>/<table>*.parquet``, files or folders of part files, with the schema of those already there."""
    landed = f"{feed_dir}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landed)


def start_refining(
    raw: DataFrame, refine, columns: list[str], sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query appending refined rows to the parquet ``sink``, with progress in ``checkpoint``."""
    writer = (
        refine(raw)
        .select(*columns)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def _locations(spark: SparkSession, feed_dir: str, name: str) -> tuple[str, str]:
    tag = hashlib.sha1(feed_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    sink = f"{output_root(spark)}/stream/{name}/input={tag}"
    ckpt = f"{checkpoint_dir(spark)}/nextbuy-stream/{name}/input={tag}"
    return sink, ckpt


def _run(spark: SparkSession, feed_dir: str, table: str, refine, columns: list[str], name: str) -> DataFrame:
    sink, ckpt = _locations(spark, feed_dir, name)
    q = start_refining(raw_stream(spark, feed_dir, table), refine, columns, sink, ckpt)
    q.awaitTermination()
    if q.exception():
        raise q.exception()
    return spark.read.parquet(sink)


def refine_orders_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refine every order line that has landed so far (resuming from the checkpoint); return the sink."""
    return _run(spark, feed_dir, ORDER_LINES_RAW, refine_orders, ORDER_COLUMNS, "refined_orders")


def refine_views_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refine every page view that has landed so far (resuming from the checkpoint); return the sink."""
    return _run(spark, feed_dir, PAGE_VIEWS_RAW, refine_views, VIEW_COLUMNS, "refined_views")
