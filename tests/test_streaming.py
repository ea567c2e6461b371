import tempfile

import pyarrow.parquet as pq

from nextbuy.operators.refine import refine_orders, refine_views
from nextbuy.streaming.refine_stream import refine_orders_stream, refine_views_stream


def _split(src, feed_dir, table, parts):
    t = pq.read_table(src)
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    return [(f"{feed_dir}/{table}-{i:03d}.parquet", t.slice(bounds[i], bounds[i + 1] - bounds[i])) for i in range(parts)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_orders_stream_resumes_without_loss_or_duplicates(spark, data_root):
    feed = tempfile.mkdtemp(prefix="nextbuy-feed-")
    files = _split(f"{data_root}/odd/order_lines_raw.parquet", feed, "order_lines_raw", 3)
    for path, tbl in files[:2]:
        pq.write_table(tbl, path)
    first = refine_orders_stream(spark, feed).count()
    assert first == files[0][1].num_rows + files[1][1].num_rows
    pq.write_table(files[2][1], files[2][0])
    again = refine_orders_stream(spark, feed)
    whole = refine_orders(spark.read.parquet(*[p for p, _ in files]))
    assert _rows(again) == _rows(whole)
    # A rerun with nothing new appends nothing.
    assert refine_orders_stream(spark, feed).count() == whole.count()


def test_views_stream_keeps_repeats(spark, data_root):
    feed = tempfile.mkdtemp(prefix="nextbuy-feed-")
    for path, tbl in _split(f"{data_root}/odd/page_views_raw.parquet", feed, "page_views_raw", 2):
        pq.write_table(tbl, path)
    got = refine_views_stream(spark, feed)
    whole = refine_views(spark.read.parquet(f"{data_root}/odd/page_views_raw.parquet"))
    assert got.count() == whole.count()
    assert _rows(got) == _rows(whole)


def test_orders_stream_reads_a_table_stored_as_part_files(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/odd/order_lines_raw.parquet")
    raw.repartition(3).write.parquet(f"{tmp_path}/order_lines_raw.parquet")
    assert _rows(refine_orders_stream(spark, str(tmp_path))) == _rows(refine_orders(raw))
    raw.limit(5).write.mode("append").parquet(f"{tmp_path}/order_lines_raw.parquet")
    assert refine_orders_stream(spark, str(tmp_path)).count() == raw.count() + 5
