"""Jobs that write files and load them again: the refined logs and the category training matrix."""

from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException

from nextbuy.plans import category_jobs, refine_jobs
from nextbuy.sources.csv import read_csv, write_csv
from nextbuy.workspace import OUTPUT_DIR_CONF, session_conf


def test_loaded_logs_equal_the_refined_rows(spark, data_root):
    folder = f"{data_root}/odd"
    columns = ["storeid", "catid_1", "catid_2", "userid", "dates", "target_id"]
    want = Counter()
    for source, df in (("order", refine_jobs.refine_orders(spark, folder)), ("view", refine_jobs.refine_views(spark, folder))):
        for r in df.collect():
            want[(source, r.amt if source == "order" else None, *[r[c] if r[c] != "" else None for c in columns])] += 1
    for _ in range(2):
        got = refine_jobs.load_refined_logs(spark, folder).collect()
        assert Counter((r.source, r.amt, *[r[c] for c in columns]) for r in got) == want


def test_a_rerun_replaces_the_published_logs_and_a_failed_one_does_not(spark, data_root, tmp_path):
    with session_conf(spark, {OUTPUT_DIR_CONF: str(tmp_path)}):
        for folder in ("sf0.001", "odd"):
            counts = {r.output: r.rows for r in refine_jobs.refine_logs(spark, f"{data_root}/{folder}").collect()}
        raw = {"orders": "order_lines_raw", "views": "page_views_raw"}
        assert counts == {name: spark.read.parquet(f"{data_root}/odd/{table}.parquet").count() for name, table in raw.items()}
        with pytest.raises(AnalysisException):
            refine_jobs.refine_logs(spark, f"{tmp_path}/nothing-here")
        assert {name: read_csv(spark, f"{tmp_path}/refined/{name}").count() for name in raw} == counts


def test_csv_keeps_any_text(spark, tmp_path):
    values = ["007", " a ", "a,b", 'say "x"', "back\\slash", "end,\\", '\\"', "two\nlines", "carriage\rreturn", "\u5546\u5e97", None]
    write_csv(spark.createDataFrame(list(enumerate(values)), "i int, value string"), f"{tmp_path}/csv")
    assert {int(r.i): r.value for r in read_csv(spark, f"{tmp_path}/csv").collect()} == dict(enumerate(values))


def test_training_matrix_holds_every_row_at_its_targets_place(spark, data_root):
    folder = f"{data_root}/odd"
    targets = defaultdict(set)
    for r in category_jobs.target_catalog(spark, folder).collect():
        if r.storeid != "11":
            targets[r.storeid].add(r.target_id)
    cells = {(r.storeid, r.period, r.userid, r.target_id): (r.spend, r.views, r.label) for r in category_jobs.category_training_rows(spark, folder).collect()}
    matrix = category_jobs.category_training_matrix(spark, folder).collect()
    assert sorted((r.storeid, r.period, r.userid) for r in matrix) == sorted({k[:3] for k in cells})
    for r in matrix:
        want = [cells.get((r.storeid, r.period, r.userid, t), (0, 0, 0)) for t in sorted(targets[r.storeid], key=str.encode)]
        assert list(zip(r.spend, r.views, r.labels, strict=True)) == want
    wide = category_jobs.category_wide_features(spark, folder)
    assert wide.count() == len(matrix)
    first = matrix[0]
    row = wide.filter((wide.storeid == first.storeid) & (wide.period == first.period) & (wide.userid == first.userid)).first()
    assert [row[f"order_{i}"] for i in range(len(first.spend))] == first.spend
