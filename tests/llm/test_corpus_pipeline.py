"""The corpus pipeline on documents made up for the test."""

import random

import pytest

import corpus_pipeline
from nextbuy.llm import line_dedup

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    r = random.Random(4)
    word = lambda: "".join(r.choices("aeiou", k=2)) + "".join(r.choices("lmnrst", k=3))
    line = lambda: " ".join(word() for _ in range(12))
    own = {i: [line() for _ in range(12)] for i in range(60)}
    notice = "This page was printed for the reading room of the old city library on day 7"
    texts = {i: "\n".join([*lines, notice]) for i, lines in own.items()}
    for i in range(10):
        copied = texts[i].split("\n")
        copied[i] = line()
        texts[100 + i] = "\n".join(copied)
    return texts


def test_copies_keep_what_their_originals_keep(spark, make, texts):
    got = {r.doc_id: r for r in line_dedup.drop_recurring_lines(make(list(texts.items())), most_dropped=0.5).collect()}
    assert got[100].text == texts[100] and got[100].n_dropped == 0
    assert all(got[100 + i].text == texts[100 + i].rpartition("\n")[0] and got[100 + i].n_dropped == 1 for i in range(1, 10))
    assert all(got[i].text == texts[i].rpartition("\n")[0] for i in range(1, 60))


def test_no_fragment_of_a_near_copy_reaches_the_mix(spark, texts, tmp_path):
    rows = [(i, t, "en", "web" if i % 3 else "news", len(t)) for i, t in texts.items()]
    rows += [(200, None, None, None, None), (201, "", "en", "web", 0), (202, "12 34 56", "en", "web", 8)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "no document holds this sentence about rivers and stones " * 3)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in mixed}
    assert ids and not ids & set(range(100, 203))
    assert all(r.text.split()[:12] == texts[r.doc_id].split()[:12] for r in mixed if r.words > 12)


def test_stages_take_an_empty_table_and_keep_the_columns(spark, tmp_path):
    spark.createDataFrame([(1, "a passage of a benchmark")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    empty = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, empty, str(tmp_path))
        assert out.count() == 0
        if name != "mixing":
            assert out.columns == empty.columns
