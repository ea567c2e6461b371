import random

from pyspark.sql import functions as F

from nextbuy.llm.ordering import with_running_sums
from nextbuy.llm.sharding import balanced_shards, text_size, write_shards


def shards_of(docs, shards):
    return balanced_shards(docs, text_size(F.col("text")), F.xxhash64("text"), F.col("doc_id"), shards)


def test_running_sums_equal_a_plain_loop(spark):
    draw = random.Random(2)
    rows = [(draw.choice([None, 7, 7, 7, draw.randint(0, 50)]), i, draw.randint(0, 9)) for i in range(500)]
    got = with_running_sums(spark.createDataFrame(rows, "key int, id int, n long").repartition(5), ["key", "id"], {"before": "n", "place": 1})
    total, expected = 0, []
    for place, (key, i, n) in enumerate(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))):
        expected.append((key, i, n, total, place))
        total += n
    assert sorted(map(tuple, got.collect()), key=lambda r: r[4]) == expected


def test_even_contiguous_shards_with_a_hot_text(spark, make):
    draw = random.Random(3)
    texts = ["x" * 90] * 700 + [draw.choice("abcdé") * draw.randint(0, 200) for _ in range(1400)] + [None] * 5
    docs = make([(i, t) for i, t in enumerate(texts)])
    rows = shards_of(docs.withColumn("slot", F.lit("replaced")).withColumn("size", F.lit("kept")), 7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts))) and {r["size"] for r in rows} == {"kept"}
    size = lambda t: len((t or "").encode()) + 1
    even = sum(map(size, texts)) / 7
    for shard in range(7):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(size(r["text"]) for r in own) - even) <= 2 * 0.02 * even + 402
    again = shards_of(docs.repartition(3), 7).select("doc_id", "shard", "slot").collect()
    assert {tuple(r) for r in again} == {(r["doc_id"], r["shard"], r["slot"]) for r in rows}


def test_few_rows_repeated_rows_and_none(spark, make):
    assert shards_of(make([]), 16).count() == 0
    assert [r["slot"] for r in shards_of(make([(1, None)]), 16).collect()] == [0]
    twice = shards_of(make([(1, "a b")] * 2 + [(2, "")]), 1).collect()
    assert sorted(r["slot"] for r in twice) == [0, 1, 2]


def test_written_shards_hold_every_document(spark, make, tmp_path):
    docs = make([(i, "word " * (i % 13)) for i in range(200)])
    write_shards(docs, f"{tmp_path}/shards", 4)
    read = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, read.select("doc_id", "text").collect())) == sorted(map(tuple, docs.collect()))
    assert sorted(r[0] for r in read.select("shard").distinct().collect()) == [0, 1, 2, 3]
