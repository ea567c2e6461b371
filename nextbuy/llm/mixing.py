"""Mixing sources to target weights, exact to the word.

Each source gets a target number of words. Its documents are hashed into blocks
of about ``BLOCK_WORDS`` words; a target takes whole passes over the source and
a part of one more pass, which ends inside one block. The drawn blocks are then
dealt to output shards by a splitting tree: at each node the block quotas of
all sources are parted by a multivariate hypergeometric draw, so every shard
gets its exact number of blocks in the proportions of the mix. Shards take
disjoint runs of each source's permuted blocks and order their documents by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.workspace import cut, ship_code

BLOCK_WORDS = 200_000
SHARD_BLOCKS = 16
SEED = 17

_BLANK = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks and ASCII control characters 9 to 13; null counts as 0."""
    pieces = F.size(F.split(text, _BLANK + "+"))
    outer = F.when(text.rlike("^" + _BLANK), 1).otherwise(0) + F.when(text.rlike(_BLANK + r"\z"), 1).otherwise(0)
    return F.when(text.isNull() | (text == ""), 0).otherwise(pieces - outer).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """Add ``target`` to rows (source, source_size, weight), one per source.

    The targets share ``share`` times all words by weight. None exceeds ``most``
    times its source; what is cut off goes to the other sources by weight.
    """
    limit = F.col("source_size") * most
    words, weights = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    rate = words * share / weights if weights else 0.0
    while weights:
        over = F.col("weight") * rate > limit
        full, open_weights = sizes.agg(F.sum(F.when(over, limit).otherwise(0)), F.sum(F.when(over, 0).otherwise(F.col("weight")))).first()
        raised = (words * share - full) / open_weights if open_weights else rate
        if raised <= rate:
            break
        rate = raised
    return sizes.withColumn("target", F.least(F.col("weight") * F.lit(rate), limit).cast("double"))


def split_blocks(quotas: np.ndarray, shards: int, wanted: range, seed: int = SEED) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, first, n) for the wanted shards: places of its run in each source's permuted blocks.

    Each node of the tree parts its quotas between its halves and seeds its draw
    by its own range, so any task can compute any shard alone.
    """
    total = int(quotas.sum())
    upto = lambda shard: total * shard // shards

    def part(low: int, high: int, quota: np.ndarray, first: np.ndarray):
        if high <= wanted.start or low >= wanted.stop:
            return
        if high - low == 1:
            yield low, first, quota
            return
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(quota, upto(middle) - upto(low), method="marginals")
        yield from part(low, middle, draw, first)
        yield from part(middle, high, quota - draw, first + draw)

    yield from part(0, shards, quotas.astype(np.int64), np.zeros(len(quotas), np.int64))


def _shards_of_blocks(drawn: DataFrame) -> DataFrame:
    """(source_no, rank, shard) for every drawn block; ``drawn`` has a row (source_no, blocks) per source."""
    ship_code(drawn.sparkSession)
    counts = drawn.toPandas()
    quotas = np.zeros(int(counts["source_no"].max()) + 1 if len(counts) else 1, np.int64)
    quotas[counts["source_no"].to_numpy(int)] = counts["blocks"].to_numpy(np.int64)
    shards = max(1, -(-int(quotas.sum()) // SHARD_BLOCKS))

    def deal(batches):
        for batch in batches:
            if len(batch):
                for shard, first, n in split_blocks(quotas, shards, range(int(batch["id"].min()), int(batch["id"].max()) + 1)):
                    used = np.flatnonzero(n)
                    yield pd.DataFrame({"source_no": used, "first": first[used], "n": n[used], "shard": shard})

    runs = drawn.sparkSession.range(shards).mapInPandas(deal, "source_no long, first long, n long, shard long")
    return runs.select("source_no", F.explode(F.sequence(F.col("first") + 1, F.col("first") + F.col("n"))).alias("rank"), "shard")


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """Add ``source_size, target, taken, parts`` to ``docs`` (source, size, order_key, ...).

    ``weights`` has a row (source, weight) for every source of ``docs``, null
    included. ``parts`` lists the shards that the document goes to and how many
    of its first words they take; ``taken`` is the sum. Equal inputs give equal
    results. A document without words is taken nowhere; an empty table stays
    empty. ``order_key`` is a long that tells documents apart; rows that share
    it are taken one after the other.
    """
    by_source = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.select(F.col("source").alias("w_source"), "weight", F.row_number().over(Window.orderBy("source")).alias("source_no"))
    sources = cut(source_targets(by_source.join(named, F.col("source").eqNullSafe(F.col("w_source"))).drop("source"), share, most))

    blocks_of = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.lit(1))
    placed = docs.join(F.broadcast(sources) if sources.count() <= 10_000 else sources, F.col("source").eqNullSafe(F.col("w_source"))).withColumn(
        "block", F.pmod(F.xxhash64("order_key", F.lit(SEED)), blocks_of)
    )
    by_source_no = Window.partitionBy("source_no")
    # Where the part of the last pass ends: words of the blocks before, in permuted order.
    permuted = by_source_no.orderBy(F.xxhash64("block", F.lit(SEED + 1)), "block").rowsBetween(Window.unboundedPreceding, -1)
    sized = placed.groupBy("source_no", "block", "source_size", "target").agg(F.sum("size").alias("words"))
    goal = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0)
    plan = cut(
        sized.withColumns({"passes": passes, "before": F.coalesce(F.sum("words").over(permuted), F.lit(0))})
        .withColumn("rest", F.least(F.greatest(goal - F.col("passes") * F.col("source_size") - F.col("before"), F.lit(0)), F.col("words")))
        .select("source_no", "block", "words", "passes", "rest")
    )
    draws = plan.select("source_no", "block", F.explode(F.sequence(F.lit(0), "passes")).alias("turn"), "passes", "rest").filter("turn < passes or rest > 0")
    ranked = cut(draws.withColumn("rank", F.row_number().over(by_source_no.orderBy(F.xxhash64("block", "turn", F.lit(SEED + 2)), "block", "turn")).cast("long")))
    dealt = ranked.join(_shards_of_blocks(ranked.groupBy("source_no").agg(F.count("*").alias("blocks"))), ["source_no", "rank"])
    shards = dealt.groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("turn", "shard"))).alias("turns"))
    blocks = cut(plan.join(shards, ["source_no", "block"], "left"))

    joined = placed.join(blocks, ["source_no", "block"])
    ends_here = (F.col("rest") > 0) & (F.col("rest") < F.col("words"))
    # Only the block in which a source's last pass ends needs its documents in order.
    in_block = Window.partitionBy("source_no", "block").orderBy(F.xxhash64("order_key", F.lit(SEED + 3)), "order_key").rowsBetween(Window.unboundedPreceding, -1)
    last = joined.filter(ends_here).withColumn("ahead", F.coalesce(F.sum("size").over(in_block), F.lit(0)))
    last = last.withColumn("part", F.least(F.greatest(F.col("rest") - F.col("ahead"), F.lit(0)), F.col("size"))).drop("ahead")
    whole = joined.filter(~ends_here).withColumn("part", F.when(F.col("rest") > 0, F.col("size")).otherwise(0))
    parts = F.filter(
        F.transform(F.coalesce("turns", F.array().cast("array<struct<turn: int, shard: long>>")), lambda t: F.struct(t["shard"].alias("shard"), F.when(t["turn"] < F.col("passes"), F.col("size")).otherwise(F.col("part")).alias("words"))),
        lambda p: p["words"] > 0,
    )
    mixed = whole.unionByName(last).withColumn("parts", parts).withColumn("taken", F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["words"]))
    return mixed.select(*docs.columns, "source_size", "target", "taken", "parts")


def shuffled_shards(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row per document and shard, in shuffled order within each ``shard``.

    ``text`` holds the words that the shard takes; ``parts`` and ``taken`` give way to ``shard`` and ``words``.
    """
    rows = mixed.select("*", F.posexplode("parts").alias("_turn", "_part")).withColumns({"shard": F.col("_part.shard"), "words": F.col("_part.words")})
    words = F.split(F.regexp_replace("text", "^" + _BLANK + "+", ""), _BLANK + "+")
    first_words = F.array_join(F.slice(words, 1, F.col("words").cast("int")), " ")
    text = F.when(F.col("words") < F.col("size"), first_words).otherwise(F.col("text"))
    order = F.xxhash64("order_key", "_turn", F.lit(SEED + 4))
    return rows.withColumn("text", text).repartition("shard").sortWithinPartitions("shard", order).drop("parts", "taken", "_turn", "_part")
