"""Shards of nearly equal size: one global order of the rows, cut at equal steps of its running size.

Each shard is a contiguous run of the order, so a shard and a place in it name a
row for good. Rows that belong together (copies of a text) lie side by side; a
cut that falls among them moves to their nearer end if that shifts it by no more
than ``SLACK`` of a shard. Larger groups are cut like any other rows, because
even sizes come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbuy.llm.ordering import with_running_sums
from nextbuy.workspace import cut

#: Largest move of a cut, as a part of a shard's size.
SLACK = 0.02


def balanced_shards(rows: DataFrame, size: Column, group: Column, tie: Column, shards: int = 16) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0).

    ``size`` is a positive whole number, ``group`` tells which rows belong
    together and ``tie`` orders the rows of a group. A row goes to the shard that
    holds its middle. The result depends on these three alone. Repeated rows each
    get a slot; an empty table stays empty; with few or very large rows some shards
    may stay empty. A column named ``shard`` or ``slot`` is replaced; others stay.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = cut(rows.select(F.struct(*kept).alias("row"), size.cast("long").alias("size"), group.alias("group"), tie.alias("tie")))
    placed = cut(with_running_sums(keyed, ["group", "tie"], {"before": "size", "place": 1}))
    total = placed.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 1
    cuts = F.array(*[F.lit(float(c)) for c in _cuts(placed, total, shards)])

    middle = F.col("before") + F.col("size") / 2
    even = F.least(F.floor(middle * shards / total), F.lit(shards - 1)).cast("int")
    shard = even + (middle >= F.get(cuts, even + 1)).cast("int") - (middle < F.get(cuts, even)).cast("int")
    dealt = cut(placed.select("row", "place", shard.alias("shard")))
    # One row for each shard.
    firsts = dealt.groupBy("shard").agg(F.min("place").alias("first"))
    return dealt.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot"))


def _cuts(placed: DataFrame, total: int, shards: int) -> list[float]:
    """Where shards begin, and the end of the last: at most one group for each cut is looked at."""
    after = F.floor(F.col("before") * F.lit(shards) / total) + 1
    crossing = placed.filter((after < shards) & (after * F.lit(total) / shards < F.col("before") + F.col("size")))
    groups = crossing.select(F.col("group").alias("cut_group")).distinct()
    runs = placed.join(F.broadcast(groups), F.col("group").eqNullSafe(F.col("cut_group"))).groupBy("group")
    ends = [(r["first"], r["end"]) for r in runs.agg(F.min("before").alias("first"), F.max(F.col("before") + F.col("size")).alias("end")).collect()]
    cuts = [0.0]
    for k in range(1, shards):
        even = total * k / shards
        near = min((e for run in ends if run[0] < even < run[1] for e in run), key=lambda e: abs(e - even), default=even)
        cuts.append(near if abs(near - even) <= SLACK * total / shards else even)
    return [*cuts, float(total + 1)]


def text_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one more for its end; a null text has only that one."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> None:
    """Write ``docs`` (doc_id, text, ...) as Parquet folders ``shard=<n>``, in the order of their slots.

    The folder must not exist yet. A shard is written by several tasks when it is large.
    """
    dealt = balanced_shards(docs, text_size(F.col("text")), F.xxhash64("text"), F.col("doc_id"), shards)
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
