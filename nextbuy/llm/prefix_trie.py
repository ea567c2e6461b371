"""Prefix trie of conversations: which turns they share from the start, and what caching those turns saves.

A node is a distinct sequence of first turns. Equal conversations are one
sequence with a weight. Sequences are cut at half their height again and again,
as in a van Emde Boas layout, down to blocks of ``BLOCK`` turns. Two passes run
over all halves of all heights at once:

* down: a cut names its prefix by a 128-bit hash of the upper half's turns, and
  the lower half goes on from that name. Blocks with equal names are one part
  of the trie.
* up: the totals of a lower half are grafted onto every node of the upper half
  that it hangs from. Each node is counted along one sequence only.

So a conversation of n turns meets other tasks log(n) times, and no task holds
a whole conversation or a whole subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.mixing import word_count
from nextbuy.llm.ordering import with_places
from nextbuy.workspace import cut, ship_code

BLOCK = 32
#: Conversation ids that are joined into one piece of text at most.
PIECE_IDS = 4096

_NAME = ["name_a", "name_b"]
_PARENT = ["parent_a", "parent_b"]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): turns numbered from 0 in each conversation.

    They are ordered by ``turn``, null first, then by role and text; null roles
    and texts become empty. Repeated rows stay, one after the other. Rows
    without ``conv_id`` belong to no conversation and are left out.
    """
    filled = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return with_places(filled, "conv_id", ["turn", "role", "text"], "place").select("conv_id", "place", "role", "text")


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row for each node of the trie, the root included.

    ``turns`` (conv_id, place, role, text) is numbered like :func:`ordered_turns`,
    ``members`` (conv_id) has every conversation once, those without turns too.
    Columns: ``conv_id`` smallest conversation that starts with the node,
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves``, ``saved_tokens`` (words that need no second reading, summed over
    the subtree) and ``ends_sha256`` (digest of the ids of conversations that end
    here). Without members there is no root and no row. Extra columns are ignored.
    """
    step = [F.xxhash64(F.lit(seed), "place", "role", "text").alias(n) for seed, n in enumerate(("a", "b"))]
    steps = cut(turns.select("conv_id", "place", *step, word_count(F.col("text")).alias("words")))
    whole = steps.groupBy("conv_id").agg(F.bit_xor("a").alias("name_a"), F.bit_xor("b").alias("name_b"))
    ends = cut(members.select("conv_id").join(whole, "conv_id", "left").fillna(0, _NAME))
    sequences = ends.groupBy(*_NAME).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))

    paths = cut(_named(steps.join(sequences.select("conv_id", "weight"), "conv_id")))
    found = paths.groupBy(*_NAME).agg(
        F.min("conv_id").alias("conv_id"), (F.min("place") + 1).alias("depth"), F.sum("weight").alias("n_convs"), F.min("words").alias("words"), *[F.min(p).alias(p) for p in _PARENT]
    )
    everything = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = everything.select(*[F.lit(0).cast("long").alias(n) for n in _NAME], "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("words"), *[F.lit(None).cast("long").alias(p) for p in _PARENT])
    nodes = cut(found.unionByName(root))
    children = nodes.filter("depth > 0").groupBy(*[F.col(p).alias(n) for p, n in zip(_PARENT, _NAME)]).agg(F.count("*").alias("n_children"))
    nodes = cut(nodes.join(children, _NAME, "left").fillna(0, ["n_children"]))

    own = nodes.select("conv_id", (F.col("depth") - 1).alias("place"), (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    totals = _totals(paths, own)
    of_root = own.agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    totals = totals.unionByName(of_root.select(*[F.lit(0).cast("long").alias(n) for n in _NAME], "n_leaves", "saved_tokens"))

    smallest = nodes.select(*[F.col(n).alias(p) for n, p in zip(_NAME, _PARENT)], F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, _NAME)
        .join(_digests(ends), _NAME, "left")
        .join(smallest, _PARENT, "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def _across_halves(steps: DataFrame, total: dict[str, Column], lower_gives: bool) -> DataFrame | None:
    """For each (conv_id, block): totals over all blocks behind it (``lower_gives``) or before it.

    At every height a block lies in an upper or a lower half; one half's total
    goes to each block of the other. Blocks that get nothing have no row. None if
    all sequences end within their first block.
    """
    top = steps.agg(F.max("block")).first()[0]
    if not top:
        return None
    long = steps.filter("block > 0").select("conv_id").distinct()
    blocks = steps.join(long, "conv_id", "left_semi").groupBy("conv_id", "block").agg(*[c.alias(n) for n, c in total.items()])
    heights = F.sequence(F.lit(0), F.lit(int(top).bit_length() - 1))
    parted = cut(blocks).withColumn("height", F.explode(heights)).withColumns({"lower": F.expr("shiftright(block, height) % 2 = 1"), "tree": F.expr("shiftright(block, height + 1)")})
    at = ["conv_id", "height", "tree"]
    gives = F.col("lower") if lower_gives else ~F.col("lower")
    given = parted.filter(gives).groupBy(*at).agg(*[c.alias(n) for n, c in total.items()])
    return parted.filter(~gives).select("block", *at).join(given, at).groupBy("conv_id", "block").agg(*[c.alias(f"{n}_there") for n, c in total.items()])


def _with_rest(steps: DataFrame, rest: DataFrame | None, names: list[str]) -> DataFrame:
    there = [f"{n}_there" for n in names]
    if rest is None:
        return steps.withColumns({n: F.lit(0).cast("long") for n in there})
    return steps.join(rest, ["conv_id", "block"], "left").fillna(0, there)


def _named(steps: DataFrame) -> DataFrame:
    """Add the names of the node and its parent to every (conv_id, place, a, b, ...)."""
    steps = steps.withColumn("block", F.floor(F.col("place") / BLOCK))
    before = _across_halves(steps, {"a": F.bit_xor("a"), "b": F.bit_xor("b")}, lower_gives=False)
    upto = Window.partitionBy("conv_id", "block").orderBy("place")
    named = _with_rest(steps, before, ["a", "b"]).withColumns({f"name_{x}": F.col(f"{x}_there").bitwiseXOR(F.bit_xor(x).over(upto)) for x in "ab"})
    return named.withColumns({f"parent_{x}": F.col(f"name_{x}").bitwiseXOR(F.col(x)) for x in "ab"}).drop("a", "b", "a_there", "b_there")


def _totals(paths: DataFrame, own: DataFrame) -> DataFrame:
    """(name, n_leaves, saved_tokens): sums of ``own`` over the subtree of every node but the root."""
    valued = cut(paths.select("conv_id", "place", "block", *_NAME).join(own, ["conv_id", "place"], "left").fillna(0, ["leaves", "saved"]))
    behind = _across_halves(valued, {"leaves": F.sum("leaves"), "saved": F.sum("saved")}, lower_gives=True)
    onward = Window.partitionBy("conv_id", "block").orderBy(F.desc("place"))
    grafted = _with_rest(valued.withColumns({n: F.sum(n).over(onward) for n in ("leaves", "saved")}), behind, ["leaves", "saved"])
    return grafted.groupBy(*_NAME).agg(F.sum(F.col("leaves") + F.col("leaves_there")).alias("n_leaves"), F.sum(F.col("saved") + F.col("saved_there")).alias("saved_tokens"))


def _digests(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256): digest of the ids that share a name, in ascending order and joined with commas.

    Ids come in pieces of at most ``PIECE_IDS``, and a task reads the pieces of a
    name one after the other, so that no list is ever whole in memory.
    """
    ship_code(ends.sparkSession)
    piece = F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    pieces = ends.groupBy(*_NAME, piece).agg(ids)
    return pieces.repartition(*_NAME).sortWithinPartitions(*_NAME, "piece").mapInPandas(_digest, "name_a long, name_b long, ends_sha256 string")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    name, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["name_a"].tolist(), batch["name_b"].tolist(), batch["ids"]):
            if name == (a, b):
                digest.update(b",")
            else:
                if name:
                    done.append((*name, digest.hexdigest()))
                name, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["name_a", "name_b", "ends_sha256"])
    if name:
        yield pd.DataFrame([(*name, digest.hexdigest())], columns=["name_a", "name_b", "ends_sha256"])
