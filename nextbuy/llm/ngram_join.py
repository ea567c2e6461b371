"""Grouped prefix join: documents linked by the Jaccard similarity of their word shingles.

Every set is ordered by one global order, rare shingles first. Two sets that
reach the threshold then share a shingle among the first few of each (their
prefixes). Documents with the same size and prefix form one group, so copies
are indexed once; pairs of groups that share a prefix shingle and have
compatible sizes are expanded to their members and verified on the whole sets.

Large groups of near copies are not compared pair by pair. Each list of groups
under one shingle is first compared with its most central member, the one that
meets most others over all its lists: edits give a copy shingles of its own, so
the text that all copies stem from is the most central. Connected members need
no further comparison. When such pivots bring few new links, all pairs that
still lie in different components are compared, so no link between components
is lost. A bitmap of each set rules out most pairs before whole sets are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.components import connected_components
from nextbuy.llm.shingles import mix, shingle_sets
from nextbuy.workspace import cut, session_conf, ship_code

#: Counters in each of the two rows of the shingle frequency sketch; its size does not depend on the corpus.
COUNTERS = 1 << 18
#: Widest bitmap of a set.
BITMAP_BITS = 1 << 14
OUTLINE_BITS = 1 << 10
#: Pivots are tried again while they link more than one in so many documents.
PIVOT_SHARE = 50
BATCH_ROWS = 1000
#: Lists of a node that its entries are checked against, so that pairs do not meet again and again.
FIRST_LISTS = 8
#: Bits of the filter that tells which texts take part in a comparison.
FILTER_BITS = 1 << 26


def _rows(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the hashes in the two rows of the frequency sketch."""
    mask = np.uint64(COUNTERS - 1)
    return (hashes & mask).astype(np.int64), ((hashes >> np.uint64(24)) & mask).astype(np.int64) + COUNTERS


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """Sketch of how many documents hold each shingle: two rows of counters over all documents."""

    def count(batches):
        total = np.zeros(2 * COUNTERS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                for places in _rows(shingles):
                    total[places] += 1
        places = np.flatnonzero(total)
        yield pd.DataFrame({"place": places.astype(np.int32), "n": total[places]})

    counted = docs.select("text").mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    sketch = np.zeros(2 * COUNTERS, np.int64)
    sketch[counted["place"].to_numpy()] = counted["n"].to_numpy()
    return sketch


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit per shingle in a field of two to four times as many bits, up to ``BITMAP_BITS``."""
    size = min(BITMAP_BITS, max(64, 1 << int(2 * len(shingles)).bit_length()))
    held = np.zeros(size, bool)
    held[(shingles >> np.uint64(40)).astype(np.int64) & (size - 1)] = True
    return np.packbits(held).tobytes()


def outline(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of fixed width as 64-bit numbers, small enough to compare inside a join."""
    held = np.zeros(OUTLINE_BITS, bool)
    held[(shingles >> np.uint64(40)).astype(np.int64) & (OUTLINE_BITS - 1)] = True
    return np.packbits(held).view(np.int64)


def _prefixes(docs: DataFrame, percent: int) -> DataFrame:
    """Per document its set size, a 128-bit key of its set, a key of its group, the prefix and a bitmap."""
    sketch = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))

    def build(batches):
        for batch in batches:
            out = []
            for doc_id, s in zip(batch["doc_id"], shingle_sets(batch["text"]), strict=True):
                n = len(s)
                a, b = _rows(s)
                # A stable sort keeps shingles of equal frequency in the order of their hashes.
                order = np.argsort(np.minimum(sketch.value[a], sketch.value[b]), kind="stable")
                prefix = np.sort(s[order[: n - -(-percent * n // 100) + 1]]) if n else s
                low = int(np.add.reduce(mix(s + np.uint64(1))).astype(np.int64))
                high = int(np.add.reduce(mix(s ^ np.uint64(0x5851F42D4C957F2D))).astype(np.int64))
                group = int(mix(np.array([np.add.reduce(mix(prefix + np.uint64(n)))], np.uint64)).astype(np.int64)[0])
                out.append((doc_id, n, low, high, group, (prefix >> np.uint64(16)).astype(np.int64), bitmap(s), outline(s)))
            yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "low", "high", "group", "prefix", "bits", "outline"])

    return docs.select("doc_id", "text").mapInPandas(build, "doc_id long, n_shingles long, low long, high long, group long, prefix array<long>, bits binary, outline array<long>")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def most_common(bits_a: np.ndarray, bits_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Upper bound of the shingles that sets have in common, from rows of bitmaps.

    Each bit of one set that the other lacks stands for a shingle that the other
    lacks. The wider bitmap is folded to the width of the narrower one.
    """
    while bits_a.shape[1] > bits_b.shape[1]:
        bits_a = bits_a[:, : bits_a.shape[1] // 2] | bits_a[:, bits_a.shape[1] // 2 :]
    while bits_b.shape[1] > bits_a.shape[1]:
        bits_b = bits_b[:, : bits_b.shape[1] // 2] | bits_b[:, bits_b.shape[1] // 2 :]
    only = lambda x, y: np.bitwise_count(x & ~y).sum(axis=1, dtype=np.int64)
    return np.minimum(n_a - only(bits_a, bits_b), n_b - only(bits_b, bits_a))


def _possible(pairs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose bitmaps allow them to reach the threshold."""

    @F.pandas_udf("boolean")
    def reachable(bits_a: pd.Series, bits_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        out = np.zeros(len(n_a), bool)
        na, nb = n_a.to_numpy(), n_b.to_numpy()
        widths = bits_a.map(len).to_numpy(int) << 20 | bits_b.map(len).to_numpy(int)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            a, b = (np.frombuffer(b"".join(x.iloc[rows]), np.uint8).reshape(len(rows), -1) for x in (bits_a, bits_b))
            out[rows] = most_common(a, b, na[rows], nb[rows]) * (100 + percent) >= percent * (na[rows] + nb[rows])
        return pd.Series(out)

    a = bitmaps.select(F.col("node").alias("a"), F.col("bits").alias("bits_a"), F.col("n").alias("n_a"))
    b = bitmaps.select(F.col("node").alias("b"), F.col("bits").alias("bits_b"), F.col("n").alias("n_b"))
    return cut(pairs.join(a, "a").join(b, "b").filter(reachable("bits_a", "bits_b", "n_a", "n_b")).select("a", "b"))


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Whole shingle sets of the documents in ``nodes``: (node, set).

    A bit filter of fixed size keeps the texts in place: only texts that may
    take part leave the scan, and later joins drop the few others.
    """
    place = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(node), {FILTER_BITS}) & 63 as int))")
    bits = nodes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(words)

    @F.pandas_udf("boolean")
    def wanted(place: pd.Series) -> pd.Series:
        p = place.to_numpy(np.int64)
        return pd.Series((shared.value[p >> 6] >> (p & 63)) & 1 == 1)

    def build(batches):
        for batch in batches:
            yield pd.DataFrame({"node": batch["doc_id"], "set": [s.astype(np.int64) for s in shingle_sets(batch["text"])]})

    kept = docs.filter("doc_id is not null").select("doc_id", "text").filter(wanted(F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))))
    return kept.mapInPandas(build, "node long, set array<long>").dropDuplicates(["node"])


def _verified(pairs: DataFrame, docs: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    possible = _possible(pairs, bitmaps, percent)
    sets = cut(_sets(docs, possible.select(F.explode(F.array("a", "b")).alias("node"))))
    a = sets.select(F.col("node").alias("a"), F.col("set").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("set").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - F.col("common")
    return cut(possible.join(a, "a").join(b, "b").withColumn("common", common).filter(F.col("common") * 100 >= union * percent).select("a", "b"))


def near_duplicate_components(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n_shingles, component_id``.

    Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of five-word shingles. ``component_id`` is the smallest doc_id that
    links reach, the document's own included. Null and blank texts have an
    empty set and no link. Rows that repeat a doc_id count as one document in
    the links and each keep their row. A row without doc_id is linked to
    nothing unless an equal set has an id; its component is that set's or null.
    An empty table gives an empty result.
    """
    ship_code(docs.sparkSession)
    # Python workers hold a batch of texts at a time.
    with session_conf(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}):
        return _components(docs, percent)


def _components(docs: DataFrame, percent: int) -> DataFrame:
    prefixes = cut(_prefixes(docs.select("doc_id", "text"), percent))
    key = ["low", "high", "n_shingles"]
    classes = cut(prefixes.filter("n_shingles > 0").groupBy(*key, "group").agg(F.min("doc_id").alias("node")).filter("node is not null"))
    groups = classes.groupBy("group").agg(F.min("node").alias("head"))

    # One posting per prefix shingle and group; only shingles that two groups share go on. Shingles that
    # the same groups share, such as those of one passage, make one list, named by a hash of its groups.
    heads = groups.select(F.col("head").alias("doc_id"), "group")
    packed = cut(prefixes.join(heads, ["doc_id", "group"]).select("doc_id", "prefix").dropDuplicates(["doc_id"]))
    postings = packed.select(F.explode("prefix").alias("token"), F.col("doc_id").alias("head"))
    listed = _with_totals(postings, "token", met=F.count("*"), list=F.bit_xor(F.xxhash64("head"))).filter("met > 1")
    lists = cut(listed.select(F.col("list").alias("token"), "head").distinct())

    members = classes.join(groups, "group").select("node", "head", F.col("n_shingles").alias("n"))
    shared = members.groupBy("head").agg(F.count("*").alias("size")).filter("size > 1").select("head")
    in_play = cut(members.join(lists.select("head").union(shared).distinct(), "head"))
    bitmaps = cut(prefixes.select(F.col("doc_id").alias("node"), "bits", "outline").join(in_play.select("node", "n"), "node").dropDuplicates(["node"]))
    # A group is a list of its own: its members share the whole prefix.
    listed = lists.join(in_play, "head").select("token", "node", "n").union(
        in_play.join(shared, "head").select(F.xxhash64("head", F.lit("group")).alias("token"), "node", "n")
    )
    entries = cut(_with_totals(_with_totals(cut(listed), "token", met=F.count("*")), "node", meets=F.sum("met")).drop("met"))

    nodes = in_play.select("node")
    component, links, enough, turn = nodes.withColumn("component", F.col("node")), None, in_play.count() / PIVOT_SHARE, 0
    while True:
        # Pivots go on while they join many; what they leave apart is then compared in full.
        found = _verified(_pivot_pairs(_open_lists(entries, component), turn, percent), docs, bitmaps, percent)
        links = found if links is None else links.union(found)
        if found.count() <= enough:
            break
        component = connected_components(nodes, links)
        turn += 1
    rest = cut(_open_lists(entries, component))
    links = links.union(_verified(_all_pairs(rest, bitmaps.select("node", "outline"), percent), docs, bitmaps, percent))
    component = connected_components(nodes, links)

    labelled = classes.join(component, "node", "left").select(*key, F.coalesce("component", "node").alias("component_id"))
    return prefixes.select("doc_id", *key).join(labelled, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The document with the smallest ``doc_id`` of each near-duplicate class.

    Rows without words or without ``doc_id`` stay, and so do all rows of a kept ``doc_id``.
    """
    gone = near_duplicate_components(docs, percent).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def _with_totals(rows: DataFrame, key: str, **totals: Column) -> DataFrame:
    """``rows`` with aggregates over the rows of each key. They are added up before the shuffle, and Spark splits the join of a frequent key."""
    return rows.join(rows.groupBy(key).agg(*[c.alias(n) for n, c in totals.items()]), key)


def _open_lists(entries: DataFrame, component: DataFrame) -> DataFrame:
    """Entries of the lists whose members still lie in more than one component."""
    labelled = cut(entries.join(component, "node"))
    return _with_totals(labelled, "token", low=F.min("component"), high=F.max("component")).filter("low < high").drop("low", "high")


def _pivot_pairs(lists: DataFrame, turn: int, percent: int) -> DataFrame:
    """Every entry with its list's pivot: the member that meets most others. Later turns choose it from another eighth of the members."""
    passed_over = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(8)) > 0 if turn else F.lit(False)
    central = F.min(F.struct(passed_over.alias("passed_over"), -F.col("meets"), "node", "n", "component"))
    met = _with_totals(cut(lists), "token", pivot=central).filter((F.col("pivot.component") != F.col("component")) & _sizes_fit(F.col("pivot.n"), F.col("n"), percent))
    return met.select(F.least("node", "pivot.node").alias("a"), F.greatest("node", "pivot.node").alias("b")).distinct()


def _all_pairs(lists: DataFrame, outlines: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list that lie in two components and whose sizes and outlines allow them to reach the threshold.

    Near copies share most of their lists. Each entry knows which of its node's first
    lists come before its own, so a pair that has met in one of those is passed over.
    Pairs still meet in the first list that they share.
    """
    firsts = lists.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("token")), 1, FIRST_LISTS).alias("firsts"))
    words = range(OUTLINE_BITS // 64)
    # Shingles that share a bit with another of their set: as many more than the common bits can be common.
    hidden = F.col("n") - sum(F.bit_count(F.col("outline")[k]) for k in words)
    before = F.filter("firsts", lambda t: t < F.col("token"))
    sides = cut(lists.join(firsts, "node").join(outlines, "node").select("token", "node", "n", "component", "outline", hidden.alias("hidden"), before.alias("before")))
    a, b = sides.alias("a"), sides.alias("b")
    common = F.least("a.hidden", "b.hidden") + sum(F.bit_count(F.col("a.outline")[k].bitwiseAND(F.col("b.outline")[k])) for k in words)
    reach = common * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent
    apart = (F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
    first_met = ~F.arrays_overlap("a.before", "b.before")
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & apart & _sizes_fit(F.col("a.n"), F.col("b.n"), percent) & first_met & reach)
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
