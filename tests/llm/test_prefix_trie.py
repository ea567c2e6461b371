from nextbuy.llm.prefix_trie import BLOCK, ordered_turns, prefix_trie

CHAT = "conv_id long, turn long, role string, text string"


def trie(spark, rows):
    """``rows``: chats made up for the test."""
    chats = spark.createDataFrame(rows, CHAT)
    return {(r["conv_id"], r["depth"]): r for r in prefix_trie(ordered_turns(chats), chats.select("conv_id").distinct()).collect()}


def test_long_chats_that_part_beyond_a_block(spark):
    turns, part = 5 * BLOCK + 3, 3 * BLOCK + 7
    rows = [(c, t, "user", f"turn {t}" + (f" of {c}" if t >= part else "")) for c in (4, 5, 9) for t in range(turns)]
    nodes = trie(spark, rows)
    assert len(nodes) == 1 + part + 3 * (turns - part)
    for d in range(part + 1):
        node = nodes[4, d]
        assert (node["n_convs"], node["n_leaves"], node["n_children"]) == (3, 3, 3 if d == part else 1)
        assert node["saved_tokens"] == 2 * 2 * (part - max(d, 1) + 1)
    for c in (4, 5, 9):
        assert [nodes[c, d]["parent_conv_id"] for d in (part + 1, part + 2, turns)] == [4, c, c]
        assert all(nodes[c, d]["n_leaves"] == 1 and nodes[c, d]["saved_tokens"] == 0 for d in range(part + 1, turns + 1))


def test_ties_nulls_and_repeated_rows(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, None, None), (2, 5, "", ""), (2, 6, "user", "a"), (2, 6, "user", "a"), (None, 1, "user", "lost")]
    ordered = [tuple(r) for r in ordered_turns(spark.createDataFrame(rows, CHAT)).orderBy("conv_id", "place").collect()]
    assert ordered == [(1, 0, "", ""), (1, 1, "user", "a"), (1, 2, "user", "b"), (2, 0, "", ""), (2, 1, "user", "a"), (2, 2, "user", "a")]


def test_turnless_members_and_no_members(spark):
    chats = spark.createDataFrame([(3, 0, "user", "hi")], CHAT)
    members = spark.createDataFrame([(2,), (3,)], "conv_id long")
    nodes = sorted(map(tuple, prefix_trie(ordered_turns(chats), members).select("conv_id", "depth", "n_convs", "n_leaves").collect()))
    assert nodes == [(2, 0, 2, 1), (3, 1, 1, 1)]
    assert prefix_trie(ordered_turns(chats.limit(0)), members.limit(0)).count() == 0
    assert [tuple(r) for r in prefix_trie(ordered_turns(chats.limit(0)), members).select("conv_id", "depth", "n_convs", "n_leaves").collect()] == [(2, 0, 2, 1)]
