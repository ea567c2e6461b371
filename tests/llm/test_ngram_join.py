import random
import re

import duckdb
import pytest

from nextbuy.llm.ngram_join import near_duplicate_components


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingle_set(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets)


def result(df):
    return sorted(tuple(r) for r in near_duplicate_components(df).collect())


def test_matches_brute_force_on_documents(make, data_root):
    rows = duckdb.execute(f"select doc_id, text from '{data_root}/sf0.01/documents.parquet'").fetchall()
    assert result(make(rows)) == brute_force(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_links_in_large_groups_of_edited_copies(make, seed):
    """Copies with growing edits: chains of links, pairs at the threshold, and a passage that unrelated texts share."""
    r = random.Random(seed)
    word = lambda: "".join(r.choices("abcdefgh", k=4))
    passage = [word() for _ in range(60)]
    rows = []
    for g in range(5):
        text = [word() for _ in range(40)]
        for _ in range(25):
            if r.random() < 0.7:
                text = list(text)
                text[r.randrange(40)] = word()
            rows.append((len(rows), " ".join(text)))
    rows += [(len(rows) + k, " ".join(passage + [word() for _ in range(r.randrange(5, 40))])) for k in range(60)]
    assert result(make(rows)) == brute_force(rows)


def test_odd_rows(make):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (5, "ONE\x0btwo"), (6, "two one"), (7, "a " * 50_000), (8, "a a a a a"), (9, "é É é É é"), (None, "one two"), (None, "alone")]
    got = sorted((tuple(r) for r in near_duplicate_components(make(rows)).collect()), key=repr)
    want = [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7), (8, 1, 7), (9, 1, 9), (None, 1, 4), (None, 1, None)]
    assert got == sorted(want, key=repr)


def test_empty_table_and_clashing_columns(make):
    assert result(make([])) == []
    df = make([(1, "x y z", 5, 6), (2, "x y z", 7, 8)], "doc_id long, text string, node long, component long")
    assert result(df) == [(1, 1, 1), (2, 1, 1)]
