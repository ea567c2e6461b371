"""Line templates, benchmark passages, mixing, fingerprints and page texts. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextbuy.llm import decontaminate, fingerprints, html_text, line_dedup, mixing


def words(r, n):
    return " ".join("".join(r.choices("abcdefghij", k=r.randrange(2, 8))) for _ in range(n))


def test_recurring_lines_stay_in_the_first_document_only(make):
    r = random.Random(1)
    own = [words(r, 20) for _ in range(6)]
    notice = "Page printed on day 12 at 10:45 by the archive of the city museum and its many friends"
    rows = [(i, f"{own[i]}\n{notice.replace('12', str(i * 31)).replace('museum', 'museum' if i % 2 else 'harbour')}\nshort line") for i in range(5)]
    rows += [(9, own[5]), (9, own[5]), (10, None), (11, ""), (None, own[0]), (12, "\n".join([own[1]] * 200 + [own[2], "new " + own[3]]))]
    got = {(r.doc_id, r.n_dropped): r.text for r in line_dedup.drop_recurring_lines(make(rows)).collect()}
    assert got[0, 0] == rows[0][1]
    assert all(got[i, 1] == f"{own[i]}\nshort line" for i in range(1, 5))
    assert got[9, 0] == own[5] and got[10, 0] is None and got[11, 0] == "" and got[None, 1] == ""
    assert got[12, 201] == "new " + own[3]
    assert line_dedup.drop_recurring_lines(make([])).count() == 0


def test_short_lines_recur_when_many_documents_have_them(make):
    r = random.Random(7)
    own = [words(r, 20) for _ in range(70)]
    rows = [(i, f"{own[i]}\nAll rights reserved.\n\tPosted by {words(r, 1)}{i}x in news\n{i} {i * 7}" + "\nsee you soon" * (i < 5)) for i in range(70)]
    rows += [(100, "only here twice\n" * 90), (101, "only here twice")]
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(make(rows)).collect()}
    assert got[0] == rows[0][1] and got[100] == rows[-2][1] and got[101] == rows[-1][1]
    assert all(got[i] == f"{own[i]}\n{i} {i * 7}" + "\nsee you soon" * (i < 5) for i in range(1, 70))


def edit_distance_inside(passage, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(passage, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(row)


def test_passages_match_full_alignment(make, spark):
    r = random.Random(2)
    items = [words(r, 30) for _ in range(8)]
    rows = []
    for i in range(120):
        passage = list(items[i % 8])
        for _ in range(r.randrange(0, 26)):
            k = r.randrange(len(passage))
            passage[k : k + 1] = r.choice([[], ["x"], [passage[k], "y"]])
        rows.append((i, words(r, r.randrange(0, 40)) + " " + "".join(passage).strip() + " " + words(r, r.randrange(0, 40))))
    rows += [(200, None), (201, ""), (202, items[0].upper().replace(" ", "!! ")), (203, words(r, 300_000) + " " + items[1])]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "tiny"), (0, items[0])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_passages(make(rows), bench).collect()}
    want = {(202, 0): 0, (203, 1): 0}
    for i, t in rows[:120]:
        p, t = (decontaminate.normalised(x).decode() for x in (items[i % 8], t))
        n = edit_distance_inside(p, t)
        if n <= min(int(len(p) * decontaminate.EDIT_SHARE), len(p) // decontaminate.Q - 1):
            want[i, i % 8] = n
    assert got == want
    assert {r.doc_id for r in decontaminate.drop_contaminated(make(rows), bench).collect()} == {i for i, _ in rows} - {i for i, _ in want}
    assert decontaminate.find_passages(make(rows[:3]), bench.limit(0)).count() == 0


def test_short_texts_are_found_beside_a_long_passage():
    r = random.Random(6)
    short, long = words(r, 18).encode(), words(r, 2000).encode()
    index = decontaminate.PassageIndex([0, 1], [np.frombuffer(p, np.uint8) for p in (short, long)])
    texts = [t for i in range(200) for t in (short, words(r, 1 + i % 30).encode())] + [long]
    assert sorted(index.search(texts)) == [(i, 0, 0) for i in range(0, 400, 2)] + [(400, 1, 0)]


def test_mix_meets_its_targets(spark):
    r = random.Random(3)
    rows = [(i, s, words(r, r.randrange(0, 60))) for i, s in enumerate(r.choices(["a", "b", "c", None], [60, 20, 4, 6], k=900))] + [(7, "b", None), (8, "a", " \n ")]
    docs = spark.createDataFrame(rows, "order_key long, source string, text string").withColumn("size", mixing.word_count(F.col("text")))
    weights = spark.createDataFrame([("a", 1), ("b", 2), ("c", 5), (None, 1)], "source string, weight int")
    got = mixing.mix(docs, weights).collect()
    assert len(got) == len(rows) and all(x.size == len((x.text or "").split()) and 0 <= x.taken <= 2 * x.size for x in got)
    total = sum(x.size for x in got)
    taken = {x.source: sum(y.taken for y in got if y.source == x.source) for x in got}
    assert all(abs(taken[x.source] - x.target) <= 1 for x in got) and abs(sum(taken.values()) - 1.5 * total) <= 4
    assert sorted(map(str, mixing.mix(docs.repartition(7), weights).collect())) == sorted(map(str, got))
    shards = mixing.shuffled_shards(mixing.mix(docs, weights)).collect()
    assert all(len(x.text.split()) == x.words for x in shards) and sum(x.words for x in shards) == sum(taken.values())
    assert mixing.mix(docs.limit(0), weights.limit(0)).count() == 0


def test_splitting_tree_deals_every_block_once():
    quotas = np.array([50, 0, 7, 1000])
    whole = list(mixing.split_blocks(quotas, 13, range(13)))
    assert [s for s, _, _ in whole] == list(range(13)) and sum(n for _, _, n in whole).tolist() == quotas.tolist()
    for (_, first, n), (_, after, _) in zip(whole, whole[1:]):
        assert (first + n == after).all()
    assert max(n.sum() for _, _, n in whole) - min(n.sum() for _, _, n in whole) <= 1
    assert [n.tolist() for _, _, n in mixing.split_blocks(quotas, 13, range(5, 7))] == [n.tolist() for _, _, n in whole[5:7]]


def test_fingerprints_estimate_and_merge(make):
    r = random.Random(4)
    a, b, c = words(r, 3000), words(r, 3000), words(r, 1000)
    one, two = fingerprints.sketch(a + " " + c), fingerprints.sketch(b + " " + c)
    assert fingerprints.resemblance(one, one) == 1 and abs(fingerprints.resemblance(one, two) - 1 / 7) < 0.1
    assert abs(fingerprints.containment(fingerprints.sketch(c), one) - 1) < 0.25 and abs(fingerprints.distinct_shingles(one) / 3996 - 1) < 0.3
    docs = make([(1, a), (1, c), (1, None), (2, b), (2, b), (3, ""), (None, c)])
    merged = {x.doc_id: x.hashes for x in fingerprints.merged_fingerprints(docs, "doc_id").collect()}
    assert merged[1] == fingerprints.merged(fingerprints.sketch(a), fingerprints.sketch(c)).tolist() and merged[None] == fingerprints.sketch(c).tolist() and 3 not in merged
    prints = [x[0] for x in docs.select(fingerprints.fingerprint("text")).collect()]
    assert prints[3] == prints[4] and prints[2] == prints[5] == "" and fingerprints.unpacked(prints[1]).tolist() == merged[None]


@pytest.fixture(scope="module")
def pages(spark):
    r = random.Random(5)
    para = lambda: words(r, r.randrange(15, 60)).capitalize() + ", and so on."
    links = lambda: "".join(f'<li><a href="/{i}">{words(r, 1)}</a></li>' for i in range(6))
    rows = []
    for i in range(60):
        text = [words(r, 5), *(para() for _ in range(r.randrange(2, 7)))]
        body = f"<h1>{text[0]}</h1>" + "".join(f"<p>{t}</p>" for t in text[1:])
        kinds = ['<article>{}</article>', '<div class="post-body">{}</div>', '<div id="main"><section>{}</section></div>']
        page = f'<html><head><title>x</title><script>"<p>"</script></head><body><nav><ul>{links()}</ul></nav>{kinds[i % 3].format(body)}'
        page += f'<div class="comments"><p>{para()}</p></div><aside>{para()}</aside><form><p>{words(r, 4)}</p></form><footer>&copy; {words(r, 3)}</footer></body></html>'
        rows.append((i, page, "\n\n".join(text)))
    return spark.createDataFrame(rows, "page_id long, html string, want string")


def test_article_without_its_surroundings(pages, make):
    classifier = html_text.fit(pages.filter("page_id < 40"))
    got = html_text.extract_text(pages.filter("page_id >= 40"), classifier).collect()
    assert [r.text for r in got] == [r.want for r in got]
    long = "it was a long day, and the rain had not stopped. " * 8 + "end"
    odd = make([(1, None), (2, ""), (3, f"<article><p>a &amp; b\n c<br>{long}<p>{long} <!-- <p> --></article"), (4, "<" * 20_000), (5, "</p></div>")], "page_id long, html string")
    texts = {r.page_id: r.text for r in html_text.extract_text(odd, classifier).collect()}
    assert texts[1] == texts[2] == texts[5] == "" and texts[3] == f"a & b c {long}\n\n{long}"
    assert html_text.extract_text(odd.limit(0), html_text.fit(odd.limit(0))).count() == 0


def test_versions_are_compared_like_single_fingerprints(spark):
    words = [f"w{i}" for i in range(900)]
    texts = [" ".join(words[i : i + 400]) for i in (0, 50, 300)] + [None, "", "two words", "é " * 300]
    rows = [(i, a, b, "kept") for i, a in enumerate(texts) for b in texts]
    got = fingerprints.versions_compared(spark.createDataFrame(rows, "id int, a string, b string, near string"), "a", ["b"]).collect()
    assert len(got) == len(rows) and {r["near"] for r in got} == {"kept"}
    for r, (i, a, b, _) in zip(sorted(got, key=lambda r: (r["id"], r["b_fingerprint"])), sorted(rows, key=lambda r: (r[0], fingerprints.packed(fingerprints.sketch(r[2])))), strict=True):
        one, two = fingerprints.sketch(a), fingerprints.sketch(b)
        assert (r["id"], r["fingerprint"], r["b_fingerprint"], r["near_b"]) == (i, fingerprints.packed(one), fingerprints.packed(two), fingerprints.resemblance(one, two))
