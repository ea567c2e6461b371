import tracemalloc

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from nextbuy.llm import language_id as li


def slow_bits(text, train):
    """Code length by the plain definition: walk from the longest context to the shortest."""
    counts = {}
    for t in train:
        b = b"    " + li.letters(t) + b" "
        for i in range(4, len(b)):
            for k in range(5):
                seen = counts.setdefault(b[i - k : i], {})
                seen[b[i]] = seen.get(b[i], 0) + 1
    b, bits = b"    " + li.letters(text) + b" ", 0.0
    for i in range(4, len(b)):
        for k in range(4, -1, -1):
            seen = counts.get(b[i - k : i])
            if seen is None:
                continue
            total = sum(seen.values()) + len(seen)
            if b[i] in seen:
                bits += np.log2(total / seen[b[i]])
                break
            bits += np.log2(total / len(seen))
        else:
            bits += 8
    return bits


def test_code_lengths_match_the_definition():
    train = {"a": ["the cat sat on the mat", "a cat"], "b": ["die Katze saß auf der Matte"]}
    rows = []
    for lang, texts in train.items():
        for t in texts:
            for g in li.contexts(li.letters(t)):
                rows += [(lang, int(x), 1) for x in g]
    trees = li.ContextTrees.from_counts(pd.DataFrame(rows, columns=["lang", "gram", "n"]).groupby(["lang", "gram"], as_index=False).sum())
    texts = ["the matte sat", "zebra", "ß"]
    got = trees.text_bits([li.letters(t) for t in texts])
    want = [[slow_bits(t, train[x]) for x in "ab"] for t in texts]
    assert np.allclose(got, want, rtol=1e-5)


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    out = li.identify(docs.filter(held), li.fit(docs.filter(~held)))
    right, n, bad = out.select(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*"), F.sum(li.is_rejected().cast("int"))).first()
    assert right / n > 0.98
    assert bad / n < 0.01


def test_odd_texts_and_clashing_columns(make):
    train = make([(1, "the cat sat on the mat", "en"), (2, "die Katze auf der Matte", "de"), (3, None, "fr"), (4, "x", None)], "doc_id long, text string, lang string")
    trees = li.fit(train)
    assert trees.languages == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "12 ½ ²"), (4, "der Katze " * 30_000), (5, "cat")]
    df = make([(*r, "old", 9.0) for r in rows], "doc_id long, text string, lang_pred string, score double")
    got = {r.doc_id: r for r in li.identify(df, trees).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "de", "en"]
    assert got[1].bits_per_byte is None and got[1].score == 0 and 0.5 < got[5].score <= 1
    assert li.fit(make([], "doc_id long, text string, lang string")) is None
    assert {r.lang_pred for r in li.identify(df, None).collect()} == {"und"}
    assert li.identify(df.limit(0), trees).count() == 0


def test_memory_does_not_follow_the_number_of_distinct_contexts(monkeypatch):
    counts = pd.DataFrame({"lang": ["en", "de"], "gram": [1, 2], "n": [1, 1]})
    trees, sizes = li.ContextTrees.from_counts(counts), []
    whole = li.ContextTrees.code_lengths
    monkeypatch.setattr(li.ContextTrees, "code_lengths", lambda self, grams: sizes.append(len(grams)) or whole(self, grams))
    text = np.random.default_rng(1).integers(97, 123, 300_000).astype(np.uint8).tobytes()
    assert trees.text_bits([text, b""]).shape == (2, 2)
    assert len(sizes) > 1 and max(sizes) <= 1 << 16


def test_memory_of_scoring_stays_small():
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(3000)]  # made-up words
    trees = li.ContextTrees.from_counts(pd.DataFrame([("a", int(g), 1) for w in words for part in li.contexts(w.encode()) for g in part], columns=["lang", "gram", "n"]))
    texts = [" ".join(rng.choice(words, 2000)).encode() for _ in range(200)]
    tracemalloc.start()
    trees.text_bits(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40e6
