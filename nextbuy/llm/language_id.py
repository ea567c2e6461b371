"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes with frozen
counts. A byte is coded by the longest context that has seen it; every longer
known context that has not adds the cost of its escape symbol. The text goes to
the language under which its exact code length is smallest.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbuy.workspace import ship_code

#: Longest context in bytes.
CONTEXT = 4
#: About so many labelled texts are read to fit the trees, shared evenly by the languages.
SAMPLE_TEXTS = 4000
#: Bytes that are scored at once, so that memory does not follow the length of a text.
PIECE = 1 << 19
#: Texts that are taken out of a batch at once.
TEXTS_AT_ONCE = 400
#: Distinct contexts whose code lengths under all languages are worked out at once.
CONTEXTS_AT_ONCE = 1 << 16
#: Code length in bits per byte from which on no learned language predicts a text better than raw bytes would.
REJECT_BITS = 8.0
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The text's words in lower case, one blank between them; empty when it holds no letter."""
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return words.encode("utf-8", "surrogatepass") if any(map(str.isalpha, words)) else b""


def contexts(words: bytes) -> Iterator[np.ndarray]:
    """Every byte behind the four bytes before it, as one number each, in pieces; blanks stand before the text."""
    padded = np.frombuffer(b" " * CONTEXT + words + b" ", np.uint8)
    for start in range(0, len(padded) - CONTEXT, PIECE):
        part = padded[start : start + PIECE + CONTEXT].astype(np.uint64)
        grams = part[CONTEXT:].copy()
        for k in range(1, CONTEXT + 1):
            grams |= part[CONTEXT - k : len(part) - k] << np.uint64(8 * k)
        yield grams


def _find(keys: np.ndarray, wanted: np.ndarray, *tables: np.ndarray) -> list[np.ndarray]:
    """Rows of the tables for the wanted keys, zeros for unknown keys."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = (keys[at] == wanted)[:, None]
    return [np.where(known, t[at], 0) for t in tables]


@dataclasses.dataclass
class ContextTrees:
    """The frozen counts of all languages; one entry per context length, longest first."""

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def from_counts(cls, counts: pd.DataFrame) -> ContextTrees:
        """Build the trees from rows (lang, gram, n) of counted five-byte strings."""
        languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
        grams, n = counts["gram"].to_numpy(np.int64).astype(np.uint64), counts["n"].to_numpy(np.float32)
        levels = []
        for k in range(CONTEXT, -1, -1):
            seen, row = np.unique(grams & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
            times = np.zeros((len(seen), len(languages)), np.float32)
            np.add.at(times, (row, column), n)
            before, row = np.unique(seen >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((2, len(before), len(languages)), np.float32)
            np.add.at(total, row, times)
            np.add.at(distinct, row, (times > 0).astype(np.float32))
            levels.append((seen, times, before, total, distinct))
        return cls(languages, levels)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each language needs for the last byte of each gram, given the bytes before it."""
        bits = np.zeros((len(grams), len(self.languages)))
        coded = np.zeros(bits.shape, bool)
        for k, (seen, times, before, total, distinct) in zip(range(CONTEXT, -1, -1), self.levels, strict=True):
            short = grams & np.uint64((1 << 8 * (k + 1)) - 1)
            (n,) = _find(seen, short, times)
            all_n, kinds = _find(before, short >> np.uint64(8), total, distinct)
            now = ~coded & (n > 0)
            escape = ~coded & (n == 0) & (all_n > 0)
            bits[now] += np.log2((all_n[now] + kinds[now]) / n[now])
            bits[escape] += np.log2((all_n[escape] + kinds[escape]) / kinds[escape])
            coded |= now
        return bits + 8 * ~coded

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of every text under every language."""
        out = np.zeros((len(texts), len(self.languages)))
        waiting: list[tuple[int, np.ndarray]] = []

        def score() -> None:
            row = np.repeat([i for i, _ in waiting], [len(g) for _, g in waiting])
            place, distinct = pd.factorize(np.concatenate([g for _, g in waiting]))
            bits = np.concatenate([self.code_lengths(distinct[at : at + CONTEXTS_AT_ONCE]) for at in range(0, len(distinct), CONTEXTS_AT_ONCE)])
            for k in range(len(self.languages)):
                out[:, k] += np.bincount(row, bits[place, k], minlength=len(texts))
            waiting.clear()

        size = 0
        for i, text in enumerate(texts):
            for grams in contexts(text) if text else ():
                waiting.append((i, grams))
                size += len(grams)
                if size >= PIECE:
                    score()
                    size = 0
        if waiting:
            score()
        return out


def fit(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ContextTrees | None:
    """Fit the trees on rows (doc_id, text, lang); None when no row has a text and a language.

    The fit reads about ``sample_texts / languages`` texts of each language,
    drawn by a hash of the whole row; rarer languages are used whole.
    """
    ship_code(labelled.sparkSession)
    usable = labelled.filter("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = sample_texts / len(sizes)
    rates = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, share / n))])
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < rates[F.col("lang")] * (1 << 30)

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = [g for t in texts if (words := letters(t)) for g in contexts(words)]
                if grams:
                    values, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": values.astype(np.int64), "n": n})

    counts = usable.filter(drawn).select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees.from_counts(counts) if len(counts) else None


def judge(texts: list[str | None], trees: ContextTrees | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and bits per byte of every text, as :func:`identify` explains them; NaN for no code length."""
    words = [letters(t) for t in texts]
    lang, score, per_byte = np.full(len(words), UNDETERMINED, object), np.zeros(len(words)), np.full(len(words), np.nan)
    rows = np.array([i for i, w in enumerate(words) if w and trees is not None], int)
    if len(rows):
        bits = trees.text_bits([words[i] for i in rows])
        best = bits.min(axis=1)
        lang[rows] = np.array(trees.languages, object)[bits.argmin(axis=1)]
        score[rows] = 1 / np.exp2(np.maximum(best[:, None] - bits, -1000)).sum(axis=1)
        per_byte[rows] = best / [len(words[i]) + 1 for i in rows]
    return lang, score, per_byte


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to the rows of ``docs``, judged by ``text`` alone.

    ``score`` is the posterior probability of the language when all learned
    languages are equally likely before. A text that is null, empty or without
    a letter is ``und`` with score 0 and no code length; so is every text when
    nothing was learned. Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    ship_code(spark)
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("lang string, score double, bits double")
    def predict(texts: pa.Array) -> pa.Array:
        # A batch may hold tens of megabytes of text; it stays as it came and is read in small parts.
        parts = [judge(texts.slice(at, TEXTS_AT_ONCE).to_pylist(), shared.value) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        types = (pa.string(), pa.float64(), pa.float64())
        columns = zip(*parts) if parts else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c) if parts else [], t) for c, t in zip(columns, types)], ["lang", "score", "bits"])

    bits = F.when(~F.isnan("_language.bits"), F.col("_language.bits"))
    return (
        docs.withColumn("_language", predict("text"))
        .withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score"), "bits_per_byte": bits})
        .drop("_language")
    )


def is_rejected(reject_bits: float = REJECT_BITS):
    """Condition on identified rows: no letter, or a text that no learned language predicts."""
    return (F.col("lang_pred") == UNDETERMINED) | (F.coalesce("bits_per_byte", F.lit(0.0)) >= reject_bits)
