"""Benchmark passages in documents, found by shared q-grams and confirmed by alignment.

A passage of ``m`` characters that occurs with at most ``k`` edits shares at
least ``m + 1 - q * (k + 1)`` of its q-grams with the document, all within
``k`` diagonals of each other (a diagonal is the place in the document minus
the place in the passage). Shared q-grams are counted by document, in overlapping bands of
diagonals as wide as the passage's own edits ask for; only bands that reach the
bound are aligned.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.workspace import ship_code

Q = 10
#: Edits per character up to which a passage counts as found.
EDIT_SHARE = 0.08
#: Characters of passages that are searched in one pass over the documents; more passages take more passes.
BLOCK_CHARS = 4_000_000
#: Bytes of text that are searched at once.
PIECE = 1 << 20

FOUND = "array<struct<item_id: long, edits: int, item_chars: int>>"

_KEEP = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_FILTER_BITS = 20


def normalised(text: str | None) -> bytes:
    """Letters and digits in lower case, one blank between words."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(_KEEP).split())


def gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every q-gram of a byte array."""
    out = np.zeros(max(0, len(text) - Q + 1), np.uint32)
    for i in range(Q if len(out) else 0):
        out *= np.uint32(0x9E3779B1)
        out += text[i : i + len(out)]
    out ^= out >> np.uint32(15)
    out *= np.uint32(0x85EBCA6B)
    return out ^ (out >> np.uint32(13))


def fewest_edits(passage: np.ndarray, text: np.ndarray, shift: int, reach: int) -> int:
    """Fewest edits that turn the passage into some part of ``text`` near one diagonal.

    Row ``i`` of the table covers the text places ``shift + i - reach`` to
    ``shift + i + reach``; the match may begin and end anywhere in the band.
    """
    padded = np.full(len(passage) + 2 * reach + 1, 256, np.int16)
    low, high = max(0, shift - reach), min(len(text), shift + len(passage) + reach + 1)
    if low < high:
        padded[low - (shift - reach) : high - (shift - reach)] = text[low:high]
    steps = np.arange(2 * reach + 1)
    row = np.zeros(2 * reach + 1, np.int32)
    for i, letter in enumerate(passage):
        above = np.append(row[1:], 1 << 20) + 1
        row = np.minimum(row + (padded[i : i + len(row)] != letter), above)
        row = np.minimum.accumulate(row - steps) + steps
    return int(row.min())


@dataclasses.dataclass
class PassageIndex:
    """The q-grams of a bounded block of passages."""

    ids: list[int]
    passages: list[np.ndarray]

    def __post_init__(self):
        lengths = np.array([len(p) for p in self.passages], np.int64)
        self.edits = np.minimum((lengths * EDIT_SHARE).astype(np.int64), lengths // Q - 1)
        self.needed = lengths + 1 - Q * (self.edits + 1)
        self.widths = self.edits + 1
        grams = [gram_hashes(p) for p in self.passages]
        items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        places = np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.empty(0, int)
        every = np.concatenate(grams) if grams else np.empty(0, np.uint32)
        order = np.argsort(every, kind="stable")
        self.items, self.places = items[order], places[order]
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[self.grams >> np.uint32(32 - _FILTER_BITS)] = True
        self.overlap = int(lengths.max(initial=0)) + 2 * int(self.widths.max(initial=1))

    def bands(self, piece: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(passage, text, middle diagonal) of every band that shares enough q-grams with a passage; texts begin at ``starts``."""
        hashes = gram_hashes(piece)
        at = np.flatnonzero(self.present[hashes >> np.uint32(32 - _FILTER_BITS)])
        row = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        known = self.grams[row] == hashes[at]
        at, row = at[known], row[known]
        times = self.times[row]
        posting = np.repeat(self.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, diagonal = self.items[posting], np.repeat(at, times) - self.places[posting] + self.overlap
        # A shared q-gram lies in one text, whatever the diagonal.
        text = np.repeat(np.searchsorted(starts, at, "right") - 1, times)
        # Bands are two widths wide and begin every width, so any run of diagonals of one width lies in one of them.
        band = diagonal // self.widths[item]
        n_bands = int(band.max(initial=0)) + 1
        key = (item * len(starts) + text) * n_bands + band
        found, n = np.unique(np.concatenate([key, key - (band > 0)]), return_counts=True)
        item = found // n_bands // len(starts)
        enough = n >= self.needed[item]
        found, item = found[enough], item[enough]
        middle = (found % n_bands + 1) * self.widths[item] - self.overlap
        return zip(item.tolist(), (found // n_bands % len(starts)).tolist(), middle.tolist())

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(text number, passage number, edits) of every passage found; the fewest edits of each pair."""
        best: dict[tuple[int, int], int] = {}
        for numbers, starts, piece in self._pieces(texts):
            for item, k, middle in self.bands(piece, starts):
                begin, end = starts[k], starts[k + 1] if k + 1 < len(starts) else len(piece)
                pair = (numbers[k], item)
                if best.get(pair) != 0:
                    n = fewest_edits(self.passages[item], piece[begin:end], middle - begin, 2 * int(self.widths[item]))
                    if n <= self.edits[item]:
                        best[pair] = min(n, best.get(pair, n))
        for (number, item), n in best.items():
            yield number, item, n

    def _pieces(self, texts: list[bytes]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
        """Texts put together up to the size of a piece; longer ones are cut with an overlap."""
        waiting, size = [], 0
        for number, text in enumerate(texts):
            step = PIECE + self.overlap
            for start in range(0, max(1, len(text) - self.overlap), PIECE):
                part = text[start : start + step]
                waiting.append((number, part))
                size += len(part) + 1
                if size >= PIECE:
                    yield self._joined(waiting)
                    waiting, size = [], 0
        if waiting:
            yield self._joined(waiting)

    @staticmethod
    def _joined(parts: list[tuple[int, bytes]]) -> tuple[list[int], np.ndarray, np.ndarray]:
        starts = np.cumsum([0] + [len(p) + 1 for _, p in parts[:-1]])
        return [n for n, _ in parts], starts, np.frombuffer(b"\0".join(p for _, p in parts), np.uint8)


def _indexes(benchmark: DataFrame) -> Iterator[PassageIndex]:
    """The passages in blocks of about ``BLOCK_CHARS`` characters, so that no index grows with the benchmark."""
    items = benchmark.filter("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS)
    for b in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).collect()
        kept = [(r["item_id"], np.frombuffer(n, np.uint8)) for r in rows if len(n := normalised(r["text"])) >= Q]
        if kept:
            yield PassageIndex([i for i, _ in kept], [p for _, p in kept])


def _passages_in(text: Column, index: PassageIndex, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        found: list[list[dict]] = [[] for _ in texts]
        for i, k, edits in shared.value.search([normalised(t) for t in texts]):
            found[i].append({"item_id": shared.value.ids[k], "edits": edits, "item_chars": len(shared.value.passages[k])})
        return pd.Series(found)

    return search(text)


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, edits, item_chars): benchmark passages that the documents hold.

    Both sides are compared as lower-case words of letters and digits. One row
    per document row and item, with the fewest edits; documents without a
    passage have no row. Passages under ``Q`` characters and null texts match
    nothing; an empty benchmark gives an empty result.
    """
    spark = docs.sparkSession
    ship_code(spark)
    found = [docs.select("doc_id", F.inline(_passages_in(F.col("text"), index, spark))) for index in _indexes(benchmark)]
    return functools.reduce(DataFrame.union, found) if found else spark.createDataFrame([], "doc_id long, item_id long, edits int, item_chars int")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage, by the rules of ``find_passages``."""
    ship_code(docs.sparkSession)
    for index in _indexes(benchmark):
        docs = docs.filter(F.size(_passages_in(F.col("text"), index, docs.sparkSession)) == 0)
    return docs
