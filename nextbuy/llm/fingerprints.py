"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the ``K`` smallest of a text's distinct shingle hashes. Sketches
of parts merge into the sketch of the whole, and two of them estimate how alike
the texts are, how much of one lies in the other, and how many shingles there are.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.llm.shingles import shingle_hashes, shingle_sets
from nextbuy.workspace import ship_code

K = 128
#: Rows whose texts are hashed at once; the others of a batch stay in its Arrow buffers.
SLICE_ROWS = 256


def _smallest(shingles: np.ndarray) -> np.ndarray:
    return np.unique((shingles[: K + 1] >> np.uint64(1)).astype(np.int64))[:K]


def sketch(text: str | None) -> np.ndarray:
    """The ``K`` smallest 63-bit shingle hashes, ascending; empty for a text without words."""
    return _smallest(shingle_hashes(text))


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of two parts together."""
    return np.union1d(a, b)[:K]


def distinct_shingles(s: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``K``."""
    return float(len(s)) if len(s) < K else (K - 1) * 2.0**63 / (float(s[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity, 0 to 1. Two texts without words are alike."""
    union = merged(a, b)
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), union, assume_unique=True)) / len(union) if len(union) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has, 0 to 1."""
    own = distinct_shingles(a)
    return min(1.0, resemblance(a, b) * distinct_shingles(merged(a, b)) / own) if own else 1.0


def packed(s: np.ndarray) -> str:
    """A sketch as text; equal sketches give equal texts."""
    return base64.b64encode(s.astype(">i8").tobytes()).decode()


def unpacked(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">i8").astype(np.int64)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of every text; null counts as empty."""

    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([packed(_smallest(s)) for s in shingle_sets(texts)], dtype=object)

    return prints(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated Jaccard similarity of two columns of fingerprints."""

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([resemblance(unpacked(x), unpacked(y)) for x, y in zip(left, right, strict=True)], dtype=float)

    return compare(a, b)


def versions_compared(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprints of several texts of each row, and how alike the first and each other one are.

    The text columns give way to ``fingerprint`` and, for each other one, to
    ``<name>_fingerprint`` and ``near_<name>`` (0 to 1); null counts as empty. Texts
    are read from the Arrow buffers a few at a time. A text that also stands in the
    row before, as a next document's does, is not hashed again.
    """
    ship_code(rows.sparkSession)
    kept = [f for f in rows.schema if f.name not in (text, *others)]
    prints = ["fingerprint string", *[f"`{o}_fingerprint` string, `near_{o}` double" for o in others]]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + prints)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [part.column(c).cast(pa.binary()).to_pylist() for c in (text, *others)]
                unlike = list(dict.fromkeys(t or b"" for column in texts for t in column))
                sketches = dict(zip(unlike, map(_smallest, shingle_sets(unlike)), strict=True))
                own, *rest = [[sketches[t or b""] for t in column] for column in texts]
                columns = [part.column(f.name) for f in kept] + [pa.array(map(packed, own), pa.string())]
                for other in rest:
                    columns += [pa.array(map(packed, other), pa.string()), pa.array(map(resemblance, own, other), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, [*[f.name for f in kept], "fingerprint", *[n for o in others for n in (f"{o}_fingerprint", f"near_{o}")]])

    return rows.mapInArrow(compare, schema)


def merged_fingerprints(docs: DataFrame, key: str) -> DataFrame:
    """(key, hashes) of all texts (key, text) of each key together, as an ascending array.

    Each task passes on only the ``K`` smallest hashes that it has of a key, so
    a key that holds much of the corpus does not burden the task that merges it.
    Null is a key of its own; a key without any word has no row.
    """
    ship_code(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def hashes(text: pd.Series) -> pd.Series:
        return pd.Series([_smallest(s) for s in shingle_sets(text)], dtype=object)

    rows = docs.select(F.col(key), F.explode(hashes("text")).alias("hash"))
    place = F.dense_rank().over(Window.partitionBy(key).orderBy("hash"))
    smallest = rows.withColumn("place", place).filter(F.col("place") <= K)
    return smallest.groupBy(key).agg(F.array_sort(F.collect_set("hash")).alias("hashes"))
