import hashlib
import zlib

import duckdb
import numpy as np

from nextbuy.llm import queries


def test_embedding_clusters_equal_a_full_scan(spark, data_root):
    rows = duckdb.sql(f"select vec_id, embedding from '{data_root}/odd/embeddings.parquet'").fetchall()
    kept = {i: np.floor(1024 * np.array(v, float)).astype(np.int64) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()}
    ids = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    points, centroids = np.stack([kept[i] for i in ids]), [kept[i] for i in ids[:8]]
    squared = lambda: np.stack([((points - c) ** 2).sum(1) for c in centroids], 1)
    for _ in range(10):
        label = squared().argmin(1)
        centroids = [points[label == k].sum(0) // (label == k).sum() if (label == k).any() else c for k, c in enumerate(centroids)]
    label, distance = squared().argmin(1), squared().min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    expected = {(i, int(k), int(d), int(distance[label == k].sum()), int(distance.sum()), digest[k]) for i, k, d in zip(ids, label, distance)}
    assert {tuple(r) for r in queries.vector_clusters(spark, f"{data_root}/odd").collect()} == expected


def test_documents_lie_in_sixteen_even_shards(spark, data_root):
    texts = dict(duckdb.sql(f"select doc_id, text from '{data_root}/odd/documents.parquet'").fetchall())
    rows = queries.document_shards(spark, f"{data_root}/odd").collect()
    raw = {i: (t or "").encode() for i, t in texts.items()}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == {(i, len(t) + 1, zlib.crc32(t)) for i, t in raw.items()}
    sizes = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(16)]
    assert max(sizes) - min(sizes) <= 2 * max(map(len, raw.values()))
    assert all(sorted(r["slot"] for r in rows if r["shard"] == k) == list(range(sum(r["shard"] == k for r in rows))) for k in range(16))
