"""One job per corpus operator: each takes (spark, data_dir) and covers the whole table it is meant for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextbuy.llm import clustering, decontaminate, html_text, language_id, line_dedup, mixing, ngram_join, personal_data, secret_scan, sharding
from nextbuy.llm.spans import in_order, joined
from nextbuy.workspace import cut


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter (by a checksum of the id) that no tree has seen.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    trees = language_id.fit(docs.filter(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has, and how many those were."""
    return line_dedup.drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, a digest of the three basic kinds, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [_count("secrets", k).alias(f"n_{k}") for k in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, _sha256(joined(base)).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the entities, and all spans with the words that reveal them."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = personal_data.KINDS
    everything = in_order(F.concat("entities", "terms"), [*kinds, "remove", "generalise"], kind_first=True)
    return found.select("doc_id", *[_count("entities", k).alias(f"n_{k}") for k in kinds], _sha256(joined(F.col("entities"))).alias("base_sha256"), joined(everything).alias("spans"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: shingle Jaccard similarity of 0.75 or more, followed along links."""
    return ngram_join.near_duplicate_components(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with the number of edits between item and document."""
    return decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): weights 5, 2, 1 in turn over the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (place - 1) % 3 + 1).alias("weight"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 150 % of the corpus takes."""
    docs = _table(spark, data_dir, "documents")
    sized = cut(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("order_key")))
    return mixing.mix(sized, source_weights(sized)).select("doc_id", "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages, html_text.fit(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document: 16 shards of nearly equal bytes, copies of a text side by side."""
    text = F.col("text")
    docs = _table(spark, data_dir, "documents").select("doc_id", sharding.text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    dealt = sharding.balanced_shards(docs, F.col("size"), F.col("text_hash"), F.col("doc_id"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every complete 64-component embedding after ten rounds, with the inertia of clusters and of all."""
    vectors = clustering.whole_vectors(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding", size=64, scale=1024)
    clustered, centroids = clustering.k_means(vectors, _sha256(F.concat(F.lit("3:"), F.col("vec_id").cast("string"))))
    inertia = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    of_all = clustered.agg(F.sum("distance").alias("inertia"))
    digests = spark.createDataFrame([(i, ",".join(map(str, c.tolist()))) for i, c in enumerate(centroids)], "cluster int, components string")
    # One row for each cluster.
    clusters = inertia.join(digests, "cluster").crossJoin(of_all)
    return clustered.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", _sha256(F.col("components")).alias("centroid_sha256"))
