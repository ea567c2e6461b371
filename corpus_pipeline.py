"""A text corpus made ready for training: each stage works on what the stage before it kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbuy.llm import decontaminate, language_id, line_dedup, mixing, ngram_join
from nextbuy.llm.queries import source_weights
from nextbuy.workspace import checkpoint_dir

#: Share of a text that recurring lines make up at most; beyond it, the text is a copy of another.
MOST_BOILERPLATE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus teaches; texts without letters or predicted by no language go."""
    identified = language_id.identify(docs, language_id.fit(docs))
    return identified.filter(~language_id.is_rejected()).select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has; copies stay whole for the next stage to judge."""
    kept = line_dedup.drop_recurring_lines(docs, most_dropped=MOST_BOILERPLATE)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: sources in their target shares, in shuffled shards."""
    sized = docs.withColumns({"size": mixing.word_count(F.col("text")), "order_key": F.xxhash64("doc_id", "text")})
    return mixing.shuffled_shards(mixing.mix(sized, source_weights(docs))).drop("order_key")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is a table in the checkpoint folder."""
    root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
