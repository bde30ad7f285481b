"""From raw documents to shuffled training shards, each stage written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm import decontamination, mixing, ngram_join, quality_classifier, sharding
from tally.llm.queries import MIX_SHARE, SHARDS, source_weight
from tally.workspace import fresh_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, trained on the folder's labels, finds bad or toxic."""
    return quality_classifier.keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents in the weights of their sources; a document taken twice has two rows."""
    return mixing.draw_mixture(docs, source_weight, MIX_SHARE)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every row its shard and its slot in it."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is read from the last one's table."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
