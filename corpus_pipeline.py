"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix and shard documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qalens.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from qalens.session import fresh_path
from qalens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mix_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and leave out documents so that every source comes near its share."""
    return mixing.mixed_rows(docs)


def shard_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Deal the documents out over shards of equal bytes."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_documents),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of ``tables``; each stage's output is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
