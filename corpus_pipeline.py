"""From raw documents to sharded training data, stage by stage.

Each stage takes (spark, docs, table_dir) and returns the documents that it keeps; its output is written as
Parquet and read again by the next one.  ``table_dir`` also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.decontamination import find_passages
from trendcast.llm.mixing import mix
from trendcast.llm.near_duplicates import drop_near_duplicates
from trendcast.llm.sharding import place
from trendcast.llm.tables import read_table
from trendcast.llm.toxicity import drop_toxic
from trendcast.workspace import new_workspace


def keep_civil(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that the labelled examples call toxic."""
    return drop_toxic(docs, read_table(spark, table_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage; all rows of such an id go, and rows without an id stay."""
    leaked = find_passages(docs, read_table(spark, table_dir, "benchmark")).select("doc_id").distinct().checkpoint()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for."""
    mixed = mix(docs.select("doc_id", "text", "source", F.struct("*").alias("document"))).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def assign_shards(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Add each document's shard."""
    return place(docs)


STAGES = [
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unseen),
    ("source_mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, table_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
