"""Training-corpus pipeline: from raw documents to shards, stage by stage.

Each stage takes (spark, docs, data_dir), works on everything the stage before
it kept, and returns the documents it keeps; the last one returns the shard
and slot of every document.  Between stages the documents are written as
Parquet under the session's shared checkpoint folder and read again, so a lost
executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.llm.decontamination import without_leaks
from smogline.llm.jaccard_join import keep_first_of_each_group
from smogline.llm.mixing import mixed_documents
from smogline.llm.quality import keep_good
from smogline.llm.sharding import shard_documents
from smogline.llm.tables import written
from smogline.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk and abusive documents."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return keep_first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take from each source what its target weight asks for."""
    return mixed_documents(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document to a shard of equal bytes and a slot in it."""
    return shard_documents(docs)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
