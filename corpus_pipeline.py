"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps. `run` writes
each stage's result to the shared scratch folder and reads it back for the next one, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.decontamination import drop_contaminated
from ledgerline.llm.jaccard_join import drop_near_copies
from ledgerline.llm.quality_rules import keep_good
from ledgerline.llm.sharding import shard_documents
from ledgerline.llm.source_mixing import mix_documents
from ledgerline.runtime import remove_own, scratch_root
from ledgerline.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_copies(docs, n=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents free of benchmark passages."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources by weight; a document that is taken twice stands there twice."""
    return mix_documents(docs, weights=[3, 1, 2], share=1.5, max_epochs=2)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix in 40 shards, with shard and slot of each row."""
    return shard_documents(docs, 40)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table. A stage's files go once the next stage is written."""
    docs, before = read_table(spark, tables_dir, "documents"), None
    for name, function in STAGES:
        root = scratch_root(spark, name)
        function(spark, docs, tables_dir).write.parquet(f"{root}/data")
        docs = spark.read.parquet(f"{root}/data")
        if before:
            remove_own(spark, before)
        before = root
    return docs
