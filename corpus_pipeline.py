"""From raw documents to packed training sequences, in stages.

Each stage takes the session, the documents that the stage before kept, and the
folder of tables. Its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.llm.line_labels import judge, train
from martforge.llm.mixing import mix
from martforge.llm.near_duplicates import Rule, near_duplicates
from martforge.llm.packing import pack
from martforge.llm.repeated_passages import cut_repeated_passages
from martforge.runtime import stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and consist of content lines for the most part."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge(docs, train(docs, labels)).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share four fifths of their shingles."""
    groups = near_duplicates(docs, Rule(percent=80))
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the long passages that an earlier one holds."""
    return cut_repeated_passages(docs).select(*docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target shares, small ones over several epochs."""
    return mix(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences for training, one row a piece of a document."""
    return pack(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_by_weight),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
