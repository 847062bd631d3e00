"""Prepares a corpus for training: filters, deduplicates, masks and packs documents.

Every stage takes the session, the documents that the stage before it kept and
the data folder, and returns a DataFrame.  ``run`` writes each stage's result
as Parquet to the shared work folder and reads it again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.llm import lines, packing, personal_data, quality, simhash
from quire.session import work_path


def good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_texts(docs)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that equal or nearly equal an earlier line."""
    return lines.drop_repeated_lines(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts' token ids into windows."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", new_lines),
    ("near-duplicates", one_of_near_copies),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the folder's documents; the last stage's result."""
    result = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, result, data_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
