"""Helpers shared by the streaming jobs: sources, epoch-versioned state, running."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table: ``folder/name.parquet`` or files in
    ``folder/name/``.  New files arriving later are picked up by the next batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = os.path.join(folder, f"{name}.parquet")
    try:
        # Probing with a batch reader lists the path on any file system Spark reaches.
        files = spark.read.schema(schema).parquet(table).inputFiles()
    except AnalysisException:
        # Raises when this folder does not exist either.
        spark.read.schema(schema).parquet(os.path.join(folder, name))
        return reader.parquet(os.path.join(folder, name))
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        # A single file is streamed through the folder that holds it.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(table)


def write_epoch(df: DataFrame, root: str, epoch: int) -> None:
    """Write one micro-batch's version of a state table, then record it as written.

    Rerunning the same batch after a failure overwrites its own version only,
    so a replayed batch never doubles the state.  The record lies outside the
    version, so that an empty version counts like any other.
    """
    df.write.mode("overwrite").parquet(_version(root, epoch))
    (df.sparkSession.range(1).select(F.lit(epoch).cast("long").alias("written"))
     .write.mode("overwrite").parquet(os.path.join(f"{root}-written", f"epoch={epoch:012d}")))


def _version(root: str, epoch: int) -> str:
    return os.path.join(root, f"epoch={epoch:012d}")


def latest_epoch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest version written by :func:`write_epoch` (empty if none yet)."""
    return before_epoch(spark, root, schema, None)


def before_epoch(spark: SparkSession, root: str, schema: T.StructType,
                 epoch: int | None) -> DataFrame:
    """The newest version written before micro-batch ``epoch`` (any, if None)."""
    newest = newest_epoch(spark, root, epoch)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_version(root, newest))


def newest_epoch(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The micro-batch that wrote the newest version, or None if there is no version."""
    try:
        written = spark.read.schema("written long").parquet(f"{root}-written")
    except AnalysisException:
        return None
    if before is not None:
        written = written.where(F.col("written") < before)
    return written.agg(F.max("written")).first()[0]


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger and raise its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
