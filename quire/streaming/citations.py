"""Keep the citations current while add and delete submissions arrive as streams.

A citation's id depends on every earlier add and delete by seq, and batches
may arrive in any order, so a late submission can change the ids of later
ones.  Each micro-batch therefore appends its submissions to a durable log
(one folder per batch, rewritten whole if the batch is replayed, so nothing is
applied twice).  When every submission of the batch comes after the largest
seq already applied, the batch is applied to the previous state; otherwise the
citations are recomputed from the stored table and the whole log.  Rejected
adds are kept with their reason, one folder per batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.operators import citations as cit
from quire.streaming.common import (before_epoch, latest_epoch, newest_epoch,
                                    run_until_caught_up, table_stream, write_epoch)

ADD, DELETE = "add", "delete"

LOG = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()), T.StructField("data_id", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("identifier", T.StringType()),
    T.StructField("permalink", T.StringType()), T.StructField("id", T.LongType()),
])


def _as_log(df: DataFrame, kind: str) -> DataFrame:
    return df.select(*[F.col(f.name) if f.name in df.columns else
                       (F.lit(kind) if f.name == "kind" else F.lit(None).cast(f.dataType))
                       .alias(f.name) for f in LOG.fields])


PROGRESS = T.StructType([T.StructField("max_seq", T.LongType())])


def _judged(item_ids: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame]:
    events = log.dropDuplicates(["kind", "seq"])
    adds = events.where(F.col("kind") == ADD).select(*schemas.CITATION_ADDS.fieldNames())
    deletes = events.where(F.col("kind") == DELETE).select(
        *schemas.CITATION_DELETES.fieldNames())
    return cit.judge_adds(adds, item_ids), deletes


def rejected_adds(item_ids: DataFrame, log: DataFrame) -> DataFrame:
    """The logged adds that are rejected, with their reason."""
    judged, _ = _judged(item_ids, log)
    return judged.where(F.col("reason").isNotNull())


def replay_log(citations: DataFrame, item_ids: DataFrame, log: DataFrame) -> DataFrame:
    """Citations after the logged changes, applied in seq order."""
    judged, deletes = _judged(item_ids, log)
    return cit.replay_citation_changes(citations, judged, deletes)


def run_citation_stream(spark: SparkSession, source: str, citations: DataFrame,
                        item_ids: DataFrame, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Process every add and delete available under ``source``; return the citations."""
    log_root = os.path.join(work, "log")
    state_root = os.path.join(work, "citations")
    progress_root = os.path.join(work, "progress")
    quarantine_root = os.path.join(work, "rejected_adds")
    adds = _as_log(table_stream(spark, source, "citation_adds", schemas.CITATION_ADDS,
                                files_per_batch), ADD)
    deletes = _as_log(table_stream(spark, source, "citation_deletes", schemas.CITATION_DELETES,
                                   files_per_batch), DELETE)

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        batch_path = os.path.join(log_root, f"batch={epoch:012d}")
        batch.write.mode("overwrite").parquet(batch_path)
        arrived = spark.read.schema(LOG).parquet(batch_path)
        first, last = arrived.agg(F.min("seq"), F.max("seq")).first()
        if first is None:
            return
        progress = before_epoch(spark, progress_root, PROGRESS, epoch).first()
        if progress is not None and first > progress["max_seq"]:
            # Everything new comes after what is applied: continue from the last state.
            base = before_epoch(spark, state_root, schemas.CITATIONS, epoch)
            current = replay_log(base, item_ids, arrived)
        else:
            # A late submission can renumber later adds: replay the whole log.
            current = replay_log(citations, item_ids, spark.read.schema(LOG).parquet(log_root))
        write_epoch(current, state_root, epoch)
        write_epoch(rejected_adds(item_ids, arrived), quarantine_root, epoch)
        done = last if progress is None else max(last, progress["max_seq"])
        write_epoch(spark.createDataFrame([(done,)], PROGRESS), progress_root, epoch)

    query = (adds.unionByName(deletes).writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", os.path.join(work, "checkpoints", "log"))
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    if newest_epoch(spark, state_root) is None:
        # No change has arrived yet: the stored citations are current.
        return citations.select(*schemas.CITATIONS.fieldNames())
    return latest_epoch(spark, state_root, schemas.CITATIONS)
