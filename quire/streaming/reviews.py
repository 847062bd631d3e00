"""Keep the items current while review submissions arrive as a stream.

Each item's state depends only on the maxima by seq of its accepted reviews
and accepted approvals, so the stream keeps exactly that aggregation in
Spark's checkpointed state store.  Batches may arrive in any order and a late
submission with a smaller seq still loses to a larger one already applied;
after a stop the query resumes from its checkpoint, and a replayed batch cannot
count twice because a maximum absorbs repeats.  Rejected submissions go to an
append-only quarantine with their reason.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.dates import utc_day
from quire.operators import reviews as rev
from quire.streaming.common import latest_epoch, run_until_caught_up, table_stream, write_epoch


def judged_review_stream(spark: SparkSession, source: str, item_ids: DataFrame,
                         files_per_batch: int | None = None) -> DataFrame:
    """The review stream with each submission's rejection reason."""
    reviews = table_stream(spark, source, "reviews", schemas.REVIEWS, files_per_batch)
    return rev.judge_reviews(reviews, item_ids)


def run_review_stream(spark: SparkSession, source: str, items: DataFrame, item_ids: DataFrame,
                      work: str, files_per_batch: int | None = None) -> DataFrame:
    """Process every review available under ``source`` and return the current items.

    ``work`` holds the checkpoints, the per-batch state versions and the
    quarantine; running again with the same ``work`` folder resumes.
    """
    judged = judged_review_stream(spark, source, item_ids, files_per_batch)
    latest = rev.latest_per_item(rev.accepted(judged))
    state_root = os.path.join(work, "latest")
    state_schema = latest.schema
    state_query = (latest.writeStream.outputMode("complete")
                   .foreachBatch(lambda df, epoch: write_epoch(df, state_root, epoch))
                   .option("checkpointLocation", os.path.join(work, "checkpoints", "latest"))
                   .trigger(availableNow=True).start())
    quarantine = (rev.rejected(judged).writeStream.format("parquet")
                  .option("path", os.path.join(work, "rejected_reviews"))
                  .option("checkpointLocation", os.path.join(work, "checkpoints", "rejected"))
                  .trigger(availableNow=True).start())
    run_until_caught_up(state_query)
    run_until_caught_up(quarantine)
    state = latest_epoch(spark, state_root, state_schema)
    return rev.replay_with(items, rev.from_latest(state))


def run_activity_stream(spark: SparkSession, source: str, item_ids: DataFrame, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Daily accepted and rejected submissions per op, over every review so far.

    The day is the UTC calendar day of submitted_at; late rows count in their
    own day and nothing is dropped for lateness, so the aggregation keeps no
    watermark (its state is one row per day and op).
    """
    judged = judged_review_stream(spark, source, item_ids, files_per_batch)
    rejected = F.col("reason").isNotNull()
    daily = judged.groupBy(utc_day("submitted_at").alias("day"), "op").agg(
        F.count_if(~rejected).cast("long").alias("n_accepted"),
        F.count_if(rejected).cast("long").alias("n_rejected"))
    state_root = os.path.join(work, "daily")
    query = (daily.writeStream.outputMode("complete")
             .foreachBatch(lambda df, epoch: write_epoch(df, state_root, epoch))
             .option("checkpointLocation", os.path.join(work, "checkpoints", "daily"))
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    return latest_epoch(spark, state_root, daily.schema)
