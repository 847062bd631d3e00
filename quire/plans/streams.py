"""Streaming jobs over the submission logs, run until they have caught up.

Each job reads its log as a stream from the data folder, keeps its progress in
a checkpoint under ``work`` and returns the state once every available file
has been processed.  Run again with the same ``work`` folder (and new files in
the data folder) to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.plans.catalogue import Catalogue
from quire.plans.reviewing import JUDGED_REVIEWS_CTE
from quire.session import work_path
from quire.streaming.citations import run_citation_stream
from quire.streaming.reviews import run_activity_stream, run_review_stream

REVIEW_ACTIVITY_BY_DAY_SQL = f"""
WITH {JUDGED_REVIEWS_CTE}
SELECT CAST(submitted_at AS DATE) AS day, op,
       count(*) FILTER (WHERE reason IS NULL) AS n_accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
FROM judged GROUP BY CAST(submitted_at AS DATE), op
"""


def stream_reviews(spark: SparkSession, data_dir: str, work: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """The items kept current from the review stream."""
    cat = Catalogue.from_dir(spark, data_dir)
    return run_review_stream(spark, data_dir, cat.items_plan(), cat.item_ids,
                             work or work_path(spark, "review-stream"), files_per_batch)


def stream_citation_changes(spark: SparkSession, data_dir: str, work: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """The citations kept current from the add and delete streams."""
    cat = Catalogue.from_dir(spark, data_dir)
    return run_citation_stream(spark, data_dir, cat.citations, cat.item_ids,
                               work or work_path(spark, "citation-stream"), files_per_batch)


def review_activity_by_day(spark: SparkSession, data_dir: str, work: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Accepted and rejected review submissions per UTC day and op."""
    cat = Catalogue.from_dir(spark, data_dir)
    return run_activity_stream(spark, data_dir, cat.item_ids,
                               work or work_path(spark, "review-activity"), files_per_batch)
