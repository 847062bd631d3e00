"""Approximate profiles computed with mergeable sketches.

Both use fixed-size per-task sketches that Spark merges after the shuffle, so
their cost does not grow with the number of distinct values or groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so a 10% error
# is ten standard deviations away.
DISTINCT_RSD = 0.01

# Accuracy of the quantile sketch: the rank error is at most N / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_shelfmarks(resolved: DataFrame) -> DataFrame:
    """Per repo_id: estimated distinct non-NULL shelfmark spellings of its lines."""
    return resolved.groupBy("repo_id").agg(
        F.approx_count_distinct("shelfmark", DISTINCT_RSD).cast("double")
        .alias("approx_shelfmarks"))


def approx_line_quantiles(groups: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the lines per item."""
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return groups.agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"))
