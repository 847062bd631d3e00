"""Dense 1..N numbering of a table in a global order, without a single-task window.

A window with no partitioning would move every row to one task.  Instead the
rows are range-partitioned on the (unique) order key and sorted within each
partition, so every partition holds a contiguous slice of the order.  The slice
and the position inside it are frozen with a reliable checkpoint; the
per-partition row counts (one row per partition, a bound set by the partition
count) then give each slice its offset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpoint_dir


def dense_rank(df: DataFrame, order: list[Column], id_col: str = "id",
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order``.

    ``order`` must be a total order (unique per row) for the ids to be
    repeatable.  The result is checkpointed, so the ids survive lost executors
    and later actions see the same numbering.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ordered.withColumn("_slice", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    frozen = tagged.checkpoint(eager=True)
    sizes = frozen.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"),
                                         F.min("_pos").alias("_first"))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_slice", "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (frozen.join(F.broadcast(offsets), "_slice")
            .withColumn(id_col, F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1))
            .drop("_slice", "_pos", "_first", "_offset"))


def rank_within(df: DataFrame, keys: list[str], order: list[Column], rank_col: str) -> DataFrame:
    """Add ``rank_col`` numbering the rows 1..N inside every group of equal ``keys``.

    NULL keys are equal to each other.  The rows are ranked once over all groups
    and each group's first rank is subtracted, so a group with most of the rows
    is not one task's work.  ``order`` must be total within a group.
    """
    ranked = dense_rank(df, [F.col(k).asc_nulls_first() for k in keys] + order, "_overall")
    starts = ranked.groupBy(*[F.col(k).alias(f"_start_{k}") for k in keys]).agg(
        F.min("_overall").alias("_start"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_start_{k}")) for k in keys])
    return (ranked.join(starts, same)
            .withColumn(rank_col, F.col("_overall") - F.col("_start") + F.lit(1))
            .select(*df.columns, rank_col))
