"""Uniting items that are one manuscript, split by different spellings of its institution.

The stored values of an item combine like those of its lines: counts add up,
variants and titles are merged.  A united item is therefore built from the
items it unites, without reading their lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators import consolidate as con
from quire.operators.sizing import broadcast_if_small


def split_manuscripts(groups: DataFrame) -> DataFrame:
    """(id, item_ids) of manuscripts with several items: the smallest id and all of them.

    Items with the same authority id and the same number are one manuscript;
    items without a number are not compared.
    """
    return (groups.where(F.col("idno").isNotNull()).groupBy("repo_id", "idno")
            .agg(F.sort_array(F.collect_list("id")).alias("item_ids"))
            .where(F.size("item_ids") > 1)
            .select(F.element_at("item_ids", 1).alias("id"), "item_ids"))


def rename_united(rows: DataFrame, united: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` names an item, naming the one it was united into."""
    targets = united.select(F.col("id").alias("_united"), F.explode("item_ids").alias(column))
    return (rows.join(targets, column, "left")
            .withColumn(column, F.coalesce("_united", column)).select(*rows.columns))


def _targets(united: DataFrame) -> DataFrame:
    # Few items are split; with their ids sent to all built items, those stay in place.
    return broadcast_if_small(
        united.select(F.col("id").alias("_united"), F.explode("item_ids").alias("id")))


def merge_items(built: DataFrame, united: DataFrame) -> DataFrame:
    """Built items with the ``united`` ones in place of those they unite.

    Only values that consolidation builds are read: edits belong to the reviews
    and are applied afterwards.
    """
    return con.conform_items(single_items(built, united)).unionByName(united_items(built, united))


def single_items(built: DataFrame, united: DataFrame) -> DataFrame:
    """Built items that are not united with others, with all their columns."""
    return built.join(_targets(united), "id", "left_anti")


def united_items(built: DataFrame, united: DataFrame) -> DataFrame:
    """One item in place of those that each row of ``united`` names."""
    parts = built.join(_targets(united), "id").withColumn("id", F.col("_united"))

    def variants(kind: int, column: str) -> DataFrame:
        return parts.select("id", F.lit(kind).alias("k"), F.explode(column).alias("v", "c"))

    counted = (variants(con.SHELFMARK, "shelfmark_hist").unionByName(variants(con.URL, "urls"))
               .groupBy("id", "k", "v").agg(F.sum("c").cast("long").alias("c")))
    values = parts.groupBy("id").agg(
        *[F.min(c).alias(c) for c in ("repository", "city", "city_id", "country", "repo_id",
                                      "idno", "collection")],
        *[F.sum(c).cast("long").alias(c) for c in ("entries", "n_false", "n_true")],
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("titles")))).alias("titles"),
        F.sort_array(F.flatten(F.collect_list("row_ids"))).alias("row_ids"))
    merged = values.join(con.variant_lists(counted, ["id"]), "id", "left").select(
        *values.columns, *con.variant_values())
    return con.conform_items(merged)
