"""Export the working state as a snapshot and restore the working state from one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import citations as cit
from quire.plans.catalogue import Catalogue
from quire.plans.store import CatalogueStore, last_seq
from quire.session import work_path
from quire.sources import snapshot as snap


def export_state(cat: Catalogue, path: str) -> DataFrame:
    """Write the working items and citations as a new snapshot at ``path``."""
    through = {"items": last_seq(None, cat.reviews),
               "citations": last_seq(None, cat.citation_adds, cat.citation_deletes)}
    return snap.write_snapshot(cat.spark, path, cat.items, cat.current_citations, through=through)


def export_snapshot(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the working state (items after reviews, citations after the change log).

    Returns one row per table written with its row count.  The snapshot is
    marked complete only after both tables are written.
    """
    cat = Catalogue.from_dir(spark, data_dir)
    target = path or work_path(spark, "snapshot")
    export_state(cat, target)
    return snap.read_manifest(spark, target).select("table_name", "n_rows")


def integrity_report(items: DataFrame, citations: DataFrame) -> DataFrame:
    """Key breaches and orphan citations of a state, as (check, id, n) rows."""
    keys = cit.citation_key_violations(items, citations).select(
        F.concat(F.lit("repeated or NULL id in "), F.col("table_name")).alias("check"), "id", "n")
    orphans = (cit.orphan_citations(citations, items.select("id"))
               .groupBy("data_id").agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("citation naming no item").alias("check"),
                       F.col("data_id").alias("id"), "n"))
    return keys.unionByName(orphans)


def restore_state(spark: SparkSession, path: str, store_root: str) -> dict[str, DataFrame]:
    """Make a complete snapshot the working state of a store.

    The snapshot is checked (completion mark, both tables, stored schema) and
    refused with :class:`~quire.sources.snapshot.SnapshotError` otherwise, in
    which case the store is left unchanged.  Key breaches and orphan citations
    are reported in an ``integrity`` table beside the restored state.
    """
    tables = snap.read_snapshot(spark, path)
    store = CatalogueStore(spark, store_root)
    report = integrity_report(tables["items"], tables["citations"])
    through = {r.table_name: r.through_seq for r in snap.read_manifest(spark, path).collect()}
    new_path = store.publish(tables["items"], tables["citations"], label="restore",
                             extra={"integrity": report}, through=through)
    return snap.read_snapshot(spark, new_path)


def restore_snapshot(spark: SparkSession, data_dir: str, path: str | None = None,
                     store_root: str | None = None) -> DataFrame:
    """Restore the working state from a snapshot and return its items.

    Without ``path``, the current working state of ``data_dir`` is exported to
    a fresh snapshot first, so the result is that state after a full round trip.
    """
    if path is None:
        path = work_path(spark, "snapshot")
        export_state(Catalogue.from_dir(spark, data_dir), path)
    root = store_root or work_path(spark, "restored")
    return restore_state(spark, path, root)["items"]
