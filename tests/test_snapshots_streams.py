"""Snapshots (export, restore, refusal) and the streaming jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

import sql_check
from quire.plans import citing, reviewing, snapshots, streams
from quire.plans.catalogue import Catalogue
from quire.streaming import common


def _rows(df):
    return sorted(sql_check.spark_rows(df), key=repr)


def test_export_then_restore_gives_the_working_state(spark, small_dir, scratch):
    path = os.path.join(scratch, "export")
    counts = {r["table_name"]: r["n_rows"] for r in
              snapshots.export_snapshot(spark, small_dir, path).collect()}
    restored = snapshots.restore_snapshot(spark, small_dir, path, os.path.join(scratch, "s"))
    cat = Catalogue.from_dir(spark, small_dir)
    assert counts == {"items": cat.items.count(), "citations": cat.current_citations.count()}
    assert _rows(restored) == _rows(cat.items)
    sql_check.assert_same(restored, sql_check.connect(small_dir), reviewing.REPLAY_REVIEWS_SQL)


def _split_table(spark, source, name, target, parts, seed):
    """Copy a table into several files holding shuffled slices of its rows."""
    df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
    shuffled = df.withColumn("_slice", F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(parts)))
    for i in range(parts):
        (shuffled.where(F.col("_slice") == i).drop("_slice").coalesce(1).write
         .mode("append").parquet(os.path.join(target, name)))


def _stream_folder(spark, source, scratch, names, parts, seed):
    folder = os.path.join(scratch, f"stream-{seed}")
    for name in names:
        _split_table(spark, source, name, folder, parts, seed)
    return folder


def test_review_stream_in_any_order_equals_replay(spark, small_dir, scratch):
    folder = _stream_folder(spark, small_dir, scratch, ["reviews"], 4, 7)
    cat = Catalogue.from_dir(spark, small_dir)
    from quire.streaming.reviews import run_review_stream
    work = os.path.join(scratch, "work")
    got = run_review_stream(spark, folder, cat.built_items, cat.item_ids, work, files_per_batch=1)
    assert _rows(got) == _rows(cat.items)
    quarantined = spark.read.parquet(os.path.join(work, "rejected_reviews")).count()
    assert quarantined == cat.judged_reviews.where("reason IS NOT NULL").count()


def test_review_stream_resumes_without_repeating(spark, small_dir, scratch):
    cat = Catalogue.from_dir(spark, small_dir)
    from quire.streaming.reviews import run_activity_stream
    reviews = cat.reviews
    folder = os.path.join(scratch, "arriving")
    work = os.path.join(scratch, "work")
    late = reviews.where(F.pmod(F.col("seq"), F.lit(3)) == 0)
    reviews.subtract(late).coalesce(1).write.parquet(os.path.join(folder, "reviews"))
    first = run_activity_stream(spark, folder, cat.item_ids, work)
    assert first.agg(F.sum("n_accepted") + F.sum("n_rejected")).first()[0] < reviews.count()
    late.coalesce(1).write.mode("append").parquet(os.path.join(folder, "reviews"))
    second = run_activity_stream(spark, folder, cat.item_ids, work)
    sql_check.assert_same(second, sql_check.connect(small_dir), streams.REVIEW_ACTIVITY_BY_DAY_SQL)


def test_citation_stream_in_any_order_equals_replay(spark, small_dir, scratch):
    folder = _stream_folder(spark, small_dir, scratch, ["citation_adds", "citation_deletes"], 3, 3)
    cat = Catalogue.from_dir(spark, small_dir)
    from quire.streaming.citations import run_citation_stream
    got = run_citation_stream(spark, folder, cat.citations, cat.item_ids,
                              os.path.join(scratch, "work"), files_per_batch=1)
    assert _rows(got) == _rows(cat.current_citations)


def test_citation_stream_in_seq_order_continues_from_state(spark, small_dir, scratch):
    folder = os.path.join(scratch, "ordered")
    for name in ["citation_adds", "citation_deletes"]:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        cuts = list(df.selectExpr("percentile(seq, array(0.33, 0.66))").first()[0])
        bounds = [None, *cuts, None]
        for lo, hi in zip(bounds, bounds[1:]):
            part = df
            if lo is not None:
                part = part.where(F.col("seq") > lo)
            if hi is not None:
                part = part.where(F.col("seq") <= hi)
            part.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))
    cat = Catalogue.from_dir(spark, small_dir)
    from quire.streaming.citations import run_citation_stream
    work = os.path.join(scratch, "work")
    got = run_citation_stream(spark, folder, cat.citations, cat.item_ids, work, files_per_batch=1)
    assert _rows(got) == _rows(cat.current_citations)
    assert spark.read.parquet(os.path.join(work, "progress")).count() >= 3


@pytest.mark.parametrize("arrived", [[], ["citation_adds"], ["citation_deletes"]])
def test_citation_stream_with_empty_logs_equals_replay(spark, small_dir, scratch, arrived):
    cat = Catalogue.from_dir(spark, small_dir)
    logs = {}
    for name in ("citation_adds", "citation_deletes"):
        logs[name] = getattr(cat, name).where(F.lit(name in arrived))
        logs[name].coalesce(1).write.parquet(os.path.join(scratch, "arriving", name))
    from quire.streaming.citations import run_citation_stream
    got = run_citation_stream(spark, os.path.join(scratch, "arriving"), cat.citations, cat.item_ids,
                              os.path.join(scratch, "work"))
    expected = Catalogue.from_dir(spark, small_dir, logs).current_citations
    assert expected.count() > 0 and _rows(got) == _rows(expected)


def test_registered_streams(spark, small_dir):
    con = sql_check.connect(small_dir)
    sql_check.assert_same(streams.stream_reviews(spark, small_dir), con,
                       reviewing.REPLAY_REVIEWS_SQL)
    assert _rows(streams.stream_citation_changes(spark, small_dir)) == \
        _rows(citing.replay_citation_changes(spark, small_dir))


def test_streams_read_tables_stored_as_folders(spark, small_dir, scratch):
    for name in ("entries", "aliases", "institutions", "reviews", "citation_adds",
                 "citation_deletes", "citations"):
        (spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3)
         .write.parquet(f"{scratch}/{name}.parquet"))
    streamed = streams.review_activity_by_day(spark, scratch)
    assert streamed.agg(F.sum(F.col("n_accepted") + F.col("n_rejected"))).first()[0] == \
        spark.read.parquet(f"{small_dir}/reviews.parquet").count()


def test_a_missing_stream_source_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        common.table_stream(spark, scratch, "reviews", T.StructType([T.StructField("seq", T.LongType())]))


def test_an_emptied_version_is_the_newest(spark, scratch):
    one = spark.createDataFrame([(1,)], "id long")
    common.write_epoch(one, f"{scratch}/state", 0)
    common.write_epoch(one.where("id > 1"), f"{scratch}/state", 1)
    assert common.latest_epoch(spark, f"{scratch}/state", one.schema).count() == 0
    assert common.before_epoch(spark, f"{scratch}/state", one.schema, 1).count() == 1
