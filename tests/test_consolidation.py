"""Consolidation: resolution, grouping, numbering and the built items."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import sql_check
from quire import schemas
from quire.operators import consolidate as con
from quire.operators import resolve as res


def _frames(spark, rows_by_table):
    return {name: spark.createDataFrame(rows, schemas.TABLES[name])
            for name, rows in rows_by_table.items()}


# A small catalogue made up for the test: three institutions, seven aliases
# (one without id, one pointing nowhere, one without institution) and sixteen
# lines covering town variants, spelling variants, NULL idno and NULL row ids.
INSTITUTIONS = [
    (1, "North Abbey Library", 10, "Aldmoor", "Borea", 900001, "1234567890123456789012", None),
    (2, 'Musée "Été", Annexe', 20, "Aldmoor", "Astria", 900002, None, "Q1"),
    (3, "Unused Archive", 30, "Corvale", "Borea", 900003, "42", None),
]
ALIASES = [
    (1, "Abbey Lib.", "Aldmoor"), (1, "Abbey Lib.", "Old Aldmoor"), (1, "North Abbey", "Aldmoor"),
    (2, "Musée", "Aldmoor"), (None, "?", "Corvale"), (99, "Lost Hall", "Corvale"),
    (3, None, "Corvale"),
]


def _entry(row_id, repo, town, idno, shelf=None, title=None, url=None, flag=None, coll=None):
    return (row_id, repo, town, idno, shelf, title, url, flag, coll, None, None, None)


ENTRIES = [
    _entry("r01", "Abbey Lib.", "Aldmoor", "7", "MS 7", "Alpha", "http://x.test/7", "False"),
    _entry("r02", "Abbey Lib.", "Aldmoor", "7", "MS 7", "Beta", None, "True", "Old"),
    _entry("r03", "Abbey Lib.", "Old Aldmoor", "7", None, None, "http://x.test/7", "true"),
    _entry("r04", "North Abbey", "Aldmoor", "7", "MS 7", "Alpha", "microfilm", "False"),
    _entry("r05", "North Abbey", "Aldmoor", "7", "ms. 7", "Alpha", "microfilm", "False"),
    _entry("r06", "Musée", "Aldmoor", None, None, "Gamma", "http://x.test/a"),
    _entry(None, "Musée", "Aldmoor", None, None, "Gamma", "http://x.test/b"),
    _entry("r08", "Abbey Lib.", "Aldmoor", "007", "MS 7", "Delta"),
    _entry("r09", "?", "Corvale", "1"), _entry("r10", "?", "Corvale", "1"),
    _entry("r11", "Lost Hall", "Corvale", "1"), _entry("r12", "Lost Hall", "Corvale", "1"),
    _entry("r13", None, "Corvale", "1"), _entry("r14", None, "Corvale", "1"),
    _entry("r15", "abbey lib.", "Aldmoor", "7"), _entry("r16", "abbey lib.", "Aldmoor", "7"),
]


@pytest.fixture(scope="module")
def hand(spark):
    return _frames(spark, {"entries": ENTRIES, "aliases": ALIASES,
                           "institutions": INSTITUTIONS})


def test_hand_worked_items(spark, hand):
    lines = res.resolve_entries(hand["entries"], hand["aliases"], hand["institutions"])
    assert lines.count() == 8
    items = {r["id"]: r for r in con.build_items(lines, hand["institutions"]).collect()}
    assert set(items) == {1, 2, 3}
    one, two, three = items[1], items[2], items[3]
    assert (one["repo_id"], one["idno"], one["entries"]) == ("1", "7", 3)
    assert one["row_ids"] == ["r01", "r02", "r03"]
    assert one["titles"] == [None, "Alpha", "Beta"]
    assert one["shelfmark_hist"] == {"MS 7": 2} and one["best_shelfmark"] == "MS 7"
    assert one["urls"] == {"http://x.test/7": 2} and one["best_url"] == "http://x.test/7"
    assert one["collection"] == "Old" and (one["n_false"], one["n_true"]) == (1, 1)
    assert one["repository"] == "North Abbey Library" and one["city_id"] == 10
    assert two["row_ids"] == ["r04", "r05"] and two["associated_shelfmarks"] == 2
    assert two["best_shelfmark"] is None and two["best_url"] is None
    assert two["urls"] == {"microfilm": 2} and (two["n_false"], two["n_true"]) == (2, 0)
    assert three["idno"] is None and three["row_ids"] == [None, "r06"]
    assert three["shelfmark_hist"] is None and three["entries"] == 1
    assert three["urls"] == {"http://x.test/a": 1, "http://x.test/b": 1}
    assert not any(r["finished"] for r in items.values())


def test_unresolved_reasons(spark, hand):
    out = res.unresolved_entries(hand["entries"], hand["aliases"], hand["institutions"])
    reasons = {r["row_id"]: r["reason"] for r in out.collect()}
    assert reasons == {"r09": "alias without id", "r10": "alias without id",
                       "r11": "unknown institution", "r12": "unknown institution",
                       "r13": "no alias", "r14": "no alias", "r15": "no alias",
                       "r16": "no alias"}


def test_singletons_and_lineage_account_for_every_resolved_line(spark, hand):
    lines = res.resolve_entries(hand["entries"], hand["aliases"], hand["institutions"])
    groups = con.duplicate_groups(lines)
    singles = con.singleton_entries(lines)
    lineage = con.entry_to_item(lines, groups)
    assert [r["row_id"] for r in singles.collect()] == ["r08"]
    assert singles.count() + lineage.count() == lines.count()
    per_id = {r["id"]: r["count"] for r in lineage.groupBy("id").count().collect()}
    assert per_id == {r["id"]: r["n"] for r in groups.collect()}


def test_repeated_alias_repeats_lines(spark, hand):
    aliases = hand["aliases"].unionByName(
        spark.createDataFrame([(1, "North Abbey", "Aldmoor")], schemas.ALIASES))
    lines = res.resolve_entries(hand["entries"], aliases, hand["institutions"])
    assert lines.count() == 10


def test_ids_do_not_depend_on_partitioning(spark, medium_dir):
    cat_lines = res.resolve_entries(*[spark.read.parquet(f"{medium_dir}/{n}.parquet")
                                      for n in ("entries", "aliases", "institutions")],
                                    columns=con.GROUP_KEY)
    a = {tuple(r[:4]): r["id"] for r in con.duplicate_groups(cat_lines).collect()}
    b = {tuple(r[:4]): r["id"] for r in
         con.duplicate_groups(cat_lines.repartition(13)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def _plan_text(df) -> str:
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plan_has_no_python_and_no_expand(spark, small_dir):
    from quire.plans.catalogue import Catalogue
    cat = Catalogue.from_dir(spark, small_dir)
    text = _plan_text(con.build_items(cat.resolved(con.LINE_COLUMNS), cat.institutions,
                                      cat.groups))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "ArrowEvalPython" not in text
    assert "Expand" not in text
    assert "BroadcastHashJoin" in text
    assert "PushedFilters: [IsNotNull(raw_settlement), IsNotNull(raw_repository)]" in text


def test_lines_are_shuffled_once_and_variants_counted(spark):
    rows = [(1, "Lib.", "7", f"r{i}", shelf, "t", url, "False", None) for i, (shelf, url) in enumerate(
        [("b", None), ("a", None), (None, None), ("b", "http://x.test"), ("", "http://x.test"), ("b", None)])]
    rows += [(1, "Lib.", None, "s", None, None, None, None, None)] * 2
    lines = spark.createDataFrame(rows, "repo_id long, raw_repository string, idno string, row_id string, "
                                        "shelfmark string, title string, digitisation string, "
                                        "to_check string, collection string")
    groups = con.consolidate_groups(lines)
    assert _plan_text(groups).split("\n\n")[0].count("Exchange") == 1
    seven, none = groups.orderBy(F.col("idno").asc_nulls_last()).collect()
    assert list(seven.shelfmark_hist.items()) == [("", 1), ("a", 1), ("b", 3)]
    assert (seven.associated_shelfmarks, seven.best_shelfmark) == (3, None)
    assert (seven.urls, seven.best_url) == ({"http://x.test": 2}, "http://x.test")
    assert (none.n, none.shelfmark_hist, none.urls, none.associated_shelfmarks) == (2, None, None, 0)
