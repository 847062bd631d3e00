"""Citations: validation, adds, deletes, the interleaved replay and integrity checks."""

from __future__ import annotations

import datetime as dt
import random

import pytest

import sql_check
from quire import schemas
from quire.operators import citations as cit
from quire.plans import citing as plan

T0 = dt.datetime(2024, 1, 1)


def _adds(spark, rows):
    return spark.createDataFrame([(s, T0, d, src, ident, link) for s, d, src, ident, link in rows],
                                 schemas.CITATION_ADDS)


def _deletes(spark, rows):
    return spark.createDataFrame([(s, T0, i) for s, i in rows], schemas.CITATION_DELETES)


def _ids(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id long")


def _replay(spark, stored, adds, deletes, items):
    judged = cit.judge_adds(_adds(spark, adds), _ids(spark, items))
    citations = spark.createDataFrame(stored, schemas.CITATIONS)
    out = cit.replay_citation_changes(citations, judged, _deletes(spark, deletes))
    return sorted(tuple(r) for r in out.collect())


def brute_force(stored, adds, deletes, items):
    """Apply every submission one at a time, in seq order."""
    table = {row[0]: row for row in stored}
    events = sorted([(a[0], "add", a) for a in adds] + [(d[0], "del", d) for d in deletes])
    for _, kind, ev in events:
        if kind == "del":
            table.pop(ev[1], None)
            continue
        _, data_id, source, ident, link = ev
        if data_id not in items or source in (None, "") or link in (None, ""):
            continue
        blank = (lambda v: None if v in (None, "", "None") else v)
        new_id = (max(table) if table else 0) + 1
        table[new_id] = (new_id, data_id, blank(source), blank(ident), blank(link))
    return sorted(table.values())


def test_hand_worked_sequence(spark):
    # Citations made up for the test.
    adds = [(1, 1, "Census", "Q1", "http://c/1"), (2, 404, "Census", None, "http://c/2"),
            (3, 1, "Census", "None", "http://c/3"), (4, 2, "Union", "", "http://c/4"),
            (6, 3, "Union", None, "http://c/6"), (8, 3, "Union", None, "http://c/8")]
    deletes = [(5, 3), (7, 1)]
    got = _replay(spark, [], adds, deletes, {1, 2, 3})
    assert [r[0] for r in got] == [2, 3, 4]
    assert got == brute_force([], adds, deletes, {1, 2, 3})
    assert dict((r[0], r[4]) for r in got) == {2: "http://c/3", 3: "http://c/6", 4: "http://c/8"}


@pytest.mark.parametrize("seed,n_stored,delete_share", [
    (0, 10, 0.45), (1, 15, 0.45), (2, 0, 0.45), (3, 120, 0.2), (4, 200, 0.1), (5, 60, 0.6),
    (6, 150, 0.3), (7, 5, 0.7)])
def test_random_logs_match_one_at_a_time(spark, seed, n_stored, delete_share):
    rnd = random.Random(seed)
    # A stored table and a change log made up for the test.
    stored = [(i, rnd.choice([None, 1, 2, 3, 9]), "S", None, "http://s")
              for i in sorted(rnd.sample(range(1, 3 * n_stored + 2), n_stored))]
    seqs = rnd.sample(range(1, 10_000), 90)
    adds, deletes = [], []
    top = max([r[0] for r in stored], default=0)
    for s in seqs:
        if rnd.random() >= delete_share:
            adds.append((s, rnd.choice([1, 2, 3, 404]), rnd.choice(["S", "S", "", None, "None"]),
                         rnd.choice([None, "None", "x"]), rnd.choice(["http://a", "http://b",
                                                                      "", None])))
        else:
            deletes.append((s, rnd.randint(max(1, top - 40), top + 40)))
    assert _replay(spark, stored, adds, deletes, {1, 2, 3}) == \
        brute_force(stored, adds, deletes, {1, 2, 3})


@pytest.mark.parametrize("together", [5, 1000])
def test_ranges_of_the_log_add_up_and_tell_what_deletes_removed(spark, together):
    rnd = random.Random(together)
    # A stored table and a change log made up for the test; data_id tells the citations apart.
    table = {i: 100 + i for i in (2, 3, 5, 8, 13, 21, 22, 23)}
    stored = [(i, item, "S", None, "http://s") for i, item in table.items()]
    adds, deletes, removed = [], [], []
    for seq in range(30):
        if rnd.random() < 0.5:
            adds.append((seq, 1000 + seq, "S", None, "http://s", None))
            table[max(table, default=0) + 1] = 1000 + seq
        else:
            target = rnd.randint(1, max(table, default=0) + 1)
            deletes.append((seq, target))
            if target in table:
                removed.append((seq, target, table.pop(target)))
    judged = spark.createDataFrame(adds, "seq long, data_id long, source string, "
                                         "identifier string, permalink string, reason string")
    left, gone = cit.replay_changes(spark.createDataFrame(stored, schemas.CITATIONS), judged,
                                    _deletes(spark, deletes), together)
    assert {r["id"]: r["data_id"] for r in left.collect()} == table
    assert sorted(map(tuple, gone.collect())) == removed


def test_logs_match_one_at_a_time_on_tables(spark, odd_dir):
    cat_dir = odd_dir
    from quire.plans.catalogue import Catalogue
    cat = Catalogue.from_dir(spark, cat_dir)
    items = {r["id"] for r in cat.item_ids.collect()}
    stored = [tuple(r) for r in cat.citations.collect()]
    adds = [(r["seq"], r["data_id"], r["source"], r["identifier"], r["permalink"])
            for r in cat.citation_adds.collect()]
    deletes = [(r["seq"], r["id"]) for r in cat.citation_deletes.collect()]
    got = sorted(tuple(r) for r in cat.current_citations.collect())
    assert got == brute_force(stored, adds, deletes, items)


@pytest.mark.parametrize("name", ["validate_citation_adds", "add_citations", "delete_citations",
                                  "next_citation_id", "citation_key_violations",
                                  "orphan_citations", "duplicate_citations", "item_citations",
                                  "citation_count", "items_with_citation_counts"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql = getattr(plan, f"{name.upper()}_SQL")
    sql_check.assert_same(getattr(plan, name)(spark, data_dir), sql_check.connect(data_dir), sql)


def test_next_id_of_empty_table(spark):
    empty = spark.createDataFrame([], schemas.CITATIONS)
    assert cit.next_citation_id(empty).first()["next_id"] == 1


def test_key_violations_report_null_and_repeats(spark):
    # Keys made up for the test: a repeated item id, a NULL item id, a repeated citation id.
    items = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id long")
    cites = spark.createDataFrame([(5, 1, None, None, None), (5, 2, None, None, None)],
                                  schemas.CITATIONS)
    rows = sorted((tuple(r) for r in cit.citation_key_violations(items, cites).collect()),
                  key=repr)
    assert rows == sorted([("citations", 5, 2), ("items", 2, 2), ("items", None, 1)], key=repr)


def test_replay_keeps_ids_that_a_double_cannot_hold(spark):
    big = 2**53 + 1
    stored = spark.createDataFrame([(5, 1, "a", None, None), (big, 1, "b", None, None)],
                                   schemas.CITATIONS)
    adds = spark.createDataFrame([(1, 1, "c", None, "http://x", None)],
                                 "seq long, data_id long, source string, identifier string, "
                                 "permalink string, reason string")
    deletes = spark.createDataFrame([(2, 5)], "seq long, id long")
    left = {r["id"] for r in cit.replay_citation_changes(stored, adds, deletes).collect()}
    assert left == {big, big + 1}
