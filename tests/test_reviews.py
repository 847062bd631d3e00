"""Review submissions: validation, normalisation and replay."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import sql_check
from quire import schemas
from quire.functions.text import parse_boolean
from quire.operators import consolidate as con
from quire.operators import resolve as res
from quire.operators import reviews as rev
from quire.plans import reviewing as plan
from quire.plans.catalogue import Catalogue
from test_consolidation import ALIASES, ENTRIES, INSTITUTIONS

T0 = dt.datetime(2024, 1, 1)
FIELDS = schemas.EDITABLE_FIELDS


def _review(seq, item, op, shelf=None, coll=None, url=None, second=None, old=None, ark=None,
            entry=None, late=None):
    return (seq, T0, item, op, shelf, coll, url, second, old, ark, entry, late)


@pytest.fixture(scope="module")
def built(spark):
    entries = spark.createDataFrame(ENTRIES, schemas.ENTRIES)
    aliases = spark.createDataFrame(ALIASES, schemas.ALIASES)
    inst = spark.createDataFrame(INSTITUTIONS, schemas.INSTITUTIONS)
    lines = res.resolve_entries(entries, aliases, inst)
    return con.build_items(lines, inst).cache()


def _replay(spark, built, rows):
    reviews = spark.createDataFrame(rows, schemas.REVIEWS)
    judged = rev.judge_reviews(reviews, built.select("id"))
    return {r["id"]: r for r in rev.replay_reviews(built, judged).collect()}, judged


def test_hand_worked_sequence(spark, built):
    # Form submissions made up for the test, in arrival order.
    rows = [
        _review(1, 1, "approve", "MS VII", "None", "", "", "", "", "", "True"),
        _review(2, 1, "unapprove"),
        _review(3, 2, "approve", "X", late="maybe"),
        _review(4, 404, "approve", "Y"),
        _review(5, 3, "approve", "None", "None", "None", "None", "None", "None", "None", "None"),
    ]
    items, judged = _replay(spark, built, rows)
    reasons = {r["seq"]: r["reason"] for r in judged.collect()}
    assert reasons == {1: None, 2: None, 3: "bad boolean", 4: "unknown item", 5: None}
    one = items[1]
    assert one["finished"] is False and one["best_shelfmark"] == "MS VII"
    assert one["collection"] is None and one["best_url"] is None
    assert one["belatedly_compiled"] is True
    assert items[2]["finished"] is False and items[2]["best_shelfmark"] is None
    three = items[3]
    assert three["finished"] is True and three["best_shelfmark"] is None
    assert three["urls"] == {"http://x.test/a": 1, "http://x.test/b": 1}


def test_untouched_worksheet_approval_keeps_values(spark, built):
    sheet = rev.edit_worksheet(built).where("id = 2").first()
    row = _review(10, 2, "approve", *[sheet[c] for c in FIELDS])
    items, judged = _replay(spark, built, [row])
    assert judged.first()["reason"] is None
    assert items[2]["finished"] is True
    before = built.where("id = 2").first()
    for c in FIELDS:
        assert items[2][c] == before[c]


def test_replay_equals_one_at_a_time(spark, built):
    # Submissions made up for the test, out of seq order on purpose.
    rows = [
        _review(7, 1, "approve", "A", late="yes"), _review(3, 1, "approve", "B"),
        _review(9, 1, "unapprove"), _review(8, 2, "approve", ""),
        _review(2, 2, "approve", "C", "col"), _review(5, 2, "unapprove"),
        _review(6, 3, "approve", "D", late=" 0 "), _review(11, 3, "approve", "E", late="nope"),
        _review(12, 3, "unapprove"), _review(13, 3, "approve", "F", url="http://z"),
        _review(14, 0, "approve", "G"), _review(15, 1, "delete"),
    ]
    items, judged = _replay(spark, built, rows)
    state = {r["id"]: r.asDict() for r in built.collect()}
    ok = {r["seq"]: r for r in judged.collect() if r["reason"] is None}
    normalized = {r["seq"]: r.asDict() for r in
                  rev.normalize_review_fields(spark.createDataFrame(rows, schemas.REVIEWS))
                  .collect()}
    for seq in sorted(ok):
        r = ok[seq]
        if r["op"] == "approve":
            for c in FIELDS:
                state[r["id"]][c] = normalized[seq][c]
            state[r["id"]]["finished"] = True
        else:
            state[r["id"]]["finished"] = False
    for item_id, expected in state.items():
        got = items[item_id].asDict()
        assert {c: got[c] for c in FIELDS + ["finished"]} == \
            {c: expected[c] for c in FIELDS + ["finished"]}


def test_boolean_words(spark):
    texts = ["True", "true", " TRUE ", "t", "Yes", "y", "1", "False", "f", "NO", "n", "0",
             "", "None", None, "maybe", "none", "10"]
    df = spark.createDataFrame([(t,) for t in texts], "b string")
    got = [r[0] for r in df.select(parse_boolean("b")).collect()]
    assert got == [True] * 7 + [False] * 5 + [None] * 6


@pytest.mark.parametrize("name", ["normalize_review_fields", "validate_reviews", "apply_reviews",
                                  "undo_approvals", "replay_reviews", "superseded_reviews",
                                  "review_diff", "edit_worksheet"])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    sql = getattr(plan, f"{name.upper()}_SQL")
    sql_check.assert_same(getattr(plan, name)(spark, data_dir), sql_check.connect(data_dir), sql)


def test_replay_writes_beside_and_quarantines(spark, small_dir, scratch):
    items = plan.replay_reviews(spark, small_dir, store_root=scratch)
    rejected = spark.read.parquet(f"{scratch}/*/rejected_reviews")
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.count() > 0
    again = plan.replay_reviews(spark, small_dir, store_root=scratch)
    assert sql_check.spark_rows(items.orderBy("id")) == sql_check.spark_rows(again.orderBy("id"))


def test_reviews_meet_the_numbered_groups_not_the_built_items(spark, small_dir):
    """The last join of the items' plan is with their places: the reviews came in before."""
    cat = Catalogue.from_dir(spark, small_dir)
    for changes in (rev.latest_changes(cat.judged_reviews), rev.undoing_changes(cat.judged_reviews)):
        plan = cat.changed_items(changes)._jdf.queryExecution().optimizedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join " in line]
        assert "Inner" in joins[0] and "repo_id" in joins[0]
        assert any("LeftOuter" in line and "(id#" in line for line in joins[1:])


def test_undoing_changes_equal_undoing_after_approving(spark, small_dir):
    cat = Catalogue.from_dir(spark, small_dir)
    want = rev.undo_approvals(rev.apply_reviews(cat.built_items, cat.judged_reviews), cat.reviews)
    got = cat.changed_items(rev.undoing_changes(cat.judged_reviews))
    columns = ["id", "finished", *schemas.EDITABLE_FIELDS]
    assert sorted(map(str, got.select(columns).collect())) == sorted(
        map(str, want.select(columns).collect()))


def test_a_batch_moves_only_the_items_it_names(spark):
    ids = [None, -65, -64, -1, 0, 1, 62, 63, 64, 65, 127, 128, 2 ** 40, 2 ** 40 + 63]
    items = spark.createDataFrame([(i, "x") for i in ids + [63]], "id long, city string")
    named = spark.createDataFrame([(i,) for i in (-65, -1, 63, 63, 64, 2 ** 40, 500)], "id long")
    found, others = ([r.id for r in part.collect()] for part in rev.split_by_ids(items, named))
    assert sorted(found) == [-65, -1, 63, 63, 64, 2 ** 40]
    assert set(others) == set(ids) - set(found) and len(others) == 9


def test_a_batch_gives_the_same_items_as_the_replay(spark, built):
    rows = [_review(1, 1, "approve", "MS VII"), _review(2, 1, "unapprove"), _review(3, 404, "approve", "Y")]
    judged = rev.judge_reviews(spark.createDataFrame(rows, schemas.REVIEWS), built.select("id"))
    replayed, batch = (sorted(map(str, f(built, judged).collect())) for f in (rev.replay_reviews, rev.replay_batch))
    assert replayed == batch and len(batch) == built.count()
