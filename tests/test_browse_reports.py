"""Browsing, display reports and data-quality audits."""

from __future__ import annotations

import pytest

import sql_check
from quire.operators import browse as br
from quire.plans import auditing, browsing, reporting
from quire.plans.catalogue import Catalogue

BROWSING = ["item_by_id", "items_in_city", "unapproved_items", "approved_items", "scope_items",
            "scope_count", "review_progress", "city_facet", "browse_order", "page_items",
            "page_bounds", "queue_positions", "city_queue_heads", "progress_by_city"]
REPORTING = ["browse_page", "item_cards", "item_evidence", "city_labels", "status_labels",
             "item_contents", "item_citation_page"]
AUDITING = ["alias_usage", "alias_conflicts", "spelling_split_items", "institution_summary",
            "check_flag_texts", "duplicate_lines", "reused_row_ids", "collection_conflicts"]


@pytest.mark.parametrize("module,name", [(browsing, n) for n in BROWSING]
                         + [(reporting, n) for n in REPORTING]
                         + [(auditing, n) for n in AUDITING])
def test_against_sql(spark, small_dir, module, name):
    sql = getattr(module, f"{name.upper()}_SQL")
    sql_check.assert_same(getattr(module, name)(spark, small_dir), sql_check.connect(small_dir), sql)


@pytest.mark.parametrize("name", ["city_facet", "queue_positions", "item_cards", "browse_page",
                                  "status_labels", "alias_usage", "institution_summary"])
def test_against_sql_on_odd_rows(spark, odd_dir, name):
    module = next(m for m in (browsing, reporting, auditing) if hasattr(m, f"{name.upper()}_SQL"))
    sql = getattr(module, f"{name.upper()}_SQL")
    sql_check.assert_same(getattr(module, name)(spark, odd_dir), sql_check.connect(odd_dir), sql)


def test_hand_worked_browsing(spark):
    from quire import schemas
    from quire.operators import consolidate as con
    from quire.operators import resolve as res
    from test_consolidation import ALIASES, ENTRIES, INSTITUTIONS
    inst = spark.createDataFrame(INSTITUTIONS, schemas.INSTITUTIONS)
    lines = res.resolve_entries(spark.createDataFrame(ENTRIES, schemas.ENTRIES),
                                spark.createDataFrame(ALIASES, schemas.ALIASES), inst)
    built = con.build_items(lines, inst).cache()
    order = [r["id"] for r in br.browse_positions(built).orderBy("position").collect()]
    assert order == [3, 1, 2]
    assert br.page_bounds(built, page=3).first()["next_page"] is None
    assert br.page_items(built, page=4).count() == 0
    facet = [tuple(r) for r in br.city_facet(built).orderBy("position").collect()]
    assert facet == [(20, "Aldmoor", "Astria", 1, 1), (10, "Aldmoor", "Borea", 2, 2)]
    assert [r["id"] for r in br.scope_items(built, id=3, city_id=10).collect()] == [3]
    labels = {r["city_id"]: r["label"] for r in br.city_labels(br.city_facet(built)).collect()}
    assert labels == {20: "Astria | Aldmoor (1)", 10: "Borea | Aldmoor (2)"}


@pytest.fixture(scope="module")
def items(spark, small_dir):
    return Catalogue.from_dir(spark, small_dir).items.cache()


@pytest.mark.parametrize("scope", [dict(), dict(unfinished=1), dict(city_id=-1)])
def test_pages_cover_the_scope_once(spark, items, scope):
    city = items.where("id = 1").first()["city_id"]
    if scope.get("city_id") == -1:
        scope = dict(city_id=city)
    total = br.scope_count(items, **scope).first()["total_to_do"]
    size = 60
    seen = []
    page = 1
    while True:
        rows = br.page_items(items, page=page, size=size, **scope).orderBy("position").collect()
        if not rows:
            break
        assert [r["position"] for r in rows] == list(range((page - 1) * size + 1,
                                                           (page - 1) * size + 1 + len(rows)))
        seen += [r["id"] for r in rows]
        bounds = br.page_bounds(items, page=page, size=size, **scope).first()
        assert bounds["prev_page"] == (page - 1 if page > 1 else None)
        assert bounds["next_page"] == (page + 1 if page * size < total else None)
        page += 1
    assert len(seen) == len(set(seen)) == total


def test_a_page_is_a_slice_of_the_browse_order(spark, items):
    order = [r["id"] for r in br.browse_positions(items).orderBy("position").collect()]
    page = [r["id"] for r in br.page_items(items, page=40, size=2).orderBy("position").collect()]
    assert page == order[78:80]


def test_queue_positions_fetch_the_item(spark, items):
    positions = {r["id"]: r for r in br.queue_positions(items).collect()}
    for item_id in (1, 5, 17):
        page = positions[item_id]["page_all"]
        assert br.page_items(items, page=page).first()["id"] == item_id


def test_id_wins_over_city_and_bad_pages_fail(spark, items):
    other_city = items.where("id = 2").first()["city_id"]
    assert [r["id"] for r in br.scope_items(items, id=1, city_id=other_city).collect()] == [1]
    assert br.page_items(items, id=999999).count() == 0
    with pytest.raises(ValueError):
        br.page_items(items, page=0)
