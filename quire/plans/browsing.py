"""Jobs behind the review screens: scopes, pages, facets, progress and queues.

All of them read the working items (the built items after the review log).
Scope parameters follow the review screen: ``id`` and ``city_id`` 0 mean no
filter, and only ``unfinished`` 1 drops approved items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import browse as br
from quire.plans.catalogue import Catalogue
from quire.plans.reviewing import REPLAYED_ITEMS_CTE
from quire.schemas import ITEM_COLUMNS

# The item a single-item lookup shows unless told otherwise: item 1, the
# manuscript with the most catalogue lines.
DEFAULT_ITEM = 1

_ORDER = "country ASC NULLS LAST, city ASC NULLS LAST, id"

ITEM_BY_ID_SQL = f"WITH {REPLAYED_ITEMS_CTE} SELECT * FROM replayed WHERE id = {DEFAULT_ITEM}"

ITEMS_IN_CITY_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT * FROM replayed
WHERE city_id = (SELECT city_id FROM replayed WHERE id = {DEFAULT_ITEM})
"""

UNAPPROVED_ITEMS_SQL = f"WITH {REPLAYED_ITEMS_CTE} SELECT * FROM replayed WHERE NOT finished"

APPROVED_ITEMS_SQL = f"WITH {REPLAYED_ITEMS_CTE} SELECT * FROM replayed WHERE finished"

SCOPE_ITEMS_SQL = f"WITH {REPLAYED_ITEMS_CTE} SELECT * FROM replayed"

SCOPE_COUNT_SQL = f"WITH {REPLAYED_ITEMS_CTE} SELECT count(*) AS total_to_do FROM replayed"

REVIEW_PROGRESS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE finished) AS total_finished FROM replayed
"""

BROWSE_ORDER_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT id, country, city, row_number() OVER (ORDER BY {_ORDER}) AS position FROM replayed
"""

PAGE_ITEMS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS position FROM replayed
ORDER BY {_ORDER} LIMIT 1
"""

PAGE_BOUNDS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT CAST(1 AS BIGINT) AS page, CAST(NULL AS BIGINT) AS prev_page,
       CASE WHEN 1 < count(*) THEN CAST(2 AS BIGINT) END AS next_page,
       count(*) AS total_to_do
FROM replayed
"""

# City facet positions are free among equal countries, so only the facet
# rows and each country's block of positions are stated here.
CITY_FACET_SQL = f"""
WITH {REPLAYED_ITEMS_CTE},
facet AS (SELECT city_id, min(city) AS name, min(country) AS country, count(*) AS n
          FROM replayed GROUP BY city_id)
SELECT city_id, name, country, n,
       row_number() OVER (ORDER BY country ASC NULLS LAST, city_id ASC NULLS LAST) AS position
FROM facet
"""

QUEUE_POSITIONS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE},
todo AS (SELECT id, row_number() OVER (ORDER BY {_ORDER}) AS page_unfinished,
                CASE WHEN city_id IS NOT NULL THEN
                  row_number() OVER (PARTITION BY city_id ORDER BY {_ORDER}) END
                  AS page_city_unfinished
         FROM replayed WHERE NOT finished),
every AS (SELECT id, row_number() OVER (ORDER BY {_ORDER}) AS page_all,
                 CASE WHEN city_id IS NOT NULL THEN
                   row_number() OVER (PARTITION BY city_id ORDER BY {_ORDER}) END AS page_city
          FROM replayed)
SELECT e.id, e.page_all, e.page_city, t.page_unfinished, t.page_city_unfinished
FROM every e LEFT JOIN todo t ON e.id = t.id
"""

CITY_QUEUE_HEADS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE},
todo AS (SELECT city_id, id, row_number() OVER (PARTITION BY city_id ORDER BY {_ORDER}) AS rk,
                count(*) OVER (PARTITION BY city_id) AS remaining
         FROM replayed WHERE NOT finished AND city_id IS NOT NULL)
SELECT city_id, id, remaining FROM todo WHERE rk = 1
"""

PROGRESS_BY_CITY_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT r.city_id, count(*) AS n_items, count(*) FILTER (WHERE r.finished) AS n_finished,
       coalesce(sum((SELECT count(*) FROM citations c WHERE c.data_id = r.id)), 0) AS n_refs
FROM replayed r GROUP BY r.city_id
"""


def _placed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalogue.from_dir(spark, data_dir).placed_items


def item_by_id(spark: SparkSession, data_dir: str, id: int = DEFAULT_ITEM) -> DataFrame:
    """The item with that id, all columns; no rows if there is none."""
    cat = Catalogue.from_dir(spark, data_dir)
    return cat.items_among(br.item_by_id(cat.item_ids, id))


def items_in_city(spark: SparkSession, data_dir: str, city_id: int | None = None) -> DataFrame:
    """Every item held in the city with that id (by default the city of item 1)."""
    cat = Catalogue.from_dir(spark, data_dir)
    if city_id is None:
        city = cat.placed_items.where(F.col("id") == DEFAULT_ITEM).select("city_id").scalar()
        return cat.items_among(cat.placed_items.where(F.col("city_id") == city))
    return cat.items_among(br.items_in_city(cat.placed_items, city_id))


def unapproved_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review queue: every item not yet approved."""
    return br.unapproved_items(Catalogue.from_dir(spark, data_dir).items)


def approved_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every approved item."""
    return br.approved_items(Catalogue.from_dir(spark, data_dir).items)


def scope_items(spark: SparkSession, data_dir: str, id: int = 0, city_id: int = 0,
                unfinished: int = 0) -> DataFrame:
    """The items of a browse scope."""
    cat = Catalogue.from_dir(spark, data_dir)
    if id == 0 and city_id == 0:
        return br.scope_items(cat.items, unfinished=unfinished)
    return cat.items_among(br.scope_items(cat.placed_items, id, city_id, unfinished))


def scope_count(spark: SparkSession, data_dir: str, id: int = 0, city_id: int = 0,
                unfinished: int = 0) -> DataFrame:
    """The size of a browse scope."""
    return br.scope_count(_placed(spark, data_dir), id, city_id, unfinished)


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """All items and approved items, whatever the scope."""
    return br.review_progress(_placed(spark, data_dir))


def city_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city filter list with item counts, ordered by country."""
    return br.city_facet(_placed(spark, data_dir))


def browse_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's rank in the browse order."""
    return br.browse_positions(_placed(spark, data_dir))


def page_items(spark: SparkSession, data_dir: str, id: int = 0, city_id: int = 0,
               unfinished: int = 0, page: int = 1, size: int = 1) -> DataFrame:
    """One page of a browse scope, with each item's rank."""
    return page_of(Catalogue.from_dir(spark, data_dir), id, city_id, unfinished, page, size)


def page_of(cat: Catalogue, id: int, city_id: int, unfinished: int, page: int,
            size: int) -> DataFrame:
    """The items of a page with their rank; all others are ranked but not built."""
    on_page = br.page_positions(cat.placed_items, id, city_id, unfinished, page, size)
    return cat.items_among(on_page).join(on_page, "id").select(*ITEM_COLUMNS, "position")


def page_bounds(spark: SparkSession, data_dir: str, id: int = 0, city_id: int = 0,
                unfinished: int = 0, page: int = 1, size: int = 1) -> DataFrame:
    """Previous and next page numbers and the scope size."""
    return br.page_bounds(_placed(spark, data_dir), id, city_id, unfinished, page, size)


def queue_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's page number at page size 1 in the standard scopes."""
    return br.queue_positions(_placed(spark, data_dir))


def city_queue_heads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: the first unapproved item in browse order and how many remain."""
    return br.city_queue_heads(_placed(spark, data_dir))


def progress_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: items, approved items and citations."""
    cat = Catalogue.from_dir(spark, data_dir)
    return br.progress_by_city(cat.placed_items, cat.citations)
