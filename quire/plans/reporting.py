"""Jobs that derive display tables from the working items: cards, evidence, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import browse as br
from quire.operators import reports as rep
from quire.plans.browsing import DEFAULT_ITEM, page_of
from quire.plans.catalogue import Catalogue
from quire.plans.reviewing import REPLAYED_ITEMS_CTE

_CARD = ("r.id, r.finished, r.repository, r.city, r.city_id, r.country, r.titles, "
         "r.associated_shelfmarks, r.entries, r.best_shelfmark, r.old_shelfmarks, r.best_url, "
         "r.secondary_digitization, r.belatedly_compiled, r.idno, r.collection, r.ark, "
         "r.catalogue_entry")


def _pairs(m: str) -> str:
    return (f"coalesce(list_transform(map_entries({m}), "
            f"lambda e: {{'name': e.key, 'count': e.value}}), [])")


_REFS = "(SELECT count(*) FROM citations c WHERE c.data_id = r.id)"

ITEM_CARDS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT {_CARD}, {_pairs('r.shelfmark_hist')} AS shelfmark_list, {_pairs('r.urls')} AS url_list,
       {_REFS} AS n_refs
FROM replayed r
"""

ITEM_EVIDENCE_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT id, 'Idno' AS type, idno AS value, CAST(NULL AS BIGINT) AS count FROM replayed
UNION ALL
SELECT id, 'Shelfmark', e.key, e.value FROM (
  SELECT id, unnest(map_entries(shelfmark_hist)) AS e FROM replayed)
UNION ALL
SELECT id, 'URL', e.key, e.value FROM (SELECT id, unnest(map_entries(urls)) AS e FROM replayed)
"""

CITY_LABELS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE},
facet AS (SELECT city_id, min(city) AS name, min(country) AS country, count(*) AS n
          FROM replayed GROUP BY city_id)
SELECT city_id, name,
       coalesce(country, 'None') || ' | ' || coalesce(name, 'None') || ' (' || n || ')' AS label
FROM facet
"""

STATUS_LABELS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT r.id, CASE WHEN r.finished THEN 'Approved' ELSE 'Unapproved' END AS status,
       CASE WHEN r.best_shelfmark IS NULL OR r.best_shelfmark = '' THEN 'No shelfmark'
            ELSE r.best_shelfmark END AS shelfmark_label,
       CASE WHEN {_REFS} > 0 THEN {_REFS} || ' References' ELSE 'No References' END
         AS refs_label,
       coalesce(r.repository, 'None') || ' (' || r.entries || ' entries)' AS about_label
FROM replayed r
"""

ITEM_CONTENTS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT id, unnest(titles) AS title FROM replayed
"""

ITEM_CITATION_PAGE_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT c.id AS citation_id, c.source, c.identifier, c.permalink, r.repository,
       r.best_shelfmark, r.finished,
       (SELECT count(*) FROM citations x WHERE x.data_id = {DEFAULT_ITEM}) AS n_refs
FROM citations c JOIN replayed r ON c.data_id = r.id
WHERE c.data_id = {DEFAULT_ITEM}
"""

BROWSE_PAGE_SQL = f"""
WITH {REPLAYED_ITEMS_CTE},
ranked AS (SELECT *, row_number() OVER (ORDER BY country ASC NULLS LAST, city ASC NULLS LAST,
                                          id) AS position FROM replayed)
SELECT {_CARD}, {_pairs('r.shelfmark_hist')} AS shelfmark_list, {_pairs('r.urls')} AS url_list,
       {_REFS} AS n_refs, r.position,
       (SELECT count(*) FROM replayed) AS total_rows,
       (SELECT count(*) FROM replayed WHERE finished) AS total_finished,
       (SELECT count(*) FROM replayed) AS total_to_do,
       CAST(NULL AS BIGINT) AS prev_page,
       CASE WHEN 1 < (SELECT count(*) FROM replayed) THEN CAST(2 AS BIGINT) END AS next_page,
       CAST(NULL AS VARCHAR) AS city_label
FROM ranked r WHERE r.position = 1
"""


def browse_page(spark: SparkSession, data_dir: str, id: int = 0, city_id: int = 0,
                unfinished: int = 0, page: int = 1, size: int = 1) -> DataFrame:
    """One review screen: cards of the page with progress, scope size and neighbours."""
    cat = Catalogue.from_dir(spark, data_dir)
    rows = page_of(cat, id, city_id, unfinished, page, size)
    return br.browse_page(rows, cat.placed_items, cat.citations, id, city_id, unfinished, page, size)


def item_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display cards of all items, with variant lists and citation counts."""
    cat = Catalogue.from_dir(spark, data_dir)
    return br.item_cards(cat.items, cat.citations)


def item_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's evidence rows: its idno, then each shelfmark and URL variant."""
    return rep.item_evidence(Catalogue.from_dir(spark, data_dir).items)


def city_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selector label of every city in the filter list."""
    return br.city_labels(br.city_facet(Catalogue.from_dir(spark, data_dir).placed_items))


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approval, shelfmark and references badges of every card."""
    cat = Catalogue.from_dir(spark, data_dir)
    return rep.status_labels(cat.items, cat.citations)


def item_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contained work title of every item."""
    return rep.item_contents(Catalogue.from_dir(spark, data_dir).items)


def item_citation_page(spark: SparkSession, data_dir: str, id: int = DEFAULT_ITEM
                       ) -> DataFrame:
    """The citation screen of one item."""
    cat = Catalogue.from_dir(spark, data_dir)
    item = cat.items_among(cat.item_ids.where(F.col("id") == id))
    return rep.item_citation_page(item, cat.citations, id)
