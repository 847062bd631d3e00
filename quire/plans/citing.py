"""Jobs over the citations: validation, adds, deletes, replay of the log, integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import citations as cit
from quire.plans.catalogue import Catalogue
from quire.plans.consolidation import GROUPS_CTE
from quire.plans.reviewing import REPLAYED_ITEMS_CTE
from quire.plans.store import CatalogueStore
from quire.session import work_path

# The item whose citations the single-item reports show unless told otherwise:
# item 1, the manuscript with the most catalogue lines.
DEFAULT_ITEM = 1

_BLANK = "CASE WHEN {c} IS NULL OR {c} IN ('', 'None') THEN NULL ELSE {c} END"

_JUDGED_ADDS_CTE = f"""
{GROUPS_CTE},
judged_adds AS (
  SELECT a.*,
    CASE WHEN g.id IS NULL THEN 'unknown item'
         WHEN a.source IS NULL OR a.source = '' THEN 'missing source'
         WHEN a.permalink IS NULL OR a.permalink = '' THEN 'missing permalink' END AS reason
  FROM citation_adds a LEFT JOIN groups g ON a.data_id = g.id)
"""

VALIDATE_CITATION_ADDS_SQL = f"WITH {_JUDGED_ADDS_CTE} SELECT seq, data_id, reason FROM judged_adds"

ADD_CITATIONS_SQL = f"""
WITH {_JUDGED_ADDS_CTE}
SELECT id, data_id, source, identifier, permalink FROM citations
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM citations) + row_number() OVER (ORDER BY seq) AS id,
       data_id, {_BLANK.format(c="source")} AS source, {_BLANK.format(c="identifier")} AS identifier,
       {_BLANK.format(c="permalink")} AS permalink
FROM judged_adds WHERE reason IS NULL
"""

DELETE_CITATIONS_SQL = """
SELECT c.id, c.data_id, c.source, c.identifier, c.permalink FROM citations c
WHERE NOT EXISTS (SELECT 1 FROM citation_deletes d WHERE d.id = c.id)
"""

NEXT_CITATION_ID_SQL = "SELECT coalesce(max(id), 0) + 1 AS next_id FROM citations"

CITATION_KEY_VIOLATIONS_SQL = f"""
WITH {GROUPS_CTE}
SELECT 'items' AS table_name, id, count(*) AS n FROM groups GROUP BY id
HAVING count(*) > 1 OR id IS NULL
UNION ALL
SELECT 'citations' AS table_name, id, count(*) AS n FROM citations GROUP BY id
HAVING count(*) > 1 OR id IS NULL
"""

ORPHAN_CITATIONS_SQL = f"""
WITH {GROUPS_CTE}
SELECT c.* FROM citations c
WHERE c.data_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM groups g WHERE g.id = c.data_id)
"""

DUPLICATE_CITATIONS_SQL = """
SELECT data_id, source, identifier, permalink, count(*) AS n, list(id ORDER BY id) AS ids
FROM citations GROUP BY data_id, source, identifier, permalink HAVING count(*) > 1
"""

ITEM_CITATIONS_SQL = f"SELECT * FROM citations WHERE data_id = {DEFAULT_ITEM}"

CITATION_COUNT_SQL = f"SELECT count(*) AS n FROM citations WHERE data_id = {DEFAULT_ITEM}"

ITEMS_WITH_CITATION_COUNTS_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT r.id, (SELECT count(*) FROM citations c WHERE c.data_id = r.id) AS n_refs FROM replayed r
"""

def validate_citation_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every add-citation submission with the reason it is rejected (NULL when accepted)."""
    return cit.validate_citation_adds(Catalogue.from_dir(spark, data_dir).judged_adds)


def _publish_citations(cat: Catalogue, citations: DataFrame, label: str,
                       store_root: str | None, quarantine: bool = True) -> DataFrame:
    """Write the new citations beside the old ones, with the rejected adds."""
    root = store_root or work_path(cat.spark, label)
    extra = ({"rejected_adds": cat.judged_adds.where("reason IS NOT NULL")}
             if quarantine else None)
    return CatalogueStore(cat.spark, root).publish_table("citations", citations, extra)


def add_citations(spark: SparkSession, data_dir: str, store_root: str | None = None
                  ) -> DataFrame:
    """Stored citations plus the accepted adds, numbered by seq above the largest id."""
    cat = Catalogue.from_dir(spark, data_dir)
    return _publish_citations(cat, cit.add_citations(cat.citations, cat.judged_adds), "adds",
                              store_root)


def delete_citations(spark: SparkSession, data_dir: str, store_root: str | None = None
                     ) -> DataFrame:
    """Stored citations without the ones named by delete requests."""
    cat = Catalogue.from_dir(spark, data_dir)
    return _publish_citations(cat, cit.delete_citations(cat.citations, cat.citation_deletes),
                              "deletes", store_root, quarantine=False)


def replay_citation_changes(spark: SparkSession, data_dir: str,
                            store_root: str | None = None) -> DataFrame:
    """Citations after adds and deletes applied together in arrival order."""
    cat = Catalogue.from_dir(spark, data_dir)
    return _publish_citations(cat, cat.current_citations, "citation-log", store_root)


def next_citation_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id the next accepted citation would receive."""
    return cit.next_citation_id(Catalogue.from_dir(spark, data_dir).citations)


def citation_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL or repeated ids in the built items and the stored citations."""
    cat = Catalogue.from_dir(spark, data_dir)
    return cit.citation_key_violations(cat.item_ids, cat.citations)


def orphan_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored citations whose item does not exist."""
    cat = Catalogue.from_dir(spark, data_dir)
    return cit.orphan_citations(cat.citations, cat.item_ids)


def duplicate_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical citations stored under several ids."""
    return cit.duplicate_citations(Catalogue.from_dir(spark, data_dir).citations)


def item_citations(spark: SparkSession, data_dir: str, id: int = DEFAULT_ITEM) -> DataFrame:
    """The stored citations of one item."""
    return cit.item_citations(Catalogue.from_dir(spark, data_dir).citations, id)


def citation_count(spark: SparkSession, data_dir: str, id: int = DEFAULT_ITEM) -> DataFrame:
    """The number of stored citations of one item."""
    return cit.citation_count(Catalogue.from_dir(spark, data_dir).citations, id)


def items_with_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item with its number of stored citations."""
    cat = Catalogue.from_dir(spark, data_dir)
    return cit.with_citation_counts(cat.item_ids, cat.citations).select("id", "n_refs")
