"""Data-quality jobs: alias use and conflicts, split manuscripts, institutions, flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import audit
from quire.operators import consolidate as con
from quire.plans.catalogue import Catalogue
from quire.plans.consolidation import GROUPS_CTE, BUILD_CATALOGUE_SQL
from quire.plans.reviewing import REPLAYED_ITEMS_CTE

ALIAS_USAGE_SQL = """
WITH d AS (SELECT repo_id, raw_repository, raw_settlement, count(*) AS copies
           FROM aliases GROUP BY repo_id, raw_repository, raw_settlement),
l AS (SELECT raw_repository, raw_settlement, count(*) AS n_lines FROM entries
      GROUP BY raw_repository, raw_settlement)
SELECT d.repo_id, d.raw_repository, d.raw_settlement, d.copies,
       coalesce(l.n_lines, 0) AS n_lines,
       EXISTS (SELECT 1 FROM institutions i WHERE i.repo_id = d.repo_id) AS known_id
FROM d LEFT JOIN l ON d.raw_repository = l.raw_repository AND d.raw_settlement = l.raw_settlement
"""

ALIAS_CONFLICTS_SQL = """
WITH p AS (SELECT raw_repository, raw_settlement, count(*) AS n_rows,
                  count(DISTINCT repo_id) AS n_ids
           FROM aliases WHERE raw_repository IS NOT NULL AND raw_settlement IS NOT NULL
           GROUP BY raw_repository, raw_settlement HAVING count(*) > 1)
SELECT p.raw_repository, p.raw_settlement, p.n_rows, p.n_ids,
       (SELECT count(*) FROM entries e WHERE e.raw_repository = p.raw_repository
          AND e.raw_settlement = p.raw_settlement) AS n_lines
FROM p
"""

SPELLING_SPLIT_ITEMS_SQL = f"""
WITH built AS ({BUILD_CATALOGUE_SQL})
SELECT repo_id, idno, count(*) AS n_items, list(id ORDER BY id) AS item_ids
FROM built WHERE idno IS NOT NULL GROUP BY repo_id, idno HAVING count(*) > 1
"""

INSTITUTION_SUMMARY_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT r.repo_id, min(r.repository) AS repository, count(*) AS n_items,
       sum(r.entries) AS n_entries,
       count(*) FILTER (WHERE b.best_shelfmark IS NOT NULL) AS n_agreed_shelfmark,
       count(*) FILTER (WHERE b.best_url IS NOT NULL) AS n_agreed_url,
       count(*) FILTER (WHERE r.finished) AS n_finished
FROM replayed r JOIN built b ON r.id = b.id GROUP BY r.repo_id
"""

CHECK_FLAG_TEXTS_SQL = """
SELECT to_check, count(*) AS n_lines,
       CASE WHEN to_check IN ('True', 'False') THEN to_check END AS counts_as
FROM entries GROUP BY to_check
"""


DUPLICATE_LINES_SQL = """
SELECT *, count(*) AS n FROM entries GROUP BY ALL HAVING count(*) > 1
"""

REUSED_ROW_IDS_SQL = """
WITH d AS (SELECT row_id, count(*) AS copies FROM entries WHERE row_id IS NOT NULL
           GROUP BY row_id, raw_repository, raw_settlement, idno, shelfmark, title,
                    digitisation, to_check, collection, folios, date_text, notes)
SELECT row_id, count(*) AS n_variants, sum(copies) AS n_lines FROM d
GROUP BY row_id HAVING count(*) > 1
"""

COLLECTION_CONFLICTS_SQL = f"""
WITH {GROUPS_CTE},
keyed AS (SELECT g.id, l.collection FROM lines l JOIN groups g
            ON l.repo_id = g.repo_id AND l.raw_repository = g.raw_repository
           AND l.idno IS NOT DISTINCT FROM g.idno
          WHERE l.collection IS NOT NULL),
per AS (SELECT id, collection, count(*) AS n FROM keyed GROUP BY id, collection)
SELECT id, count(*) AS n_collections,
       list({{'name': collection, 'count': n}} ORDER BY collection, n) AS collections
FROM per GROUP BY id HAVING count(*) > 1
"""

CITATION_SOURCES_SQL = f"""
WITH built AS ({BUILD_CATALOGUE_SQL})
SELECT b.repo_id, min(b.repository) AS repository, c.source, count(*) AS n_citations,
       count(DISTINCT b.id) AS n_items,
       count(DISTINCT b.id) / (SELECT count(*) FROM built o WHERE o.repo_id = b.repo_id) AS coverage
FROM citations c JOIN built b ON b.id = c.data_id GROUP BY b.repo_id, c.source
"""

ALIAS_COVERAGE_SQL = """
SELECT e.raw_settlement, count(*) AS n_lines, count(*) FILTER (WHERE k.found) AS n_resolved,
       count(*) FILTER (WHERE k.found) / count(*) AS share
FROM entries e LEFT JOIN (SELECT DISTINCT raw_settlement, raw_repository, true AS found
                          FROM aliases JOIN institutions USING (repo_id)) k
  ON e.raw_settlement = k.raw_settlement AND e.raw_repository = k.raw_repository
GROUP BY e.raw_settlement
"""

WORK_WITNESSES_SQL = """
SELECT e.title, count(DISTINCT (i.repo_id, e.raw_repository, e.idno)) AS n_manuscripts,
       count(DISTINCT i.repo_id) AS n_institutions, count(DISTINCT i.city_id) AS n_cities,
       count(DISTINCT i.country) AS n_countries
FROM entries e JOIN aliases a ON e.raw_settlement = a.raw_settlement
  AND e.raw_repository = a.raw_repository JOIN institutions i ON i.repo_id = a.repo_id
WHERE e.title IS NOT NULL GROUP BY e.title
"""


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines stored more than once, identical in every column."""
    return audit.duplicate_lines(Catalogue.from_dir(spark, data_dir).entries)


def reused_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids shared by lines of different content."""
    return audit.reused_row_ids(Catalogue.from_dir(spark, data_dir).entries)


def collection_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose lines disagree on the collection, with each collection's line count."""
    cat = Catalogue.from_dir(spark, data_dir)
    lines = cat.resolved(["repo_id", "raw_repository", "idno", "collection"])
    lineage = con.with_key(lines).join(
        con.with_key(cat.groups).select(*con.KEY_COLUMNS, "id"), con.KEY_COLUMNS, "inner")
    return audit.collection_conflicts(lineage.select("id", "collection"))


def alias_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct alias row: copies, matching lines and whether its id is known."""
    cat = Catalogue.from_dir(spark, data_dir)
    return audit.alias_usage(cat.entries, cat.aliases, cat.institutions)


def alias_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed pairs found in several alias rows."""
    cat = Catalogue.from_dir(spark, data_dir)
    return audit.alias_conflicts(cat.entries, cat.aliases)


def spelling_split_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manuscripts split into several items by institution spelling variants."""
    cat = Catalogue.from_dir(spark, data_dir)
    return audit.spelling_split_items(
        cat.groups.select("id", cat.groups["repo_id"].cast("string").alias("repo_id"), "idno"))


def institution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per institution: items, lines, built agreement and approvals."""
    cat = Catalogue.from_dir(spark, data_dir)
    return audit.institution_summary(cat.items_plan(), cat.placed_items)


def check_flag_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each to-check text with its lines and what it counts as."""
    return audit.check_flag_texts(Catalogue.from_dir(spark, data_dir).entries)


def citation_sources_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source catalogues cover which institution's holdings."""
    cat = Catalogue.from_dir(spark, data_dir)
    names = cat.institutions.select(F.col("repo_id").cast("string").alias("repo_id"),
                                    F.col("institution").alias("repository"))
    items = cat.groups.select("id", F.col("repo_id").cast("string").alias("repo_id"))
    return audit.citation_sources(items.join(names, "repo_id"), cat.citations)


def alias_coverage_by_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the catalogue lines of every typed town that reach an institution."""
    cat = Catalogue.from_dir(spark, data_dir)
    return audit.alias_coverage(cat.entries, cat.alias_targets)


def work_witnesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """In how many manuscripts, institutions, cities and countries each work survives."""
    cat = Catalogue.from_dir(spark, data_dir)
    return audit.work_witnesses(cat.resolved(
        ["title", "repo_id", "raw_repository", "idno", "city_id", "country"]))
