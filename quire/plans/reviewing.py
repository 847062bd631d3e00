"""Jobs over the review log: validation, normalisation, approval, undo and replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import reviews as rev
from quire.plans.catalogue import Catalogue
from quire.plans.consolidation import BUILD_CATALOGUE_SQL, GROUPS_CTE
from quire.plans.store import CatalogueStore
from quire.session import work_path

_BLANK = "CASE WHEN {c} IS NULL OR {c} IN ('', 'None') THEN NULL ELSE {c} END"
_FOLDED = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_TRUE = "('true', 't', 'yes', 'y', '1')"
_FALSE = "('false', 'f', 'no', 'n', '0')"
_TEXT_FIELDS = ["best_shelfmark", "collection", "best_url", "secondary_digitization",
                "old_shelfmarks", "ark", "catalogue_entry"]


def _bool_sql(c: str) -> str:
    folded = _FOLDED.format(c=_BLANK.format(c=c))
    return f"CASE WHEN {folded} IN {_TRUE} THEN true WHEN {folded} IN {_FALSE} THEN false END"


def _valid_sql(c: str) -> str:
    blank = _BLANK.format(c=c)
    return f"({blank} IS NULL OR {_FOLDED.format(c=blank)} IN {_TRUE[:-1]}, {_FALSE[1:]})"


NORMALIZED_FIELDS_SQL = ", ".join([f"{_BLANK.format(c=c)} AS {c}" for c in _TEXT_FIELDS]
                        + [f"{_bool_sql('belatedly_compiled')} AS belatedly_compiled"])

NORMALIZE_REVIEW_FIELDS_SQL = f"""
SELECT seq, id, {NORMALIZED_FIELDS_SQL}, {_valid_sql('belatedly_compiled')} AS bool_valid
FROM reviews WHERE op = 'approve'
"""

JUDGED_REVIEWS_CTE = f"""
{GROUPS_CTE},
judged AS (
  SELECT r.*,
    CASE WHEN g.id IS NULL THEN 'unknown item'
         WHEN r.op IS NULL OR r.op NOT IN ('approve', 'unapprove') THEN 'unknown op'
         WHEN r.op = 'approve' AND (r.best_shelfmark IS NULL OR r.best_shelfmark = '')
              THEN 'missing shelfmark'
         WHEN r.op = 'approve' AND NOT {_valid_sql('r.belatedly_compiled')} THEN 'bad boolean'
    END AS reason
  FROM reviews r LEFT JOIN groups g ON r.id = g.id)
"""

VALIDATE_REVIEWS_SQL = f"WITH {JUDGED_REVIEWS_CTE} SELECT seq, id, op, reason FROM judged"

_ITEM_COLUMNS = ["id", "finished", "repository", "city", "city_id", "country", "repo_id",
                 "associated_shelfmarks", "entries", "titles", "shelfmark_hist",
                 "best_shelfmark", "old_shelfmarks", "best_url", "secondary_digitization",
                 "belatedly_compiled", "idno", "ark", "catalogue_entry", "collection",
                 "row_ids", "urls", "n_false", "n_true"]
_EDITABLE = _TEXT_FIELDS + ["belatedly_compiled"]


def _replayed_select(finished: str) -> str:
    cols = []
    for c in _ITEM_COLUMNS:
        if c in _EDITABLE:
            cols.append(f"CASE WHEN a.id IS NOT NULL THEN a.{c} ELSE b.{c} END AS {c}")
        elif c == "finished":
            cols.append(f"{finished} AS finished")
        else:
            cols.append(f"b.{c}")
    return ", ".join(cols)


def _replay_ctes(ops: str) -> str:
    return f"""
{JUDGED_REVIEWS_CTE},
built AS ({BUILD_CATALOGUE_SQL}),
ok AS (SELECT * FROM judged WHERE reason IS NULL AND op IN {ops}),
last_op AS (SELECT id, arg_max(op, seq) AS op FROM ok GROUP BY id),
appr AS (SELECT id, {NORMALIZED_FIELDS_SQL} FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
           FROM ok WHERE op = 'approve') WHERE rn = 1)
"""


REPLAYED_ITEMS_CTE = _replay_ctes("('approve', 'unapprove')") + f""",
replayed AS (
  SELECT {_replayed_select("CASE WHEN l.id IS NULL THEN b.finished ELSE l.op = 'approve' END")}
  FROM built b LEFT JOIN last_op l ON b.id = l.id LEFT JOIN appr a ON b.id = a.id)
"""

REPLAY_REVIEWS_SQL = f"WITH {REPLAYED_ITEMS_CTE} SELECT * FROM replayed"

APPLIED_ITEMS_CTE = _replay_ctes("('approve')") + f""",
applied AS (
  SELECT {_replayed_select("CASE WHEN a.id IS NULL THEN b.finished ELSE true END")}
  FROM built b LEFT JOIN appr a ON b.id = a.id)
"""

APPLY_REVIEWS_SQL = f"WITH {APPLIED_ITEMS_CTE} SELECT * FROM applied"

UNDO_APPROVALS_SQL = f"""
WITH {APPLIED_ITEMS_CTE}
SELECT {", ".join(
    "CASE WHEN u.id IS NOT NULL THEN false ELSE p.finished END AS finished"
    if c == "finished" else f"p.{c}" for c in _ITEM_COLUMNS)}
FROM applied p LEFT JOIN (SELECT DISTINCT id FROM reviews WHERE op = 'unapprove') u
  ON p.id = u.id
"""

SUPERSEDED_REVIEWS_SQL = f"""
WITH {JUDGED_REVIEWS_CTE},
ok AS (SELECT seq, id FROM judged WHERE reason IS NULL AND op = 'approve'),
nx AS (SELECT seq, id, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS superseded_by FROM ok)
SELECT seq, id, superseded_by FROM nx WHERE superseded_by IS NOT NULL
"""

_DIFF_FIELDS = " UNION ALL ".join(
    f"SELECT b.id, '{c}' AS field, CAST(b.{c} AS VARCHAR) AS old_value, "
    f"CAST(r.{c} AS VARCHAR) AS new_value FROM built b JOIN replayed r ON b.id = r.id "
    f"WHERE b.{c} IS DISTINCT FROM r.{c}" for c in _EDITABLE)

REVIEW_DIFF_SQL = f"WITH {REPLAYED_ITEMS_CTE} {_DIFF_FIELDS}"

EDIT_WORKSHEET_SQL = f"""
WITH {REPLAYED_ITEMS_CTE}
SELECT id, {", ".join(f"coalesce({c}, 'None') AS {c}" for c in _TEXT_FIELDS)},
       CASE WHEN belatedly_compiled IS NULL THEN 'None'
            WHEN belatedly_compiled THEN 'True' ELSE 'False' END AS belatedly_compiled
FROM replayed
"""


def normalize_review_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approval's form text as the values it would store."""
    return rev.normalize_review_fields(Catalogue.from_dir(spark, data_dir).reviews)


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review submission with the reason it is rejected (NULL when accepted)."""
    return rev.validate_reviews(Catalogue.from_dir(spark, data_dir).judged_reviews)


def _publish_items(cat: Catalogue, items: DataFrame, label: str, store_root: str | None,
                   op: str | None = None) -> DataFrame:
    """Write new items beside the old ones (a new snapshot) and quarantine rejects."""
    root = store_root or work_path(cat.spark, label)
    rejected = rev.rejected(cat.judged_reviews)
    if op:
        rejected = rejected.where(F.col("op") == op)
    return CatalogueStore(cat.spark, root).publish_table(
        "items", items, {"rejected_reviews": rejected})


def apply_reviews(spark: SparkSession, data_dir: str, store_root: str | None = None
                  ) -> DataFrame:
    """Items after accepted approvals; the last accepted approval of an item wins."""
    cat = Catalogue.from_dir(spark, data_dir)
    approvals = cat.judged_reviews.where(F.col("op") == rev.APPROVE)
    items = cat.changed_items(rev.latest_changes(approvals))
    return _publish_items(cat, items, "approvals", store_root, op=rev.APPROVE)


def undo_approvals(spark: SparkSession, data_dir: str, store_root: str | None = None
                   ) -> DataFrame:
    """Items after the approvals, with every unapproved item marked not finished."""
    cat = Catalogue.from_dir(spark, data_dir)
    items = cat.changed_items(rev.undoing_changes(cat.judged_reviews))
    return _publish_items(cat, items, "undo", store_root)


def replay_reviews(spark: SparkSession, data_dir: str, store_root: str | None = None
                   ) -> DataFrame:
    """Items after replaying every review submission in arrival order."""
    cat = Catalogue.from_dir(spark, data_dir)
    return _publish_items(cat, cat.items, "replay", store_root)


def superseded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted approvals that a later accepted approval of the same item overwrote."""
    return rev.superseded_reviews(Catalogue.from_dir(spark, data_dir).judged_reviews)


def review_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each editable field the replay changed, with old and new text."""
    cat = Catalogue.from_dir(spark, data_dir)
    return rev.review_diff(cat.items_plan(), cat.judged_reviews)


def edit_worksheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefilled edit form of every item."""
    return rev.edit_worksheet(Catalogue.from_dir(spark, data_dir).items)
