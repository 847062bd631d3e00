"""Declared schemas of the input tables and of the stored catalogue tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ENTRY_COLUMNS = ["row_id", "raw_repository", "raw_settlement", "idno", "shelfmark",
                 "title", "digitisation", "to_check", "collection", "folios",
                 "date_text", "notes"]

ENTRIES = _struct(*[(c, S) for c in ENTRY_COLUMNS])

ALIASES = _struct(("repo_id", L), ("raw_repository", S), ("raw_settlement", S))

INSTITUTIONS = _struct(
    ("repo_id", L), ("institution", S), ("city_id", L), ("city", S), ("country", S),
    ("geonames_id", L), ("viaf_id", S), ("biblissima_id", S))

# The seven free-text fields of an approval form, in form order, followed by
# the one boolean field.
REVIEW_TEXT_FIELDS = ["best_shelfmark", "collection", "best_url", "secondary_digitization",
                      "old_shelfmarks", "ark", "catalogue_entry"]
EDITABLE_FIELDS = REVIEW_TEXT_FIELDS + ["belatedly_compiled"]

REVIEWS = _struct(("seq", L), ("submitted_at", T.TimestampType()), ("id", L), ("op", S),
                  *[(c, S) for c in EDITABLE_FIELDS])

CITATION_ADDS = _struct(("seq", L), ("submitted_at", T.TimestampType()), ("data_id", L),
                        ("source", S), ("identifier", S), ("permalink", S))

CITATION_DELETES = _struct(("seq", L), ("submitted_at", T.TimestampType()), ("id", L))

CITATIONS = _struct(("id", L), ("data_id", L), ("source", S), ("identifier", S),
                    ("permalink", S))

LINE_LOG = _struct(("line_key", L), ("entered_at", T.TimestampType()), ("row_id", S),
                   ("raw_repository", S), ("raw_settlement", S), ("idno", S))

REVIEW_AUTHORS = _struct(("seq", L), ("reviewer_id", L))

HIST = T.MapType(S, L, True)

ITEMS = _struct(
    ("id", L), ("finished", T.BooleanType()), ("repository", S), ("city", S),
    ("city_id", L), ("country", S), ("repo_id", S), ("associated_shelfmarks", L),
    ("entries", L), ("titles", T.ArrayType(S, True)), ("shelfmark_hist", HIST),
    ("best_shelfmark", S), ("old_shelfmarks", S), ("best_url", S),
    ("secondary_digitization", S), ("belatedly_compiled", T.BooleanType()), ("idno", S),
    ("ark", S), ("catalogue_entry", S), ("collection", S),
    ("row_ids", T.ArrayType(S, True)), ("urls", HIST), ("n_false", L), ("n_true", L))

ITEM_COLUMNS = ITEMS.fieldNames()

# The columns a display card shows, in card order.
CARD_COLUMNS = ["id", "finished", "repository", "city", "city_id", "country", "titles",
                "associated_shelfmarks", "entries", "best_shelfmark", "old_shelfmarks",
                "best_url", "secondary_digitization", "belatedly_compiled", "idno",
                "collection", "ark", "catalogue_entry"]

# Columns of a resolved catalogue line, the input of consolidation.
RESOLVED_COLUMNS = ["institution", "city", "city_id", "country", "title", "repo_id",
                    "shelfmark", "raw_repository", "idno", "row_id", "to_check",
                    "digitisation", "collection"]

TABLES = {
    "entries": ENTRIES,
    "aliases": ALIASES,
    "institutions": INSTITUTIONS,
    "reviews": REVIEWS,
    "citation_adds": CITATION_ADDS,
    "citation_deletes": CITATION_DELETES,
    "citations": CITATIONS,
    "line_log": LINE_LOG,
    "review_authors": REVIEW_AUTHORS,
}
