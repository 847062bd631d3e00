"""Derived views of the items for display: evidence, badges, contents, citation pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.maps import histogram_entries
from quire.operators.citations import item_citations, with_citation_counts

IDNO, SHELFMARK, URL = "Idno", "Shelfmark", "URL"


def item_evidence(items: DataFrame) -> DataFrame:
    """Per item: its idno row, then one row per shelfmark and per digitisation variant."""
    def row(kind: str, value: Column, count: Column) -> Column:
        return F.struct(F.lit(kind).alias("type"), value.alias("value"), count.alias("count"))

    def variants(column: str, kind: str) -> Column:
        return F.transform(histogram_entries(column), lambda e: row(kind, e["name"], e["count"]))

    idno = F.array(row(IDNO, F.col("idno"), F.lit(None).cast("long")))
    rows = F.concat(idno, variants("shelfmark_hist", SHELFMARK), variants("urls", URL))
    return items.select("id", F.explode(rows).alias("row")).select("id", "row.*")


def item_contents(items: DataFrame) -> DataFrame:
    """One row per contained work title of every item (NULL titles kept)."""
    return items.select("id", F.explode("titles").alias("title"))


def status_labels(items: DataFrame, citations: DataFrame) -> DataFrame:
    """The approval, shelfmark, references and about badges of every card."""
    cards = with_citation_counts(items.select("id", "finished", "best_shelfmark", "repository",
                                              "entries"), citations)
    shelf = F.col("best_shelfmark")
    n = F.col("n_refs")
    return cards.select(
        "id",
        F.when(F.col("finished"), F.lit("Approved")).otherwise(F.lit("Unapproved"))
        .alias("status"),
        F.when(shelf.isNull() | (shelf == ""), F.lit("No shelfmark")).otherwise(shelf)
        .alias("shelfmark_label"),
        F.when(n > 0, F.concat(n.cast("string"), F.lit(" References")))
        .otherwise(F.lit("No References")).alias("refs_label"),
        F.concat(F.coalesce(F.col("repository"), F.lit("None")), F.lit(" ("),
                 F.col("entries").cast("string"), F.lit(" entries)")).alias("about_label"))


def item_citation_page(items: DataFrame, citations: DataFrame, item_id: int) -> DataFrame:
    """The citation screen of one item: each citation with the item's card line."""
    cites = item_citations(citations, item_id)
    n_refs = cites.agg(F.count(F.lit(1))).scalar()
    item = items.where(F.col("id") == F.lit(item_id)).select(
        F.col("id").alias("_item"), "repository", "best_shelfmark", "finished")
    return (cites.join(item, F.col("data_id") == F.col("_item"), "inner")
            .select(F.col("id").alias("citation_id"), "source", "identifier", "permalink",
                    "repository", "best_shelfmark", "finished", n_refs.alias("n_refs")))
