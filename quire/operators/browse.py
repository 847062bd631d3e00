"""Browsing the items: scopes, the browse order, pages, facets and progress.

A scope is given by an item id, a city id and the unfinished switch: a
non-zero id selects that item (the city is then ignored), else a non-zero city
id selects that city's items, else all items; then, only when unfinished is 1,
approved items are dropped.  The browse order is country, then city (both by
code point, NULLs last), then id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.maps import histogram_entries
from quire.operators.citations import with_citation_counts
from quire.operators.ranking import dense_rank
from quire.operators.sizing import broadcast_if_small
from quire.session import checkpoint_dir


def browse_order() -> list[Column]:
    return [F.col("country").asc_nulls_last(), F.col("city").asc_nulls_last(),
            F.col("id").asc()]


def item_by_id(items: DataFrame, item_id: int) -> DataFrame:
    return items.where(F.col("id") == F.lit(item_id))


def items_in_city(items: DataFrame, city_id: int) -> DataFrame:
    return items.where(F.col("city_id") == F.lit(city_id))


def unapproved_items(items: DataFrame) -> DataFrame:
    return items.where(~F.col("finished"))


def approved_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("finished"))


def scope_condition(id: int = 0, city_id: int = 0, unfinished: int = 0) -> Column:
    """Predicate selecting the items of a browse scope."""
    cond = F.lit(True)
    if id != 0:
        cond = F.col("id") == F.lit(id)
    elif city_id != 0:
        cond = F.col("city_id") == F.lit(city_id)
    if unfinished == 1:
        cond = cond & ~F.col("finished")
    return cond


def scope_items(items: DataFrame, id: int = 0, city_id: int = 0,
                unfinished: int = 0) -> DataFrame:
    """The items in a browse scope."""
    return items.where(scope_condition(id, city_id, unfinished))


def scope_count(items: DataFrame, id: int = 0, city_id: int = 0,
                unfinished: int = 0) -> DataFrame:
    """One row: total_to_do, the size of the scope."""
    return scope_items(items, id, city_id, unfinished).agg(
        F.count(F.lit(1)).alias("total_to_do"))


def review_progress(items: DataFrame) -> DataFrame:
    """One row: all items and approved items, whatever the scope."""
    return items.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_if(F.col("finished")).cast("long").alias("total_finished"))


def browse_positions(items: DataFrame) -> DataFrame:
    """id, country, city and the rank of every item in browse order."""
    return dense_rank(items.select("id", "country", "city"), browse_order(), "position")


def _check_page(page: int, size: int) -> None:
    if page < 1:
        raise ValueError(f"page must be at least 1, not {page}")
    if size < 1:
        raise ValueError(f"page size must be at least 1, not {size}")


def page_positions(items: DataFrame, id: int = 0, city_id: int = 0, unfinished: int = 0,
                   page: int = 1, size: int = 1) -> DataFrame:
    """id and rank in the scope of the items on one page, in browse order.

    Only the place and approval of the items are read.
    """
    _check_page(page, size)
    scoped = scope_items(items, id, city_id, unfinished)
    return (browse_positions(scoped).select("id", "position")
            .where(F.col("position").between((page - 1) * size + 1, page * size)))


def page_items(items: DataFrame, id: int = 0, city_id: int = 0, unfinished: int = 0,
               page: int = 1, size: int = 1) -> DataFrame:
    """One page of a scope in browse order, with each item's rank in the scope."""
    on_page = page_positions(items, id, city_id, unfinished, page, size)
    return items.join(on_page, "id").select(*items.columns, "position")


def page_bounds(items: DataFrame, id: int = 0, city_id: int = 0, unfinished: int = 0,
                page: int = 1, size: int = 1) -> DataFrame:
    """One row: page, prev_page, next_page and total_to_do of a browse page."""
    _check_page(page, size)
    total = F.col("total_to_do")
    return scope_count(items, id, city_id, unfinished).select(
        F.lit(page).cast("long").alias("page"),
        (F.lit(page - 1).cast("long") if page > 1 else F.lit(None).cast("long")).alias("prev_page"),
        F.when(F.lit(page * size) < total, F.lit(page + 1).cast("long")).alias("next_page"),
        total)


def city_facet(items: DataFrame) -> DataFrame:
    """Items per city over the whole table, numbered by country (NULLs last)."""
    facet = items.groupBy("city_id").agg(F.min("city").alias("name"),
                                         F.min("country").alias("country"),
                                         F.count(F.lit(1)).alias("n"))
    order = [F.col("country").asc_nulls_last(), F.col("city_id").asc_nulls_last()]
    return dense_rank(facet, order, "position").select("city_id", "name", "country", "n",
                                                        "position")


def city_labels(facet: DataFrame) -> DataFrame:
    """The selector label of every city: 'country | name (n)', NULL written 'None'."""
    label = F.concat(F.coalesce(F.col("country"), F.lit("None")), F.lit(" | "),
                     F.coalesce(F.col("name"), F.lit("None")), F.lit(" ("),
                     F.col("n").cast("string"), F.lit(")"))
    return facet.select("city_id", "name", label.alias("label"))


def item_cards(items: DataFrame, citations: DataFrame) -> DataFrame:
    """Display cards: the shown fields, both variant lists and the citation count."""
    cards = with_citation_counts(items, citations)
    return cards.select(*schemas.CARD_COLUMNS,
                        histogram_entries("shelfmark_hist").alias("shelfmark_list"),
                        histogram_entries("urls").alias("url_list"), "n_refs")


def browse_page(rows: DataFrame, items: DataFrame, citations: DataFrame, id: int = 0,
                city_id: int = 0, unfinished: int = 0, page: int = 1, size: int = 1) -> DataFrame:
    """One review screen: the page's cards with progress, scope size and neighbours.

    ``rows`` are the whole items of the page with their position; of ``items``,
    all items, only place and approval are read.
    """
    _check_page(page, size)
    checkpoint_dir(items.sparkSession)
    # The page's rows are used three times below and built once.
    rows = rows.checkpoint(eager=True)
    on_page = rows.select(F.col("id").alias("_page_id"))
    page_citations = citations.join(on_page, F.col("data_id") == F.col("_page_id"), "left_semi")
    cards = item_cards(rows.drop("position"), page_citations)
    cards = cards.join(rows.select(F.col("id").alias("_pid"), "position"),
                       F.col("id") == F.col("_pid")).drop("_pid")
    # Every whole-table figure comes from one aggregation, read as one scalar.
    totals = items.agg(F.struct(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("finished")).cast("long").alias("total_finished"),
        F.count_if(scope_condition(id, city_id, unfinished)).cast("long").alias("total_to_do"),
        F.min(F.when(F.col("city_id") == F.lit(city_id), F.col("city"))).alias("city")
    ).alias("t")).scalar()
    total = totals["total_to_do"]
    label = totals["city"] if city_id != 0 else F.lit(None).cast("string")
    return cards.select(
        *schemas.CARD_COLUMNS, "shelfmark_list", "url_list", "n_refs", "position",
        totals["total_rows"].alias("total_rows"),
        totals["total_finished"].alias("total_finished"),
        total.alias("total_to_do"),
        (F.lit(page - 1) if page > 1 else F.lit(None)).cast("long").alias("prev_page"),
        F.when(F.lit(page * size) < total, F.lit(page + 1)).cast("long").alias("next_page"),
        label.alias("city_label"))


def _rank_within(items: DataFrame, name: str) -> DataFrame:
    """Rank of each item among the items of its city, in browse order.

    One global ranking by (city_id, browse order) and each city's first rank
    give the rank inside the city, so a city with most of the items is not one
    task's work.
    """
    ranked = dense_rank(items, [F.col("city_id").asc_nulls_last(), *browse_order()], "_g")
    starts = broadcast_if_small(ranked.groupBy(F.col("city_id").alias("_c"))
                                .agg(F.min("_g").alias("_start")))
    return (ranked.join(starts, F.col("city_id").eqNullSafe(F.col("_c")))
            .select("id", F.when(F.col("city_id").isNotNull(),
                                 F.col("_g") - F.col("_start") + 1).alias(name)))


def queue_positions(items: DataFrame) -> DataFrame:
    """Every item's page number at size 1 in the standard scopes."""
    # Four rankings read the same narrow columns: materialise them once.
    checkpoint_dir(items.sparkSession)
    base = items.select("id", "city_id", "country", "city", "finished").checkpoint(eager=True)
    todo = base.where(~F.col("finished"))
    page_all = dense_rank(base.select("id", "country", "city"), browse_order(), "page_all")
    page_unf = dense_rank(todo.select("id", "country", "city"), browse_order(),
                          "page_unfinished")
    page_city = _rank_within(base, "page_city")
    page_city_unf = _rank_within(todo, "page_city_unfinished")
    return (page_all.select("id", "page_all")
            .join(page_city, "id", "left")
            .join(page_unf.select("id", "page_unfinished"), "id", "left")
            .join(page_city_unf, "id", "left")
            .select("id", "page_all", "page_city", "page_unfinished", "page_city_unfinished"))


def city_queue_heads(items: DataFrame) -> DataFrame:
    """Per city: the first unapproved item in browse order and how many remain."""
    key = F.struct(F.col("country").isNull(), F.col("country"), F.col("city").isNull(),
                   F.col("city"), F.col("id"))
    return (items.where(F.col("city_id").isNotNull() & ~F.col("finished"))
            .groupBy("city_id")
            .agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("remaining"))
            .select("city_id", F.col("_first.id").alias("id"), "remaining"))


def progress_by_city(items: DataFrame, citations: DataFrame) -> DataFrame:
    """Per city: items, approved items and citations naming its items."""
    per_item = with_citation_counts(items.select("id", "city_id", "finished"), citations)
    return per_item.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.col("finished")).cast("long").alias("n_finished"),
        F.sum("n_refs").cast("long").alias("n_refs"))
