"""Consolidation of resolved lines into one item per manuscript.

Lines are grouped by (repo_id, raw_repository, idno): the authority id, the
institution as typed and the number within it; a NULL idno is a group of its
own.  Groups of two or more lines become items.

Inside this module the group key carries the idno as two non-NULL columns
(the text, '' for NULL, and a NULL flag), so every join back to the groups is
a plain equi-join and the aggregation's hash partitioning on the key is reused
by those joins instead of being shuffled again.

Each line is shuffled once, by its group, and one aggregation collects all that
the item holds.  Its lists of row ids, shelfmarks and digitisations grow with the
group; the variants are counted within those lists.  Lists made before the shuffle
would save little, as groups are small and their lines lie apart, and would have
to be sorted, which large inputs do on disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.operators.ranking import dense_rank
from quire.operators.sizing import broadcast_if_small

GROUP_KEY = ["repo_id", "raw_repository", "idno"]
# The group key as joined and shuffled: idno as text ('' for NULL) plus a NULL flag.
KEY_COLUMNS = ["repo_id", "raw_repository", "idno_k", "idno_null"]

# What consolidation reads from each resolved line.
LINE_COLUMNS = ["repo_id", "raw_repository", "idno", "row_id", "shelfmark", "title",
                "digitisation", "to_check", "collection"]

# The flag texts that count; any other text counts for neither.
FLAG_FALSE, FLAG_TRUE = "False", "True"

SHELFMARK, URL = 1, 2


def item_order() -> list[Column]:
    """Item numbering order: most lines first, then repo_id, raw_repository, idno."""
    return [F.col("n").desc(), F.col("repo_id").asc(), F.col("raw_repository").asc(),
            F.col("idno").asc_nulls_last()]


def with_key(df: DataFrame) -> DataFrame:
    """Add the non-NULL idno key columns."""
    return df.withColumns({"idno_k": F.coalesce(F.col("idno"), F.lit("")),
                           "idno_null": F.col("idno").isNull()})


def _key_to_idno(df: DataFrame) -> DataFrame:
    return df.withColumn("idno", F.when(~F.col("idno_null"), F.col("idno_k")))


def group_sizes(lines: DataFrame) -> DataFrame:
    """Number of resolved lines per group."""
    sizes = with_key(lines.select(*GROUP_KEY)).groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    return _key_to_idno(sizes).select(*GROUP_KEY, "n")


def duplicate_groups(lines: DataFrame) -> DataFrame:
    """Groups of two or more lines with their size and item id (checkpointed)."""
    sizes = group_sizes(lines).where(F.col("n") > 1)
    return dense_rank(sizes, item_order()).select(*GROUP_KEY, "n", "id")


def _line_values(lines: DataFrame) -> DataFrame:
    def is_flag(text: str) -> Column:
        return F.col("to_check") == F.lit(text)

    return lines.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("row_id").alias("entries"),
        F.collect_list(F.struct("row_id")).alias("_rows"),
        F.collect_set(F.struct("title")).alias("_titles"),
        F.count_if(is_flag(FLAG_FALSE)).cast("long").alias("n_false"),
        F.count_if(is_flag(FLAG_TRUE)).cast("long").alias("n_true"),
        F.min("collection").alias("collection"),
        F.collect_list("shelfmark").alias("_shelfmarks"),
        F.collect_list("digitisation").alias("_digitisations"))


def _counted(values: Column) -> Column:
    """Each distinct value of a list with the times it occurs, in time that grows with the list."""
    def first_places(ordered: Column) -> Column:
        placed = F.transform(ordered, lambda v, i: F.struct(v.alias("v"), i.alias("i")))
        return F.filter(placed, lambda p: (p["i"] == 0) | (F.get(ordered, p["i"] - 1) != p["v"]))

    def lengths(ordered: Column, firsts: Column) -> Column:
        return F.transform(firsts, lambda p, i: F.struct(
            p["v"].alias("v"), (F.coalesce(F.get(firsts, i + 1)["i"], F.size(ordered)) - p["i"])
            .cast("long").alias("c")))

    return _with(F.sort_array(values), lambda ordered: _with(
        first_places(ordered), lambda firsts: lengths(ordered, firsts)))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def variant_lists(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, its (variant, count) pairs by kind, from one row (k, v, c) per variant."""
    def pairs(kind: int) -> Column:
        return F.collect_list(F.when(F.col("k") == kind, F.struct("v", "c")))

    return counted.groupBy(*keys).agg(pairs(SHELFMARK).alias("_shelf"), pairs(URL).alias("_urls"))


def variant_values() -> list[Column]:
    """The item columns that follow from a row of :func:`variant_lists` (NULL without variants)."""
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("v", T.StringType()), T.StructField("c", T.LongType())])))
    shelf = F.coalesce(F.col("_shelf"), empty)
    urls = F.coalesce(F.col("_urls"), empty)
    sole_url = _sole(urls)
    return [F.size(shelf).cast("long").alias("associated_shelfmarks"),
            _histogram(shelf).alias("shelfmark_hist"),
            _sole(shelf).alias("best_shelfmark"),
            F.when(sole_url.startswith("http"), sole_url).alias("best_url"),
            _histogram(urls).alias("urls")]


def _histogram(pairs: Column) -> Column:
    return F.when(F.size(pairs) > 0, F.map_from_entries(F.sort_array(pairs)))


def _sole(pairs: Column) -> Column:
    return F.when(F.size(pairs) == 1, pairs[0]["v"])


def consolidate_groups(lines: DataFrame) -> DataFrame:
    """Per group (with the internal key columns): size and every consolidated value."""
    dealt = with_key(lines.select(*LINE_COLUMNS)).repartition(*KEY_COLUMNS)
    values = _line_values(dealt).withColumns({"_shelf": _counted(F.col("_shelfmarks")),
                                              "_urls": _counted(F.col("_digitisations"))})
    return _key_to_idno(values).select(
        *KEY_COLUMNS, "idno", "n", "entries",
        F.transform(F.sort_array("_titles"), lambda s: s["title"]).alias("titles"),
        "collection",
        F.transform(F.sort_array("_rows"), lambda s: s["row_id"]).alias("row_ids"),
        "n_false", "n_true", *variant_values())


def build_items(lines: DataFrame, institutions: DataFrame,
                numbered: DataFrame | None = None) -> DataFrame:
    """Items from resolved lines (only ``LINE_COLUMNS`` are read).

    Groups of two or more lines are numbered 1..N by size and key, and take the
    institution's name and place by authority id; the review fields start
    empty and ``finished`` false.  The numbering is done on the narrow group
    keys (``numbered``, from :func:`duplicate_groups`) and joined to the wide
    per-group values, so the lists and histograms are never sorted or sampled.
    Further columns of ``numbered`` follow the item columns: what is known of
    an item by its id joins the narrow keys, and the wide values stay in place.
    """
    lines = lines.select(*LINE_COLUMNS)
    numbered = numbered if numbered is not None else duplicate_groups(lines)
    groups = consolidate_groups(lines).where(F.col("n") > 1)
    carried = [c for c in numbered.columns if c not in (*GROUP_KEY, "n", "id")]
    # Both sides are dealt by the group key, so only the narrow one is shuffled here.
    ranked = groups.join(with_key(numbered).select(*KEY_COLUMNS, "id", *carried),
                         KEY_COLUMNS, "inner")
    places = broadcast_if_small(
        institutions.select("repo_id", F.col("institution").alias("repository"),
                            "city", "city_id", "country"))
    items = ranked.join(places, "repo_id", "inner")
    return conform_items(items.withColumn("repo_id", F.col("repo_id").cast("string")), carried)


def conform_items(df: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """The stored item columns in order, absent ones with defaults, then those ``carried``."""
    cols = []
    for field in schemas.ITEMS.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name == "finished":
            cols.append(F.lit(False).alias("finished"))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *(carried or []))


def empty_citations(spark) -> DataFrame:
    """A citation table with no rows."""
    return spark.createDataFrame([], schemas.CITATIONS)


def singleton_entries(resolved: DataFrame) -> DataFrame:
    """Resolved lines whose group has exactly one line."""
    line = F.struct(*resolved.columns)
    groups = with_key(resolved).groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n"),
                                                          F.min(line).alias("line"))
    return groups.where(F.col("n") == 1).select("line.*")


def entry_to_item(resolved: DataFrame, groups: DataFrame) -> DataFrame:
    """The item id of every resolved line whose group became an item."""
    ids = broadcast_if_small(with_key(groups).select(*KEY_COLUMNS, "id"))
    joined = with_key(resolved).join(ids, KEY_COLUMNS, "inner")
    return joined.select("row_id", "raw_repository", "idno", "shelfmark", "title",
                         F.col("id").cast(T.LongType()))
