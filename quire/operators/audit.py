"""Data-quality reports over aliases, lines and items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.consolidate import FLAG_FALSE, FLAG_TRUE
from quire.operators.resolve import ALIAS_KEY
from quire.operators.sizing import broadcast_if_small
from quire.session import checkpoint_dir


def _lines_per_pair(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Entry lines per typed pair, counted only for the given (non-NULL) pairs."""
    return (entries.select(*ALIAS_KEY)
            .join(broadcast_if_small(pairs.select(*ALIAS_KEY).distinct()), ALIAS_KEY, "inner")
            .groupBy(*ALIAS_KEY).agg(F.count(F.lit(1)).alias("n_lines")))


def alias_usage(entries: DataFrame, aliases: DataFrame, institutions: DataFrame) -> DataFrame:
    """Per distinct alias row: its copies, the lines it matches and whether its id is known."""
    distinct_rows = aliases.groupBy("repo_id", "raw_repository", "raw_settlement").agg(
        F.count(F.lit(1)).alias("copies"))
    pairs = distinct_rows.where(F.col("raw_repository").isNotNull()
                                & F.col("raw_settlement").isNotNull())
    lines = _lines_per_pair(entries, pairs)
    known = broadcast_if_small(institutions.select(F.col("repo_id").alias("_rid")).distinct())
    # ``lines`` has at most one row per alias pair; adaptive execution
    # broadcasts it once its measured size is known.
    return (distinct_rows
            .join(lines, ALIAS_KEY, "left")
            .join(known, F.col("repo_id") == F.col("_rid"), "left")
            .select("repo_id", "raw_repository", "raw_settlement", "copies",
                    F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines"),
                    F.col("_rid").isNotNull().alias("known_id")))


def alias_conflicts(entries: DataFrame, aliases: DataFrame) -> DataFrame:
    """Typed pairs found in several alias rows, with their ids and matching lines."""
    pairs = (aliases.where(F.col("raw_repository").isNotNull()
                           & F.col("raw_settlement").isNotNull())
             .groupBy(*ALIAS_KEY)
             .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("repo_id").alias("n_ids"))
             .where(F.col("n_rows") > 1))
    lines = _lines_per_pair(entries, pairs)
    return (pairs.join(lines, ALIAS_KEY, "left")
            .select("raw_repository", "raw_settlement", "n_rows", "n_ids",
                    F.coalesce(F.col("n_lines"), F.lit(0)).alias("n_lines")))


def spelling_split_items(items: DataFrame) -> DataFrame:
    """(repo_id, idno) pairs shared by several items, from institution spelling variants."""
    return (items.where(F.col("idno").isNotNull())
            .groupBy("repo_id", "idno")
            .agg(F.count(F.lit(1)).alias("n_items"),
                 F.sort_array(F.collect_list("id")).alias("item_ids"))
            .where(F.col("n_items") > 1))


def institution_summary(built: DataFrame, current: DataFrame) -> DataFrame:
    """Per institution: items, lines, built agreement and approvals.

    Of ``current`` only the approval is read.
    """
    joined = built.select("id", "repo_id", "repository", "entries",
                          F.col("best_shelfmark").isNotNull().alias("_shelf_ok"),
                          F.col("best_url").isNotNull().alias("_url_ok")).join(
        current.select("id", "finished"), "id", "inner")
    return joined.groupBy("repo_id").agg(
        F.min("repository").alias("repository"),
        F.count(F.lit(1)).alias("n_items"),
        F.sum("entries").cast("long").alias("n_entries"),
        F.count_if(F.col("_shelf_ok")).cast("long").alias("n_agreed_shelfmark"),
        F.count_if(F.col("_url_ok")).cast("long").alias("n_agreed_url"),
        F.count_if(F.col("finished")).cast("long").alias("n_finished"))


def duplicate_lines(entries: DataFrame) -> DataFrame:
    """Catalogue lines that occur more than once with every column equal (NULL = NULL).

    A first pass counts a 64-bit hash of each line, so only eight bytes per
    line are shuffled; the lines whose hash occurs twice (the duplicates and
    rare hash collisions) are then grouped on their full content.  The repeated
    hashes are stored before they meet the lines: few of them are sent to all
    lines, which then stay in place, and for many the lines are shuffled once,
    by hash and without a sort.
    """
    content = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in entries.columns],
                         *[F.col(c).isNull() for c in entries.columns])
    hashed = entries.withColumn("_h", content)
    checkpoint_dir(entries.sparkSession)
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_h").checkpoint(eager=True))
    candidates = hashed.join(broadcast_if_small(repeated.hint("shuffle_hash")), "_h", "left_semi")
    return (candidates.groupBy("_h", *entries.columns).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1).drop("_h"))


def reused_row_ids(entries: DataFrame) -> DataFrame:
    """Row ids carried by lines that differ in content, which makes lineage ambiguous.

    Only row ids found on several lines can qualify, so those are found first
    from the row id column alone; the content comparison then runs on their
    lines only.
    """
    shared = (entries.where(F.col("row_id").isNotNull()).groupBy("row_id")
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("row_id"))
    lines = entries.join(shared, "row_id", "left_semi")
    distinct_lines = lines.groupBy(*entries.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct_lines.groupBy("row_id")
            .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("copies").alias("n_lines"))
            .where(F.col("n_variants") > 1)
            .select("row_id", "n_variants", F.col("n_lines").cast("long")))


def collection_conflicts(lineage: DataFrame) -> DataFrame:
    """Items whose lines name several collections (the item keeps one of them).

    ``lineage`` has one row per line that went into an item: id and collection.
    """
    per_value = (lineage.where(F.col("collection").isNotNull())
                 .groupBy("id", "collection").agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_collections"),
                 F.sort_array(F.collect_list(F.struct(F.col("collection").alias("name"),
                                                      F.col("n").alias("count"))))
                 .alias("collections"))
            .where(F.col("n_collections") > 1))


def check_flag_texts(entries: DataFrame) -> DataFrame:
    """Each distinct to-check text, its lines and what it counts as."""
    flag = F.col("to_check")
    return entries.groupBy("to_check").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "to_check", "n_lines",
        F.when(flag.isin(FLAG_FALSE, FLAG_TRUE), flag).alias("counts_as"))


def citation_sources(items: DataFrame, citations: DataFrame) -> DataFrame:
    """Per institution and cited catalogue: citations, cited items and their share of all items.

    ``items`` needs id, repo_id and repository.  Citations of no known item count nowhere.
    """
    holdings = items.groupBy("repo_id").agg(F.min("repository").alias("repository"),
                                            F.count(F.lit(1)).alias("_items"))
    per_item = (citations.where(F.col("data_id").isNotNull())
                .groupBy(F.col("data_id").alias("id"), "source").agg(F.count(F.lit(1)).alias("n")))
    cited = (per_item.join(items.select("id", "repo_id"), "id").groupBy("repo_id", "source")
             .agg(F.sum("n").cast("long").alias("n_citations"), F.count(F.lit(1)).alias("n_items")))
    return cited.join(holdings, "repo_id").select(
        "repo_id", "repository", "source", "n_citations", "n_items",
        (F.col("n_items") / F.col("_items")).alias("coverage"))


def alias_coverage(entries: DataFrame, targets: DataFrame) -> DataFrame:
    """Per typed town: its lines, how many reach an institution, and their share.

    Lines are counted per typed pair first, so only distinct pairs meet the aliases.
    """
    pair = ["raw_settlement", "raw_repository"]
    lines = entries.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"))
    known = targets.select(*pair).distinct().withColumn("_known", F.lit(True))
    resolved = F.sum(F.when(F.col("_known"), F.col("n")).otherwise(0))
    return (lines.join(known, pair, "left").groupBy("raw_settlement")
            .agg(F.sum("n").cast("long").alias("n_lines"), resolved.cast("long").alias("n_resolved"))
            .withColumn("share", F.col("n_resolved") / F.col("n_lines")))


def work_witnesses(resolved: DataFrame) -> DataFrame:
    """Per title: the manuscripts, institutions, cities and countries it survives in.

    ``resolved`` needs title, repo_id, raw_repository, idno, city_id and country.
    """
    manuscripts = resolved.where(F.col("title").isNotNull()).select(
        "title", "repo_id", "raw_repository", "idno", "city_id", "country").distinct()
    manuscript = F.struct("repo_id", "raw_repository", "idno")
    return manuscripts.groupBy("title").agg(
        F.count_distinct(manuscript).alias("n_manuscripts"),
        F.count_distinct("repo_id").alias("n_institutions"),
        F.count_distinct("city_id").alias("n_cities"),
        F.count_distinct("country").alias("n_countries"))
