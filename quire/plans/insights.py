"""Jobs that look for likely errors and propose fixes: URL clusters, estimates, suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import clusters, estimates, suggest
from quire.plans.catalogue import Catalogue
from quire.session import checkpoint_dir


def url_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items linked by shared digitisation URLs, directly or through a chain."""
    return clusters.url_clusters(Catalogue.from_dir(spark, data_dir).items_plan())


def approx_distinct_shelfmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shelfmark spellings per institution over all resolved lines."""
    cat = Catalogue.from_dir(spark, data_dir)
    return estimates.approx_distinct_shelfmarks(cat.resolved(["repo_id", "shelfmark"]))


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the lines per item."""
    return estimates.approx_line_quantiles(Catalogue.from_dir(spark, data_dir).groups)


def suggest_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed authority ids for typed (institution, town) pairs with no alias."""
    cat = Catalogue.from_dir(spark, data_dir)
    return suggest.suggest_aliases(cat.entries, cat.aliases, cat.institutions)


def suggest_best_shelfmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed shelfmarks for unapproved items whose lines disagree."""
    checkpoint_dir(spark)
    cat = Catalogue.from_dir(spark, data_dir)
    items = cat.items.select("id", "finished", "associated_shelfmarks", "shelfmark_hist")
    return suggest.suggest_best_shelfmark(items.checkpoint(eager=True), cat.judged_reviews)
