"""Groups of items sharing digitisation URLs: connected components with Spark joins.

Every URL shared by several items is turned into links from each of its items
to the URL's smallest item id (a star, never all pairs), then components are
found by repeated min-label propagation over the links with pointer jumping
(each label replaced by its own label), which shortens long chains in few
rounds.  Every round is checkpointed so lineage stays short, and the loop ends
when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import checkpoint_dir


def url_links(items: DataFrame, prefix: str = "http") -> DataFrame:
    """(id, url) for every URL key of an item's urls map that starts with ``prefix``."""
    keys = items.select("id", F.explode(F.map_keys("urls")).alias("url"))
    return keys.where(F.col("url").startswith(prefix)).distinct()


def _stars(links: DataFrame) -> DataFrame:
    """Undirected edges from each item to the smallest item of each shared URL."""
    hubs = links.groupBy("url").agg(F.min("id").alias("hub"), F.count(F.lit(1)).alias("n"))
    edges = (links.join(hubs.where(F.col("n") > 1), "url")
             .where(F.col("id") != F.col("hub")).select(F.col("id").alias("a"),
                                                        F.col("hub").alias("b")))
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, label) where label is the smallest vertex of the component.

    ``edges`` has columns a and b and lists every edge in both directions.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = (edges.groupBy(F.col("a").alias("v"))
              .agg(F.least(F.min("b"), F.col("a")).alias("label"))
              .select("v", "label")).checkpoint(eager=True)
    while True:
        # Each vertex takes the smallest label among itself and its neighbours ...
        offered = (edges.join(labels.withColumnRenamed("v", "b"), "b")
                   .groupBy(F.col("a").alias("v")).agg(F.min("label").alias("offer")))
        stepped = (labels.join(offered, "v", "left")
                   .select("v", F.least("label", F.coalesce("offer", "label")).alias("label")))
        # ... then jumps to its label's label.
        parents = stepped.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        jumped = (stepped.join(parents, "label", "left")
                  .select("v", F.least("label", F.coalesce("grand", "label")).alias("label"))
                  ).checkpoint(eager=True)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels


def url_clusters(items: DataFrame) -> DataFrame:
    """id, cluster (smallest id of its group) and cluster_size, for groups of 2+ items."""
    checkpoint_dir(items.sparkSession)
    links = url_links(items).checkpoint(eager=True)
    components = connected_components(_stars(links))
    sizes = components.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "label")
            .select(F.col("v").alias("id"), F.col("label").alias("cluster"), "cluster_size")
            .where(F.col("cluster_size") > 1))
