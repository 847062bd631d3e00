"""URL clusters, estimates, suggestions and the CSV readers."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import clusters, estimates, suggest
from quire.plans import insights
from quire.plans.catalogue import Catalogue
from quire.sources import tables


@pytest.fixture(scope="module")
def cat(spark, medium_dir):
    return Catalogue.from_dir(spark, medium_dir)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g if len(g) > 1}


def test_url_clusters_match_union_find(spark, cat):
    items = cat.built_items.select("id", "urls").collect()
    by_url = defaultdict(list)
    for r in items:
        for url in (r["urls"] or {}):
            if url.startswith("http"):
                by_url[url].append(r["id"])
    pairs = [(ids[0], other) for ids in by_url.values() for other in ids[1:]]
    expected = _union_find(pairs)
    got = {r["id"]: (r["cluster"], r["cluster_size"])
           for r in clusters.url_clusters(cat.built_items).collect()}
    assert got == expected and got


def test_long_chains_settle(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 300)], "a long, b long")
    edges = chain.unionByName(chain.select(F.col("b").alias("a"), F.col("a").alias("b")))
    labels = {r["v"]: r["label"] for r in clusters.connected_components(edges).collect()}
    assert set(labels.values()) == {1} and len(labels) == 300


def test_distinct_estimates_within_ten_percent(spark, cat):
    resolved = cat.resolved(["repo_id", "shelfmark"])
    exact = {r[0]: r[1] for r in resolved.groupBy("repo_id")
             .agg(F.count_distinct("shelfmark")).collect()}
    approx = {r[0]: r[1] for r in estimates.approx_distinct_shelfmarks(resolved).collect()}
    assert set(exact) == set(approx)
    for repo, n in exact.items():
        assert abs(approx[repo] - n) <= 0.1 * n


def test_quantiles_have_the_right_rank(spark, cat):
    sizes = sorted(r["n"] for r in cat.groups.select("n").collect())
    got = insights.approx_line_quantiles(spark, cat_dir(cat)).first()
    total = len(sizes)
    for q, value in zip((0.5, 0.9, 0.99), (got["p50"], got["p90"], got["p99"])):
        ranks = [i + 1 for i, n in enumerate(sizes) if n == value]
        assert ranks and min(abs(r - q * total) for r in ranks) <= 0.01 * total + 1


def cat_dir(cat):
    return os.path.dirname(cat.entries.inputFiles()[0].replace("file://", ""))


def test_suggested_aliases_recover_held_out_rows(spark, cat):
    known = cat.aliases.join(cat.institutions.select("repo_id"), "repo_id")
    held = known.where(F.pmod(F.xxhash64("raw_repository", "raw_settlement"), F.lit(10)) == 0)
    kept = cat.aliases.subtract(held)
    # Lines made up for the test: held-out pairs typed in other case and spacing.
    variants = held.select(F.upper("raw_repository").alias("raw_repository"),
                           F.concat(F.col("raw_settlement"), F.lit("  ")).alias("raw_settlement"),
                           "repo_id")
    lines = variants.select(F.lit("t").alias("row_id"), "raw_repository", "raw_settlement",
                            *[F.lit(None).cast("string").alias(c)
                              for c in schemas.ENTRY_COLUMNS[3:]])
    out = suggest.suggest_aliases(lines, kept, cat.institutions)
    checked = out.join(variants.withColumnRenamed("repo_id", "truth"),
                       ["raw_repository", "raw_settlement"])
    total = checked.count()
    right = checked.where(F.col("repo_id") == F.col("truth")).count()
    wrong = checked.where(F.col("repo_id").isNotNull() & (F.col("repo_id") != F.col("truth")))
    assert total > 0 and right / total >= 0.8
    # A wrong id may only come from an authority list naming the same institution twice.
    names = cat.institutions.select("repo_id", F.lower("institution").alias("name"))
    confusable = (wrong.join(names, "repo_id")
                  .join(names.withColumnRenamed("repo_id", "truth")
                        .withColumnRenamed("name", "true_name"), "truth")
                  .where(F.col("name") == F.col("true_name")))
    assert confusable.count() == wrong.count()


def test_best_shelfmark_suggestions(spark, cat):
    out = suggest.suggest_best_shelfmark(cat.items, cat.judged_reviews).cache()
    assert out.count() > 0
    assert out.select("strategy").distinct().count() == 1
    disagree = cat.items.where("associated_shelfmarks > 1 AND NOT finished").select("id")
    assert out.select("id").distinct().count() == disagree.count()
    acc = out.select("train_accuracy", "holdout_accuracy").first()
    assert all(a is None or 0.0 <= a <= 1.0 for a in acc)


def test_csv_readers(spark, scratch):
    # Files made up for the test, in the layout of the original exports.
    inst = os.path.join(scratch, "inst.csv")
    with open(inst, "w", encoding="utf-8") as f:
        f.write("﻿repository H-ID,institutional name,City (Place) H-ID,Place name,Country,"
                "GeoNames ID,VIAF identifier,Biblissima Identifier\n"
                '1,"Musée ""Été"", Annexe",20,Aldmoor,Astria,900002,1234567890123456789012,\n')
    corpus = os.path.join(scratch, "corpus.csv")
    with open(corpus, "w", encoding="utf-8") as f:
        f.write("row_id,repository,Settlement,idno,Shelfmark,TRI,Digitisation,ToCheck,"
                "collection,extra\n"
                "r1,Musée,Aldmoor,007,MS 7,Alpha,http://x,True,,z\n")
    row = tables.read_institutions_csv(spark, inst).first()
    assert row["institution"] == 'Musée "Été", Annexe' and row["viaf_id"] == \
        "1234567890123456789012" and row["repo_id"] == 1
    e = tables.read_entries_csv(spark, corpus).first()
    assert e["idno"] == "007" and e["to_check"] == "True" and e["collection"] is None
    assert tables.read_entries_csv(spark, corpus).columns == schemas.ENTRY_COLUMNS


def _flag_texts(spark, data_dir):
    from quire.plans import auditing
    return auditing.check_flag_texts(spark, data_dir)
