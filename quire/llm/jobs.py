"""The operators of this package applied to whole tables of a data folder.

Each job takes a session and a folder that holds one Parquet dataset per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (divergence, language_model, licenses, lines, merge_dropout, packing, periodic,
                       personal_data, quality, repeats, simhash, vectors)
from quire.session import checkpoint_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; the session gets its shared checkpoint folder."""
    checkpoint_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it is kept."""
    return quality.measure_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "whole_ratio", "bad_chunk_share")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by SimHash distance."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed windows, with a checksum."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)")
              .alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(text(F.filter("spans", lambda s: s.by_pattern)), 256)
                        .alias("base_sha256"), text(F.col("spans")).alias("spans"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.vector_groups(read_table(spark, data_dir, "embeddings"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what remains."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every line of the documents."""
    return lines.line_groups(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document under a model learned from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_documents(read_table(spark, data_dir, "documents"), held_out)


def varied_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with a tenth of all merges dropped."""
    return merge_dropout.encode_texts(read_table(spark, data_dir, "documents"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every text, with digests of all runs and of what collapsing leaves."""
    found = periodic.collapse_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r.start.cast("string"), F.lit(","),
                                                   r.length.cast("string"), F.lit(","),
                                                   r.period.cast("string"), F.lit("\n")))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every source of a language differs from the others, and the terms it over-uses."""
    return divergence.compare_sources(read_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of licenses in every document, and the labels of all names and notices found."""
    found = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    starts = F.transform(F.filter("found", lambda f: f.is_name), lambda f: f.start)
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(
        F.transform(spans, lambda f: f.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(F.filter("found", lambda f: f.is_name)).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f.share)), F.lit(0.0)).alias("score"))
