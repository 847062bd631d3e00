"""How the sources of each language differ in their choice of words.

Texts are cut into terms by one translation table, which lowers A-Z and blanks
every separator, and counted per document.  Counts are added up per worker, so
what is shuffled grows with the distinct terms, not with the texts.

Per language, terms in enough of its documents are kept.  A term's share in a
source is compared with its share in another source, or in the whole language,
by the triangular discrimination (p-q)^2/(p+q).  Shares are integers, so every
result is exact and does not depend on the order of adding up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import checkpoint_dir

#: A share of one, and what is added to every count so that no share is zero.
SCALE, SMOOTHING = 1_000_000_000, 2
#: Distinct terms that a worker holds before it passes its counts on.
TERMS_HELD = 300_000
#: Most sources of all languages that are sent to every executor.
SOURCES_SENT = 100_000
#: Shares compared at once.
CELLS = 1 << 18

#: Lowers A-Z, keeps a-z and all bytes of characters beyond ASCII, blanks the rest.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32
                   for b in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, occurrences, documents), with an empty term for every group seen."""
    names = ["lang", "source", "term", "n", "docs"]
    groups: dict[tuple, tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in groups.items():
            terms = [b"", *documents]
            columns = [pa.array([lang] * len(terms)), pa.array([source] * len(terms)),
                       pa.array(terms, pa.binary()).cast(pa.string()),
                       pa.array([0, *map(occurrences.__getitem__, documents)], pa.int64()),
                       pa.array([0, *documents.values()], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names)
        groups.clear()

    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            for lang, source, text in zip(part["lang"].to_pylist(), part["source"].to_pylist(),
                                          part["text"].cast(pa.binary()).to_pylist()):
                occurrences, documents = groups.setdefault((lang, source), (Counter(), Counter()))
                own = Counter(text.translate(TERM_BYTES).split())
                occurrences.update(own)
                documents.update(own.keys())
            if sum(len(documents) for _, documents in groups.values()) > TERMS_HELD:
                yield from counted()
    yield from counted()


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A count's smoothed share of ``total``, in billionths."""
    exact = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING).cast("decimal(19,0)")
    return F.call_function("div", exact, (total + SMOOTHING * terms).cast("decimal(19,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Differences of all sources of a language, added up over a partition's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        shares = batch["shares"]
        sizes = np.diff(shares.offsets.to_numpy())
        flat, begin = shares.flatten().to_numpy(), 0
        langs = batch["lang"].to_pylist()
        while begin < len(langs):
            size = max(int(sizes[begin]), 1)
            end = begin + 1
            while end < len(langs) and langs[end] == langs[begin] and (end - begin) * size < CELLS:
                end += 1
            block = flat[:(end - begin) * size].reshape(end - begin, size)
            flat = flat[(end - begin) * size:]
            total = sums.setdefault(langs[begin], np.zeros((size, size), np.int64))
            for i in range(size):
                own = block[:, i:i + 1]
                total[i] += ((own - block) ** 2 // (own + block)).sum(axis=0)
            begin = end
    for lang, total in sums.items():
        for i, row in enumerate(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(row)), pa.array(np.full(len(row), i, np.int32)),
                 pa.array(np.arange(len(row), dtype=np.int32)), pa.array(row)],
                ["lang", "i", "j", "value"])


def compare_sources(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Per (lang, source): its difference from the language's other sources, and its own terms.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has a row for
    every other source of the language, ``term`` one for each of the ``top_terms``
    terms that are most over-used compared with the whole language.  Larger values
    come first, equal ones by item.  Only terms in at least ``min_documents``
    documents of their language count.

    NULL texts, languages and sources are empty ones.  A source without terms is
    compared like any other; without any kept term all differences are 0.  Repeated
    rows count each time; other columns of ``docs`` are not read.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # One shuffle by term serves both sums.  The empty term has the sources without terms as well.
    terms = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
             .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .groupBy("lang", "term")
             .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"),
                  F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
             .where((F.col("docs") >= min_documents) | (F.col("term") == ""))
             .checkpoint(eager=True))

    per_source = (terms.select("lang", "n", F.explode("by_source").alias("source", "own"))
                  .groupBy("lang", "source").agg(F.sum("own").alias("total")))
    sources = per_source.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    langs = (terms.groupBy("lang").agg(F.sum("n").alias("total"),
                                       F.count_if(F.col("term") != "").alias("terms"))
             .join(sources, "lang").checkpoint(eager=True))
    # A language may hold most terms; while all sources fit in memory, no task gets it whole.
    if (langs.agg(F.sum(F.size("sources"))).first()[0] or 0) <= SOURCES_SENT:
        langs = F.broadcast(langs)
    shares = F.transform("sources", lambda s: _share(
        F.coalesce(F.try_element_at("by_source", s.source), F.lit(0)), s.total, F.col("terms")))
    kept = terms.where(F.col("term") != "").join(langs.withColumnRenamed("total", "all"), "lang")

    sums = (kept.select("lang", shares.alias("shares"))
            .mapInArrow(_compare_sources, "lang string, i int, j int, value long")
            .groupBy("lang", "i", "j").agg(F.sum("value").alias("value")))
    place = lambda name: langs.select("lang", F.posexplode("sources").alias(name, f"{name}_source"))
    pairs = (place("i").join(place("j"), "lang").where(F.col("i") != F.col("j"))
             .join(sums, ["lang", "i", "j"], "left")
             .select("lang", F.col("i_source.source").alias("source"), F.lit("pair").alias("part"),
                     F.col("j_source.source").alias("item"),
                     F.coalesce("value", F.lit(0)).alias("value")))

    used = kept.select("lang", "term", _share(F.col("n"), F.col("all"), F.col("terms")).alias("q"),
                       F.explode(F.arrays_zip(shares.alias("p"), F.col("sources").alias("of"))).alias("cell"),
                       "by_source")
    p, q = F.col("cell.p"), F.col("q")
    own = F.coalesce(F.try_element_at("by_source", F.col("cell.of.source")), F.lit(0))
    over = used.where((own > 0) & (p > q)).select(
        "lang", F.col("cell.of.source").alias("source"), F.lit("term").alias("part"),
        F.col("term").alias("item"), _difference(p, q).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), F.col("item").asc())
    # Each task passes on its own first terms only, so a large source is not sorted in one task.
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(over).where(F.col("rank") <= top_terms))
