"""Citations of items: validation, adds, deletes, replay of the change log, integrity.

Ids of new citations are the largest id present plus one, so deleting the
highest citation frees its id for the next add while lower gaps are never
filled.  Adds alone are numbered in parallel (a global ranking by seq above the
current largest id).  A log mixing adds and deletes needs the sequence of
largest ids, which depends on every earlier delete; replaying the deletes is
the one sequential step (see :func:`replay_changes`).  The log is applied in
ranges of seq with a bounded number of deletes, and one task sees one row per
delete of its range that can reach the largest ids, while the adds, their texts
and the stored table stay distributed.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire import schemas
from quire.functions.text import blank_to_null, is_missing
from quire.operators.ranking import dense_rank
from quire.operators.sizing import broadcast_if_small
from quire.session import checkpoint_dir

UNKNOWN_ITEM = "unknown item"
MISSING_SOURCE = "missing source"
MISSING_PERMALINK = "missing permalink"

CITATION_COLUMNS = schemas.CITATIONS.fieldNames()


def judge_adds(adds: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Every add-citation submission with ``reason`` (NULL when accepted)."""
    known = broadcast_if_small(item_ids.select(F.col("id").alias("_item"))
                               .withColumn("_known", F.lit(True)))
    joined = adds.join(known, F.col("data_id") == F.col("_item"), "left")
    reason = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_ITEM))
              .when(is_missing("source"), F.lit(MISSING_SOURCE))
              .when(is_missing("permalink"), F.lit(MISSING_PERMALINK)))
    return joined.withColumn("reason", reason).drop("_item", "_known")


def validate_citation_adds(judged: DataFrame) -> DataFrame:
    return judged.select("seq", "data_id", "reason")


def _normalized(adds: DataFrame) -> DataFrame:
    return adds.select("seq", "data_id", blank_to_null("source").alias("source"),
                       blank_to_null("identifier").alias("identifier"),
                       blank_to_null("permalink").alias("permalink"))


def largest_id(citations: DataFrame) -> Column:
    """Scalar: the largest citation id, 0 for an empty table."""
    return citations.select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()


def next_citation_id(citations: DataFrame) -> DataFrame:
    """One row: the id the next accepted citation would receive."""
    return citations.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).cast("long").alias("next_id"))


def add_citations(citations: DataFrame, judged: DataFrame) -> DataFrame:
    """Stored citations plus the accepted adds, numbered above the largest id by seq."""
    ok = _normalized(judged.where(F.col("reason").isNull()))
    numbered = dense_rank(ok, [F.col("seq").asc()], id_col="_r")
    added = numbered.select((F.col("_r") + largest_id(citations)).alias("id"), "data_id",
                            "source", "identifier", "permalink")
    return citations.select(*CITATION_COLUMNS).unionByName(added)


def delete_citations(citations: DataFrame, deletes: DataFrame) -> DataFrame:
    """Stored citations whose id no delete request names."""
    ids = broadcast_if_small(deletes.select("id").distinct())
    return citations.join(ids, "id", "left_anti").select(*CITATION_COLUMNS)


# Most deletes that are replayed together, in one task.
DELETES_TOGETHER = 500_000

# Row kinds of the allocation fold: stored ids and delete requests in, and
# stored ids, runs of adds, holes and removals out.
_STORED, _DELETE, _RUN, _HOLE, _END, _REMOVED = 0, 1, 2, 3, 4, 5

_FOLD_OUT = T.StructType([T.StructField("kind", T.IntegerType()),
                          T.StructField("key", T.LongType()),
                          T.StructField("lo", T.LongType()),
                          T.StructField("hi", T.LongType()),
                          T.StructField("c", T.LongType())])


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replay delete requests against the largest ids, one run of adds at a time.

    Input rows, in order: the stored ids taking part (ascending), then one row
    per delete with ``pos``, its position among adds and deletes by seq (so
    the k-th delete has pos - k adds before it), and an end row whose ``pos``
    is the total number of adds.  No column holds NULL: pandas would turn ids
    into floats, which round above 2**53.  The adds between two deletes take
    consecutive ids above the largest id present, so each run is one interval.
    Alive ids are kept as ascending intervals (all at or below the largest id)
    plus a set of deleted ids inside them; a delete of the largest id walks
    down past such holes, each of which is passed at most once.  Every delete
    that removes a citation is told with the id and, for an added one, the
    number of the add.
    """
    los: list[int] = []
    his: list[int] = []
    src: list[tuple[int, int]] = []
    out: dict[tuple[int, int], list[int]] = {}
    holes: set[int] = set()
    removed: list[tuple[int, ...]] = []
    top = 0
    allocated = 0
    runs = 0

    def set_hi(value: int) -> None:
        his[-1] = value
        out[src[-1]][1] = value

    def interval_of(x: int) -> int:
        """The interval holding ``x``, or -1 if no citation has that id."""
        i = bisect.bisect_right(los, x) - 1
        return i if i >= 0 and x <= his[i] and x not in holes else -1

    for pdf in batches:
        for kind, pos, target in zip(pdf["kind"].tolist(), pdf["pos"].tolist(),
                                     pdf["target"].tolist()):
            if kind == _STORED:
                los.append(target)
                his.append(target)
                src.append((_STORED, target))
                out[(_STORED, target)] = [target, target, 0]
                top = target
                continue
            adds_before = pos if kind == _END else pos - (runs + 1)
            r = adds_before - allocated
            if r > 0:
                los.append(top + 1)
                his.append(top + r)
                src.append((_RUN, runs))
                out[(_RUN, runs)] = [top + 1, top + r, allocated]
                top += r
                allocated += r
            runs += 1
            if kind == _END:
                continue
            x = target
            found = interval_of(x)
            if found < 0:
                continue
            added = out[src[found]][2] + x - los[found] + 1 if src[found][0] == _RUN else 0
            removed.append((_REMOVED, pos, x, x, added))
            if x < top:
                holes.add(x)
                continue
            set_hi(x - 1)
            while los:
                if his[-1] < los[-1]:
                    los.pop()
                    his.pop()
                    src.pop()
                elif his[-1] in holes:
                    holes.discard(his[-1])
                    set_hi(his[-1] - 1)
                else:
                    break
            top = his[-1] if los else 0
    rows = [(kind, key, lo, hi, c) for (kind, key), (lo, hi, c) in out.items()]
    rows += [(_HOLE, h, h, h, 0) for h in holes]
    rows += removed
    yield pd.DataFrame(rows, columns=_FOLD_OUT.fieldNames(), dtype="int64")


def _largest_ids(citations: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest stored ids."""
    ranked = dense_rank(citations.select("id"), [F.col("id").desc()], id_col="_r")
    return ranked.where(F.col("_r") <= k).select("id")


def replay_citation_changes(citations: DataFrame, judged_adds: DataFrame,
                            deletes: DataFrame) -> DataFrame:
    """Citations after adds and deletes interleaved by seq."""
    return replay_changes(citations, judged_adds, deletes)[0]


def replay_changes(citations: DataFrame, judged_adds: DataFrame, deletes: DataFrame,
                   deletes_together: int = DELETES_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """Citations after the change log, and which citation each delete removed.

    The log is cut into ranges of seq that hold at most ``deletes_together``
    deletes; each range is applied to the checkpointed result of the one before.
    The second result has, for every delete that removed a citation, its seq
    and that citation's id and data_id.
    """
    checkpoint_dir(citations.sparkSession)
    deletes = deletes.where(F.col("id").isNotNull())
    removals, after = None, None
    for last in _range_ends(deletes, deletes_together):
        def in_range(log: DataFrame) -> DataFrame:
            log = log if after is None else log.where(F.col("seq") > after)
            return log if last is None else log.where(F.col("seq") <= last)

        if after is not None:
            citations = citations.checkpoint(eager=True)
        citations, removed = _replay_range(citations, in_range(judged_adds), in_range(deletes))
        removals = removed if removals is None else removals.unionByName(removed)
        after = last
    return citations, removals


def _range_ends(deletes: DataFrame, together: int) -> list[int | None]:
    """The last seq of each range of the log; None stands for its end."""
    if deletes.count() <= together:
        return [None]
    ranked = dense_rank(deletes.select("seq"), [F.col("seq").asc()], id_col="_r")
    ends = (ranked.groupBy(F.floor((F.col("_r") - 1) / together).alias("_range"))
            .agg(F.max("seq").alias("last")).orderBy("_range").collect())
    return [row["last"] for row in ends[:-1]] + [None]


def _replay_range(citations: DataFrame, judged_adds: DataFrame,
                  deletes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Citations after one range of the log, and the citations its deletes removed.

    Each delete removes at most one id, so with d deletes the largest id never
    falls below the (d+1)-th largest stored id (the boundary): stored ids
    under it are removed exactly when some delete names them (an anti-join),
    and deletes naming ids under it cannot change any new id.  The remaining
    deletes are replayed in seq order by :func:`_fold`, which sees one row per
    delete; the adds between two deletes form one run of consecutive ids, so
    every add's id follows from its rank among the adds and its position among
    adds and deletes, both computed with parallel rankings.
    """
    spark = citations.sparkSession
    ok = _normalized(judged_adds.where(F.col("reason").isNull()))
    n_deletes = deletes.count()
    n_adds = ok.count()
    if citations.count() <= n_deletes + 1:
        top_stored, boundary = citations.select("id"), None
    else:
        top_stored = _largest_ids(citations, n_deletes + 1)
        boundary = top_stored.agg(F.min("id")).scalar()
    relevant = deletes if boundary is None else deletes.where(F.col("id") >= boundary)

    marked = (ok.select("seq", F.lit(True).alias("is_add"), F.lit(None).cast("long").alias("id"))
              .unionByName(relevant.select("seq", F.lit(False).alias("is_add"), "id")))
    overall = dense_rank(marked, [F.col("seq").asc()], id_col="_p")
    add_rank = dense_rank(ok.select("seq"), [F.col("seq").asc()], id_col="_a")
    fold_in = (top_stored.select(F.lit(_STORED).alias("kind"), F.col("id").alias("pos"),
                                 F.col("id").alias("target"))
               .unionByName(overall.where(~F.col("is_add")).select(
                   F.lit(_DELETE).alias("kind"), F.col("_p").alias("pos"),
                   F.col("id").alias("target")))
               .unionByName(spark.range(1).select(F.lit(_END).alias("kind"),
                                                  F.lit(n_adds).cast("long").alias("pos"),
                                                  F.lit(0).cast("long").alias("target"))))
    ordered = (fold_in.where(F.col("target").isNotNull()).repartition(1)
               .sortWithinPartitions("kind", "pos"))
    state = ordered.mapInPandas(_fold, _FOLD_OUT).checkpoint(eager=True)

    holes = state.where(F.col("kind") == _HOLE).select(F.col("key").alias("_hole"))
    holes = broadcast_if_small(holes)
    run_starts = broadcast_if_small(state.where(F.col("kind") == _RUN).select(
        F.col("key").alias("_run"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
        F.col("c").alias("_c")))
    numbered = (ok.join(add_rank, "seq")
                .join(overall.where(F.col("is_add")).select("seq", "_p"), "seq")
                .withColumn("_run", F.col("_p") - F.col("_a"))
                .join(run_starts, "_run")
                .withColumn("id", F.col("_lo") + F.col("_a") - F.col("_c") - 1)
                .where(F.col("id") <= F.col("_hi")))
    added = numbered.join(holes, F.col("id") == F.col("_hole"), "left_anti")

    kept = broadcast_if_small(state.where((F.col("kind") == _STORED)
                                          & (F.col("hi") >= F.col("lo")))
                              .select(F.col("key").alias("_sid")))
    high = (citations.join(kept, F.col("id") == F.col("_sid"), "left_semi")
            .join(holes, F.col("id") == F.col("_hole"), "left_anti"))
    removed = (state.where(F.col("kind") == _REMOVED)
               .select(F.col("key").alias("_p"), F.col("lo").alias("id"), F.col("c").alias("_a"))
               .join(overall.where(~F.col("is_add")).select("seq", "_p"), "_p"))
    removed_adds = (removed.where(F.col("_a") > 0).select("seq", "id", "_a")
                    .join(add_rank.select(F.col("seq").alias("_added"), "_a"), "_a")
                    .join(ok.select(F.col("seq").alias("_added"), "data_id"), "_added"))
    removed_stored = (removed.where(F.col("_a") == 0).select("seq", "id")
                      .join(citations.select("id", "data_id"), "id"))
    parts, removals = [high, added], [removed_adds, removed_stored]
    if boundary is not None:
        low = citations.where(F.col("id") < boundary)
        first = (deletes.where(F.col("id") < boundary).groupBy("id")
                 .agg(F.min("seq").alias("seq")))
        named = broadcast_if_small(first.select(F.col("id").alias("_del")))
        parts.append(low.join(named, F.col("id") == F.col("_del"), "left_anti"))
        removals.append(first.join(low.select("id", "data_id"), "id"))
    return (reduce(DataFrame.unionByName, [p.select(*CITATION_COLUMNS) for p in parts]),
            reduce(DataFrame.unionByName, [r.select("seq", "id", "data_id") for r in removals]))


def citation_key_violations(items: DataFrame, citations: DataFrame) -> DataFrame:
    """Ids that are NULL or shared by several rows, in items and in citations."""
    def breaches(df: DataFrame, name: str) -> DataFrame:
        return (df.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
                .where((F.col("n") > 1) | F.col("id").isNull())
                .select(F.lit(name).alias("table_name"), "id", "n"))
    return breaches(items.select("id"), "items").unionByName(
        breaches(citations.select("id"), "citations"))


def orphan_citations(citations: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Citations whose non-NULL data_id names no item."""
    ids = broadcast_if_small(item_ids.select(F.col("id").alias("_item")))
    return (citations.where(F.col("data_id").isNotNull())
            .join(ids, F.col("data_id") == F.col("_item"), "left_anti")
            .select(*CITATION_COLUMNS))


def duplicate_citations(citations: DataFrame) -> DataFrame:
    """Identical citations (NULL equal to NULL) stored under several ids."""
    return (citations.groupBy("data_id", "source", "identifier", "permalink")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("n") > 1))


def item_citations(citations: DataFrame, item_id: int) -> DataFrame:
    """The citations of one item."""
    return citations.where(F.col("data_id") == F.lit(item_id)).select(*CITATION_COLUMNS)


def citation_count(citations: DataFrame, item_id: int) -> DataFrame:
    """One row: the number of citations of one item."""
    return item_citations(citations, item_id).agg(F.count(F.lit(1)).alias("n"))


def citation_counts(citations: DataFrame) -> DataFrame:
    """data_id and its number of citations (NULL data_id excluded)."""
    return (citations.where(F.col("data_id").isNotNull())
            .groupBy("data_id").agg(F.count(F.lit(1)).alias("n_refs")))


def with_citation_counts(items: DataFrame, citations: DataFrame) -> DataFrame:
    """Items with ``n_refs``, 0 when an item has no citation."""
    counts = citation_counts(citations)
    joined = items.join(counts, F.col("id") == F.col("data_id"), "left")
    return joined.drop("data_id").withColumn("n_refs", F.coalesce(F.col("n_refs"), F.lit(0)))


REFERENCES = "array<struct<id:bigint,source:string,identifier:string,permalink:string>>"


def with_references(items: DataFrame, citations: DataFrame) -> DataFrame:
    """Items with ``refs``, their citations in order of id; an empty list without any."""
    refs = (citations.where(F.col("data_id").isNotNull()).groupBy("data_id")
            .agg(F.sort_array(F.collect_list(F.struct("id", "source", "identifier", "permalink")))
                 .alias("refs")))
    return (items.join(refs, F.col("id") == F.col("data_id"), "left")
            .select(*items.columns, F.coalesce("refs", F.array().cast(REFERENCES)).alias("refs")))
