"""Review submissions: validation, normalisation and their effect on the items.

A review is an approval (which overwrites the eight editable fields and marks
the item approved) or an unapproval (which clears the approved flag and keeps
the edits).  Submissions are applied by arrival order ``seq``; the state after
any batch equals applying them one at a time, because each item's state
depends only on its accepted review with the largest seq and its accepted
approval with the largest seq.  Both are found with one aggregation keyed by
item id, which combines partially on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.functions.text import (blank_to_null, is_missing, is_valid_boolean, parse_boolean,
                                  shown_boolean, shown_text)
from quire.operators.ranking import dense_rank
from quire.operators.sizing import broadcast_if_small

APPROVE, UNAPPROVE = "approve", "unapprove"

# Rejection reasons, in the order they are checked.
UNKNOWN_ITEM = "unknown item"
UNKNOWN_OP = "unknown op"
MISSING_SHELFMARK = "missing shelfmark"
BAD_BOOLEAN = "bad boolean"


def normalized_fields() -> list[Column]:
    """The eight editable values an approval would store."""
    return ([blank_to_null(c).alias(c) for c in schemas.REVIEW_TEXT_FIELDS]
            + [parse_boolean("belatedly_compiled").alias("belatedly_compiled")])


def normalize_review_fields(reviews: DataFrame) -> DataFrame:
    """Each approval's form text as stored values, with ``bool_valid``."""
    return (reviews.where(F.col("op") == APPROVE)
            .select("seq", "id", *normalized_fields(),
                    is_valid_boolean("belatedly_compiled").alias("bool_valid")))


def _known(ids: DataFrame, key: str) -> DataFrame:
    return broadcast_if_small(ids.select(F.col("id").alias(key)).withColumn("_known", F.lit(True)))


def judge_reviews(reviews: DataFrame, item_ids: DataFrame) -> DataFrame:
    """Every review with ``reason``: why it is rejected, or NULL when accepted."""
    joined = reviews.join(_known(item_ids, "id"), "id", "left")
    op = F.col("op")
    reason = (F.when(F.col("_known").isNull(), F.lit(UNKNOWN_ITEM))
              .when(~op.isin(APPROVE, UNAPPROVE) | op.isNull(), F.lit(UNKNOWN_OP))
              .when((op == APPROVE) & is_missing("best_shelfmark"), F.lit(MISSING_SHELFMARK))
              .when((op == APPROVE) & ~is_valid_boolean("belatedly_compiled"),
                    F.lit(BAD_BOOLEAN)))
    return joined.withColumn("reason", reason).drop("_known")


def validate_reviews(judged: DataFrame) -> DataFrame:
    """seq, id, op and the rejection reason of every review."""
    return judged.select("seq", "id", "op", "reason")


def rejected(judged: DataFrame) -> DataFrame:
    """The quarantine: rejected submissions with their reason."""
    return judged.where(F.col("reason").isNotNull())


def accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNull())


def latest_changes(judged: DataFrame) -> DataFrame:
    """Per item: the op of its latest accepted review and its latest accepted approval.

    ``last_op`` is the op of the accepted review with the largest seq;
    ``approval`` holds the normalised fields of the accepted approval with the
    largest seq (NULL if there is none).
    """
    return from_latest(latest_per_item(accepted(judged)))


def latest_per_item(ok: DataFrame) -> DataFrame:
    """Per item of accepted reviews: ``last`` (seq, op) and ``approval`` (seq, fields).

    Both are maxima by seq, so partial results combine in any order and a batch
    seen twice changes nothing; the same aggregation keeps the state of the
    review stream.
    """
    is_approve = F.col("op") == APPROVE
    approval = F.struct(F.col("seq"), *normalized_fields())
    return ok.groupBy("id").agg(
        F.max(F.struct(F.col("seq"), F.col("op"))).alias("last"),
        F.max(F.when(is_approve, approval)).alias("approval"))


def from_latest(latest: DataFrame) -> DataFrame:
    """The change rows :func:`replay_with` applies, from :func:`latest_per_item`."""
    return latest.select("id", F.col("last.op").alias("last_op"), "approval")


def undoing_changes(judged: DataFrame) -> DataFrame:
    """Change rows of the accepted approvals, after which every unapproved item is not finished."""
    op = F.col("op")
    approval = F.struct(F.col("seq"), *normalized_fields())
    latest = judged.where(op.isin(APPROVE, UNAPPROVE)).groupBy("id").agg(
        F.max(op == UNAPPROVE).alias("_undone"),
        F.max(F.when((op == APPROVE) & F.col("reason").isNull(), approval)).alias("approval"))
    return latest.select("id", F.when(F.col("_undone"), F.lit(UNAPPROVE))
                         .when(F.col("approval").isNotNull(), F.lit(APPROVE)).alias("last_op"),
                         "approval")


def with_changes(joined: DataFrame) -> DataFrame:
    """The items of rows that also hold their change (last_op and approval, NULL without one)."""
    last = F.col("last_op")
    return _changed(joined, F.when(last.isNull(), F.col("finished")).otherwise(last == APPROVE))


def _changed(joined: DataFrame, finished: Column) -> DataFrame:
    has_approval = F.col("approval").isNotNull()
    cols = []
    for name in schemas.ITEM_COLUMNS:
        if name in schemas.EDITABLE_FIELDS:
            cols.append(F.when(has_approval, F.col(f"approval.{name}"))
                        .otherwise(F.col(name)).alias(name))
        elif name == "finished":
            cols.append(finished.alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def _join_changes(items: DataFrame, changes: DataFrame) -> DataFrame:
    # The change rows come from an aggregation over the log; adaptive execution
    # broadcasts them when their measured size is small.
    c = changes.withColumnRenamed("id", "_cid")
    return items.join(c, F.col("id") == F.col("_cid"), "left")


def replay_reviews(items: DataFrame, judged: DataFrame) -> DataFrame:
    """Items after every accepted review, approvals and unapprovals mixed, by seq."""
    return replay_with(items, latest_changes(judged))


def replay_with(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply per-item change rows (id, last_op, approval) to the items."""
    return with_changes(_join_changes(items, changes))


def split_by_ids(items: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items with one of these ids, and all others; no item is shuffled to tell them apart.

    Item ids are dense, so the ids fit in one bit each: a row per 64 of them is broadcast.
    """
    place = F.col("id").bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bits = broadcast_if_small(ids.groupBy(F.shiftright("id", 6).alias("_word"))
                              .agg(F.bit_or(bit).alias("_bits")))
    marked = items.join(bits, F.shiftright(items["id"], 6) == F.col("_word"), "left")
    named = F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))
    return tuple(marked.where(which).select(*items.columns) for which in (named, ~named))


def replay_batch(items: DataFrame, judged: DataFrame) -> DataFrame:
    """As :func:`replay_reviews`, for stored items of which the reviews name few.

    Only the named items meet their changes; the others are read and kept as they are.
    """
    changes = latest_changes(judged)
    named, others = split_by_ids(items, changes.select("id"))
    return replay_with(named, changes).unionByName(others.select(*schemas.ITEM_COLUMNS))


def apply_reviews(items: DataFrame, judged: DataFrame) -> DataFrame:
    """Items after the accepted approvals only; the last one per item wins."""
    approvals = judged.where(F.col("op") == APPROVE)
    finished = F.when(F.col("approval").isNotNull(), F.lit(True)).otherwise(F.col("finished"))
    return _changed(_join_changes(items, latest_changes(approvals)), finished)


def undo_approvals(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Items named by any unapprove submission get ``finished`` false; edits stay."""
    ids = broadcast_if_small(
        reviews.where(F.col("op") == UNAPPROVE).select(F.col("id").alias("_uid")).distinct())
    joined = items.join(ids, F.col("id") == F.col("_uid"), "left")
    return joined.select(*[
        (F.when(F.col("_uid").isNotNull(), F.lit(False)).otherwise(F.col("finished"))
         .alias("finished")) if c == "finished" else F.col(c)
        for c in schemas.ITEM_COLUMNS])


def superseded_reviews(judged: DataFrame) -> DataFrame:
    """Accepted approvals overwritten by a later accepted approval of the same item.

    Accepted approvals are numbered globally by (id, seq); the next approval of
    an item is then the row numbered one higher, found with an equi-join on
    unique numbers, so an item with very many approvals is not one task's work.
    """
    ok = accepted(judged).where(F.col("op") == APPROVE).select("id", "seq")
    ranked = dense_rank(ok, [F.col("id").asc(), F.col("seq").asc()], id_col="_r")
    nxt = ranked.select(F.col("_r").alias("_prev_r"), F.col("id").alias("_next_id"),
                        F.col("seq").alias("superseded_by"))
    joined = ranked.join(nxt, (F.col("_r") + 1 == F.col("_prev_r"))
                         & (F.col("id") == F.col("_next_id")), "inner")
    return joined.select("seq", "id", "superseded_by")


def review_diff(built: DataFrame, judged: DataFrame) -> DataFrame:
    """Each editable field whose value the replay changed: id, field, old and new text.

    Only items with an accepted approval can change, so the built items are
    joined to those items' latest approval instead of to the whole replay.
    """
    approvals = latest_changes(judged).where(F.col("approval").isNotNull())
    c = approvals.select(F.col("id").alias("_cid"), "approval")
    joined = built.join(c, F.col("id") == F.col("_cid"), "inner")
    pairs = F.array(*[
        F.struct(F.lit(name).alias("field"),
                 F.col(name).cast("string").alias("old_value"),
                 F.col(f"approval.{name}").cast("string").alias("new_value"))
        for name in schemas.EDITABLE_FIELDS])
    return (joined.select("id", F.explode(pairs).alias("d"))
            .select("id", "d.field", "d.old_value", "d.new_value")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def edit_worksheet(items: DataFrame) -> DataFrame:
    """The prefilled edit form of every item: its editable values as shown text."""
    return items.select("id", *[shown_text(c).alias(c) for c in schemas.REVIEW_TEXT_FIELDS],
                        shown_boolean("belatedly_compiled").alias("belatedly_compiled"))
