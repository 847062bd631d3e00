"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Unit vectors are projected on random directions.  On each sorted projection a
vector collides with those inside a window centred on it; close vectors collide
often, others seldom.  The count a pair needs follows from the binomial
distribution, so that pairs at the threshold pass with the wanted recall.  Pairs
that pass are verified by their exact cosine.

Equal vectors are settled first.  A label's vectors are split into blocks of
bounded size and every two blocks meet in a task of their own, which returns a
count per vector and a forest of links, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import comb, erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.graph import forest, linked_groups


@dataclass(frozen=True)
class Collisions:
    """Number of projections, window half-width and the collisions a pair needs."""

    min_cosine: float = 0.98
    projections: int = 64
    recall: float = 0.9999
    block: int = 4096
    seed: int = 11

    @property
    def half_width(self) -> float:
        """Half the distance of two unit vectors at the threshold."""
        return 0.5 * sqrt(2 - 2 * self.min_cosine)

    @property
    def needed(self) -> int:
        """The highest count that pairs at the threshold reach with the wanted recall."""
        n, hit = self.projections, erf(0.5 / sqrt(2))
        missed = 0.0
        for count in range(n + 1):
            missed += comb(n, count) * hit ** count * (1 - hit) ** (n - count)
            if missed > 1 - self.recall:
                return count
        return n


def close_pairs(left: np.ndarray, right: np.ndarray, rules: Collisions) -> tuple:
    """(row of left, row of right) of the unit vectors found at least ``min_cosine`` alike."""
    lines = np.random.default_rng(rules.seed).normal(size=(left.shape[1], rules.projections))
    mine, theirs = left @ lines, right @ lines
    order = np.argsort(theirs, axis=0)
    begins, ends = np.empty(mine.shape, np.int64), np.empty(mine.shape, np.int64)
    for k in range(rules.projections):
        line = theirs[order[:, k], k]
        begins[:, k] = np.searchsorted(line, mine[:, k] - rules.half_width, "left")
        ends[:, k] = np.searchsorted(line, mine[:, k] + rules.half_width, "right")
    columns = np.ascontiguousarray(order.T)
    found_left, found_right = [], []
    for i in range(len(left)):
        hits = np.concatenate([column[a:b] for column, a, b in
                               zip(columns, begins[i].tolist(), ends[i].tolist())])
        passed = np.flatnonzero(np.bincount(hits, minlength=len(right)) >= rules.needed)
        passed = passed[right[passed] @ left[i] >= rules.min_cosine]
        found_left.append(np.full(len(passed), i))
        found_right.append(passed)
    return np.concatenate(found_left), np.concatenate(found_right)


def vector_groups(vectors: DataFrame, rules: Collisions = Collisions()) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row with vec_id, embedding and label.

    Vectors are compared only under equal labels.  One that is NULL or zero or
    holds NULL or non-finite components, or whose label is NULL, has no links
    and is its own component.  Repeated rows link with each other.  Other
    columns are not read.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", number)
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", "embedding",
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    distinct = (rows.where("usable").groupBy("label", "embedding")
                .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("size", F.size("embedding"))).checkpoint(eager=True)
    blocks = (distinct.groupBy("label", "size").agg(
        F.ceil(F.count(F.lit(1)) / rules.block).alias("blocks")))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks"))
    placed = (distinct.join(blocks, ["label", "size"]).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("label", "size", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high"), "own", "first_id", "copies",
                      "embedding"))

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("first_id", ignore_index=True)
        units = np.array(part["embedding"].tolist(), np.float64)
        units /= np.abs(units).max(axis=1, keepdims=True)
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        ids, copies = part["first_id"].to_numpy(), part["copies"].to_numpy()
        low, high = part["low"].iloc[0], part["high"].iloc[0]
        first, second = (np.flatnonzero(part["own"] == side) for side in (low, high))
        if not len(first) or not len(second):
            return pd.DataFrame({"a": ids[:0], "b": ids[:0], "links": ids[:0]})
        a, b = close_pairs(units[first], units[second], rules)
        a, b = first[a], second[b]
        a, b = a[a != b], b[a != b]
        counts = np.bincount(a, copies[b], len(ids))
        if low != high:
            counts += np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(counts)
        left, right = forest(ids, ids[a], ids[b])
        return pd.DataFrame({"a": np.r_[ids[linked], left], "b": np.r_[ids[linked], right],
                             "links": np.r_[counts[linked], np.zeros(len(left))].astype(np.int64)})

    found = (placed.groupBy("label", "size", "low", "high")
             .applyInPandas(compare, "a long, b long, links long").checkpoint(eager=True))
    links = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    groups = linked_groups(found.where("a != b").select("a", "b"))
    settled = (distinct.join(links, "first_id", "left")
               .join(groups.select(F.col("v").alias("first_id"), F.col("label").alias("group")),
                     "first_id", "left")
               .select("label", "embedding",
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("group", "first_id").alias("component_id")))
    return (rows.join(settled.withColumn("usable", F.lit(True)), ["label", "embedding", "usable"],
                      "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
