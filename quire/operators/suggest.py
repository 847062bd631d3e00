"""Suggestions learned from the curated data: authority ids for unknown typed pairs,
and the shelfmark a reviewer would choose for items whose lines disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.operators.resolve import ALIAS_KEY
from quire.operators.reviews import APPROVE, accepted, latest_per_item
from quire.operators.sizing import broadcast_if_small

# A town typed with this prefix names the same place (an old form of the name).
OLD_TOWN_PREFIX = "old "


def name_key(c: Column) -> Column:
    """Comparable form of a typed name: lower case, punctuation dropped, single spaces."""
    folded = F.lower(F.regexp_replace(c, r"[\s\u00a0]+", " "))
    no_punct = F.regexp_replace(folded, r"[.,;:'\"()\[\]]", "")
    return F.trim(F.regexp_replace(no_punct, " +", " "))


def town_key(c: Column) -> Column:
    """Comparable form of a typed town: as :func:`name_key`, without an 'old' prefix
    or a bracketed region."""
    k = name_key(F.regexp_replace(c, r"\s*\(.*\)", ""))
    return F.when(k.startswith(OLD_TOWN_PREFIX), F.regexp_replace(k, f"^{OLD_TOWN_PREFIX}", "")
                  ).otherwise(k)


# Letters kept from each word when names are compared in abbreviated form
# ('Cath. Libr.' against 'Cathedral Library').
ABBREVIATION_LETTERS = 3


def abbreviation_key(c: Column) -> Column:
    words = F.split(F.regexp_replace(name_key(c), "[\"']", ""), " ")
    return F.concat_ws(" ", F.transform(words, lambda w: F.substring(w, 1,
                                                                     ABBREVIATION_LETTERS)))


# Ways to match a typed pair to known names, from strictest to loosest.  The
# town always takes part: institution names alone repeat across towns.
MATCH_LEVELS = (("pair", ["nk", "tk"]), ("abbreviated pair", ["ak", "tk"]))


def _keys(name: Column, town: Column) -> list[Column]:
    return [name_key(name).alias("nk"), town_key(town).alias("tk"),
            abbreviation_key(name).alias("ak")]


def suggest_aliases(entries: DataFrame, aliases: DataFrame, institutions: DataFrame
                    ) -> DataFrame:
    """Proposed authority ids for typed pairs that no alias row matches.

    Known names come from alias rows whose id is in the authority list and
    from the authority list itself.  A typed pair is compared with them at
    each level of ``MATCH_LEVELS`` in turn (normalised institution and town,
    then abbreviated institution and town).  At a level
    the candidate ids are ranked by how many alias rows support them, and the
    first level with a single best-supported id gives the suggestion;
    ``method`` names that level and ``candidates`` counts the ids at the first
    level with any.  Pairs with no single best candidate get no id.
    """
    alias_names = (aliases.join(institutions.select("repo_id"), "repo_id", "inner")
                   .select("repo_id", F.col("raw_repository").alias("name"),
                           F.col("raw_settlement").alias("town"), F.lit(1).alias("w")))
    own_names = institutions.select("repo_id", F.col("institution").alias("name"),
                                    F.col("city").alias("town"), F.lit(0).alias("w"))
    names = (alias_names.unionByName(own_names).where(F.col("name").isNotNull())
             .select("repo_id", "w", *_keys(F.col("name"), F.col("town"))))

    typed = aliases.where(F.col("raw_repository").isNotNull()
                          & F.col("raw_settlement").isNotNull()).select(*ALIAS_KEY).distinct()
    pairs = (entries.where(F.col("raw_repository").isNotNull()
                           & F.col("raw_settlement").isNotNull())
             .groupBy(*ALIAS_KEY).agg(F.count(F.lit(1)).alias("n_lines")))
    unmatched = pairs.join(broadcast_if_small(typed), ALIAS_KEY, "left_anti")
    joined = unmatched.select("*", *_keys(F.col("raw_repository"), F.col("raw_settlement")))
    for i, (_, key) in enumerate(MATCH_LEVELS):
        support = names.groupBy(*key, "repo_id").agg(F.sum("w").alias("s"))
        ranked = support.groupBy(*key).agg(
            F.count(F.lit(1)).alias(f"_n{i}"),
            F.sort_array(F.collect_list(F.struct("s", (-F.col("repo_id")).alias("r"))),
                         asc=False).alias("_c"))
        lookup = ranked.select(
            *key, f"_n{i}", (-F.col("_c")[0]["r"]).alias(f"_id{i}"),
            ((F.size("_c") == 1) | (F.col("_c")[1]["s"] < F.col("_c")[0]["s"]))
            .alias(f"_one{i}"))
        joined = joined.join(broadcast_if_small(lookup), key, "left")
    repo_id = F.lit(None).cast("long")
    method = F.lit(None).cast("string")
    for i, (label, _) in reversed(list(enumerate(MATCH_LEVELS))):
        hit = F.coalesce(F.col(f"_one{i}"), F.lit(False))
        repo_id = F.when(hit, F.col(f"_id{i}")).otherwise(repo_id)
        method = F.when(hit, F.lit(label)).otherwise(method)
    candidates = F.coalesce(*[F.col(f"_n{i}") for i in range(len(MATCH_LEVELS))], F.lit(0))
    return joined.select("raw_repository", "raw_settlement", "n_lines",
                         repo_id.alias("repo_id"), method.alias("method"),
                         candidates.cast("long").alias("candidates"))


def clean_shelfmark(c: Column) -> Column:
    """A shelfmark without a former-number note, with single plain spaces, trimmed."""
    no_olim = F.regexp_replace(c, r"\s*\(olim[^)]*\)", "")
    return F.trim(F.regexp_replace(no_olim, r"[\s\u00a0]+", " "))


# Ways to pick one spelling from an item's shelfmark histogram.
STRATEGIES = ("most_frequent", "cleaned_most_frequent", "capitalised_most_frequent")


def _proposals(items: DataFrame) -> DataFrame:
    """(id, strategy, proposal) for every item whose lines disagree on a shelfmark."""
    variants = (items.where(F.col("associated_shelfmarks") > 1)
                .select("id", F.explode("shelfmark_hist").alias("v", "c")))

    def top(df: DataFrame, name: str) -> DataFrame:
        best = df.groupBy("id").agg(F.min(F.struct(-F.col("c"), F.col("v"))).alias("b"))
        return best.select("id", F.lit(name).alias("strategy"), F.col("b.v").alias("proposal"))

    cleaned = (variants.select("id", clean_shelfmark(F.col("v")).alias("v"), "c")
               .groupBy("id", "v").agg(F.sum("c").alias("c")))
    # Items without a capitalised spelling fall back to all of theirs, so that every
    # strategy proposes for, and is scored on, the same items.
    is_capital = F.substring("v", 1, 1).rlike("^[A-Z]")
    any_capital = F.max(is_capital).over(Window.partitionBy("id"))
    capital = (variants.withColumn("_any", any_capital)
               .where(is_capital | ~F.coalesce("_any", F.lit(False))).drop("_any"))
    return (top(variants, STRATEGIES[0]).unionByName(top(cleaned, STRATEGIES[1]))
            .unionByName(top(capital, STRATEGIES[2])))


def suggest_best_shelfmark(items: DataFrame, judged_reviews: DataFrame,
                           holdout_buckets: int = 5) -> DataFrame:
    """Proposed shelfmarks for unapproved items whose lines disagree.

    Training examples are the items with disagreeing lines whose latest
    accepted approval set a shelfmark.  Each strategy is scored by how often
    its proposal equals that choice (trailing spaces ignored) on the items
    outside a fixed hash bucket; the best one is applied, and its accuracy on
    the held-out bucket is reported with every suggestion.
    """
    proposals = _proposals(items)
    approvals = latest_per_item(accepted(judged_reviews).where(F.col("op") == APPROVE))
    chosen = approvals.select("id", F.trim(F.col("approval.best_shelfmark")).alias("chosen")
                              ).where(F.col("chosen").isNotNull())
    scored = (proposals.join(chosen, "id", "inner")
              .withColumn("hit", (F.col("proposal") == F.col("chosen")).cast("double"))
              .withColumn("held_out",
                          F.pmod(F.xxhash64("id"), F.lit(holdout_buckets)) == 0))
    accuracy = scored.groupBy("strategy").agg(
        F.avg(F.when(~F.col("held_out"), F.col("hit"))).alias("train_accuracy"),
        F.avg(F.when(F.col("held_out"), F.col("hit"))).alias("holdout_accuracy"))
    best = accuracy.agg(F.max_by(F.struct("strategy", "train_accuracy", "holdout_accuracy"),
                                 F.struct(F.coalesce("train_accuracy", F.lit(-1.0)),
                                          F.col("strategy"))).alias("b")).select("b.*")
    open_items = items.where(~F.col("finished")).select("id")
    return (proposals.join(open_items, "id", "inner")
            .join(F.broadcast(best), "strategy", "inner")
            .select("id", F.col("proposal").alias("suggested_shelfmark"), "strategy",
                    "train_accuracy", "holdout_accuracy"))
