"""Resolution of raw catalogue lines to the authority list through the aliases.

A line resolves when its typed town and institution equal (exactly, NULL never
matching) the typed pair of an alias row whose id names an institution.  A
line matching several such alias rows is repeated once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire import schemas
from quire.operators.sizing import broadcast_if_small

ALIAS_KEY = ["raw_settlement", "raw_repository"]
PLACE_COLUMNS = ["institution", "city", "city_id", "country"]


def alias_targets(aliases: DataFrame, institutions: DataFrame) -> DataFrame:
    """Alias rows that reach an institution, with that institution's name and place.

    Joining aliases to institutions first (both small) and then the lines to the
    result once gives the same multiset as joining the lines to each in turn.
    """
    inst = institutions.select("repo_id", *PLACE_COLUMNS)
    return (aliases.where(F.col("raw_settlement").isNotNull()
                          & F.col("raw_repository").isNotNull()
                          & F.col("repo_id").isNotNull())
            .join(inst, "repo_id", "inner")
            .select(*ALIAS_KEY, "repo_id", *PLACE_COLUMNS))


def join_aliases(entries: DataFrame, targets: DataFrame, checked: bool = False) -> DataFrame:
    """Inner equi-join of lines to resolving alias rows on the typed pair.

    The alias side is broadcast after a size check (unless ``checked`` says the
    caller already decided), so the one typed pair that holds a large share of
    all lines causes no skewed shuffle; beyond the limit the join shuffles and
    adaptive execution splits the skewed key.
    """
    return entries.join(targets if checked else broadcast_if_small(targets), ALIAS_KEY, "inner")


def resolve_entries(entries: DataFrame, aliases: DataFrame, institutions: DataFrame,
                    columns: list[str] | None = None,
                    targets: DataFrame | None = None) -> DataFrame:
    """Resolved lines: the institution's name and place plus the line's own fields.

    ``columns`` narrows the output (for example to what consolidation needs) so
    the scan reads only those columns.  ``targets`` may pass alias targets
    whose broadcast has already been decided by :func:`broadcast_if_small`.
    """
    if targets is None:
        joined = join_aliases(entries, alias_targets(aliases, institutions))
    else:
        joined = join_aliases(entries, targets, checked=True)
    return joined.select(*(columns or schemas.RESOLVED_COLUMNS))


def unresolved_entries(entries: DataFrame, aliases: DataFrame,
                       institutions: DataFrame) -> DataFrame:
    """Lines that reach no institution, each with the reason.

    'no alias' when no alias row has the line's typed pair; 'alias without id'
    when every such alias row lacks an id; 'unknown institution' otherwise.
    """
    known = institutions.select("repo_id").distinct().withColumn("_known", F.lit(True))
    per_pair = (aliases.where(F.col("raw_settlement").isNotNull()
                              & F.col("raw_repository").isNotNull())
                .join(F.broadcast(known), "repo_id", "left")
                .groupBy(*ALIAS_KEY)
                .agg(F.max(F.col("repo_id").isNotNull()).alias("_has_id"),
                     F.max(F.coalesce(F.col("_known"), F.lit(False))).alias("_resolves")))
    matched = entries.join(broadcast_if_small(per_pair), ALIAS_KEY, "left")
    reason = (F.when(F.col("_has_id").isNull(), F.lit("no alias"))
              .when(~F.col("_has_id"), F.lit("alias without id"))
              .when(~F.col("_resolves"), F.lit("unknown institution")))
    return (matched.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*schemas.ENTRY_COLUMNS, "reason"))
