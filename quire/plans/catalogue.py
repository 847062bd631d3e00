"""The catalogue as a set of lazily derived DataFrames over one data folder.

``Catalogue`` reads the input tables once per session and builds the derived
tables on first use: resolved lines, the numbered duplicate groups, the built
items, the items after replaying the review log, and the citation table after
replaying the citation log.  Numbered tables are checkpointed when first
built, so every query that uses them sees the same ids.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire import schemas
from quire.operators import citations as cit
from quire.operators import consolidate as con
from quire.operators import resolve as res
from quire.operators import reviews as rev
from quire.operators.sizing import broadcast_if_small
from quire.session import checkpoint_dir
from quire.sources.tables import read_table


class Catalogue:
    """Input tables and the tables derived from them."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame],
                 data_dir: str | None = None):
        self.spark = spark
        self.tables = tables
        self.data_dir = data_dir

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str,
                 replaced: dict[str, DataFrame] | None = None) -> "Catalogue":
        """The catalogue of a data folder, with ``replaced`` tables in place of its own."""
        return cls(spark, dict(replaced or {}), data_dir)

    def __getattr__(self, name: str) -> DataFrame:
        """An input table by its name; a folder's tables are read when first used."""
        if name not in schemas.TABLES:
            raise AttributeError(name)
        if name not in self.tables:
            if self.data_dir is None:
                raise AttributeError(name)
            self.tables[name] = read_table(self.spark, self.data_dir, name)
        return self.tables[name]

    # -- consolidation -------------------------------------------------------

    @cached_property
    def alias_targets(self) -> DataFrame:
        """Alias rows that reach an institution, marked for broadcast once if small."""
        return broadcast_if_small(res.alias_targets(self.aliases, self.institutions))

    def resolved(self, columns: list[str] | None = None) -> DataFrame:
        """Resolved lines, optionally narrowed to ``columns``."""
        return res.resolve_entries(self.entries, self.aliases, self.institutions, columns,
                                   targets=self.alias_targets)

    @cached_property
    def groups(self) -> DataFrame:
        """Duplicate groups with their size and item id (checkpointed)."""
        return con.duplicate_groups(self.resolved(con.GROUP_KEY))

    @cached_property
    def item_ids(self) -> DataFrame:
        """The ids of the built items (one per numbered group)."""
        return self.groups.select("id")

    @cached_property
    def built_items(self) -> DataFrame:
        """Items as consolidation builds them, before any review (checkpointed).

        For jobs that read whole items several times: later plans start from the
        stored rows instead of the raw lines, and a lost executor does not
        rebuild them.
        """
        checkpoint_dir(self.spark)
        return self.items_plan().checkpoint(eager=True)

    def items_plan(self, changes: DataFrame | None = None) -> DataFrame:
        """The build of the items as a plan, of which a job computes only the columns it reads.

        Per-item change rows (id, last_op, approval) follow the built columns.  They join
        the narrow numbered groups, so no built item is shuffled for them.
        """
        groups = self.groups if changes is None else self.groups.join(changes, "id", "left")
        return con.build_items(self.resolved(con.LINE_COLUMNS), self.institutions, groups)

    def changed_items(self, changes: DataFrame) -> DataFrame:
        """The built items after per-item change rows, as a plan."""
        return rev.with_changes(self.items_plan(changes))

    def items_among(self, ids: DataFrame) -> DataFrame:
        """The working items with these ids, built from their own lines alone."""
        groups = self.groups.join(ids.select("id"), "id", "left_semi")
        keys = broadcast_if_small(con.with_key(groups).select(*con.KEY_COLUMNS))
        lines = (con.with_key(self.resolved(con.LINE_COLUMNS))
                 .join(keys, con.KEY_COLUMNS, "left_semi").select(*con.LINE_COLUMNS))
        return rev.replay_reviews(con.build_items(lines, self.institutions, groups),
                                  self.judged_reviews)

    # -- reviews ---------------------------------------------------------------

    @cached_property
    def judged_reviews(self) -> DataFrame:
        """Every review with its rejection reason (NULL when accepted)."""
        return rev.judge_reviews(self.reviews, self.item_ids)

    @cached_property
    def items(self) -> DataFrame:
        """The working items: built items after replaying every accepted review.

        This is a plan: a job that reads it once builds only the columns it returns.
        """
        return self.changed_items(rev.latest_changes(self.judged_reviews))

    @cached_property
    def placed_items(self) -> DataFrame:
        """id, repo_id, place and approval of every working item.

        Counts, facets and rankings need no more, so they skip the build of the
        items' lists and maps: the numbered groups give the ids, the authority
        list the places and the latest accepted reviews the approvals.
        """
        places = self.institutions.select("repo_id", "city_id", "city", "country")
        last = rev.latest_changes(self.judged_reviews).select("id", "last_op")
        return (self.groups.select("id", "repo_id").join(places, "repo_id", "left")
                .join(last, "id", "left")
                .select(F.col("id").cast("long"), F.col("repo_id").cast("string"), "city_id", "city",
                        "country", F.coalesce(F.col("last_op") == rev.APPROVE, F.lit(False))
                        .alias("finished")))

    # -- citations -------------------------------------------------------------

    @cached_property
    def judged_adds(self) -> DataFrame:
        """Every add-citation submission with its rejection reason."""
        return cit.judge_adds(self.citation_adds, self.item_ids)

    @cached_property
    def current_citations(self) -> DataFrame:
        """Stored citations after replaying adds and deletes in arrival order."""
        return cit.replay_citation_changes(self.citations, self.judged_adds,
                                           self.citation_deletes)
