"""quire: consolidate and curate manuscript catalogue records with Spark.

Raw catalogue lines are resolved against an alias table and an authority list,
lines describing one manuscript are merged into items (with variant counts,
agreed values and lineage), reviewers' approvals and citation changes are
applied as batches, and the state is exported to and restored from Parquet
snapshots.  Every operator is a function from DataFrames to DataFrames.
"""

from quire.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
