"""Size checks that decide whether a join side may be broadcast.

Explicit checks are used where the side is cheap to count: the fixed alias
and authority tables, checkpointed tables and input logs.  A side that is
itself the result of a large aggregation is joined without a hint: adaptive
execution measures it once its shuffle is written and broadcasts it only
when that measured size is small, with no second pass over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension side may have to be broadcast.  The alias
# and authority tables hold a few thousand rows; anything far larger is joined
# with a shuffle, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    The check counts at most ``limit + 1`` rows of the (small) side, so it stays
    cheap even when the side turns out to be large; above the limit the side is
    returned unchanged and the join shuffles both sides on their keys.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
