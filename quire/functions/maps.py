"""Column functions over the value histograms (map of text to count)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIR = T.StructType([T.StructField("name", T.StringType(), True),
                     T.StructField("count", T.LongType(), True)])


def histogram_entries(m: Column | str) -> Column:
    """A histogram as a list of (name, count) pairs; NULL gives an empty list."""
    m = F.col(m) if isinstance(m, str) else m
    pairs = F.transform(F.map_entries(m),
                        lambda e: F.struct(e["key"].alias("name"), e["value"].alias("count")))
    return F.coalesce(pairs, F.array().cast(T.ArrayType(PAIR)))


def sorted_entries(m: Column | str) -> Column:
    """Map entries in key order, so two histograms can be compared for equality."""
    m = F.col(m) if isinstance(m, str) else m
    return F.array_sort(F.map_entries(m))
