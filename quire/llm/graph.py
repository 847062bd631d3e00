"""Groups of linked records.

Tasks that find many links inside one bucket do not emit them all: ``forest``
reduces the links a task has found to at most one per record with the same
connectivity, so what is shuffled grows with the records, not with their pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.clusters import connected_components


def local_labels(size: int, left: np.ndarray, right: np.ndarray,
                 labels: np.ndarray | None = None) -> np.ndarray:
    """Smallest record number reachable from each of ``size`` records over the links.

    ``labels`` continues from the result of earlier links.
    """
    labels = np.arange(size) if labels is None else labels
    while len(left):
        a, b = labels[left], labels[right]
        open_links = a != b
        if not open_links.any():
            break
        left, right, a, b = (x[open_links] for x in (left, right, a, b))
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels = jumped
    return labels


def forest(records: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple:
    """Links (a, b), one per connected record, joining what the given links join.

    ``left`` and ``right`` hold members of ``records``, which is sorted and unique.
    """
    labels = local_labels(len(records), np.searchsorted(records, left),
                          np.searchsorted(records, right))
    linked = np.flatnonzero(labels != np.arange(len(records)))
    return records[linked], records[labels[linked]]


def linked_groups(links: DataFrame) -> DataFrame:
    """(v, label): the smallest record reachable from every record in links (a, b)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return connected_components(both.distinct())
