"""SimHash near-duplicates found through one-wildcard segment variants.

A 64-bit fingerprint is cut into so few segments that, within the allowed
distance, at least one segment of two fingerprints differs in at most one bit.
Deleting any single bit of that segment at the differing place makes both
equal, so each fingerprint is indexed under every segment with every one of its
bits left out.  Fingerprints that share an index key are compared bit by bit.

Copies are settled first: only distinct fingerprints are indexed.  A key's
members are linked by a forest, never by all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.graph import forest, linked_groups, local_labels
from quire.llm.tokens import ascii_lower_words

SEED = 42
#: Fingerprints compared at once inside a task, which bounds its working memory.
LINK_BUFFER = 1_000_000


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Bits set in over half of the XXH64 hashes of the text's word shingles.

    Repeated shingles count each time; a text of fewer words is one shingle;
    a text without words has fingerprint zero.
    """
    words = ascii_lower_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words, 0)
    stops = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in
                          zip(starts[:last + 1].tolist(), stops.tolist())), np.uint64, last + 1)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 32_768):
        bits = np.unpackbits(hashes[at:at + 32_768].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint16)
    ones = np.flatnonzero(2 * counts > len(hashes))
    return sum(1 << int(bit) for bit in ones)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """doc_id and the text's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words)
                               for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(prints.view(np.int64))],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments, of which one always differs by at most one bit."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def wildcard_keys(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """A row of 64 keys per fingerprint: its segments with one bit left out.

    The left-out bit's number stands in the key's top six bits.
    """
    prints = prints.view(np.uint64)
    keys = np.empty((len(prints), 64), np.uint64)
    for first, width in _segments(max_bits):
        segment = (prints >> np.uint64(first)) & np.uint64(2 ** width - 1)
        for bit in range(width):
            low = segment & np.uint64(2 ** bit - 1)
            high = segment >> np.uint64(bit + 1) << np.uint64(bit)
            keys[:, first + bit] = high | low | np.uint64((first + bit) << 58)
    return keys.view(np.int64)


def _bucket_links(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the members of one large bucket as all close pairs would.

    Members near an earlier pivot join it without being compared with each
    other; afterwards only members outside the largest group are compared with
    all, so that every link between two groups is still found.
    """
    size = len(members)
    labels = np.arange(size)
    near = lambda i: np.flatnonzero(np.bitwise_count(members ^ members[i]) <= max_bits)
    waiting = np.ones(size, bool)
    tested = np.zeros(size, bool)
    for i in range(size):
        if waiting[i]:
            close = near(i)
            waiting[close] = False
            tested[i] = True
            labels = local_labels(size, np.full(len(close), i), close, labels)
    largest = np.bincount(labels).argmax()
    for i in np.flatnonzero((labels != largest) & ~tested):
        close = near(i)
        labels = local_labels(size, np.full(len(close), i), close, labels)
    linked = np.flatnonzero(labels != np.arange(size))
    return members[linked], members[labels[linked]]


def links_by_key(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple:
    """A forest of the close fingerprints among rows that share a key."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order].view(np.uint64)
    records = np.unique(prints)
    left, right, held = [], [], 0
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        a, b = _bucket_links(np.unique(prints[start:start + size]), max_bits)
        left.append(a)
        right.append(b)
    small = np.repeat(sizes <= 64, sizes)
    rows = np.flatnonzero(small)
    for step in range(1, 64):
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            break
        close = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= max_bits]
        left.append(prints[close])
        right.append(prints[close + step])
        held += len(close)
        if held > LINK_BUFFER:
            a, b = forest(records, np.concatenate(left), np.concatenate(right))
            left, right, held = [a], [b], len(a)
    if not left:
        return records[:0], records[:0]
    return forest(records, np.concatenate(left), np.concatenate(right))


def fingerprint_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links that connect distinct fingerprints at most ``max_bits`` apart."""

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wildcard_keys(part, max_bits).ravel()),
                     pa.array(np.repeat(part, 64))], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            a, b = links_by_key(table["key"].to_numpy(), table["fingerprint"].to_numpy(), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keyed = (prints.select("fingerprint").mapInArrow(variants, "key long, fingerprint long")
             .repartition("key"))
    return keyed.mapInArrow(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row of ``docs``.

    component_id is the smallest doc_id reachable over fingerprints that differ
    in at most ``max_bits`` bits.  NULL, empty and blank texts have fingerprint
    zero and link like any other; a repeated row gives a repeated result row;
    columns besides doc_id and text are not read.
    """
    printed = fingerprints(docs, shingle_words).checkpoint(eager=True)
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = linked_groups(fingerprint_links(distinct, max_bits))
    classes = (distinct.join(groups, F.col("fingerprint") == F.col("v"), "left")
               .select("fingerprint", "first_id",
                       F.coalesce("label", "fingerprint").alias("class")))
    smallest = classes.groupBy("class").agg(F.min("first_id").alias("component_id"))
    labelled = classes.join(smallest, "class").select("fingerprint", "component_id")
    return (printed.join(labelled, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 4,
                           max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its near-duplicate group.

    Rows with a NULL doc_id belong to no group that could be named and stay.
    """
    groups = near_duplicate_groups(docs.where(F.col("doc_id").isNotNull()), shingle_words,
                                   max_bits)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
