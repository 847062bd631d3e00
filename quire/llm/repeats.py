"""Exact removal of long byte strings that occur earlier in the corpus.

A string counts as repeated when all its ``length`` bytes also start earlier, in
a document with a smaller id or further up in the same one.

Equal windows of text choose the same anchor inside them (the short string with
the smallest hash), so windows can only be equal where anchors are.  The text
around every anchor that occurs more than once is cut out and aligned on it.
The aligned strings are then sorted column by column, from the right: each round
puts one more symbol in front of every string and updates their order and their
common prefixes, as a collection's Burrows-Wheeler transform is built.  Windows
whose neighbours share ``length`` symbols are equal; the earliest one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 16
#: Bytes hashed at once; positions inside a piece take the low 24 bits of a value.
PIECE = 1 << 23
#: Strings sorted together; anchors are never divided, so a frequent one may exceed it.
TOGETHER = 50_000


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes that start at each place."""
    values, width = data.astype(np.uint64) + np.uint64(1), 1
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93):
        values = values[:-width] * np.uint64(factor) + values[width:]
        values ^= values >> np.uint64(29)
        width *= 2
    return values * np.uint64(0x9E3779B97F4A7C15)


def anchors(data: bytes, length: int = 100) -> tuple[np.ndarray, ...]:
    """(hash, place, first window, last window) of every anchor that windows choose."""
    found = []
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        part = np.frombuffer(data, np.uint8, min(len(data) - at, PIECE + length - 1), at)
        hashes = _hashes(part)
        ranked = (hashes & ~np.uint64((1 << 24) - 1)) | np.arange(len(hashes), dtype=np.uint64)
        span, reach = length - ANCHOR + 1, 1
        while 2 * reach <= span:
            ranked = np.minimum(ranked[:-reach], ranked[reach:])
            reach *= 2
        if span > reach:
            ranked = np.minimum(ranked[:reach - span], ranked[span - reach:])
        places = (ranked & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        last = np.r_[first[1:], len(places)] - 1
        found.append((hashes[places[first]].view(np.int64), places[first] + at, first + at,
                      last + at))
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (
        np.empty(0, np.int64),) * 4


def repeated_windows(groups: np.ndarray, order: np.ndarray, places: np.ndarray,
                     first: np.ndarray, last: np.ndarray, texts: list[bytes],
                     length: int) -> np.ndarray:
    """Which windows (string, start column) equal an earlier one of the same anchor.

    ``groups`` is sorted; ``order`` ranks the strings by document and place.
    Column ``length - ANCHOR`` is where the anchors start.
    """
    left, count = length - ANCHOR, len(groups)
    symbols = np.zeros((left + length, count), np.uint8)
    for i, (text, start) in enumerate(zip(texts, (first - places + left).tolist())):
        symbols[start:start + len(text), i] = np.frombuffer(text, np.uint8)
    opens, closes = first - places + left, last - places + left
    same_group = np.r_[False, groups[1:] == groups[:-1]]
    rows = np.arange(count)                     # the strings in their present order
    common = np.zeros(count, np.int64)          # symbols shared with the string before
    repeated = np.zeros((count, left + 1), bool)
    for column in range(left + length - 1, -1, -1):
        front = symbols[column][rows]
        differs = same_group & np.r_[False, front[1:] != front[:-1]]
        common += 1
        common[~same_group] = 0
        if differs.any():
            moved = np.isin(groups, groups[differs])
            at = np.flatnonzero(moved)
            keys = groups[at] * 256 + front[at]
            sort = np.argsort(keys, kind="stable")
            old, keys = at[sort], keys[sort]
            # Between two neighbours with the same new symbol lies the least common prefix.
            joined = np.r_[False, keys[1:] == keys[:-1]]
            least = np.zeros(len(at), np.int64)
            if joined.any():
                ends = np.empty(2 * joined.sum(), np.int64)
                ends[::2], ends[1::2] = old[:-1][joined[1:]] + 1, old[1:][joined[1:]] + 1
                least[joined] = np.minimum.reduceat(np.r_[common, 0], ends)[::2]
            rows[at], common[at] = rows[old], least
        if column <= left:
            active = (opens[rows] <= column) & (column <= closes[rows])
            rank = np.where(active, order[rows], np.iinfo(np.int64).max)
            starts = np.flatnonzero(common < length)
            earliest = np.repeat(np.minimum.reduceat(rank, starts),
                                 np.diff(np.r_[starts, count]))
            repeated[rows, column] = active & (rank > earliest)
    return repeated


def _repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a partition whose key occurs more than once in it."""
    batches = list(batches)
    if batches:
        table = pa.Table.from_batches(batches)
        keys = table["key"].to_numpy()
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        keep = np.zeros(len(keys), bool)
        keep[order[1:][same]] = keep[order[:-1][same]] = True
        yield from table.filter(pa.array(keep)).to_batches()


def _later_copies(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, ranges) of texts that equal an earlier document's; they go as a whole."""
    digests = (docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
               .select("doc_id", F.sha2("text", 256).alias("digest"),
                       F.octet_length("text").cast("long").alias("size")))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    return (digests.join(first, "digest").where("doc_id != first_id")
            .select("doc_id", whole.alias("ranges")).distinct())


def repeated_ranges(texts: DataFrame, copies: DataFrame, length: int = 100) -> DataFrame:
    """doc_id and ``ranges``: the byte ranges covered by strings that start earlier.

    ``texts`` (doc_id, text) is partitioned by doc_id and read several times, so
    its one shuffle is used again.  ``copies`` holds the ranges of whole copies.
    """
    place = "key long, doc_id long, place int, before int, after int"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                part = part.filter(part["doc_id"].is_valid())
                found = [anchors((text.as_py() or "").encode("utf-8", "surrogatepass"), length)
                         for text in part["text"]]
                if not found:
                    continue
                ids = np.repeat(part["doc_id"].to_numpy(), [len(x[0]) for x in found])
                key, at_byte, first, last = (np.concatenate(column) for column in zip(*found))
                # Distances are small numbers, which shrink well when shuffled.
                rest = (x.astype(np.int32) for x in (at_byte, at_byte - first, last - at_byte))
                yield pa.RecordBatch.from_arrays(list(map(pa.array, (key, ids, *rest))),
                                                 ["key", "doc_id", "place", "before", "after"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part, rows = batch.slice(at, 100), []
                part = part.filter(part["places"].is_valid())
                for doc_id, text, places in zip(*(part[name].to_pylist() for name in
                                                  ("doc_id", "text", "places"))):
                    data = text.encode("utf-8", "surrogatepass")
                    rows += [(*p.values(), doc_id, data[p["place"] - p["before"]:
                                                        p["place"] + p["after"] + length])
                             for p in places]
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, columns, [pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.binary()])),
                    ["key", "place", "before", "after", "doc_id", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by(
            [("key", "ascending"), ("doc_id", "ascending"), ("place", "ascending")])
        key, ids, places, before, after = (table[name].to_numpy().astype(np.int64) for name in
                                           ("key", "doc_id", "place", "before", "after"))
        first, last = places - before, places + after
        begins = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        groups = np.cumsum(np.r_[False, key[1:] != key[:-1]])
        # Rows are sorted by document and place within an anchor; equal ones share a rank.
        order = np.cumsum(np.r_[True, (ids[1:] != ids[:-1]) | (places[1:] != places[:-1])
                                | (key[1:] != key[:-1])])
        at = 0
        while at < len(key):
            later = begins[begins >= at + TOGETHER]
            stop = int(later[0]) if len(later) else len(key)
            here = slice(at, stop)
            repeated = repeated_windows(groups[here], order[here], places[here], first[here],
                                        last[here], table["piece"][at:stop].to_pylist(), length)
            edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            base = places[here][row] - (length - ANCHOR)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[here][row]), pa.array(base + start),
                 pa.array(base + end + length - 1)], ["doc_id", "start", "end"])
            at = stop

    # An anti-join would move below the shuffle of the texts and make it write them twice.
    rest = (texts.join(copies.withColumnRenamed("ranges", "whole"), "doc_id", "left")
            .where("whole is null").select("doc_id", "text"))
    shared = (rest.mapInArrow(find, place).repartition("key")
              .mapInArrow(_repeated_anchors, place)
              .groupBy("doc_id").agg(F.collect_set(F.struct("key", "place", "before", "after"))
                                     .alias("places")))
    pieces = texts.join(shared, "doc_id", "left").mapInArrow(
        cut, "key long, place int, before int, after int, doc_id long, piece binary")
    partly = (pieces.repartition("key").mapInArrow(compare, "doc_id long, start long, end long")
              .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end")))
                                     .alias("ranges")))
    return partly.unionByName(copies)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """doc_id, n_bytes, ``removed`` (merged byte ranges) and ``kept`` (binary) of every row.

    NULL texts count as empty.  What remains may end inside a character and is
    therefore binary.  Rows that repeat a doc_id count as one document, so they
    must hold the same text; rows without a doc_id are left whole.  Other
    columns of ``docs`` are not read.
    """
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for text, ranges in zip(part["text"].to_pylist(), part["ranges"].to_pylist()):
                    data = (text or "").encode("utf-8", "surrogatepass")
                    merged: list[dict] = []
                    for span in ranges or ():
                        if merged and span["start"] <= merged[-1]["end"]:
                            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                        else:
                            merged.append(dict(span))
                    edges = [0, *(edge for s in merged for edge in (s["start"], s["end"])), len(data)]
                    rows.append((len(data), merged, b"".join(
                        data[a:b] for a, b in zip(edges[::2], edges[1::2]))))
                sizes, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()),
                     pa.array(removed, spans), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"])

    copies = _later_copies(docs, length).checkpoint(eager=True)
    texts = docs.select("doc_id", "text").repartition("doc_id")
    return (texts.join(repeated_ranges(texts, copies, length), "doc_id", "left")
            .mapInArrow(remove, "doc_id long, n_bytes long, "
                                "removed array<struct<start:long,end:long>>, kept binary"))
