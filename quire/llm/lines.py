"""Near-duplicate lines by a segment-partition edit join.

A line within ``max_edits`` edits of another leaves at least one of that line's
``max_edits`` + 1 segments intact.  Segments are indexed by the line's length,
their number and their text; every line probes that index for each length within
reach, at the few places where an intact segment can have moved to.  Lines that
meet are verified by a banded bit-parallel edit distance, many pairs at a time.

Equal lines share a 64-bit id and count as one, so only distinct ones are joined.  Their texts
travel only where a segment is shared, and a task returns link counts and a
forest of links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.graph import forest, linked_groups

#: Pairs verified at once; bounds the memory of a task.
PAIRS = 8192


def segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """(start, end) of the even segments of a line of that length."""
    edges = [length * i // (max_edits + 1) for i in range(max_edits + 2)]
    return list(zip(edges, edges[1:]))


def line_keys(line: str, max_edits: int) -> Iterator[tuple[int, bool]]:
    """(key, whether the line is indexed under it) for all lengths within reach.

    A line looks for lines as long as itself or shorter.  Segment ``i`` can have
    moved by at most the edits before it, and by the length difference less the
    edits after it.
    """
    digest = xxhash.xxh64_intdigest
    for length in range(max(len(line) - max_edits, max_edits + 1), len(line) + 1):
        longer = len(line) - length
        for i, (start, end) in enumerate(segments(length, max_edits)):
            rest = max_edits - i
            for at in range(max(start - i, start + longer - rest, 0),
                            min(start + i, start + longer + rest, len(line) - end + start) + 1):
                yield (digest(line[at:at + end - start], length * (max_edits + 1) + i),
                       not longer and at == start)


def within_edits(left: np.ndarray, right: np.ndarray, longer: int, max_edits: int) -> np.ndarray:
    """Whether rows of code points are within ``max_edits`` edits of each other.

    Rows of ``right`` have ``longer`` more characters than those of ``left``.
    The distance matrix is followed in a band of diagonals held in one word per
    pair, whose bits say where neighbouring cells rise or fall by one.
    """
    count, length = left.shape
    one, top = np.uint64(1), np.uint64(63)
    padded = np.full((count, length + 2 * max_edits + longer + 1), 0xFFFFFFFF, np.uint32)
    padded[:, max_edits:max_edits + length] = left
    rising = np.full(count, ~np.uint64(0) << np.uint64(63 - max_edits))
    falling = np.zeros(count, np.uint64)
    distance = np.full(count, max_edits, np.int64)
    for column in range(length + longer):
        match = np.zeros(count, np.uint64)
        for bit in range(2 * max_edits + 1):
            same = padded[:, column + bit] == right[:, column]
            match |= same.astype(np.uint64) << np.uint64(63 - 2 * max_edits + bit)
        level = (((match & rising) + rising) ^ rising) | match | falling
        up, down = falling | ~(level | rising), level & rising
        if column < length - max_edits:
            distance += (level >> top) == 0
        else:
            mark = np.uint64(62 - (column - max(length - max_edits, 0)))
            distance += ((up >> mark) & one).astype(np.int64)
            distance -= ((down >> mark) & one).astype(np.int64)
        rising, falling = down | ~((level >> one) | up), (level >> one) & up
    return distance <= max_edits


def _first_meeting(short: str, long: str, max_edits: int) -> int:
    """Number of the first segment of ``short`` under which ``long`` finds it."""
    longer = len(long) - len(short)
    for i, (start, end) in enumerate(segments(len(short), max_edits)):
        rest = max_edits - i
        low = max(start - i, start + longer - rest, 0)
        high = min(start + i, start + longer + rest)
        if long.find(short[start:end], low, high + end - start) >= 0:
            return i
    return -1


def _verified(pairs: list[tuple[int, int]], lines: list[str], max_edits: int) -> list:
    """The pairs (shorter, longer) within ``max_edits`` edits."""
    found = []
    pairs.sort(key=lambda p: (len(lines[p[1]]) - len(lines[p[0]]), len(lines[p[0]])))
    differences = [len(lines[b]) - len(lines[a]) for a, b in pairs]
    at = 0
    while at < len(pairs):
        longer, stop = differences[at], at + 1
        while stop < min(len(pairs), at + PAIRS) and differences[stop] == longer:
            stop += 1
        part = pairs[at:stop]
        width = len(lines[part[-1][0]])
        # Equal endings do not change a distance, so shorter pairs are filled up alike.
        points = lambda k, size: np.frombuffer("".join(
            lines[p[k]].ljust(size, "\0") for p in part).encode("utf-32-le", "surrogatepass"),
            np.uint32).reshape(len(part), size)
        near = within_edits(points(0, width), points(1, width + longer), longer, max_edits)
        found += [pair for pair, ok in zip(part, near) if ok]
        at = stop
    return found


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a partition whose key holds an indexed line and another line."""
    batches = list(batches)
    if batches:
        table = pa.Table.from_batches(batches)
        keys, ids = table["key"].to_numpy(), table["line_id"].to_numpy()
        indexed = table["indexed"].to_numpy()
        order = np.lexsort((indexed, ids, keys))
        keys, ids, indexed = keys[order], ids[order], indexed[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else order
        if len(starts):
            sizes = np.diff(np.r_[starts, len(keys)])
            useful = np.logical_or.reduceat(indexed, starts) & (
                np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts))
            useful = np.repeat(useful, sizes)
            # The same line may have come from several tasks; one row of each kind is enough.
            useful[1:] &= ((keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
                           | (indexed[1:] != indexed[:-1]))
            yield from table.take(pa.array(order[useful])).to_batches()


def line_links(lines: DataFrame, max_edits: int) -> DataFrame:
    """(a, b, links) from ``lines`` (line_id, line), where equal lines have equal ids.

    Rows with a = b carry a line's number of links found in one task; the others
    are links that connect what all close pairs connect.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part, rows = batch.slice(at, 2000), []
                for line_id, line in set(zip(part["line_id"].to_pylist(), part["line"].to_pylist())):
                    rows += [(key, line_id, own) for key, own in line_keys(line, max_edits)]
                keys, ids, own = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(keys, np.uint64).view(np.int64)), pa.array(ids, pa.int64()),
                     pa.array(own, pa.bool_())], ["key", "line_id", "indexed"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by("key")
        keys, ids = table["key"].to_numpy(), table["line_id"].to_numpy()
        records, first, which = np.unique(ids, return_index=True, return_inverse=True)
        lines = table["line"].take(pa.array(first)).to_pylist()
        indexed = table["indexed"].to_numpy()
        edges = np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)].tolist()
        links = np.zeros(len(records), np.int64)
        left, right, pairs = records[:0], records[:0], []

        def settle() -> None:
            nonlocal left, right
            near = np.array(_verified(pairs, lines, max_edits), np.int64).reshape(-1, 2)
            np.add.at(links, near.ravel(), 1)
            left, right = forest(records, np.r_[left, records[near[:, 0]]],
                                 np.r_[right, records[near[:, 1]]])
            pairs.clear()

        for start, end in zip(edges, edges[1:]):
            members = which[start:end]
            own = np.unique(members[indexed[start:end]]).tolist()
            found_by = np.unique(members).tolist()
            for a in own:
                length = len(lines[a])
                start_end = {xxhash.xxh64_intdigest(lines[a][s:e], length * (max_edits + 1) + i): i
                             for i, (s, e) in enumerate(segments(length, max_edits))}
                here = start_end.get(int(keys[start]) % (1 << 64))
                for b in found_by:
                    # A pair counts in the first bucket where it meets, and lines of one length once.
                    if (a != b and (len(lines[b]) > length or b > a)
                            and _first_meeting(lines[a], lines[b], max_edits) == here):
                        pairs.append((a, b))
                if len(pairs) >= 16 * PAIRS:
                    settle()
        settle()
        counted = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[records[counted], left]), pa.array(np.r_[records[counted], right]),
             pa.array(np.r_[links[counted], np.zeros(len(left), np.int64)])], ["a", "b", "links"])

    keyed = "key long, line_id long, indexed boolean"
    shared = (lines.select("line_id", "line").mapInArrow(index, keyed).repartition("key")
              .mapInArrow(_shared_keys, keyed))
    texts = lines.groupBy("line_id").agg(F.first("line").alias("line"))
    return (shared.join(texts, "line_id").repartition("key")
            .select("key", "line_id", "indexed", "line")
            .mapInArrow(verify, "a long, b long, links long"))


def line_groups(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """One row per line of ``docs`` that is not blank.

    Columns: doc_id, line_no (from 0), n_links (different lines within
    ``max_edits`` edits), class_doc_id and class_line_no (where the first line
    of its group stands) and kept (it is that line).  Equal and close lines
    group together, also within a document; lines of fewer than ``min_chars``
    characters, where a few edits make another word, only if they are equal.  NULL texts have no lines; rows
    without a doc_id are not read; rows that repeat a doc_id repeat its lines,
    of which none then counts as later than the other.
    """
    lines = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(r"\S"))
             .select(F.struct(F.col("doc_id").cast("long").alias("doc_id"),
                              F.col("line_no").cast("long").alias("line_no")).alias("place"),
                     F.xxhash64("line").alias("line_id"), "line"))
    long_lines = lines.where(F.char_length("line") >= min_chars).select("line_id", "line")
    found = line_links(long_lines, max_edits).checkpoint(eager=True)
    counts = found.where("a = b").groupBy(F.col("a").alias("line_id")).agg(F.sum("links").alias("n"))
    groups = linked_groups(found.where("a != b").select("a", "b")).withColumnRenamed("v", "line_id")
    firsts = lines.groupBy("line_id").agg(F.min("place").alias("first"))
    near = firsts.join(groups, "line_id").join(counts, "line_id")
    heads = near.groupBy("label").agg(F.min("first").alias("head"))
    near = near.join(heads, "label").select("line_id", "head", "n")
    settled = (firsts.join(near, "line_id", "left")
               .select("line_id", F.coalesce("head", "first").alias("head"),
                       F.coalesce("n", F.lit(0)).alias("n_links")))
    return (lines.select("place", "line_id").join(settled, "line_id")
            .select("place.doc_id", "place.line_no", "n_links",
                    F.col("head.doc_id").alias("class_doc_id"),
                    F.col("head.line_no").alias("class_line_no"),
                    (F.col("place") == F.col("head")).alias("kept")))


def drop_repeated_lines(docs: DataFrame, max_edits: int = 2, min_chars: int = 20) -> DataFrame:
    """``docs`` without the lines that equal or nearly equal an earlier one.

    Blank lines, every row and every other column stay.  A text that loses all its lines is
    empty; NULL texts and rows without a doc_id stay as they are.
    """
    later = (line_groups(docs, max_edits, min_chars).where("not kept").groupBy("doc_id")
             .agg(F.collect_set(F.col("line_no").cast("int")).alias("line_numbers"))
             .select(F.col("doc_id").alias("of_doc"), "line_numbers"))
    numbered = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"))
    joined = numbered.join(later, F.col("doc.doc_id") == F.col("of_doc"), "left")
    lines = F.split("doc.text", "\n")
    staying = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("line_numbers"))
    text = F.array_join(F.transform(staying, lambda i: F.get(lines, i)), "\n")
    return joined.select(*(
        (F.when(F.col("line_numbers").isNull(), F.col("doc.text")).otherwise(text).alias("text")
         if name == "text" else F.col(f"doc.`{name}`")) for name in docs.columns))
