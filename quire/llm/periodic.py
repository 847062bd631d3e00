"""Periodic runs of words: stretches that repeat the same words over and over.

A run has a smallest period of at most half its length and cannot be extended.
The words of a text are appended to a suffix automaton.  Each state keeps where
its strings ended last, and states that were last visited together form path
segments of the tree of suffix links, kept in a link-cut tree.  Appending a word
recolours the path to its state: where a segment's previous end lies no further
back than the segment's length, two equal strings touch.  This square is
extended to the run it belongs to.

Any run of ``min_length`` words repeats a string of half as many words a period
later.  Texts are therefore first reduced, exactly and in bulk, to the stretches
covered by such strings; most texts have none.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class _Automaton:
    """Suffix automaton of a growing text, with its last visits in a link-cut tree.

    State 1 is the root; 0 stands for none.  ``up`` is a node's parent in its
    splay tree, or the state above its segment.  A segment's colour, the end of
    its last visit, is kept at the root of its splay tree.
    """

    def __init__(self):
        self.length, self.link, self.step = [0, 0], [0, 0], [{}, {}]
        self.left, self.right, self.up, self.colour = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.last = 1

    def _state(self, length: int, link: int, step: dict[int, int]) -> int:
        for values, value in ((self.length, length), (self.link, link), (self.step, step),
                              (self.left, 0), (self.right, 0), (self.up, link), (self.colour, -1)):
            values.append(value)
        return len(self.length) - 1

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        left, right, up = self.left, self.right, self.up
        while True:
            p = up[x]
            if left[p] != x and right[p] != x or not p:
                return
            g = up[p]
            inner = bool(g) and (left[g] == p or right[g] == p)
            if not inner:
                self.colour[x] = self.colour[p]
                order = (x,)
            elif (left[g] == p) == (left[p] == x):
                order = (p, x)
            else:
                order = (x, x)
            if inner and not (up[g] and (left[up[g]] == g or right[up[g]] == g)):
                self.colour[x] = self.colour[g]
            for y in order:
                p = up[y]
                g = up[p]
                if left[p] == y:
                    child = left[p] = right[y]
                    right[y] = p
                else:
                    child = right[p] = left[y]
                    left[y] = p
                if child:
                    up[child] = p
                up[p], up[y] = y, g
                if g:
                    if left[g] == p:
                        left[g] = y
                    elif right[g] == p:
                        right[g] = y

    def _copy(self, state: int, length: int) -> int:
        """Split the shorter strings of ``state`` off as a state of their own, right above it."""
        clone = self._state(length, self.link[state], dict(self.step[state]))
        self._splay(state)
        above = self.left[state]
        self.left[clone] = above
        if above:
            self.up[above] = clone
        self.left[state], self.up[clone] = clone, state
        self.link[state] = clone
        return clone

    def append(self, word: int) -> int:
        """Add a word; returns the state of the whole text."""
        length, link, step = self.length, self.link, self.step
        p, longest = self.last, length[self.last] + 1
        while p and word not in step[p]:
            p = link[p]
        target = 1
        passed = self.last
        if p:
            target = step[p][word]
            if length[target] != length[p] + 1:
                old, target = target, self._copy(target, length[p] + 1)
                while p and step[p].get(word) == old:
                    step[p][word] = target
                    p = link[p]
        new = self._state(longest, target, {})
        while passed and word not in step[passed]:
            step[passed][word] = new
            passed = link[passed]
        self.last = new
        return new

    def visit(self, state: int, end: int) -> list[tuple[int, int]]:
        """Recolour the path to ``state``; the (previous end, longest string) of each segment."""
        left, right, up, colour = self.left, self.right, self.up, self.colour
        found, below = [], 0
        while state:
            if up[state]:
                self._splay(state)
            before = colour[state]
            if before >= 0:
                found.append((before, self.length[state]))
            rest = right[state]
            if rest:
                colour[rest] = before
            right[state] = below
            below, state = state, up[state]
        colour[below] = end
        return found


def find_runs(words: list[int], min_length: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` words, by start and period."""
    automaton, runs, reached = _Automaton(), [], {}
    for i, word in enumerate(words):
        for before, longest in automaton.visit(automaton.append(word), i):
            period = i - before
            if period > longest or reached.get(period, -1) >= i:
                continue
            start, end = i - 2 * period + 1, i + 1
            while start and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            reached[period] = end - 1
            if end - start >= min_length:
                runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeating_stretches(words: np.ndarray, texts: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches that strings of ``size`` words repeated in them cover.

    ``texts`` numbers the text of each word, ascending.  A string that repeats only
    outside its own stretch does not count, so stretches shrink until none does.
    """
    places = np.arange(len(words))
    while len(places) >= size:
        number = len(places) - size + 1
        strings = texts[:number].astype(np.uint64)
        for k in range(size):
            strings = strings * np.uint64(0x9E3779B97F4A7C15) + words[places[k:k + number]].astype(np.uint64)
            strings ^= strings >> np.uint64(29)
        whole = np.flatnonzero(texts[:number] == texts[size - 1:])
        order = whole[np.argsort(strings[whole], kind="stable")]
        same = strings[order[1:]] == strings[order[:-1]]
        repeated = order[np.r_[False, same] | np.r_[same, False]]
        edges = np.zeros(len(places) + 1, np.int64)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + size, -1)
        covered = np.cumsum(edges[:-1]) > 0
        opens = covered & np.r_[True, ~covered[:-1] | (texts[1:] != texts[:-1])]
        kept, texts = places[covered], np.cumsum(opens)[covered]
        if len(kept) == len(places):
            first = np.flatnonzero(np.r_[True, texts[1:] != texts[:-1]])
            last = np.r_[first[1:], len(texts)] - 1
            yield from zip(places[first].tolist(), (places[last] + 1).tolist())
            return
        places = kept


def _kept_words(size: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words remain when every run keeps only its first period."""
    edges = np.zeros(size + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) == 0


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """doc_id, ``runs`` (start, length, period in words) and ``collapsed`` of every row.

    Words are separated by ASCII white space.  ``collapsed`` joins by one space the
    words that no run repeats.  NULL, empty and blank texts have no runs and
    collapse to an empty text.  Every row is treated by itself, so repeated rows
    give equal results; other columns of ``docs`` are not read.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [(text or b"").split() for text in part["text"].cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                starts = np.cumsum(sizes) - sizes
                numbers = defaultdict(count().__next__)
                words = np.fromiter((numbers[word] for text in texts for word in text), np.int64,
                                    int(sizes.sum()))
                of_text = np.repeat(np.arange(len(texts)), sizes)
                runs: list[list] = [[] for _ in texts]
                for start, end in repeating_stretches(words, of_text, (min_length + 1) // 2):
                    text = int(of_text[start])
                    offset = start - int(starts[text])
                    runs[text] += [(offset + first, length, period) for first, length, period
                                   in find_runs(words[start:end].tolist(), min_length)]
                for i, found in enumerate(runs):
                    if found:
                        kept = _kept_words(len(texts[i]), found)
                        texts[i] = [texts[i][k] for k in np.flatnonzero(kept)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()),
                     pa.array([[dict(zip(("start", "length", "period"), r)) for r in found]
                               for found in runs], pa.list_(run)),
                     pa.array(list(map(b" ".join, texts)), pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, "
                  "collapsed string")
