"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

A merge-type model joins neighbouring pieces in the order of their scores.  Here
every merge that comes up is skipped with the dropout rate, as a hash of the seed,
the document, the word's place in it and the merge's turn decides.  The same seed
always gives the same pieces; another seed gives others, and all of them decode to
the same text.

No piece continues across a space, so words are encoded by themselves, thousands
at a time: words are columns of arrays, and every round makes or skips the best
merge of each column.  Words are first encoded without skips, once for all their
occurrences; only occurrences with a skipped merge are encoded again.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Spaces belong to the word after them.
UNITS = re.compile(" *[^ ]+| +")


@dataclass(frozen=True)
class Dropout:
    """Share of merges skipped, and the seed."""

    rate: float = 0.1
    seed: int = 0


def is_skipped(keys: np.ndarray, turns: np.ndarray | int, rate: float) -> np.ndarray:
    """Whether a word, known by its key, skips the merge of a turn: a hash of both under the rate."""
    mixed = keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(turns, np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ mixed >> np.uint64(31)) >> np.uint64(11) < rate * 2.0 ** 53


class PairTable:
    """The merges of two neighbouring symbols, looked up for whole arrays of them."""

    BITS = 20

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(self.BITS, int(4 * len(merged)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.zeros(1 << self.bits, np.int64)
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged = keys[~placed], merged[~placed]
            slots = (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray, none: int) -> np.ndarray:
        """The merge of each two symbols, ``none`` where they have none."""
        keys = left.astype(np.int64) << 32 | right
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.merged[slots], none)
        rest = np.flatnonzero((held != keys) & (held >= 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[rest]]
            hit = held == keys[rest]
            found[rest[hit]] = self.merged[slots[rest[hit]]]
            rest = rest[~hit & (held >= 0)]
        return found


class Pieces:
    """The pieces of a model file.

    A merge is known by its rank (scores fall, equal ones share a rank) and the symbol
    it makes, in one number: rank << 32 | symbol.
    """

    #: Words of up to so many characters are encoded together, by the bound they fall under.
    WIDTHS = (3, 5, 7, 9, 12, 16, 24, 40, 64)
    #: Words encoded at once; bounds the memory of a task.
    WORDS = 1 << 15
    NONE = 1 << 62
    #: Bits of a symbol.
    SYMBOL = (1 << 24) - 1

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        plain = [i for i in range(size) if not (self.model.is_byte(i) or self.model.is_control(i)
                                                or self.model.is_unknown(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("pieces of this model continue across spaces")
        merged = [piece for piece in self.ids if len(piece) > 1]
        names = merged + sorted(set("".join(self.ids)))
        number = {name: i for i, name in enumerate(names)}
        ranks = np.unique([-self.scores[name] for name in merged], return_inverse=True)[1].tolist()
        merges = {name: rank << 32 | number[name] for name, rank in zip(merged, ranks)}
        pairs = [(number[name[:at]], number[name[at:]], merge) for name, merge in merges.items()
                 for at in range(1, len(name)) if name[:at] in number and name[at:] in number]
        self.pairs = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        # Symbol ids lie one after the other; the last symbol so far fills up short words.
        self.filler = len(names)
        ids = [*map(self._single, names), []]
        self.flat = np.array([*chain.from_iterable(ids)], np.int32)
        self.counts = np.array([*map(len, ids)])
        self.starts = np.cumsum(self.counts) - self.counts
        self.symbol_of = np.full(0x110000, -1, np.int32)
        for name in names[len(merged):]:
            self.symbol_of[ord(name)] = number[name]
        # A space is spelled as the mark; the mark itself, if a text holds it, in bytes.
        self.symbol_of[ord(" ")] = number.get(SPACE, -1)
        self.symbol_of[ord(SPACE)] = -1

    def _single(self, symbol: str) -> list[int]:
        """Ids of one symbol: its piece, or its bytes where it has none."""
        if symbol in self.ids:
            return [self.ids[symbol]]
        return [self.bytes[byte] for byte in symbol.encode("utf-8", "surrogatepass")]

    def _symbols(self, text: str) -> np.ndarray:
        """The symbol of every character; those that no piece holds get symbols of their own."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol_of[points]
        if len(new := np.unique(points[symbols < 0])):
            ids = [[self.bytes[byte] for byte in chr(point).encode("utf-8", "surrogatepass")]
                   for point in new.tolist()]
            self.symbol_of[new] = np.arange(len(self.counts), len(self.counts) + len(new))
            self.flat = np.r_[self.flat, np.array([*chain.from_iterable(ids)], np.int32)]
            self.counts = np.r_[self.counts, [*map(len, ids)]]
            self.starts = np.cumsum(self.counts) - self.counts
            symbols = self.symbol_of[points]
        return symbols

    def merge_word(self, symbols: list[int], skipped: Collection[int]) -> tuple[int, list[int]]:
        """How many merges come up, and the symbols left, of one word of any length.

        ``skipped`` has the turns, counted from 0, whose merge is left out.
        """
        size, turn = len(symbols), 0
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        found = self.pairs.find(np.array(symbols[:-1], np.int32), np.array(symbols[1:], np.int32), self.NONE)
        agenda = [(merge >> 32, i, i + 1, merge & self.SYMBOL, symbols[i], symbols[i + 1])
                  for i, merge in enumerate(found.tolist()) if merge < self.NONE]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, merged, *held = heapq.heappop(agenda)
            if after[left] != right or [symbols[left], symbols[right]] != held:
                continue
            turn += 1
            if turn - 1 in skipped:
                continue
            symbols[left], symbols[right] = merged, self.filler
            after[left] = after[right]
            if after[right] < size:
                before[after[right]] = left
            near = [(a, b) for a, b in ((before[left], left), (left, after[left])) if a >= 0 and b < size]
            pairs = np.array([(symbols[a], symbols[b]) for a, b in near], np.int32).reshape(-1, 2)
            for (a, b), merge in zip(near, self.pairs.find(*pairs.T, self.NONE).tolist()):
                if merge < self.NONE:
                    heapq.heappush(agenda, (merge >> 32, a, b, merge & self.SYMBOL, symbols[a], symbols[b]))
        return turn, symbols

    def merge_columns(self, symbols: np.ndarray, keys: np.ndarray | None, rate: float) -> np.ndarray:
        """Merge every column of ``symbols`` in place; how many merges came up in each.

        Columns are words, filled up below.  Without ``keys`` no merge is skipped.
        """
        height, width = symbols.shape
        turns = np.zeros(width, np.int64)
        rows = np.arange(height)[:, None]
        # An offer is a merge with the row of its left part between rank and symbol.
        offers = np.full((height, width), self.NONE)
        offers[:-1] = self.pairs.find(
            symbols[:-1].ravel(), symbols[1:].ravel(), self.NONE).reshape(-1, width) | rows[:-1] << 24
        after = np.repeat(rows + 1, width, 1)
        before = np.repeat(rows - 1, width, 1)
        columns = np.arange(width)

        def offer(top: np.ndarray, below: np.ndarray, of: np.ndarray, at: np.ndarray) -> None:
            fits = (top >= 0) & (below < height)
            top, below, of, at = top[fits], below[fits], of[fits], at[fits]
            merged = self.pairs.find(symbols[top, of], symbols[below, of], self.NONE)
            offers[top, at] = merged | top << 24

        turn = 0
        while len(columns):
            best = offers.min(axis=0)
            at = np.flatnonzero(best < self.NONE)
            if 2 * len(at) < len(columns):   # leave out the words that are done
                columns, offers, best = columns[at], offers[:, at], best[at]
                at = np.arange(len(columns))
            of, row = columns[at], best[at] >> 24 & 255
            turns[of] = turn + 1
            if keys is not None:
                skip = is_skipped(keys[of], turn, rate)
                offers[row[skip], at[skip]] = self.NONE
                at, of, row = at[~skip], of[~skip], row[~skip]
            right = after[row, of]
            symbols[row, of] = best[at] & self.SYMBOL
            symbols[right, of] = self.filler
            offers[right, at] = offers[row, at] = self.NONE
            following = after[row, of] = after[right, of]
            inside = following < height
            before[following[inside], of[inside]] = row[inside]
            offer(before[row, of], row, of, at)
            offer(row, following, of, at)
            turn += 1
        return turns

    def encode_words(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                     keys: np.ndarray | None = None, rate: float = 0.0) -> tuple:
        """(merges that came up, ids one word after the other, number of ids) of many words.

        Word ``i`` is the ``lengths[i]`` symbols from ``starts[i]``.
        """
        turns = np.zeros(len(starts), np.int64)
        left = np.cumsum(lengths) - lengths   # where a word's remaining symbols go
        result = np.full(int(lengths.sum()), self.filler, np.int32)
        bounds = np.searchsorted(self.WIDTHS, lengths)
        for bound, height in enumerate(self.WIDTHS):
            group = np.flatnonzero(bounds == bound)
            for part in np.split(group, range(self.WORDS, len(group), self.WORDS)):
                if len(part):
                    rows = np.arange(height)[:, None]
                    inside = rows < lengths[part]
                    columns = np.where(inside, symbols[np.where(inside, starts[part] + rows, 0)], self.filler)
                    turns[part] = self.merge_columns(columns, None if keys is None else keys[part], rate)
                    result[(left[part] + rows)[inside]] = columns[inside]
        for i in np.flatnonzero(bounds == len(self.WIDTHS)).tolist():
            start, length = int(starts[i]), int(lengths[i])
            # Every merge offers at most two new ones, so no word has more turns than this.
            skipped = () if keys is None else set(
                np.flatnonzero(is_skipped(keys[i], np.arange(3 * length), rate)).tolist())
            turns[i], own = self.merge_word(symbols[start:start + length].tolist(), skipped)
            result[left[i]:left[i] + length] = own
        counts = self.counts[result]
        per_word = np.add.reduceat(counts, left) if len(left) else counts
        return turns, take_runs(self.flat, self.starts[result], counts), per_word

    def encode(self, texts: list[str | None], documents: list[str],
               rules: Dropout = Dropout()) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts one after the other, number of ids of each text).

        The model puts a space before a text's first word.
        """
        split = [UNITS.findall(" " + text) if text else [] for text in texts]
        distinct = {word: i for i, word in enumerate(set().union(*split))}
        sizes = np.array([*map(len, split)], np.int64)
        which = np.fromiter(map(distinct.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum()))
        if not len(which):
            return np.zeros(0, np.int32), sizes
        symbols = self._symbols("".join(distinct))
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        starts = np.cumsum(lengths) - lengths
        turns, ids, counts = self.encode_words(symbols, starts, lengths)

        seeds = np.array([xxhash.xxh64_intdigest(document, rules.seed) for document in documents], np.uint64)
        place = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = np.repeat(seeds, sizes) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        of = np.repeat(np.arange(len(which)), turns[which])
        ends = np.cumsum(turns[which])
        turn = np.arange(len(of)) - np.repeat(ends - turns[which], turns[which])
        touched = np.unique(of[is_skipped(keys[of], turn, rules.rate)])
        _, varied, varied_counts = self.encode_words(
            symbols, starts[which[touched]], lengths[which[touched]], keys[touched], rules.rate)

        begin, count = (np.cumsum(counts) - counts)[which], counts[which]
        begin[touched] = len(ids) + np.cumsum(varied_counts) - varied_counts
        count[touched] = varied_counts
        totals = np.r_[0, np.cumsum(count)][np.r_[0, np.cumsum(sizes)]]
        return take_runs(np.r_[ids, varied], begin, count), np.diff(totals)


def take_runs(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` values from ``starts[i]`` on, for every i, one after the other."""
    ends = np.cumsum(counts)
    return values[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """The model of a worker process."""
    return Pieces(path)


def _path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, rules: Dropout = Dropout(),
                 tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every row.

    NULL and empty texts have no ids; repeated rows get equal ids; other columns
    are not read.  The model's folder defaults to TOKENIZER_DIR.
    """
    path = _path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                doc_ids = part["doc_id"].cast(pa.int64())
                ids, sizes = model.encode(part["text"].to_pylist(), [*map(str, doc_ids.to_pylist())], rules)
                offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))],
                    ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and the text of every row of ``ids``; NULL and empty ids give an empty text."""
    path = _path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pieces(path).model
        for batch in batches:
            texts = [model.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()),
                                              pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
