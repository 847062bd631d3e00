"""Order-preserving packing of documents into fixed windows of token ids.

Documents keep the order in which they are stored.  A window may end after a
document, after a sentence, or, where a sentence is very long, inside it; each
kind of cut has a penalty.  Dynamic programming picks the cuts with the least
padding plus penalties; as padding is linear in a window's length, the best
previous cut is the head of a monotone queue.

Every scan partition is packed by itself, so nothing is shuffled, and a bounded
buffer of ids moves along the partition.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"
#: Texts encoded at once.
BATCH = 2048


@dataclass(frozen=True)
class Packing:
    """Window length and what a cut costs, in ids of padding."""

    window: int = 2048
    end_id: int = 1
    sentence_penalty: int = 1
    inner_penalty: int = 16
    #: Inside a sentence, one cut is allowed every so many ids.
    inner_step: int = 32


def _byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the remaining bytes
    follow from character 256 on, in ascending order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(rest)}


#: What a character is to the tokenizer; texts with unsure ones are encoded by the tokenizer itself.
LETTER, DIGIT, SPACE, SIGN, UNSURE = range(5)
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
#: Letters that an apostrophe before them takes along.
SHORT_FORMS = ("s", "t", "re", "ve", "m", "ll", "d")


def _character_kinds() -> np.ndarray:
    """The kind of every code point.

    NUL ends a word in the bulk encoder, and another Unicode version may know
    characters that are unassigned here.
    """
    kinds = {"L": LETTER, "N": DIGIT}
    kind = np.fromiter((UNSURE if name in ("Cn", "Cs") else kinds.get(name[0], SIGN)
                        for name in map(unicodedata.category, map(chr, range(0x110000)))), np.uint8, 0x110000)
    kind[WHITE_SPACE] = SPACE
    kind[0] = UNSURE
    return kind


class TextIds:
    """Token ids of texts, many texts at once.

    The tokenizer drops white space and encodes every run of letters, every
    digit, every short form and every run of other signs by itself.  Those words
    are found with arrays over all characters, and the distinct ones are encoded
    by one call from the same vocabulary.

    Special tokens of the vocabulary have their own ids wherever a text holds them.
    """

    WORD_END = "</w>"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token.content: number for number, token
                        in self.tokenizer.get_added_tokens_decoder().items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        of, ranks = _byte_characters(), {}
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        for token, number in vocabulary.items():
            core = token.removesuffix(self.WORD_END)
            ranks[bytes(map(of.__getitem__, core)) + b"\0" * (core != token)] = number
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks,
                                       special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[[number for token, number in ranks.items() if token[-1:] == b"\0"]] = True
        self.kinds = _character_kinds()

    def _by_tokenizer(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        ends = [end for _, end in found.offsets]
        stops = [i for i, (end, after) in enumerate(zip(ends, [*ends[1:], -1]), 1)
                 if end != after and re.match(r"[.!?](?:[ \t-\r]|\Z)", text[end - 1:end + 1])]
        return np.array(found.ids, np.uint32), np.array(stops, np.int64)

    def _word_starts(self, code: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """Whether each character begins a word; the last character is white space."""
        starts = np.r_[True, kind[1:] != kind[:-1]] | (kind == DIGIT)
        marks = np.flatnonzero((code == ord("'")) & starts)
        for form in SHORT_FORMS:
            at = marks[marks + len(form) < len(code)]
            for i, letter in enumerate(form, 1):
                at = at[code[at + i] == ord(letter)]
            starts[at + 1] = False
            starts[at + len(form) + 1] = True
        return starts & (kind != SPACE)

    def _split(self, texts: list[str]) -> tuple[bytes, np.ndarray, np.ndarray]:
        """UTF-8 of all words with NUL behind each, whether each ends a sentence, and words per text."""
        # Capital sigma is the only letter whose small form depends on its neighbours.
        texts = [unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower() + "\n"
                 for text in texts]
        code = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = self.kinds[code]
        starts = self._word_starts(code, kind)
        own = np.flatnonzero(kind != SPACE)
        starts = starts[own]
        first = np.flatnonzero(starts)
        spaced = np.zeros(len(own) + len(first), np.uint32)
        spaced[np.arange(-1, len(own) - 1) + np.cumsum(starts)] = code[own]
        last = own[np.r_[first[1:], len(own)] - 1] if len(first) else first
        behind = code[last + 1]
        stops = np.isin(code[last], [*map(ord, ".!?")]) & ((behind == 32) | (behind >= 9) & (behind <= 13))
        ends = np.searchsorted(last, np.cumsum([*map(len, texts)]))
        return (spaced.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass"),
                stops, np.diff(ends, prepend=0))

    def _in_bulk(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not texts:
            return
        # Arrays over the characters of a few texts fit into a processor's cache.
        split = [self._split(texts[at:at + 16]) for at in range(0, len(texts), 16)]
        data = b"".join(part[0] for part in split)
        stops, sizes = (np.concatenate([part[i] for part in split]) for i in (1, 2))
        limits = np.r_[0, np.flatnonzero(np.frombuffer(data, np.uint8) == 0) + 1]
        words = pa.Array.from_buffers(pa.large_binary(), len(stops), [
            None, pa.py_buffer(limits), pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary.buffers()[2].to_pybytes().decode("utf-8", "surrogatepass")
        flat = self.words.encode_to_numpy(distinct, disallowed_special=())
        ends = np.r_[0, np.flatnonzero(self.closes[flat]) + 1]
        which = words.indices.to_numpy()
        begin = 0
        for size in sizes:
            own = which[begin:begin + size]
            counts = ends[own + 1] - ends[own]
            after = np.cumsum(counts)
            take = np.repeat(ends[own + 1] - after, counts) + np.arange(after[-1] if size else 0)
            yield flat[take], after[stops[begin:begin + size]]
            begin += size

    def _plain(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """As :meth:`encode`, of texts without special tokens."""
        sure = [text.isascii() and "\0" not in text or not (self.kinds[np.frombuffer(
            text.encode("utf-32-le", "surrogatepass"), np.uint32)] == UNSURE).any() for text in texts]
        bulk = self._in_bulk([text for text, known in zip(texts, sure) if known])
        for text, known in zip(texts, sure):
            yield next(bulk) if known else self._by_tokenizer(text)

    def _with_special(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        parts = self.at_special.split(text)
        encoded = self._plain(parts[::2])
        ids, stops, held = [], [], 0
        for part in parts:
            own, ends = ((np.array([self.special[part]], np.uint32), np.zeros(0, np.int64))
                         if part in self.special else next(encoded))
            ids.append(own)
            stops.append(ends + held)
            held += len(own)
        return np.concatenate(ids), np.concatenate(stops)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, places after a sentence) of each text; NULL is an empty text."""
        texts = [text or "" for text in texts]
        special = [any(token in text for token in self.special) for text in texts]
        plain = self._plain([text for text, has in zip(texts, special) if not has])
        for text, has in zip(texts, special):
            yield self._with_special(text) if has else next(plain)


@lru_cache(maxsize=1)
def text_ids(path: str) -> TextIds:
    """The encoder of a worker process."""
    return TextIds(path)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Cuts (ascending, the last place included) with the least padding plus penalties.

    ``places`` are the allowed cuts, ascending, at most ``window`` apart and the
    first at most ``window`` from 0; the last one is the end of the ids.
    """
    before = [-1]
    at = [0, *places.tolist()]
    costs = [0]                     # least cost of ending a window at each place, plus that place
    queue = deque([0])              # places to cut before, their costs rising
    head = 0
    for j, (earliest, added) in enumerate(zip((places - window).tolist(), (penalties + window).tolist()), 1):
        while at[head] < earliest:
            queue.popleft()
            head = queue[0]
        before.append(head)
        cost = costs[head] + added
        costs.append(cost)
        # The head costs less, as every window adds to the cost.
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j > 0:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def split_tail(length: int, rules: Packing) -> list[int]:
    """Lengths of the windows that hold the last ``length`` ids.

    A window whose length is a power of two needs no padding, so the tail is
    cut into such windows as long as a cut costs less than the padding.
    """
    parts = []
    while length:
        power = 1 << (length.bit_length() - 1)
        part = length if rules.window - length <= rules.inner_penalty else power
        parts.append(part)
        length -= part
    return parts


class _Packer:
    """Packs one partition's documents through a moving buffer of ids."""

    def __init__(self, rules: Packing, first_sequence: int):
        self.rules, self.sequence = rules, first_sequence
        self.docs: list[tuple] = []   # (doc_id, start of the held ids, ids, sentence ends, total)
        self.held = 0

    def add(self, doc_id, ids: np.ndarray, sentences: np.ndarray) -> None:
        ids = np.append(ids, np.uint32(self.rules.end_id))
        self.docs.append((doc_id, 0, ids, sentences, len(ids)))
        self.held += len(ids)

    def _places(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rules, base = self.rules, ends - [len(doc[2]) for doc in self.docs]
        sentences = np.concatenate([doc[3] + at for doc, at in zip(self.docs, base)])
        natural = np.union1d(sentences[sentences > 0], ends)
        gaps = np.diff(np.r_[0, natural])
        inner = [np.arange(end - gap + rules.inner_step, end, rules.inner_step)
                 for end, gap in zip(natural[gaps > rules.inner_step], gaps[gaps > rules.inner_step])]
        places = np.union1d(natural, np.concatenate(inner)) if inner else natural
        penalties = np.where(np.isin(places, natural), rules.sentence_penalty, rules.inner_penalty)
        penalties[np.isin(places, ends)] = 0
        return places.astype(np.int64), penalties

    def flush(self, last: bool) -> Iterator[tuple]:
        """Rows of the windows that are settled; all of them at the partition's end."""
        if not self.docs:
            return
        ends = np.cumsum([len(doc[2]) for doc in self.docs])
        cuts = choose_cuts(*self._places(ends), self.rules.window)
        if last:
            begin = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = (begin + np.cumsum(split_tail(int(ends[-1]) - begin, self.rules))).tolist()
        else:
            cuts = cuts[:-2]
        which, begin = 0, 0
        for cut in cuts:
            offset = 0
            while offset < cut - begin:
                doc_id, start, ids, sentences, total = self.docs[which]
                length = min(len(ids), cut - begin - offset)
                yield (doc_id, start, length, total, self.sequence, offset,
                       ids[:length].astype("<u4").tobytes())
                offset += length
                if length == len(ids):
                    which += 1
                else:
                    self.docs[which] = (doc_id, start + length, ids[length:],
                                        sentences[sentences > length] - length, total)
            self.sequence += 1
            begin = cut
        self.docs = self.docs[which:]
        self.held = sum(len(doc[2]) for doc in self.docs)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   rules: Packing = Packing()) -> DataFrame:
    """One row per piece of a document in a window, with its ids.

    Columns: doc_id, start (ids of the document before the piece), length,
    doc_tokens (ids of the whole document and its end), sequence_id, offset in
    that window, ids (binary, little-endian 32-bit).  A NULL or empty text
    holds only its end id.  Repeated rows are packed each time; other columns
    of ``docs`` are not read.  The tokenizer's folder defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    types = [pa.int64()] * 6 + [pa.binary()]

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_ids(path)
        packer = _Packer(rules, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                encoded = encoder.encode(part["text"].to_pylist())
                for doc_id, (ids, sentences) in zip(part["doc_id"].to_pylist(), encoded):
                    packer.add(doc_id, ids, sentences)
                    if packer.held >= 256 * rules.window:
                        yield rows_of(list(packer.flush(last=False)))
        yield rows_of(list(packer.flush(last=True)))

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
             "offset long, ids binary")
