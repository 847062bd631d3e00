"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written in the usual way.  A character tagger adds
spans written differently: it is trained on windows whose spans those patterns
labelled, and on copies of them in which the same spans are spelled with other
separators.  An added span must still hold what its kind cannot do without.
Every kind contains a digit or an ``@``, so only windows around those
characters are read by the tagger, whatever the length of the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tagger import Tagger, character_classes

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 96, 48
#: Training steps of the tagger.
STEPS = 240
SPANS = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
# A match that could start inside a run of digits would have matched from the run's start.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
DIGIT = re.compile(r"[0-9]")
SPACED_EMAIL = re.compile(r"[^\s@]+\s?@\s?[^\s@]+")
#: Where a span of some kind probably stands; used to choose texts to learn from.
LIKELY = r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]|\+[0-9]|(?:[0-9][ -]?){12}"
#: Other separators for the dots of an address and for the spaces and dashes of a number.
ADDRESS_DOTS = (" . ", "[.]", "(.)", " .")
NUMBER_GAPS = (".", "/", "_", "  ", " - ", "·")
AT_SIGNS = (" @ ", " @", "@ ")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Address spans; the part before ``@`` is read backwards, so long words cost one pass."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of everything the fixed patterns find, in code points."""
    found = [(start, "email", end) for start, end in _emails(text)] if "@" in text else []
    found += [(m.start(), "ip", m.end()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                     for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), "card", m.end()))
    found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text)
              if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


def windows(text: str) -> list[int]:
    """Starts of the overlapping windows that cover every digit and ``@`` with context."""
    starts: list[int] = []
    for mark in MARK.finditer(text):
        cell = max(mark.start() - STRIDE // 2, 0) // STRIDE
        for start in (cell * STRIDE, (cell + 1) * STRIDE):
            if not starts or start > starts[-1]:
                starts.append(start)
    return [start for start in starts if start < len(text)]


def _classes_at(text: str, start: int) -> np.ndarray:
    classes = character_classes(text[start:start + WINDOW])
    return np.pad(classes, (0, WINDOW - len(classes)), constant_values=10)


def _labels(text: str, spans: list) -> np.ndarray:
    """Tag of every character: 0 outside, 2k+1 where a span of kind k starts, 2k+2 inside it."""
    tags = np.zeros(len(text) + WINDOW, np.int64)
    for start, kind, end in reversed(spans):
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def respelled(kind: str, found: str, draw: np.random.Generator) -> str:
    """The same data in a spelling that the fixed patterns do not know."""
    if kind == "email":
        return found.replace("@", str(draw.choice(AT_SIGNS)))
    if kind == "ip":
        return found.replace(".", str(draw.choice(ADDRESS_DOTS)))
    gap = str(draw.choice(NUMBER_GAPS))
    if kind == "phone":
        start = str(draw.choice(("+", "00", "(+")))
        parts = re.findall(r"[0-9]+", found)
        if len(parts) == 1:
            parts = [found[1:3], *re.findall(r"[0-9]{1,4}", found[3:])]
        return start + parts[0] + ")" * (start == "(+") + gap + gap.join(parts[1:])
    return gap.join(re.findall(r"[0-9]{1,4}", _digits(found)))


def respell_text(text: str, spans: list, draw: np.random.Generator) -> tuple[str, list]:
    """The text with its spans spelled differently, and where they are then."""
    parts, moved, done, size = [], [], 0, 0
    for start, kind, end in spans:
        if start >= done:
            new = respelled(kind, text[start:end], draw)
            size += start - done
            parts += [text[done:start], new]
            moved.append((size, kind, size + len(new)))
            size, done = size + len(new), end
    return "".join(parts) + text[done:], moved


def _sample_parts(docs: DataFrame, pattern: str, texts: int, most_parts: int = 8) -> list[str]:
    """Surroundings of the pattern, at most ``most_parts`` a text, in the texts with the lowest hashes.

    The driver gets one hash, then only the parts of the texts up to that hash.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[text[max(m.start() - 160, 0):m.end() + 160]
                      for m in islice(re.finditer(pattern, text), most_parts)]
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["draw"], pa.array(parts, pa.list_(pa.string()))],
                                             ["draw", "parts"])

    drawn = docs.where(F.col("text").rlike(pattern)).select("text", F.xxhash64("text").alias("draw"))
    last = drawn.select("draw").distinct().orderBy("draw").limit(texts).agg(F.max("draw")).first()[0]
    if last is None:
        return []
    rows = (drawn.where(F.col("draw") <= last).mapInArrow(cut, "draw long, parts array<string>")
            .groupBy("draw").agg(F.first("parts").alias("parts")).collect())
    return [part for row in sorted(rows) for part in row.parts]


def train_tagger(docs: DataFrame, texts: int = 1000, most_windows: int = 3000) -> Tagger | None:
    """A tagger learned from at most ``texts`` texts and ``most_windows`` windows.

    Half of the texts probably hold personal data, half only a digit or ``@``.  A third
    of the windows has spans as they are, a third the same spans spelled differently, and
    a third any digits.  Without a span there is nothing to learn or find.
    """
    draw = np.random.default_rng(7)
    groups: list[list[tuple[np.ndarray, np.ndarray]]] = [[], [], []]

    def learn(group: int, text: str, spans: list, only_labelled: bool) -> None:
        labels = _labels(text, spans)
        for start in windows(text):
            tags = labels[start:start + WINDOW]
            if tags.any() or not only_labelled:
                groups[group].append((_classes_at(text, start), tags))

    for part in _sample_parts(docs, LIKELY, texts // 2):
        spans = pattern_spans(part)
        if spans:
            learn(0, part, spans, True)
            learn(1, *respell_text(part, spans, draw), True)
    if not groups[0]:
        return None
    for part in _sample_parts(docs, "[0-9@]", texts // 2):
        learn(2, part, pattern_spans(part), False)
    chosen = [group[i] for group in groups
              for i in draw.permutation(len(group))[:most_windows // 3]]
    chars, tags = map(np.array, zip(*chosen))
    # Few windows are read more often, so that the number of steps stays the same.
    batch = min(64, len(chars))
    rounds = -(-STEPS // -(-len(chars) // batch))
    return Tagger(2 * len(KINDS) + 1).fit(chars, tags, rounds=rounds, batch=batch)


def _plausible(kind: str, found: str) -> bool:
    """What a span of this kind cannot do without, however it is written."""
    digits = _digits(found)
    if kind == "email":
        return SPACED_EMAIL.fullmatch(found) is not None
    if kind == "ip":
        parts = re.findall(r"[0-9]+", found)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if re.search(r"[^\W\d_]", found):
        return False
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and found[0] in "+(0" and digits != found


def _whole(kind: str, text: str, begin: int, end: int, done: int) -> tuple[int, int]:
    """The span grown to whole words or numbers, from ``done`` on, without punctuation at its ends."""
    part = LOCAL_END if kind == "email" else DIGIT
    while begin > done and part.match(text[begin - 1]):
        begin -= 1
    while end < len(text) and part.match(text[end]):
        end += 1
    if kind == "phone" and begin > done and text[begin - 1] in "+(":
        begin -= 1 + (begin - 1 > done and text[begin - 2:begin] == "(+")
    if kind == "email" and (address := SPACED_EMAIL.search(text, begin, end)):
        begin, end = address.span()
    while end > begin and not text[end - 1].isalnum():
        end -= 1
    while begin < end and not (text[begin].isalnum() or kind == "phone" and text[begin] in "+("):
        begin += 1
    return begin, end


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, str, int]]]:
    """Spans the tagger finds, its windows reconciled over each whole text.

    A character's tag comes from the window in whose middle half it lies, so no
    tag is decided at a window's edge and spans may cross from window to window.
    """
    where = [(i, start) for i, text in enumerate(texts) for start in windows(text)]
    found: list[list[tuple[int, str, int]]] = [[] for _ in texts]
    merged: dict[int, dict[int, int]] = {}
    for at in range(0, len(where), 512):
        part = where[at:at + 512]
        tags = tagger.decode(np.array([_classes_at(texts[i], start) for i, start in part]))
        for (i, start), row in zip(part, tags):
            own = merged.setdefault(i, {})
            for k in np.flatnonzero(row):
                middle = STRIDE // 2 <= k < STRIDE // 2 + STRIDE or start == 0 and k < STRIDE
                if middle or start + k not in own:
                    own[start + int(k)] = int(row[k])
            for k in np.flatnonzero(row == 0):
                if STRIDE // 2 <= k < STRIDE // 2 + STRIDE:
                    own.pop(start + int(k), None)
    for i, own in merged.items():
        places, begin, done = sorted(own), 0, 0
        for at, place in enumerate(places, 1):
            if at < len(places) and places[at] == place + 1 and own[place + 1] % 2 == 0:
                continue
            # Where a span lies is surer than its kind: the kinds are tried by their share of the tags.
            votes = Counter((own[k] - 1) // 2 for k in places[begin:at])
            for kind in sorted(range(len(KINDS)), key=lambda k: -votes[k]):
                if place < done:
                    break
                start, end = _whole(KINDS[kind], texts[i], max(places[begin], done), place + 1, done)
                if _plausible(KINDS[kind], texts[i][start:end]):
                    found[i].append((start, KINDS[kind], end))
                    done = end
            begin = at
    return found


def spans_of(texts: list[str | None], tagger: Tagger | None) -> list[list[dict]]:
    """All spans of every text in order; those of the patterns always stay."""
    texts = [text or "" for text in texts]
    base = [pattern_spans(text) if MARK.search(text) else [] for text in texts]
    extra = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
    result = []
    for fixed, added in zip(base, extra):
        free = [span for span in added
                if not any(span[0] < end and start < span[2] for start, _, end in fixed)]
        spans = [(*span, True) for span in fixed] + [(*span, False) for span in free]
        spans.sort(key=lambda span: (span[0], KINDS.index(span[1])))
        result.append([{"kind": kind, "start": start, "end": end, "by_pattern": fixed_span}
                       for start, kind, end, fixed_span in spans])
    return result


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end, by_pattern) of every row.

    Positions count code points, end exclusive.  NULL and empty texts have no
    spans; repeated rows are read each; other columns are not read.  Without a
    tagger, one is trained on these documents.
    """
    docs = docs.select("doc_id", "text")
    tagger = tagger or train_tagger(docs)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                               ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()),
                 pa.array(spans_of(batch["text"].to_pylist(), tagger), kind)], ["doc_id", "spans"])

    return docs.mapInArrow(run, f"doc_id long, spans {SPANS}")


def mask_text(text: str | None, spans: list[dict]) -> str | None:
    """The text with every span replaced by its kind in brackets; overlaps become one mask."""
    if not spans:
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"[{span['kind'].upper()}]"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with masked texts; every other column and every row stay as they are."""
    tagger = tagger or train_tagger(docs)
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position).to_pylist()
            masked = list(map(mask_text, texts, spans_of(texts, tagger)))
            yield batch.set_column(position, batch.schema.field(position),
                                   pa.array(masked, batch.schema.field(position).type))

    return docs.mapInArrow(run, docs.schema)
