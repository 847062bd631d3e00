"""Quality rules with compression bands: reject repetitive or incompressible texts.

A text is compressed with Zstandard, once as a whole and once in fixed chunks.
Prose compresses by a certain ratio that depends on its length; text far below
that band repeats itself, text far above it is noise (encoded data, random
characters).  The chunks catch a long text with a bad stretch that the ratio
of the whole hides.  Two plain rules about length and repeated words come first.

Everything happens inside the scan's own partitions: no shuffle, and memory is
bounded by one batch of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

#: (texts of at least this many bytes, lowest ratio, highest ratio) of compressed to plain bytes.
#: Short texts carry the dictionary they build, so both ends of their band lie higher.  Base64
#: never falls below 0.73 and random characters not below 0.80; prose stays under 0.60 from 1 KB on.
BANDS = ((0, 0.20, 1.00), (128, 0.20, 0.90), (256, 0.14, 0.80), (512, 0.14, 0.75),
         (1024, 0.10, 0.70), (4096, 0.07, 0.65), (16384, 0.05, 0.65))

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, whole_ratio double, "
            "bad_chunk_share double, kept boolean")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; a text must pass all of them to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple = BANDS
    chunk_bytes: int = 4096
    max_bad_chunk_share: float = 0.5
    level: int = 3


def _repeat_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice."""
    n = len(words)
    if n < 4:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, n)
    size = len(index)
    pairs = ids[:-1] * size + ids[1:]
    if size > 2_000_000:  # three ids no longer fit 64 bits: number the pairs first
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * size + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    repeated = np.zeros(n - 2, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= repeated
    return int(covered.sum())


def _band(size: int, bands: tuple) -> tuple[float, float]:
    return next((low, high) for least, low, high in reversed(bands) if size >= least)


def measure_text(text: str | None, rules: QualityRules,
                 compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``MEASURES`` for one text; NULL counts as an empty text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    joined = b"".join(words)
    word_chars = len(joined.decode("utf-8", "surrogatepass"))
    n_symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeat = _repeat_words(words)
    failed = len(words) < rules.min_words or 100 * repeat > rules.max_repeat_percent * len(words)
    ratio, bad_share = None, None
    if data:
        low, high = _band(len(data), rules.bands)
        ratio = len(compressor.compress(data)) / len(data)
        outside = not low <= ratio <= high
        # A short last piece joins the chunk before it, so every chunk has a comparable ratio.
        starts = range(0, max(len(data) - rules.chunk_bytes // 2, 1), rules.chunk_bytes)
        bad = 0
        if len(starts) > 1:
            ends = [*starts[1:], len(data)]
            low, high = _band(rules.chunk_bytes, rules.bands)
            for start, end in zip(starts, ends):
                chunk = len(compressor.compress(data[start:end])) / (end - start)
                bad += not low <= chunk <= high
        bad_share = bad / len(starts)
    else:
        outside = True
    kept = not failed and not outside and bad_share <= rules.max_bad_chunk_share
    return (len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeat, failed,
            ratio, bad_share, kept)


def _measured(texts: pa.Array, rules: QualityRules) -> list[tuple]:
    compressor = zstandard.ZstdCompressor(level=rules.level)
    return [measure_text(text.as_py(), rules, compressor) for text in texts]


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """doc_id and the measures and verdict of every text.

    NULL and empty texts have no words and are rejected; repeated rows are
    judged each on their own; other columns of ``docs`` are not read.
    """
    types = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*_measured(batch["text"], rules))) or [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, columns, types)], ["doc_id", *names])

    narrow = docs.select("doc_id", "text")
    key_type = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {key_type}, {MEASURES}")


def keep_good_texts(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, with every column unchanged."""
    position = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [row[-1] for row in _measured(batch.column(position), rules)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
