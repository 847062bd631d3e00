"""Periodic runs, source divergence and license notices against brute force on made-up texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from quire.llm import divergence, jobs, licenses, periodic

# All texts below are made up for the tests.


def runs_by_definition(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period, with the smallest period of equal stretches."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((start, length, period) for (start, length), period in found.items()),
                  key=lambda run: (run[0], run[2]))


def repetitive(draw, size: int, words: int) -> list[str]:
    text = draw.integers(0, words, size)
    if size and draw.random() < 0.7:
        start = draw.integers(0, size)
        period = 1 + (size - start) // draw.integers(2, 8)
        text[start:] = text[start + np.arange(size - start) % period]
    return [f"w{i}" for i in text]


def test_runs_as_by_definition():
    draw = np.random.default_rng(0)
    for min_length in (2, 5, 12):
        for _ in range(400):
            words = repetitive(draw, int(draw.integers(0, 60)), int(draw.integers(1, 6)))
            assert periodic.find_runs(words, min_length) == runs_by_definition(words, min_length)


def test_collapsed_texts_keep_the_first_period(spark):
    draw = np.random.default_rng(1)
    texts = [" ".join(repetitive(draw, int(draw.integers(0, 90)), int(draw.integers(2, 12))))
             for _ in range(300)]
    texts += ["again " * 3000, " \n ", "", None, "a b c\td e f\n" * 2, "a b   " * 12, texts[0]]
    table = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)],
                                  "doc_id long, text string, runs int")
    result = {r.doc_id: r for r in periodic.collapse_runs(table).collect()}
    assert len(result) == len(texts) and len(result[300].runs) == 1
    for i, text in enumerate(texts):
        words = [w for w in re.split("[ \t-\r]+", text or "") if w]
        runs = runs_by_definition(words, 12) if i != 300 else [(0, 3000, 1)]
        assert [tuple(r) for r in result[i].runs] == runs
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert result[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    digest = jobs.periodic_runs(table).where("doc_id = 300").first()
    assert (digest.start, digest.length, digest.period, digest.exponent_milli) == (0, 3000, 1, 3_000_000)
    assert digest.runs_sha256 == hashlib.sha256(b"0,3000,1\n").hexdigest()


def divergence_by_definition(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    groups: dict[tuple, Counter] = {}
    documents: dict[str, Counter] = {}
    for lang, source, text in rows:
        lang, source, lowered = lang or "", source or "", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.setdefault((lang, source), Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    result = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= min_documents]
        sources = {s: c for (of, s), c in groups.items() if of == lang}
        whole = sum(sources.values(), Counter())

        def share(counts, term):
            total = sum(counts[t] for t in kept)
            return 1 + 10**9 * (counts[term] + 2) // (total + 2 * len(kept))

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        for source, counts in sources.items():
            pairs = {other: sum(differ(share(counts, t), share(theirs, t)) for t in kept)
                     for other, theirs in sources.items() if other != source}
            terms = {t: differ(share(counts, t), share(whole, t)) for t in kept
                     if counts[t] and share(counts, t) > share(whole, t)}
            for part, values, last in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:last]
                result |= {(lang, source, part, item, value, rank)
                           for rank, (item, value) in enumerate(ordered, 1)}
    return result


@pytest.mark.parametrize("min_documents", [3, 1000])
def test_sources_differ_as_by_definition(spark, monkeypatch, min_documents):
    monkeypatch.setattr(divergence, "CELLS", 16)
    draw = np.random.default_rng(2)
    words = ["Ab", "ab", "é", "É", "cd-ef", "x1y", "zz", "Ω", "𝔘", "ij", "kl"]
    rows = [(str(draw.choice(["en", "de"])), f"s{draw.integers(0, 4)}",
             " ".join(draw.choice(words[draw.integers(0, 6):], draw.integers(0, 9)))) for _ in range(150)]
    rows += [(None, None, "ab"), (None, "s1", None), ("en", "blank", " 12 - "), ("fr", "only", "ab"), rows[0]]
    table = spark.createDataFrame([(*row, "x") for row in rows],
                                  "lang string, source string, text string, term string")
    got = [tuple(r) for r in divergence.compare_sources(table, min_documents, 4).collect()]
    assert len(set(got)) == len(got)
    assert set(got) == divergence_by_definition(rows, min_documents, 4)


def test_license_names_are_found_wherever_they_stand(spark):
    draw = np.random.default_rng(3)
    words = ["MIT", "License", "license,", "Apache-", "general", "Public", "ünit", "x"]
    texts = [" ".join(draw.choice(words, draw.integers(0, 40))) for _ in range(200)]
    texts += ["mit license " * 500, "", None, " . "]
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)],
                                  "doc_id long, text string, label int")
    found = {r.doc_id: r for r in licenses.find_licenses(table.unionByName(table)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        plain = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        expected = sorted((label, at) for name, label in licenses.NAMES for at in range(len(plain))
                          if plain[at:at + len(name.split())] == name.split())
        assert found[i].n_words == len(plain)
        assert sorted((f.label, f.start) for f in found[i].found if f.is_name) == expected


def test_changed_notices_are_found_and_ordinary_words_are_not(spark):
    notice = dict((label, text) for text, label in licenses.NOTICES)["bsd"].split()
    changed = " ".join(["Intro:", *notice[:7], "also", *notice[7:13], *notice[14:], "end"])
    texts = [changed, " ".join(notice[::-1]), " ".join(notice[:8]), "the terms of the use and the license"]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.found for r in licenses.find_licenses(table).collect()}
    assert [(f.label, f.start, f.end) for f in found[0]] == [("bsd", 1, 1 + len(notice))]
    assert 0.75 <= found[0][0].share < 1
    assert not found[1] and not found[2] and not found[3]


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for result in (periodic.collapse_runs(none), divergence.compare_sources(none), licenses.find_licenses(none)):
        assert result.count() == 0
