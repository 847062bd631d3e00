"""Every training-data operator on small made-up rows: brute force, round trips and odd input."""

from __future__ import annotations

import base64
import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import (language_model, lines, merge_dropout, packing, personal_data, preferences,
                       quality, repeats, simhash, vectors)

# All texts, names and numbers below are made up for the tests.
WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("l", "n", "rst", "mp")]


def prose(seed: int, words: int = 120) -> str:
    draw = np.random.default_rng(seed)
    text = " ".join(draw.choice(WORDS, words))
    return re.sub(r"((?:\S+ ){9}\S+) ", r"\1.\n", text)


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULL, empty, blank and long texts, with extra columns."""
    base = prose(1)
    rows = [(1, base), (2, base), (3, base.replace("bal", "bel", 1)), (4, prose(2)), (5, None),
            (6, ""), (7, " \n\t "), (8, prose(3, 6000)), (9, "word " * 300), (9, "word " * 300),
            (10, prose(4) + " write to a.b@mail.example.org or 10.1.2.3 now")]
    return spark.createDataFrame([(i, text, "x", "y") for i, text in rows],
                                 "doc_id long, text string, key string, place string")


def test_quality_keeps_prose_and_all_columns(docs):
    kept = quality.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 8, 10}
    row = quality.measure_quality(docs).where("doc_id = 9").first()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (300, 300, True)


@pytest.mark.parametrize("size", [600, 1500, 5000, 20_000, 100_000])
def test_quality_rejects_encoded_and_random_texts(spark, size):
    # Made up for the test: random bytes in base64 and random printable characters, cut into words.
    draw = np.random.default_rng(size)
    encoded = base64.b64encode(draw.bytes(size)).decode()[:size]
    printable = "".join(map(chr, draw.integers(33, 127, size)))
    width = min(size // 60, 76)
    noise = [" ".join(text[i:i + width] for i in range(0, size, width)) for text in (encoded, printable)]
    texts = spark.createDataFrame([*enumerate([*noise, prose(5, size // 5)])], "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.measure_quality(texts).collect()}
    assert not any(r.base_failed for r in rows.values())
    assert [rows[i].kept for i in range(3)] == [False, False, True]


def test_simhash_groups_copies_and_blank_texts(docs):
    groups = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[2].component_id == 1 and groups[4].component_id == 4
    assert groups[5].fingerprint == "0" * 16
    assert groups[5].component_id == groups[6].component_id == groups[7].component_id == 5


def test_wildcard_links_connect_what_all_pairs_connect():
    draw = np.random.default_rng(0)
    prints = draw.integers(0, 2**63, 300).astype(np.uint64)
    near = prints[:200] ^ (np.uint64(1) << draw.integers(0, 64, 200).astype(np.uint64))
    prints = np.unique(np.r_[prints, near, near ^ np.uint64(0b1011)])
    keys = simhash.wildcard_keys(prints, 4)
    a, b = simhash.links_by_key(keys.ravel(), np.repeat(prints, 64).view(np.int64), 4)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = lambda x, y: simhash.local_labels(len(prints), x, y)
    assert np.array_equal(label(*np.nonzero(close)),
                          label(np.searchsorted(prints, a), np.searchsorted(prints, b)))


def test_near_equal_lines_go_and_the_first_stays(spark):
    first = "the quick brown fox jumps over the lazy dog again"
    docs = spark.createDataFrame(
        [(1, f"{first}\nshort"), (2, first.replace("quick", "quack") + "\nshort\nanother line that is new"),
         (3, None), (4, "")], "doc_id long, text string")
    texts = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert texts == {1: f"{first}\nshort", 2: "another line that is new", 3: None, 4: ""}


def test_short_lines_group_by_equality_and_blank_ones_stay(spark):
    docs = spark.createDataFrame([(1, "menu\n\nhome"), (2, "menu\n \t\nmend\n\nmenu")],
                                 "doc_id long, text string")
    found = {(r.doc_id, r.line_no): (r.n_links, r.class_doc_id, r.class_line_no, r.kept)
             for r in lines.line_groups(docs).collect()}
    assert found == {(1, 0): (0, 1, 0, True), (1, 2): (0, 1, 2, True), (2, 0): (0, 1, 0, False),
                     (2, 2): (0, 2, 2, True), (2, 4): (0, 1, 0, False)}
    texts = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert texts == {1: "menu\n\nhome", 2: " \t\nmend\n"}


def test_personal_data_spans_and_masks(docs):
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [s.kind for s in found[10]] == ["email", "ip"] and not found[5] and not found[4]
    masked = personal_data.mask_personal_data(docs).where("doc_id = 10").first()
    assert masked.text.endswith("write to [EMAIL] or [IP] now") and masked.key == "x"


def made_up_number(draw: np.random.Generator, digits: int) -> str:
    """A number that passes the card check."""
    body = "".join(map(str, draw.integers(1, 10, digits - 1)))
    return next(body + str(last) for last in range(10) if personal_data.passes_luhn(body + str(last)))


def test_tagger_finds_other_spellings_and_leaves_clean_texts_alone(spark):
    # All addresses and numbers are made up for the test.
    draw = np.random.default_rng(11)

    def data(kind: str) -> str:
        name, part = draw.choice(WORDS, 4), draw.integers(2, 250, 4)
        card = made_up_number(draw, 16)
        return {"email": f"{name[0]}.{name[1]}@{name[2]}.example.org", "ip": ".".join(map(str, part)),
                "card": "-".join(card[i:i + 4] for i in range(0, 16, 4)),
                "phone": f"+{part[0] % 90 + 10} {part[1] + 100} {part[2] + 100} {part[3] + 1000}"}[kind]

    clean = lambda i: f"{prose(i, 12)} in {1900 + i % 100} about {i * 37}.{i % 10} of {i * 911:,} {prose(i + 1, 12)}"
    texts = [(i, f"{prose(i, 15)} {data(personal_data.KINDS[i % 4])} {prose(i + 9, 15)}" if i % 3 else clean(i))
             for i in range(900)]
    tagger = personal_data.train_tagger(spark.createDataFrame(texts, "doc_id long, text string"))
    found = 0
    for i in range(200):
        kind = personal_data.KINDS[i % 4]
        other = personal_data.respelled(kind, data(kind), draw)
        text = f"{prose(2000 + i, 15)} {other} {prose(3000 + i, 15)}"
        spans = personal_data.spans_of([text], tagger)[0]
        found += any(s["kind"] == kind and text[s["start"]:s["end"]] == other for s in spans)
    assert found >= 140
    assert not any(personal_data.spans_of([clean(i) for i in range(5000, 5300)], tagger))


def test_vectors_link_as_by_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(60, 16))
    rows = np.r_[base, base[:30] + draw.normal(0, 0.02, (30, 16)), base[:5]]
    table = [(i, row.tolist(), int(i % 2 == 5) if i < 90 else 0) for i, row in enumerate(rows)]
    table += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, [1.0] * 16, None)]
    result = {r.vec_id: r for r in vectors.vector_groups(spark.createDataFrame(
        table, "vec_id long, embedding array<double>, label int")).collect()}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(axis=1) - 1
    assert [result[i].n_links for i in range(len(rows))] == links.tolist()
    assert all(result[i].n_links == 0 and result[i].kept for i in range(200, 204))


def test_packed_pieces_hold_every_id_once(docs, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = packing.Tokenizer.from_file(path)
    # Texts with special tokens, made up for the test; one only looks like them.
    special = ["an<|endoftext|>END. <|endoftext|><|startoftext|> x", "<|ENDOFTEXT|> 1 <|endoftext |>"]
    unique = docs.where("doc_id != 9").select("doc_id", "text").unionByName(
        spark.createDataFrame([*enumerate(special, 50)], "doc_id long, text string"))
    pieces, filled = {}, {}
    for r in packing.pack_documents(unique).orderBy("sequence_id", "offset").collect():
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    assert max(filled.values()) <= 2048
    for r in unique.collect():
        ids = np.frombuffer(b"".join(part for _, part in sorted(pieces[r.doc_id])), "<u4").tolist()
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]


def test_texts_are_encoded_in_bulk_as_the_tokenizer_encodes_them():
    encoder = packing.TextIds(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    # Made up: short forms, signs, digits, white space and letters of several kinds in any order.
    parts = ["we'll", "'re", "'s", "'", "It", "END.", "No!", "?", "...", "$$%", "(12)", "3.5", "\u00a0", "\t",
             "\n", " ", " ", "\u00c9te\u0301", "\u03a3\u03a3", "\u0130", "\u6f22", "\U0001f600", "\u00bd"]
    draw = np.random.default_rng(4)
    texts = ["", " "] + ["".join(draw.choice(parts, size)) for size in draw.integers(1, 40, 500)]
    want = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    # Only characters that another Unicode version may know otherwise need the tokenizer itself.
    unsure = "a\0b. \u0378"
    ids, stops = next(encoder.encode([unsure]))
    assert ids.tolist() == encoder.tokenizer.encode(unsure, add_special_tokens=False).ids
    assert len(stops) == 1
    encoder.tokenizer = None
    assert [ids.tolist() for ids, _ in encoder.encode(texts)] == want


def test_dropped_merges_decode_to_the_same_text(docs):
    for rules in (merge_dropout.Dropout(0.0), merge_dropout.Dropout(0.5, seed=3)):
        decoded = merge_dropout.decode_ids(merge_dropout.encode_texts(docs, rules))
        want = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        assert decoded.exceptAll(want).count() == 0


def test_dropped_merges_vary_within_and_between_documents(spark):
    word, times = "consolidation", 400
    table = spark.createDataFrame([(i, " ".join([word] * times)) for i in range(3)], "doc_id long, text string")
    model = merge_dropout.pieces(merge_dropout._path(None)).model

    def cuts(seed: int) -> list[list[str]]:
        encoded = merge_dropout.encode_texts(table, merge_dropout.Dropout(0.3, seed)).orderBy("doc_id")
        return [" ".join(map(model.id_to_piece, r.ids)).split(merge_dropout.SPACE)[1:]
                for r in encoded.collect()]

    first = cuts(1)
    assert all(len(doc) == times and len(set(doc)) > 20 for doc in first)
    assert first[0] != first[1] != first[2] and first == cuts(1) != cuts(2)


def merged_one_by_one(pieces, word: str, key: int, rate: float) -> list[int]:
    """Ids of a word by looking through all neighbours for the best merge of every turn."""
    symbols, dropped, turn = list(word), set(), 0
    while True:
        # A skipped merge comes up again only after one of its neighbours has changed.
        starts = np.cumsum([0, *map(len, symbols)]).tolist()
        offers = [(-pieces.scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
                  if a + b in pieces.scores and (starts[i], a, b) not in dropped]
        if not offers:
            return [number for symbol in symbols for number in pieces._single(symbol)]
        at = min(offers)[1]
        if merge_dropout.is_skipped(np.array([key], np.uint64), turn, rate)[0]:
            dropped.add((starts[at], symbols[at], symbols[at + 1]))
        else:
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        turn += 1


@pytest.mark.parametrize("rate", [0.0, 0.1, 0.5, 1.0])
def test_words_merge_as_one_by_one(rate):
    pieces = merge_dropout.pieces(merge_dropout._path(None))
    words = [" consolidation", " aaaaaaaaaaaa", " manuscripts'", " żółć", "      indented", "     ", " 漢字x",
             " " + "counterrevolutionaries" * 5] * 20
    keys = np.arange(1, len(words) + 1, dtype=np.uint64) * np.uint64(0x5851F42D4C957F2D)
    lengths = np.array([*map(len, words)])
    symbols = pieces._symbols("".join(words))
    _, ids, counts = pieces.encode_words(symbols, np.cumsum(lengths) - lengths, lengths, keys, rate)
    for word, key, own in zip(words, keys.tolist(), np.split(ids, np.cumsum(counts))):
        assert own.tolist() == merged_one_by_one(pieces, word.replace(" ", merge_dropout.SPACE), key, rate)


def test_texts_without_dropped_merges_have_the_library_ids(spark):
    texts = [prose(1), "a  b\tc\n\n d ", "żółć 漢字 🎉", "x" * 500 + " end", " ", "a▁b"]
    encoded = merge_dropout.encode_texts(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), merge_dropout.Dropout(0.0))
    model = merge_dropout.pieces(merge_dropout._path(None)).model
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    # The library reads the mark in the last text as a space; here it is kept.
    assert [ids[i] for i in range(5)] == [model.encode(text) for text in texts[:5]]
    assert model.decode(ids[5]) == "a▁b"


def test_merges_are_skipped_at_the_given_rate():
    keys = np.arange(50_000, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    skipped = np.array([merge_dropout.is_skipped(keys, turn, 0.1) for turn in range(8)])
    assert np.all(np.abs(skipped.mean(axis=1) - 0.1) < 0.006)
    assert np.all(np.abs(np.corrcoef(skipped) - np.eye(8)) < 0.02)
    assert merge_dropout.is_skipped(keys, 3, 1.0).all() and not merge_dropout.is_skipped(keys, 3, 0.0).any()


def test_repeated_strings_as_by_brute_force(docs):
    seen, want = set(), {}
    for r in docs.where("doc_id != 9").orderBy("doc_id").collect():
        data = (r.text or "").encode()
        covered = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            covered[i:i + 100] |= data[i:i + 100] in seen
            seen.add(data[i:i + 100])
        want[r.doc_id] = bytes(b for b, c in zip(data, covered) if not c)
    kept = repeats.remove_repeats(docs.where("doc_id != 9")).collect()
    assert {r.doc_id: bytes(r.kept) for r in kept} == want


def test_table_counts_follow_the_seating_weights():
    weight, discount, dishes = 0.5, 0.75, 100_000
    ways = np.array([weight * (1 - discount) * (2 - discount),
                     3 * weight**2 * (1 - discount), weight**3])
    tables = language_model.seat(np.full(dishes, 3), np.full(dishes, weight),
                                 language_model.log_seatings(discount, 8), np.random.default_rng(1))
    assert np.allclose(np.bincount(tables, minlength=4)[1:] / dishes, ways / ways.sum(), atol=0.01)


@pytest.mark.parametrize("weight", [0.01, 1.0, 30.0, 1000.0, 50_000.0])
def test_table_counts_of_frequent_words_follow_the_same_distribution(weight):
    customers, discount, taken = 2000, 0.75, np.arange(1, 2001)
    chance = np.log(weight) * taken + language_model.log_seatings(discount, customers)[customers, 1:]
    chance = np.exp(chance - chance.max())
    chance /= chance.sum()
    mean = chance @ taken
    spread = np.sqrt(chance @ (taken - mean) ** 2)
    tables = language_model.seat(np.full(50_000, customers), np.full(50_000, weight),
                                 language_model.log_seatings(discount, 512), np.random.default_rng(1))
    assert abs(tables.mean() - mean) < 0.002 * mean + 0.03 * spread
    assert abs(tables.std() - spread) < 0.05 * spread + 0.01


def test_a_million_customers_share_their_tables():
    tables = language_model.seat(np.full(100, 1_000_000), np.full(100, 5000.0),
                                 language_model.log_seatings(0.75, 512), np.random.default_rng(1))
    assert 6500 < tables.mean() < 6900


def test_language_model_is_a_distribution_over_words(spark):
    """One-word texts of all known words and one unknown: their first steps add up to one."""
    texts = [(i, prose(i, 60), False) for i in range(40)] + [(100 + i, w, True)
                                                             for i, w in enumerate([*WORDS, "zzz", ""])]
    table = spark.createDataFrame(texts, "doc_id long, text string, held boolean")
    scored = {r.doc_id: r for r in language_model.score_documents(table, F.col("held")).collect()}
    assert len(scored) == len(texts) and all(np.isfinite(r.score) for r in scored.values())
    assert scored[100 + len(WORDS)].n_known == 1
    assert 10 ** scored[101 + len(WORDS)].score < 1


def test_language_model_knows_what_follows_rare_words(spark):
    """Each of 400 words is always followed by one other: the model expects it, and no other."""
    texts = [(i, " ".join(f"a{j % 400} b{j % 400}" for j in range(i * 7, i * 7 + 50)), False)
             for i in range(200)]
    texts += [(1000, "a5 b5 a77 b77", True), (1001, "a5 b77 a77 b5", True)]
    table = spark.createDataFrame(texts, "doc_id long, text string, held boolean")
    rows = {r.doc_id: r for r in language_model.score_documents(table, F.col("held")).collect()}
    assert rows[1000].base_score == pytest.approx(rows[1001].base_score)
    assert rows[1000].score > rows[1001].score + 4


def test_language_model_scores_do_not_depend_on_blocks(spark):
    texts = [(i, prose(i, 60) + f" once{i}", i % 5 == 0) for i in range(60)]
    table = spark.createDataFrame(texts, "doc_id long, text string, held boolean")
    small, large = ({r.doc_id: (r.base_score, r.score, r.n_known) for r in language_model.score_documents(
        table, F.col("held"), rules).collect()}
        for rules in (language_model.PitmanYor(block_docs=30), language_model.PitmanYor()))
    assert small.keys() == large.keys() and len(small) == 60
    assert all(small[i] == pytest.approx(large[i]) for i in small)


def test_language_model_blocks_of_long_texts_hold_fewer(spark):
    texts = spark.createDataFrame([(i, "word " * 2000) for i in range(40)] + [(40, None)],
                                  "doc_id long, text string")
    rules = language_model.PitmanYor(block_docs=30, block_bytes=50_000)
    assert language_model.block_count(texts, rules) == 8
    assert language_model.block_count(texts.where("doc_id = 40"), rules) == 1


def test_counting_pairs_takes_little_memory():
    draw = np.random.default_rng(8)
    for size in (0, 1, 1_000_000):
        values = draw.integers(-size, size + 1, size)
        tracemalloc.start()
        found, times = language_model.counted(values)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak <= 5 * values.nbytes + 10_000
        want, counts = np.unique(values, return_counts=True)
        assert np.array_equal(found, want) and np.array_equal(times, counts)


def test_language_model_packs_word_pairs():
    """Pairs come back as they were, in the order of their keys, in far fewer bytes than 20 each."""
    keys, token, _ = language_model.numbered_words([prose(i, 400) for i in range(200)])
    pairs, n = np.unique(language_model.word_pairs(token, len(keys)), return_counts=True)
    rows = list(language_model.packed_pairs(keys, pairs, n, 3))
    assert sum(len(data) for *_, data in rows) < 5 * len(pairs)
    homes = language_model.word_homes(keys, 3)[pairs // len(keys)]
    assert [row[0] for row in rows] == sorted(set(homes))
    for home, *row in rows:
        own = homes == home
        for found, expected in zip(language_model.unpacked_pairs(*row), (
                keys[pairs[own] // len(keys)], keys[pairs[own] % len(keys)], n[own])):
            assert (found == expected).all()


def test_preferences_share_their_first_turns(spark):
    turns = [(1, side, 0, "user", "hello") for side in (True, False)]
    turns += [(1, True, 1, "assistant", "good"), (1, False, 1, "assistant", None), (2, True, 0, None, "x")]
    rows = {r.pair_id: r for r in preferences.format_preferences(spark.createDataFrame(
        turns, "pair_id long, chosen boolean, turn long, role string, text string")).collect()}
    assert rows[1].prompt == "<|user|>\nhello<|end|>\n" and rows[1].prompt_turns == 1
    assert [rows[1].chosen[s.start:s.end] for s in rows[1].chosen_trained] == ["good<|end|>"]
    assert rows[2].prompt == "" and rows[2].rejected == ""


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("false")
    for result in (quality.measure_quality(none), simhash.near_duplicate_groups(none),
                   lines.line_groups(none), personal_data.find_personal_data(none),
                   packing.pack_documents(none), repeats.remove_repeats(none),
                   merge_dropout.encode_texts(none),
                   language_model.score_documents(none, F.lit(False))):
        assert result.count() == 0
