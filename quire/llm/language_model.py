"""A hierarchical Pitman-Yor language model that scores every document.

Every word, and the start of a text, is a context with a restaurant of its own,
whose tables are customers of one shared parent, the restaurant of single words.
Gibbs sampling seats the customers of one word in one restaurant again, given all
others, and the predictive terms are averaged over the samples after a burn-in.

Counting and scoring work in blocks of neighbouring documents.  A block asks for
the words and word pairs it holds, so no task and no broadcast ever has the whole
model.  Words are spread over tasks by hash; a task seats the restaurants'
customers for its own words and takes the totals of all words from its share of
them.  The totals used for scoring are exact, so the probabilities of all words
add up to one.

Most pairs occur once, so there are nearly as many as words in the texts.  They
travel as compressed arrays, and the answers about them in the same order alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count as count_up

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tokens import ascii_lower_words
from quire.session import work_path

#: Stands for the end of a text, and as a context for its start; no word contains it.
END = b"\n"
#: What a row of the seated model tells: of a pair, a word, a context or all words.
PAIR, WORD, CONTEXT, ALL = range(4)
#: Probabilities computed at once while seating.
CELLS = 1 << 20
#: Bytes of a block's texts that are counted at once.
COUNTED_BYTES = 1 << 24
#: Pairs, and texts, of a block that are scored at once.
PAIR_STEP, TEXT_STEP = 1 << 18, 256


@dataclass(frozen=True)
class PitmanYor:
    """Discounts and strengths of the context and word restaurants, and the sampler's length."""

    discount: float = 0.75
    strength: float = 1.0
    word_discount: float = 0.6
    word_strength: float = 1.0
    burn_in: int = 2
    samples: int = 3
    #: Up to so many customers of a word in a restaurant, tables follow their exact distribution.
    exact: int = 512
    #: Texts, and bytes of text, of a block on average at most.
    block_docs: int = 8192
    block_bytes: int = 1 << 24
    seed: int = 5


def word_key(word: bytes) -> int:
    """Signed 64-bit key of a word."""
    return int.from_bytes(xxhash.xxh64_digest(word), "big", signed=True)


def log_seatings(discount: float, most: int) -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, at [n, t], without new-table weights.

    A table of k customers has weight (1 - d)(2 - d)...(k - 1 - d), so these are
    generalised Stirling numbers.
    """
    logs = np.full((most + 1, most + 1), -np.inf)
    logs[0, 0] = 0
    for n in range(most):
        tables = np.arange(1, n + 1)
        logs[n + 1, tables] = np.logaddexp(logs[n, tables - 1],
                                           logs[n, tables] + np.log(n - discount * tables))
        logs[n + 1, n + 1] = logs[n, n]
    return logs


def table_moments(customers: np.ndarray, log_weight: np.ndarray,
                  seatings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of the tables of dishes with more customers than ``seatings`` covers.

    With weight w for a new table, n customers have E(n, w) tables on average, and
    one more customer adds (w - d w dE/dw) / (w + n - d E).  Along the curves
    w = w0 exp(d s) this has the solution E = E0 + (w - w0) / d and
    n = (n0 + w0 - d E0) exp(s) - (w0 - d E0), which starts at the exact mean E0
    of the largest count n0 that ``seatings`` covers.
    """
    most, discount = len(seatings) - 1, -np.expm1(seatings[2, 1])
    grid = np.linspace(-60, 40, 1001)
    chance = grid[:, None] * np.arange(1, most + 1) + seatings[most, 1:]
    chance = np.exp(chance - chance.max(axis=1, keepdims=True))
    start_means = chance @ np.arange(1, most + 1) / chance.sum(axis=1)

    def mean(log_weight: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(customers)), np.log(customers / most / (1 - discount)) + 1
        for _ in range(50):
            s = (low + high) / 2
            start = log_weight - discount * s
            rest = np.exp(start) - discount * np.interp(start, grid, start_means)
            short = (most + rest) * np.exp(s) - rest < customers
            low, high = np.where(short, s, low), np.where(short, high, s)
        start = log_weight - discount * low
        return (np.interp(start, grid, start_means)
                + (np.exp(log_weight) - np.exp(start)) / discount)

    # The variance is the mean's derivative by the logarithm of the weight.
    return mean(log_weight), (mean(log_weight + 0.1) - mean(log_weight - 0.1)) / 0.2


def seat(customers: np.ndarray, new_weight: np.ndarray, seatings: np.ndarray,
         draw: np.random.Generator) -> np.ndarray:
    """Seat all customers of each dish again and return how many tables they take.

    The table counts are drawn from their distribution given every other dish,
    where ``new_weight`` is the weight of opening a table.  For a dish with more
    customers than ``seatings`` covers, a binomial number with that distribution's
    mean and variance is drawn: it is nearly normal where tables are many, and
    nearly a Poisson number, as the distribution itself, where they are few.
    """
    most = len(seatings) - 1
    tables = (customers == 1).astype(np.int64)
    log_weight = np.log(np.broadcast_to(new_weight, customers.shape))
    few = np.flatnonzero((customers > 1) & (customers <= most))
    order = few[np.argsort(customers[few], kind="stable")]
    ends = np.cumsum(np.bincount(customers[few], minlength=most + 1))
    for size in np.flatnonzero(np.diff(ends)) + 1:
        dishes, taken = order[ends[size - 1]:ends[size]], np.arange(1, size + 1)
        for at in range(0, len(dishes), CELLS // size):
            here = dishes[at:at + CELLS // size]
            chance = log_weight[here, None] * taken + seatings[size, 1:size + 1]
            chance = np.exp(chance - chance.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            tables[here] = draw.multinomial(1, chance) @ taken
    many = np.flatnonzero(customers > most)
    if len(many):
        mean, variance = table_moments(customers[many], log_weight[many], seatings)
        # Every dish has a first table; the others are drawn.
        others = np.clip(mean - 1, 1e-300, customers[many] - 1)
        trials = others ** 2 / np.maximum(others - variance, 1e-9 * others)
        trials = np.maximum(np.rint(trials), np.ceil(others)).astype(np.int64)
        tables[many] = np.minimum(1 + draw.binomial(trials, others / trials), customers[many])
    return tables


def sample_tables(word: np.ndarray, context: np.ndarray, count: np.ndarray, contexts: int,
                  share: float, rules: PitmanYor) -> tuple[np.ndarray, ...]:
    """Average tables of each (word, context) and customers and tables of each word above them.

    ``word`` numbers the words from 0.  ``share`` is the part of all words that
    these are.  Words are dealt by hash, so the tables that the other words here
    have in a restaurant are that share of all others' tables on average.
    """
    draw = np.random.default_rng(rules.seed)
    seatings = log_seatings(rules.discount, rules.exact)
    word_seatings = log_seatings(rules.word_discount, rules.exact)
    words = int(word.max()) + 1 if len(word) else 0
    # Each pair and each word starts with all customers at one table.
    tables, above = np.ones(len(count), np.int64), np.ones(words, np.int64)
    customers = np.bincount(word, minlength=words)
    means = [np.zeros(len(count)), np.zeros(words), np.zeros(words)]
    # One customer always has one table.
    several = np.flatnonzero(count > 1)
    for step in range(rules.burn_in + rules.samples):
        base = ((rules.word_strength + rules.word_discount * above.sum() / share)
                / (words / share + 1))
        parent = ((customers - rules.word_discount * above + base)
                  / (rules.word_strength + customers.sum() / share))
        own = tables[several]
        others = (np.bincount(context, tables, contexts)[context[several]] - own) / share
        weight = (rules.strength + rules.discount * (own + others)) * parent[word[several]]
        tables[several] = seat(count[several], weight, seatings, draw)
        customers = np.bincount(word, tables, words).astype(np.int64)
        above = seat(customers, base, word_seatings, draw)
        if step >= rules.burn_in:
            for mean, value in zip(means, (tables, customers, above)):
                mean += value / rules.samples
    return tuple(means)


def numbered_words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the distinct words in order, every token's place among them and every text's tokens.

    Every text, the last one too, has an end as its last token.
    """
    numbers: defaultdict[bytes, int] = defaultdict(count_up(1).__next__, {END: 0})
    tokens = []
    for text in texts:
        words = ascii_lower_words(text)
        words.append(END)
        tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    keys, place = np.unique(np.fromiter(map(word_key, numbers), np.int64, len(numbers)),
                            return_inverse=True)
    del numbers
    return (keys, place.astype(np.int32)[np.concatenate(tokens or [np.zeros(0, np.int32)])],
            np.fromiter(map(len, tokens), np.int64, len(tokens)))


def word_pairs(token: np.ndarray, words: int) -> np.ndarray:
    """Every token with the one before it, as token * words + context; an end precedes a text."""
    return token * np.int64(words) + np.roll(token, 1)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and how often each occurs, with little memory beside a sorted copy."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate((np.ones(len(values[:1]), bool), values[1:] != values[:-1])))
    return values[first], np.diff(first, append=len(values))


def word_homes(keys: np.ndarray, parts: int) -> np.ndarray:
    """The task, of ``parts``, that seats each word."""
    return (keys.view(np.uint64) % np.uint64(parts)).astype(np.int64)


def packed(*arrays: np.ndarray) -> bytes:
    """The arrays' compressed bytes, one after another."""
    return pa.compress(b"".join(a.tobytes() for a in arrays), "zstd", asbytes=True)


def unpacked(data: bytes, *parts: tuple[type, int]) -> list[np.ndarray]:
    """The arrays of :func:`packed`, each given by type and length."""
    ends = np.cumsum([np.dtype(kind).itemsize * size for kind, size in parts])
    data = pa.decompress(data, int(ends[-1]), "zstd", asbytes=True)
    return [np.frombuffer(data, kind, size, int(end) - np.dtype(kind).itemsize * size)
            for (kind, size), end in zip(parts, ends)]


def packed_pairs(keys: np.ndarray, pairs: np.ndarray, n: np.ndarray, parts: int
                 ) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Per home of words: its words, contexts and pairs (their numbers), and the packed pairs."""
    home = word_homes(keys, parts)[pairs // len(keys)]
    order = np.argsort(home, kind="stable")
    ends = np.cumsum(np.bincount(home, minlength=parts))
    for part in np.flatnonzero(np.diff(ends, prepend=0)):
        own = order[ends[part - 1] if part else 0:ends[part]]
        words, followed = np.unique(pairs[own] // len(keys), return_counts=True)
        contexts, context = np.unique(pairs[own] % len(keys), return_inverse=True)
        yield (part, len(words), len(contexts), len(own), packed(
            keys[words], keys[contexts], followed.astype(np.int32), context.astype(np.int32),
            n[own].astype(np.int32)))


@dataclass(frozen=True)
class PackedPairs:
    """One row of :func:`packed_pairs`; its arrays are made anew when read, so few rows' take memory."""

    words: int
    contexts: int
    pairs: int
    data: bytes

    def arrays(self) -> list[np.ndarray]:
        """Word keys, context keys, pairs of each word, and the context's place and count of each pair."""
        return unpacked(self.data, (np.int64, self.words), (np.int64, self.contexts),
                        (np.int32, self.words), (np.int32, self.pairs), (np.int32, self.pairs))

    def numbered(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Every pair as number of its word * contexts + number of its context, ascending."""
        word, place, followed, context, _ = self.arrays()
        return (np.repeat(np.searchsorted(words, word) * len(places), followed)
                + np.searchsorted(places, place)[context])


def unpacked_pairs(words: int, contexts: int, pairs: int, data: bytes) -> tuple[np.ndarray, ...]:
    """Word key, context key and count of every pair of :func:`packed_pairs`."""
    word, place, followed, context, n = PackedPairs(words, contexts, pairs, data).arrays()
    return np.repeat(word, followed), place[context], n


def block_count(texts: DataFrame, rules: PitmanYor) -> int:
    """Number of blocks that a task can hold, however long the texts are."""
    n, size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    return max(-(-n // rules.block_docs), -(-(size or 0) // rules.block_bytes))


def _with_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents with ``block``: neighbours by doc_id, in about ``blocks`` equal parts."""
    edges = docs.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) \
        if blocks > 1 else []
    limits = np.array(sorted(set(edges)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False)
            yield batch.append_column("block", pa.array(np.searchsorted(limits, ids).astype(np.int32)))

    return docs.mapInArrow(place, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                                  "text string, held_out boolean, block int")


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each block in pieces of bounded size, which stay in Arrow's compact form."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // COUNTED_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            piece = batch.slice(start, end - start)
            for block in piece["block"].unique().to_pylist():
                yield block, piece.filter(pc.equal(piece["block"], block))


def score_documents(docs: DataFrame, held_out: Column, rules: PitmanYor = PitmanYor()) -> DataFrame:
    """Scores of every text under a model learned from the rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    smoothed single-word model), score (log10 probability under this model) and
    perplexity.  Tokens are lower-cased words and one end per text; NULL and empty
    texts have only the end.  Repeated rows count and score each time.  Other
    columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    n_blocks = block_count(texts, rules)
    blocks = _with_blocks(texts, n_blocks)
    # A task seats about as many pairs as a block asks for.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_blocks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(block: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
            keys, token, sizes = numbered_words(text.as_py() for piece in held for text in piece["text"])
            left_out = [flag for piece in held for flag in piece["held_out"].to_pylist()]
            held.clear()
            pa.default_memory_pool().release_unused()
            trained = np.repeat(~np.array(left_out, bool), sizes)
            pair = word_pairs(token, len(keys))
            pairs, _ = counted(pair)
            own, times = counted(pair[trained])
            del token, trained, pair
            n = np.zeros(len(pairs), np.int32)
            n[np.searchsorted(pairs, own)] = times
            asked = [(block, *row) for row in packed_pairs(keys, pairs, n, parts)]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*asked), [pa.int32()] * 5 + [pa.binary()])],
                ["block", "home", "words", "contexts", "pairs", "data"])

        held: dict[int, list[pa.RecordBatch]] = {}
        size: dict[int, int] = {}
        for block, piece in _by_block(batches):
            held.setdefault(block, []).append(piece)
            size[block] = size.get(block, 0) + piece["text"].nbytes
            if size[block] > COUNTED_BYTES:
                size.pop(block)
                yield rows(block, held.pop(block))
        for block in list(held):
            yield rows(block, held.pop(block))

    def seat_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_of: dict[int, list[PackedPairs]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rows_of.setdefault(row["block"], []).append(PackedPairs(
                    row["words"], row["contexts"], row["pairs"], row["data"]))
        if not rows_of:
            return
        pa.default_memory_pool().release_unused()
        held = [row for rows in rows_of.values() for row in rows]
        words, places = (counted(np.concatenate([row.arrays()[i] for row in held]))[0] for i in (0, 1))
        entries = counted(np.concatenate([row.numbered(words, places) for row in held]))[0]
        count = np.zeros(len(entries), np.int64)
        for row in held:
            count[np.searchsorted(entries, row.numbered(words, places))] += row.arrays()[4]
        total = np.bincount(entries // len(places), count, len(words)).astype(np.int64)
        # Words and pairs seen in held-out texts alone have no customers.
        trained, known = np.flatnonzero(count), np.cumsum(total > 0) - 1
        own, place = entries[trained] // len(places), entries[trained] % len(places)
        tables, customers, above = sample_tables(known[own], place, count[trained], len(places),
                                                 1 / parts, rules)
        rest = np.zeros(len(entries))
        rest[trained] = count[trained] - rules.discount * tables
        parent = np.zeros(len(words))
        parent[total > 0] = customers - rules.word_discount * above
        home = int(word_homes(words[:1], parts)[0])

        def told(kind: int, *columns: np.ndarray | float, data: list[bytes] | None = None) -> pa.RecordBatch:
            """Rows of one kind: block, key, total and value, and for pairs their packed values."""
            columns = np.broadcast_arrays(*map(np.atleast_1d, columns))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(columns[0]), kind, np.int8)),
                 *(pa.array(x.astype(k)) for x, k in zip(columns, (np.int32, np.int64, np.int64, np.float64))),
                 pa.array(data or [None] * len(columns[0]), pa.binary())],
                ["kind", "block", "key", "total", "value", "data"])

        shared = np.bincount(place, count[trained] - tables, len(places))
        del tables, trained, own, place
        for block in sorted(rows_of):
            rows = rows_of.pop(block)
            asked = [row.numbered(words, places) for row in rows]
            word, at = np.unique(np.concatenate(asked) // len(places), return_inverse=True)
            once = np.bincount(at, np.concatenate([row.arrays()[4] for row in rows])) == 1
            # Every block gets the values of its pairs in the order of their keys.
            asked = counted(np.concatenate(asked))[0] if len(asked) > 1 else asked[0]
            yield told(PAIR, block, home, len(asked), 0,
                       data=[packed(rest[np.searchsorted(entries, asked)])])
            # A block knows by itself the words that it holds once and no other text has.
            word = word[total[word] > once]
            yield told(WORD, block, words[word], total[word], parent[word])
        # Customers of each context who share a table with an earlier one, of this task's words.
        found = np.flatnonzero(shared)
        yield told(CONTEXT, -1, places[found], 0, shared[found])
        # Totals of this task: words, and the customers and tables above them.
        yield told(ALL, -1, np.arange(3), total.sum(),
                   np.array([len(customers), customers.sum(), above.sum()]))

    stored = work_path(spark, "word-seating")
    (blocks.mapInArrow(count, "block int, home int, words int, contexts int, pairs int, data binary")
     .repartitionById(parts, F.col("home"))
     .mapInArrow(seat_words, "kind byte, block int, key long, total long, value double, data binary")
     .write.option("compression", "zstd").parquet(stored))
    seated = spark.read.parquet(stored)
    sums = {r.key: r for r in seated.where(F.col("kind") == ALL).groupBy("key").agg(
        F.sum("total").alias("total"), F.sum("value").alias("value")).collect()}
    vocabulary, sent, above = (sums[i].value if sums else 0.0 for i in range(3))
    train_tokens = sums[0].total if sums else 0
    unseen = (rules.word_strength + rules.word_discount * above) / (vocabulary + 1)
    # A word is followed as often as it occurs, so only shared tables of contexts are summed.
    shared = (seated.where(F.col("kind") == CONTEXT).groupBy("key")
              .agg(F.sum("value").alias("shared")))
    told = seated.where(F.col("kind") == WORD).join(shared, "key", "left")
    columns = ["block", "key", "total", "value", "shared", "data"]
    model = told.select(columns).unionByName(
        seated.where(F.col("kind") == PAIR).withColumn("shared", F.lit(None).cast("double"))
        .select(columns))

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        keys, token, sizes = numbered_words(text.as_py() for text in texts["text"])
        trained = np.repeat(~texts["held_out"].to_numpy(), sizes)
        pairs, _ = counted(word_pairs(token, len(keys)))
        # What no other text has is not told.
        total = (np.bincount(token[trained], minlength=len(keys)) == 1).astype(np.float64)
        del trained
        parent, tables = total * (1 - rules.word_discount), total.copy()
        words = model.filter(pc.is_null(model["data"]))
        word = np.searchsorted(keys, words["key"].to_numpy())
        total[word], parent[word] = words["total"].to_numpy(), words["value"].to_numpy()
        tables[word] = total[word] - pc.fill_null(words["shared"], 0.0).to_numpy()
        parent = (parent + unseen) / (rules.word_strength + sent)
        home = word_homes(keys, parts).astype(np.int32)[pairs // len(keys)]
        order, starts = np.argsort(home, kind="stable"), np.cumsum(np.bincount(home, minlength=parts))
        del home, words, word
        pa.default_memory_pool().release_unused()
        chance = np.zeros(len(pairs))
        for answer in model.filter(pc.is_valid(model["data"])).select(["key", "total", "data"]).to_pylist():
            at = starts[answer["key"] - 1] if answer["key"] else 0
            chance[order[at:at + answer["total"]]], = unpacked(answer["data"], (np.float64, answer["total"]))
        del order
        for at in range(0, len(pairs), PAIR_STEP):
            word, before = np.divmod(pairs[at:at + PAIR_STEP], len(keys))
            rest = chance[at:at + PAIR_STEP]
            rest[:] = np.log10((rest + (rules.strength + rules.discount * tables[before]) * parent[word])
                               / (rules.strength + total[before]))
        base = np.log10((total + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))
        known, sums = (total > 0).astype(np.int64), [[], [], []]
        ends = np.cumsum(sizes)
        for at in range(0, len(sizes), TEXT_STEP):
            starts = (ends - sizes)[at:at + TEXT_STEP]
            # A text before these ends as the last of them, so their pairs are found without it.
            own = token[starts[0]:ends[at:at + TEXT_STEP][-1]]
            # Distinct pairs in order are found much faster than pairs as they come.
            found, place = np.unique(word_pairs(own, len(keys)), return_inverse=True)
            for column, values in zip(sums, (known[own], base[own],
                                             chance[np.searchsorted(pairs, found)][place])):
                column.append(np.add.reduceat(values, starts - starts[0]))
        known, base, chance = (np.concatenate(column or [np.zeros(0)]) for column in sums)
        return pa.table({
            "doc_id": texts["doc_id"].cast(pa.int64()), "held_out": texts["held_out"], "n_tokens": sizes,
            "n_known": known.astype(np.int64), "train_tokens": np.full(len(sizes), train_tokens, np.int64),
            "base_score": base, "score": chance})

    scored = (blocks.groupBy("block").cogroup(model.groupBy("block"))
              .applyInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                   "train_tokens long, base_score double, score double"))
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
