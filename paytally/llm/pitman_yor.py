"""Score documents with a hierarchical Pitman-Yor language model.

Each word is drawn in the restaurant of the word before it; there is one
restaurant for every word that training text continues.  All of them share one
parent restaurant, which falls back on a uniform choice of word.

Seating is sampled by Gibbs sweeps: a sweep seats the customers of each pair of
neighbouring words anew, given the tables of its restaurant and the parent's
probability of its word.  Predictive probabilities are averaged over the later
sweeps.  A pair that training met once has one table in any seating, so sweeps only
touch repeated pairs, and the tables of a word are its count less the seats that
they share.

The ``NUMBERED`` most frequent words have a number each, and their counts and
tables go to every task.  All rarer words have restaurants and probabilities of
their own as well, in a table that meets pairs and documents in joins.  Scoring
looks up only pairs that training met more than once: any other pair was met once
if its document belongs to the training text, and never if not.  Only pairs of two
rare words are all looked up.  The ``FREQUENT`` most frequent pairs go to every
task too; the rest meet their documents in a join.

A word is referred to by its number or, if it is rare, by a negative integer made
of its hash.

Random choices are drawn from a hash of pair and sweep, so scores do not depend on
how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally import session
from paytally.llm.jaccard_join import mix
from paytally.llm.tables import land, passing_tables

SWEEPS = 3
BURN_IN = 1
NUMBERED = 1 << 19
FREQUENT = 1 << 20
DISCOUNT, STRENGTH = 0.8, 1.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.6, 10.0
END = xxhash.xxh3_64_digest(b"\n")  # no word holds a line break
# A pair is one integer: context, word, and whether the document belongs to the training text.
CONTEXT, WORD = 1 << 22, 1 << 1
# Above all pairs of numbers: the hashes of pairs with a rare word.
HASHED = 1 << 61
# Above all pairs: the keys of documents.
DOCUMENTS = 1 << 62
# Words that a task handles at once, but for longer texts.
CHUNK = 1 << 20
# Pairs that a task seats at once.
SEATED_ROWS = 1 << 18
# Rows that a task may hold in a hash table, about 60 bytes each; joins with more rows a task sort instead.
HELD_ROWS = 1 << 21


def tokens(text: str | None) -> np.ndarray:
    """Word hashes between two end marks: each but the first is drawn in the context of the one before.

    The lowest bit of a hash is clear, so that a mark can go with it.
    """
    words = map(xxhash.xxh3_64_digest, (text or "").encode().lower().split())
    return np.frombuffer(b"".join([END, *words, END]), np.uint64) & ~np.uint64(1)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Batches in pieces of about ``CHUNK`` words, with the tokens of the text in column 0 of each row."""
    for batch in batches:
        first, held, size = 0, [], 0
        for k, text in enumerate(batch.column(0)):
            held.append(tokens(text.as_py()))
            size += len(held[-1])
            if size >= CHUNK or k == len(batch) - 1:
                yield batch.slice(first, k + 1 - first), held
                first, held, size = k + 1, [], 0


def count_marked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys without their lowest bit, how often each came with it, and how often at all."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    number, marked = np.diff(np.r_[first, len(keys)]), (keys[first] & keys.dtype.type(1)).astype(np.int64)
    return keys[first] & ~keys.dtype.type(1), number * marked, number


class Places:
    """Finds values in a sorted array by a table of hashes, several times as fast as by bisection."""

    SLOTS = 22

    def __init__(self, values: np.ndarray) -> None:
        self.values, place, slot = values, np.arange(len(values), dtype=np.int32), self.slot(values)
        self.place = np.full(1 << self.SLOTS, -1, np.int32)
        self.place[slot] = place
        self.crowded = np.zeros(1 << self.SLOTS, bool)
        self.crowded[slot[self.place[slot] != place]] = True

    def slot(self, values: np.ndarray) -> np.ndarray:
        return mix(values.view(np.uint64)) >> np.uint64(64 - self.SLOTS)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not len(self.values):
            return np.full(len(values), -1, np.int32)
        slot = self.slot(values)
        place = self.place[slot]
        place[self.values[place] != values] = -1
        again = np.flatnonzero(self.crowded[slot] & (place < 0))
        at = np.minimum(np.searchsorted(self.values, values[again]), len(self.values) - 1)
        place[again] = np.where(self.values[at] == values[again], at, -1)
        return place


def seat(customers: np.ndarray, odds: np.ndarray | float, discount: float, seeds: np.ndarray) -> np.ndarray:
    """Tables taken by customers of one dish each; ``odds`` weigh a new table.

    Customers sit down one by one.  From the 32nd on they come in groups of a
    sixteenth of those seated, for whom the odds are held still; such a group takes
    the expected number of new tables, rounded up or down at random.
    """
    order = np.argsort(-customers, kind="stable")
    left, weight, seeds = customers[order], np.broadcast_to(odds, customers.shape)[order], seeds[order]
    tables, seated, step = np.ones(len(order)), 1, 0
    while (active := int(np.searchsorted(-left, -seated))) > 0:  # those with more customers than are seated
        group = max(1, seated // 16)
        new = weight[:active] / (weight[:active] + seated - discount * tables[:active])
        draw = (mix(seeds[:active] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
        tables[:active] += np.floor(np.minimum(group, left[:active] - seated) * new + draw)
        seated, step = seated + group, step + 1
    out = np.empty_like(tables)
    out[order] = np.minimum(tables, left)
    return out


@dataclass
class Model:
    """What the numbered words have, in the order of their hashes; the last place is empty."""

    hashes: np.ndarray
    counts: np.ndarray
    words: int  # all words, rare ones too
    # After each sweep: the parent's probability of each word, and the odds that each context gives to a new table.
    root: dict[int, np.ndarray] = field(default_factory=dict)
    open: dict[int, np.ndarray] = field(default_factory=dict)
    new: float = 1.0
    tables: float = 0.0

    def odds(self, sweep: int, context: np.ndarray, word: np.ndarray, rare: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """What each context gives to a new table of a word; ``rare`` has the figures of rare words."""
        if rare is None:
            return self.root[sweep][word] * self.open[sweep][context].astype(np.float64)
        root = np.where(word < 0, rare[f"root_{sweep}"], self.root[sweep][np.maximum(word, -1)])
        return root * np.where(context < 0, rare[f"open_{sweep}"], self.open[sweep][np.maximum(context, -1)]).astype(np.float64)

    def close_sweep(self, sweep: int, shared_by_context: np.ndarray, shared_by_word: np.ndarray, rare_tables: float = 0, rare_own: float = 0) -> None:
        """Take in a sweep's seating: for each word the seats at tables that others had taken.

        ``rare_tables`` and ``rare_own`` are the tables of all rare words, in the contexts and in the parent.
        """
        tables = self.counts - shared_by_word
        own = parent_tables(tables, self.new, np.append(self.hashes, np.uint64(0)), sweep)
        self.new = (ROOT_STRENGTH + ROOT_DISCOUNT * (own.sum() + rare_own)) / (self.words + 1)
        self.tables = tables.sum() + rare_tables
        self.root[sweep] = ((tables - ROOT_DISCOUNT * own + self.new) / (ROOT_STRENGTH + self.tables)).astype(np.float32)
        self.open[sweep] = (STRENGTH + DISCOUNT * (self.counts - shared_by_context)).astype(np.float32)

    def of(self, *sweeps: int) -> Model:
        """The model with the tables of these sweeps only."""
        return replace(self, root={k: self.root[k] for k in sweeps}, open={k: self.open[k] for k in sweeps})


def parent_tables(tables: np.ndarray, new: float, hashes: np.ndarray, sweep: int) -> np.ndarray:
    """The tables of words in the parent restaurant, whose customers are their tables in all others."""
    return seat(tables, new, ROOT_DISCOUNT, hashes + np.uint64(sweep << 32))


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One even integer per pair: its numbers or, with a rare word in it, a hash."""
    keys, rare = context * CONTEXT + word * WORD, np.flatnonzero((context | word) < 0)
    hashed = mix(mix(context[rare].view(np.uint64)) + word[rare].view(np.uint64)) >> np.uint64(4)
    keys[rare] = HASHED + hashed.view(np.int64) * 2
    return keys


def pair_tables(sweep: int, pair: np.ndarray, times: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The tables of each pair in a sweep, given the odds that the one before left."""
    return seat(times.astype(np.float64), odds, DISCOUNT, mix(pair.view(np.uint64)) + np.uint64(sweep << 32))


def at_most(rows: DataFrame, by: str, most: int) -> int:
    """The least value of ``by`` at which no more than ``most`` rows reach it."""
    held = rows.groupBy(by).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc(by)).limit(most).toArrow()
    within = int(np.searchsorted(np.cumsum(held["rows"].to_numpy()), most, "right"))
    return held[by][within - 1].as_py() if within else 1 << 62


def by_hash(rows: DataFrame, number: int) -> DataFrame:
    """``number`` rows for a join that looks them up without sorting the other side, if they fit in the memory of tasks."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.hint("shuffle_hash") if number <= HELD_ROWS * tasks else rows


def training_marks(batch: pa.RecordBatch, held: list[np.ndarray]) -> np.ndarray:
    """For each token but the first of every text, 1 if it belongs to the training text."""
    return np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64), [len(t) - 1 for t in held])


def count_words(texts: DataFrame) -> DataFrame:
    """One row (word, count) per distinct word in (text, training): its visits in the training text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, held in chunks(batches):
            word, visits, _ = count_marked(np.concatenate([t[1:] for t in held]) | training_marks(batch, held).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(visits)], ["word", "count"])

    return texts.mapInArrow(count, "word bigint, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def references(words: Places, held: list[np.ndarray]) -> np.ndarray:
    """The references of all tokens of texts, one after the other."""
    hashes = np.concatenate(held)
    found = words.find(hashes).astype(np.int64)
    rare = found < 0
    found[rare] = ~(hashes[rare] >> np.uint64(1)).view(np.int64)
    return found


def pairs_of(found: np.ndarray, held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Context and word of each pair of neighbouring tokens, from the references of all tokens."""
    inside = np.ones(len(found), bool)
    inside[np.cumsum([len(t) for t in held]) - 1] = False  # a text's last token is no context
    return found[inside], found[np.r_[False, inside[:-1]]]


def count_pairs(texts: DataFrame, hashes: Broadcast[np.ndarray]) -> DataFrame:
    """One row (context, word, times, uses) per pair that has to be looked up.

    ``times`` counts the pair in the training text, ``uses`` in all texts.  Left out
    are pairs that only the training text has, once, or that only other texts have,
    but for pairs of two rare words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Places(hashes.value)
        for batch, held in chunks(batches):
            (context, word), marks = pairs_of(references(words, held), held), training_marks(batch, held)
            rare = (context | word) < 0
            pair, times, uses = count_marked((context * CONTEXT + word * WORD | marks)[~rare])
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.nulls(len(pair), pa.int64()), pa.array(times), pa.array(uses)], names)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (context[rare], word[rare], marks[rare], np.ones(rare.sum(), np.int64))], names)

    # Two numbers travel as one, without a word beside them.
    names = ["pair", "word", "times", "uses"]
    counted = texts.mapInArrow(count, "pair bigint, word bigint, times bigint, uses bigint").repartition("pair", "word")
    summed = counted.groupBy("pair", "word").agg(F.sum("times").alias("times"), F.sum("uses").alias("uses"))
    return summed.filter("times > 1 or (times = 1 and uses > 1) or (pair < 0 and word < 0)").select(
        F.when(F.col("word").isNull(), F.floor(F.col("pair") / CONTEXT)).otherwise(F.col("pair")).alias("context"),
        F.coalesce("word", F.floor(F.col("pair") % CONTEXT / WORD)).alias("word"),
        "times",
        "uses",
    )


def map_pairs(
    pairs: DataFrame, rare: DataFrame, words: int, sweeps: range, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``function`` over all pairs; those with one of the at most ``words`` rare words come with its figures.

    These are root_k of the word, and count and open_k of the context, after each sweep k.
    """
    found = pairs.filter("context < 0 or word < 0")
    for side, names in (("word", [f"root_{k}" for k in sweeps]), ("context", ["count", *(f"open_{k}" for k in sweeps)])):
        if sweeps:
            # Numbered words have no row there; frequent ones are spread over all tasks.
            key = F.when(F.col(side) < 0, F.col(side)).otherwise(F.shiftrightunsigned(F.xxhash64("context", "word"), 1))
            figures = by_hash(rare.select(F.col("word").alias("key"), *names), words)
            found = found.withColumn("key", key).join(figures, "key", "left").drop("key")
    return pairs.filter("context >= 0 and word >= 0").mapInArrow(function, schema).union(found.mapInArrow(function, schema))


def larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about ``SEATED_ROWS``: seating takes as many steps for a few pairs as for many."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= SEATED_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if size:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def columns_of(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: column.to_numpy(zero_copy_only=False) for name, column in zip(batch.schema.names, batch.columns)}


def figures_of(columns: dict[str, np.ndarray]) -> dict[str, np.ndarray] | None:
    """The columns, if they hold figures of rare words."""
    return columns if "count" in columns else None


def run_sweeps(pairs: DataFrame, rare: DataFrame, model: Model, land_here: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Seat the repeated pairs ``SWEEPS`` times; only sums for the numbered words come to the driver.

    ``rare`` has a row (word, count) per rare word, and comes back with root_k and open_k after each sweep k.
    ``land_here`` writes the tables that only the sweeps read.
    """
    repeated = pairs.filter("times > 1").select("context", "word", "times")
    for sweep in range(SWEEPS + 1):
        before = range(sweep)[-1:]
        table, new = pairs.sparkSession.sparkContext.broadcast(model.of(*before)), model.new

        def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in larger(batches):
                columns = columns_of(batch)
                context, word, times = (columns[name] for name in ("context", "word", "times"))
                # At first every pair has one table.
                tables = [pair_tables(sweep, pair_keys(context, word), times, table.value.odds(k, context, word, figures_of(columns))) for k in before]
                seats = times - (tables[0].astype(np.int64) if tables else 1)
                place, row = np.unique(np.r_[context, word], return_inverse=True)
                by_context, by_word = row[: len(seats)], row[len(seats) :]
                sums = [np.bincount(side, seats, len(place)).astype(np.int64) for side in (by_context, by_word)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in (place, *sums)], ["word", "by_context", "by_word"])

        def add_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in larger(batches):
                columns = columns_of(batch)
                own = parent_tables(columns["tables"].astype(np.float64), new, (~columns["word"]).view(np.uint64) << np.uint64(1), sweep)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.astype(np.int64))], [*batch.schema.names, "own"])

        seats = map_pairs(repeated, rare, model.words, before, shared, "word bigint, by_context bigint, by_word bigint")
        seats = land_here(seats.groupBy("word").agg(F.sum("by_context").alias("by_context"), F.sum("by_word").alias("by_word")), "shared-seats")
        table.destroy()
        less = lambda name: F.col("count") - F.coalesce(name, F.lit(0))
        seated = rare.join(seats.filter("word < 0"), "word", "left").select(*rare.columns, less("by_word").alias("tables"), less("by_context").alias("opened"))
        seated = (land_here if sweep < SWEEPS else land)(seated.mapInArrow(add_own, T.StructType([*seated.schema, T.StructField("own", T.LongType())])), "rare-words")
        sums = seated.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("tables", "own"))).first()
        found = seats.filter("word >= 0").toArrow()
        place = found["word"].to_numpy()
        model.close_sweep(sweep, *(np.bincount(place, found[name].to_numpy(), len(model.counts)) for name in ("by_context", "by_word")), *sums)
        rare = seated.select(
            *rare.columns,
            ((F.col("tables") - ROOT_DISCOUNT * F.col("own") + float(model.new)) / float(ROOT_STRENGTH + model.tables)).cast("float").alias(f"root_{sweep}"),
            (STRENGTH + DISCOUNT * F.col("opened")).cast("float").alias(f"open_{sweep}"),
        )
    return rare


def price_pairs(pairs: DataFrame, rare: DataFrame, words: int, model: Broadcast[Model]) -> DataFrame:
    """One row (key, uses, log) per pair and kind of document that has it.

    ``log`` is what the pair adds to a text's log10 probability beyond that of a pair
    met once, in the training text, or never, elsewhere.  For a pair of two rare words
    it is all that the pair adds.
    """

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = range(BURN_IN + 1, SWEEPS + 1)
        for batch in larger(batches):
            columns = columns_of(batch)
            context, word, times, uses = (columns[name] for name in ("context", "word", "times", "uses"))
            pair, both = pair_keys(context, word), (context & word) < 0
            odds = {k: model.value.odds(k, context, word, figures_of(columns)) for k in range(BURN_IN, SWEEPS + 1)}
            own = times - DISCOUNT * sum(pair_tables(k, pair, times, odds[k - 1]) for k in kept) / len(kept)
            shared = sum(odds[k] for k in kept) / len(kept)
            for training, there in ((1, times > ~both), (0, uses > times)):
                log = np.log10((own + shared) / np.where(both, STRENGTH + columns.get("count", 0), (1 - DISCOUNT) * training + shared))
                yield pa.RecordBatch.from_arrays([pa.array(column[there]) for column in (pair + training, uses, log.astype(np.float32))], ["key", "uses", "log"])

    return map_pairs(pairs, rare, words, range(BURN_IN, SWEEPS + 1), price, "key bigint, uses bigint, log float")


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document with a model of the documents where ``training`` holds.

    Columns: the id, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (add-one unigrams) and score, both log10 probabilities of the
    whole text.  A null or empty text is one end mark.  Repeated rows count and
    are scored each on their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"), F.col(id_col).alias("id"))
    with session.shuffles_freed(spark), passing_tables(spark) as land_here:
        words = land_here(count_words(texts.select("text", "training")), "words")
        trained, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.expr("count_if(count > 0)")).first()
        least = at_most(words, "count", NUMBERED)
        numbered = words.filter(F.col("count") >= least).toArrow()
        hashes, counts = numbered["word"].to_numpy().view(np.uint64), numbered["count"].to_numpy()
        order = np.argsort(hashes)
        model = Model(hashes[order], np.append(counts[order], 0).astype(np.float64), words.count())
        rare = words.filter(F.col("count") < least).select(F.expr("~shiftrightunsigned(word, 1)").alias("word"), "count")

        named = spark.sparkContext.broadcast(model.hashes)
        pairs = land_here(count_pairs(texts.select("text", "training"), named), "word-pairs")
        named.destroy()
        rare = run_sweeps(pairs, rare, model, land_here)
        seated = spark.sparkContext.broadcast(model.of(*range(BURN_IN, SWEEPS + 1)))
        priced = land(price_pairs(pairs, rare, model.words, seated), "pair-prices")
        seated.destroy()
    often = at_most(priced, "uses", FREQUENT)
    common = priced.filter(F.col("uses") >= often).select("key", "log").toArrow().sort_by("key")
    kept = range(BURN_IN + 1, SWEEPS + 1)
    table = spark.sparkContext.broadcast((model.of(*kept), common["key"].to_numpy(), common["log"].to_numpy()))
    floor = float(np.log10(trained + distinct + 1))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, common, prices = table.value
        words, looked_up = Places(model.hashes), Places(common)
        known, base, customers = (model.counts > 0).astype(np.float64), np.log10(model.counts + 1), np.log10(STRENGTH + model.counts)
        customers[-1] = 0  # those of rare words are looked up
        row = TaskContext.get().partitionId() << 33
        for batch, held in chunks(batches):
            training, found = training_marks(batch, held), references(words, held)
            context, word = pairs_of(found, held)
            key, rare = pair_keys(context, word) | training, (context | word) < 0
            context, word = np.maximum(context, -1), np.maximum(word, -1)
            log = np.log10((1 - DISCOUNT) * training + sum(model.odds(k, context, word) for k in kept) / len(kept))
            log[rare] = 0
            log -= customers[context]
            at = looked_up.find(key)
            hit = at >= 0
            log[hit] += prices[at[hit]]
            lengths = np.array([len(t) - 1 for t in held])
            starts = np.r_[0, np.cumsum(lengths)[:-1]]
            sums = [np.add.reduceat(values, starts) for values in (known[word], base[word], log)]
            rows = np.arange(row, row + len(batch))
            row += len(batch)
            kind = pa.struct([("id", batch.column(2).type), *((name, arrow) for name, (_, arrow) in numbers.items())])
            yield part(kind, rows, DOCUMENTS + rows, id=batch.column(2), n_tokens=pa.array(lengths), **dict(zip(("known", "base", "log"), map(pa.array, sums))))
            yield part(kind, np.repeat(rows, lengths)[~hit], key[~hit])
            # A rare word takes along what its numbered neighbours bring to the pairs with it.
            rare = np.flatnonzero(found < 0)
            ends = np.cumsum(lengths + 1)
            first, last = np.isin(rare, ends - lengths - 1), np.isin(rare, ends - 1)
            once = np.repeat((1 - DISCOUNT) * batch.column(1).to_numpy(zero_copy_only=False), lengths + 1)[rare]
            near = {"word": pa.array(~first), "once": pa.array(once)}
            for name, figures, other, none in (("open", model.open, found[rare - 1], first), ("root", model.root, found[(rare + 1) % len(found)], last)):
                near |= {f"{name}_{k}": pa.array(figures[k][np.maximum(other, -1)], mask=none | (other < 0)) for k in kept}
            yield part(kind, np.repeat(rows, lengths + 1)[rare], found[rare], **near)

    def part(kind: pa.StructType, rows: np.ndarray, keys: np.ndarray, **values: pa.Array) -> pa.RecordBatch:
        """Keys to look up, with what is known beforehand: sums of documents, or what stands beside a rare word."""
        doc = pa.nulls(len(rows), kind)
        if values:
            doc = pa.StructArray.from_arrays([values.get(field.name, pa.nulls(len(rows), field.type)) for field in kind], fields=list(kind))
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys), doc], ["row", "key", "doc"])

    shares = [f"{name}_{k}" for name in ("open", "root") for k in kept]
    numbers = {"n_tokens": (T.LongType(), pa.int64()), **dict.fromkeys(("known", "base", "log", "once"), (T.DoubleType(), pa.float64()))}
    numbers |= {"word": (T.BooleanType(), pa.bool_()), **dict.fromkeys(shares, (T.FloatType(), pa.float32()))}
    doc_type = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *(T.StructField(name, kind) for name, (kind, _) in numbers.items())])
    sent = texts.mapInArrow(add_up, T.StructType([T.StructField("row", T.LongType()), T.StructField("key", T.LongType()), T.StructField("doc", doc_type)]))
    figures = F.struct("count", *shares).alias("rare")
    others = priced.filter(F.col("uses") < often).select("key", "log").unionByName(rare.select(F.col("word").alias("key"), figures), allowMissingColumns=True)
    met = sent.join(by_hash(others, priced.count() + model.words), "key", "left").filter("doc is not null or log is not null")
    # Numbers, unlike structs, are summed without sorting the rows.
    nothing = F.lit(0.0)
    total = lambda *parts: sum((F.coalesce(part, nothing) for part in parts), nothing)
    drawn = lambda mine, other: F.log10(F.col("doc.once") + sum(F.col(f"doc.{other}_{k}").cast("double") * F.col(f"rare.{mine}_{k}") for k in kept) / len(kept))
    as_word = lambda value: F.when(F.col("doc.word"), value)
    sums = met.select(
        "row",
        "doc.id",
        "doc.n_tokens",
        total(F.col("doc.known"), as_word((F.col("rare.count") > 0).cast("double"))).alias("known"),
        total(F.col("doc.base"), as_word(F.log10(F.col("rare.count") + 1.0))).alias("base"),
        total(F.col("doc.log"), F.col("log"), drawn("root", "open"), drawn("open", "root") - F.log10(F.col("rare.count") + STRENGTH)).alias("log"),
    ).groupBy("row")
    found = sums.agg(F.first("id", ignorenulls=True).alias("id"), *(F.sum(name).alias(name) for name in ("n_tokens", "known", "base", "log")))
    return found.select(
        F.col("id").alias(id_col),
        "n_tokens",
        F.round("known").cast("bigint").alias("n_known"),
        F.lit(trained).cast("bigint").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * floor).alias("base_score"),
        F.col("log").alias("score"),
    )
