"""Remove text that occurs elsewhere: every byte of a repeated string of ``LENGTH`` bytes.

Sorting the suffixes of a whole corpus would mean moving several times its
size.  Only suffixes that can matter are compared here.  Each string of
``LENGTH`` bytes has an anchor: of the ``CONTEXT``-byte groups inside it, the one
with the smallest hash.  Equal strings have equal anchors at equal distances,
and one anchor serves a run of neighbouring strings, so a document is a short
list of runs.

1. A run whose whole stretch of text occurs twice is repeated from end to end.
   Inside copied passages that settles everything.
2. A run whose anchor occurs only once holds no repeated string.
3. What remains lies at the ends of copied passages.  The stretches of such an
   anchor, each distinct one once, are cut into blocks of ``BLOCK`` strings.  A
   block is judged like a run, with the bytes that all its strings share in
   place of the anchor.
4. The strings of the blocks that remain are counted one by one, by hash.

Runs are counted by grouped sums, so a passage that a third of all documents
copy costs one row per task in the shuffle and is compared once.  So are blocks
and strings: no anchor, however common, has to fit in one task.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.llm.tables import land

LENGTH = 400
CONTEXT = 32
BLOCK = 64
PLACE_BITS = 28  # of a position, beside 36 bits of hash; a text of 256 MB still fits
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@functools.lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)], dtype=np.uint64) for base in (BASE, inverse))


class Hashes:
    """Hashes of any stretches of a text, from running sums."""

    def __init__(self, data: bytes) -> None:
        size = len(data)
        up, self.down = powers(1 << max(size, 1 << 16).bit_length())
        self.sums = np.zeros(size + 1, np.uint64)
        np.cumsum(LETTERS[np.frombuffer(data, np.uint8)] * up[:size], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.down[first])

    def groups(self, width: int) -> np.ndarray:
        """The hash of the ``width`` bytes from each position on."""
        count = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:count]) * self.down[:count])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, from minima to the ends of fixed blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    square = padded.reshape(blocks, width)
    to_end = np.minimum.accumulate(square[:, ::-1], 1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(square, 1).ravel()
    count = len(values) - width + 1
    return np.minimum(to_end[:count], from_start[width - 1 : width - 1 + count])


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """(first, last, lead, anchor, whole) of each run of strings that share an anchor.

    ``lead`` is the anchor's distance from the first string, ``anchor`` hashes the anchor's bytes, ``whole`` the stretch of text that the
    run's strings cover and where the anchor lies in it.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    if len(data) > 1 << PLACE_BITS:
        raise ValueError(f"a text of {len(data)} bytes is longer than the {1 << PLACE_BITS} that can be compared; cut it first")
    hashes = Hashes(data)
    group = hashes.groups(CONTEXT)
    placed = group >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(group), dtype=np.uint64)
    place = (sliding_minimum(placed, LENGTH - CONTEXT + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.r_[first[1:], len(place)] - 1
    anchor = place[first]
    whole = mix(hashes.of(first, last + LENGTH) + ((last - first) * LENGTH + anchor - first).astype(np.uint64))
    return first, last, anchor - first, group[anchor].view(np.int64), whole.view(np.int64)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of each owner i: the owner of every item, and its number there."""
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def joined(texts: pa.Array) -> tuple[Hashes, np.ndarray, np.ndarray]:
    """Hashes over texts laid end to end, with each text's offset and length."""
    held = texts.to_pylist()
    size = np.array([len(text) for text in held], np.int64)
    return Hashes(b"".join(held)), np.cumsum(size) - size, size


def blocks(texts: pa.Array, lead: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, ...]:
    """(stretch, first, last, core, hull) of each block of strings in some stretches.

    A block's strings lie at neighbouring distances from the anchor.  ``core``
    hashes the bytes common to all strings that such a block can have, ``hull``
    all bytes of those it has.
    """
    hashes, offset, size = joined(texts)
    nearest = lead - (size - LENGTH)
    owner, step = spread(lead // BLOCK - nearest // BLOCK + 1)
    block = lead[owner] // BLOCK - step
    start = lead[owner] - block * BLOCK  # of the core
    first, last = np.maximum(start - BLOCK + 1, 0), np.minimum(start, size[owner] - LENGTH)
    at = offset[owner]
    core = mix(hashes.of(at + start, at + start + LENGTH - BLOCK + 1) + mix(anchor.view(np.uint64)[owner] + block.astype(np.uint64)))
    hull = mix(hashes.of(at + first, at + last + LENGTH) + mix(((start - first) * BLOCK + last - first).astype(np.uint64)))
    return owner, first, last, core.view(np.int64), hull.view(np.int64)


def strings(texts: pa.Array, lead: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """(stretch, place, key) of the strings ``first`` to ``last`` in each stretch; ``key`` hashes anchor, distance and bytes."""
    hashes, offset, _ = joined(texts)
    owner, step = spread(last - first + 1)
    place = first[owner] + step
    at = offset[owner] + place
    key = mix(hashes.of(at, at + LENGTH) + mix(anchor.view(np.uint64)[owner] + (lead[owner] - place).astype(np.uint64)))
    return owner, place, key.view(np.int64)


def find_runs(docs: DataFrame) -> DataFrame:
    """One row (row, first, last, lead, anchor, whole) per run in each text of (row, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs((text.as_py() or "").encode()) for text in batch.column(1)]
            owner = np.repeat(np.arange(len(batch)), [len(run[0]) for run in found])
            columns = [pa.array(np.concatenate([run[k] for run in found] or [[]]).view(np.int64)) for k in range(5)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), *columns], names)

    names = ["row", "first", "last", "lead", "anchor", "whole"]
    return docs.mapInArrow(scan, T.StructType([T.StructField(name, T.LongType()) for name in names]))


def settle(found: DataFrame, shared: str, content: str, sample: list[str]) -> tuple[DataFrame, DataFrame]:
    """Judge ranges of strings by their whole ``content``.

    Returns those that are repeated from end to end, and one ``sample`` of each
    distinct content where others have the same ``shared`` bytes: strings may be
    repeated there.  ``times`` above 1 marks ranges known to be repeated.
    """
    distinct = land(found.groupBy(shared, content).agg(F.sum("times").alias("times"), F.min(F.struct(*sample)).alias("at")), f"distinct-{content}")
    settled = found.filter("times = 1").join(distinct.filter("times > 1").select(shared, content), [shared, content], "left_semi").select("row", "first", "last")
    still_open = distinct.groupBy(shared).agg(F.count(F.lit(1)).alias("contents"), F.min("times").alias("fewest")).filter("contents > 1 and fewest = 1")
    return settled, distinct.join(still_open.select(shared), shared).select("at.*", shared, F.least("times", F.lit(2)).alias("times"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Per row of (row, text): the places, as a list of (first, last), where a repeated string starts."""
    found = land(find_runs(docs), "text-runs").withColumn("times", F.lit(1).cast("bigint"))
    whole_runs, apart = settle(found, "anchor", "whole", ["row", "first", "last", "lead"])
    wanted = apart.groupBy("row").agg(F.collect_list(F.struct("first", "last", "lead", "anchor", "times")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = batch.column("cuts")
            owner, held = np.repeat(np.arange(len(batch)), cuts.value_lengths().to_numpy()), cuts.flatten()
            data = [text.as_py().encode() for text in batch.column("text")]
            pieces = [data[k][first : last + LENGTH] for k, first, last in zip(owner.tolist(), held.field("first").to_pylist(), held.field("last").to_pylist())]
            columns = [batch.column("row").take(pa.array(owner)), *(held.field(name) for name in ("first", "lead", "anchor", "times")), pa.array(pieces, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "stretch", "lead", "anchor", "times", "text"])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, first, last, core, hull = blocks(batch.column("text"), *(batch.column(name).to_numpy() for name in ("lead", "anchor")))
            row, stretch, times = (batch.column(name).to_numpy()[owner] for name in ("row", "stretch", "times"))
            columns = [row, stretch, stretch + first, stretch + last, core, hull, times]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["row", "stretch", "first", "last", "core", "hull", "times"])

    def to_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, stretch, first, last, lead, anchor, times = (batch.column(name).to_numpy() for name in ("row", "stretch", "first", "last", "lead", "anchor", "times"))
            owner, place, key = strings(batch.column("text"), lead, anchor, first - stretch, last - stretch)
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (key, row[owner], stretch[owner] + place, times[owner])], ["key", "row", "place", "times"])

    texts = docs.dropDuplicates(["row"]).join(wanted, "row").select("row", "text", "cuts")
    stretches = land(texts.mapInArrow(cut, "row bigint, stretch bigint, lead bigint, anchor bigint, times bigint, text binary"), "stretches")
    parts = land(stretches.mapInArrow(to_blocks, "row bigint, stretch bigint, first bigint, last bigint, core bigint, hull bigint, times bigint"), "blocks")
    whole_blocks, apart = settle(parts, "core", "hull", ["row", "stretch", "first", "last"])
    single = land(apart.join(stretches.drop("times"), ["row", "stretch"]).mapInArrow(to_strings, "key bigint, row bigint, place bigint, times bigint"), "strings")
    again = single.groupBy("key").agg(F.sum("times").alias("times")).filter("times > 1").select("key")
    ends = single.filter("times = 1").join(again, "key", "left_semi").select("row", F.col("place").alias("first"), F.col("place").alias("last"))
    return whole_runs.union(whole_blocks).union(ends).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("starts"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans and the remaining bytes as ``kept``.

    Strings are judged on the texts as they came, so every copy of a passage
    goes, the first included.  A null text is empty.  Repeated rows are copies.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    found = repeated_runs(docs.select("row", "text"))

    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, listed in zip(texts, starts):
            data = (text.as_py() or "").encode()
            if not listed.is_valid:
                rows.append((len(data), 0, 0, data))
                continue
            order = np.sort(np.stack([listed.values.field("first").to_numpy(), listed.values.field("last").to_numpy() + LENGTH]), 1)
            fresh = np.flatnonzero(np.r_[True, order[0, 1:] > order[1, :-1]])  # spans that touch are one
            first, last = order[0, fresh], order[1, np.r_[fresh[1:] - 1, order.shape[1] - 1]]
            kept = b"".join(data[a:b] for a, b in zip([0, *last.tolist()], [*first.tolist(), len(data)]))
            rows.append((len(data), len(data) - len(kept), len(first), kept))
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.StructArray.from_arrays([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))

    return docs.join(found, "row", "left").select(F.col("doc").alias(id_col), remove("text", "starts").alias("r")).select(id_col, "r.*")
