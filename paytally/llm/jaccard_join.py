"""Near-duplicate documents: an exact Jaccard join on word shingles, by size bands and bitmaps.

A document's set holds its distinct word shingles.  Two documents link when
their sets' Jaccard similarity reaches a threshold, and documents linked
directly or through others form a component.

1. Documents with equal sets are one from here on.
2. Sets of similar size share a band.  In each band the shingles' hash range is
   cut into parts; two sets that link differ in so few shingles that some parts
   agree.  A set is listed under the content of each of its parts, in its own
   band and in each one above where a larger partner may be.
3. Sets listed together form a tile.  Pairs in a tile are held against the sets'
   bitmaps, which keep the parity of the shingles hashed to each bit: the bits in
   which two of them differ bound the overlap from above.
4. Pairs that pass are checked exactly on the sorted shingle arrays.

A group of thousands of near copies has millions of links.  A first pass therefore
compares each set with two of its tile, which connects most of every group.  The
second takes the pairs that different components hold, so no link between
components is lost and no group is compared pair by pair once it is connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.llm.components import connect
from paytally.llm.tables import free_name, land

# A band spans sizes up to this many times its smallest.
BAND = 1.5
# Parts listed per set and band.  Where there are more, a linked pair disagrees
# in all of the listed ones once in 10**12 times, by the chance of the hash.
LISTED = 60
# With fewer parts, all of a small set's few shingles might share one.
FEWEST_PARTS = 32
# 64-bit words of a bitmap.
BITMAP = 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles; a shorter text is one shingle."""
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in (text or "").encode().lower().split()], np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    mixed = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = mix(mixed + hashes[k : len(hashes) - width + 1 + k])
    return np.unique(mixed)


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """A bitmap whose bits tell whether an odd number of the hashes fell on them."""
    counts = np.bincount((mix(hashes) >> np.uint64(40)).astype(np.int64) % (64 * BITMAP), minlength=64 * BITMAP)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the contents of a set's parts, in each band where a linked set may be."""
    own = math.floor(math.log(len(hashes)) / math.log(BAND) + 1e-9)
    top = own
    while len(hashes) * 100 / percent >= BAND ** (top + 1) - 1e-6:  # a larger partner may be there
        top += 1
    keys = []
    for band in range(own, top + 1):
        differing = 2 * BAND ** (band + 1) * (100 - percent) / (100 + percent)  # at most, between linked sets
        parts = max(math.floor(differing) + 1, FEWEST_PARTS)
        spread = mix(hashes + np.uint64(band + 1))
        part = (spread >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        spread, part = spread[part < LISTED], part[part < LISTED]
        order = np.argsort(part, kind="stable")
        spread, part = spread[order], part[order]
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        if len(first):
            keys.append(mix(np.add.reduceat(mix(spread), first) + part[first] * np.uint64(4096) + np.uint64(band)))
    return np.concatenate(keys or [hashes[:0]])


def signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row of (doc, row, text): its set's size, digest, bitmap and part keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bitmaps, keys = [], [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), words)
                sizes.append(len(hashes))
                digests.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                bitmaps.append(parity_bitmap(hashes))
                keys.append(part_keys(hashes, percent).view(np.int64) if len(hashes) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bitmaps, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("row"), *columns], names)

    fields = [docs.schema["doc"], docs.schema["row"], T.StructField("n", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("bitmap", T.ArrayType(T.LongType())), T.StructField("keys", T.ArrayType(T.LongType()))]
    names = [field.name for field in fields]
    return docs.mapInArrow(sign, T.StructType(fields))


def tiles(sets: DataFrame) -> DataFrame:
    """One row (tile, digest, low, high) per set and tile; low and high are the extreme digests in the tile.

    Tiles of a single set are dropped.
    """
    listed = sets.select("digest", F.explode("keys").alias("tile"))
    shared = listed.groupBy("tile").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).filter("low < high")
    return listed.join(land(shared, "shared-parts"), "tile")


def may_link(percent: int) -> Column:
    """Whether the bitmaps of sets ``a`` and ``b`` leave room for a link.

    Each is a struct (n, bitmap).  Every bit in which the bitmaps differ stands
    for a shingle at least that the sets do not share.
    """
    total = F.col("a.n") + F.col("b.n")
    needed = F.ceil(percent * total / (100 + percent))  # shared shingles
    differing = sum(F.bit_count(F.col("a.bitmap")[k].bitwiseXOR(F.col("b.bitmap")[k])) for k in range(BITMAP))
    return (F.least("a.n", "b.n") >= needed) & (differing <= total - 2 * needed)


def possible_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs of digests (a, b) whose bitmaps allow a link."""
    pairs = pairs.select(F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")).filter("left < right").distinct()
    side = lambda key, name: sets.select(F.col("digest").alias(key), F.struct("n", "bitmap").alias(name))
    met = pairs.join(side("left", "a"), "left").join(side("right", "b"), "right")
    return met.filter(may_link(percent)).select(F.col("left").alias("a"), F.col("right").alias("b"))


def between_components(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in a tile that different components hold and whose bitmaps allow a link.

    Only sets outside a tile's largest component are compared with the others, so
    a tile whose sets are all connected costs nothing, whatever its size.
    """
    labels = components.withColumnRenamed("node", "digest")
    placed = land(members.select("tile", "digest").join(labels, "digest", "left").select("tile", "digest", F.coalesce("component", "digest").alias("label")), "labelled-tiles")
    sizes = placed.groupBy("tile", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("tile")
    mixed = land(sizes.agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("labels")).filter("labels > 1").drop("labels"), "mixed-tiles")
    held = placed.join(mixed, "tile").join(sets.select("digest", "n", "bitmap"), "digest")
    held = land(held.select("tile", "digest", "label", F.struct("n", "bitmap").alias("set"), (F.col("label") != F.col("largest")).alias("outside")), "mixed-members")
    left = held.filter("outside").select("tile", F.col("digest").alias("left"), F.col("label").alias("left_label"), F.col("set").alias("a"))
    right = held.select("tile", F.col("digest").alias("right"), F.col("label").alias("right_label"), F.col("set").alias("b"), F.col("outside").alias("both"))
    # Two sets outside meet twice; one meeting is enough.
    once = ~F.col("both") | (F.col("left") < F.col("right"))
    met = left.join(right, "tile").filter((F.col("left_label") != F.col("right_label")) & once & may_link(percent))
    return met.select(F.least("left", "right").alias("a"), F.greatest("left", "right").alias("b")).distinct()


def verify(links: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The links whose sets are similar enough, counted on their sorted shingle hashes."""
    links = land(links, "possible-links")
    wanted = links.select(F.col("a").alias("digest")).union(links.select(F.col("b").alias("digest"))).distinct()
    rows = land(sets.join(wanted, "digest", "left_semi").select("row"), "linked-rows")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [shingle_hashes(text.as_py(), words).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(h) for h in hashes], pa.binary()), pa.array(hashes, pa.binary())], ["digest", "hashes"])

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    held = land(docs.join(rows, "row").select("text").mapInArrow(hashed, "digest binary, hashes binary").dropDuplicates(["digest"]), "linked-sets")
    left, right = (held.select(F.col("digest").alias(side), F.col("hashes").alias(f"{side}_hashes")) for side in ("a", "b"))
    return links.join(left, "a").join(right, "b").filter(similar("a_hashes", "b_hashes")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int, percent: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc, row, n, component) per row of ``docs``.

    ``n`` is the size of the document's set and ``component`` the smallest id
    that links reach from it, its own included.  ``row`` is a hash of id and
    text, to join the result back with.  Texts without words link with nothing.
    Rows without an id take part, and never name a component that has ids.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    signed = land(signatures(docs, words, percent), "signatures")
    sets = land(signed.filter("n > 0").dropDuplicates(["digest"]).drop("doc"), "sets")
    members = land(tiles(sets), "tiles")

    ends = members.select(F.col("digest").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    first = land(verify(possible_links(ends, sets, percent), sets, docs, words, percent), "links")
    rest = verify(between_components(members, land(connect(first), "components"), sets, percent), sets, docs, words, percent)
    components = connect(first.union(rest)).withColumnRenamed("node", "digest")

    grouped = signed.select("doc", "row", "n", "digest").join(components, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    smallest = land(grouped.filter("n > 0").groupBy("component").agg(F.min("doc").alias("smallest"), F.count(F.lit(1)).alias("members")).filter("members > 1"), "groups")
    return grouped.join(smallest, "component", "left").select("doc", "row", "n", F.when(F.col("n") > 0, F.coalesce("smallest", "doc")).otherwise(F.col("doc")).alias("component"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates, columns as they were.

    Rows that agree in id and text are one document, and one of them stays.
    """
    row = free_name(docs, "row_hash")
    found = near_duplicates(docs, words, percent, id_col, text_col)
    stay = found.filter(F.col("doc").eqNullSafe(F.col("component"))).select(F.col("row").alias(row)).distinct()
    return docs.withColumn(row, F.xxhash64(id_col, text_col)).join(stay, row).dropDuplicates([row]).select(*docs.columns)
