"""Near-duplicate documents by SimHash fingerprints, found with the binary Golay code.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
document's word shingles.  Documents link when their fingerprints differ in at
most four bits, and documents linked directly or through others form a component.

A fingerprint is cut into three segments.  If two fingerprints differ in four
bits at most, then either a whole segment is equal, or every segment differs,
the last one in at most two bits and one of the others in a single bit.  Each
fingerprint is listed under keys for both cases:

- each segment by itself;
- the last segment decoded to the codewords near it, together with all but one
  part of another segment.  In the Golay code of 23 bits every word has a codeword
  within three bits.  A word's keys are the indices of all codewords within four
  bits (one or six), and two words that differ in at most two bits share one.

Fingerprints that share a key meet.  First each is held against the smallest and
the largest one under its key, which connects most of a large group with few
comparisons.  Then only fingerprints outside the largest component under a key
are held against the others there, so a group of any size is never compared
pair by pair once it is connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.llm.components import connect
from paytally.llm.tables import land

WORDS = 4
SEED = 42
MOST_BITS = 4
# Segments of a fingerprint as (lowest bit, bits).
SEGMENTS = [(0, 21), (21, 21), (42, 22)]
# Parts of a segment that holds one differing bit.
PARTS, PART_BITS = 3, 7
# Generator polynomial of the binary Golay code, and its check bits.
GENERATOR, CHECK_BITS, LENGTH = 0xC75, 11, 23
# Shingles whose bits are summed at once.
CHUNK = 1 << 16


def fingerprint(text: str | None) -> int:
    """The SimHash of a text; one without words has the fingerprint zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(WORDS, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        spans = zip(starts[at : min(at + CHUNK, total)].tolist(), ends[at + width - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end], SEED) for start, end in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def remainder(words: np.ndarray) -> np.ndarray:
    """The syndrome of each word: what division by the generator leaves."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def errors_by_syndrome() -> np.ndarray:
    """For each syndrome the ways, of at most four bits, in which a word can differ from a codeword; -1 fills up."""
    ways = np.array([sum(1 << bit for bit in bits) for size in range(5) for bits in combinations(range(LENGTH), size)])
    found = np.full((1 << CHECK_BITS, 6), -1)
    for syndrome, way in zip(remainder(ways).tolist(), ways.tolist()):
        found[syndrome, np.argmin(found[syndrome])] = way
    return found


ERRORS = errors_by_syndrome()


def segment_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which fingerprints meet: the fingerprints' places, and one key each."""
    segments = [(prints >> np.uint64(low)).astype(np.int64) & (1 << bits) - 1 for low, bits in SEGMENTS]
    errors = ERRORS[remainder(segments[2])]
    codewords = (segments[2][:, None] ^ errors) >> CHECK_BITS
    columns = [segment[:, None] << 4 | kind for kind, segment in enumerate(segments)]
    usable = [np.ones((len(prints), len(segments)), bool)]
    kind = len(segments)
    for segment in segments[:2]:
        for part in range(PARTS):
            rest = segment & ~((1 << PART_BITS) - 1 << part * PART_BITS)
            columns.append((rest[:, None] << LENGTH - CHECK_BITS | codewords) << 4 | kind)
            usable.append(errors >= 0)
            kind += 1
    place, column = np.nonzero(np.concatenate(usable, 1))
    return place, np.concatenate(columns, 1)[place, column]


def differing(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a.bitwiseXOR(b))


def meet(prints: DataFrame) -> DataFrame:
    """One row (key, print, low, high) per fingerprint and key that others share; low and high are the key's extremes."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, key = segment_keys(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), batch.column(0).take(pa.array(place))], ["key", "print"])

    keyed = land(prints.mapInArrow(keys, "key bigint, print bigint"), "segment-keys")
    shared = keyed.groupBy("key").agg(F.min("print").alias("low"), F.max("print").alias("high")).filter("low < high")
    return land(keyed.join(land(shared, "shared-keys"), "key"), "shared-segments")


def link(prints: DataFrame) -> DataFrame:
    """One row (node, component) per fingerprint of ``prints`` that another is linked with."""
    met = meet(prints)
    ends = met.select("print", F.explode(F.array("low", "high")).alias("end")).filter(differing(F.col("print"), F.col("end")) <= MOST_BITS)
    first = land(ends.select(F.col("print").alias("a"), F.col("end").alias("b")).filter("a <> b").distinct(), "first-links")
    labels = land(connect(first), "first-components").withColumnRenamed("node", "print")

    placed = land(met.select("key", "print").join(labels, "print", "left").select("key", "print", F.coalesce("component", "print").alias("label")), "labelled-segments")
    sizes = placed.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
    mixed = land(sizes.agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.count(F.lit(1)).alias("labels")).filter("labels > 1").drop("labels"), "mixed-keys")
    outside = placed.join(mixed, "key").filter("label <> largest").select("key", F.col("print").alias("other"), F.col("label").alias("a"))
    close = outside.join(placed, "key").filter((F.col("a") != F.col("label")) & (differing(F.col("other"), F.col("print")) <= MOST_BITS))
    return connect(first.union(close.select("a", F.col("label").alias("b")).distinct()))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  Null texts are empty; texts without words have the fingerprint
    zero and link like any other.  A row without an id takes part, and its
    component has the smallest id of the others, or none.
    """

    @F.arrow_udf(T.LongType())
    def sign(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(text.as_py()) for text in texts], np.uint64).view(np.int64))

    signed = land(docs.select(F.col(id_col).alias("doc"), sign(text_col).alias("print")), "fingerprints")
    linked = land(link(signed.select("print").distinct()), "components").withColumnRenamed("node", "print")
    grouped = signed.join(linked, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("doc").alias("smallest"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    found = grouped.join(land(smallest, "groups"), "component", "left")
    return found.select(F.col("doc").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.coalesce("smallest", "doc").alias("component_id"))
