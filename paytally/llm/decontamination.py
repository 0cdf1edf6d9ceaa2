"""Find benchmark items quoted in documents, word for word or with small edits.

An item of m bytes that occurs with at most k edits shares at least
m + 1 - q (k + 1) of its q-grams with the document, all on diagonals (position
in the document less position in the item) at most k apart.  Shared q-grams are
counted per item in overlapping bands of diagonals; bands that reach the bound
are checked by a banded alignment, which also gives the place and the edits.

The items are sent to the tasks, in blocks of bounded size, and every document
is read once per block.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


Q = 8
BAND = 64
EDIT_PERCENT = 8
# Items of fewer bytes are found word for word only.
SHORTEST_EDITED = 32
BLOCK_BYTES = 8 << 20
TABLE_BITS = 22
MIXER = np.uint64(0x9E3779B97F4A7C15)


def q_grams(data: bytes) -> np.ndarray:
    """The ``Q`` bytes from each position on, as one number each."""
    held = np.frombuffer(data, np.uint8)
    if len(held) < Q:
        return np.zeros(0, np.uint64)
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(held, Q)).view("<u8").ravel()


def align(item: bytes, text: bytes, low: int, high: int, edits: int) -> tuple[int, int, int] | None:
    """The best (edits, start, end) of ``item`` in ``text`` between two diagonals, if within ``edits``."""
    place = text.find(item, max(low, 0), max(high + len(item), 0))
    if place >= 0:
        return 0, place, place + len(item)
    # Each cell holds edits * unit + start, so that the minimum carries its start along.
    unit, width = 1 << 40, high - low
    window = np.full(width + len(item), 256, np.int64)  # 256: outside the text, equal to no byte
    first, last = max(low, 0), min(high + len(item), len(text))
    if first >= last:
        return None
    window[first - low : last - low] = np.frombuffer(text[first:last], np.uint8)
    steps = np.arange(width, dtype=np.int64) * unit
    cell = np.maximum(np.arange(low, high, dtype=np.int64), 0)
    for row, letter in enumerate(item):
        moved = cell + (window[row : row + width] != letter) * unit
        moved[:-1] = np.minimum(moved[:-1], cell[1:] + unit)
        cell = np.minimum.accumulate(moved - steps) + steps
    best = int(cell.argmin())
    found, start = divmod(int(cell[best]), unit)
    return (found, start, min(low + best + len(item), len(text))) if found <= edits else None


class Items:
    """A block of benchmark items, indexed by their q-grams."""

    def __init__(self, texts: list[str]) -> None:
        self.texts = [text.lower().encode() for text in texts]
        grams = [q_grams(text) for text in self.texts]
        gram = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
        order = np.argsort(gram, kind="stable")
        # A q-gram's place counts through all items, one after the other; ``start`` is where each begins.
        self.gram, self.place = gram[order], order.astype(np.int32)
        self.start = np.cumsum([0, *map(len, grams)])[:-1]
        length = np.array([len(text) for text in self.texts], np.int64)
        self.edits = np.where(length < SHORTEST_EDITED, 0, np.minimum(length * EDIT_PERCENT // 100, length // Q - 1))
        self.bound = length + 1 - Q * (self.edits + 1)
        self.band = np.maximum(BAND, self.edits + 1)  # so that a quote reaches into the next band at most
        self.present = np.zeros(1 << TABLE_BITS, bool)
        self.present[self.slot(self.gram)] = True

    @staticmethod
    def slot(gram: np.ndarray) -> np.ndarray:
        return gram * MIXER >> np.uint64(64 - TABLE_BITS)

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """Every (item, start, end, edits) in a text; places count bytes of the lower-cased text."""
        data = (text or "").lower().encode()
        gram = q_grams(data)
        at = np.flatnonzero(self.present[self.slot(gram)])
        first, last = np.searchsorted(self.gram, gram[at]), np.searchsorted(self.gram, gram[at], "right")
        times = last - first
        hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = self.place[hit]
        item = np.searchsorted(self.start, place, "right") - 1
        diagonal = np.repeat(at, times) - (place - self.start[item])
        band, within = np.divmod(diagonal, self.band[item])
        overlap = within <= self.edits[item]  # also the last diagonals of the band before
        key = np.concatenate([item, item[overlap]]) << 40 | np.concatenate([band, band[overlap] - 1]) + (1 << 39)
        key, count = np.unique(key, return_counts=True)
        item, band = key >> 40, (key & (1 << 40) - 1) - (1 << 39)
        found = set()
        for i, b in zip(item[enough := count >= self.bound[item]].tolist(), band[enough].tolist()):
            edits, width = int(self.edits[i]), int(self.band[i])
            if match := align(self.texts[i], data, b * width, (b + 1) * width + edits + 1, edits):
                found.add((i, match[1], match[2], match[0]))
        return sorted(found)


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, Items]]:
    """The items' ids and indexed texts, in blocks of about ``BLOCK_BYTES``."""
    long = items.filter(F.octet_length(text_col) >= Q).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = long.agg(F.sum(F.octet_length("text")).alias("bytes")).first()["bytes"] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        rows = long.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            yield [row.id for row in rows], Items([row.text for row in rows])


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """One row (doc id, item id, start, end, edits) per place where a document quotes an item.

    Letters match in either case.  ``start`` and ``end`` count the UTF-8 bytes of
    the lower-cased text.
    Items under ``SHORTEST_EDITED`` bytes are found unedited only.  Those shorter
    than a q-gram are common words and are left out, as are null texts; repeated
    rows are reported once each.
    """
    fields = [T.StructField("doc", docs.schema[id_col].dataType), T.StructField("item", items.schema[item_col].dataType)]
    schema = T.StructType(fields + [T.StructField(name, T.LongType()) for name in ("start", "end", "edits")])
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, block in item_blocks(items, item_col, "text"):
        shared = docs.sparkSession.sparkContext.broadcast((pa.array(ids), block))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            names, index = shared.value
            for batch in batches:
                rows = [(row, *hit) for row, text in enumerate(batch.column(1)) for hit in index.find(text.as_py())]
                owner, item, *places = np.array(rows, np.int64).reshape(-1, 5).T
                columns = [batch.column(0).take(pa.array(owner)), names.take(pa.array(item)), *map(pa.array, places)]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

        found = found.union(docs.select(id_col, text_col).mapInArrow(search, schema))
    return found.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "start", "end", "edits")


def quotes_none(shared: Broadcast) -> Callable[[Column], Column]:
    """Whether a text quotes no item of a broadcast block."""

    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([not shared.value.find(text.as_py()) for text in texts], pa.bool_())

    return clean


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that quote an item, columns as they were."""
    kept = docs
    for _, block in item_blocks(items, "item_id", "text"):
        kept = kept.filter(quotes_none(docs.sparkSession.sparkContext.broadcast(block))(F.col(text_col)))
    return kept
