"""Pack tokenized documents into sequences of a fixed length, best fit first.

Best-fit decreasing takes documents from longest to shortest and puts each
into the fullest sequence that still has room.  Only lengths matter to it, and
there are at most ``capacity`` of them, so the plan is made for the histogram
of lengths: a segment tree over the remaining capacities finds the tightest
open sequences, and all documents of one length that go to sequences with the
same room are placed in one step.  The plan's size depends on ``capacity``,
not on the corpus.

Documents are tokenized once; the table of pieces (ids and numbers, no texts)
is written out, each piece gets its rank among the pieces of its length from
per-partition counts, and the plan maps the rank to a sequence and an offset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.llm.tables import land
from paytally.llm.word_tokens import word_ids

END_OF_DOCUMENT = b"\0\0\0\0"
PLACE = "sequence_id bigint, offset bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: a whole document, or a cut of one longer than ``capacity``.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = word_ids(tokenizer).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py() or "") + END_OF_DOCUMENT
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    held = ids[start : start + 4 * capacity]
                    length = len(held) // 4
                    rows.append((row, piece, start // 4, length, zlib.crc32(held), part, seen[length]))
                    seen[length] += 1
            owner, piece, *numbers = np.array(rows, np.int64).reshape(-1, 7).T
            columns = [batch.column(0).take(pa.array(owner)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "piece", "start", "length", "ids_crc32", "part", "nth"])

    numbers = [T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32", "part", "nth")]
    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()), *numbers])
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


class OpenSequences:
    """Sequences with room left, by remaining capacity, under a segment tree."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.tree[node] = bool(self.runs[room])
        while node := node // 2:
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        """``count`` sequences numbered from ``first`` have ``room`` tokens left."""
        if room and count:
            self.runs[room].append((first, count))
            self._mark(room)

    def tightest(self, length: int) -> tuple[int, int, int] | None:
        """Take out a run (room, first, count) of the fullest sequences that fit ``length``."""
        node = length + self.leaves
        while not self.tree[node]:
            while node % 2:  # a right child: nothing larger below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        first, count = self.runs[room].pop()
        self._mark(room)
        return room, first, count


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, rank, first, per_sequence, offset) of best-fit decreasing.

    The pieces of ``length`` from ``rank`` on go, ``per_sequence`` to each, to
    the sequences from ``first`` on, the first of them at ``offset``.
    """
    open_sequences, plan, opened = OpenSequences(capacity), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room, first, count = open_sequences.tightest(length) or (capacity, opened, left)
            each = room // length
            full, rest = min(count, left // each), 0
            if full < count and left > full * each:  # one more sequence gets the few that remain
                rest = left - full * each
            plan.append((length, rank, first, each, capacity - room))
            used = full + bool(rest)
            if first == opened:
                opened += used
            else:
                open_sequences.add(room, first + used, count - used)
            open_sequences.add(room - each * length, first, full)
            open_sequences.add(room - rest * length, first + full, int(bool(rest)))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where each document's tokens go: one row per piece.

    Columns: the id, piece, start, length, ids_crc32, sequence_id, offset.
    Every document ends with id 0, so a null or empty text is one token long.
    Only documents longer than ``capacity`` are cut.  Rows that share an id
    are packed each on its own.  Other columns of ``docs`` are left out.
    """
    pieces = land(token_pieces(docs, tokenizer, capacity, id_col, text_col), "token-pieces")
    by_part = land(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("pieces")), "piece-lengths")
    counts = {row.length: row.pieces for row in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = best_fit_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = (plan[:, 0] << 48) + plan[:, 1]

    @F.arrow_udf(PLACE)
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        row = plan[np.searchsorted(starts, (lengths << 48) + ranks, "right") - 1]
        step = ranks - row[:, 1]
        columns = [row[:, 2] + step // row[:, 3], row[:, 4] + step % row[:, 3] * lengths]
        return pa.StructArray.from_arrays([pa.array(column) for column in columns], ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(before, ["part", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    return placed.select(F.col("doc").alias(id_col), "piece", "start", "length", "ids_crc32", "place.*")
