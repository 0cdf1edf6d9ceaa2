"""What each of several filters removes, in every order in which they could run.

Documents are first summed by which filters they fail: at most 32 cells per part
of the corpus for five filters.  A walk over all sets of filters in Gray-code
order then switches one filter at a time.  Each cell counts how many active
filters it fails; when that count leaves or reaches zero, the cell's documents
leave or join the running survivors.  The survivors of every set are kept, and
each step of each order is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.llm.tables import land

UPPER = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
# Filters by letter; a document's mask has bit k set if it fails the k-th.
FILTERS = "ABCDE"
FEWEST_WORDS = 50
DISTINCT_PERCENT = 65
UPPER_PERCENT = 5
RESULTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_mask(text: str) -> int:
    """The filters that look at one text alone: A few words, B repeated words, C capitals, D symbols."""
    data = text.encode()
    words = data.split()
    return (
        (len(words) < FEWEST_WORDS)
        | (100 * len(set(words)) < DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, UPPER))) > UPPER_PERCENT * len(text)) << 2
        | (len(data) > len(data.translate(None, SYMBOLS))) << 3
    )


def failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row (id, part, mask) per row of ``docs``.

    Filter E fails a document whose text an earlier id has too.  Null texts are
    empty texts, and a null part is the part with the empty name.  A row without
    an id is a copy of nothing and has no copies.
    """

    @F.arrow_udf("int")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([text_mask(text.as_py()) for text in texts], pa.int32())

    text = F.coalesce(text_col, F.lit(""))
    parts = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    judged = land(docs.select(F.col(id_col).alias("id"), parts.alias("part"), mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter-masks")
    copied = judged.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last")
    met = judged.join(land(copied, "copied-texts"), "digest", "left")
    copy = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    return met.select("id", "part", F.col("mask").bitwiseOR(F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("mask"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What remains of ``cells`` (..., mask, measure) under every set of filters: (..., set, measure)."""
    masks = np.arange(cells.shape[-2])
    failing = np.zeros(len(masks), np.int64)
    running, states, active = cells.sum(-2), np.empty_like(cells), 0
    states[..., 0, :] = running
    for step in range(1, len(masks)):
        toggled = step & -step  # Gray code: the lowest set bit of the step
        active ^= toggled
        hit = masks & toggled > 0
        if active & toggled:
            running = running - cells[..., hit & (failing == 0), :].sum(-2)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + cells[..., hit & (failing == 0), :].sum(-2)
        states[..., active, :] = running
    return states


def walk_orders(cells: np.ndarray) -> np.ndarray:
    """Results (part, order, step, result) for cells (part, mask, measure); measures are documents, good and toxic."""
    states, masks = survivors(cells), np.arange(cells.shape[1])
    orders = np.array(list(permutations(range(len(FILTERS)))))
    after = np.cumsum(1 << orders, 1)
    before = after - (1 << orders)
    lost = states[:, before] - states[:, after]
    fails = np.stack([cells[:, masks >> k & 1 == 1, 0].sum(1) for k in range(len(FILTERS))], 1)
    removed = lost[..., 0]
    total = np.stack([removed[:, orders == k].sum(1) for k in range(len(FILTERS))], 1)
    return np.stack([states[:, after, 0], removed, fails[:, orders] - removed, cells[:, 1 << orders, 0], lost[..., 1], lost[..., 2], total[:, orders]], -1)


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters and step: what the step's filter does there.

    Counts of documents in the part: kept after the step; removed by it;
    redundant, which fail its filter but were removed before; unique_fails, which
    fail no other; good_lost and toxic_lost, removed ones that ``labels`` (id,
    quality, toxic) calls so; shapley, those that the filter removes in all orders
    together.  Of several labels of one document any counts.  An empty table has
    no parts.
    """
    judged = failures(docs, id_col, text_col, part_col)
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    sums = [F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")]
    cells = judged.join(marks, "id", "left").groupBy("part", "mask").agg(*sums)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "bad")).alias("cells"))
    orders = ["".join(order) for order in permutations(FILTERS)]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, held in zip(batch.column(0), batch.column(1)):
                table = np.zeros((1, 1 << len(FILTERS), 3), np.int64)
                for cell in held.as_py():
                    table[0, cell["mask"]] = cell["n"], cell["good"], cell["bad"]
                found = walk_orders(table).reshape(-1, len(RESULTS))
                steps = len(FILTERS)
                columns = [[part.as_py()] * len(found), np.repeat(orders, steps), np.tile(np.arange(1, steps + 1, dtype=np.int32), len(orders)), *found.T]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    names = ["part", "filter_order", "step", *RESULTS]
    schema = T.StructType([T.StructField("part", T.StringType()), T.StructField("filter_order", T.StringType()), T.StructField("step", T.IntegerType()), *(T.StructField(name, T.LongType()) for name in RESULTS)])
    return parts.mapInArrow(walk, schema)
