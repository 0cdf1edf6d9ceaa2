"""A Merkle manifest of a table: one hash for all rows, and for each row a proof that leads to it.

Every row is a leaf.  The leaves of a group (a source, say) form a tree in their
order, and the groups' roots form a tree in turn.  In either tree every
``FANOUT`` neighbours are hashed to one node until a single node remains.

1. Leaves are numbered by a distributed sort.
2. Aligned blocks of leaves are hashed to one node each, a block per task call.
3. Blocks then exchange nodes as in a butterfly: in each round the blocks under
   one ancestor swap the roots of their subtrees, and each of them hashes that
   ancestor for itself.  After the last round every block holds its whole upper
   proof, and nothing has to be sent back down.

No group has to fit in one task: a task sees one block, and a round moves one
row per block and sibling.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.llm.tables import land

FANOUT = 3
# Levels of the tree inside one block: it holds FANOUT ** LEVELS leaves.
LEVELS = 7
PROOF = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column) -> Column:
    """Hex sha256 of a row's values: each is its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex sha256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def number(leaves: DataFrame, levels: int) -> DataFrame:
    """``leaves`` with (block, blocks): each leaf's block in its group, and how many the group has.

    The table comes back sorted by (group, rank, leaf) over its partitions.  Only
    the count of each group in each partition is gathered to number the leaves.
    """
    order = ["group", "rank", "leaf"]
    held = land(leaves, "leaves")  # drawing the ranges reads it once more
    placed = land(held.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    runs = placed.groupBy("group", F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("group").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("n").over(Window.partitionBy("group"))
    shifts = runs.select(F.col("group").alias("of"), "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), size.alias("size"))
    met = placed.join(shifts, F.col("group").eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("part")))
    block = FANOUT**levels
    return met.select(*leaves.columns, (F.col("at") + F.col("shift")).alias("position"), F.ceil(F.col("size") / block).alias("blocks")).withColumn("block", F.floor(F.col("position") / block))


def hash_block(rows: pa.Table, levels: int) -> pa.Table:
    """The leaves of one block with its root (``node``) and each leaf's ``proof`` inside the block."""
    rows = rows.sort_by("position")
    level, own = rows["leaf"].to_pylist(), np.arange(len(rows))
    whole = rows["blocks"][0].as_py() == 1  # a lone block ends with its group's root, others at a common height
    lefts, rights, steps = [], [], []
    while (len(level) > 1) if whole else (len(steps) < levels):
        steps.append(own + len(lefts))
        runs = [level[start : start + FANOUT] for start in range(0, len(level), FANOUT)]
        for run in runs:
            lefts += ["".join(run[:k]) for k in range(len(run))]
            rights += ["".join(run[k + 1 :]) for k in range(len(run))]
        level, own = [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs], own // FANOUT
    at = pa.array(np.stack(steps, 1).ravel() if steps else np.zeros(0, np.int64))
    sides = [pa.array(side, pa.string()).take(at) for side in (lefts, rights)]
    proof = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(steps), pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
    return rows.drop_columns(["position", "blocks"]).append_column("proof", proof).append_column("node", pa.array([level[0]] * len(rows), pa.string()))


def exchange(blocks: DataFrame, stride: int) -> DataFrame:
    """One round: subtrees of ``stride`` blocks swap roots with their siblings, and every block hashes the parent.

    A block sends its node to its counterpart in each sibling.  The last subtree
    may have fewer blocks than its siblings; each then serves several.
    """
    own, place = F.expr(f"block div {stride}"), F.col("block") % stride
    members = F.least(F.lit(stride), F.col("blocks") - own * stride)
    parent = F.expr(f"block div {stride * FANOUT}") * FANOUT

    def served(sibling: Column) -> Column:
        first, last = sibling * stride + place, F.least((sibling + 1) * stride, F.col("blocks")) - 1
        return F.when((sibling == own) | (first > last), F.array().cast("array<bigint>")).otherwise(F.sequence(first, F.greatest(first, last), members))

    to = F.concat(F.array("block"), F.flatten(F.transform(F.sequence(parent, parent + FANOUT - 1), served)))
    sent = blocks.select("*", own.alias("subtree"), F.explode(to).alias("to"))
    kept = lambda name: F.first(F.when(F.col("block") == F.col("to"), F.col(name)), ignorenulls=True).alias(name)
    met = sent.groupBy("group", "to").agg(F.sort_array(F.collect_list(F.struct("subtree", "node"))).alias("nodes"), *map(kept, ("blocks", "subtree", "node", "proof")))
    joined = lambda keep: F.array_join(F.transform(F.filter("nodes", keep), lambda n: n["node"]), "")
    step = F.struct(joined(lambda n: n["subtree"] < F.col("subtree")).alias("left"), joined(lambda n: n["subtree"] > F.col("subtree")).alias("right"))
    climbing = F.col("blocks") > stride  # other groups have their root
    return met.select(
        "group",
        F.col("to").alias("block"),
        "blocks",
        F.when(climbing, F.sha2(joined(lambda n: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
        F.when(climbing, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"),
    )


def grow(leaves: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Hash the tree of each group of (group, rank, leaf, ...).

    Returns the leaves with their block and their proof inside it, and one row
    (group, block, node, proof) per block with its group's root and the rest of
    the proof.
    """
    numbered = number(leaves, levels)
    added = [T.StructField("block", T.LongType()), T.StructField("proof", T._parse_datatype_string(PROOF)), T.StructField("node", T.StringType())]
    # A proof is many times as long as its leaf, so Spark must not merge partitions by the leaves' size.
    dealt = numbered.repartition(int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions")), "group", "block")
    hashed = dealt.select(*leaves.columns, "position", "blocks", "block").groupBy("group", "block").applyInArrow(lambda rows: hash_block(rows, levels), T.StructType([*leaves.schema.fields, *added]))
    hashed = land(hashed, "hashed-leaves")
    sizes = hashed.groupBy("group").agg((F.max("block") + 1).alias("blocks")).withColumnRenamed("group", "of")
    blocks = hashed.groupBy("group", "block").agg(F.first("node").alias("node")).join(sizes, F.col("group").eqNullSafe(F.col("of")))
    blocks = land(blocks.select("group", "block", "blocks", "node", F.array().cast(PROOF).alias("proof")), "block-roots")
    stride, most = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while stride < most:
        blocks, stride = exchange(blocks, stride), stride * FANOUT
    return hashed.drop("node"), land(blocks.drop("blocks"), "block-proofs")


def prove(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``leaves``: their columns, then subroot, root and proof.

    ``leaves`` has the columns group, rank and leaf, and any others but
    position, block, blocks, node and proof.  Leaves stand in the order of rank, nulls first,
    and of their hash where ranks are equal; groups in the order of their names,
    a null name first.  Equal rows are leaves of their own.  ``proof`` lists, from
    the leaf up, the siblings to the left and to the right as joined hex digests.
    ``levels`` of a tree are hashed within a block.  An empty table has an empty
    manifest.
    """
    hashed, blocks = grow(leaves, levels)
    subroots = blocks.filter("block = 0").select(F.lit(0).alias("group"), F.col("group").alias("rank"), F.col("node").alias("leaf"))
    groups, tops = grow(subroots, levels)
    upper = groups.join(tops.select("block", F.col("node").alias("root"), F.col("proof").alias("top")), "block")
    upper = upper.select(F.col("rank").alias("name"), F.col("leaf").alias("subroot"), "root", F.concat("proof", "top").alias("top"))
    rest = blocks.join(upper, F.col("group").eqNullSafe(F.col("name"))).select(F.col("group").alias("of"), F.col("block").alias("in"), "subroot", "root", F.concat("proof", "top").alias("upper"))
    met = hashed.join(rest, F.col("group").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    return met.select(*leaves.columns, "subroot", "root", F.concat("proof", "upper").alias("proof"))
