"""Drop lines that many documents share: notices, menus, licence headers.

Every text is split at ``\\n``.  A line's key is the line without ASCII white
space at its ends and with A-Z in lower case.  Keys are hashed to 128 bits,
and a key found in ``min_documents`` documents or more loses all its lines
except in the document with the largest id that holds it.

The corpus is read twice: once to write each document's distinct keys, once to
rebuild the texts.  Keys are counted with map-side sums, so a line that a third
of all documents share is one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paytally.llm.tables import free_name, land

ASCII_SPACE = b" \t\n\x0b\x0c\r"
REPORT = "text string, n_lines bigint, n_dropped bigint"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The 128-bit key of a lower-cased line, or None if it is shorter than ``min_chars``."""
    key = line.strip(ASCII_SPACE)
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def document_keys(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc, hi, lo) per document and distinct long line."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, owners = [], []
            for row, text in enumerate(batch.column(1)):
                lines = (text.as_py() or "").encode().lower().split(b"\n")
                keys = {line_key(line, min_chars) for line in lines} - {None}
                digests.extend(keys)
                owners.extend([row] * len(keys))
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            columns = [batch.column(0).take(pa.array(owners, pa.int32())), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "hi", "lo"])

    schema = T.StructType([T.StructField("doc", docs.schema[id_col].dataType), T.StructField("hi", T.LongType()), T.StructField("lo", T.LongType())])
    return docs.select(id_col, text_col).mapInArrow(explode, schema)


def dropped_keys(keys: DataFrame, min_documents: int) -> DataFrame:
    """Per document, the keys whose lines it loses.

    The common keys are written out, so that Spark can broadcast them when they
    are few and otherwise split the join where one key has very many documents.
    """
    counted = keys.groupBy("hi", "lo").agg(F.count(F.lit(1)).alias("documents"), F.max("doc").alias("keeper"))
    common = land(counted.filter(F.col("documents") >= min_documents).drop("documents"), "common-lines")
    return (
        keys.join(common, ["hi", "lo"])
        .filter(~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("hi", "lo")).alias("keys"))
    )


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    report_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with the lines that other documents repeat removed from their texts.

    All columns stay as they are except the text.  ``report_col`` adds a
    struct (text, n_lines, n_dropped).  A null or empty text is one empty line
    and comes back as it was.  Rows that share an id count as documents of
    their own and lose the same keys; a row without an id is never the keeper
    unless no row with an id holds the line.
    """
    keys = land(document_keys(docs, min_chars, id_col, text_col), "line-keys")
    dropped = dropped_keys(keys, min_documents)
    doc, gone, report = (free_name(docs, name) for name in ("line_doc", "line_keys", report_col or "line_report"))

    @F.arrow_udf(REPORT)
    def rebuild(texts: pa.Array, keys: pa.Array) -> pa.Array:
        kept, lines_in, lost = [], [], []
        for text, listed in zip(texts, keys):
            text = text.as_py()
            if not listed.is_valid:
                kept.append(text)
                lines_in.append((text or "").count("\n") + 1)
                lost.append(0)
                continue
            halves = listed.values
            pairs = np.stack([halves.field("hi").to_numpy(), halves.field("lo").to_numpy()], 1).astype("<i8").tobytes()
            drop = {pairs[i : i + 16] for i in range(0, len(pairs), 16)}
            lines = text.encode().split(b"\n")
            stay = [line for line in lines if line_key(line.lower(), min_chars) not in drop]
            kept.append(b"\n".join(stay).decode())
            lines_in.append(len(lines))
            lost.append(len(lines) - len(stay))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(lines_in, pa.int64()), pa.array(lost, pa.int64())], ["text", "n_lines", "n_dropped"])

    joined = docs.join(dropped.select(F.col("doc").alias(doc), F.col("keys").alias(gone)), docs[id_col].eqNullSafe(F.col(doc)), "left")
    rebuilt = joined.withColumn(report, rebuild(F.col(text_col), F.col(gone))).withColumn(text_col, F.col(f"{report}.text"))
    return rebuilt.select(*docs.columns, *([report] if report_col else []))
