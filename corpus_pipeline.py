"""Prepare a training corpus: filter, deduplicate, decontaminate and pack documents.

``run(spark, tables_dir)`` applies the ``STAGES`` in order to the table
``documents``.  Every stage takes the documents that the one before it kept,
written out as Parquet and read again, so a lost executor repeats no finished
stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from paytally.llm.queries import table, tokenizer_path
from paytally.llm.tables import land


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules of their host."""
    return quality_rules.keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out long lines that five or more documents share, but for one copy."""
    deduped = line_dedup.dedup_lines(docs)
    return deduped.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def dedup_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8."""
    return jaccard_join.keep_one(docs, words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign the documents' tokens to sequences of 2048."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the prepared corpus."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, tables_dir), f"corpus-{name.replace('_', '-')}")
    return docs
