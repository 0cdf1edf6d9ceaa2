"""Corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm import (
    decontamination,
    filter_audit,
    jaccard_join,
    language_id,
    line_dedup,
    merkle_manifest,
    packing,
    pitman_yor,
    quality_rules,
    repeated_text,
    simhash,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many of them other documents repeat, and a digest of the rest."""
    deduped = line_dedup.dedup_lines(table(spark, tables_dir, "documents"), report_col="lines")
    kept = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduped.select("doc_id", "lines.n_lines", "lines.n_dropped", kept.alias("kept_sha256"))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: text measures, whether it fails the base rules, and whether it is kept."""
    return quality_rules.quality_report(table(spark, tables_dir, "documents"))


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per piece of a document: its place in sequences of 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_path())


def run_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its number of 4-word shingles and the group of documents it is linked with at 85 %."""
    found = jaccard_join.near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=85)
    return found.select(F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document quotes a benchmark item."""
    return decontamination.find_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, learned from two thirds of the labelled documents."""
    docs = table(spark, tables_dir, "documents")
    third = F.crc32(F.col("doc_id").cast("string")) % 3
    model = language_id.fit(docs.filter(third != 1))
    return docs.select("doc_id", F.coalesce(third == 1, F.lit(False)).alias("held_out"), language_id.predict(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )


def run_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log10 probability by a model learned from six sevenths of the documents."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return pitman_yor.score(docs, ~held_out).withColumn("held_out", held_out)


def run_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the bytes that lie in strings of 400 bytes found elsewhere too, and a digest of the rest."""
    cleaned = repeated_text.remove_repeats(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_merkle_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its proof in the manifest of all documents, and whether a copy passes it.

    In the copy every second document, by a hash of its id, has lost its line breaks.
    """
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    text = F.col("text")
    damaged = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    leaf, found = merkle_manifest.row_digest(*values, text), merkle_manifest.row_digest(*values, damaged)
    leaves = table(spark, tables_dir, "documents").select(F.col("source").alias("group"), F.col("doc_id").alias("rank"), leaf.alias("leaf"), found.alias("found"))
    manifest = merkle_manifest.prove(leaves)
    folded = manifest.withColumn("folded_root", merkle_manifest.fold(F.col("found"), F.col("proof")))
    proof = merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256")
    return folded.select(F.col("rank").alias("doc_id"), "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def run_simhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of documents within four bits of each other."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def run_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, order of five filters and step: what the filter removes, and what that costs."""
    return filter_audit.audit(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
