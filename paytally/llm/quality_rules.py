"""Quality rules judged per document and per host.

Some faults reject a document anywhere: too few words, or too much of the text
in repeated word windows.  Others (symbols, repeated lines, odd word lengths)
also occur in sound documents, so how strictly they count depends on the host.
The rate at which a host's documents show such a fault is shrunk towards the
rate of all hosts with a beta prior fitted to the hosts themselves, so a host
with three documents is not condemned for one.  On a poor host any fault
rejects a document; elsewhere only a gross one does.

Everything runs as built-in SQL functions on one row at a time; only counts per
host are shuffled.  A host that holds a third of all rows is summed map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.tables import free_name, land

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8

MIN_WORDS = 20
REPEATED_PERCENT = 30
SYMBOL_PERCENT = 10
LINE_PERCENT = 30
WORD_CHARS = (3, 10)
POOR_HOST_RATE = 0.3
GROSS = 3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that lie in a ``WINDOW``-word window found twice or more in the text."""

    def windows(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) < WINDOW, F.array().cast("array<int>")).otherwise(F.sequence(F.lit(0), F.greatest(F.size(hashes) - WINDOW, F.lit(0))))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(rows: Column) -> Column:
            same = lambda row, j: (row["h"] == F.get(rows, j - 1)["h"]) | (row["h"] == F.get(rows, j + 1)["h"])
            return F.sort_array(F.transform(F.filter(rows, lambda row, j: F.coalesce(same(row, j), F.lit(False))), lambda row: row["i"]))

        def length(starts: Column) -> Column:
            until_next = F.transform(starts, lambda s, j: F.least(F.coalesce(F.get(starts, j + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(until_next, F.lit(0), lambda total, n: total + n)

        return bound(bound(placed, repeats), length)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(covered(hashes))

    return bound(bound(F.transform(words, lambda word: F.xxhash64(word)), windows), count)


def measures(text: Column) -> Column:
    """A struct of the ``MEASURES`` of a text; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    by_words = lambda words: F.struct(F.size(words).cast("bigint").alias("n_words"), repeated_words(words).cast("bigint").alias("n_repeat_words"))
    by_lines = lambda lines: F.struct(F.size(lines).cast("bigint").alias("n_lines"), (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"))
    return bound(
        F.struct(bound(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), by_words).alias("w"), bound(lines, by_lines).alias("l")),
        lambda both: F.struct(
            both["w"]["n_words"].alias("n_words"),
            (F.char_length(text) - F.regexp_count(text, F.lit(SPACE))).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
            both["l"]["n_dup_lines"].alias("n_dup_lines"),
            both["w"]["n_repeat_words"].alias("n_repeat_words"),
            both["l"]["n_lines"].alias("n_lines"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Faults that reject a document on any host."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > REPEATED_PERCENT * m["n_words"])


def fault(m: Column, times: int = 1) -> Column:
    """Whether a document passes a limit that depends on its host, ``times`` over."""
    shortest, longest = WORD_CHARS
    return (
        (100 * m["n_symbols"] > times * SYMBOL_PERCENT * m["n_words"])
        | (100 * m["n_dup_lines"] > min(times * LINE_PERCENT, 90) * m["n_lines"])
        | (times * m["word_chars"] < shortest * m["n_words"])
        | (m["word_chars"] > times * longest * m["n_words"])
    )


def host_verdicts(measured: DataFrame, host_col: str, measures_col: str) -> DataFrame:
    """One row (host, documents, fault_rate, poor) per host; rows without a host are one host.

    The beta prior has the mean of the hosts' rates and, by the method of
    moments, the spread that is left when the noise of small hosts is taken
    off.  Hosts that differ by no more than noise all get the common rate.
    """
    hosts = land(
        measured.groupBy(F.col(host_col).alias("host")).agg(F.count(F.lit(1)).alias("documents"), F.sum(fault(F.col(measures_col)).cast("int")).alias("faults")),
        "host-faults",
    )
    rate = F.col("faults") / F.col("documents")
    row = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"), F.avg(1 / F.col("documents")).alias("noise")).first()
    mean = row["mean"] or 0.0
    spread = row["spread"] - mean * (1 - mean) * (row["noise"] or 0.0)
    strength = max(mean * (1 - mean) / spread - 1, 1.0) if spread > 1e-9 else 1e9
    shrunk = (F.col("faults") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("host", "documents", shrunk.alias("fault_rate"), (shrunk > POOR_HOST_RATE).alias("poor"))


def severity(m: Column) -> Column:
    """0: sound; 1: rejected on a poor host; 2: rejected on any host."""
    return F.when(base_failed(m) | fault(m, GROSS), 2).when(fault(m), 1).otherwise(0)


def judge(graded: DataFrame, hosts: DataFrame, host_col: str, severity_col: str, verdict_col: str) -> DataFrame:
    """``graded`` with a struct (host_fault_rate, kept) as ``verdict_col``."""
    host, rate, poor = (free_name(graded, name) for name in ("host_name", "host_rate", "host_poor"))
    named = hosts.select(F.col("host").alias(host), F.col("fault_rate").alias(rate), F.col("poor").alias(poor))
    kept = F.col(severity_col) < F.when(F.col(poor), 1).otherwise(2)
    verdict = F.struct(F.col(rate).alias("host_fault_rate"), kept.alias("kept"))
    return graded.join(named, F.col(host_col).eqNullSafe(F.col(host)), "left").select(*graded.columns, verdict.alias(verdict_col))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: its id, the measures, base_failed, host_fault_rate and kept.

    A null or empty text has no words and fails.  Repeated rows count once each.
    """
    measured = land(docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), measures(F.col(text_col)).alias("m")), "quality-measures")
    graded = measured.withColumn("severity", severity(F.col("m")))
    judged = judge(graded, host_verdicts(measured, "host", "m"), "host", "severity", "verdict")
    return judged.select(F.col("id").alias(id_col), "m.*", base_failed(F.col("m")).alias("base_failed"), "verdict.*")


def keep_good(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that pass, with all their columns as they were.

    The texts are measured once for the hosts and once more for the verdicts,
    which costs less than shuffling them.
    """
    name = free_name(docs, "quality")
    hosts = host_verdicts(docs.withColumn(name, measures(F.col(text_col))), host_col, name)
    # A number that is never null: else Spark would check for nulls first, and measure each text twice.
    graded = docs.withColumn(name, F.coalesce(bound(measures(F.col(text_col)), severity), F.lit(0)))
    verdict = free_name(graded, "verdict")
    judged = judge(graded, hosts, host_col, name, verdict)
    return judged.filter(F.col(f"{verdict}.kept")).select(*docs.columns)
