"""Find secrets in texts and sort out false alarms with a random forest.

Candidates are long words with digits or mixed kinds of characters, shorter ones
of letters and digits, words that start like a known kind of key, and whatever
follows a name such as "password" or "token".  Most are harmless: addresses,
numbers, file names, plain prose.  A forest trained on labelled findings tells them apart by
the candidate's length, how often its characters change kind, how much of it is
made of dictionary words, whether it is named or starts like a secret, the host it
came from and the words next to it.

Everything is built-in SQL functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytally.llm.quality_rules import bound
from paytally.llm.tables import land

SHORTEST = 12
SHORTEST_MIXED = 8  # with both letters and digits
NAME = r"(?:^|[^a-z]|api|access|auth|private)(?:pass(?:word|wd|phrase|code)|pwd|secret|token|key|credential)s?"
NAMED_BEFORE = NAME + r"[\"'\])]*[:=]*$"
NAMED_INSIDE = "(?i)" + NAME + r"[\"'\])]*[:=]+[\"']*[\p{L}\p{N}]"
LINK = r"^(?:[:=]+>?|->|is|was)$"
KEY_START = r"(?:^|[^A-Za-z0-9])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|(?:AIza|gh[oprsu]_|github_pat_|glpat-|xox[abeprs]-|sk-|[rs]k_live_|hf_|npm_|eyJ)[A-Za-z0-9_-])"
COMMON_WORD = 50
FEATURES = ["length", "changes", "distinct_share", "digit_share", "word_share", "named", "key_start", "host", "before", "two_before", "after"]


def is_named(value: Column, before: Column, two_before: Column) -> Column:
    """Whether a word follows, or holds, a name that secrets go by; the words before it are in lower case."""
    follows = before.rlike(NAMED_BEFORE) | (before.rlike(LINK) & two_before.rlike(NAMED_BEFORE))
    return (follows & value.rlike(r"[\p{L}\p{N}]") & ~value.rlike(LINK)) | (value.rlike("[:=]") & value.rlike(NAMED_INSIDE))


def is_suspect(value: Column) -> Column:
    """Whether a word may be a secret by its own looks."""
    digit = value.rlike("[0-9]")
    mixed = value.rlike(r"^[^a-z]*[a-z][^A-Z]*[A-Z]") | value.rlike(r"[A-Za-z][!#$%&*+=?@^_~|\\][A-Za-z]")
    return ((F.length(value) >= SHORTEST) & (digit | mixed)) | ((F.length(value) >= SHORTEST_MIXED) & ((digit & value.rlike(r"\p{L}")) | value.rlike(KEY_START)))


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row (doc, place, value, host, before, two_before, after) per candidate; ``place`` counts words."""

    def suspects(words: Column) -> Column:
        placed = F.transform(words, lambda word, i: F.struct(word.alias("value"), i.alias("place")))
        near = lambda w, step: F.lower(F.coalesce(F.get(words, w["place"] + step), F.lit("")))
        chosen = F.filter(placed, lambda w: is_suspect(w["value"]) | is_named(w["value"], near(w, -1), near(w, -2)))
        return F.transform(chosen, lambda w: F.struct(w["place"].alias("place"), w["value"].alias("value"), near(w, -1).alias("before"), near(w, -2).alias("two_before"), near(w, 1).alias("after")))

    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+")
    found = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(host_col), F.lit("")).alias("host"), F.explode(bound(words, suspects)).alias("c"))
    return found.select("doc", "host", "c.*")


def common_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The dictionary: words of three letters or more that occur ``COMMON_WORD`` times."""
    words = docs.select(F.explode(F.split(F.lower(text_col), r"\s+")).alias("word")).filter(F.col("word").rlike(r"^\p{L}{3,}$"))
    return words.groupBy("word").count().filter(F.col("count") >= COMMON_WORD).select("word")


def describe(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Candidates with the ``FEATURES`` that the forest looks at."""
    value, length = F.col("value"), F.length("value")
    parts = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    covered = parts.join(dictionary, "word").groupBy("value").agg(F.sum(F.length("word")).alias("letters"))
    return found.join(covered, "value", "left").select(
        *found.columns,
        length.cast("double").alias("length"),
        (F.regexp_count("value", F.lit(r"(?<=[0-9])[^0-9]|(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]")) / length).alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / length).alias("distinct_share"),
        (F.regexp_count("value", F.lit("[0-9]")) / length).alias("digit_share"),
        (F.coalesce("letters", F.lit(0)) / length).alias("word_share"),
        is_named(value, F.col("before"), F.col("two_before")).cast("double").alias("named"),
        value.rlike(KEY_START).cast("double").alias("key_start"),
    )


def train(findings: DataFrame, label_col: str = "label", trees: int = 30, depth: int = 8) -> PipelineModel:
    """Fit the forest on described candidates with a label: 1 for a secret, 0 for a false alarm."""
    hasher = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=256)
    forest = RandomForestClassifier(labelCol=label_col, featuresCol="features", numTrees=trees, maxDepth=depth, seed=1)
    return Pipeline(stages=[hasher, forest]).fit(findings)


def scan(docs: DataFrame, findings: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row (id, place, masked, score, secret) per candidate in ``docs``.

    ``findings`` are labelled findings (doc, place, label).  ``score`` is the share
    of trees that see a secret, ``masked`` the value's first third, at most four characters.
    Null texts have no candidates; repeated rows are reported once each.  With
    findings of one kind only there is nothing to learn, and the forest agrees.
    Without any finding among the candidates nothing tells false alarms apart: every
    candidate is reported as a secret, with a null score.
    """
    described = land(describe(land(candidates(docs, id_col), "secret-candidates"), land(common_words(docs), "dictionary")), "described-candidates")
    labelled = land(described.join(findings.select("doc", "place", F.col("label").cast("double").alias("label")).distinct(), ["doc", "place"]), "labelled-candidates")
    if labelled.isEmpty():
        judged = described.select("*", F.lit(None).cast("double").alias("score"), F.lit(True).alias("secret"))
    else:
        share = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
        judged = train(labelled).transform(described).withColumn("score", share).withColumn("secret", F.col("score") >= 0.5)
    shown = F.left("value", F.least(F.lit(4), F.floor(F.length("value") / 3)).cast("int"))
    return judged.select(F.col("doc").alias(id_col), "place", F.rpad(shown, 8, "*").alias("masked"), "score", "secret")
