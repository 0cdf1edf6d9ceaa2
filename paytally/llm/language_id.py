"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter-group counts (three UTF-8 bytes each),
damped, weighted by inverse document frequency and scaled to length one.  Each
language has a few centroids, found by clustering a bounded sample of labelled
texts, since one language may be written in several manners.  A text takes the
language of the centroid with the largest cosine; it is rejected if it lies
farther from that centroid than nearly all texts that formed it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE = 2000
UNDETERMINED = "und"
NO_LETTERS = bytes({*range(33, 127)} - {*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz'"})


def letter_groups(text: str) -> np.ndarray:
    """Damped counts of a text's three-byte groups, hashed to ``DIMENSIONS``.

    ASCII digits and punctuation say nothing about the language and are left out.
    """
    letters = f"  {text.lower()} ".encode().translate(None, NO_LETTERS)
    data = np.frombuffer(letters, np.uint8).astype(np.uint32)
    group = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.log1p(np.bincount(group, minlength=DIMENSIONS)).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Centroids:
    """Clustered centroids of labelled texts."""

    def __init__(self, texts: list[str], langs: list[str]) -> None:
        counts = np.array([letter_groups(text) for text in texts], np.float32).reshape(-1, DIMENSIONS)
        self.weight = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        vectors, names = unit(counts * self.weight), np.array(langs, object)
        self.langs: list[str] = []
        centres, reach = [], []
        for lang in sorted(set(langs)):
            own = vectors[names == lang]
            centre = own[np.linspace(0, len(own) - 1, min(CENTROIDS, len(own))).astype(int)]
            for _ in range(10):
                nearest = (own @ centre.T).argmax(1)
                centre = unit(np.array([own[nearest == k].mean(0) for k in np.unique(nearest)]))
            near = own @ centre.T
            for k in range(len(centre)):
                cosines = near[near.argmax(1) == k, k]
                centres.append(centre[k])
                reach.append(np.quantile(cosines, 0.01) if len(cosines) else 0.0)
                self.langs.append(lang)
        self.centres, self.reach = np.array(centres, np.float32).reshape(-1, DIMENSIONS), np.array(reach)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, near enough); ``und`` for a text without letters."""
        if not self.langs or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        vector = letter_groups(text) * self.weight
        cosines = self.centres @ vector / np.linalg.norm(vector)
        best = int(cosines.argmax())
        return self.langs[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] >= self.reach[best])


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Centroids:
    """Fit centroids on at most ``sample`` distinct labelled texts, as many of each language where there are enough.

    Every language has at least one text.  Rows without a text or a language are
    left out, and copies of a text count once.  Texts are chosen in the order of
    their hash, so the choice doesn't depend on how the rows are partitioned.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    langs = rows.select("lang").distinct().count()
    if not langs:
        return Centroids([], [])
    in_order = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    first = rows.select("lang", "hash").distinct().withColumn("place", in_order).filter(F.col("place") <= max(1, sample // langs))
    last = {row.lang: row.last for row in first.groupBy("lang").agg(F.max("hash").alias("last")).collect()}
    bound = F.create_map(*[F.lit(x) for pair in last.items() for x in pair])
    chosen = rows.filter(F.col("hash") <= bound[F.col("lang")]).distinct().orderBy("lang", "hash", "text").collect()
    return Centroids([row.text for row in chosen], [row.lang for row in chosen])


def predict(model: Centroids, text: Column) -> Column:
    """A struct (lang, score, accepted) for a text."""
    @F.arrow_udf("lang string, score double, accepted boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        rows = [model.nearest(value.as_py()) for value in texts]
        columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "accepted"])

    return nearest(text)
