"""How toxic a text is, by ordinal regression learned from labelled documents.

The labels only say whether a text is toxic. Toxic rows are graded mild or severe
by how many words typical of toxic text they hold. A cumulative-link model then
predicts the grade: one weight per word, shared by all grades, and a threshold
before each grade. The result is the expected grade, from 0 (clean) to 2 (severe).

Features are the words that occur in a text and their first letters, which also
cover compounds that no labelled text holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from listing_lake.llm.common import broadcast_if_small, read_table
from listing_lake.session import cut_lineage, small_batches

#: The model is fitted on at most this many labelled rows, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: Features with the strongest link to the labels; the model has no others.
FEATURES = 1_000
STEM = 4
#: Texts of this expected grade or more are rejected.
REJECTED_FROM = 0.5

WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words and word beginnings."""
    words = set(WORD.findall((text or "").lower()))
    terms = words | {f"{word[:STEM]}*" for word in words if len(word) > STEM}
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)).view(np.int64)


def fit_thresholds(x: np.ndarray, grade: np.ndarray, steps: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds of P(grade > k) = sigmoid(x . w - t[k]), by maximum likelihood with Adam."""
    n_features, top = x.shape[1], int(grade.max())
    p = np.concatenate([np.zeros(n_features), [1.0], np.zeros(top - 1)])  # weights, first threshold, log distances
    mean, square = np.zeros_like(p), np.zeros_like(p)
    sigmoid = lambda v: 1 / (1 + np.exp(-np.clip(v, -30, 30)))
    for step in range(1, steps + 1):
        gaps = np.exp(p[n_features + 1 :])
        t = p[n_features] + np.concatenate([[0], np.cumsum(gaps)])
        above = sigmoid((x @ p[:n_features].astype(np.float32))[:, None] - t)
        reached = np.where(grade > 0, above[np.arange(len(x)), np.maximum(grade, 1) - 1], 1.0)
        passed = np.where(grade < top, above[np.arange(len(x)), np.minimum(grade, top - 1)], 0.0)
        inside = np.maximum(reached - passed, 1e-12)
        by_row = (reached + passed - 1) / len(x)
        by_t = np.bincount(np.maximum(grade, 1) - 1, np.where(grade > 0, reached * (1 - reached) / inside, 0), top)
        by_t -= np.bincount(np.minimum(grade, top - 1), np.where(grade < top, passed * (1 - passed) / inside, 0), top)
        later = np.cumsum(by_t[::-1])[::-1] / len(x)  # a distance moves all thresholds after it
        slope = np.concatenate([by_row.astype(np.float32) @ x + penalty * p[:n_features], later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        p -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return p[:n_features], p[n_features] + np.concatenate([[0], np.cumsum(np.exp(p[n_features + 1 :]))])


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, features) of up to TRAINING_ROWS documents with a label and a text."""
    chosen = (
        labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_ROWS)
    )
    rows = docs.select("doc_id", "text").where("text IS NOT NULL").join(broadcast_if_small(chosen, 16), "doc_id")

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"toxic": frame["toxic"] == 1, "features": [features(text) for text in frame["text"]]})

    return small_batches(rows).select("toxic", "text").mapInPandas(read, "toxic boolean, features array<long>")


def choose_features(rows: DataFrame) -> dict[int, bool]:
    """The FEATURES that tell toxic rows best from others, and which of them are typical of toxic rows."""
    n = rows.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    if not n.toxic or not n.clean:
        return {}
    counts = rows.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    share = (F.col("toxic") + F.col("clean")) / (n.toxic + n.clean)
    spread = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) * (1 / n.toxic + 1 / n.clean))
    z = (F.col("toxic") / n.toxic - F.col("clean") / n.clean) / spread
    best = counts.where("toxic + clean >= 3").select("feature", z.alias("z")).orderBy(F.abs("z").desc(), "feature").limit(FEATURES)
    return {row.feature: row.z > 5 for row in best.collect()}


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[int, float], list[float]]:
    """The weights of the chosen features and the thresholds; none without both kinds of label.

    Counts are made in Spark. The fit itself sees at most TRAINING_ROWS rows of the few chosen features.
    """
    rows = cut_lineage(training_rows(docs, labels))
    typical = choose_features(rows)
    if not typical:
        return {}, []
    column = {feature: k for k, feature in enumerate(typical)}

    def fit(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [
            (toxic, [column[f] for f in column.keys() & found.tolist()])
            for frame in frames for toxic, found in zip(frame["toxic"], frame["features"])
        ]
        x = np.zeros((len(held), len(column)), np.float32)
        for row, (_, columns) in zip(x, held):
            row[columns] = 1
        toxic = np.array([t for t, _ in held])
        n_typical = x[:, list(typical.values())].sum(axis=1)
        grade = np.where(toxic, 1 + (n_typical > np.median(n_typical[toxic])), 0)
        weights, thresholds = fit_thresholds(x, grade)
        yield pd.DataFrame({"weights": [weights], "thresholds": [thresholds]})

    model = rows.coalesce(1).mapInPandas(fit, "weights array<double>, thresholds array<double>").first()
    return dict(zip(column, model.weights)), model.thresholds


def severity(text: F.Column, weights: dict[int, float], thresholds: list[float]) -> F.Column:
    """The expected grade of a text: the sum of its chances to pass each threshold. A null or empty text has 0."""

    def expected(value: str | None) -> float:
        if not value or not weights:
            return 0.0
        score = sum(weights[f] for f in weights.keys() & features(value).tolist())
        return float((1 / (1 + np.exp(np.clip(np.array(thresholds) - score, -30, 30)))).sum())

    return F.pandas_udf(lambda texts: texts.map(expected).astype(float), DoubleType())(text)


def grade_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``severity``, in place of any column of that name. All rows stay, repeated ones too."""
    return small_batches(docs).withColumn("severity", severity(F.col("text"), *train(docs, labels)))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    graded = grade_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return graded.select("doc_id", "severity").withColumn("toxic", F.col("severity") >= REJECTED_FROM)
