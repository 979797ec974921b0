"""Document quality as a Bradley-Terry ranking.

Good and bad labelled documents are paired, and a linear score is learned so that the better
document of each pair tends to score higher: a logistic loss on the difference of their features.
The cut between keep and reject is a quantile of the scores, the one at the share of bad labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import uniform
from ..sources.tables import read_table
from .frames import bucket_of, text_bytes, written

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
MARKS = b"!\"#$%&*+/<=>@[\\]^_`{|}~"
FEATURES = ["length", "word_length", "variety", "echo", "capitals", "digits", "marks", "repeated_lines"]
KEEP_AT = 0.3


def features(text: bytes) -> list[float]:
    """Length, mean word length, vocabulary growth, words that repeat their neighbour, and shares of
    capitals, digits, unusual marks and repeated lines, for a UTF-8 text."""
    words = text.lower().split()
    count, size = len(words), max(len(text), 1)
    lines = [line for line in text.split(b"\n") if line]
    share = lambda letters: (len(text) - len(text.translate(None, letters))) / size
    return [log1p(count), len(text) / max(count, 1) / 10, log(len(set(words)) + 2) / log(count + 2),
            sum(map(eq, words, words[1:])) / max(count, 1), share(UPPER), share(DIGITS), share(MARKS),
            1 - len(set(lines)) / max(len(lines), 1)]


def describe(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, features)`` per row, from the whole text; a null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["id", "features"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), text_bytes(text_column).alias("text"))
            .mapInArrow(scan, f"id {id_type}, features array<double>").withColumnRenamed("id", id_column))


@dataclass
class Ranking:
    """``weights`` for the centred and scaled features and their squares; ``cut`` is the score to keep from."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def expand(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.centre) / self.scale, -8, 8)
        return np.hstack([z, z * z])

    def rank(self, column: str | Column) -> Column:
        """The learned score of a column of features, on its own scale."""
        values = F.col(column) if isinstance(column, str) else column
        total, half = F.lit(0.0), len(self.centre)
        for i in range(half):
            z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (values[i] - float(self.centre[i])) / float(self.scale[i])))
            total += z * float(self.weights[i]) + z * z * float(self.weights[half + i])
        return total

    def score(self, column: str | Column) -> Column:
        """The learned score moved so that ``cut`` gives ``KEEP_AT`` on a scale from 0 to 1."""
        return 1 / (1 + F.exp(self.cut - log(KEEP_AT / (1 - KEEP_AT)) - self.rank(column)))


def rank_pairs(good: np.ndarray, bad: np.ndarray, pairs: int = 20_000, steps: int = 300, penalty: float = 0.003) -> Ranking:
    """Learn a ranking from seeded random (good, bad) pairs of feature rows.

    With no good or no bad rows nothing can be ranked: every document then scores ``KEEP_AT`` or more.
    """
    rows = np.vstack([good, bad]) if len(good) + len(bad) else np.zeros((1, len(FEATURES)))
    ranking = Ranking(rows.mean(axis=0), rows.std(axis=0) + 1e-6, np.zeros(2 * rows.shape[1]), 0.0)
    if not len(good) or not len(bad):
        return ranking
    draw = np.random.default_rng(1)
    better, worse = ranking.expand(good), ranking.expand(bad)
    difference = better[draw.integers(len(good), size=pairs)] - worse[draw.integers(len(bad), size=pairs)]
    speed = np.zeros_like(ranking.weights)
    for _ in range(steps):
        surprise = 1 / (1 + np.exp(np.clip(difference @ ranking.weights, -50, 50)))
        speed = 0.9 * speed + 0.1 * (difference.T @ surprise / pairs - penalty * ranking.weights)
        ranking.weights += 0.5 * speed
    scores = np.sort(np.r_[better @ ranking.weights, worse @ ranking.weights])
    ranking.cut = float((scores[len(bad) - 1] + scores[len(bad)]) / 2)
    return ranking


def learn(described: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
          rows: int = 8_000) -> Ranking:
    """Learn from about ``rows`` labelled documents, drawn by a hash of the id; null labels are not used.

    The cut is the score quantile, over all labelled documents, at the share of bad ones.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).alias("label"))
    share = rows / max(marked.count(), 1)
    table = (described.join(marked.where(uniform("quality", id_column) < share), id_column)
             .select("features", "label").toPandas())
    x = np.array(table["features"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)  # the rows arrive in any order
    x, good = x[order], table["label"].to_numpy()[order] == 1
    ranking = rank_pairs(x[good], x[~good])
    scored = described.join(marked, id_column).select("label", ranking.rank("features").alias("rank"))
    bad = scored.agg(F.avg(1 - F.col("label"))).first()[0]
    if bad is not None:
        ranking.cut = scored.agg(F.percentile_approx("rank", bad, 100_000)).first()[0]
    return ranking


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    described = written(describe(read_table(spark, root, "documents")), "quality-features")
    held_out = bucket_of("doc_id", 5) == 0
    ranking = learn(described, read_table(spark, root, "labels").where(~held_out))
    scored = described.select("doc_id", held_out.alias("held_out"), ranking.score("features").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int"))
