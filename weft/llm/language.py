"""Language identification with error-correcting output codes.

Every language has a codeword of plus and minus ones. One binary classifier per codeword position
reads the text's hashed letter n-grams and votes for plus or minus with a margin. The language
whose codeword loses least against all margins wins, so single wrong votes are corrected; when
another language loses almost as little, the text is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import uniform
from ..sources.tables import read_table
from .frames import bucket_of

UNDETERMINED = "und"
BUCKETS = 1 << 13
BYTES_AT_ONCE = 1 << 20
has_letter = regex.compile(r"\p{L}").search
# Everything in ASCII that is not a letter reads as a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def profile(text: str) -> np.ndarray:
    """Unit vector of the square roots of the counts of hashed 2- and 3-byte runs of the lower-cased text."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ", np.uint8)
    counts = np.zeros(BUCKETS)
    for start in range(0, len(data) - 1, BYTES_AT_ONCE):
        part = data[start:start + BYTES_AT_ONCE + 2].astype(np.uint32)
        pairs = part[:-1] << 8 | part[1:]
        triples = (pairs[:-1] << 8 | part[2:]) + (1 << 24)
        for grams in (pairs[:BYTES_AT_ONCE], triples[:BYTES_AT_ONCE]):
            counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(19), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


def codewords(classes: int, seed: int = 0) -> np.ndarray:
    """One row of plus and minus ones per class.

    Up to seven classes every possible two-way split is one position; beyond that, the best
    spread of 50 seeded random codes with about ten positions per doubling of the classes.
    """
    if classes <= 7:
        return np.array([(1, *rest) for rest in product((1, -1), repeat=classes - 1) if -1 in rest]).T.reshape(classes, -1)
    draw, length = np.random.default_rng(seed), int(10 * np.ceil(np.log2(classes)))
    codes = [draw.choice((-1, 1), (classes, length)) for _ in range(50)]
    return min(codes, key=lambda c: (c @ c.T - length * np.eye(classes)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def losses(self, text: str) -> np.ndarray:
        """What each language's codeword loses against the classifiers' margins."""
        margins = np.append(profile(text), np.float32(1)) @ self.weights
        return np.logaddexp(0, -self.codes * margins).sum(axis=1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, ambiguous)``; ``und`` with score 0 for a text without letters."""
        if not text or not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0, False
        losses = self.losses(text)
        shares = np.exp(losses.min() - losses)
        shares /= shares.sum()
        best = int(np.argmax(shares))
        second = float(np.max(np.delete(shares, best), initial=0.0))
        return self.languages[best], float(shares[best]), second > shares[best] / 2


def _fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 150, penalty: float = 1e-5) -> np.ndarray:
    """Logistic regressions, one per column of ``y`` (plus and minus ones), by Adam on all rows."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = x.T @ (-y / (1 + np.exp(np.clip(y * (x @ weights), -50, 50)))).astype(np.float32) / len(x) + penalty * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        weights -= 0.3 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    return weights


def fit(labelled: DataFrame, rows_per_language: int = 400, rows: int = 4_000, text_column: str = "text", language_column: str = "lang",
        id_column: str = "doc_id") -> LanguageModel:
    """Learn from about ``rows_per_language`` rows of each language, drawn by a hash of the id.

    With many languages each gives fewer, so that about ``rows`` are drawn at most. Rows with a null text, language or id are not used. Only n-gram profiles of fixed size reach the driver.
    """
    usable = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull() & F.col(id_column).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(language_column).count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS + 1, 0)))
    wanted = min(rows_per_language, rows / len(languages))
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, wanted / counts[k])])[F.col(language_column)]

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [profile(t.as_py()).astype(np.float16).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "profile"])

    chosen = usable.where(uniform("languages", id_column) < share)
    table = chosen.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).mapInArrow(
        profiles, "lang string, profile binary").toArrow().sort_by([("lang", "ascending"), ("profile", "ascending")])
    codes = codewords(len(languages))
    x = np.frombuffer(b"".join(table.column("profile").to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    rows = np.searchsorted(languages, table.column("lang").to_pylist())
    return LanguageModel(languages, codes, _fit_bits(x, codes[rows]))


def identify(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score, ambiguous)`` per row, read from the whole text alone.

    A text that is null or has no letter gives ``und``. Repeated rows stay repeated; null ids
    pass through; ties go to the language first in the alphabet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            languages, scores, flags = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(flags, pa.bool_())], ["id", "lang_pred", "score", "ambiguous"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(scan, f"id {id_type}, lang_pred string, score double, ambiguous boolean")
            .withColumnRenamed("id", id_column))


def _held_out() -> Column:
    return bucket_of("doc_id", 4) == 2


def identify_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = fit(docs.where(~_held_out()))
    return identify(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def identified_stage(spark: SparkSession, docs: DataFrame, root: str, doubt: float = 0.001) -> DataFrame:
    """The documents whose text is in one of the languages that ``lang`` names.

    Texts without letters go, and so do those that fit every codeword worse than all but the share ``doubt`` of the
    documents with a ``lang``. Where nothing can be learned, for want of a ``lang``, every text with letters stays;
    with a single language there is nothing to tell apart, and they stay as well.
    """
    model = fit(docs.where(~_held_out()))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def least_loss(texts: pd.Series) -> pd.Series:
        several = len(shared.value.languages) > 1
        return texts.map(lambda t: (float(shared.value.losses(t).min()) if several else 0.0) if t and has_letter(t) else None).astype(float)

    loss = least_loss("text")
    limit = None
    if len(model.languages) > 1:
        limit = docs.where("lang is not null").agg(F.percentile_approx(loss, 1 - doubt, 100_000)).first()[0]
    return docs.where(loss.isNotNull() if limit is None else loss <= limit)
