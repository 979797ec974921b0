"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one holds the letter runs that ordinary texts share, the other
adds the runs that set toxic texts apart. Every short window of a text is compressed with both. A window
that the toxic dictionary shortens more speaks for toxicity; a logistic model weighs how many windows
pass each saving and turns them into a calibrated score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import uniform
from ..sources.tables import read_table
from .frames import bucket_of, text_bytes, written

RUN = 7
WINDOW = 20
SAVINGS = range(1, 8)
# Bytes that no text holds once its marks read as spaces; both dictionaries end with them.
PRIMER = bytes(range(1, 25))
TOXIC_AT = 0.3
TALLIES_AT_ONCE = 500_000
# Everything in ASCII that is not a letter reads as a space.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _lowered(column: str) -> Column:
    return text_bytes(F.lower(F.col(column)))


def _plain(text: bytes) -> bytes:
    return b" %b " % b" ".join(text.translate(LETTERS_ONLY).split())


def runs(text: bytes) -> set[bytes]:
    """The distinct runs of ``RUN`` bytes of a lower-cased text, digits and marks read as spaces."""
    plain = _plain(text)
    return {plain[i:i + RUN] for i in range(len(plain) - RUN + 1)}


def _compressed_length(dictionary: bytes) -> Callable[[bytes], int]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_GREEDY, min_match=5, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=settings)
    compress = zstandard.ZstdCompressor(dict_data=trained, compression_params=settings).compress
    return lambda window: len(compress(window))


@dataclass
class Dictionaries:
    """``ordinary`` runs are the commonest, ``toxic`` ones set toxic texts apart; the most telling come last."""

    ordinary: bytes
    toxic: bytes

    def measure(self) -> Callable[[bytes], list[float]]:
        """A function from a text to the number and share of its windows that save at least 1, 2, ... bytes.

        Each window follows ``PRIMER``, which both dictionaries hold: the fixed cost of a compressed block is
        then paid on both sides, and a single toxic run already shows.
        """
        ordinary, toxic = (_compressed_length(self.ordinary + more + PRIMER) for more in (b"", self.toxic))

        def features(text: bytes) -> list[float]:
            plain, saved = _plain(text), Counter()
            count = max(len(plain) - RUN, 1)
            for start in range(0, count, WINDOW):
                window = PRIMER + plain[start:start + WINDOW + RUN]
                saved[ordinary(window) - toxic(window)] += 1
            passed = [sum(n for saving, n in saved.items() if saving >= least) for least in SAVINGS]
            windows = saved.total()
            return [*map(log1p, passed), *(10 * n / (windows + 10) for n in passed), log1p(windows)]

        return features


def telling_runs(texts: list[Iterable[int]], margins: np.ndarray, cover: int = 5, least: int = 4) -> list[int]:
    """Choose runs until every text holds ``cover`` of them, the one that adds most texts first.

    ``texts`` lists the candidate runs of each toxic text. ``margins`` is, per run, the share by which its texts
    count: less when ordinary texts hold it too. A run that adds fewer than ``least`` texts is not chosen, so the
    words of one copied text don't crowd out the rest.
    """
    holders = [[] for _ in margins]
    for text, held in enumerate(texts):
        for run in held:
            holders[run].append(text)
    missing = np.full(len(texts), cover)
    gains = np.array([len(h) for h in holders], float)
    chosen = []
    while len(gains):
        best = int(np.argmax(gains * margins))
        if gains[best] * margins[best] < least:
            break
        chosen.append(best)
        gains[best] = 0
        missing[holders[best]] -= 1
        for text in holders[best]:
            if missing[text] == 0:
                for run in texts[text]:
                    gains[run] -= 1
    return chosen


def train_dictionaries(sample: DataFrame, candidates: int = 2_000, shared: int = 4) -> Dictionaries:
    """Train both dictionaries from ``(text, toxic)`` rows: bytes in lower case and a boolean.

    Runs are counted per text on the executors. The driver receives at most ``candidates`` runs and, per toxic
    text, which of them it holds.
    """
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic_texts, ordinary_texts = sizes.get(True, 0), sizes.get(False, 0)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter(), Counter()

        def counted() -> pa.RecordBatch:
            keys = list(set(held[0]) | set(held[1]))
            return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), *(pa.array([c[k] for k in keys], pa.int64())
                                                                             for c in held)], ["run", "ordinary", "toxic"])

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1)):
                held[toxic.as_py()].update(runs(text.as_py()))
                if len(held[0]) + len(held[1]) > TALLIES_AT_ONCE:
                    yield counted()
                    held = Counter(), Counter()
        yield counted()

    counts = written(sample.select("text", "toxic").mapInArrow(tally, "run binary, ordinary long, toxic long").groupBy("run")
                     .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")), "letter-runs")
    common = counts.orderBy(F.desc("ordinary"), "run").select("run").limit(shared).collect()
    ordinary = b"".join(bytes(r["run"]) for r in reversed(common)) 
    if not toxic_texts or not ordinary_texts:
        return Dictionaries(ordinary, b"")
    rate = (F.col("toxic") + F.col("ordinary")) / (toxic_texts + ordinary_texts)
    surprise = (F.col("toxic") - toxic_texts * rate) / F.sqrt(rate * toxic_texts * ordinary_texts / (toxic_texts + ordinary_texts))
    telling = (counts.where(F.col("toxic") >= 4).withColumn("surprise", surprise).where("surprise > 5")
               .orderBy(F.desc("surprise"), "run").limit(candidates).collect())
    names = {bytes(r["run"]): i for i, r in enumerate(telling)}

    def held_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sorted(names[r] for r in runs(text.as_py()) & names.keys()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], ["held"])

    texts = sorted(r["held"] for r in sample.where("toxic").select("text").mapInArrow(held_runs, "held array<int>").collect())
    margins = np.array([1 - 6 * r["ordinary"] / r["toxic"] * toxic_texts / ordinary_texts for r in telling])
    chosen = telling_runs(texts, margins)
    return Dictionaries(ordinary, b"".join(bytes(telling[i]["run"]) for i in reversed(chosen)))


@dataclass
class ToxicityModel:
    dictionaries: Dictionaries
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[bytes], float]:
        features = self.dictionaries.measure()

        def score(text: bytes) -> float:
            scaled = (np.array(features(text)) - self.centre) / self.scale
            return float(1 / (1 + np.exp(-np.clip(np.append(scaled, 1) @ self.weights, -30, 30))))

        return score


def calibrate(features: np.ndarray, toxic: np.ndarray, share: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, ...]:
    """Centre, scale and weights of a logistic model; each row counts as the ``share``-th part of itself was drawn."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.hstack([(features - centre) / scale, np.ones((len(features), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    count = 1 / share * (len(share) / np.sum(1 / share))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (count * chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
        weights += np.linalg.solve(curvature, x.T @ (count * (toxic - chance)) - ridge * weights)
    return centre, scale, weights


def learn(docs: DataFrame, labels: DataFrame, rows: int = 1_000, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> ToxicityModel:
    """Learn from at most about ``rows`` toxic and ``2 * rows`` ordinary labelled documents, drawn by a hash of the id.

    Null labels and ids without a document are not used. With no toxic or no ordinary row nothing can be told
    apart: every text then scores the share of toxic rows, 0 without any rows.
    """
    marked = labels.where(F.col(label_column).isin(0, 1)).select(id_column, (F.col(label_column) == 1).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    shares = {kind: min(1.0, wanted / max(sizes.get(kind, 0), 1)) for kind, wanted in ((True, rows), (False, 2 * rows))}
    # stored first, so that its size is known and the texts are not shuffled for it
    drawn = written(marked.where(uniform("toxicity", id_column) < F.when(F.col("toxic"), shares[True]).otherwise(shares[False])),
                    "toxicity-labels")
    sample = written(docs.select(id_column, _lowered(text_column).alias("text")).join(drawn, id_column)
                     .select("text", "toxic"), "toxicity-sample")
    dictionaries = train_dictionaries(sample)
    table = sample.mapInArrow(_measured(dictionaries), "features array<double>, toxic boolean").toPandas()
    x = np.array(table["features"].tolist(), float).reshape(-1, 2 * len(SAVINGS) + 1)
    toxic = table["toxic"].to_numpy(float)
    order = np.lexsort([toxic, *x.T])  # the rows arrive in any order
    x, toxic = x[order], toxic[order]
    if len(set(toxic)) < 2:
        flat = np.zeros(x.shape[1])
        return ToxicityModel(dictionaries, flat, flat + 1, np.append(flat, 30.0 if len(toxic) and toxic[0] else -30.0))
    return ToxicityModel(dictionaries, *calibrate(x, toxic, np.where(toxic == 1, shares[True], shares[False])))


def _measured(dictionaries: Dictionaries) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = dictionaries.measure()
        for batch in batches:
            rows = [features(text.as_py()) for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "toxic"])

    return scan


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score, predicted)`` per row from the whole text; ``predicted`` is 1 from ``TOXIC_AT`` on.

    A null text counts as empty. Repeated rows stay repeated and null ids pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([score(t.as_py()) for t in batch.column(1)], pa.float64())],
                                             ["id", "score"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), _lowered(text_column).alias("text"))
            .mapInArrow(scan, f"id {id_type}, score double")
            .select(F.col("id").alias(id_column), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted")))


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, held_out = read_table(spark, root, "documents"), bucket_of("doc_id", 4) == 2
    model = learn(docs, read_table(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
