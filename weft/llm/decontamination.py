"""Benchmark decontamination by latent semantic retrieval.

Benchmark passages become TF-IDF vectors, and a randomised singular value decomposition, computed
over the distributed passages, gives a small latent space in which passages that share vocabulary
lie close. Every document is cut into overlapping windows, each window is placed in that space, and
windows close to a benchmark passage by cosine are candidates. A candidate counts as a leak when
its longest common subsequence with the passage covers nearly all of it, or covers most of it and
the passage's answer is there too, which catches paraphrases.

A large benchmark is handled in blocks of passages, so what each task holds is bounded.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import written

PASSAGES_AT_ONCE = 2_000
DIMENSIONS = 64
WORDS_AT_ONCE, TEXTS_AT_ONCE = 1 << 15, 64
# ASCII letters and digits, and all bytes of other scripts, belong to words; the rest reads as a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
ANSWER = re.compile(r"(?is).*\banswer\s*[:=]\s*(.+)")


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without punctuation, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(WORD_BYTES).split()


def answer_of(text: str) -> set[bytes]:
    """The words of what follows "answer:", or of the passage's last sentence of three or more words."""
    if marked := ANSWER.fullmatch(text):
        return set(words_of(marked[1]))
    sentences = [words for s in re.split(r"[.!?\n]+", text) if len(words := words_of(s)) >= 3]
    return set(sentences[-1] if sentences else words_of(text))


def common_length(a: Sequence[bytes], b: Sequence[bytes]) -> int:
    """Length of the longest common subsequence, with one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for word in b:
        if here := row & places.get(word, 0):
            row = (row + here | row - here) & full
    return len(a) - row.bit_count()


@dataclass
class LatentIndex:
    """Benchmark passages in the latent space; ``basis`` has a row per term, weighted by its rarity."""

    ids: list
    passages: list[list[bytes]]
    answers: list[set[bytes]]
    terms: dict[bytes, int]
    basis: np.ndarray
    latent: np.ndarray
    norms: np.ndarray
    spans: np.ndarray

    def __post_init__(self):
        self.groups = [(int(span), np.flatnonzero(self.spans == span)) for span in np.unique(self.spans)]

    def search(self, texts: Sequence[list[bytes]], cosine: float, copied: float,
               paraphrased: float) -> list[tuple[int, object, float, float]]:
        """``(number of the text, passage id, cosine, covered share)`` for every passage that a text leaks.

        The texts are laid end to end with gaps longer than any window, and searched in blocks.
        """
        gap = [b""] * (3 * int(self.spans.max()) // 2)
        words = list(chain.from_iterable(chain(text, gap) for text in texts))
        ends = np.cumsum([len(text) + len(gap) for text in texts]) - len(gap)
        places = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int32, len(words))
        at = np.flatnonzero(places >= 0)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for low in range(0, len(words), WORDS_AT_ONCE):
            high = min(low + WORDS_AT_ONCE, len(words))
            inside = at[np.searchsorted(at, low):np.searchsorted(at, high + int(self.spans.max()))]
            sums = np.zeros((len(inside) + 1, self.basis.shape[1]), np.float32)
            np.cumsum(self.basis[places[inside]], axis=0, out=sums[1:])
            for span, group in self.groups:
                starts = np.arange(low, high, span // 4)
                windows = sums[np.searchsorted(inside, starts + span)] - sums[np.searchsorted(inside, starts)]
                lengths = np.sqrt(np.einsum("ij,ij->i", windows, windows))
                # a window that holds a passage reaches at least half as far in its direction
                full = np.flatnonzero(lengths > self.norms[group].min() / 2)
                reach = windows[full] @ self.latent[group].T
                near = (reach >= cosine * lengths[full, None]) & (reach >= self.norms[group] / 2)
                for w, p in zip(*np.nonzero(near)):
                    passage, start = int(group[p]), int(starts[full[w]])
                    leak = int(np.searchsorted(ends, start, "right")), passage
                    if best.get(leak, (0, 0))[1] == 1:
                        continue
                    around = words[max(0, start - span // 2):start + 3 * span // 2]
                    share = common_length(self.passages[passage], around) / len(self.passages[passage])
                    if share >= copied or share >= paraphrased and self._answered(passage, around):
                        found = float(reach[w, p] / lengths[full[w]]), share
                        best[leak] = max(best.get(leak, (0, 0)), found, key=lambda x: x[::-1])
        return [(text, self.ids[p], *found) for (text, p), found in sorted(best.items())]

    def _answered(self, passage: int, around: list[bytes]) -> bool:
        answer = self.answers[passage]
        return 3 * len(answer & set(around)) >= 2 * len(answer)


def document_frequencies(docs: DataFrame, terms: frozenset[bytes], text_column: str = "text") -> tuple[dict[bytes, int], int]:
    """In how many texts each of ``terms`` occurs, and how many texts there are."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(shared.value.intersection(words_of(text.as_py())))
                found[b" "] += 1  # no word is a space: this entry counts the texts
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    rows = docs.select(text_column).mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(rows.column("term").to_pylist(), rows.column("n").to_pylist()))
    return counts, counts.pop(b" ", 0)


def latent_basis(passages: DataFrame, terms: dict[bytes, int], weights: np.ndarray, dimensions: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors of the passages' TF-IDF matrix, one row per term.

    A random start is multiplied by the matrix and its transpose where the passages lie; only sums
    of fixed size, one per task, reach the driver, which makes their columns orthogonal.
    """
    context, tasks = passages.sparkSession.sparkContext, 8
    basis = np.random.default_rng(7).standard_normal((len(terms), min(dimensions, len(terms))))
    rows = passages.select("text").repartition(tasks)
    for _ in range(rounds + 1):
        shared = context.broadcast((terms, weights, np.linalg.qr(basis)[0]))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            terms, weights, basis = shared.value
            total = np.zeros_like(basis)
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    counts = Counter(terms[w] for w in words_of(text))
                    at = np.array(list(counts), int)
                    values = weights[at] * np.array(list(counts.values()))
                    values /= max(np.linalg.norm(values), 1e-9)
                    total[at] += np.outer(values, values @ basis[at])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        parts = rows.mapInArrow(multiply, "total binary").collect()
        basis = sum((np.frombuffer(p["total"]).reshape(basis.shape) for p in parts), np.zeros_like(basis))
    return np.linalg.qr(basis)[0]


def build_index(passages: DataFrame, docs: DataFrame, dimensions: int = DIMENSIONS, text_column: str = "text") -> LatentIndex | None:
    """Index one block of ``(id, text)`` passages; rarity is counted over all of ``docs``."""
    rows = [(r["id"], r["text"]) for r in passages.orderBy("id", "text").collect() if words_of(r["text"])]
    if not rows:
        return None
    listed = [words_of(text) for _, text in rows]
    terms = {term: i for i, term in enumerate(sorted({w for words in listed for w in words}))}
    frequency, total = document_frequencies(docs, frozenset(terms), text_column)
    weights = np.array([np.log((total + 1) / (frequency.get(t, 0) + 1)) + 0.05 for t in terms])
    basis = (latent_basis(passages, terms, weights, dimensions) * weights[:, None]).astype(np.float32)
    latent = np.array([basis[[terms[w] for w in words]].sum(axis=0) for words in listed])
    norms = np.linalg.norm(latent, axis=1)
    return LatentIndex([i for i, _ in rows], listed, [answer_of(text) for _, text in rows], terms, basis,
                       latent / np.maximum(norms[:, None], 1e-9), norms,
                       np.array([max(8, 1 << (len(words) - 1).bit_length()) for words in listed]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", cosine: float = 0.55, copied: float = 0.8,
               paraphrased: float = 0.6) -> DataFrame:
    """``(id, item, cosine, covered)`` for every benchmark passage that a document contains.

    ``covered`` is the share of the passage's words found in order. Null or wordless texts and
    passages match nothing. Repeated passages each match; repeated documents are each reported.
    An empty benchmark gives an empty result.
    """
    kinds = [docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()]
    schema = f"id {kinds[0]}, item {kinds[1]}, cosine double, covered double"
    passages = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text"))
    blocks = -(-passages.count() // PASSAGES_AT_ONCE)
    if blocks > 1:
        passages = written(passages.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))), "benchmark")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        part = passages.where(F.col("block") == block).drop("block") if blocks > 1 else passages
        index = build_index(part, docs, text_column=text_column)
        if index is not None:
            found = found.unionByName(_search(docs, index, schema, id_column, text_column, (cosine, copied, paraphrased)))
    return found.withColumnsRenamed({"id": id_column, "item": item_column})


def _search(docs: DataFrame, index: LatentIndex, schema: str, id_column: str, text_column: str, limits: tuple) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [words_of(text.as_py()) for text in part.column(1)]
                rows = [(part.column(0)[i].as_py(), *leak) for i, *leak in shared.value.search(texts, *limits)]
                if rows:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["id", "item", "cosine", "covered"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(search, schema)


def find_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages found in documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def decontaminate_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no benchmark passage."""
    leaks = written(find_leaks(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
