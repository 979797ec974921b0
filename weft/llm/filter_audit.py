"""How text filters interact: what each one removes, alone, in every order, and as a fair share.

Every document fails some set of filters. For each part of the corpus, the removals of every coalition of
filters are tabulated; the steps of an ordered filter chain are differences between coalitions. A filter's
Shapley value is its weight in the least-squares fit of an additive game to those removals, with the kernel
weights that make the fit exact, solved in fractions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .frames import text_bytes, written

FILTERS = "ABCDE"
COPIES = 1 << 4  # the bit of filter E
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't begin a code point


def failed_filters(text: bytes) -> int:
    """The filters that a text fails by itself, one bit each.

    A: under 100 words; B: under 80 % of the words distinct; C: over 10 % of the code points are A-Z;
    D: it holds a symbol.
    """
    words = text.split()
    points = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1 | (100 * capitals > 10 * points) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def document_failures(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      part_column: str = "lang") -> DataFrame:
    """``(part, failed, good, toxic, documents)``: how many documents of a part and label fail each set of filters.

    Filter E fails a text that a smaller id has too, anywhere in the table. Texts are compared by their SHA-256 digest.
    A null text counts as empty and a null part as the empty string. A row with a null id has no smaller id and
    is none; rows that share id and text don't fail for each other. Of repeated labels any 1 counts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            failed = pa.array([failed_filters(t.as_py()) for t in batch.column(3)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], failed], ["id", "part", "digest", "failed"])

    id_type = docs.schema[id_column].dataType.simpleString()
    text = text_bytes(text_column)
    scanned = written(docs.select(F.col(id_column).alias("id"), F.coalesce(part_column, F.lit("")).alias("part"),
                                  F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
                      .mapInArrow(scan, f"id {id_type}, part string, digest binary, failed int"), "filter-failures")
    # the first of each text is joined by digest and id, so no task receives all copies of one text
    first = scanned.where("id IS NOT NULL").groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    marks = labels.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    copy = F.when(F.col("id").isNotNull() & F.col("first").isNull(), COPIES).otherwise(0)
    return (scanned.join(first, ["digest", "id"], "left").join(marks, "id", "left")
            .groupBy("part", F.col("failed").bitwiseOR(copy).alias("failed"), F.coalesce("good", F.lit(False)).alias("good"),
                     F.coalesce("toxic", F.lit(False)).alias("toxic")).agg(F.count(F.lit(1)).alias("documents")))


def coalition_removals(failures: DataFrame, filters: int) -> DataFrame:
    """Per part, its ``documents`` and three arrays over all coalitions (bit sets) of filters: how many documents,
    good ones and toxic ones the coalition removes."""
    counted = failures.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit((1 << filters) - 1))))
    hit = F.when(F.col("failed").bitwiseAND(F.col("coalition")) != 0, F.col("documents")).otherwise(0)
    removed = counted.groupBy("part", "coalition").agg(
        F.sum("documents").alias("documents"), F.sum(hit).alias("removed"),
        F.sum(F.when(F.col("good"), hit).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), hit).otherwise(0)).alias("toxic"))
    table = F.array_sort(F.collect_list(F.struct("coalition", "removed", "good", "toxic")))
    return (removed.groupBy("part").agg(F.max("documents").alias("documents"), table.alias("t"))
            .select("part", "documents", *[F.col(f"t.{c}").alias(c) for c in ("removed", "good", "toxic")]))


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Exact Shapley values of a game given as one value per coalition (bit set; the empty one is worth 0).

    They solve the kernel-weighted normal equations of an additive fit whose weights must sum to the value of the
    full coalition.
    """
    players = len(removed).bit_length() - 1
    full = len(removed) - 1
    rows = [[Fraction(0)] * (players + 2) for _ in range(players + 1)]
    for coalition in range(1, full):
        size = coalition.bit_count()
        weight = Fraction(players - 1, comb(players, size) * size * (players - size))
        members = [i for i in range(players) if coalition >> i & 1]
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * removed[coalition]
    for i in range(players):  # the last unknown is the multiplier of the constraint
        rows[i][players] = rows[players][i] = Fraction(1)
    rows[players][-1] = Fraction(removed[full])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [rows[i][-1] for i in range(players)]


def audit_filters(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of all ``filters`` and step, from ``document_failures``.

    ``kept`` documents are left after the step and ``removed`` go in it; ``redundant`` fail its filter but had gone
    before; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are the labelled ones among the
    removed. ``shapley`` adds up what the filter removes over all orders. An empty table gives no rows.
    """
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        full = (1 << len(filters)) - 1
        for frame in frames:
            rows = []
            for part, documents, removed, good, toxic in frame.itertuples(index=False):
                totals = [int(v * factorial(len(filters))) for v in shapley_values([int(n) for n in removed])]
                for order in permutations(range(len(filters))):
                    before = 0
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        gone = removed[after] - removed[before]
                        rows.append((part, "".join(filters[k] for k in order), step, documents - removed[after], gone,
                                     removed[1 << i] - gone, removed[full] - removed[full ^ 1 << i],
                                     good[after] - good[before], toxic[after] - toxic[before], totals[i]))
                        before = after
            yield pd.DataFrame(rows, columns=columns)

    return coalition_removals(failures, len(filters)).mapInPandas(
        steps, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns[3:]))


def audit_filters_job(spark: SparkSession, root: str) -> DataFrame:
    """How five text filters interact on ``documents``, per language."""
    return audit_filters(document_failures(read_table(spark, root, "documents"), read_table(spark, root, "labels")))
