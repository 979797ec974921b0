"""Stored tables that take batches without being rewritten.

A table is kept in ranges of its integer key. Merging a batch reads and rewrites only the ranges that the
batch touches; new orders, tickets or documents have new ids, so the ranges of old ones rest. A merge adds
folders and then records them in one small file, in a single step: readers see the table from before or from after,
and a merge that fails halfway changes nothing and can be run again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

COMMITS = "merge long, folder string, range long, filled boolean, span long"


@dataclass(frozen=True)
class KeyedTable:
    """The table under ``path``, keyed by the integer column ``key``.

    A new table gets ``span`` key values to a range; a stored one keeps the span that it was made with.
    Merge one batch at a time. Replaced folders stay on disk, so running queries can finish; ``copy_to`` writes the
    present rows to a new place without them.
    """

    spark: SparkSession
    path: str
    key: str
    span: int = 1_000_000

    def _range(self) -> Column:
        first = self._commits().first()
        span = F.lit(first["span"] if first else self.span).cast("decimal(20,0)")
        return F.coalesce(F.floor(F.col(self.key) / span), F.lit(-1)).cast("long")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMITS)

    def ranges(self) -> dict[int, str]:
        """The folder that holds each range's rows at present; ranges without rows are left out."""
        newest = self._commits().groupBy("range").agg(F.max_by(F.struct("folder", "filled"), "merge").alias("last"))
        return {r["range"]: r["folder"] for r in newest.select("range", "last.*").where("filled").collect()}

    def _read(self, ranges: dict[int, str]) -> DataFrame | None:
        if not ranges:
            return None
        folders = [f"{self.path}/rows/{folder}/range={number}" for number, folder in sorted(ranges.items())]
        return self.spark.read.parquet(*folders)

    def rows(self) -> DataFrame | None:
        """The table's rows, or None while it has none."""
        return self._read(self.ranges())

    def rows_near(self, batch: DataFrame) -> DataFrame | None:
        """The stored rows of the ranges that hold keys of ``batch``, or None while the table has no rows."""
        present = self.ranges()
        if not present:
            return None
        touched = [r[0] for r in batch.select(self._range().alias("range")).distinct().collect()]
        rows = self._read({n: present[n] for n in touched if n in present})
        return self._read(dict(list(present.items())[:1])).where("false") if rows is None else rows

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        """Merge ``batch`` and return the table's rows.

        ``combine(stored, batch)`` gives the next rows of the touched ranges from their stored rows (None while the table
        has no rows) and the batch. It must treat every key by itself. Ranges whose rows come out equal are not written, so
        merging the same batch twice changes no file.
        """
        stored, in_range = self.rows_near(batch), self._range()
        merged = combine(stored, batch).withColumn("range", in_range)
        changed = None  # without stored rows every range is new
        if stored is not None:
            merged = cut_lineage(merged)
            changed = self._differences(stored.withColumn("range", in_range), merged)
            merged = merged.where(F.col("range").isin([n for n, _ in changed]))
        folder = uuid4().hex
        if changed != []:
            (merged.hint("rebalance", "range").sortWithinPartitions("range", self.key)
             .write.partitionBy("range").parquet(f"{self.path}/rows/{folder}"))
            if changed is None:
                written = self.spark.read.schema(merged.schema).parquet(f"{self.path}/rows/{folder}")
                changed = [(r[0], True) for r in written.select("range").distinct().collect()]
            if changed:
                self._commit(folder, changed)
        rows = self.rows()
        return self.spark.createDataFrame([], merged.drop("range").schema) if rows is None else rows

    def _differences(self, before: DataFrame, after: DataFrame) -> list[tuple[int, bool]]:
        """``(range, has rows)`` of every range whose rows differ, order aside, by count and two sums of row hashes."""
        columns = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in sorted(after.columns)]

        def digest(df: DataFrame, name: str) -> DataFrame:
            sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
            return df.groupBy("range").agg(F.struct(F.count(F.lit(1)), *sums).alias(name))

        both = digest(before, "old").join(digest(after, "new"), "range", "full")
        return [(r[0], r[1]) for r in both.where(~F.col("old").eqNullSafe(F.col("new")))
                .select("range", F.col("new").isNotNull()).collect()]

    def _commit(self, folder: str, changed: list[tuple[int, bool]]) -> None:
        number, span = self._commits().agg(F.max("merge"), F.max("span")).first()
        entries = [(1 + (number or 0), folder, n, filled, span or self.span) for n, filled in changed]
        self.spark.createDataFrame(entries, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def copy_to(self, path: str) -> KeyedTable:
        """A new table with the present rows alone."""
        copy = KeyedTable(self.spark, path, self.key, self.span)
        rows = self.rows()
        if rows is not None:
            copy.merge(rows, lambda _, batch: batch)
        return copy
