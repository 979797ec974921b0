"""Helpers shared by the text operators: written tables, word splitting, bounded caches."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

# Space and the five ASCII controls tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = " \t\n\x0b\f\r"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as Parquet in the shared work folder and read back.

    Later stages restart from the files when an executor is lost, and a join on the result
    shuffles both sides itself, so adaptive execution can split a hot key.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str | Column) -> Column:
    """A text column as UTF-8 bytes, null as empty.

    On bytes, Python's ``lower`` changes A-Z only and ``split`` breaks at ``WORD_BREAKS`` only.
    """
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def bucket_of(id_column: str, buckets: int) -> Column:
    """A repeatable fold number: CRC-32 of the id written as text, modulo ``buckets``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets


class BoundedCache(dict):
    """A dict that computes missing entries and starts afresh at ``limit`` entries.

    It only saves repeated work: results never depend on what is cached.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value
