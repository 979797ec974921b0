"""Managed tables in the session catalogue: create if absent, load sorted by key, list, empty, drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _qualified(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def load_sorted(spark: SparkSession, database: str, name: str, df: DataFrame, key: str | None = None) -> str:
    """Create ``database.name`` if absent and replace its rows with ``df``, stored sorted by ``key``.

    Range partitioning on the key keeps each file's key span narrow, so later filters on the
    key skip whole files and row groups. Returns the qualified table name.
    """
    key = key or df.columns[0]
    table = _qualified(database, name)
    ensure_database(spark, database)
    if not spark.catalog.tableExists(f"{database}.{name}"):
        df.limit(0).write.format("parquet").saveAsTable(f"{database}.{name}")
    ordered = df.repartitionByRange(F.col(key)).sortWithinPartitions(key)
    ordered.write.insertInto(table, overwrite=True)
    return table


def list_tables(spark: SparkSession, database: str) -> list[str]:
    return sorted(t.name for t in spark.catalog.listTables(database))


def truncate_table(spark: SparkSession, database: str, name: str) -> None:
    spark.sql(f"TRUNCATE TABLE {_qualified(database, name)}")


def drop_table(spark: SparkSession, database: str, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {_qualified(database, name)}")


def row_counts(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """table_name and row_count of each listed managed table."""
    parts = [spark.table(_qualified(database, n)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
