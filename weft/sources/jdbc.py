"""SQL databases over JDBC: partitioned reads of a query and typed appends to a table.

A read names a numeric or date partition column: its bounds come from one small aggregate
query, and the rows are then read by ``num_partitions`` tasks, each over its own range, instead
of one connection pulling the whole result. An append creates the table with the given column
types when it is absent (Spark issues the CREATE TABLE), then inserts the rows from every task
in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
             partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """The result of ``query`` (a table name or a SELECT) as a DataFrame."""
    props = dict(properties or {})
    source = query if not query.lstrip().lower().startswith("select") else f"({query}) q"
    if partition_column is None:
        return spark.read.jdbc(url, source, properties=props)
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {source}) b",
        properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, source, properties=props)
    return spark.read.jdbc(url, source, column=partition_column, lowerBound=bounds["lo"],
                           upperBound=bounds["hi"], numPartitions=num_partitions, properties=props)


def append_table(df: DataFrame, url: str, table: str, column_types: dict[str, str] | None = None,
                 properties: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Append ``df`` to ``table``, creating it with ``column_types`` (column -> SQL type) if absent."""
    writer = df.write.mode("append").option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items()))
    writer.jdbc(url, table, properties=dict(properties or {}))
