"""File sources and sinks: headered CSV, JSON documents and Parquet, with explicit schemas.

CSV is written RFC 4180 style (quotes doubled, fields with commas, quotes or line breaks
quoted) and read back with ``multiLine`` so such text survives. A null is written as one control
character. Text that starts with that character gets it doubled, so no value can be taken for a null,
and an empty string stays an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_MARK = "\x01"
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true",
               "nullValue": NULL_MARK, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered CSV folder (no index column)."""
    text = _text_columns(df)
    marked = df.withColumns({c: F.when(v.startswith(NULL_MARK), F.concat(F.lit(NULL_MARK), v)).otherwise(v) for c, v in text.items()})
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def _text_columns(df: DataFrame) -> dict[str, Column]:
    return {f.name: F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, StringType)}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a headered CSV folder; with no schema, types are inferred (one extra pass)."""
    reader = spark.read.options(**CSV_OPTIONS)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.withColumns({c: F.when(v.startswith(NULL_MARK), F.substring(v, 2, 2**31 - 1)).otherwise(v)
                           for c, v in _text_columns(df).items()})


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV folder with a known schema and overwrite ``parquet_path`` with it; return the Parquet rows."""
    read_csv(spark, csv_path, schema).write.mode("overwrite").parquet(parquet_path)
    return spark.read.parquet(parquet_path)


def write_json_documents(df: DataFrame, path: str) -> None:
    """Land each row as one JSON document (one per line); timestamps keep microseconds."""
    df.write.mode("overwrite").option("timestampFormat", JSON_TIME).json(path)


def read_json_documents(spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False) -> DataFrame:
    """Read JSON documents with an explicit nested schema; missing fields read as null."""
    return (spark.read.schema(schema).option("timestampFormat", JSON_TIME)
            .option("multiLine", "true" if multi_line else "false").json(path))
