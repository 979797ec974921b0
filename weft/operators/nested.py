"""Nested documents to flat tables: flatten structs, explode arrays, convert units, conform types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, StructType


def _flat_columns(schema: StructType, prefix: str = "", path: str = "") -> list[Column]:
    cols = []
    for field in schema.fields:
        name = f"{prefix}{field.name}"
        ref = f"{path}`{field.name}`"
        if isinstance(field.dataType, StructType):
            cols.extend(_flat_columns(field.dataType, f"{name}_", f"{ref}."))
        else:
            cols.append(F.col(ref).alias(name))
    return cols


def flatten_structs(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Nested struct fields become ``parent_field`` columns, in schema order.

    Arrays stay as they are; a null struct gives nulls in all its fields. One select, so the
    scan reads only the leaves that are used downstream.
    """
    kept = StructType([f for f in df.schema.fields if f.name not in exclude])
    return df.select(*_flat_columns(kept))


def explode_records(df: DataFrame, array_col: str, prefix: str, keep: Sequence[str],
                    position: str | None = None) -> DataFrame:
    """One row per element of ``array_col`` beside the parent's ``keep`` columns.

    An empty or null array gives one row with null position and element fields, so no parent
    is lost. Element struct fields become ``prefix + field``.
    """
    pos = position or f"{prefix}pos"
    elem_type = df.schema[array_col].dataType
    assert isinstance(elem_type, ArrayType)
    exploded = df.select(*[F.col(c) for c in keep], F.posexplode_outer(array_col).alias(pos, "_elem"))
    fields = elem_type.elementType.fields if isinstance(elem_type.elementType, StructType) else []
    return exploded.select(*[F.col(c) for c in keep], F.col(pos).cast("int").alias(pos),
                           *[F.col(f"_elem.`{f.name}`").alias(f"{prefix}{f.name}") for f in fields])


def convert_units(df: DataFrame, columns: Sequence[str], offset: float, suffix: str = "") -> DataFrame:
    """Add ``offset`` to each listed column (e.g. -273.15 for Kelvin to Celsius)."""
    return df.withColumns({f"{c}{suffix}": F.col(c) + F.lit(offset) for c in columns})


@dataclass
class Conformed:
    rows: DataFrame
    rejects: DataFrame


def conform(df: DataFrame, target: Sequence[tuple[str, str]], rounded: Sequence[str] = ()) -> Conformed:
    """Cast ``df`` to the ``(name, type)`` target. Decimals named in ``rounded`` are rounded half-up to
    their scale; others must fit it exactly.

    A non-null value that does not fit its type (overflow, unparsable text, more decimals) sends the row to
    ``rejects`` with the first failing column instead of the output; nothing fails the job.
    """
    casts, checks = [], []
    for name, type_str in target:
        src = F.col(name)
        dt = DecimalType(int(type_str.split("(")[1].split(",")[0]), int(type_str.split(",")[1].rstrip(")"))) \
            if type_str.startswith("decimal") else None
        if dt is not None:
            exact = src.try_cast("decimal(38,12)")
            value = F.round(exact, dt.scale).try_cast(type_str)
            bad = src.isNotNull() & (exact.isNull() | value.isNull())
            if name not in rounded:
                # a double with more than twelve decimals is told by casting back
                number = df.schema[name].dataType.typeName() in ("float", "double", "decimal")
                bad = bad | ((value.cast(df.schema[name].dataType) != src) if number else (value != exact))
        else:
            value = src.try_cast(type_str)
            bad = src.isNotNull() & value.isNull()
        casts.append(value.alias(name))
        checks.append(F.when(bad, F.lit(name)))
    tagged = df.withColumn("_reject", F.coalesce(*checks, F.lit(None).cast("string")))
    good = tagged.where(F.col("_reject").isNull()).select(*casts)
    bad_rows = tagged.where(F.col("_reject").isNotNull()).withColumnRenamed("_reject", "reject_column")
    return Conformed(good, bad_rows)
