"""Integrity checks and profiles that run as one distributed pass per table.

Violations are returned as rows (a quarantine list) rather than raised, so a job can route bad
rows aside and keep loading the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reference:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def orphan_references(tables: dict[str, DataFrame], references: Sequence[Reference]) -> DataFrame:
    """One row per child row and reference whose non-null value matches no parent key.

    ``child_key`` is the child row's first column. Repeated child rows give repeated rows.
    """
    parts = []
    for ref in references:
        child = tables[ref.child_table]
        key = child.columns[0]
        parent_keys = (tables[ref.parent_table].select(F.col(ref.parent_column).alias("_v"))
                       .where(F.col("_v").isNotNull()).distinct())
        values = child.select(F.col(key).cast("long").alias("child_key"), F.col(ref.child_column).alias("_v"))
        orphans = values.where(F.col("_v").isNotNull()).join(parent_keys, "_v", "left_anti")
        parts.append(orphans.select(F.lit(ref.child_table).alias("child_table"),
                                    F.lit(ref.child_column).alias("child_column"),
                                    "child_key", F.col("_v").cast("long").alias("missing_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class Rule:
    """A row-level rule: ``check`` is true when the row violates it."""
    name: str
    column: str
    check: Column


def not_null(column: str) -> Rule:
    return Rule("not_null", column, F.col(column).isNull())


def allowed(column: str, values: Sequence[str], null_ok: bool = True) -> Rule:
    bad = ~F.col(column).isin(list(values))
    if not null_ok:
        bad = bad | F.col(column).isNull()
    return Rule("allowed_values", column, F.coalesce(bad, F.lit(False)))


def in_range(column: str, low: int, high: int) -> Rule:
    return Rule("range", column, F.coalesce((F.col(column) < low) | (F.col(column) > high), F.lit(False)))


def violating_rows(df: DataFrame, rules: Sequence[Rule], unique_key: str | None) -> DataFrame:
    """The full rows that break ``rules`` (one scan) plus, for ``unique_key``, every row of a repeated
    key, each with the ``rule`` and ``column_name`` it breaks.

    A key repeated n times gives n ``unique`` rows. Repeated keys are found by an aggregate and
    matched back with a semi join, so one very frequent key does not land in a single window.
    """
    hits = F.filter(F.array(*[F.when(r.check, F.struct(F.lit(r.name).alias("rule"), F.lit(r.column).alias("column_name")))
                              for r in rules]), lambda x: x.isNotNull())
    out = df.select("*", F.explode(hits).alias("_v")).select(*df.columns, "_v.rule", "_v.column_name")
    if unique_key:
        repeated = df.where(F.col(unique_key).isNotNull()).groupBy(unique_key).count().where("count > 1").select(unique_key)
        again = df.join(repeated, unique_key, "left_semi").select(*df.columns)
        out = out.unionByName(again.withColumns({"rule": F.lit("unique"), "column_name": F.lit(unique_key)}))
    return out


def constraint_violations(table_name: str, violating: DataFrame, key: str) -> DataFrame:
    """The report lines for ``violating_rows``: table, rule, column and row key."""
    return violating.select(F.lit(table_name).alias("table_name"), "rule", "column_name", F.col(key).cast("long").alias("row_key"))


def profile(table_name: str, df: DataFrame) -> DataFrame:
    """Row count, Spark SQL type and non-null count per column, and duplicate rows of the table.

    One shuffle: rows are grouped by their full value (map-side combined, so copies collapse
    early) and every figure is read off that grouping.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    aggs = [F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    aggs += [F.sum(F.when(F.col(c).isNotNull(), F.col("_n")).otherwise(F.lit(0))).alias(f"_nn{i}")
             for i, c in enumerate(cols)]
    stats = grouped.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("type"),
                                 F.col(f"_nn{i}").alias("non_null"), F.lit(i).alias("_pos"))
                        for i, c in enumerate(cols)])
    return (stats.select(F.coalesce("_rows", F.lit(0)).alias("_rows"), "_distinct", F.explode(entries).alias("_e"))
            .select(F.lit(table_name).alias("table_name"), "_e.column_name", "_e.type",
                    F.col("_rows").cast("long").alias("row_count"),
                    F.coalesce("_e.non_null", F.lit(0)).cast("long").alias("non_null"),
                    (F.col("_rows") - F.col("_distinct")).cast("long").alias("duplicate_rows")))
