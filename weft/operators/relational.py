"""Generic table operators: latest version per key, batch upserts, inserts, patches and deletes.

Each operator returns the next state of a table instead of changing it in place, so a job can
write the result to a new location and a rerun starts from the same input.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_rows


def latest_by_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows equal in key and version must be copies of each other. The aggregate runs map-side
    first, so each key's versions are combined before the shuffle, and columns that the caller does
    not go on to use are neither read nor aggregated.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest = [(F.max(version) if c == version else F.max_by(c, version)).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*newest).select(*df.columns)


def first_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending).

    Rows equal in key and ``order`` must be copies of each other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = [F.min_by(c, F.struct(*order)).alias(c) for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(*first).select(*df.columns)


def upsert_latest(target: DataFrame, changes: DataFrame, key: str, version: str) -> DataFrame:
    """Merge a batch of versioned rows into a table keyed by ``key``.

    A change replaces the stored row only when its version is newer, so applying batches in
    any order, or the same batch twice, gives the same table.
    """
    return latest_by_key(target.unionByName(changes.select(*target.columns)), key, version)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column (nulls count as equal)."""
    return df.dropDuplicates()


def lookup_by_key(df: DataFrame, key: str, keys: DataFrame, keys_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in the one-column frame ``keys``; repeats match once."""
    kc = keys_column or keys.columns[0]
    wanted = keys.select(F.col(kc).alias(key)).where(F.col(key).isNotNull())
    return df.join(wanted, key, "left_semi")


def delete_by_key(df: DataFrame, key: str, keys: DataFrame, keys_column: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``keys``; every version and repeat of a key goes."""
    kc = keys_column or keys.columns[0]
    doomed = keys.select(F.col(kc).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(doomed, key, "left_anti")


def append_rows(table: DataFrame, batch: DataFrame, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Append ``batch`` to ``table``; columns the batch omits take ``defaults`` or null.

    Rows are added, never merged: an existing key in the batch gives a second row.
    """
    defaults = defaults or {}
    cols = []
    for field in table.schema.fields:
        if field.name in batch.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(defaults[field.name].cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return table.unionByName(batch.select(*cols))


def update_by_key(table: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """Set, for rows whose key is in ``patch``, every column the patch carries (null included).

    Patch keys missing from the table are ignored. A key repeated in the patch is an error, raised
    at once: a check inside the result could be optimised away with the columns it guards.
    """
    repeated = patch.groupBy(key).count().where("count > 1").select(key).take(1)
    if repeated:
        raise ValueError(f"repeated patch key {repeated[0][0]}")
    patched = [c for c in patch.columns if c != key and c in table.columns]
    new = patch.select(key, F.lit(True).alias("_hit"), *[F.col(c).alias(f"_new_{c}") for c in patched])
    joined = table.join(new, key, "left")
    return joined.select(*[F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c)
                           if c in patched else F.col(c) for c in table.columns])


def assign_ids(batch: DataFrame, existing_ids: DataFrame, id_column: str, order_by: Sequence[str],
               existing_column: str | None = None) -> DataFrame:
    """Give each batch row a new id: the largest existing id (0 when none) plus its position.

    Positions follow ``order_by`` and are consecutive with no gaps or repeats, computed without
    funnelling the batch through one task.
    """
    ec = existing_column or id_column
    base = existing_ids.agg(F.coalesce(F.max(ec), F.lit(0)).cast("long")).first()[0]
    numbered = number_rows(batch, list(order_by), name="_pos")
    return numbered.withColumn(id_column, F.lit(base) + F.col("_pos")).drop("_pos")


def missing_children(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``parent`` keys (distinct) that have no row in ``child``."""
    have = child.select(F.col(child_key).alias(parent_key)).where(F.col(parent_key).isNotNull())
    return parent.join(have, parent_key, "left_anti")


def in_list(c: Column, values: Iterable) -> Column:
    return c.isin(list(values))
