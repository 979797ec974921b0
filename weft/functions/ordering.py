"""Order-dependent numbering that stays distributed when one group holds most of the rows.

A window partitioned by a group key sends each group to one task, so a hot group (one patron
or one city with a third of all rows) becomes one huge task. These helpers instead range-
partition on the full sort key, which splits a hot group over many balanced tasks, number the
rows inside each task, and add per-task offsets. The offset table has one row per task, so
broadcasting it is bounded by the partition count, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .columns import col


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, order_by: Sequence[str | Column], name: str = "row_no",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: consecutive 1-based positions in ``order_by`` order over the whole frame.

    ``order_by`` should be a total order (end it with a key); rows that tie exactly get
    distinct but arbitrary positions.
    """
    order = [col(c) for c in order_by]
    n = _partitions(df, num_partitions)
    part = F.spark_partition_id().cast("long")
    tagged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", part)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part, 33)))
    # Range bounds come from a sample whose rows depend on shuffle fetch order, so two reads of
    # ``tagged`` could split it differently. One reliable checkpoint fixes the split for both
    # the size count and the numbering (and is the restart point if an executor is lost).
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .select(*[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_pos") + 1).alias(name)))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_k_{k}" for k in keys])


def rank_within_groups(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column],
                       rank: str = "group_rank", size: str = "group_size",
                       num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row inside its group and the group's row count.

    Groups may be arbitrarily large: numbering is global (see ``number_rows``) and the rank is
    the distance from the group's first position. Null group keys form their own group.
    """
    numbered = number_rows(df, [*group_by, *order_by], name="_row", num_partitions=num_partitions)
    bounds = numbered.groupBy(*group_by).agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias(size))
    joined = _null_safe_join(numbered, bounds, list(group_by))
    return joined.withColumn(rank, F.col("_row") - F.col("_start") + 1).drop("_row", "_start")


def consecutive_pairs(df: DataFrame, group_by: str, order_by: Sequence[str | Column],
                      carry: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Each row with the previous row of its group: ``prev_<c>`` and ``<c>`` for every carried column.

    Only rows that have a predecessor are returned. The pairing is an equi-join on the global
    position, so it is balanced whatever the group sizes.
    """
    numbered = number_rows(df.select(group_by, *[c for c in _names(order_by) if c != group_by],
                                     *[c for c in carry if c not in _names(order_by) and c != group_by]),
                           [group_by, *order_by], name="_row", num_partitions=num_partitions)
    prev = numbered.select((F.col("_row") + 1).alias("_row"), F.col(group_by).alias("_prev_group"),
                           *[F.col(c).alias(f"prev_{c}") for c in carry])
    cur = numbered.select("_row", group_by, *[F.col(c) for c in carry if c != group_by])
    pairs = cur.join(prev, "_row").where(F.col(group_by) == F.col("_prev_group"))
    return pairs.drop("_row", "_prev_group")


def _names(cols: Sequence[str | Column]) -> list[str]:
    return [c for c in cols if isinstance(c, str)]
