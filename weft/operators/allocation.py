"""Best split of a small integer budget among the items of each group.

Each item has a gain for every share 0..B of the budget. Per group the items are folded in
order: after item i, ``f_i(b)`` is the best total gain using at most b units, and item i takes
the fewest units among those reaching that best. Shares are read back from the last item.

The fold is a max-plus convolution, which is associative, so a group of any size is cut into
chunks of consecutive items that are folded in parallel:

1. each chunk folds its items into one curve ``h`` (best gain for exactly b units);
2. per group, prefix curves ``P_c`` (best gain entering chunk c) are built over the chunk
   curves only, never over the items;
3. each chunk replays its items from ``P_c``, recording the choices, and reads its shares back
   for every budget b that could be left when the read-back reaches it;
4. per group, the chunks' maps from budget-out to budget-in are composed from the last chunk;
5. every item takes its share for the budget its chunk receives.

Steps 2 and 4 are scans over associative operations (convolution, map composition). A group
with more than ``fan_in`` chunks is scanned in blocks of ``fan_in`` chunks, and the blocks'
results are scanned the same way one level up, so no row or task ever holds more than
``fan_in`` curves or maps, however large a group grows.

Gains are whole cents (longs), so ties compare exactly. Everything runs as SQL higher-order
functions over arrays no longer than the chunk size or ``fan_in``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import rank_within_groups
from ..session import cut_lineage

NEG = -(1 << 60)


def _conv(acc: str, gains: str, budget: int) -> str:
    """Max-plus convolution of two curves over 0..budget."""
    return (f"transform(sequence(0, {budget}), b -> aggregate(sequence(0, b), CAST({NEG} AS BIGINT), "
            f"(m, x) -> greatest(m, {gains}[x] + {acc}[b - x])))")


def _best(acc: str, gains: str, budget: int) -> str:
    """Per budget b: the best total and the fewest units reaching it."""
    return (f"transform(sequence(0, {budget}), b -> aggregate(sequence(0, b), "
            f"named_struct('v', CAST({NEG} AS BIGINT), 'x', 0), "
            f"(s, x) -> IF({gains}[x] + {acc}[b - x] > s.v, named_struct('v', {gains}[x] + {acc}[b - x], 'x', x), s)))")


def _let(value: str, name: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"


def _sorted_by_key(df: DataFrame, keys: list[str], key: str, value: str, name: str) -> DataFrame:
    """One row per ``keys`` with ``name``: its ``(k, value)`` structs in ascending ``key``."""
    return df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v")))).alias(name))


def _scan_curves(start: str, budget: int) -> str:
    """Fold ``_cs`` onto ``start``: ``cur`` is the result, ``out`` the curve entering each key."""
    return (f"aggregate(_cs, named_struct('cur', {start}, "
            f"'out', CAST(array() AS ARRAY<STRUCT<k: BIGINT, p: ARRAY<BIGINT>>>)), "
            f"(s, c) -> named_struct('cur', {_conv('s.cur', 'c.v', budget)}, "
            f"'out', concat(s.out, array(named_struct('k', c.k, 'p', s.cur)))))")


def _entering_curves(curves: DataFrame, group: str, budget: int, fan_in: int, top: int,
                     start: str) -> tuple[DataFrame, DataFrame]:
    """For ``(group, _key, _h)``: ``(group, _key, _p)``, the group's curves of lower key folded
    onto ``start``, and ``(group, _total)``, all of its curves folded. ``top`` bounds the keys."""
    if top < fan_in:
        folded = (_sorted_by_key(curves, [group], "_key", "_h", "_cs")
                  .select(group, F.expr(_scan_curves(start, budget)).alias("_s")))
        entering = (folded.select(group, F.explode("_s.out").alias("_e"))
                    .select(group, F.col("_e.k").alias("_key"), F.col("_e.p").alias("_p")))
        return entering, folded.select(group, F.col("_s.cur").alias("_total"))
    identity = f"array(CAST(0 AS BIGINT){', CAST(%d AS BIGINT)' % NEG * budget})"
    blocks = cut_lineage(
        _sorted_by_key(curves.withColumn("_blk", F.floor(F.col("_key") / fan_in).cast("long")),
                       [group, "_blk"], "_key", "_h", "_cs")
        .select(group, "_blk", F.expr(_scan_curves(identity, budget)).alias("_s")))
    outer, total = _entering_curves(blocks.select(group, F.col("_blk").alias("_key"), F.col("_s.cur").alias("_h")),
                                    group, budget, fan_in, top // fan_in, start)
    inner = blocks.select(group, "_blk", F.explode("_s.out").alias("_e"))
    entering = cut_lineage(
        inner.join(outer.withColumnRenamed("_key", "_blk"), [group, "_blk"])
        .select(group, F.col("_e.k").alias("_key"), F.expr(_conv("_p", "_e.p", budget)).alias("_p")))
    return entering, total


def _budgets_out(maps: DataFrame, group: str, budget: int, fan_in: int, top: int) -> DataFrame:
    """For ``(group, _key, _in)``, where ``_in[x]`` is the budget left before a key's items when
    ``x`` is left after them: ``(group, _key, _bout)``, the budget left after each key's items
    when the read-back starts at the group's last key with the whole budget."""
    if top < fan_in:
        composed = (_sorted_by_key(maps, [group], "_key", "_in", "_ms")
                    .select(group, F.expr(
                        f"aggregate(reverse(_ms), named_struct('b', {budget}, "
                        f"'o', CAST(array() AS ARRAY<STRUCT<k: BIGINT, b: INT>>)), "
                        f"(s, m) -> named_struct('b', m.v[s.b], 'o', concat(s.o, array(named_struct('k', m.k, 'b', s.b)))))"
                    ).alias("_comp")))
        return (composed.select(group, F.explode("_comp.o").alias("_o"))
                .select(group, F.col("_o.k").alias("_key"), F.col("_o.b").alias("_bout")))
    # per block, the map from the block's budget-out to each key's budget-out, and the whole
    # block's map, which is composed one level up
    blocks = cut_lineage(
        _sorted_by_key(maps.withColumn("_blk", F.floor(F.col("_key") / fan_in).cast("long")),
                       [group, "_blk"], "_key", "_in", "_ms")
        .select(group, "_blk", F.expr(
            f"aggregate(reverse(_ms), named_struct('s', sequence(0, {budget}), "
            f"'o', CAST(array() AS ARRAY<STRUCT<k: BIGINT, s: ARRAY<INT>>>)), "
            f"(a, m) -> named_struct('s', transform(a.s, y -> m.v[y]), "
            f"'o', concat(a.o, array(named_struct('k', m.k, 's', a.s)))))").alias("_comp")))
    outer = _budgets_out(blocks.select(group, F.col("_blk").alias("_key"), F.col("_comp.s").alias("_in")),
                         group, budget, fan_in, top // fan_in)
    inner = blocks.select(group, "_blk", F.explode("_comp.o").alias("_o"))
    return cut_lineage(
        inner.join(outer.withColumnRenamed("_key", "_blk"), [group, "_blk"])
        .select(group, F.col("_o.k").alias("_key"), F.col("_o.s")[F.col("_bout")].alias("_bout")))


def allocate(items: DataFrame, group: str, item: str, gains: str, budget: int,
             chunk_size: int = 1024, fan_in: int = 1024) -> DataFrame:
    """``(group, item, units)`` for every item, plus ``total_cents`` (the group's best total).

    ``gains`` is an ``array<bigint>`` column of length ``budget + 1`` (gain in cents of each
    share); items are folded in ascending ``item`` order. A chunk holds ``chunk_size`` items;
    per-group steps combine at most ``fan_in`` chunks (or blocks) in one row.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    b = budget
    ranked = rank_within_groups(items.select(group, item, gains), [group], [item], rank="_rank", size="_n")
    chunked = ranked.withColumn("_chunk", F.floor((F.col("_rank") - 1) / chunk_size).cast("long"))
    identity = f"array(CAST(0 AS BIGINT){', CAST(%d AS BIGINT)' % NEG * b})"
    zeros = f"array_repeat(CAST(0 AS BIGINT), {b + 1})"

    # 1. one curve per chunk
    chunks = cut_lineage(
        chunked.groupBy(group, "_chunk")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_rank"), F.col(item).alias("id"), F.col(gains).alias("g"))))
             .alias("_items"))
        .withColumn("_h", F.expr(f"aggregate(_items, {identity}, (acc, it) -> {_conv('acc', 'it.g', b)})")))
    # the largest chunk index of any group sets how many block levels the scans need
    top = chunks.agg(F.max("_chunk")).first()[0] or 0

    # 2. prefix curves per group, over chunk curves only
    entering, totals = _entering_curves(chunks.select(group, F.col("_chunk").alias("_key"), "_h"),
                                        group, b, fan_in, top, zeros)
    totals = totals.select(group, F.col("_total")[b].alias("total_cents"))
    entering = entering.withColumnRenamed("_key", "_chunk")

    # 3. replay each chunk from its entering curve; read shares back for every budget left
    # ``_let(value, name, body)`` evaluates ``value`` once and names it inside ``body``: the
    # optimizer would otherwise inline a projected column into a lambda and evaluate it per call
    fold = (f"aggregate(_items, named_struct('f', _p, 'ch', CAST(array() AS ARRAY<ARRAY<INT>>)), "
            f"(acc, it) -> " + _let(_best("acc.f", "it.g", b), "bp",
                                    "named_struct('f', transform(bp, p -> p.v), "
                                    "'ch', concat(acc.ch, array(transform(bp, p -> p.x))))") + ")")
    back = _let(f"reverse({fold}.ch)", "rch",
                f"transform(sequence(0, {b}), bo -> aggregate(rch, "
                f"named_struct('b', bo, 'u', CAST(array() AS ARRAY<INT>)), "
                f"(s, c) -> named_struct('b', s.b - c[s.b], 'u', concat(array(c[s.b]), s.u))))")
    replayed = cut_lineage(
        chunks.join(entering, [group, "_chunk"])
        .select(group, "_chunk", F.expr("transform(_items, it -> it.id)").alias("_ids"),
                F.expr(back).alias("_back")))

    # 4. compose budget maps from the last chunk of each group
    budgets = _budgets_out(replayed.select(group, F.col("_chunk").alias("_key"),
                                           F.expr("transform(_back, r -> r.b)").alias("_in")),
                           group, b, fan_in, top).withColumnRenamed("_key", "_chunk")

    # 5. each item's share for its chunk's budget
    shares = (replayed.join(budgets, [group, "_chunk"])
              .select(group, F.expr(_let("_back[_bout].u", "us",
                                         "transform(_ids, (id, i) -> named_struct('id', id, 'units', us[i]))"))
                      .alias("_z"))
              .select(group, F.explode("_z").alias("_r"))
              .select(group, F.col("_r.id").alias(item), F.col("_r.units").cast("int").alias("units")))
    return shares.join(totals, group)
