"""Seeded random graphs over a numbered vertex set.

Every generator takes ``positions`` (``pos`` 0..n-1 beside the vertex ``id``) and returns
undirected edges ``(src, dst)`` with ``src < dst`` as vertex ids. Random draws come from hashes
of the seed and the row's own keys (or from a NumPy generator seeded by the seed and the source
position), so the edges never depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import uniform
from ..functions.ordering import number_rows
from ..session import cut_lineage

EDGES_AT_ONCE = 100_000


class NotConverged(RuntimeError):
    pass


def vertex_positions(vertices: DataFrame, id_col: str = "id") -> DataFrame:
    """``(pos, id)``: 0-based positions of the distinct vertex ids in ascending order."""
    ids = vertices.select(F.col(id_col).alias("id")).distinct()
    return number_rows(ids, ["id"], name="_no").select((F.col("_no") - 1).alias("pos"), "id")


def _to_ids(edges: DataFrame, positions: DataFrame, *extra: str) -> DataFrame:
    """Map ``(a, b)`` positions to ids as ``(src, dst)``, smaller id first."""
    ends = positions.select(F.col("pos").alias("a"), F.col("id").alias("_ia"))
    other = positions.select(F.col("pos").alias("b"), F.col("id").alias("_ib"))
    joined = edges.join(ends, "a").join(other, "b")
    return joined.select(F.least("_ia", "_ib").alias("src"), F.greatest("_ia", "_ib").alias("dst"), *extra)


def erdos_renyi(positions: DataFrame, n: int, p: float, seed: int) -> DataFrame:
    """G(n, p): each unordered pair is an edge independently with probability ``p``.

    No n-squared pair table: each source position i walks its candidates i+1..n-1 by geometric
    skips (Batagelj and Brandes, 2005), so the work is proportional to the edges produced. The
    skips of position i come from a generator seeded by ``(seed, i)``.
    """
    def generate(batches):
        found, held = [], 0
        for pdf in batches:
            for i in pdf["pos"].to_numpy():
                for ends in _geometric_walk(int(i), n, p, seed):
                    found.append((np.full(ends.size, i, dtype=np.int64), ends))
                    held += ends.size
                    if held >= EDGES_AT_ONCE:
                        yield pd.DataFrame(dict(zip("ab", map(np.concatenate, zip(*found)))))
                        found, held = [], 0
        if found:
            yield pd.DataFrame(dict(zip("ab", map(np.concatenate, zip(*found)))))

    if p <= 0 or n < 2:
        return positions.sparkSession.createDataFrame([], "src long, dst long")
    sources = positions.select("pos").where(F.col("pos") < n - 1)
    parts = max(1, int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = sources.repartition(parts, "pos").mapInPandas(generate, "a long, b long")
    return _to_ids(pairs, positions)


def _geometric_walk(i: int, n: int, p: float, seed: int) -> Iterator[np.ndarray]:
    """Positions j in (i, n) chosen with probability p each, by summing geometric gaps, in slices
    of at most ``EDGES_AT_ONCE``."""
    rng, at = np.random.default_rng([seed, i]), i
    while at < n - 1:
        expected = (n - 1 - at) * p
        size = min(EDGES_AT_ONCE, int(expected + 4 * np.sqrt(expected + 1) + 8))
        steps = at + np.cumsum(rng.geometric(p, size=size))
        yield steps[steps < n]
        at = int(steps[-1])


def watts_strogatz(positions: DataFrame, n: int, k: int, p: float, seed: int) -> DataFrame:
    """Ring lattice (position i joined to i+1..i+k/2 mod n) with each edge rewired with
    probability ``p``: the lower-offset end ``i`` stays, the other end moves to a uniform random
    position. Loops and repeated pairs are dropped. ``rewired`` tells which edges moved.
    """
    half = k // 2
    if n < 2 or half < 1:
        return positions.sparkSession.createDataFrame([], "src long, dst long, rewired boolean")
    ring = positions.select(F.col("pos").alias("a"), F.explode(F.sequence(F.lit(1), F.lit(half))).alias("j"))
    moved = uniform(seed, "a", "j") < F.lit(p)
    target = F.floor(uniform(f"{seed}:to", "a", "j") * n).cast("long")
    edges = (ring.withColumn("rewired", moved)
             .withColumn("b", F.when(F.col("rewired"), target).otherwise((F.col("a") + F.col("j")) % n))
             .where(F.col("a") != F.col("b")))
    ided = _to_ids(edges, positions, "rewired")
    # a pair made twice keeps one row; it counts as rewired only if every copy moved
    return ided.groupBy("src", "dst").agg(F.min("rewired").alias("rewired"))


def grid(positions: DataFrame, n: int, m: int, seed: int) -> DataFrame:
    """Grid m wide: position q sits at row q div m, column q mod m. Edges go to the right
    neighbour and the one below where they exist; weights are seeded integers 1 to 9."""
    q = F.col("pos")
    right = (positions.where(((q % m) < m - 1) & (q + 1 < n))
             .select(q.alias("a"), (q + 1).alias("b"), F.lit("r").alias("_dir")))
    down = positions.where(q + m < n).select(q.alias("a"), (q + m).alias("b"), F.lit("d").alias("_dir"))
    edges = right.unionByName(down).withColumn(
        "weight", (F.floor(uniform(seed, "a", "_dir") * 9) + 1).cast("long"))
    return _to_ids(edges, positions, "weight")


def barabasi_albert(positions: DataFrame, n: int, m: int, seed: int, max_rounds: int = 200) -> DataFrame:
    """Preferential attachment: position m joins positions 0..m-1, and every later position v
    joins m distinct earlier positions chosen with probability proportional to their degree.

    Distributed by edge copying (Sanders and Schulz, 2016): the edge list is laid out as slots,
    edge e of vertex v taking slots 2e (v itself) and 2e+1 (its target). Picking a uniformly
    random slot among those of earlier vertices picks a vertex in proportion to its degree; an
    even slot names its owner at once, an odd slot is the target of another edge and is
    resolved when that edge is. A draw that repeats a target already taken is replaced by a new
    draw. Rounds resolve what they can until every vertex has m distinct targets; the chains are
    short (each hop halves the chance of another), so rounds grow with log n.
    """
    spark = positions.sparkSession
    if n <= m or m < 1:
        return spark.createDataFrame([], "src long, dst long")
    first = spark.range(m).select(F.lit(m).cast("long").alias("v"), F.col("id").alias("k"),
                                  F.col("id").alias("value"))
    later = positions.where(F.col("pos") > m).select(F.col("pos").alias("v"))
    attempts = cut_lineage(_draws(later.select("v", F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("a")),
                                  m, seed))
    for _ in range(max_rounds):
        targets = _distinct_prefix(attempts, m).unionByName(first)
        looked = targets.select(F.col("v").alias("ref_v"), F.col("k").alias("ref_k"), F.col("value").alias("_found"))
        attempts = cut_lineage(
            attempts.join(looked, ["ref_v", "ref_k"], "left")
            .select("v", "a", "ref_v", "ref_k", F.coalesce("value", "_found").alias("value")))
        status = _status(attempts, m)
        short = status.where(~F.col("done") & F.col("complete"))
        if status.where(~F.col("done")).isEmpty():
            final = _distinct_prefix(attempts, m).unionByName(first)
            return _to_ids(final.select(F.col("v").alias("a"), F.col("value").alias("b")), positions)
        more = short.select("v", F.explode(F.sequence(F.col("next_a"), F.col("next_a") + F.col("missing") - 1))
                            .alias("a"))
        attempts = cut_lineage(attempts.unionByName(_draws(more, m, seed)))
    raise NotConverged("barabasi_albert did not finish within max_rounds")


def _draws(va: DataFrame, m: int, seed: int) -> DataFrame:
    """For attempt ``a`` of vertex ``v``: a uniform slot among the 2m(v-m) slots before v's edges."""
    slots = F.lit(2 * m) * (F.col("v") - m)
    r = F.floor(uniform(seed, "v", "a") * slots).cast("long")
    edge = F.floor(r / 2).cast("long")
    owner = F.floor(edge / m).cast("long") + m
    odd = (r % 2) == 1
    return va.select("v", F.col("a").cast("long").alias("a"),
                     F.when(odd, owner).alias("ref_v"), F.when(odd, edge % m).alias("ref_k"),
                     F.when(~odd, owner).alias("value"))


def _prefix(attempts: DataFrame) -> DataFrame:
    """Per vertex, its attempts in order as an array of ``(a, value)``: a vertex has at most m plus
    its redraws, so the array stays small whatever the graph size."""
    return attempts.groupBy("v").agg(F.array_sort(F.collect_list(F.struct("a", "value"))).alias("_t"))


def _distinct_prefix(attempts: DataFrame, m: int) -> DataFrame:
    """``(v, k, value)``: the first m distinct values of each vertex's resolved leading attempts."""
    t = _prefix(attempts)
    resolved = F.expr("transform(filter(_t, (x, i) -> "
                      "NOT exists(slice(_t, 1, i + 1), y -> y.value IS NULL)), x -> x.value)")
    uniq = F.slice(F.array_distinct(resolved), 1, m)
    return t.select("v", F.posexplode(uniq).alias("k", "value")).select("v", F.col("k").cast("long"), "value")


def _status(attempts: DataFrame, m: int) -> DataFrame:
    t = _prefix(attempts)
    complete = F.expr("NOT exists(_t, y -> y.value IS NULL)")
    got = F.size(F.array_distinct(F.expr("filter(transform(_t, x -> x.value), y -> y IS NOT NULL)")))
    resolved_prefix = F.expr("transform(filter(_t, (x, i) -> "
                             "NOT exists(slice(_t, 1, i + 1), y -> y.value IS NULL)), x -> x.value)")
    have = F.size(F.array_distinct(resolved_prefix))
    return t.select("v", complete.alias("complete"), (have >= m).alias("done"),
                    (F.lit(m) - got).alias("missing"),
                    (F.aggregate(F.col("_t"), F.lit(-1).cast("long"), lambda acc, x: F.greatest(acc, x["a"])) + 1)
                    .alias("next_a"))
