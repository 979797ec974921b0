"""Iterative graph algorithms as rounds of distributed joins.

Every algorithm keys its tables by a graph id ``g`` (see ``graph.keyed``) so many graphs run in
one pass. Each round is one distributed step; the state is checkpointed in the shared checkpoint
folder every round, so plans stay small and a lost executor costs one round. Loops stop on an
empty frontier or when nothing changes, which every finite graph reaches.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import uniform
from ..functions.ordering import number_rows, rank_within_groups
from ..session import cut_lineage, work_dir
from .graph import both_directions

PAIRS_AT_ONCE = 1 << 20
WORDS = [f"b{i}" for i in range(16)]  # the columns that hold one bit for each of 1,024 sources
LEVELS = 16
MANY_SOURCES = 1024
BITS_AT_ONCE = 1 << 20


def _simple_undirected(edges: DataFrame) -> DataFrame:
    """``(g, src, dst)`` with src < dst, one row per neighbour pair; weights and loops ignored."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select("g", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())


# -- reachability and distances --------------------------------------------------------------

def _with_shortcuts(step: DataFrame, growth: float = 4.0) -> DataFrame:
    """Steps ``(g, _at, _to, _w)`` and, beside them, the lightest walks of 2, 4, 8... steps.

    With them a search crosses a long thin graph (a chain, a ring, a route network) in a number of rounds that
    grows with the logarithm of its length. Walks are only doubled while joining them gives at most ``growth``
    times as many rows as there are steps, so a well-connected graph, which needs few rounds, gets none.
    """
    steps = step.count()
    found, power, length = [step], step, 1
    vertices = step.select("g", "_at").unionByName(step.select("g", F.col("_to").alias("_at"))).distinct().count()
    while 2 * length < vertices:
        out = power.groupBy("g", F.col("_at").alias("_v")).agg(F.count(F.lit(1)).alias("_out"))
        into = power.groupBy("g", F.col("_to").alias("_v")).agg(F.count(F.lit(1)).alias("_in"))
        walks = out.join(into, ["g", "_v"]).agg(F.sum(F.col("_out") * F.col("_in"))).first()[0]
        if not walks or walks > growth * steps:
            break
        onward = power.select("g", F.col("_at").alias("_via"), F.col("_to").alias("_end"), F.col("_w").alias("_more"))
        power = cut_lineage(power.withColumnRenamed("_to", "_via").join(onward, ["g", "_via"])
                            .groupBy("g", "_at", F.col("_end").alias("_to")).agg(F.min(F.col("_w") + F.col("_more")).alias("_w")))
        found.append(power)
        length *= 2
    return reduce(DataFrame.unionByName, found)


def closure(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Reflexive transitive closure from each source: ``(g, src, dst)`` for every reachable dst.

    Vertices that reach each other reach the same vertices. So the large group of them that most graphs have stands
    as one vertex during the search, and its members are put back when the result is read. Long thin graphs, which
    are crossed by shortcuts, are searched as they are.
    """
    single = cut_lineage(edges.select("g", F.col("src").alias("_at"), F.col("dst").alias("_to"), F.lit(1).alias("_w")).distinct())
    walks = _with_shortcuts(single)
    step = walks.select("g", F.col("_at").alias("dst"), "_to")
    if walks is not single:
        return _reached(step, sources.select("g", F.col("id").alias("src"), F.col("id").alias("dst")).distinct())
    group = _mutually_reachable(step)
    head = lambda df, column: (df.join(group.select("g", F.col("id").alias(column), "_head"), ["g", column], "left")
                               .withColumn("_head", F.coalesce("_head", column)))
    merged = head(step, "dst").select("g", F.col("_head").alias("dst"), "_to")
    merged = cut_lineage(head(merged, "_to").select("g", "dst", F.col("_head").alias("_to")).where("dst != _to").distinct())
    starts = cut_lineage(head(sources.select("g", "id").distinct(), "id"))
    reach = _reached(merged, starts.select("g", F.col("_head").alias("src"), F.col("_head").alias("dst")).distinct())
    found = (starts.select(F.col("g").alias("_g"), F.col("_head").alias("_from"), F.col("id").alias("_src"))
             .join(reach, F.col("_g").eqNullSafe(F.col("g")) & F.col("_from").eqNullSafe(F.col("src"))).select("g", "_src", "dst"))
    # a group's members are many rows of one key, so the sources are dealt over copies of them
    shares = max(1, min(256, starts.count()))
    members = group.select("g", F.col("_head").alias("dst"), F.col("id").alias("_dst"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_share"))
    return (found.withColumn("_share", F.pmod(F.xxhash64("_src"), F.lit(shares)).cast("int")).join(members, ["g", "dst", "_share"], "left")
            .select("g", F.col("_src").alias("src"), F.coalesce("_dst", "dst").alias("dst")))


def _reached(step: DataFrame, frontier: DataFrame) -> DataFrame:
    """All ``(g, src, dst)`` that steps ``(g, dst, _to)`` lead to from those of ``frontier``.

    Semi-naive: only pairs found in the last round are extended, and pairs already seen are
    removed with an anti join, so cycles end the loop. Each round writes its new pairs alone.
    """
    reach = frontier = cut_lineage(frontier)
    while True:
        nxt = frontier.join(step, ["g", "dst"]).select("g", "src", F.col("_to").alias("dst")).distinct()
        frontier = cut_lineage(nxt.join(reach, ["g", "src", "dst"], "left_anti"))
        if frontier.isEmpty():
            return reach
        reach = reach.unionByName(frontier)


def _mutually_reachable(step: DataFrame) -> DataFrame:
    """``(g, id, _head)``: per graph, the vertices that both reach the best connected one, ``_head``, and are reached by it."""
    ways = step.select("g", F.col("dst").alias("id"), F.lit(1).alias("out")).unionByName(step.select("g", F.col("_to").alias("id"), F.lit(0).alias("out")))
    busy = ways.groupBy("g", "id").agg(F.least(F.sum("out"), F.sum(1 - F.col("out"))).alias("ways"))
    head = cut_lineage(busy.groupBy("g").agg(F.max_by("id", F.struct("ways", "id")).alias("src")).select("g", "src", F.col("src").alias("dst")))
    back = step.select("g", F.col("_to").alias("dst"), F.col("dst").alias("_to"))
    return cut_lineage(_reached(step, head).join(_reached(back, head), ["g", "src", "dst"])
                       .select("g", F.col("dst").alias("id"), F.col("src").alias("_head")))


def distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Least total weight from each source to every reachable vertex: ``(g, src, dst, distance)``.

    Many sources of a well-connected graph with whole weights are searched together, one distance after another.
    Otherwise, and for what lies beyond the first ``LEVELS`` distances, Bellman-Ford rounds extend only the pairs
    improved in the last round. Weights must be non-negative (a negative weight raises). Unreachable pairs are absent.
    """
    lowest = edges.agg(F.min("weight")).first()[0]
    if lowest is not None and lowest < 0:
        raise ValueError("negative edge weight")
    single = cut_lineage(edges.groupBy("g", F.col("src").alias("_at"), F.col("dst").alias("_to")).agg(F.min("weight").alias("_w")))
    walks = _with_shortcuts(single)
    step = walks.withColumnRenamed("_at", "dst")
    whole = dict(edges.dtypes)["weight"] in ("int", "bigint") and (lowest or 0) > 0
    if walks is single and whole and len(sources.take(MANY_SOURCES)) == MANY_SOURCES:
        dist, complete = _distance_by_distance(single, sources)
        if complete:
            return dist
        dist = cut_lineage(dist)
    else:
        dist = cut_lineage(sources.select("g", F.col("id").alias("src"), F.col("id").alias("dst"),
                                          F.lit(0).cast("long").alias("distance")).distinct())
    changed = dist
    while True:
        cand = (changed.join(step, ["g", "dst"])
                .select("g", "src", F.col("_to").alias("dst"), (F.col("distance") + F.col("_w")).alias("distance"))
                .groupBy("g", "src", "dst").agg(F.min("distance").alias("distance")))
        old = dist.select("g", "src", "dst", F.col("distance").alias("_old"))
        improved = cut_lineage(cand.join(old, ["g", "src", "dst"], "left")
                               .where(F.col("_old").isNull() | (F.col("distance") < F.col("_old")))
                               .select("g", "src", "dst", F.col("distance").cast("long").alias("distance")))
        if improved.isEmpty():
            return dist
        dist = cut_lineage(dist.join(improved.select("g", "src", "dst"), ["g", "src", "dst"], "left_anti")
                           .unionByName(improved))
        changed = improved


def _distance_by_distance(single: DataFrame, sources: DataFrame) -> tuple[DataFrame, bool]:
    """The pairs of ``distances`` up to ``LEVELS`` apart, and whether these are all; weights are whole and positive.

    A row holds a vertex and one bit for each of 1,024 sources, so an edge is followed once for all of them. First
    the bits spread until nothing is new, which tells how many pairs there are. Then those at distance 1, 2, 3... are
    found from nearer ones and the edges of the weight between. A pass takes as many blocks of sources as give about
    ``BITS_AT_ONCE`` rows.
    """
    weights = {r[0] for r in single.where(F.col("_w") <= LEVELS).select("_w").distinct().collect()}
    steps = single.select("g", F.col("_at").alias("v"), "_to", "_w")
    place = F.col("_pos") - 1
    ids = cut_lineage(number_rows(sources.select("g", "id").distinct(), ["g", "id"], name="_pos")
                      .select("g", "id", F.floor(place / (64 * len(WORDS))).alias("block"), (place % (64 * len(WORDS))).cast("int").alias("_bit")))
    word = lambda i: F.when(F.floor(F.col("_bit") / 64) == i, F.expr("shiftleft(1L, _bit % 64)")).otherwise(F.lit(0).cast("long"))
    blocks = (ids.agg(F.max("block")).first()[0] or 0) + 1
    at_once = max(1, BITS_AT_ONCE // max(1, steps.select("g", "_to").distinct().count()))
    found, complete = [], True
    for first in range(0, blocks, at_once):
        own = ids.where(F.col("block").between(first, first + at_once - 1))
        start = cut_lineage(own.select("g", "block", F.col("id").alias("v"), *[word(i).alias(b) for i, b in enumerate(WORDS)]))
        reach = layer = start
        while not layer.isEmpty():
            layer = cut_lineage(_new_bits(layer.join(steps.select("g", "v", "_to"), ["g", "v"]), reach))
            reach = reach.unionByName(layer)
        left = _bits(reach) - _bits(start)
        near = {0: start}
        for distance in range(1, LEVELS + 1):
            if not left:
                break
            before = [d for d in near if distance - d in weights]
            if before:
                nearer = reduce(DataFrame.unionByName, [near[d].withColumn("_w", F.lit(distance - d).cast("long")) for d in before])
                layer = cut_lineage(_new_bits(nearer.join(steps, ["g", "v", "_w"]), reduce(DataFrame.unionByName, near.values())))
                if new := _bits(layer):
                    near[distance], left = layer, left - new
        complete = complete and not left
        layers = reduce(DataFrame.unionByName, [rows.withColumn("distance", F.lit(d).cast("long")) for d, rows in near.items()])
        pairs = (layers.select("g", "v", "distance", "block", F.posexplode(F.array(*WORDS)).alias("_word", "bits")).where("bits != 0")
                 .select("g", "v", "distance", "block", "_word", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("_at"))
                 .where("shiftright(bits, _at) & 1 = 1").withColumn("_bit", F.col("_word") * 64 + F.col("_at")))
        # a pass has few sources and many pairs
        found.append(pairs.join(F.broadcast(own.select("block", "_bit", F.col("id").alias("src"))), ["block", "_bit"])
                     .select("g", "src", F.col("v").alias("dst"), "distance"))
    return reduce(DataFrame.unionByName, found), complete


def _new_bits(onward: DataFrame, seen: DataFrame) -> DataFrame:
    """Per graph, block and vertex ``_to``: the bits that arrive there and that no row of ``seen`` has yet."""
    spread = onward.groupBy("g", "block", F.col("_to").alias("v")).agg(*[F.bit_or(b).alias(b) for b in WORDS])
    either = lambda b, new: F.bit_or(F.when(F.col("_new") == new, F.col(b)).otherwise(F.lit(0)))
    return (spread.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False))).groupBy("g", "block", "v")
            .agg(*[either(b, True).bitwiseAND(F.bitwise_not(either(b, False))).alias(b) for b in WORDS])
            .where(" OR ".join(f"{b} != 0" for b in WORDS)))


def _bits(rows: DataFrame) -> int:
    return rows.agg(F.sum(reduce(lambda a, b: a + b, [F.bit_count(b).cast("long") for b in WORDS]))).first()[0] or 0


def hop_statistics(vertices: DataFrame, edges: DataFrame, blocks_at_once: int = 1024) -> DataFrame:
    """Per graph, over unordered pairs of distinct connected vertices of the undirected graph:
    ``diameter`` (longest shortest path in hops), ``mean_length`` and ``pairs``.

    Breadth-first search from 64 sources at a time: each vertex keeps one bit per source in a long, and
    neighbours' bits are merged by OR, so no pair of vertices is ever a row. A new layer can only meet the two
    before it, which are all that is kept. ``blocks_at_once`` blocks of 64 sources share a pass; this bounds
    what a round writes to that number of rows per vertex.
    """
    adj = cut_lineage(both_directions(_simple_undirected(edges)).select("g", F.col("src").alias("v"), F.col("dst").alias("_to")))
    place = F.col("_pos") - 1
    starts = cut_lineage(number_rows(adj.select("g", "v").distinct(), ["g", "v"], name="_pos")
                         .select("g", "v", F.floor(place / 64).alias("block"), (place % 64).cast("int").alias("_bit"))
                         .select("g", "v", "block", F.expr("shiftleft(1L, _bit)").alias("bits")))
    layers = []
    for first in range(0, (starts.agg(F.max("block")).first()[0] or 0) + 1, blocks_at_once):
        layer = starts.where(F.col("block").between(first, first + blocks_at_once - 1))
        seen = layer
        for hops in count(1):
            spread = (layer.join(adj, ["g", "v"]).groupBy("g", "block", F.col("_to").alias("v")).agg(F.bit_or("bits").alias("bits")))
            met = F.bit_or(F.when(F.col("_new"), F.lit(0)).otherwise(F.col("bits")))
            merged = (spread.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)))
                      .groupBy("g", "block", "v").agg(F.bit_or(F.when(F.col("_new"), F.col("bits")).otherwise(0))
                                                      .bitwiseAND(F.bitwise_not(met)).alias("bits")))
            previous, layer = layer, cut_lineage(merged.where("bits != 0").select("g", "v", "block", "bits"))
            if layer.isEmpty():
                break
            seen = layer.unionByName(previous)
            layers.append(cut_lineage(layer.groupBy("g").agg(F.sum(F.bit_count("bits")).alias("n")).withColumn("d", F.lit(hops))))
    graphs = vertices.select("g").distinct()
    if not layers:
        return graphs.select("g", F.lit(None).cast("long").alias("diameter"), F.lit(None).cast("double").alias("mean_length"),
                             F.lit(0).cast("long").alias("pairs"))
    stats = reduce(DataFrame.unionByName, layers).groupBy("g").agg(
        F.max("d").cast("long").alias("diameter"), (F.sum(F.col("d") * F.col("n")) / F.sum("n")).alias("mean_length"),
        (F.sum("n") / 2).cast("long").alias("pairs"))  # either end of a pair is once a source
    return (graphs.join(stats, "g", "left")
            .select("g", "diameter", "mean_length", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")))


# -- components --------------------------------------------------------------------------------

def _large_star(e: DataFrame) -> DataFrame:
    sym = both_directions(e)
    m = cut_lineage(sym.groupBy("g", "src").agg(F.min("dst").alias("_m")))
    out = (sym.join(m, ["g", "src"]).where(F.col("dst") > F.col("src"))
           .select("g", F.col("dst").alias("a"), F.least("src", "_m").alias("b")))
    return out.select("g", F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    sym = both_directions(e)
    down = sym.where(F.col("dst") < F.col("src"))
    m = cut_lineage(down.groupBy("g", "src").agg(F.min("dst").alias("_m")))
    j = down.join(m, ["g", "src"])
    out = (j.select("g", F.col("dst").alias("a"), F.col("_m").alias("b"))
           .unionByName(m.select("g", F.col("src").alias("a"), F.col("_m").alias("b"))))
    return (out.where(F.col("a") != F.col("b"))
            .select("g", F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of each vertex, labelled by its lowest id, with the component size.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every component
    into a star around its lowest id in O(log^2 n) rounds without gathering a component anywhere.
    The minimum per vertex is materialised before edges are joined to it: the join then shuffles both
    sides itself, and adaptive execution can split the centre of a giant star over many tasks.
    """
    vertices = cut_lineage(vertices.select("g", "id"))
    e = cut_lineage(_simple_undirected(edges))
    e_size = e.count()
    while True:
        nxt = cut_lineage(_small_star(_large_star(e)))
        # both are sets of distinct edges: the same size and nothing new means no change, and
        # the join runs only in rounds whose sizes already agree
        nxt_size = nxt.count()
        if nxt_size == e_size and nxt.join(e, ["g", "src", "dst"], "left_anti").isEmpty():
            break
        e, e_size = nxt, nxt_size
    parent = both_directions(e).groupBy("g", F.col("src").alias("id")).agg(F.min("dst").alias("_p"))
    labelled = (vertices.select("g", "id").join(parent, ["g", "id"], "left")
                .select("g", F.col("id").alias("vertex"), F.least("id", F.coalesce("_p", "id")).alias("component")))
    sizes = labelled.groupBy("g", "component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, ["g", "component"]).select("g", "vertex", "component", "size")


# -- triangles ---------------------------------------------------------------------------------

def triangles_per_vertex(vertices: DataFrame, edges: DataFrame, cell_edges: int = 3_000_000) -> DataFrame:
    """Degree (distinct neighbours) and triangles through each vertex of the undirected graph.

    Each edge is oriented from the lower (degree, id) end to the higher, so every vertex has at
    most sqrt(2m) out-neighbours. Vertices are dealt into p classes, and a triangle belongs to the cell of its
    three classes, in whatever order they come. An edge is sent once to each of the p cells that hold its two
    classes, and a task finds a cell's triangles among about ``cell_edges`` edges. So p copies of the edges
    move, never the pairs of neighbours, which are many more.
    """
    und = cut_lineage(_simple_undirected(edges))
    sym = both_directions(und)
    deg = sym.groupBy("g", F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("d"))
    ds = deg.select("g", F.col("v").alias("src"), F.col("d").alias("_ds"))
    dd = deg.select("g", F.col("v").alias("dst"), F.col("d").alias("_dd"))
    ranked = und.join(ds, ["g", "src"]).join(dd, ["g", "dst"])
    low_first = (F.col("_ds") < F.col("_dd")) | ((F.col("_ds") == F.col("_dd")) & (F.col("src") < F.col("dst")))
    oriented = ranked.select("g", F.when(low_first, F.col("src")).otherwise(F.col("dst")).alias("x"),
                             F.when(low_first, F.col("dst")).otherwise(F.col("src")).alias("y"))
    # a cell has the edges of three pairs of classes; three classes make ten cells, so that a small graph has several tasks too
    classes = max(3, math.ceil(math.sqrt(6 * und.count() / cell_edges)))
    of_x, of_y = (F.pmod(F.xxhash64(end), F.lit(classes)) for end in ("x", "y"))
    dealt = oriented.select("g", "x", "y", of_x.alias("_i"), of_y.alias("_j"), F.explode(F.sequence(F.lit(0), F.lit(classes - 1))).alias("_k"))
    low, high = F.least("_i", "_j", "_k"), F.greatest("_i", "_j", "_k")
    middle = F.col("_i") + F.col("_j") + F.col("_k") - low - high
    # an edge inside one class also goes to cells of triangles that leave the class
    dealt = dealt.select("g", ((low * classes + middle) * classes + high).alias("cell"), "x", "y",
                         ((F.col("_i") == F.col("_j")) & (F.col("_i") != F.col("_k"))).alias("inner"))
    per = (dealt.groupBy("g", "cell").applyInPandas(_cell_triangles, f"g {und.schema['g'].dataType.simpleString()}, v bigint, t bigint")
           .groupBy("g", "v").agg(F.sum("t").alias("t")))
    return (vertices.select("g", F.col("id").alias("v")).join(deg, ["g", "v"], "left").join(per, ["g", "v"], "left")
            .select("g", F.col("v").alias("vertex"), F.coalesce("d", F.lit(0)).cast("long").alias("degree"),
                    F.coalesce("t", F.lit(0)).cast("long").alias("triangles")))


def _cell_triangles(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Triangles of one cell through each vertex: every pair of edges a -> b and a -> c whose other ends an edge joins.

    Two ``inner`` edges only make triangles that belong to another cell.
    """
    ids, ends = np.unique(rows[["x", "y"]].to_numpy(), return_inverse=True)
    ends = ends.reshape(-1, 2)
    joined = np.sort(ends.min(axis=1) * len(ids) + ends.max(axis=1))
    order = np.lexsort((ends[:, 1], ends[:, 0]))
    (a, b), inner = ends[order].T, rows["inner"].to_numpy()[order]
    later = np.searchsorted(a, a, "right") - np.arange(len(a)) - 1  # edges that follow from the same vertex
    pairs = np.cumsum(later)
    found = np.zeros(len(ids), np.int64)
    start = 0
    while start < len(a):  # about PAIRS_AT_ONCE pairs of edges at a time
        end = max(int(np.searchsorted(pairs, (pairs[start - 1] if start else 0) + PAIRS_AT_ONCE)), start + 1)
        size = later[start:end]
        edge = np.repeat(np.arange(start, start + len(size)), size)
        other = edge + 1 + np.arange(len(edge)) - np.repeat(np.cumsum(size) - size, size)
        wanted = b[edge] * len(ids) + b[other]
        closed = (joined[np.minimum(np.searchsorted(joined, wanted), len(joined) - 1)] == wanted) & ~(inner[edge] & inner[other])
        for corner in (a[edge], b[edge], b[other]):
            found += np.bincount(corner[closed], minlength=len(ids))
        start = end
    hit = found > 0
    return pd.DataFrame({"g": key[0], "v": ids[hit], "t": found[hit]})


def local_coefficients(tv: DataFrame) -> DataFrame:
    """From ``triangles_per_vertex``: the coefficient 2t/(d(d-1)) per vertex; null below degree 2."""
    coef = F.when(F.col("degree") < 2, F.lit(None).cast("double")).otherwise(
        2.0 * F.col("triangles") / (F.col("degree") * (F.col("degree") - 1)))
    return tv.select("g", "vertex", "degree", "triangles", coef.alias("coefficient"))


def transitivity(tv: DataFrame) -> DataFrame:
    """From ``triangles_per_vertex``, per graph: triangles, connected triples sum d(d-1)/2 and
    transitivity 3t/triples."""
    agg = tv.groupBy("g").agg((F.sum("triangles") / 3).cast("long").alias("triangles"),
                              F.sum(F.col("degree") * (F.col("degree") - 1) / 2).cast("long").alias("triples"))
    return agg.select("g", "triangles", "triples",
                      F.when(F.col("triples") == 0, F.lit(None).cast("double"))
                      .otherwise(3.0 * F.col("triangles") / F.col("triples")).alias("transitivity"))


def local_clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Clustering coefficient 2t/(d(d-1)) per vertex; null below degree 2."""
    return local_coefficients(triangles_per_vertex(vertices, edges))


def global_clustering(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per graph: triangles, connected triples sum d(d-1)/2, transitivity 3t/triples."""
    return transitivity(triangles_per_vertex(vertices, edges))


# -- paths -------------------------------------------------------------------------------------

def simple_paths(edges: DataFrame, source: int, target: int, max_hops: int = 3) -> DataFrame:
    """Every directed path from source to target repeating no vertex, with at most ``max_hops`` edges.

    Returns ``(g, path, hops, length)``, length being the total weight. Half-paths grow from both ends and are joined
    where they meet, so none is longer than half the limit. A half-path is only kept while the fewest edges on to
    the other end still fit into the limit.
    """
    graphs = edges.select("g").distinct()
    if source == target or max_hops < 1:
        alone = graphs if source == target else graphs.where("false")
        return alone.select("g", F.array(F.lit(source).cast("long")).alias("path"), F.lit(0).alias("hops"), F.lit(0).cast("long").alias("length"))
    onward = cut_lineage(edges.select("g", F.col("src").alias("last"), F.col("dst").alias("_to"), F.col("weight").alias("_w")))
    backward = onward.select("g", F.col("_to").alias("last"), F.col("last").alias("_to"), "_w")
    to_target = _fewest_edges(graphs, backward, target, max_hops - 1)
    from_source = _fewest_edges(graphs, onward, source, max_hops - 1)
    heads = _half_paths(graphs, onward, source, to_target, (max_hops + 1) // 2, max_hops)
    tails = _half_paths(graphs, backward, target, from_source, max_hops // 2, max_hops)
    # a path is cut once: in the middle, or one edge beyond it
    tails = tails.select("g", "last", F.col("path").alias("_tail"), F.col("length").alias("_rest"))
    halves, rest = F.size("path") - F.size("_tail"), F.slice(F.reverse("_tail"), 2, F.greatest(F.size("_tail") - 1, F.lit(0)))
    return (heads.join(tails, ["g", "last"])
            .where(halves.isin(0, 1) & ~F.arrays_overlap("path", rest))
            .select("g", F.concat("path", rest).alias("path"), (F.col("length") + F.col("_rest")).cast("long").alias("length"))
            .select("g", "path", (F.size("path") - 1).alias("hops"), "length"))


def _fewest_edges(graphs: DataFrame, step: DataFrame, start: int, limit: int) -> DataFrame:
    """``(g, last, away)``: the fewest steps from ``start`` to every vertex within ``limit`` steps."""
    seen = frontier = graphs.select("g", F.lit(start).cast("long").alias("last"), F.lit(0).alias("away"))
    for away in range(1, limit + 1):
        frontier = cut_lineage(frontier.join(step, ["g", "last"]).select("g", F.col("_to").alias("last")).distinct()
                               .join(seen, ["g", "last"], "left_anti").withColumn("away", F.lit(away)))
        if frontier.isEmpty():
            break
        seen = seen.unionByName(frontier)
    return seen


def _half_paths(graphs: DataFrame, step: DataFrame, start: int, away: DataFrame, longest: int, limit: int) -> DataFrame:
    """Loop-free ``(g, path, last, length)`` of up to ``longest`` steps from ``start`` that can reach the other end within ``limit``."""
    found = paths = graphs.select("g", F.array(F.lit(start).cast("long")).alias("path"), F.lit(start).cast("long").alias("last"),
                                  F.lit(0).cast("long").alias("length"))
    for hops in range(1, longest + 1):
        near = away.where(F.col("away") <= limit - hops).select("g", F.col("last").alias("_to"))
        paths = cut_lineage(paths.join(step.join(near, ["g", "_to"], "left_semi"), ["g", "last"])
                            .where(~F.array_contains("path", F.col("_to")))
                            .select("g", F.concat("path", F.array("_to")).alias("path"), F.col("_to").alias("last"),
                                    (F.col("length") + F.col("_w")).alias("length")))
        found = found.unionByName(paths)
    return found


def shortest_rainbow_path(edges: DataFrame, colours: DataFrame, source: int, target: int) -> DataFrame:
    """Shortest path (least total weight) from source to target along undirected coloured edges
    whose colours all differ; ties go to the smallest path.

    Partial paths at the same vertex with the same colour set are dominated by the shorter
    (then lexicographically smaller) one. A partial path is dropped when even the plain shortest way
    on to the target would make it longer than the best full path found, or when there is no way on.
    The search ends when no partial path is left. No path gives no row.
    """
    col_sym = both_directions(colours.select("g", "src", "dst", "colour"))
    w_sym = both_directions(edges.select("g", "src", "dst", "weight"))
    step = cut_lineage(col_sym.join(w_sym, ["g", "src", "dst"])
                       .select("g", F.col("src").alias("last"), F.col("dst").alias("_to"), F.col("weight").alias("_w"),
                               F.col("colour").alias("_c")))
    graphs = edges.select("g").distinct()
    frontier = cut_lineage(graphs.select("g", F.array(F.lit(source).cast("long")).alias("path"),
                                         F.lit(source).cast("long").alias("last"),
                                         F.array().cast("array<int>").alias("cols"),
                                         F.lit(0).cast("long").alias("length")))
    if source == target:
        return frontier.select("g", "path", F.lit(0).alias("hops"), "length", "cols")
    onward = distances(both_directions(edges.select("g", "src", "dst", "weight")), graphs.select("g", F.lit(target).cast("long").alias("id")))
    onward = onward.select("g", F.col("dst").alias("last"), F.col("distance").alias("_onward"))
    best = None
    while True:
        ext = (frontier.join(step, ["g", "last"])
               .where(~F.array_contains("path", F.col("_to")) & ~F.array_contains("cols", F.col("_c")))
               .select("g", F.concat("path", F.array("_to")).alias("path"), F.col("_to").alias("last"),
                       F.array_sort(F.concat("cols", F.array("_c"))).alias("cols"),
                       (F.col("length") + F.col("_w")).alias("length")))
        kept = (ext.groupBy("g", "last", "cols").agg(F.min(F.struct("length", "path")).alias("_b"))
                .select("g", "_b.path", "last", "cols", "_b.length").join(onward, ["g", "last"]))
        if best is not None:
            bound = best.select("g", F.col("length").alias("_bound"))
            kept = kept.join(bound, "g", "left").where(F.col("_bound").isNull() | (F.col("length") + F.col("_onward") <= F.col("_bound")))
        kept = cut_lineage(kept.select("g", "path", "last", "cols", "length"))
        arrived = kept.where(F.col("last") == target)
        cand = arrived if best is None else best.unionByName(arrived)
        best = cut_lineage(cand.groupBy("g").agg(F.min(F.struct("length", "path", "cols")).alias("_b"))
                           .select("g", "_b.path", F.lit(target).cast("long").alias("last"), "_b.cols", "_b.length"))
        frontier = kept.where(F.col("last") != target)
        if frontier.isEmpty():
            break
    return best.select("g", "path", (F.size("path") - 1).alias("hops"), "length", F.col("cols").alias("colours"))


# -- colouring ---------------------------------------------------------------------------------

def greedy_vertex_colouring(vertices: DataFrame, edges: DataFrame, blocks: int | None = None,
                            block_edges: int = 1_000_000) -> DataFrame:
    """Greedy colouring in ascending id: each vertex gets the lowest colour from 1 not used by a
    lower-id neighbour.

    Vertices are cut into ranges of consecutive ids with about ``block_edges`` edges to lower ids each (or into
    ``blocks`` ranges) and coloured range by range. A join over all tasks looks up the final colours of neighbours
    in lower ranges and keeps each colour once per vertex; one task then applies the greedy rule to the range.
    So every edge is read in one round only, and what a task holds is bounded by the range, not by the graph.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "colouring")
    g_type = vertices.schema["g"].dataType.simpleString()
    schema = f"g {g_type}, v bigint, colour int"
    lower = number_rows(_simple_undirected(edges).select("g", F.col("dst").alias("v"), F.col("src").alias("u")), ["g", "v", "u"], name="_pos")
    size = -(-lower.count() // blocks) or 1 if blocks else block_edges
    block = cut_lineage(lower.groupBy("g", "v").agg(F.floor((F.min("_pos") - 1) / size).cast("int").alias("_blk")))
    numbers = sorted(r[0] for r in block.select("_blk").distinct().collect())
    # vertices with no lower neighbour have colour 1
    (vertices.select("g", F.col("id").cast("bigint").alias("v")).distinct().join(block, ["g", "v"], "left_anti")
     .withColumn("colour", F.lit(1)).write.parquet(f"{folder}/colours/block=-1"))
    of_u = block.select("g", F.col("v").alias("u"), F.col("_blk").alias("_of_u"))
    (lower.join(block, ["g", "v"]).join(of_u, ["g", "u"], "left")
     .select("g", "v", "u", "_blk", F.coalesce(F.col("_of_u") == F.col("_blk"), F.lit(False)).alias("_inner"))
     .repartitionByRange("_blk", "g", "v", "u").write.partitionBy("_blk").parquet(f"{folder}/edges"))
    for number in numbers:
        own = spark.read.schema(f"g {g_type}, v bigint, u bigint, _inner boolean").parquet(f"{folder}/edges/_blk={number}")
        known = spark.read.schema(schema).parquet(f"{folder}/colours").select("g", F.col("v").alias("u"), "colour")
        taken = own.where(~F.col("_inner")).join(known, ["g", "u"]).select("g", "v", "colour").distinct()
        rows = (taken.select("g", "v", F.lit(0).cast("bigint").alias("u"), "colour")
                .unionByName(own.where("_inner").select("g", "v", "u", F.lit(0).alias("colour"))))
        (rows.repartition(1).sortWithinPartitions("g", "v").mapInPandas(_greedy_block, schema)
         .write.parquet(f"{folder}/colours/block={number}"))
    colour = spark.read.schema(schema).parquet(f"{folder}/colours").select("g", "v", "colour")
    counts = colour.groupBy("g").agg(F.countDistinct("colour").cast("int").alias("colours"))
    return colour.join(counts, "g").select("g", F.col("v").alias("vertex"), "colour", "colours")


def _greedy_block(batches):
    """Greedy rule over one range of vertices, sorted by (g, v): a row names a colour taken by a lower
    neighbour or, with colour 0, the lower neighbour ``u`` of the same range, which has its colour by then."""
    assigned: dict = {}
    current, used = None, set()
    for pdf in batches:
        done = []
        for g, v, u, colour in zip(pdf["g"].tolist(), pdf["v"].tolist(), pdf["u"].tolist(), pdf["colour"].tolist()):
            if (g, v) != current:
                if current is not None:
                    assigned[current] = _mex_of(used)
                    done.append((*current, assigned[current]))
                current, used = (g, v), set()
            used.add(colour or assigned[g, u])
        if done:
            yield pd.DataFrame(done, columns=["g", "v", "colour"])
    if current is not None:
        yield pd.DataFrame([(*current, _mex_of(used))], columns=["g", "v", "colour"])


def _mex_of(used: set) -> int:
    c = 1
    while c in used:
        c += 1
    return c


def edge_colouring(edges: DataFrame, seed: int = 7) -> DataFrame:
    """Proper edge colouring of the undirected graph with colours 1..k, k <= 2*maxdegree - 1.

    Each round every uncoloured edge draws a few seeded random colours and proposes the first that
    is free at both ends; at each end the lowest-ranked proposal of a colour wins, and an edge keeps
    its colour when it wins at both ends. The draws double from round to round while the open edges
    dwindle. All joins are keyed by vertex and colour, so the edges of a hub spread over the tasks.
    Colours are finally renumbered densely so they run from 1 without gaps.
    """
    und = cut_lineage(_simple_undirected(edges))
    deg = both_directions(und).groupBy("g", "src").agg(F.count(F.lit(1)).alias("d"))
    palette = deg.groupBy("g").agg((2 * F.max("d") - 1).alias("_p"))
    todo = cut_lineage(und.join(palette, "g").withColumn("_rank", uniform(seed, "g", "src", "dst")))
    done = und.select("g", "src", "dst", F.lit(1).alias("colour")).limit(0)
    for rnd in count():
        if todo.isEmpty():
            break
        draws = todo.withColumn("_draw", F.explode(F.sequence(F.lit(1), F.lit(2 ** min(rnd, 6)))))
        free = draws.withColumn("colour", (F.floor(uniform(f"{seed}:{rnd}", "g", "src", "dst", "_draw") * F.col("_p")) + 1).cast("int"))
        if rnd:
            used = both_directions(done).select("g", "src", "colour")
            free = (free.join(used, ["g", "src", "colour"], "left_anti")
                    .join(used.withColumnRenamed("src", "dst"), ["g", "dst", "colour"], "left_anti"))
        proposed = cut_lineage(free.groupBy("g", "src", "dst", "_rank").agg(F.min_by("colour", "_draw").alias("colour")))
        ends = proposed.withColumn("_end", F.explode(F.array("src", "dst")))
        won = (ends.groupBy("g", "_end", "colour").agg(F.min(F.struct("_rank", "src", "dst")).alias("_w"))
               .groupBy("g", "_w.src", "_w.dst", "colour").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 2)
               .select("g", "src", "dst", "colour"))
        won = cut_lineage(won)
        done = cut_lineage(done.unionByName(won))
        todo = cut_lineage(todo.join(won, ["g", "src", "dst"], "left_anti"))
    dense = rank_within_groups(done.select("g", "colour").distinct(), ["g"], ["colour"], rank="_new").select("g", "colour", "_new")
    return done.join(dense, ["g", "colour"]).select("g", "src", "dst", F.col("_new").cast("int").alias("colour"))
