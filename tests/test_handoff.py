"""Handoff graph jobs against DuckDB SQL, brute-force checks and graph laws."""

import itertools
import random

import pytest
from pyspark.sql import Row

from weft.operators import graph as gr
from weft.operators import graph_algorithms as ga
from weft.plans import handoff as h

from .conftest import compare_with_sql, data_root, rows_of

CASES = [
    (h.weighted_degree_job, h.WEIGHTED_DEGREE_SQL),
    (h.heavy_vertices_job, h.HEAVY_VERTICES_SQL),
    (h.edge_weights_job, h.EDGE_WEIGHTS_SQL),
    (h.vertex_records_job, h.VERTEX_RECORDS_SQL),
    (h.incidence_matrix_job, h.INCIDENCE_MATRIX_SQL),
    (h.laplacian_job, h.LAPLACIAN_SQL),
    (h.bridge_graphs_job, h.BRIDGE_GRAPHS_SQL),
    (h.graph_size_job, h.GRAPH_SIZE_SQL),
    (h.degree_distribution_job, h.DEGREE_DISTRIBUTION_SQL),
    (h.put_edges_job, h.PUT_EDGES_SQL),
    (h.validate_walks_job, h.VALIDATE_WALKS_SQL),
    (h.reachability_job, h.REACHABILITY_SQL),
    (h.all_pairs_distances_job, h.ALL_PAIRS_DISTANCES_SQL),
    (h.shortest_paths_job, h.SHORTEST_PATHS_SQL),
    (h.connected_components_job, h.CONNECTED_COMPONENTS_SQL),
    (h.local_clustering_job, h.LOCAL_CLUSTERING_SQL),
    (h.global_clustering_job, h.GLOBAL_CLUSTERING_SQL),
    (h.path_statistics_job, h.PATH_STATISTICS_SQL),
    (h.simple_paths_job, h.SIMPLE_PATHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root)


def _random_graph(seed, n, p):
    rnd = random.Random(seed)
    return [(a, b, rnd.randint(1, 9)) for a in range(n) for b in range(n) if a != b and rnd.random() < p]


def _frames(spark, n, edges):
    v = gr.keyed(spark.createDataFrame([Row(id=i) for i in range(n)]))
    e = gr.keyed(spark.createDataFrame(edges or [(0, 0, 1)], "src long, dst long, weight long")
                 .where("src != dst"))
    return v, e


def _components(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in range(n) if find(u) == find(v)) for v in range(n)}


@pytest.mark.parametrize("seed,n,p", [(1, 12, 0.08), (2, 20, 0.05), (3, 15, 0.2), (4, 9, 0.0)])
def test_components_match_union_find(spark, seed, n, p):
    edges = _random_graph(seed, n, p)
    v, e = _frames(spark, n, edges)
    got = {r.vertex: r.component for r in ga.connected_components(v, e).collect()}
    assert got == _components(n, edges)


def _greedy(n, edges):
    adj = {i: set() for i in range(n)}
    for a, b, _ in edges:
        adj[a].add(b)
        adj[b].add(a)
    colour = {}
    for v in range(n):
        used = {colour[u] for u in adj[v] if u in colour}
        c = 1
        while c in used:
            c += 1
        colour[v] = c
    return colour


@pytest.mark.parametrize("seed,n,p", [(5, 10, 0.3), (6, 14, 0.5), (7, 8, 1.0)])
def test_vertex_colouring_is_id_order_greedy(spark, seed, n, p):
    edges = _random_graph(seed, n, p)
    v, e = _frames(spark, n, edges)
    got = {r.vertex: r.colour for r in ga.greedy_vertex_colouring(v, e).collect()}
    assert got == _greedy(n, edges)


@pytest.mark.parametrize("blocks", [1, 3, 50])
def test_vertex_colouring_any_block_count(spark, blocks):
    n = 40
    edges = _random_graph(11, n, 0.6)
    v, e = _frames(spark, n, edges)
    got = {r.vertex: r.colour for r in ga.greedy_vertex_colouring(v, e, blocks=blocks).collect()}
    assert got == _greedy(n, edges)


def test_reachability_stores_no_pairs_within_a_connected_group(spark, monkeypatch):
    n, edges = 40, _random_graph(4, 40, 0.2)
    stored, cut = [], ga.cut_lineage
    monkeypatch.setattr(ga, "cut_lineage", lambda df: stored.append(cut(df)) or stored[-1])
    v, e = _frames(spark, n, edges + [(n, 0, 1), (1, n + 1, 1)])  # one vertex leads in, one leads out
    got = {(r.src, r.dst) for r in ga.closure(e, v.unionByName(gr.keyed(spark.range(n, n + 3)))).collect()}
    inner = range(n)
    assert got == {(a, b) for a in [*inner, n] for b in [*inner, n + 1]} | {(i, i) for i in range(n, n + 3)}
    assert max(df.count() for df in stored) <= len(edges) + 2


def test_triangles_are_found_across_cells(spark):
    n, edges = 25, _random_graph(3, 25, 0.3)
    near = {frozenset(e[:2]) for e in edges}
    triangles = [t for t in itertools.combinations(range(n), 3) if all(frozenset(p) in near for p in itertools.combinations(t, 2))]
    v, e = _frames(spark, n, edges)
    got = {r.vertex: r.triangles for r in ga.triangles_per_vertex(v, e, cell_edges=20).collect()}
    assert got == {i: sum(i in t for t in triangles) for i in range(n)}


def test_triangle_cells_get_each_edge_once_per_class(spark, monkeypatch):
    n, edges = 25, _random_graph(3, 25, 0.3)
    v, e = _frames(spark, n, edges)
    dealt, group = [], type(e).groupBy

    def counted(df, *by):
        if "cell" in [c for c in by if isinstance(c, str)]:
            dealt.append(df.count())
        return group(df, *by)
    monkeypatch.setattr(type(e), "groupBy", counted)
    ga.triangles_per_vertex(v, e)
    assert dealt == [3 * len({frozenset(e[:2]) for e in edges})]


def test_vertex_colouring_takes_no_more_rounds_on_a_dense_graph(spark):
    n = 120
    context = spark.sparkContext

    def jobs(name, edges):
        v, e = _frames(spark, n, edges)
        context.setJobGroup(name, name)
        try:
            assert {r.vertex: r.colour for r in ga.greedy_vertex_colouring(v, e).collect()} == _greedy(n, edges)
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(name))

    star = jobs("colour-a-star", [(0, i, 1) for i in range(1, n)])
    assert jobs("colour-a-dense-graph", _random_graph(11, n, 0.6)) <= star + 3


def test_vertex_colouring_fixture(spark):
    pairs = "1-2 1-5 1-6 1-7 2-5 2-6 2-8 3-8 3-10 4-6 4-9 5-6 5-7 5-10 7-9 8-9".split()
    edges = [(int(a), int(b), 1) for a, b in (p.split("-") for p in pairs)]
    v = gr.keyed(spark.createDataFrame([Row(id=i) for i in range(1, 11)]))
    e = gr.keyed(spark.createDataFrame(edges, "src long, dst long, weight long"))
    got = [r.colour for r in ga.greedy_vertex_colouring(v, e).orderBy("vertex").collect()]
    assert got == [1, 2, 1, 1, 3, 4, 2, 3, 4, 2]
    glob = ga.global_clustering(v, e).collect()[0]
    assert (glob.triangles, glob.triples, glob.transitivity) == (5, 40, 0.375)


@pytest.mark.parametrize("seed,n,p", [(8, 12, 0.4), (9, 16, 0.7)])
def test_edge_colouring_laws(spark, seed, n, p):
    edges = _random_graph(seed, n, p)
    v, e = _frames(spark, n, edges)
    out = ga.edge_colouring(e).collect()
    und = {(min(a, b), max(a, b)) for a, b, _ in edges}
    assert {(r.src, r.dst) for r in out} == und
    deg = {}
    for a, b in und:
        deg[a] = deg.get(a, 0) + 1
        deg[b] = deg.get(b, 0) + 1
    seen = {}
    for r in out:
        for x in (r.src, r.dst):
            assert (x, r.colour) not in seen
            seen[(x, r.colour)] = 1
    colours = sorted({r.colour for r in out})
    assert colours == list(range(1, len(colours) + 1))
    assert len(colours) <= 2 * max(deg.values()) - 1


def test_shortest_paths_fixture(spark):
    pairs = "1-2:2 1-3:4 2-4:7 3-4:1 3-6:15 4-5:3 5-6:2".split()
    edges = [(int(s.split("-")[0]), int(s.split("-")[1].split(":")[0]), int(s.split(":")[1])) for s in pairs]
    v = gr.keyed(spark.createDataFrame([Row(id=i) for i in range(1, 7)]))
    e = gr.keyed(spark.createDataFrame(edges, "src long, dst long, weight long"))
    src = v.where("id = 1")
    got = sorted((r.dst, r.distance) for r in ga.distances(e, src).collect())
    assert got == [(1, 0), (2, 2), (3, 4), (4, 5), (5, 8), (6, 10)]
    assert ga.closure(e, v).count() == 6 + 14
    deg = sorted((r.vertex, r.degree) for r in gr.weighted_degree(v.drop("g"), e.drop("g")).collect())
    assert [d for _, d in deg] == [6, 9, 20, 11, 5, 17]


def test_simple_and_rainbow_paths(spark):
    pairs = "0-3:2 0-5:3 0-6:8 1-3:3 1-4:6 1-5:1 2-4:1 2-5:3 2-6:6 3-5:5 5-6:4".split()
    und = [(int(s.split("-")[0]), int(s.split("-")[1].split(":")[0]), int(s.split(":")[1])) for s in pairs]
    sym = und + [(b, a, w) for a, b, w in und]
    e = gr.keyed(spark.createDataFrame(sym, "src long, dst long, weight long"))
    paths = ga.simple_paths(e, 0, 4, max_hops=10).collect()
    assert len(paths) == 16
    best = min(paths, key=lambda r: (r.length, r.path))
    assert (list(best.path), best.length) == ([0, 5, 2, 4], 7)
    # every edge a different colour: the rainbow path is the plain shortest path
    colours = gr.keyed(spark.createDataFrame([(a, b, i + 1) for i, (a, b, _) in enumerate(und)],
                                             "src long, dst long, colour int"))
    ue = gr.keyed(spark.createDataFrame(und, "src long, dst long, weight long"))
    r = ga.shortest_rainbow_path(ue, colours, 0, 4).collect()[0]
    assert (list(r.path), r.length) == ([0, 5, 2, 4], 7)
    # one colour everywhere: only single edges are rainbow, and 0-4 has none
    mono = gr.keyed(spark.createDataFrame([(a, b, 1) for a, b, _ in und], "src long, dst long, colour int"))
    assert ga.shortest_rainbow_path(ue, mono, 0, 4).count() == 0


@pytest.mark.parametrize("limit", [0, 1, 2, 3, 4, 7])
def test_paths_match_brute_force(spark, limit):
    edges = _random_graph(limit, 7, 0.4)
    weight = {(a, b): w for a, b, w in edges}
    expected = set()
    for inner in range(limit):
        for middle in itertools.permutations(range(1, 6), inner):
            path = (0, *middle, 6)
            if all(step in weight for step in itertools.pairwise(path)):
                expected.add((path, len(path) - 1, sum(weight[step] for step in itertools.pairwise(path))))
    e = _frames(spark, 7, edges)[1]
    found = [(tuple(r["path"]), r["hops"], r["length"]) for r in ga.simple_paths(e, 0, 6, limit).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert [tuple(r)[1:] for r in ga.simple_paths(e, 2, 2, limit).collect()] == [([2], 0, 0)]


def test_triangles_match_brute_force(spark):
    edges = _random_graph(11, 14, 0.35)
    v, e = _frames(spark, 14, edges)
    und = {(min(a, b), max(a, b)) for a, b, _ in edges}
    tri = {x: 0 for x in range(14)}
    for a, b, c in itertools.combinations(range(14), 3):
        if (a, b) in und and (b, c) in und and (a, c) in und:
            for x in (a, b, c):
                tri[x] += 1
    got = {r.vertex: r.triangles for r in ga.triangles_per_vertex(v, e).collect()}
    assert got == tri


def test_compare_graphs_and_rainbow_run(spark):
    root = data_root("sf0.001")
    rows = rows_of(h.compare_graphs_job(spark, root))
    metrics = {r[0] for r in rows}
    assert metrics == set(h.METRICS)
    years = {r[1] for r in rows}
    assert all(sum(1 for r in rows if r[1] == y) == 8 for y in years)
    h.shortest_rainbow_path_job(spark, root).collect()
    out = h.colour_edges_job(spark, root).collect()
    assert out
