"""Graph searches against plain searches of small made-up graphs, and the rounds that they take."""

import random
from collections import Counter

import numpy as np
import pytest

from weft.operators import graph, graph_algorithms as ga
from weft.plans import handoff

from .conftest import assert_same, duck, data_root, rows_of

SCHEMA = "g int, src long, dst long, weight long"


def random_edges(draw, graphs, vertices, edges):
    return [(g, draw.randrange(vertices), draw.randrange(vertices), draw.randrange(9)) for g in range(graphs) for _ in range(edges)]


def least_distances(edges, ids):
    """{(g, src, dst): least weight} by relaxing every edge until nothing changes."""
    out = {(g, v, v): 0 for g, v in ids}
    changed = True
    while changed:
        changed = False
        for (g, s, v), d in list(out.items()):
            for h, a, b, w in edges:
                if h == g and a == v and d + w < out.get((g, s, b), 1e9):
                    out[g, s, b], changed = d + w, True
    return out


@pytest.fixture
def rounds(monkeypatch):
    """Counts the tables that a search writes."""
    made = Counter()

    def counting(df, cut=ga.cut_lineage):
        made["tables"] += 1
        return cut(df)

    monkeypatch.setattr(ga, "cut_lineage", counting)
    return made


def test_distances_and_closure_of_random_graphs(spark):
    edges = random_edges(random.Random(4), 3, 14, 22)
    ids = [(g, v) for g in range(3) for v in range(14)]
    expected = least_distances(edges, ids)
    df, vertices = spark.createDataFrame(edges, SCHEMA), spark.createDataFrame(ids, "g int, id long")
    found = {(r.g, r.src, r.dst): r.distance for r in ga.distances(df, vertices).collect()}
    assert found == expected
    assert {(r.g, r.src, r.dst) for r in ga.closure(df, vertices).collect()} == set(expected)


@pytest.mark.parametrize("closed", [False, True])
def test_long_thin_graphs_take_few_rounds(spark, rounds, closed):
    length = 400
    edges = [(0, i, i + 1, 2) for i in range(length - 1)] + [(0, length - 1, 0, 2)] * closed
    df, first = spark.createDataFrame(edges, SCHEMA), spark.createDataFrame([(0, 0)], "g int, id long")
    found = {r.dst: r.distance for r in ga.distances(df, first).collect()}
    assert found == {i: 2 * i for i in range(length)} and rounds["tables"] < 60
    rounds.clear()
    assert ga.closure(df, spark.createDataFrame([(0, 0), (0, 7)], "g int, id long")).count() == 2 * length - (0 if closed else 7)
    assert rounds["tables"] < 30


def test_distances_beyond_the_first_are_found_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(ga, "MANY_SOURCES", 1)
    monkeypatch.setattr(ga, "LEVELS", 2)
    edges = [(g, a, b, w + 1) for g, a, b, w in random_edges(random.Random(6), 2, 16, 110)] + [(0, 20, 1, 5)]
    ids = [(g, v) for g in range(2) for v in range(16)] + [(0, 20), (1, 30)]
    found = {(r.g, r.src, r.dst): r.distance for r in ga.distances(spark.createDataFrame(edges, SCHEMA), spark.createDataFrame(ids, "g int, id long")).collect()}
    assert found == least_distances(edges, ids)


def test_distances_of_all_pairs_write_no_row_for_each_pair(spark, monkeypatch):
    n, draw, written = 1100, random.Random(8), []
    edges = [(0, a, draw.randrange(n), draw.randrange(1, 3)) for a in range(n) for _ in range(12)]

    def counting(df, cut=ga.cut_lineage):
        out = cut(df)
        written.append(out.count())
        return out

    monkeypatch.setattr(ga, "cut_lineage", counting)
    monkeypatch.setattr(ga, "BITS_AT_ONCE", 1, raising=False)  # a pass for each block of sources
    found = ga.distances(spark.createDataFrame(edges, SCHEMA), spark.range(n).selectExpr("0 AS g", "id")).toPandas()
    least = np.full((n, n), 10**6)
    for _, a, b, w in edges:
        least[a, b] = min(least[a, b], w)
    np.fill_diagonal(least, 0)
    for k in range(n):
        np.minimum(least, least[:, k:k + 1] + least[k:k + 1], out=least)
    assert len(found) == (least < 10**6).sum() and (least[found["src"], found["dst"]] == found["distance"]).all()
    assert max(written) < len(found) / 50


def plain_hops(edges, ids):
    """Per graph: diameter, mean length and number of connected pairs, by a search from every vertex."""
    near = {}
    for g, a, b, _ in edges:
        if a != b:
            near.setdefault((g, a), set()).add(b)
            near.setdefault((g, b), set()).add(a)
    lengths = {g: [] for g, _ in ids}
    for g, start in ids:
        hops, layer = {start: 0}, [start]
        while layer:
            layer = [w for w in {w for v in layer for w in near.get((g, v), ())} if w not in hops]
            hops.update(dict.fromkeys(layer, max(hops.values()) + 1))
        lengths[g] += [d for v, d in hops.items() if v > start]
    return [(g, max(d), sum(d) / len(d), len(d)) if d else (g, None, None, 0) for g, d in lengths.items()]


@pytest.mark.parametrize("blocks_at_once", [1, 1024])
def test_hop_statistics_of_random_graphs(spark, blocks_at_once):
    draw = random.Random(9)
    edges = random_edges(draw, 2, 90, 110) + [(3, 1, 1, 1)]
    ids = [(g, v) for g in range(2) for v in range(90)] + [(3, 1), (3, 2)]
    found = ga.hop_statistics(spark.createDataFrame(ids, "g int, id long"), spark.createDataFrame(edges, SCHEMA), blocks_at_once)
    assert_same(rows_of(found), plain_hops(edges, ids))


def test_eight_metrics_of_each_year(spark):
    root = data_root("sf0.01")
    con = duck(root)
    ids = [r[0] for r in con.execute("SELECT DISTINCT tailor_id FROM tailors").fetchall()]
    moves = con.execute(f"WITH {handoff.HANDOFF_CTE} SELECT DISTINCT year(later_start), src, dst FROM moves").fetchall()
    expected = []
    for year in sorted({m[0] for m in moves}):
        pairs = {frozenset(m[1:]) for m in moves if m[0] == year}
        near = {v: {w for p in pairs if v in p for w in p if w != v} for v in ids}
        component = {}
        for v in ids:
            if v not in component:
                stack = [v]
                while stack:
                    u = stack.pop()
                    if u not in component:
                        component[u] = v
                        stack += near[u]
        triangles = {v: sum(frozenset((a, b)) in pairs for a in near[v] for b in near[v] if a < b) for v in ids}
        triples = {v: len(near[v]) * (len(near[v]) - 1) // 2 for v in ids}
        shares = [triangles[v] / triples[v] for v in ids if triples[v]]
        diameter = plain_hops([(0, *p, 1) for p in pairs], [(0, v) for v in ids])[0][1]
        values = {"vertices": len(ids), "edges": len(pairs), "density": 2 * len(pairs) / len(ids) / (len(ids) - 1),
                  "components": len(set(component.values())), "largest_component": max(Counter(component.values()).values()),
                  "avg_clustering": sum(shares) / len(shares) if shares else None,
                  "transitivity": sum(triangles.values()) / sum(triples.values()) if shares else None, "diameter": diameter}
        expected += [(k, year, v) for k, v in values.items()]
    assert_same(rows_of(handoff.compare_graphs_job(spark, root)), expected, tol=6e-5)
