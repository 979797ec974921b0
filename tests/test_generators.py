"""Seeded generators: the laws each one promises, on small vertex sets built in the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from weft.operators import generators as gen
from weft.plans import generators as plans

from .conftest import data_root


def _positions(spark, ids):
    return gen.vertex_positions(spark.createDataFrame([(i,) for i in ids], "id long"))


def _edges(df):
    return [(r["src"], r["dst"]) for r in df.collect()]


def _check_simple(edges, ids):
    assert all(s < d for s, d in edges)
    assert len(set(edges)) == len(edges)
    assert all(s in ids and d in ids for s, d in edges)


@pytest.mark.parametrize("n,p", [(60, 0.1), (200, 0.03), (30, 1.0), (30, 0.0), (1, 0.5)])
def test_erdos_renyi_laws(spark, n, p):
    ids = [10 * i + 7 for i in range(n)]  # gaps between ids, positions must still be dense
    edges = _edges(gen.erdos_renyi(_positions(spark, ids), n, p, seed=3))
    _check_simple(edges, set(ids))
    pairs = n * (n - 1) / 2
    assert abs(len(edges) - p * pairs) <= 4 * math.sqrt(pairs * p * (1 - p)) + 1e-9


def test_erdos_renyi_ignores_layout(spark):
    ids = list(range(100, 180))
    pos = _positions(spark, ids)
    one = sorted(_edges(gen.erdos_renyi(pos.repartition(1), 80, 0.2, seed=5)))
    many = sorted(_edges(gen.erdos_renyi(pos.repartition(7), 80, 0.2, seed=5)))
    assert one == many
    assert one != sorted(_edges(gen.erdos_renyi(pos, 80, 0.2, seed=6)))


def _connected(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        parent[find(s)] = find(d)
    return len({find(i) for i in ids}) == 1


@pytest.mark.parametrize("n,m", [(40, 2), (25, 3), (3, 2), (2, 2)])
def test_barabasi_albert_laws(spark, n, m):
    ids = list(range(1, n + 1))
    edges = _edges(gen.barabasi_albert(_positions(spark, ids), n, m, seed=11))
    _check_simple(edges, set(ids))
    bound = max(m * (n - m), 0)
    assert 0.9 * bound <= len(edges) <= bound
    if bound:
        assert _connected(ids, edges)


def test_barabasi_albert_prefers_high_degree(spark):
    n, m = 400, 2
    ids = list(range(n))
    edges = _edges(gen.barabasi_albert(_positions(spark, ids), n, m, seed=1))
    deg = {i: 0 for i in ids}
    for s, d in edges:
        deg[s] += 1
        deg[d] += 1
    # heavy tail: the largest degree is far above the mean of 2m
    assert max(deg.values()) >= 5 * (2 * m)
    # the same seed gives the same graph
    again = _edges(gen.barabasi_albert(_positions(spark, ids), n, m, seed=1))
    assert sorted(edges) == sorted(again)


def test_watts_strogatz_ring_when_not_rewired(spark):
    n, k = 20, 4
    ids = [i * 3 for i in range(n)]
    edges = sorted(_edges(gen.watts_strogatz(_positions(spark, ids), n, k, 0.0, seed=2)))
    ring = sorted({(min(ids[i], ids[(i + j) % n]), max(ids[i], ids[(i + j) % n]))
                   for i in range(n) for j in range(1, k // 2 + 1)})
    assert edges == ring


def test_watts_strogatz_rewires_about_p(spark):
    n, k, p = 500, 6, 0.2
    ids = list(range(n))
    df = gen.watts_strogatz(_positions(spark, ids), n, k, p, seed=9)
    edges = _edges(df)
    _check_simple(edges, set(ids))
    assert len(edges) <= n * k // 2
    total = n * k // 2
    moved = df.where("rewired").count()
    assert abs(moved / total - p) <= 4 * math.sqrt(p * (1 - p) / total)


@pytest.mark.parametrize("n,m", [(16, 4), (10, 4), (7, 3), (1, 1), (5, 10)])
def test_grid_shape(spark, n, m):
    ids = [100 + i for i in range(n)]
    rows = gen.grid(_positions(spark, ids), n, m, seed=4).collect()
    expected = set()
    for q in range(n):
        if q % m < m - 1 and q + 1 < n:
            expected.add((ids[q], ids[q + 1]))
        if q + m < n:
            expected.add((ids[q], ids[q + m]))
    assert {(r["src"], r["dst"]) for r in rows} == expected
    assert len(rows) == (n - math.ceil(n / m)) + max(n - m, 0)
    assert all(1 <= r["weight"] <= 9 for r in rows)


def test_grid_job_default_width(spark):
    root = data_root("sf0.01")
    n = spark.read.parquet(f"{root}/tailors.parquet").count()
    m = math.isqrt(n - 1) + 1
    assert plans.grid_edges_job(spark, root).count() == (n - math.ceil(n / m)) + max(n - m, 0)


def test_generate_people_laws(spark):
    root = data_root("sf0.01")
    top = spark.read.parquet(f"{root}/patrons.parquet").agg(F.max("patron_id")).first()[0]
    first, last = dt.date(1980, 2, 1), dt.date(1980, 3, 1)
    people = plans.generate_people_job(spark, root, n=500, seed=7, first_date=first, last_date=last)
    rows = people.collect()
    assert len(rows) == 500
    assert sorted(r["person_id"] for r in rows) == list(range(top + 1, top + 501))
    assert all(all(v is not None for v in r) for r in rows)
    assert all(first <= r["birth_date"] <= last for r in rows)
    again = plans.generate_people_job(spark, root, n=500, seed=7, first_date=first, last_date=last)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.repartition(5).collect()))


def test_generate_people_after_empty_table(spark):
    people = plans.generate_people(spark, 0, 3, 1, dt.date(2000, 1, 1), dt.date(2000, 1, 1))
    assert [r["person_id"] for r in people.orderBy("person_id").collect()] == [1, 2, 3]
    assert {r["birth_date"] for r in people.collect()} == {dt.date(2000, 1, 1)}


def test_generate_orders_laws(spark):
    root = data_root("sf0.01")
    orders = plans.generate_orders_job(spark, root, n=3000, seed=5)
    rows = orders.collect()
    assert sorted(r["order_id"] for r in rows) == list(range(1, 3001))
    for table, key in [("patrons", "patron_id"), ("tailors", "tailor_id"), ("garment_models", "model_id"),
                       ("fabrics", "fabric_id")]:
        known = {r[0] for r in spark.read.parquet(f"{root}/{table}.parquet").select(key).collect()}
        assert {r[key] for r in rows} <= known
    free = 0
    for r in rows:
        assert r["status"] in ("completed", "in_progress", "pending")
        assert dt.date(2024, 1, 1) <= r["start_date"] <= dt.date(2024, 12, 31)
        if r["status"] == "completed":
            assert r["start_date"] <= r["end_date"] <= dt.date(2024, 12, 31)
            assert r["paid"] == r["total_cost"]
        else:
            assert r["end_date"] is None
            assert r["paid"] == int(r["paid"]) and 0 <= r["paid"] <= math.floor(r["total_cost"])
        assert 1.0 <= r["consume"] <= 4.0 and round(r["consume"], 1) == r["consume"]
        assert r["tailor_cost"] == int(r["tailor_cost"]) and 1500 <= r["tailor_cost"] <= 5000
        assert abs(r["total_cost"] - (r["material_cost"] + r["tailor_cost"])) < 1e-9
        expected = "paid" if r["paid"] == r["total_cost"] else ("partial" if r["paid"] > 0 else "unpaid")
        assert r["pay_status"] == expected
        free += r["material_cost"] == 0
    assert 0.4 < free / len(rows) < 0.6
