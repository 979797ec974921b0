"""Budget allocation against a plain sequential fold and a brute-force optimum."""

import itertools
from decimal import ROUND_HALF_UP, Decimal

import pytest

from weft.plans import atelier

from .conftest import data_root, duck


def _gain(value: float, u: int) -> Decimal:
    exact = Decimal(repr(value)).quantize(Decimal("1e-10"), ROUND_HALF_UP)
    return (exact * Decimal(str(1 - 0.5 ** u)) / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _sequential(values: list[float], budget: int) -> tuple[list[int], Decimal]:
    """The fold one item at a time: fewest units on ties, read back from the last item."""
    f = [Decimal(0)] * (budget + 1)
    choices = []
    for v in values:
        g = [_gain(v, u) for u in range(budget + 1)]
        nf, ch = [], []
        for b in range(budget + 1):
            best, arg = None, 0
            for x in range(b + 1):
                cand = g[x] + f[b - x]
                if best is None or cand > best:
                    best, arg = cand, x
            nf.append(best)
            ch.append(arg)
        f, choices = nf, choices + [ch]
    units, b = [], budget
    for ch in reversed(choices):
        units.append(ch[b])
        b -= ch[b]
    return list(reversed(units)), f[budget]


def _brute(values: list[float], budget: int) -> Decimal:
    best = Decimal(0)
    for split in itertools.product(range(budget + 1), repeat=len(values)):
        if sum(split) <= budget:
            best = max(best, sum((_gain(v, u) for v, u in zip(values, split)), Decimal(0)))
    return best


def _tables(spark):
    # made-up shop rows for the test: ties, zero and tiny values, a patron with many orders,
    # an order of a patron that does not exist, an order without a cost row, two cost rows
    patrons = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "patron_id long")
    feed = [(1, 10), (1, 10), (1, 11), (1, 12), (2, 20), (2, 21), (3, 30), (9, 90), (4, 40)]
    feed += [(5, 500 + i) for i in range(9)]
    orders = spark.createDataFrame(feed, "patron_id long, order_id long")
    costs = [(10, 5000.0), (11, 5000.0), (12, 1234.565), (20, 0.0), (21, 0.004), (30, 99999.99), (90, 100.0),
             (30, 10.0)]
    costs += [(500 + i, 1000.0 * ((i * 7) % 5 + 1) + 0.5) for i in range(9)]
    costs = spark.createDataFrame([(i + 1, o, c) for i, (o, c) in enumerate(costs)],
                                  "cost_id long, order_id long, total_cost double")
    return patrons, orders, costs


@pytest.mark.parametrize("chunk, fan_in", [(1024, 1024), (2, 1024), (1, 1024), (1, 2), (2, 2), (1, 3)])
def test_matches_sequential_fold(spark, chunk, fan_in):
    # fan_in 2 or 3 with one- or two-item chunks scans the nine-order patron over several block levels
    patrons, orders, costs = _tables(spark)
    got = atelier.allocate_budget(patrons, orders, costs, chunk_size=chunk, fan_in=fan_in).collect()
    by_patron = {}
    for r in got:
        by_patron.setdefault(r["patron_id"], []).append(r)
    assert set(by_patron) == {1, 2, 3, 5}
    value = {}
    for r in costs.collect():
        value[r["order_id"]] = max(value.get(r["order_id"], r["total_cost"]), r["total_cost"])
    for patron, rows in by_patron.items():
        rows.sort(key=lambda r: r["order_id"])
        values = [value[r["order_id"]] for r in rows]
        units, total = _sequential(values, 7)
        assert [r["units"] for r in rows] == units
        assert all(r["total_gain"] == total for r in rows)
        assert sum(units) <= 7
        if len(values) <= 4:
            assert total == _brute(values, 7)


def test_on_shop_tables(spark):
    root = data_root("sf0.001")
    got = atelier.allocate_budget_job(spark, root).collect()
    assert got
    by_patron = {}
    for r in got:
        by_patron.setdefault(r["patron_id"], []).append(r)
    for rows in by_patron.values():
        assert sum(r["units"] for r in rows) <= 7
        assert len({r["total_gain"] for r in rows}) == 1


def test_odd_tables_match_sequential_fold(spark):
    root = data_root("odd")
    t = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ["patrons", "tailoring_orders", "order_costs"]}
    items = duck(root).execute("""
        SELECT DISTINCT o.patron_id, o.order_id, c.v FROM tailoring_orders o
        JOIN (SELECT order_id, max(total_cost) AS v FROM order_costs GROUP BY order_id) c USING (order_id)
        WHERE o.patron_id IN (SELECT patron_id FROM patrons)""").fetchall()
    by_patron = {}
    for patron, order, value in items:
        by_patron.setdefault(patron, []).append((order, value))
    got = {}
    for r in atelier.allocate_budget(t["patrons"], t["tailoring_orders"], t["order_costs"], chunk_size=3,
                                     fan_in=2).collect():
        got.setdefault(r["patron_id"], []).append(r)
    assert set(got) == set(by_patron)
    for patron, pairs in by_patron.items():
        pairs.sort()
        units, total = _sequential([v for _, v in pairs], 7)
        rows = sorted(got[patron], key=lambda r: r["order_id"])
        assert [r["order_id"] for r in rows] == [o for o, _ in pairs]
        assert [r["units"] for r in rows] == units
        assert all(r["total_gain"] == total for r in rows)
