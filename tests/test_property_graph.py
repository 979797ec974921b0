"""Property-graph jobs against DuckDB SQL."""

import pytest

from weft.plans import property_graph as pg

from .conftest import compare_with_sql, data_root

CASES = [
    (pg.add_nodes_job, pg.ADD_NODES_SQL),
    (pg.add_edges_job, pg.ADD_EDGES_SQL),
    (pg.merge_edges_job, pg.MERGE_EDGES_SQL),
    (pg.add_linked_nodes_job, pg.ADD_LINKED_NODES_SQL),
    (pg.match_triplets_job, pg.MATCH_TRIPLETS_SQL),
    (pg.match_optional_job, pg.MATCH_OPTIONAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root)


def test_merge_twice_adds_nothing(spark):
    root = data_root("odd")
    from weft.sources.tables import Tables
    t = Tables(spark, root)
    edges = pg.material_edges(t.material_uses, t.tailoring_orders, t.fabrics)
    once = pg.merge_edges(edges.limit(0), edges)
    twice = pg.merge_edges(once, edges)
    assert once.count() == twice.count()
