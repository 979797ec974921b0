"""Reference, constraint and profile checks against DuckDB SQL; catalogue round trips."""

import pytest
from pyspark.sql import Row

from weft.operators import integrity as ig
from weft.plans import quality
from weft.sources import catalogue

from .conftest import compare_with_sql, data_root, duck, rows_of

CASES = [
    (quality.check_foreign_keys_job, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_constraints_job, quality.CHECK_CONSTRAINTS_SQL),
    (quality.catalogue_tables_job, quality.CATALOGUE_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_counts(spark, scale):
    root = data_root(scale)
    got = {(r[0], r[1]): r for r in rows_of(quality.profile_table_job(spark, root))}
    con = duck(root)
    for table in quality.PROFILED:
        cols = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        rows = con.execute(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        distinct = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})").fetchall()[0][0]
        for c in cols:
            nn = con.execute(f'SELECT count("{c}") FROM {table}').fetchall()[0][0]
            r = got[(table, c)]
            assert (r[3], r[4], r[5]) == (rows, nn, rows - distinct), (table, c)


def test_constraints_count_every_repeat(spark):
    df = spark.createDataFrame([Row(k=1, s="wn"), Row(k=1, s="wn"), Row(k=1, s="xx"), Row(k=None, s=None), Row(k=2, s=" wn")])
    out = rows_of(ig.constraint_violations("t", ig.violating_rows(df, [ig.not_null("k"), ig.allowed("s", ["wn"])], "k"), "k"))
    assert sorted(out, key=str) == sorted([("t", "unique", "k", 1)] * 3 + [("t", "not_null", "k", None),
                                          ("t", "allowed_values", "s", 1), ("t", "allowed_values", "s", 2)], key=str)


def test_catalogue_truncate_and_drop(spark):
    df = spark.createDataFrame([Row(id=3, v="c"), Row(id=1, v="a"), Row(id=2, v="b")])
    catalogue.load_sorted(spark, "cat_test", "things", df)
    catalogue.load_sorted(spark, "cat_test", "things", df)
    assert spark.table("cat_test.things").count() == 3
    assert "things" in catalogue.list_tables(spark, "cat_test")
    catalogue.truncate_table(spark, "cat_test", "things")
    assert spark.table("cat_test.things").count() == 0
    catalogue.drop_table(spark, "cat_test", "things")
    assert "things" not in catalogue.list_tables(spark, "cat_test")
