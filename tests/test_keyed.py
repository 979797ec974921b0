"""Stored tables that are merged batch by batch, and the jobs built on them."""

import os

from weft.operators import relational as rel
from weft.plans import atelier
from weft.sources.keyed import KeyedTable

from .conftest import assert_same, data_root, rows_of

SCHEMA = "id long, name string, version int"


def files(path):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def upsert(stored, batch):
    return batch if stored is None else rel.upsert_latest(stored, batch, "id", "version")


def test_a_batch_leaves_other_ranges_alone(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", span=10)
    table.merge(spark.createDataFrame([(i, f"n{i}", 1) for i in range(1000)], SCHEMA), upsert)
    before, placed = files(table.path), table.ranges()
    assert len(placed) == 100
    batch = spark.createDataFrame([(i, "new", 2) for i in range(495, 505)] + [(2000, "new", 1)], SCHEMA)
    rows = table.merge(batch, upsert)
    assert {k for k, folder in table.ranges().items() if placed.get(k) != folder} == {49, 50, 200}
    assert before.items() <= files(table.path).items()
    assert rows.count() == 1001 and {r["id"] for r in rows.where("name = 'new'").collect()} == {*range(495, 505), 2000}
    after = files(table.path)
    assert_same(rows_of(table.merge(batch, upsert)), rows_of(rows))
    assert files(table.path) == after


def test_patches_and_deletes_in_a_stored_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id", span=2)
    table.merge(spark.createDataFrame([(i, f"n{i}", 1) for i in (-3, 0, 1, 2, 3, None, None)], SCHEMA), lambda _, b: b)
    patch = spark.createDataFrame([(1, "patched"), (77, "unknown")], "id long, name string")
    table.merge(patch, lambda stored, batch: rel.update_by_key(stored, batch, "id"))
    table.merge(patch.where("id = 77"), lambda stored, batch: rel.update_by_key(stored, batch, "id"))
    gone = spark.createDataFrame([(2,), (3,), (-3,)], "id long")
    rows = table.merge(gone, lambda stored, batch: rel.delete_by_key(stored, "id", batch))
    assert_same(rows_of(rows), [(0, "n0", 1), (1, "patched", 1), (None, "nNone", 1), (None, "nNone", 1)])
    copy = table.copy_to(str(tmp_path / "copy"))
    assert_same(rows_of(copy.rows()), rows_of(rows))
    assert len(files(copy.path)) < len(files(table.path))


def test_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    assert table.rows() is None
    merged = table.merge(spark.createDataFrame([], SCHEMA), upsert)
    assert merged.columns == ["id", "name", "version"] and merged.count() == 0
    table.merge(spark.createDataFrame([(1, "a", 1)], SCHEMA), upsert)
    assert table.merge(spark.createDataFrame([(1,)], "id long"), lambda s, b: rel.delete_by_key(s, "id", b)).count() == 0


def test_a_merge_that_fails_changes_nothing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path / "t"), "id")
    first = rows_of(table.merge(spark.createDataFrame([(1, "a", 1)], SCHEMA), upsert))
    batch = spark.createDataFrame([(1, "b", 2), (2, "b", 2)], SCHEMA)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "_commit", stop)
        try:
            table.merge(batch, upsert)
        except RuntimeError:
            pass
    assert rows_of(table.rows()) == first
    assert_same(rows_of(table.merge(batch, upsert)), [(1, "b", 2), (2, "b", 2)])


def test_order_tables_merge_the_feed_in_any_order(spark, tmp_path):
    root = data_root("odd")
    feed = spark.read.parquet(f"{root}/tailoring_orders.parquet")
    late, early = feed.where("status LIKE '%pend%'"), feed.where("status IS NULL OR status NOT LIKE '%pend%'")
    for job, combine in ((atelier.order_history_job, atelier.order_history), (atelier.order_current_state_job, atelier.order_current_state)):
        table = KeyedTable(spark, str(tmp_path / combine.__name__), "order_id", span=500)
        for batch in (early, late, early):
            merged = table.merge(batch, combine)
        expected = rows_of(combine(None, feed))
        assert_same(rows_of(merged), expected)
        stored = files(table.path)
        assert_same(rows_of(job(spark, root, table.path)), expected)  # the job finds its rows merged already
        assert files(table.path) == stored
