"""Values and settings that once went wrong without an error."""

import pytest
from pyspark.sql import functions as F

from weft.operators import graph, graph_algorithms, nested, relational
from weft.plans import atelier, quality, theatre, weather
from weft.session import work_dir
from weft.sources import files

from .conftest import assert_same, compare_with_sql, data_root, rows_of


def test_csv_keeps_empty_text_nulls_and_quotes_apart(spark):
    values = ["", None, '""', '"', "a,b", "line\nbreak", "\x01", "\x01\x01", " ", "null"]
    df = spark.createDataFrame(list(enumerate(values)), "i int, s string").withColumn("n", F.when(F.col("i") > 3, F.col("i")))
    path = work_dir(spark, "csv")
    files.write_csv(df, path)
    assert sorted(rows_of(files.read_csv(spark, path, df.schema))) == sorted(rows_of(df))


def test_repeated_patch_id_is_an_error(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    patch = spark.createDataFrame([(1, "c"), (1, "d")], "id long, name string")
    with pytest.raises(ValueError, match="repeated patch key 1"):
        relational.update_by_key(table, patch, "id").count()


def test_coordinates_must_fit_and_measurements_are_rounded(spark):
    df = spark.createDataFrame([(1, 10.123456789, 3.456), (2, 10.12345678, 3.456)], "id int, lon double, temp double")
    found = nested.conform(df, [("id", "int"), ("lon", "decimal(11,8)"), ("temp", "decimal(10,2)")], rounded=["temp"])
    assert rows_of(found.rows) == [(2, 10.12345678, 3.46)]
    assert [(r["id"], r["reject_column"]) for r in found.rejects.collect()] == [(1, "lon")]


def test_days_do_not_depend_on_the_session_time_zone(spark):
    root = data_root("sf0.001")
    expected = sorted(rows_of(weather.daily_city_weather_job(spark, root)))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert sorted(rows_of(weather.daily_city_weather_job(spark, root))) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_label_mapping_is_a_parameter(spark):
    rd = spark.createDataFrame([("Rain",), ("Fog",), ("Clear",), (None,)], "label string")
    assert {tuple(r) for r in weather.map_labels(rd, {"Fog": 2}).collect()} == {(2, 1), (None, 3)}
    assert {tuple(r) for r in weather.map_labels(rd).collect()} == {(1, 1), (0, 1), (None, 2)}


def test_violating_rows_are_kept_whole(spark, odd_root):
    folder = work_dir(spark, "quarantine")
    report = quality.check_constraints_job(spark, odd_root, folder)
    kept = spark.read.parquet(f"{folder}/tickets")
    assert kept.count() == report.where("table_name = 'tickets'").count() and {"price", "rule", "column_name"} <= set(kept.columns)


def test_rainbow_path_of_six_edges_is_found(spark):
    """The direct way repeats a colour, so only the long one counts."""
    chain = [(i, i + 1, 1, i) for i in range(6)] + [(0, 10, 1, 7), (10, 6, 1, 7)]
    rows = graph.keyed(spark.createDataFrame(chain, "src long, dst long, weight long, colour int"))
    found = graph_algorithms.shortest_rainbow_path(rows.drop("colour"), rows.drop("weight"), 0, 6).collect()
    assert [(r["path"], r["hops"], r["length"]) for r in found] == [([0, 1, 2, 3, 4, 5, 6], 6, 6)]


def test_hop_statistics_of_a_ring_and_a_lone_vertex(spark):
    ring = graph.keyed(spark.createDataFrame([(i, (i + 1) % 6, 1) for i in range(6)], "src long, dst long, weight long"))
    vertices = graph.keyed(spark.range(7))
    found = graph_algorithms.hop_statistics(vertices, ring).first()
    assert (found["diameter"], found["pairs"], found["mean_length"]) == (3, 15, pytest.approx(27 / 15))


def test_history_is_the_same_in_batches_any_order_or_twice(spark, odd_root):
    feed = spark.read.parquet(f"{odd_root}/tailoring_orders.parquet")
    late, early = feed.where("status LIKE '%pend%'"), feed.where("status NOT LIKE '%pend%'")
    merged = atelier.order_history(atelier.order_history(atelier.order_history(None, early), late), early)
    assert_same(rows_of(merged), rows_of(atelier.order_history(None, feed)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spectator_retention(spark, scale):
    compare_with_sql(theatre.spectator_retention_job(spark, data_root(scale)), theatre.SPECTATOR_RETENTION_SQL, data_root(scale))


def test_payment_summary_reads_only_the_columns_it_needs(spark, tiny_root):
    plan = atelier.client_payment_summary_job(spark, tiny_root)._jdf.queryExecution().executedPlan().toString()
    orders = next(line for line in plan.splitlines() if "ReadSchema" in line and "updated_at" in line)
    assert "start_date" not in orders and "model_id" not in orders and "SortAggregate" not in plan
