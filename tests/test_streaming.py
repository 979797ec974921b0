"""Streaming ingest: equals the batch steps, adds nothing on restart, and only new documents later."""

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from weft.plans import weather
from weft.sources.keyed import KeyedTable
from weft.streaming.observations import ObservationIngest, land_documents

from .conftest import assert_same, compare_with_sql, data_root, rows_of


def _pipeline(spark):
    folder = tempfile.mkdtemp(prefix="ingest-")
    db = f"ingest_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    ingest = ObservationIngest(spark, os.path.join(folder, "landing"), os.path.join(folder, "out"),
                               os.path.join(folder, "checkpoint"), table=f"{db}.weather_data",
                               max_files_per_trigger=2)
    return ingest


def test_job_matches_sql(spark):
    for scale in ["sf0.01", "odd"]:
        root = data_root(scale)
        compare_with_sql(weather.observation_ingest_job(spark, root), weather.OBSERVATION_INGEST_SQL, root)


def test_restart_and_late_landings(spark):
    root = data_root("odd")
    obs = spark.read.parquet(f"{root}/observations.parquet")
    ingest = _pipeline(spark)
    landed = F.unix_micros("landed_at")
    cut = obs.agg(F.percentile(landed, 0.5)).first()[0]
    early = obs.where(landed <= cut)
    land_documents(early, ingest.landing)
    ingest.run(timeout_seconds=300)
    first = ingest.rows().count()
    assert first > 0
    ingest.run(timeout_seconds=300)  # restart with nothing new
    assert ingest.rows().count() == first
    # the rest lands, together with re-landings of documents already processed
    land_documents(obs.where(landed > cut).unionByName(early.limit(50)), ingest.landing)
    ingest.run(timeout_seconds=300)
    once = _pipeline(spark)
    land_documents(obs, once.landing)
    once.run(timeout_seconds=300)
    assert_same(rows_of(ingest.rows()), rows_of(once.rows()))
    # the SQL table holds the same rows, and bad documents went to quarantine
    cols = [c for c in ingest.rows().columns if c not in ("doc_id", "weather_pos")]
    assert_same(rows_of(ingest.table_rows().select(*cols)), rows_of(ingest.rows().select(*cols)))
    bad = obs.where(F.col("cod").isNull() | (F.col("cod") != 200)).select("doc_id").distinct().count()
    assert spark.read.parquet(ingest.quarantine_path).select("doc_id").distinct().count() == bad


def test_runs_keep_no_state_and_replays_add_nothing(spark):
    documents = spark.read.parquet(f"{data_root('odd')}/observations.parquet")
    ingest = _pipeline(spark)
    for part in range(3):
        land_documents(documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(3)) <= part), ingest.landing)
        ingest.run(timeout_seconds=300)
    assert not os.path.exists(os.path.join(ingest.checkpoint, "state"))
    before = rows_of(ingest.rows())
    assert ingest.rows().select("doc_id", "weather_pos").distinct().count() == len(before)
    last = max(int(name.split("=")[1]) for name in os.listdir(ingest.rows_path) if name.startswith("batch="))
    own = KeyedTable(spark, f"{ingest.output}/seen", "doc_id").rows().where(F.col("batch") == last)
    ingest._write_batch(documents.join(own, "doc_id", "left_semi").select(*documents.columns), last)  # as after a failure
    assert_same(rows_of(ingest.rows()), before)
