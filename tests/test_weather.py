"""Weather feed jobs against DuckDB SQL, plus laws for the seeded and trained steps."""

import pytest
from pyspark.sql import functions as F

from weft.plans import weather as w

from .conftest import compare_with_sql, data_root, rows_of

CASES = [
    (w.observation_dedup_job, w.OBSERVATION_DEDUP_SQL),
    (w.observation_flatten_job, w.OBSERVATION_FLATTEN_SQL),
    (w.observation_weather_rows_job, w.OBSERVATION_WEATHER_ROWS_SQL),
    (w.observation_celsius_job, w.OBSERVATION_CELSIUS_SQL),
    (w.observation_conform_job, w.OBSERVATION_CONFORM_SQL),
    (w.observation_csv_to_parquet_job, w.OBSERVATION_CSV_TO_PARQUET_SQL),
    (w.observation_json_landing_job, w.OBSERVATION_JSON_LANDING_SQL),
    (w.observation_sql_append_job, w.OBSERVATION_SQL_APPEND_SQL),
    (w.encode_labels_job, w.ENCODE_LABELS_SQL),
    (w.map_labels_job, w.MAP_LABELS_SQL),
    (w.holdout_split_job, w.HOLDOUT_SPLIT_SQL),
    (w.standard_scale_job, w.STANDARD_SCALE_SQL),
    (w.score_batch_job, w.SCORE_BATCH_SQL),
    (w.confusion_matrix_job, w.CONFUSION_MATRIX_SQL),
    (w.classification_metrics_job, w.CLASSIFICATION_METRICS_SQL),
    (w.roc_auc_job, w.ROC_AUC_SQL),
    (w.log_loss_job, w.LOG_LOSS_SQL),
    (w.daily_city_weather_job, w.DAILY_CITY_WEATHER_SQL),
    (w.monthly_climate_job, w.MONTHLY_CLIMATE_SQL),
    (w.lag_windows_job, w.LAG_WINDOWS_SQL),
    (w.regression_metrics_job, w.REGRESSION_METRICS_SQL),
    (w.landing_delay_job, w.LANDING_DELAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    root = data_root(scale)
    compare_with_sql(job(spark, root), sql, root, tol=1e-6)


@pytest.fixture(scope="module")
def rd(spark):
    return w.readings(spark.read.parquet(data_root("sf0.01") + "/observations.parquet")).cache()


def test_stratified_split_keeps_shares(spark, rd):
    out = w.stratified_split(rd, seed=3)
    per = {}
    for r in out.collect():
        per.setdefault(r.label, [0, 0])[0 if r.split == "train" else 1] += 1
    for label, (tr, te) in per.items():
        assert abs(tr - round((tr + te) * 0.75)) <= 1, label
    again = {r.doc_id: r.split for r in w.stratified_split(rd.repartition(3), seed=3).collect()}
    assert again == {r.doc_id: r.split for r in out.collect()}
    assert out.count() == rd.count()


def test_mask_cells_blanks_about_a_tenth(spark, rd):
    masked = w.mask_cells(rd, seed=5)
    joined = masked.alias("m").join(rd.alias("r"), "doc_id")
    kept = blanked = 0
    for c in w.FEATURES:
        stats = joined.agg(F.count(F.col(f"r.{c}")).alias("n"), F.count(F.col(f"m.{c}")).alias("k"),
                           F.count_if(F.col(f"m.{c}").isNotNull() & (F.col(f"m.{c}") != F.col(f"r.{c}"))).alias("bad")).first()
        assert stats.bad == 0
        kept += stats.k
        blanked += stats.n - stats.k
    share = blanked / (kept + blanked)
    assert 0.08 < share < 0.12
    assert rows_of(w.mask_cells(rd, seed=5)) == rows_of(masked)


def test_add_noise_moments(spark, rd):
    noisy = w.add_noise(rd, seed=9).alias("n").join(rd.alias("r"), "doc_id")
    diffs = noisy.select(F.explode(F.array(*[(F.col(f"n.{c}") - F.col(f"r.{c}").cast("double")) for c in w.FEATURES]))
                         .alias("d")).where("d IS NOT NULL")
    s = diffs.agg(F.avg("d").alias("m"), F.stddev_pop("d").alias("s"), F.count("d").alias("n")).first()
    assert abs(s.m) < 0.003 and abs(s.s - 0.02) < 0.002


def test_forecaster_beats_persistence(spark):
    pred = w.train_forecaster_job(spark, data_root("sf0.01"))
    ex = w.forecast_split(w.lag_windows_job(spark, data_root("sf0.01"))).where("held_out")
    model_mse = pred.agg(F.avg((F.col("prediction") - F.col("y")) ** 2)).first()[0]
    naive_mse = ex.agg(F.avg((F.element_at("x", -1) - F.col("y")) ** 2)).first()[0]
    assert model_mse <= naive_mse
    assert pred.count() == ex.count()


def test_classifier_beats_majority(spark):
    root = data_root("sf0.01")
    hist = w.train_classifier_job(spark, root).collect()
    assert {r.optimizer for r in hist} == {"sgd", "momentum", "adagrad"}
    assert all(len([r for r in hist if r.optimizer == o]) == 20 for o in ("sgd", "momentum", "adagrad"))
    rows, _ = w.classifier_rows(w.readings(spark.read.parquet(root + "/observations.parquet")))
    valid = rows.where("NOT is_train").groupBy("label").count().collect()
    majority = max(r["count"] for r in valid) / sum(r["count"] for r in valid)
    for o in ("sgd", "momentum", "adagrad"):
        last = max((r for r in hist if r.optimizer == o), key=lambda r: r.epoch)
        assert last.accuracy > majority, (o, last.accuracy, majority)
