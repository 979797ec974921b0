"""The landed weather feed: ETL to a flat table, daily series, and reading-level preparation.

``observations`` holds one landed current-weather document per row. Re-landed copies share a
``doc_id``; a re-fetched reading has a new ``doc_id`` but the same city ``id`` and ``dt``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import mask as _mask
from ..functions.columns import normal, uniform
from ..functions.ordering import number_rows, rank_within_groups
from ..operators import nested, training
from ..operators import relational as rel
from ..session import cut_lineage, work_dir
from ..sources import files
from ..sources.tables import Tables

KELVIN = 273.15
TEMPERATURES = ["main_temp", "main_feels_like", "main_temp_min", "main_temp_max"]

OBSERVATION_SCHEMA = (
    "doc_id bigint, base string, visibility int, dt bigint, timezone int, id int, name string, cod int, "
    "coord struct<lon:double,lat:double>, "
    "main struct<temp:double,feels_like:double,temp_min:double,temp_max:double,pressure:int,humidity:int,"
    "sea_level:int,grnd_level:int>, "
    "wind struct<speed:double,deg:int>, clouds struct<all:int>, "
    "sys struct<type:string,id:int,country:string,sunrise:bigint,sunset:bigint>, "
    "weather array<struct<id:int,main:string,description:string,icon:string>>, landed_at timestamp")

# The typed target table of the feed: 29 columns, dots of the document paths replaced by "_".
TARGET = [
    ("base", "string"), ("visibility", "int"), ("dt", "bigint"), ("timezone", "int"), ("id", "int"),
    ("name", "string"), ("cod", "int"), ("coord_lon", "decimal(11,8)"), ("coord_lat", "decimal(11,8)"),
    ("main_temp", "decimal(10,2)"), ("main_feels_like", "decimal(10,2)"), ("main_temp_min", "decimal(10,2)"),
    ("main_temp_max", "decimal(10,2)"), ("main_pressure", "int"), ("main_humidity", "int"),
    ("main_sea_level", "int"), ("main_grnd_level", "int"), ("wind_speed", "decimal(10,2)"), ("wind_deg", "int"),
    ("clouds_all", "int"), ("sys_type", "string"), ("sys_id", "int"), ("sys_country", "string"),
    ("sys_sunrise", "bigint"), ("sys_sunset", "bigint"), ("weather_id", "int"), ("weather_main", "string"),
    ("weather_description", "string"), ("weather_icon", "string"),
]
# Measured values are rounded to their type; coordinates and codes must fit it exactly.
ROUNDED = ["main_temp", "main_feels_like", "main_temp_min", "main_temp_max", "wind_speed"]


# -- ETL steps -------------------------------------------------------------------------------

def observation_dedup(obs: DataFrame) -> DataFrame:
    """One document per reading (city ``id``, ``dt``): the first landed, then the smallest doc_id."""
    first = rel.first_by_key(obs.select("id", "dt", "landed_at", "doc_id"), ["id", "dt"], ["landed_at", "doc_id"])
    return first.select("id", "dt", "doc_id", "landed_at")


def observation_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_dedup(Tables(spark, root).observations)


OBSERVATION_DEDUP_SQL = """
SELECT id, dt, doc_id, landed_at FROM observations
QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY landed_at, doc_id) = 1
"""


def flatten_observations(obs: DataFrame) -> DataFrame:
    """Every nested object as ``parent_field`` columns; the weather array and landed_at are left aside."""
    return nested.flatten_structs(obs, exclude=["weather", "landed_at"])


def observation_flatten_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_observations(Tables(spark, root).observations)


OBSERVATION_FLATTEN_SQL = """
SELECT doc_id, base, visibility, dt, timezone, id, name, cod, coord.lon, coord.lat,
       main.temp, main.feels_like, main.temp_min, main.temp_max, main.pressure, main.humidity, main.sea_level,
       main.grnd_level, wind.speed, wind.deg, clouds."all", sys.type, sys.id, sys.country, sys.sunrise, sys.sunset
FROM observations
"""


def weather_rows(obs: DataFrame) -> DataFrame:
    """One row per document and weather element, the parent's keys repeated on each."""
    return nested.explode_records(obs, "weather", "weather_", ["doc_id", "id", "name", "dt"], position="weather_pos")


def observation_weather_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return weather_rows(Tables(spark, root).observations)


OBSERVATION_WEATHER_ROWS_SQL = """
SELECT doc_id, id, name, dt, CAST(pos - 1 AS INTEGER) AS weather_pos, w.id, w.main, w.description, w.icon
FROM (SELECT *, CASE WHEN len(weather) > 0 THEN weather ELSE [NULL] END AS ws FROM observations)
CROSS JOIN LATERAL (SELECT unnest(ws) AS w, CASE WHEN len(weather) > 0 THEN generate_subscripts(ws, 1) END AS pos)
"""


def celsius(obs: DataFrame) -> DataFrame:
    """The four Kelvin temperatures of each reading in Celsius, unrounded."""
    return obs.select("doc_id", "id", "dt",
                      *[(F.col(f"main.{f}") - KELVIN).alias(f"{f}_c") for f in ["temp", "feels_like", "temp_min", "temp_max"]])


def observation_celsius_job(spark: SparkSession, root: str) -> DataFrame:
    return celsius(Tables(spark, root).observations)


OBSERVATION_CELSIUS_SQL = """
SELECT doc_id, id, dt, main.temp - 273.15, main.feels_like - 273.15, main.temp_min - 273.15, main.temp_max - 273.15
FROM observations
"""


def flat_readings(obs: DataFrame) -> DataFrame:
    """Flattened documents joined with their weather elements (parents repeated), in Celsius."""
    flat = nested.flatten_structs(obs, exclude=["landed_at"])
    exploded = nested.explode_records(flat, "weather", "weather_", [c for c in flat.columns if c != "weather"],
                                      position="weather_pos")
    return nested.convert_units(exploded, TEMPERATURES, -KELVIN)


def conform_readings(obs: DataFrame) -> nested.Conformed:
    """The 29 typed target columns; rows that do not fit go to rejects with the failing column."""
    return nested.conform(flat_readings(obs), TARGET, ROUNDED)


def observation_conform_job(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The conforming readings; the others are written with their failing column to the folder
    ``rejects``, by default a new one in the work folder."""
    conformed = conform_readings(Tables(spark, root).observations)
    conformed.rejects.write.parquet(rejects or work_dir(spark, "rejected-readings"))
    return conformed.rows


def _target_select(prefix: str = "") -> str:
    exprs = {
        "coord_lon": "CAST(round(CAST(coord.lon AS DECIMAL(38,12)), 8) AS DECIMAL(11,8))",
        "coord_lat": "CAST(round(CAST(coord.lat AS DECIMAL(38,12)), 8) AS DECIMAL(11,8))",
        "wind_speed": "CAST(round(CAST(wind.speed AS DECIMAL(38,12)), 2) AS DECIMAL(10,2))",
        "clouds_all": 'clouds."all"',
    }
    for t, f in zip(TEMPERATURES, ["temp", "feels_like", "temp_min", "temp_max"]):
        exprs[t] = f"CAST(round(CAST(main.{f} - 273.15 AS DECIMAL(38,12)), 2) AS DECIMAL(10,2))"
    out = []
    for name, _ in TARGET:
        if name in exprs:
            out.append(f"{exprs[name]} AS {name}")
        elif name.startswith("weather_"):
            out.append(f"w.{name[8:]} AS {name}")
        elif "_" in name and name.split("_")[0] in ("main", "wind", "sys"):
            parent, field = name.split("_", 1)
            out.append(f"{parent}.{field} AS {name}")
        else:
            out.append(name)
    return ", ".join(out)


EXPLODED_CTE = """
ex AS (
  SELECT o.*, w FROM (SELECT *, CASE WHEN len(weather) > 0 THEN weather ELSE [NULL] END AS ws FROM observations) o
  CROSS JOIN LATERAL (SELECT unnest(o.ws) AS w)
)"""

OBSERVATION_CONFORM_SQL = f"WITH {EXPLODED_CTE} SELECT {_target_select()} FROM ex"


CSV_COLUMNS = ["doc_id", "base", "visibility", "dt", "timezone", "id", "name", "cod", "main_temp", "main_humidity",
               "wind_speed", "sys_country"]


def observation_csv_round_trip(spark: SparkSession, obs: DataFrame, folder: str) -> DataFrame:
    """Flattened readings → headered CSV → read back with the schema → Parquet; returns the Parquet rows."""
    flat = flatten_observations(obs)
    files.write_csv(flat, f"{folder}/csv")
    return files.csv_to_parquet(spark, f"{folder}/csv", f"{folder}/parquet", flat.schema).select(*CSV_COLUMNS)


def observation_csv_to_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_csv_round_trip(spark, Tables(spark, root).observations, work_dir(spark, "observation_csv"))


OBSERVATION_CSV_TO_PARQUET_SQL = """
SELECT doc_id, base, visibility, dt, timezone, id, name, cod, main.temp, main.humidity, wind.speed, sys.country
FROM observations
"""


def observation_json_round_trip(spark: SparkSession, obs: DataFrame, folder: str) -> DataFrame:
    """Land every document as JSON text and read the folder back with the fixed nested schema."""
    files.write_json_documents(obs, folder)
    back = files.read_json_documents(spark, folder, OBSERVATION_SCHEMA)
    return back.select("doc_id", "dt", "id", "name", F.col("main.temp").alias("main_temp"),
                       F.when(F.col("weather").isNull(), F.lit(None).cast("int"))
                       .otherwise(F.size("weather")).alias("weather_count"), "landed_at")


def observation_json_landing_job(spark: SparkSession, root: str) -> DataFrame:
    return observation_json_round_trip(spark, Tables(spark, root).observations, work_dir(spark, "observation_json"))


OBSERVATION_JSON_LANDING_SQL = """
SELECT doc_id, dt, id, name, main.temp, CAST(len(weather) AS INTEGER), landed_at FROM observations
"""


def create_weather_table(spark: SparkSession, table: str) -> None:
    """Create the typed 29-column ``weather_data`` table if it does not exist."""
    cols = ", ".join(f"`{n}` {t.upper()}" for n, t in TARGET)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet")


def append_weather(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Create the table if absent, append ``rows`` and read the table back through SQL."""
    create_weather_table(spark, table)
    rows.select(*[n for n, _ in TARGET]).write.insertInto(table)
    return spark.sql(f"SELECT * FROM {table}")


def observation_sql_append_job(spark: SparkSession, root: str) -> DataFrame:
    """One append of the conformed readings into a new, empty ``weather_data`` table."""
    database = f"weather_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    back = append_weather(spark, conform_readings(Tables(spark, root).observations).rows, f"{database}.weather_data")
    return back.select("dt", "id", "name", "main_temp", "coord_lon", "weather_main")


OBSERVATION_SQL_APPEND_SQL = f"""
SELECT dt, id, name, main_temp, coord_lon, weather_main FROM ({OBSERVATION_CONFORM_SQL})
"""


# -- readings: cod 200, first landed per (id, dt) ----------------------------------------------

FEATURES = ["temp_c", "humidity", "pressure", "wind_speed", "clouds_all"]
PRECIPITATION = ["Rain", "Drizzle", "Snow", "Thunderstorm"]
DRY = ["Clear", "Clouds"]


def readings(obs: DataFrame) -> DataFrame:
    """Valid readings (cod 200), one per city and time: the first landed, then smallest doc_id.

    Columns: doc_id, id, dt, timezone, the five features and ``label`` (main of the first
    weather element, null when there is none).
    """
    valid = obs.where(F.col("cod") == 200).select(
        "id", "dt", "landed_at", "doc_id", "timezone",
        (F.col("main.temp") - KELVIN).alias("temp_c"), F.col("main.humidity").alias("humidity"),
        F.col("main.pressure").alias("pressure"), F.col("wind.speed").alias("wind_speed"),
        F.col("clouds.all").alias("clouds_all"),
        F.try_element_at("weather", F.lit(1)).getField("main").alias("label"))
    return rel.first_by_key(valid, ["id", "dt"], ["landed_at", "doc_id"]).drop("landed_at")


READINGS_CTE = """
rd AS (
  SELECT doc_id, id, dt, timezone, main.temp - 273.15 AS temp_c, main.humidity AS humidity, main.pressure AS pressure,
         wind.speed AS wind_speed, clouds."all" AS clouds_all, weather[1].main AS label
  FROM observations WHERE cod = 200
  QUALIFY row_number() OVER (PARTITION BY id, dt ORDER BY landed_at, doc_id) = 1
)"""


def precipitation(label: Column) -> Column:
    """1 for rain, drizzle, snow or thunderstorm; 0 for clear or clouds; else null."""
    return (F.when(label.isin(PRECIPITATION), F.lit(1)).when(label.isin(DRY), F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


PRECIP_CASE = ("CASE WHEN label IN ('Rain', 'Drizzle', 'Snow', 'Thunderstorm') THEN 1 "
              "WHEN label IN ('Clear', 'Clouds') THEN 0 END")


def encode_labels(rd: DataFrame) -> DataFrame:
    """Condition names to 0..k-1 in code-point order; readings without a label are left out."""
    classes = number_rows(rd.select("label").where(F.col("label").isNotNull()).distinct(), ["label"], "_idx")
    return (rd.where(F.col("label").isNotNull()).join(classes, "label")
            .select("doc_id", "label", (F.col("_idx") - 1).cast("int").alias("label_index")))


def encode_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_labels(readings(Tables(spark, root).observations))


ENCODE_LABELS_SQL = f"""
WITH {READINGS_CTE}
SELECT doc_id, label, CAST(dense_rank() OVER (ORDER BY label COLLATE "C") - 1 AS INTEGER) FROM rd WHERE label IS NOT NULL
"""


def map_labels(rd: DataFrame, mapping: dict[str, int] | None = None) -> DataFrame:
    """Readings per class that ``mapping`` gives their condition, null for conditions it does not name.

    By default rain, drizzle, snow and thunderstorm are 1, clear and clouds 0.
    """
    mapping = dict.fromkeys(PRECIPITATION, 1) | dict.fromkeys(DRY, 0) if mapping is None else mapping
    pairs = [F.lit(x) for pair in mapping.items() for x in pair]
    label = F.create_map(*pairs)[F.col("label")] if pairs else F.lit(None)
    return rd.groupBy(label.cast("int").alias("precip")).agg(F.count(F.lit(1)).alias("readings"))


def map_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return map_labels(readings(Tables(spark, root).observations))


MAP_LABELS_SQL = f"WITH {READINGS_CTE} SELECT {PRECIP_CASE} AS precip, count(*) FROM rd GROUP BY 1"


def stratified_split(rd: DataFrame, seed: int = 42, train_share: float = 0.75) -> DataFrame:
    """Seeded train/test split that keeps each class's share (null labels form a class).

    Within each class, readings are ranked by a seeded hash of doc_id; the first
    round(n * share) are train. Ranking is global and skew-safe, so one dominant class is fine.
    """
    keyed = rd.select("doc_id", "label", uniform(seed, "doc_id").alias("_u"))
    ranked = rank_within_groups(keyed, ["label"], ["_u", "doc_id"])
    quota = F.round(F.col("group_size") * F.lit(train_share))
    return ranked.select("doc_id", "label",
                         F.when(F.col("group_rank") <= quota, F.lit("train")).otherwise(F.lit("test")).alias("split"))


def stratified_split_job(spark: SparkSession, root: str) -> DataFrame:
    return stratified_split(readings(Tables(spark, root).observations))


def holdout_split(rd: DataFrame) -> DataFrame:
    """Per city, readings by (dt, doc_id): the last floor(n/4) are validation, the rest train."""
    ranked = rank_within_groups(rd.select("doc_id", "id", "dt"), ["id"], ["dt", "doc_id"])
    held = F.col("group_rank") > F.col("group_size") - F.floor(F.col("group_size") / 4)
    return ranked.select("doc_id", "id", "dt",
                         F.when(held, F.lit("validation")).otherwise(F.lit("train")).alias("split"))


def holdout_split_job(spark: SparkSession, root: str) -> DataFrame:
    return holdout_split(readings(Tables(spark, root).observations))


HOLDOUT_SPLIT_SQL = f"""
WITH {READINGS_CTE},
r AS (SELECT doc_id, id, dt, row_number() OVER (PARTITION BY id ORDER BY dt, doc_id) AS k, count(*) OVER (PARTITION BY id) AS n FROM rd)
SELECT doc_id, id, dt, CASE WHEN k > n - floor(n / 4) THEN 'validation' ELSE 'train' END FROM r
"""


def fit_standard(rd: DataFrame, train: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each feature over non-null training values."""
    rows = rd.join(train.select("doc_id"), "doc_id", "left_semi")
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    return {c: (stats[f"m_{c}"], stats[f"s_{c}"]) for c in FEATURES}


def apply_standard(rd: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """z = (x - mean) / std per feature; 0 when std is 0, null when x is null."""
    cols = []
    for c in FEATURES:
        mean, std = stats[c]
        if mean is None:
            z = F.lit(None).cast("double")
        elif not std:
            z = F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            z = (F.col(c) - F.lit(mean)) / F.lit(std)
        cols.append(z.alias(c))
    return rd.select("doc_id", *cols)


def standard_scale(rd: DataFrame) -> DataFrame:
    """Z-scores fitted on the training rows (all but each city's latest quarter), applied to all."""
    split = holdout_split(rd)
    stats = fit_standard(rd, split.where(F.col("split") == "train"))
    z = apply_standard(rd, stats)
    names = {"temp_c": "temp_z", "humidity": "humidity_z", "pressure": "pressure_z",
             "wind_speed": "wind_speed_z", "clouds_all": "clouds_z"}
    return z.select("doc_id", *[F.col(c).alias(names[c]) for c in FEATURES])


def standard_scale_job(spark: SparkSession, root: str) -> DataFrame:
    return standard_scale(readings(Tables(spark, root).observations))


STANDARD_SCALE_SQL = f"""
WITH {READINGS_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY dt, doc_id) AS k, count(*) OVER (PARTITION BY id) AS n FROM rd),
tr AS (SELECT * FROM r WHERE k <= n - floor(n / 4)),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in FEATURES)} FROM tr)
SELECT doc_id, {", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END" for c in FEATURES)}
FROM rd, s
"""


def mask_cells(rd: DataFrame, seed: int = 42, share: float = 0.1) -> DataFrame:
    """Blank each non-null feature cell independently with probability ``share`` (seeded per cell)."""
    return rd.select("doc_id", *[_mask(F.col(c), uniform(seed, "doc_id", F.lit(c)) < share).alias(c) for c in FEATURES])


def mask_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return mask_cells(readings(Tables(spark, root).observations))


def add_noise(rd: DataFrame, seed: int = 42, sigma: float = 0.02) -> DataFrame:
    """Each non-null feature as double plus a seeded normal draw with standard deviation ``sigma``."""
    return rd.select("doc_id", *[(F.col(c).cast("double") + F.lit(sigma) * normal(seed, "doc_id", F.lit(c))).alias(c)
                                 for c in FEATURES])


def add_noise_job(spark: SparkSession, root: str) -> DataFrame:
    return add_noise(readings(Tables(spark, root).observations))


# -- scoring and evaluation --------------------------------------------------------------------

# Default weights of the fixed logistic precipitation model, in FEATURES order, and its bias.
SCORE_WEIGHTS = (0.03, 0.01, -0.002, 0.05, 0.01)
SCORE_BIAS = 0.5


def score_batch(rd: DataFrame, weights=SCORE_WEIGHTS, bias: float = SCORE_BIAS, threshold: float = 0.5) -> DataFrame:
    """Logistic score of every reading and a 0/1 call strictly above ``threshold``; null features give nulls."""
    z = F.lit(bias)
    for w, c in zip(weights, FEATURES):
        z = z + F.lit(w) * F.col(c)
    score = 1.0 / (1.0 + F.exp(-z))
    return rd.select("doc_id", "label", score.alias("score")).select(
        "doc_id", "label", "score",
        F.when(F.col("score").isNull(), F.lit(None)).otherwise((F.col("score") > threshold).cast("int"))
        .cast("int").alias("prediction"))


def score_batch_job(spark: SparkSession, root: str) -> DataFrame:
    return score_batch(readings(Tables(spark, root).observations)).select("doc_id", "score", "prediction")


_Z_EXPR = f"{SCORE_BIAS} + " + " + ".join(f"{w} * {c}" for w, c in zip(SCORE_WEIGHTS, FEATURES))
SCORED_CTE = f"""{READINGS_CTE},
sc AS (SELECT doc_id, {PRECIP_CASE} AS y, 1.0 / (1.0 + exp(-({_Z_EXPR}))) AS score FROM rd),
pr AS (SELECT doc_id, y, score, CASE WHEN score IS NULL THEN NULL WHEN score > 0.5 THEN 1 ELSE 0 END AS p FROM sc)"""

SCORE_BATCH_SQL = f"WITH {SCORED_CTE} SELECT doc_id, score, p FROM pr"


def labelled_scores(rd: DataFrame) -> DataFrame:
    """Scored readings with the binary precipitation label; rows with a null label or score dropped."""
    scored = score_batch(rd)
    return (scored.select("doc_id", precipitation(F.col("label")).alias("y"), "score", "prediction")
            .where(F.col("y").isNotNull() & F.col("score").isNotNull()))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts for each (label, prediction) pair over 0 and 1, empty cells as 0. One pass."""
    agg = scored.agg(*[F.count_if((F.col("y") == a) & (F.col("prediction") == b)).alias(f"c{a}{b}")
                       for a in (0, 1) for b in (0, 1)])
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{a}{b}").alias("readings"))
                      for a in (0, 1) for b in (0, 1)])
    return agg.select(F.inline(cells)).select(F.col("label").cast("int"), F.col("prediction").cast("int"),
                                              F.col("readings").cast("long"))


def confusion_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return confusion_matrix(labelled_scores(readings(Tables(spark, root).observations)))


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED_CTE}, g AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(label, prediction))
SELECT g.label, g.prediction, (SELECT count(*) FROM pr WHERE pr.y = g.label AND pr.p = g.prediction AND pr.score IS NOT NULL)
FROM g
"""


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, and precision, recall and F1 of class 1; a zero denominator gives 0."""
    tp, fp, fn = (F.count_if((F.col("y") == 1) & (F.col("prediction") == 1)),
                  F.count_if((F.col("y") == 0) & (F.col("prediction") == 1)),
                  F.count_if((F.col("y") == 1) & (F.col("prediction") == 0)))
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("y") == F.col("prediction")).alias("_ok"),
                     tp.alias("_tp"), fp.alias("_fp"), fn.alias("_fn"))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)
    precision = ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return (agg.select("rows", ratio(F.col("_ok"), F.col("rows")).alias("accuracy"), precision.alias("precision"),
                       recall.alias("recall"))
            .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))


def classification_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return classification_metrics(labelled_scores(readings(Tables(spark, root).observations)))


CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_CTE},
a AS (SELECT count(*) AS n, count_if(y = p) AS ok, count_if(y = 1 AND p = 1) AS tp, count_if(y = 0 AND p = 1) AS fp,
             count_if(y = 1 AND p = 0) AS fn FROM pr WHERE y IS NOT NULL AND score IS NOT NULL),
b AS (SELECT n, CASE WHEN n = 0 THEN 0.0 ELSE ok / n END AS acc,
             CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec FROM a)
SELECT n, acc, prec, rec, CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END FROM b
"""


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve, ties counted half (Mann-Whitney with mid-ranks).

    Scores are ranked by the distributed numbering; tied scores share their mean rank, found
    with an aggregate per distinct score, so no group or window holds all rows.
    """
    numbered = number_rows(scored.select("doc_id", "y", "score"), ["score", "doc_id"], "_r")
    per_score = numbered.groupBy("score").agg(((F.min("_r") + F.max("_r")) / 2.0).alias("_mid"),
                                              F.count_if(F.col("y") == 1).alias("_pos"))
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == 1).alias("n1"))
    pos_rank = per_score.agg(F.sum(F.col("_mid") * F.col("_pos")).alias("rs"))
    n, n1 = totals.first()
    n0 = n - n1
    rs = pos_rank.first()["rs"]
    auc = None if n1 == 0 or n0 == 0 else (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0)
    return scored.sparkSession.createDataFrame([(n, auc)], "rows bigint, auc double")


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    return roc_auc(labelled_scores(readings(Tables(spark, root).observations)))


ROC_AUC_SQL = f"""
WITH {SCORED_CTE}, x AS (SELECT y, score, rank() OVER (ORDER BY score) AS lo, count(*) OVER (PARTITION BY score) AS c
                         FROM pr WHERE y IS NOT NULL AND score IS NOT NULL),
m AS (SELECT y, lo + (c - 1) / 2.0 AS mid FROM x),
s AS (SELECT count(*) AS n, count_if(y = 1) AS n1, sum(CASE WHEN y = 1 THEN mid ELSE 0 END) AS rs FROM m)
SELECT n, CASE WHEN n1 = 0 OR n = n1 THEN NULL ELSE (rs - n1 * (n1 + 1) / 2.0) / (n1 * (n - n1)) END FROM s
"""


def log_loss(scored: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    term = -(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(term).alias("loss"))


def log_loss_job(spark: SparkSession, root: str) -> DataFrame:
    return log_loss(labelled_scores(readings(Tables(spark, root).observations)))


LOG_LOSS_SQL = f"""
WITH {SCORED_CTE}, c AS (SELECT y, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM pr WHERE y IS NOT NULL AND score IS NOT NULL)
SELECT count(*), avg(-(y * ln(p) + (1 - y) * ln(1 - p))) FROM c
"""

# -- daily series and forecasting --------------------------------------------------------------


def interpolate_linear(df: DataFrame, key: str, position: str, value: str) -> DataFrame:
    """Fill null ``value`` linearly by ``position`` within each ``key``.

    Inner gaps take the straight line between the nearest known neighbours; leading gaps stay
    null and trailing gaps repeat the last known value. Adds ``filled`` for filled rows.
    """
    # Both neighbours come from running frames (the next known value is the last one seen when
    # walking backwards); a frame running to the partition's end would be re-aggregated for
    # every row, quadratic in the series length.
    before = Window.partitionBy(key).orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(F.col(position).desc()).rowsBetween(Window.unboundedPreceding, 0)
    known_pos = F.when(F.col(value).isNotNull(), F.col(position))
    with_edges = df.select("*",
                           F.last(value, ignorenulls=True).over(before).alias("_pv"),
                           F.last(known_pos, ignorenulls=True).over(before).alias("_pp"),
                           F.last(value, ignorenulls=True).over(after).alias("_nv"),
                           F.last(known_pos, ignorenulls=True).over(after).alias("_np"))
    line = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col(position) - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    filled_value = (F.when(F.col(value).isNotNull(), F.col(value))
                    .when(F.col("_pv").isNull(), F.lit(None))
                    .when(F.col("_nv").isNull(), F.col("_pv"))
                    .otherwise(line))
    return (with_edges.withColumn("filled", F.col(value).isNull() & filled_value.isNotNull())
            .withColumn(value, filled_value).drop("_pv", "_pp", "_nv", "_np"))


def daily_city_weather(rd: DataFrame) -> DataFrame:
    """Daily mean Celsius temperature per city, every day from its first to its last day with a
    value; missing days filled linearly. The series per city is bounded by the calendar span,
    so the per-city windows stay small whatever the reading volume."""
    # counted from the epoch, so the session's time zone plays no part
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor((F.col("dt") + F.col("timezone")) / 86400).cast("int"))
    daily = (rd.select("id", day.alias("day"), "temp_c").groupBy("id", "day")
             .agg(F.avg("temp_c").alias("temp_c")))
    spans = (daily.where(F.col("temp_c").isNotNull()).groupBy("id")
             .agg(F.min("day").alias("_a"), F.max("day").alias("_b")))
    calendar = spans.select("id", F.explode(F.sequence("_a", "_b")).alias("day"))
    full = calendar.join(daily, ["id", "day"], "left")
    full = full.withColumn("_pos", F.datediff("day", F.lit("1970-01-01")))
    return interpolate_linear(full, "id", "_pos", "temp_c").select("id", "day", "temp_c", "filled")


def daily_city_weather_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_city_weather(readings(Tables(spark, root).observations))


DAILY_CITY_WEATHER_SQL = f"""
WITH {READINGS_CTE},
d AS (SELECT id, CAST(to_timestamp(dt + timezone) AT TIME ZONE 'UTC' AS DATE) AS day, avg(temp_c) AS t FROM rd GROUP BY 1, 2),
sp AS (SELECT id, min(day) AS a, max(day) AS b FROM d WHERE t IS NOT NULL GROUP BY id),
cal AS (SELECT id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM sp),
f AS (SELECT cal.id, cal.day, d.t FROM cal LEFT JOIN d ON d.id = cal.id AND d.day = cal.day),
e AS (SELECT *, last_value(CASE WHEN t IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
             last_value(t IGNORE NULLS) OVER (PARTITION BY id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
             first_value(CASE WHEN t IS NOT NULL THEN day END IGNORE NULLS) OVER (PARTITION BY id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
             first_value(t IGNORE NULLS) OVER (PARTITION BY id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv FROM f)
SELECT id, day, CASE WHEN t IS NOT NULL THEN t ELSE pv + (nv - pv) * date_diff('day', pd, day) / date_diff('day', pd, nd) END
       AS temp_c, t IS NULL AS filled FROM e
"""


def lag_windows(daily: DataFrame, w: int = 1, horizon: int = 2) -> DataFrame:
    """Examples per city: ``x`` = w consecutive daily values from ``day``, ``y`` = the value
    ``horizon`` days after the window's last; a city with n days gives max(0, n - w - horizon + 1)."""
    order = Window.partitionBy("id").orderBy("day")
    ahead = Window.partitionBy("id").orderBy("day").rowsBetween(0, w - 1)
    return (daily.select("id", "day", F.collect_list("temp_c").over(ahead).alias("x"),
                         F.lead("temp_c", w - 1 + horizon).over(order).alias("y"),
                         F.lead("day", w - 1 + horizon).over(order).alias("_y_day"))
            .where(F.col("_y_day").isNotNull() & (F.size("x") == w)).drop("_y_day"))


def lag_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return lag_windows(daily_city_weather(readings(Tables(spark, root).observations)))


LAG_WINDOWS_SQL = f"""
SELECT id, day, [temp_c] AS x, y FROM (
  SELECT id, day, temp_c, lead(temp_c, 2) OVER w AS y, lead(day, 2) OVER w AS yd
  FROM ({DAILY_CITY_WEATHER_SQL}) WINDOW w AS (PARTITION BY id ORDER BY day)
) WHERE yd IS NOT NULL
"""


def regression_metrics(pred: DataFrame) -> DataFrame:
    """Examples, MSE, MAE and R² (null when y has no variance) of ``prediction`` against ``y``."""
    err = F.col("prediction") - F.col("y")
    agg = pred.agg(F.count(F.lit(1)).alias("examples"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                   F.var_pop("y").alias("_v"))
    return agg.select("examples", "mse", "mae",
                      F.when(F.col("_v") == 0, F.lit(None).cast("double")).otherwise(1 - F.col("mse") / F.col("_v")).alias("r2"))


def persistence(examples: DataFrame) -> DataFrame:
    """The naive forecast: the last value of the window."""
    return examples.withColumn("prediction", F.element_at("x", -1))


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return regression_metrics(persistence(lag_windows_job(spark, root)))


def forecast_split(examples: DataFrame) -> DataFrame:
    """Mark the last fifth (rounded down) of each city's examples by day as held out."""
    order = Window.partitionBy("id").orderBy("day")
    n = F.count(F.lit(1)).over(Window.partitionBy("id"))
    k = F.row_number().over(order)
    return examples.withColumn("held_out", k > n - F.floor(n / 5))


def train_forecaster(examples: DataFrame) -> DataFrame:
    """One linear regression over all cities' windows (MLlib, fitted on the non-held-out rows),
    scored on the held-out rows. Features are the window values plus the sine and cosine of the
    day of year, so the model learns the seasonal drift that a plain persistence forecast misses."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    angle = 2 * 3.141592653589793 * F.dayofyear("day") / 365.25
    season = F.array(F.sin(angle), F.cos(angle))
    # one materialisation: the fit makes several passes and must not rebuild the daily series each time
    data = cut_lineage(forecast_split(examples).withColumn("features", array_to_vector(F.concat("x", season))))
    train = data.where(~F.col("held_out"))
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0).fit(train)
    scored = model.transform(data.where(F.col("held_out")))
    return scored.select("id", "day", "y", "prediction")


def train_forecaster_job(spark: SparkSession, root: str) -> DataFrame:
    return train_forecaster(lag_windows_job(spark, root))


REGRESSION_METRICS_SQL = f"""
SELECT count(*), avg((x[1] - y) * (x[1] - y)), avg(abs(x[1] - y)),
       CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - avg((x[1] - y) * (x[1] - y)) / var_pop(y) END
FROM ({LAG_WINDOWS_SQL})
"""


# -- condition classifier ----------------------------------------------------------------------

def classifier_rows(rd: DataFrame) -> tuple[DataFrame, int]:
    """Readings with all five features and a label: ``doc_id``, scaled features (fitted on training rows),
    the encoded label and the holdout flag. Returns the rows and the class count.

    Features are rounded to nine decimals: the last bits of their means depend on the order of summation."""
    complete = rd.where(F.col("label").isNotNull())
    for c in FEATURES:
        complete = complete.where(F.col(c).isNotNull())
    split = holdout_split(complete)
    stats = fit_standard(complete, split.where(F.col("split") == "train"))
    z = apply_standard(complete, stats)
    codes = encode_labels(complete)
    n_classes = codes.agg(F.max("label_index")).first()[0] + 1
    rows = (z.join(codes.select("doc_id", F.col("label_index").alias("label")), "doc_id")
            .join(split.select("doc_id", (F.col("split") == "train").alias("is_train")), "doc_id")
            .select("doc_id", F.array(*[F.round(F.col(c).cast("double"), 9) for c in FEATURES]).alias("features"), "label", "is_train"))
    return rows, n_classes


def train_classifier_job(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Loss and validation accuracy per epoch of the condition classifier under three optimisers."""
    rows, n_classes = classifier_rows(readings(Tables(spark, root).observations))
    return training.train_classifier(rows, len(FEATURES), n_classes, seed=seed, key="doc_id")


def compare_models_job(spark: SparkSession, root: str) -> DataFrame:

    return training.last_epoch_table(train_classifier_job(spark, root))


# -- incremental ingestion -----------------------------------------------------------------

def observation_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Land every document of ``observations`` in a new landing folder, ingest it with the
    streaming pipeline into a new ``weather_data`` table, and return the flat rows written."""
    from ..streaming.observations import ObservationIngest, land_documents

    folder = work_dir(spark, "observation_ingest")
    database = f"weather_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    land_documents(Tables(spark, root).observations, f"{folder}/landing")
    ingest = ObservationIngest(spark, f"{folder}/landing", f"{folder}/out", f"{folder}/checkpoint",
                               table=f"{database}.weather_data")
    ingest.run()
    return ingest.rows()


OBSERVATION_INGEST_SQL = f"""
WITH ex AS (
  SELECT o.*, w, CAST(CASE WHEN len(o.weather) > 0 THEN pos - 1 END AS INTEGER) AS weather_pos
  FROM (SELECT *, CASE WHEN len(weather) > 0 THEN weather ELSE [NULL] END AS ws FROM observations) o
  CROSS JOIN LATERAL (SELECT unnest(o.ws) AS w, generate_subscripts(o.ws, 1) AS pos)
)
SELECT DISTINCT doc_id, weather_pos, {_target_select()} FROM ex WHERE cod = 200
"""


# -- evaluation of a trained binary head ---------------------------------------------------------

def binary_report(scored: DataFrame) -> DataFrame:
    """Per split: rows, accuracy, precision, recall, F1, ROC AUC and log loss of class 1.

    Each figure is one aggregate over the split's rows; only those scalars reach the driver.
    """
    rows = []
    for split in [r[0] for r in scored.select("split").distinct().orderBy("split").collect()]:
        part = scored.where(F.col("split") == split)
        m = classification_metrics(part).first()
        auc = roc_auc(part).first()["auc"]
        loss = log_loss(part).first()["loss"]
        rows.append((split, m["rows"], m["accuracy"], m["precision"], m["recall"], m["f1"], auc, loss))
    return scored.sparkSession.createDataFrame(
        rows, "split string, rows bigint, accuracy double, precision double, recall double, f1 double, "
              "auc double, loss double")


def train_embedding_head(rows: DataFrame, id_col: str, features_col: str, label_col: str,
                         hidden: int = 128, seed: int = 42, max_iter: int = 100) -> DataFrame:
    """Train a binary head on a frozen embedding column and report train and held-out metrics."""
    _, scored = training.train_binary_head(rows, id_col, features_col, label_col, hidden=hidden, seed=seed,
                                           max_iter=max_iter)
    return binary_report(scored)


# -- feed health ---------------------------------------------------------------------------------

def landing_delay(obs: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per city: distinct documents, how many landed later than ``late_after_hours`` after their
    reading, and the mean and largest delay in hours. Copies of a document count once."""
    docs = obs.select("doc_id", "id", "name", "dt", "landed_at").dropDuplicates(["doc_id"])
    hours = (F.unix_micros("landed_at") / 1e6 - F.col("dt")) / 3600.0
    return (docs.withColumn("_h", hours).groupBy("id", "name")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.count_if(F.col("_h") > late_after_hours).alias("late_documents"),
                 F.avg("_h").alias("mean_delay_hours"), F.max("_h").alias("max_delay_hours")))


def landing_delay_job(spark: SparkSession, root: str) -> DataFrame:
    return landing_delay(Tables(spark, root).observations)


LANDING_DELAY_SQL = """
WITH d AS (SELECT DISTINCT doc_id, id, name, dt, landed_at FROM observations),
h AS (SELECT id, name, (epoch_us(landed_at) / 1e6 - dt) / 3600.0 AS hrs FROM d)
SELECT id, name, count(*), count_if(hrs > 24.0), avg(hrs), max(hrs) FROM h GROUP BY 1, 2
"""


# -- climate -------------------------------------------------------------------------------------

def monthly_climate(rd: DataFrame) -> DataFrame:
    """Temperature of each city and month, and how far its mean lies from the city's mean for that calendar month.

    Months follow the city's own clock. Each year counts equally in the norm, whatever its readings.
    """
    local_day = F.date_add(F.lit("1970-01-01").cast("date"),
                           F.floor((F.col("dt") + F.coalesce("timezone", F.lit(0))) / 86400).cast("int"))
    months = (rd.where("temp_c IS NOT NULL").groupBy("id", F.trunc(local_day, "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("temp_c").alias("mean_c"), F.min("temp_c").alias("min_c"),
                   F.max("temp_c").alias("max_c")))
    normal_c = F.avg("mean_c").over(Window.partitionBy("id", F.month("month")))  # one row per year
    return months.withColumn("normal_c", normal_c).withColumn("anomaly_c", F.col("mean_c") - F.col("normal_c"))


def monthly_climate_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_climate(readings(Tables(spark, root).observations))


MONTHLY_CLIMATE_SQL = f"""
WITH {READINGS_CTE}, m AS (
  SELECT id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((dt + coalesce(timezone, 0)) / 86400) AS INTEGER)) AS DATE) AS month,
         count(*) AS readings, avg(temp_c) AS mean_c, min(temp_c) AS min_c, max(temp_c) AS max_c
  FROM rd WHERE temp_c IS NOT NULL GROUP BY 1, 2
)
SELECT *, avg(mean_c) OVER w, mean_c - avg(mean_c) OVER w FROM m WINDOW w AS (PARTITION BY id, month(month))
"""


# -- transfer quotes ---------------------------------------------------------------------------

def transfer_quotes(answers: DataFrame) -> DataFrame:
    """Flat route quotes from answered transfer requests (``request_id``, ``status``, ``response``).

    One row per element of the answer's top-level list ``routes``; answers with another status than 200, that aren't
    valid JSON or have no such list give none. A field that is absent, null or of another JSON type is null. ``cheapest``
    marks the lowest price of a request for a destination, ties included; quotes without a destination compare
    with each other.
    """
    answer = F.try_parse_json("response")
    routes = F.try_variant_get(answer, "$.routes", "array<variant>")
    is_list = F.schema_of_variant(F.try_variant_get(answer, "$.routes", "variant")).startswith("ARRAY")
    # a number is not text, and text is not a number
    of_kind = lambda v, path, type_, kinds: F.when(
        F.regexp_like(F.schema_of_variant(F.try_variant_get(v, path, "variant")), F.lit(f"^({kinds})")),
        F.try_variant_get(v, path, type_))
    numbers = "BIGINT|DECIMAL|DOUBLE"
    quotes = (answers.where("status = 200").select("request_id", answer.alias("answer"), F.when(is_list, routes).alias("routes"))
              .select("request_id", "answer", F.posexplode("routes").alias("position", "route"))
              .select("request_id", "position", of_kind("answer", "$.dispatchDate", "string", "STRING").try_cast("date").alias("dispatch_date"),
                      of_kind("route", "$.destinationId", "bigint", "BIGINT").alias("destination_id"),
                      of_kind("route", "$.carrier", "string", "STRING").alias("carrier"),
                      of_kind("route", "$.days", "int", "BIGINT").alias("days"),
                      of_kind("route", "$.price", "double", numbers).alias("price"),
                      of_kind("answer", "$.currency", "string", "STRING").alias("currency")))
    lowest = F.min("price").over(Window.partitionBy("request_id", "destination_id"))
    return quotes.withColumn("cheapest", F.coalesce(F.col("price") == lowest, F.lit(False)))


def transfer_quotes_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the quotes as Parquet at ``path`` (without one, in a new work folder) and return them."""
    path = path or work_dir(spark, "transfer-quotes")
    transfer_quotes(Tables(spark, root).http_exchanges).write.parquet(path)
    return spark.read.parquet(path)


TRANSFER_QUOTES_SQL = """
WITH answers AS (
  SELECT request_id, json(response) AS a FROM http_exchanges
  WHERE status = 200 AND json_valid(response) AND json_type(json(response), '$.routes') = 'ARRAY'
), quotes AS (
  SELECT request_id, CAST(i AS INTEGER) AS position, json_extract(a, '$.routes[' || i || ']') AS r, a
  FROM answers, LATERAL (SELECT unnest(range(CAST(json_array_length(a, '$.routes') AS BIGINT))) AS i)
), flat AS (
  SELECT request_id, position,
    CASE WHEN json_type(a, '$.dispatchDate') = 'VARCHAR' THEN TRY_CAST(a->>'$.dispatchDate' AS DATE) END AS dispatch_date,
    CASE WHEN json_type(r, '$.destinationId') LIKE '%BIGINT' THEN CAST(r->>'$.destinationId' AS BIGINT) END AS destination_id,
    CASE WHEN json_type(r, '$.carrier') = 'VARCHAR' THEN r->>'$.carrier' END AS carrier,
    CASE WHEN json_type(r, '$.days') LIKE '%BIGINT' THEN CAST(r->>'$.days' AS INTEGER) END AS days,
    CASE WHEN json_type(r, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(r->>'$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(a, '$.currency') = 'VARCHAR' THEN a->>'$.currency' END AS currency
  FROM quotes
)
SELECT *, coalesce(price = min(price) OVER (PARTITION BY request_id, destination_id), false) FROM flat
"""
