"""Seeded table and graph generators built from the existing tables.

Tables grow with ``spark.range``; every random value is a hash of the seed, the row id and a
field tag, so the same parameters give the same rows on any cluster layout. Graphs take the
tailors as their vertex set.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import uniform
from ..functions.ordering import number_rows
from ..operators import generators as gen
from ..sources.tables import Tables

# Invented word lists for generated people: given names, family names, streets and towns.
GIVEN_NAMES = ["Alina", "Boris", "Clara", "Dmitri", "Elena", "Fedor", "Galina", "Hugo", "Irina", "Jonas",
               "Анна", "Борис", "Вера", "Глеб", "Дарья", "Егор", "Жанна", "Илья"]
FAMILY_NAMES = ["Petrova", "Larsen", "Orlov", "Novak", "Sokolova", "Weber", "Kuznets", "Moreau",
                "Иванов", "Смирнова", "Волков", "Зайцева", "Морозов", "Лебедева"]
STREETS = ["Linden", "Harbour", "Mill", "Birch", "Station", "Orchard", "Садовая", "Лесная", "Речная", "Полевая"]
TOWNS = ["Northbrook", "Eastvale", "Southmere", "Westford", "Старград", "Новоречье", "Заозёрск"]

# Defaults of generated atelier orders.
ORDER_STATUSES = ["completed", "in_progress", "pending"]
ORDER_YEAR_START = _dt.date(2024, 1, 1)
ORDER_YEAR_END = _dt.date(2024, 12, 31)


def _pick(words: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(w) for w in words])
    return F.element_at(arr, (F.floor(u * len(words)) + 1).cast("int"))


def _int_between(u: Column, low: int, high: int) -> Column:
    """A uniform integer in [low, high] from a uniform draw in [0, 1)."""
    return (F.floor(u * (high - low + 1)) + low).cast("long")


def generate_people(spark: SparkSession, after_id: int, n: int, seed: int,
                    first_date: _dt.date, last_date: _dt.date) -> DataFrame:
    """``n`` invented people numbered ``after_id + 1 .. after_id + n`` with a date in the range."""
    if last_date < first_date:
        raise ValueError("empty date range")
    days = (last_date - first_date).days + 1
    ids = spark.range(after_id + 1, after_id + n + 1).withColumnRenamed("id", "person_id")

    def u(tag: str) -> Column:
        return uniform(f"{seed}:{tag}", "person_id")

    phone = F.format_string("+7 9%02d %03d-%02d-%02d", _int_between(u("p1"), 0, 99), _int_between(u("p2"), 0, 999),
                            _int_between(u("p3"), 0, 99), _int_between(u("p4"), 0, 99))
    address = F.format_string("%s, %s street %d, flat %d", _pick(TOWNS, u("town")), _pick(STREETS, u("street")),
                              _int_between(u("house"), 1, 120), _int_between(u("flat"), 1, 300))
    return ids.select(
        "person_id",
        F.concat_ws(" ", _pick(GIVEN_NAMES, u("given")), _pick(FAMILY_NAMES, u("family"))).alias("full_name"),
        address.alias("address"), phone.alias("phone"),
        F.date_add(F.lit(first_date), _int_between(u("date"), 0, days - 1).cast("int")).alias("birth_date"))


def generate_people_job(spark: SparkSession, root: str, n: int = 1000, seed: int = 42,
                        first_date: _dt.date = _dt.date(1950, 1, 1),
                        last_date: _dt.date = _dt.date(2005, 12, 31)) -> DataFrame:
    """People numbered after the largest existing patron id (after 0 when there are none)."""
    top = Tables(spark, root).patrons.agg(F.max("patron_id")).first()[0]
    return generate_people(spark, int(top or 0), n, seed, first_date, last_date)


def _numbered(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Distinct keys numbered 1..count in key order, and the count."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    numbered = number_rows(keys, [key], name="_idx")
    return numbered, numbered.count()


def generate_orders(spark: SparkSession, patrons: DataFrame, tailors: DataFrame, models: DataFrame,
                    fabrics: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` atelier orders with ids 1..n sampling existing patrons, tailors, models and fabrics.

    Each reference is a uniform draw of a position in the numbered key list, joined back to it,
    so dimensions of any size are sampled without collecting them. Half the orders use the
    client's own fabric (material cost 0); otherwise the cost is metres times the fabric price.
    """
    orders = spark.range(1, n + 1).withColumnRenamed("id", "order_id")

    def u(tag: str) -> Column:
        return uniform(f"{seed}:{tag}", "order_id")

    dims = {"patron_id": patrons, "tailor_id": tailors, "model_id": models, "fabric_id": fabrics}
    for key, table in dims.items():
        numbered, count = _numbered(table, key)
        if count == 0:
            return spark.createDataFrame([], _ORDER_SCHEMA)
        orders = (orders.withColumn("_idx", _int_between(u(key), 1, count))
                  .join(numbered, "_idx").drop("_idx"))
    prices = fabrics.select("fabric_id", "price_meter").dropDuplicates(["fabric_id"])
    span = (ORDER_YEAR_END - ORDER_YEAR_START).days
    start = F.date_add(F.lit(ORDER_YEAR_START), _int_between(u("start"), 0, span).cast("int"))
    status = _pick(ORDER_STATUSES, u("status"))
    staged = (orders.join(prices, "fabric_id", "left")
              .withColumn("status", status).withColumn("start_date", start)
              .withColumn("consume", _int_between(u("consume"), 10, 40) / 10.0)
              .withColumn("tailor_cost", _int_between(u("tailor"), 1500, 5000).cast("double")))
    days_left = F.datediff(F.lit(ORDER_YEAR_END), F.col("start_date"))
    end = F.when(F.col("status") == "completed",
                 F.date_add("start_date", F.floor(u("end") * (days_left + 1)).cast("int")))
    material = F.when(u("own_fabric") < 0.5, F.lit(0.0)).otherwise(F.col("consume") * F.col("price_meter"))
    staged = (staged.withColumn("end_date", end).withColumn("material_cost", material)
              .withColumn("total_cost", F.col("material_cost") + F.col("tailor_cost")))
    paid = F.when(F.col("status") == "completed", F.col("total_cost")).otherwise(
        F.floor(u("paid") * (F.floor("total_cost") + 1)).cast("double"))
    staged = staged.withColumn("paid", paid)
    pay_status = (F.when(F.col("paid") == F.col("total_cost"), "paid")
                  .when(F.col("paid") > 0, "partial").otherwise("unpaid"))
    return staged.select("order_id", "patron_id", "tailor_id", "model_id", "fabric_id", "status", "start_date",
                         "end_date", "consume", "material_cost", "tailor_cost", "total_cost", "paid",
                         pay_status.alias("pay_status"))


_ORDER_SCHEMA = ("order_id long, patron_id long, tailor_id long, model_id long, fabric_id long, status string, "
                 "start_date date, end_date date, consume double, material_cost double, tailor_cost double, "
                 "total_cost double, paid double, pay_status string")


def generate_orders_job(spark: SparkSession, root: str, n: int = 10000, seed: int = 42) -> DataFrame:
    t = Tables(spark, root)
    return generate_orders(spark, t.patrons, t.tailors, t.garment_models, t.fabrics, n, seed)


# -- random graphs over the tailors ------------------------------------------------------------

def _tailor_positions(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    positions = gen.vertex_positions(Tables(spark, root).tailors, "tailor_id")
    return positions, positions.count()


def erdos_renyi_edges_job(spark: SparkSession, root: str, p: float = 0.03, seed: int = 42) -> DataFrame:
    positions, n = _tailor_positions(spark, root)
    return gen.erdos_renyi(positions, n, p, seed)


def barabasi_albert_edges_job(spark: SparkSession, root: str, m: int = 2, seed: int = 42) -> DataFrame:
    positions, n = _tailor_positions(spark, root)
    return gen.barabasi_albert(positions, n, m, seed)


def watts_strogatz_edges_job(spark: SparkSession, root: str, k: int = 4, p: float = 0.1,
                             seed: int = 42) -> DataFrame:
    positions, n = _tailor_positions(spark, root)
    return gen.watts_strogatz(positions, n, k, p, seed).select("src", "dst")


def grid_edges_job(spark: SparkSession, root: str, m: int | None = None, seed: int = 42) -> DataFrame:
    positions, n = _tailor_positions(spark, root)
    width = m if m is not None else max(1, math.isqrt(n - 1) + 1 if n > 0 else 1)
    return gen.grid(positions, n, width, seed)
