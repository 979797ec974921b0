"""Tailor-shop (atelier) reports and table changes.

Tables: patrons, tailors, garment_models, fabrics, tailoring_orders (a change feed with one row
per status an order reached), order_costs and material_uses. Reports read the orders at their
current state: the latest row per order id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import MONEY, exact_sum, money, norm, round_half_up
from ..operators import allocation as alloc
from ..operators import relational as rel
from ..session import cut_lineage, work_dir
from ..sources.keyed import KeyedTable
from ..sources.tables import Tables

ORDER_COLUMNS = ["order_id", "status", "start_date", "end_date", "patron_id", "tailor_id", "model_id", "updated_at"]


def current_orders(orders: DataFrame) -> DataFrame:
    """The latest row of each order id by ``updated_at``, with status trimmed and lower-cased."""
    latest = rel.latest_by_key(orders.select(*ORDER_COLUMNS), "order_id", "updated_at")
    return latest.withColumn("status", norm("status"))


# -- current state -------------------------------------------------------------------------

def order_current_state(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge a batch of the order feed into the stored current-state table (keyed by order id).

    A row replaces the stored version only when its ``updated_at`` is newer; exact re-sends
    and late rows with older versions change nothing, so reruns are idempotent.
    """
    feed = feed.select(*ORDER_COLUMNS).withColumn("status", norm("status"))
    if stored is None:
        stored = feed.limit(0)
    return rel.upsert_latest(stored.select(*ORDER_COLUMNS), feed, "order_id", "updated_at")


def order_current_state_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the feed into the current-state table stored at ``path`` (without one, in a new work folder)."""
    table = KeyedTable(spark, path or work_dir(spark, "current-orders"), "order_id")
    return table.merge(Tables(spark, root).tailoring_orders, order_current_state)


ORDER_CURRENT_STATE_SQL = """
SELECT order_id, lower(trim(status)) AS status, start_date, end_date, patron_id, tailor_id, model_id, updated_at
FROM tailoring_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
"""


# -- listings --------------------------------------------------------------------------------

def client_directory(patrons: DataFrame) -> DataFrame:
    """Every patron's name, address and phone, by name (code point order) then id."""
    return patrons.select("patron_id", "full_name", "address", "phone").orderBy("full_name", "patron_id")


def client_directory_job(spark: SparkSession, root: str) -> DataFrame:
    return client_directory(Tables(spark, root).patrons)


CLIENT_DIRECTORY_SQL = """
SELECT patron_id, full_name, address, phone FROM patrons ORDER BY full_name COLLATE "C", patron_id
"""


def lookup_patrons(patrons: DataFrame, ids: DataFrame) -> DataFrame:
    """Patron rows whose id is in the one-column frame ``ids``; unknown ids give nothing."""
    return rel.lookup_by_key(patrons.select("patron_id", "full_name", "address", "phone", "email", "registered_on"),
                             "patron_id", ids)


def experienced_masters(tailors: DataFrame, years: int = 8) -> DataFrame:
    """Tailors with strictly more than ``years`` of experience; null experience is left out."""
    return tailors.where(F.col("exp") > years).select("tailor_id", "full_name", "exp")


def experienced_masters_job(spark: SparkSession, root: str) -> DataFrame:
    return experienced_masters(Tables(spark, root).tailors)


EXPERIENCED_MASTERS_SQL = "SELECT tailor_id, full_name, exp FROM tailors WHERE exp > 8"


def models_by_season(models: DataFrame, season: str = "wn") -> DataFrame:
    """Article, type and price of the garment models of one season code."""
    return (models.where(norm("season") == season.lower())
            .select("model_id", "article", "type", "price"))


def models_by_season_job(spark: SparkSession, root: str) -> DataFrame:
    return models_by_season(Tables(spark, root).garment_models)


MODELS_BY_SEASON_SQL = """
SELECT model_id, article, type, price FROM garment_models WHERE lower(trim(season)) = 'wn'
"""

# -- joins -----------------------------------------------------------------------------------

CURRENT_ORDERS_CTE = """
cur AS (
  SELECT order_id, lower(trim(status)) AS status, start_date, end_date, patron_id, tailor_id, model_id, updated_at
  FROM tailoring_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)"""


def order_details(orders: DataFrame, patrons: DataFrame, tailors: DataFrame) -> DataFrame:
    """Current orders with patron and tailor names, latest start first; orphans drop out."""
    cur = current_orders(orders)
    return (cur.join(patrons.select("patron_id", F.col("full_name").alias("patron_name")), "patron_id")
            .join(tailors.select("tailor_id", F.col("full_name").alias("tailor_name")), "tailor_id")
            .select("order_id", "status", "start_date", "end_date", "patron_name", "tailor_name")
            .orderBy(F.col("start_date").desc(), "order_id"))


def order_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return order_details(t.tailoring_orders, t.patrons, t.tailors)


ORDER_DETAILS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT c.order_id, c.status, c.start_date, c.end_date, p.full_name AS patron_name, t.full_name AS tailor_name
FROM cur c JOIN patrons p ON p.patron_id = c.patron_id JOIN tailors t ON t.tailor_id = c.tailor_id
ORDER BY c.start_date DESC, c.order_id
"""


def orders_by_fabric_colour(orders: DataFrame, uses: DataFrame, fabrics: DataFrame,
                            colours: Sequence[str] = ("red", "navy")) -> DataFrame:
    """Current orders with at least one material use of a fabric in ``colours``."""
    wanted = [c.strip().lower() for c in colours]
    coloured = fabrics.where(norm("color").isin(wanted)).select("fabric_id")
    using = uses.where(F.col("fabric_id").isNotNull()).join(coloured, "fabric_id", "left_semi").select("order_id")
    return (current_orders(orders).join(using, "order_id", "left_semi")
            .select("order_id", "status", "start_date", "patron_id"))


def orders_by_fabric_colour_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders_by_fabric_colour(t.tailoring_orders, t.material_uses, t.fabrics)


ORDERS_BY_FABRIC_COLOUR_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT order_id, status, start_date, patron_id FROM cur
WHERE order_id IN (SELECT u.order_id FROM material_uses u JOIN fabrics f ON f.fabric_id = u.fabric_id
                   WHERE lower(trim(f.color)) IN ('red', 'navy'))
"""

# -- aggregations ----------------------------------------------------------------------------


def client_payment_summary(orders: DataFrame, patrons: DataFrame, costs: DataFrame) -> DataFrame:
    """Per patron id: joined order-cost rows, exact total paid and mean order cost.

    An order with two cost rows counts twice. Largest payer first, nulls last, then id.
    """
    cur = current_orders(orders).select("order_id", "patron_id")
    totals = (cur.join(costs.select("order_id", "paid_amount", "total_cost"), "order_id").groupBy("patron_id")
              .agg(F.count(F.lit(1)).alias("order_count"), exact_sum("paid_amount").alias("paid_total"),
                   F.avg("total_cost").alias("avg_total_cost")))
    return (totals.join(patrons.select("patron_id", "full_name"), "patron_id")
            .select("patron_id", "full_name", "order_count", "paid_total", "avg_total_cost")
            .orderBy(F.col("paid_total").desc_nulls_last(), "patron_id"))


def client_payment_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return client_payment_summary(t.tailoring_orders, t.patrons, t.order_costs)


CLIENT_PAYMENT_SUMMARY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT p.patron_id, p.full_name, count(*) AS order_count,
       CAST(sum(CAST(oc.paid_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS paid_total,
       avg(oc.total_cost) AS avg_total_cost
FROM cur c JOIN order_costs oc ON oc.order_id = c.order_id JOIN patrons p ON p.patron_id = c.patron_id
GROUP BY p.patron_id, p.full_name
ORDER BY paid_total DESC NULLS LAST, p.patron_id
"""


def master_workload(tailors: DataFrame, orders: DataFrame) -> DataFrame:
    """Current orders per tailor, whatever their status; idle tailors count 0."""
    per_tailor = (current_orders(orders).groupBy("tailor_id")
                  .agg(F.count(F.lit(1)).alias("order_count")))
    return (tailors.select("tailor_id", "full_name").join(per_tailor, "tailor_id", "left")
            .select("tailor_id", "full_name", F.coalesce("order_count", F.lit(0)).alias("order_count")))


def master_workload_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return master_workload(t.tailors, t.tailoring_orders)


MASTER_WORKLOAD_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT t.tailor_id, t.full_name, count(c.order_id) AS order_count
FROM tailors t LEFT JOIN cur c ON c.tailor_id = t.tailor_id
GROUP BY t.tailor_id, t.full_name
"""


def premium_clients(orders: DataFrame, patrons: DataFrame, costs: DataFrame, uses: DataFrame,
                    fabrics: DataFrame, order_threshold: float = 8000, fabric_threshold: float = 800) -> DataFrame:
    """Patrons with an order costing more than ``order_threshold`` that uses a fabric dearer
    than ``fabric_threshold`` a metre, with the sorted distinct order ids and fabric names."""
    cur = current_orders(orders).select("order_id", "patron_id")
    dear_orders = costs.where(F.col("total_cost") > order_threshold).select("order_id").distinct()
    dear_fabrics = fabrics.where(F.col("price_meter") > fabric_threshold).select("fabric_id", F.col("name").alias("fabric_name"))
    pairs = (cur.join(dear_orders, "order_id", "left_semi")
             .join(uses.select("order_id", "fabric_id"), "order_id")
             .join(dear_fabrics, "fabric_id")
             .select("patron_id", "order_id", "fabric_name").distinct())
    grouped = pairs.groupBy("patron_id").agg(
        F.array_sort(F.collect_set("order_id")).alias("order_ids"),
        F.array_sort(F.collect_set("fabric_name")).alias("fabric_names"))
    return (grouped.join(patrons.select("patron_id", "full_name"), "patron_id")
            .select("patron_id", "full_name", "order_ids", "fabric_names"))


def premium_clients_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return premium_clients(t.tailoring_orders, t.patrons, t.order_costs, t.material_uses, t.fabrics)


PREMIUM_CLIENTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
pairs AS (
  SELECT DISTINCT c.patron_id, c.order_id, f.name AS fabric_name
  FROM cur c
  JOIN material_uses u ON u.order_id = c.order_id
  JOIN fabrics f ON f.fabric_id = u.fabric_id
  WHERE f.price_meter > 800
    AND EXISTS (SELECT 1 FROM order_costs oc WHERE oc.order_id = c.order_id AND oc.total_cost > 8000)
)
SELECT p.patron_id, p.full_name,
       list_sort(list_distinct(list(pairs.order_id))) AS order_ids,
       list_sort(list_distinct(list(pairs.fabric_name))) AS fabric_names
FROM pairs JOIN patrons p ON p.patron_id = pairs.patron_id
GROUP BY p.patron_id, p.full_name
"""


def payroll_by_city(tailors: DataFrame) -> DataFrame:
    """Exact salary total per town, the town being the address text before its first comma."""
    town = F.trim(F.substring_index(F.col("address"), ",", 1))
    return (tailors.select(town.alias("town"), "salary").groupBy("town")
            .agg(exact_sum("salary").alias("payroll")))


def payroll_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    return payroll_by_city(Tables(spark, root).tailors)


PAYROLL_BY_CITY_SQL = """
SELECT trim(split_part(address, ',', 1)) AS town,
       CAST(sum(CAST(salary AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS payroll
FROM tailors GROUP BY 1
"""

# -- table changes ---------------------------------------------------------------------------


def update_patrons(patrons: DataFrame, patch: DataFrame) -> DataFrame:
    """The next patrons table with the patch's columns set on matching ids."""
    cols = ["patron_id", "full_name", "address", "phone", "email", "registered_on"]
    return rel.update_by_key(patrons.select(*cols), patch, "patron_id")


def delete_orders(orders: DataFrame, ids: DataFrame) -> DataFrame:
    """The next order feed without any version of the listed order ids."""
    return rel.delete_by_key(orders, "order_id", ids).select("order_id", "status", "updated_at")


def assign_cost_ids(costs: DataFrame, orders: DataFrame) -> DataFrame:
    """Cost ids for orders that have no cost row, continuing from the largest cost id."""
    batch = rel.missing_children(costs, "order_id", orders.select("order_id").distinct(), "order_id")
    return rel.assign_ids(batch, costs.select("cost_id"), "cost_id", ["order_id"]).select("cost_id", "order_id")


def assign_cost_ids_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assign_cost_ids(t.order_costs, t.tailoring_orders)


ASSIGN_COST_IDS_SQL = """
WITH batch AS (
  SELECT DISTINCT order_id FROM tailoring_orders
  WHERE order_id NOT IN (SELECT order_id FROM order_costs WHERE order_id IS NOT NULL)
)
SELECT (SELECT coalesce(max(cost_id), 0) FROM order_costs) + row_number() OVER (ORDER BY order_id) AS cost_id, order_id
FROM batch
"""


# -- property-graph style reports over the same tables ----------------------------------------

def master_efficiency(tailors: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Paid revenue per tailor as a percentage of salary, two decimals, best first.

    Tailors count when at least one of their current orders has a cost row; a null or zero
    salary gives a null efficiency.
    """
    cur = current_orders(orders).select("order_id", "tailor_id")
    paid = (cur.join(costs.select("order_id", "paid_amount"), "order_id")
            .groupBy("tailor_id").agg(F.sum(F.coalesce(F.col("paid_amount").cast(MONEY), F.lit(0).cast(MONEY)))
                                      .cast("double").alias("paid")))
    joined = tailors.select("tailor_id", "full_name", "salary").join(paid, "tailor_id")
    eff = F.when((F.col("salary").isNull()) | (F.col("salary") == 0), F.lit(None).cast("double")) \
        .otherwise(round_half_up(F.col("paid") / F.col("salary") * 100, 2))
    return (joined.select("tailor_id", "full_name", "paid", eff.alias("efficiency"))
            .orderBy(F.col("efficiency").desc_nulls_last(), "tailor_id"))


def master_efficiency_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return master_efficiency(t.tailors, t.tailoring_orders, t.order_costs)


MASTER_EFFICIENCY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
paid AS (
  SELECT c.tailor_id, CAST(sum(coalesce(CAST(oc.paid_amount AS DECIMAL(18,2)), 0)) AS DOUBLE) AS paid
  FROM cur c JOIN order_costs oc ON oc.order_id = c.order_id GROUP BY c.tailor_id
)
SELECT t.tailor_id, t.full_name, p.paid,
       CASE WHEN t.salary IS NULL OR t.salary = 0 THEN NULL
            ELSE CAST(round(CAST(p.paid / t.salary * 100 AS DECIMAL(38,12)), 2) AS DOUBLE) END AS efficiency
FROM tailors t JOIN paid p ON p.tailor_id = t.tailor_id
ORDER BY efficiency DESC NULLS LAST, t.tailor_id
"""


def model_popularity(orders: DataFrame, models: DataFrame) -> DataFrame:
    """Orders and order-weighted mean model price per season (normalised) and garment type."""
    cur = current_orders(orders).select("order_id", "model_id")
    joined = cur.join(models.select("model_id", norm("season").alias("season"), "type", "price"), "model_id")
    return (joined.groupBy("season", "type")
            .agg(F.count(F.lit(1)).alias("order_count"), F.avg("price").alias("avg_price"))
            .orderBy("season", F.col("order_count").desc(), "type"))


def model_popularity_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return model_popularity(t.tailoring_orders, t.garment_models)


MODEL_POPULARITY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT lower(trim(m.season)) AS season, m.type, count(*) AS order_count, avg(m.price) AS avg_price
FROM cur c JOIN garment_models m ON m.model_id = c.model_id
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2
"""


def top_clients(orders: DataFrame, patrons: DataFrame, costs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` client names (namesakes merged) with the largest total order cost."""
    cur = current_orders(orders).select("order_id", "patron_id")
    per_patron = (cur.join(costs.select("order_id", "total_cost"), "order_id").groupBy("patron_id")
                  .agg(F.sum("total_cost").alias("total_cost"), F.count(F.lit(1)).alias("order_count"),
                       F.count("total_cost").alias("_priced")))
    return (per_patron.join(patrons.select("patron_id", "full_name"), "patron_id").groupBy("full_name")
            .agg(F.sum("total_cost").alias("total_cost"), F.sum("order_count").alias("order_count"),
                 (F.sum("total_cost") / F.sum("_priced")).alias("avg_cost"))
            .orderBy(F.col("total_cost").desc(), "full_name").limit(k))


def top_clients_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_clients(t.tailoring_orders, t.patrons, t.order_costs)


TOP_CLIENTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT p.full_name, sum(oc.total_cost) AS total_cost, count(*) AS order_count, avg(oc.total_cost) AS avg_cost
FROM cur c JOIN patrons p ON p.patron_id = c.patron_id JOIN order_costs oc ON oc.order_id = c.order_id
GROUP BY p.full_name ORDER BY total_cost DESC, p.full_name COLLATE "C" LIMIT 5
"""


# -- money and material owed -----------------------------------------------------------------

def receivables_ageing(orders: DataFrame, patrons: DataFrame, costs: DataFrame, as_of: str = "2025-12-31") -> DataFrame:
    """What each patron still owes on ``as_of``, split by the age of the order; largest debtor first.

    A cost row owes its total less what was paid; an overpayment does not lower another row's debt.
    Orders that start after ``as_of`` count as new.
    """
    debt = F.greatest(money("total_cost") - F.coalesce(money("paid_amount"), F.lit(0)), F.lit(0)).cast(MONEY)
    age = F.datediff(F.lit(as_of).cast("date"), "start_date")
    parts = {"owed": F.lit(True), "days_0_30": age <= 30, "days_31_60": age.between(31, 60), "days_61_90": age.between(61, 90),
             "days_over_90": age > 90}
    rows = current_orders(orders).select("order_id", "patron_id", "start_date").join(
        costs.select("order_id", "total_cost", "paid_amount"), "order_id")
    owed = rows.groupBy("patron_id").agg(*[F.sum(F.when(part, debt).otherwise(0)).cast(MONEY).alias(n) for n, part in parts.items()])
    return (owed.where("owed > 0").join(patrons.select("patron_id", "full_name"), "patron_id")
            .select("patron_id", "full_name", *parts).orderBy(F.desc("owed"), "patron_id"))


def receivables_ageing_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return receivables_ageing(t.tailoring_orders, t.patrons, t.order_costs)


RECEIVABLES_AGEING_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, debts AS (
  SELECT p.patron_id, p.full_name, DATE '2025-12-31' - c.start_date AS age,
         greatest(CAST(total_cost AS DECIMAL(18,2)) - coalesce(CAST(paid_amount AS DECIMAL(18,2)), 0), 0) AS owed
  FROM cur c JOIN order_costs USING (order_id) JOIN patrons p ON p.patron_id = c.patron_id
)
SELECT patron_id, full_name, sum(owed) AS total, coalesce(sum(owed) FILTER (age <= 30), 0),
       coalesce(sum(owed) FILTER (age BETWEEN 31 AND 60), 0), coalesce(sum(owed) FILTER (age BETWEEN 61 AND 90), 0),
       coalesce(sum(owed) FILTER (age > 90), 0)
FROM debts GROUP BY ALL HAVING sum(owed) > 0 ORDER BY total DESC, patron_id
"""


def fabric_requirements(orders: DataFrame, uses: DataFrame, fabrics: DataFrame) -> DataFrame:
    """Purchase list: metres of each fabric that unfinished orders still need against stock, largest
    shortage first. Fabric that the client brings is left out; fabrics nobody needs show 0."""
    open_orders = current_orders(orders).where("NOT status <=> 'completed'").select("order_id")
    needs = (uses.where("client_fabric_data IS NULL AND fabric_id IS NOT NULL").join(open_orders, "order_id").groupBy("fabric_id")
             .agg(F.sum(F.coalesce("fabric_consume", F.lit(0.0))).alias("_needed"), F.countDistinct("order_id").alias("_orders")))
    needed = F.coalesce("_needed", F.lit(0.0))
    return (fabrics.select("fabric_id", "name", "amount").join(needs, "fabric_id", "left")
            .select("fabric_id", "name", needed.alias("needed"), F.coalesce("_orders", F.lit(0)).cast("long").alias("order_count"),
                    F.col("amount").alias("stock"), F.greatest(needed - F.col("amount"), F.lit(0.0)).alias("shortage"))
            .orderBy(F.desc("shortage"), "fabric_id"))


def fabric_requirements_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return fabric_requirements(t.tailoring_orders, t.material_uses, t.fabrics)


FABRIC_REQUIREMENTS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, needs AS (
  SELECT fabric_id, sum(coalesce(fabric_consume, 0)) AS needed, count(DISTINCT order_id) AS orders
  FROM material_uses JOIN cur USING (order_id) WHERE status IS DISTINCT FROM 'completed' AND client_fabric_data IS NULL GROUP BY 1
)
SELECT fabric_id, name, coalesce(needed, 0) AS needed, coalesce(orders, 0), amount,
       greatest(coalesce(needed, 0) - amount, 0) AS shortage
FROM fabrics LEFT JOIN needs USING (fabric_id) ORDER BY shortage DESC, fabric_id
"""


def order_history(stored: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge a batch of the order feed into the history table: one row per version of an order, with
    the time it held from and to.

    The periods are derived from all versions anew, so late rows take their place, and applying
    batches in any order or twice gives the same table.
    """
    versions = feed.select(*ORDER_COLUMNS).withColumn("status", norm("status")).withColumnRenamed("updated_at", "valid_from")
    if stored is not None:
        versions = stored.select(*versions.columns).unionByName(versions)
    versions = versions.dropDuplicates(["order_id", "valid_from"])
    until = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return versions.withColumn("valid_to", until).select(
        "order_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "status", "start_date", "end_date",
        "patron_id", "tailor_id", "model_id")


def order_history_job(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge the feed into the history table stored at ``path`` (without one, in a new work folder)."""
    table = KeyedTable(spark, path or work_dir(spark, "order-history"), "order_id")
    return table.merge(Tables(spark, root).tailoring_orders, order_history)


ORDER_HISTORY_SQL = """
SELECT order_id, updated_at, lead(updated_at) OVER w, lead(updated_at) OVER w IS NULL, lower(trim(status)), start_date, end_date,
       patron_id, tailor_id, model_id
FROM (SELECT DISTINCT ON (order_id, updated_at) * FROM tailoring_orders)
WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
"""


def person_ids(patrons: DataFrame) -> DataFrame:
    """``(patron_id, person_id)``: the lowest id of the patrons with the same name and phone.

    Case and spare spaces in names don't count; of phones only digits do, and a leading 8 equals a leading 7. A
    patron without a name or without digits in the phone is a person alone.
    """
    name = F.lower(F.trim(F.regexp_replace("full_name", " +", " ")))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    keys = patrons.select("patron_id", name.alias("_name"), F.regexp_replace(digits, "^8", "7").alias("_phone"))
    known = keys.where("_phone <> '' AND _name IS NOT NULL")
    lowest = known.groupBy("_name", "_phone").agg(F.min("patron_id").alias("_lowest"))
    return (keys.join(lowest, ["_name", "_phone"], "left")
            .select("patron_id", F.coalesce("_lowest", "patron_id").alias("person_id")))


def merge_patrons(patrons: DataFrame, orders: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person of ``people`` (see ``person_ids``), with the ids merged into it and its orders.

    Name and phone are those of the lowest id; address, email and registration date come from the lowest id that
    has them. Orders count at their latest row.
    """
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("patron_id"))).alias(c)
    merged = patrons.join(people, "patron_id").groupBy("person_id").agg(
        F.min_by("full_name", "patron_id").alias("full_name"), F.min_by("phone", "patron_id").alias("phone"),
        first("address"), first("email"), first("registered_on"),
        F.array_sort(F.collect_list(F.when(F.col("patron_id") != F.col("person_id"), F.col("patron_id")))).alias("merged_ids"))
    # orders are added up per patron first, so one patron with a large share of them is no hot key
    counts = (current_orders(orders).groupBy("patron_id").agg(F.count(F.lit(1)).alias("_n")).join(people, "patron_id")
              .groupBy("person_id").agg(F.sum("_n").alias("_orders")))
    return merged.join(counts, "person_id", "left").select(
        F.col("person_id").alias("patron_id"), "full_name", "phone", "address", "email", "registered_on", "merged_ids",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("order_count"))


def move_orders(orders: DataFrame, people: DataFrame) -> DataFrame:
    """The order feed with merged patron ids replaced; orders of unknown patrons stay as they are."""
    moved = people.where("patron_id <> person_id")
    return (orders.join(moved, "patron_id", "left").withColumn("patron_id", F.coalesce("person_id", "patron_id"))
            .select(*orders.columns))


def merge_patrons_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the merged ``patrons`` and the order feed that names them to ``folder`` (without one, a new work
    folder), and return the merged patrons."""
    t, folder = Tables(spark, root), folder or work_dir(spark, "merged-patrons")
    people = cut_lineage(person_ids(t.patrons))
    merge_patrons(t.patrons, t.tailoring_orders, people).write.parquet(f"{folder}/patrons.parquet")
    move_orders(t.tailoring_orders, people).write.parquet(f"{folder}/tailoring_orders.parquet")
    return spark.read.parquet(f"{folder}/patrons.parquet")


MERGE_PATRONS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, keyed AS (
  SELECT *, lower(trim(regexp_replace(full_name, ' +', ' ', 'g'))) AS n,
         regexp_replace(nullif(regexp_replace(phone, '[^0-9]', '', 'g'), ''), '^8', '7') AS p FROM patrons
), people AS (
  SELECT *, CASE WHEN n IS NULL OR p IS NULL THEN patron_id ELSE min(patron_id) OVER (PARTITION BY n, p) END AS person FROM keyed
), placed AS (SELECT person, count(*) AS orders FROM cur JOIN people USING (patron_id) GROUP BY person)
SELECT person, arg_min(full_name, patron_id), arg_min_null(phone, patron_id), arg_min(address, patron_id), arg_min(email, patron_id),
       arg_min(registered_on, patron_id), coalesce(list(patron_id ORDER BY patron_id) FILTER (patron_id <> person), []),
       coalesce(any_value(orders), 0)
FROM people LEFT JOIN placed USING (person) GROUP BY person
"""


# -- budget allocation ---------------------------------------------------------------------

BUDGET_UNITS = 7


def gain_cents(value: str, budget: int) -> F.Column:
    """Gain of u units (0..budget) of an item worth ``value``: value * (1 - 0.5^u) / 1000, rounded
    half-up to cents on exact decimals, as whole cents."""
    exact = F.col(value).cast("decimal(20,10)")
    return F.array(*[(F.round(exact * F.lit(str(1 - 0.5 ** u)).cast("decimal(9,7)") / 1000, 2) * 100).cast("long")
                     for u in range(budget + 1)])


def allocation_items(patrons: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """``(patron_id, order_id, value)``: orders of existing patrons that have a cost row, worth
    their largest total cost. Costs are reduced per order before the join."""
    value = costs.groupBy("order_id").agg(F.max("total_cost").alias("value"))
    owned = (orders.select("patron_id", "order_id").distinct()
             .join(patrons.select("patron_id"), "patron_id", "left_semi"))
    return owned.join(value, "order_id")


def allocate_budget(patrons: DataFrame, orders: DataFrame, costs: DataFrame, budget: int = BUDGET_UNITS,
                    chunk_size: int = 1024, fan_in: int = 1024) -> DataFrame:
    """Per patron, the best split of ``budget`` units among its orders (ascending order id):
    ``units`` per order and the patron's ``total_gain``."""
    items = allocation_items(patrons, orders, costs).withColumn("gains", gain_cents("value", budget))
    shares = alloc.allocate(items, "patron_id", "order_id", "gains", budget, chunk_size, fan_in)
    total = (F.col("total_cents").cast("decimal(20,0)") / 100).cast("decimal(18,2)")
    return shares.select("patron_id", "order_id", "units", total.alias("total_gain"))


def allocate_budget_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return allocate_budget(t.patrons, t.tailoring_orders, t.order_costs)


# -- lead times from the change feed --------------------------------------------------------

def order_lead_times(orders: DataFrame) -> DataFrame:
    """Per tailor (of the order's current row): completed orders, and the mean and longest time
    in hours from an order's first pending row to its first completed row.

    Every order is reduced to one row in a single grouped pass (map-side first), so a tailor
    with a large share of the orders costs no more than any other key.
    """
    status = norm("status")
    per_order = orders.groupBy("order_id").agg(
        F.min(F.when(status == "pending", F.col("updated_at"))).alias("_pending"),
        F.min(F.when(status == "completed", F.col("updated_at"))).alias("_completed"),
        F.max_by("tailor_id", "updated_at").alias("tailor_id"))
    hours = (F.unix_micros("_completed") - F.unix_micros("_pending")) / 3.6e9
    done = per_order.where(F.col("_pending").isNotNull() & F.col("_completed").isNotNull())
    return (done.groupBy("tailor_id")
            .agg(F.count(F.lit(1)).alias("completed_orders"), F.avg(hours).alias("mean_lead_hours"),
                 F.max(hours).alias("max_lead_hours")))


def order_lead_times_job(spark: SparkSession, root: str) -> DataFrame:
    return order_lead_times(Tables(spark, root).tailoring_orders)


ORDER_LEAD_TIMES_SQL = """
WITH o AS (
  SELECT order_id,
         min(CASE WHEN lower(trim(status)) = 'pending' THEN updated_at END) AS p,
         min(CASE WHEN lower(trim(status)) = 'completed' THEN updated_at END) AS c,
         arg_max(tailor_id, updated_at) AS tailor_id
  FROM tailoring_orders GROUP BY order_id
)
SELECT tailor_id, count(*), avg((epoch_us(c) - epoch_us(p)) / 3.6e9), max((epoch_us(c) - epoch_us(p)) / 3.6e9)
FROM o WHERE p IS NOT NULL AND c IS NOT NULL GROUP BY tailor_id
"""
