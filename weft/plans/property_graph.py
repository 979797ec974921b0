"""The atelier as a property graph: labelled node tables and typed edge tables built from the
raw tables, plus pattern matches written as joins.

Node tables are ``(label, node_id)``; edge tables are ``(src, dst, ...properties)``. Creating an
edge needs both ends to exist, which is a pair of semi joins rather than a per-row lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import norm
from ..sources.tables import Tables
from .atelier import current_orders

NODE_SOURCES = [("Client", "patrons", "patron_id"), ("Master", "tailors", "tailor_id"),
                ("Model", "garment_models", "model_id"), ("Silk", "fabrics", "fabric_id"),
                ("Order", "tailoring_orders", "order_id"), ("Cost", "order_costs", "cost_id")]


def add_nodes(tables: dict[str, DataFrame]) -> DataFrame:
    """One node per distinct (label, id) over the labelled source tables."""
    parts = [tables[src].select(F.lit(label).alias("label"), F.col(key).cast("long").alias("node_id"))
             for label, src, key in NODE_SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("node_id").isNotNull()).distinct()


def add_nodes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return add_nodes({src: getattr(t, src) for _, src, _ in NODE_SOURCES})


ADD_NODES_SQL = "\nUNION\n".join(f"SELECT '{label}' AS label, CAST({key} AS BIGINT) AS node_id FROM {src} WHERE {key} IS NOT NULL"
                                 for label, src, key in NODE_SOURCES)


def material_edges(uses: DataFrame, orders: DataFrame, fabrics: DataFrame) -> DataFrame:
    """USES_MATERIAL edges from order to fabric, one per use whose ends both exist; repeats kept."""
    order_ids = orders.select(F.col("order_id").alias("src")).distinct()
    fabric_ids = fabrics.select(F.col("fabric_id").alias("dst")).distinct()
    edges = uses.select("use_id", F.col("order_id").alias("src"), F.col("fabric_id").alias("dst"),
                        "fabric_cost", "fabric_consume", "client_fabric_data")
    return edges.join(order_ids, "src", "left_semi").join(fabric_ids, "dst", "left_semi") \
        .select("use_id", "src", "dst", "fabric_cost", "fabric_consume", "client_fabric_data")


def add_edges_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return material_edges(t.material_uses, t.tailoring_orders, t.fabrics)


ADD_EDGES_SQL = """
SELECT use_id, order_id, fabric_id, fabric_cost, fabric_consume, client_fabric_data FROM material_uses
WHERE order_id IN (SELECT order_id FROM tailoring_orders) AND fabric_id IN (SELECT fabric_id FROM fabrics)
"""


def merge_edges(existing: DataFrame, new: DataFrame, keys=("src", "dst", "fabric_cost", "fabric_consume")) -> DataFrame:
    """Add each new edge unless one with the same ends and properties exists (nulls equal).

    Applying the same input again adds nothing: the result is the distinct union.
    """
    cols = list(keys)
    return existing.select(*cols).unionByName(new.select(*cols)).dropDuplicates(cols)


def merge_edges_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    edges = material_edges(t.material_uses, t.tailoring_orders, t.fabrics)
    return merge_edges(edges.limit(0), edges)


MERGE_EDGES_SQL = f"SELECT DISTINCT order_id, fabric_id, fabric_cost, fabric_consume FROM ({ADD_EDGES_SQL})"


def add_linked_nodes(orders: DataFrame, patrons: DataFrame, tailors: DataFrame, models: DataFrame) -> DataFrame:
    """Accept each current order only when its client, master and model all exist; otherwise
    name the first missing neighbour (Client, Master, Model)."""
    cur = current_orders(orders).select("order_id", "patron_id", "tailor_id", "model_id")
    has = (cur.join(patrons.select("patron_id").distinct().withColumn("_c", F.lit(True)), "patron_id", "left")
           .join(tailors.select("tailor_id").distinct().withColumn("_m", F.lit(True)), "tailor_id", "left")
           .join(models.select("model_id").distinct().withColumn("_g", F.lit(True)), "model_id", "left"))
    missing = (F.when(F.col("_c").isNull(), F.lit("Client")).when(F.col("_m").isNull(), F.lit("Master"))
               .when(F.col("_g").isNull(), F.lit("Model")))
    return has.select("order_id", missing.isNull().alias("accepted"), missing.alias("missing"))


def add_linked_nodes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return add_linked_nodes(t.tailoring_orders, t.patrons, t.tailors, t.garment_models)


ADD_LINKED_NODES_SQL = """
WITH cur AS (SELECT * FROM tailoring_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1),
m AS (SELECT order_id, CASE WHEN patron_id NOT IN (SELECT patron_id FROM patrons) THEN 'Client'
                            WHEN tailor_id NOT IN (SELECT tailor_id FROM tailors) THEN 'Master'
                            WHEN model_id NOT IN (SELECT model_id FROM garment_models) THEN 'Model' END AS missing FROM cur)
SELECT order_id, missing IS NULL AS accepted, missing FROM m
"""


def placed_edges(patrons: DataFrame, orders: DataFrame) -> DataFrame:
    """PLACED edges from patron to order for each distinct pair whose patron exists."""
    return (orders.select(F.col("patron_id").alias("src"), F.col("order_id").alias("dst")).distinct()
            .join(patrons.select(F.col("patron_id").alias("src")), "src", "left_semi"))


def detach_delete_clients(patrons: DataFrame, orders: DataFrame, doomed: DataFrame) -> DataFrame:
    """The PLACED edges left after deleting the listed client nodes and every edge touching them."""
    ids = doomed.select(F.col(doomed.columns[0]).alias("src")).distinct()
    return placed_edges(patrons, orders).join(ids, "src", "left_anti")


def match_triplets(orders: DataFrame, uses: DataFrame, fabrics: DataFrame, status: str = "completed",
                   colour: str = "red") -> DataFrame:
    """(Order {status})-[USES_MATERIAL]->(Silk {colour}) with the edge's consumption."""
    cur = current_orders(orders).where(F.col("status") == status.strip().lower()).select("order_id")
    silk = fabrics.where(norm("color") == colour.strip().lower()).select("fabric_id", F.col("name").alias("fabric_name"))
    return (uses.select("use_id", "order_id", "fabric_id", "fabric_consume").join(cur, "order_id")
            .join(silk, "fabric_id").select("order_id", "use_id", "fabric_id", "fabric_name", "fabric_consume"))


def match_triplets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_triplets(t.tailoring_orders, t.material_uses, t.fabrics)


MATCH_TRIPLETS_SQL = """
WITH cur AS (SELECT * FROM tailoring_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT u.order_id, u.use_id, u.fabric_id, f.name, u.fabric_consume
FROM material_uses u JOIN cur c ON c.order_id = u.order_id AND lower(trim(c.status)) = 'completed'
JOIN fabrics f ON f.fabric_id = u.fabric_id AND lower(trim(f.color)) = 'red'
"""


def match_optional(orders: DataFrame, patrons: DataFrame, tailors: DataFrame, models: DataFrame,
                   costs: DataFrame) -> DataFrame:
    """Orders with client, master and model, and their cost rows where present (0 when absent);
    a null end date reads "in progress"."""
    cur = current_orders(orders)
    joined = (cur.join(patrons.select("patron_id", F.col("full_name").alias("client_name")), "patron_id")
              .join(tailors.select("tailor_id", F.col("full_name").alias("master_name")), "tailor_id")
              .join(models.select("model_id", "article"), "model_id")
              .join(costs.select("order_id", "cost_id", "total_cost", "paid_amount"), "order_id", "left"))
    return joined.select("order_id", "cost_id", "client_name", "master_name", "article",
                         F.coalesce("total_cost", F.lit(0.0)).alias("total_cost"),
                         F.coalesce("paid_amount", F.lit(0.0)).alias("paid_amount"),
                         F.coalesce(F.date_format("end_date", "yyyy-MM-dd"), F.lit("in progress")).alias("end_text"))


def match_optional_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return match_optional(t.tailoring_orders, t.patrons, t.tailors, t.garment_models, t.order_costs)


MATCH_OPTIONAL_SQL = """
WITH cur AS (SELECT * FROM tailoring_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1)
SELECT c.order_id, oc.cost_id, p.full_name, t.full_name, m.article, coalesce(oc.total_cost, 0.0),
       coalesce(oc.paid_amount, 0.0), coalesce(strftime(c.end_date, '%Y-%m-%d'), 'in progress')
FROM cur c JOIN patrons p ON p.patron_id = c.patron_id JOIN tailors t ON t.tailor_id = c.tailor_id
JOIN garment_models m ON m.model_id = c.model_id LEFT JOIN order_costs oc ON oc.order_id = c.order_id
"""
