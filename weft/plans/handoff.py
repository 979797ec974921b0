"""The tailor handoff graph and every graph job over it.

A patron's current orders, sorted by start date then order id, pass from one tailor to the
next; each consecutive pair from tailor a to tailor b (a != b, both existing tailors) adds 1
to the weight of directed edge (a, b). Vertices are all tailors. Consecutive pairs come from a
skew-safe global numbering, so a patron with a third of all orders is still spread over many
tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round_half_up
from ..functions.ordering import consecutive_pairs
from ..operators import graph as gr
from ..operators import graph_algorithms as ga
from ..session import cut_lineage, work_dir
from ..sources.tables import Tables
from .atelier import current_orders


def order_pairs(orders: DataFrame) -> DataFrame:
    """Consecutive current orders of each patron: ``prev_*`` is the earlier order, plain the later."""
    cur = current_orders(orders).select("patron_id", "start_date", "order_id", "tailor_id", "updated_at")
    return consecutive_pairs(cur, "patron_id", ["start_date", "order_id"],
                             carry=["tailor_id", "order_id", "start_date", "updated_at"])


def _handoffs(pairs: DataFrame, tailors: DataFrame) -> DataFrame:
    """Pairs between two different existing tailors, as ``(src, dst, later order start)``."""
    ids = tailors.select(F.col("tailor_id").alias("_id")).distinct()
    moves = (pairs.where(F.col("prev_tailor_id") != F.col("tailor_id"))
             .select(F.col("prev_tailor_id").alias("src"), F.col("tailor_id").alias("dst"),
                     F.col("start_date").alias("later_start")))
    return (moves.join(ids.withColumnRenamed("_id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("_id", "dst"), "dst", "left_semi"))


def handoff_edges(orders: DataFrame, tailors: DataFrame, period: Column | None = None) -> DataFrame:
    """Directed weighted handoff edges ``(src, dst, weight)``; with ``period`` (an expression of
    ``later_start``) the result carries ``g`` and holds one graph per period value."""
    moves = _handoffs(order_pairs(orders), tailors)
    if period is None:
        return moves.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    return (moves.withColumn("g", period).groupBy("g", "src", "dst").agg(F.count(F.lit(1)).alias("weight")))


def tailor_vertices(tailors: DataFrame) -> DataFrame:
    return tailors.select(F.col("tailor_id").alias("id")).distinct()


class Handoff:
    """The handoff graph of one data folder: ``vertices`` (id) and ``edges`` (src, dst, weight)."""

    def __init__(self, spark: SparkSession, root: str):
        t = Tables(spark, root)
        self.spark = spark
        self.tables = t
        self.vertices = tailor_vertices(t.tailors)
        self.edges = handoff_edges(t.tailoring_orders, t.tailors)

    def keyed(self):
        return gr.keyed(self.vertices), gr.keyed(self.edges)

    def smallest_id(self) -> int | None:
        return self.vertices.agg(F.min("id")).first()[0]

    def largest_id(self) -> int | None:
        return self.vertices.agg(F.max("id")).first()[0]


# -- structure -------------------------------------------------------------------------------

def weighted_degree_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    return gr.weighted_degree(h.vertices, h.edges)


def heavy_vertices_job(spark: SparkSession, root: str, threshold: float = 10) -> DataFrame:
    h = Handoff(spark, root)
    return gr.heavy_vertices(h.vertices, h.edges, threshold)


def edge_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """The weight of the reverse of every handoff edge (0 when the reverse is absent)."""
    h = Handoff(spark, root)
    reverse = h.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return gr.edge_weights(h.edges, reverse)


def vertex_records_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    return gr.vertex_records(h.vertices, h.edges)


def neighbours_of(spark: SparkSession, root: str, ids: DataFrame) -> DataFrame:
    h = Handoff(spark, root)
    return gr.neighbours(h.edges, ids)


def incidence_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return gr.incidence_matrix(Handoff(spark, root).edges)


def laplacian_job(spark: SparkSession, root: str) -> DataFrame:
    return gr.laplacian(Handoff(spark, root).edges)


def contract_handoffs(spark: SparkSession, root: str, mapping: DataFrame) -> DataFrame:
    return gr.contract_vertices(Handoff(spark, root).edges, mapping)


PERIOD_SPLIT = _dt.date(2024, 1, 1)


def bridge_graphs_job(spark: SparkSession, root: str, vertex: int | None = None) -> DataFrame:
    """Handoffs before and from 2024-01-01 (by the later order's start), merged and linked."""
    t = Tables(spark, root)
    both = handoff_edges(t.tailoring_orders, t.tailors,
                         period=(F.col("later_start") >= F.lit(PERIOD_SPLIT)).cast("int"))
    first = both.where(F.col("g") == 0).drop("g")
    second = both.where(F.col("g") == 1).drop("g")
    if vertex is None:
        vertex = tailor_vertices(t.tailors).agg(F.min("id")).first()[0]
    return gr.bridge_graphs(first, second, vertex)


def graph_size_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    return gr.graph_size(h.vertices, h.edges)


def degree_distribution_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    return gr.degree_distribution(h.vertices, h.edges)


def put_edges_job(spark: SparkSession, root: str, mirror: bool = False) -> DataFrame:
    """Replay handoffs as edge writes (weight = days between the two starts, sequence = the later
    order's ``updated_at``) and write the vertex table with the created ends beside the edges."""
    t = Tables(spark, root)
    pairs = order_pairs(t.tailoring_orders)
    writes = pairs.select(F.col("prev_tailor_id").alias("src"), F.col("tailor_id").alias("dst"),
                          F.datediff("start_date", "prev_start_date").cast("long").alias("weight"),
                          F.col("updated_at").alias("seq"), F.col("order_id").alias("tie"))
    edges, vertices = gr.put_edges(writes, tailor_vertices(t.tailors), mirror=mirror)
    vertices.write.mode("overwrite").parquet(work_dir(spark, "put_edges_vertices"))
    return edges


def validate_walks_job(spark: SparkSession, root: str, min_weight: int = 2) -> DataFrame:
    """Whether each patron's sequence of tailors follows regular handoffs (weight >= min_weight)."""
    t = Tables(spark, root)
    pairs = order_pairs(t.tailoring_orders)
    edges = handoff_edges(t.tailoring_orders, t.tailors)
    steps = pairs.select(F.col("patron_id").alias("walk"), F.col("prev_tailor_id").alias("src"),
                         F.col("tailor_id").alias("dst"))
    lengths = (current_orders(t.tailoring_orders).groupBy(F.col("patron_id").alias("walk"))
               .agg(F.count(F.lit(1)).cast("int").alias("length")))
    return (gr.walks_valid(steps, lengths, edges, min_weight)
            .select(F.col("walk").alias("patron_id"), "length", "valid"))


# -- algorithms ------------------------------------------------------------------------------

def reachability_job(spark: SparkSession, root: str, sources: DataFrame | None = None) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    src = gr.keyed(sources.select(F.col(sources.columns[0]).alias("id"))) if sources is not None else v
    return ga.closure(e, src).select("src", "dst")


def shortest_paths_job(spark: SparkSession, root: str, source: int | None = None) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    if source is None:
        source = h.smallest_id()
    src = v.where(F.col("id") == F.lit(source))
    return ga.distances(e, src).select(F.col("dst").alias("vertex"), "distance")


def all_pairs_distances_job(spark: SparkSession, root: str, sources: DataFrame | None = None) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    src = gr.keyed(sources.select(F.col(sources.columns[0]).alias("id"))) if sources is not None else v
    return ga.distances(e, src).select("src", "dst", "distance")


def connected_components_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    return ga.connected_components(v, e).select("vertex", "component", F.col("size").cast("long"))


def local_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    return ga.local_clustering(v, e).select("vertex", "degree", "triangles", "coefficient")


def global_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    return ga.global_clustering(v, e).select("triangles", "triples", "transitivity")


def path_statistics_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    return ga.hop_statistics(v, e).select("diameter", "mean_length", "pairs")


def simple_paths_job(spark: SparkSession, root: str, source: int | None = None, target: int | None = None,
                     max_hops: int = 3) -> DataFrame:
    """Loop-free handoff paths from source (default the smallest tailor id) to target (default the
    largest) with at most ``max_hops`` edges."""
    h = Handoff(spark, root)
    source = h.smallest_id() if source is None else source
    target = h.largest_id() if target is None else target
    return ga.simple_paths(gr.keyed(h.edges), source, target, max_hops).select("path", "hops", "length")


def colour_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    v, e = h.keyed()
    return ga.greedy_vertex_colouring(v, e).select("vertex", "colour", "colours")


def colour_edges_job(spark: SparkSession, root: str) -> DataFrame:
    h = Handoff(spark, root)
    return ga.edge_colouring(gr.keyed(h.edges)).select("src", "dst", "colour")


def shortest_rainbow_path_job(spark: SparkSession, root: str, source: int | None = None,
                              target: int | None = None) -> DataFrame:
    """Shortest path of the undirected handoff graph, coloured by ``colour_edges``, whose edge
    colours all differ; from the smallest to the largest tailor id by default."""
    h = Handoff(spark, root)
    source = h.smallest_id() if source is None else source
    target = h.largest_id() if target is None else target
    und = cut_lineage(gr.keyed(gr.undirected(h.edges)))  # read by the colouring and the search
    colours = ga.edge_colouring(und)
    return (ga.shortest_rainbow_path(und, colours, source, target)
            .select(F.lit(source).cast("long").alias("source"), F.lit(target).cast("long").alias("target"),
                    "path", "hops", "length", "colours"))


METRICS = ["vertices", "edges", "density", "components", "largest_component", "avg_clustering", "transitivity",
           "diameter"]


def compare_graphs_job(spark: SparkSession, root: str) -> DataFrame:
    """Eight metrics of the undirected handoff graph of each year (of the later order's start)."""
    t = Tables(spark, root)
    edges = cut_lineage(handoff_edges(t.tailoring_orders, t.tailors, period=F.year("later_start")))
    years = sorted(r[0] for r in edges.select("g").distinct().collect())
    verts = tailor_vertices(t.tailors)
    v = verts.select(F.explode(F.array(*[F.lit(y) for y in years] or [F.lit(None)])).alias("g"), "id") \
        .where(F.col("g").isNotNull())
    n = v.groupBy("g").agg(F.count(F.lit(1)).alias("vertices"))
    m = (edges.where(F.col("src") != F.col("dst"))
         .select("g", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
         .groupBy("g").agg(F.count(F.lit(1)).alias("edges")))
    comps = ga.connected_components(v, edges)
    comp_stats = (comps.groupBy("g", "component").agg(F.count(F.lit(1)).alias("s"))
                  .groupBy("g").agg(F.count(F.lit(1)).alias("components"), F.max("s").alias("largest_component")))
    # one triangle count serves both clustering metrics
    tv = cut_lineage(ga.triangles_per_vertex(v, edges))
    local = ga.local_coefficients(tv).groupBy("g").agg(F.avg("coefficient").alias("avg_clustering"))
    glob = ga.transitivity(tv).select("g", "transitivity")
    hops = ga.hop_statistics(v, edges).select("g", "diameter")
    wide = (n.join(m, "g", "left").join(comp_stats, "g", "left").join(local, "g", "left")
            .join(glob, "g", "left").join(hops, "g", "left")
            .withColumn("edges", F.coalesce("edges", F.lit(0)))
            .withColumn("density", F.when(F.col("vertices") < 2, F.lit(None).cast("double"))
                        .otherwise(2.0 * F.col("edges") / (F.col("vertices") * (F.col("vertices") - 1)))))
    long = wide.select(F.col("g").cast("int").alias("year"),
                       F.explode(F.array(*[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value"))
                                           for k in METRICS])).alias("_m"))
    return long.select("_m.metric", "year", round_half_up(F.col("_m.value"), 4).alias("value"))



# -- SQL statements of the same results, used to test the jobs -----------------------------------

HANDOFF_CTE = """
cur AS (
  SELECT order_id, patron_id, tailor_id, start_date, updated_at FROM tailoring_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
seq AS (
  SELECT patron_id, tailor_id, order_id, start_date, updated_at,
         lag(tailor_id) OVER w AS prev_tailor, lag(start_date) OVER w AS prev_start
  FROM cur WINDOW w AS (PARTITION BY patron_id ORDER BY start_date, order_id)
),
moves AS (
  SELECT prev_tailor AS src, tailor_id AS dst, start_date AS later_start FROM seq
  WHERE prev_tailor IS NOT NULL AND prev_tailor <> tailor_id
    AND prev_tailor IN (SELECT tailor_id FROM tailors) AND tailor_id IN (SELECT tailor_id FROM tailors)
),
edges AS (SELECT src, dst, count(*) AS weight FROM moves GROUP BY src, dst),
verts AS (SELECT DISTINCT tailor_id AS id FROM tailors),
und AS (SELECT least(src, dst) AS src, greatest(src, dst) AS dst, sum(weight) AS weight FROM edges GROUP BY 1, 2)"""

WEIGHTED_DEGREE_SQL = f"""
WITH {HANDOFF_CTE}
SELECT v.id AS vertex, CAST(coalesce((SELECT sum(weight) FROM edges WHERE src = v.id), 0)
     + coalesce((SELECT sum(weight) FROM edges WHERE dst = v.id), 0) AS BIGINT) AS degree
FROM verts v
"""

HEAVY_VERTICES_SQL = f"SELECT * FROM ({WEIGHTED_DEGREE_SQL}) WHERE degree > 10"

EDGE_WEIGHTS_SQL = f"""
WITH {HANDOFF_CTE}
SELECT e.dst AS src, e.src AS dst, coalesce(r.weight, 0) AS weight
FROM edges e LEFT JOIN edges r ON r.src = e.dst AND r.dst = e.src
"""

VERTEX_RECORDS_SQL = f"""
WITH {HANDOFF_CTE}
SELECT v.id AS vertex,
  coalesce((SELECT list({{'id': src, 'weight': weight}} ORDER BY src) FROM edges WHERE dst = v.id), []) AS predecessors,
  coalesce((SELECT list({{'id': dst, 'weight': weight}} ORDER BY dst) FROM edges WHERE src = v.id), []) AS successors
FROM verts v
"""

INCIDENCE_MATRIX_SQL = f"""
WITH {HANDOFF_CTE},
num AS (SELECT src, dst, weight, row_number() OVER (ORDER BY src, dst) AS edge_no FROM edges)
SELECT src AS vertex, edge_no, src || '-' || dst AS edge_label, weight AS value FROM num
UNION ALL
SELECT dst, edge_no, src || '-' || dst, -weight FROM num
"""

LAPLACIAN_SQL = f"""
WITH {HANDOFF_CTE},
cells AS (
  SELECT src AS row, src AS col, weight AS value FROM und UNION ALL
  SELECT dst, dst, weight FROM und UNION ALL
  SELECT src, dst, -weight FROM und UNION ALL
  SELECT dst, src, -weight FROM und
)
SELECT row, col, CAST(sum(value) AS BIGINT) AS value FROM cells GROUP BY row, col HAVING sum(value) <> 0
"""

BRIDGE_GRAPHS_SQL = """
WITH cur AS (
  SELECT order_id, patron_id, tailor_id, start_date, updated_at FROM tailoring_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
seq AS (
  SELECT tailor_id, start_date,
         lag(tailor_id) OVER (PARTITION BY patron_id ORDER BY start_date, order_id) AS prev_tailor FROM cur
),
moves AS (
  SELECT prev_tailor AS src, tailor_id AS dst, CASE WHEN start_date >= DATE '2024-01-01' THEN 1 ELSE 0 END AS g
  FROM seq WHERE prev_tailor IS NOT NULL AND prev_tailor <> tailor_id
    AND prev_tailor IN (SELECT tailor_id FROM tailors) AND tailor_id IN (SELECT tailor_id FROM tailors)
),
e AS (SELECT g, src, dst, count(*) AS weight FROM moves GROUP BY 1, 2, 3),
v AS (SELECT min(tailor_id) AS v FROM tailors),
w AS (SELECT min(least(src, dst)) AS w FROM e WHERE g = 1),
links AS (
  SELECT 2 AS g, v.v AS src, w.w AS dst, 1 AS weight FROM v, w WHERE w.w IS NOT NULL AND v.v <> w.w
  UNION ALL SELECT 2, w.w, v.v, 1 FROM v, w WHERE w.w IS NOT NULL AND v.v <> w.w
),
al AS (SELECT * FROM e UNION ALL SELECT * FROM links)
SELECT src, dst, CAST(arg_max(weight, g) AS BIGINT) AS weight FROM al GROUP BY src, dst
"""

GRAPH_SIZE_SQL = f"""
WITH {HANDOFF_CTE}, n AS (SELECT count(*) AS n FROM verts), m AS (SELECT count(*) AS m FROM und)
SELECT n, m, 2.0 * m / n, CASE WHEN n < 2 THEN NULL ELSE 2.0 * m / (n * (n - 1)) END FROM n, m
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {HANDOFF_CTE},
sym AS (SELECT src AS a, dst AS b FROM und UNION ALL SELECT dst, src FROM und),
deg AS (SELECT v.id, (SELECT count(*) FROM sym WHERE a = v.id) AS d FROM verts v),
bins AS (SELECT unnest(generate_series((SELECT min(d) FROM deg), (SELECT max(d) FROM deg))) AS degree),
cnt AS (SELECT d AS degree, count(*) AS c FROM deg GROUP BY d)
SELECT b.degree, coalesce(c.c, 0) AS vertices, coalesce(c.c, 0) / (SELECT count(*) FROM deg) AS share,
       (SELECT avg(d) FROM deg) AS mean_degree, (SELECT max(d) FROM deg) AS max_degree
FROM bins b LEFT JOIN cnt c ON c.degree = b.degree
"""

PUT_EDGES_SQL = """
WITH cur AS (
  SELECT order_id, patron_id, tailor_id, start_date, updated_at FROM tailoring_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
seq AS (
  SELECT tailor_id, start_date, updated_at, order_id,
         lag(tailor_id) OVER w AS prev_tailor, lag(start_date) OVER w AS prev_start
  FROM cur WINDOW w AS (PARTITION BY patron_id ORDER BY start_date, order_id)
)
SELECT prev_tailor AS src, tailor_id AS dst,
       CAST(arg_max(date_diff('day', prev_start, start_date), (updated_at, order_id)) AS BIGINT) AS weight
FROM seq WHERE prev_tailor IS NOT NULL AND prev_tailor <> tailor_id
GROUP BY 1, 2
"""

VALIDATE_WALKS_SQL = f"""
WITH {HANDOFF_CTE},
steps AS (SELECT patron_id, prev_tailor AS src, tailor_id AS dst FROM seq WHERE prev_tailor IS NOT NULL),
chk AS (
  SELECT s.patron_id, bool_and(e.src IS NOT NULL) AS ok
  FROM steps s LEFT JOIN (SELECT * FROM edges WHERE weight >= 2) e ON e.src = s.src AND e.dst = s.dst
  GROUP BY s.patron_id
)
SELECT c.patron_id, CAST(count(*) AS INTEGER) AS length, coalesce(min(chk.ok), true) AS valid
FROM cur c LEFT JOIN chk ON chk.patron_id = c.patron_id GROUP BY c.patron_id
"""

REACHABILITY_SQL = f"""
WITH RECURSIVE {HANDOFF_CTE.strip()},
r(src, dst) AS (
  SELECT id, id FROM verts
  UNION
  SELECT r.src, e.dst FROM r JOIN edges e ON e.src = r.dst
)
SELECT src, dst FROM r
"""

ALL_PAIRS_DISTANCES_SQL = f"""
WITH RECURSIVE {HANDOFF_CTE.strip()},
d(src, dst, distance) USING KEY (src, dst) AS (
  SELECT id, id, CAST(0 AS BIGINT) FROM verts
  UNION
  (SELECT d.src, e.dst, min(d.distance + e.weight) AS distance
   FROM d JOIN edges e ON e.src = d.dst
   LEFT JOIN recurring.d AS old ON old.src = d.src AND old.dst = e.dst
   GROUP BY d.src, e.dst, old.distance
   HAVING old.distance IS NULL OR min(d.distance + e.weight) < old.distance)
)
SELECT src, dst, distance FROM d
"""

SHORTEST_PATHS_SQL = f"""
SELECT dst AS vertex, distance FROM ({ALL_PAIRS_DISTANCES_SQL})
WHERE src = (SELECT min(tailor_id) FROM tailors)
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {HANDOFF_CTE.strip()},
sym AS (SELECT src AS a, dst AS b FROM und UNION ALL SELECT dst, src FROM und),
r(src, dst) AS (SELECT id, id FROM verts UNION SELECT r.src, s.b FROM r JOIN sym s ON s.a = r.dst),
comp AS (SELECT src AS vertex, min(dst) AS component FROM r GROUP BY src)
SELECT vertex, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

LOCAL_CLUSTERING_SQL = f"""
WITH {HANDOFF_CTE},
sym AS (SELECT src AS a, dst AS b FROM und UNION ALL SELECT dst, src FROM und),
deg AS (SELECT v.id, (SELECT count(*) FROM sym WHERE a = v.id) AS d FROM verts v),
tri AS (
  SELECT x.src AS a, x.dst AS b, y.dst AS c FROM und x JOIN und y ON y.src = x.dst
  JOIN und z ON z.src = x.src AND z.dst = y.dst
),
per AS (SELECT v, count(*) AS t FROM (SELECT a AS v FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
        GROUP BY v)
SELECT deg.id AS vertex, deg.d AS degree, coalesce(per.t, 0) AS triangles,
       CASE WHEN deg.d < 2 THEN NULL ELSE 2.0 * coalesce(per.t, 0) / (deg.d * (deg.d - 1)) END AS coefficient
FROM deg LEFT JOIN per ON per.v = deg.id
"""

GLOBAL_CLUSTERING_SQL = f"""
SELECT CAST(sum(triangles) / 3 AS BIGINT) AS triangles, CAST(sum(degree * (degree - 1) / 2) AS BIGINT) AS triples,
       CASE WHEN sum(degree * (degree - 1)) = 0 THEN NULL
            ELSE 3.0 * (sum(triangles) / 3) / sum(degree * (degree - 1) / 2) END AS transitivity
FROM ({LOCAL_CLUSTERING_SQL})
"""

PATH_STATISTICS_SQL = f"""
WITH RECURSIVE {HANDOFF_CTE.strip()},
sym AS (SELECT src AS a, dst AS b FROM und UNION ALL SELECT dst, src FROM und),
bfs(src, dst, d) USING KEY (src, dst) AS (
  SELECT DISTINCT a, a, 0 FROM sym
  UNION
  (SELECT b.src, s.b, min(b.d + 1) FROM bfs b JOIN sym s ON s.a = b.dst
   LEFT JOIN recurring.bfs AS old ON old.src = b.src AND old.dst = s.b
   GROUP BY b.src, s.b, old.d HAVING old.d IS NULL OR min(b.d + 1) < old.d)
)
SELECT CAST(max(d) AS BIGINT) AS diameter, avg(d) AS mean_length, count(*) AS pairs FROM bfs WHERE src < dst
"""

SIMPLE_PATHS_SQL = f"""
WITH RECURSIVE {HANDOFF_CTE.strip()},
ends AS (SELECT min(id) AS s, max(id) AS t FROM verts),
p(path, last, hops, length) AS (
  SELECT [s], s, 0, CAST(0 AS BIGINT) FROM ends
  UNION ALL
  SELECT list_append(p.path, e.dst), e.dst, p.hops + 1, p.length + e.weight
  FROM p JOIN edges e ON e.src = p.last, ends
  WHERE p.hops < 3 AND NOT list_contains(p.path, e.dst) AND p.last <> ends.t
)
SELECT path, CAST(hops AS INTEGER) AS hops, length FROM p, ends WHERE last = ends.t
"""
