"""Graph structure as DataFrames: ``vertices(id)`` and ``edges(src, dst, weight)``.

Every operator is a handful of joins and aggregates over the edge table, so graphs of any size
stay distributed; an absent edge row means "no edge".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import number_rows

NEIGHBOUR = "struct<id:bigint,weight:bigint>"


def undirected(edges: DataFrame) -> DataFrame:
    """Merge (a, b) and (b, a) into one edge a < b with the summed weight; loops are dropped."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), "weight")
            .groupBy("src", "dst").agg(F.sum("weight").cast("long").alias("weight")))


def both_directions(edges: DataFrame) -> DataFrame:
    """Each undirected edge as two directed rows."""
    cols = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols))


def edges_from_matrix(matrix: DataFrame, row_col: str = "row_id", values_col: str = "values",
                      names: DataFrame | None = None, keep_loops: bool = False) -> tuple[DataFrame, DataFrame]:
    """Dense rows ``(row_id, values array)`` to ``(vertices, edges)``; positive cells become edges.

    Column j of a row is the vertex whose ``row_id`` is j (0-based positions as ids). With
    ``names`` (``id, name``) the vertex table carries names. Every row is a vertex, isolated or not.
    """
    cells = matrix.select(F.col(row_col).cast("long").alias("src"), F.posexplode(values_col).alias("dst", "weight"))
    edges = cells.where(F.col("weight") > 0).select("src", F.col("dst").cast("long").alias("dst"),
                                                    F.col("weight").cast("long").alias("weight"))
    if not keep_loops:
        edges = edges.where(F.col("src") != F.col("dst"))
    vertices = matrix.select(F.col(row_col).cast("long").alias("id"))
    if names is not None:
        vertices = vertices.join(names.select(F.col(names.columns[0]).cast("long").alias("id"),
                                              F.col(names.columns[1]).alias("name")), "id", "left")
    return vertices, edges


def put_edges(writes: DataFrame, vertices: DataFrame, mirror: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply a stream of edge writes ``(src, dst, weight, seq, tie)``: the greatest (seq, tie) wins.

    Self-loops are dropped; with ``mirror`` each write also writes (dst, src). Returns the edge
    table and the vertex table extended with every edge end.
    """
    w = writes.where(F.col("src") != F.col("dst"))
    if mirror:
        w = w.unionByName(w.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", "seq", "tie"))
    best = F.max(F.struct("seq", "tie", "weight")).alias("_b")
    edges = w.groupBy("src", "dst").agg(best).select("src", "dst", F.col("_b.weight").cast("long").alias("weight"))
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    verts = vertices.select("id").unionByName(ends).distinct()
    return edges, verts


def edge_weights(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """The adjacency value of each ``(src, dst)`` pair; 0 when there is no edge."""
    return (pairs.select("src", "dst").join(edges.select("src", "dst", "weight"), ["src", "dst"], "left")
            .select("src", "dst", F.coalesce("weight", F.lit(0)).cast("long").alias("weight")))


def vertex_records(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: predecessors and successors as ``(id, weight)`` lists sorted by id; empty, not null."""
    succ = edges.groupBy(F.col("src").alias("vertex")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("dst").alias("id"), F.col("weight").alias("weight")))).alias("successors"))
    pred = edges.groupBy(F.col("dst").alias("vertex")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("src").alias("id"), F.col("weight").alias("weight")))).alias("predecessors"))
    empty = F.array().cast(f"array<{NEIGHBOUR}>")
    return (vertices.select(F.col("id").alias("vertex")).join(pred, "vertex", "left").join(succ, "vertex", "left")
            .select("vertex", F.coalesce("predecessors", empty).alias("predecessors"),
                    F.coalesce("successors", empty).alias("successors")))


def neighbours(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Out-neighbours of the listed vertices (repeats in the list give no repeats)."""
    wanted = ids.select(F.col(ids.columns[0]).alias("src")).distinct()
    return (edges.join(wanted, "src", "left_semi")
            .select(F.col("src").alias("vertex"), F.col("dst").alias("neighbour"), "weight"))


def walks_valid(steps: DataFrame, lengths: DataFrame, edges: DataFrame, min_weight: int = 1) -> DataFrame:
    """Whether each walk is a walk of the graph of edges with weight >= ``min_weight``.

    ``steps`` holds the consecutive pairs ``(walk, src, dst)``; ``lengths`` holds ``(walk, length)``
    for every walk. A walk with no pairs (under two vertices) is valid; a pair with equal ends is
    never an edge.
    """
    regular = edges.where(F.col("weight") >= min_weight).select("src", "dst").withColumn("_hit", F.lit(True))
    checked = (steps.join(regular, ["src", "dst"], "left")
               .groupBy("walk").agg(F.bool_and(F.coalesce("_hit", F.lit(False))).alias("_ok")))
    return (lengths.join(checked, "walk", "left")
            .select("walk", "length", F.coalesce("_ok", F.lit(True)).alias("valid")))


def weighted_degree(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """In-weight plus out-weight per vertex (the degree matrix diagonal); 0 without edges."""
    ends = edges.select(F.col("src").alias("vertex"), "weight").unionByName(
        edges.select(F.col("dst").alias("vertex"), "weight"))
    sums = ends.groupBy("vertex").agg(F.sum("weight").alias("degree"))
    return (vertices.select(F.col("id").alias("vertex")).join(sums, "vertex", "left")
            .select("vertex", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def heavy_vertices(vertices: DataFrame, edges: DataFrame, threshold: float = 10) -> DataFrame:
    """Vertices whose weighted degree is strictly above ``threshold``."""
    return weighted_degree(vertices, edges).where(F.col("degree") > threshold)


def incidence_matrix(edges: DataFrame) -> DataFrame:
    """Sparse incidence matrix: edge k (ascending ``(src, dst)``) has +w at src and -w at dst.

    Edges are numbered by the distributed ``number_rows``; labels are ``src-dst``.
    """
    numbered = number_rows(edges.select("src", "dst", "weight"), ["src", "dst"], name="edge_no")
    label = F.concat_ws("-", F.col("src").cast("string"), F.col("dst").cast("string"))
    cells = F.array(F.struct(F.col("src").alias("vertex"), F.col("weight").alias("value")),
                    F.struct(F.col("dst").alias("vertex"), (-F.col("weight")).alias("value")))
    return (numbered.select("edge_no", label.alias("edge_label"), F.inline(cells))
            .select("vertex", "edge_no", "edge_label", F.col("value").cast("long").alias("value")))


def laplacian(edges: DataFrame) -> DataFrame:
    """Kirchhoff matrix of the undirected graph: weighted degree on the diagonal, -w off it."""
    und = undirected(edges)
    cells = F.array(F.struct(F.col("src").alias("row"), F.col("src").alias("col"), F.col("weight").alias("value")),
                    F.struct(F.col("dst").alias("row"), F.col("dst").alias("col"), F.col("weight").alias("value")),
                    F.struct(F.col("src").alias("row"), F.col("dst").alias("col"), (-F.col("weight")).alias("value")),
                    F.struct(F.col("dst").alias("row"), F.col("src").alias("col"), (-F.col("weight")).alias("value")))
    return (und.select(F.inline(cells)).groupBy("row", "col").agg(F.sum("value").cast("long").alias("value"))
            .where(F.col("value") != 0))


def contract_vertices(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace every end in ``mapping.from_id`` by its ``to_id``; drop new loops; keep the minimum
    weight of parallel edges."""
    m_src = mapping.select(F.col("from_id").alias("src"), F.col("to_id").alias("_new_src"))
    m_dst = mapping.select(F.col("from_id").alias("dst"), F.col("to_id").alias("_new_dst"))
    moved = (edges.join(m_src, "src", "left").join(m_dst, "dst", "left")
             .select(F.coalesce("_new_src", "src").alias("src"), F.coalesce("_new_dst", "dst").alias("dst"), "weight"))
    return (moved.where(F.col("src") != F.col("dst")).groupBy("src", "dst")
            .agg(F.min("weight").cast("long").alias("weight")))


def bridge_graphs(first: DataFrame, second: DataFrame, vertex: int) -> DataFrame:
    """Union two edge tables by (src, dst), the second's weights winning, then link ``vertex``
    both ways with weight 1 to the second graph's lowest vertex id that has an edge."""
    tagged = (first.select("src", "dst", "weight", F.lit(0).alias("_rank"))
              .unionByName(second.select("src", "dst", "weight", F.lit(1).alias("_rank"))))
    low = second.select(F.least("src", "dst").alias("v")).agg(F.min("v")).first()[0]
    if low is not None and low != vertex:
        spark = first.sparkSession
        link = spark.createDataFrame([(vertex, low, 1, 2), (low, vertex, 1, 2)],
                                     "src long, dst long, weight long, _rank int")
        tagged = tagged.unionByName(link)
    best = F.max(F.struct("_rank", "weight")).alias("_b")
    return tagged.groupBy("src", "dst").agg(best).select("src", "dst", F.col("_b.weight").cast("long").alias("weight"))


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex count n, undirected edge count m, mean degree 2m/n and density 2m/(n(n-1))."""
    n = vertices.agg(F.count(F.lit(1)).alias("n"))
    m = undirected(edges).agg(F.count(F.lit(1)).alias("m"))
    n_val, m_val = n.first()[0], m.first()[0]
    spark = vertices.sparkSession
    mean = (2.0 * m_val / n_val) if n_val else None
    density = (2.0 * m_val / (n_val * (n_val - 1))) if n_val and n_val >= 2 else None
    return spark.createDataFrame([(n_val, m_val, mean, density)],
                                 "vertices bigint, edges bigint, mean_degree double, density double")


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices at each degree (distinct neighbours) from the minimum to the maximum, empty
    degrees included, with their share and the mean and maximum degree."""
    und = undirected(edges)
    deg = (both_directions(und.select("src", "dst")).groupBy(F.col("src").alias("id"))
           .agg(F.count(F.lit(1)).alias("degree")))
    per_vertex = vertices.select("id").join(deg, "id", "left").select(F.coalesce("degree", F.lit(0)).alias("degree"))
    counts = per_vertex.groupBy("degree").agg(F.count(F.lit(1)).alias("vertices"))
    stats = per_vertex.agg(F.min("degree").alias("lo"), F.max("degree").alias("hi"), F.avg("degree").alias("mean"),
                           F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return counts.select(F.col("degree").cast("long"), F.col("vertices").cast("long"),
                             F.lit(None).cast("double").alias("share"), F.lit(None).cast("double").alias("mean_degree"),
                             F.lit(None).cast("long").alias("max_degree")).limit(0)
    spark = vertices.sparkSession
    bins = spark.range(int(stats["lo"]), int(stats["hi"]) + 1).select(F.col("id").alias("degree"))
    return (bins.join(counts, "degree", "left")
            .select(F.col("degree").cast("long").alias("degree"),
                    F.coalesce("vertices", F.lit(0)).cast("long").alias("vertices"),
                    (F.coalesce("vertices", F.lit(0)) / F.lit(stats["n"])).alias("share"),
                    F.lit(float(stats["mean"])).alias("mean_degree"),
                    F.lit(int(stats["hi"])).cast("long").alias("max_degree")))


def keyed(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Add the graph key column ``g`` used by the keyed algorithms (0 for a single graph)."""
    return df.withColumn("g", key if key is not None else F.lit(0))
