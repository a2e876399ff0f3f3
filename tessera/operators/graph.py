"""Property-graph operators on two DataFrames.

A graph is ``vertices(id, ...)`` and ``edges(src, dst, ...)``: a directed
multigraph whose repeated edge rows are parallel edges.  Every operator is a
join or an aggregation, so hub vertices are handled by Spark's partial
aggregation and adaptive skew-join splitting rather than by one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """Vertices keyed by ``id`` and edges with ``src`` and ``dst``."""

    vertices: DataFrame
    edges: DataFrame

    def reverse(self) -> "Graph":
        cols = [c for c in self.edges.columns if c not in ("src", "dst")]
        flipped = self.edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *cols)
        return Graph(self.vertices, flipped)


def build_vertices(
    listed: DataFrame, edges: DataFrame, attrs: dict[str, Column] | None = None
) -> DataFrame:
    """Listed vertices plus every edge endpoint, one row per id.

    ``listed`` has an ``id`` column; ``attrs`` maps output names to aggregate
    expressions over the listed rows (default: none).  Unlisted endpoints get
    NULL attributes and ``listed = false``.  A single aggregation over the
    union does the work; endpoint ids are de-duplicated map-side first.
    """
    attrs = attrs or {}
    names = list(attrs)
    src = [c.alias(n) for n, c in attrs.items()]
    from_listed = listed.groupBy("id").agg(*src, F.lit(True).alias("listed")) if names else (
        listed.select("id").distinct().withColumn("listed", F.lit(True))
    )
    ends = (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
        .select("id", *[F.lit(None).cast(from_listed.schema[n].dataType).alias(n) for n in names],
                F.lit(False).alias("listed"))
    )
    both = from_listed.unionByName(ends)
    return both.groupBy("id").agg(*[F.first(n, ignorenulls=True).alias(n) for n in names],
                                  F.max("listed").alias("listed"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for vertices with at least one edge.

    Each edge row counts; a self-loop adds one to both directions.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            )
        ).alias("e")
    )
    agg = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.i").cast("bigint").alias("in_degree"), F.sum("e.o").cast("bigint").alias("out_degree")
    )
    return agg.withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def attach_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Outer-join degrees onto every vertex, zero where it has none."""
    d = degrees(edges)
    return vertices.join(d, "id", "left").select(
        vertices["*"],
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
    )


def max_degrees(edges: DataFrame) -> DataFrame:
    """Three rows ``(which, id, degree)``: the vertex of greatest in, out and total degree."""
    d = degrees(edges)
    kinds = F.explode(
        F.array(
            F.struct(F.lit("in").alias("which"), F.col("in_degree").alias("degree")),
            F.struct(F.lit("out").alias("which"), F.col("out_degree").alias("degree")),
            F.struct(F.lit("total").alias("which"), F.col("degree").alias("degree")),
        )
    )
    rows = d.select("id", kinds.alias("k")).select("id", "k.which", "k.degree")
    return rows.groupBy("which").agg(
        F.min_by("id", F.struct(F.negative("degree"), F.col("id"))).alias("id"),
        F.max("degree").alias("degree"),
    )


def triplets(edges: DataFrame, vertices: DataFrame, fields: list[str]) -> DataFrame:
    """Edges with ``src_<f>`` and ``dst_<f>`` for each vertex field ``f`` (left joins)."""
    v = vertices.select("id", *fields)
    s = v.select(F.col("id").alias("_sid"), *[F.col(f).alias(f"src_{f}") for f in fields])
    d = v.select(F.col("id").alias("_did"), *[F.col(f).alias(f"dst_{f}") for f in fields])
    out = edges.join(s, edges["src"] == s["_sid"], "left").join(d, edges["dst"] == d["_did"], "left")
    return out.drop("_sid", "_did")


def aggregate_messages(
    edges: DataFrame, to: str, message: Column, merge: callable, name: str = "msg"
) -> DataFrame:
    """Send ``message`` along each edge to its ``to`` end ('src' or 'dst') and merge.

    ``merge`` is an aggregate function such as ``F.sum``.  Only vertices that
    receive at least one message get a row, as ``(id, <name>)``.
    """
    sent = edges.select(F.col(to).alias("id"), message.alias("_m"))
    return sent.groupBy("id").agg(merge("_m").alias(name))


def sources_and_sinks(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, role)``: 'source' without in-edges, 'sink' without out-edges."""
    srcs = vertices.join(edges.select(F.col("dst").alias("id")), "id", "left_anti")
    sinks = vertices.join(edges.select(F.col("src").alias("id")), "id", "left_anti")
    return srcs.select("id", F.lit("source").alias("role")).unionByName(
        sinks.select("id", F.lit("sink").alias("role"))
    )


def subgraph(graph: Graph, vertex_pred: Column, edge_pred: Column | None = None) -> Graph:
    """Vertices passing ``vertex_pred`` and the edges between two of them."""
    keep = graph.vertices.where(vertex_pred)
    ids = keep.select("id")
    e = graph.edges if edge_pred is None else graph.edges.where(edge_pred)
    e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    return Graph(keep, e.select(*graph.edges.columns))


def mask(graph: Graph, other: Graph) -> Graph:
    """What is also in ``other`` (by vertex id and by (src, dst)), own attributes kept."""
    v = graph.vertices.join(other.vertices.select("id"), "id", "left_semi")
    e = graph.edges.join(other.edges.select("src", "dst"), ["src", "dst"], "left_semi")
    return Graph(v, e)


def group_edges(edges: DataFrame, *aggs: Column) -> DataFrame:
    """Merge parallel edges: one row per (src, dst) with the given aggregates."""
    return edges.groupBy("src", "dst").agg(*aggs)


def vertex_diff(left: DataFrame, right: DataFrame, value: str) -> DataFrame:
    """Ids on both sides whose ``value`` differs, with ``right``'s value."""
    l = left.select("id", F.col(value).alias("_l"))
    r = right.select("id", F.col(value).alias(value))
    return l.join(r, "id").where(~F.col("_l").eqNullSafe(F.col(value))).select("id", value)


def join_vertices(vertices: DataFrame, table: DataFrame, column: str, update: Column) -> DataFrame:
    """Update matched vertices' ``column`` with ``update`` (over ``table``'s columns); keep the rest."""
    t = table.withColumn("_matched", F.lit(True))
    j = vertices.join(t, "id", "left")
    keep = [c for c in vertices.columns if c != column]
    return j.select(
        *keep, F.when(F.col("_matched"), update).otherwise(vertices[column]).alias(column)
    ).select(*vertices.columns)


def neighbor_pairs(edges: DataFrame) -> DataFrame:
    """Distinct ``(id, nbr)`` pairs in either direction."""
    out = edges.select(F.col("src").alias("id"), F.col("dst").alias("nbr"))
    inn = edges.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
    return out.unionByName(inn).distinct()


def collect_neighbors(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex with the ascending array of its distinct neighbour ids ([] if none)."""
    lists = neighbor_pairs(edges).groupBy("id").agg(F.array_sort(F.collect_list("nbr")).alias("nbrs"))
    return vertices.select("id").join(lists, "id", "left").select(
        "id", F.coalesce("nbrs", F.array().cast("array<bigint>")).alias("neighbors")
    )


def in_neighbor_sets(edges: DataFrame) -> DataFrame:
    """``(id, sources)``: the ascending distinct sources of each destination."""
    pairs = edges.select("src", "dst").distinct()
    return pairs.groupBy(F.col("dst").alias("id")).agg(F.array_sort(F.collect_list("src")).alias("sources"))


def cogroup_edges(edges: DataFrame) -> DataFrame:
    """``(id, targets, sources)`` per endpoint: sorted out- and in-neighbour lists, rows kept."""
    outs = edges.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("targets"))
    ins = edges.groupBy(F.col("dst").alias("id")).agg(F.array_sort(F.collect_list("src")).alias("sources"))
    empty = F.array().cast("array<bigint>")
    return outs.join(ins, "id", "full").select(
        "id", F.coalesce("targets", empty).alias("targets"), F.coalesce("sources", empty).alias("sources")
    )


def common_cover(edges: DataFrame) -> DataFrame:
    """For each vertex u with out-edges, the vertices covering all its out-neighbours.

    w covers v when w = v or w→v is an edge.  Vertices with the same
    out-neighbours have the same cover, so it is found once for each set of
    out-neighbours: however many vertices link to a popular one only, its
    in-neighbours are listed once.  Candidates are drawn from the member of
    the set with the fewest in-edges (any cover must cover it), then each is
    checked against the others with an anti join on the distinct edge set.

    Returns ``(id, cover, cover_size, out_edges)``.
    """
    e = edges.select("src", "dst")
    out_edges = e.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_edges"))
    de = e.distinct()
    indeg = de.groupBy(F.col("dst").alias("v")).agg(F.count("*").alias("indeg"))
    sets = de.groupBy(F.col("src").alias("id")).agg(F.array_sort(F.collect_list("dst")).alias("targets"))
    # The least vertex with a set of out-neighbours stands for all that have it.
    sets = sets.withColumn("u", F.min("id").over(Window.partitionBy("targets")))
    targets = sets.where("id = u").select("u", F.explode("targets").alias("v"))
    pick = (
        targets.join(indeg, "v")
        .groupBy("u")
        .agg(F.min_by("v", F.struct("indeg", "v")).alias("v0"), F.count("*").alias("n"))
    )
    via_edge = pick.join(de.select(F.col("src").alias("w"), F.col("dst").alias("v0")), "v0").select("u", "w", "n")
    cands = via_edge.unionByName(pick.select("u", F.col("v0").alias("w"), "n")).distinct()
    checks = cands.where("n > 1").join(targets, "u").where(F.col("w") != F.col("v"))
    missing = checks.join(
        de.select(F.col("src").alias("w"), F.col("dst").alias("v")), ["w", "v"], "left_anti"
    ).select("u", "w").distinct()
    covers = cands.join(missing, ["u", "w"], "left_anti")
    grouped = covers.groupBy("u").agg(F.array_sort(F.collect_list("w")).alias("cover"))
    grouped = grouped.select("u", "cover", F.size("cover").alias("cover_size"))
    return sets.select("id", "u").join(out_edges, "id").join(grouped, "u").select("id", "cover", "cover_size", "out_edges")


def seed_states(vertices: DataFrame) -> DataFrame:
    """Each vertex's seed state as the nested map ``{id -> {id -> 1}}``.

    Adds ``total``, the sum of all inner values, computed with higher-order
    map functions inside the JVM.  Returns ``(id, state, total)``.
    """
    state = F.create_map(F.col("id"), F.create_map(F.col("id"), F.lit(1)))
    inner_sums = F.transform(
        F.map_values(state), lambda m: F.aggregate(F.map_values(m), F.lit(0), lambda acc, x: acc + x)
    )
    return vertices.select("id", state.alias("state"), F.aggregate(inner_sums, F.lit(0), lambda acc, x: acc + x).alias("total"))


def map_vertices(vertices: DataFrame, **columns: Column) -> DataFrame:
    """New or replaced vertex attributes (the vertices' ``mapVertices``)."""
    return vertices.withColumns(columns)


def map_edges(edges: DataFrame, **columns: Column) -> DataFrame:
    """New or replaced edge attributes (the edges' ``mapEdges``)."""
    return edges.withColumns(columns)
