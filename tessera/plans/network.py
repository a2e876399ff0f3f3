"""Analyses of the link graph: importance, reach, triangles, distances, mutual links and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as g
from tessera.operators import network
from tessera.operators.pointers import follow_pointers
from tessera.plans.graph import edges, nodes


def bare_graph(spark: SparkSession, data_dir: str) -> g.Graph:
    """All vertices and links, without attributes."""
    e = edges(spark, data_dir)
    return g.Graph(g.build_vertices(nodes(spark, data_dir).select(F.col("node_id").alias("id")), e), e)


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every vertex by PageRank over all link rows, within 0.1%."""
    gr = bare_graph(spark, data_dir)
    return network.pagerank(gr.vertices, gr.edges).select(F.col("id").alias("node_id"), "rank")


def graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every vertex."""
    gr = bare_graph(spark, data_dir)
    found = network.triangles(gr.vertices, gr.edges)
    return found.select(F.col("id").alias("node_id"), "neighbors", "triangles", "clustering")


def graph_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many other vertices each vertex reaches over one or two links."""
    gr = bare_graph(spark, data_dir)
    return network.two_hop_reach(gr.vertices, gr.edges).select(F.col("id").alias("node_id"), "reach")


def graph_landmark_hops(spark: SparkSession, data_dir: str, landmarks: list[int] | None = None) -> DataFrame:
    """Links between every vertex and each landmark it reaches; by default the ten most linked vertices."""
    gr = bare_graph(spark, data_dir)
    chosen = network.most_linked(gr.edges, 10) if landmarks is None else landmarks
    return network.landmark_hops(gr.vertices, gr.edges, chosen).select(F.col("id").alias("node_id"), "hops")


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vertices that link to each other, with the link rows in both directions."""
    merged = g.group_edges(edges(spark, data_dir).where("src != dst"), F.count("*").alias("links"))
    both = g.Graph(merged.select(F.col("src").alias("id")), merged)
    kept = g.mask(both, both.reverse()).edges
    # Each pair is there in both directions now; they meet in one row.
    up = F.col("src") < F.col("dst")
    return kept.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).agg(
        F.sum(F.when(up, F.col("links"))).alias("a_to_b"), F.sum(F.when(~up, F.col("links"))).alias("b_to_a")
    )


def _redirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, page)`` of the vertices that redirect or are redirected to."""
    steps = edges(spark, data_dir).where("link_type = 'redirect' and src != dst").groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("next"))
    return follow_pointers(steps).select("id", F.col("root").alias("page"))


def redirect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page that each vertex finally leads to; vertices without redirect keep their own id."""
    vertices = bare_graph(spark, data_dir).vertices
    pages = g.join_vertices(vertices.select("id", F.col("id").alias("page_id")), _redirected(spark, data_dir), "page_id", F.col("page"))
    return pages.select(F.col("id").alias("node_id"), "page_id")


def merge_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph between pages: every link but redirects, with both ends replaced by their pages."""
    pages = _redirected(spark, data_dir)
    links = edges(spark, data_dir).where("link_type != 'redirect'")
    for end in ("src", "dst"):
        links = links.join(pages.select(F.col("id").alias(end), F.col("page").alias(f"{end}_page")), end, "left")
    ends = [F.coalesce(f"{end}_page", end).alias(f"{end}_id") for end in ("src", "dst")]
    return links.groupBy(*ends).agg(F.count("*").alias("links"), F.sum("weight").cast("bigint").alias("weight_sum"))


GRAPH_TRIANGLES_SQL = """
WITH pairs AS (
  SELECT DISTINCT src_id AS id, dst_id AS nbr FROM graph_links WHERE src_id <> dst_id
  UNION SELECT DISTINCT dst_id, src_id FROM graph_links WHERE src_id <> dst_id
), found AS (
  SELECT x.id, count(*) AS n FROM pairs x JOIN pairs y ON x.id = y.id AND x.nbr < y.nbr
  JOIN pairs z ON z.id = x.nbr AND z.nbr = y.nbr GROUP BY x.id
), around AS (SELECT id, count(*) AS n FROM pairs GROUP BY id),
vertices AS (SELECT node_id AS id FROM graph_nodes UNION SELECT src_id FROM graph_links UNION SELECT dst_id FROM graph_links)
SELECT id AS node_id, coalesce(a.n, 0)::BIGINT AS neighbors, coalesce(f.n, 0)::BIGINT AS triangles,
       CASE WHEN a.n >= 2 THEN coalesce(f.n, 0) / (a.n * (a.n - 1) / 2) ELSE 0 END::DOUBLE AS clustering
FROM vertices LEFT JOIN around a USING (id) LEFT JOIN found f USING (id)
"""

MUTUAL_LINKS_SQL = """
WITH merged AS (SELECT src_id AS s, dst_id AS d, count(*) AS n FROM graph_links GROUP BY ALL)
SELECT x.s AS a, x.d AS b, x.n AS a_to_b, y.n AS b_to_a FROM merged x JOIN merged y ON x.s = y.d AND x.d = y.s WHERE x.s < x.d
"""

REDIRECT_PAGES_SQL = """
WITH RECURSIVE step AS (
  SELECT src_id AS id, min(dst_id) AS nxt FROM graph_links WHERE link_type = 'redirect' AND src_id <> dst_id GROUP BY src_id
), walk AS (
  SELECT id, nxt AS target FROM step UNION SELECT w.id, s.nxt FROM walk w JOIN step s ON s.id = w.target
), breaks AS (
  SELECT id FROM walk GROUP BY id HAVING bool_or(target = id) AND id = min(target)
), cut AS (SELECT * FROM step WHERE id NOT IN (SELECT id FROM breaks)),
way AS (
  SELECT id, nxt AS target FROM cut UNION SELECT w.id, s.nxt FROM way w JOIN cut s ON s.id = w.target
), ends AS (SELECT id, target FROM way WHERE target NOT IN (SELECT id FROM cut)),
vertices AS (SELECT node_id AS id FROM graph_nodes UNION SELECT src_id FROM graph_links UNION SELECT dst_id FROM graph_links)
SELECT id AS node_id, coalesce(target, id) AS page_id FROM vertices LEFT JOIN ends USING (id)
"""

MERGE_REDIRECTS_SQL = f"""
WITH pages AS ({REDIRECT_PAGES_SQL})
SELECT s.page_id AS src_id, d.page_id AS dst_id, count(*) AS links, sum(weight)::BIGINT AS weight_sum
FROM graph_links l JOIN pages s ON s.node_id = l.src_id JOIN pages d ON d.node_id = l.dst_id
WHERE link_type <> 'redirect' GROUP BY ALL
"""
