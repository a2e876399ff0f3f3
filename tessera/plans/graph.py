"""Property-graph jobs over ``graph_nodes`` and ``graph_links``.

The graph's vertices are the listed node ids plus every link endpoint; a
vertex's title is the least of its titles, its kind the least non-null kind.
Edges are the link rows, repeats being parallel edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_space
from tessera.operators import graph as g
from tessera.operators import iterate, sampling
from tessera.operators.relational import sort_with_position
from tessera.sources import sinks, vertex_dump
from tessera.sources.tables import read_table
from tessera.workspace import fresh_dir


def nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_nodes")


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_links")


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return links(spark, data_dir).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "weight", "link_type"
    )


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, title)``: least title per listed node id."""
    return nodes(spark, data_dir).groupBy(F.col("node_id").alias("id")).agg(F.min("title").alias("title"))


def link_graph(spark: SparkSession, data_dir: str) -> g.Graph:
    n = nodes(spark, data_dir).withColumnRenamed("node_id", "id")
    e = edges(spark, data_dir)
    v = g.build_vertices(n, e, {"title": F.min("title"), "kind": F.min("kind")})
    return g.Graph(v, e)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed nodes plus unlisted link endpoints: ``node_id, title, kind, listed``."""
    v = link_graph(spark, data_dir).vertices
    return v.select(F.col("id").alias("node_id"), "title", "kind", "listed")


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of vertices and of edges (link rows)."""
    gr = link_graph(spark, data_dir)
    return gr.vertices.agg(F.count("*").alias("vertices")).select(
        "vertices", gr.edges.select(F.count("*")).scalar().alias("edges")
    )


def graph_degree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree with the title, for vertices with edges."""
    d = g.degrees(edges(spark, data_dir))
    return d.join(titles(spark, data_dir), "id", "left").select(
        F.col("id").alias("node_id"), "title", "in_degree", "out_degree", "degree"
    )


def weighted_triplets(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """Edges heavier than ``min_weight`` with both endpoints' titles and doubled weight."""
    e = edges(spark, data_dir).where(F.col("weight") > min_weight)
    t = g.triplets(e, titles(spark, data_dir), ["title"])
    return t.select(
        F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "weight",
        (F.col("weight") * 2).cast("int").alias("weight2"), "src_title", "dst_title",
    )


def person_graph(spark: SparkSession, data_dir: str, kind: str = "person") -> g.Graph:
    """Subgraph induced by vertices with a node row of the given kind."""
    qualifies = nodes(spark, data_dir).where(F.col("kind") == kind).select(F.col("node_id").alias("id")).distinct()
    gr = g.Graph(qualifies.withColumn("q", F.lit(True)), edges(spark, data_dir))
    return g.subgraph(gr, F.col("q"))


def person_subgraph(spark: SparkSession, data_dir: str, kind: str = "person") -> DataFrame:
    """Links whose both ends are vertices of ``kind`` (repeats and self-loops kept)."""
    e = person_graph(spark, data_dir, kind).edges
    return e.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "weight", "link_type")


def person_vertices(spark: SparkSession, data_dir: str, kind: str = "person") -> DataFrame:
    """Vertices of the subgraph of :func:`person_subgraph`, those without links included."""
    return person_graph(spark, data_dir, kind).vertices.select(F.col("id").alias("node_id"))


def clean_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node id: least trimmed title, least kind, greatest page size."""
    return nodes(spark, data_dir).groupBy("node_id").agg(
        F.min(strip_space(F.col("title"))).alias("title"),
        F.min("kind").alias("kind"),
        F.max("page_size").alias("page_size"),
    )


def node_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose cleaned title differs from the raw one, with the cleaned title."""
    raw = titles(spark, data_dir)
    clean = clean_nodes(spark, data_dir).select(F.col("node_id").alias("id"), "title")
    return g.vertex_diff(raw, clean, "title").select(F.col("id").alias("node_id"), "title")


def first_in_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: the least-id source linking to it and that source's title."""
    first = g.aggregate_messages(edges(spark, data_dir), "dst", F.col("src"), F.min, "from_id")
    t = titles(spark, data_dir).select(F.col("id").alias("from_id"), F.col("title").alias("from_title"))
    return first.join(t, "from_id", "left").select(F.col("id").alias("node_id"), "from_id", "from_title")


def category_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex: its out-links ending at a category vertex (only senders get a row)."""
    cats = nodes(spark, data_dir).where(F.col("kind") == "category").select(F.col("node_id").alias("dst")).distinct()
    e = edges(spark, data_dir).join(cats, "dst", "left_semi")
    m = g.aggregate_messages(e, "src", F.lit(1), F.count, "n")
    return m.select(F.col("id").alias("node_id"), F.col("n").cast("bigint"))


def graph_max_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex of greatest in-, out- and total degree (ties to the least id)."""
    m = g.max_degrees(edges(spark, data_dir))
    return m.select("which", F.col("id").alias("node_id"), "degree")


def graph_sources_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices without incoming links ('source') and without outgoing links ('sink')."""
    gr = link_graph(spark, data_dir)
    return g.sources_and_sinks(gr.vertices.select("id"), gr.edges).select(F.col("id").alias("node_id"), "role")


def node_degree_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with in- and out-degree attached, zero where absent."""
    gr = link_graph(spark, data_dir)
    v = g.attach_degrees(gr.vertices.select("id", "title"), gr.edges)
    return v.select(F.col("id").alias("node_id"), "title", "in_degree", "out_degree")


def graph_balanced_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose in-degree equals their out-degree, isolated ones included."""
    gr = link_graph(spark, data_dir)
    v = g.attach_degrees(gr.vertices.select("id"), gr.edges)
    return v.where(F.col("in_degree") == F.col("out_degree")).select(
        F.col("id").alias("node_id"), F.col("in_degree").alias("degree")
    )


def merge_parallel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per (src, dst): row count, summed and greatest weight, link types."""
    m = g.group_edges(
        edges(spark, data_dir),
        F.count("*").alias("links"),
        F.sum("weight").cast("bigint").alias("weight_sum"),
        F.max("weight").alias("weight_max"),
        F.array_sort(F.collect_set("link_type")).alias("link_types"),
    )
    return m.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "links", "weight_sum", "weight_max", "link_types")


def collect_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its distinct neighbours in either direction."""
    gr = link_graph(spark, data_dir)
    c = g.collect_neighbors(gr.vertices, gr.edges)
    return c.select(F.col("id").alias("node_id"), "neighbors", F.size("neighbors").alias("n"))


def in_neighbor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination: the set of sources linking to it (no cap)."""
    s = g.in_neighbor_sets(edges(spark, data_dir))
    return s.select(F.col("id").alias("node_id"), "sources", F.size("sources").alias("n"))


def node_cogroup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per endpoint: sorted targets of its out-links and sources of its in-links."""
    return g.cogroup_edges(edges(spark, data_dir)).select(F.col("id").alias("node_id"), "targets", "sources")


def graph_dangling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node ids against link endpoints: in nodes, in links, and link rows touching each."""
    a = nodes(spark, data_dir).select(F.col("node_id").alias("id")).distinct().withColumn("in_nodes", F.lit(True))
    b = (
        edges(spark, data_dir)
        .select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("id"))
        .groupBy("id")
        .agg(F.count("*").alias("link_rows"))
    )
    j = a.join(b, "id", "full")
    return j.select(
        F.col("id").alias("node_id"),
        F.coalesce("in_nodes", F.lit(False)).alias("in_nodes"),
        F.col("link_rows").isNotNull().alias("in_links"),
        F.coalesce("link_rows", F.lit(0)).cast("bigint").alias("link_rows"),
    )


def linked_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node rows (repeats as they are) with at least one outgoing link (left semi join)."""
    n = nodes(spark, data_dir)
    srcs = links(spark, data_dir).select(F.col("src_id").alias("node_id"))
    return n.join(srcs, "node_id", "left_semi").select("node_id", "title", "kind", "page_size")


def kind_link_type_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per (source kind, link type) over every pair, zero where absent."""
    from tessera.operators.stats import crosstab_long

    gr = link_graph(spark, data_dir)
    kinds = gr.vertices.select("id", F.coalesce("kind", F.lit("none")).alias("kind"))
    tagged = gr.edges.join(kinds.withColumnRenamed("id", "src"), "src").select("kind", "link_type")
    grid = crosstab_long(tagged, "kind", "link_type", "kind", "link_type", a_values=kinds)
    return grid.select("kind", "link_type", F.col("n").alias("links"))


def node_kind_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kind: node rows, distinct ids, mean and greatest page size, in one SQL query."""
    nodes(spark, data_dir).createOrReplaceTempView("graph_nodes_view")
    return spark.sql(NODE_KIND_SQL)


NODE_KIND_SQL = """
SELECT kind,
       count(*)                           AS nodes,
       count(DISTINCT node_id)            AS distinct_ids,
       avg(CAST(page_size AS DOUBLE))     AS avg_size,
       max(page_size)                     AS max_size
FROM graph_nodes_view
GROUP BY kind
"""


def smallest_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` node rows with the least page size, ties by id then title."""
    n = nodes(spark, data_dir).where(F.col("page_size").isNotNull())
    order = [F.col("page_size"), F.col("node_id"), F.col("title")]
    top = n.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "node_id", "title", "page_size")


def sorted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """All link rows in one total order (weight desc, then src, dst, type) with ``pos``."""
    l = links(spark, data_dir)
    order = [F.col("weight").desc(), F.col("src_id"), F.col("dst_id"), F.col("link_type")]
    s = sort_with_position(l, order, "pos")
    return s.select("pos", "src_id", "dst_id", "weight", "link_type")


def split_links_weighted(spark: SparkSession, data_dir: str, weights=(1, 2, 7), seed: int = 42) -> DataFrame:
    """Each link row tagged with one of three random parts drawn by weight."""
    return sampling.random_split_column(links(spark, data_dir), list(weights), seed, "part")


def graph_cover_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex with out-links: the vertices covering all its out-neighbours."""
    c = g.common_cover(edges(spark, data_dir))
    return c.select(F.col("id").alias("node_id"), "cover", "cover_size", "out_edges")


def graph_sole_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices covered by themselves only."""
    c = graph_cover_analysis(spark, data_dir)
    return c.where(F.col("cover_size") == 1).select("node_id", "out_edges")


def graph_cover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices grouped by (cover size, out-edge count): greatest id, all ids, count."""
    c = graph_cover_analysis(spark, data_dir)
    grp = c.groupBy("cover_size", "out_edges").agg(
        F.max("node_id").alias("max_id"), F.array_sort(F.collect_list("node_id")).alias("node_ids")
    )
    return grp.select("cover_size", "out_edges", "max_id", "node_ids", F.size("node_ids").alias("n"))


def busiest_source(e: DataFrame) -> DataFrame:
    """One row ``(id)``: the vertex with the most edge rows as source, ties to the least id."""
    return (
        e.groupBy(F.col("src").alias("id"))
        .agg(F.count("*").alias("n"))
        .select(F.min_by("id", F.struct(F.negative("n"), F.col("id"))).alias("id"))
        .where(F.col("id").isNotNull())
    )


def graph_shortest_paths(spark: SparkSession, data_dir: str, source: int | None = None) -> DataFrame:
    """Weighted distances from ``source`` (default: the vertex with most out-links)."""
    gr = link_graph(spark, data_dir)
    src = busiest_source(gr.edges) if source is None else source
    d = iterate.shortest_paths(gr.vertices, gr.edges, src, "weight")
    return d.select(F.col("id").alias("node_id"), "distance", "reached")


def with_sizes(labels: DataFrame) -> DataFrame:
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("node_id"), "component", "size")


def graph_scc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly connected components, labelled by least id, with their sizes."""
    gr = link_graph(spark, data_dir)
    return with_sizes(iterate.strongly_connected_components(gr.vertices, gr.edges))


def graph_state_propagation(spark: SparkSession, data_dir: str, max_rounds: int = 20) -> DataFrame:
    """Whose seed each vertex holds after up to ``max_rounds`` message rounds."""
    gr = link_graph(spark, data_dir)
    s = iterate.propagate_states(gr.vertices, gr.edges, max_rounds)
    return s.select(F.col("id").alias("node_id"), "origin_id", F.col("rounds").cast("int"))


def _dump(spark, data_dir) -> DataFrame:
    return vertex_dump.classify_lines(read_table(spark, data_dir, "vertex_lines"))


def load_vertex_dump(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the wiki vertex dump, write ``vertices`` and ``rejected`` tables, read back vertices."""
    out_dir = out_dir or fresh_dir(spark, "load_vertex_dump")
    classified = _dump(spark, data_dir)
    vertex_dump.rejected(classified).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    vertex_dump.vertices(classified).write.mode("overwrite").parquet(f"{out_dir}/vertices")
    return spark.read.parquet(f"{out_dir}/vertices").select("vertex_id", "title")


def wiki_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_dump.vertices(_dump(spark, data_dir))


def export_vertex_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the parsed wiki vertices as 'id<TAB>title' lines and read them back."""
    out_dir = out_dir or fresh_dir(spark, "export_vertex_text")
    v = wiki_vertices(spark, data_dir)
    lines = v.select(F.concat(F.col("vertex_id").cast("string"), F.lit("\t"), F.coalesce("title", F.lit(""))).alias("value"))
    sinks.write_text(lines, out_dir)
    return sinks.read_text(spark, out_dir)


def write_nodes_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write cleaned nodes as a Parquet table partitioned by kind (overwrite) and read it back."""
    return nodes_by_kind(clean_nodes(spark, data_dir), out_dir or fresh_dir(spark, "write_nodes_table"))


def nodes_by_kind(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write nodes into one folder per kind and read them back.

    Folder names cannot tell an empty kind from a missing one, nor ``007`` from ``7``.  So the
    files keep ``kind`` itself, and the folders are named by a marked copy of it.
    """
    marked = cleaned.withColumn("kind_folder", F.concat(F.lit("kind-"), "kind"))
    sinks.write_table(marked, out_dir, "parquet", "overwrite", ["kind_folder"])
    return cleaned.sparkSession.read.schema(marked.schema).parquet(out_dir).select("node_id", "title", "kind", "page_size")


def titles_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph node titles followed by wiki vertex titles, duplicates kept."""
    a = nodes(spark, data_dir).select(F.lit("graph").alias("source"), F.col("node_id").alias("id"), "title")
    b = wiki_vertices(spark, data_dir).select(F.lit("wiki").alias("source"), F.col("vertex_id").alias("id"), "title")
    return a.union(b)


# Reference SQL (DuckDB) over the raw tables, used by the tests.

_VERTICES_SQL = """
v AS (
  SELECT id, min(title) AS title, min(kind) AS kind, bool_or(listed) AS listed FROM (
    SELECT node_id AS id, title, kind, true AS listed FROM graph_nodes
    UNION ALL SELECT src_id, NULL, NULL, false FROM graph_links
    UNION ALL SELECT dst_id, NULL, NULL, false FROM graph_links) GROUP BY id
),
deg AS (
  SELECT id, sum(i)::BIGINT AS in_degree, sum(o)::BIGINT AS out_degree FROM (
    SELECT dst_id AS id, 1 AS i, 0 AS o FROM graph_links
    UNION ALL SELECT src_id, 0, 1 FROM graph_links) GROUP BY id
)"""

GRAPH_VERTICES_SQL = f"WITH {_VERTICES_SQL} SELECT id AS node_id, title, kind, listed FROM v"

GRAPH_COUNTS_SQL = f"""WITH {_VERTICES_SQL}
SELECT (SELECT count(*) FROM v)::BIGINT AS vertices, (SELECT count(*) FROM graph_links)::BIGINT AS edges"""

GRAPH_DEGREE_REPORT_SQL = f"""WITH {_VERTICES_SQL}
SELECT deg.id AS node_id, v.title, in_degree, out_degree, (in_degree + out_degree)::BIGINT AS degree
FROM deg JOIN v ON v.id = deg.id"""

WEIGHTED_TRIPLETS_SQL = """
WITH t AS (SELECT node_id, min(title) AS title FROM graph_nodes GROUP BY node_id)
SELECT l.src_id, l.dst_id, l.weight, (l.weight * 2)::INTEGER AS weight2, s.title AS src_title, d.title AS dst_title
FROM graph_links l LEFT JOIN t s ON s.node_id = l.src_id LEFT JOIN t d ON d.node_id = l.dst_id
WHERE l.weight > 5"""

PERSON_VERTICES_SQL = "SELECT DISTINCT node_id FROM graph_nodes WHERE kind = 'person'"

PERSON_SUBGRAPH_SQL = """
WITH p AS (SELECT DISTINCT node_id FROM graph_nodes WHERE kind = 'person')
SELECT src_id, dst_id, weight, link_type FROM graph_links
WHERE src_id IN (SELECT node_id FROM p) AND dst_id IN (SELECT node_id FROM p)"""

NODE_TITLE_CHANGES_SQL = r"""
WITH g AS (
  SELECT node_id, min(title) AS raw,
         min(regexp_replace(title, '^[\s\x{3000}\x{a0}]+|[\s\x{3000}\x{a0}]+$', '', 'g')) AS clean
  FROM graph_nodes GROUP BY node_id)
SELECT node_id, clean AS title FROM g WHERE raw IS DISTINCT FROM clean"""

FIRST_IN_NEIGHBOR_SQL = """
WITH t AS (SELECT node_id, min(title) AS title FROM graph_nodes GROUP BY node_id),
f AS (SELECT dst_id AS node_id, min(src_id) AS from_id FROM graph_links GROUP BY dst_id)
SELECT f.node_id, f.from_id, t.title AS from_title FROM f LEFT JOIN t ON t.node_id = f.from_id"""

CATEGORY_LINK_COUNTS_SQL = """
SELECT src_id AS node_id, count(*)::BIGINT AS n FROM graph_links
WHERE dst_id IN (SELECT node_id FROM graph_nodes WHERE kind = 'category') GROUP BY src_id"""

GRAPH_MAX_DEGREE_SQL = f"""WITH {_VERTICES_SQL},
k AS (SELECT 'in' AS which, id, in_degree AS degree FROM deg
      UNION ALL SELECT 'out', id, out_degree FROM deg
      UNION ALL SELECT 'total', id, in_degree + out_degree FROM deg)
SELECT which, arg_min(id, (-degree, id)) AS node_id, max(degree)::BIGINT AS degree FROM k GROUP BY which"""

GRAPH_SOURCES_SINKS_SQL = f"""WITH {_VERTICES_SQL}
SELECT id AS node_id, 'source' AS role FROM v WHERE id NOT IN (SELECT dst_id FROM graph_links)
UNION ALL
SELECT id, 'sink' FROM v WHERE id NOT IN (SELECT src_id FROM graph_links)"""

NODE_DEGREE_JOIN_SQL = f"""WITH {_VERTICES_SQL}
SELECT v.id AS node_id, v.title, coalesce(in_degree, 0)::BIGINT AS in_degree, coalesce(out_degree, 0)::BIGINT AS out_degree
FROM v LEFT JOIN deg ON deg.id = v.id"""

GRAPH_BALANCED_VERTICES_SQL = f"""WITH {_VERTICES_SQL}
SELECT v.id AS node_id, coalesce(in_degree, 0)::BIGINT AS degree
FROM v LEFT JOIN deg ON deg.id = v.id WHERE coalesce(in_degree, 0) = coalesce(out_degree, 0)"""

MERGE_PARALLEL_LINKS_SQL = """
SELECT src_id, dst_id, count(*)::BIGINT AS links, sum(weight)::BIGINT AS weight_sum, max(weight) AS weight_max,
       list_sort(list_distinct(list(link_type))) AS link_types
FROM graph_links GROUP BY src_id, dst_id"""

COLLECT_NEIGHBORS_SQL = f"""WITH {_VERTICES_SQL},
p AS (SELECT DISTINCT id, nbr FROM (SELECT src_id AS id, dst_id AS nbr FROM graph_links
                                    UNION ALL SELECT dst_id, src_id FROM graph_links)),
n AS (SELECT id, list_sort(list(nbr)) AS nbrs FROM p GROUP BY id)
SELECT v.id AS node_id, coalesce(n.nbrs, []::BIGINT[]) AS neighbors, len(coalesce(n.nbrs, []::BIGINT[]))::INTEGER AS n
FROM v LEFT JOIN n ON n.id = v.id"""

IN_NEIGHBOR_SETS_SQL = """
SELECT dst_id AS node_id, list_sort(list(DISTINCT src_id)) AS sources, count(DISTINCT src_id)::INTEGER AS n
FROM graph_links GROUP BY dst_id"""

NODE_COGROUP_LINKS_SQL = """
WITH o AS (SELECT src_id AS id, list_sort(list(dst_id)) AS targets FROM graph_links GROUP BY src_id),
i AS (SELECT dst_id AS id, list_sort(list(src_id)) AS sources FROM graph_links GROUP BY dst_id)
SELECT coalesce(o.id, i.id) AS node_id, coalesce(targets, []::BIGINT[]) AS targets, coalesce(sources, []::BIGINT[]) AS sources
FROM o FULL JOIN i ON o.id = i.id"""

GRAPH_DANGLING_REPORT_SQL = """
WITH a AS (SELECT DISTINCT node_id AS id FROM graph_nodes),
b AS (SELECT id, count(*)::BIGINT AS link_rows FROM (
        SELECT src_id AS id FROM graph_links UNION ALL
        SELECT dst_id FROM graph_links WHERE dst_id <> src_id) GROUP BY id)
SELECT coalesce(a.id, b.id) AS node_id, a.id IS NOT NULL AS in_nodes, b.id IS NOT NULL AS in_links,
       coalesce(b.link_rows, 0)::BIGINT AS link_rows
FROM a FULL JOIN b ON a.id = b.id"""

LINKED_NODES_SQL = """
SELECT node_id, title, kind, page_size FROM graph_nodes WHERE node_id IN (SELECT src_id FROM graph_links)"""

KIND_LINK_TYPE_GRID_SQL = f"""WITH {_VERTICES_SQL},
vk AS (SELECT id, coalesce(kind, 'none') AS kind FROM v),
c AS (SELECT vk.kind, l.link_type, count(*) AS n FROM graph_links l JOIN vk ON vk.id = l.src_id GROUP BY ALL)
SELECT k.kind, t.link_type, coalesce(c.n, 0)::BIGINT AS links
FROM (SELECT DISTINCT kind FROM vk) k CROSS JOIN (SELECT DISTINCT link_type FROM graph_links) t
LEFT JOIN c ON c.kind = k.kind AND c.link_type = t.link_type"""

NODE_KIND_SQL_SQL = """
SELECT kind, count(*)::BIGINT AS nodes, count(DISTINCT node_id)::BIGINT AS distinct_ids,
       avg(page_size)::DOUBLE AS avg_size, max(page_size) AS max_size
FROM graph_nodes GROUP BY kind"""

SMALLEST_PAGES_SQL = """
SELECT (row_number() OVER (ORDER BY page_size, node_id, title))::INTEGER AS rank, node_id, title, page_size
FROM graph_nodes WHERE page_size IS NOT NULL ORDER BY page_size, node_id, title LIMIT 10"""

SORTED_LINKS_SQL = """
SELECT (row_number() OVER (ORDER BY weight DESC, src_id, dst_id, link_type))::BIGINT AS pos, src_id, dst_id, weight, link_type
FROM graph_links"""

GRAPH_COVER_ANALYSIS_SQL = """
WITH e AS (SELECT DISTINCT src_id AS s, dst_id AS d FROM graph_links),
cov AS (SELECT s AS w, d AS v FROM e UNION SELECT d, d FROM e UNION SELECT s, s FROM e),
t AS (SELECT s AS u, count(*) AS k FROM e GROUP BY s),
c AS (SELECT e.s AS u, cov.w, count(DISTINCT e.d) AS k FROM e JOIN cov ON cov.v = e.d GROUP BY e.s, cov.w),
ok AS (SELECT c.u, list_sort(list(c.w)) AS cover FROM c JOIN t ON t.u = c.u AND c.k = t.k GROUP BY c.u),
oe AS (SELECT src_id AS u, count(*)::BIGINT AS out_edges FROM graph_links GROUP BY src_id)
SELECT ok.u AS node_id, cover, len(cover)::INTEGER AS cover_size, out_edges FROM ok JOIN oe ON oe.u = ok.u"""

GRAPH_SOLE_COVER_SQL = f"""WITH a AS ({GRAPH_COVER_ANALYSIS_SQL})
SELECT node_id, out_edges FROM a WHERE cover_size = 1"""

GRAPH_COVER_GROUPS_SQL = f"""WITH a AS ({GRAPH_COVER_ANALYSIS_SQL})
SELECT cover_size, out_edges, max(node_id) AS max_id, list_sort(list(node_id)) AS node_ids, count(*)::INTEGER AS n
FROM a GROUP BY cover_size, out_edges"""

LOAD_VERTEX_DUMP_SQL = r"""
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM vertex_lines),
f AS (SELECT string_split(line, chr(9)) AS p FROM l),
ok AS (SELECT TRY_CAST(trim(p[1], ' ') AS BIGINT) AS vertex_id, nullif(p[2], '') AS title FROM f
       WHERE len(p) >= 2 AND regexp_matches(trim(p[1], ' '), '^-?[0-9]+$'))
SELECT vertex_id, min(title) AS title FROM ok WHERE vertex_id IS NOT NULL GROUP BY vertex_id"""

EXPORT_VERTEX_TEXT_SQL = f"""WITH v AS ({LOAD_VERTEX_DUMP_SQL})
SELECT CAST(vertex_id AS VARCHAR) || chr(9) || coalesce(title, '') AS value FROM v"""

WRITE_NODES_TABLE_SQL = r"""
SELECT node_id, min(regexp_replace(title, '^[\s\x{3000}\x{a0}]+|[\s\x{3000}\x{a0}]+$', '', 'g')) AS title,
       min(kind) AS kind, max(page_size) AS page_size
FROM graph_nodes GROUP BY node_id"""

TITLES_UNION_SQL = f"""WITH w AS ({LOAD_VERTEX_DUMP_SQL})
SELECT 'graph' AS source, node_id AS id, title FROM graph_nodes
UNION ALL SELECT 'wiki', vertex_id, title FROM w"""


def shortest_paths_sql(vertices_cte: str, edges_sql: str) -> str:
    """DuckDB: frontier Bellman-Ford as a keyed recursive CTE from the busiest source."""
    return f"""WITH RECURSIVE {vertices_cte},
ge AS ({edges_sql}),
we AS (SELECT src, dst, min(CAST(w AS DOUBLE)) AS w FROM ge GROUP BY src, dst),
source AS (SELECT src AS id FROM ge GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
sp(id, d) USING KEY (id) AS (
  SELECT id, CAST(0 AS DOUBLE) FROM source
  UNION
  SELECT we.dst, min(sp.d + we.w)
  FROM sp JOIN we ON we.src = sp.id
  LEFT JOIN recurring.sp AS cur ON cur.id = we.dst
  GROUP BY we.dst, cur.d
  HAVING cur.d IS NULL OR min(sp.d + we.w) < cur.d)
SELECT v.id AS node_id, coalesce(sp.d, CAST('Infinity' AS DOUBLE)) AS distance, sp.d IS NOT NULL AS reached
FROM v LEFT JOIN sp ON sp.id = v.id"""


GRAPH_SHORTEST_PATHS_SQL = shortest_paths_sql(
    _VERTICES_SQL.strip(), "SELECT src_id AS src, dst_id AS dst, weight AS w FROM graph_links"
)


def scc_sql(vertices_cte: str, edges_sql: str) -> str:
    """DuckDB: components from the transitive closure (u, v share one if each reaches the other)."""
    return f"""WITH RECURSIVE {vertices_cte},
ce AS (SELECT DISTINCT src AS s, dst AS d FROM ({edges_sql}) WHERE src <> dst),
reach(a, b) AS (SELECT s, d FROM ce UNION SELECT reach.a, ce.d FROM reach JOIN ce ON ce.s = reach.b),
lab AS (SELECT v.id, least(v.id, coalesce(min(r1.b), v.id)) AS component
        FROM v LEFT JOIN reach r1 ON r1.a = v.id AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.a = r1.b AND r2.b = v.id)
        GROUP BY v.id)
SELECT id AS node_id, component, count(*) OVER (PARTITION BY component)::BIGINT AS size FROM lab"""


GRAPH_SCC_SQL = scc_sql(_VERTICES_SQL.strip(), "SELECT src_id AS src, dst_id AS dst FROM graph_links")

GRAPH_STATE_PROPAGATION_SQL = f"""WITH RECURSIVE {_VERTICES_SQL.strip()},
pe AS (SELECT DISTINCT src_id AS s, dst_id AS d FROM graph_links),
rec(round, id, got) AS (
  SELECT 1, d, max(s) FROM pe GROUP BY d
  UNION ALL
  SELECT rec.round + 1, pe.d, arg_max(rec.got, pe.s) FROM rec JOIN pe ON pe.s = rec.id
  WHERE rec.round < 20 GROUP BY rec.round, pe.d),
last AS (SELECT id, arg_max(got, round) AS got FROM rec GROUP BY id),
ran AS (SELECT least(20, coalesce(max(round), 0) + 1)::INTEGER AS rounds FROM rec)
SELECT v.id AS node_id, coalesce(last.got, v.id) AS origin_id, ran.rounds FROM v LEFT JOIN last ON last.id = v.id, ran"""
