"""Place-name jobs: segmentation, TF-IDF, matching queries to places, name sets."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as tf
from tessera.operators import tfidf as tx
from tessera.operators.partitions import apply_text_function
from tessera.operators.similarity import similar_groups
from tessera.sources.sinks import embedded_database_url, read_jdbc, upsert_jdbc
from tessera.sources.tables import read_table


def _places(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "place_names").select("place_id", "name")


def _queries(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "place_queries").select("query_id", "name")


def segment_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per term occurrence of each place name: ``place_id, pos, term``."""
    seg = tx.segment(_places(spark, data_dir), "place_id", "name")
    return seg.select(F.col("id").alias("place_id"), F.col("pos").cast("int"), "term")


def hashed_term_counts(spark: SparkSession, data_dir: str, buckets: int = 2000) -> DataFrame:
    """Term counts of place names folded into md5 hash buckets (default width 2,000)."""
    h = tx.hashed_term_counts(_places(spark, data_dir), "place_id", "name", buckets)
    return h.select(F.col("id").alias("place_id"), "bucket", "count")


def place_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, df, idf`` over the place corpus (N counts every row)."""
    places = _places(spark, data_dir)
    return tx.idf(tx.term_counts(places, "place_id", "name"), tx.row_count(places))


def place_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every term of every place name, fitted on the place corpus."""
    w = tx.tfidf(_places(spark, data_dir), "place_id", "name")
    return w.select(F.col("id").alias("place_id"), "term", "tf", "df", "idf", "weight")


def place_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 norm of each place's TF-IDF vector, 0 for places without terms."""
    places = _places(spark, data_dir)
    n = tx.norms(tx.tfidf(places, "place_id", "name"))
    return places.select("place_id").join(n, places["place_id"] == n["id"], "left").select(
        "place_id", F.coalesce("norm", F.lit(0.0)).alias("norm")
    )


def place_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's sparse vector unpacked: sorted terms, aligned weights, non-zeros."""
    places = _places(spark, data_dir)
    v = tx.vectors(tx.tfidf(places, "place_id", "name"))
    return places.select("place_id").join(v, places["place_id"] == v["id"], "left").select(
        "place_id",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("weights", F.array().cast("array<double>")).alias("weights"),
        F.coalesce("nnz", F.lit(0)).alias("nnz"),
    )


def query_place_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product and cosine of every query and place sharing a weighted term."""
    qw = tx.tfidf(_queries(spark, data_dir), "query_id", "name")
    pw = tx.tfidf(_places(spark, data_dir), "place_id", "name")
    s = tx.cosine_scores(qw, pw)
    return s.select(F.col("lid").alias("query_id"), F.col("rid").alias("place_id"), "dot", "cosine")


def _match(spark, data_dir, corpus_idf: bool) -> DataFrame:
    places = _places(spark, data_dir)
    queries = _queries(spark, data_dir)
    pw = tx.tfidf(places, "place_id", "name")
    if corpus_idf:
        qw = tx.tfidf(queries, "query_id", "name", idf_table=tx.fitted_idf(places, "place_id", "name"))
    else:
        qw = tx.tfidf(queries, "query_id", "name")
    best = tx.best_match(queries, "query_id", qw, pw)
    out = best.join(queries.withColumnRenamed("name", "query_name"), "query_id").join(
        places.select(F.col("place_id").alias("rid"), F.col("name").alias("target_name")), "rid", "left"
    )
    return out.select(
        "query_id", "query_name", F.col("rid").alias("target_id"), "target_name", "score"
    )


def match_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each place query, the most similar place name (own-table IDF on each side)."""
    return _match(spark, data_dir, corpus_idf=False)


def match_places_corpus_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`match_places`, weighting query terms with the place corpus's IDF."""
    return _match(spark, data_dir, corpus_idf=True)


def place_char_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct code point: occurrences over all names and names holding it."""
    chars = _places(spark, data_dir).select("place_id", F.explode(tf.code_points(F.col("name"))).alias("ch"))
    per_name = chars.groupBy("place_id", "ch").agg(F.count("*").alias("n"))
    return per_name.groupBy("ch").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count("*").alias("names")
    )


def common_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names present both among places and among queries (set intersection)."""
    return _places(spark, data_dir).select("name").intersect(_queries(spark, data_dir).select("name"))


def unmatched_query_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct query names that no place has (distinct set difference)."""
    return _queries(spark, data_dir).select("name").subtract(_places(spark, data_dir).select("name"))


def duplicate_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places whose names agree after NFKC and trimming, grouped by that form."""
    norm = _places(spark, data_dir).select(
        "place_id", tf.strip_space(tf.nfkc(F.col("name"))).alias("norm_name")
    ).where(F.col("norm_name").isNotNull() & (F.col("norm_name") != ""))
    g = norm.groupBy("norm_name").agg(F.array_sort(F.collect_list("place_id")).alias("place_ids"))
    return g.select("norm_name", "place_ids", F.size("place_ids").alias("n")).where(F.col("n") >= 2)


_INNER_SPACE = re.compile(r"\s+")


def clean_place_name(value: str | None) -> str | None:
    """NFKC, trim white space at both ends, collapse inner white space to one space."""
    if value is None:
        return None
    return _INNER_SPACE.sub(" ", unicodedata.normalize("NFKC", value).strip())


def normalize_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the user text function :func:`clean_place_name` to every place name."""
    places = _places(spark, data_dir)
    return apply_text_function(places, "name", "clean", clean_place_name).select("place_id", "name", "clean")


def export_places_database(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Insert every place into the database table ``places`` and read it back.

    Each partition opens a connection, inserts its rows in one transaction and
    commits; places already in the table are replaced by key, others stay.  ``url`` is a
    JDBC URL; by default an embedded database in a fresh folder, which only this Spark process can see.
    """
    places = _places(spark, data_dir).dropDuplicates(["place_id"])
    url = url or embedded_database_url(spark, "export_places_database")
    upsert_jdbc(places, url, "places", "place_id", {"place_id": "BIGINT", "name": "VARCHAR(32672)"})
    return read_jdbc(spark, url, "places").select(
        F.col("place_id").cast("bigint").alias("place_id"), F.col("name").cast("string").alias("name")
    )


def place_entities(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Places listed under slightly different names, as groups: ``place_id, entity_id, size``.

    Places whose names have a TF-IDF cosine of at least ``threshold`` belong together, also by way of others.
    """
    places = _places(spark, data_dir)
    groups = similar_groups(tx.tfidf(places, "place_id", "name"), threshold)
    named = places.select("place_id").join(groups.withColumnRenamed("id", "place_id"), "place_id", "left").select(
        "place_id", F.coalesce("group", "place_id").alias("entity_id")
    )
    return named.join(named.groupBy("entity_id").agg(F.count("*").alias("size")), "entity_id").select("place_id", "entity_id", "size")


# Reference SQL (DuckDB) over the raw tables, used by the tests.

PLACE_CHAR_COUNTS_SQL = """
WITH c AS (SELECT place_id, unnest(string_split(name, '')) AS ch FROM place_names WHERE name IS NOT NULL AND name <> '')
SELECT ch, count(*)::BIGINT AS occurrences, count(DISTINCT place_id)::BIGINT AS names FROM c GROUP BY ch"""

COMMON_PLACE_NAMES_SQL = "SELECT name FROM place_names INTERSECT SELECT name FROM place_queries"

UNMATCHED_QUERY_NAMES_SQL = "SELECT name FROM place_queries EXCEPT SELECT name FROM place_names"

EXPORT_PLACES_DATABASE_SQL = "SELECT place_id, name FROM place_names"


def place_match_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best places for each query by rounded cosine, ties to the least place_id.

    Like :func:`match_places` but keeps the runners-up, for reviewing close
    calls; queries with no positive score get no rows.
    """
    qw = tx.tfidf(_queries(spark, data_dir), "query_id", "name")
    pw = tx.tfidf(_places(spark, data_dir), "place_id", "name")
    ranked = tx.best_scores(qw, pw, k).select(F.col("lid").alias("query_id"), F.col("rid").alias("place_id"), "score", "rank")
    return ranked.join(_places(spark, data_dir).withColumnRenamed("name", "place_name"), "place_id").select(
        "query_id", "rank", "place_id", "place_name", "score"
    )


def _terms_sql(col: str) -> str:
    """DuckDB expression for the term rule: letter/digit runs, cut into Han and non-Han
    pieces; a Han piece gives its adjacent pairs (or itself when one character long)."""
    return (
        r"flatten(list_transform(regexp_extract_all(lower(COL), '[\p{L}\p{N}]+'), lambda r: "
        r"flatten(list_transform(regexp_extract_all(r, '\p{Han}+|[^\p{Han}]+'), lambda p: "
        r"CASE WHEN NOT regexp_matches(p, '^\p{Han}') OR length(p) = 1 THEN [p] "
        r"ELSE list_transform(range(1, length(p)), lambda i: substr(p, i, 2)) END))))"
    ).replace("COL", col)


def weights_sql(table: str, id_col: str, name: str, text_col: str = "name") -> str:
    """DuckDB CTEs ``<name>_seg/_tf/_df/_w/_n``: postings, IDF, weights and norms of a table."""
    return f"""
{name}_seg AS (SELECT {id_col} AS id, unnest({_terms_sql(text_col)}) AS term FROM {table}),
{name}_tf AS (SELECT id, term, count(*) AS tf FROM {name}_seg GROUP BY id, term),
{name}_df AS (SELECT term, count(*) AS df FROM {name}_tf GROUP BY term),
{name}_w AS (SELECT t.id, t.term, t.tf, d.df,
                    ln(((SELECT count(*) FROM {table}) + 1) / (d.df + 1)) AS idf,
                    t.tf * ln(((SELECT count(*) FROM {table}) + 1) / (d.df + 1)) AS weight
             FROM {name}_tf t JOIN {name}_df d USING (term)),
{name}_n AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM {name}_w GROUP BY id)"""


SEGMENT_PLACES_SQL = f"""
WITH s AS (SELECT place_id, {_terms_sql('name')} AS terms FROM place_names WHERE name IS NOT NULL)
SELECT place_id, (i - 1)::INTEGER AS pos, terms[i] AS term FROM s, range(1, len(terms) + 1) r(i)"""

PLACE_IDF_SQL = f"""WITH {weights_sql('place_names', 'place_id', 'p')}
SELECT term, df::BIGINT AS df, ln(((SELECT count(*) FROM place_names) + 1) / (df + 1)) AS idf FROM p_df"""

PLACE_TFIDF_SQL = f"""WITH {weights_sql('place_names', 'place_id', 'p')}
SELECT id AS place_id, term, tf::BIGINT AS tf, df::BIGINT AS df, idf, weight FROM p_w"""

PLACE_NORMS_SQL = f"""WITH {weights_sql('place_names', 'place_id', 'p')}
SELECT place_id, coalesce(norm, 0.0) AS norm FROM place_names LEFT JOIN p_n ON p_n.id = place_id"""

PLACE_VECTORS_SQL = f"""WITH {weights_sql('place_names', 'place_id', 'p')},
v AS (SELECT id, list(term ORDER BY term) AS terms, list(weight ORDER BY term) AS weights,
             count(*) FILTER (WHERE weight <> 0)::INTEGER AS nnz FROM p_w GROUP BY id)
SELECT place_id, coalesce(terms, []::VARCHAR[]) AS terms, coalesce(weights, []::DOUBLE[]) AS weights,
       coalesce(nnz, 0)::INTEGER AS nnz
FROM place_names LEFT JOIN v ON v.id = place_id"""

HASHED_TERM_COUNTS_SQL = f"""
WITH s AS (SELECT place_id, unnest({_terms_sql('name')}) AS term FROM place_names)
SELECT place_id, (('0x' || substr(md5(term), 1, 8))::BIGINT % 2000)::INTEGER AS bucket, count(*)::BIGINT AS count
FROM s GROUP BY ALL"""

_SCORES_SQL = f"""{weights_sql('place_queries', 'query_id', 'q')},
{weights_sql('place_names', 'place_id', 'p')},
dots AS (SELECT q.id AS query_id, p.id AS place_id, sum(q.weight * p.weight) AS dot
         FROM q_w q JOIN p_w p USING (term) WHERE q.weight <> 0 AND p.weight <> 0 GROUP BY ALL HAVING sum(q.weight * p.weight) <> 0),
scores AS (SELECT query_id, place_id, dot, dot / (qn.norm * pn.norm) AS cosine
           FROM dots JOIN q_n qn ON qn.id = query_id JOIN p_n pn ON pn.id = place_id)"""

QUERY_PLACE_SCORES_SQL = f"WITH {_SCORES_SQL} SELECT query_id, place_id, dot, cosine FROM scores"

MATCH_PLACES_SQL = f"""WITH {_SCORES_SQL},
b AS (SELECT query_id, arg_min(place_id, (-round(cosine, 6), place_id)) AS target_id, max(round(cosine, 6)) AS score
      FROM scores WHERE round(cosine, 6) > 0 GROUP BY query_id)
SELECT q.query_id, q.name AS query_name, b.target_id, p.name AS target_name, coalesce(b.score, 0.0) AS score
FROM place_queries q LEFT JOIN b USING (query_id) LEFT JOIN place_names p ON p.place_id = b.target_id"""

PLACE_MATCH_TOP_K_SQL = f"""WITH {_SCORES_SQL},
r AS (SELECT query_id, place_id, round(cosine, 6) AS score,
             row_number() OVER (PARTITION BY query_id ORDER BY round(cosine, 6) DESC, place_id) AS rank
      FROM scores WHERE round(cosine, 6) > 0)
SELECT r.query_id, r.rank::INTEGER AS rank, r.place_id, p.name AS place_name, r.score
FROM r JOIN place_names p USING (place_id) WHERE r.rank <= 3"""

MATCH_PLACES_CORPUS_IDF_SQL = f"""WITH {weights_sql('place_names', 'place_id', 'p')},
q_seg AS (SELECT query_id AS id, unnest({_terms_sql('name')}) AS term FROM place_queries),
q_tf AS (SELECT id, term, count(*) AS tf FROM q_seg GROUP BY id, term),
q_w AS (SELECT t.id, t.term, t.tf * ln(((SELECT count(*) FROM place_names) + 1) / (coalesce(d.df, 0) + 1)) AS weight
        FROM q_tf t LEFT JOIN p_df d USING (term)),
q_n AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM q_w GROUP BY id),
dots AS (SELECT q.id AS query_id, p.id AS place_id, sum(q.weight * p.weight) AS dot
         FROM q_w q JOIN p_w p USING (term) WHERE q.weight <> 0 AND p.weight <> 0 GROUP BY ALL),
s AS (SELECT query_id, place_id, round(dot / (qn.norm * pn.norm), 6) AS score
      FROM dots JOIN q_n qn ON qn.id = query_id JOIN p_n pn ON pn.id = place_id),
b AS (SELECT query_id, arg_min(place_id, (-score, place_id)) AS target_id, max(score) AS score
      FROM s WHERE score > 0 GROUP BY query_id)
SELECT q.query_id, q.name AS query_name, b.target_id, p.name AS target_name, coalesce(b.score, 0.0) AS score
FROM place_queries q LEFT JOIN b USING (query_id) LEFT JOIN place_names p ON p.place_id = b.target_id"""

PLACE_ENTITIES_SQL = f"""WITH RECURSIVE {weights_sql('place_names', 'place_id', 'p').lstrip()},
alike AS (
  SELECT x.id AS a, y.id AS b FROM p_w x JOIN p_w y ON x.term = y.term AND x.id <> y.id
  JOIN p_n m ON m.id = x.id JOIN p_n n ON n.id = y.id WHERE x.weight > 0
  GROUP BY x.id, y.id, m.norm, n.norm HAVING round(sum(x.weight * y.weight) / (m.norm * n.norm), 6) >= 0.9
), reach AS (SELECT a, b FROM alike UNION SELECT r.a, l.b FROM reach r JOIN alike l ON l.a = r.b),
named AS (SELECT place_id, least(place_id, coalesce(min(b), place_id)) AS entity_id FROM place_names LEFT JOIN reach ON a = place_id GROUP BY place_id)
SELECT place_id, entity_id, count(*) OVER (PARTITION BY entity_id) AS size FROM named"""
