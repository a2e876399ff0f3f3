"""Matching benchmark passages to the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import tfidf as tx
from tessera.plans.places import weights_sql
from tessera.sources.sinks import read_csv_folder, write_csv_folder
from tessera.sources.tables import read_table
from tessera.workspace import fresh_dir


def match_benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each benchmark passage, the most similar document.

    Both sides are weighted with TF-IDF fitted on their own table; the score
    is the cosine rounded to 6 places, ties to the least doc_id, and a passage
    sharing no weighted term gets a NULL doc_id and score 0.  Columns:
    ``item_id, doc_id, score``.
    """
    bench = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    qw = tx.tfidf(bench, "item_id", "text")
    cw = tx.tfidf(docs, "doc_id", "text")
    best = tx.best_match(bench, "item_id", qw, cw)
    return best.select("item_id", best["rid"].alias("doc_id"), "score")


def export_documents_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents as a folder of CSV files for other programs, and read the folder back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    out_dir = out_dir or fresh_dir(spark, "export_documents_csv")
    write_csv_folder(docs, out_dir)
    return read_csv_folder(spark, out_dir, docs.schema)


EXPORT_DOCUMENTS_CSV_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"


def _documents_sql() -> str:
    return f"""WITH {weights_sql('benchmark', 'item_id', 'q', 'text')},
{weights_sql('documents', 'doc_id', 'p', 'text')},
dots AS (SELECT q.id AS item_id, p.id AS doc_id, sum(q.weight * p.weight) AS dot
         FROM q_w q JOIN p_w p USING (term) WHERE q.weight <> 0 AND p.weight <> 0 GROUP BY ALL),
s AS (SELECT item_id, doc_id, round(dot / (qn.norm * pn.norm), 6) AS score
      FROM dots JOIN q_n qn ON qn.id = item_id JOIN p_n pn ON pn.id = doc_id),
b AS (SELECT item_id, arg_min(doc_id, (-score, doc_id)) AS doc_id, max(score) AS score FROM s WHERE score > 0 GROUP BY item_id)
SELECT item_id, b.doc_id, coalesce(b.score, 0.0) AS score FROM benchmark LEFT JOIN b USING (item_id)"""


# Reference SQL (DuckDB) over the raw tables, used by the tests.
MATCH_BENCHMARK_DOCUMENTS_SQL = _documents_sql()
