"""Readers for raw files: text lines, CSV variants, tab-separated graph dumps, JSON lines.

These are the entry points for data that has not yet been loaded into tables;
the jobs in :mod:`tessera.plans` then work on the resulting DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tweets import PAYLOAD_SCHEMA


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (``value``) of the text files at ``path``."""
    return spark.read.text(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    header: bool = False,
    multiline: bool = False,
    sep: str = ",",
) -> DataFrame:
    """CSV files: plain (string columns), with a header, or with quoted newlines.

    Give ``schema`` for production reads; without it every column is a
    string (no inference pass over the data).
    """
    r = spark.read.option("header", header).option("multiLine", multiline).option("sep", sep)
    r = r.option("quote", '"').option("escape", '"')
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def read_graph_tsv(spark: SparkSession, vertices_path: str, edges_path: str) -> tuple[DataFrame, DataFrame]:
    """Tab-separated ``(id, name)`` vertex lines and ``(src, dst)`` edge lines."""
    v = spark.read.schema("id long, name string").option("sep", "\t").option("quote", "").csv(vertices_path)
    e = spark.read.schema("src long, dst long").option("sep", "\t").option("quote", "").csv(edges_path)
    return v, e


def read_tweet_json(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines tweets with the nested ``user`` object, read with a declared schema.

    ``created_at`` is parsed from its 'MMM d, yyyy h:mm:ss a' text as UTC.
    """
    df = spark.read.schema(PAYLOAD_SCHEMA).json(path)
    created = F.try_to_timestamp(F.concat("createdAt", F.lit(" +0000")), F.lit("MMM d, yyyy h:mm:ss a Z"))
    return df.withColumn("created_at", created)
