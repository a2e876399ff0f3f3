"""The corpus operators as jobs over a data folder, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import fingerprints, licenses, line_dedup, mixing, packing, pieces, quality, secret_scan, simhash, suffix_dedup, toxicity
from tessera.sources.tables import read_table


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document declares."""
    return licenses.license_scan(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.quality_rules(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials in each document."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that repeat long strings of the corpus, and a digest of the rest."""
    found = suffix_dedup.remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and the decoded text of each document."""
    return pieces.token_digests(read_table(spark, data_dir, "documents"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, compared with an edited copy and with the next document."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix of sources takes of each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).drop("source")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document by SimHash."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    return toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's tokens in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))
