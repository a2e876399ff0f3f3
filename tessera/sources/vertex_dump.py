"""Parsing a tab-separated wiki vertex dump (``id<TAB>title`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ID = r"^-?[0-9]+\z"


def classify_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Every line with ``vertex_id``, ``title`` and ``reason`` (NULL when valid).

    One trailing carriage return is removed, fields split at every tab with
    empty fields kept; the first field, trimmed of spaces, must be a decimal
    64-bit integer and a second field must exist.
    """
    line = F.regexp_replace(F.col(column), r"\r\z", "")
    fields = F.split(line, "\t", -1)
    head = F.trim(F.get(fields, 0))
    vid = F.when(head.rlike(_ID), head.try_cast("bigint"))
    reason = (
        F.when(line == "", F.lit("empty line"))
        .when(F.size(fields) < 2, F.lit("no tab"))
        .when(~head.rlike(_ID), F.lit("id not a decimal integer"))
        .when(vid.isNull(), F.lit("id out of 64-bit range"))
    )
    title = F.get(fields, 1)
    return lines.select(
        F.col(column).alias("line"),
        vid.alias("vertex_id"),
        F.when(title != "", title).alias("title"),
        reason.alias("reason"),
    )


def vertices(classified: DataFrame) -> DataFrame:
    """One row per valid id, with the least non-null title."""
    return (
        classified.where(F.col("reason").isNull())
        .groupBy("vertex_id")
        .agg(F.min("title").alias("title"))
    )


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("line", "reason")
