"""Partition-level operators and user code over batches.

User functions run on Arrow batches (``mapInPandas`` / ``pandas_udf``), never
row by row through pickled Python objects.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def map_partitions(
    df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema
) -> DataFrame:
    """Run ``fn`` over each partition's stream of pandas batches."""
    return df.mapInPandas(fn, schema)


def apply_text_function(df: DataFrame, column: str, out: str, fn: Callable[[str], str | None]) -> DataFrame:
    """Add ``out`` = ``fn(value)`` for each non-null value of ``column`` (NULL stays NULL).

    ``fn`` is plain Python over one string; it is applied to whole Arrow
    batches at a time.
    """

    @F.pandas_udf(StringType())
    def _apply(values: pd.Series) -> pd.Series:
        return values.map(fn, na_action="ignore")

    return df.withColumn(out, _apply(F.col(column)))


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """At most ``n`` partitions without a shuffle (never grows the count)."""
    return df.coalesce(n)


def repartition(df: DataFrame, n: int, *cols: str | Column) -> DataFrame:
    """Exactly ``n`` partitions, round-robin or hashed on ``cols``."""
    return df.repartition(n, *cols) if cols else df.repartition(n)


def repartition_by_key(df: DataFrame, n: int, key: str, spread: str) -> DataFrame:
    """Hash rows into exactly ``n`` partitions by ``key``; rows with a NULL key spread by ``spread``.

    All rows of a key share a partition (a hot key stays whole, as asked);
    NULL keys are not piled into one partition.  Adds ``part``, the physical
    partition index of each row.
    """
    routing = F.when(F.col(key).isNull(), F.xxhash64(F.col(spread))).otherwise(F.xxhash64(F.col(key)))
    out = df.repartition(n, routing.alias("_route"))
    return out.withColumn("part", F.spark_partition_id())


def glom(df: DataFrame, value: str, bucket: Column | None = None, order: str | None = None) -> DataFrame:
    """One array of ``value`` per bucket (default: the physical partition)."""
    b = bucket if bucket is not None else F.spark_partition_id()
    key = [F.col(order).alias("_o")] if order else []
    keyed = df.select(b.alias("bucket"), F.struct(*key, F.col(value).alias("v")).alias("s"))
    return keyed.groupBy("bucket").agg(F.array_sort(F.collect_list("s")).alias("s")).select(
        "bucket", F.col("s.v").alias("values")
    )
