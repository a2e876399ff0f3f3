"""Key-value and whole-table aggregations.

Folds, reductions and combiners that depend on partitions or arrival order
take an explicit ``bucket`` (standing for a partition) and ``order`` column,
so results never depend on how Spark happened to lay out the data.  All are
built-in aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, rows, max, min, mean, sum)`` of ``value`` per key."""
    return df.groupBy(key).agg(
        F.count("*").alias("rows"),
        F.max(value).alias("max"),
        F.min(value).alias("min"),
        F.avg(value).alias("mean"),
        F.sum(value).alias("sum"),
    )


def count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count("*").alias("count"))


def fold_by_key(df: DataFrame, key: str, value: str, zero, bucket: str | None = None) -> DataFrame:
    """Seeded sum per key: the seed is added once per (key, bucket); one bucket by default."""
    if bucket is None:
        return df.groupBy(key).agg((F.lit(zero) + F.coalesce(F.sum(value), F.lit(0))).alias("folded"))
    per = df.groupBy(key, bucket).agg((F.lit(zero) + F.coalesce(F.sum(value), F.lit(0))).alias("p"))
    return per.groupBy(key).agg(F.sum("p").alias("folded"))


def combine_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, members, count)``: every value of the key, sorted, and their number."""
    return df.groupBy(key).agg(
        F.array_sort(F.collect_list(value)).alias("members"), F.count("*").alias("count")
    )


def first_minus_rest(df: DataFrame, value: str, order: str) -> DataFrame:
    """``v1 − v2 − … − vn`` in ``order`` (a subtracting reduction over one bucket).

    Equals ``2·v1 − Σv``, so it is one distributed aggregate.  ``result`` is
    NULL and ``n`` 0 when there are no values.
    """
    vals = df.where(F.col(value).isNotNull())
    return vals.agg(
        (F.lit(2) * F.min_by(value, order) - F.sum(value)).alias("result"), F.count("*").alias("n")
    )


def aggregate_two_level(df: DataFrame, value: str, bucket: Column, zero: int) -> DataFrame:
    """Add values within each bucket from ``zero``, then multiply the partials from ``zero``.

    Returns one row: ``buckets`` (bucket ids), ``partials`` (aligned) and
    ``result``, a decimal(38,0) that is NULL if the product overflows it.
    """
    per = df.groupBy(bucket.alias("bucket")).agg(
        (F.lit(zero) + F.coalesce(F.sum(value), F.lit(0))).cast("decimal(38,0)").alias("p")
    )
    packed = per.agg(F.array_sort(F.collect_list(F.struct("bucket", "p"))).alias("s"))
    product = F.aggregate(
        F.col("s.p"), F.lit(zero).cast("decimal(38,0)"),
        lambda acc, x: F.try_multiply(acc, x).cast("decimal(38,0)"),
    )
    return packed.select(F.col("s.bucket").alias("buckets"), F.col("s.p").alias("partials"), product.alias("result"))


def fold_argmax(df: DataFrame, key: str, value: str, seed_key, seed_value) -> DataFrame:
    """The (key, value) pair with the greatest value, ties to the least key; the seed wins
    unless some value beats it."""
    best = df.where(F.col(value).isNotNull()).agg(
        F.min_by(F.struct(key, value), F.struct(F.negative(value), F.col(key))).alias("b")
    )
    seed = F.struct(F.lit(seed_key).cast(df.schema[key].dataType).alias(key),
                    F.lit(seed_value).cast(df.schema[value].dataType).alias(value))
    pick = F.when(F.col("b").isNotNull() & (F.col(f"b.{value}") > F.lit(seed_value)), F.col("b")).otherwise(seed)
    return best.select(pick.alias("r")).select(f"r.{key}", f"r.{value}")


def last_value_by_key(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One value per key: the one latest in ``order``."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))
