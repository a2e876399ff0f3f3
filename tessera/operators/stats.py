"""Descriptive statistics, heavy hitters, correlation and contingency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, n, mean, stddev, min, max)`` per column, as doubles, in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__n").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__sd").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def melt(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "item") -> DataFrame:
    """Long form ``(name, value)`` of the given columns, values cast to string."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])
    )
    return df.select(pairs.alias("p")).select("p.*")


def frequent_values(df: DataFrame, columns: list[str], support: float) -> DataFrame:
    """Exact heavy hitters: ``(column_name, item, n, share)`` with n > support × rows."""
    total = df.select(F.count("*")).scalar()
    counts = melt(df, columns).where(F.col("item").isNotNull()).groupBy("column_name", "item").agg(
        F.count("*").alias("n")
    )
    return counts.where(F.col("n") > F.lit(support) * total).select(
        "column_name", "item", "n", (F.col("n") / total).alias("share")
    )


def frequent_items_sketch(df: DataFrame, columns: list[str], support: float) -> DataFrame:
    """Heavy hitters from Spark's one-pass frequent-items sketch (false positives allowed).

    Returns ``(column_name, item)``; NULL is never reported.
    """
    wide = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).stat.freqItems(columns, support)
    rows = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_freqItems").alias("items")) for c in columns])
    )
    return (
        wide.select(rows.alias("r"))
        .select("r.column_name", F.explode("r.items").alias("item"))
        .where(F.col("item").isNotNull())
    )


def correlation(df: DataFrame, x: str, y: str) -> DataFrame:
    """``(n, corr, cov)`` over rows where both are non-null.

    Pearson's r is the sample covariance over the product of sample standard
    deviations, NULL when either has no variance (ANSI mode would otherwise
    fail on the division) or n < 2.
    """
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    cov = F.covar_samp(xd, yd)
    spread = F.stddev_samp(xd) * F.stddev_samp(yd)
    return both.agg(
        F.count("*").alias("n"),
        F.when(spread > 0, F.try_divide(cov, spread)).alias("corr"),
        cov.alias("cov"),
    )


GRID_BLOCKS = 64


def crosstab_long(
    df: DataFrame, a: str, b: str, a_name: str, b_name: str, a_values: DataFrame | None = None
) -> DataFrame:
    """Every pair of an ``a`` value and a seen ``b`` value with its count, 0 if absent.

    ``a`` values are those seen in ``df`` unless ``a_values`` (one column named
    ``a``) lists them.  The distinct ``b`` values are dealt into blocks by hash
    and every ``a`` value visits every block, so the grid is an ordinary join
    on the block number; the counts are left-joined onto it.
    """
    counts = df.groupBy(a, b).agg(F.count("*").alias("n"))
    values = df.select(b).distinct().withColumn("_block", F.pmod(F.xxhash64(b), F.lit(GRID_BLOCKS)).cast("int"))
    rows = (a_values if a_values is not None else df).select(a).distinct()
    grid = rows.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(GRID_BLOCKS - 1)))).join(values, "_block").drop("_block")
    j = grid.join(counts, [a, b], "left")
    return j.select(
        F.col(a).alias(a_name), F.col(b).alias(b_name), F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def rule_audit(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(rule, passed, failed, unknown)``: for how many rows each SQL condition is true, false or null.

    All rules are counted in one pass, and each has its row even if ``df`` has none.
    """
    counts = [
        F.struct(F.lit(name).alias("rule"), *[F.count_if(test).alias(c) for c, test in (("passed", ok), ("failed", ~ok), ("unknown", ok.isNull()))])
        for name, ok in ((name, F.expr(f"({condition})").cast("boolean")) for name, condition in rules.items())
    ]
    return df.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
