"""Sampling that is reproducible from a seed and a stable row key.

A uniform number is derived from ``xxhash64(seed, key)``, so the same seed and
input give the same sample on any cluster layout; no rows are ever capped.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, *keys: str | Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_TWO_53)


def sample_by(df: DataFrame, stratum: str, fractions: dict, seed: int, key: str) -> DataFrame:
    """Stratified sample without replacement: each row kept with its stratum's fraction."""
    pairs = [x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))]
    frac = F.coalesce(F.create_map(*pairs)[F.col(stratum)], F.lit(0.0)) if pairs else F.lit(0.0)
    return df.where(uniform(seed, key) < frac)


def poisson_cdf(lam: float, eps: float = 1e-17) -> list[float]:
    """Cumulative Poisson probabilities P(K ≤ k) for k = 0.. until the tail is below ``eps``."""
    out, p, acc, k = [], math.exp(-lam), 0.0, 0
    while True:
        acc += p
        out.append(acc)
        if k >= lam and p < eps:
            return out
        k += 1
        p *= lam / k


def sample_with_replacement(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Each row repeated k ~ Poisson(fraction) times; adds ``copy`` = 1..k."""
    cdf = F.array(*[F.lit(c) for c in poisson_cdf(fraction)])
    u = uniform(seed, key)
    k = F.size(F.filter(cdf, lambda c: c <= u))
    with_k = df.withColumn("_k", k)
    return with_k.where(F.col("_k") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("_k")))
    ).drop("_k")


# Equal rows are numbered in runs of this length, so that no long array is built.
RUN = 1 << 16


def random_split_column(df: DataFrame, weights: list[float], seed: int, name: str = "part") -> DataFrame:
    """Tag each row with a part index drawn with probability weight / Σ weights.

    The draw depends on the seed, the row's values and its number among equal rows, so the
    same rows give the same parts however their files are cut.  Equal rows are counted and
    laid out again, which needs no sort.
    """
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    runs = counted.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(RUN).cast("long"))))
    rows = runs.withColumn("_no", F.explode(F.sequence("_from", F.least(F.col("_from") + RUN, F.col("_n")) - 1)))
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(F.col("_r") < F.lit(bounds[i]), F.lit(i)).otherwise(part)
    drawn = rows.withColumn("_r", uniform(seed, *df.columns, "_no"))
    return drawn.select(*df.columns, part.cast("int").alias(name))
