"""Market-basket analysis: transactions, frequent itemsets and association rules.

Mining uses Spark ML's parallel FP-growth, which counts item frequencies in
one pass and grows conditional trees per item group on the executors.  An
itemset is frequent when at least ``ceil(support × N)`` baskets hold it, N
counting every basket row, empty ones included.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokens


def basket_items(line: Column) -> Column:
    """Distinct maximal runs of non-white-space characters, sorted by code point."""
    return F.array_sort(F.array_distinct(F.coalesce(tokens(line), F.array().cast("array<string>"))))


def _model(baskets: DataFrame, items: str, support: float, confidence: float, partitions: int | None):
    fp = FPGrowth(itemsCol=items, minSupport=support, minConfidence=confidence)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    clean = baskets.select(F.array_distinct(F.coalesce(F.col(items), F.array().cast("array<string>"))).alias(items))
    return fp.fit(clean)


def frequent_itemsets(
    baskets: DataFrame, items: str, support: float, partitions: int | None = None
) -> DataFrame:
    """``(items, freq)`` with items sorted in code-point order."""
    m = _model(baskets, items, support, 1.0, partitions)
    return m.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq"))


def association_rules(
    baskets: DataFrame, items: str, support: float, confidence: float, partitions: int | None = None
) -> DataFrame:
    """``(antecedent, consequent, confidence)`` with one-item consequents, threshold inclusive."""
    m = _model(baskets, items, support, confidence, partitions)
    return m.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), "consequent", "confidence"
    )
