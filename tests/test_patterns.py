"""Frequent itemsets and rules against brute-force enumeration."""

from itertools import combinations
from math import ceil

from pyspark.sql import functions as F

from tessera.operators import patterns

BASKETS = ["milk tea jam", "milk tea", "tea jam egg", "egg", "milk jam tea egg", "rice"]


def brute(baskets, support):
    sets = [set(b) for b in baskets]
    need = ceil(support * len(sets))
    items = sorted(set().union(*sets))
    out = {}
    for k in range(1, len(items) + 1):
        found = False
        for c in combinations(items, k):
            n = sum(1 for s in sets if set(c) <= s)
            if n >= need:
                out[c] = n
                found = True
        if not found:
            break
    return out


def test_itemsets_and_rules(spark):
    df = spark.createDataFrame([(b,) for b in BASKETS], "line string").select(patterns.basket_items(F.col("line")).alias("items"))
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(df, "items", 0.2).collect()}
    want = brute([b.split() for b in BASKETS], 0.2)
    assert got == want and len(got) == 11
    rules = patterns.association_rules(df, "items", 0.2, 0.8).collect()
    assert len(rules) == 5 and all(r.confidence == 1.0 for r in rules)


def test_basket_items_odd_lines(spark):
    # Made-up lines: padding, a tab, a doubled item, capitalised variant and an empty line.
    df = spark.createDataFrame([("  b\ta  b B ",), ("",)], "line string")
    got = [list(r.i) for r in df.select(patterns.basket_items(F.col("line")).alias("i")).collect()]
    assert got == [["B", "a", "b"], []]
