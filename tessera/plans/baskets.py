"""Jobs over market-basket lines and over the part types bought per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokens
from tessera.operators import patterns
from tessera.sources.tables import read_table


def _lines(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines").select("line_no", "line")


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line as a transaction: its distinct items sorted, and their number."""
    b = _lines(spark, data_dir).select("line_no", patterns.basket_items(F.col("line")).alias("items"))
    return b.select("line_no", "items", F.size("items").alias("n_items"))


def distinct_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baskets as space-joined sorted item sets, with the lines holding each."""
    b = _lines(spark, data_dir).select(F.array_join(patterns.basket_items(F.col("line")), " ").alias("basket"))
    return b.groupBy("basket").agg(F.count("*").alias("lines"))


def basket_adjacent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each ordered pair of neighbouring items 'a,b' in written order."""
    items = _lines(spark, data_dir).select(tokens(F.col("line")).alias("t"))
    pairs = items.select(
        F.explode(
            F.zip_with(
                F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))),
                F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))),
                lambda a, b: F.concat(a, F.lit(","), b),
            )
        ).alias("pair")
    )
    return pairs.groupBy("pair").agg(F.count("*").alias("n"))


def _baskets(spark, data_dir) -> DataFrame:
    return _lines(spark, data_dir).select(patterns.basket_items(F.col("line")).alias("items"))


def basket_itemsets(spark: SparkSession, data_dir: str, support: float = 0.2) -> DataFrame:
    """Frequent itemsets of the basket lines with their counts."""
    return patterns.frequent_itemsets(_baskets(spark, data_dir), "items", support)


def basket_rules(spark: SparkSession, data_dir: str, support: float = 0.2, confidence: float = 0.8) -> DataFrame:
    """One-item-consequent rules from the frequent basket itemsets."""
    return patterns.association_rules(_baskets(spark, data_dir), "items", support, confidence)


def basket_recommendations(spark: SparkSession, data_dir: str, support: float = 0.2, confidence: float = 0.8) -> DataFrame:
    """Items that a basket lacks although an association rule expects them, with the best rule's confidence.

    A rule meets only the baskets that hold its antecedent's first item.
    """
    rules = basket_rules(spark, data_dir, support, confidence).select("antecedent", F.get("consequent", F.lit(0)).alias("item"), "confidence")
    rules = rules.withColumn("held", F.get("antecedent", F.lit(0)))
    baskets = parse_baskets(spark, data_dir).select("line_no", "items", F.explode("items").alias("held"))
    holds_all = F.size(F.array_except("antecedent", "items")) == 0
    applying = baskets.join(rules, "held").where(holds_all & ~F.array_contains("items", F.col("item")))
    return applying.groupBy("line_no", "item").agg(F.max("confidence").alias("confidence"))


def order_type_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: the set of distinct non-null part types of its line items."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    part = read_table(spark, data_dir, "part").select("p_partkey", "p_type").where(F.col("p_type").isNotNull())
    typed = li.join(part, li["l_partkey"] == part["p_partkey"]).select("l_orderkey", "p_type").distinct()
    return typed.groupBy("l_orderkey").agg(F.collect_list("p_type").alias("items"))


def order_type_itemsets(spark: SparkSession, data_dir: str, support: float = 0.1) -> DataFrame:
    """Frequent sets of part types bought together in one order."""
    return patterns.frequent_itemsets(order_type_baskets(spark, data_dir), "items", support)


def order_type_rules(spark: SparkSession, data_dir: str, support: float = 0.1, confidence: float = 0.4) -> DataFrame:
    """Association rules between part types in orders, one-type consequents."""
    return patterns.association_rules(order_type_baskets(spark, data_dir), "items", support, confidence)


# Reference SQL (DuckDB) over the raw tables, used by the tests.

_ITEMS_SQL = r"list_sort(list_distinct(list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '')))"

PARSE_BASKETS_SQL = f"SELECT line_no, {_ITEMS_SQL} AS items, len({_ITEMS_SQL})::INTEGER AS n_items FROM basket_lines"

DISTINCT_BASKETS_SQL = f"SELECT array_to_string({_ITEMS_SQL}, ' ') AS basket, count(*)::BIGINT AS lines FROM basket_lines GROUP BY 1"

BASKET_ADJACENT_PAIRS_SQL = r"""
WITH t AS (SELECT list_filter(regexp_split_to_array(line, '\s+'), lambda x: x <> '') AS it FROM basket_lines),
p AS (SELECT it[i] || ',' || it[i + 1] AS pair FROM t, range(1, len(it)) r(i))
SELECT pair, count(*)::BIGINT AS n FROM p GROUP BY pair"""


def _itemsets_sql(baskets: str, support: float) -> str:
    """Every non-empty subset of every basket (bitmask enumeration), kept when frequent."""
    return f"""
b AS ({baskets}),
sub AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS items
        FROM b, range(1, CAST(1 AS BIGINT) << len(items)) r(m)),
f AS (SELECT items, count(*)::BIGINT AS freq FROM sub GROUP BY items
      HAVING count(*) >= ceil({support} * (SELECT count(*) FROM b)))"""


def _rules_sql(confidence: float) -> str:
    return f"""
r AS (SELECT list_filter(f.items, lambda x: x <> c) AS antecedent, [c] AS consequent, f.freq
      FROM f, unnest(f.items) u(c) WHERE len(f.items) >= 2)
SELECT r.antecedent, r.consequent, r.freq / a.freq AS confidence
FROM r JOIN f a ON a.items = r.antecedent WHERE r.freq / a.freq >= {confidence}"""


_LINE_BASKETS = f"SELECT {_ITEMS_SQL} AS items FROM basket_lines"

_ORDER_BASKETS = """SELECT list_sort(list(DISTINCT p.p_type)) AS items
FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey WHERE p.p_type IS NOT NULL GROUP BY l.l_orderkey"""

BASKET_ITEMSETS_SQL = f"WITH {_itemsets_sql(_LINE_BASKETS, 0.2)} SELECT items, freq FROM f"

BASKET_RULES_SQL = f"WITH {_itemsets_sql(_LINE_BASKETS, 0.2)},{_rules_sql(0.8)}"

ORDER_TYPE_ITEMSETS_SQL = f"WITH {_itemsets_sql(_ORDER_BASKETS, 0.1)} SELECT items, freq FROM f"

ORDER_TYPE_RULES_SQL = f"WITH {_itemsets_sql(_ORDER_BASKETS, 0.1)},{_rules_sql(0.4)}"

BASKET_RECOMMENDATIONS_SQL = f"""WITH rules AS ({BASKET_RULES_SQL}),
b AS (SELECT line_no, list_distinct(regexp_extract_all(line, '[^\\s]+')) AS items FROM basket_lines)
SELECT line_no, consequent[1] AS item, max(confidence) AS confidence FROM b JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent[1])
GROUP BY ALL"""
