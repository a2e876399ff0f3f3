"""Sales figures over customers, orders and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


def nation_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, buyers, orders and revenue of every nation, those without sales included.

    Line items are summed per order and orders per customer before each join, so the joins are one to one
    or many to one and no busy customer or nation meets its line items.
    """
    nation, region, customer, orders, items = (read_table(spark, data_dir, t) for t in ("nation", "region", "customer", "orders", "lineitem"))
    paid = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    per_order = items.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.sum(paid).alias("revenue"))
    per_customer = orders.select("o_orderkey", F.col("o_custkey").alias("c_custkey")).join(per_order, "o_orderkey", "left").groupBy("c_custkey").agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    )
    per_nation = customer.select("c_custkey", F.col("c_nationkey").alias("n_nationkey")).join(per_customer, "c_custkey", "left").groupBy("n_nationkey").agg(
        F.count("*").alias("customers"), F.count("orders").alias("buyers"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )
    named = nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left").join(per_nation, "n_nationkey", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "buyers", "orders")]
    return named.select(
        "n_nationkey", F.col("n_name").alias("nation"), F.col("r_name").alias("region"), *counts, F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )


NATION_SALES_REPORT_SQL = """
SELECT n_nationkey, any_value(n_name) AS nation, any_value(r_name) AS region, count(DISTINCT c_custkey) AS customers,
       count(DISTINCT CASE WHEN o_orderkey IS NOT NULL THEN c_custkey END) AS buyers, count(DISTINCT o_orderkey) AS orders,
       coalesce(sum(l_extendedprice * (1 - l_discount)), 0)::DOUBLE AS revenue
FROM nation LEFT JOIN region ON r_regionkey = n_regionkey LEFT JOIN customer ON c_nationkey = n_nationkey
LEFT JOIN orders ON o_custkey = c_custkey LEFT JOIN lineitem ON l_orderkey = o_orderkey GROUP BY n_nationkey"""
