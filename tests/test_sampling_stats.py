"""Samplers (bounds and reproducibility) and statistics on the tweet and CDN jobs."""

import math

from pyspark.sql import functions as F

from tessera.operators import sampling, stats
from tessera.plans import cdn as cdn_plans
from tessera.plans import graph as graph_plans
from tessera.plans import tweets as tweet_plans
from tessera.sources import tweets as tw


def test_stratified_sample_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    langs = {r.lang: r.tweets for r in tweet_plans.lang_counts(spark, d).collect()}
    s = tweet_plans.sample_tweets_by_lang(spark, d, seed=5)
    got = {r.lang: r["count"] for r in s.groupBy("lang").count().collect()}
    for lang, f in {"en": 0.1, "zh": 0.5}.items():
        n = langs.get(lang, 0)
        assert abs(got.get(lang, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert set(got) <= {"en", "zh"}
    again = tweet_plans.sample_tweets_by_lang(spark, d, seed=5)
    assert sorted(r.tweet_id for r in s.collect()) == sorted(r.tweet_id for r in again.collect())
    assert s.select("tweet_id").distinct().count() == s.count()


def test_poisson_sample_bounds(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    s = sampling.sample_with_replacement(df, 0.3, 9, "k")
    total = s.count()
    assert abs(total - 0.3 * 20000) <= 4 * math.sqrt(0.3 * 20000) + 1
    share = s.select("k").distinct().count() / 20000
    assert abs(share - (1 - math.exp(-0.3))) <= 0.01
    assert s.groupBy("k").agg(F.max("copy").alias("m"), F.count("*").alias("n")).where("m != n").count() == 0


def test_random_split_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    parts = graph_plans.split_links_weighted(spark, d, seed=1)
    n = parts.count()
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    for p, w in enumerate([0.1, 0.2, 0.7]):
        assert abs(counts.get(p, 0) - w * n) <= 4 * math.sqrt(n * w * (1 - w)) + 1
    links = graph_plans.links(spark, d)
    assert parts.drop("part").exceptAll(links).count() == 0 and links.exceptAll(parts.drop("part")).count() == 0
    again = graph_plans.split_links_weighted(spark, d, seed=1)
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, again.collect()))


def test_frequent_items_sketch_has_no_false_negatives(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {(r.column_name, r.item) for r in tweet_plans.frequent_values_exact(spark, d).collect()}
    sketch = {(r.column_name, r.item) for r in tweet_plans.tweet_frequent_items(spark, d).collect()}
    assert exact <= sketch
    t = tw.tweets(spark, d)
    seen = {("user_lang", r[0]) for r in t.select("user_lang").distinct().collect()} | {
        ("source", r[0]) for r in t.select("source").distinct().collect()
    }
    assert sketch <= seen


def test_describe_and_quantiles(spark, data_root):
    d = f"{data_root}/sf0.01"
    req = cdn_plans._requests(spark, d)
    desc = {r.column_name: r for r in cdn_plans.describe_cdn(spark, d).collect()}
    lat = [r.latency_ms for r in req.where("latency_ms IS NOT NULL").collect()]
    m = sum(lat) / len(lat)
    sd = math.sqrt(sum((x - m) ** 2 for x in lat) / (len(lat) - 1))
    assert desc["latency_ms"].n == len(lat) and abs(desc["latency_ms"].mean - m) < 1e-9 and abs(desc["latency_ms"].stddev - sd) < 1e-9
    for r in cdn_plans.cdn_latency_quantiles(spark, d).collect():
        vals = sorted(x.latency_ms for x in req.where(F.col("edge_host") == r.edge_host).where("latency_ms IS NOT NULL").collect())
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n


def test_crosstab_fills_zeros(spark):
    df = spark.createDataFrame([("a", "HIT"), ("a", "hit"), ("b", "MISS")], "s string, c string")
    got = {(r.status, r.cache_status): r.n for r in stats.crosstab_long(df, "s", "c", "status", "cache_status").collect()}
    assert got == {("a", "HIT"): 1, ("a", "hit"): 1, ("a", "MISS"): 0, ("b", "HIT"): 0, ("b", "hit"): 0, ("b", "MISS"): 1}


def test_correlation_nulls(spark):
    one = spark.createDataFrame([(1, 2)], "x long, y long")
    r = stats.correlation(one, "x", "y").first()
    assert r.n == 1 and r.corr is None and r.cov is None
    flat = spark.createDataFrame([(1, 2), (1, 3), (1, 5)], "x long, y long")
    assert stats.correlation(flat, "x", "y").first().corr is None


def test_rules_are_counted_for_empty_tables_and_nulls(spark):
    df = spark.createDataFrame([(1, "GET"), (None, "get"), (5, None)], "n int, method string")
    rules = {"small": "n < 3", "read": "method = 'GET'", "any": "n is null or true"}
    want = {"small": (1, 1, 1), "read": (1, 1, 1), "any": (3, 0, 0)}
    assert {r.rule: (r.passed, r.failed, r.unknown) for r in stats.rule_audit(df, rules).collect()} == want
    assert {tuple(r)[1:] for r in stats.rule_audit(df.limit(0), rules).collect()} == {(0, 0, 0)}
