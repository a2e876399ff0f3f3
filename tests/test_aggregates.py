"""Order- and partition-dependent folds, reductions, joins and set operations."""

from pyspark.sql import functions as F

from tessera.operators import aggregate as agg
from tessera.operators import partitions
from tessera.plans import tweets


def test_first_minus_rest(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 11)], "pos long, v long")
    assert agg.first_minus_rest(df, "v", "pos").first()["result"] == -53
    empty = df.where("v > 100")
    r = agg.first_minus_rest(empty, "v", "pos").first()
    assert r["result"] is None and r["n"] == 0


def test_aggregate_two_level(spark):
    df = spark.createDataFrame([(0, 5), (0, 1), (1, 2)], "b int, v long")
    r = agg.aggregate_two_level(df, "v", F.col("b"), 3).first()
    assert int(r["result"]) == 3 * (3 + 6) * (3 + 2)


def test_fold_by_key_and_argmax(spark):
    df = spark.createDataFrame([("p", 4), ("q", 6), ("p", 5), ("r", 0)], "k string, v long")
    assert {r.k: r.folded for r in agg.fold_by_key(df, "k", "v", 3).collect()} == {"p": 12, "q": 9, "r": 3}
    pairs = spark.createDataFrame([("p", 4), ("q", 9), ("p", 7), ("r", 1)], "k string, v long")
    assert tuple(agg.fold_argmax(pairs, "k", "v", "d", 0).first()) == ("q", 9)
    assert tuple(agg.fold_argmax(pairs.where("v < 0"), "k", "v", "d", 0).first()) == ("d", 0)


def test_combine_and_last_value(spark):
    df = spark.createDataFrame([(1, "p", 2), (2, "q", 3), (3, "q", 5), (4, "p", 8)], "pos long, k string, v long")
    c = {r.k: (list(r.members), r["count"]) for r in agg.combine_by_key(df, "k", "v").collect()}
    assert c == {"p": ([2, 8], 2), "q": ([3, 5], 2)}
    assert {r.k: r.v for r in agg.last_value_by_key(df, "k", "v", "pos").collect()} == {"p": 8, "q": 5}


def test_repartition_by_key_keeps_keys_together(spark):
    df = spark.createDataFrame([(i, i % 3 if i % 10 else None) for i in range(200)], "id long, k long")
    out = partitions.repartition_by_key(df, 7, "k", "id")
    assert out.rdd.getNumPartitions() == 7
    rows = out.collect()
    parts = {}
    for r in rows:
        if r.k is not None:
            parts.setdefault(r.k, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert len(rows) == 200


def test_glom_and_map_partitions(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(1, 17)], "v long, b int")
    g = {r.bucket: list(r["values"]) for r in partitions.glom(df, "v", F.col("b"), order="v").collect()}
    assert g == {b: [v for v in range(1, 17) if v % 4 == b] for b in range(4)}

    def plus_100(batches):
        for pdf in batches:
            yield pdf.assign(v=pdf.v + 100)

    out = partitions.map_partitions(df, plus_100, "v long, b int")
    assert sorted(r.v for r in out.collect()) == list(range(101, 117))
    assert partitions.coalesce_partitions(df.repartition(4), 3).rdd.getNumPartitions() == 3
    assert partitions.repartition(df, 7).rdd.getNumPartitions() == 7


def test_words_are_counted_without_grouping_by_tweet_and_word(spark, tmp_path):
    # Made-up tweets; the second is delivered twice.
    texts = [(1, "one two one"), (2, "old"), (2, "Two three")]
    log = [(i, f'{{"id":{t},"text":"{text}"}}') for i, (t, text) in enumerate(texts)]
    spark.createDataFrame(log, "msg_offset long, payload string").withColumn("received_at", F.timestamp_seconds("msg_offset")).write.parquet(
        f"{tmp_path}/tweet_log.parquet"
    )
    counts = tweets.tweet_word_counts(spark, str(tmp_path))
    assert sorted(map(tuple, counts.collect())) == [("one", 2, 1), ("three", 1, 1), ("two", 2, 2)]
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert len(grouped) == 2 and not any("tweet_id" in line and "word" in line for line in grouped)
