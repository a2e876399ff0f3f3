"""Jobs over the tweet delivery log.

"Tweets" below means the parsed, deduplicated tweets table (one row per tweet
id, from its latest delivery); "valid deliveries" keeps redeliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import hashtags, words as word_runs, tokens as token_runs
from tessera.operators import aggregate as agg
from tessera.operators import partitions, patterns, sampling, stats
from tessera.operators import relational as rel
from tessera.operators.iterate import Rounds
from tessera.operators.pointers import follow_pointers
from tessera.sources import sinks
from tessera.sources import tweets as tw
from tessera.sources.tables import read_table
from tessera.workspace import fresh_dir


def ingest_tweets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the log into the tweets table, quarantine malformed payloads, keep each
    tweet id's latest delivery; writes ``tweets`` and ``quarantine`` under ``out_dir``."""
    out_dir = out_dir or fresh_dir(spark, "ingest_tweets")
    table, _ = tw.ingest(tw.load_log(spark, data_dir), out_dir)
    return table.select(*tw.TWEET_COLUMNS)


def user_tweet_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: tweets and max, min, mean, sum of retweet counts."""
    t = tw.tweets(spark, data_dir).where(F.col("user_id").isNotNull())
    return t.groupBy("user_id").agg(
        F.count("*").alias("tweets"),
        F.max("retweet_count").alias("max_retweets"),
        F.min("retweet_count").alias("min_retweets"),
        F.avg("retweet_count").alias("mean_retweets"),
        F.sum("retweet_count").alias("sum_retweets"),
    )


def _lang(col):
    l = F.lower(F.regexp_replace(col, r"^\s+|\s+\z", ""))
    return F.when(l == "", F.lit(None)).otherwise(l)


def lang_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets and distinct users per normalised user language (NULL is its own row)."""
    t = tw.tweets(spark, data_dir).select(_lang(F.col("user_lang")).alias("lang"), "user_id")
    per_user = t.groupBy("lang", "user_id").agg(F.count("*").alias("n"))
    return per_user.groupBy("lang").agg(
        F.sum("n").cast("bigint").alias("tweets"), F.count("user_id").alias("users")
    )


def tweet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-log totals: deliveries, valid ones, tweets, users, retweet sum and max.

    The tweet-level totals are one struct-valued scalar subquery, so the
    deduplicated tweets are computed once.
    """
    classified = tw.classify_deliveries(tw.load_log(spark, data_dir))
    t = tw.latest_tweets(tw.typed_deliveries(classified))
    totals = t.agg(
        F.struct(
            F.count("*").alias("tweets"),
            F.countDistinct("user_id").alias("users"),
            F.coalesce(F.sum("retweet_count"), F.lit(0)).cast("bigint").alias("retweets"),
            F.max("retweet_count").alias("max_retweets"),
        )
    ).scalar()
    deliveries = classified.agg(
        F.count("*").alias("deliveries"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid")
    )
    return deliveries.select(
        "deliveries", "valid",
        *[totals.getField(f).alias(f) for f in ("tweets", "users", "retweets", "max_retweets")],
    )


def retweet_fold_by_user(spark: SparkSession, data_dir: str, zero: int = 2) -> DataFrame:
    """Per user: ``zero`` + the sum of its retweet counts (seed applied once per user)."""
    t = tw.tweets(spark, data_dir).where(F.col("user_id").isNotNull())
    return agg.fold_by_key(t, "user_id", "retweet_count", zero).select(
        "user_id", F.col("folded").cast("bigint").alias("folded")
    )


def user_tweet_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the ascending list of all its tweet ids and their count (no cap)."""
    t = tw.tweets(spark, data_dir).where(F.col("user_id").isNotNull())
    c = agg.combine_by_key(t, "user_id", "tweet_id")
    return c.select("user_id", F.col("members").alias("tweet_ids"), F.col("count").alias("tweets"))


def retweet_first_minus_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """First retweet count minus all later ones, in delivery (msg_offset) order."""
    t = tw.tweets(spark, data_dir)
    return agg.first_minus_rest(t, "retweet_count", "msg_offset").select(
        F.col("result").cast("bigint").alias("result"), "n"
    )


def top_retweeted_tweet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most retweeted tweet (ties to the least id), or the seed (NULL, 0)."""
    t = tw.tweets(spark, data_dir)
    return agg.fold_argmax(t, "tweet_id", "retweet_count", None, 0)


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's fields from its latest valid delivery, and its delivery count."""
    v = tw.valid_deliveries(spark, data_dir).where(F.col("user_id").isNotNull())
    fields = ["screen_name", "followers_count", "user_lang", "is_verified"]
    order = F.struct("received_at", "msg_offset")
    g = v.groupBy("user_id").agg(
        F.max_by(F.struct(*fields), order).alias("p"), F.count("*").alias("deliveries")
    )
    return g.select("user_id", *[F.col(f"p.{f}").alias(f) for f in fields], "deliveries")


def top_users_by_followers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` users with the most followers in their latest profile."""
    p = latest_user_profile(spark, data_dir).where(F.col("followers_count").isNotNull())
    top = p.orderBy(F.col("followers_count").desc(), F.col("user_id")).limit(k)
    w = Window.orderBy(F.col("followers_count").desc(), F.col("user_id"))
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "screen_name", "followers_count")


def earliest_tweets(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` tweets by creation time (ties to the least id); pos 1 is the first."""
    t = tw.tweets(spark, data_dir).where(F.col("created_at").isNotNull())
    top = t.orderBy("created_at", "tweet_id").limit(n)
    w = Window.orderBy("created_at", "tweet_id")
    return top.select(F.row_number().over(w).alias("pos"), "tweet_id", "created_at", "user_id")


def tweet_frequent_items(spark: SparkSession, data_dir: str, support: float = 0.4) -> DataFrame:
    """Heavy-hitter user languages and sources from the frequent-items sketch."""
    t = tw.tweets(spark, data_dir)
    return stats.frequent_items_sketch(t, ["user_lang", "source"], support)


def frequent_values_exact(spark: SparkSession, data_dir: str, support: float = 0.4) -> DataFrame:
    """Values of user_lang and source held by more than ``support`` of the tweets."""
    t = tw.tweets(spark, data_dir)
    return stats.frequent_values(t, ["user_lang", "source"], support)


def followers_retweets_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation and sample covariance of followers and retweets."""
    return stats.correlation(tw.tweets(spark, data_dir), "followers_count", "retweet_count")


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: valid deliveries, those over an hour late, and the greatest lag."""
    v = tw.valid_deliveries(spark, data_dir).where(F.col("created_at").isNotNull())
    lag = F.unix_micros("received_at") - F.unix_micros("created_at")
    rows = v.select(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("received_at").cast("timestamp_ntz"))).alias("day"), lag.alias("lag_us"))
    return rows.groupBy("day").agg(
        F.count("*").alias("deliveries"),
        F.count(F.when(F.col("lag_us") > F.lit(3600 * 1_000_000), 1)).alias("late"),
        F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s"),
    )


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet ids delivered more than once: count, first and last arrival, changed content."""
    v = tw.valid_deliveries(spark, data_dir)
    g = v.groupBy("tweet_id").agg(
        F.count("*").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.min(F.md5("payload")) != F.max(F.md5("payload"))).alias("changed"),
    )
    return g.where(F.col("deliveries") >= 2)


def repartition_tweets_by_user(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """Tweets hashed into exactly ``n`` partitions by user; ``part`` is the physical partition."""
    t = tw.tweets(spark, data_dir).select("tweet_id", "user_id")
    return partitions.repartition_by_key(t, n, "user_id", "tweet_id").select("tweet_id", "user_id", "part")


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reply with the author and creation time of the tweet it answers (left join)."""
    t = tw.tweets(spark, data_dir)
    replies = t.where(F.col("reply_to_id").isNotNull()).select("tweet_id", "user_id", F.col("reply_to_id").alias("parent_id"))
    parents = t.select(
        F.col("tweet_id").alias("parent_id"),
        F.col("user_id").alias("parent_user_id"),
        F.col("created_at").alias("parent_created_at"),
    )
    return replies.join(parents, "parent_id", "left").select(
        "tweet_id", "user_id", "parent_id", "parent_user_id", "parent_created_at"
    )


DEFAULT_LANG_FRACTIONS = {"en": 0.1, "zh": 0.5}


def sample_tweets_by_lang(
    spark: SparkSession, data_dir: str, fractions: dict | None = None, seed: int = 42
) -> DataFrame:
    """Stratified sample by normalised user language, without replacement."""
    t = tw.tweets(spark, data_dir).select("tweet_id", _lang(F.col("user_lang")).alias("lang"))
    return sampling.sample_by(t, "lang", fractions or DEFAULT_LANG_FRACTIONS, seed, "tweet_id")


def sample_tweets_with_replacement(
    spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Poisson sample with replacement: each tweet appears k ≥ 0 times, ``copy`` = 1..k."""
    t = tw.tweets(spark, data_dir).select("tweet_id")
    return sampling.sample_with_replacement(t, fraction, seed, "tweet_id").select(
        "tweet_id", F.col("copy").cast("int")
    )


def tweet_hashtag_rows(t: DataFrame) -> DataFrame:
    """``(tweet_id, user_id, tag)``: distinct lower-cased tags from entities and #text."""
    return t.select("tweet_id", "user_id", F.explode(hashtags(F.col("hashtags"), F.col("text"))).alias("tag"))


def tweet_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tweet and distinct lower-cased hashtag."""
    return tweet_hashtag_rows(tw.tweets(spark, data_dir))


def user_hashtag_itemsets(spark: SparkSession, data_dir: str, support: float = 0.05) -> DataFrame:
    """Frequent tag sets, each user's distinct tags being one basket."""
    rows = tweet_hashtag_rows(tw.tweets(spark, data_dir)).where(F.col("user_id").isNotNull())
    baskets = rows.groupBy("user_id").agg(F.collect_set("tag").alias("items"))
    sets = patterns.frequent_itemsets(baskets, "items", support)
    return sets.select(F.col("items").alias("tags"), F.col("freq").alias("users"))


SPAN_START = dt.datetime(2014, 1, 1, tzinfo=dt.timezone.utc)
SPAN_END = dt.datetime(2014, 4, 1, tzinfo=dt.timezone.utc)


def bulk_load_tweets(
    spark: SparkSession, data_dir: str, size: int = 500, writers: int = 8, connect=None, out_dir: str | None = None
) -> DataFrame:
    """Hand all tweets to a store in requests of ``size``, over at most ``writers`` connections; see ``sinks.bulk_load``."""
    rows = tw.tweets(spark, data_dir).select("tweet_id", "user_id", "created_at", "text")
    sent = sinks.bulk_load(rows, out_dir or fresh_dir(spark, "bulk_load_tweets"), size, writers, connect)
    return sent.withColumnRenamed("rows", "tweets")


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole conversations rebuilt from the replies: first tweet, tweets, users and greatest depth.

    Where replies form a cycle, its least tweet counts as the first.
    """
    tweets = Rounds(spark, "threads").save(tw.tweets(spark, data_dir).select("tweet_id", "reply_to_id", "user_id"))
    replies = tweets.select(F.col("tweet_id").alias("id"), F.col("reply_to_id").alias("next")).where("next is not null")
    answered = replies.join(tweets.select(F.col("tweet_id").alias("next")), "next", "left_semi")
    placed = tweets.join(follow_pointers(answered).withColumnRenamed("id", "tweet_id"), "tweet_id", "left")
    return placed.groupBy(F.coalesce("root", "tweet_id").alias("root_id")).agg(
        F.count("*").alias("tweets"), F.count_distinct("user_id").alias("users"), F.coalesce(F.max("steps"), F.lit(0)).cast("int").alias("depth")
    )


def tweet_hourly_series(
    spark: SparkSession, data_dir: str, start: dt.datetime = SPAN_START, end: dt.datetime = SPAN_END
) -> DataFrame:
    """Tweets per hour of creation over [start, end), every hour present, zero if empty."""
    s, e = int(start.timestamp()), int(end.timestamp())
    t = tw.tweets(spark, data_dir).where(F.col("created_at").isNotNull())
    secs = F.unix_seconds("created_at")
    counts = (
        t.where((secs >= s) & (secs < e))
        .groupBy(F.floor((secs - F.lit(s)) / 3600).alias("h"))
        .agg(F.count("*").alias("tweets"))
    )
    hours = spark.range(0, (e - s) // 3600).select(F.col("id").alias("h"))
    return hours.join(counts, "h", "left").select(
        F.timestamp_seconds(F.lit(s) + F.col("h") * 3600).alias("hour_start"),
        F.coalesce("tweets", F.lit(0)).cast("bigint").alias("tweets"),
    )


def tweet_projection(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Tweets in reporting shape: renamed, derived and run-date-stamped columns."""
    run_date = run_date or dt.date.today()
    t = tw.tweets(spark, data_dir)
    utc_day = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("created_at").cast("timestamp_ntz")), "yyyyMMdd")
    return t.select(
        "tweet_id",
        F.col("screen_name").alias("author"),
        F.char_length("text").alias("text_chars"),
        F.size(token_runs(F.col("text"))).alias("words"),
        utc_day.alias("created_day"),
        F.col("reply_to_id").isNotNull().alias("has_reply"),
        F.date_format(F.lit(run_date), "yyyyMMdd").alias("run_stamp"),
    ).withColumn("words", F.when(F.col("words") >= 0, F.col("words")))


def tweet_text_search(spark: SparkSession, data_dir: str, p1: str = "ka", p2: str = "#") -> DataFrame:
    """Tweets whose text contains ``p1`` or ``p2`` (plain, case-sensitive substrings)."""
    t = tw.tweets(spark, data_dir)
    return t.where(F.col("text").contains(p1) | F.col("text").contains(p2)).select("tweet_id", "text")


def user_tweets_lookup(spark: SparkSession, data_dir: str, user_id: int | None = None) -> DataFrame:
    """All tweets of one user; by default the user with the most tweets (ties to least id)."""
    t = tw.tweets(spark, data_dir)
    if user_id is None:
        busiest = (
            t.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count("*").alias("n"))
            .select(F.min_by("user_id", F.struct(F.negative("n"), F.col("user_id"))))
            .scalar()
        )
        key = busiest
    else:
        key = F.lit(user_id).cast("bigint")
    return t.where(F.col("user_id") == key).select("tweet_id", "created_at", "retweet_count")


def tweet_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word over all tweets, and the tweets holding it."""
    per = rel.element_counts(tw.tweets(spark, data_dir), word_runs(F.col("text")), "word")
    return per.groupBy("word").agg(F.sum("n").cast("bigint").alias("occurrences"), F.count("*").alias("tweets"))


def export_user_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-user tweet counts as a key-value sequence file folder and read it back."""
    out_dir = out_dir or fresh_dir(spark, "export_user_pairs")
    t = tw.tweets(spark, data_dir).where(F.col("user_id").isNotNull())
    pairs = t.groupBy("user_id").agg(F.count("*").alias("tweets"))
    sinks.write_sequence_file(pairs, out_dir, "user_id", "tweets")
    return sinks.read_sequence_file(spark, out_dir, "user_id", "tweets")


def two_level_aggregate(spark: SparkSession, data_dir: str, partitions_n: int = 4, zero: int = 2) -> DataFrame:
    """Items per basket line: summed from ``zero`` within each of ``partitions_n`` hash
    partitions of line_no, then the partials multiplied together from ``zero``."""
    lines = read_table(spark, data_dir, "basket_lines")
    values = lines.select("line_no", F.size(token_runs(F.col("line"))).alias("items"))
    bucket = F.pmod(F.xxhash64("line_no"), F.lit(partitions_n))
    return agg.aggregate_two_level(values, "items", bucket, zero)


# Reference SQL (DuckDB) over the raw tables, used by the tests.

TWEETS_CTE = """
d AS (
  SELECT msg_offset, CAST(received_at AS TIMESTAMP) AS received_at, payload FROM tweet_log
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(json_extract_string(payload, '$.id') AS BIGINT) IS NOT NULL
),
v AS (
  SELECT CAST(json_extract_string(payload, '$.id') AS BIGINT) AS tweet_id,
         try_strptime(json_extract_string(payload, '$.createdAt'), '%b %-d, %Y %-I:%M:%S %p') AS created_at,
         json_extract_string(payload, '$.text') AS text,
         json_extract_string(payload, '$.source') AS source,
         CAST(json_extract(payload, '$.retweetCount') AS BIGINT) AS retweet_count,
         nullif(CAST(json_extract(payload, '$.inReplyToStatusId') AS BIGINT), -1) AS reply_to_id,
         CAST(json_extract(payload, '$.user.id') AS BIGINT) AS user_id,
         json_extract_string(payload, '$.user.screenName') AS screen_name,
         CAST(json_extract(payload, '$.user.followersCount') AS BIGINT) AS followers_count,
         json_extract_string(payload, '$.user.lang') AS user_lang,
         CAST(json_extract(payload, '$.user.isVerified') AS BOOLEAN) AS is_verified,
         received_at, msg_offset, payload
  FROM d
),
t AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC, msg_offset DESC) = 1)"""

USER_TWEET_STATS_SQL = f"""WITH {TWEETS_CTE}
SELECT user_id, count(*)::BIGINT AS tweets, max(retweet_count) AS max_retweets, min(retweet_count) AS min_retweets,
       avg(retweet_count)::DOUBLE AS mean_retweets, sum(retweet_count)::BIGINT AS sum_retweets
FROM t WHERE user_id IS NOT NULL GROUP BY user_id"""

LANG_COUNTS_SQL = f"""WITH {TWEETS_CTE}
SELECT nullif(lower(trim(user_lang)), '') AS lang, count(*)::BIGINT AS tweets, count(DISTINCT user_id)::BIGINT AS users
FROM t GROUP BY 1"""

TWEET_TOTALS_SQL = f"""WITH {TWEETS_CTE}
SELECT (SELECT count(*) FROM tweet_log)::BIGINT AS deliveries, (SELECT count(*) FROM d)::BIGINT AS valid,
       count(*)::BIGINT AS tweets, count(DISTINCT user_id)::BIGINT AS users,
       coalesce(sum(retweet_count), 0)::BIGINT AS retweets, max(retweet_count) AS max_retweets
FROM t"""

RETWEET_FOLD_BY_USER_SQL = f"""WITH {TWEETS_CTE}
SELECT user_id, (2 + coalesce(sum(retweet_count), 0))::BIGINT AS folded FROM t WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_TWEET_LISTS_SQL = f"""WITH {TWEETS_CTE}
SELECT user_id, list_sort(list(tweet_id)) AS tweet_ids, count(*)::BIGINT AS tweets FROM t WHERE user_id IS NOT NULL GROUP BY user_id"""

RETWEET_FIRST_MINUS_REST_SQL = f"""WITH {TWEETS_CTE}
SELECT (2 * arg_min(retweet_count, msg_offset) - sum(retweet_count))::BIGINT AS result, count(*)::BIGINT AS n
FROM t WHERE retweet_count IS NOT NULL"""

TOP_RETWEETED_TWEET_SQL = f"""WITH {TWEETS_CTE},
b AS (SELECT tweet_id, retweet_count FROM t WHERE retweet_count IS NOT NULL ORDER BY retweet_count DESC, tweet_id LIMIT 1)
SELECT CASE WHEN retweet_count > 0 THEN tweet_id END AS tweet_id, CASE WHEN retweet_count > 0 THEN retweet_count ELSE 0 END::BIGINT AS retweet_count
FROM (SELECT * FROM b UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM b))"""

LATEST_USER_PROFILE_SQL = f"""WITH {TWEETS_CTE}
SELECT user_id, arg_max(screen_name, (received_at, msg_offset)) AS screen_name,
       arg_max(followers_count, (received_at, msg_offset)) AS followers_count,
       arg_max(user_lang, (received_at, msg_offset)) AS user_lang,
       arg_max(is_verified, (received_at, msg_offset)) AS is_verified, count(*)::BIGINT AS deliveries
FROM v WHERE json_type(payload, '$.user') = 'OBJECT' AND user_id IS NOT NULL GROUP BY user_id"""

EARLIEST_TWEETS_SQL = f"""WITH {TWEETS_CTE}
SELECT (row_number() OVER (ORDER BY created_at, tweet_id))::INTEGER AS pos, tweet_id, created_at, user_id
FROM t WHERE created_at IS NOT NULL ORDER BY created_at, tweet_id LIMIT 100"""

FREQUENT_VALUES_EXACT_SQL = f"""WITH {TWEETS_CTE},
n AS (SELECT count(*) AS n FROM t),
c AS (SELECT 'user_lang' AS column_name, user_lang AS item, count(*) AS k FROM t WHERE user_lang IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'source', source, count(*) FROM t WHERE source IS NOT NULL GROUP BY 2)
SELECT column_name, item, k::BIGINT AS n, k / n.n AS share FROM c, n WHERE k > 0.4 * n.n"""

FOLLOWERS_RETWEETS_CORR_SQL = f"""WITH {TWEETS_CTE}
SELECT count(*)::BIGINT AS n, corr(followers_count, retweet_count) AS corr, covar_samp(followers_count, retweet_count) AS cov
FROM t WHERE followers_count IS NOT NULL AND retweet_count IS NOT NULL"""

LATE_DELIVERY_REPORT_SQL = f"""WITH {TWEETS_CTE}
SELECT CAST(received_at AS DATE) AS day, count(*)::BIGINT AS deliveries,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(created_at) > 3600000000)::BIGINT AS late,
       floor(max(epoch_us(received_at) - epoch_us(created_at)) / 1000000)::BIGINT AS max_lag_s
FROM v WHERE created_at IS NOT NULL GROUP BY 1"""

REDELIVERY_REPORT_SQL = f"""WITH {TWEETS_CTE}
SELECT tweet_id, count(*)::BIGINT AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT payload) > 1 AS changed
FROM v GROUP BY tweet_id HAVING count(*) >= 2"""

REPLY_THREADS_SQL = f"""WITH {TWEETS_CTE}
SELECT r.tweet_id, r.user_id, r.reply_to_id AS parent_id, p.user_id AS parent_user_id, p.created_at AS parent_created_at
FROM t r LEFT JOIN t p ON p.tweet_id = r.reply_to_id WHERE r.reply_to_id IS NOT NULL"""

TWEET_HOURLY_SERIES_SQL = f"""WITH {TWEETS_CTE},
h AS (SELECT range AS hour_start FROM range(TIMESTAMP '2014-01-01', TIMESTAMP '2014-04-01', INTERVAL 1 HOUR)),
c AS (SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n FROM t
      WHERE created_at >= TIMESTAMP '2014-01-01' AND created_at < TIMESTAMP '2014-04-01' GROUP BY 1)
SELECT h.hour_start, coalesce(c.n, 0)::BIGINT AS tweets FROM h LEFT JOIN c USING (hour_start)"""

TWEET_TEXT_SEARCH_SQL = f"""WITH {TWEETS_CTE}
SELECT tweet_id, text FROM t WHERE contains(text, 'ka') OR contains(text, '#')"""

USER_TWEETS_LOOKUP_SQL = f"""WITH {TWEETS_CTE},
b AS (SELECT user_id FROM t WHERE user_id IS NOT NULL GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT tweet_id, created_at, retweet_count FROM t WHERE user_id = (SELECT user_id FROM b)"""


INGEST_TWEETS_SQL = f"""WITH {TWEETS_CTE}
SELECT t.tweet_id, t.created_at, t.text, t.source,
       CAST(json_extract(t.payload, '$.isTruncated') AS BOOLEAN) AS is_truncated,
       t.reply_to_id, t.retweet_count,
       coalesce(CAST(json_extract(t.payload, '$.contributorsIDs') AS BIGINT[]), []::BIGINT[]) AS contributor_ids,
       coalesce(CAST(json_extract(t.payload, '$.hashtagEntities') AS VARCHAR[]), []::VARCHAR[]) AS hashtags,
       t.user_id, t.screen_name, t.followers_count, t.user_lang, t.is_verified, t.received_at, t.msg_offset
FROM t"""

TWEET_HASHTAGS_SQL = f"""WITH {TWEETS_CTE},
tags AS (
  SELECT tweet_id, user_id,
         list_distinct(list_transform(list_concat(
           coalesce(CAST(json_extract(payload, '$.hashtagEntities') AS VARCHAR[]), []::VARCHAR[]),
           coalesce(regexp_extract_all(text, '(^|[\\s\\p{{Z}}\\x{{85}}])#([\\p{{L}}\\p{{N}}_]+)', 2), []::VARCHAR[])),
           lambda x: lower(x))) AS tags
  FROM t)
SELECT tweet_id, user_id, tag FROM (SELECT tweet_id, user_id, unnest(tags) AS tag FROM tags)
WHERE tag IS NOT NULL AND tag <> ''"""

TWEET_WORD_COUNTS_SQL = f"""WITH {TWEETS_CTE},
w AS (SELECT tweet_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}]+')) AS word FROM t WHERE text IS NOT NULL),
per AS (SELECT tweet_id, word, count(*) AS n FROM w GROUP BY ALL)
SELECT word, sum(n)::BIGINT AS occurrences, count(*)::BIGINT AS tweets FROM per GROUP BY word"""

TWEET_PROJECTION_SQL = f"""WITH {TWEETS_CTE}
SELECT tweet_id, screen_name AS author, length(text)::INTEGER AS text_chars,
       CASE WHEN text IS NOT NULL THEN len(regexp_extract_all(text, '[^\\t\\n\\x0B\\f\\r\\x{{85}}\\p{{Z}}]+'))::INTEGER END AS words,
       strftime(created_at, '%Y%m%d') AS created_day, reply_to_id IS NOT NULL AS has_reply,
       strftime(current_date, '%Y%m%d') AS run_stamp
FROM t"""

EXPORT_USER_PAIRS_SQL = f"""WITH {TWEETS_CTE}
SELECT user_id, count(*)::BIGINT AS tweets FROM t WHERE user_id IS NOT NULL GROUP BY user_id"""

TOP_USERS_BY_FOLLOWERS_SQL = f"""WITH p AS ({LATEST_USER_PROFILE_SQL})
SELECT (row_number() OVER (ORDER BY followers_count DESC, user_id))::INTEGER AS rank, user_id, screen_name, followers_count
FROM p WHERE followers_count IS NOT NULL ORDER BY followers_count DESC, user_id LIMIT 10"""

USER_HASHTAG_ITEMSETS_SQL = f"""WITH RECURSIVE hr AS (SELECT * FROM ({TWEET_HASHTAGS_SQL})),
ub AS (SELECT user_id, list_sort(list(DISTINCT tag)) AS tags FROM hr WHERE user_id IS NOT NULL GROUP BY user_id),
mc AS (SELECT ceil(0.05 * count(*)) AS m FROM ub),
ut AS (SELECT user_id, unnest(tags) AS tag FROM ub),
f(tags, users) AS (
  SELECT [tag], count(*) FROM ut GROUP BY tag HAVING count(*) >= (SELECT m FROM mc)
  UNION ALL
  SELECT list_append(f.tags, ut.tag), count(*)
  FROM f JOIN ub ON list_has_all(ub.tags, f.tags) JOIN ut ON ut.user_id = ub.user_id AND ut.tag > f.tags[-1]
  GROUP BY f.tags, ut.tag HAVING count(*) >= (SELECT m FROM mc))
SELECT tags, users::BIGINT AS users FROM f"""

CONVERSATION_THREADS_SQL = f"""WITH RECURSIVE {TWEETS_CTE.lstrip()},
step AS (SELECT t.tweet_id AS id, t.reply_to_id AS nxt FROM t JOIN t p ON p.tweet_id = t.reply_to_id),
walk AS (SELECT id, nxt AS target FROM step UNION SELECT w.id, s.nxt FROM walk w JOIN step s ON s.id = w.target),
cut AS (SELECT * FROM step WHERE id NOT IN (SELECT id FROM walk GROUP BY id HAVING bool_or(target = id) AND id = min(target))),
way AS (SELECT tweet_id AS id, tweet_id AS target, 0 AS steps FROM t UNION ALL SELECT w.id, s.nxt, w.steps + 1 FROM way w JOIN cut s ON s.id = w.target)
SELECT target AS root_id, count(*) AS tweets, count(DISTINCT user_id) AS users, max(steps)::INTEGER AS depth
FROM way JOIN t ON t.tweet_id = way.id WHERE target NOT IN (SELECT id FROM cut) GROUP BY target"""
