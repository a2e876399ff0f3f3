"""Jobs about the users of the tweet log: whom they answer and mention, and how their followers grow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import mentioned_names
from tessera.plans import tweets
from tessera.sources import tweets as tw


def user_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who answers and mentions whom: replies and mentions for each ordered pair of different users.

    Replies are counted per answered tweet and mentions per name before they are joined, so a
    much-answered tweet or a much-mentioned user brings one row for each user who reacts.
    """
    t = tw.tweets(spark, data_dir).where(F.col("user_id").isNotNull())
    answered = t.groupBy(F.col("user_id").alias("from_id"), F.col("reply_to_id").alias("tweet_id")).agg(F.count("*").alias("replies"))
    authors = t.select("tweet_id", F.col("user_id").alias("to_id"))
    replies = answered.join(authors, "tweet_id").select("from_id", "to_id", "replies", F.lit(0).cast("long").alias("mentions"))

    names = t.select(F.col("user_id").alias("from_id"), F.explode(mentioned_names(F.col("text"))).alias("name"))
    named = names.groupBy("from_id", "name").agg(F.count("*").alias("mentions"))
    owners = tweets.latest_user_profile(spark, data_dir).groupBy(F.lower("screen_name").alias("name")).agg(F.min("user_id").alias("to_id"))
    mentions = named.join(owners, "name").select("from_id", "to_id", F.lit(0).cast("long").alias("replies"), "mentions")

    pairs = replies.unionByName(mentions).where("from_id != to_id")
    return pairs.groupBy("from_id", "to_id").agg(F.sum("replies").alias("replies"), F.sum("mentions").alias("mentions"))


def _utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def user_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers of every user at the end of each day without gaps, and the gain over the day before.

    Deliveries are reduced to one row per user and day first; only those rows are put in order.
    """
    rows = tw.valid_deliveries(spark, data_dir).where("user_id is not null and followers_count is not null")
    days = rows.groupBy("user_id", _utc_day(F.col("received_at")).alias("day")).agg(
        F.max_by("followers_count", F.struct("received_at", "msg_offset")).alias("followers"), F.count("*").alias("deliveries")
    )
    last = rows.agg(_utc_day(F.max("received_at")).alias("day")).scalar()
    by_day = Window.partitionBy("user_id").orderBy("day")
    spans = days.select(
        "user_id",
        "followers",
        "deliveries",
        F.col("day").alias("since"),
        F.lag("followers").over(by_day).alias("before"),
        F.lead("day").over(by_day).alias("next"),
    ).withColumn("last", last)
    until = F.coalesce(F.date_sub("next", 1), F.col("last"))
    filled = spans.withColumn("day", F.explode(F.sequence("since", until)))
    new = F.col("day") == F.col("since")
    return filled.select(
        "user_id",
        "day",
        "followers",
        F.when(new, F.col("followers") - F.col("before")).otherwise(0).alias("gain"),
        F.when(new, F.col("deliveries")).otherwise(0).alias("deliveries"),
    )


# Reference SQL (DuckDB) over the raw tables, used by the tests.

USER_INTERACTIONS_SQL = f"""WITH {tweets.TWEETS_CTE},
profile AS ({tweets.LATEST_USER_PROFILE_SQL}),
reply AS (SELECT a.tweet_id, a.user_id AS from_id, b.user_id AS to_id FROM t a JOIN t b ON a.reply_to_id = b.tweet_id),
name AS (SELECT DISTINCT tweet_id, user_id AS from_id,
                lower(unnest(regexp_extract_all(text, '(^|[\\s\\p{{Z}}\\x{{85}}\\x{{0B}}])@([\\p{{L}}\\p{{N}}_]+)', 2))) AS name FROM t),
mention AS (SELECT tweet_id, from_id, (SELECT min(user_id) FROM profile WHERE lower(screen_name) = name.name) AS to_id FROM name),
met AS (SELECT from_id, to_id, 1 AS r, 0 AS m FROM reply UNION ALL SELECT from_id, to_id, 0, 1 FROM mention)
SELECT from_id, to_id, sum(r)::BIGINT AS replies, sum(m)::BIGINT AS mentions
FROM met WHERE from_id <> to_id GROUP BY ALL"""

USER_FOLLOWER_GROWTH_SQL = f"""WITH {tweets.TWEETS_CTE},
f AS (SELECT user_id, followers_count, received_at, msg_offset, CAST(received_at AS DATE) AS day
      FROM v WHERE user_id IS NOT NULL AND followers_count IS NOT NULL),
grid AS (SELECT user_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM f), INTERVAL 1 DAY)) AS DATE) AS day FROM f GROUP BY user_id),
daily AS (SELECT user_id, day, arg_max(followers_count, (received_at, msg_offset)) AS followers, count(*) AS n FROM f GROUP BY ALL),
filled AS (SELECT g.user_id, g.day, last_value(daily.followers IGNORE NULLS) OVER w AS followers, coalesce(daily.n, 0) AS deliveries
           FROM grid g LEFT JOIN daily USING (user_id, day) WINDOW w AS (PARTITION BY g.user_id ORDER BY g.day))
SELECT user_id, day, followers, followers - lag(followers) OVER (PARTITION BY user_id ORDER BY day) AS gain, deliveries::BIGINT AS deliveries
FROM filled"""
