"""Parsing the tweet delivery log.

``tweet_log(msg_offset, received_at, payload)`` carries one JSON object per
delivery.  Parsing is a single ``from_json`` with a declared schema (no
inference pass over the data), so it stays inside whole-stage code generation.
A payload is quarantined when it is not one JSON object or its ``id`` is
missing, null or not a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources.tables import read_table

USER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screenName", T.StringType()),
        T.StructField("followersCount", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("isVerified", T.BooleanType()),
    ]
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("createdAt", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("isTruncated", T.BooleanType()),
        T.StructField("inReplyToStatusId", T.LongType()),
        T.StructField("retweetCount", T.LongType()),
        T.StructField("contributorsIDs", T.ArrayType(T.LongType())),
        T.StructField("hashtagEntities", T.ArrayType(T.StringType())),
        T.StructField("user", USER_SCHEMA),
    ]
)

# createdAt is written like 'Feb 3, 2014 7:05:09 PM' and means UTC; the
# offset is appended so the result does not depend on the session time zone.
CREATED_AT_FORMAT = "MMM d, yyyy h:mm:ss a Z"

TWEET_COLUMNS = [
    "tweet_id",
    "created_at",
    "text",
    "source",
    "is_truncated",
    "reply_to_id",
    "retweet_count",
    "contributor_ids",
    "hashtags",
    "user_id",
    "screen_name",
    "followers_count",
    "user_lang",
    "is_verified",
    "received_at",
    "msg_offset",
]


def _reason(payload: Column) -> Column:
    """Why a payload is rejected.  Read only for the few whose id was not found."""
    elements = F.from_json(F.concat(F.lit("["), payload, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return (
        F.when(~F.coalesce((F.size(elements) == 1) & payload.rlike(r"^\s*\{"), F.lit(False)), F.lit("not a JSON object"))
        .when(F.get_json_object(payload, "$.id").isNull(), F.lit("id missing or null"))
        .otherwise(F.lit("id not a 64-bit integer"))
    )


def classify_deliveries(log: DataFrame) -> DataFrame:
    """Every delivery with its parsed struct ``p`` and a ``reason`` (NULL when valid).

    A payload is exactly one JSON object if in brackets it is a list of one, so it is parsed once, as such a list.
    """
    listed = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), T.ArrayType(PAYLOAD_SCHEMA), {"allowSingleQuotes": "false"})
    rows = log.select("msg_offset", "received_at", "payload", listed.alias("objects"))
    valid = (F.size("objects") == 1) & F.get("objects", F.lit(0))["id"].isNotNull() & F.col("payload").rlike(r"^\s*\{")
    return rows.select(
        "msg_offset", "received_at", "payload", F.get("objects", F.lit(0)).alias("p"),
        F.when(~F.coalesce(valid, F.lit(False)), _reason(F.col("payload"))).alias("reason"),
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Rejected deliveries: msg_offset, reason and the payload as delivered."""
    return classified.where(F.col("reason").isNotNull()).select("msg_offset", "reason", "payload")


def typed_deliveries(classified: DataFrame) -> DataFrame:
    """Valid deliveries as typed tweet rows (redeliveries kept)."""
    p = F.col("p")
    user = p["user"]
    created = F.try_to_timestamp(
        F.concat(p["createdAt"], F.lit(" +0000")), F.lit(CREATED_AT_FORMAT)
    )
    return classified.where(F.col("reason").isNull()).select(
        p["id"].alias("tweet_id"),
        created.alias("created_at"),
        p["text"].alias("text"),
        p["source"].alias("source"),
        p["isTruncated"].alias("is_truncated"),
        F.when(p["inReplyToStatusId"] != -1, p["inReplyToStatusId"]).alias("reply_to_id"),
        p["retweetCount"].alias("retweet_count"),
        F.coalesce(p["contributorsIDs"], F.array().cast("array<bigint>")).alias("contributor_ids"),
        F.coalesce(p["hashtagEntities"], F.array().cast("array<string>")).alias("hashtags"),
        user["id"].alias("user_id"),
        user["screenName"].alias("screen_name"),
        user["followersCount"].alias("followers_count"),
        user["lang"].alias("user_lang"),
        user["isVerified"].alias("is_verified"),
        F.col("received_at").cast("timestamp").alias("received_at"),
        F.col("msg_offset"),
        F.col("payload"),
    )


def latest_per_key(rows: DataFrame, key: str | list[str], columns: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest (received_at, msg_offset).

    A partial ``max_by`` runs before the shuffle, so a hot key sends one row per task.  Each column has its own, so
    Spark leaves out those that the caller does not use.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = F.struct("received_at", "msg_offset")
    picked = {c: F.max_by(c, order).alias(c) for c in columns if c not in keys}
    return rows.groupBy(*keys).agg(*picked.values())


def latest_tweets(valid: DataFrame) -> DataFrame:
    """The tweets table: per tweet_id the delivery with the latest arrival."""
    return latest_per_key(valid, "tweet_id", TWEET_COLUMNS)


def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_log")


def valid_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid deliveries of ``<data_dir>/tweet_log``, redeliveries included."""
    return typed_deliveries(classify_deliveries(load_log(spark, data_dir)))


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated tweets of ``<data_dir>/tweet_log`` (one row per tweet id)."""
    return latest_tweets(valid_deliveries(spark, data_dir))


def ingest(log: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``log``, write ``tweets`` and ``quarantine`` Parquet tables under ``out_dir``.

    Each file of the tweets table is sorted by tweet_id, so a lookup by id skips most row groups.
    Returns both tables read back.
    """
    spark = log.sparkSession
    classified = classify_deliveries(log)
    quarantine(classified).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    table = latest_tweets(typed_deliveries(classified))
    table.repartition("tweet_id").sortWithinPartitions("tweet_id").write.mode("overwrite").parquet(
        f"{out_dir}/tweets"
    )
    return (
        spark.read.parquet(f"{out_dir}/tweets"),
        spark.read.parquet(f"{out_dir}/quarantine"),
    )
