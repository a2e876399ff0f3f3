"""Jobs over CDN request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import stats
from tessera.sources import cdn
from tessera.sources.tables import read_table
from tessera.workspace import fresh_dir


def _requests(spark, data_dir) -> DataFrame:
    return cdn.requests(cdn.classify_records(read_table(spark, data_dir, "cdn_files")))


def load_cdn_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every CSV file, write ``requests`` and ``rejected`` tables, read requests back."""
    out_dir = out_dir or fresh_dir(spark, "load_cdn_logs")
    classified = cdn.classify_records(read_table(spark, data_dir, "cdn_files"))
    cdn.rejected(classified).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    cdn.requests(classified).write.mode("overwrite").parquet(f"{out_dir}/requests")
    return spark.read.parquet(f"{out_dir}/requests").select(*cdn.REQUEST_COLUMNS)


def _hour(ts):
    """Start of the UTC hour, whatever time zone the session uses."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def host_hourly(req: DataFrame) -> DataFrame:
    hit = F.upper(F.trim(F.col("cache_status"))) == "HIT"
    g = req.groupBy("edge_host", _hour(F.col("ts")).alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count(F.when(hit, 1)).alias("hits"),
        F.count(F.when(F.col("status") >= 500, 1)).alias("errors"),
    )
    return g.select(
        "edge_host", "hour_start", "requests", "bytes", "hits",
        (F.col("hits") / F.col("requests")).alias("hit_ratio"), "errors",
    )


def cdn_host_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge host and hour: requests, bytes, cache hits and ratio, server errors."""
    return host_hourly(_requests(spark, data_dir))


def cdn_hour_over_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host-hour's requests beside the same host's previous hour (left self-join)."""
    h = host_hourly(_requests(spark, data_dir)).select("edge_host", "hour_start", "requests")
    prev = h.select(
        "edge_host",
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        F.col("requests").alias("prev_requests"),
    )
    j = h.join(prev, ["edge_host", "hour_start"], "left")
    return j.select(
        "edge_host", "hour_start", "requests", "prev_requests",
        (F.col("requests") - F.col("prev_requests")).alias("change"),
    )


def cdn_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per host (relative rank error 1/accuracy)."""
    r = _requests(spark, data_dir).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    g = r.groupBy("edge_host").agg(F.count("*").alias("requests"), q.alias("q"))
    return g.select("edge_host", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def describe_cdn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of status, bytes and latency_ms."""
    return stats.describe(_requests(spark, data_dir), ["status", "bytes", "latency_ms"])


def status_cache_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per (status, cache status) over every seen pair, zero where absent."""
    r = _requests(spark, data_dir).select(
        F.coalesce(F.col("status").cast("string"), F.lit("null")).alias("s"),
        F.coalesce(F.col("cache_status"), F.lit("null")).alias("c"),
    )
    return stats.crosstab_long(r, "s", "c", "status", "cache_status")


def top_urls_per_host(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most requested URLs of each host, ties to the least URL."""
    r = _requests(spark, data_dir).where(F.col("url").isNotNull())
    counts = r.groupBy("edge_host", "url").agg(F.count("*").alias("requests"))
    w = Window.partitionBy("edge_host").orderBy(F.col("requests").desc(), F.col("url"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("edge_host", "rank", "url", "requests")


URL_SEPARATORS = r"[/?.=&,]"


def url_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased URL tokens split at / ? . = & and comma: requests holding each, occurrences."""
    toks = F.array_remove(F.split(F.lower("url"), URL_SEPARATORS), "")
    per_row = F.transform(
        F.array_distinct(toks), lambda t: F.struct(t.alias("token"), F.size(F.filter(toks, lambda x: x == t)).alias("n"))
    )
    r = _requests(spark, data_dir).where(F.col("url").isNotNull()).select(F.explode(per_row).alias("p"))
    return r.groupBy(F.col("p.token").alias("token")).agg(
        F.count("*").alias("requests"), F.sum("p.n").cast("bigint").alias("occurrences")
    )


def cdn_client_sessions(spark: SparkSession, data_dir: str, gap: str = "30 minutes") -> DataFrame:
    """Requests of each client IP grouped into sessions split by ``gap`` of inactivity.

    One row per session: client_ip, session_start (first request), session_end (last request),
    requests and bytes (sum of non-null bytes, 0 if none).  Built on Spark's ``session_window``,
    which merges each client's requests in time order; accepted rows with a client IP only.
    """
    r = _requests(spark, data_dir).where(F.col("client_ip").isNotNull())
    g = r.groupBy("client_ip", F.session_window("ts", gap).alias("w")).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return g.select("client_ip", "session_start", "session_end", "requests", "bytes")


REQUEST_RULES = {
    "valid_status": "status BETWEEN 100 AND 599",
    "sent_bytes": "bytes > 0",
    "fast": "latency_ms < 100",
    "read_only": "method IN ('GET', 'HEAD')",
}


def cdn_rule_audit(spark: SparkSession, data_dir: str, rules: dict[str, str] | None = None) -> DataFrame:
    """For how many requests each rule, an SQL condition over the request columns, holds, fails or can't be told."""
    return stats.rule_audit(_requests(spark, data_dir), REQUEST_RULES if rules is None else rules)


# Reference SQL (DuckDB) over the raw tables, used by the tests.

_UNQUOTE = """list_transform(regexp_extract_all(REC, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1),
    lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END)"""

REQUESTS_CTE = f"""
cf AS (SELECT path, regexp_extract_all(content, '(?m)^((?:[^"\\r\\n]|\\r[^\\n]|"(?:[^"]|"")*")*)\\r?$', 1) AS recs FROM cdn_files),
ch AS (SELECT path, {_UNQUOTE.replace('REC', 'recs[1]')} AS header, recs FROM cf),
cr AS (SELECT path, (i - 1)::INTEGER AS rec_no, header, {_UNQUOTE.replace('REC', 'recs[i]')} AS fields
       FROM ch, range(2, len(recs) + 1) t(i)),
cv AS (SELECT path, rec_no, len(fields) AS nf,
         try_strptime(fields[list_position(header, 'timestamp')], '%Y-%m-%d %H:%M:%S') AS ts,
         nullif(fields[list_position(header, 'client_ip')], '') AS client_ip,
         nullif(fields[list_position(header, 'edge_host')], '') AS edge_host,
         nullif(fields[list_position(header, 'method')], '') AS method,
         nullif(fields[list_position(header, 'url')], '') AS url,
         TRY_CAST(fields[list_position(header, 'status')] AS INTEGER) AS status,
         TRY_CAST(fields[list_position(header, 'bytes')] AS BIGINT) AS bytes,
         nullif(fields[list_position(header, 'cache_status')], '') AS cache_status,
         nullif(fields[list_position(header, 'user_agent')], '') AS user_agent,
         TRY_CAST(fields[list_position(header, 'latency_ms')] AS DOUBLE) AS latency_ms
       FROM cr),
req AS (SELECT * EXCLUDE (nf) FROM cv WHERE nf = 10 AND ts IS NOT NULL)"""

LOAD_CDN_LOGS_SQL = f"""WITH {REQUESTS_CTE}
SELECT path, rec_no, ts, client_ip, edge_host, method, url, status, bytes, cache_status, user_agent, latency_ms FROM req"""

_HOURLY = """hourly AS (
  SELECT edge_host, date_trunc('hour', ts) AS hour_start, count(*)::BIGINT AS requests,
         coalesce(sum(bytes), 0)::BIGINT AS bytes,
         count(*) FILTER (WHERE upper(trim(cache_status)) = 'HIT')::BIGINT AS hits,
         count(*) FILTER (WHERE status >= 500)::BIGINT AS errors
  FROM req GROUP BY ALL)"""

CDN_HOST_HOURLY_SQL = f"""WITH {REQUESTS_CTE}, {_HOURLY}
SELECT edge_host, hour_start, requests, bytes, hits, hits / requests AS hit_ratio, errors FROM hourly"""

CDN_HOUR_OVER_HOUR_SQL = f"""WITH {REQUESTS_CTE}, {_HOURLY}
SELECT h.edge_host, h.hour_start, h.requests, p.requests AS prev_requests, h.requests - p.requests AS change
FROM hourly h LEFT JOIN hourly p ON p.edge_host IS NOT DISTINCT FROM h.edge_host AND p.hour_start + INTERVAL 1 HOUR = h.hour_start"""

DESCRIBE_CDN_SQL = f"""WITH {REQUESTS_CTE}
SELECT 'status' AS column_name, count(status)::BIGINT AS n, avg(status)::DOUBLE AS mean, stddev_samp(status)::DOUBLE AS stddev,
       min(status)::DOUBLE AS min, max(status)::DOUBLE AS max FROM req
UNION ALL SELECT 'bytes', count(bytes), avg(bytes), stddev_samp(bytes), min(bytes), max(bytes) FROM req
UNION ALL SELECT 'latency_ms', count(latency_ms), avg(latency_ms), stddev_samp(latency_ms), min(latency_ms), max(latency_ms) FROM req"""

STATUS_CACHE_CROSSTAB_SQL = f"""WITH {REQUESTS_CTE},
x AS (SELECT coalesce(CAST(status AS VARCHAR), 'null') AS s, coalesce(cache_status, 'null') AS c FROM req),
n AS (SELECT s, c, count(*) AS n FROM x GROUP BY ALL)
SELECT a.s AS status, b.c AS cache_status, coalesce(n.n, 0)::BIGINT AS n
FROM (SELECT DISTINCT s FROM x) a CROSS JOIN (SELECT DISTINCT c FROM x) b LEFT JOIN n ON n.s = a.s AND n.c = b.c"""

TOP_URLS_PER_HOST_SQL = f"""WITH {REQUESTS_CTE},
c AS (SELECT edge_host, url, count(*)::BIGINT AS requests FROM req WHERE url IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY edge_host ORDER BY requests DESC, url) AS rank FROM c)
SELECT edge_host, rank::INTEGER AS rank, url, requests FROM r WHERE rank <= 3"""

URL_TOKENS_SQL = f"""WITH {REQUESTS_CTE},
t AS (SELECT rowid_ AS rid, unnest(list_filter(regexp_split_to_array(lower(url), '[/?.=&,]'), lambda x: x <> '')) AS token
      FROM (SELECT row_number() OVER () AS rowid_, url FROM req WHERE url IS NOT NULL)),
p AS (SELECT rid, token, count(*) AS n FROM t GROUP BY ALL)
SELECT token, count(*)::BIGINT AS requests, sum(n)::BIGINT AS occurrences FROM p GROUP BY token"""

CDN_CLIENT_SESSIONS_SQL = f"""WITH {REQUESTS_CTE},
g AS (SELECT client_ip, ts, bytes,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
      FROM req WHERE client_ip IS NOT NULL WINDOW w AS (PARTITION BY client_ip ORDER BY ts)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY client_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS requests,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM s GROUP BY client_ip, sid"""

CDN_RULE_AUDIT_SQL = f"WITH {REQUESTS_CTE}" + " UNION ALL ".join(
    f"SELECT '{name}' AS rule, count(*) FILTER ({test}) AS passed, count(*) FILTER (NOT ({test})) AS failed, count(*) FILTER (({test}) IS NULL) AS unknown FROM req"
    for name, test in REQUEST_RULES.items()
)
