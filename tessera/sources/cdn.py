"""Parsing CDN request logs stored as whole CSV files, one file per row.

Records are cut out of each file's text by one regular expression (a record
runs to an LF or CRLF outside double quotes), fields by another, and values
are looked up by the names in each file's own header line.  Everything is a
built-in expression over the file's row, so parsing needs no shuffle: a file
is parsed by whichever task reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A quote opens only at the start of a field.  Quoted text has "" for one quote and may span
# lines; if it is never closed, it takes the rest of the file.  Possessive quantifiers keep
# the patterns linear.
QUOTED = r'"(?:[^"]++|"")*+'
_PLAIN = r"(?:[^,\r\n]|\r(?!\n))*+"
_FIELD = rf'(?:{QUOTED}(?:"{_PLAIN}|\z)|(?!"){_PLAIN})'
RECORD_PATTERN = rf"\G(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# One field with the comma before it; a quote inside an unquoted field is text.
FIELD_PATTERN = rf',({QUOTED}(?:"[^,]*+|\z)|[^,"][^,]*+|)'
# A record whose last field opens a quote and never closes it.
UNCLOSED_PATTERN = rf'\A(?:(?:{QUOTED}"[^,]*+|[^,"][^,]*+|),)*+{QUOTED}\z'

COLUMNS = [
    "timestamp", "client_ip", "edge_host", "method", "url",
    "status", "bytes", "cache_status", "user_agent", "latency_ms",
]

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss Z"


def _fields(record: Column) -> Column:
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, r'\A"((?:[^"]++|"")*+)', 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, rf'(?s)\A{QUOTED}"(.*)', 1),
            ),
        ).otherwise(f),
    )


def classify_records(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Every record of every file: ``path, rec_no, fields, reason`` plus typed columns.

    ``reason`` is NULL for accepted records.
    """
    recs = files.select(
        F.col(path).alias("path"),
        F.regexp_extract_all(F.col(content), F.lit(RECORD_PATTERN), 1).alias("_recs"),
    )
    with_header = recs.select("path", _fields(F.get(F.col("_recs"), 0)).alias("_header"), "_recs")
    rows = with_header.select(
        "path", "_header", F.posexplode(F.slice("_recs", F.lit(2), F.greatest(F.size("_recs") - 1, F.lit(0)))).alias("_i", "_rec")
    ).select(
        "path",
        (F.col("_i") + 1).cast("int").alias("rec_no"),
        "_header",
        _fields(F.col("_rec")).alias("fields"),
        (F.col("_rec").contains('"') & F.col("_rec").rlike(UNCLOSED_PATTERN)).alias("_unclosed"),
    )

    def field(name: str) -> Column:
        v = F.get(F.col("fields"), F.array_position(F.col("_header"), name).cast("int") - 1)
        return F.when(v != "", v)

    ts = F.try_to_timestamp(F.concat(field("timestamp"), F.lit(" +0000")), F.lit(TIME_FORMAT))
    n = F.size("fields")
    reason = F.when(F.col("_unclosed"), F.lit("quote not closed")).when(n != len(COLUMNS), F.concat(F.lit("expected 10 fields, got "), n.cast("string"))).when(
        ts.isNull(), F.lit("timestamp not yyyy-MM-dd HH:mm:ss")
    )
    latency = field("latency_ms").try_cast("double")
    return rows.select(
        "path",
        "rec_no",
        F.concat_ws(",", "fields").alias("record"),
        reason.alias("reason"),
        ts.alias("ts"),
        field("client_ip").alias("client_ip"),
        field("edge_host").alias("edge_host"),
        field("method").alias("method"),
        field("url").alias("url"),
        field("status").try_cast("int").alias("status"),
        field("bytes").try_cast("bigint").alias("bytes"),
        field("cache_status").alias("cache_status"),
        field("user_agent").alias("user_agent"),
        F.when(~F.isnan(latency), latency).alias("latency_ms"),
    )


REQUEST_COLUMNS = [
    "path", "rec_no", "ts", "client_ip", "edge_host", "method", "url",
    "status", "bytes", "cache_status", "user_agent", "latency_ms",
]


def requests(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("path", "rec_no", "reason", "record")
