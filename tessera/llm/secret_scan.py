"""Secret scan: known credential shapes, and strings that look random.

Random-looking strings are found by the Shannon entropy of a window that slides over each
candidate.  A step changes the count of one entering and one leaving character only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import let

KEYWORD = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
# Kind, whole pattern, shortest accepted match; only "assign" measures the value alone.
ASSIGN = KEYWORD + r"([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

WINDOW = 20
# Character class of a candidate, and the window entropy in bits from which it is reported.
CLASSES = (("^[0-9a-fA-F-]+$", 3.0), ("^[A-Za-z0-9+/_-]+$", 3.8))
# Strings that look random but are known to be harmless: UUIDs, and path parts with a sample word.
UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
SAMPLE = r"(?i)(?<![^/])[^/]*?(?:example|sample|placeholder|x{6,})[^/]*"


def _found(text: Column, pattern: str, kind: str, value_group: int | None = None, min_value: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of start, end, kind and matched text.

    Positions count code points.  Each step matches the text up to and including the next
    match, so the running sum of the lengths gives the ends.
    """
    step = rf"(?s)\G(.*?)({pattern})"
    whole = F.regexp_extract_all(text, F.lit(step), F.lit(0))
    hit = F.regexp_extract_all(text, F.lit(step), F.lit(2))
    value = hit if value_group is None else F.regexp_extract_all(text, F.lit(step), F.lit(value_group + 2))
    spans = F.aggregate(
        F.arrays_zip(whole.alias("w"), hit.alias("h"), value.alias("v")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,kind:string,hit:string>>").alias("out")),
        lambda acc, m: F.struct(
            (acc["at"] + F.length(m["w"])).alias("at"),
            F.when(
                F.length(m["v"]) >= min_value,
                F.array_append(
                    acc["out"],
                    F.struct(
                        (acc["at"] + F.length(m["w"]) - F.length(m["h"])).alias("start"),
                        (acc["at"] + F.length(m["w"])).alias("end"),
                        F.lit(kind).alias("kind"),
                        m["h"].alias("hit"),
                    ),
                ),
            ).otherwise(acc["out"]).alias("out"),
        ),
        lambda acc: acc["out"],
    )
    none = F.array().cast("array<struct<start:int,end:int,kind:string,hit:string>>")
    return F.when(text.rlike(pattern), spans).otherwise(none)


def peak_entropy(s: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits, of any ``window`` characters in a row.

    Keeps S, the sum of c * log2(c) over the character counts c of the window; its entropy
    is log2(window) - S / window.  A string shorter than the window scores 0.
    """

    def weight(c: Column) -> Column:
        return F.when(c > 0, c * F.log2(F.greatest(c, F.lit(1)))).otherwise(0.0)

    def count(w: Column, ch: Column) -> Column:
        return F.length(w) - F.length(F.replace(w, ch, F.lit("")))

    def enter(acc: Column, ch: Column) -> Column:
        c = count(acc["w"], ch)
        return F.struct(F.concat(acc["w"], ch).alias("w"), (acc["s"] + weight(c + 1) - weight(c)).alias("s"), acc["low"].alias("low"))

    def leave(acc: Column) -> Column:
        ch = F.substring(acc["w"], 1, 1)
        c = count(acc["w"], ch)
        full = F.length(acc["w"]) > window
        return F.struct(
            F.when(full, acc["w"].substr(F.lit(2), F.length(acc["w"]))).otherwise(acc["w"]).alias("w"),
            F.when(full, acc["s"] + weight(c - 1) - weight(c)).otherwise(acc["s"]).alias("s"),
            acc["low"].alias("low"),
        )

    def keep_low(acc: Column) -> Column:
        low = F.when(F.length(acc["w"]) == window, F.least(acc["low"], acc["s"])).otherwise(acc["low"])
        return F.struct(acc["w"].alias("w"), acc["s"].alias("s"), low.alias("low"))

    top = window * math.log2(window)
    return F.aggregate(
        F.split(s, ""),
        F.struct(F.lit("").alias("w"), F.lit(0.0).alias("s"), F.lit(top).alias("low")),
        lambda acc, ch: let(let(enter(acc, ch), leave), keep_low),
        lambda acc: F.lit(math.log2(window)) - acc["low"] / window,
    )


def _looks_random(hit: Column) -> Column:
    """Whether a candidate, or what is left of it without its sample parts, looks random."""

    def random(s: Column) -> Column:
        dense = F.lit(False)
        for chars, bits in reversed(CLASSES):
            dense = F.when(s.rlike(chars), let(peak_entropy(s), lambda e: e >= bits)).otherwise(dense)
        return s.rlike("[0-9]") & s.rlike("[A-Za-z]") & ~s.rlike(UUID) & dense

    return F.exists(F.split(F.regexp_replace(hit, SAMPLE, "\n"), "/?\n/?"), random)


def secret_scan(docs: DataFrame) -> DataFrame:
    """Find credentials in every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row for
    each input row: ``doc_id``, ``shaped`` (spans of the known shapes) and ``random`` (spans
    of random-looking strings that overlap none of them), each an array of
    ``(start, end, kind, hit)`` by start.  A null or empty text has no spans.
    """
    order = F.create_map(*[F.lit(x) for pair in (("assign", 0), ("access", 1), ("hex", 2)) for x in pair])
    text = F.coalesce(F.col("text"), F.lit(""))
    shaped = F.concat(
        _found(text, ASSIGN, "assign", value_group=1, min_value=12), _found(text, ACCESS, "access"), _found(text, HEX, "hex")
    )
    shaped = F.transform(
        F.array_sort(F.transform(shaped, lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("o"), x.alias("x")))),
        lambda x: x["x"],
    )
    found = docs.select("doc_id", shaped.alias("shaped"), _found(text, CANDIDATE, "entropy").alias("candidates"))
    random = F.filter(
        "candidates",
        lambda c: ~F.exists("shaped", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])) & _looks_random(c["hit"]),
    )
    return found.select("doc_id", "shaped", random.alias("random"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts, the span list and a digest of the known shapes for every document."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("shaped", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    both = F.array_sort(
        F.concat("shaped", "random"),
        lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0),
    )
    return secret_scan(docs).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(F.col("shaped")), 256).alias("base_sha256"),
        joined(both).alias("spans"),
    )
