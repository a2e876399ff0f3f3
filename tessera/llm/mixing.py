"""Mix sources to target weights in blocks of equal size.

Sainte-Laguë apportionment gives every shard of every source a whole number of blocks: the
blocks go one by one to the shard with the highest quotient w / (2k + 1), where w is its
target and k the blocks it has.  A seeded order then decides which documents fill them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import SPACE, let, word_count, written

BLOCK_WORDS = 16
SHARD_WORDS = 1_000_000
MAX_REPEATS = 3
SEED = 17


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source, from ``(source, source_size)``.

    Sources weigh 1, 2, 3, 1, … by code point, null last, and share the total of all sizes.
    No target exceeds ``max_repeats`` times its source; what is cut off goes to the other
    sources by weight, until none is above.
    """
    bucket = F.substring(F.coalesce(F.col("source"), F.lit("")), 1, 2)
    by_prefix = sizes.withColumn("p", bucket).withColumn("last", F.col("source").isNull().cast("int"))
    counts = by_prefix.groupBy("last", "p").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("last", "p").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("last", "p", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("last", "p").orderBy("source")) + F.col("start")
    weighed = by_prefix.join(starts, ["last", "p"]).select("source", "source_size", ((place - 1) % 3 + 1).cast("double").alias("w"))
    weighed = written(weighed, "mixing")

    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    limit = F.col("source_size") * float(max_repeats)
    share, capped = 0.0, -1
    while True:
        full = limit <= F.col("w") * share
        n, used, free = weighed.agg(
            F.count_if(full), F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)), F.coalesce(F.sum(F.when(~full, F.col("w"))), F.lit(0.0))
        ).first()
        if n == capped or not free:
            break
        share, capped = (total - used) / free, n
    return weighed.select("source", "source_size", F.least(limit, F.col("w") * share).alias("target"))


def apportion(parties: DataFrame, blocks: int) -> DataFrame:
    """Exact Sainte-Laguë seats: adds ``quota`` to ``(party…, weight)``.

    With P the total weight and S the number of parties, every quotient above
    P / (2 * blocks - S) wins and none below P / (2 * blocks + S) does.  Only the quotients
    between, about S of them, are ranked; equal ones go to the lower party.
    """
    keys = [c for c in parties.columns if c != "weight"]
    total, s = parties.agg(F.coalesce(F.sum("weight"), F.lit(0.0)), F.count_if(F.col("weight") > 0)).first()
    if not total or not blocks:
        return parties.withColumn("quota", F.lit(0).cast("long"))

    def seats(least: float | None) -> Column:
        if least is None:
            return F.lit(0).cast("long")
        return F.greatest(F.ceil((F.col("weight") / least - 1) / 2), F.lit(0)).cast("long")

    sure = parties.withColumn("sure", seats(total / (2 * blocks - s) if 2 * blocks > s else None))
    left = blocks - sure.agg(F.sum("sure")).first()[0]
    # One more seat than the lower bound allows keeps its own ties in the ranking.
    open_ = sure.withColumn("most", seats(total / (2 * blocks + s)) + 1).where("weight > 0 and most > sure")
    quotients = open_.select(*keys, F.explode(F.sequence("sure", F.col("most") - 1)).alias("k"), "weight")
    quotients = quotients.select(*keys, (F.col("weight") / (2 * F.col("k") + 1)).alias("q"), "k")
    won = quotients.orderBy(F.desc("q"), *keys, "k").limit(left).groupBy(*keys).agg(F.count("*").alias("won"))
    same = [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys]
    return (
        sure.alias("a")
        .join(won.alias("b"), same, "left")
        .select(*[F.col(f"a.{k}") for k in keys], "weight", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))
    )


def mix_sources(
    docs: DataFrame,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns one
    row for each input row: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` of its source, and ``taken`` (words taken, repeats counted).  All documents of
    a shard are taken the same number of whole times; the rest of its blocks is filled by a
    seeded order of its documents, the last of which may be cut.  ``taken`` is at most
    ``max_repeats`` times ``size``.  A null or empty text has size 0.  The result depends on
    the rows and the seed alone.

    A large source is split into shards of about ``shard_words`` words, so none of its steps
    runs in a single task.
    """
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing")
    sources = written(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), max_repeats), "mixing")
    shards = F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)
    rows = (
        sized.alias("d")
        .join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "d.source", "size", "source_size", "target")
        .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), shards))
    )
    parties = rows.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("source_size"), F.first("target").alias("target")
    )
    parties = written(parties, "mixing")
    weight = F.when(F.col("source_size") > 0, F.col("target") * F.col("shard_size") / F.col("source_size")).otherwise(0.0)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    quotas = apportion(parties.select("source", "shard", weight.alias("weight")), round(total / block_words))
    quotas = quotas.join(parties.select(F.col("source").alias("s2"), F.col("shard").alias("h2"), "shard_size"),
                         F.col("source").eqNullSafe(F.col("s2")) & (F.col("shard") == F.col("h2")))
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    quotas = quotas.select(F.col("source").alias("qs"), F.col("shard").alias("qh"), "shard_size", words.alias("words"))
    joined = rows.join(quotas, F.col("source").eqNullSafe(F.col("qs")) & (F.col("shard") == F.col("qh")))
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = F.floor(F.col("words") / F.greatest("shard_size", F.lit(1)))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") - whole * F.col("shard_size") - F.col("before")))
    return joined.withColumn("before", before).select(
        "doc_id", "source", "size", "source_size", "target", (whole * F.col("size") + extra).cast("long").alias("taken")
    )


def first_words(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text with the white space before each of them."""
    return let(F.regexp_extract_all(text, F.lit(f"{SPACE}*[^{SPACE[1:-1]}]+"), F.lit(0)), lambda w: F.array_join(F.slice(w, 1, n), ""))
