"""Fuzzy line deduplication over a whole corpus, in DataFrame operations only.

1. Equal lines meet under two 64-bit hashes; the earliest occurrence stands for them.
2. The signature of a distinct line is the ``BANDS`` smallest hashes of its long character
   shingles.  Lines that share no value with another one are done.
3. The others meet under MinHash keys of their five-character shingles.  Lines that only have a
   passage in common share a signature value, but hardly ever such a key.
4. Candidates are verified by the exact Jaccard similarity of their five-character shingles.
5. Union-find joins verified pairs; the earliest line of each component stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import SPACE, let, written
from tessera.llm.components import connected_components

SHINGLE_CHARS = 5
SIMILARITY = 0.8
BANDS = 8
# Wanted keys are folded into so many bits before a join.
SLOTS = 1 << 24
# The shingles of a signature: what they follow, and their length.  Lines with fewer than FEW of one
# kind use the next, and those with few of all kinds their SHINGLE_CHARS ones.
KINDS = [("[es] ", 20), (" ", 15), ("", 15)]
FEW = 8
# A MinHash key covers ROWS shingles; each line has KEYS of them.  Lines with at least MANY shingles
# that follow a SAMPLED character take only those.
ROWS = 5
KEYS = 16
MANY = 32
# Buckets of up to so many lines are compared pair by pair.
SMALL = 8
# Similar lines of large buckets have at least so many of their rarest shingles in common.
RARE = 16
# Shingles are ranked by how often their hashes occur, folded into so many counters.
COUNTERS = 1 << 16
# Lines of a document are numbered below this.
LINE_SPAN = 1 << 31
# The characters that begin a sampled shingle, about a quarter of those of most European texts.
SAMPLED = "[ e]"


def signature(line: Column, bands: int = BANDS) -> Column:
    """The signature of a line: the smallest hashes of its long shingles.

    A long shingle that two lines share is hardly ever chance, but short lines have few.  Lines with
    fewer than ``FEW`` different ones therefore use the next of ``KINDS``.  One that has not many
    more takes half of its values from either kind, so that it still meets slightly shorter lines.
    """

    def smallest(hashes: Column, n: int) -> Column:
        return F.slice(F.sort_array(hashes), 1, n)

    def values(n: int, kinds: list[tuple[str, int]]) -> Column:
        if not kinds:
            return smallest(shingle_set(line), n)
        return let(
            F.array_distinct(_hashes(line, *kinds[0])),
            lambda h: F.when(F.size(h) >= FEW * 3 // 2, smallest(h, n))
            .when(F.size(h) >= FEW, F.concat(smallest(h, n // 2), values(n - n // 2, kinds[1:])))
            .otherwise(values(n, kinds[1:])),
        )

    return values(bands, KINDS)


def _hashes(line: Column, after: str = "", size: int = SHINGLE_CHARS) -> Column:
    """Hashes of the ``size``-character shingles that follow a match of ``after``."""
    return F.transform(F.regexp_extract_all(line, F.lit(f"(?s){after}(?=(.{{{size}}}))"), F.lit(1)), lambda x: F.xxhash64(x))


def shingle_set(line: Column, size: int = SHINGLE_CHARS) -> Column:
    """Distinct hashes of all ``size``-character shingles; a shorter line is one shingle."""
    return F.array_distinct(F.when(F.length(line) < size, F.array(F.xxhash64(line))).otherwise(_hashes(line, size=size)))


def meeting_keys(line: Column) -> Column:
    """MinHash keys of a line: similar lines share one, lines that share only a passage hardly ever do.

    The hashes of the line's shingles lie on a ring.  Each key is made of the ``ROWS`` hashes that
    follow one of ``KEYS`` fixed points, so two lines agree in it about as often as in ``ROWS``
    single minima.
    """
    points = [(j << 64) // KEYS - (1 << 63) for j in range(KEYS)]

    def keys(hashes: Column) -> Column:
        def after(r: Column, j: int) -> Column:
            # Before a point stand the smaller hashes and the j points before it.
            return F.slice(r["ring"], (F.array_position(r["marked"], F.lit(points[j])) - j).cast("int"), ROWS)

        marks = F.array(*[F.lit(p) for p in points])
        return let(
            F.sort_array(hashes),
            lambda h: let(
                F.struct(F.concat(h, F.slice(h, 1, ROWS)).alias("ring"), F.sort_array(F.concat(h, marks)).alias("marked")),
                lambda r: F.array(*[F.xxhash64(after(r, j)) for j in range(KEYS)]),
            ),
        )

    return let(
        F.array_distinct(_hashes(line, SAMPLED)),
        lambda h: F.array_distinct(
            F.when(F.size(h) >= MANY * 3 // 2, keys(h))
            .when(F.size(h) >= MANY, F.concat(keys(h), keys(shingle_set(line))))
            .otherwise(keys(shingle_set(line)))
        ),
    )


def maybe_similar(a: Column, b: Column, least: float = SIMILARITY, size: int = SHINGLE_CHARS) -> Column:
    """False only for lines whose Jaccard similarity is below ``least``.

    Sets with that similarity differ in at most ``1 / least - 1`` times the size of the smaller
    one.  Most other lines already exceed this in the few shingles with a ``SAMPLED`` beginning,
    even without that character.
    """

    def sample(line: Column) -> Column:
        return F.regexp_extract_all(line, F.lit(f"(?s){SAMPLED}(?=(.{{{size - 1}}}))"), F.lit(1))

    differ = let(
        F.struct(sample(a).alias("a"), sample(b).alias("b")),
        lambda s: F.size(F.array_except(s["a"], s["b"])) + F.size(F.array_except(s["b"], s["a"])),
    )
    return least * differ <= (1 - least) * F.least(F.length(a), F.length(b)) + 1e-6


def similar(a: Column, b: Column, least: float = SIMILARITY) -> Column:
    """Whether two lines have a Jaccard similarity of at least ``least``."""
    return let(
        F.struct(shingle_set(a).alias("a"), shingle_set(b).alias("b")),
        lambda s: let(
            F.size(F.array_intersect(s["a"], s["b"])), lambda both: both >= least * (F.size(s["a"]) + F.size(s["b"]) - both)
        ),
    )


def _occurrences(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document and number, and ``at``, which orders lines by both."""
    lines = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.posexplode(F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)).alias("no", "line"),
    ).where(F.col("line").rlike(f"[^{SPACE[1:-1]}]"))
    return lines.withColumn("at", (F.col("id").cast("decimal(19,0)") * F.lit(LINE_SPAN) + F.col("no")).cast("decimal(38,0)"))


def _matching(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` with ``wanted`` on ``key``, dropping most other rows before the shuffle.

    The wanted keys are folded into ``SLOTS`` bits, so what is broadcast has a fixed bound.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    word, bit = F.shiftright(slot, 6), (slot % 64).cast("int")
    bits = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits"))
    return rows.join(F.broadcast(bits), word == F.col("_word")).where(F.getbit("_bits", bit) == 1).drop("_word", "_bits").join(wanted, key)


def _texts(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """The lines at the places ``v``, in one pass over the documents."""
    texts = _matching(_occurrences(docs).select(F.col("at").alias("v"), "line"), written(wanted, "line_dedup"), "v")
    return written(texts.dropDuplicates(["v"]), "line_dedup")


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those of the pairs of places ``(a, b)`` whose lines are similar enough."""
    both = pairs.join(texts.select(F.col("v").alias("a"), F.col("line").alias("x")), "a").join(
        texts.select(F.col("v").alias("b"), F.col("line").alias("y")), "b"
    )
    alike = both.where(maybe_similar(F.col("x"), F.col("y"), least)).where(similar(F.col("x"), F.col("y"), least))
    return written(alike.select("a", "b"), "line_dedup")


def _mixed(keys: DataFrame, links: DataFrame) -> DataFrame:
    """``keys`` of the buckets that hold lines of several components, with the ``label`` of each."""
    labels = connected_components(links).withColumnRenamed("vertex", "v")
    tagged = keys.join(labels, "v", "left").withColumn("label", F.coalesce("component", "v")).drop("component")
    tagged = written(tagged, "line_dedup")
    apart = tagged.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y").select("key")
    return written(tagged.join(apart, "key", "left_semi"), "line_dedup")


def _other(rows: DataFrame) -> DataFrame:
    """``rows`` with all columns but ``key`` renamed for a join with themselves."""
    return rows.select("key", *[F.col(c).alias(f"{c}2") for c in rows.columns if c != "key"])


def _rare_meetings(mixed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs of lines of different components that can be similar.

    With the shingles of every line in one order, similar lines share ``RARE`` of their first
    ``1 - least`` and ``RARE`` more.  Rare ones come first, so a passage common to many lines
    brings few together.
    """
    slots = texts.select(F.explode(shingle_set(F.col("line"))).alias("h")).groupBy(F.pmod("h", F.lit(COUNTERS)).alias("id"))
    counts = texts.sparkSession.range(COUNTERS).join(slots.agg(F.count("*").alias("n")), "id", "left")
    counts = counts.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("n", F.lit(0)).alias("n")))).alias("c"))
    often = written(counts.select(F.col("c.n").alias("often")), "line_dedup").scalar()

    def ranked(h: Column) -> Column:
        return F.struct(F.get("often", F.pmod(h, F.lit(COUNTERS)).cast("int")).alias("often"), h.alias("h"))

    size = F.size("hs")
    ordered = texts.withColumn("often", often).select("v", F.sort_array(F.transform(shingle_set(F.col("line")), ranked)).alias("hs"))
    first = ordered.select(
        "v", size.alias("size"), F.posexplode(F.slice("hs", F.lit(1), size - F.ceil(least * size - 1e-6).cast("int") + RARE)).alias("no", "h")
    )
    rows = first.join(mixed.select("v", "label").distinct(), "v").select(F.col("h.h").alias("key"), "v", "label", "size", "no")
    rows = written(rows, "line_dedup")
    rows = written(_matching(rows, rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "key"), "line_dedup")
    # What follows the first shared shingle bounds the number of shared ones.
    shared = F.least(F.col("size") - F.col("no"), F.col("size2") - F.col("no2"))
    enough = shared * (1 + least) >= least * (F.col("size") + F.col("size2")) - 1e-6
    met = rows.join(_other(rows), "key").where(F.col("v") > F.col("v2")).where("label != label2")
    # Similar sets differ little in size.
    met = met.where(F.least("size", "size2") >= least * F.greatest("size", "size2") - 1e-6)
    # Very short lines have fewer shingles than that in all.
    needed = F.least(F.lit(RARE), F.ceil(least * F.greatest("size", "size2") - 1e-6))
    met = met.groupBy(F.col("v").alias("a"), F.col("v2").alias("b")).agg(F.count("*").alias("n"), F.min(needed).alias("needed"), F.max(enough).alias("enough"))
    return written(met.where("n >= needed and enough").select("a", "b"), "line_dedup")


def surviving_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``(k1, k2, kept)``: where the line stays that stands for all lines with these hashes.

    Only lines that occur twice or more, or repeat a similar one, have a row.

    A key shared by very many lines never yields all their pairs.  Each line is
    first compared with the first line of one bucket.  Where that leaves lines of different
    components in a bucket, small buckets are compared pair by pair, and the lines of large ones
    with the first line of each.  Lines of large buckets that are still apart are compared if they
    share enough rare shingles, which similar lines always do.
    """
    names = [f"s{i}" for i in range(BANDS)]
    lines = _occurrences(docs).select(
        "at", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2"), signature(F.col("line")).alias("signature")
    )
    lines = lines.select("at", "k1", "k2", *[F.get("signature", F.lit(i)).alias(s) for i, s in enumerate(names)])
    distinct = lines.groupBy("k1", "k2").agg(F.min("at").alias("v"), F.count("*").alias("n"), *[F.min(s).alias(s) for s in names])
    distinct = written(distinct, "line_dedup")

    values = distinct.select("v", F.explode(F.array_compact(F.array(*names))).alias("key"))
    shared = written(values.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "line_dedup")
    texts = _texts(_matching(values, shared, "key").select("v").distinct(), docs)

    keys = written(texts.select("v", F.explode(meeting_keys(F.col("line"))).alias("key")), "line_dedup")
    buckets = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("v").alias("first")).where("n > 1")
    keys = written(_matching(keys, written(buckets, "line_dedup"), "key"), "line_dedup")

    near = keys.where("v != first")
    once = written(near.groupBy("v").agg(F.min("first").alias("b")).select(F.col("v").alias("a"), "b"), "line_dedup")
    links = _verified(once, texts, least)

    mixed = _mixed(keys, links)
    small = mixed.where(F.col("n") <= SMALL).select("key", "v", "label")
    pairs = small.join(_other(small), "key").where(F.col("v") > F.col("v2")).where("label != label2")
    pairs = pairs.select(F.col("v").alias("a"), F.col("v2").alias("b"))
    large = mixed.where(F.col("n") > SMALL)
    to_heads = large.where("v != first").select(F.col("v").alias("a"), F.col("first").alias("b"))
    pairs = written(pairs.unionByName(to_heads).distinct().join(once, ["a", "b"], "left_anti"), "line_dedup")
    links = links.unionByName(_verified(pairs, texts, least))

    large = _mixed(large.drop("label"), links)
    if not large.isEmpty():
        texts = written(texts.join(large.select("v").distinct(), "v", "left_semi"), "line_dedup")
        links = links.unionByName(_verified(_rare_meetings(large, texts, least), texts, least))
    groups = connected_components(links).withColumnRenamed("vertex", "v")
    kept = distinct.select("k1", "k2", "v", "n").join(groups, "v", "left").where("n > 1 or component is not null")
    return written(kept.select("k1", "k2", F.coalesce("component", "v").alias("kept")), "line_dedup")


def repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Find the lines of every document that repeat an earlier line of the corpus.

    ``docs`` needs integer ``doc_id`` and ``text``; other columns are ignored.  A line repeats
    another if it is in the same component of lines at least ``least`` similar; earlier means
    smaller ``doc_id``, then line number.  Returns one row for each input row: ``doc_id``,
    ``n_removed`` and ``removed``, the numbers of the repeated lines from 0, in order.  Lines
    without a word never repeat; null and empty texts have none.  Rows with the same ``doc_id``
    count as one document delivered again; null counts as the smallest id.
    """
    kept = surviving_lines(docs, least)
    lines = _occurrences(docs).select("id", "no", "at", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("same"))
    repeats = _matching(lines, kept, "k1").where("same = k2 and at != kept")
    removed = repeats.groupBy("id").agg(F.array_sort(F.collect_set("no")).alias("removed"))
    ids = docs.select(F.col("doc_id").cast("long")).withColumn("id", F.coalesce("doc_id", F.lit(-(1 << 63))))
    removed = ids.join(removed, "id", "left").select("doc_id", F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
    return removed.select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed")


def drop_repeated_lines(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with the lines found by :func:`repeated_lines` taken out of ``text``."""
    found = repeated_lines(docs, least).where(F.size("removed") > 0).select(F.col("doc_id").alias("_id"), F.col("removed").alias("_removed"))
    # Written first, so that its size is known and the texts need no shuffle where it is small.
    found = written(found.dropDuplicates(["_id"]), "line_dedup")
    lines = F.split(F.col("text"), "\n", -1)
    kept = let(
        lines,
        lambda ls: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), F.col("_removed")), lambda i: F.get(ls, i)), "\n"
        ),
    )
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept)
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in docs.columns])
