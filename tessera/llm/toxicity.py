"""Toxicity by two class-conditional Kneser-Ney models.

One model describes the expressions (words) of toxic texts and one those of ordinary texts,
letter by letter.  Where a class has seen too little, both back off to the same shorter
contexts, counted over all documents: a rare expression is judged by the parts it shares with
known ones, and an unknown one favours neither class.  An expression is scored by the
difference of its two log-likelihoods per letter, a document by its most toxic expression.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written

DISCOUNT = 0.75
# At most about this many labelled documents teach the two classes.
LABELLED = 200_000
# The model is folded into this many slots, so its size does not grow with the corpus.
SLOTS = 1 << 22
# Distinct words that a worker remembers; the store is emptied when it is full.
REMEMBERED = 300_000
# Texts that a worker cuts into words at a time.
TEXTS = 500
# Words whose letters are laid out at a time.
CHUNK_WORDS = 30_000
THRESHOLD = 0.7
BIN = 0.01
START, END = 2, "\x03"
LETTER_BITS = 21
CLASSES = ("toxic", "ordinary")


def letter_keys(ws: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of letters of each word, and for each letter the last five as two numbers.

    The end of a word counts as a letter; places before its start hold a mark.  ``lo`` packs
    the letter and the two before it, ``hi`` the two before those.
    """
    sizes = np.array([len(w) + 1 for w in ws], dtype=np.int64)
    code = np.frombuffer((END.join(ws) + END).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    at = np.arange(len(code)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    before = []
    for k in range(1, 5):
        b = np.full(len(code), START, dtype=np.int64)
        b[k:] = np.where(at[k:] >= k, code[:-k], START)
        before.append(b)
    lo = code | before[0] << LETTER_BITS | before[1] << 2 * LETTER_BITS
    return sizes, before[2] | before[3] << LETTER_BITS, lo


def slots(hi: np.ndarray, lo: np.ndarray) -> np.ndarray:
    """The slot of each letter sequence in the folded model."""
    h = (hi.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ lo.astype(np.uint64)
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return (h >> np.uint64(40)).astype(np.int64) % SLOTS


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``TEXTS`` at a time: the words of a text take many times its size."""
    for b in batches:
        for at in range(0, b.num_rows, TEXTS):
            yield b.slice(at, TEXTS)


def count_letters(docs: DataFrame) -> DataFrame:
    """``(hi, lo, toxic, ordinary)`` from ``(text, toxic)``: counts of five-letter sequences.

    Documents without a label add sequences with zero counts, which still support the shared
    backoff.
    """

    def rows(seen: dict[int | None, Counter], ws: list[str]) -> pa.RecordBatch:
        sizes, hi, lo = letter_keys(ws)
        order = np.lexsort((lo, hi))
        first = np.flatnonzero(np.concatenate(([True], (np.diff(hi[order]) != 0) | (np.diff(lo[order]) != 0))))
        counts = []
        for label in (1, 0):
            n = np.array([seen[label][w] for w in ws], dtype=np.int64)
            counts.append(np.add.reduceat(np.repeat(n, sizes)[order], first))
        keys = [hi[order][first], lo[order][first]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in keys + counts], names=["hi", "lo", *CLASSES])

    def flush(seen: dict[int | None, Counter]) -> Iterator[pa.RecordBatch]:
        ws = list(set().union(*seen.values()))
        for at in range(0, len(ws), CHUNK_WORDS):
            yield rows(seen, ws[at : at + CHUNK_WORDS])
        for c in seen.values():
            c.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int | None, Counter] = {1: Counter(), 0: Counter(), None: Counter()}
        for b in few_texts(batches):
            for text, label in zip(b.column(0), b.column(1).to_pylist()):
                seen[label].update((text.as_py() or "").lower().split())
            if sum(map(len, seen.values())) > REMEMBERED:
                yield from flush(seen)
        yield from flush(seen)

    found = docs.select("text", F.when(F.col("toxic").isin(0, 1), F.col("toxic")).cast("int").alias("toxic"))
    found = found.mapInArrow(run, "hi long, lo long, toxic long, ordinary long")
    return found.groupBy("hi", "lo").agg(*[F.sum(c).alias(c) for c in CLASSES])


def class_ratios(grams: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """``(slot, value)``: log-ratio of the two classes, for sequences and for bare contexts.

    A class gives a letter its discounted count; the discounted mass goes to the shared
    distribution over shorter contexts, which counts in how many different places a sequence
    occurs.
    """
    letter = F.lit((1 << LETTER_BITS) - 1)
    context = F.shiftright("lo", LETTER_BITS)
    three = grams.groupBy("lo").agg(F.count("*").alias("n3")).withColumns({"c3": context, "g1": F.col("lo").bitwiseAND(letter)})
    one = three.groupBy("g1").agg(F.count("*").alias("n1"))
    total = one.agg(F.sum("n1")).first()[0] or 1
    around = three.groupBy("c3").agg(F.sum("n3").alias("all3"), F.count("*").alias("kinds3"))
    p = (F.col("n3") - discount + discount * F.col("kinds3") * F.col("n1") / total) / F.col("all3")
    shared = three.join(one, "g1").join(around, "c3").select("lo", p.alias("p"))

    seen = grams.where("toxic + ordinary > 0").withColumn("c", context)
    contexts = seen.groupBy("hi", "c").agg(
        *[F.sum(k).alias(f"all_{k}") for k in CLASSES], *[F.count_if(F.col(k) > 0).alias(f"kinds_{k}") for k in CLASSES]
    )

    def spare(k: str) -> Column:
        return discount * F.col(f"kinds_{k}") / F.greatest(F.col(f"all_{k}"), F.lit(1))

    def likelihood(k: str) -> Column:
        own = F.greatest(F.col(k) - discount, F.lit(0.0)) / F.greatest(F.col(f"all_{k}"), F.lit(1)) + spare(k) * F.col("p")
        return F.when(F.col(f"all_{k}") > 0, own).otherwise(F.col("p"))

    def backoff(k: str) -> Column:
        return F.when(F.col(f"all_{k}") > 0, spare(k)).otherwise(1.0)

    full = seen.join(contexts, ["hi", "c"]).join(shared, "lo").select(
        "hi", "lo", F.lit(0).alias("base"), F.log(likelihood("toxic") / likelihood("ordinary")).alias("value"), (F.col("toxic") + F.col("ordinary")).alias("n")
    )
    rest = contexts.select(
        "hi", F.col("c").alias("lo"), F.lit(SLOTS).alias("base"), F.log(backoff("toxic") / backoff("ordinary")).alias("value"),
        (F.col("all_toxic") + F.col("all_ordinary")).alias("n"),
    )

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hi, lo, base = (b.column(i).to_numpy() for i in range(3))
            yield pa.RecordBatch.from_arrays([pa.array(slots(hi, lo) + base), b.column(3), b.column(4)], names=["slot", "value", "n"])

    folded = full.unionByName(rest).mapInArrow(fold, "slot long, value double, n long")
    return folded.groupBy("slot").agg((F.sum(F.col("value") * F.col("n")) / F.sum("n")).cast("float").alias("value"))


def peak_ratios(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """``(doc_id, peak)``: the greatest log-ratio per letter over the words of each text."""
    model = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = model.value
        known: dict[str, float] = {}

        def learn(ws: list[str]) -> None:
            sizes, hi, lo = letter_keys(ws)
            own = values[slots(hi, lo)]
            ratio = np.where(np.isnan(own), values[slots(hi, lo >> LETTER_BITS) + SLOTS], own)
            sums = np.add.reduceat(np.nan_to_num(ratio).astype(np.float64), np.cumsum(sizes) - sizes)
            known.update(zip(ws, (sums / sizes).tolist()))

        for b in few_texts(batches):
            split = [set((t.as_py() or "").lower().split()) for t in b.column(1)]
            new = set().union(*split).difference(known)
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = set().union(*split)
            fresh = list(new)
            for at in range(0, len(fresh), CHUNK_WORDS):
                learn(fresh[at : at + CHUNK_WORDS])
            peaks = [max(map(known.__getitem__, ws), default=0.0) for ws in split]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(peaks, pa.float64())], names=["doc_id", "peak"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, peak double")


def fit_curve(bins: list[tuple[int, int, int]]) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``(bin, toxic, ordinary)`` counts.

    Both classes weigh the same, and a weak prior keeps the curve finite when they separate.
    """
    if not any(b[1] for b in bins) or not any(b[2] for b in bins):
        return 0.0, -3.0
    x, toxic, ordinary = np.array(bins, dtype=float).T
    x, toxic, ordinary = x * BIN, toxic / toxic.sum(), ordinary / ordinary.sum()
    w = np.zeros(2)
    features = np.stack([x, np.ones_like(x)])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(w @ features, -40, 40)))
        slope = features @ ((toxic + ordinary) * p - toxic) + 1e-3 * w * [1, 0]
        curve = (features * ((toxic + ordinary) * p * (1 - p))) @ features.T + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(curve, slope)
        w -= step * min(1.0, 2 / np.abs(step).max())
    return float(w[0]), float(w[1])


def toxicity_scores(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, threshold: float = THRESHOLD) -> DataFrame:
    """Score every document for toxicity.

    ``docs`` needs integer ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic`` (1 or 0);
    other columns are ignored.  Labels are read only where crc32(doc_id as text) mod 3 is not 1:
    four fifths of the others (about ``labelled`` rows at most) teach the class models, the rest
    fits the curve that turns log-ratios into scores.  Returns one row for each input row: ``doc_id``,
    ``held_out`` (remainder 1), ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on).
    A null or empty text scores like a text of unknown words, and so does every text if either
    class has no label.  A null ``doc_id`` is not held out.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    known = labels.where("toxic in (0, 1)").where(fold != 1).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = written(known.withColumn("teaches", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(5)) > 0), "toxicity")
    share = F.lit(min(1.0, labelled / max(1, known.count())) * 1e6)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # The bound on the labelled rows makes this side small enough to broadcast.
    teach = F.broadcast(known.where("teaches").select("doc_id", "toxic"))
    texts = docs.select("doc_id", "text")
    grams = written(count_letters(texts.join(teach, "doc_id", "left")), "toxicity")
    table = np.full(2 * SLOTS, np.nan, dtype=np.float32)
    model = class_ratios(grams).toPandas()
    table[model["slot"].to_numpy(np.int64)] = model["value"]

    peaks = written(peak_ratios(texts, table), "toxicity")
    bins = (
        peaks.join(F.broadcast(known.where("not teaches")), "doc_id")
        .groupBy(F.round(F.col("peak") / BIN).cast("int").alias("bin"))
        .agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0))
    )
    slope, offset = fit_curve([tuple(r) for r in bins.collect()])
    score = 1 / (1 + F.exp(-(F.col("peak") * slope + offset)))
    scored = peaks.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
