"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: each symbol gets a small label from
the lowest bit in which it differs from the symbol before it, and a phrase begins where the
labels have a local minimum.  Phrases are named by their content and parsed again, so names
form a hierarchy.  A cut depends on a few neighbours only; equal passages therefore hold the
same names inside, wherever they stand.  The fingerprint samples the names of the upper levels
by MinHash, so the share of equal places estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = 64
LEVELS = 3
# Names of levels from this one on enter the fingerprint; those below are too common.
FIRST_LEVEL = 2
CHUNK = 1 << 20
ROWS_PER_BUCKET = 1_000
MULTIPLIERS = np.random.default_rng(7).integers(1, 1 << 62, PLACES, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def _toss(labels: np.ndarray, first: np.ndarray) -> np.ndarray:
    """New labels: position and value of the lowest bit that differs from the left neighbour."""
    left = np.empty_like(labels)
    left[1:] = labels[:-1]
    left[first] = ~labels[first]
    differ = labels ^ left
    lowest = differ & (~differ + np.uint64(1))
    place = (np.frexp(lowest.astype(np.float64))[1] - 1).astype(np.uint64)
    return place * np.uint64(2) + (labels >> place & np.uint64(1))


def parse_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of one level; ``first`` holds where each text begins."""
    starts = np.zeros(len(symbols), dtype=bool)
    starts[first] = True
    # A run of one symbol becomes one symbol, so that neighbours differ.
    new = starts.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    if not new.all():
        at = np.flatnonzero(new)
        size = np.diff(np.append(at, len(symbols))).astype(np.uint64)
        symbols = np.where(size > 1, _mix(symbols[at] ^ size << np.uint64(40)), symbols[at])
        starts = starts[at]
        first = np.flatnonzero(starts)
    labels = symbols
    for _ in range(3):
        labels = _toss(labels, first)
    labels = labels.astype(np.int8)
    begin = starts.copy()
    begin[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~starts[2:]
    at = np.flatnonzero(begin)
    place = np.arange(len(symbols)) - np.repeat(at, np.diff(np.append(at, len(symbols))))
    names = _mix(np.add.reduceat(_mix(symbols + (place.astype(np.uint64) + np.uint64(1) << np.uint64(44))), at))
    return names, np.searchsorted(at, first)


def fingerprint(texts: list[str]) -> np.ndarray:
    """One row of ``PLACES`` 16-bit values for each text; equal texts have equal rows."""
    out = np.full((len(texts), PLACES), 0xFFFF, dtype=np.uint16)
    filled = np.array([i for i, t in enumerate(texts) if t], dtype=np.int64)
    if not len(filled):
        return out
    symbols = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(texts[i]) for i in filled])
    first = np.cumsum(sizes) - sizes
    low = np.full((PLACES, len(filled)), np.iinfo(np.uint64).max, dtype=np.uint64)
    for level in range(1, LEVELS + 1):
        symbols, first = parse_level(symbols, first)
        if level >= FIRST_LEVEL:
            for k, m in enumerate(MULTIPLIERS):
                np.minimum(low[k], np.minimum.reduceat(symbols * m, first), out=low[k])
    out[filled] = (_mix(low) & np.uint64(0xFFFF)).T.astype(np.uint16)
    return out


def fingerprints_of(texts: list[str]) -> np.ndarray:
    """:func:`fingerprint` in chunks of bounded size."""
    parts, chunk, size = [], [], 0
    for t in texts:
        if chunk and size + len(t) > CHUNK:
            parts.append(fingerprint(chunk))
            chunk, size = [], 0
        chunk.append(t)
        size += len(t)
    return np.concatenate([*parts, fingerprint(chunk)])


def with_edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by the beginning of the following one."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _in_order(docs: DataFrame) -> DataFrame:
    """Rows sorted by id in buckets, each bucket followed by the row that comes next.

    Bucket edges are ids of the table, so the first row of the next bucket is known by its id
    and is sent to both.  The first row of all also follows the last bucket.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("k", F.coalesce("doc_id", F.lit(-(1 << 63))))
    low, n = keyed.agg(F.min("k"), F.count("*")).first()
    share = max(1, min(10_000, n // ROWS_PER_BUCKET))
    cuts = keyed.agg(F.percentile_approx("k", [i / share for i in range(1, share + 1)], 100 * share)).first()[0] or []
    edges = np.array(sorted({low, *cuts[:-1]} - {None}), dtype=np.int64)

    @F.pandas_udf("int")
    def bucket(k: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, k.to_numpy(np.int64), side="right") - 1)

    @F.pandas_udf("boolean")
    def is_edge(k: pd.Series) -> pd.Series:
        return pd.Series(np.isin(k.to_numpy(np.int64), edges))

    own = F.struct(F.col("b").alias("bucket"), F.lit(0).alias("follows"))
    before = F.struct(F.when(F.col("b") > 0, F.col("b") - 1).otherwise(len(edges) - 1).alias("bucket"), F.lit(1).alias("follows"))
    dealt = keyed.withColumns({"b": bucket("k"), "edge": is_edge("k")})
    dealt = dealt.withColumn("to", F.explode(F.when(F.col("edge"), F.array(own, before)).otherwise(F.array(own))))
    dealt = dealt.select("doc_id", "text", "k", "to.*")
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "follows", "k", "text")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare it with both neighbours.

    ``docs`` needs integer ``doc_id`` and ``text``; other columns are ignored.  The next document
    has the next greater ``doc_id``; after the last comes the first.  Rows with equal ids are
    ordered by text; null ids come first.  Returns one row for each input row: ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the likenesses
    ``near_edited`` and ``near_next``, from 0 to 1.  A null text counts as empty; two empty
    texts have likeness 1.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        """``rows`` are ``(doc_id, text, bucket, follows)``; the last one only serves as a neighbour."""
        own = fingerprints_of([r[1] for r in rows])
        pairs = [i for i, r in enumerate(rows[:-1]) if not r[3]]
        edited = [with_edited(rows[i][1], rows[i + 1][1]) for i in pairs]
        other = fingerprints_of(edited)
        columns = [
            pa.array([rows[i][0] for i in pairs], pa.int64()),
            pa.array([len(rows[i][1]) for i in pairs], pa.int64()),
            pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
            pa.array([own[i].tobytes().hex() for i in pairs], pa.string()),
            pa.array([x.tobytes().hex() for x in other[: len(pairs)]], pa.string()),
            pa.array([float((own[i] == x).mean()) for i, x in zip(pairs, other)], pa.float64()),
            pa.array([float((own[i] == own[i + 1]).mean()) for i in pairs], pa.float64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0
        for b in batches:
            for row in zip(*[c.to_pylist() for c in b.columns]):
                waiting.append(row)
                size += len(row[1])
                if size > 4 * CHUNK and len(waiting) > 1:
                    yield compared(waiting)
                    waiting, size = [row], len(row[1])
        if len(waiting) > 1:
            yield compared(waiting)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_order(docs).select("doc_id", "text", "bucket", "follows").mapInArrow(run, schema)
