"""SimHash near-duplicates with pigeonring filtering.

Fingerprints are 64 bits on a ring of four segments.  If two differ in at most two bits, a
chain of consecutive segments exists whose cumulative differences never exceed half a bit
per segment: the first segment is equal, the first two and the first three differ in one bit
at most.  Such a chain is found by equality: its first segment and three of the four halves
of the next two agree.  Only pairs that share such a key get the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Keys shared by more fingerprints than this are searched through flipped bits, not pairs.
PAIRED = 32
CHUNK = 1 << 18


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, A-Z lower-cased, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - k + 1], ends[k - 1 :]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), CHUNK):
        pairs = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        h = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in pairs], dtype=">u8")
        ones += np.unpackbits(h.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row; the fingerprint is a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fp = np.array([simhash(t.as_py(), shingle_words) for t in b.column(1)], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fp)], names=["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def ring_keys(fp: Column) -> Column:
    """The 16 chain keys of a fingerprint: four starts, each with one of four halves left out."""

    def byte(i: int) -> Column:
        return F.shiftrightunsigned(fp, 56 - 8 * (i % 8)).bitwiseAND(F.lit(255))

    keys = []
    for start in range(4):
        chain = [byte(2 * start + i) for i in range(6)]
        for left_out in range(2, 6):
            key = F.lit(start * 4 + left_out - 2).cast("long")
            for i, b in enumerate(chain):
                if i != left_out:
                    key = key * 256 + b
            keys.append(key)
    return F.array(*keys)


def near_pairs(fps: DataFrame) -> DataFrame:
    """Links that connect all distinct fingerprints at most two bits apart.

    A key held by up to ``PAIRED`` fingerprints yields its pairs.  Fingerprints under a more
    frequent key are linked through the values one flipped bit away: two of them are within
    two bits exactly if they share such a value, so linking each to the smallest that shares
    it loses no connection and grows with their number, not its square.
    """
    keyed = written(fps.select("fingerprint", F.explode(ring_keys(F.col("fingerprint"))).alias("key")), "simhash")
    counts = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(keyed.join(counts, "key"), "simhash")
    few = shared.where(F.col("n") <= PAIRED)
    pairs = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where("a < b and bit_count(a ^ b) <= 2")
        .select("a", "b")
    )
    many = shared.where(F.col("n") > PAIRED).select("fingerprint").distinct()
    one = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)])
    flipped = many.select("fingerprint", F.explode(F.transform(one, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("value"))
    low = flipped.groupBy("value").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).where("a < z")
    linked = flipped.join(low, "value").where("fingerprint > a").select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(linked)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs integer ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` reachable.  Texts without a word, null included,
    have fingerprint zero and form a group like any other.  A null ``doc_id`` names no group;
    it gets the smallest id of its group's other documents, null if they have none.
    The key layout is made for ``max_bits`` = 2, the only value accepted.
    """
    if max_bits != 2:
        raise ValueError("the chain keys are laid out for a distance of 2 bits")
    fp = written(fingerprints(docs, shingle_words), "simhash")
    groups = written(fp.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    labels = connected_components(near_pairs(groups.select("fingerprint")))
    grouped = groups.join(labels.withColumnRenamed("vertex", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    grouped = written(grouped, "simhash")
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(first, "component").select("fingerprint", "component_id")
    return fp.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
