"""Removal of long repeated byte strings through a logarithmic family of suffix indexes.

A string of ``length`` bytes is removed wherever it occurs if it starts in two places or more.

Suffixes are indexed at anchors only: in every stretch of ``SPREAD`` positions the one whose
next 16 bytes hash lowest.  Equal strings have equal anchors, so a repeated string shows as a
repeated suffix.  Only equality over a fixed length matters, so suffixes are ordered by the
fingerprint of that many bytes.  :class:`SuffixIndex` keeps them in levels: a new batch is
matched against every level, and levels of equal rank merge, so each entry is rewritten a
logarithmic number of times.

Each anchor stands for a run of string starts.  A run whose whole stretch of bytes repeats is
settled at once.  Other runs with a repeated suffix lie at the edge of a repeated passage; they
are cut into blocks and then into single starts, the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written

LENGTH = 400
SPREAD = 200
GRAM = 16
BLOCK = 16
BATCHES = 2
CHUNK = 1 << 21
PLACE_BITS = 28
STEP = 0x9E3779B97F4A7C15
RUN = "id long, lo int, hi int, at int, core long, outer long"


class Hasher:
    """Fingerprints of any stretch of a byte buffer in constant time each."""

    powers = np.ones(1, dtype=np.uint64)
    inverses = np.ones(1, dtype=np.uint64)
    values = np.random.default_rng(5).integers(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64)

    def __init__(self, data: np.ndarray):
        if len(Hasher.powers) <= len(data):
            n = max(len(data) + 1, CHUNK + (1 << 16))
            for name, step in (("powers", STEP), ("inverses", pow(STEP, -1, 1 << 64))):
                table = np.full(n, step, dtype=np.uint64)
                table[0] = 1
                setattr(Hasher, name, np.multiply.accumulate(table))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(Hasher.values[data] * Hasher.powers[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * Hasher.inverses[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def _sliding_low(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    n = len(values) - width + 1
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchor_runs(texts: list[bytes], length: int = LENGTH, spread: int = SPREAD) -> tuple[np.ndarray, ...]:
    """Runs of string starts with a common anchor.

    Returns for each run the index of its text, its first and last start, its anchor, and the
    fingerprints of the suffix at the anchor (``core``) and of the whole stretch (``outer``).
    """
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    h = Hasher(data)
    place = np.arange(len(data) - GRAM + 1)
    place_mask = np.uint64((1 << PLACE_BITS) - 1)
    ranked = h(place, place + GRAM) & ~place_mask | place.astype(np.uint64)
    anchor = (_sliding_low(ranked, spread) & place_mask).astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    begin = offsets[sizes >= length]
    starts_in = np.zeros(len(data) + 1, dtype=np.int8)
    starts_in[begin] += 1
    starts_in[begin + sizes[sizes >= length] - length + 1] -= 1
    valid = np.cumsum(starts_in[: len(anchor)], dtype=np.int8) > 0
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (anchor[1:] != anchor[:-1])
    new[begin] = True
    lo = np.flatnonzero(new)
    last = valid.copy()
    last[:-1] &= ~valid[1:] | new[1:]
    hi = np.flatnonzero(last)
    at = anchor[lo]
    doc = np.searchsorted(offsets, lo, side="right") - 1
    core, outer = h(at, at + length - spread + 1), h(lo, hi + length)
    return doc, lo - offsets[doc], hi - offsets[doc], at - offsets[doc], core.view(np.int64), outer.view(np.int64)


def _runs(docs: DataFrame, length: int, spread: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
            doc, *rest = anchor_runs(texts, length, spread)
            columns = [np.array(ids, dtype=np.int64)[doc], *[x.astype(np.int32) for x in rest[:3]], *rest[3:]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "lo", "hi", "at", "core", "outer"])

        for b in batches:
            ids, texts, size = [], [], 0
            for i, t in zip(b.column(0).to_pylist(), b.column(1)):
                data = (t.as_py() or "").encode()
                if texts and size + len(data) > CHUNK:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(i)
                texts.append(data)
                size += len(data)
            if texts:
                yield rows(ids, texts)

    return docs.mapInArrow(run, RUN)


class SuffixIndex:
    """Levels of suffix fingerprints; level r holds the suffixes of 2**r batches."""

    def __init__(self) -> None:
        self.levels: dict[int, DataFrame] = {}
        self.matches: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """Index a batch of suffixes ``(core)`` and keep those that occur twice or more."""
        batch = written(suffixes.groupBy("core").agg(F.count("*").alias("n")), "suffixes")
        self.matches.append(batch.where("n > 1").select("core"))
        batch = batch.select("core")
        for level in self.levels.values():
            self.matches.append(level.join(batch, "core", "left_semi"))
        rank = 0
        while rank in self.levels:
            batch = written(batch.unionByName(self.levels.pop(rank)).distinct(), "suffixes")
            rank += 1
        self.levels[rank] = batch

    def repeated(self) -> DataFrame:
        """Suffixes that occur twice or more in all batches together."""
        return written(reduce(DataFrame.unionByName, self.matches).distinct(), "suffixes")


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into settled ones and those to be cut further.

    A run is settled if its stretch of bytes occurs twice or more.  If a run shares its core
    but not its stretch, one run of every different stretch with that core is cut further.
    """
    kinds = written(
        runs.groupBy("core", "outer").agg(F.count("*").alias("n"), F.min(F.struct("id", "lo", "hi", "at")).alias("one")), "suffixes"
    )
    done = runs.join(kinds.where("n > 1").select("core", "outer"), ["core", "outer"], "left_semi").select("id", "lo", "hi")
    mixed = kinds.groupBy("core").agg(F.min("n").alias("least"), F.count("*").alias("k")).where("least = 1 and k > 1")
    return done, kinds.join(mixed, "core", "left_semi").select("one.*")


def _cut(parts: DataFrame, pieces: Callable[[Hasher, int, int, int], tuple[np.ndarray, ...]]) -> DataFrame:
    """Cut runs ``(id, lo, hi, at, data)``; ``data`` holds the bytes from ``base`` on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for i, lo, hi, at, base, data in zip(*[c.to_pylist() for c in b.columns]):
                shift = np.array([lo, hi, at]) - base
                found = pieces(Hasher(np.frombuffer(data, dtype=np.uint8)), *shift.tolist())
                out.append((np.full(len(found[0]), i), *[x + base for x in found[:3]], *[x.view(np.int64) for x in found[3:]]))
            if out:
                cols = [np.concatenate(c) for c in zip(*out)]
                arrays = [pa.array(c, pa.int64() if k in (0, 4, 5) else pa.int32()) for k, c in enumerate(cols)]
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "lo", "hi", "at", "core", "outer"])

    return parts.select("id", "lo", "hi", "at", "base", "data").mapInArrow(run, RUN)


def _with_bytes(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Attach to each run the bytes of all strings that start in it."""
    wanted = runs.groupBy("id").agg(F.collect_list(F.struct("lo", "hi", "at")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "lo", "hi", "at", "base", "data"]
        for b in batches:
            for i, text, rs in zip(b.column(0).to_pylist(), b.column(1), b.column(2).to_pylist()):
                data = (text.as_py() or "").encode()
                rows = [(i, r["lo"], r["hi"], r["at"], r["lo"], data[r["lo"] : r["hi"] + length]) for r in rs]
                types = [pa.int64(), *[pa.int32()] * 4, pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.join(wanted, "id").select("id", "text", "runs").mapInArrow(run, "id long, lo int, hi int, at int, base int, data binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH, spread: int = SPREAD, batches: int = BATCHES) -> DataFrame:
    """``(id, lo, hi)``: strings that start from ``lo`` to ``hi`` also start elsewhere.

    ``docs`` has ``id`` and ``text``.
    """
    runs = written(_runs(docs, length, spread), "suffixes")
    index = SuffixIndex()
    for k in range(batches):
        index.add(runs.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k).select("core"))
    shared = written(runs.join(index.repeated(), "core", "left_semi"), "suffixes")
    done, open_ = _settle(shared)
    parts = written(_with_bytes(docs, open_, length), "suffixes")

    def blocks(h: Hasher, lo: int, hi: int, at: int) -> tuple[np.ndarray, ...]:
        # Blocks are counted from the anchor, so that equal strings fall into equal blocks.
        k = np.arange((at - hi) // BLOCK, (at - lo) // BLOCK + 1)
        top = at - k * BLOCK
        first, last = np.maximum(top - BLOCK + 1, lo), np.minimum(top, hi)
        return first, last, top, h(top, top - BLOCK + 1 + length), h(first, last + length)

    def singles(h: Hasher, lo: int, hi: int, at: int) -> tuple[np.ndarray, ...]:
        s = np.arange(lo, hi + 1)
        own = h(s, s + length)
        return s, s, s, own, own

    cut = written(_cut(parts, blocks), "suffixes")
    done2, open2 = _settle(cut)
    data = parts.select("id", F.col("at").alias("anchor"), "base", "data", F.col("lo").alias("l"), F.col("hi").alias("h"))
    narrow = open2.join(data, "id").where("lo >= l and hi <= h").select("id", "lo", "hi", "at", "base", "data")
    done3, _ = _settle(written(_cut(narrow, singles), "suffixes"))
    return done.unionByName(done2.select("id", "lo", "hi")).unionByName(done3.select("id", "lo", "hi"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, spread: int = SPREAD, batches: int = BATCHES) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts elsewhere.

    ``docs`` needs integer ``doc_id`` and ``text``; other columns are ignored.  Strings are judged
    on the input, and strings that start in the same document count.  Returns one row for each
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and
    ``kept``, the remaining bytes.  A null text counts as empty.  A repeated row repeats its
    text; rows that share a ``doc_id`` must share the text.  Null counts as the smallest id.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), "text")
    found = repeated_spans(keyed.select("id", "text"), length, spread, batches)
    spans = found.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("lo", "hi"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for b in batches:
            sizes, removed, counts, kept = [], [], [], []
            for text, found in zip(b.column(1), b.column(2)):
                data = (text.as_py() or "").encode()
                out, end, gone, n = [], 0, 0, 0
                for s in found.as_py() or ():
                    stop = s["hi"] + length
                    if s["lo"] > end or not n:
                        out.append(data[end : s["lo"]])
                        n += 1
                        end = s["lo"]
                    gone += max(0, stop - end)
                    end = max(end, stop)
                out.append(data[end:])
                for column, value in zip((sizes, removed, counts, kept), (len(data), gone, n, b"".join(out))):
                    column.append(value)
            numbers = [pa.array(c, pa.int64()) for c in (sizes, removed, counts)]
            yield pa.RecordBatch.from_arrays([b.column(0), *numbers, pa.array(kept, pa.binary())], names=names)

    joined = keyed.join(spans, "id", "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
