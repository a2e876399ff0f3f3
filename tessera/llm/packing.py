"""Packing tokenised documents into training sequences of a fixed length.

Every task fits the documents of its partition into sequences by best fit, the longest first.
Sequences that are nearly full are done.  The others become items themselves: the shards they
come from are merged in a tree, and best fit runs again on what they hold together, until one
shard is left.  A task holds a bounded number of items, however large the input.
"""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# A sequence with at most this share of free room is done.
FREE_SHARE = 1 / 256
# Items that a task fits at a time, and shards that meet in one of the next level.
ITEMS = 200_000
FAN_IN = 16
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODERS: dict = {}


def _encoder(name: str):
    """The byte-level BPE encoder of a rank file that Spark has shipped."""
    if name not in ENCODERS:
        import tiktoken

        with open(SparkFiles.get(name), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        ENCODERS[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ENCODERS[name]


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every item: the longest first, each where it leaves the least room."""
    sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = made = 0  # bit r of rooms: some sequence has r tokens of free room
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        enough = rooms >> size
        if enough:
            room = size + (enough & -enough).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, made = capacity, made, made + 1
        sequence[i], offset[i] = at, capacity - room
        if room > size:
            with_room[room - size].append(at)
            rooms |= 1 << room - size
    return sequence, offset


def _packed(items: list[tuple[np.ndarray, np.ndarray, pa.Table]], capacity: int) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Fit items together.  An item is its size, its number of pieces, and their rows, ``offset`` among them."""
    sizes, counts = (np.concatenate([x[k] for x in items]) for k in (0, 1))
    pieces = pa.concat_tables([x[2] for x in items])
    sequence, offset = best_fit(sizes, capacity)
    of_piece = np.repeat(np.arange(len(sizes)), counts)
    starts = pieces["offset"].to_numpy() + offset[of_piece]
    order = np.lexsort((starts, sequence[of_piece]))
    pieces = pieces.set_column(pieces.column_names.index("offset"), "offset", pa.array(starts)).take(pa.array(order))
    return np.bincount(sequence, sizes).astype(np.int64), np.bincount(sequence, counts).astype(np.int64), pieces


def _chosen(sizes: np.ndarray, counts: np.ndarray, pieces: pa.Table, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    return sizes[which], counts[which], pieces.filter(pa.array(np.repeat(which, counts)))


def _rows(shard: int, sizes: np.ndarray, counts: np.ndarray, pieces: pa.Table) -> Iterator[pa.RecordBatch]:
    """Sequences as rows: shard, size and the list of pieces."""
    ends = np.concatenate([[0], np.cumsum(counts)])
    for a in range(0, len(sizes), 10_000):
        b = min(a + 10_000, len(sizes))
        part = pieces.slice(ends[a], ends[b] - ends[a]).combine_chunks()
        structs = pa.StructArray.from_arrays([c.combine_chunks() for c in part.columns], names=part.column_names)
        lists = pa.ListArray.from_arrays(pa.array(ends[a : b + 1] - ends[a], pa.int32()), structs)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(b - a, shard), pa.int32()), pa.array(sizes[a:b]), lists], names=["shard", "size", "pieces"])


def _fitted(shard: int, found: Iterator[tuple[np.ndarray, np.ndarray, pa.Table]], capacity: int) -> Iterator[pa.RecordBatch]:
    """Fit items as they come, ``ITEMS`` at a time; sequences with room stay among the items."""
    waiting, held = [], 0
    for item in found:
        waiting.append(item)
        held += len(item[0])
        if held >= ITEMS:
            made = _packed(waiting, capacity)
            closed = made[0] >= capacity * (1 - FREE_SHARE)
            if not closed.any() and len(closed) > ITEMS // 2:
                closed[:] = True  # no two of them fit together
            yield from _rows(shard, *_chosen(*made, closed))
            waiting = [_chosen(*made, ~closed)]
            held = len(waiting[0][0])
    if held:
        yield from _rows(shard, *_packed(waiting, capacity))


def _cut(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pieces of documents: document, number, start and length.  Only a first piece can be shorter than the rest."""
    counts = -(-lengths // capacity)
    doc = np.repeat(np.arange(len(lengths)), counts)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = lengths - (counts - 1) * capacity
    start = np.where(number == 0, 0, first[doc] + (number - 1) * capacity)
    return doc, number, start, np.where(number == 0, first[doc], capacity)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens, in as few sequences as best fit finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A document is its token ids and
    a closing id 0, so a null or empty text has one token; names of special tokens in a text are
    ordinary text.  Longer documents than a sequence are cut, so that only their first piece can be
    shorter than one.  Rows with the same or no ``doc_id`` are documents of their own.

    ``ranks_path`` is a file of byte-level BPE ranks, by default ``byte_bpe_50k.tiktoken`` in the folder
    named by the environment variable TOKENIZER_DIR.  Returns one row for each piece: ``doc_id``, ``piece``
    (from 0), ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of the ids as little-endian
    32-bit numbers), ``sequence_id``, ``offset`` (its place in the sequence), and ``token_ids`` if ``with_ids``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    name = os.path.basename(path)
    docs.sparkSession.sparkContext.addFile(path)

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table]]:
        encode = _encoder(name).encode_ordinary
        for rows in batches:
            for a in range(0, len(rows), 1_000):
                b = rows.slice(a, 1_000)
                ids = [np.array([*encode(t.as_py() or ""), END_OF_DOCUMENT], "<u4") for t in b.column(1)]
                doc, number, start, length = _cut(np.array([len(x) for x in ids]), capacity)
                spans = [ids[d][s : s + n] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
                made = {
                    "doc_id": b.column(0).take(pa.array(doc)), "piece": pa.array(number, pa.int32()), "start": pa.array(start), "length": pa.array(length),
                    "ids_crc32": pa.array([zlib.crc32(s) for s in spans], pa.int64()), "offset": pa.array(np.zeros(len(doc), np.int64)),
                }
                if with_ids:
                    made["token_ids"] = pa.array([s.astype(np.int32) for s in spans], pa.list_(pa.int32()))
                yield length, np.ones(len(doc), np.int64), pa.table(made)

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        yield from _fitted(TaskContext.get().partitionId(), tokenised(batches), capacity)

    def next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        items = ((b.column(1).to_numpy(), b.column(2).value_lengths().to_numpy().astype(np.int64), pa.table(b.column(2).flatten().flatten(), names=fields)) for b in batches)
        yield from _fitted(TaskContext.get().partitionId(), items, capacity)

    fields = ["doc_id", "piece", "start", "length", "ids_crc32", "offset", *["token_ids"] * with_ids]
    types = dict(zip(fields, ["long", "int", "long", "long", "long", "long", "array<int>"], strict=False))
    schema = f"shard int, size long, pieces array<struct<{', '.join(f'{k}: {t}' for k, t in types.items())}>>"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    level = written(docs.mapInArrow(first_level, schema), "packing")
    done, room = [], F.col("size") < capacity * (1 - FREE_SHARE)
    shards = math.inf
    while True:
        done.append(level.where(~room))
        rest = level.where(room)
        n, last = rest.agg(F.count("*"), F.max("shard")).first()
        fewer = max(math.ceil(((last or 0) + 1) / FAN_IN), math.ceil(n / ITEMS))
        if shards == 1 or n == 0 or fewer >= shards:
            break
        shards = fewer
        together = rest.repartition(shards, F.floor(F.col("shard") / FAN_IN)) if shards > 1 else rest.coalesce(1)
        level = written(together.mapInArrow(next_level, schema), "packing")
    done.append(rest)
    sequences = done[0]
    for d in done[1:]:
        sequences = sequences.unionByName(d)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    placed = numbered.select("sequence_id", F.explode("pieces").alias("p"))
    return placed.select(*[f"p.{f}" for f in fields[:5]], "sequence_id", *[f"p.{f}" for f in fields[5:]])
