"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin alike share the nodes of their common turns.  Subtree totals are found
by time-forward processing: nodes are sorted from the deepest level up, and each node sends its
totals to its parent through a priority queue, from which the parent takes them when its turn
comes.  A shard is a part of the trie in which all nodes have about as many conversations, so a
queue never holds more than ``WIDTH`` messages.  What the roots of the shards hold then goes to the
shards above them.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import written
from tessera.llm.conversations import order_keys, turn_rows

# A shard's root has less than WIDTH times the conversations of any node in the shard.
WIDTH = 1_000
BUSY = 200
IDS_PER_BLOCK = 1_000
NO_IDS = hashlib.sha256().hexdigest()


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and node on its way from the root: ``conv_id, depth, a, b, size, is_end``.

    ``a`` and ``b`` name the node: two digests of all turns down to it.
    """
    rows = turn_rows(turns)
    ids = rows if conversations is None else conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).unionByName(rows.select("conv_id"))
    hashed = rows.select("conv_id", F.lit(1).alias("below"), *order_keys(), F.xxhash64("role", "text").alias("x"), F.length("text").cast("long").alias("size"))
    roots = ids.select("conv_id").distinct().withColumn("below", F.lit(0))
    in_order = Window.partitionBy("conv_id").orderBy("below", F.col("turn").asc_nulls_first(), "role", "beginning", "digest")
    numbered = hashed.unionByName(roots, allowMissingColumns=True).withColumn("depth", F.row_number().over(in_order) - 1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.select(
        "conv_id", "depth", F.bit_xor(F.xxhash64("depth", "x", "digest")).over(so_far).alias("a"), F.bit_xor(F.xxhash64("digest", "depth", "x")).over(so_far).alias("b"),
        F.coalesce("size", F.lit(0)).alias("size"), F.lead("depth").over(in_order).isNull().alias("is_end"),
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversation ids that end at each node, in ascending order.

    Ids are joined in blocks before the shuffle; a node's blocks then pass one by one.
    """
    blocks = ends.groupBy("owner", "depth", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, made = None, None
        for b in batches:
            out = []
            for owner, depth, ids in zip(*(b.column(c).to_pylist() for c in ("owner", "depth", "ids")), strict=True):
                if node == (owner, depth):
                    made.update(b",")
                else:
                    if node:
                        out.append((*node, made.hexdigest()))
                    node, made = (owner, depth), hashlib.sha256()
                made.update(ids.encode())
            yield _batch(out, ENDS)
        if node:
            yield _batch([(*node, made.hexdigest())], ENDS)

    sorted_blocks = blocks.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "block")
    return sorted_blocks.mapInArrow(digest, "conv_id long, depth int, ends_sha256 string")


ENDS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("ends_sha256", pa.string())])
TOTALS = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of every node.  Rows come shard by shard, the deepest first, children before their parents."""
    queue: list[tuple[int, int, int, int]] = []  # to whom (level from below, conversation), leaves, saved
    columns = ["conv_id", "depth", "parent_conv_id", "top_conv_id", "top_depth", "own", "n_children", "n_leaves", "saved"]
    for b in batches:
        out = []
        for conv, depth, parent, top_conv, top_depth, own, children, leaves, saved in zip(*(b.column(c).to_pylist() for c in columns), strict=True):
            saved += own
            while queue and queue[0][:2] == (-depth, conv):
                _, _, more_leaves, more_saved = heapq.heappop(queue)
                children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
            leaves = leaves or 1
            if (conv, depth) != (top_conv, top_depth):
                heapq.heappush(queue, (1 - depth, parent, leaves, saved))
            out.append((conv, depth, children, leaves, saved))
        yield _batch(out, TOTALS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of all conversations, and what each subtree holds.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored, as are rows
    without ``conv_id``.  A null role or text is empty.  Turns are ordered by ``turn``, null first, equal
    ones by role and text; repeated rows are turns of their own.  ``conversations`` may name, as ``conv_id``,
    conversations without turns.

    A node stands for a distinct sequence of first turns; the root has none.  Returns for each node:
    ``conv_id``, the smallest conversation that begins so, ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (characters that need not be
    stored again, as all conversations of the subtree's nodes share them), and ``ends_sha256``, a digest of the ids
    of the conversations that end there.  Without conversations there is no node.
    """
    paths = written(_paths(turns, conversations), "trie-paths")
    key = ["depth", "a", "b"]
    nodes = written(paths.groupBy(key).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs")), "trie-keys")
    everyone = nodes.agg(F.max("n_convs")).first()[0] or 0
    # Nodes with a large share of all conversations: less than BUSY on each level, so small enough to broadcast.
    busy = F.broadcast(nodes.where(F.col("n_convs") > everyone / BUSY))
    with_node = paths.join(busy, key).unionByName(paths.join(busy, key, "left_anti").join(nodes, key))
    down = Window.partitionBy("conv_id").orderBy("depth")
    on_way = with_node.withColumn("rank", F.floor(F.log("n_convs") / math.log(WIDTH)).cast("int"))
    is_top = F.coalesce(F.lag("rank").over(down) != F.col("rank"), F.lit(True))
    on_way = on_way.withColumns({"parent_conv_id": F.lag("owner").over(down), "top": F.when(is_top, F.struct("owner", "depth"))})
    on_way = written(on_way.withColumn("top", F.last("top", ignorenulls=True).over(down)).select(
        "conv_id", "owner", "depth", "parent_conv_id", "n_convs", "rank", F.col("top.owner").alias("top_conv_id"), F.col("top.depth").alias("top_depth"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("own"), "is_end",
    ), "trie-nodes")
    nodes = on_way.where("conv_id = owner")
    totals: DataFrame | None = None
    none = F.lit(0).cast("long")
    for rank in range((nodes.agg(F.max("rank")).first()[0] or 0) + 1):
        shard = nodes.where(F.col("rank") == rank)
        if totals is None:
            shard = shard.withColumns({"n_children": none, "n_leaves": none, "saved": none})
        else:
            tops = nodes.where((F.col("rank") < rank) & (F.col("conv_id") == F.col("top_conv_id")) & (F.col("depth") == F.col("top_depth")))
            sent = tops.join(totals, ["conv_id", "depth"]).groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
                F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")
            )
            shard = shard.join(sent, ["conv_id", "depth"], "left").fillna(0, ["n_children", "n_leaves", "saved"])
        ordered = shard.repartition("top_conv_id", "top_depth").sortWithinPartitions("top_conv_id", "top_depth", F.desc("depth"), "conv_id")
        found = written(ordered.mapInArrow(_forward, "conv_id long, depth int, n_children long, n_leaves long, saved long"), "trie-totals")
        totals = found if totals is None else totals.unionByName(found)
    ends = _end_digests(on_way.where("is_end").select("owner", "depth", "conv_id"))
    return nodes.join(totals, ["conv_id", "depth"]).join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
    )
