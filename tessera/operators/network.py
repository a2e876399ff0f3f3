"""Measures of a vertex's place in the graph: rank, reach, triangles and distance to landmarks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import degrees, neighbor_pairs
from tessera.operators.iterate import ConvergenceError, Rounds

# Registers of the distinct-count sketches: 2**14 give a standard error of 0.8%.
SKETCH_BITS = 14


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, hops: int = 8, max_rounds: int = 1_000) -> DataFrame:
    """``(id, rank)``: PageRank of every vertex, each within ``tolerance`` of its exact value, adding up to 1.

    Every edge row counts, repeats and self-loops included.  The rank of vertices without out-edges goes to
    all vertices alike, as does the undamped share, so both only scale the result.  It is therefore enough to
    send one unit from each vertex along the edges, add up what arrives over any number of steps,
    and divide by the sum.

    What has arrived so far is a lower bound.  With ``gain``, what arrived in the last ``hops`` steps, and
    ``first`` and ``sent``, what was on its way before and after them, ``(1 + slack) * total + reserve * gain`` is an upper
    bound as soon as ``slack + reserve * first >= (1 + slack + reserve) * sent`` holds for every vertex, since sending the
    left side on then never yields more than itself.  The loop ends when the two bounds are close everywhere.
    """
    rounds = Rounds(vertices.sparkSession, "pagerank")
    out = edges.groupBy("src").agg(F.count("*").alias("out"))
    shares = edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(out, "src")
    shares = rounds.save(shares.select("src", "dst", (F.lit(damping) * F.col("n") / F.col("out")).alias("share")))
    state = rounds.save(vertices.select("id", F.lit(0.0).alias("total"), F.lit(1.0).alias("sent")))
    left = damping**hops
    reserve, slack = 1.5 * left / (1 - left), tolerance / 4
    for _ in range(max_rounds):
        sent = state.where("sent > 0").select("id", "sent")
        steps = [sent.withColumn("step", F.lit(0))]
        for k in range(hops):
            sent = sent.join(shares, sent["id"] == shares["src"]).groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("sent") * F.col("share")).alias("sent"))
            steps.append(sent.withColumn("step", F.lit(k + 1)))
        before = state.select("id", F.col("total").alias("sent"), F.lit(-1).alias("step"))
        part = lambda test: F.sum(F.when(test, F.col("sent")).otherwise(0.0))
        state = rounds.save(
            reduce(DataFrame.unionByName, [before, *steps]).groupBy("id").agg(
                part(F.col("step") < hops).alias("total"), part(F.col("step").between(0, hops - 1)).alias("gain"),
                part(F.col("step") == 0).alias("first"), part(F.col("step") == hops).alias("sent"),
            )
        )
        bounded = F.lit(slack) + reserve * F.col("first") >= (1 + slack + reserve) * F.col("sent")
        close = reserve * F.col("gain") <= tolerance / 2 * F.col("total")
        if state.where(~(bounded & close)).isEmpty():
            middle = state.select("id", ((1 + slack / 2) * F.col("total") + reserve / 2 * F.col("gain")).alias("rank"))
            return middle.select("id", (F.col("rank") / middle.select(F.sum("rank")).scalar()).alias("rank"))
    raise ConvergenceError(f"ranks did not settle within {max_rounds} rounds")


def triangles(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, neighbors, triangles, clustering)`` of every vertex in the undirected graph without repeats and self-loops.

    Each link is directed from its end with fewer neighbours to the other.  No vertex then has more than about the square root
    of twice the number of links ahead of it, hubs included, and a triangle is a link whose ends
    have a vertex ahead in common; so each one is found once.
    """
    pairs = neighbor_pairs(edges.where("src != dst"))
    count = pairs.groupBy("id").agg(F.count("*").alias("neighbors"))
    ranked = pairs.join(count, "id").join(count.select(F.col("id").alias("nbr"), F.col("neighbors").alias("theirs")), "nbr")
    ahead = ranked.where(F.struct("neighbors", "id") < F.struct(F.col("theirs"), F.col("nbr"))).select("id", "nbr")
    sets = ahead.groupBy("id").agg(F.collect_list("nbr").alias("ahead"))
    third = ahead.join(sets, "id").join(sets.select(F.col("id").alias("nbr"), F.col("ahead").alias("theirs")), "nbr").select(
        "id", "nbr", F.array_intersect("ahead", "theirs").alias("common")
    ).where("size(common) > 0")
    ends = F.array(*[F.struct(F.col(c).alias("id"), F.size("common").cast("long").alias("n")) for c in ("id", "nbr")])
    corners = third.select(F.explode(F.concat(ends, F.transform("common", lambda c: F.struct(c.alias("id"), F.lit(1).cast("long").alias("n"))))).alias("c"))
    found = corners.groupBy("c.id").agg(F.sum("c.n").alias("triangles"))
    all_pairs = F.col("neighbors") * (F.col("neighbors") - 1) / 2
    return vertices.select("id").join(count, "id", "left").join(found, "id", "left").fillna(0, ["neighbors", "triangles"]).withColumn(
        "clustering", F.coalesce(F.try_divide(F.col("triangles"), all_pairs), F.lit(0.0))
    )


def two_hop_reach(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, reach)``: number of other vertices within two edges, by distinct-count sketches.

    Each vertex's targets become a sketch once; a vertex merges its own with those of its targets, so no
    two-edge way is ever listed, whatever hubs it passes.  Small sets are counted exactly, large ones with a standard
    error of 0.8%.  Whether a vertex can return to itself is found by a join and taken off.
    """
    pairs = edges.where("src != dst").select("src", "dst").distinct()
    sketches = pairs.groupBy("src").agg(F.hll_sketch_agg("dst", SKETCH_BITS).alias("sketch"))
    via = pairs.join(sketches.select(F.col("src").alias("dst"), "sketch"), "dst").select("src", "sketch")
    reach = via.unionByName(sketches).groupBy(F.col("src").alias("id")).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach"))
    returns = pairs.join(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")), ["src", "dst"], "left_semi")
    returns = returns.select(F.col("src").alias("id")).distinct().withColumn("back", F.lit(1))
    return vertices.select("id").join(reach, "id", "left").join(returns, "id", "left").select(
        "id", F.when(F.col("reach").isNull(), 0).otherwise(F.greatest(F.col("reach") - F.coalesce("back", F.lit(0)), F.lit(1))).cast("long").alias("reach")
    )


def most_linked(edges: DataFrame, n: int) -> list[int]:
    """The ``n`` vertices with the most in-edges, ties to the least id."""
    return [r.id for r in degrees(edges).where("in_degree > 0").orderBy(F.desc("in_degree"), "id").limit(n).collect()]


def landmark_hops(vertices: DataFrame, edges: DataFrame, landmarks: list[int], hops: int = 4, max_rounds: int = 10_000) -> DataFrame:
    """``(id, hops)``: a map from each landmark that a vertex can reach to the least number of edges to it.

    All landmarks are searched at once, backwards from each; a round takes ``hops`` steps from what the last one found.
    """
    spark = vertices.sparkSession
    rounds = Rounds(spark, "landmark_hops")
    back = rounds.save(edges.where("src != dst").select("src", "dst").distinct())
    starts = spark.createDataFrame([(x,) for x in landmarks], "id long")
    starts = vertices.select("id").join(starts, "id", "left_semi").distinct()
    state = rounds.save(starts.select("id", F.col("id").alias("landmark"), F.lit(0).alias("steps"), F.lit(True).alias("new")), "new")
    for _ in range(max_rounds):
        front, found = state.where("new").select("id", "landmark", "steps"), []
        for _ in range(hops):
            front = front.join(back, front["id"] == back["dst"]).groupBy(F.col("src").alias("id"), "landmark").agg((F.min("steps") + 1).alias("steps"))
            found.append(front)
        least = reduce(DataFrame.unionByName, found).groupBy("id", "landmark").agg(F.min("steps").alias("now"))
        nearer = F.coalesce(F.col("now") < F.col("steps"), F.col("steps").isNull())
        joined = state.select("id", "landmark", "steps").join(least, ["id", "landmark"], "full")
        state = rounds.save(joined.select("id", "landmark", F.least("steps", "now").alias("steps"), nearer.alias("new")), "new")
        if state.where("new").isEmpty():
            maps = state.groupBy("id").agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("landmark", "steps")))).alias("hops"))
            return vertices.select("id").join(maps, "id", "left").select("id", F.coalesce("hops", F.create_map().cast("map<bigint,int>")).alias("hops"))
    raise ConvergenceError(f"distances did not settle within {max_rounds} rounds")
