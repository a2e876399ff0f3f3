"""All pairs of sparse vectors above a cosine threshold, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.iterate import Rounds
from tessera.operators.pointers import connected_components


def _candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of vectors that may reach the threshold.

    Terms are ranked from the rarest to the most common.  Terms that two similar vectors do not share hold at
    most ``1 - threshold**2`` of either's squared length.  So their two rarest common terms lie, in both,
    behind others of at most that weight, and all such pairs of terms serve as keys; a vector that nearly is
    one term has that term alone as a key.  Two terms rarely meet by chance, however common each of them is.
    """
    spare = 1 - threshold**2 + 1e-9
    pairs = F.transform(
        F.filter("terms", lambda x: x["before"] <= spare),
        lambda x: F.transform(
            F.filter("terms", lambda y: (y["before"] > x["before"]) & (y["before"] - x["part"] <= spare)), lambda y: F.struct(x["term"].alias("first"), y["term"].alias("second"))
        ),
    )
    alone = F.transform(F.filter("terms", lambda x: 1 - x["part"] <= spare), lambda x: F.struct(x["term"].alias("first"), F.lit("").alias("second")))
    keys = vectors.select("id", F.explode(F.concat(F.flatten(pairs), alone)).alias("key"))
    a, b = (keys.select(F.col("id").alias(c), "key.first", "key.second") for c in ("a", "b"))
    return a.join(b, ["first", "second"]).where("a < b").select("a", "b").distinct()


def similar_groups(weights: DataFrame, threshold: float, digits: int = 6) -> DataFrame:
    """``(id, group)``: the least id that each vector is connected with by a chain of similar ones.

    ``weights`` has a row ``(id, term, df, weight)`` for each term of a vector, ``df`` being the number of vectors
    with the term.  Two vectors are similar if their cosine, rounded to ``digits``, is at least ``threshold``.  Equal vectors
    are compared as one.  Ids without a weight above 0 get no row.
    """
    rounds = Rounds(weights.sparkSession, "similar_groups")
    rare_first = Window.partitionBy("id").orderBy("df", "term")
    used = weights.where("weight > 0").select("id", "term", "df", "weight", (F.col("weight") ** 2 / F.sum(F.col("weight") ** 2).over(Window.partitionBy("id"))).alias("part"))
    ranked = used.withColumn("before", F.sum("part").over(rare_first) - F.col("part"))
    lists = ranked.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "term", "weight", "part", "before"))).alias("terms"))
    lists = rounds.save(lists.withColumn("vector", F.transform("terms", lambda t: F.struct(t["term"].alias("term"), t["weight"].alias("weight")))))
    same = rounds.save(lists.groupBy("vector").agg(F.min("id").alias("id"), F.first("terms").alias("terms")))
    least = threshold - 0.5 * 10**-digits
    sides = [same.select(F.col("id").alias(c), F.col("vector").alias(f"{c}_vector")) for c in ("a", "b")]
    length = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, t: s + t["weight"] * t["weight"]))
    weight_of = F.map_from_entries("b_vector")
    dot = F.aggregate("a_vector", F.lit(0.0), lambda s, t: s + t["weight"] * F.coalesce(F.try_element_at(weight_of, t["term"]), F.lit(0.0)))
    cosine = F.round(dot / (length(F.col("a_vector")) * length(F.col("b_vector"))), digits)
    links = _candidates(same, least).join(sides[0], "a").join(sides[1], "b").where(cosine >= threshold).select("a", "b")
    groups = same.join(connected_components(links), "id", "left").select("vector", F.coalesce("component", "id").alias("group"))
    return lists.join(groups, "vector").select("id", "group")
