"""Following chains of pointers to their ends, and connected components built on that.

Every vertex has at most one pointer.  In each round all vertices jump to where their target
already points, so the distance covered doubles and a chain of a million steps takes 20 rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.iterate import ConvergenceError, Rounds

STATE = ["id", "at", "steps", "low"]


def _double(rounds: Rounds, pointers: DataFrame, max_rounds: int) -> tuple[DataFrame, DataFrame | None]:
    """Jump until only vertices that lead into cycles are left: those that ended, and the others or None.

    A state is the vertex ``at`` which one arrives after ``steps``, and the least id passed before it.
    """
    first = pointers.select("id", F.col("next").alias("at"), F.lit(1).cast("long").alias("steps"), F.col("id").alias("low"))
    ends = pointers.select(F.col("next").alias("id")).distinct().join(pointers, "id", "left_anti")
    ends = ends.select("id", F.col("id").alias("at"), F.lit(0).cast("long").alias("steps"), F.col("id").alias("low"))
    settled = [rounds.save(ends)]
    moving, before = rounds.save(first), None
    for _ in range(max_rounds):
        # Still moving, and whether another jump can change anything: on cycles alone, jumps only
        # permute the vertices, and the least id passed is that of the whole cycle.
        now = moving.agg(F.count("*"), F.count_distinct("at"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if now[0] == 0:
            return reduce(DataFrame.unionByName, settled), None
        if now == before:
            return reduce(DataFrame.unionByName, settled), moving
        before = now
        targets = reduce(DataFrame.unionByName, [s.withColumn("ended", F.lit(True)) for s in settled] + [moving.withColumn("ended", F.lit(False))])
        targets = targets.select(F.col("id").alias("at"), F.col("at").alias("then"), F.col("steps").alias("more"), F.col("low").alias("lower"), "ended")
        jumped = rounds.save(
            moving.join(targets, "at").select("id", F.col("then").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), F.least("low", "lower").alias("low"), "ended"),
            "ended",
        )
        settled.append(jumped.where("ended").select(STATE))
        moving = jumped.where("not ended").select(STATE)
    raise ConvergenceError(f"pointers did not end within {max_rounds} rounds")


def follow_pointers(pointers: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Where each chain of pointers ends: ``(id, root, steps)`` for every id and target in ``pointers``.

    ``pointers`` has one row ``(id, next)`` per id, without nulls.  An id that is nobody's ``id`` but somebody's
    ``next`` is a root.  In a cycle, a pointer to itself included, the least id counts as having no pointer.
    """
    rounds = Rounds(pointers.sparkSession, "pointers")
    pointers = rounds.save(pointers.select(F.col("id").cast("long"), F.col("next").cast("long")))
    ended, circling = _double(rounds, pointers, max_rounds)
    if circling is not None:
        on_cycle = circling.select(F.col("at").alias("id")).distinct()
        least = rounds.save(circling.join(on_cycle, "id", "left_semi").select(F.col("low").alias("id")).distinct())
        open_chains = pointers.join(circling, "id", "left_semi").join(least, "id", "left_anti")
        rest, _ = _double(rounds, open_chains, max_rounds)
        alone = least.select("id", F.col("id").alias("at"), F.lit(0).cast("long").alias("steps"), F.col("id").alias("low"))
        ended = ended.unionByName(rest.join(least, "id", "left_anti")).unionByName(alone)
    return ended.select("id", F.col("at").alias("root"), "steps")


def connected_components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(id, component)`` for every id with a link to another: the least id that it is connected with.

    ``links`` has the columns ``a`` and ``b``; direction and repeats do not matter.  In each round every vertex points
    to its least neighbour below itself; what follows the same pointers becomes one vertex of the next round.
    """
    rounds = Rounds(links.sparkSession, "components")
    links = rounds.save(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("next")).distinct())
    labels = rounds.save(links.select(F.explode(F.array("id", "next")).alias("id")).distinct().withColumn("component", F.col("id")))
    for _ in range(max_rounds):
        if links.isEmpty():
            return labels
        ends = follow_pointers(links.groupBy("id").agg(F.min("next").alias("next")), max_rounds).select("id", "root")
        labels = rounds.save(
            labels.join(ends.withColumnRenamed("id", "component"), "component", "left").select("id", F.coalesce("root", "component").alias("component"))
        )
        of = [ends.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")) for c in ("id", "next")]
        moved = links.join(of[0], "id").join(of[1], "next", "left").select(F.col("id_root").alias("a"), F.coalesce("next_root", "next").alias("b"))
        links = rounds.save(moved.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("next")).distinct())
    raise ConvergenceError(f"components did not settle within {max_rounds} rounds")
