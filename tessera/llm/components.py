"""Connected components of a graph given by its links, as a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import written


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of each vertex; partial minima are taken before the shuffle."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked vertex with the smallest vertex of its component.

    ``links`` has two columns of one orderable type.  Direction, repeats and links of a
    vertex to itself do not matter; links with a null end are ignored.  Returns
    ``(vertex, component)``, one row for each vertex with a link to another vertex.

    Alternates two steps until nothing changes: every vertex hands its larger neighbours to
    the smallest one it knows, then its smaller neighbours.  Each round is written to the
    shared folder, so a lost executor costs one round at most.  A vertex with very many
    neighbours is never gathered: its minimum is aggregated and joined back to its links.
    """
    x, y = links.columns
    links = links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(
        F.col(x).isNotNull() & F.col(y).isNotNull() & (F.col(x) != F.col(y))
    )
    links = written(links.distinct(), "components")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a != b").distinct()
        small = large.join(_lowest(large), "a")
        small = small.select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        ).select("e.*")
        links = written(small.where("a != b").distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = now
