"""What the operators on conversations share: the order of turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_rows(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` of every row with a ``conv_id``; a null role or text is empty."""
    empty = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *empty)


def order_keys() -> list[Column]:
    """What rows of one conversation are sorted by: turn, null first, then role and text.

    Of the text only its beginning and a digest take part, so that texts need not be shuffled
    to be put in order.
    """
    return [F.col("turn"), F.col("role"), F.substring("text", 1, 24).alias("beginning"), F.xxhash64("text").alias("digest")]
