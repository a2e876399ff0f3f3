"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.workspace import fresh_dir

# A word is a run of anything but the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it.

    A higher-order function evaluates the expressions inside its lambda for every
    element; binding them as a lambda variable first keeps the work linear.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(inner == "", 0).otherwise(F.size(F.split(inner, SPACE + "+"))).cast("long")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then read it instead of repeating the work, also after an executor is lost.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
