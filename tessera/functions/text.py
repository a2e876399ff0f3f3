"""Text functions expressed as built-in Spark column expressions.

Terms follow one rule everywhere (segmentation, TF-IDF, matching): after
lower-casing, every maximal run of Unicode letters or digits outside Han
script is a term; inside a Han run every pair of adjacent characters is a
term, and a Han run of a single character is a term by itself.  The rule is a
single Java regular expression whose matches come back in order of their start,
so ``posexplode`` gives each occurrence its position without Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WORDCHAR = r"[\p{L}\p{N}&&[^\p{IsHan}]]"

# One zero-width match per term start; group 1 is the term itself.
TERM_PATTERN = (
    r"(?=((?<!" + _WORDCHAR + r")" + _WORDCHAR + r"+"
    r"|\p{IsHan}{2}"
    r"|(?<!\p{IsHan})\p{IsHan}(?!\p{IsHan})))"
)

# Maximal runs of letters or digits (Han included): the words of a text.
WORD_PATTERN = r"([\p{L}\p{N}]+)"

# Maximal runs of non-white-space characters.
TOKEN_PATTERN = r"(?U)(\S+)"

# White space, ideographic space (U+3000) included.
SPACE_CLASS = r"[\s\x{3000}\p{Z}]"


def terms(text: Column) -> Column:
    """Array of the terms of ``text`` in order of their start; NULL for NULL text.

    The text is first cut into runs of letters and digits with a plain split;
    only runs holding Han characters go through the term pattern, so mostly
    alphabetic text costs one linear scan.
    """
    runs = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")
    per_run = F.transform(
        runs,
        lambda x: F.when(x.rlike(r"\p{IsHan}"), F.regexp_extract_all(x, F.lit(TERM_PATTERN), 1)).otherwise(
            F.array(x)
        ),
    )
    return F.flatten(per_run)


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters or digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 1), F.lower)


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, case kept."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1)


HASHTAG_PATTERN = r"(?U)(?:^|(?<=\s))#([\p{L}\p{N}_]+)"


def hashtags(entities: Column, text: Column) -> Column:
    """Distinct lower-cased tags of a tweet: its entities and the #tags in its text."""
    none = F.array().cast("array<string>")
    tags = F.array_union(F.coalesce(entities, none), F.coalesce(F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1), none))
    return F.array_distinct(F.transform(F.filter(tags, lambda x: x.isNotNull() & (x != "")), F.lower))


MENTION_PATTERN = r"(?U)(?:^|(?<=\s))@([\p{L}\p{N}_]+)"


def mentioned_names(text: Column) -> Column:
    """Distinct lower-cased names that follow an @ at the start of a text or after white space."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1), F.lower))


def strip_space(text: Column) -> Column:
    """Remove white space (ideographic space included) at both ends."""
    return F.regexp_replace(text, rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def collapse_space(text: Column) -> Column:
    """Strip both ends, then turn each inner run of white space into one space."""
    return F.regexp_replace(strip_space(text), rf"{SPACE_CLASS}+", " ")


def code_points(text: Column) -> Column:
    """Array of the single-code-point strings of ``text``."""
    return F.regexp_extract_all(text, F.lit(r"(?s)(.)"), 1)


def nfkc_value(value: str | None) -> str | None:
    """Unicode NFKC normalisation of one string (the per-value user function)."""
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value)


@F.pandas_udf(StringType())
def nfkc(values: pd.Series) -> pd.Series:
    """NFKC normalisation, applied to Arrow batches.

    The JVM has no NFKC expression, so this one step runs in Python; it is a
    per-value helper and everything around it stays in built-in expressions.
    """
    return values.map(nfkc_value, na_action="ignore")


def md5_bucket(term: Column, buckets: int) -> Column:
    """Unsigned value of the first 8 hex digits of md5(term), modulo ``buckets``."""
    head = F.conv(F.substring(F.md5(term), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")
