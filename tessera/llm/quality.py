"""Quality rules: a threshold table compiled into one projection.

Each rule names a measure of the text and the range in which it must lie.  Spark evaluates
all measures and rules in a single pass over the table, without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import SPACE, let, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les des en un du une que est pour qui dans a par plus pas au sur avec "
    "el y los se del las por con no su para es lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high] in texts of at least ``min_words`` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


RULES = (
    Rule("mean_word_length", low=1.5, high=25),
    Rule("symbol_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.02, min_words=50),
    Rule("duplicate_line_ratio", high=0.5, min_words=50),
    Rule("exclaimed_word_ratio", high=0.5),
)


def _repeated_words(ws: Column) -> Column:
    """Words covered by ``WINDOW``-word windows that occur twice or more in the text."""
    windows = F.when(
        F.size(ws) >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size(ws) - WINDOW), lambda i: F.xxhash64(*[F.get(ws, i + k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda s: F.filter(
                s,
                lambda e, i: F.coalesce(F.get(s, i - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == e["h"], F.lit(False)),
            ),
        )
        starts = F.array_sort(F.transform(repeated, lambda e: e["i"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")),
            lambda acc: acc["n"],
        )

    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct; null counts as an empty text.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier line),
    ``n_repeat_words``, ``n_stop_words``, ``n_exclaimed`` (words that end with two
    exclamation marks).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda s: s.rlike(f"[^{SPACE[1:-1]}]"))
    stop = F.array(*map(F.lit, sorted(set(STOP_WORDS))))
    return let(
        words(text),
        lambda ws: let(
            lines,
            lambda ls: F.struct(
                F.size(ws).cast("long").alias("n_words"),
                F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.size(ls).cast("long").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                _repeated_words(ws).cast("long").alias("n_repeat_words"),
                F.size(F.filter(ws, lambda w: F.lower(w).isin(sorted(set(STOP_WORDS))))).cast("long").alias("n_stop_words"),
                F.size(F.filter(ws, lambda w: w.endswith("!!"))).cast("long").alias("n_exclaimed"),
            ),
        ),
    )


def compile_rules(rules: tuple[Rule, ...], measures: dict[str, Column], n_words: Column) -> Column:
    """One boolean column: true when a text meets every rule that applies to it."""
    kept = F.lit(True)
    for r in rules:
        value = measures[r.measure]
        met = F.lit(True)
        if r.low is not None:
            met = met & (value >= r.low)
        if r.high is not None:
            met = met & (value <= r.high)
        kept = kept & ((n_words < r.min_words) | met)
    return kept


def quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and decide whether it is kept.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row for
    each input row, repeated rows included: ``doc_id``, the counts of :func:`text_measures`,
    ``base_failed`` (under 10 words, or more than a fifth of the words repeat) and ``kept``.
    A null or empty text has no words and is not kept.
    """
    m = docs.select("doc_id", text_measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    measures = {
        "mean_word_length": F.col("word_chars") / per_word,
        "symbol_ratio": F.col("n_symbols") / per_word,
        "stop_word_ratio": F.col("n_stop_words") / per_word,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "exclaimed_word_ratio": F.col("n_exclaimed") / per_word,
    }
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return m.withColumns({"base_failed": failed, "kept": ~failed & compile_rules(rules, measures, F.col("n_words"))})
