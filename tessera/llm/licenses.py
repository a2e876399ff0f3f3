"""Licence scan: known licence phrases, then ordered rules over their identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Normalised phrase (lower case, runs of other characters than a-z and 0-9 as one space), as a
# regular expression, and its identifier.  Earlier ones win where two begin at the same word.
UNDER = "(?:licensed|released|distributed|available|provided) under (?:the )?(?:terms of (?:the )?)?"
GPL = "(?:gnu general public license|gnu gpl|gpl)"
PHRASES = {
    UNDER + "apache(?: software)? license(?: version)? (?:v )?v?2(?: 0)?": "apache-2.0-grant",
    "you may not use this (?:file|work|software) except in compliance with the license": "apache-2.0-comply",
    "you may obtain a copy of the license at": "license-copy-at",
    UNDER + "(?:mit|expat) license": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction": "mit-permission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the software": "mit-notice",
    UNDER + GPL + " (?:version )?v?2(?: 0)?": "gpl-2.0-grant",
    UNDER + GPL + " (?:version )?v?3(?: 0)?": "gpl-3.0-grant",
    "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license": "gpl-2.0-grant",
    "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license": "gpl-3.0-grant",
    "under the terms of the gnu general public license(?: version [23])? as published by the free software foundation": "gpl-terms",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd-conditions",
    "neither the name of (?:[a-z0-9]+ ){1,12}?(?:nor the names of its contributors )?may be used to endorse or "
    "promote products derived from this software without specific prior written permission": "bsd-no-endorsement",
    UNDER + "cc by 4 0": "cc-by-4.0-grant",
    UNDER + "cc by sa 4 0": "cc-by-sa-4.0-grant",
    UNDER + "cc by nc 4 0": "cc-by-nc-4.0-grant",
    UNDER + "cc0 1 0": "cc0-1.0-grant",
    "all rights reserved": "all-rights-reserved",
}

# Licence and the identifiers that must follow one another, with up to GAP other known
# phrases between two of them.  Earlier rules win as the main licence.
RULES = (
    ("Apache-2.0", ("apache-2.0-grant",)),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit-permission", "mit-notice")),
    ("GPL-3.0", ("gpl-3.0-grant",)),
    ("GPL-2.0", ("gpl-2.0-grant",)),
    ("GPL", ("gpl-terms",)),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-no-endorsement")),
    ("BSD-2-Clause", ("bsd-conditions",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4.0-grant",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4.0-grant",)),
    ("CC-BY-4.0", ("cc-by-4.0-grant",)),
    ("CC0-1.0", ("cc0-1.0-grant",)),
    ("LicenseRef-All-Rights-Reserved", ("all-rights-reserved",)),
)
GAP = 2

# Every known phrase holds one of these, so other texts need no search.
TRIGGER = r"(?i)(?:licensed|released|distributed|available|provided)\W+under|license|permission|permitted|rights\W+reserved"


def sentence_ids(text: Column, phrases: dict[str, str] = PHRASES) -> Column:
    """Identifiers of the known phrases of a text, in order, however its lines are wrapped."""
    plain = F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")
    hits = F.regexp_extract_all(plain, F.lit(rf"\b(?:{'|'.join(phrases)})\b"), F.lit(0))

    def known(hit: Column) -> Column:
        return F.coalesce(*[F.when(hit.rlike(f"^(?:{p})$"), F.lit(i)) for p, i in phrases.items()])

    return F.when(text.rlike(TRIGGER), F.transform(hits, known)).otherwise(F.array().cast("array<string>"))


def license_scan(docs: DataFrame, rules: tuple = RULES, gap: int = GAP) -> DataFrame:
    """Recognise the licences that each document declares.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row for
    each input row: ``doc_id``, ``sentence_ids`` (known licence phrases in order),
    ``licenses`` (every licence whose rule matches, in rule order) and ``license`` (the first
    of them, null if there is none).  A null or empty text declares nothing.
    """
    found = docs.select("doc_id", sentence_ids(F.coalesce(F.col("text"), F.lit(""))).alias("sentence_ids"))
    line = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))

    def pattern(ids: tuple[str, ...]) -> str:
        between = rf"(?: [^ ]+ ){{0,{gap}}}"
        return between.join(" " + i.replace(".", r"\.") + " " for i in ids)

    matched = F.array(*[F.when(line.rlike(pattern(ids)), F.lit(name)) for name, ids in rules])
    matched = F.when(F.size("sentence_ids") > 0, F.array_distinct(F.array_compact(matched))).otherwise(F.array().cast("array<string>"))
    return found.withColumn("licenses", matched).withColumn("license", F.get("licenses", F.lit(0)))
