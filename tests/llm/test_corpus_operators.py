"""Corpus operators against brute force on small, odd rows.

All texts, credentials and labels here are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest
from tessera.llm import fingerprints, licenses, line_dedup, mixing, pieces, quality, secret_scan, simhash, suffix_dedup, toxicity
from tessera.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, label string, size long, id long, k1 string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdeilnorstu") for _ in range(rnd.randint(2, 9))) for _ in range(n))


LONG = prose(1, 400)
TEXTS = [
    None, "", "   \n\t ", "one", LONG, LONG, LONG.replace(" a", " b", 1), prose(2, 60) + "\n" + prose(3, 40), prose(3, 40) + "\n\n" + prose(4, 5),
    "x" * 5000, "the cat sat on a mat " * 30, "漢字かな交じり文" * 40, "tab\tand\x0bfeed é😀 end ", LONG[500:1200] + prose(5, 30), "!! ?? ## $$ %%",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls, repeats, ties, long texts, and columns whose names clash with internal ones."""
    rows = [(i, t, [None, "a", "b", "z"][i % 4], "x", 7, 8, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


OPERATORS = {
    "licenses": licenses.license_scan,
    "quality": quality.quality_rules,
    "secrets": secret_scan.secret_report,
    "repeats": suffix_dedup.remove_repeats,
    "lines": line_dedup.repeated_lines,
    "drop_lines": line_dedup.drop_repeated_lines,
    "fingerprints": fingerprints.compare_with_next,
    "mix": mixing.mix_sources,
    "simhash": simhash.near_duplicates,
    "pieces": pieces.token_digests,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_and_repeated_rows(docs, name):
    op = OPERATORS[name]
    assert op(docs.limit(0)).count() == 0
    doubled = docs.unionByName(docs.where("doc_id in (3, 4)")).unionByName(docs.where("doc_id = 0").selectExpr("cast(null as long) doc_id", "text", "source", "label", "size", "id", "k1"))
    assert op(doubled).count() == len(TEXTS) + 3


def test_quality_counts(docs):
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.quality_rules(docs).collect()}
    for i, t in enumerate(TEXTS):
        ws = WORD.findall(t or "")
        grams = Counter(tuple(ws[k : k + 5]) for k in range(len(ws) - 4))
        repeated = {p for k in range(len(ws) - 4) if grams[tuple(ws[k : k + 5])] > 1 for p in range(k, k + 5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        assert got[i] == (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))


def test_secrets_are_found_and_known_samples_suppressed(spark):
    # Made-up credentials.
    texts = ["é password = 'abcdefghijkl' AKIA" + "B2" * 8, "Token:short secret=0123456789abcdef0123", "key q9Zx7Lk2Vb8Nm4Tr6Yw1Pc5 end", "exampleq9Zx7Lk2Vb8Nm4Tr6Yw1"]
    got = [r.spans for r in secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got == ["assign:2:26,access:28:48", "assign:12:39,hex:19:39", "entropy:4:27", ""]


def test_secrets_behind_a_sample_path_are_found(spark):
    # Made-up credentials.
    texts = ["/example/q9Zx7Lk2Vb8Nm4Tr6Yw1Pc5", "/data/exampleq9Zx7Lk2Vb8Nm4Tr6Yw1"]
    got = secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in got] == ["entropy:0:32", ""]


def test_license_rules(spark):
    texts = ["Intro.\nReleased under the MIT License.\nMore", "Licensed under the Apache License, Version 2.0. All rights reserved.", "no licence here"]
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.license for r in got] == ["MIT", "Apache-2.0", None]


def test_license_texts_in_any_layout(spark):
    mit = (
        "MIT License\n\nPermission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, '
        "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, subject to the following conditions:\n\n"
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    )
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. Redistributions of source code must retain the above copyright notice."
    )
    apache = (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    )
    texts = [mit, gpl, bsd, apache, "This file is licensed under the MIT License."]
    texts += ["\n".join("# " + x for x in textwrap.wrap(t, 60)) for t in texts]
    got = licenses.license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.license for r in got] == ["MIT", "GPL-3.0", "BSD-2-Clause", "Apache-2.0", "MIT"] * 2


def test_repeated_bytes(docs):
    n = suffix_dedup.LENGTH
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(d[s : s + n] for d in data for s in range(len(d) - n + 1))
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, batches=3).collect()}
    for i, d in enumerate(data):
        gone = bytearray(len(d))
        for s in range(len(d) - n + 1):
            if seen[d[s : s + n]] > 1:
                gone[s : s + n] = b"\1" * n
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone) if not g)
        assert (got[i].n_removed, got[i].n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_encoding_equals_the_library(docs):
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in pieces.encode_documents(docs).collect():
        ids = sp.encode(TEXTS[r.doc_id] or "")
        assert (r.token_ids, r.decoded) == (",".join(map(str, ids)), sp.decode(ids))


def test_similar_lines_keep_the_first(spark):
    a, b = prose(8, 50), prose(9, 50)
    texts = [a + "\n" + b, "new\n" + a.replace(" ", "  ", 1), b + "\n\n" + b, prose(10, 50)]
    got = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.removed for r in got] == [[], [1], [0, 2], []]


def shingles(line):
    return {line[i : i + 5] for i in range(max(1, len(line) - 4))}


def letters(rnd, low, high):
    return "".join(rnd.choice("abcdeilnorstu") for _ in range(rnd.randint(low, high)))


def repeats_found(spark, lines):
    """How many lines have an earlier similar one, and how many of these are found."""
    got = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    found = {r.doc_id for r in got.where("n_removed > 0").collect()}
    sets = [shingles(x) for x in lines]
    expected = {i for i, s in enumerate(sets) if any(len(s & t) >= 0.8 * len(s | t) for t in sets[:i] if 0.8 * len(s) <= len(t) <= 1.25 * len(s))}
    assert found <= expected
    return len(expected), len(found)


def test_similar_lines_with_a_common_passage_meet(spark):
    rnd = random.Random(31)
    notice = prose(32, 30)
    lines = [notice + " " + " ".join(letters(rnd, 2, 9) for _ in range(10)) for _ in range(600)]
    lines += [x[:-3] + "xyz" for x in lines[100:400]]
    expected, found = repeats_found(spark, lines)
    assert expected >= 300 and found == expected


def test_similar_lines_of_long_words_meet(spark):
    rnd = random.Random(33)
    lines = [" ".join(letters(rnd, 20, 35) for _ in range(8)) for _ in range(400)]
    for x in lines[:400]:
        at = [rnd.randrange(len(x)) for _ in range(3)]
        lines.append("".join("z" if i in at else c for i, c in enumerate(x)))
    expected, found = repeats_found(spark, lines)
    assert expected >= 350 and found >= 0.995 * expected


def test_repeated_phrases_are_similar_at_any_length(spark):
    phrase = "all good things come in threes, "
    assert repeats_found(spark, [phrase * 5, phrase * 10, "-----", "-" * 30]) == (2, 2)


def test_fingerprint_likeness(spark):
    texts = [prose(20, 300), prose(21, 300), prose(21, 300), ""]
    got = fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert got[1].fingerprint == got[2].fingerprint and got[1].near_next == 1
    assert got[0].near_next < 0.1 and got[0].near_edited > 0.4
    n = len(texts[0]) // 4
    assert got[0].edited_sha256 == hashlib.sha256((texts[0][:-n] + texts[1][:n]).encode()).hexdigest()


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), "abcd"[i % 4] if i % 7 else None) for i in range(400)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), shard_words=900).collect()
    for s in {r.source for r in got}:
        own = [r for r in got if r.source == s]
        assert abs(sum(r.taken for r in own) - own[0].target) < 200
    assert all(r.taken <= 3 * r.size for r in got)


def test_apportionment_equals_seat_by_seat(spark):
    weights = [500.0, 500.0, 310.0, 77.0, 3.0, 0.0]
    got = mixing.apportion(spark.createDataFrame(list(enumerate(weights)), "p long, weight double"), 41)
    seats = [0] * len(weights)
    for _ in range(41):
        k = max(range(len(weights)), key=lambda i: (weights[i] / (2 * seats[i] + 1), -i))
        seats[k] += 1
    assert [r.quota for r in got.orderBy("p").collect()] == seats


def test_near_pairs_connect_all_close_fingerprints(spark):
    rnd = random.Random(3)
    base = [rnd.getrandbits(64) for _ in range(5)]
    values = {b ^ sum(1 << k for k in rnd.sample(range(64), rnd.randint(0, 3))) for b in base for _ in range(60)}
    signed = sorted(v - (v >> 63 << 64) for v in values)
    links = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    found = {r.vertex: r.component for r in connected_components(links).collect()}
    label = {v: v for v in signed}

    def root(v):
        while label[v] != v:
            v = label[v]
        return v

    for x in signed:
        for y in signed:
            if x < y and ((x ^ y) & (1 << 64) - 1).bit_count() <= 2:
                a, b = sorted((root(x), root(y)))
                label[b] = a
    assert {v: found.get(v, v) for v in signed} == {v: root(v) for v in signed}


def test_toxicity_learns_held_out_words(spark):
    # Made-up insults: words that share a beginning.
    rows = [(i, prose(i, 60) + (f" zorgle{prose(i + 5000, 1)}" if i % 5 == 0 else "")) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = [r for r in toxicity.toxicity_scores(docs, labels).collect() if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in got) > 0.95 * len(got)
    assert toxicity.toxicity_scores(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_lines_that_share_only_a_passage_are_no_candidates(spark):
    rnd = random.Random(35)
    notice = prose(36, 12)
    lines = [notice + " " + " ".join(letters(rnd, 2, 9) for _ in range(30)) for _ in range(60)]
    rows = spark.createDataFrame([(x, x[:-3] + "xyz") for x in lines], "line string, copy string")
    keys = [(set(r.k), set(r.c)) for r in rows.select(line_dedup.meeting_keys(rows.line).alias("k"), line_dedup.meeting_keys(rows.copy).alias("c")).collect()]
    assert all(k & c for k, c in keys)
    assert sum(bool(keys[i][0] & keys[j][0]) for i in range(60) for j in range(i)) < 0.05 * 60 * 59 / 2


def test_cheap_line_check_never_rejects_similar_lines(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        a = prose(i, rnd.randint(1, 40))
        b = list(a)
        for _ in range(rnd.randint(0, len(a) // 12 + 1)):
            b[rnd.randrange(len(b))] = rnd.choice("aeo é")
        rows.append((a, "".join(b)))
    pairs = spark.createDataFrame(rows, "x string, y string")
    got = pairs.select(line_dedup.similar(pairs.x, pairs.y).alias("similar"), line_dedup.maybe_similar(pairs.x, pairs.y).alias("maybe")).collect()
    assert any(r.similar for r in got) and not any(r.similar and not r.maybe for r in got)


def test_toxicity_takes_few_texts_at_a_time():
    rows = pa.RecordBatch.from_arrays([pa.array(range(1201))], names=["doc_id"])
    parts = list(toxicity.few_texts(iter([rows, rows.slice(0, 0)])))
    assert max(map(len, parts)) <= toxicity.TEXTS and pa.Table.from_batches(parts).column(0).to_pylist() == list(range(1201))
