"""Terms, TF-IDF and best-match scoring against a plain-Python implementation."""

import math
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions import text as tf
from tessera.plans import documents, places


def _is_han(ch):
    return "CJK" in unicodedata.name(ch, "") or ch in "々〇"


def py_terms(s):
    if s is None:
        return []
    s = s.lower()
    out, i = [], 0
    while i < len(s):
        ch = s[i]
        if _is_han(ch):
            j = i
            while j < len(s) and _is_han(s[j]):
                j += 1
            run = s[i:j]
            out += [run] if len(run) == 1 else [run[k:k + 2] for k in range(len(run) - 1)]
            i = j
        elif ch.isalnum():
            j = i
            while j < len(s) and s[j].isalnum() and not _is_han(s[j]):
                j += 1
            out.append(s[i:j])
            i = j
        else:
            i += 1
    return out


def py_weights(docs):
    n = len(docs)
    tfs = {k: Counter(py_terms(t)) for k, t in docs.items()}
    df = Counter(t for c in tfs.values() for t in c)
    return {k: {t: c * math.log((n + 1) / (df[t] + 1)) for t, c in cnt.items()} for k, cnt in tfs.items()}


def py_best(queries, corpus):
    qw, cw = py_weights(queries), py_weights(corpus)
    out = {}
    for q, w in qw.items():
        nq = math.sqrt(sum(x * x for x in w.values()))
        best = (None, 0.0)
        for c, v in sorted(cw.items()):
            nc = math.sqrt(sum(x * x for x in v.values()))
            dot = sum(w[t] * v.get(t, 0.0) for t in w)
            s = round(dot / (nq * nc), 6) if nq and nc else 0.0
            if s > best[1]:
                best = (c, s)
        out[q] = best
    return out


# Made-up mixed-script names with edge cases: Han runs, digits, full-width digits, NULL and empty.
ODD = ["南京市龙池地铁站", "Store 298 江秋 Rd", "河", "ＡＢ１２ab12", None, "", "x-y_z", "长江大桥 长江"]


def test_terms_match_python(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(ODD)], "id long, t string")
    got = {r.id: (list(r.terms) if r.terms is not None else []) for r in df.select("id", tf.terms(F.col("t")).alias("terms")).collect()}
    assert got == {i: py_terms(s) for i, s in enumerate(ODD)}


# Made-up names of places, and ways to ask for them.
CORPUS = ["青石巷书店", "红枫路 12 号", "北湖公园东门", "云岭茶馆", "Harbour Street 7", "红枫茶馆"]
QUERIES = ["北湖公园", "云岭茶馆", "harbour 7", "红枫路 9 号", "沙滩"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_match_places_matches_python(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    pn = {r.place_id: r.name for r in spark.read.parquet(f"{d}/place_names.parquet").collect()}
    pq = {r.query_id: r.name for r in spark.read.parquet(f"{d}/place_queries.parquet").collect()}
    got = {r.query_id: (r.target_id, r.score) for r in places.match_places(spark, d).collect()}
    assert got == py_best(pq, pn)


def test_match_benchmark_documents_matches_python(spark, data_root):
    d = f"{data_root}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    bench = {r.item_id: r.text for r in spark.read.parquet(f"{d}/benchmark.parquet").collect()}
    got = {r.item_id: (r.doc_id, r.score) for r in documents.match_benchmark_documents(spark, d).collect()}
    assert got == py_best(bench, docs)


def test_corpus_idf_variant(spark, data_root):
    d = f"{data_root}/sf0.01"
    pn = {r.place_id: r.name for r in spark.read.parquet(f"{d}/place_names.parquet").collect()}
    pq = {r.query_id: r.name for r in spark.read.parquet(f"{d}/place_queries.parquet").collect()}
    n = len(pn)
    cw = py_weights(pn)
    df = Counter(t for name in pn.values() for t in set(py_terms(name)))
    want = {}
    for q, name in pq.items():
        w = {t: c * math.log((n + 1) / (df.get(t, 0) + 1)) for t, c in Counter(py_terms(name)).items()}
        nq = math.sqrt(sum(x * x for x in w.values()))
        best = (None, 0.0)
        for c, v in sorted(cw.items()):
            nc = math.sqrt(sum(x * x for x in v.values()))
            s = round(sum(w[t] * v.get(t, 0.0) for t in w) / (nq * nc), 6) if nq and nc else 0.0
            if s > best[1]:
                best = (c, s)
        want[q] = best
    got = {r.query_id: (r.target_id, r.score) for r in places.match_places_corpus_idf(spark, d).collect()}
    assert got == want


def test_place_tables_agree(spark, data_root):
    d = f"{data_root}/sf0.01"
    pn = {r.place_id: r.name for r in spark.read.parquet(f"{d}/place_names.parquet").collect()}
    w = py_weights(pn)
    got = {(r.place_id, r.term): r.weight for r in places.place_tfidf(spark, d).collect()}
    assert set(got) == {(k, t) for k, v in w.items() for t in v}
    assert all(abs(got[(k, t)] - x) < 1e-9 for k, v in w.items() for t, x in v.items())
    norms = {r.place_id: r.norm for r in places.place_norms(spark, d).collect()}
    assert all(abs(norms[k] - math.sqrt(sum(x * x for x in v.values()))) < 1e-9 for k, v in w.items())
    vec = {r.place_id: (list(r.terms), r.nnz) for r in places.place_vectors(spark, d).collect()}
    assert all(vec[k][0] == sorted(v) and vec[k][1] == sum(1 for x in v.values() if x != 0) for k, v in w.items())
    seg = places.segment_places(spark, d).collect()
    by = {}
    for r in sorted(seg, key=lambda r: (r.place_id, r.pos)):
        by.setdefault(r.place_id, []).append(r.term)
    assert by == {k: py_terms(v) for k, v in pn.items() if py_terms(v)}


def test_hashed_counts(spark, data_root):
    import hashlib

    d = f"{data_root}/sf0.01"
    pn = {r.place_id: r.name for r in spark.read.parquet(f"{d}/place_names.parquet").collect()}
    want = Counter()
    for k, name in pn.items():
        for t in py_terms(name):
            want[(k, int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 2000)] += 1
    got = {(r.place_id, r.bucket): r["count"] for r in places.hashed_term_counts(spark, d).collect()}
    assert got == dict(want)


def test_normalize_and_duplicates(spark, data_root):
    d = f"{data_root}/sf0.01"
    pn = {r.place_id: r.name for r in spark.read.parquet(f"{d}/place_names.parquet").collect()}
    got = {r.place_id: r.clean for r in places.normalize_place_names(spark, d).collect()}
    want = {k: (None if v is None else re.sub(r"\s+", " ", unicodedata.normalize("NFKC", v).strip())) for k, v in pn.items()}
    assert got == want
    groups = {}
    for k, v in pn.items():
        if v is None:
            continue
        n = unicodedata.normalize("NFKC", v).strip()
        if n:
            groups.setdefault(n, []).append(k)
    dup = {r.norm_name: list(r.place_ids) for r in places.duplicate_place_names(spark, d).collect()}
    assert dup == {k: sorted(v) for k, v in groups.items() if len(v) > 1}


def test_match_plan_has_no_python_or_cartesian(spark, data_root):
    plan = places.match_places(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_place_match_top_k_matches_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    pn = {r.place_id: r.name for r in spark.read.parquet(f"{d}/place_names.parquet").collect()}
    pq = {r.query_id: r.name for r in spark.read.parquet(f"{d}/place_queries.parquet").collect()}
    qw, cw = py_weights(pq), py_weights(pn)
    want = {}
    for q, w in qw.items():
        nq = math.sqrt(sum(x * x for x in w.values()))
        scored = []
        for c, v in cw.items():
            nc = math.sqrt(sum(x * x for x in v.values()))
            s = round(sum(w[t] * v.get(t, 0.0) for t in w) / (nq * nc), 6) if nq and nc else 0.0
            if s > 0:
                scored.append((-s, c))
        for i, (s, c) in enumerate(sorted(scored)[:3]):
            want[(q, i + 1)] = (c, -s)
    got = {(r.query_id, r["rank"]): (r.place_id, r.score) for r in places.place_match_top_k(spark, d).collect()}
    assert got == want
