"""Parsers for the tweet log, CDN files and vertex dump against plain-Python readers."""

import csv
import datetime as dt
import io
import json

import pytest

from tessera.plans import cdn as cdn_plans
from tessera.plans import graph as graph_plans
from tessera.plans import tweets as tweet_plans
from tessera.sources import cdn, tweets


def _dirs(root):
    return [f"{root}/odd", f"{root}/sf0.01"]


def py_tweets(rows):
    valid, bad = [], []
    for r in rows:
        try:
            p = json.loads(r.payload)
        except ValueError:
            p = None
        ok = isinstance(p, dict) and isinstance(p.get("id"), int) and not isinstance(p.get("id"), bool) and -2**63 <= p["id"] < 2**63
        if not ok:
            bad.append(r.msg_offset)
            continue
        try:
            created = dt.datetime.strptime(p["createdAt"], "%b %d, %Y %I:%M:%S %p") if p.get("createdAt") else None
        except (ValueError, TypeError):
            created = None
        u = p.get("user") or {}
        valid.append((p["id"], created, p.get("text"), p.get("retweetCount"), u.get("id"), r.received_at.replace(tzinfo=None), r.msg_offset))
    latest = {}
    for v in valid:
        k = v[0]
        if k not in latest or (v[5], v[6]) > (latest[k][5], latest[k][6]):
            latest[k] = v
    return latest, sorted(bad)


@pytest.mark.parametrize("which", [0, 1])
def test_tweets_match_python(spark, data_root, which):
    d = _dirs(data_root)[which]
    rows = spark.read.parquet(f"{d}/tweet_log.parquet").collect()
    want, bad = py_tweets(rows)
    got = {
        r.tweet_id: (r.tweet_id, r.created_at, r.text, r.retweet_count, r.user_id, r.received_at, r.msg_offset)
        for r in tweets.tweets(spark, d).collect()
    }
    assert got == want
    q = tweets.quarantine(tweets.classify_deliveries(tweets.load_log(spark, d)))
    assert sorted(r.msg_offset for r in q.collect()) == bad


def test_ingest_writes_tables(spark, data_root, scratch):
    d = f"{data_root}/odd"
    out = tweet_plans.ingest_tweets(spark, d, scratch)
    assert out.count() == tweets.tweets(spark, d).count()
    assert spark.read.parquet(f"{scratch}/quarantine").where("reason IS NULL").count() == 0


def py_cdn(files):
    acc, rej = {}, set()
    for f in files:
        reader = csv.reader(io.StringIO(f.content, newline=""))
        recs = list(reader)
        header = recs[0]
        for i, rec in enumerate(recs[1:], start=1):
            ts = None
            if len(rec) == 10:
                m = dict(zip(header, rec))
                try:
                    ts = dt.datetime.strptime(m["timestamp"], "%Y-%m-%d %H:%M:%S")
                except ValueError:
                    ts = None
            if ts is None:
                rej.add((f.path, i))
                continue

            def num(x, kind):
                try:
                    return kind(x) if x not in ("", "-") else None
                except ValueError:
                    return None

            acc[(f.path, i)] = (ts, m["edge_host"] or None, m["url"] or None, num(m["status"], int),
                                num(m["bytes"], int), m["cache_status"] or None, m["user_agent"] or None,
                                num(m["latency_ms"], float))
    return acc, rej


@pytest.mark.parametrize("which", [0, 1])
def test_cdn_parse_matches_csv_module(spark, data_root, which):
    d = _dirs(data_root)[which]
    files = spark.read.parquet(f"{d}/cdn_files.parquet").collect()
    want, rej = py_cdn(files)
    classified = cdn.classify_records(spark.read.parquet(f"{d}/cdn_files.parquet"))
    got = {
        (r.path, r.rec_no): (r.ts, r.edge_host, r.url, r.status, r.bytes, r.cache_status, r.user_agent, r.latency_ms)
        for r in cdn.requests(classified).collect()
    }
    assert got == want
    assert {(r.path, r.rec_no) for r in cdn.rejected(classified).collect()} == rej


def test_load_cdn_logs_writes(spark, data_root, scratch):
    out = cdn_plans.load_cdn_logs(spark, f"{data_root}/odd", scratch)
    assert out.count() == spark.read.parquet(f"{scratch}/requests").count()
    assert spark.read.parquet(f"{scratch}/rejected").where("reason IS NULL").count() == 0


def py_vertices(lines):
    out = {}
    for line in lines:
        line = line[:-1] if line.endswith("\r") else line
        f = line.split("\t")
        head = f[0].strip(" ")
        digits = head[1:] if head.startswith("-") else head
        if len(f) < 2 or not digits or not all(c in "0123456789" for c in digits):
            continue
        v = int(head)
        if not -2**63 <= v < 2**63:
            continue
        t = f[1] or None
        if v not in out:
            out[v] = t
        elif t is not None and (out[v] is None or t < out[v]):
            out[v] = t
    return out


@pytest.mark.parametrize("which", [0, 1])
def test_vertex_dump_matches_python(spark, data_root, scratch, which):
    d = _dirs(data_root)[which]
    lines = [r.value for r in spark.read.parquet(f"{d}/vertex_lines.parquet").collect()]
    got = {r.vertex_id: r.title for r in graph_plans.load_vertex_dump(spark, d, scratch).collect()}
    assert got == py_vertices(lines)
    rejected = spark.read.parquet(f"{scratch}/rejected").count()
    valid_lines = len(lines) - rejected
    assert valid_lines >= len(got)


def test_sinks_round_trip(spark, data_root, scratch):
    d = f"{data_root}/odd"
    text = sorted(r.value for r in graph_plans.export_vertex_text(spark, d, f"{scratch}/text").collect())
    again = sorted(r.value for r in graph_plans.export_vertex_text(spark, d, f"{scratch}/text").collect())
    assert text == again and len(text) == graph_plans.wiki_vertices(spark, d).count()
    pairs = tweet_plans.export_user_pairs(spark, d, f"{scratch}/seq")
    want = tweets.tweets(spark, d).where("user_id IS NOT NULL").groupBy("user_id").count()
    assert {r.user_id: r.tweets for r in pairs.collect()} == {r.user_id: r["count"] for r in want.collect()}
    first = graph_plans.write_nodes_table(spark, d, f"{scratch}/nodes").count()
    second = graph_plans.write_nodes_table(spark, d, f"{scratch}/nodes").count()
    assert first == second == graph_plans.clean_nodes(spark, d).count()


def test_database_export_rerun(spark, data_root, scratch):
    from tessera.plans import places

    url = f"jdbc:derby:{scratch}/db;create=true"
    first = places.export_places_database(spark, f"{data_root}/odd", url).count()
    second = places.export_places_database(spark, f"{data_root}/odd", url)
    assert second.count() == first == second.select("place_id").distinct().count()


def test_client_sessions_match_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = cdn.requests(cdn.classify_records(spark.read.parquet(f"{d}/cdn_files.parquet"))).where(
        "client_ip IS NOT NULL"
    ).collect()
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r.client_ip, []).append((r.ts, r.bytes or 0))
    want = []
    gap = dt.timedelta(minutes=30)
    for ip, events in by_ip.items():
        events.sort()
        start, last, n, b = events[0][0], events[0][0], 0, 0
        for ts, by in events:
            if ts - last >= gap:
                want.append((ip, start, last, n, b))
                start, n, b = ts, 0, 0
            last, n, b = ts, n + 1, b + by
        want.append((ip, start, last, n, b))
    got = [tuple(r) for r in cdn_plans.cdn_client_sessions(spark, d).collect()]
    assert sorted(got) == sorted(want)
