"""Raw file readers: text, CSV variants, tab-separated graph dumps, nested JSON lines."""

import csv
import datetime as dt
import json
import uuid

from tessera.sources import files


def test_csv_variants(spark, tmp_path):
    # Made-up CDN-like rows: a quoted comma, a quoted newline and a doubled quote.
    p = tmp_path / "a.csv"
    p.write_text('host,agent,n\nedge-1,"Reader, v3 ""lite""",1\nedge-2,"App\nbuild 44",2\n')
    rows = files.read_csv(spark, str(p), schema="host string, agent string, n int", header=True, multiline=True).collect()
    assert [tuple(r) for r in rows] == [("edge-1", 'Reader, v3 "lite"', 1), ("edge-2", "App\nbuild 44", 2)]
    plain = files.read_csv(spark, str(p)).collect()
    assert all(isinstance(v, (str, type(None))) for r in plain for v in r)


def test_graph_tsv_and_lines(spark, tmp_path):
    v = tmp_path / "v.tsv"
    e = tmp_path / "e.tsv"
    v.write_text("6598434222544540151\tAdelaide Hills (wine)\n1\tx\n")
    e.write_text("1\t6598434222544540151\n")
    verts, edges = files.read_graph_tsv(spark, str(v), str(e))
    assert {r.id: r.name for r in verts.collect()} == {6598434222544540151: "Adelaide Hills (wine)", 1: "x"}
    assert [tuple(r) for r in edges.collect()] == [(1, 6598434222544540151)]
    assert files.read_lines(spark, str(v)).count() == 2


def test_tweet_json(spark, tmp_path):
    # Made-up tweet with the nested user object.
    p = tmp_path / "t.json"
    p.write_text(
        '{"createdAt":"Feb 3, 2014 7:05:09 PM","id":7,"text":"hi","retweetCount":2,'
        '"contributorsIDs":[],"hashtagEntities":["a"],"user":{"id":9,"screenName":"u","lang":"en"}}\n'
    )
    r = files.read_tweet_json(spark, str(p)).first()
    assert r.id == 7 and r.user.id == 9 and r.hashtagEntities == ["a"]
    assert r.created_at == dt.datetime(2014, 2, 3, 19, 5, 9)


class FileStore:
    """Keeps what it is sent in a file of its own."""

    def __init__(self, folder, writer):
        self.file, self.sent = f"{folder}/{writer}-{uuid.uuid4().hex}", []

    def send(self, rows):
        self.sent.append(rows["id"].to_pylist())

    def commit(self):
        with open(self.file, "w") as f:
            json.dump(self.sent, f)

    def close(self):
        self.sent = None
