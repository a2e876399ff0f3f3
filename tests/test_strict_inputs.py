"""Inputs at the edge of each format.  All rows are made up for the tests."""

from pyspark.sql import functions as F

from tessera.functions.text import words
from tessera.operators.sampling import poisson_cdf, random_split_column
from tessera.plans.cdn import _hour
from tessera.plans.graph import nodes_by_kind, person_subgraph, person_vertices
from tessera.sources.cdn import _fields, classify_records
from tessera.sources.tweets import classify_deliveries
from tessera.sources.vertex_dump import classify_lines


def test_payload_must_be_exactly_one_object(spark):
    bad = ['{"id":1} junk', '{"id":2}{"id":3}', '{"id":2},{"id":3}', "{'id':11}", "[1]", '{"id":', ""]
    rows = [(i, None, p) for i, p in enumerate([' {"id":7,"user":{"id":1}} ', *bad])]
    log = spark.createDataFrame(rows, "msg_offset long, received_at timestamp, payload string")
    got = {r.msg_offset: r.reason for r in classify_deliveries(log).collect()}
    assert got[0] is None and all(got[i] == "not a JSON object" for i in range(1, len(rows)))


def test_csv_fields_keep_quotes_inside_and_an_empty_first_field(spark):
    record = ',Panel 5" and 6" x,"a,""b"""'
    assert spark.range(1).select(_fields(F.lit(record))).first()[0] == ["", 'Panel 5" and 6" x', 'a,"b"']


def test_one_carriage_return_is_removed(spark):
    got = classify_lines(spark.createDataFrame([("1\ta\r\r",), ("2\r\tb",)], "value string")).collect()
    assert got[0].title == "a\r" and got[1].reason == "id not a decimal integer"


def test_words_are_lowered_after_they_are_cut(spark):
    assert len(spark.range(1).select(words(F.lit("İstanbul"))).first()[0]) == 1


def test_poisson_table_is_short():
    assert len(poisson_cdf(0.1)) < 30 and abs(poisson_cdf(0.1)[-1] - 1) < 1e-12


def _cdn_file(spark, *lines):
    header = "timestamp,client_ip,edge_host,method,url,status,bytes,cache_status,user_agent,latency_ms"
    return spark.createDataFrame([("f", "\n".join([header, *lines]))], "path string, content string")


def test_no_cdn_record_is_lost(spark):
    start, end = "2024-01-01 00:00:00,1.1.1.1,e,GET,/", "200,5,HIT"
    files = _cdn_file(
        spark,
        f'{start},{end},Panel 5" and 6" x,NaN',
        f'{start},{end},"two\nlines, ""quoted""",1.5\r',
        f'{start},{end},odd " quote,2',
        "",
        f'{start},{end},"never closed,3',
        f"{start},{end},inside the quote,4",
    )
    got = {r.rec_no: r for r in classify_records(files).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert [got[i].user_agent for i in (1, 2, 3)] == ['Panel 5" and 6" x', 'two\nlines, "quoted"', 'odd " quote']
    assert [got[i].latency_ms for i in (1, 2, 3)] == [None, 1.5, 2.0]
    assert got[4].reason.startswith("expected 10 fields") and got[5].reason == "quote not closed"


def test_hours_are_utc_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = spark.sql("select timestamp_seconds(7199) ts").select(F.unix_seconds(_hour(F.col("ts")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert rows[0][0] == 3600


def test_kinds_are_read_back_as_written(spark, scratch):
    rows = [(1, "a", "007", 1), (2, "b", "", 1), (3, "c", None, None), (4, "d", "7", 2)]
    nodes = spark.createDataFrame(rows, "node_id long, title string, kind string, page_size int")
    for _ in range(2):
        assert sorted(map(tuple, nodes_by_kind(nodes, f"{scratch}/nodes").collect())) == rows


def test_split_is_the_same_on_any_layout(spark):
    rows = spark.range(3000).selectExpr("id % 1000 a", "if(id % 7 = 0, null, 'x') b")
    split = [sorted(map(str, random_split_column(rows.repartition(n), [1, 2, 7], 5).collect())) for n in (1, 5)]
    assert split[0] == split[1] and len(split[0]) == 3000


def test_person_vertices_include_those_without_links(spark, scratch):
    spark.createDataFrame([(1, "a", "person", 1), (2, "b", "person", 1), (3, "c", "page", 1)],
                          "node_id long, title string, kind string, page_size int").write.parquet(f"{scratch}/graph_nodes.parquet")
    spark.createDataFrame([(1, 3, 1, "x"), (1, 1, 1, "x")],
                          "src_id long, dst_id long, weight int, link_type string").write.parquet(f"{scratch}/graph_links.parquet")
    assert sorted(r.node_id for r in person_vertices(spark, scratch).collect()) == [1, 2]
    assert [(r.src_id, r.dst_id) for r in person_subgraph(spark, scratch).collect()] == [(1, 1)]
