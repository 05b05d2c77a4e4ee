"""Operators on small rows built here, including odd ones, checked against
golden values or brute force."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from tierline.functions.casts import lenient_date, lenient_float
from tierline.functions.geo import haversine_km_py
from tierline.functions.jsontext import as_text, decode_body
from tierline.functions.text import norm, website_host
from tierline.operators.conform import SpecEntry, conform, spec_issue_table, spec_issues
from tierline.operators.graph import connected_components, star_edges
from tierline.operators.similarity import similar_pairs
from tierline.operators.spatial import nearest_neighbours, neighbours_within
from tierline.operators.summary import hierarchy_counts, hierarchy_counts_by_window

KEYS = "nm_country string, nm_state string, nm_city string, tp_place string"

# Duplicates, one city name in two states, one state name in two countries, NULL keys.
GOLDEN = [
    (("A", "North", "Alba", "micro"), (2, 3, 4, 3, 4, 7, 6)),
    (("A", "North", "Alba", "micro"), (2, 3, 4, 3, 4, 7, 6)),
    (("A", "North", "Alba", "pub"), (1, 1, 1, 3, 4, 7, 1)),
    (("A", "North", "Brea", "micro"), (1, 3, 4, 1, 4, 7, 6)),
    (("A", "South", "Alba", "micro"), (1, 1, 4, 1, 1, 7, 6)),
    (("A", None, None, None), (2, 2, 2, 2, 2, 7, 2)),
    (("A", None, None, None), (2, 2, 2, 2, 2, 7, 2)),
    (("B", "North", "Alba", "micro"), (1, 1, 1, 1, 1, 1, 6)),
    ((None, "North", "Alba", "micro"), (1, 1, 1, 1, 1, 1, 6)),
]
ARGS = (["nm_country", "nm_state", "nm_city"], "tp_place", ["country", "state", "city"], "type")


@pytest.mark.parametrize("method", [hierarchy_counts, hierarchy_counts_by_window])
def test_hierarchy_counts_golden(spark, method):
    df = spark.createDataFrame([k for k, _ in GOLDEN], KEYS)
    got = sorted(tuple(map(str, r)) for r in method(df, *ARGS).collect())
    want = sorted(tuple(map(str, k + c)) for k, c in GOLDEN)
    assert got == want


def test_hierarchy_counts_broadcast_and_shuffle_agree(spark):
    df = spark.createDataFrame([k for k, _ in GOLDEN] * 3, KEYS)
    a = sorted(map(tuple, hierarchy_counts(df, *ARGS, broadcast_limit=0).collect()), key=str)
    b = sorted(map(tuple, hierarchy_counts(df, *ARGS).collect()), key=str)
    assert a == b


CASTS = [
    ("35.25738891", 35.257389068603516), (" 1.5 ", 1.5), ("1e3", 1000.0), ("", None),
    ("abc", None), ("1,5", None), (None, None), ("1.5f", None), ("1_0", None),
    ("34,894619", None), ("-0.5", -0.5),
]


def test_lenient_float(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASTS], "t string")
    got = [r[0] for r in df.select(lenient_float("t")).collect()]
    for (text, want), g in zip(CASTS, got):
        assert (g is None and want is None) or math.isclose(g, want, rel_tol=1e-7), text
    special = spark.createDataFrame([("NaN",), ("Infinity",), ("-Infinity",)], "t string")
    vals = [r[0] for r in special.select(lenient_float("t")).collect()]
    assert math.isnan(vals[0]) and vals[1] == math.inf and vals[2] == -math.inf


DATES = [
    ("2024-06-10", dt.date(2024, 6, 10)), ("2024-06-10T23:59:00", dt.date(2024, 6, 10)),
    ("2024-6-1", dt.date(2024, 6, 1)), ("2024-06", dt.date(2024, 6, 1)),
    ("2024", dt.date(2024, 1, 1)), ("2024-07-01T08:00:00.000Z", dt.date(2024, 7, 1)),
    ("2024-02-30", None), ("10/06/2024", None), ("", None), (None, None),
    ("2024/06/10", None), (" 2024-06-10 ", dt.date(2024, 6, 10)),
]


def test_lenient_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(lenient_date("t")).collect()]
    assert got == [d for _, d in DATES]


def test_conform_spec_rules(spark):
    df = spark.createDataFrame([("1", "2.5", "x")], "a string, b string, c string")
    out = conform(df, [SpecEntry(1, "a", "string", "x1"), SpecEntry(2, "b", "float", None)])
    assert out.columns == ["c", "x1", "b"]
    assert out.schema["b"].dataType.typeName() == "float"
    assert conform(df, []).columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        conform(df, [SpecEntry(1, "a", "int", "x")])
    with pytest.raises(ValueError, match="'z'"):
        conform(df, [SpecEntry(1, "z", "string", "x")])
    with pytest.raises(ValueError):
        conform(df, [SpecEntry(1, "a", "string", "b")])
    with pytest.raises(ValueError):
        conform(df, [SpecEntry(1, "a", "string", "x"), SpecEntry(2, "b", "string", "X")])


def test_spec_issues():
    entries = [SpecEntry(1, "a", "int", None), SpecEntry(2, "zz", "string", "q"),
               SpecEntry(3, "b", "string", "q"), SpecEntry(4, "A", "string", "w"),
               SpecEntry(5, "c", "string", "d")]
    issues = set(spec_issues(entries, ["a", "b", "c", "d"]))
    assert (1, "unknown_type") in issues and (2, "missing_field") in issues
    assert {(2, "duplicate_output"), (3, "duplicate_output")} <= issues
    assert {(1, "repeated_source"), (4, "repeated_source")} <= issues
    assert (5, "duplicate_output") in issues


def test_decode_body_keeps_number_text():
    kind, recs = decode_body('[{"lat": 45.2470760, "n": 3, "s": " X ", "b": true, "z": null}]')
    assert kind == "array"
    r = recs[0]
    assert as_text(r["lat"]) == "45.2470760" and as_text(r["n"]) == "3"
    assert as_text(r["s"]) == " X " and as_text(r["b"]) == "true" and as_text(r["z"]) is None
    assert decode_body('{"id": "1"}')[0] == "object"
    assert decode_body("[]") == ("array", [])
    assert decode_body('[{"a": 1}, 2]')[0] == "invalid"
    assert decode_body('[{"a": 1}')[0] == "invalid"  # truncated on purpose
    assert decode_body("<html>maintenance</html>")[0] == "invalid"
    assert decode_body(None)[0] == "invalid"


def test_norm_and_host(spark):
    rows = [("  Norvania ",), ("NORVANIA",), ("Bélair  Town",), ("Bélair Town",), ("   ",),
            (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(norm("t")).collect()]
    assert got == ["norvania", "norvania", "bélair town", "bélair town", None, None]
    urls = [("https://www.Foo.example/path",), (" foo.example:8080",), ("http://a.b?x",),
            ("www.",), (None,)]
    hosts = [r[0] for r in spark.createDataFrame(urls, "u string")
             .select(website_host("u")).collect()]
    assert hosts == ["foo.example", "foo.example", "a.b", None, None]


def _brute_points():
    pts = [("a", 10.0, 10.0), ("b", 10.001, 10.001), ("c", 10.0, 10.0), ("d", -33.9, 151.2),
           ("e", 89.9, 0.0), ("f", 89.9, 179.0), ("g", 0.0, 179.999), ("h", 0.0, -179.999),
           ("a", 10.005, 10.0), ("i", 10.0095, 10.0)]
    return pts


def test_spatial_against_brute_force(spark):
    pts = _brute_points()
    df = spark.createDataFrame(pts, "id string, lat double, lon double")
    nn = {(r[0], r[1], r[2]): (r[3], r[4]) for r in
          nearest_neighbours(df, "id", "lat", "lon").collect()}
    within = {(r[0], r[1], r[2]): r[3] for r in
              neighbours_within(df, "id", "lat", "lon", 1.0, "n").collect()}
    for p in pts:
        others = [(haversine_km_py(p[1], p[2], q[1], q[2]), q[0]) for q in pts if q[0] != p[0]]
        best = min(others)
        assert nn[p][0] == best[1] and math.isclose(nn[p][1], best[0], abs_tol=1e-9), p
        assert within[p] == len({i for d, i in others if d <= 1.0}), p


def _jaccard(a, b):
    def g(s):
        return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}
    x, y = g(a), g(b)
    return len(x & y) / len(x | y)


def test_similar_pairs_against_brute_force(spark):
    names = [("1", "north star brewing", "c1"), ("2", "north star brewin", "c1"),
             ("3", "north star brewing", "c2"), ("4", "ab", "c1"), ("5", "ab", "c1"),
             ("6", "south star brewing", "c1"), ("7", "north star brewing co", "c1")]
    df = spark.createDataFrame(names, "id string, name string, city string")
    got = {(r[0], r[1]): r[2] for r in similar_pairs(df, "id", "name", ["city"], 0.8).collect()}
    want = {}
    for a, b in itertools.combinations(names, 2):
        if a[2] == b[2] and a[0] != b[0]:
            s = _jaccard(a[1], b[1])
            if s >= 0.8:
                want[tuple(sorted((a[0], b[0])))] = s
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v)


def test_connected_components(spark):
    keys = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", None),
            ("f", "k4"), ("g", "k4"), ("h", "k4")]
    m = spark.createDataFrame(keys, "id string, k string")
    nodes = m.select(F.col("id").alias("node")).distinct()
    labels = {r[0]: r[1] for r in connected_components(nodes, star_edges(m, "id", "k")).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "e", "f": "f", "g": "f",
                      "h": "f"}


def test_spec_issue_table(spark):
    specs = spark.createDataFrame([
        ("good", 1, "a", "string", "x"), ("good", 2, "b", "float", None),
        ("bad", 1, "a", "int", None), ("bad", 2, "zz", "string", "q"),
        ("bad", 3, "b", "string", "Q"), ("bad", 4, "A", "string", "w"),
        ("bad", 5, "c", "string", "d"), ("bad", 5, "c", "string", "d"),
    ], "spec_name string, entry_no int, name string, type string, rename_to string")
    got = {tuple(r) for r in spec_issue_table(spark, specs, ["a", "b", "c", "d"]).collect()}
    assert got == {("bad", 1, "unknown_type"), ("bad", 2, "missing_field"),
                   ("bad", 2, "duplicate_output"), ("bad", 3, "duplicate_output"),
                   ("bad", 1, "repeated_source"), ("bad", 4, "repeated_source"),
                   ("bad", 5, "duplicate_output")}


def test_exact_median(spark):
    import statistics

    from tierline.operators.quantiles import exact_median
    rows = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 9.0), ("b", 5.0), ("b", None),
            ("c", 3.0), ("c", 1.0), ("c", 2.0), ("c", 2.0), ("c", 2.0), (None, 4.0), (None, 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r[0]: r[1] for r in exact_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = statistics.median(vals)
    assert got == want


def test_batch_parts_compaction(spark):
    from pyspark.sql import types as T

    from tierline.session import new_work_dir
    from tierline.streaming.store import BatchParts
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    parts = BatchParts(spark, new_work_dir(spark, "parts") + "/p", schema)
    parts.append(0, spark.createDataFrame([("a", 1), ("b", 1)], schema))
    parts.append(1, spark.createDataFrame([("a", 2)], schema))
    assert not parts.append(1, spark.createDataFrame([("a", 99)], schema))
    assert parts.compact(["k"]) == 1
    parts.append(2, spark.createDataFrame([("b", 3), ("c", 3)], schema))
    newest = {r.k: r.v for r in parts.newest_per_key(["k"]).collect()}
    assert newest == {"a": 2, "b": 3, "c": 3}
    assert parts.read().count() == 4


def test_norm_of_a_column_without_text(spark):
    df = spark.range(3).select(norm(F.when(F.col("id") < 0, "x")).alias("n"))
    assert [r.n for r in df.collect()] == [None] * 3


def test_similar_pairs_compare_each_text_once(spark):
    """Made-up places: 40 ids for each of two names, and one id listed under both."""
    from tierline.operators import similarity

    names = ["old harbour brewing company", "old harbour brewing company 2"]
    rows = [(f"{n}-{i:02d}", name, "x") for n, name in enumerate(names) for i in range(40)] + [
        ("both", name, "x") for name in names]
    df = spark.createDataFrame(rows, "id string, name string, city string")
    texts = df.select("name", "city").distinct().withColumn("text_no", F.crc32("name"))
    alike = similarity._similar_texts(texts, "name", ["city"], 4, 5)
    assert alike.count() == 3
    got = {(r[0], r[1]): r[2] for r in similar_pairs(df, "id", "name", ["city"], 0.8).collect()}
    assert len(got) == 81 * 80 // 2 and got["0-00", "1-00"] == 25 / 27
    assert got["0-00", "0-01"] == got["0-00", "both"] == got["1-00", "both"] == 1


def test_records_of_large_bodies_come_in_small_batches():
    """Two made-up responses of 3,000 records each, and one without a body."""
    import json

    import pyarrow as pa

    from tierline.sources import api_pages

    body = json.dumps([{"id": str(i), "rank": i} for i in range(3000)])
    pages = pa.RecordBatch.from_pydict({"response_id": [1, 2, 3], "body": [body, None, body]})
    sizes, rows = [], []
    for batch in api_pages._decode_batches(iter([pages])):
        sizes.append(batch.num_rows)
        rows += batch.select(["response_id", "rec_index", "id", "field_kinds"]).to_pylist()
    assert max(sizes) <= api_pages.RECORDS_PER_BATCH and len(rows) == 6001
    assert rows[3000] == {"response_id": 2, "rec_index": None, "id": None, "field_kinds": None}
    assert rows[-1] == {"response_id": 3, "rec_index": 2999, "id": "2999", "field_kinds": ["string", "integer"]}


def test_fields_are_counted_per_response(spark):
    """A made-up response of 500 records gives one row for each field and kind."""
    import json

    from tierline.plans.landing import _field_kinds

    body = json.dumps([{"id": str(i), "rank": i if i % 2 else None} for i in range(500)])
    pages = spark.createDataFrame([(1, "2024-01-01", 200, body)],
                                  "response_id long, dt_extract string, status int, body string")
    got = sorted(tuple(r)[1:] for r in _field_kinds(pages).collect())
    assert got == [("id", "string", 500), ("rank", "integer", 250), ("rank", "null", 250)]
