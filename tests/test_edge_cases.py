"""Cases that once lost or kept rows wrongly; all rows are made up for the tests."""

import datetime as dt
import http.client
import io
import json
import urllib.error
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierline.operators.similarity import similar_pairs
from tierline.places import RECORD_FIELDS
from tierline.plans import inputs, operations
from tierline.plans.chain import merge_into_current
from tierline.plans.landing import (HISTORY_SCHEMA, LANDED_SCHEMA, land_into_history, land_pages, read_history,
                                    write_history)
from tierline.sources.dated import read_dates
from tierline.sources.snapshots import latest_label, latest_snapshot
from tierline.sources.tables import read_table, replace_table
from tierline.streaming import jobs


def snapshot(spark, ids, day="2024-01-01", landed=dt.datetime(2024, 1, 1)):
    rows = [(i, *[None] * (len(RECORD_FIELDS) - 1), landed, day) for i in ids]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_the_last_of_many_quick_replacements_is_read(spark, tmp_path):
    for i in range(15):
        replace_table(spark.range(i, i + 1), str(tmp_path))
        assert read_table(spark, str(tmp_path)).first()[0] == i


def test_pairs_at_exactly_the_threshold_are_found(spark):
    # Five and four of the five grams: 4/5.
    rows = spark.createDataFrame([("a", "abcdefg", "x"), ("b", "abcdef", "x"), ("c", "zzzz", "x")],
                                 "id string, name string, city string")
    got = similar_pairs(rows, "id", "name", ["city"], 0.8).collect()
    assert [(r.id_a, r.id_b, r.similarity) for r in got] == [("a", "b", 0.8)]


def test_a_label_with_a_line_feed_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-02",), ("2024-01-03\n",)], "dt_extract string")
    assert latest_label(rows) == "2024-01-02"


def test_records_of_one_landing_time_in_many_files_all_pass(spark, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    for i in ("a", "b", "c", "a"):
        snapshot(spark, [i]).coalesce(1).write.mode("append").parquet(source)
    for days in (6, 9):
        snapshot(spark, ["a"], landed=dt.datetime(2024, 1, 1 + days)).coalesce(1).write.mode(
            "append").parquet(source)
    got = jobs.run_dedupe_records(spark, source, HISTORY_SCHEMA, work).collect()
    assert sorted((r.id, r.first_landed.day) for r in got) == [("a", 1), ("a", 10), ("b", 1), ("c", 1)]


def test_a_landed_date_without_records_replaces_the_old_rows(spark, tmp_path):
    history = str(tmp_path / "history")
    write_history(snapshot(spark, ["a"], "2024-01-01").unionByName(snapshot(spark, ["b"], "2024-01-02")), history)
    page = [(1, "2024-01-02", "http://api.example/p?page=1", 1, dt.datetime(2024, 1, 3), 200, "application/json",
             json.dumps([]))]
    pages = spark.createDataFrame(page, "response_id long, dt_extract string, url string, page int, "
                                  "fetched_at timestamp_ntz, status int, content_type string, body string")
    assert land_into_history(spark, pages, history) == ["2024-01-02"]
    assert [r.id for r in read_history(spark, history).collect()] == ["a"]
    landed = str(tmp_path / "landed")
    full = pages.withColumn("body", F.lit('[{"id": "c"}]'))
    for responses, ids in ((full, ["c"]), (pages, [])):
        assert land_pages(spark, responses, landed, str(tmp_path / "unused")) == ["2024-01-02"]
        assert [r.id for r in read_dates(spark, landed, LANDED_SCHEMA).collect()] == ids


def test_merging_a_null_id_twice_changes_nothing(spark):
    landed = snapshot(spark, [None, "a"]).drop("landed_at").withColumns(
        {"fetched_at": F.lit(dt.datetime(2024, 1, 1)), "response_id": F.lit(1), "rec_index": F.lit(0)})
    current = (snapshot(spark, ["b"]).select(*RECORD_FIELDS)
               .withColumns({"last_seen": F.lit(dt.date(2023, 1, 1)), "active": F.lit(False)}))
    once = merge_into_current(current, landed, dt.date(2024, 1, 1))
    twice = merge_into_current(once, landed, dt.date(2024, 1, 1))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    assert once.count() == 3


def test_text_casts_and_date_stamp(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    records = latest_snapshot(inputs.place_snapshots(spark, root)).collect()
    texts = operations.cast_string(spark, root)
    assert texts.schema["cd_postal_code"].dataType.simpleString() == "string"
    assert (Counter((r.id, r.postal_code, r.cd_postal_code) for r in texts.collect())
            == Counter((r.id, r.postal_code, r.postal_code) for r in records))
    stamped = operations.extract_date_stamp(spark, root, "2024-02-03").collect()
    assert Counter((r.id, r.name, r.dt_extract) for r in stamped) == Counter((r.id, r.name, "2024-02-03") for r in records)
