"""Streams whose files come late, and streams stopped between two steps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tierline.plans import inputs
from tierline.session import new_work_dir
from tierline.sources.api_pages import decode_responses
from tierline.streaming import jobs
from tierline.streaming.store import BatchParts


def test_late_responses_count(spark):
    """Made-up responses of hours 1, 9, 10 and then 2, one file each, with a restart before the last two."""
    work = new_work_dir(spark, "monitor")
    for hours in ((1, 9), (10, 2)):
        for hour in hours:
            row = [(hour, "2024-01-01", "u", 1, dt.datetime(2024, 1, 1, hour, 30), 200, None, "ab")]
            spark.createDataFrame(row, jobs.RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/source")
        out = jobs.run_fetch_monitor(spark, f"{work}/source", work)
    got = sorted((r.window_start.hour, r.status, r.responses, r.bytes) for r in out.collect())
    assert got == [(h, 200, 1, 2) for h in (1, 2, 9, 10)]


def test_only_the_newest_date_is_stored_for_the_summary(spark, data_dir):
    root, work = f"{data_dir}/sf0.001", new_work_dir(spark, "newest")
    rows, specs = inputs.place_snapshots(spark, root), inputs.column_specs(spark, root)
    record = (rows.limit(1).withColumn("dt_extract", F.explode(F.array(*map(F.lit, ("2024-01-01", "2024-01-02", "soon")))))
              .select(rows.columns))
    record.coalesce(1).write.parquet(f"{work}/source")
    assert jobs.run_hierarchy_summary(spark, f"{work}/source", rows.schema, specs, work).count() == 1
    stored = BatchParts(spark, f"{work}/rows", jobs.LATEST_SCHEMA).read()
    assert [r.dt_extract for r in stored.collect()] == ["2024-01-02"]


def test_a_date_decodes_only_its_own_responses(spark, monkeypatch):
    """Made-up responses of two dates that arrive together; one body is cut off."""
    work, seen = new_work_dir(spark, "landing"), []
    at = dt.datetime(2024, 1, 3)
    pages = [(1, "2024-01-01", "u", 1, at, 200, None, '[{"id": 1}, {"id": 2}]'), (2, "2024-01-02", "u", 1, at, 200, None, '[{"id"'),
             (3, "2024-01-02", "u", 1, at, 200, None, '{"id": 3}')]
    spark.createDataFrame(pages, jobs.RESPONSE_SCHEMA).coalesce(1).write.parquet(f"{work}/source")

    def decode(some):
        seen.append(sorted(r.response_id for r in some.select("response_id").collect()))
        return decode_responses(some)

    monkeypatch.setattr(jobs, "decode_responses", decode)
    got = jobs.run_land_api_pages(spark, f"{work}/source", work).collect()
    assert sorted((r.response_id, r.rec_index, r.id) for r in got) == [(1, 0, "1"), (1, 1, "2"), (3, 0, "3")]
    assert sorted(seen) == [[1], [2, 3]]
    bad = BatchParts(spark, f"{work}/quarantine", jobs.QUARANTINE_SCHEMA).read().collect()
    assert [(r.response_id, r.reason) for r in bad] == [(2, "bad_body")]
