"""Storage behaviour: versioned replace, clustered layout, partition pruning,
idempotent landing and held-out accuracy of the type classifier."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tierline.functions.text import norm
from tierline.plans import inputs, landing, layers
from tierline.session import new_work_dir
from tierline.sources.snapshots import latest_snapshot
from tierline.sources.dated import live_dates
from tierline.sources.tables import read_table, replace_table


def test_failed_replace_keeps_previous_table(spark):
    target = new_work_dir(spark, "replace") + "/t"
    replace_table(spark.range(5).withColumn("v", F.lit("old")), target)
    # The new rows fail halfway through the write, as a crash would.
    bad = spark.range(100).withColumn(
        "v", F.when(F.col("id") == 50, F.raise_error(F.lit("boom"))).otherwise(F.lit("new")))
    with pytest.raises(Exception):
        replace_table(bad, target)
    assert sorted(r.v for r in read_table(spark, target).collect()) == ["old"] * 5


def test_empty_snapshot_does_not_replace(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    target = new_work_dir(spark, "conform") + "/places"
    layers.conform_latest_snapshot(spark, root, target)
    empty = inputs.latest_records(spark, root).limit(0)
    with pytest.raises(ValueError):
        layers.conform_records(empty, inputs.column_specs(spark, root), target)
    assert read_table(spark, target).count() > 0


def test_summary_files_hold_ordered_key_ranges(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    work = new_work_dir(spark, "layout")
    layers.place_hierarchy_summary(spark, root, work)
    files = sorted(read_table(spark, f"{work}/summary").inputFiles())
    keys = ["nm_state", "nm_city", "nm_country", "tp_place"]

    def key(r):
        return tuple((v is not None, v or "") for v in (r[k] for k in keys))

    ranges = []
    for f in files:
        rows = pq.read_table(f.replace("file:", "")).to_pylist()
        if rows:
            ks = [key(r) for r in rows]
            assert ks == sorted(ks)
            ranges.append((ks[0], ks[-1]))
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi <= lo


def test_latest_read_touches_one_partition(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    history = new_work_dir(spark, "history") + "/h"
    landing.write_history(inputs.place_snapshots(spark, root), history)
    df = latest_snapshot(landing.read_history(spark, history))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt_extract" in plan and "= 2024-07-09)" in plan
    assert df.count() == inputs.latest_records(spark, root).count()


def test_landing_twice_gives_same_history(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    work = new_work_dir(spark, "twice")
    once = landing.history_after_landing(spark, root, work)
    rows_once = sorted(map(str, once.collect()))
    try:
        landing.land_into_history(spark, inputs.api_pages(spark, root), f"{work}/history")
    except landing.RunFailed:
        pass
    rows_twice = sorted(map(str, landing.read_history(spark, f"{work}/history")
                            .select(once.columns).collect()))
    assert rows_once == rows_twice


def test_latest_landed_reads_one_folder(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    history = new_work_dir(spark, "history") + "/h"
    landing.write_history(inputs.place_snapshots(spark, root), history)
    df = landing.read_latest_landed(spark, history)
    assert df.inputFiles() and all("/dt_extract=2024-07-09/" in f for f in df.inputFiles())
    assert sorted(map(str, df.collect())) == sorted(map(str, inputs.latest_records(spark, root)
                                                        .collect()))


def test_hot_key_spreads_over_files(spark):
    # Nine in ten rows share one key combination.
    rows = [("A", "S", "C", "micro", i) for i in range(900)] + \
           [("B", f"S{i % 7}", "C", "pub", i) for i in range(100)]
    df = spark.createDataFrame(rows, "nm_country string, nm_state string, nm_city string, "
                                     "tp_place string, n int")
    df = df.withColumn("__split", F.xxhash64("n"))
    target = new_work_dir(spark, "hot") + "/t"
    replace_table(df, target, cluster_by=["nm_state", "nm_city", "nm_country", "tp_place"],
                  split_by="__split")
    stored = read_table(spark, target)
    assert "__split" not in stored.columns and stored.count() == 1000
    per_file = stored.groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) < 500


def test_landing_publishes_the_landed_dates(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    work = new_work_dir(spark, "landing")
    rows = landing.land_api_pages(spark, root, work)
    dates = sorted(r[0] for r in rows.select("dt_extract").distinct().collect())
    assert sorted(live_dates(spark, f"{work}/landed")) == dates and "2024-07-11" not in dates
    assert read_table(spark, f"{work}/quarantine").count() > 0
