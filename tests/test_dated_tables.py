"""Dated tables whose dates switch in one step, and tables that SQL knows by name."""

import pytest
from pyspark.sql import functions as F

from tierline.plans import inputs, layers
from tierline.session import new_work_dir
from tierline.sources import dated
from tierline.sources.dated import compact_dates, live_dates, read_dates, replace_dates
from tierline.sources.tables import name_table, replace_table


def rows(spark, *days, n=3, value="old"):
    return spark.createDataFrame([(d, f"{value} {i}") for d in days for i in range(n)], "dt_extract string, v string")


def stored(spark, path):
    schema = rows(spark, "x").schema
    return sorted((r.dt_extract, r.v) for r in read_dates(spark, path, schema).collect())


def as_list(df):
    return sorted(tuple(r) for r in df.collect())


def test_dates_switch_together_or_not_at_all(spark, monkeypatch):
    path = new_work_dir(spark, "dated")
    old = rows(spark, "2024-01-01", "2024-01-02", "not/a date")
    replace_dates(old, path)
    reader = read_dates(spark, path, old.schema)
    new = rows(spark, "2024-01-02", "2024-01-03", value="new")

    broken = new.withColumn("v", F.when(F.col("v") == "new 2", F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        replace_dates(broken, path)
    assert stored(spark, path) == as_list(old)

    def stopped(*_):
        raise RuntimeError("stopped before publishing")
    with monkeypatch.context() as m:
        m.setattr(dated, "replace_table", stopped)
        with pytest.raises(RuntimeError):
            replace_dates(new, path)
    assert stored(spark, path) == as_list(old)

    for _ in range(2):
        replace_dates(new, path, dates=["2024-01-01"])
        assert stored(spark, path) == sorted(as_list(new) + [r for r in as_list(old) if r[0] == "not/a date"])
    assert live_dates(spark, path)["2024-01-01"] is None
    assert as_list(reader) == as_list(old)  # opened before, still whole


def test_a_table_without_rows(spark):
    path = new_work_dir(spark, "dated")
    assert stored(spark, path) == []
    replace_dates(rows(spark), path)
    assert stored(spark, path) == [] and live_dates(spark, path) == {}


def test_old_dates_get_fewer_files(spark):
    path = new_work_dir(spark, "dated")
    old = rows(spark, "2024-01-01", "2024-01-02", "2024-01-03", n=40)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 7)
    try:
        replace_dates(old, path)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")

    def files():
        names = read_dates(spark, path, old.schema).inputFiles()
        return {d: {f for f in names if d in f} for d in live_dates(spark, path)}

    before = files()
    assert compact_dates(spark, path, old.schema) == ["2024-01-01", "2024-01-02"]
    after = files()
    assert [len(f) for f in before.values()] == [6, 6, 6] and [len(f) for f in after.values()] == [1, 1, 6]
    assert after["2024-01-03"] == before["2024-01-03"] and stored(spark, path) == as_list(old)
    assert compact_dates(spark, path, old.schema) == [] and files() == after


def test_names_move_to_the_newest_complete_version(spark):
    path = new_work_dir(spark, "named") + "/t"
    replace_table(rows(spark, "a"), path)
    name_table(spark, "tests_named.t", path)
    broken = rows(spark, "b").withColumn("v", F.raise_error(F.lit("stopped")))
    with pytest.raises(Exception, match="stopped"):
        replace_table(broken, path)
    name_table(spark, "tests_named.t", path)
    assert spark.sql("SELECT * FROM tests_named.t").count() == 3
    replace_table(spark.range(2), path)
    name_table(spark, "tests_named.t", path)
    assert as_list(spark.sql("SELECT * FROM tests_named.t")) == [(0,), (1,)]


def test_a_failed_publish_leaves_both_names(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    report = layers.named_tables_report(spark, root)
    want = as_list(report.select("id_place", "qt_total_type"))
    assert len(want) == inputs.latest_records(spark, root).count()

    def stopped(*_):
        raise RuntimeError("no summary")
    monkeypatch.setattr(layers, "publish_summary", stopped)
    with pytest.raises(RuntimeError):
        layers.publish_layers(inputs.latest_records(spark, root).limit(1), inputs.column_specs(spark, root),
                              new_work_dir(spark, "named"))
    assert as_list(spark.sql(layers.PLACE_REPORT_QUERY).select("id_place", "qt_total_type")) == want
