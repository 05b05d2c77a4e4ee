"""Dated JSON snapshots: landing, replacing a date, reading the newest."""

import os

import pytest

from tierline.session import new_work_dir
from tierline.sources.json_snapshots import read_latest_json_snapshot, write_json_snapshot

SCHEMA = "id string, name string, postal_code string, latitude string, address_3 string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_land_and_read_latest(spark):
    path = new_work_dir(spark, "js") + "/places"
    write_json_snapshot(_rows(spark, [("1", "A", "01234", "1.5", None)] * 3), path, "2024-06-10")
    write_json_snapshot(_rows(spark, [("2", "Bélair Ölhaus", "01234", None, None),
                                      ("3", "C", None, "35,2", None)]), path, "2024-06-11")
    got = read_latest_json_snapshot(spark, path)
    assert sorted(map(tuple, got.select("id", "name", "postal_code").collect()),
                  key=str) == sorted([("2", "Bélair Ölhaus", "01234"), ("3", "C", None)], key=str)
    assert "address_3" in got.columns
    write_json_snapshot(_rows(spark, [("4", "D", None, None, None)]), path, "2024-06-11")
    assert [r.id for r in read_latest_json_snapshot(spark, path).collect()] == ["4"]
    old = spark.read.json(f"{path}/dt_extract=2024-06-10")
    assert old.count() == 3


def test_empty_newest_snapshot_does_not_fall_back(spark):
    path = new_work_dir(spark, "js") + "/places"
    write_json_snapshot(_rows(spark, [("1", "A", None, None, None)]), path, "2024-06-10")
    write_json_snapshot(_rows(spark, []), path, "2024-06-11")
    assert read_latest_json_snapshot(spark, path).count() == 0


def test_no_dated_folder(spark):
    with pytest.raises(FileNotFoundError):
        read_latest_json_snapshot(spark, new_work_dir(spark, "js") + "/none")


def _write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_document_layout(spark):
    path = new_work_dir(spark, "js").replace("file:", "") + "/places"
    _write_text(f"{path}/dt_extract=2024-06-10", "a.json",
                '[\n  {"id": "1", "latitude": "1.5"},\n  {"id": "2", "latitude": null}\n]')
    _write_text(f"{path}/dt_extract=2024-06-11", "a.json", '{"id": "9", "latitude": "2"}')
    _write_text(path, "notes.txt", "not a snapshot")
    assert [r.id for r in read_latest_json_snapshot(spark, path, "document").collect()] == ["9"]
    # A document cut short on purpose must fail the read, not become NULL rows.
    _write_text(f"{path}/dt_extract=2024-06-12", "a.json", '[{"id": "1", "lat')
    with pytest.raises(Exception):
        read_latest_json_snapshot(spark, path, "document").collect()
