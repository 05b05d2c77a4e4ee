"""Source tables and the derived inputs most jobs share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierline.operators.conform import conform, load_spec
from tierline.sources.snapshots import latest_snapshot
from tierline.sources.tables import read_source


def place_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "place_snapshots")


def api_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "api_pages")


def fetch_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "fetch_requests")


def column_specs(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "column_specs")


def latest_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of the newest valid snapshot date of ``place_snapshots``."""
    return latest_snapshot(place_snapshots(spark, root))


def conformed_latest(spark: SparkSession, root: str, spec_name: str = "places") -> DataFrame:
    """The newest snapshot conformed by a named spec (not stored)."""
    return conform(latest_records(spark, root), load_spec(column_specs(spark, root), spec_name))
