"""Single operators of the daily chain, each run on its own over the newest
snapshot: projections, casts, the run-date stamp, JSON snapshots, SQL
materialisation and the seven per-row counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.casts import cast_to
from tierline.operators.summary import count_specs, partition_count
from tierline.places import RECORD_FIELDS
from tierline.plans import inputs
from tierline.session import new_work_dir
from tierline.sources.json_snapshots import read_latest_json_snapshot, write_json_snapshot
from tierline.sources.snapshots import (CONFORMED_LATEST_SQL, FLOAT_RULE_SQL, LATEST_SNAPSHOT_SQL, latest_label,
                                        snapshot_rows, valid_label)
from tierline.sources.tables import materialize

DIMENSIONS = ["nm_country", "nm_state", "nm_city", "tp_place"]
COUNTS = dict(count_specs(DIMENSIONS[:3], "tp_place", ["country", "state", "city"], "type"))


def project_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """The four location and type columns of every conformed row, repeats kept."""
    return inputs.conformed_latest(spark, root).select(*DIMENSIONS)


def cast_string(spark: SparkSession, root: str) -> DataFrame:
    """Place ids and postal codes cast to text (unchanged, NULL stays NULL)."""
    r = inputs.latest_records(spark, root)
    return r.select("id", "postal_code", cast_to("postal_code", "string").alias("cd_postal_code"))


def cast_float(spark: SparkSession, root: str) -> DataFrame:
    """Raw coordinates beside their lenient 32-bit float values."""
    r = inputs.latest_records(spark, root)
    return r.select("id", "latitude", "longitude",
                    cast_to("latitude", "float").alias("ft_latitude"),
                    cast_to("longitude", "float").alias("ft_longitude"))


def cast_date(spark: SparkSession, root: str) -> DataFrame:
    """Raw change times beside their lenient date values."""
    r = inputs.latest_records(spark, root)
    return r.select("id", "updated_at", cast_to("updated_at", "date").alias("dt_updated"))


def extract_date_stamp(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """The newest snapshot's records stamped with one run date (default today)."""
    stamp = run_date or date.today().isoformat()
    return inputs.latest_records(spark, root).withColumn(
        "dt_extract", F.date_format(F.lit(stamp).cast("date"), "yyyy-MM-dd"))


def snapshot_sink(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Land the two newest snapshots (or the only one) as dated JSON Lines and read the newest back.

    Every field is written, so a field that is NULL in every record survives
    the re-read; the newest date wins and only its folder is read.
    """
    history = inputs.place_snapshots(spark, root)
    target = target or new_work_dir(spark, "json_snapshots") + "/places"
    newest = latest_label(history)
    older = history.where(valid_label("dt_extract") & (F.col("dt_extract") < F.lit(newest))).agg(
        F.max("dt_extract")).first()[0]
    for label in filter(None, (older, newest)):
        write_json_snapshot(snapshot_rows(history, label), target, label)
    schema = inputs.place_snapshots(spark, root).select(*RECORD_FIELDS).schema
    return read_latest_json_snapshot(spark, target, "lines", schema=schema)


SUMMARY_QUERY = """
WITH combos AS (
  SELECT nm_country, nm_state, nm_city, tp_place, count(*) AS n FROM {table} GROUP BY ALL),
totals AS (
  SELECT c.nm_country, c.nm_state, c.nm_city, c.tp_place, c.n AS qt_total_city_and_type,
    st.n AS qt_total_state_and_type, ct.n AS qt_total_country_and_type, i.n AS qt_total_city,
    s.n AS qt_total_state, o.n AS qt_total_country, t.n AS qt_total_type
  FROM combos c
  JOIN (SELECT nm_country, nm_state, tp_place, sum(n) AS n FROM combos GROUP BY ALL) st
    ON c.nm_country <=> st.nm_country AND c.nm_state <=> st.nm_state AND c.tp_place <=> st.tp_place
  JOIN (SELECT nm_country, tp_place, sum(n) AS n FROM combos GROUP BY ALL) ct
    ON c.nm_country <=> ct.nm_country AND c.tp_place <=> ct.tp_place
  JOIN (SELECT nm_country, nm_state, nm_city, sum(n) AS n FROM combos GROUP BY ALL) i
    ON c.nm_country <=> i.nm_country AND c.nm_state <=> i.nm_state AND c.nm_city <=> i.nm_city
  JOIN (SELECT nm_country, nm_state, sum(n) AS n FROM combos GROUP BY ALL) s
    ON c.nm_country <=> s.nm_country AND c.nm_state <=> s.nm_state
  JOIN (SELECT nm_country, sum(n) AS n FROM combos GROUP BY ALL) o ON c.nm_country <=> o.nm_country
  JOIN (SELECT tp_place, sum(n) AS n FROM combos GROUP BY ALL) t ON c.tp_place <=> t.tp_place)
SELECT t.* FROM {table} p JOIN totals t ON p.nm_country <=> t.nm_country AND p.nm_state <=> t.nm_state
  AND p.nm_city <=> t.nm_city AND p.tp_place <=> t.tp_place"""


def materialize_query(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Materialise a summary written as SQL text into a clustered table.

    The SQL reads the conformed newest snapshot through a temporary view;
    the result replaces the target table (clustered by state, city, country
    and type) and is read back as stored.
    """
    view = f"conformed_places_{abs(hash(root)) % 10 ** 8}"
    inputs.conformed_latest(spark, root).createOrReplaceTempView(view)
    target = target or new_work_dir(spark, "materialized") + "/summary"
    return materialize(spark, SUMMARY_QUERY.format(table=view), target,
                       cluster_by=["nm_state", "nm_city", "nm_country", "tp_place"])


def _count(spark: SparkSession, root: str, name: str) -> DataFrame:
    rows = project_dimensions(spark, root)
    return partition_count(rows, COUNTS[name], name)


def count_by_city_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each row's city, state, country and type."""
    return _count(spark, root, "qt_total_city_and_type")


def count_by_state_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each row's state, country and type."""
    return _count(spark, root, "qt_total_state_and_type")


def count_by_country_and_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each row's country and type."""
    return _count(spark, root, "qt_total_country_and_type")


def count_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each row's city, state and country."""
    return _count(spark, root, "qt_total_city")


def count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each row's state and country."""
    return _count(spark, root, "qt_total_state")


def count_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each row's country."""
    return _count(spark, root, "qt_total_country")


def count_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Rows sharing each row's type, across all countries."""
    return _count(spark, root, "qt_total_type")


# DuckDB SQL stating what the projection, cast and count jobs return.
PROJECT_DIMENSIONS_SQL = ("WITH " + CONFORMED_LATEST_SQL
                          + " SELECT nm_country, nm_state, nm_city, tp_place FROM conformed")

CAST_FLOAT_SQL = "WITH " + LATEST_SNAPSHOT_SQL + """
SELECT id, latitude, longitude, """ + FLOAT_RULE_SQL.format(c="latitude") + """ AS ft_latitude,
  """ + FLOAT_RULE_SQL.format(c="longitude") + """ AS ft_longitude FROM latest"""


def _count_sql(name: str) -> str:
    keys = ", ".join(COUNTS[name])
    return ("WITH " + CONFORMED_LATEST_SQL + f"""
SELECT nm_country, nm_state, nm_city, tp_place, count(*) OVER (PARTITION BY {keys}) AS {name}
FROM conformed""")


COUNT_BY_CITY_AND_TYPE_SQL = _count_sql("qt_total_city_and_type")
COUNT_BY_STATE_AND_TYPE_SQL = _count_sql("qt_total_state_and_type")
COUNT_BY_COUNTRY_AND_TYPE_SQL = _count_sql("qt_total_country_and_type")
COUNT_BY_CITY_SQL = _count_sql("qt_total_city")
COUNT_BY_STATE_SQL = _count_sql("qt_total_state")
COUNT_BY_COUNTRY_SQL = _count_sql("qt_total_country")
COUNT_BY_TYPE_SQL = _count_sql("qt_total_type")
