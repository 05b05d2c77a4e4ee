"""Corrections after the fact: landings taken back, figures restated after
late rows, days rebuilt that never landed, and damaged coordinates."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierline.functions.casts import iso_date, lenient_float
from tierline.functions.geo import haversine_km, valid_position
from tierline.functions.text import norm
from tierline.operators.conform import conform, load_spec
from tierline.operators.quantiles import exact_median
from tierline.places import CONFORMED_CATEGORY, CONFORMED_LEVELS, CONTENT_FIELDS, RECORD_FIELDS
from tierline.plans import inputs
from tierline.plans.history import CONFORMED_HISTORY_SQL
from tierline.plans.landing import (RunFailed, decoded_pages, land_into_history, read_history, read_latest_landed,
                                    write_history)
from tierline.plans.layers import publish_layers
from tierline.session import broadcast_if_small, checkpointed, new_work_dir
from tierline.sources.api_pages import classify_responses
from tierline.sources.dated import live_dates, read_dates, replace_dates, restore_dates

log = logging.getLogger(__name__)


# --- taking a landing back -------------------------------------------------

def undo_landing(spark: SparkSession, history_path: str, run_date: str, column_specs: DataFrame,
                 work: str) -> DataFrame:
    """Give ``run_date`` the rows it had before it landed last, and publish again.

    Readers of the history see the date before or after the change.  The
    conformed table and the summary under ``work`` follow from the newest
    date then left.  A job that stopped can simply be run again.  Returns the
    published summary.
    """
    if not restore_dates(spark, history_path, [run_date]):
        log.warning("no landing of %s to take back", run_date)
    return publish_layers(read_latest_landed(spark, history_path), column_specs, work)


def undo_landed_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land the API runs into the history, take the newest one back and return the history."""
    work = work or new_work_dir(spark, "undo")
    history = f"{work}/history"
    write_history(inputs.place_snapshots(spark, root), history)
    before = live_dates(spark, history)
    try:
        land_into_history(spark, inputs.api_pages(spark, root), history, f"{work}/quarantine")
    except RunFailed as err:
        log.warning("%s", err)
    landed = [d for d, folder in live_dates(spark, history).items() if d not in before or before[d] != folder]
    if landed:
        undo_landing(spark, history, max(landed), inputs.column_specs(spark, root), work)
    return read_history(spark, history).select("dt_extract", *RECORD_FIELDS)


# --- figures restated after late rows --------------------------------------

def summary_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Summary counts as first published and as they are now, where late rows changed them.

    A date's summary is first published at the midnight that ends the date;
    rows landed from then on are late.  Rows without a landing time count as
    published.
    """
    rows = (inputs.place_snapshots(spark, root).withColumn("__d", iso_date("dt_extract"))
            .where(F.col("__d").isNotNull()))
    late = F.coalesce(F.col("landed_at") >= F.date_add("__d", 1).cast("timestamp_ntz"), F.lit(False))
    conformed = conform(rows.withColumn("__late", late).select("__d", "__late", *RECORD_FIELDS),
                        load_spec(inputs.column_specs(spark, root), "places"))
    keys = [*CONFORMED_LEVELS, CONFORMED_CATEGORY]
    return (conformed.groupBy(F.col("__d").alias("dt_extract"), *keys)
            .agg(F.count_if(~F.col("__late")).alias("qt_rows_published"), F.count(F.lit(1)).alias("qt_rows_now"))
            .where("qt_rows_now > qt_rows_published"))


SUMMARY_RESTATEMENTS_SQL = "WITH conformed AS (" + CONFORMED_HISTORY_SQL.replace(
    "SELECT snapshot_date AS dt_extract,", "SELECT landed_at, snapshot_date AS dt_extract,") + """)
SELECT dt_extract, nm_country, nm_state, nm_city, tp_place,
  count(*) FILTER (WHERE landed_at < dt_extract + INTERVAL 1 DAY) AS qt_rows_published,
  count(*) AS qt_rows_now
FROM conformed GROUP BY ALL
HAVING count(*) FILTER (WHERE landed_at >= dt_extract + INTERVAL 1 DAY) > 0"""


# --- days that never landed ------------------------------------------------

#: Tables with one row a day are broadcast up to this size (270 years).
MAX_BROADCAST_DAYS = 100_000


def missing_days(dates: DataFrame) -> DataFrame:
    """(day, previous, next) for each calendar day between two of the given ``snapshot_date``.

    The window runs over distinct dates, one row a day.
    """
    following = F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    return (dates.distinct().withColumn("next", following).where(F.datediff("next", "snapshot_date") > 1)
            .select(F.explode(F.sequence(F.date_add("snapshot_date", 1), F.date_sub("next", 1))).alias("day"),
                    F.col("snapshot_date").alias("previous"), "next"))


def _one_record(rows: DataFrame) -> DataFrame:
    """The record that stands for an id on a date: stored last, then the greatest."""
    order = ["stored_at", "response_id", "rec_index", *CONTENT_FIELDS]
    return (rows.where("id IS NOT NULL").groupBy("snapshot_date", "id").agg(F.max(F.struct(*order)).alias("r"))
            .select("snapshot_date", "id", *[f"r.{f}" for f in CONTENT_FIELDS]))


def rebuild_missing_days(snapshots: DataFrame, pages: DataFrame) -> DataFrame:
    """Records for every calendar day without a snapshot, with their ``source``.

    What the day's failed run did serve comes first ('served').  Other places
    are 'carried' when the snapshots before and after the gap both list them,
    with their record from before.  A date that landed from ``pages`` counts
    with its landed records only.
    """
    decoded = decoded_pages(pages)
    accepted = (checkpointed(classify_responses(pages, decoded)).where("accepted")
                .withColumn("snapshot_date", iso_date("dt_extract")).where("snapshot_date IS NOT NULL"))
    landed = accepted.where("landed").select("snapshot_date").distinct()
    responses = (accepted.select("response_id", "snapshot_date", "landed", F.col("fetched_at").alias("stored_at"))
                 .join(decoded.where("rec_index IS NOT NULL").select("response_id", "rec_index", *RECORD_FIELDS),
                       "response_id"))
    stored = (snapshots.withColumn("snapshot_date", iso_date("dt_extract")).where("snapshot_date IS NOT NULL")
              .select("snapshot_date", F.col("landed_at").alias("stored_at"),
                      F.lit(None).cast("long").alias("response_id"), F.lit(None).cast("int").alias("rec_index"),
                      *RECORD_FIELDS))
    gaps = checkpointed(missing_days(stored.select("snapshot_date").unionByName(landed)))

    def days(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, MAX_BROADCAST_DAYS)

    served = checkpointed(_one_record(responses.where("NOT landed").join(
        days(gaps.select(F.col("day").alias("snapshot_date"))), "snapshot_date", "left_semi")))
    sides = gaps.select("previous", "next").distinct()
    edges = sides.select(F.explode(F.array("previous", "next")).alias("snapshot_date")).distinct()
    around = (stored.join(days(landed), "snapshot_date", "left_anti")
              .unionByName(responses.where("landed").select(*stored.columns))
              .join(days(edges), "snapshot_date", "left_semi"))
    records = checkpointed(_one_record(around))
    after = records.select(F.col("snapshot_date").alias("next"), "id")
    carried = (records.withColumnRenamed("snapshot_date", "previous").join(days(sides), "previous")
               .join(after, ["next", "id"], "left_semi").join(days(gaps), ["previous", "next"])
               .withColumnRenamed("day", "snapshot_date")
               .join(served.select("snapshot_date", "id"), ["snapshot_date", "id"], "left_anti"))
    return (served.withColumn("source", F.lit("served"))
            .unionByName(carried.select(*served.columns, F.lit("carried").alias("source")))
            .select(F.col("snapshot_date").cast("string").alias("dt_extract"), *RECORD_FIELDS, "source"))


def missing_day_snapshots(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rebuild the days without a snapshot, stored by date in a table of their own."""
    table = (work or new_work_dir(spark, "rebuilt")) + "/rebuilt_days"
    rebuilt = rebuild_missing_days(inputs.place_snapshots(spark, root), inputs.api_pages(spark, root))
    replace_dates(rebuilt, table)
    return read_dates(spark, table, rebuilt.schema)


# --- damaged coordinates ---------------------------------------------------

CITY = ["__country", "__state", "__city"]


def _readings(lat: Column, lon: Column) -> list[tuple[str, Column, Column]]:
    """Ways to read a pair of coordinate texts, the likeliest first."""
    lat_point, lon_point = (F.regexp_replace(c, ",", ".") for c in (lat, lon))
    pairs = [("given", lat, lon), ("comma", lat_point, lon_point), ("swapped", lon, lat),
             ("comma_swapped", lon_point, lat_point)]
    return [(name, lenient_float(a), lenient_float(b)) for name, a, b in pairs]


def repaired_coordinates(records: DataFrame, max_km: float = 50.0) -> DataFrame:
    """(id, latitude, longitude, fix) for every row of ``records``.

    The texts may have a decimal comma or be exchanged.  The first reading
    within ``max_km`` of the city's median position wins and ``fix`` names it.
    Without one, or without a known city, usable coordinates stay as given,
    others are NULL, and ``fix`` is 'none'.  The medians come from coordinates
    that are usable as given.
    """
    rows = checkpointed(records.select("id", "latitude", "longitude", *[
        norm(name).alias(key) for name, key in zip(["country", "state", "city"], CITY)]))
    readings = _readings(F.col("latitude"), F.col("longitude"))
    _, lat, lon = readings[0]
    usable = rows.dropna(subset=CITY).where(valid_position(lat, lon)).select(
        *CITY, lat.alias("lat"), lon.alias("lon"))
    centres = exact_median(usable, CITY, "lat", "c_lat").join(exact_median(usable, CITY, "lon", "c_lon"), CITY)
    fits = [F.when(valid_position(a, b) & (haversine_km(a, b, "c_lat", "c_lon") <= max_km),
                   F.struct(a.alias("latitude"), b.alias("longitude"), F.lit(name).alias("fix")))
            for name, a, b in readings]
    given = valid_position(lat, lon)
    as_given = F.struct(F.when(given, lat).alias("latitude"), F.when(given, lon).alias("longitude"),
                        F.lit("none").alias("fix"))
    return rows.join(centres, CITY, "left").select("id", F.coalesce(*fits, as_given).alias("r")).select("id", "r.*")


def repair_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of the newest snapshot, with swapped and comma readings recovered."""
    return repaired_coordinates(inputs.latest_records(spark, root))
