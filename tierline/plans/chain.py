"""The daily chain and its maintenance jobs: land, conform and publish in
order; merge landed runs into the current-state table; restart an
interrupted landing."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.casts import iso_date
from tierline.places import RECORD_FIELDS
from tierline.plans import inputs
from tierline.plans.history import last_known_state
from tierline.plans.landing import (RunFailed, classify_responses, decoded_pages,
                                    land_into_history, landed_records, read_history,
                                    read_latest_landed, write_history)
from tierline.plans.layers import publish_layers
from tierline.session import checkpointed, new_work_dir
from tierline.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

# --- current state ----------------------------------------------------------

CURRENT_COLUMNS = [*RECORD_FIELDS, "last_seen", "active"]


def merge_into_current(current: DataFrame, landed: DataFrame, latest_date) -> DataFrame:
    """Upsert landed records into a current-state table keyed by id.

    For each id the record of its newest landed date (ties: latest fetch,
    greatest response id, greatest record index) replaces the current row
    only when that date is newer than ``last_seen``; new ids are inserted and
    other ids keep their row.  ``active`` is recomputed against
    ``latest_date``.  Merging the same rows twice changes nothing.
    """
    order = F.struct(F.col("dt_extract").cast("date").alias("d"), "fetched_at", "response_id",
                     "rec_index", *[F.col(f).alias(f) for f in RECORD_FIELDS])
    updates = (landed.groupBy("id").agg(F.max(order).alias("u"))
               .select("id", *[F.col(f"u.{f}").alias(f"u_{f}") for f in RECORD_FIELDS[1:]],
                       F.col("u.d").alias("u_date")))
    updates = updates.withColumnRenamed("id", "u_id")
    merged = (current.join(updates, F.col("id").eqNullSafe(F.col("u_id")), "full")
              .withColumn("id", F.coalesce("id", "u_id")))
    take = F.col("u_date").isNotNull() & (F.col("last_seen").isNull()
                                          | (F.col("u_date") > F.col("last_seen")))
    cols = [F.when(take, F.col(f"u_{f}")).otherwise(F.col(f)).alias(f) for f in RECORD_FIELDS[1:]]
    last_seen = F.when(take, F.col("u_date")).otherwise(F.col("last_seen"))
    return merged.select("id", *cols, last_seen.alias("last_seen"),
                         (last_seen == F.lit(latest_date)).alias("active"))


def merge_api_run_into_current(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Store the current state of every place, then merge the landed API runs."""
    work = work or new_work_dir(spark, "current")
    table = f"{work}/current_places"
    replace_table(last_known_state(inputs.place_snapshots(spark, root)), table)
    pages = inputs.api_pages(spark, root)
    decoded = decoded_pages(pages)
    landed = checkpointed(landed_records(classify_responses(pages, decoded), decoded))
    history_max = latest_valid_date(inputs.place_snapshots(spark, root))
    landed_max = landed.agg(F.max("dt_extract")).first()[0]
    latest = max(d for d in (history_max, landed_max and date.fromisoformat(landed_max))
                 if d is not None)
    replace_table(merge_into_current(read_table(spark, table), landed, latest), table)
    return read_table(spark, table).select(*CURRENT_COLUMNS)


def latest_valid_date(history: DataFrame):
    return history.select(iso_date("dt_extract").alias("d")).agg(F.max("d")).first()[0]


# --- the daily chain ------------------------------------------------------

def run_daily(spark: SparkSession, pages: DataFrame, column_specs: DataFrame,
              history_path: str, work: str, run_date: str | None = None) -> DataFrame:
    """Land, conform and publish, in order; a failed stage stops the rest.

    ``run_date`` (default today) is the run being made; when its pages do
    not land the job fails after landing, leaving the conformed table and
    the summary as they were.  Other run dates that fail are reported.
    """
    run_date = run_date or date.today().isoformat()
    if pages.where(F.col("dt_extract") == run_date).isEmpty():
        raise RunFailed(f"no responses for run date {run_date}")
    try:
        land_into_history(spark, pages, history_path, f"{work}/quarantine")
    except RunFailed as err:
        log.warning("%s", err)
        if run_date in str(err):
            raise
    return publish_layers(read_latest_landed(spark, history_path), column_specs, work)


def daily_run_end_to_end(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The daily chain over the given history and API runs; the run date is
    the newest run date of the API responses."""
    work = work or new_work_dir(spark, "daily")
    pages = inputs.api_pages(spark, root)
    history = f"{work}/history"
    write_history(inputs.place_snapshots(spark, root), history)
    run_date = pages.agg(F.max("dt_extract")).first()[0]
    return run_daily(spark, pages, inputs.column_specs(spark, root), history, work, run_date)


# --- restart after a stop -------------------------------------------------

def resume_landing_after_stop(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land the API runs, stopped partway, then landed again from the start.

    The first attempt is killed while it writes (a task raises after some
    dates' rows have been produced).  Its rows lie in a folder that no date is
    read from, so it publishes nothing; the restart lands every date once.
    """
    work = work or new_work_dir(spark, "resume")
    history = f"{work}/history"
    write_history(inputs.place_snapshots(spark, root), history)
    pages = inputs.api_pages(spark, root)
    try:
        _interrupted_landing(spark, pages, history)
    except Exception as err:  # the stop being simulated
        log.warning("landing stopped: %s", type(err).__name__)
    try:
        land_into_history(spark, pages, history, f"{work}/quarantine")
    except RunFailed as err:
        log.warning("%s", err)
    return read_history(spark, history).select("dt_extract", *RECORD_FIELDS)


def _interrupted_landing(spark: SparkSession, pages: DataFrame, history_path: str) -> None:
    decoded = decoded_pages(pages)
    rows = landed_records(classify_responses(pages, decoded), decoded)
    newest = rows.agg(F.max("dt_extract")).first()[0]
    stop = F.when(F.col("dt_extract") == F.lit(newest),
                  F.raise_error(F.lit("stopped while writing"))).otherwise(F.col("id"))
    write_history(rows.withColumn("landed_at", F.localtimestamp()).withColumn("id", stop),
                  history_path)
