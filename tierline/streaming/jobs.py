"""Streaming versions of the landing, current-state, counting, dedupe,
summary and monitoring jobs.

Each ``run_*`` function starts a query over ``source_dir`` (a folder that
receives Parquet files), processes what is available, stops, and returns
the job's stored result.  ``max_files`` bounds each micro-batch so files are
consumed in arrival order.  Per-key state lives in Spark's state store inside
the checkpoint; each batch appends only what it changed (see
:mod:`tierline.streaming.store`), so a batch costs its own size, not the
table's.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.functions.casts import iso_date
from tierline.operators.conform import conform, load_spec
from tierline.operators.summary import count_specs, totals_over_combinations
from tierline.places import CONTENT_FIELDS, RECORD_FIELDS, TRACKED_FIELDS
from tierline.plans.chain import CURRENT_COLUMNS
from tierline.plans.history import conform_dated
from tierline.plans.layers import place_summary
from tierline.session import ship_package
from tierline.sources.api_pages import (body_kinds, classify_kinds, decode_responses, landed_records,
                                        quarantine_reason)
from tierline.sources.dated import read_dates, replace_dates
from tierline.streaming.store import BatchParts, DatedVersions

log = logging.getLogger(__name__)


def _stream(spark: SparkSession, source_dir: str, schema, max_files: int) -> DataFrame:
    ship_package(spark)
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(source_dir))


# Batches between compactions of a job's stored parts.
COMPACT_EVERY = 8


def _compact_now(batch_id: int) -> bool:
    return batch_id % COMPACT_EVERY == COMPACT_EVERY - 1


def _run(df: DataFrame, fn, checkpoint: str):
    q = (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def _summed(parts: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """Stored counts that add up, one row for each of ``keys``."""
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums], F.max("_batch").alias("_batch"))


# --- current state per id -----------------------------------------------------

def _best():
    return F.struct("snapshot_date", "landed_at", *TRACKED_FIELDS, "updated_at")


STATE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField("snapshot_date", T.DateType()), T.StructField("landed_at", T.TimestampNTZType())]
    + [T.StructField(f, T.StringType()) for f in CONTENT_FIELDS])
_STATE_COLS = ["snapshot_date", "landed_at", *CONTENT_FIELDS]


def current_state_view(state: DataFrame) -> DataFrame:
    """Current-state rows with ``last_seen`` and ``active`` from (id, best record)."""
    latest = state.agg(F.max("snapshot_date")).first()[0]
    return state.select("id", *CONTENT_FIELDS, F.col("snapshot_date").alias("last_seen"),
                        (F.col("snapshot_date") == F.lit(latest)).alias("active"))


def run_last_known_state(spark: SparkSession, source_dir: str, schema, work: str,
                         max_files: int = 1, fail_on_batch: int | None = None) -> DataFrame:
    """Keep the newest record of every id as rows land.

    A streaming aggregation keeps, per id, the greatest (date, landing time,
    fields) in the state store, so a late row of an older date never replaces
    a newer one; in update mode each batch emits only the ids it changed,
    which are appended as that batch's part.  The stored table is the newest
    part row per id.  ``fail_on_batch`` stops the query inside that batch
    before its output is committed.
    """
    parts = BatchParts(spark, f"{work}/state", STATE_SCHEMA)
    rows = (_stream(spark, source_dir, schema, max_files)
            .withColumn("snapshot_date", iso_date("dt_extract"))
            .where(F.col("snapshot_date").isNotNull()))
    best = (rows.groupBy("id").agg(F.max(_best()).alias("r"))
            .select("id", *[F.col(f"r.{c}").alias(c) for c in _STATE_COLS]))

    def apply(batch: DataFrame, batch_id: int):
        if fail_on_batch is not None and batch_id == fail_on_batch:
            raise RuntimeError(f"stopped during batch {batch_id}")
        parts.append(batch_id, batch)
        if _compact_now(batch_id):
            parts.compact(["id"])

    q = (best.writeStream.outputMode("update").foreachBatch(apply)
         .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return current_state_view(parts.newest_per_key(["id"])).select(*CURRENT_COLUMNS)


# --- distinct places per date with a lateness limit ---------------------------

COUNT_SCHEMA = T.StructType([
    T.StructField("dt_extract", T.DateType()), T.StructField("id", T.StringType()),
    T.StructField("counted", T.LongType()), T.StructField("dropped", T.LongType())])
FINAL_SCHEMA = T.StructType([
    T.StructField("dt_extract", T.DateType()), T.StructField("places", T.LongType()),
    T.StructField("counted_rows", T.LongType()), T.StructField("dropped_rows", T.LongType())])


def _final_counts(parts: DataFrame) -> DataFrame:
    per_place = parts.groupBy("dt_extract", "id").agg(F.sum("counted").alias("counted"),
                                                     F.sum("dropped").alias("dropped"))
    return (per_place.groupBy("dt_extract")
            .agg(F.count(F.when(F.col("counted") > 0, 1)).alias("places"),
                 F.sum("counted").cast("long").alias("counted_rows"),
                 F.sum("dropped").cast("long").alias("dropped_rows"))
            .where(F.col("counted_rows") > 0))


def _fold_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dt_extract", "id").agg(
        F.sum("counted").cast("long").alias("counted"),
        F.sum("dropped").cast("long").alias("dropped"), F.max("_batch").alias("_batch"))


def run_daily_place_counts(spark: SparkSession, source_dir: str, schema, work: str,
                           lateness_hours: int = 72, max_files: int = 1) -> DataFrame:
    """Distinct places per snapshot date, counting rows landed within
    ``lateness_hours`` of the date's start and dropping later ones.

    Each batch appends its partial (date, id, counted, dropped) rows.  Once
    the newest landing time passes a date's deadline no row can count for it
    any more, and the date's final row is appended to the final table once.
    """
    parts = BatchParts(spark, f"{work}/partials", COUNT_SCHEMA)
    finals = BatchParts(spark, f"{work}/final", FINAL_SCHEMA)
    deadline = F.expr(f"INTERVAL {lateness_hours} HOURS")

    def apply(batch: DataFrame, batch_id: int):
        rows = (batch.withColumn("d", iso_date("dt_extract")).where(F.col("d").isNotNull())
                .withColumn("ok", F.col("landed_at") < F.col("d").cast("timestamp_ntz") + deadline))
        part = rows.groupBy(F.col("d").alias("dt_extract"), "id").agg(
            F.count(F.when(F.col("ok"), 1)).alias("counted"),
            F.count(F.when(~F.col("ok"), 1)).alias("dropped"))
        parts.append(batch_id, part)
        if _compact_now(batch_id):
            parts.compact(fold=_fold_partials)
        newest = batch.agg(F.max("landed_at")).first()[0]
        if newest is None or finals.has(batch_id):
            return
        done = finals.read().select("dt_extract")
        closed = F.col("dt_extract").cast("timestamp_ntz") + deadline <= F.lit(newest)
        fresh = (_final_counts(parts.read().where(closed))
                 .join(done, "dt_extract", "left_anti"))
        finals.append(batch_id, fresh)

    _run(_stream(spark, source_dir, schema, max_files), apply, f"{work}/checkpoint")
    return _final_counts(parts.read())


# --- dedupe within seven days ---------------------------------------------------

DEDUPE_KEY = ["dt_extract", *RECORD_FIELDS]


def _passed_times(last, times):
    """The landing times that pass, in order: each more than seven days after the one before."""
    none = F.array().cast("array<timestamp_ntz>")
    week = F.expr("INTERVAL 7 DAYS")

    def step(passed, t):
        before = F.coalesce(F.try_element_at(passed, F.lit(-1)), last)
        return F.when(before.isNull() | (t > before + week), F.array_append(passed, t)).otherwise(passed)

    return F.aggregate(F.array_sort(times), none, step)


def run_dedupe_records(spark: SparkSession, source_dir: str, schema, work: str,
                       max_files: int = 1) -> DataFrame:
    """Pass each distinct record of a date once per seven days of landing.

    Each batch's records are grouped with the rows of their dates passed in the
    seven days before its first landing time; a record passes when no passed copy landed
    at most seven days before it.  No watermark is involved, so records that
    landed at the same time may come in any number of files and batches.
    Passed rows are appended to a stored table.
    """
    out_schema = T.StructType([T.StructField(c, T.StringType()) for c in DEDUPE_KEY]
                              + [T.StructField("first_landed", T.TimestampNTZType())])
    passed = BatchParts(spark, f"{work}/passed", out_schema)

    def apply(batch: DataFrame, batch_id: int):
        if passed.has(batch_id):
            return
        since, dates = batch.agg(F.min("landed_at") - F.expr("INTERVAL 7 DAYS"), F.collect_set("dt_extract")).first()
        never = F.lit(None).cast("timestamp_ntz")
        same_dates = F.col("dt_extract").isNull() | F.col("dt_extract").isin(dates)
        earlier = passed.read().where((F.col("first_landed") >= F.lit(since)) & same_dates).select(
            *DEDUPE_KEY, F.col("first_landed").alias("before"), never.alias("landed_at"))
        rows = batch.select(*DEDUPE_KEY, never.alias("before"), "landed_at").unionByName(earlier)
        seen = rows.groupBy(*DEDUPE_KEY).agg(F.max("before").alias("last"),
                                             F.collect_set("landed_at").alias("times"))
        passed.append(batch_id, seen.select(
            *DEDUPE_KEY, F.explode(_passed_times(F.col("last"), F.col("times"))).alias("first_landed")))
        if _compact_now(batch_id):
            passed.compact()

    _run(_stream(spark, source_dir, schema, max_files), apply, f"{work}/checkpoint")
    return passed.read().drop("_batch")


# --- hierarchy summary of the newest date -----------------------------------

LATEST_SCHEMA = T.StructType([T.StructField("dt_extract", T.StringType())]
                             + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS])


def run_hierarchy_summary(spark: SparkSession, source_dir: str, schema, column_specs: DataFrame,
                          work: str, max_files: int = 1) -> DataFrame:
    """Republish the summary of the newest snapshot date after each batch.

    Only the rows of the newest valid date seen so far are appended as the
    batch's part; that snapshot is then conformed and summarised, and the
    published table is replaced when the batch added rows to it.  Rows of
    older dates, however late, are ignored, and compaction drops the stored
    rows of superseded dates.
    """
    from tierline.sources.tables import read_table, replace_table

    spec = load_spec(column_specs, "places")
    rows_store = BatchParts(spark, f"{work}/rows", LATEST_SCHEMA)
    target = f"{work}/summary"

    def apply(batch: DataFrame, batch_id: int):
        newest = batch.where(iso_date("dt_extract").isNotNull()).agg(F.max("dt_extract")).first()[0]
        current = rows_store.read().agg(F.max("dt_extract")).first()[0]
        if newest is None or (current is not None and newest < current):
            return
        rows_store.append(batch_id, batch.where(F.col("dt_extract") == F.lit(newest)))
        stored = rows_store.read()
        if _compact_now(batch_id):
            rows_store.compact(keep=F.col("dt_extract") == F.lit(newest))
            stored = rows_store.read()
        snapshot = stored.where(F.col("dt_extract") == F.lit(newest)).select(*RECORD_FIELDS)
        replace_table(place_summary(conform(snapshot, spec)), target,
                      cluster_by=["nm_state", "nm_city", "nm_country", "tp_place"])

    _run(_stream(spark, source_dir, schema, max_files), apply, f"{work}/checkpoint")
    return read_table(spark, target)


# --- landing API responses as they arrive ------------------------------------

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("dt_extract", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()), T.StructField("body", T.StringType())])
LANDED_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("rec_index", T.IntegerType()),
     T.StructField("dt_extract", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
KIND_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("body_kind", T.StringType()),
    T.StructField("n_records", T.IntegerType())])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("dt_extract", T.StringType()),
    T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("reason", T.StringType())])


def run_land_api_pages(spark: SparkSession, source_dir: str, work: str,
                       max_files: int = 1) -> DataFrame:
    """Land responses continuously.

    Responses are appended as they arrive, with the kind of each body; invalid
    ones are quarantined in the same batch.  Only the run dates a batch touches
    are landed again, from all stored responses of those dates, so a later
    attempt can replace the accepted response and a date lands only once all
    its pages succeeded.  The stored kinds tell which responses are accepted;
    records are decoded once for each landing of their date.
    Each touched date gets a new version of its landed rows (empty while the
    run is incomplete); other dates are not rewritten.
    """
    responses = BatchParts(spark, f"{work}/responses", RESPONSE_SCHEMA)
    kinds = BatchParts(spark, f"{work}/kinds", KIND_SCHEMA)
    quarantine = BatchParts(spark, f"{work}/quarantine", QUARANTINE_SCHEMA)
    landed = DatedVersions(spark, f"{work}/landed", LANDED_SCHEMA, "dt_extract")

    def apply(batch: DataFrame, batch_id: int):
        responses.append(batch_id, batch)
        kinds.append(batch_id, body_kinds(batch))
        if _compact_now(batch_id):
            responses.compact(["response_id"])
            kinds.compact(["response_id"])
        known = kinds.read().drop("_batch")
        bad = (classify_kinds(batch, known)
               .withColumn("reason", quarantine_reason())
               .where(F.col("reason").isin("http_status", "bad_body"))
               .select(*QUARANTINE_SCHEMA.fieldNames()))
        quarantine.append(batch_id, bad)
        for d in [r[0] for r in batch.select("dt_extract").distinct().collect()]:
            pages = responses.read().where(F.col("dt_extract") == F.lit(d)).drop("_batch")
            fresh = landed_records(classify_kinds(pages, known), decode_responses(pages))
            landed.write(batch_id, d, fresh.drop("fetched_at"))

    _run(_stream(spark, source_dir, RESPONSE_SCHEMA, max_files), apply, f"{work}/checkpoint")
    return landed.read()


# --- fetch monitor ------------------------------------------------------------

MONITOR_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("status", T.IntegerType()),
    T.StructField("responses", T.LongType()), T.StructField("bytes", T.LongType())])


def run_fetch_monitor(spark: SparkSession, source_dir: str, work: str,
                      max_files: int = 1) -> DataFrame:
    """Responses and body bytes per hour and status.

    Each batch stores the counts of its own responses, and the stored counts of
    an hour add up to the result, so a response counts however late it comes.
    """
    stream = _stream(spark, source_dir, RESPONSE_SCHEMA, max_files)
    table, hour = BatchParts(spark, f"{work}/monitor", MONITOR_SCHEMA), ["window_start", "status"]

    def apply(batch: DataFrame, batch_id: int):
        table.append(batch_id, batch.groupBy(F.window("fetched_at", "1 hour")["start"].alias("window_start"), "status")
                     .agg(F.count(F.lit(1)).alias("responses"),
                          F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("bytes")))
        if _compact_now(batch_id):
            table.compact(fold=lambda rows: _summed(rows, hour, ["responses", "bytes"]))

    _run(stream, apply, f"{work}/checkpoint")
    return _summed(table.read(), hour, ["responses", "bytes"]).drop("_batch")


# --- summary of every date ----------------------------------------------------

LEVELS = ["nm_country", "nm_state", "nm_city"]
_COMBINATION = ["dt_extract", *LEVELS, "tp_place"]
COMBINATION_SCHEMA = T.StructType(
    [T.StructField("dt_extract", T.DateType())] + [T.StructField(c, T.StringType()) for c in _COMBINATION[1:]]
    + [T.StructField("qt_rows", T.LongType())])


def run_summary_history(spark: SparkSession, source_dir: str, schema, column_specs: DataFrame, work: str,
                        max_files: int = 1, fail_on_batch: int | None = None) -> DataFrame:
    """Keep the summary of every snapshot date current as rows land, late ones too.

    A batch stores how many rows it adds to each date and combination of
    location and type.  The summaries of the dates it touches are then made
    anew from the stored counts and replaced together; other dates keep their
    files.  A batch made again after a stop stores nothing twice.
    ``fail_on_batch`` stops the query between these two steps of that batch.
    """
    spec, target = load_spec(column_specs, "places"), f"{work}/summary"
    counts = BatchParts(spark, f"{work}/counts", COMBINATION_SCHEMA)
    totals = count_specs(LEVELS, "tp_place", ["country", "state", "city"], "type")
    published = T.StructType([*COMBINATION_SCHEMA, *[T.StructField(n, T.LongType()) for n, _ in totals]])

    def apply(batch: DataFrame, batch_id: int):
        rows = conform_dated(batch, spec)
        counts.append(batch_id, rows.groupBy(*_COMBINATION).agg(F.count(F.lit(1)).alias("qt_rows")))
        if batch_id == fail_on_batch:
            raise RuntimeError(f"stopped during batch {batch_id}")
        if _compact_now(batch_id):
            counts.compact(fold=lambda stored: _summed(stored, _COMBINATION, ["qt_rows"]))
        dates = [r[0] for r in rows.select("dt_extract").distinct().collect()]
        now = _summed(counts.read().where(F.col("dt_extract").isin(dates)), _COMBINATION, ["qt_rows"])
        replace_dates(totals_over_combinations(now.drop("_batch"), totals, within=["dt_extract"]), target)

    _run(_stream(spark, source_dir, schema, max_files), apply, f"{work}/checkpoint")
    return read_dates(spark, target, published)
