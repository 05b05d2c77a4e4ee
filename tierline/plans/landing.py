"""Landing API runs into the dated raw history, and reports on the runs.

The decoded responses are checkpointed once per job: every later step
(validity, acceptance, landing, quarantine, reports) reads that copy instead
of decoding bodies again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierline.places import RECORD_FIELDS
from tierline.plans import inputs
from tierline.session import checkpointed, new_work_dir
from tierline.functions.casts import is_iso_date
from tierline.sources.api_pages import (VALID_KINDS, body_kinds, classify_kinds, classify_responses,
                                        decode_responses, landed_records, quarantine_reason)
from tierline.sources.dated import live_dates, read_dates, replace_dates
from tierline.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)

HISTORY_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
    + [T.StructField("landed_at", T.TimestampNTZType()),
       T.StructField("dt_extract", T.StringType())])


class RunFailed(RuntimeError):
    """A run date whose pages did not all succeed."""


def decoded_pages(pages: DataFrame) -> DataFrame:
    return checkpointed(decode_responses(pages))


LANDED_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("rec_index", T.IntegerType()),
     T.StructField("dt_extract", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in RECORD_FIELDS])


def accepted_runs(pages: DataFrame, quarantine_path: str | None
                  ) -> tuple[DataFrame, list[str], list[str]]:
    """The records to land, the run dates that land and those that failed.

    Every response that landing does not use is stored with its reason in
    ``quarantine_path``, a table of its own.
    """
    decoded = decoded_pages(pages)
    classified = checkpointed(classify_responses(pages, decoded))
    if quarantine_path:
        replace_table(classified.withColumn("reason", quarantine_reason())
                      .where(F.col("reason").isNotNull())
                      .select("response_id", "dt_extract", "url", "status", "reason"),
                      quarantine_path)
    runs = classified.groupBy("dt_extract").agg(F.first("landed").alias("landed")).collect()
    landed, failed = (sorted(r["dt_extract"] for r in runs if r["landed"] is state)
                      for state in (True, False))
    return landed_records(classified, decoded), landed, failed


def land_pages(spark: SparkSession, pages: DataFrame, landed_path: str,
               quarantine_path: str) -> list[str]:
    """Land the accepted responses of every complete run date.

    The landed dates of the table ``landed_path`` are replaced in one step,
    also by nothing when a run has no records; a date whose run failed is left
    as it was and reported as an error.  The landed dates are returned.
    """
    rows, landed, failed = accepted_runs(pages, quarantine_path)
    replace_dates(rows.select(*LANDED_SCHEMA.fieldNames()), landed_path, dates=landed)
    for d in failed:
        log.error("run date %s did not land: some pages have no valid response", d)
    return landed


def land_api_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land the API responses and return the landed rows as stored."""
    work = work or new_work_dir(spark, "landing")
    land_pages(spark, inputs.api_pages(spark, root), f"{work}/landed", f"{work}/quarantine")
    return read_dates(spark, f"{work}/landed", LANDED_SCHEMA)


def quarantine_api_responses(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land the API responses and return the quarantine table as stored:
    every response landing does not use, with the first reason that applies."""
    work = work or new_work_dir(spark, "landing")
    land_pages(spark, inputs.api_pages(spark, root), f"{work}/landed", f"{work}/quarantine")
    return read_table(spark, f"{work}/quarantine")


def api_fetch_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run date: URLs, attempts, failures, pages never served and records."""
    pages = inputs.api_pages(spark, root)
    classified = classify_kinds(pages, body_kinds(pages))
    return classified.groupBy("dt_extract").agg(
        F.countDistinct("url").alias("urls"),
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(~F.col("valid"), 1)).alias("failed_responses"),
        F.first("missing_pages").alias("missing_pages"),
        F.sum(F.when(F.col("accepted"), F.col("n_records")).otherwise(0)).cast("long")
        .alias("records"),
        F.first("landed").alias("landed"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"))


def _field_kinds(pages: DataFrame) -> DataFrame:
    """(dt_extract, field, kind, records): records of valid bodies by field and kind of its value.

    They are counted per response before the run date is joined, so no record leaves its task.
    """
    fields = F.explode(F.arrays_zip(F.col("field_names").alias("field"), F.col("field_kinds").alias("kind")))
    counted = (decode_responses(pages).where(F.col("body_kind").isin(*VALID_KINDS) & F.col("rec_index").isNotNull())
               .select("response_id", fields.alias("fk")).select("response_id", "fk.field", "fk.kind")
               .groupBy("response_id", "field", "kind").agg(F.count(F.lit(1)).alias("records")))
    return (counted.join(pages.select("response_id", "dt_extract"), "response_id")
            .select("dt_extract", "field", "kind", "records"))


def infer_api_record_schema(spark: SparkSession, root: str) -> DataFrame:
    """Field names and inferred value types of all records of valid bodies.

    Integers alone give ``bigint``; numbers with a non-integer give
    ``double``; booleans alone ``boolean``; anything else, including a field
    that is always null, ``string``.
    """
    fk = _field_kinds(inputs.api_pages(spark, root))
    agg = fk.groupBy("field").agg(
        F.sum("records").alias("present"),
        F.sum(F.when(F.col("kind") == "null", F.col("records")).otherwise(0)).alias("null_count"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"))
    k = F.col("kinds")

    def only(*allowed):
        return F.forall(k, lambda x: x.isin(*allowed))

    json_type = (F.when(F.size(k) == 0, F.lit("string"))
                 .when(only("integer"), F.lit("bigint"))
                 .when(only("integer", "number"), F.lit("double"))
                 .when(only("boolean"), F.lit("boolean"))
                 .otherwise(F.lit("string")))
    return agg.select("field", json_type.alias("json_type"), "present", "null_count")


def api_schema_drift_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and field: records having it and its JSON value kinds."""
    fk = _field_kinds(inputs.api_pages(spark, root))
    json_kind = F.when(F.col("kind") == "integer", F.lit("number")).otherwise(F.col("kind"))
    return (fk.groupBy("dt_extract", "field")
            .agg(F.sum("records").alias("present"),
                 F.sort_array(F.collect_set(json_kind)).alias("kinds")))


# --- the dated raw history -------------------------------------------------

def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot history stored at ``path`` (date labels kept as text)."""
    return read_dates(spark, path, HISTORY_SCHEMA)


def write_history(snapshots: DataFrame, path: str, dates: list[str] | None = None
                  ) -> dict[str, str | None]:
    """Store snapshot rows by ``dt_extract``.

    Only the dates present in ``snapshots`` or named in ``dates`` are
    replaced, all in one step.  Returns the history's dates as they were.
    """
    return replace_dates(snapshots.select(*HISTORY_SCHEMA.fieldNames()), path, dates=dates or ())


def land_into_history(spark: SparkSession, pages: DataFrame, history_path: str,
                      quarantine_path: str | None = None) -> list[str]:
    """Land every run date of ``pages`` that succeeded into the history.

    The landed dates are replaced in one step and nothing else is, so a rerun
    with the same responses leaves the same history.  Unused responses are
    written with their reason to ``quarantine_path``.  Returns the landed
    dates; raises :class:`RunFailed` (after landing the others) when a run
    date did not land.
    """
    rows, landed, failed = accepted_runs(pages, quarantine_path)
    write_history(rows.withColumn("landed_at", F.localtimestamp()), history_path, landed)
    if failed:
        raise RunFailed(f"run dates did not land: {', '.join(failed)}")
    return landed


def history_after_landing(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The snapshot history after landing the API runs.

    The given ``place_snapshots`` table is first stored as a dated history;
    landing then replaces the dates it lands.  A failed run date is reported
    and leaves its date untouched.
    """
    work = work or new_work_dir(spark, "history")
    history = f"{work}/history"
    write_history(inputs.place_snapshots(spark, root), history)
    try:
        land_into_history(spark, inputs.api_pages(spark, root), history, f"{work}/quarantine")
    except RunFailed as err:
        log.warning("%s", err)
    return read_history(spark, history).select("dt_extract", *RECORD_FIELDS)


def read_latest_landed(spark: SparkSession, history_path: str) -> DataFrame:
    """Records of the newest valid date of a landed history.

    The date is known without reading rows, and only its folder is scanned.
    Fails when no date was landed.
    """
    live = live_dates(spark, history_path)
    dates = [d for d in live if is_iso_date(d)]
    if not dates:
        raise FileNotFoundError(f"no dated snapshot under {history_path}")
    newest = {max(dates): live[max(dates)]}
    return read_dates(spark, history_path, HISTORY_SCHEMA, live=newest).select(*RECORD_FIELDS)


def landing_audit_trail(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Land the API runs into the snapshot history and account for each run."""
    work = work or new_work_dir(spark, "audit")
    pages, history = inputs.api_pages(spark, root), f"{work}/history"
    write_history(inputs.place_snapshots(spark, root), history)
    before = live_dates(spark, history)
    try:
        land_into_history(spark, pages, history, f"{work}/quarantine")
    except RunFailed as err:
        log.warning("%s", err)
    replace_table(landing_audit(spark, pages, history, f"{work}/quarantine", before), f"{work}/audit")
    return read_table(spark, f"{work}/audit")


def landing_audit(spark: SparkSession, pages: DataFrame, history_path: str, quarantine_path: str,
                  before: dict[str, str | None]) -> DataFrame:
    """What the landing of ``pages`` replaced, wrote and quarantined, by run date.

    Rows are counted in the stored tables: the replaced ones in the folders
    that were live ``before`` the landing, which are still there.  A run
    landed when its date is now read from another folder.
    """
    now = live_dates(spark, history_path)
    runs = pages.select("dt_extract").distinct()
    changed = [d for d in now if d not in before or now[d] != before[d]]

    def rows(live: dict, name: str) -> DataFrame:
        return (read_dates(spark, history_path, HISTORY_SCHEMA, live={d: live.get(d) for d in changed})
                .groupBy("dt_extract").agg(F.count(F.lit(1)).alias(name)))

    unused = (read_table(spark, quarantine_path).groupBy("dt_extract")
              .agg(F.count(F.lit(1)).alias("responses_quarantined")))
    counts = ["rows_replaced", "rows_written", "responses_quarantined"]
    return (runs.join(rows(before, "rows_replaced"), "dt_extract", "left")
            .join(rows(now, "rows_written"), "dt_extract", "left").join(unused, "dt_extract", "left")
            .fillna(0, counts)
            .select("dt_extract", F.col("dt_extract").isin(changed).alias("landed"), *counts))


def fetch_outcomes(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """What became of every page that was asked for or answered, by run date and URL.

    ``served`` when a response is valid, ``failed`` when there are only others,
    ``not_stored`` when a response arrived but was never stored, and otherwise
    ``unanswered``, with the error of the last request without an answer.
    """
    key = ["dt_extract", "url"]
    valid = (body_kinds(pages).where(F.col("body_kind").isin(*VALID_KINDS))
             .select("response_id", F.lit(True).alias("valid")))
    answers = (pages.select("response_id", *key).join(valid, "response_id", "left").groupBy(*key)
               .agg(F.count(F.lit(1)).alias("responses"), F.count("valid").alias("valid")))
    stored = pages.select(F.col("response_id").alias("stored_id")).distinct()
    lost = F.col("response_id").isNull()
    asked = (requests.join(stored, F.col("response_id") == F.col("stored_id"), "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(lost, 1)).alias("unanswered"),
        F.count(F.when(~lost & F.col("stored_id").isNull(), 1)).alias("not_stored"),
        F.max(F.when(lost, F.struct("sent_at", "request_id", "error")))["error"].alias("last_error")))
    counts = ["requests", "unanswered", "not_stored", "responses"]
    outcome = (F.when(F.col("valid") > 0, "served").when(F.col("responses") > 0, "failed")
               .when(F.col("not_stored") > 0, "not_stored").otherwise("unanswered"))
    return (asked.join(answers, key, "full").fillna(0, [*counts, "valid"])
            .select(*key, *counts, outcome.alias("outcome"), "last_error"))


def fetch_request_outcomes(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The outcome of every page request; pages to ask for again are stored as ``retry``."""
    work = work or new_work_dir(spark, "requests")
    outcomes = fetch_outcomes(inputs.fetch_requests(spark, root), inputs.api_pages(spark, root))
    replace_table(outcomes, f"{work}/outcomes")
    stored = read_table(spark, f"{work}/outcomes")
    replace_table(stored.where("outcome <> 'served'").select("dt_extract", "url", "outcome"), f"{work}/retry")
    return stored
