"""Raw API responses: decoding, validity, accepted responses and landing.

A response is *valid* when its status is 200 and its body is a JSON array of
objects or a single object.  For each run date and URL the *accepted*
response is the valid one fetched last (ties: greatest response id).  A run
date *lands* only when every URL of that date has an accepted response;
otherwise the run failed and none of its rows are landed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.jsontext import as_text, decode_body, kind
from tierline.places import RECORD_FIELDS
from tierline.session import ship_package

VALID_KINDS = ("array", "object")

DECODED_SCHEMA = (
    "response_id bigint, body_kind string, n_records int, rec_index int, "
    + ", ".join(f"`{f}` string" for f in RECORD_FIELDS)
    + ", field_names array<string>, field_kinds array<string>"
)


#: Records given back at a time, so that a worker never holds those of many bodies.
RECORDS_PER_BATCH = 2_000


def _decoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for rid, body in zip(batch["response_id"], batch["body"]):
            rid = rid.as_py()
            body_kind, records = decode_body(body.as_py())
            if not records:
                yield rid, body_kind, 0, None, *([None] * len(RECORD_FIELDS)), None, None
            for i, rec in enumerate(records):
                yield (rid, body_kind, len(records), i, *[as_text(rec.get(f)) for f in RECORD_FIELDS],
                       list(rec), [kind(v) for v in rec.values()])


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = pa.list_(pa.string())
    types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), *([pa.string()] * len(RECORD_FIELDS)), names, names]
    columns = ["response_id", "body_kind", "n_records", "rec_index", *RECORD_FIELDS, "field_names", "field_kinds"]
    rows = _decoded_rows(batches)
    while some := list(islice(rows, RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), types)], columns)


def decode_responses(pages: DataFrame) -> DataFrame:
    """One row per record of every status-200 response, plus one row with a
    NULL ``rec_index`` for a response without records (``[]`` or invalid).

    ``body_kind`` is ``array``, ``object`` or ``invalid``; ``field_names`` and
    ``field_kinds`` list every field of the record with its JSON kind.
    Responses are decoded where they sit; no shuffle.
    """
    ship_package(pages.sparkSession)
    return (pages.where(F.col("status") == 200).select("response_id", "body")
            .mapInArrow(_decode_batches, DECODED_SCHEMA))


def _kind_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(kind, len(records)) for kind, records in (decode_body(body.as_py()) for body in batch["body"])]
        kinds, counts = pa.array([k for k, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())
        yield pa.RecordBatch.from_arrays([batch["response_id"], kinds, counts], ["response_id", "body_kind", "n_records"])


def body_kinds(pages: DataFrame) -> DataFrame:
    """One row per status-200 response, as :func:`response_kinds` has it, for jobs that need no records.

    Bodies are read one at a time and their records never leave the Python worker.
    """
    ship_package(pages.sparkSession)
    return (pages.where(F.col("status") == 200).select("response_id", "body")
            .mapInArrow(_kind_batches, "response_id bigint, body_kind string, n_records int"))


def response_kinds(decoded: DataFrame) -> DataFrame:
    """One row per decoded response: (response_id, body_kind, n_records)."""
    return (decoded.where(F.col("rec_index").isNull() | (F.col("rec_index") == 0))
            .select("response_id", "body_kind", "n_records"))


def classify_responses(pages: DataFrame, decoded: DataFrame) -> DataFrame:
    """:func:`classify_kinds` for responses whose records are decoded anyway."""
    return classify_kinds(pages, response_kinds(decoded))


def classify_kinds(pages: DataFrame, kinds: DataFrame) -> DataFrame:
    """Every response with ``valid``, ``accepted`` and its date's ``landed`` flag.

    Two aggregations over the responses (per URL, then per date) and joins on
    their keys; attempts of one URL are few, so no group is large.
    """
    r = (pages.select("response_id", "dt_extract", "url", "page", "fetched_at", "status")
         .join(kinds, "response_id", "left")
         .withColumn("valid", (F.col("status") == 200)
                     & F.coalesce(F.col("body_kind").isin(*VALID_KINDS), F.lit(False))))
    best = (r.where("valid").groupBy("dt_extract", "url")
            .agg(F.max(F.struct("fetched_at", "response_id")).alias("best"))
            .select("dt_extract", "url", F.col("best.response_id").alias("accepted_id")))
    per_url = r.select("dt_extract", "url").distinct().join(best, ["dt_extract", "url"], "left")
    per_date = per_url.groupBy("dt_extract").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count(F.when(F.col("accepted_id").isNull(), 1)).alias("missing_pages"))
    return (r.join(best, ["dt_extract", "url"], "left")
            .join(per_date, "dt_extract")
            .withColumn("accepted", F.coalesce(F.col("response_id") == F.col("accepted_id"),
                                               F.lit(False)))
            .withColumn("landed", F.col("missing_pages") == 0))


def quarantine_reason():
    """Why a classified response is not used by landing (NULL when it is)."""
    return (F.when(F.col("status") != 200, F.lit("http_status"))
            .when(~F.col("valid"), F.lit("bad_body"))
            .when(~F.col("accepted"), F.lit("superseded"))
            .when(~F.col("landed"), F.lit("run_failed")))


def landed_records(classified: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row per record of each accepted response of a landed date."""
    use = (classified.where(F.col("accepted") & F.col("landed"))
           .select("response_id", "dt_extract", "fetched_at"))
    recs = decoded.where(F.col("rec_index").isNotNull()).select(
        "response_id", "rec_index", *RECORD_FIELDS)
    return use.join(recs, "response_id").select(
        "response_id", "rec_index", "dt_extract", *RECORD_FIELDS, "fetched_at")
