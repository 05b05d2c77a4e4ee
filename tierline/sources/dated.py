"""Tables stored by date, whose dates are replaced together in one step.

Rows are written to a folder of their own and never changed::

    <path>/run=<id>/<column>=<date>/   what one write holds of a date
    <path>/live/                       which run each date is read from

``live`` is a small versioned table (:func:`replace_table`).  A write first
stores its rows and then publishes a new version of ``live``; until that is
complete, readers see every date as it was, and afterwards all new dates at
once.  A write that stops at any point can simply be made again.  Runs that no
date uses any more stay in place for readers that opened the table earlier.
``live`` also remembers what each date's last write replaced, so that
:func:`restore_dates` can take that write back.  One writer at a time may
change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tierline.sources.tables import folder_files, list_dirs, read_table, replace_table, table_version

_LIVE = "date string, folder string, was_live boolean, replaced string"
#: Files of an old date are rewritten when fewer of about this size would do.
FILE_BYTES = 128 * 1024 * 1024


class Live(NamedTuple):
    """Where a date is read from and what its last write replaced."""

    folder: str | None
    #: Whether the date was live before that write; None when there is nothing to take back.
    was_live: bool | None = None
    replaced: str | None = None


def _manifest(spark: SparkSession, path: str) -> dict[str, Live]:
    if table_version(spark, f"{path}/live") is None:
        return {}
    rows = [r.asDict() for r in read_table(spark, f"{path}/live").collect()]
    return {r["date"]: Live(r["folder"], r.get("was_live"), r.get("replaced")) for r in rows}


def _publish(spark: SparkSession, path: str, live: dict[str, Live]) -> None:
    rows = [(date, *entry) for date, entry in sorted(live.items())]
    replace_table(spark.createDataFrame(rows, _LIVE).coalesce(1), f"{path}/live")


def live_dates(spark: SparkSession, path: str) -> dict[str, str | None]:
    """The folder of every date of the table at ``path``; None for a date without rows."""
    return {date: entry.folder for date, entry in _manifest(spark, path).items()}


def _write_run(df: DataFrame, path: str, column: str) -> dict[str, str]:
    """Store rows in a folder that no date is read from yet; return the folder of each date."""
    run = f"run={uuid.uuid4().hex}"
    df.hint("rebalance", column).write.partitionBy(column).parquet(f"{path}/{run}")
    return {unquote(name.partition("=")[2]): f"{run}/{name}"
            for name in list_dirs(df.sparkSession, f"{path}/{run}") if name.startswith(f"{column}=")}


def replace_dates(df: DataFrame, path: str, column: str = "dt_extract",
                  dates: Iterable[str] = ()) -> dict[str, str | None]:
    """Replace the dates present in ``df``, and no others, in one step.

    ``dates`` names dates to replace even if ``df`` has no row of them: they
    are then live and empty.  The rebalance hint puts a date's rows into few
    files and lets adaptive execution split a date that holds many.  Returns
    the dates as they were before.
    """
    written = dict.fromkeys(dates) | _write_run(df, path, column)
    before = _manifest(df.sparkSession, path)
    new = {date: Live(folder, date in before, before[date].folder if date in before else None)
           for date, folder in written.items()}
    _publish(df.sparkSession, path, before | new)
    return {date: entry.folder for date, entry in before.items()}


def restore_dates(spark: SparkSession, path: str, dates: Iterable[str]) -> list[str]:
    """Take back the last write of each of ``dates``, all in one step.

    A date gets the rows it had before that write and is gone if it was not
    there.  One write is remembered, so a date already taken back stays as it
    is and a stopped job can call this again.  Returns the dates that changed.
    """
    live = _manifest(spark, path)
    changed = [date for date in dates if date in live and live[date].was_live is not None]
    for date in changed:
        entry = live.pop(date)
        if entry.was_live:
            live[date] = Live(entry.replaced)
    if changed:
        _publish(spark, path, live)
    return changed


def read_dates(spark: SparkSession, path: str, schema: T.StructType, column: str = "dt_extract",
               live: dict[str, str | None] | None = None) -> DataFrame:
    """The table at ``path`` with the columns of ``schema``.

    ``live`` takes only some dates, or those of an earlier state, given as by
    :func:`live_dates`.  Filters on ``column`` choose folders.
    """
    live = live_dates(spark, path) if live is None else live
    folders = [f"{path}/{folder}" for folder in live.values() if folder]
    if not folders:
        return spark.createDataFrame([], schema)
    stored = T.StructType([f for f in schema if f.name != column]
                          + [T.StructField("run", T.StringType()), schema[column]])
    return (spark.read.schema(stored).option("basePath", path).parquet(*folders)
            .select(*schema.fieldNames()))


def compact_dates(spark: SparkSession, path: str, schema: T.StructType, column: str = "dt_extract",
                  file_bytes: int = FILE_BYTES) -> list[str]:
    """Rewrite old dates that lie in more files than their size needs; return them.

    The newest date, to which rows may still be added, keeps its files.  No row
    changes, and readers move from the old files to the new ones in one step.
    """
    live = _manifest(spark, path)
    scattered = {}
    for date in sorted(live)[:-1]:
        folder = live[date].folder
        sizes = folder_files(spark, f"{path}/{folder}") if folder else []
        if len(sizes) > max(1, -(-sum(sizes) // file_bytes)):
            scattered[date] = folder
    if scattered:
        joined = _write_run(read_dates(spark, path, schema, column, scattered), path, column)
        _publish(spark, path, live | {d: live[d]._replace(folder=folder) for d, folder in joined.items()})
    return list(scattered)
