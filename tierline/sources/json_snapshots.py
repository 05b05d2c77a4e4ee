"""Dated JSON snapshots: land records as JSON and read the newest date back.

Two layouts are read: ``lines`` (one JSON object per line, as written here,
splittable across tasks) and ``document`` (a file holding one JSON array or
one object, possibly indented, as many APIs deliver it; a document cannot be
split, so each file is one task).  Reading is explicit about the layout
because reading one as the other silently loses rows.  Malformed input
fails the read instead of turning into NULL rows.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tierline.functions.casts import is_iso_date
from tierline.sources.tables import list_dirs


def write_json_snapshot(records: DataFrame, path: str, run_date: str,
                        partition_col: str = "dt_extract") -> str:
    """Land ``records`` as JSON Lines in ``<path>/<partition_col>=<run_date>``.

    Every field is written, NULLs included (so a column NULL in every row
    survives a re-read), and the folder of ``run_date`` is replaced in full
    while other dates stay.  Returns the folder written.
    """
    folder = f"{path.rstrip('/')}/{partition_col}={run_date}"
    (records.write.mode("overwrite").option("ignoreNullFields", "false").json(folder))
    return folder


def snapshot_dates(spark: SparkSession, path: str, partition_col: str = "dt_extract") -> list[str]:
    """Valid snapshot dates present as ``<partition_col>=<date>`` folders."""
    names = (n.partition("=") for n in list_dirs(spark, path))
    return sorted(filter(is_iso_date, (unquote(value) for key, _, value in names if key == partition_col)))


def read_latest_json_snapshot(spark: SparkSession, path: str, layout: str = "lines",
                              partition_col: str = "dt_extract", schema=None) -> DataFrame:
    """Records of the newest dated folder, with inferred (or given) schema.

    Only that folder is read.  An empty newest snapshot is returned empty
    rather than falling back to an older date; no dated folder at all raises
    ``FileNotFoundError``.
    """
    dates = snapshot_dates(spark, path, partition_col)
    if not dates:
        raise FileNotFoundError(f"no dated snapshot under {path}")
    folder = f"{path.rstrip('/')}/{partition_col}={dates[-1]}"
    if layout not in ("lines", "document"):
        raise ValueError(f"unknown layout {layout!r}")
    reader = spark.read.option("mode", "FAILFAST")
    if layout == "document":
        reader = reader.option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    files = [f for f in spark.read.format("binaryFile").load(folder)
             .select("path", "length").collect() if f["length"] > 0]
    if not files:
        return spark.createDataFrame([], schema or "value string").limit(0)
    return reader.json([f["path"] for f in files])
