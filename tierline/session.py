"""Spark session and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(app: str = "tierline", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and timestamps in UTC."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a distributed file system path visible to
    every executor).  Only a local-mode session without the setting gets a
    private temporary folder, which is also registered as the checkpoint
    folder so that ``DataFrame.checkpoint`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="tierline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tierline-work/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Cut lineage by writing ``df`` to the reliable checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors' Python workers.

    Zips the package once per application and adds it with ``addPyFile``;
    Spark serves the file from the driver to every executor.  Jobs call this
    before running code (UDFs, data sources, stateful functions) that the
    workers must import.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="tierline-pyfiles-"), "tierline.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tierline", os.path.relpath(full, pkg)))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def broadcast_if_small(df, max_rows: int):
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    Counting reads ``df``; callers pass small or checkpointed tables.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df
