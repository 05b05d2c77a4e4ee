"""Table storage: source tables, versioned full-replace tables, dated tables.

A *table root* is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``).  Published tables are written as versions
(``<path>/v=<stamp>/``); a version counts once its ``_SUCCESS`` marker
exists, and readers take the newest complete version.  A failed write
therefore never damages the table that readers see.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tierline.session import ship_package


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under the folder ``root``."""
    ship_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, hpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _jvm_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def folder_files(spark: SparkSession, path: str) -> list[int]:
    """Sizes in bytes of the data files in the folder ``path``."""
    fs, hpath = _jvm_fs(spark, path)
    return [st.getLen() for st in fs.listStatus(hpath)
            if st.isFile() and st.getPath().getName()[0] not in "._"]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_fs(spark, path)
    return bool(fs.exists(hpath))


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    out = []
    for name in list_dirs(spark, path):
        if name.startswith("v=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(name)
    return sorted(out, key=_version_number)


def _version_number(name: str) -> int:
    return int(name.removeprefix("v=").split("-")[0])


# Rows per file aimed at when a clustered table is range-partitioned.
ROWS_PER_FILE = 4_000_000


def replace_table(df: DataFrame, path: str, cluster_by: list[str] | None = None,
                  partition_by: list[str] | None = None, split_by: str | None = None,
                  expected_rows: int | None = None) -> str:
    """Replace the table at ``path`` in full, data and schema.

    The rows are written to a new version folder; only when that write
    succeeds does the version become the one readers see.  Versions are
    numbered in order, so the last replacement is always the newest.  With
    ``cluster_by`` the rows are range-partitioned and sorted on those keys so
    each file covers a narrow key range.  ``split_by`` names a column of
    deterministic per-row values used as the last range key (and dropped
    before writing), so one key value holding many rows spreads over
    several files instead of one task.  ``expected_rows`` sizes the number of
    range partitions.  Returns the version folder.
    """
    known = [_version_number(n) for n in list_dirs(df.sparkSession, path) if n.startswith("v=")]
    version = f"v={max(known, default=0) + 1:012d}-{uuid.uuid4().hex[:8]}"
    target = f"{path}/{version}"
    if cluster_by:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if expected_rows:
            n = max(n, -(-expected_rows // ROWS_PER_FILE))
        keys = [*cluster_by, split_by] if split_by else cluster_by
        df = df.repartitionByRange(n, *keys).sortWithinPartitions(*cluster_by)
        if split_by:
            df = df.drop(split_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest complete version of a table written by :func:`replace_table`."""
    return spark.read.parquet(f"{path}/{_newest(spark, path)}")


def _newest(spark: SparkSession, path: str) -> str:
    version = table_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of table {path}")
    return version


def table_version(spark: SparkSession, path: str) -> str | None:
    versions = _complete_versions(spark, path)
    return versions[-1] if versions else None


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let SQL read the newest version of the table at ``path`` as ``name`` (``database.table``).

    The name moves from one version to the next, columns included, in a single
    change of the catalog; queries that began before keep reading the old one.
    """
    version = f"{path}/{_newest(spark, path)}"
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{version}`")


def materialize(spark: SparkSession, query: str, target: str,
                cluster_by: list[str] | None = None) -> DataFrame:
    """Run a SQL query and replace the table at ``target`` with its result.

    The replacement goes through :func:`replace_table`, so a failing query
    leaves the previous table readable; errors are raised, never swallowed.
    """
    replace_table(spark.sql(query), target, cluster_by=cluster_by)
    return read_table(spark, target)
