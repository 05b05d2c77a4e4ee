"""The daily chain: conform the newest snapshot and publish its summary.

``conform_latest_snapshot`` replaces the conformed table and
``place_hierarchy_summary`` publishes the clustered summary table.  Both
replace their table in full through a new version, so a failed run leaves the
previous table readable, and both raise instead of swallowing an error.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.operators.conform import conform, load_spec, spec_issue_table
from tierline.operators.summary import hierarchy_counts
from tierline.places import RECORD_FIELDS
from tierline.plans import inputs
from tierline.session import new_work_dir
from tierline.sources.snapshots import CONFORMED_LATEST_SQL, latest_snapshot, snapshot_rows
from tierline.sources.tables import name_table, read_table, replace_table

SUMMARY_CLUSTER_KEYS = ["nm_state", "nm_city", "nm_country", "tp_place"]


def place_summary(conformed: DataFrame, split_col: str | None = None) -> DataFrame:
    """Counts per conformed row by city, state, country and type.

    With ``split_col`` the result also carries a hash of each conformed row,
    a deterministic value that lets the clustered write split rows of one
    hot key combination over several files.
    """
    if split_col:
        conformed = conformed.withColumn(split_col, F.xxhash64(*conformed.columns))
    return hierarchy_counts(conformed, ["nm_country", "nm_state", "nm_city"], "tp_place",
                            ["country", "state", "city"], "type",
                            carry=[split_col] if split_col else None)


def conform_records(records: DataFrame, column_specs: DataFrame, target: str,
                    spec_name: str = "places") -> DataFrame:
    """Conform raw records by a spec and replace the table at ``target``.

    Fails (and leaves the table as it was) when the spec is invalid or the
    snapshot has no rows, so an empty extract never wipes the table.
    """
    conformed = conform(records, load_spec(column_specs, spec_name))
    if conformed.isEmpty():
        raise ValueError("the snapshot to conform has no rows")
    replace_table(conformed, target)
    return read_table(records.sparkSession, target)


def publish_summary(conformed: DataFrame, target: str) -> DataFrame:
    """Replace the summary table at ``target``, clustered by state, city,
    country and type, and return it as stored."""
    replace_table(place_summary(conformed, "__split"), target, cluster_by=SUMMARY_CLUSTER_KEYS,
                  split_by="__split", expected_rows=conformed.count())
    return read_table(conformed.sparkSession, target)


#: Names under which SQL reads the two published tables.
PLACES_TABLE, SUMMARY_TABLE = "silver.places", "gold.places_summary"


def publish_layers(records: DataFrame, column_specs: DataFrame, work: str) -> DataFrame:
    """Conform ``records``, publish their summary and let both tables be read by name.

    The names move only after both tables are stored, so a run that fails on
    the way leaves the earlier pair readable.  Returns the stored summary.
    """
    spark = records.sparkSession
    summary = publish_summary(conform_records(records, column_specs, f"{work}/conformed"), f"{work}/summary")
    name_table(spark, PLACES_TABLE, f"{work}/conformed")
    name_table(spark, SUMMARY_TABLE, f"{work}/summary")
    return summary


#: Every published place with the counts of its location and type, from the named tables alone.
PLACE_REPORT_QUERY = f"""
SELECT p.id_place, p.nm_name, p.nm_country, p.nm_state, p.nm_city, p.tp_place, s.qt_total_city_and_type,
  s.qt_total_state_and_type, s.qt_total_country_and_type, s.qt_total_city, s.qt_total_state,
  s.qt_total_country, s.qt_total_type
FROM {PLACES_TABLE} p JOIN (SELECT DISTINCT * FROM {SUMMARY_TABLE}) s
  ON p.nm_country <=> s.nm_country AND p.nm_state <=> s.nm_state
  AND p.nm_city <=> s.nm_city AND p.tp_place <=> s.tp_place"""


def named_tables_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Publish the newest snapshot's places and summary by name and report from these names."""
    publish_layers(inputs.latest_records(spark, root), inputs.column_specs(spark, root),
                   work or new_work_dir(spark, "named"))
    return spark.sql(PLACE_REPORT_QUERY)


def conform_latest_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Conform the newest snapshot with spec 'places' and replace the conformed table."""
    target = target or new_work_dir(spark, "conformed") + "/places"
    return conform_records(latest_snapshot(inputs.place_snapshots(spark, root)),
                           inputs.column_specs(spark, root), target)


def conform_snapshot_for_date(spark: SparkSession, root: str, run_date: str | None = None,
                              target: str | None = None) -> DataFrame:
    """Rebuild the conformed table from one chosen snapshot date (default today)."""
    run_date = run_date or date.today().isoformat()
    target = target or new_work_dir(spark, "conformed") + "/places"
    records = snapshot_rows(inputs.place_snapshots(spark, root), run_date, fields=RECORD_FIELDS)
    return conform_records(records, inputs.column_specs(spark, root), target)


def conform_snapshot_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill run for 2024-06-22, a date that was landed twice."""
    return conform_snapshot_for_date(spark, root, "2024-06-22")


def place_hierarchy_summary(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Conform the newest snapshot, then publish and return the summary table."""
    work = target or new_work_dir(spark, "summary")
    conformed = conform_latest_snapshot(spark, root, f"{work}/conformed")
    return publish_summary(conformed, f"{work}/summary")


def place_summary_unstored(spark: SparkSession, root: str) -> DataFrame:
    """The summary of the newest snapshot without writing any table."""
    return place_summary(inputs.conformed_latest(spark, root))


def conform_with_dates(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot conformed by spec 'places_dated' (change time as a date)."""
    return inputs.conformed_latest(spark, root, "places_dated")


def conform_short_spec(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot conformed by spec 'places_short' (most fields pass through)."""
    return inputs.conformed_latest(spark, root, "places_short")


def validate_column_spec(spark: SparkSession, root: str) -> DataFrame:
    """Every problem of every column spec against the raw record fields."""
    fields = [c for c in inputs.place_snapshots(spark, root).columns if c in RECORD_FIELDS]
    return spec_issue_table(spark, inputs.column_specs(spark, root), fields)


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, NULL fields written explicitly.

    Floats that are NaN or infinite are written as the JSON tokens Spark's
    reader accepts back (``NaN``, ``Infinity``).
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read JSON Lines written by :func:`export_json_lines` with a known schema."""
    return (spark.read.schema(like.schema).option("mode", "FAILFAST")
            .option("allowNonNumericNumbers", "true").json(path))


def export_conformed_json(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the conformed newest snapshot as JSON Lines and read it back."""
    target = target or new_work_dir(spark, "export") + "/places_json"
    conformed = inputs.conformed_latest(spark, root)
    export_json_lines(conformed, target)
    return read_json_lines(spark, target, conformed)


def state_partition_key(col: str = "nm_state"):
    """Folder key of a state value: a readable prefix plus a digest of the exact
    text, NULL for NULL.  Folder names cannot carry every text faithfully
    (an empty string would read back as NULL, long names exceed path limits),
    so the exact value stays in the data files and the folder only groups."""
    c = F.col(col)
    readable = F.substring(F.regexp_replace(c, "[^A-Za-z0-9]+", "_"), 1, 40)
    return F.when(c.isNotNull(), F.concat(readable, F.lit("-"),
                                          F.substring(F.sha2(c, 256), 1, 16)))


def partitioned_conformed_table(spark: SparkSession, root: str,
                                target: str | None = None) -> DataFrame:
    """Store the conformed table with one partition per ``nm_state`` value
    (NULL in its own) and read it back unchanged."""
    target = target or new_work_dir(spark, "partitioned") + "/places_by_state"
    conformed = inputs.conformed_latest(spark, root)
    keyed = conformed.withColumn("state_key", state_partition_key())
    version = replace_table(keyed.hint("rebalance", "state_key"), target, partition_by=["state_key"])
    return spark.read.parquet(version).select(*conformed.columns)


# DuckDB SQL stating what the conform and summary jobs return.
CONFORMED_PLACES_SQL = "WITH " + CONFORMED_LATEST_SQL + " SELECT * FROM conformed"

PLACE_HIERARCHY_SUMMARY_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT nm_country, nm_state, nm_city, tp_place,
  count(*) OVER (PARTITION BY nm_city, nm_state, nm_country, tp_place) AS qt_total_city_and_type,
  count(*) OVER (PARTITION BY nm_state, nm_country, tp_place) AS qt_total_state_and_type,
  count(*) OVER (PARTITION BY nm_country, tp_place) AS qt_total_country_and_type,
  count(*) OVER (PARTITION BY nm_city, nm_state, nm_country) AS qt_total_city,
  count(*) OVER (PARTITION BY nm_state, nm_country) AS qt_total_state,
  count(*) OVER (PARTITION BY nm_country) AS qt_total_country,
  count(*) OVER (PARTITION BY tp_place) AS qt_total_type
FROM conformed"""

NAMED_TABLES_REPORT_SQL = PLACE_HIERARCHY_SUMMARY_SQL.replace(
    "SELECT nm_country,", "SELECT id_place, nm_name, nm_country,", 1)


def summary_file_ranges(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Publish the summary, then report each stored file's rows and the first
    and last (state, city, country, type) key it holds.

    With the clustered layout the files' key ranges do not overlap, so a
    reader filtering on state touches few files; this report shows it.
    """
    work = target or new_work_dir(spark, "summary_files")
    summary = place_hierarchy_summary(spark, root, work)
    key = F.struct(*[F.col(k) for k in SUMMARY_CLUSTER_KEYS])
    return (summary.withColumn("file", F.input_file_name())
            .groupBy("file").agg(F.count(F.lit(1)).alias("rows"),
                                 F.min(key).alias("first_key"), F.max(key).alias("last_key"))
            .select(F.regexp_extract("file", r"([^/]+)$", 1).alias("file"), "rows",
                    *[F.col(f"first_key.{k}").alias(f"first_{k}") for k in SUMMARY_CLUSTER_KEYS],
                    *[F.col(f"last_key.{k}").alias(f"last_{k}") for k in SUMMARY_CLUSTER_KEYS]))
