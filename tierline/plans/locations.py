"""Permanent numbers for locations, whatever way their names are written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import norm
from tierline.operators.numbering import numbered
from tierline.operators.summary import null_safe_join
from tierline.plans import inputs
from tierline.session import checkpointed, new_work_dir
from tierline.sources.tables import read_table, replace_table, table_version

NAMES = ["country", "state", "city"]
NORM = [f"norm_{n}" for n in NAMES]


def update_locations(history: DataFrame, work: str) -> DataFrame:
    """Number the locations of ``history`` and store them under ``work``.

    ``spellings`` gives the number of every way a location was ever written,
    and ``locations`` has one row per location of ``history``: its number, its
    most frequent spelling, first landing and rows.  Numbers once given stay;
    new locations go on from the greatest, by first landing and name.  The
    spellings are stored first, so a stopped run gives the same numbers when
    it is made again.
    """
    spark = history.sparkSession
    found = (history.groupBy(*NAMES).agg(F.min("landed_at").alias("first_landed"), F.count(F.lit(1)).alias("row_count"))
             .withColumn("location_no", F.lit(None).cast("long"))
             .withColumns({key: norm(name) for key, name in zip(NORM, NAMES)}))
    if table_version(spark, f"{work}/spellings"):
        known = read_table(spark, f"{work}/spellings").withColumns(
            {"first_landed": F.lit(None).cast("timestamp_ntz"), "row_count": F.lit(0).cast("long")})
        found = found.unionByName(known)
    spellings = checkpointed(found.groupBy(*NORM, *NAMES).agg(
        F.min("first_landed").alias("first_landed"), F.sum("row_count").alias("row_count"),
        F.max("location_no").alias("location_no")))
    usual = F.min(F.struct((-F.col("row_count")).alias("rarity"), *NAMES)).alias("usual")
    locations = checkpointed(spellings.groupBy(*NORM).agg(
        F.max("location_no").alias("location_no"), usual, F.min("first_landed").alias("first_landed"),
        F.sum("row_count").alias("row_count")))
    last = locations.agg(F.max("location_no")).first()[0] or 0
    new = numbered(locations.where("location_no IS NULL").drop("location_no"), ["first_landed", *NORM],
                   "location_no", last + 1)
    locations = checkpointed(locations.where("location_no IS NOT NULL").unionByName(new))
    replace_table(null_safe_join(spellings.select(*NORM, *NAMES), locations.select(*NORM, "location_no"), NORM),
                  f"{work}/spellings")
    replace_table(locations.where("row_count > 0").select(
        "location_no", *NORM, *[f"usual.{n}" for n in NAMES], "first_landed", "row_count"), f"{work}/locations")
    return read_table(spark, f"{work}/locations")


def location_dimension(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """One row per location of the whole snapshot history, with its permanent number."""
    return update_locations(inputs.place_snapshots(spark, root), work or new_work_dir(spark, "locations"))

