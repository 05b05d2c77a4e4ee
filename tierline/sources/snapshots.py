"""Dated raw snapshots: the landed history of whole-copy daily extracts.

A snapshot history is a DataFrame (or a folder partitioned by the snapshot
column) holding every landed record with its snapshot label ``dt_extract``
(``yyyy-MM-dd``) and its landing time.  Labels that are not real dates are
ignored when looking for the newest snapshot, and an empty history is an
error rather than an empty result.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.functions.casts import ISO_DATE_TEXT, iso_date
from tierline.places import RECORD_FIELDS


def valid_label(col: str = "dt_extract"):
    """Rows whose snapshot label is a real ``yyyy-MM-dd`` date."""
    return iso_date(F.col(col)).isNotNull()


def latest_label(history: DataFrame, col: str = "dt_extract") -> str:
    """The greatest valid snapshot label; raises when there is none.

    Only the label column is read (column pruning), and for a history
    partitioned by the label the maximum is answered from partition values.
    """
    row = (history.select(col).where(F.col(col).rlike(ISO_DATE_TEXT))
           .where(valid_label(col)).agg(F.max(col).alias("m")).first())
    if row is None or row["m"] is None:
        raise FileNotFoundError("no dated snapshot in the history")
    return row["m"]


def label_as_of(history: DataFrame, as_of: str, col: str = "dt_extract") -> str | None:
    """The greatest valid label not after ``as_of``, or None."""
    row = (history.select(col).where(valid_label(col))
           .where(iso_date(F.col(col)) <= F.lit(as_of).cast("date"))
           .agg(F.max(col).alias("m")).first())
    return None if row is None else row["m"]


def snapshot_rows(history: DataFrame, label: str, col: str = "dt_extract",
                  fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """All rows of one snapshot, repeats kept, with the record fields only.

    The equality filter on the label reaches the Parquet scan (row-group
    statistics, or partition pruning for a partitioned history).
    """
    return history.where(F.col(col) == F.lit(label)).select(*fields)


def snapshots_of(history: DataFrame, dates: list[date], col: str = "dt_extract") -> DataFrame:
    """Rows of some snapshot dates; the filter on their labels reaches the scan."""
    return history.where(F.col(col).isin([d.isoformat() for d in dates]))


def latest_snapshot(history: DataFrame, col: str = "dt_extract",
                    fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Records of the newest valid snapshot date; never falls back to an older one."""
    return snapshot_rows(history, latest_label(history, col), col, fields)


def dated(history: DataFrame, col: str = "dt_extract", out: str = "snapshot_date") -> DataFrame:
    """Rows with a valid label, with the label as a DATE column ``out``."""
    return history.withColumn(out, iso_date(F.col(col))).where(F.col(out).isNotNull())


# DuckDB SQL of the same reads, used to check the jobs against an
# independent engine.  ``dated_snapshots`` keeps rows with a real date label;
# ``latest`` is the newest such snapshot.
DATED_SNAPSHOTS_SQL = """
dated_snapshots AS (
  SELECT *, CAST(dt_extract AS DATE) AS snapshot_date FROM place_snapshots
  WHERE regexp_full_match(dt_extract, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(dt_extract AS DATE) IS NOT NULL)"""

LATEST_SNAPSHOT_SQL = DATED_SNAPSHOTS_SQL + """,
latest AS (
  SELECT * EXCLUDE (snapshot_date) FROM dated_snapshots
  WHERE dt_extract = (SELECT max(dt_extract) FROM dated_snapshots))"""

LATEST_SNAPSHOT_RECORDS_SQL = "WITH " + LATEST_SNAPSHOT_SQL + """
SELECT id, name, place_type, address_1, address_2, address_3, city, state_province,
       postal_code, country, longitude, latitude, phone, website_url, state, street, updated_at
FROM latest"""

# The 'places' spec applied in SQL: text kept, coordinates by the float rule.
FLOAT_RULE_SQL = ("CASE WHEN regexp_full_match({c}, '\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)"
                  "([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\\s*') THEN TRY_CAST(trim({c}) AS FLOAT) END")

CONFORMED_LATEST_SQL = LATEST_SNAPSHOT_SQL + """,
conformed AS (
  SELECT updated_at, id AS id_place, address_1 AS nm_address_1, address_2 AS nm_address_2,
         address_3 AS nm_address_3, place_type AS tp_place, city AS nm_city, country AS nm_country,
         """ + FLOAT_RULE_SQL.format(c="latitude") + """ AS ft_latitude,
         """ + FLOAT_RULE_SQL.format(c="longitude") + """ AS ft_longitude,
         name AS nm_name, phone AS nm_phone, postal_code AS cd_postal_code, state AS nm_state,
         state_province AS nm_state_province, street AS nm_street, website_url AS nm_website_url
  FROM latest)"""

VALID_POSITION_SQL = """ft_latitude IS NOT NULL AND ft_longitude IS NOT NULL
  AND NOT isnan(ft_latitude) AND NOT isnan(ft_longitude)
  AND ft_latitude BETWEEN -90 AND 90 AND ft_longitude BETWEEN -180 AND 180
  AND NOT (ft_latitude = 0 AND ft_longitude = 0)"""

# Day record of an id on a snapshot date: landed last, then greatest fields.
DAY_RECORDS_SQL = DATED_SNAPSHOTS_SQL + """,
day_records AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, snapshot_date ORDER BY landed_at DESC,
      name DESC NULLS LAST, place_type DESC NULLS LAST, address_1 DESC NULLS LAST,
      address_2 DESC NULLS LAST, address_3 DESC NULLS LAST, city DESC NULLS LAST,
      state_province DESC NULLS LAST, postal_code DESC NULLS LAST, country DESC NULLS LAST,
      longitude DESC NULLS LAST, latitude DESC NULLS LAST, phone DESC NULLS LAST,
      website_url DESC NULLS LAST, state DESC NULLS LAST, street DESC NULLS LAST,
      updated_at DESC NULLS LAST) AS rn
    FROM dated_snapshots) WHERE rn = 1),
date_index AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx
  FROM (SELECT DISTINCT snapshot_date FROM dated_snapshots))"""
