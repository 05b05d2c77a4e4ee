"""Reports over the conformed newest snapshot (spec 'places').

Groups are keyed by location text exactly as conformed, NULL a value of its
own.  Every report aggregates first (map-side partial aggregation) and only
then ranks, shares or joins the much smaller per-group table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tierline.functions.geo import haversine_km, valid_position
from tierline.functions.text import norm
from tierline.operators.summary import distinct_hierarchy_counts, hierarchy_rollup
from tierline.operators.quantiles import exact_median
from tierline.plans import inputs
from tierline.session import checkpointed
from tierline.sources.snapshots import CONFORMED_LATEST_SQL, VALID_POSITION_SQL

LAT, LON = "ft_latitude", "ft_longitude"


def valid_rows(conformed: DataFrame) -> DataFrame:
    """Rows whose conformed coordinates are usable."""
    return conformed.where(valid_position(LAT, LON))


def with_city_key(df: DataFrame) -> DataFrame:
    """Add the canonical city key (country, state, city), NULL when any part is."""
    return (df.withColumn("k_country", norm("nm_country"))
              .withColumn("k_state", norm("nm_state"))
              .withColumn("k_city", norm("nm_city"))
              .withColumn("has_city", F.col("k_country").isNotNull()
                          & F.col("k_state").isNotNull() & F.col("k_city").isNotNull()))


CITY_KEY = ["k_country", "k_state", "k_city"]


def top_cities_per_state(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """The ``top`` cities with most distinct places in each state."""
    c = inputs.conformed_latest(spark, root)
    per_city = (c.groupBy("nm_country", "nm_state", "nm_city")
                .agg(F.countDistinct("id_place").alias("places")))
    w = Window.partitionBy("nm_country", "nm_state").orderBy(
        F.col("places").desc(), F.col("nm_city").asc_nulls_last())
    return (per_city.withColumn("city_rank", F.row_number().over(w))
            .where(F.col("city_rank") <= top)
            .select("nm_country", "nm_state", "city_rank", "nm_city", "places"))


def city_share_of_state(spark: SparkSession, root: str) -> DataFrame:
    """Each city's share of its state's conformed rows."""
    c = inputs.conformed_latest(spark, root)
    per_city = (c.groupBy("nm_country", "nm_state", "nm_city")
                .agg(F.count(F.lit(1)).alias("city_rows")))
    state_rows = F.sum("city_rows").over(Window.partitionBy("nm_country", "nm_state"))
    return (per_city.withColumn("state_rows", state_rows.cast("long"))
            .withColumn("share", F.col("city_rows") / F.col("state_rows")))


def geo_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct places per one-degree cell of valid positions."""
    c = valid_rows(inputs.conformed_latest(spark, root))
    return (c.groupBy(F.floor(LAT).cast("int").alias("cell_lat"),
                      F.floor(LON).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("id_place").alias("places")))


def state_bounding_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Extremes of the valid coordinates of each state's rows."""
    c = valid_rows(inputs.conformed_latest(spark, root))
    return (c.groupBy("nm_country", "nm_state")
            .agg(F.min(LAT).alias("min_latitude"), F.max(LAT).alias("max_latitude"),
                 F.min(LON).alias("min_longitude"), F.max(LON).alias("max_longitude"),
                 F.count(F.lit(1)).alias("row_count")))


def distinct_hierarchy_summary(spark: SparkSession, root: str) -> DataFrame:
    """The hierarchy counts with one row per distinct location and type."""
    return distinct_hierarchy_counts(inputs.conformed_latest(spark, root),
                                     ["nm_country", "nm_state", "nm_city"], "tp_place",
                                     ["country", "state", "city"], "type")


def hierarchy_rollup_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at every hierarchy level, type at the finest, and a total."""
    return hierarchy_rollup(inputs.conformed_latest(spark, root),
                            ["nm_country", "nm_state", "nm_city"], "tp_place",
                            ["country", "state", "city"], "city_type")


def conformed_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Filled, distinct, length and range figures for every conformed column."""
    c = inputs.conformed_latest(spark, root)
    text_cols = [n for n, t in c.dtypes if t == "string"]
    parts = []
    for name, dtype in c.dtypes:
        if dtype in ("float", "double"):
            parts.append(f"'{name}', CAST(`{name}` AS STRING), CAST(`{name}` AS DOUBLE)")
        else:
            parts.append(f"'{name}', CAST(`{name}` AS STRING), CAST(NULL AS DOUBLE)")
    long = c.selectExpr(f"stack({len(parts)}, {', '.join(parts)}) AS (column_name, sval, dval)")
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    finite = F.when(~F.isnan("dval"), F.col("dval"))
    agg = long.groupBy("column_name").agg(
        F.count("sval").alias("non_nulls"),
        F.countDistinct("sval").alias("distinct_values"),
        F.min(F.length("sval")).alias("min_len"),
        F.max(F.length("sval")).alias("max_len"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"))
    return agg.select(
        "column_name", "non_nulls", "distinct_values",
        F.when(is_text, F.col("min_len")).cast("int").alias("min_length"),
        F.when(is_text, F.col("max_len")).cast("int").alias("max_length"),
        "min_value", "max_value")


def impute_missing_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Mean position of the city's valid rows for every row without one."""
    c = with_city_key(inputs.conformed_latest(spark, root))
    ok = valid_position(LAT, LON)
    means = (c.where(ok & F.col("has_city")).groupBy(*CITY_KEY)
             .agg(F.avg(F.col(LAT).cast("double")).alias("imputed_latitude"),
                  F.avg(F.col(LON).cast("double")).alias("imputed_longitude")))
    missing = c.where(~ok | F.col(LAT).isNull() | F.col(LON).isNull())
    out = missing.join(means, CITY_KEY, "left")
    return out.select("id_place", "nm_city", "imputed_latitude", "imputed_longitude",
                      F.when(F.col("imputed_latitude").isNotNull(), F.lit("city"))
                      .otherwise(F.lit("none")).alias("source"))


def coordinate_outliers(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Valid rows more than ``max_km`` from the median position of their city.

    The medians are exact and computed from counted distinct values with a
    running-sum window (see :mod:`tierline.operators.quantiles`), so a hot
    city spills rather than holding its values in one task's memory.
    """
    c = with_city_key(valid_rows(inputs.conformed_latest(spark, root))).where("has_city")
    c = checkpointed(c.select("id_place", "nm_city", LAT, LON, *CITY_KEY))
    centres = (exact_median(c, CITY_KEY, LAT, "c_lat")
               .join(exact_median(c, CITY_KEY, LON, "c_lon"), CITY_KEY))
    d = haversine_km(LAT, LON, "c_lat", "c_lon")
    return (c.join(centres, CITY_KEY).withColumn("distance_km", d)
            .where(F.col("distance_km") > max_km)
            .select("id_place", "nm_city", LAT, LON, "distance_km"))


def approx_coordinate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """5th, 50th and 95th percentiles of latitude and longitude per country.

    ``percentile_approx`` (Greenwald-Khanna summaries merged across
    partitions) with accuracy 10000 keeps the rank error within n / 10000.
    """
    c = valid_rows(inputs.conformed_latest(spark, root))
    qs = [0.05, 0.5, 0.95]
    agg = c.groupBy("nm_country").agg(
        F.percentile_approx(LAT, qs, 10000).alias("lat_q"),
        F.percentile_approx(LON, qs, 10000).alias("lon_q"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                          F.col("lat_q").alias("latitude"), F.col("lon_q").alias("longitude"))
    return (agg.select("nm_country", F.explode(zipped).alias("z"))
            .select("nm_country", F.col("z.q").alias("q"),
                    F.col("z.latitude").cast("float").alias("latitude"),
                    F.col("z.longitude").cast("float").alias("longitude")))


# DuckDB SQL stating what each report returns, for checking the jobs.
TOP_CITIES_PER_STATE_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT nm_country, nm_state, CAST(city_rank AS INTEGER) AS city_rank, nm_city, places FROM (
  SELECT *, row_number() OVER (PARTITION BY nm_country, nm_state
                               ORDER BY places DESC, nm_city ASC NULLS LAST) AS city_rank
  FROM (SELECT nm_country, nm_state, nm_city, count(DISTINCT id_place) AS places
        FROM conformed GROUP BY ALL))
WHERE city_rank <= 3"""

CITY_SHARE_OF_STATE_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT *, CAST(sum(city_rows) OVER (PARTITION BY nm_country, nm_state) AS BIGINT) AS state_rows,
  city_rows / sum(city_rows) OVER (PARTITION BY nm_country, nm_state) AS share
FROM (SELECT nm_country, nm_state, nm_city, count(*) AS city_rows FROM conformed GROUP BY ALL)"""

GEO_GRID_DENSITY_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT CAST(floor(ft_latitude) AS INTEGER) AS cell_lat, CAST(floor(ft_longitude) AS INTEGER)
  AS cell_lon, count(*) AS row_count, count(DISTINCT id_place) AS places
FROM conformed WHERE """ + VALID_POSITION_SQL + " GROUP BY ALL"

STATE_BOUNDING_BOXES_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT nm_country, nm_state, min(ft_latitude) AS min_latitude, max(ft_latitude) AS max_latitude,
  min(ft_longitude) AS min_longitude, max(ft_longitude) AS max_longitude, count(*) AS row_count
FROM conformed WHERE """ + VALID_POSITION_SQL + " GROUP BY ALL"

_TOTALS_SQL = """
  CAST(sum(qt_rows) OVER (PARTITION BY nm_city, nm_state, nm_country, tp_place) AS BIGINT)
    AS qt_total_city_and_type,
  CAST(sum(qt_rows) OVER (PARTITION BY nm_state, nm_country, tp_place) AS BIGINT)
    AS qt_total_state_and_type,
  CAST(sum(qt_rows) OVER (PARTITION BY nm_country, tp_place) AS BIGINT) AS qt_total_country_and_type,
  CAST(sum(qt_rows) OVER (PARTITION BY nm_city, nm_state, nm_country) AS BIGINT) AS qt_total_city,
  CAST(sum(qt_rows) OVER (PARTITION BY nm_state, nm_country) AS BIGINT) AS qt_total_state,
  CAST(sum(qt_rows) OVER (PARTITION BY nm_country) AS BIGINT) AS qt_total_country,
  CAST(sum(qt_rows) OVER (PARTITION BY tp_place) AS BIGINT) AS qt_total_type"""

DISTINCT_HIERARCHY_SUMMARY_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT *, """ + _TOTALS_SQL + """
FROM (SELECT nm_country, nm_state, nm_city, tp_place, count(*) AS qt_rows
      FROM conformed GROUP BY ALL)"""

HIERARCHY_ROLLUP_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT CASE grouping(nm_country, nm_state, nm_city, tp_place)
         WHEN 15 THEN 'total' WHEN 7 THEN 'country' WHEN 3 THEN 'state' WHEN 1 THEN 'city'
         ELSE 'city_type' END AS level,
       nm_country, nm_state, nm_city, tp_place, count(*) AS row_count
FROM conformed GROUP BY ROLLUP (nm_country, nm_state, nm_city, tp_place)"""


def type_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each place type per country and the type's share of the country.

    One grouped count over the conformed newest snapshot, then a windowed sum
    over the small (country, type) table; NULL country or type is a value.
    """
    c = inputs.conformed_latest(spark, root)
    per_type = c.groupBy("nm_country", "tp_place").agg(F.count(F.lit(1)).alias("type_rows"))
    country_rows = F.sum("type_rows").over(Window.partitionBy("nm_country")).cast("long")
    return (per_type.withColumn("country_rows", country_rows)
            .withColumn("share", F.col("type_rows") / F.col("country_rows")))


TYPE_SHARE_BY_COUNTRY_SQL = "WITH " + CONFORMED_LATEST_SQL + """
SELECT nm_country, tp_place, type_rows,
  CAST(sum(type_rows) OVER (PARTITION BY nm_country) AS BIGINT) AS country_rows,
  type_rows / sum(type_rows) OVER (PARTITION BY nm_country) AS share
FROM (SELECT nm_country, tp_place, count(*) AS type_rows FROM conformed GROUP BY ALL)"""
