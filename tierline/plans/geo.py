"""Proximity jobs over the conformed newest snapshot."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.geo import valid_position
from tierline.functions.text import norm
from tierline.operators.spatial import nearest_neighbours, nearest_points, neighbours_within
from tierline.plans import inputs
from tierline.session import checkpointed

LAT, LON = "ft_latitude", "ft_longitude"


def place_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (id_place, latitude, longitude) with usable coordinates."""
    c = inputs.conformed_latest(spark, root)
    return (c.where(valid_position(LAT, LON) & F.col("id_place").isNotNull())
            .select("id_place", LAT, LON).distinct())


def nearest_neighbor_distance(spark: SparkSession, root: str) -> DataFrame:
    """The nearest other place of every place position, with its distance."""
    return nearest_neighbours(place_points(spark, root), "id_place", LAT, LON)


def places_within_radius(spark: SparkSession, root: str, km: float = 1.0) -> DataFrame:
    """How many other places lie within ``km`` of every place position."""
    return neighbours_within(place_points(spark, root), "id_place", LAT, LON, km,
                             "neighbors_1km")


NAMES = ["country", "state", "city"]


def fill_names(places: DataFrame) -> DataFrame:
    """Rows of ``places`` without a country, state or city, the missing names filled in.

    ``places`` has id_place, country, state, city, lat and lon (NULL unless
    usable).  The names come from the nearest place that has all three and
    agrees with those the row has; of tied ones the least id, then the least
    names.  Rows without coordinates or without such a place keep their gaps.

    What a row knows selects its donors, so it is the group of the search:
    every full place is offered once for each set of known names that some
    row has.
    """
    complete = reduce(and_, (F.col(n).isNotNull() for n in NAMES))
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    group = F.to_json(F.struct(*NAMES))  # leaves out the missing names
    lacking = places.where(~complete).withColumn("group", group)
    searches = (lacking.where(located).select("group", "lat", "lon").distinct()
                .withColumn("own", F.lit(None).cast("struct<id_place:string,country:string,state:string,city:string>")))
    wanted = searches.select("group").distinct()
    known = [[n for n, bit in zip(NAMES, (1, 2, 4)) if mask & bit] for mask in range(7)]
    donors = (places.where(complete & located)
              .withColumn("group", F.explode(F.array(*[
                  F.to_json(F.struct(*[F.when(F.lit(n in names), F.col(n)).alias(n) for n in NAMES]))
                  for names in known])))
              .join(wanted, "group", "left_semi").groupBy("group", "lat", "lon")
              .agg(F.min(F.struct("id_place", *NAMES)).alias("id"))
              .withColumn("next_id", F.col("id")))
    nearest = (nearest_points(searches, donors)
               .select(*[F.col(c).alias(f"s_{c}") for c in ("group", "lat", "lon")], "found", "km"))
    same = reduce(and_, (F.col(c) == F.col(f"s_{c}") for c in ("group", "lat", "lon")))
    return lacking.join(nearest, same, "left").select(
        "id_place", *[F.coalesce(n, f"found.{n}").alias(n) for n in NAMES],
        F.col("found.id_place").alias("donor_id"), F.col("km").alias("distance_km"))


def fill_missing_locations(spark: SparkSession, root: str) -> DataFrame:
    """Missing location names of the newest snapshot, from the nearest matching place."""
    rows, usable = inputs.conformed_latest(spark, root), valid_position(LAT, LON)
    return fill_names(checkpointed(rows.select(
        "id_place", *[norm(f"nm_{n}").alias(n) for n in NAMES],
        F.when(usable, F.col(LAT)).alias("lat"), F.when(usable, F.col(LON)).alias("lon"))))
