"""Exact proximity search on the sphere without comparing all pairs.

Positions are mapped to unit vectors (x, y, z) and bucketed into cubes of
side ``h``.  Two points whose straight-line (chord) distance is at most
``h`` always lie in neighbouring cubes, so joining each point with the 27
cubes around its own finds every such partner.  The grid has no poles and
no date line, and the join only emits pairs that are at most a few cube
widths apart, so its output grows with the number of genuinely close pairs
rather than with the square of a dense city's size.

* Radius search uses one grid whose cube side is the chord of the radius,
  over distinct positions rather than points.
* Nearest search keeps grids of four cube sizes, each 16 times finer than the
  one before, with the box that the points of each occupied cube fill.  A
  search goes from coarse to fine cubes and drops every cube whose box lies
  farther away than the farthest corner of another, so points are only
  compared within the few finest cubes that can still hold the nearest.
  Points at an identical position are collapsed first, so a crowded address
  costs one position, not a square of its ids.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.geo import EARTH_RADIUS_KM, haversine_km
from tierline.session import broadcast_if_small, checkpointed

OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def chord_of_km(km: float) -> float:
    """Chord length on the unit sphere of a great-circle distance in km."""
    return 2.0 * math.sin(km / (2.0 * EARTH_RADIUS_KM))


def with_unit_vector(df: DataFrame, lat: str, lon: str, prefix: str = "") -> DataFrame:
    la, lo = F.radians(F.col(lat).cast("double")), F.radians(F.col(lon).cast("double"))
    return (df.withColumn(f"{prefix}x", F.cos(la) * F.cos(lo))
              .withColumn(f"{prefix}y", F.cos(la) * F.sin(lo))
              .withColumn(f"{prefix}z", F.sin(la)))


def cell(prefix: str, h: float) -> Column:
    return F.struct(*[F.floor(F.col(f"{prefix}{a}") / h).alias(a) for a in "xyz"])


def neighbour_cells(prefix: str, h: float) -> Column:
    base = [F.floor(F.col(f"{prefix}{a}") / h) for a in "xyz"]
    return F.explode(F.array(*[
        F.struct(*[(b + d).alias(a) for b, d, a in zip(base, off, "xyz")]) for off in OFFSETS]))


def neighbours_within(points: DataFrame, id_col: str, lat: str, lon: str, km: float,
                      out: str) -> DataFrame:
    """Every point with the number of distinct other ids within ``km``.

    Every point at one position has the same neighbourhood, so the work is
    done per distinct position: position pairs within ``km`` (a position is
    its own pair) are found on the grid, each pair brings the ids of its far
    position, and the distinct ids per position, minus the point's own id,
    is the answer for each point there.  A position shared by many ids costs
    those ids once, not their square.
    """
    h = chord_of_km(km) * (1 + 1e-9)
    pts = points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"),
                        F.col(lon).alias("lon")).distinct()
    positions = with_unit_vector(pts.select("lat", "lon").distinct(), "lat", "lon")
    a = positions.select(F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"),
                         *[F.col(c).alias(f"a_{c}") for c in "xyz"])
    b = positions.select(F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"),
                         *[F.col(c).alias(f"b_{c}") for c in "xyz"])
    pairs = (a.withColumn("cell", neighbour_cells("a_", h))
             .join(b.withColumn("cell", cell("b_", h)), "cell")
             .where(haversine_km("a_lat", "a_lon", "b_lat", "b_lon") <= km)
             .select("a_lat", "a_lon", "b_lat", "b_lon"))
    ids_at = pts.select(F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), "id")
    reach = (pairs.join(ids_at, ["b_lat", "b_lon"]).select("a_lat", "a_lon", "id").distinct()
             .groupBy("a_lat", "a_lon").agg(F.count(F.lit(1)).alias("ids_near")))
    result = (pts.join(reach, (pts["lat"] == reach["a_lat"]) & (pts["lon"] == reach["a_lon"]))
              .select(F.col("id").alias(id_col), F.col("lat").alias(lat), F.col("lon").alias(lon),
                      (F.col("ids_near") - 1).cast("long").alias(out)))
    return result


# Cubes cut each axis of the sphere's own cube into 2 ** bits parts: about
# 800 km, 50 km, 3 km and 200 m wide.
CUBE_BITS = (4, 8, 12, 16)
# Covers rounding of unit vectors; a few micrometres on the ground.
_SLACK = 1e-12
#: Boxes of the coarsest cubes that are broadcast: at most some 1,300 for each group.
BROADCAST_BOXES = 200_000


def _cube(bits: int) -> Column:
    """Number of the cube that holds x, y and z."""
    parts = [F.least(F.floor((F.col(a) + 1) * 2 ** (CUBE_BITS[-1] - 1)), F.lit(2 ** CUBE_BITS[-1] - 1))
             for a in "xyz"]
    x, y, z = (F.shiftright(p, CUBE_BITS[-1] - bits) for p in parts)
    return F.shiftleft(x, 32) + F.shiftleft(y, 16) + z


def _boxes(points: DataFrame, bits: int, parent_bits: int | None) -> DataFrame:
    """The box that the points of each group and cube fill, and the least and greatest id in it."""
    parent = _cube(parent_bits) if parent_bits else F.lit(0).cast("long")
    return points.groupBy(F.col("group").alias("b_group"), _cube(bits).alias("b_cube"), parent.alias("b_parent")).agg(
        *[f(a).alias(f"{name}_{a}") for a in "xyz" for name, f in (("low", F.min), ("high", F.max))],
        F.min("id").alias("b_first"), F.max(F.coalesce("next_id", "id")).alias("b_last"))


def _reach(farthest: bool) -> Column:
    """Chord from x, y, z to the box's nearest point or farthest corner."""
    sides = []
    for a in "xyz":
        below, above = F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}")
        sides.append(F.greatest(F.abs(below), F.abs(above)) if farthest else F.greatest(below, above, F.lit(0.0)))
    return F.sqrt(sum(s * s for s in sides))


def nearest_points(searches: DataFrame, points: DataFrame) -> DataFrame:
    """The nearest point of the same group for every search, exactly.

    ``searches`` has ``group``, ``lat`` and ``lon``, distinct, and ``own``, an
    id that does not count (NULL: all do).  ``points`` has one row for each
    group and position: ``group``, ``lat``, ``lon``, ``id``, the least id
    there, and ``next_id``, the least other one or NULL.  Ids can be of any
    type that sorts.  Returns group, lat, lon, own, ``found`` (the nearest id,
    of tied ones the least) and ``km``; searches without a point are left out.
    """
    points = checkpointed(with_unit_vector(points, "lat", "lon"))
    levels = list(zip(CUBE_BITS, (None, *CUBE_BITS)))
    other = F.col("own").isNull() | (F.col("b_first") != F.col("own")) | (F.col("b_last") != F.col("own"))
    key = ["group", "lat", "lon", "own"]

    # A first limit: the farthest corner of the finest box around the search itself.
    around = with_unit_vector(searches, "lat", "lon")
    boxes = [_boxes(points, bits, parent).withColumn("bits", F.lit(bits)) for bits, parent in levels]
    every = boxes[0]
    for more in boxes[1:]:
        every = every.unionByName(more)
    own_cubes = F.explode(F.array(*[F.struct(F.lit(b).alias("bits"), _cube(b).alias("cube")) for b in CUBE_BITS]))
    limits = (around.withColumn("at", own_cubes)
              .join(every.withColumnRenamed("bits", "b_bits"),
                    (F.col("group") == F.col("b_group")) & (F.col("at.bits") == F.col("b_bits"))
                    & (F.col("at.cube") == F.col("b_cube")) & other, "left")
              .groupBy(*key, "x", "y", "z").agg(F.coalesce(F.min(_reach(True)), F.lit(2.0)).alias("limit")))

    open_cubes = limits.withColumn("cube", F.lit(0).cast("long"))
    for level, level_boxes in enumerate(boxes):
        inner = level_boxes.drop("bits")
        if level == 0:
            inner = broadcast_if_small(inner, BROADCAST_BOXES)
        near = (open_cubes.join(inner, (F.col("group") == F.col("b_group")) & (F.col("cube") == F.col("b_parent"))
                                & other & (_reach(False) <= F.col("limit") + _SLACK))
                .withColumns({"nearest": _reach(False), "farthest": _reach(True)}))
        best = F.least("limit", F.min("farthest").over(Window.partitionBy(*key)))
        open_cubes = (near.withColumn("limit", best).where(F.col("nearest") <= F.col("limit") + _SLACK)
                      .select(*key, "x", "y", "z", "limit", F.col("b_cube").alias("cube")))

    there = points.select(F.col("group").alias("p_group"), _cube(CUBE_BITS[-1]).alias("p_cube"),
                          F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "id", "next_id")
    found = F.when(F.col("own").isNull() | (F.col("id") != F.col("own")), F.col("id")).otherwise(F.col("next_id"))
    return (open_cubes.join(there, (F.col("group") == F.col("p_group")) & (F.col("cube") == F.col("p_cube")))
            .withColumn("found", found).where(F.col("found").isNotNull()).groupBy(*key)
            .agg(F.min(F.struct(haversine_km("lat", "lon", "p_lat", "p_lon").alias("km"), "found")).alias("best"))
            .select(*key, "best.found", "best.km"))


def nearest_neighbours(points: DataFrame, id_col: str, lat: str, lon: str,
                       out_id: str = "neighbor_id", out_km: str = "distance_km") -> DataFrame:
    """For every point, the nearest point of another id and its distance.

    Ties go to the smallest id.  Points with no point of another id are left
    out.  Points that share a position are nearest to each other; only
    positions of a single id are searched for.
    """
    pts = points.select(F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon")).distinct()
    first = pts.groupBy("lat", "lon").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    second = (pts.join(first.where("first_id <> last_id"), ["lat", "lon"]).where("id > first_id")
              .groupBy("lat", "lon").agg(F.min("id").alias("next_id")))
    positions = checkpointed(first.join(second, ["lat", "lon"], "left").select(
        F.lit(0).alias("group"), "lat", "lon", F.col("first_id").alias("id"), "next_id"))
    shared = pts.withColumnRenamed("id", "own").join(positions.where("next_id IS NOT NULL"), ["lat", "lon"]).select(
        "own", "lat", "lon", F.when(F.col("own") == F.col("id"), F.col("next_id")).otherwise(F.col("id")).alias("found"),
        F.lit(0.0).alias("km"))
    alone = positions.where("next_id IS NULL").select("group", "lat", "lon", F.col("id").alias("own"))
    return shared.unionByName(nearest_points(alone, positions).drop("group")).select(
        F.col("own").alias(id_col), F.col("lat").alias(lat), F.col("lon").alias(lon),
        F.col("found").alias(out_id), F.col("km").alias(out_km))
