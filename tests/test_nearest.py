"""Nearest places and donors of missing names against comparison with every place."""

import random

import pytest

from tests.compare import rows_multiset
from tierline.functions.geo import haversine_km_py, valid_position
from tierline.functions.text import _norm_one
from tierline.operators.spatial import nearest_neighbours
from tierline.plans import geo, inputs

NAMES = geo.NAMES


def test_scattered_and_crowded_points(spark):
    rng = random.Random(5)
    points = [(f"far {i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    points += [(f"town {i}", 50 + rng.random() / 50, 8 + rng.random() / 50) for i in range(200)]
    points += [("pole", 90.0, 10.0), ("pole too", 90.0, -70.0), ("south", -90.0, 0.0), ("east", 10.0, 180.0),
               ("west", 10.0, -180.0), ("town 3", 51.0, 8.0), ("twin", points[70][1], points[70][2]),
               ("tie a", 0.5, 20.0), ("tie b", -0.5, 20.0), ("middle", 0.0, 20.0)]
    got = nearest_neighbours(spark.createDataFrame(points, "id string, lat double, lon double"), "id", "lat", "lon")
    want = []
    for i, lat, lon in set(points):
        km, other = min((haversine_km_py(lat, lon, b, c), j) for j, b, c in points if j != i)
        want.append((i, lat, lon, other, km))
    found = {r[:3]: r[3:] for r in map(tuple, got.collect())}
    assert len(found) == len(want)
    for i, lat, lon, other, km in want:
        assert found[i, lat, lon][1] == pytest.approx(km, abs=1e-6)
        assert found[i, lat, lon][0] == other or km < 1e-6 or i in ("pole", "pole too")


def test_one_point_has_no_neighbour(spark):
    points = spark.createDataFrame([("a", 1.0, 1.0), ("a", 2.0, 1.0)], "id string, lat double, lon double")
    assert nearest_neighbours(points, "id", "lat", "lon").count() == 0


def filled(rows):
    full = [r for r in rows if all(r[n] is not None for n in NAMES) and r["lat"] is not None]
    out = []
    for r in rows:
        if all(r[n] is not None for n in NAMES):
            continue
        fits = [d for d in full if all(r[n] in (None, d[n]) for n in NAMES)] if r["lat"] is not None else []
        best = min(((haversine_km_py(r["lat"], r["lon"], d["lat"], d["lon"]), d["id_place"], *[d[n] for n in NAMES])
                    for d in fits), default=(None,) * 5)
        out.append((r["id_place"], *[r[n] if r[n] is not None else b for n, b in zip(NAMES, best[2:])], best[1], best[0]))
    return out


def test_donors_of_made_up_places(spark):
    """Made-up places on a coarse grid, so that many donors tie."""
    rng = random.Random(9)
    rows = [{"id_place": f"p{rng.randrange(150):03}", **{n: rng.choice(["a", "b", "c\"", None]) for n in NAMES},
             "lat": rng.choice([None, 0.0, 0.25, 0.5, 0.75]), "lon": rng.choice([0.0, 0.25, 0.5])} for _ in range(250)]
    places = spark.createDataFrame([tuple(r.values()) for r in rows], "id_place string, country string, state string, "
                                   "city string, lat float, lon float")
    assert rows_multiset(geo.fill_names(places).collect()) == rows_multiset(filled(rows))
    assert geo.fill_names(places.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_fill_missing_locations(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    conformed = inputs.conformed_latest(spark, root)
    rows = [{"id_place": r.id_place, "country": _norm_one(r.nm_country), "state": _norm_one(r.nm_state),
             "city": _norm_one(r.nm_city), "lat": r.lat, "lon": r.lon}
            for r in conformed.selectExpr("*", "ft_latitude lat", "ft_longitude lon")
            .withColumn("ok", valid_position("lat", "lon")).selectExpr(
                "id_place", "nm_country", "nm_state", "nm_city", "if(ok, lat, null) lat", "if(ok, lon, null) lon").collect()]
    assert rows_multiset(geo.fill_missing_locations(spark, root).collect()) == rows_multiset(filled(rows))
