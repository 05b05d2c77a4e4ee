"""Corrections of landed data and permanent location numbers, against plain statements of their rules."""

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.test_jobs_bruteforce import _latest, _norm, _python_landing, _table
from tests.test_jobs_more import _f32, _valid
from tests.test_jobs_rules import _classify, _decode, _valid_date
from tierline.functions.geo import haversine_km_py
from tierline.operators.numbering import numbered
from tierline.places import CONTENT_FIELDS, RECORD_FIELDS
from tierline.plans import corrections, inputs, landing, locations
from tierline.session import new_work_dir
from tierline.sources.dated import live_dates, read_dates, replace_dates, restore_dates
from tierline.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def counted(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_write_is_taken_back_once(spark):
    path = new_work_dir(spark, "dated")

    def day(date, text):
        return spark.createDataFrame([(date, text)] * 2, "dt_extract string, v string")

    def now():
        return counted(read_dates(spark, path, day("", "").schema))

    replace_dates(day("2024-01-01", "old"), path)
    replace_dates(day("2024-01-01", "bad").union(day("2024-01-02", "bad")), path, dates=["2024-01-03"])
    both = ["2024-01-01", "2024-01-02", "2024-01-03"]
    assert restore_dates(spark, path, both) == both
    assert now() == {("2024-01-01", "old"): 2} and list(live_dates(spark, path)) == ["2024-01-01"]
    assert restore_dates(spark, path, both) == [] and now() == {("2024-01-01", "old"): 2}


@pytest.mark.parametrize("folder", FOLDERS)
def test_undo_landed_run(spark, data_dir, folder):
    root, work = f"{data_dir}/{folder}", new_work_dir(spark, "undo")
    newest = max(r[2] for r in _python_landing(_table(root, "api_pages")))
    landed = counted(landing.history_after_landing(spark, root))
    before = [r for r in _table(root, "place_snapshots") if r["dt_extract"] == newest]
    want = Counter({r: n for r, n in landed.items() if r[0] != newest})
    want.update((newest, *[r[f] for f in RECORD_FIELDS]) for r in before)
    assert counted(corrections.undo_landed_run(spark, root, work)) == want
    left = max(r[0] for r in want if _valid_date(r[0]))
    assert read_table(spark, f"{work}/conformed").count() == sum(n for r, n in want.items() if r[0] == left)

    pages = inputs.api_pages(spark, root).where(F.col("dt_extract") == newest)
    landing.land_into_history(spark, pages, f"{work}/history")
    assert counted(landing.read_history(spark, f"{work}/history").select("dt_extract", *RECORD_FIELDS)) == landed


@pytest.mark.parametrize("folder", FOLDERS)
def test_summary_restatements(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    assert_same(corrections.summary_restatements(spark, root), root, corrections.SUMMARY_RESTATEMENTS_SQL)


def _greatest(values):
    return [(v is not None, v if not isinstance(v, str) else v.encode()) if v is not None else (False,) for v in values]


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_day_snapshots(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = {p["response_id"]: p for p in _table(root, "api_pages")}
    landed = {r[2] for r in _python_landing(pages.values())}
    best = {}
    for p in pages.values():
        key = (p["dt_extract"], p["url"])
        if _decode(p) is not None:
            best[key] = max(best.get(key, (p["fetched_at"], -1)), (p["fetched_at"], p["response_id"]))
    found = defaultdict(list)
    for (date, _), (fetched, rid) in best.items():
        for i, record in enumerate(_decode(pages[rid])):
            values = [None if record.get(f) is None else str(record.get(f)) for f in RECORD_FIELDS]
            found[date, values[0]].append(((fetched, rid, i), values))
    for r in _table(root, "place_snapshots"):
        if r["dt_extract"] not in landed:
            found["stored", r["dt_extract"], r["id"]].append(
                ((r["landed_at"], *_greatest(r[f] for f in CONTENT_FIELDS)), [r[f] for f in RECORD_FIELDS]))
    record = {k: max(v, key=lambda x: x[0])[1] for k, v in found.items() if k[-1] is not None}
    stored = {k[1] for k in found if k[0] == "stored"}
    dates = sorted(dt.date.fromisoformat(d) for d in landed | stored if _valid_date(d))

    def on(date):
        return {k[-1]: v for k, v in record.items()
                if k[:-1] == ((str(date),) if str(date) in landed else ("stored", str(date)))}

    want = Counter()
    for a, b in zip(dates, dates[1:]):
        old, new = (on(a), on(b)) if (b - a).days > 1 else ({}, {})
        for n in range(1, (b - a).days):
            day = str(a + dt.timedelta(n))
            served = {k[1]: v for k, v in record.items() if k[0] == day}
            want.update((day, *v, "served") for v in served.values())
            want.update((day, *v, "carried") for i, v in old.items() if i in new and i not in served)
    assert want and counted(corrections.missing_day_snapshots(spark, root)) == want


def test_a_failed_run_fills_its_day(spark):
    """Made-up runs: one page of the second day never came, the third landed."""
    at = dt.datetime(2024, 1, 9)
    old = spark.createDataFrame(
        [(d, i, f"{i} on {d}", at) for d, ids in (("2024-01-01", "abc"), ("2024-01-04", "xb")) for i in ids],
        "dt_extract string, id string, name string, landed_at timestamp_ntz")
    old = old.select("*", *[F.lit(None).cast("string").alias(f) for f in RECORD_FIELDS if f not in ("id", "name")])
    pages = spark.createDataFrame(
        [(1, "2024-01-02", "p1", 1, at, 200, '[{"id": "c", "name": "served"}]'), (2, "2024-01-02", "p2", 2, at, 500, ""),
         (3, "2024-01-04", "p1", 1, at, 200, '[{"id": "a"}, {"id": "c"}]')],
        "response_id long, dt_extract string, url string, page int, fetched_at timestamp_ntz, status int, body string")
    got = corrections.rebuild_missing_days(old, pages).select("dt_extract", "id", "name", "source")
    assert counted(got) == Counter([
        ("2024-01-02", "c", "served", "served"), ("2024-01-02", "a", "a on 2024-01-01", "carried"),
        ("2024-01-03", "a", "a on 2024-01-01", "carried"), ("2024-01-03", "c", "c on 2024-01-01", "carried")])
    assert corrections.rebuild_missing_days(old.limit(0), pages.limit(0)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_coordinates(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows, near = _latest(_table(root, "place_snapshots")), defaultdict(list)

    def city(r):
        key = tuple(_norm(r[c]) for c in ("country", "state", "city"))
        return None if None in key else key

    for r in rows:
        given = _f32(r["latitude"]), _f32(r["longitude"])
        if city(r) and _valid(*given):
            near[city(r)].append(given)
    centre = {k: [statistics.median(x) for x in zip(*v)] for k, v in near.items()}
    want = Counter()
    for r in rows:
        a, b = r["latitude"], r["longitude"]
        point = [t and t.replace(",", ".") for t in (a, b)]
        for fix, la, lo in (("given", a, b), ("comma", *point), ("swapped", b, a), ("comma_swapped", *point[::-1])):
            la, lo = _f32(la), _f32(lo)
            if city(r) in centre and _valid(la, lo) and haversine_km_py(la, lo, *centre[city(r)]) <= 50:
                break
        else:
            fix, la, lo = "none", _f32(a), _f32(b)
            if not _valid(la, lo):
                la = lo = None
        want[r["id"], la, lo, fix] += 1
    assert counted(corrections.repair_coordinates(spark, root)) == want


def test_damaged_coordinates(spark):
    """Made-up coordinates around one city, with each kind of damage."""
    rows = [("1", "45.5", "-122.5"), ("2", "45.6", "-122.6"), ("3", "45.5", "-122.5"), ("4", "45,5", "-122,5"),
            ("5", "-122.5", "45.5"), ("6", "-122,5", "45,5"), ("7", "10", "10"), ("8", None, "x")]
    df = spark.createDataFrame([(*r, "US", "Oregon", " portland") for r in rows] + [("9", "45,5", "1", "US", None, "x")],
                               "id string, latitude string, longitude string, country string, state string, city string")
    got = {r.id: tuple(r)[1:] for r in corrections.repaired_coordinates(df).collect()}
    here = (45.5, -122.5)
    assert [got[i] for i in "13456789"] == [
        (*here, "given"), (*here, "given"), (*here, "comma"), (*here, "swapped"), (*here, "comma_swapped"),
        (10.0, 10.0, "none"), (None, None, "none"), (None, None, "none")]


@pytest.mark.parametrize("folder", FOLDERS)
def test_location_dimension(spark, data_dir, folder):
    root, groups = f"{data_dir}/{folder}", defaultdict(list)
    for r in _table(root, "place_snapshots"):
        raw = tuple(r[c] for c in ("country", "state", "city"))
        groups[tuple(map(_norm, raw))].append((raw, r["landed_at"]))
    want = []
    for key, members in groups.items():
        raws = Counter(raw for raw, _ in members)
        usual = min(raws, key=lambda raw: (-raws[raw], _greatest(raw)))
        want.append((min(at for _, at in members), _greatest(key), (*key, *usual), len(members)))
    want = [(n, *w[2], w[0], w[3]) for n, w in enumerate(sorted(want), 1)]
    got = locations.location_dimension(spark, root).select(
        "location_no", *locations.NORM, *locations.NAMES, "first_landed", "row_count")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == want


def test_location_numbers_stay(spark):
    work = new_work_dir(spark, "locations")

    def rows(*cities):
        return spark.createDataFrame([("US", None, c, dt.datetime(2024, 1, day)) for c, day in cities],
                                     "country string, state string, city string, landed_at timestamp_ntz")

    def numbers(df):
        return {r.norm_city: r.location_no for r in locations.update_locations(df, work).collect()}

    assert numbers(rows(("Bend", 2), ("bend ", 3), ("Salem", 2), (None, 5))) == {"bend": 1, "salem": 2, None: 3}
    assert numbers(rows(("Astoria", 1), ("BEND", 3))) == {"astoria": 4, "bend": 1}
    assert numbers(rows(("salem", 9), ("Astoria", 1))) == {"salem": 2, "astoria": 4}
    spellings = {r.city: r.location_no for r in read_table(spark, f"{work}/spellings").collect()}
    assert spellings == {"Bend": 1, "bend ": 1, "BEND": 1, "Salem": 2, "salem": 2, None: 3, "Astoria": 4}


def test_numbers_follow_the_order(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v"))
    assert all(r.v + 5 == r.n for r in numbered(df, ["v"], "n", 5).collect())
    assert numbered(df.limit(0), ["v"], "n").count() == 0
