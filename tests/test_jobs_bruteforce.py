"""Jobs without an SQL statement of their result, checked on the test tables
against plain-Python versions of their rules, exact round trips or laws."""

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tierline.places import RECORD_FIELDS
from tierline.plans import chain, geo, landing, layers, matching

FOLDERS = ["sf0.01", "odd"]


def _table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _norm(t):
    if t is None:
        return None
    out = " ".join(unicodedata.normalize("NFC", t).split()).lower()
    return out or None


def _latest(rows):
    def ok(d):
        try:
            return len(d) == 10 and dt.date.fromisoformat(d) is not None
        except ValueError:
            return False
    last = max(r["dt_extract"] for r in rows if ok(r["dt_extract"]))
    return [r for r in rows if r["dt_extract"] == last]


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _python_landing(pages):
    valid = {}
    for p in pages:
        ok = False
        if p["status"] == 200 and p["body"] is not None:
            try:
                doc = json.loads(p["body"], parse_float=str, parse_int=str,
                                 parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
                if isinstance(doc, dict):
                    doc = [doc]
                ok = isinstance(doc, list) and all(isinstance(e, dict) for e in doc)
            except ValueError:
                ok = False
        if ok:
            valid[p["response_id"]] = doc
    best, urls = {}, defaultdict(set)
    for p in pages:
        urls[p["dt_extract"]].add(p["url"])
        if p["response_id"] in valid:
            k = (p["dt_extract"], p["url"])
            if k not in best or (p["fetched_at"], p["response_id"]) > best[k][0]:
                best[k] = ((p["fetched_at"], p["response_id"]), p["response_id"])
    out = []
    for d, us in urls.items():
        if all((d, u) in best for u in us):
            for u in us:
                rid = best[(d, u)][1]
                for i, rec in enumerate(valid[rid]):
                    out.append((rid, i, d, *[_text(rec.get(f)) for f in RECORD_FIELDS]))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_land_api_pages(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = Counter(tuple(r) for r in landing.land_api_pages(spark, root).collect())
    want = Counter(_python_landing(_table(root, "api_pages")))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_history_after_landing_and_restart(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    landed = _python_landing(_table(root, "api_pages"))
    dates = {r[2] for r in landed}
    want = Counter([(r["dt_extract"], *[r[f] for f in RECORD_FIELDS])
                    for r in _table(root, "place_snapshots") if r["dt_extract"] not in dates]
                   + [r[2:] for r in landed])
    for job in (landing.history_after_landing, chain.resume_landing_after_stop):
        assert Counter(tuple(r) for r in job(spark, root).collect()) == want


def _grams(s):
    return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_duplicate_names(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    ents = set()
    for r in _latest(_table(root, "place_snapshots")):
        k = (_norm(r["name"]), _norm(r["country"]), _norm(r["state"]), _norm(r["city"]))
        if all(x is not None for x in k):
            ents.add((r["id"], *k))
    want = {}
    ents = sorted(ents)
    for i, a in enumerate(ents):
        for b in ents[i + 1:]:
            if a[2:] == b[2:] and a[0] != b[0]:
                ga, gb = _grams(a[1]), _grams(b[1])
                s = len(ga & gb) / len(ga | gb)
                if s >= 0.8:
                    k = tuple(sorted((a[0], b[0])))
                    want[k] = max(s, want.get(k, 0))
    got = {(r[0], r[1]): r[2] for r in matching.near_duplicate_names(spark, root).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k]) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_place_clusters(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _latest(_table(root, "place_snapshots"))
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    groups = defaultdict(set)
    for r in rows:
        n = _norm(r["name"])
        pk = "".join((r["postal_code"] or "").split()).upper()
        if n and pk:
            groups[("np", n, pk)].add(r["id"])
        digits = "".join(ch for ch in (r["phone"] or "") if ch in "0123456789")
        if len(digits) >= 7:
            groups[("ph", digits)].add(r["id"])
    for ids in groups.values():
        ids = sorted(ids)
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(set)
    for i in parent:
        comp[find(i)].add(i)
    want = {i: (min(c), len(c)) for c in comp.values() if len(c) >= 2 for i in c}
    got = {r[0]: (r[1], r[2]) for r in matching.duplicate_place_clusters(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_round_trips(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    base = Counter(map(tuple, layers.conform_latest_snapshot(spark, root).collect()))
    for job in (layers.export_conformed_json, layers.partitioned_conformed_table):
        got = Counter(map(tuple, job(spark, root).collect()))
        assert _counter_equal(got, base)


def _counter_equal(a, b):
    def canon(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)
    return Counter(canon(r) for r in a.elements()) == Counter(canon(r) for r in b.elements())


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_and_radius_on_tables(spark, data_dir, folder):
    from tierline.functions.geo import haversine_km_py
    root = f"{data_dir}/{folder}"
    pts = [tuple(r) for r in geo.place_points(spark, root).collect()]
    nn = {tuple(r[:3]): (r[3], r[4]) for r in geo.nearest_neighbor_distance(spark, root).collect()}
    wr = {tuple(r[:3]): r[3] for r in geo.places_within_radius(spark, root).collect()}
    for p in pts:
        others = [(haversine_km_py(p[1], p[2], q[1], q[2]), q[0]) for q in pts if q[0] != p[0]]
        if others:
            best = min(others)
            assert nn[p][0] == best[1] and math.isclose(nn[p][1], best[0], abs_tol=1e-9)
        assert wr[p] == len({i for d, i in others if d <= 1.0})
