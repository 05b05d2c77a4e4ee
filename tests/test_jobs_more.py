"""Remaining jobs checked against plain-Python statements of their rules."""

import datetime as dt
import math
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.test_jobs_bruteforce import _latest, _norm, _python_landing, _table
from tests.test_jobs_rules import FLOAT
from tierline.functions.geo import haversine_km_py
from tierline.places import RECORD_FIELDS
from tierline.plans import chain, conformed_reports as cr
from tierline.plans import landing, latest_reports, layers

FOLDERS = ["sf0.01", "odd"]


def _f32(v):
    if v is None or not FLOAT.match(v):
        return None
    return float(np.float32(float(v.strip())))


def _valid(la, lo):
    return (la is not None and lo is not None and not math.isnan(la) and not math.isnan(lo)
            and -90 <= la <= 90 and -180 <= lo <= 180 and not (la == 0 and lo == 0))


def _summary(keys):
    levels = [(0, 1, 2, 3), (1, 0, 3), (0, 3), (0, 1, 2), (1, 0), (0,), (3,)]
    counts = [Counter(tuple(k[i] for i in lv) for k in keys) for lv in levels]
    return Counter(k + tuple(c[tuple(k[i] for i in lv)] for c, lv in zip(counts, levels))
                   for k in keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalized_hierarchy_summary(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    keys = [(_norm(r["country"]), _norm(r["state"]), _norm(r["city"]), _norm(r["place_type"]))
            for r in _latest(_table(root, "place_snapshots"))]
    got = Counter(map(tuple, latest_reports.normalized_hierarchy_summary(spark, root).collect()))
    assert got == _summary(keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_chain_names_and_hosts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _latest(_table(root, "place_snapshots"))
    ids, cities, states = defaultdict(set), defaultdict(set), defaultdict(set)
    for r in rows:
        k = _norm(r["name"])
        if k is None:
            continue
        ids[k].add(r["id"])
        cities[k].add((_norm(r["country"]), _norm(r["state"]), _norm(r["city"])))
        states[k].add((_norm(r["country"]), _norm(r["state"])))
    want = {k: (len(ids[k]), len(cities[k]), len(states[k])) for k in ids
            if len(ids[k]) >= 3 and len(cities[k]) >= 2}
    got = {r[0]: tuple(r[1:]) for r in latest_reports.chain_names(spark, root).collect()}
    assert got == want
    hosts = defaultdict(set)
    for r in rows:
        u = (r["website_url"] or "").strip()
        rest = u.split("://", 1)[1] if "://" in u else u
        h = re.split(r"[/:?#]", rest, maxsplit=1)[0].lower()
        if h.startswith("www."):
            h = h[4:]
        if h:
            hosts[h].add(r["id"])
    want_h = {h: (len(i), sorted(i)) for h, i in hosts.items() if len(i) >= 2}
    got_h = {r[0]: (r[1], list(r[2])) for r in
             latest_reports.shared_website_hosts(spark, root).collect()}
    assert got_h == want_h


def _conformed_rows(root):
    out = []
    for r in _latest(_table(root, "place_snapshots")):
        out.append({"id": r["id"], "city": r["city"], "la": _f32(r["latitude"]),
                    "lo": _f32(r["longitude"]),
                    "key": (_norm(r["country"]), _norm(r["state"]), _norm(r["city"]))})
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_impute_and_outliers(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _conformed_rows(root)
    by_city = defaultdict(list)
    for r in rows:
        if _valid(r["la"], r["lo"]) and all(k is not None for k in r["key"]):
            by_city[r["key"]].append((r["la"], r["lo"]))
    want = Counter()
    for r in rows:
        if not _valid(r["la"], r["lo"]):
            pts = by_city.get(r["key"]) if all(k is not None for k in r["key"]) else None
            if pts:
                want[(r["id"], r["city"], round(statistics.fmean(p[0] for p in pts), 9),
                      round(statistics.fmean(p[1] for p in pts), 9), "city")] += 1
            else:
                want[(r["id"], r["city"], None, None, "none")] += 1
    got = Counter((r[0], r[1], None if r[2] is None else round(r[2], 9),
                   None if r[3] is None else round(r[3], 9), r[4])
                  for r in cr.impute_missing_coordinates(spark, root).collect())
    assert got == want
    centre = {k: (statistics.median(p[0] for p in v), statistics.median(p[1] for p in v))
              for k, v in by_city.items()}
    want_o = Counter()
    for r in rows:
        if _valid(r["la"], r["lo"]) and r["key"] in centre:
            d = haversine_km_py(r["la"], r["lo"], *centre[r["key"]])
            if d > 50:
                want_o[(r["id"], r["city"], round(d, 6))] += 1
    got_o = Counter((r[0], r[1], round(r[4], 6))
                    for r in cr.coordinate_outliers(spark, root).collect())
    assert got_o == want_o


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_invalid_coordinates(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    want = Counter()
    for r in _latest(_table(root, "place_snapshots")):
        la, lo = r["latitude"], r["longitude"]
        if la is None or lo is None or la.strip() == "" or lo.strip() == "":
            reason = "missing"
        else:
            a, b = _f32(la), _f32(lo)
            if a is None or b is None or any(math.isnan(x) or math.isinf(x) for x in (a, b)):
                reason = "unparseable"
            elif not (-90 <= a <= 90 and -180 <= b <= 180):
                reason = "out_of_range"
            elif a == 0 and b == 0:
                reason = "zero"
            else:
                continue
        want[(r["id"], la, lo, reason)] += 1
    got = Counter(map(tuple, latest_reports.quarantine_invalid_coordinates(spark, root).collect()))
    assert got == want


def _date_rule(t):
    if t is None:
        return None
    m = re.match(r"^\s*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?(?:[T ].*)?$", t, re.S)
    if not m:
        return None
    y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_with_dates_and_short_spec(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _latest(_table(root, "place_snapshots"))
    got = Counter((r["id_place"], r["dt_updated"]) for r in
                  layers.conform_with_dates(spark, root).collect())
    assert got == Counter((r["id"], _date_rule(r["updated_at"])) for r in rows)
    short = layers.conform_short_spec(spark, root)
    assert short.columns[:12] == ["address_1", "address_2", "address_3", "city", "state_province",
                                  "postal_code", "country", "phone", "website_url", "state",
                                  "street", "updated_at"]
    got_s = Counter((r["id"], r["nm_name"], r["latitude"], r["tp_place"]) for r in short.collect())
    assert got_s == Counter((r["id"], r["name"], _f32(r["latitude"]), r["place_type"])
                            for r in rows)


def test_daily_run_end_to_end(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    landed = _python_landing(_table(root, "api_pages"))
    newest = max(r[2] for r in landed)
    keys = [(r[3 + RECORD_FIELDS.index("country")], r[3 + RECORD_FIELDS.index("state")],
             r[3 + RECORD_FIELDS.index("city")], r[3 + RECORD_FIELDS.index("place_type")])
            for r in landed if r[2] == newest]
    got = Counter(map(tuple, chain.daily_run_end_to_end(spark, root).collect()))
    assert got == _summary(keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_conformed_column_profile(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    conf = layers.conform_latest_snapshot(spark, root)
    types = dict(conf.dtypes)
    rows = conf.collect()
    want = {}
    for c in conf.columns:
        vals = [r[c] for r in rows if r[c] is not None]
        if types[c] == "string":
            lens = [len(v) for v in vals]
            want[c] = (len(vals), len(set(vals)), min(lens, default=None),
                       max(lens, default=None), None, None)
        else:
            finite = [v for v in vals if not math.isnan(v)]
            distinct = len({("nan" if math.isnan(v) else v) for v in vals})
            want[c] = (len(vals), distinct, None, None, min(finite, default=None),
                       max(finite, default=None))
    got = {r[0]: tuple(r[1:]) for r in cr.conformed_column_profile(spark, root).collect()}
    assert got == want
