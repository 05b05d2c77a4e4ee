"""More jobs checked against plain-Python statements of their rules."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest

from tests.test_jobs_bruteforce import _latest, _norm, _table
from tierline.places import PLACE_TYPES, RECORD_FIELDS
from tierline.plans import chain, landing, latest_reports

FOLDERS = ["sf0.01", "odd"]
FLOAT = re.compile(r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$")


def _decode(p):
    if p["status"] != 200 or p["body"] is None:
        return None
    try:
        doc = json.loads(p["body"], parse_constant=lambda c: (_ for _ in ()).throw(ValueError()))
    except ValueError:
        return None
    if isinstance(doc, dict):
        return [doc]
    if isinstance(doc, list) and all(isinstance(e, dict) for e in doc):
        return doc
    return None


def _classify(pages):
    docs = {p["response_id"]: _decode(p) for p in pages}
    best, urls = {}, defaultdict(set)
    for p in pages:
        urls[p["dt_extract"]].add(p["url"])
        if docs[p["response_id"]] is not None:
            k = (p["dt_extract"], p["url"])
            if k not in best or (p["fetched_at"], p["response_id"]) > best[k]:
                best[k] = (p["fetched_at"], p["response_id"])
    accepted = {v[1] for v in best.values()}
    landed = {d for d, us in urls.items() if all((d, u) in best for u in us)}
    return docs, accepted, landed, urls, best


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_fetch_report(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = _table(root, "api_pages")
    docs, accepted, landed, urls, best = _classify(pages)
    want_q = {}
    for p in pages:
        rid = p["response_id"]
        if p["status"] != 200:
            r = "http_status"
        elif docs[rid] is None:
            r = "bad_body"
        elif rid not in accepted:
            r = "superseded"
        elif p["dt_extract"] not in landed:
            r = "run_failed"
        else:
            continue
        want_q[rid] = (p["dt_extract"], p["url"], p["status"], r)
    got_q = {r[0]: tuple(r[1:]) for r in landing.quarantine_api_responses(spark, root).collect()}
    assert got_q == want_q
    report = {r["dt_extract"]: r for r in landing.api_fetch_report(spark, root).collect()}
    for d, us in urls.items():
        ps = [p for p in pages if p["dt_extract"] == d]
        r = report[d]
        assert r["urls"] == len(us) and r["responses"] == len(ps)
        assert r["failed_responses"] == sum(docs[p["response_id"]] is None for p in ps)
        assert r["missing_pages"] == sum((d, u) not in best for u in us)
        assert r["records"] == sum(len(docs[p["response_id"]]) for p in ps
                                   if p["response_id"] in accepted)
        assert r["landed"] == (d in landed)
        assert r["first_fetch"] == min(p["fetched_at"] for p in ps)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


@pytest.mark.parametrize("folder", FOLDERS)
def test_infer_schema_and_drift(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages = _table(root, "api_pages")
    docs = {p["response_id"]: _decode(p) for p in pages}
    present, nulls, kinds, drift = Counter(), Counter(), defaultdict(set), defaultdict(Counter)
    dkinds = defaultdict(set)
    for p in pages:
        for rec in docs[p["response_id"]] or []:
            for f, v in rec.items():
                present[f] += 1
                nulls[f] += v is None
                kinds[f].add(_kind(v))
                drift[p["dt_extract"]][f] += 1
                dkinds[(p["dt_extract"], f)].add("number" if _kind(v) == "integer" else _kind(v))
    want = {}
    for f in present:
        k = kinds[f] - {"null"}
        t = ("string" if not k else "bigint" if k == {"integer"} else
             "double" if k <= {"integer", "number"} else "boolean" if k == {"boolean"} else "string")
        want[f] = (t, present[f], nulls[f])
    got = {r[0]: tuple(r[1:]) for r in landing.infer_api_record_schema(spark, root).collect()}
    assert got == want
    got_d = {(r[0], r[1]): (r[2], tuple(r[3])) for r in
             landing.api_schema_drift_by_day(spark, root).collect()}
    want_d = {(d, f): (n, tuple(sorted(dkinds[(d, f)]))) for d, c in drift.items()
              for f, n in c.items()}
    assert got_d == want_d


def _valid_date(s):
    try:
        return dt.date.fromisoformat(s) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s) else None
    except ValueError:
        return None


def _last_known(rows):
    best = {}
    for r in rows:
        d = _valid_date(r["dt_extract"])
        if d is None:
            continue
        rank = (d, r["landed_at"], *[(v is not None, v or "") for v in
                                     (r[f] for f in RECORD_FIELDS[1:])])
        if r["id"] not in best or rank > best[r["id"]][0]:
            best[r["id"]] = (rank, r, d)
    return {i: (tuple(r[f] for f in RECORD_FIELDS[1:]), d) for i, (_, r, d) in best.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_api_run_into_current(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cur = _last_known(_table(root, "place_snapshots"))
    pages = _table(root, "api_pages")
    docs, accepted, landed, _, _ = _classify(pages)
    by_id = {p["response_id"]: p for p in pages}
    with_text = {}
    for p in pages:
        if p["response_id"] in accepted and p["dt_extract"] in landed:
            body = json.loads(p["body"], parse_float=str, parse_int=str)
            with_text[p["response_id"]] = [body] if isinstance(body, dict) else body
    updates = {}
    for rid, recs in with_text.items():
        p = by_id[rid]
        for i, rec in enumerate(recs):
            def text(v):
                return None if v is None else ("true" if v is True else "false" if v is False
                                               else str(v))
            rank = (p["dt_extract"], p["fetched_at"], rid, i)
            key = text(rec.get("id"))
            if key not in updates or rank > updates[key][0]:
                updates[key] = (rank, tuple(text(rec.get(f)) for f in RECORD_FIELDS[1:]))
    for i, (rank, vals) in updates.items():
        d = dt.date.fromisoformat(rank[0])
        if i not in cur or d > cur[i][1]:
            cur[i] = (vals, d)
    latest = max(d for _, d in cur.values())
    want = {i: (*v, d, d == latest) for i, (v, d) in cur.items()}
    got = {r[0]: tuple(r[1:]) for r in chain.merge_api_run_into_current(spark, root).collect()}
    assert got == want


def _blank(v):
    return v is None or v.strip() == ""


def _num(v):
    if v is None or not FLOAT.match(v):
        return None
    return float(v.strip())


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_quality_rules(spark, data_dir, folder):
    import numpy as np
    root = f"{data_dir}/{folder}"
    rows = _latest(_table(root, "place_snapshots"))

    def bad_coord(r):
        if _blank(r["latitude"]) or _blank(r["longitude"]):
            return True
        la, lo = _num(r["latitude"]), _num(r["longitude"])
        if la is None or lo is None:
            return True
        la, lo = float(np.float32(la)), float(np.float32(lo))
        if math.isnan(la) or math.isnan(lo) or math.isinf(la) or math.isinf(lo):
            return True
        return not (-90 <= la <= 90 and -180 <= lo <= 180) or (la == 0 and lo == 0)

    want = {
        "missing_name": sum(_blank(r["name"]) for r in rows),
        "missing_type": sum(_blank(r["place_type"]) for r in rows),
        "missing_city": sum(_blank(r["city"]) for r in rows),
        "missing_state": sum(_blank(r["state_province"]) for r in rows),
        "missing_country": sum(_blank(r["country"]) for r in rows),
        "unknown_type": sum(not _blank(r["place_type"])
                            and r["place_type"].strip().lower() not in PLACE_TYPES for r in rows),
        "bad_coordinates": sum(bad_coord(r) for r in rows),
    }
    got = {r[0]: (r[1], r[2]) for r in latest_reports.record_quality_rules(spark, root).collect()}
    assert got == {k: (v, len(rows)) for k, v in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_text_key_reports(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = _latest(_table(root, "place_snapshots"))
    mism = Counter((r["id"], r["state"], r["state_province"]) for r in rows
                   if _norm(r["state"]) != _norm(r["state_province"]))
    got = Counter(map(tuple, latest_reports.state_field_mismatch(spark, root).collect()))
    assert got == mism
    keys = Counter((r["country"], r["state"], r["city"], r["place_type"]) for r in rows)
    got_k = {tuple(r[:4]): tuple(r[4:]) for r in
             latest_reports.normalize_place_keys(spark, root).collect()}
    assert got_k == {k: (*map(_norm, k), n) for k, n in keys.items()}
