"""Accounts of API runs and merged places, against plain statements of their rules."""

from collections import Counter

import pytest

from tests.test_jobs_bruteforce import _python_landing, _table
from tests.test_jobs_rules import _decode
from tierline.places import CONTENT_FIELDS
from tierline.plans import inputs, landing, matching
from tierline.session import new_work_dir
from tierline.sources.api_pages import body_kinds
from tierline.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_audit_trail(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    pages, landed = _table(root, "api_pages"), _python_landing(_table(root, "api_pages"))
    used = {r[0] for r in landed}
    empty = {r["response_id"] for r in pages if r["body"] in ("[]", "[ ]")}
    written, dates = Counter(r[2] for r in landed), {r[2] for r in landed}
    old = Counter(r["dt_extract"] for r in _table(root, "place_snapshots"))
    unused = Counter(r.dt_extract for r in landing.quarantine_api_responses(spark, root).collect())
    got = {r.dt_extract: tuple(r)[1:] for r in landing.landing_audit_trail(spark, root).collect()}
    assert got == {d: (d in dates, old[d] if d in dates else 0, written[d], unused[d])
                   for d in {p["dt_extract"] for p in pages}}
    assert sum(unused.values()) >= len(pages) - len(used) - len(empty)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fetch_request_outcomes(spark, data_dir, folder):
    root, work = f"{data_dir}/{folder}", new_work_dir(spark, "requests")
    pages, requests = _table(root, "api_pages"), _table(root, "fetch_requests")
    valid = {p["response_id"] for p in pages if _decode(p) is not None}
    stored = {p["response_id"] for p in pages}
    want = {}
    for key in {(r["dt_extract"], r["url"]) for r in [*pages, *requests]}:
        own = [r for r in requests if (r["dt_extract"], r["url"]) == key]
        answers = [p for p in pages if (p["dt_extract"], p["url"]) == key]
        lost = [r for r in own if r["response_id"] is None]
        gone = [r for r in own if r["response_id"] is not None and r["response_id"] not in stored]
        outcome = ("served" if any(p["response_id"] in valid for p in answers) else "failed" if answers
                   else "not_stored" if gone else "unanswered")
        last = max(lost, key=lambda r: (r["sent_at"], r["request_id"]))["error"] if lost else None
        want[key] = (len(own), len(lost), len(gone), len(answers), outcome, last)
    got = landing.fetch_request_outcomes(spark, root, work)
    assert {(r.dt_extract, r.url): tuple(r)[2:] for r in got.collect()} == want and got.count() == len(want)
    retry = {(r.dt_extract, r.url) for r in read_table(spark, f"{work}/retry").collect()}
    assert retry == {k for k, v in want.items() if v[4] != "served"}


def test_outcomes_need_no_records(spark, monkeypatch):
    """Made-up responses: only the kind of each body leaves the Python workers."""
    monkeypatch.setattr(landing, "decode_responses", None)
    bodies = ['[{"id": 1}, {"id": 2}]', '{"id": 3}', "[]", "[1]", '[{"id"', None]
    rows = [(i, "2024-01-01", f"u{i}", 200, body) for i, body in enumerate(bodies)] + [(9, "2024-01-01", "u9", 500, "[]")]
    pages = spark.createDataFrame(rows, "response_id long, dt_extract string, url string, status int, body string")
    kinds = {r.response_id: (r.body_kind, r.n_records) for r in body_kinds(pages).collect()}
    assert kinds == {0: ("array", 2), 1: ("object", 1), 2: ("array", 0), **{i: ("invalid", 0) for i in (3, 4, 5)}}
    asked = spark.createDataFrame([], "request_id long, response_id long, dt_extract string, url string, "
                                      "sent_at timestamp_ntz, error string")
    got = {r.url: r.outcome for r in landing.fetch_outcomes(asked, pages).collect()}
    assert got == {f"u{i}": "served" if i < 3 else "failed" for i in (0, 1, 2, 3, 4, 5, 9)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_place_master_records(spark, data_dir, folder):
    root, work = f"{data_dir}/{folder}", new_work_dir(spark, "masters")
    cluster = {r.id: r.cluster_id for r in matching.duplicate_place_clusters(spark, root).collect()}
    groups = {}
    for r in inputs.latest_records(spark, root).collect():
        groups.setdefault(cluster.get(r.id, r.id), []).append(r)
    want = {}
    for master, records in groups.items():
        fields = [tuple(r[f] for f in CONTENT_FIELDS) for r in records]
        best = max(fields, key=lambda v: (sum(x is not None for x in v), [(x is not None, (x or "").encode()) for x in v]))
        want[master] = (*best, len({r.id for r in records}))
    got = matching.place_master_records(spark, root, work).collect()
    assert {r.id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    crosswalk = read_table(spark, f"{work}/crosswalk").collect()
    assert {r.id: r.master_id for r in crosswalk} == {r.id: m for m, g in groups.items() for r in g}
