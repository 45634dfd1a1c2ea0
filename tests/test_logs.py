"""Request-log, ticket and text-quality jobs against plain Python versions of their rules."""

import datetime as dt
import os
import re

import pandas as pd
import pytest

from staffline.operators import ratelimit, tickets
from staffline.plans import access_jobs, quality, traffic
from staffline.sources.tables import scan_table
from staffline.specs import EMPLOYEE_WIDTHS

import models


def _pd(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def test_rate_decisions_equal_sequential_model(spark, any_dir):
    log = models.dedupe_seq(_pd(any_dir, "request_log"))
    want = {}
    for client, g in log.groupby("client"):
        g = g.sort_values(["ts", "seq"], kind="mergesort")
        start, hits = None, 0
        for ts, seq in zip(g["ts"], g["seq"]):
            if start is None or ts >= start + pd.Timedelta(seconds=60):
                start, hits = ts, 0
            hits += 1
            want[int(seq)] = (client, start.tz_convert(None).to_pydatetime() if start.tzinfo else start, hits,
                              "over" if hits > 120 else "within")
    got = {r.seq: (r.client, r.window_start, r.hit, r.decision)
           for r in traffic.rate_limit_decisions(spark, any_dir).collect()}
    assert got == want


def test_burst_of_121_in_one_second(spark):
    base = dt.datetime(2025, 5, 1, 12, 0, 0)
    rows = [(i, base + dt.timedelta(microseconds=i * 1000), "10.0.0.1") for i in range(121)]
    rows += [(500, base + dt.timedelta(seconds=60), "10.0.0.1")]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, client string")
    got = sorted((r.seq, r.hit, r.decision) for r in ratelimit.decisions(df).collect())
    assert [d for _, _, d in got[:121]].count("within") == 120 and got[120][2] == "over"
    assert got[121] == (500, 1, "within")


def test_fixed_windows_equal_pandas(spark, small_dir):
    log = models.dedupe_seq(_pd(small_dir, "request_log"))
    log["w"] = log["ts"].dt.floor("60s")
    want = log.groupby(["client", "w"]).size()
    got = {(r.client, r.window_start): r.requests for r in traffic.rate_limit_windows_batch(spark, small_dir).collect()}
    assert len(got) == len(want)
    for (client, w), n in want.items():
        assert got[(client, w.tz_convert(None).to_pydatetime())] == n


def _route_match(method, resource, policy):
    path = re.sub(r"[?#].*\Z", "", resource, flags=re.S)
    path = re.sub(r"/\Z", "", path)
    segs = path.lower().split("/")
    best = None
    for r in policy.to_dict("records"):
        rs = r["route"].lower().split("/")
        if r["method"] != method or len(rs) != len(segs):
            continue
        if all((b == ":id" and a != "") or a == b for a, b in zip(segs, rs)):
            key = (rs.count(":id"), r["route"])
            if best is None or key < best[0]:
                best = (key, r)
    return path, (best[1] if best else None)


def _decide(r, route):
    state, role = r["token_state"], models.none(r["role"])
    roles = route["roles"]
    roles = None if roles is None else list(roles)
    if route["access"] == "public":
        return "allowed"
    if state == "missing":
        return "no_token"
    if state != "valid":
        return "invalid_token"
    if route["access"] == "audit":
        if roles is not None and role not in roles:
            return "wrong_role"
        if roles is None and role == "guest":
            return "wrong_role"
        return "allowed"
    if role == "guest":
        return "guest_blocked"
    if roles is not None and role not in roles:
        return "wrong_role"
    return "allowed"


def test_classify_requests_equals_model(spark, any_dir):
    policy = _pd(any_dir, "route_policy")
    want = {}
    for r in models.dedupe_seq(_pd(any_dir, "request_log")).to_dict("records"):
        _, route = _route_match(r["method"], r["resource"], policy)
        if route is not None:
            want[int(r["seq"])] = (route["route"], _decide(r, route))
    got = {r.seq: (r.route, r.decision) for r in access_jobs.classify_requests(spark, any_dir).collect()}
    assert got == want


def test_page_views_equal_model(spark, any_dir):
    pages = dict(zip(_pd(any_dir, "page_policy")["page"], _pd(any_dir, "page_policy")["visibility"]))
    want = {}
    for r in models.dedupe_seq(_pd(any_dir, "request_log")).to_dict("records"):
        if r["method"] != "GET":
            continue
        last = re.sub(r"[?#].*\Z", "", r["resource"], flags=re.S).split("/")[-1]
        if not (last.endswith(".html") or last == ""):
            continue
        page = last or "index.html"
        role, vis = models.none(r["role"]), pages.get(page)
        staff = role in ("hr", "manager")
        if r["token_state"] != "valid" or role is None:
            d = "login"
        elif role == "guest" and page == "home.html":
            d = "redirect"
        elif page == "home.html" and staff:
            d = "allow"
        elif role == "guest" and page == "guest-home.html":
            d = "allow"
        elif role == "guest" and vis == "protected":
            d = "block"
        elif vis == "public":
            d = "allow"
        elif vis == "protected":
            d = "allow" if staff else "block"
        else:
            d = "deny" if role == "guest" else "allow"
        want[int(r["seq"])] = (page, d)
    got = {r.seq: (r.page, r.decision) for r in access_jobs.classify_page_views(spark, any_dir).collect()}
    assert got == want


def test_audit_types_follow_decisions(spark, small_dir):
    audit = access_jobs.audit_events_batch(spark, small_dir)
    dec = {r.seq: r for r in access_jobs._decisions(spark, small_dir).collect()}
    for a in audit.collect():
        d = dec[a.seq]
        expected = {"guest_blocked": "SECURITY", "allowed": "ACCESS", "wrong_role": "ACCESS",
                    "invalid_token": "ERROR"}.get(d.decision) if d.access == "token" else (
            "SECURITY" if d.access == "audit" and d.decision == "wrong_role" else None)
        assert a.type == expected
    n_expected = sum(1 for d in dec.values() if (d.access == "token" and d.decision != "no_token")
                     or (d.access == "audit" and d.decision == "wrong_role"))
    assert audit.count() == n_expected
    tail = access_jobs.tail(access_jobs.retained_last(audit)).collect()
    seqs = [r.seq for r in tail]
    assert [r.position for r in tail] == list(range(1, 101)) and seqs == sorted(seqs)
    assert seqs[-1] == max(dec_seq for dec_seq in (r.seq for r in audit.collect()))


def test_tickets_equal_model(spark, any_dir):
    t = models.dedupe_seq(_pd(any_dir, "support_tickets"))
    df = scan_table(spark, any_dir, "support_tickets")
    sup = {r.seq: r for r in tickets.support_tickets(df).collect()}
    con = {r.seq: r for r in tickets.contact_messages(df).collect()}
    for r in t.to_dict("records"):
        seq = int(r["seq"])
        if r["form"] == "support":
            vals = {k: models.trim(r[k]) for k in ("name", "email", "subject", "body")}
            ok = not models.missing(r["type"]) and all(not models.missing(v) for v in vals.values())
            got = sup[seq]
            assert got.accepted == ok
            if ok:
                assert got.subject_line == f"[{r['type']}] {vals['subject']}"
                assert vals["body"].replace("\n", "<br>") in got.html_body
                assert vals["name"] in got.html_body and vals["email"] in got.html_body
            else:
                assert got.subject_line is None and got.html_body is None
        elif r["form"] == "contact":
            ok = all(not models.missing(r[k]) for k in ("name", "email", "subject", "body"))
            assert con[seq].accepted == ok
            assert con[seq].subject_line == (r["subject"] if ok else None)


def test_width_violations_equal_model(spark, any_dir):
    want = set()
    for r in models.dedupe_seq(_pd(any_dir, "intake_records")).to_dict("records"):
        for f, w in EMPLOYEE_WIDTHS.items():
            v = models.none(r[f])
            if v is None:
                continue
            n = len(v.encode("utf-8")) if w.unit == "bytes" else len(v)
            if n > w.limit:
                want.add((int(r["seq"]), f, n, w.limit))
    got = {tuple(r) for r in quality.width_violations(spark, any_dir).collect()}
    assert got == want


def test_email_violations_equal_model(spark, any_dir):
    pat = re.compile(r"[^\s@]+@[^\s@]+\.[^\s@]+")

    def bad(v):
        v = models.none(v)
        return v is not None and v != "" and pat.fullmatch(v) is None

    want = set()
    for r in _pd(any_dir, "employee").to_dict("records"):
        if bad(r["email"]):
            want.add(("employee.email", r["employee_id"], r["email"]))
    for table in ("intake_records", "support_tickets"):
        for r in models.dedupe_seq(_pd(any_dir, table)).to_dict("records"):
            if bad(r["email"]):
                want.add((f"{table}.email", str(int(r["seq"])), r["email"]))
    got = {tuple(r) for r in quality.email_format_violations(spark, any_dir).collect()}
    assert got == want


def test_distributed_path_equals_sequential_path(spark, any_dir):
    log = scan_table(spark, any_dir, "request_log").select("seq", "ts", "client")
    quick = ratelimit.decisions(log)
    chained = ratelimit.decisions(log, long_run=0)
    cols = ["seq", "client", "window_start", "hit", "decision"]
    a, b = quick.select(*cols), chained.select(*cols)
    assert a.count() == b.count()
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


@pytest.mark.parametrize("seconds", [60, 150])
def test_dense_client_without_pauses(spark, seconds):
    # Made-up traffic: one client every 0.37 s for 40 minutes, another at random gaps.
    import random
    rnd = random.Random(5)
    base = dt.datetime(2025, 6, 1, 8, 0, 0)
    rows, t = [], 0.0
    for i in range(6500):
        rows.append((i, base + dt.timedelta(seconds=i * 0.37), "10.1.1.1"))
        t += rnd.expovariate(1 / 20)
        rows.append((100_000 + i, base + dt.timedelta(seconds=t), "10.2.2.2"))
    df = spark.createDataFrame(rows, "seq long, ts timestamp, client string")
    want = {}
    for client in ("10.1.1.1", "10.2.2.2"):
        mine = sorted((ts, seq) for seq, ts, c in rows if c == client)
        start, hits = None, 0
        for ts, seq in mine:
            if start is None or ts >= start + dt.timedelta(seconds=seconds):
                start, hits = ts, 0
            hits += 1
            want[seq] = (start, hits, "over" if hits > 120 else "within")
    for long_run in (0, 10 ** 9):
        got = {r.seq: (r.window_start, r.hit, r.decision)
               for r in ratelimit.decisions(df, seconds, long_run=long_run).collect()}
        assert got == want
    assert sum(1 for v in want.values() if v[2] == "over") > 0
