"""Reports and feeds against plain-Python versions of their rules."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from staffline.plans import access_jobs, change_jobs, directory, dump_jobs, intake_jobs, traffic
from staffline.sources.versions import TableFolder

import models

AS_OF = dt.date(2026, 1, 1)


def _pd(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def test_violations_and_daily_rejections(spark, any_dir):
    records, employee, catalogs = (_pd(any_dir, t) for t in ("intake_records", "employee", "catalog_codes"))
    got = [tuple(r) for r in intake_jobs.intake_violations(spark, any_dir).select("seq", "rule").collect()]
    assert len(got) == len(set(got)) and set(got) == models.strict_violations(records, employee, catalogs, AS_OF)

    outcomes = models.strict_outcomes(records, employee, catalogs, AS_OF)
    days = {int(r.seq): r.submitted_at for r in records.itertuples()}
    want = Counter((None if pd.isna(days[s]) else days[s].date(), o) for s, o in outcomes.items())
    daily = intake_jobs.intake_rejection_daily(spark, any_dir).collect()
    assert {(r.day, r.outcome): r.records for r in daily} == want and len(daily) == len(want)


def test_minimal_intake(spark, any_dir):
    got = {r.seq: r.outcome for r in intake_jobs.intake_minimal_load(spark, any_dir).collect()}
    assert got == models.minimal_outcomes(_pd(any_dir, "intake_records"), _pd(any_dir, "employee"))


def test_notifications_and_audit_trail(spark, any_dir):
    requests = _pd(any_dir, "change_requests")
    outcomes, _ = models.apply_changes(requests, _pd(any_dir, "employee"))
    kinds = {"created": "added", "updated": "updated", "deleted": "deleted"}
    done = {int(r["seq"]): r for r in models.dedupe_seq(requests).to_dict("records") if outcomes[int(r["seq"])] in kinds}

    feed = change_jobs.change_notifications(spark, any_dir).collect()
    assert sorted(r.seq for r in feed) == sorted(done)
    by_owner = defaultdict(list)
    for r in feed:
        request = done[r.seq]
        assert (r.owner, r.kind) == (models.none(request["session_id"]), kinds[outcomes[r.seq]])
        assert (models.none(request["employee_id" if r.kind == "deleted" else "name"]) or "") in r.message
        by_owner[r.owner].append((r.ts, r.seq, r.kind))
    want = {(owner, rank, seq, kind) for owner, rows in by_owner.items()
            for rank, (_, seq, kind) in enumerate(sorted(rows, reverse=True)[:20], 1)}
    recent = [(r.owner, r["rank"], r.seq, r.kind) for r in change_jobs.recent_notifications(spark, any_dir).collect()]
    assert len(recent) == len(want) and set(recent) == want

    logins = {r["session_id"]: r for r in _pd(any_dir, "logins").to_dict("records")}
    users = set(_pd(any_dir, "app_users")["email"])
    trail = change_jobs.change_audit_trail(spark, any_dir).collect()
    assert sorted(r.seq for r in trail) == sorted(done)
    for r in trail:
        login = logins.get(models.none(done[r.seq]["session_id"]), {})
        email = models.none(login.get("email"))
        actor = None if email is None else models.trim(email).lower()
        assert (r.actor, r.actor_role, r.known) == (actor, models.none(login.get("role")), actor in users)


def test_daily_traffic_reports(spark, any_dir):
    log = _pd(any_dir, "request_log")
    requests, over, windows = Counter(), Counter(), defaultdict(set)
    for _, client, ts, opened, decision in models.limiter(log):
        day = (ts.date(), client)
        requests[day] += 1
        if decision == "over":
            over[day] += 1
            windows[day].add(opened)
    limited = traffic.rate_limited_clients_daily(spark, any_dir).collect()
    assert {(r.day, r.client): (r.requests, r.over, r.windows) for r in limited} == {k: (requests[k], n, len(windows[k])) for k, n in over.items()}

    totals, distinct = Counter(), Counter()
    for (day, _), n in requests.items():
        totals[day] += n
        distinct[day] += 1
    estimates = {r.day: r.clients_estimate for r in traffic.approx_distinct_clients_daily(spark, any_dir).collect()}
    assert estimates.keys() == distinct.keys()
    assert all(abs(estimates[d] - n) <= 0.05 * n for d, n in distinct.items())
    heavy = {(r.day, r.client): r.requests_estimate for r in traffic.approx_heavy_clients_daily(spark, any_dir).collect()}
    assert {k for k, n in requests.items() if n >= 0.01 * totals[k[0]]} <= heavy.keys()
    assert all(requests[k] >= 0.005 * totals[k[0]] and abs(n - requests[k]) <= 0.001 * totals[k[0]] for k, n in heavy.items())


def test_blocked_requests_by_day_and_account(spark, any_dir):
    events = {(r.seq, r.ts.date(), None if r.email is None else models.trim(r.email).lower())
              for r in access_jobs.audit_events_batch(spark, any_dir).filter("type = 'SECURITY'").collect()}
    got = access_jobs.blocked_guest_daily(spark, any_dir).collect()
    assert {(r.day, r.account): r.events for r in got} == Counter(e[1:] for e in events)
    assert sum(r.events for r in got) == len(events) > 0


def test_directory_export(spark, any_dir):
    def shown(column, value):
        if value is None or column == "age" and value == 0:
            return "sincorreo@empresa.com" if column == "email" else ""
        return str(value)

    rows = directory.employee_directory(spark, any_dir).filter("employee_id is not null").collect()
    want = Counter(json.dumps({c: shown(c, v) for c, v in r.asDict().items()}, sort_keys=True) for r in rows)
    exported = directory.employee_directory_json(spark, any_dir).collect()
    assert Counter(json.dumps(r.asDict(), sort_keys=True) for r in exported) == want


def _dump(spark, folder, statements):
    spark.createDataFrame([("a.sql", i, s) for i, s in enumerate(statements, 1)], "file string, line_no long, value string") \
        .write.mode("overwrite").parquet(f"{folder}/dump_lines.parquet")


def test_catalogs_are_replaced_whole_or_not_at_all(spark, tmp_path):
    """The dump statements are made up."""
    out = f"{tmp_path}/out"
    marital = "INSERT INTO ESTADOCIVIL (CODIGOEC, NOMBREEC) VALUES ('{}', '{}');"
    _dump(spark, f"{tmp_path}/old", [marital.format("S", "Soltero"), marital.format("C", "Casado")])
    _dump(spark, f"{tmp_path}/new", [marital.format("V", "Viudo"), marital.format("V", "Viuda")])
    _dump(spark, f"{tmp_path}/broken", [marital.format("U", "Union libre"), "INSERT INTO DEPTO (CODIGODPTO, AREAS_CODIGOAREAS) VALUES ('D1', 'A1');",
                                        "INSERT INTO ESTADOCIVIL (NOMBREEC) VALUES ('Sin codigo');"])
    dump_jobs.catalog_reload(spark, f"{tmp_path}/old", out).collect()
    loaded = dump_jobs.catalog_reload(spark, f"{tmp_path}/new", out).collect()
    assert sorted((r.catalog, r.code, r.label) for r in loaded) == [("marital", "V", "Viuda"), ("marital", "V", "Viudo")]
    tables = TableFolder(spark, out)
    before = tables.versions()
    with pytest.raises(dump_jobs.MissingColumnsError) as error:
        dump_jobs.catalog_reload(spark, f"{tmp_path}/broken", out)
    assert all(c in str(error.value) for c in ("DEPTO.NOMBRE", "DEPTO.Adm-Ing", "ESTADOCIVIL.CODIGOEC"))
    assert tables.versions() == before
    assert sorted(r.label for r in tables.read("marital").collect()) == ["Viuda", "Viudo"]
    assert tables.read("department").count() == 0
