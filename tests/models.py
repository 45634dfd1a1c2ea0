"""Plain-Python, one-record-at-a-time models of the order-dependent jobs.

They follow the rules literally, record by record in arrival order, and
serve as the brute-force check of the distributed implementations.
"""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

_WS = "\t\n\x0b\x0c\r \xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
_EDGE = re.compile(f"^[{_WS}]+|[{_WS}]+\\Z")
_YMD = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def none(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    return v


def trim(v):
    v = none(v)
    return None if v is None else _EDGE.sub("", v)


def missing(v) -> bool:
    v = none(v)
    return v is None or v == ""


def ymd(v, do_trim=True):
    v = none(v)
    if v is None:
        return None
    t = trim(v) if do_trim else v
    m = _YMD.fullmatch(t)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def digits(v) -> bool:
    return v is not None and re.fullmatch(r"[0-9]+", v) is not None


def canon(v):
    t = trim(v)
    if not digits(t):
        return None
    return t.lstrip("0") or "0"


def age(birth: dt.date | None, as_of: dt.date):
    if birth is None:
        return None
    leap = as_of.year % 4 == 0 and (as_of.year % 100 != 0 or as_of.year % 400 == 0)
    bmd = (birth.month, birth.day)
    if bmd == (2, 29) and not leap:
        bmd = (3, 1)
    return as_of.year - birth.year - (1 if (as_of.month, as_of.day) < bmd else 0)


def dedupe_seq(df: pd.DataFrame) -> pd.DataFrame:
    return df.drop_duplicates(subset=["seq"]).sort_values("seq")


STRICT_REQUIRED = ["employee_id", "name", "hire_date", "exam_date", "phone", "email", "birth_date",
                   "marital_code", "risk_code", "nationality_code", "sex", "contract"]
ALL_FIELDS = STRICT_REQUIRED + ["pension_code", "work_center_code", "job_code", "insurer_code", "area_code"]


def _clen(v, do_trim=True):
    v = trim(v) if do_trim else none(v)
    return None if v is None else len(v)


def _blen(v, do_trim=True):
    v = trim(v) if do_trim else none(v)
    return None if v is None else len(v.encode("utf-8"))


def _gt(n, limit):
    return n is not None and n > limit


def strict_outcomes(records: pd.DataFrame, employee: pd.DataFrame, catalogs: pd.DataFrame,
                    as_of: dt.date) -> dict[int, str]:
    def codes(cat, trimmed):
        vals = catalogs.loc[catalogs["catalog"] == cat, "code"]
        return {trim(v) if trimmed else v for v in vals}

    cats = {"job": codes("job", True), "risk": codes("risk", True), "pension": codes("pension", False),
            "marital": codes("marital", False), "work_center": codes("work_center", False),
            "insurer": codes("insurer", True), "area": codes("area", True)}
    taken = {c for c in (canon(v) for v in employee["employee_id"]) if c is not None}
    out = {}
    for r in dedupe_seq(records).to_dict("records"):
        g = {k: none(r.get(k)) for k in ALL_FIELDS}
        birth = ymd(g["birth_date"])
        reason = None
        if any(missing(g[f]) for f in STRICT_REQUIRED):
            reason = "missing_field"
        elif ymd(g["hire_date"]) is None:
            reason = "bad_hire_date"
        elif ymd(g["exam_date"]) is None:
            reason = "bad_exam_date"
        elif birth is None:
            reason = "bad_birth_date"
        elif birth > as_of:
            reason = "future_birth_date"
        elif not digits(trim(g["employee_id"])):
            reason = "bad_id"
        elif missing(g["insurer_code"]):
            reason = "missing_insurer"
        elif missing(g["pension_code"]):
            reason = "missing_pension"
        elif missing(g["job_code"]):
            reason = "missing_job"
        elif missing(g["area_code"]):
            reason = "missing_area"
        elif canon(g["employee_id"]) in taken:
            reason = "duplicate_id"
        elif trim(g["job_code"]) not in cats["job"]:
            reason = "unknown_job"
        elif trim(g["risk_code"]) not in cats["risk"]:
            reason = "unknown_risk"
        elif trim(g["pension_code"]) not in cats["pension"]:
            reason = "unknown_pension"
        elif trim(g["marital_code"]) not in cats["marital"]:
            reason = "unknown_marital"
        elif g["work_center_code"] is None or g["work_center_code"] not in cats["work_center"]:
            reason = "unknown_work_center"
        elif trim(g["insurer_code"]) not in cats["insurer"]:
            reason = "unknown_insurer"
        elif trim(g["area_code"]) not in cats["area"]:
            reason = "unknown_area"
        elif (_gt(_clen(g["name"]), 25) or _gt(_clen(g["phone"]), 10) or _gt(_clen(g["sex"]), 8)
              or _gt(_clen(g["contract"]), 10) or _gt(_clen(g["email"]), 25)
              or _gt(_blen(g["nationality_code"]), 30) or _gt(age(birth, as_of), 99)):
            reason = "too_long"
        if reason is None:
            taken.add(canon(g["employee_id"]))
            reason = "accepted"
        out[int(r["seq"])] = reason
    return out


def basic_outcomes(records: pd.DataFrame, employee: pd.DataFrame) -> dict[int, str]:
    taken = {c for c in (canon(v) for v in employee["employee_id"]) if c is not None}
    out = {}
    for r in dedupe_seq(records).to_dict("records"):
        g = {k: none(r.get(k)) for k in ALL_FIELDS}
        if any(missing(g[f]) for f in ALL_FIELDS):
            reason = "missing_field"
        elif not digits(trim(g["employee_id"])):
            reason = "bad_id"
        elif canon(g["employee_id"]) in taken:
            reason = "duplicate_id"
        elif ymd(g["hire_date"]) is None:
            reason = "bad_hire_date"
        elif ymd(g["exam_date"]) is None:
            reason = "bad_exam_date"
        elif ymd(g["birth_date"]) is None:
            reason = "bad_birth_date"
        elif (_gt(_clen(g["name"], False), 25) or _gt(_clen(g["phone"], False), 10)
              or _gt(_clen(g["sex"], False), 8) or _gt(_clen(g["contract"], False), 10)
              or _gt(_clen(g["email"], False), 25) or _gt(_clen(g["job_code"]), 6)
              or _gt(_blen(g["insurer_code"]), 30) or _gt(_blen(g["nationality_code"]), 30)
              or any(_gt(_clen(g[f]), 30) for f in ("marital_code", "risk_code", "pension_code",
                                                      "work_center_code", "area_code"))):
            reason = "too_long"
        else:
            taken.add(canon(g["employee_id"]))
            reason = "accepted"
        out[int(r["seq"])] = reason
    return out


def apply_changes(requests: pd.DataFrame, employee: pd.DataFrame):
    """Returns (outcome per seq, final rows keyed by id as dicts)."""
    rows = {r["employee_id"]: dict(r) for r in employee.to_dict("records")}
    blank = {c: None for c in employee.columns}
    out = {}
    for r in dedupe_seq(requests).to_dict("records"):
        action, key, name, hire = r["action"], none(r["employee_id"]), none(r["name"]), none(r["hire_date"])
        if action == "create":
            if missing(key) or missing(name) or missing(hire):
                res = "missing_field"
            elif ymd(hire, do_trim=False) is None:
                res = "bad_hire_date"
            elif key in rows:
                res = "duplicate_id"
            elif len(key) > 10 or len(name) > 25:
                res = "too_long"
            else:
                res = "created"
                rows[key] = dict(blank, employee_id=key, name=name, hire_date=ymd(hire, do_trim=False))
        elif action == "update":
            if key is None or key not in rows:
                res = "not_found"
            elif name is not None and len(name) > 25:
                res = "too_long"
            else:
                res = "updated"
                rows[key]["name"] = name
        elif action == "delete":
            if not digits(trim(key)):
                res = "bad_id"
            elif key not in rows:
                res = "not_found"
            else:
                res = "deleted"
                del rows[key]
        else:
            res = "unknown_action"
        out[int(r["seq"])] = res
    return out, rows


def strict_violations(records: pd.DataFrame, employee: pd.DataFrame, catalogs: pd.DataFrame, as_of: dt.date) -> set[tuple[int, str]]:
    """Every strict rule each record breaks; an id is taken as in :func:`strict_outcomes`."""
    outcomes = strict_outcomes(records, employee, catalogs, as_of)
    taken = {canon(v) for v in employee["employee_id"]} - {None}
    rules = [("job", True, True), ("risk", True, True), ("pension", True, False), ("marital", True, False),
             ("work_center", False, False), ("insurer", True, True), ("area", True, True)]
    codes = {cat: {trim(v) if trimmed else none(v) for v in catalogs.loc[catalogs["catalog"] == cat, "code"]} for cat, _, trimmed in rules}
    out = set()
    for r in dedupe_seq(records).to_dict("records"):
        g = {k: none(r.get(k)) for k in ALL_FIELDS}
        birth = ymd(g["birth_date"])
        broken = {f"bad_{f}" for f in ("hire_date", "exam_date", "birth_date") if not missing(g[f]) and ymd(g[f]) is None}
        broken |= {f"missing_{f}" for f in ("insurer", "pension", "job", "area") if missing(g[f"{f}_code"])}
        if any(missing(g[f]) for f in STRICT_REQUIRED):
            broken.add("missing_field")
        if birth and birth > as_of:
            broken.add("future_birth_date")
        if not missing(g["employee_id"]) and not digits(trim(g["employee_id"])):
            broken.add("bad_id")
        if canon(g["employee_id"]) in taken:
            broken.add("duplicate_id")
        for cat, trimmed, _ in rules:
            value = g[f"{cat}_code"]
            if (cat == "work_center" or not missing(value)) and (value is None or (trim(value) if trimmed else value) not in codes[cat]):
                broken.add(f"unknown_{cat}")
        widths = {"name": 25, "phone": 10, "sex": 8, "contract": 10, "email": 25}
        if any(_gt(_clen(g[f]), w) for f, w in widths.items()) or _gt(_blen(g["nationality_code"]), 30) or _gt(age(birth, as_of), 99):
            broken.add("too_long")
        if outcomes[int(r["seq"])] == "accepted":
            taken.add(canon(g["employee_id"]))
        out |= {(int(r["seq"]), rule) for rule in broken}
    return out


def minimal_outcomes(records: pd.DataFrame, employee: pd.DataFrame) -> dict[int, str]:
    taken = set(employee["employee_id"])
    out = {}
    for r in dedupe_seq(records).to_dict("records"):
        key, name, hire = none(r["employee_id"]), none(r["name"]), none(r["hire_date"])
        if missing(key) or missing(name) or missing(hire):
            reason = "missing_field"
        elif ymd(hire, do_trim=False) is None:
            reason = "bad_hire_date"
        elif len(key) > 10 or len(name) > 25:
            reason = "too_long"
        elif key in taken:
            reason = "duplicate_id"
        else:
            taken.add(key)
            reason = "accepted"
        out[int(r["seq"])] = reason
    return out


def limiter(log: pd.DataFrame, seconds: int = 60, limit: int = 120) -> list[tuple]:
    """(seq, client, ts, window start, decision) of each request, one by one in order of time."""
    opened, hits, out = {}, {}, []
    for seq, client, ts in log.drop_duplicates("seq").sort_values(["ts", "seq"])[["seq", "client", "ts"]].itertuples(index=False):
        if client not in opened or ts >= opened[client] + pd.Timedelta(seconds=seconds):
            opened[client], hits[client] = ts, 0
        hits[client] += 1
        out.append((seq, client, ts, opened[client], "over" if hits[client] > limit else "within"))
    return out
