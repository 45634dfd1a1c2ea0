"""Validation of submitted employee records, with serial duplicate semantics.

Records are judged as if submitted one by one in ``seq`` order. Each profile
is an ordered list of rules; a record's outcome is its first failing rule or
'accepted'. Rules before the duplicate check (``pre``) are judged on the
record alone; so are the rules after it (``post``). The duplicate check
needs the order: a numeric id is taken by a stored employee, or by the
earliest record that passes every other rule. Later records with that id
get 'duplicate_id' unless a ``pre`` rule rejects them first; earlier failing
records keep their own reason.

That order dependence is resolved without sorting any key's records
together: the earliest fully valid ``seq`` per canonical id is a map-side
``min`` aggregate (skew-free even when one id is a third of all records),
unioned with the stored ids, and joined back to the records.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import age_on, as_date, parse_ymd
from ..functions.text import canonical_digits, full_trim, is_ascii_digits, is_blank_or_null
from ..session import checkpoint_root
from ..specs import INTAKE_FIELDS
from .dedupe import once
from .joins import bounded_broadcast, join_per_key

CODE_FIELDS = ["marital_code", "risk_code", "nationality_code", "pension_code",
               "work_center_code", "job_code", "insurer_code", "area_code"]
# Fields the strict profile requires on its first rule (the rest are checked later).
STRICT_REQUIRED = [f for f in INTAKE_FIELDS
                   if f not in ("insurer_code", "pension_code", "job_code", "area_code", "work_center_code")]
DATE_FIELDS = [("hire_date", "bad_hire_date"), ("exam_date", "bad_exam_date"),
               ("birth_date", "bad_birth_date")]

# Catalog membership tests of the strict profile:
# (reason, field, catalog, trim the submitted value, trim the catalog codes).
CATALOG_RULES = [
    ("unknown_job", "job_code", "job", True, True),
    ("unknown_risk", "risk_code", "risk", True, True),
    ("unknown_pension", "pension_code", "pension", True, False),
    ("unknown_marital", "marital_code", "marital", True, False),
    ("unknown_work_center", "work_center_code", "work_center", False, False),
    ("unknown_insurer", "insurer_code", "insurer", True, True),
    ("unknown_area", "area_code", "area", True, True),
]


@dataclass(frozen=True)
class Profile:
    """Ordered rules around the duplicate check; ``exact_key`` compares ids as text."""

    name: str
    pre: list[tuple[str, Column]]
    post: list[tuple[str, Column]]
    exact_key: bool = False


def _t(f: str) -> Column:
    return F.col(f"t_{f}")


def _prepare(records: DataFrame, catalog_codes: DataFrame | None, as_of: dt.date,
             exact_key: bool = False) -> DataFrame:
    """Add trimmed values, parsed dates, the canonical id, age and catalog markers."""
    cols = [F.col(c) for c in records.columns]
    cols += [full_trim(f).alias(f"t_{f}") for f in INTAKE_FIELDS]
    cols += [parse_ymd(f).alias(f"d_{f}") for f, _ in DATE_FIELDS]
    cols.append(F.when(~is_blank_or_null("employee_id"), F.col("employee_id")).alias("canon") if exact_key
                else canonical_digits("employee_id").alias("canon"))
    out = records.select(*cols).withColumn("calc_age", age_on("d_birth_date", as_of))
    if catalog_codes is None:
        return out
    sets = _catalog_sets(catalog_codes)
    for reason, field, cat, trim_value, trim_code in CATALOG_RULES:
        value = _t(field) if trim_value else F.col(field)
        codes = sets.get((cat, trim_code)) if sets is not None else None
        if codes is not None:
            # Hash-set membership inside the generated code: no join, no exchange.
            hit = value.isin(list(codes)) if codes else F.lit(False)
            out = out.withColumn(f"m_{reason}", F.when(F.coalesce(hit, F.lit(False)), F.lit(True)))
            continue
        code = full_trim("code") if trim_code else F.col("code")
        keys = bounded_broadcast(
            catalog_codes.filter(F.col("catalog") == cat)
            .select(code.alias(f"k_{reason}"), F.lit(True).alias(f"m_{reason}")).distinct())
        out = out.join(keys, value == F.col(f"k_{reason}"), "left").drop(f"k_{reason}")
    return out


# Largest number of catalog codes that is inlined into the plan as literal sets.
INLINE_CODES = 10_000


def _catalog_sets(catalog_codes: DataFrame, limit: int = INLINE_CODES) -> dict | None:
    """Codes of the catalogs the rules use, raw and trimmed, or None if there are too many."""
    cats = sorted({cat for _, _, cat, _, _ in CATALOG_RULES})
    rows = (catalog_codes.filter(F.col("catalog").isin(cats))
            .select("catalog", "code", full_trim("code").alias("trimmed"))
            .distinct().limit(limit + 1).collect())
    if len(rows) > limit:
        return None
    sets: dict = {(c, t): set() for c in cats for t in (False, True)}
    for r in rows:
        if r.code is not None:
            sets[(r.catalog, False)].add(r.code)
            sets[(r.catalog, True)].add(r.trimmed)
    return sets


def _missing(f: str) -> Column:
    return is_blank_or_null(f)


def _bad_date(f: str) -> Column:
    return F.col(f"d_{f}").isNull()


def _len(f: str, limit: int, trimmed: bool = True, unit: str = "chars") -> Column:
    c = _t(f) if trimmed else F.col(f)
    n = F.octet_length(c) if unit == "bytes" else F.char_length(c)
    return F.coalesce(n > limit, F.lit(False))


def strict_too_long() -> Column:
    return (_len("name", 25) | _len("phone", 10) | _len("sex", 8) | _len("contract", 10)
            | _len("email", 25) | _len("nationality_code", 30, unit="bytes")
            | F.coalesce(F.col("calc_age") > 99, F.lit(False)))


def basic_too_long() -> Column:
    out = (_len("name", 25, False) | _len("phone", 10, False) | _len("sex", 8, False)
           | _len("contract", 10, False) | _len("email", 25, False) | _len("job_code", 6)
           | _len("insurer_code", 30, unit="bytes") | _len("nationality_code", 30, unit="bytes"))
    for f in ("marital_code", "risk_code", "pension_code", "work_center_code", "area_code"):
        out = out | _len(f, 30)
    return out


def strict_profile(as_of: dt.date) -> Profile:
    """The strict profile: every presence, date, id, catalog and width rule, in order."""
    any_missing = F.lit(False)
    for f in STRICT_REQUIRED:
        any_missing = any_missing | _missing(f)
    pre = [("missing_field", any_missing)]
    pre += [(reason, _bad_date(f)) for f, reason in DATE_FIELDS]
    pre += [("future_birth_date", F.col("d_birth_date") > as_date(as_of)),
            ("bad_id", ~is_ascii_digits(_t("employee_id"))),
            ("missing_insurer", _missing("insurer_code")),
            ("missing_pension", _missing("pension_code")),
            ("missing_job", _missing("job_code")),
            ("missing_area", _missing("area_code"))]
    post = [(reason, F.col(f"m_{reason}").isNull()) for reason, *_ in CATALOG_RULES]
    post.append(("too_long", strict_too_long()))
    return Profile("strict", pre, post)


def basic_profile() -> Profile:
    """The basic profile: presence, id, duplicate, date and width rules only."""
    any_missing = F.lit(False)
    for f in INTAKE_FIELDS:
        any_missing = any_missing | _missing(f)
    pre = [("missing_field", any_missing), ("bad_id", ~is_ascii_digits(_t("employee_id")))]
    post = [(reason, _bad_date(f)) for f, reason in DATE_FIELDS]
    post.append(("too_long", basic_too_long()))
    return Profile("basic", pre, post)


def minimal_profile() -> Profile:
    """The partial insert: id, name and hire date required; the table then refuses bad
    dates, values too wide and an id already stored, compared as text."""
    missing = _missing("employee_id") | _missing("name") | _missing("hire_date")
    pre = [("missing_field", missing),
           ("bad_hire_date", parse_ymd("hire_date", trim=False).isNull()),
           ("too_long", _len("employee_id", 10, False) | _len("name", 25, False))]
    return Profile("minimal", pre, [], exact_key=True)


def partial_rows(judged: DataFrame) -> DataFrame:
    """Accepted partial records as employee rows: id, name and hire date, the rest null."""
    from ..specs import EMPLOYEE
    acc = judged.filter(F.col("outcome") == "accepted")
    given = {"employee_id": F.col("employee_id"), "name": F.col("name"),
             "hire_date": parse_ymd("hire_date", trim=False)}
    return acc.select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in EMPLOYEE.fields])


def _first(rules: list[tuple[str, Column]]) -> Column:
    if not rules:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)) for reason, cond in rules])


def _key_state(prepared: DataFrame, stored_ids: DataFrame, exact_key: bool = False,
               narrow_stored: bool = False) -> DataFrame:
    """Per canonical id: whether it is stored, and the earliest fully valid record."""
    cand = prepared.select(F.col("canon"),
                           F.when(F.col("pre").isNull() & F.col("post").isNull(), F.col("seq"))
                           .alias("cand_seq"),
                           F.lit(False).alias("stored"))
    cand = cand.filter(F.col("canon").isNotNull())
    stored_key = F.col("employee_id") if exact_key else canonical_digits("employee_id")
    stored = (stored_ids.select(stored_key.alias("canon"))
              .filter(F.col("canon").isNotNull())
              .select("canon", F.lit(None).cast("long").alias("cand_seq"), F.lit(True).alias("stored")))
    if narrow_stored:
        # A small batch against a large snapshot: keep only the stored ids the
        # batch mentions before the shuffle (the batch side is measured small
        # and broadcast at run time).
        stored = stored.join(cand.select("canon").distinct(), "canon", "left_semi")
    return (cand.unionByName(stored).groupBy("canon")
            .agg(F.max("stored").alias("stored"), F.min("cand_seq").alias("winner_seq")))


def judge(records: DataFrame, stored_ids: DataFrame, catalog_codes: DataFrame | None,
          profile: Profile, as_of: dt.date, materialize: bool = False,
          narrow_stored: bool = False) -> DataFrame:
    """Every distinct record with ``outcome`` ('accepted' or its first failing rule).

    ``records`` has ``seq`` and the 17 raw string fields; ``stored_ids`` has the
    stored ``employee_id`` values. The result keeps the input columns and adds
    ``outcome``, ``canon``, the parsed dates (``d_*``), ``calc_age``, trimmed
    values (``t_*``) and ``dup`` (the id is taken, as the duplicate rule sees it).
    """
    recs = records.transform(once, ["seq"])
    prepared = _prepare(recs, catalog_codes, as_of, profile.exact_key)
    prepared = prepared.withColumn("pre", _first(profile.pre)).withColumn("post", _first(profile.post))
    if materialize:
        # Both the per-id state and the outcomes read the prepared records;
        # a reliable checkpoint (in the shared checkpoint folder) scans,
        # deduplicates and derives them once and cuts the lineage there.
        # Off by default: it writes every derived column, which costs more
        # than deriving them twice unless the rules are expensive.
        checkpoint_root(prepared.sparkSession)
        prepared = prepared.checkpoint(eager=True)
    state = _key_state(prepared, stored_ids, profile.exact_key, narrow_stored)
    # Records without a numeric id never match a key; spreading them over
    # distinct keys keeps them from piling into one join task.
    join_key = F.coalesce(F.col("canon"), F.concat(F.lit("#"), F.col("seq").cast("string")))
    joined = join_per_key(prepared, state, join_key, "canon")
    dup = F.coalesce(F.col("stored"), F.lit(False)) | F.coalesce(F.col("seq") > F.col("winner_seq"), F.lit(False))
    outcome = F.coalesce(
        F.col("pre"),
        F.when(dup, F.lit("duplicate_id")),
        F.when(F.col("seq") == F.col("winner_seq"), F.lit("accepted")),
        F.col("post"),
    )
    return (joined.withColumn("dup", dup & F.col("canon").isNotNull())
            .withColumn("outcome", outcome))


def outcomes(judged: DataFrame) -> DataFrame:
    return judged.select("seq", F.col("t_employee_id").alias("employee_id"), "outcome")


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Accepted records as typed employee rows, ready to append to the snapshot."""
    acc = judged.filter(F.col("outcome") == "accepted")
    return acc.select(
        F.col("canon").alias("employee_id"), "name",
        F.col("d_birth_date").alias("birth_date"), F.col("calc_age").alias("age"),
        F.col("d_hire_date").alias("hire_date"), "phone", "sex", "contract", "email",
        F.col("d_exam_date").alias("exam_date"),
        _t("marital_code").alias("marital_code"), _t("job_code").alias("job_code"),
        _t("work_center_code").alias("work_center_code"), _t("risk_code").alias("risk_code"),
        _t("insurer_code").alias("insurer_code"), _t("nationality_code").alias("nationality_code"),
        _t("pension_code").alias("pension_code"), _t("area_code").alias("area_code"),
        F.lit(None).cast("string").alias("department_code"),
    )


def all_violations(judged: DataFrame, as_of: dt.date) -> DataFrame:
    """Every strict rule each record breaks, each judged on its own.

    A rule whose input is null or empty is not judged (a missing date is only
    'missing_field'); an absent work centre still fails its catalog test, and
    the age is only judged when the birth date parses. 'duplicate_id' is
    judged as in the serial outcome.
    """
    def present(f: str) -> Column:
        return ~is_blank_or_null(f)

    any_missing = F.lit(False)
    for f in STRICT_REQUIRED:
        any_missing = any_missing | is_blank_or_null(f)
    rules: list[tuple[str, Column]] = [("missing_field", any_missing)]
    rules += [(reason, present(f) & _bad_date(f)) for f, reason in DATE_FIELDS]
    rules += [
        ("future_birth_date", F.col("d_birth_date") > as_date(as_of)),
        ("bad_id", present("employee_id") & ~is_ascii_digits(_t("employee_id"))),
        ("missing_insurer", is_blank_or_null("insurer_code")),
        ("missing_pension", is_blank_or_null("pension_code")),
        ("missing_job", is_blank_or_null("job_code")),
        ("missing_area", is_blank_or_null("area_code")),
        ("duplicate_id", F.col("dup")),
    ]
    for reason, field, *_ in CATALOG_RULES:
        judged_here = F.lit(True) if field == "work_center_code" else present(field)
        rules.append((reason, judged_here & F.col(f"m_{reason}").isNull()))
    rules.append(("too_long", strict_too_long()))
    hits = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r)) for r, c in rules]))
    return judged.select("seq", F.explode(hits).alias("rule"))


def correction_journeys(judged: DataFrame) -> DataFrame:
    """Per canonical id: the tries up to the accepted one and the errors corrected on the way.

    A stored id accepts no record; else the earliest valid one is accepted, and what was sent later is left out.
    """
    accepted = F.when(~F.coalesce(F.col("stored"), F.lit(False)), F.col("winner_seq"))
    tries = (judged.filter(F.col("canon").isNotNull()).withColumn("accepted_seq", accepted)
             .filter(F.col("accepted_seq").isNull() | (F.col("seq") <= F.col("accepted_seq"))))
    return tries.groupBy(F.col("canon").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("attempts"), F.max("accepted_seq").alias("accepted_seq"),
        F.min(F.struct("seq", "submitted_at"))["submitted_at"].alias("first_submitted"),
        F.max(F.when(F.col("seq") == F.col("accepted_seq"), F.col("submitted_at"))).alias("accepted_submitted"),
        F.sort_array(F.collect_set(F.when(F.col("outcome") != "accepted", F.col("outcome")))).alias("reasons"))
