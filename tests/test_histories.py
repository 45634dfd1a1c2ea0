"""Account reviews, record histories and turnover, checked against SQL and the laws they keep."""

from pyspark.sql import functions as F

from staffline.plans import access_jobs, change_jobs, directory, intake_jobs

from compare import duck, spark_rows


def test_history_ends_in_the_changed_snapshot(spark, any_dir):
    history = change_jobs.employee_history(spark, any_dir)
    current = history.filter("to_seq is null").select("employee_id", "name", "hire_date")
    snapshot = change_jobs.change_apply_snapshot(spark, any_dir).select("employee_id", "name", "hire_date")
    assert spark_rows(current) == spark_rows(snapshot)
    assert history.groupBy("employee_id", "version").count().filter("count > 1").isEmpty()
    assert history.filter("to_seq <= from_seq").isEmpty()


def test_turnover_closes_at_the_changed_headcount(spark, any_dir):
    monthly = change_jobs.turnover_by_area_monthly(spark, any_dir)
    last = monthly.agg(F.max("month")).first()[0]
    areas = {r.area: r.closing for r in monthly.filter(F.col("month") == last).collect() if r.closing}
    snapshot = change_jobs.change_apply_snapshot(spark, any_dir)
    labels = spark.read.parquet(f"{any_dir}/catalog_codes.parquet").filter("catalog = 'area'").select(
        F.col("code").alias("area_code"), "label").distinct()
    expected = snapshot.join(labels, "area_code", "left").groupBy("label").count().collect()
    assert areas == {r["label"]: r["count"] for r in expected}
    counts = change_jobs.change_apply_outcomes(spark, any_dir).groupBy("outcome").count().collect()
    outcomes = {r["outcome"]: r["count"] for r in counts}
    total = monthly.agg(F.sum("joined"), F.sum("left_count")).first()
    assert tuple(total) == (outcomes.get("created", 0), outcomes.get("deleted", 0))
    assert monthly.filter("left_count < 0 or opening < 0").isEmpty()


def test_record_readers_cover_every_allowed_lookup(spark, any_dir):
    readers = access_jobs.employee_record_readers(spark, any_dir)
    allowed = access_jobs.classify_requests(spark, any_dir).filter("decision = 'allowed'")
    lookups = directory.employee_lookups(spark, any_dir).join(allowed, "seq")
    assert (readers.agg(F.sum("reads")).first()[0] or 0) == lookups.count()


ACCOUNTS_SQL = r"""
WITH l AS (SELECT DISTINCT session_id, issued_at, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS account
           FROM logins WHERE email IS NOT NULL),
r AS (SELECT DISTINCT seq, ts, session_id FROM request_log WHERE token_state = 'valid')
SELECT account, u.email IS NOT NULL, u.role, count(DISTINCT l.session_id), max(issued_at), count(DISTINCT seq), max(ts)
FROM (SELECT account FROM l UNION SELECT email FROM app_users) a LEFT JOIN l USING (account)
LEFT JOIN app_users u ON u.email = account LEFT JOIN r ON r.session_id = l.session_id
GROUP BY ALL"""


def test_account_review_matches_sql(spark, any_dir):
    review = access_jobs.account_access_review(spark, any_dir)
    assert spark_rows(review.drop("refused")) == duck(any_dir, ACCOUNTS_SQL, ["logins", "request_log", "app_users"])
    assert review.filter("refused > requests").isEmpty() and not review.filter("refused > 0").isEmpty()


def test_journeys_follow_the_outcomes(spark, any_dir):
    outcomes = {r.seq: r for r in intake_jobs.intake_strict_load(spark, any_dir).collect()}
    records = spark.read.parquet(f"{any_dir}/intake_records.parquet").select("seq", "submitted_at").distinct()
    sent = {r.seq: r.submitted_at for r in records.collect()}
    tries = {}
    for seq in sorted(outcomes):
        key = outcomes[seq].employee_id
        if key and key.isascii() and key.isdigit():
            tries.setdefault(key.lstrip("0") or "0", []).append(seq)
    expected = set()
    for key, seqs in tries.items():
        accepted = next((s for s in seqs if outcomes[s].outcome == "accepted"), None)
        seqs = [s for s in seqs if accepted is None or s <= accepted]
        reasons = tuple(sorted({outcomes[s].outcome for s in seqs} - {"accepted"}))
        expected.add((key, len(seqs), accepted, sent[seqs[0]], sent.get(accepted), reasons))
    rows = intake_jobs.intake_correction_journey(spark, any_dir).collect()
    assert {(*r[:5], tuple(r.reasons)) for r in rows} == expected and len(rows) == len(expected)
