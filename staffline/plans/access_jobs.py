"""Access-log jobs: who logged in, token expiry, route and page decisions, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import utc_day
from ..functions.text import email_key
from ..operators import access
from ..sources.tables import scan_table
from ..operators.dedupe import once
from .directory import LOOKUP_PATTERN

AUDIT_RETAINED = 1000
AUDIT_TAIL = 100


def resolve_login_principals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.principals(scan_table(spark, tables_dir, "logins"),
                             scan_table(spark, tables_dir, "app_users"))


def _token_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.token_requests(scan_table(spark, tables_dir, "request_log"),
                                 scan_table(spark, tables_dir, "logins"))


def expired_session_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _token_requests(spark, tables_dir).select("seq", "session_id", "issued_at", "expired")


def session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.session_activity(_token_requests(spark, tables_dir))


def _decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.classify_requests(scan_table(spark, tables_dir, "request_log"),
                                    scan_table(spark, tables_dir, "route_policy"))


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decisions(spark, tables_dir).select("seq", "route", "decision")


def classify_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return access.page_views(scan_table(spark, tables_dir, "request_log"),
                             scan_table(spark, tables_dir, "page_policy"))


def audit_events_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit records of the whole request log, computed as one batch."""
    return access.audit_rows(_decisions(spark, tables_dir))


def retained_last(audit: DataFrame, n: int = AUDIT_RETAINED) -> DataFrame:
    """The ``n`` entries with the highest seq, each once."""
    return (audit.transform(once, ["seq"]).orderBy(F.desc("seq")).limit(n)
            .select("seq", "ts", "type"))


def tail(retained: DataFrame, n: int = AUDIT_TAIL) -> DataFrame:
    """The last ``n`` retained entries, oldest first, numbered from 1."""
    from pyspark.sql import Window
    last = retained.orderBy(F.desc("seq")).limit(n)
    w = Window.orderBy("seq")
    return last.select(F.row_number().over(w).cast("int").alias("position"), "seq", "type")


def blocked_by_day(audit: DataFrame) -> DataFrame:
    """Security audit events per UTC day and account (trimmed, lower-cased e-mail)."""
    sec = audit.filter(F.col("type") == "SECURITY").transform(once, ["seq"])
    return (sec.groupBy(utc_day("ts").alias("day"), email_key("email").alias("account"))
            .agg(F.count(F.lit(1)).alias("events")))


def blocked_guest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocked_by_day(audit_events_batch(spark, tables_dir))


def account_access_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each known or seen account with its logins, requests and refused requests."""
    log = scan_table(spark, tables_dir, "request_log").filter(F.col("token_state") == "valid")
    return access.account_review(scan_table(spark, tables_dir, "app_users"), scan_table(spark, tables_dir, "logins"),
                                 log, access.classify_requests(log, scan_table(spark, tables_dir, "route_policy")))


def employee_record_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which accounts opened which employee's record, how often and when."""
    lookups = scan_table(spark, tables_dir, "request_log").filter(
        (F.col("method") == "GET") & F.col("resource").rlike(LOOKUP_PATTERN))
    decisions = access.classify_requests(lookups, scan_table(spark, tables_dir, "route_policy"))
    return access.record_readers(decisions.withColumn("employee_id", F.regexp_extract("path", LOOKUP_PATTERN, 1)),
                                 scan_table(spark, tables_dir, "employee"))


# Expected-result SQL (DuckDB) for the jobs above, compared with them in the tests.
RESOLVE_LOGIN_PRINCIPALS_SQL = r"""
WITH l AS (SELECT DISTINCT session_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key
           FROM logins WHERE email IS NOT NULL)
SELECT l.session_id, l.email_key, u.email IS NOT NULL AS known, u.role AS user_role,
       split_part(u.name, ' ', 1) AS first_name
FROM l LEFT JOIN app_users u ON u.email = l.email_key"""
EXPIRED_SESSION_REQUESTS_SQL = """
SELECT DISTINCT r.seq, r.session_id, l.issued_at,
       CASE WHEN l.issued_at IS NULL THEN NULL ELSE r.ts > l.issued_at + INTERVAL 8 HOUR END AS expired
FROM request_log r LEFT JOIN (SELECT DISTINCT session_id, issued_at FROM logins) l USING (session_id)
WHERE r.token_state = 'valid' AND r.session_id IS NOT NULL"""
SESSION_ACTIVITY_SQL = f"""
WITH e AS ({EXPIRED_SESSION_REQUESTS_SQL}),
r AS (SELECT DISTINCT seq, ts, client FROM request_log)
SELECT e.session_id, count(*) AS requests, min(r.ts) AS first_ts, max(r.ts) AS last_ts,
       count(*) FILTER (WHERE e.expired) AS expired_requests, count(DISTINCT r.client) AS clients
FROM e JOIN r USING (seq) GROUP BY e.session_id"""
CLASSIFY_PAGE_VIEWS_SQL = r"""
WITH r AS (SELECT DISTINCT seq, role, token_state, method,
                  regexp_extract(regexp_replace(resource, '(?s)[?#].*$', ''), '[^/]*$', 0) AS last
           FROM request_log WHERE method = 'GET'),
p AS (SELECT seq, role, token_state, CASE WHEN last = '' THEN 'index.html' ELSE last END AS page
      FROM r WHERE last = '' OR suffix(last, '.html')),
v AS (SELECT p.*, pp.visibility FROM p LEFT JOIN page_policy pp USING (page))
SELECT seq, page, CASE
  WHEN token_state <> 'valid' OR role IS NULL THEN 'login'
  WHEN role = 'guest' AND page = 'home.html' THEN 'redirect'
  WHEN page = 'home.html' AND role IN ('hr', 'manager') THEN 'allow'
  WHEN role = 'guest' AND page = 'guest-home.html' THEN 'allow'
  WHEN role = 'guest' AND visibility = 'protected' THEN 'block'
  WHEN visibility = 'public' THEN 'allow'
  WHEN visibility = 'protected' AND role IN ('hr', 'manager') THEN 'allow'
  WHEN visibility = 'protected' THEN 'block'
  WHEN role = 'guest' THEN 'deny'
  ELSE 'allow' END AS decision
FROM v"""
