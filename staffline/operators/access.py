"""Access-log analysis: principals, token lifetime, route and page decisions, audit rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_key, first_word, request_path, strip_one_trailing_slash
from .joins import bounded_broadcast
from .dedupe import once

TOKEN_LIFETIME_SECONDS = 8 * 3600
STAFF_ROLES = ["hr", "manager"]


def principals(logins: DataFrame, app_users: DataFrame) -> DataFrame:
    """Each login's typed address matched to a known account (role, first name)."""
    lg = logins.filter(F.col("email").isNotNull()).transform(once, ["session_id"])
    users = bounded_broadcast(app_users.select(F.col("email").alias("__email"),
                                               F.col("role").alias("user_role"),
                                               first_word("name").alias("first_name")))
    joined = lg.withColumn("email_key", email_key("email")).join(
        users, F.col("email_key") == F.col("__email"), "left")
    return joined.select("session_id", "email_key", F.col("__email").isNotNull().alias("known"),
                         "user_role", "first_name")


def token_requests(log: DataFrame, logins: DataFrame,
                   lifetime_seconds: int = TOKEN_LIFETIME_SECONDS) -> DataFrame:
    """Distinct requests with a valid token, its issue time and whether it had expired.

    A token lives a fixed time from issue; activity never extends it, and a
    request exactly at the end is still in time.
    """
    req = (log.filter((F.col("token_state") == "valid") & F.col("session_id").isNotNull())
           .transform(once, ["seq"]))
    # Deduplicated by both columns, this side is shuffled for the join itself, which lets Spark split a session with many requests.
    issued = logins.select(F.col("session_id").alias("__sid"), "issued_at").distinct()
    joined = req.join(issued, F.col("session_id") == F.col("__sid"), "left")
    limit = F.col("issued_at") + F.expr(f"INTERVAL {int(lifetime_seconds)} SECONDS")
    return joined.withColumn("expired", F.when(F.col("issued_at").isNotNull(), F.col("ts") > limit))


def session_activity(token_reqs: DataFrame) -> DataFrame:
    return token_reqs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(F.coalesce(F.col("expired"), F.lit(False))).alias("expired_requests"),
        F.countDistinct("client").alias("clients"))


def api_path(resource: str | Column = "resource") -> Column:
    """A resource without query, fragment and one trailing '/'."""
    return strip_one_trailing_slash(request_path(resource))


# Largest route policy that is compiled into the plan; a larger one is joined.
ROUTE_LIMIT = 500
_ROUTE_TYPE = "struct<route:string,access:string,roles:array<string>>"


def _route_segments(route: str) -> list[str]:
    return (route or "").lower().split("/")


def compiled_routes(policy: DataFrame, max_routes: int = ROUTE_LIMIT) -> Column | None:
    """The route policy as one CASE expression over the request's method and path.

    Each route becomes plain comparisons of path segments (':id' is any
    non-empty segment, case ignored), tried from the most specific route
    (fewest ':id') to the least, so the first hit is the route that applies.
    The result is ``struct(route, access, roles)`` or null; it reads the
    column ``__segs`` (lower-cased path segments) that :func:`match_routes`
    computes once per request. Returns None when the policy has more than
    ``max_routes`` routes.
    """
    rows = policy.select("method", "route", "access", "roles").limit(max_routes + 1).collect()
    if len(rows) > max_routes:
        return None
    segs = F.col("__segs")
    n = F.size(segs)
    ordered = sorted(rows, key=lambda r: (_route_segments(r.route).count(":id"), r.route or "", r.method or ""))
    out = None
    for r in ordered:
        parts = _route_segments(r.route)
        cond = (F.col("method") == F.lit(r.method)) & (n == F.lit(len(parts)))
        for i, part in enumerate(parts):
            seg = F.try_element_at(segs, F.lit(i + 1))
            cond = cond & ((seg != F.lit("")) if part == ":id" else (seg == F.lit(part)))
        roles = (F.array(*[F.lit(x) for x in r.roles]) if r.roles is not None
                 else F.lit(None).cast("array<string>"))
        value = F.struct(F.lit(r.route).alias("route"), F.lit(r.access).alias("access"), roles.alias("roles"))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out if out is not None else F.lit(None).cast(_ROUTE_TYPE)


def _decision(access: Column, roles: Column) -> Column:
    state, role = F.col("token_state"), F.col("role")
    in_roles = F.coalesce(F.array_contains(roles, role), F.lit(False))
    token = (F.when(state == "missing", "no_token")
             .when(state != "valid", "invalid_token")
             .when(role == "guest", "guest_blocked")
             .when(roles.isNotNull() & ~in_roles, "wrong_role")
             .otherwise("allowed"))
    audit = (F.when(state == "missing", "no_token")
             .when(state != "valid", "invalid_token")
             .when(roles.isNotNull() & ~in_roles, "wrong_role")
             .when(roles.isNull() & (F.coalesce(role, F.lit("")) == "guest"), "wrong_role")
             .otherwise("allowed"))
    return (F.when(access == "public", "allowed")
            .when(access == "audit", audit)
            .otherwise(token))


_MATCHED = ["seq", "ts", "client", "session_id", "email", "role", "token_state", "method", "path",
            "route", "access", "decision"]


def match_routes(log: DataFrame, routes: Column) -> DataFrame:
    """Requests that match a route, with the route, its access kind and the decision.

    Requests matching no route are dropped. A projection and a filter only,
    so it runs the same on a batch and on a stream.
    """
    prepared = (log.withColumn("path", api_path())
                .withColumn("__segs", F.split(F.lower(F.col("path")), "/")))
    # Exploding the (zero or one) matched route, rather than filtering on it,
    # keeps the route expression evaluated once per request over __segs: a
    # filter would be pushed below the projections with the path parsing
    # copied into every branch.
    matched = prepared.select("*", F.explode(F.array_compact(F.array(routes))).alias("__r"))
    return matched.select(
        *[c for c in _MATCHED if c not in ("route", "access", "decision")],
        F.col("__r.route").alias("route"), F.col("__r.access").alias("access"),
        _decision(F.col("__r.access"), F.col("__r.roles")).alias("decision"))


def _segments_match(path_segs: Column, route_segs: Column) -> Column:
    pairs = F.arrays_zip(path_segs.alias("p"), route_segs.alias("r"))
    each = F.forall(pairs, lambda x: ((x["r"] == ":id") & (x["p"] != "")) | (x["p"] == x["r"]))
    return (F.size(path_segs) == F.size(route_segs)) & each


def join_routes(log: DataFrame, policy: DataFrame) -> DataFrame:
    """The same matching for a policy too large to compile: a join on method and segment count."""
    routes = policy.select(
        F.col("method").alias("__m"), "route", "access", "roles",
        F.split(F.lower("route"), "/").alias("__segs"),
        F.size(F.filter(F.split(F.lower("route"), "/"), lambda x: x == ":id")).alias("__params"))
    routes = routes.withColumn("__n", F.size("__segs"))
    req = (log.withColumn("path", api_path()).withColumn("__psegs", F.split(F.lower("path"), "/"))
           .withColumn("__pn", F.size("__psegs")))
    cand = req.join(routes, (F.col("method") == F.col("__m")) & (F.col("__pn") == F.col("__n"))
                    & _segments_match(F.col("__psegs"), F.col("__segs")))
    cols = [c for c in _MATCHED if c not in ("route", "access", "decision")]
    best = F.min(F.struct(F.col("__params"), F.col("route"), F.col("access"), F.col("roles"), *cols))
    picked = cand.groupBy("seq").agg(best.alias("b")).select(
        *[F.col(f"b.{c}").alias(c) for c in cols], F.col("b.route").alias("route"),
        F.col("b.access").alias("access"), F.col("b.roles").alias("roles"))
    return picked.select(*[c for c in _MATCHED if c != "decision"],
                         _decision(F.col("access"), F.col("roles")).alias("decision"))


def classify_requests(log: DataFrame, policy: DataFrame) -> DataFrame:
    """Each distinct API request with its matched route and access decision."""
    routes = compiled_routes(policy)
    if routes is None:
        return join_routes(log, policy)
    return match_routes(log, routes).transform(once, ["seq"])


def audit_rows(decisions: DataFrame) -> DataFrame:
    """Audit records for API decisions.

    On token routes a blocked guest is 'SECURITY', an allowed request or a
    wrong role is 'ACCESS' and an invalid token is 'ERROR'; on the audit-log
    route only a refused read is written, as 'SECURITY'. A missing token and
    public routes write nothing.
    """
    d, a = F.col("decision"), F.col("access")
    kind = (F.when(a == "token",
                   F.when(d == "guest_blocked", "SECURITY")
                   .when(d.isin("allowed", "wrong_role"), "ACCESS")
                   .when(d == "invalid_token", "ERROR"))
            .when((a == "audit") & (d == "wrong_role"), "SECURITY"))
    invalid = d == "invalid_token"
    message = (F.when(kind == "SECURITY", F.concat(F.lit("Acceso bloqueado a "), F.col("path")))
               .when(kind == "ERROR", F.concat(F.lit("Token inválido en "), F.col("path")))
               .otherwise(F.concat(F.lit("Acceso a "), F.col("path"), F.lit(" ("), d, F.lit(")"))))
    return (decisions.withColumn("type", kind).filter(F.col("type").isNotNull())
            .select("seq", "ts", "type",
                    F.when(~invalid, F.col("email")).alias("email"),
                    F.when(~invalid, F.col("role")).alias("role"),
                    "path", message.alias("message")))


def page_views(log: DataFrame, pages: DataFrame) -> DataFrame:
    """Each distinct page request with what the page guard does."""
    path = request_path("resource")
    last = F.substring_index(path, "/", -1)
    req = (log.filter(F.col("method") == "GET")
           .withColumn("__last", last)
           .filter(F.col("__last").endswith(".html") | (F.col("__last") == ""))
           .withColumn("page", F.when(F.col("__last") == "", F.lit("index.html")).otherwise(F.col("__last")))
           .transform(once, ["seq"]))
    vis = bounded_broadcast(pages.select(F.col("page").alias("__page"), "visibility"))
    joined = req.join(vis, F.col("page") == F.col("__page"), "left")
    role, page, v = F.col("role"), F.col("page"), F.col("visibility")
    staff = role.isin(STAFF_ROLES)
    guest = role == "guest"
    decision = (F.when((F.col("token_state") != "valid") | role.isNull(), "login")
                .when(guest & (page == "home.html"), "redirect")
                .when((page == "home.html") & staff, "allow")
                .when(guest & (page == "guest-home.html"), "allow")
                .when(guest & (v == "protected"), "block")
                .when(v == "public", "allow")
                .when((v == "protected") & staff, "allow")
                .when(v == "protected", "block")
                .when(guest, "deny")
                .otherwise("allow"))
    return joined.select("seq", "page", decision.alias("decision"))


def account_review(users: DataFrame, logins: DataFrame, valid_log: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per account: whether it is known, its logins, and the requests made with its sessions.

    Requests are counted per session before they meet the logins, so a busy
    session or account is one row in the joins.
    """
    requests = (valid_log.select("seq", "ts", "session_id").distinct().groupBy("session_id")
                .agg(F.count(F.lit(1)).alias("requests"), F.max("ts").alias("last_request")))
    refused = (decisions.filter(F.col("decision").isin("guest_blocked", "wrong_role"))
               .groupBy("session_id").agg(F.count(F.lit(1)).alias("refused")))
    sessions = (logins.filter(F.col("email").isNotNull())
                .groupBy("session_id", email_key("email").alias("account"))
                .agg(F.max("issued_at").alias("issued_at")))
    seen = (sessions.join(requests, "session_id", "left").join(refused, "session_id", "left").groupBy("account")
            .agg(F.count(F.lit(1)).alias("logins"), F.max("issued_at").alias("last_login"),
                 F.sum("requests").alias("requests"), F.max("last_request").alias("last_request"),
                 F.sum("refused").alias("refused")))
    known = users.select(F.col("email").alias("account"), "role", F.lit(True).alias("known"))
    zero = F.lit(0).cast("bigint")
    return known.join(seen, "account", "full_outer").select(
        "account", F.coalesce("known", F.lit(False)).alias("known"), "role",
        F.coalesce("logins", zero).alias("logins"), "last_login",
        F.coalesce("requests", zero).alias("requests"), "last_request",
        F.coalesce("refused", zero).alias("refused"))


def record_readers(lookups: DataFrame, employee: DataFrame) -> DataFrame:
    """Allowed lookups of stored employees per ``employee_id`` and account; a null account is a group of its own.

    ``lookups`` has one classified request per ``seq``. They are counted before the stored ids are looked up.
    """
    reads = (lookups.filter(F.col("decision") == "allowed").groupBy("employee_id", email_key("email").alias("account"))
             .agg(F.count(F.lit(1)).alias("reads"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return reads.join(employee.select("employee_id"), "employee_id", "left_semi")
