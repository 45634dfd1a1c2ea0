"""Keyed create, update and delete requests applied in arrival order.

Requests are applied one by one in ``seq`` order with exact-text keys. The
only state a request reads is whether its key currently exists, and that
state is changed only by a create that passes its own checks (the key then
exists, whether the create succeeded or hit an existing row) or by a delete
with a numeric id (the key then no longer exists, whether or not it did).
So "exists before this request" is the last such event of the key, or the
stored snapshot when there is none: a per-key running "last value", computed
by :func:`staffline.operators.sequence.last_before` without gathering a key
in one task.

The snapshot after all requests follows from the successful outcomes alone:
the last successful create or delete of a key decides whether a row exists
and where it came from, and the last successful update after it sets the
name. Both are map-side aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_ymd, utc_day
from ..functions.text import email_key, full_trim, is_ascii_digits, is_blank_or_null
from ..specs import EMPLOYEE_NAMES
from .cleaning import truncate_to_width
from .joins import bounded_broadcast
from .sequence import DEFAULT_BLOCK, last_before
from .dedupe import once

SUCCESS = {"created": "added", "updated": "updated", "deleted": "deleted"}
ID_WIDTH, NAME_WIDTH = 10, 25


def change_outcomes(requests: DataFrame, employee: DataFrame, block_size: int = DEFAULT_BLOCK,
                    initial: DataFrame | None = None) -> DataFrame:
    """One row per distinct request with its ``outcome``, parsed ``hire`` and ``exists_after``.

    ``exists_after`` is True after a create that passed its own checks, False
    after a delete with a numeric id, null otherwise. ``initial`` (one row per
    ``employee_id`` with a boolean ``value``) replaces the stored snapshot as
    the existence of keys before the first request, as a stream carries it
    from batch to batch.
    """
    req = requests.transform(once, ["seq"])
    action, key, name = F.col("action"), F.col("employee_id"), F.col("name")
    hire = parse_ymd("hire_date", trim=False)
    too_long = (F.coalesce(F.char_length(key) > ID_WIDTH, F.lit(False))
                | F.coalesce(F.char_length(name) > NAME_WIDTH, F.lit(False)))
    missing = is_blank_or_null("employee_id") | is_blank_or_null("name") | is_blank_or_null("hire_date")
    numeric = F.coalesce(is_ascii_digits(full_trim(key)), F.lit(False))
    create_ok = (action == "create") & ~missing & hire.isNotNull() & ~too_long
    # True: the key exists after this request; False: it does not; null: unchanged.
    event = (F.when(create_ok, F.lit(True))
             .when((action == "delete") & numeric, F.lit(False)))
    req = req.withColumn("hire", hire)
    if initial is None:
        # Only ids that some request mentions matter, so the stored table is not shuffled for a few changes.
        mentioned = bounded_broadcast(requests.select("employee_id").distinct())
        initial = (employee.select("employee_id").join(mentioned, "employee_id", "left_semi")
                   .withColumn("value", F.lit(True)))
    with_state = last_before(req, "employee_id", "seq", event, "__prev", initial=initial,
                             block_size=block_size)
    exists = F.coalesce(F.col("__prev"), F.lit(False))
    outcome = (
        F.when(action == "create",
               F.when(missing, "missing_field").when(hire.isNull(), "bad_hire_date")
               .when(exists, "duplicate_id").when(too_long, "too_long").otherwise("created"))
        .when(action == "update",
              F.when(~exists, "not_found")
              .when(F.coalesce(F.char_length(name) > NAME_WIDTH, F.lit(False)), "too_long")
              .otherwise("updated"))
        .when(action == "delete",
              F.when(~numeric, "bad_id").when(~exists, "not_found").otherwise("deleted"))
        .otherwise("unknown_action")
    )
    return (with_state.withColumn("outcome", outcome).withColumn("exists_after", event)
            .drop("__prev"))


def snapshot_after(outcomes: DataFrame, employee: DataFrame) -> DataFrame:
    """The employee table after every successful change.

    Stored rows meet only the changed keys, a side that Spark may broadcast once it
    knows its size; created rows are added beside them.
    """
    ok = outcomes.filter(F.col("outcome").isin(list(SUCCESS)) & F.col("employee_id").isNotNull())
    base = F.when(F.col("outcome").isin("created", "deleted"),
                  F.struct(F.col("seq").alias("s"), F.col("outcome").alias("o"),
                           F.col("name").alias("n"), F.col("hire").alias("h")))
    upd = F.when(F.col("outcome") == "updated", F.struct(F.col("seq").alias("s"), F.col("name").alias("n")))
    changed = (ok.groupBy(F.col("employee_id").alias("__key"))
               .agg(F.max(base).alias("base"), F.max(upd).alias("upd")))
    renamed = F.when(F.col("upd").isNotNull(), F.col("upd.n")).otherwise(F.col("name"))
    kept = (employee.join(changed, employee["employee_id"] == changed["__key"], "left")
            .filter(F.col("base").isNull() & F.col("employee_id").isNotNull())
            .select(*[renamed.alias(c) if c == "name" else F.col(c) for c in EMPLOYEE_NAMES]))
    values = {"employee_id": F.col("__key"), "hire_date": F.col("base.h"),
              "name": F.when(F.col("upd.s") > F.col("base.s"), F.col("upd.n")).otherwise(F.col("base.n"))}
    created = changed.filter(F.col("base.o") == "created").select(
        *[values.get(c, F.lit(None)).cast(employee.schema[c].dataType).alias(c) for c in EMPLOYEE_NAMES])
    return kept.unionByName(created)


def notifications(outcomes: DataFrame) -> DataFrame:
    """One feed entry per successful change, owned by the session that made it."""
    ok = outcomes.filter(F.col("outcome").isin(list(SUCCESS)))
    kind = F.create_map(*[x for k, v in SUCCESS.items() for x in (F.lit(k), F.lit(v))])[F.col("outcome")]
    who = F.coalesce(F.col("name"), F.lit(""))
    message = (F.when(F.col("outcome") == "created", F.concat(F.lit("Empleado agregado: "), who))
               .when(F.col("outcome") == "updated", F.concat(F.lit("Empleado actualizado: "), who))
               .otherwise(F.concat(F.lit("Empleado eliminado: "), F.col("employee_id"))))
    return ok.select("seq", F.col("session_id").alias("owner"), "ts", kind.alias("kind"),
                     message.alias("message"))


def recent_per_owner(feed: DataFrame, n: int = 20) -> DataFrame:
    """Each owner's ``n`` newest entries (ts, then seq, descending), rank 1 newest.

    The rank filter lets Spark keep at most ``n`` rows per owner in every
    partition before the shuffle, so a busy owner does not flood one task.
    """
    w = Window.partitionBy("owner").orderBy(F.desc("ts"), F.desc("seq"))
    return (feed.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("owner", F.col("rank").cast("int"), "seq", "kind"))


def audit_trail(outcomes: DataFrame, logins: DataFrame, app_users: DataFrame) -> DataFrame:
    """Successful changes with the account behind each request's session."""
    ok = outcomes.filter(F.col("outcome").isin(list(SUCCESS)))
    sessions = logins.transform(once, ["session_id"]).select(
        F.col("session_id").alias("__sid"), email_key("email").alias("actor"),
        F.col("role").alias("actor_role"))
    users = bounded_broadcast(app_users.select(F.col("email").alias("__known")).distinct())
    joined = (ok.join(sessions, F.col("session_id") == F.col("__sid"), "left")
              .join(users, F.col("actor") == F.col("__known"), "left"))
    return joined.select("seq", "ts", "action", "employee_id", "actor", "actor_role",
                         F.col("__known").isNotNull().alias("known"))


def name_corrections(requests: DataFrame, employee: DataFrame, width: int = NAME_WIDTH) -> DataFrame:
    """Apply the latest non-null name update per id, cut to the column width."""
    fixes = (requests.filter((F.col("action") == "update") & F.col("name").isNotNull())
             .groupBy(F.col("employee_id").alias("__key"))
             .agg(F.max(F.struct("seq", "name")).alias("fix")))
    joined = employee.join(fixes, employee["employee_id"] == fixes["__key"], "left")
    cols = [F.when(F.col("fix").isNotNull(), truncate_to_width(F.col("fix.name"), width))
            .otherwise(F.col("name")).alias("name") if c == "name" else F.col(c)
            for c in employee.columns]
    return joined.select(*cols)


def record_history(outcomes: DataFrame, employee: DataFrame) -> DataFrame:
    """Every version of each employee record, from the stored row through all successful changes.

    A version holds from request ``from_seq`` (null: stored before the first
    request) up to ``to_seq`` (null: still current). Deletions end a version and
    start none. One record's changes are put in order by one task.
    """
    stored = employee.select("employee_id", F.lit(None).cast("bigint").alias("seq"), F.lit("stored").alias("outcome"),
                             "name", F.col("hire_date").alias("hire"))
    events = stored.unionByName(outcomes.filter(F.col("outcome").isin(list(SUCCESS)))
                                .select("employee_id", "seq", "outcome", "name", "hire"))
    order = Window.partitionBy("employee_id").orderBy(F.asc_nulls_first("seq"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An update keeps the hire date, which may be null, of the row it changes.
    started = F.when(F.col("outcome") != "updated", F.struct("hire"))
    return (events.withColumn("version", F.count_if(F.col("outcome") != "deleted").over(so_far))
            .withColumn("start", F.last(started, ignorenulls=True).over(so_far))
            .withColumn("to_seq", F.lead("seq").over(order))
            .filter(F.col("outcome") != "deleted")
            .select("employee_id", "version", "name", F.col("start.hire").alias("hire_date"),
                    F.col("seq").alias("from_seq"), "to_seq"))


def monthly_turnover(outcomes: DataFrame, employee: DataFrame, areas: DataFrame) -> DataFrame:
    """Headcount at the start and end of each month per area label, with the people gained and lost.

    ``areas`` has ``code`` and ``label``. Created rows have no area, so a deletion
    counts under an area only if it is the first change of a stored row's existence.
    """
    moves = outcomes.filter(F.col("outcome").isin("created", "deleted")).select(
        "employee_id", "seq", "outcome", F.trunc(utc_day("ts"), "month").alias("month"))
    first = (moves.groupBy("employee_id").agg(F.min(F.struct("seq", "outcome", "month")).alias("m"))
             .filter(F.col("m.outcome") == "deleted").select("employee_id", "m.month"))
    removed = (employee.select("employee_id", "area_code").join(first, "employee_id")
               .groupBy("month", "area_code").agg(F.count(F.lit(1)).alias("n")))
    stored = employee.groupBy("area_code").agg(F.count(F.lit(1)).alias("stored"))

    # All deletions are first counted without an area; those of stored rows then move to theirs.
    counts = (
        stored.selectExpr("cast(null as date) month", "area_code", "stored", "0L joined", "0L left_count")
        .unionAll(moves.groupBy("month").agg(F.count_if(F.col("outcome") == "created").alias("joined"),
                                             F.count_if(F.col("outcome") == "deleted").alias("left_count"))
                  .selectExpr("month", "cast(null as string)", "0L", "joined", "left_count"))
        .unionAll(removed.selectExpr("month", "area_code", "0L", "0L", "n"))
        .unionAll(removed.selectExpr("month", "cast(null as string)", "0L", "0L", "-n")))
    labels = bounded_broadcast(areas.select(F.col("code").alias("area_code"), F.col("label").alias("area")))
    sums = [F.sum(c).alias(c) for c in ("stored", "joined", "left_count")]
    per_area = counts.join(labels, "area_code", "left").groupBy("area", "month").agg(*sums)

    # From here on there is one row per area and month.
    everywhere = Window.partitionBy(F.lit(0))
    quiet = (per_area.withColumn("first", F.min("month").over(everywhere))
             .withColumn("last", F.max("month").over(everywhere))
             .groupBy("area", "first", "last").agg(*sums)
             .filter("stored + joined + left_count > 0")
             .selectExpr("area", "explode(sequence(first, last, interval 1 month)) month", "first", "stored")
             .selectExpr("area", "month", "if(month = first, stored, 0L) stored", "0L joined", "0L left_count"))
    monthly = (quiet.unionByName(per_area.filter("joined <> 0 or left_count <> 0"))
               .groupBy("month", "area").agg(*sums))
    so_far = Window.partitionBy("area").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("stored") + F.col("joined") - F.col("left_count")).over(so_far)
    return monthly.withColumn("closing", closing).select(
        "month", "area", (F.col("closing") - F.col("joined") + F.col("left_count")).alias("opening"),
        "joined", "left_count", "closing")
