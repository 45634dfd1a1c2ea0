"""Streams must count requests that arrive weeks late, and repeats only once. The requests are made up."""

import datetime as dt

from staffline.operators import ratelimit
from staffline.session import new_work_dir
from staffline.specs import SCHEMAS
from staffline.streaming import audit, traffic


def test_late_requests_are_recorded_and_counted(spark):
    schema = SCHEMAS["request_log"]
    landing, out = new_work_dir(spark, "landing"), new_work_dir(spark, "late")

    def request(seq, day):
        values = {"seq": seq, "ts": dt.datetime(2025, 6, day, 12), "client": "10.0.0.1", "session_id": "s", "email": "a@b.co",
                  "role": "hr", "token_state": "valid", "method": "GET", "resource": "/employees"}
        return tuple(values.get(f.name) for f in schema.fields)

    routes = [(f"/r{i}", "token") for i in range(600)] + [("/employees", "token")]
    policy = spark.createDataFrame([("GET", r, a, None) for r, a in routes], "method string, route string, access string, roles array<string>")
    for rows in ([request(1, 20)], [request(2, 21), request(2, 21)], [request(3, 2), request(1, 20)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        audit.start_audit_stream(spark, landing, policy, out, f"{out}/checkpoint-a").awaitTermination()
        traffic.start_window_stream(spark, landing, out, f"{out}/checkpoint-w").awaitTermination()
        traffic.start_decision_stream(spark, landing, out, f"{out}/checkpoint-d").awaitTermination()
    assert sorted(r.seq for r in audit.read_audit(spark, out).collect()) == [1, 2, 3]
    windows = traffic.read_windows(spark, out).collect()
    assert sorted((r.window_start.day, r.requests) for r in windows) == [(2, 1), (20, 1), (21, 1)]
    decided = traffic.read_decisions(spark, out).collect()
    assert sorted((r.seq, r.hit, r.decision) for r in decided) == [(1, 1, "within"), (2, 1, "within"), (3, None, "late")]


def test_limiter_continues_windows_across_batches(spark):
    """In-order requests cut into files get the decisions of the whole log."""
    schema = SCHEMAS["request_log"]
    landing, out = new_work_dir(spark, "landing"), new_work_dir(spark, "in-order")
    start = dt.datetime(2025, 6, 1, 8)
    rows = [tuple({"seq": i, "ts": start + dt.timedelta(seconds=i * 0.4), "client": f"10.0.0.{i % 7 // 6}"}.get(f.name)
                  for f in schema.fields) for i in range(900)]
    for a, b in ((0, 250), (250, 251), (251, 700), (700, 900)):
        spark.createDataFrame(rows[a:b], schema).coalesce(1).write.mode("append").parquet(landing)
        traffic.start_decision_stream(spark, landing, out, f"{out}/checkpoint").awaitTermination()
    whole = ratelimit.decisions(spark.createDataFrame(rows, schema)).select(*ratelimit.DECISION_SCHEMA.names).collect()
    assert "over" in {r.decision for r in whole}
    assert sorted(traffic.read_decisions(spark, out).select(*ratelimit.DECISION_SCHEMA.names).collect()) == sorted(whole)
