"""SLA, retries, worker occupancy and permissions on rows built here."""

from tablewright.operators import access as acl
from tablewright.plans import access, runlog
from tablewright.sources.tables import read_table
from tests.builders import at, attempt, ts, write_tables


def test_sla_edges(spark):
    rows = [
        attempt(1, task="on_time", end="2026-01-05 00:00:10"),
        attempt(2, task="late", end="2026-01-05 00:00:11"),
        attempt(3, task="quick_but_late_start", start="2026-01-05 00:00:20",
                end="2026-01-05 00:00:21"),
        attempt(4, task="unfinished", state="running", end=None),
        attempt(5, task="skipped", state="skipped", end="2026-01-05 01:00:00"),
        attempt(6, task="manual", run_type="manual", end="2026-01-05 01:00:00"),
        attempt(7, task="retried", state="failed", end="2026-01-05 00:00:09"),
        attempt(8, task="retried", try_number=2, end="2026-01-05 00:09:00"),
        attempt(8, task="retried", try_number=2, end="2026-01-05 00:09:00"),
        attempt(9, task="no_sla", dag="other", end="2026-01-05 05:00:00"),
    ]
    folder = write_tables(spark, {"task_runs": rows, "sla_policy": [("d", None, 10)]})
    missed = {r["task_id"]: r for r in runlog.sla_misses(spark, folder).collect()}
    assert set(missed) == {"late", "quick_but_late_start", "unfinished", "retried"}
    assert missed["unfinished"]["end_ts"] is None
    assert missed["late"]["deadline_ts"] == at("2026-01-05 00:00:10")
    report = {r["task_id"]: r for r in runlog.sla_miss_report(spark, folder).collect()}
    assert report["quick_but_late_start"]["actual_duration_s"] == 1.0
    assert report["unfinished"]["actual_duration_s"] is None
    final = {r["task_id"]: r for r in runlog.task_final_state(spark, folder).collect()}
    assert final["retried"]["attempts"] == 2 and final["retried"]["state"] == "success"
    rec = runlog.retry_recoveries(spark, folder).collect()
    assert [(r["dag_id"], r["retried"], r["recovered"], r["failed_final"]) for r in rec] == [
        ("d", 1, 1, 0)]


def test_peak_concurrency_is_half_open(spark):
    rows = [
        attempt(1, start="2026-01-05 00:00:00", end="2026-01-05 00:00:10"),
        attempt(2, start="2026-01-05 00:00:10", end="2026-01-05 00:00:20"),
        attempt(3, start="2026-01-05 00:00:05", end="2026-01-05 00:00:15"),
        attempt(4, worker="w2", start="2026-01-05 00:00:05", end="2026-01-05 00:00:05"),
    ]
    folder = write_tables(spark, {"task_runs": rows})
    got = {r["worker"]: (r["peak"], r["peak_at"])
           for r in runlog.worker_peak_concurrency(spark, folder).collect()}
    assert got == {"w1": (2, at("2026-01-05 00:00:05")), "w2": (0, None)}


def test_busy_time_splits_over_hours(spark):
    rows = [attempt(1, start="2026-01-05 00:30:00", end="2026-01-05 02:15:00"),
            attempt(2, start="2026-01-05 00:45:00", end="2026-01-05 00:50:00")]
    folder = write_tables(spark, {"task_runs": rows})
    got = sorted((r["hour_start"], r["busy_s"]) for r in runlog.worker_busy_by_hour(spark, folder).collect())
    assert got == [(at("2026-01-05 00:00:00"), 2100.0), (at("2026-01-05 01:00:00"), 3600.0),
                   (at("2026-01-05 02:00:00"), 900.0)]


def _access_tables(spark):
    accounts = [(1, "ann", "Ann", None, 30, None, None, None, 1),
                (2, "bo", "Bo", None, 40, None, False, None, 1),
                (3, "cy", "Cy", None, 50, None, True, None, 1),
                (4, "di", "Di", None, 20, None, True, None, 1)]
    roles = [(1, "Viewer"), (1, "Op"), (1, "Op"), (2, "Admin"), (3, "viewer"), (9, "Admin")]
    grants = [("Viewer", "can read", "DAGs"), ("Op", "can edit", "DAG:etl"),
              ("Op", "can edit", "DAG:etl"), ("Admin", "can delete", "DAGs"),
              ("Public", "can read", "Website")]
    requests = [(1, 1, "can read", "DAG:etl", ts("2026-01-05 00:00:00")),
                (2, 1, "can edit", "DAG:etl", ts("2026-01-05 00:00:00")),
                (3, 1, "can edit", "DAG:other", ts("2026-01-05 00:00:00")),
                (4, 2, "can delete", "DAG:etl", ts("2026-01-05 00:00:00")),
                (5, None, "can read", "Website", ts("2026-01-05 00:00:00")),
                (6, None, "can read", "DAG:etl", ts("2026-01-05 00:00:00")),
                (7, 3, "can read", "DAG:etl", ts("2026-01-05 00:00:00")),
                (8, 1, "can read", "Task Logs", ts("2026-01-05 00:00:00")),
                (9, 77, "can read", "DAG:etl", ts("2026-01-05 00:00:00"))]
    runs = [(1, "etl", "t", "r", "scheduled", 1, "success", "q", "w", ts("2026-01-05 00:00:00"),
             None, None, ts("2026-01-05 00:00:00")),
            (2, "other", "t", "r", "scheduled", 1, "success", "q", "w", ts("2026-01-05 00:00:00"),
             None, None, ts("2026-01-05 00:00:00"))]
    return write_tables(spark, {"accounts": accounts, "user_roles": roles, "role_grants": grants,
                                "access_requests": requests, "task_runs": runs})


def test_access_rules(spark):
    folder = _access_tables(spark)
    allowed = {r["request_id"]: r["allowed"] for r in access.access_audit(spark, folder).collect()}
    assert allowed == {1: True, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False,
                       8: False, 9: False}
    perms = sorted(tuple(r) for r in access.effective_permissions(spark, folder).collect())
    assert perms == [(1, "can edit", "DAG:etl"), (1, "can read", "DAGs")]
    dag = {(r["user_id"], r["dag_id"]): (r["can_read"], r["can_edit"])
           for r in access.dag_permissions_by_user(spark, folder).collect()}
    assert dag == {(1, "etl"): (True, True), (1, "other"): (True, False)}
    members = {r["role"]: (r["active_members"], r["grants"])
               for r in access.role_membership(spark, folder).collect()}
    assert members["Admin"] == (0, 1) and members["viewer"] == (1, 0) and members["Op"] == (1, 1)
    assert [r["user_id"] for r in access.accounts_without_roles(spark, folder).collect()] == [4]
    assert [tuple(r) for r in access.orphan_role_assignments(spark, folder).collect()] == [(9, "Admin")]
    assert [r["request_id"] for r in access.inactive_account_requests(spark, folder).collect()] == [4]


def test_accounts_with_the_same_roles_are_examined_once(spark):
    folder = write_tables(spark, {
        "accounts": [(u, f"u{u}", "n", None, None, None, u != 5 or None, ts("2026-01-05 00:00:00"), 1) for u in range(1, 7)],
        "user_roles": [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "a"), (3, "a"), (4, "a"), (5, "b"), (9, "a")],
        "role_grants": [("a", "can read", "DAGs"), ("b", "can edit", "DAG:x"), ("b", "can edit", "DAG:gone")],
        "task_runs": [attempt(1, dag="x"), attempt(2, dag="y")]})
    accounts, assignments = (read_table(spark, folder, t) for t in ("accounts", "user_roles"))
    alike = acl.alike_accounts(accounts, assignments).collect()
    assert sorted(map(tuple, alike)) == [(1, 1), (2, 2), (3, 2), (4, 1), (5, 5)]
    got = sorted((r.user_id, r.dag_id, r.can_read, r.can_edit) for r in access.dag_permissions_by_user(spark, folder).collect())
    assert got == [(1, "x", True, False), (1, "y", True, False), (2, "x", True, True), (2, "y", True, False),
                   (3, "x", True, True), (3, "y", True, False), (4, "x", True, False), (4, "y", True, False), (5, "x", False, True)]
