"""Each job against its DuckDB statement, on the small tables with nulls,
repeated rows and repeated keys."""

import pytest

from tablewright.plans import access, baskets, cars, datasets, erasure, feeds, forecast, history, profiles, runlog, users, versions
from tablewright.streaming import alerts, audit, barrier, counts, ingest
from tests.helpers import assert_same_rows

CASES = [
    (feeds.clean_customers, feeds.CLEAN_CUSTOMERS_SQL),
    (feeds.clean_purchases, feeds.CLEAN_PURCHASES_SQL),
    (feeds.customers_by_country, feeds.CUSTOMERS_BY_COUNTRY_SQL),
    (feeds.customer_purchases, feeds.CUSTOMER_PURCHASES_SQL),
    (feeds.country_purchase_totals, feeds.COUNTRY_PURCHASE_TOTALS_SQL),
    (feeds.orphan_purchases, feeds.ORPHAN_PURCHASES_SQL),
    (feeds.batch_load_audit, feeds.BATCH_LOAD_AUDIT_SQL),
    (feeds.missing_cell_counts, feeds.MISSING_CELL_COUNTS_SQL),
    (feeds.repeated_purchase_rows, feeds.REPEATED_PURCHASE_ROWS_SQL),
    (feeds.country_counts_by_version, feeds.COUNTRY_COUNTS_BY_VERSION_SQL),
    (feeds.json_stage_roundtrip, feeds.CLEAN_CUSTOMERS_SQL),
    (feeds.jdbc_roundtrip, feeds.CLEAN_PURCHASES_SQL),
    (versions.versioned_purchase_publish, versions.VERSIONED_PURCHASE_PUBLISH_SQL),
    (versions.versioned_join_publish, versions.VERSIONED_JOIN_PUBLISH_SQL),
    (profiles.csv_column_profile, profiles.CSV_COLUMN_PROFILE_SQL),
    (profiles.purchase_column_profile, profiles.PURCHASE_COLUMN_PROFILE_SQL),
    (cars.conditional_route, cars.CONDITIONAL_ROUTE_SQL),
    (cars.car_route_counts, cars.CAR_ROUTE_COUNTS_SQL),
    (cars.car_constraint_violations, cars.CAR_CONSTRAINT_VIOLATIONS_SQL),
    (cars.cars_to_files, cars.CARS_TO_FILES_SQL),
    (cars.cars_to_tables, cars.CARS_TO_TABLES_SQL),
    (users.user_batch_violations, users.USER_BATCH_VIOLATIONS_SQL),
    (runlog.task_final_state, runlog.TASK_FINAL_STATE_SQL),
    (runlog.sla_policy_resolve, runlog.SLA_POLICY_RESOLVE_SQL),
    (runlog.sla_misses, runlog.SLA_MISSES_SQL),
    (runlog.task_state_counts, runlog.TASK_STATE_COUNTS_SQL),
    (runlog.retry_recoveries, runlog.RETRY_RECOVERIES_SQL),
    (runlog.sla_miss_rate_by_dag, runlog.SLA_MISS_RATE_BY_DAG_SQL),
    (runlog.dag_run_spans, runlog.DAG_RUN_SPANS_SQL),
    (runlog.log_arrival_lag, runlog.LOG_ARRIVAL_LAG_SQL),
    (runlog.worker_load, runlog.WORKER_LOAD_SQL),
    (runlog.worker_peak_concurrency, runlog.WORKER_PEAK_CONCURRENCY_SQL),
    (runlog.worker_busy_by_hour, runlog.WORKER_BUSY_BY_HOUR_SQL),
    (access.effective_permissions, access.EFFECTIVE_PERMISSIONS_SQL),
    (access.access_audit, access.ACCESS_AUDIT_SQL),
    (access.denied_requests_by_user, access.DENIED_REQUESTS_BY_USER_SQL),
    (access.user_login_stats, access.USER_LOGIN_STATS_SQL),
    (access.dag_permissions_by_user, access.DAG_PERMISSIONS_BY_USER_SQL),
    (access.role_membership, access.ROLE_MEMBERSHIP_SQL),
    (access.accounts_without_roles, access.ACCOUNTS_WITHOUT_ROLES_SQL),
    (access.orphan_role_assignments, access.ORPHAN_ROLE_ASSIGNMENTS_SQL),
    (access.inactive_account_requests, access.INACTIVE_ACCOUNT_REQUESTS_SQL),
    (datasets.consumer_trigger_rounds, datasets.CONSUMER_TRIGGER_ROUNDS_SQL),
    (datasets.consumer_wait_times, datasets.CONSUMER_WAIT_TIMES_SQL),
    (datasets.dataset_readiness, datasets.DATASET_READINESS_SQL),
    (datasets.dataset_update_summary, datasets.DATASET_UPDATE_SUMMARY_SQL),
    (datasets.dataset_dependency_edges, datasets.DATASET_DEPENDENCY_EDGES_SQL),
    (datasets.unpublished_subscriptions, datasets.UNPUBLISHED_SUBSCRIPTIONS_SQL),
    (history.customer_change_history, history.CUSTOMER_CHANGE_HISTORY_SQL),
    (history.purchases_with_customer_as_of, history.PURCHASES_WITH_CUSTOMER_AS_OF_SQL),
    (versions.publish_next_version, versions.PUBLISH_NEXT_VERSION_SQL),
    (datasets.dataset_version_lag, datasets.DATASET_VERSION_LAG_SQL),
    (access.role_grant_usage, access.ROLE_GRANT_USAGE_SQL),
    (runlog.sla_miss_causes, runlog.SLA_MISS_CAUSES_SQL),
    (runlog.worker_queue_backlog, runlog.WORKER_QUEUE_BACKLOG_SQL),
    (feeds.sql_with_parameters, feeds.SQL_WITH_PARAMETERS_SQL),
    (cars.car_listing_upsert, cars.CAR_LISTING_UPSERT_SQL),
    (baskets.products_also_bought, baskets.PRODUCTS_ALSO_BOUGHT_SQL),
    (erasure.erase_customers, erasure.ERASE_CUSTOMERS_SQL),
    (ingest.purchase_file_ingest_stream, feeds.CLEAN_PURCHASES_SQL),
    (ingest.run_log_ingest, runlog.RUN_LOG_INGEST_SQL),
    (counts.country_counts_stream, feeds.COUNTRY_COUNTS_SQL),
    (audit.access_audit_stream, access.ACCESS_AUDIT_SQL),
    (barrier.all_inputs_ready_stream, datasets.ALL_INPUTS_READY_STREAM_SQL),
    (barrier.join_refresh_on_ready, datasets.JOIN_REFRESH_ON_READY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_failure_alert_keys(spark, odd):
    df = runlog.failure_alerts(spark, odd)
    assert_same_rows(df.drop("body"), runlog.FAILURE_ALERTS_KEYS_SQL, odd)
    for row in df.limit(20).collect():
        assert row["subject"] == "Failed for Task: " + row["task_id"]
        assert row["dag_id"] in row["body"] and row["task_id"] in row["body"]


def test_failure_alerts_stream_keys(spark, odd):
    df = alerts.failure_alerts_stream(spark, odd).drop("body")
    sql = ("SELECT DISTINCT attempt_id, dag_id, task_id, run_id, scheduled_ts AS execution_date, "
           "try_number, 'Failed for Task: ' || task_id AS subject FROM task_runs "
           "WHERE state = 'failed'")
    assert_same_rows(df, sql, odd)


def test_users_lifecycle_ids_and_defaults(spark, odd):
    df = users.users_lifecycle(spark, odd)
    assert_same_rows(df.drop("created_at"), users.USERS_LIFECYCLE_SUPPLIED_SQL, odd)
    assert df.where("created_at IS NULL").count() == 0


def test_approx_profile_within_five_percent(spark, odd):
    from tests.helpers import duckdb_result
    got = {r["column_name"]: r["approx_distinct"]
           for r in profiles.approx_column_profile(spark, odd).collect()}
    _, exact = duckdb_result(profiles.APPROX_COLUMN_PROFILE_EXACT_SQL, odd)
    for name, value in exact:
        assert abs(got[name] - value) <= 0.05 * value, (name, got[name], value)


def test_approx_buyers_within_five_percent(spark, odd):
    from tests.helpers import duckdb_result
    from tablewright.plans.sqltext import CUSTOMERS_COMPLETE, PURCHASES_COMPLETE
    sql = (f"SELECT country, count(DISTINCT id) FROM customer_feed c WHERE {CUSTOMERS_COMPLETE} "
           f"AND id IN (SELECT customer_id FROM purchase_feed WHERE {PURCHASES_COMPLETE}) "
           "GROUP BY country")
    _, exact = duckdb_result(sql, odd)
    got = {r["country"]: r["buyers"]
           for r in feeds.approx_distinct_buyers_by_country(spark, odd).collect()}
    assert len(got) == len(exact)
    for country, value in exact:
        assert abs(got[country] - value) <= 0.05 * value


def test_duration_quantiles_within_five_percent(spark, odd):
    from tests.helpers import duckdb_result
    sql = ("WITH d AS (SELECT DISTINCT attempt_id, dag_id, task_id, (epoch_us(end_ts) - "
           "epoch_us(start_ts)) / 1e6 AS s FROM task_runs WHERE state = 'success' AND start_ts "
           "IS NOT NULL AND end_ts IS NOT NULL), r AS (SELECT *, row_number() OVER (PARTITION BY "
           "dag_id, task_id ORDER BY s) AS k, count(*) OVER (PARTITION BY dag_id, task_id) AS n "
           "FROM d) SELECT dag_id, task_id, max(n), min(s) FILTER (WHERE k >= ceil(0.5 * n)), "
           "min(s) FILTER (WHERE k >= ceil(0.95 * n)) FROM r GROUP BY dag_id, task_id")
    _, exact = duckdb_result(sql, odd)
    got = {(r["dag_id"], r["task_id"]): r for r in runlog.task_duration_quantiles(spark, odd).collect()}
    assert len(got) == len(exact)
    for dag, task, n, p50, p95 in exact:
        row = got[(dag, task)]
        assert row["n"] == n
        assert abs(row["p50_s"] - p50) <= 0.05 * abs(p50)
        assert abs(row["p95_s"] - p95) <= 0.05 * abs(p95)
