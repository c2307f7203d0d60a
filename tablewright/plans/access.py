"""Access reports from accounts, role assignments, role grants, logged
requests and logins: effective permissions, request audits, per-pipeline
rights, role membership and login statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import access as acl
from tablewright.operators.joins import hot_keys, join_spread
from tablewright.sources.tables import read_table


def _tables(spark: SparkSession, source: str):
    return (read_table(spark, source, "accounts"), read_table(spark, source, "user_roles"),
            read_table(spark, source, "role_grants"))


def effective_permissions(spark: SparkSession, source: str) -> DataFrame:
    """Distinct (user_id, action, resource) that each active account holds."""
    return acl.effective_permissions(*_tables(spark, source))


def access_audit(spark: SparkSession, source: str) -> DataFrame:
    """Every logged request labelled allowed or denied."""
    requests = read_table(spark, source, "access_requests")
    return acl.label_requests(requests, *_tables(spark, source), busy_users=hot_keys(requests, "user_id")).select(
        "request_id", "user_id", "action", "resource", "allowed")


def denied_requests_by_user(spark: SparkSession, source: str) -> DataFrame:
    """Denied requests per requester (null for anonymous) and resource."""
    return (access_audit(spark, source).where(~F.col("allowed"))
            .groupBy("user_id", "resource").agg(F.count(F.lit(1)).alias("denied")))


def user_login_stats(spark: SparkSession, source: str) -> DataFrame:
    """Per account: successful and failed logins, last success and sorted roles."""
    accounts = read_table(spark, source, "accounts")
    logins = read_table(spark, source, "logins").groupBy("user_id").agg(
        F.count_if(F.col("succeeded")).alias("login_count"),
        F.count_if(~F.col("succeeded")).alias("failed_login_count"),
        F.max(F.when(F.col("succeeded"), F.col("ts"))).alias("last_login_ts"))
    roles = acl.user_roles(read_table(spark, source, "user_roles")).groupBy("user_id").agg(
        F.array_sort(F.collect_list("role")).alias("roles"))
    out = accounts.select("user_id", "username").join(logins, "user_id", "left") \
        .join(roles, "user_id", "left")
    return out.select(
        "user_id", "username",
        F.coalesce("login_count", F.lit(0)).alias("login_count"),
        F.coalesce("failed_login_count", F.lit(0)).alias("failed_login_count"),
        "last_login_ts",
        F.coalesce(F.col("roles"), F.array().cast("array<string>")).alias("roles"))


def dag_permissions_by_user(spark: SparkSession, source: str) -> DataFrame:
    """For every active account and pipeline, which pipeline actions it may do.

    Class grants on ``DAGs`` cover every pipeline seen in the run log, so
    those rows are the product of such users with all pipelines; grants on a
    single ``DAG:<id>`` add only that pipeline.  Rights are worked out for one
    account of each set of roles, and then given to all accounts that are like it.
    """
    accounts, assignments, grants = _tables(spark, source)
    alike = acl.alike_accounts(accounts, assignments)
    examples = assignments.join(alike.where("user_id = like").select("user_id"), "user_id", "left_semi")
    perms = acl.effective_permissions(accounts, examples, grants).where(
        F.col("action").isin(*acl.PIPELINE_ACTIONS))
    pipelines = read_table(spark, source, "task_runs").select("dag_id").distinct()
    class_flags = (perms.where(F.col("resource") == acl.PIPELINE_CLASS)
                   .groupBy("user_id").agg(*acl.pipeline_action_flags(perms)))
    class_rows = acl.pair_with_every(class_flags, pipelines)
    single = (perms.where(F.col("resource").startswith(acl.PIPELINE_PREFIX))
              .withColumn("dag_id", F.expr("substring(resource, 5)"))
              .join(pipelines, "dag_id", "left_semi")
              .groupBy("user_id", "dag_id").agg(*acl.pipeline_action_flags(perms)))
    names = list(acl.PIPELINE_ACTIONS.values())
    both = class_rows.select("user_id", "dag_id", *names).unionByName(single)
    rights = both.groupBy(F.col("user_id").alias("like"), "dag_id").agg(*[F.bool_or(n).alias(n) for n in names])
    return join_spread(alike, rights, "like", hot_keys(alike, "like")).select("user_id", "dag_id", *names)


def role_membership(spark: SparkSession, source: str) -> DataFrame:
    """Per role: active accounts holding it and distinct grants it carries."""
    accounts, assignments, grants = _tables(spark, source)
    members = (acl.user_roles(assignments).join(acl.active_accounts(accounts), "user_id", "left_semi")
               .groupBy("role").agg(F.count(F.lit(1)).alias("active_members")))
    carried = (acl.role_grants(grants).groupBy("role")
               .agg(F.count(F.lit(1)).alias("grants")))
    roles = assignments.select("role").unionByName(grants.select("role")).distinct()
    return (roles.join(members, "role", "left").join(carried, "role", "left")
            .select("role", F.coalesce("active_members", F.lit(0)).alias("active_members"),
                    F.coalesce("grants", F.lit(0)).alias("grants")))


def accounts_without_roles(spark: SparkSession, source: str) -> DataFrame:
    """Accounts that appear in no role assignment."""
    accounts = read_table(spark, source, "accounts")
    return accounts.join(read_table(spark, source, "user_roles"), "user_id", "left_anti").select(
        "user_id", "username", "is_active")


def orphan_role_assignments(spark: SparkSession, source: str) -> DataFrame:
    """Distinct role assignments naming a user id with no account."""
    return acl.user_roles(read_table(spark, source, "user_roles")).join(
        read_table(spark, source, "accounts"), "user_id", "left_anti")


def inactive_account_requests(spark: SparkSession, source: str) -> DataFrame:
    """Requests made under accounts marked inactive (is_active exactly false)."""
    inactive = read_table(spark, source, "accounts").where(F.col("is_active") == F.lit(False))
    return read_table(spark, source, "access_requests").join(
        inactive.select("user_id"), "user_id", "left_semi").select(
        "request_id", "user_id", "action", "resource", "ts")


def role_grant_usage(spark: SparkSession, source: str) -> DataFrame:
    """For every grant, the logged requests that it covers and those that no other grant covers."""
    accounts, assignments, grants = _tables(spark, source)
    grants = acl.role_grants(grants)
    covers = acl.covering_grants(read_table(spark, source, "access_requests"), accounts, assignments, grants)
    usage = (covers.groupBy("request_id", "user_id", "ts")
             .agg(F.collect_list(F.struct("role", "action", "resource")).alias("by"))
             .select("user_id", "ts", (F.size("by") == 1).alias("alone"), F.inline("by"))
             .groupBy("role", "action", "resource")
             .agg(F.count("*").alias("requests"), F.count_if("alone").alias("needed"),
                  F.count_distinct("user_id").alias("users"), F.max("ts").alias("last_used_ts")))
    return grants.join(usage, ["role", "action", "resource"], "left").select(
        "role", "action", "resource", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("requests", "needed", "users")],
        "last_used_ts")


# DuckDB cross-checks.
_ACTIVE = "(SELECT user_id FROM accounts WHERE is_active IS NOT FALSE)"
_PERMS = ("(SELECT DISTINCT ur.user_id, g.action, g.resource FROM user_roles ur "
          "JOIN role_grants g ON g.role = ur.role WHERE ur.user_id IN " + _ACTIVE + ")")
EFFECTIVE_PERMISSIONS_SQL = f"SELECT * FROM {_PERMS}"
_AUDIT = (
    "(SELECT r.request_id, r.user_id, r.action, r.resource, EXISTS (SELECT 1 FROM ("
    "SELECT p.action, p.resource FROM " + _PERMS + " p WHERE r.user_id IS NOT NULL AND "
    "p.user_id = r.user_id UNION ALL SELECT g.action, g.resource FROM role_grants g WHERE "
    "r.user_id IS NULL AND g.role = 'Public') x WHERE x.action = r.action AND (x.resource = "
    "r.resource OR (r.resource LIKE 'DAG:%' AND x.resource = 'DAGs'))) AS allowed "
    "FROM access_requests r)")
ACCESS_AUDIT_SQL = f"SELECT * FROM {_AUDIT}"
DENIED_REQUESTS_BY_USER_SQL = (
    f"SELECT user_id, resource, count(*) AS denied FROM {_AUDIT} WHERE NOT allowed "
    "GROUP BY user_id, resource")
USER_LOGIN_STATS_SQL = (
    "SELECT a.user_id, a.username, coalesce(l.ok, 0) AS login_count, "
    "coalesce(l.bad, 0) AS failed_login_count, l.last_ok AS last_login_ts, "
    "coalesce(r.roles, []) AS roles FROM accounts a LEFT JOIN (SELECT user_id, "
    "count(*) FILTER (WHERE succeeded) AS ok, count(*) FILTER (WHERE NOT succeeded) AS bad, "
    "max(ts) FILTER (WHERE succeeded) AS last_ok FROM logins GROUP BY user_id) l "
    "ON l.user_id = a.user_id LEFT JOIN (SELECT user_id, list_sort(list(DISTINCT role)) AS roles "
    "FROM user_roles GROUP BY user_id) r ON r.user_id = a.user_id")
DAG_PERMISSIONS_BY_USER_SQL = (
    "WITH p AS (SELECT * FROM " + _PERMS + " WHERE action IN ('can read', 'can edit', "
    "'can delete', 'can create')), d AS (SELECT DISTINCT dag_id FROM task_runs), "
    "x AS (SELECT p.user_id, d.dag_id, p.action FROM p JOIN d ON p.resource = 'DAGs' "
    "OR p.resource = 'DAG:' || d.dag_id) "
    "SELECT user_id, dag_id, bool_or(action = 'can read') AS can_read, "
    "bool_or(action = 'can edit') AS can_edit, bool_or(action = 'can delete') AS can_delete, "
    "bool_or(action = 'can create') AS can_create FROM x GROUP BY user_id, dag_id")
ROLE_MEMBERSHIP_SQL = (
    "SELECT r.role, (SELECT count(DISTINCT ur.user_id) FROM user_roles ur WHERE ur.role = r.role "
    "AND ur.user_id IN " + _ACTIVE + ") AS active_members, (SELECT count(*) FROM (SELECT DISTINCT "
    "action, resource FROM role_grants g WHERE g.role = r.role)) AS grants "
    "FROM (SELECT role FROM user_roles UNION SELECT role FROM role_grants) r")
ACCOUNTS_WITHOUT_ROLES_SQL = (
    "SELECT user_id, username, is_active FROM accounts a WHERE NOT EXISTS "
    "(SELECT 1 FROM user_roles ur WHERE ur.user_id = a.user_id)")
ORPHAN_ROLE_ASSIGNMENTS_SQL = (
    "SELECT DISTINCT user_id, role FROM user_roles ur WHERE NOT EXISTS "
    "(SELECT 1 FROM accounts a WHERE a.user_id = ur.user_id)")
INACTIVE_ACCOUNT_REQUESTS_SQL = (
    "SELECT request_id, user_id, action, resource, ts FROM access_requests WHERE user_id IN "
    "(SELECT user_id FROM accounts WHERE is_active = false)")
ROLE_GRANT_USAGE_SQL = (
    "WITH g AS (SELECT DISTINCT role, action, resource FROM role_grants), q AS (SELECT r.*, 'Public' AS role "
    "FROM access_requests r WHERE user_id IS NULL UNION ALL SELECT r.*, u.role FROM access_requests r JOIN "
    f"(SELECT DISTINCT user_id, role FROM user_roles WHERE user_id IN {_ACTIVE}) u ON u.user_id = r.user_id), "
    "c AS (SELECT g.*, q.request_id, q.user_id, q.ts, count(*) OVER (PARTITION BY q.request_id) AS n FROM q JOIN g "
    "ON g.role = q.role AND g.action = q.action AND (g.resource = q.resource OR (g.resource = 'DAGs' AND "
    "q.resource LIKE 'DAG:%'))) SELECT g.role, g.action, g.resource, count(c.request_id) AS requests, "
    "count(*) FILTER (WHERE c.n = 1) AS needed, count(DISTINCT c.user_id) AS users, max(c.ts) AS last_used_ts "
    "FROM g LEFT JOIN c ON c.role = g.role AND c.action = g.action AND c.resource = g.resource GROUP BY 1, 2, 3")
