"""Permissions from accounts, role assignments and role grants.

Permissions only add: a user holds the union of its roles' grants, with no
inheritance between roles.  An account is active unless ``is_active`` is
false (null means the default, true), and inactive accounts hold nothing.
Anonymous requests act with the ``Public`` role.  A grant on the class
``DAGs`` covers every ``DAG:<id>`` resource; a grant on one ``DAG:<id>``
covers that pipeline alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import join_spread

PUBLIC_ROLE = "Public"
PIPELINE_CLASS = "DAGs"
PIPELINE_PREFIX = "DAG:"
PIPELINE_ACTIONS = {"can read": "can_read", "can edit": "can_edit",
                    "can delete": "can_delete", "can create": "can_create"}


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Account ids whose ``is_active`` is not false."""
    return accounts.where(F.coalesce(F.col("is_active"), F.lit(True))).select("user_id")


def user_roles(assignments: DataFrame) -> DataFrame:
    """Distinct (user_id, role) assignments."""
    return assignments.select("user_id", "role").distinct()


def alike_accounts(accounts: DataFrame, assignments: DataFrame) -> DataFrame:
    """(user_id, like) for active accounts with roles; ``like`` is the smallest account that has exactly the same roles."""
    held = (user_roles(assignments).join(active_accounts(accounts), "user_id", "left_semi")
            .groupBy("user_id").agg(F.array_sort(F.collect_list("role")).alias("roles")))
    return held.join(held.groupBy("roles").agg(F.min("user_id").alias("like")), "roles").select("user_id", "like")


def role_grants(grants: DataFrame) -> DataFrame:
    """Distinct (role, action, resource) grants."""
    return grants.select("role", "action", "resource").distinct()


def effective_permissions(accounts: DataFrame, assignments: DataFrame,
                          grants: DataFrame) -> DataFrame:
    """Distinct (user_id, action, resource) held by active accounts through their roles."""
    roles = user_roles(assignments).join(active_accounts(accounts), "user_id", "left_semi")
    return roles.join(role_grants(grants), "role").select("user_id", "action", "resource").distinct()


def label_requests(requests: DataFrame, accounts: DataFrame, assignments: DataFrame,
                   grants: DataFrame, busy_users: dict | None = None) -> DataFrame:
    """Add ``allowed`` to each request: does one of its roles hold a grant that covers it?

    Roles are gathered by user, and by action and resource, so no table of
    users and their permissions is built and the joins never multiply requests.
    With ``busy_users``, as ``hot_keys`` finds them, the requests of each of these
    users and the anonymous ones are spread over several tasks.
    """
    held = (user_roles(assignments).join(active_accounts(accounts), "user_id", "left_semi")
            .groupBy("user_id").agg(F.collect_list("role").alias("_held")))
    given = role_grants(grants).groupBy("action", "resource").agg(F.collect_list("role").alias("_exact"))
    by_class = given.where(F.col("resource") == PIPELINE_CLASS).select("action", F.col("_exact").alias("_by_class"))
    roles = F.when(F.col("user_id").isNull(), F.array(F.lit(PUBLIC_ROLE))).otherwise(F.col("_held"))
    allowed = (F.coalesce(F.arrays_overlap(roles, "_exact"), F.lit(False))
               | (F.coalesce(F.col("resource").startswith(PIPELINE_PREFIX), F.lit(False))
                  & F.coalesce(F.arrays_overlap(roles, "_by_class"), F.lit(False))))
    known = (requests.join(held, "user_id", "left") if busy_users is None
             else join_spread(requests, held, "user_id", busy_users, "left"))
    return (known.join(given, ["action", "resource"], "left")
            .join(by_class, "action", "left").withColumn("allowed", allowed).drop("_held", "_exact", "_by_class"))


def covering_grants(requests: DataFrame, accounts: DataFrame, assignments: DataFrame,
                    grants: DataFrame) -> DataFrame:
    """(request_id, user_id, ts, role, action, resource) for every grant that covers a request."""
    roles = user_roles(assignments).join(active_accounts(accounts), "user_id", "left_semi")
    known = requests.join(roles, "user_id").select("request_id", "user_id", "ts", "action", "resource", "role")
    anonymous = requests.where(F.col("user_id").isNull()).select(
        "request_id", "user_id", "ts", "action", "resource", F.lit(PUBLIC_ROLE).alias("role"))
    targets = F.when(F.col("resource").startswith(PIPELINE_PREFIX), F.array("resource", F.lit(PIPELINE_CLASS))) \
        .otherwise(F.array("resource"))
    return (known.unionByName(anonymous).withColumn("resource", F.explode(targets))
            .join(grants, ["role", "action", "resource"]))


def pair_with_every(left: DataFrame, right: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every (left row, right row) pair, for results that are such a product.

    Right rows are spread over ``buckets`` (by default as many as shuffles have
    partitions) by hash and each left row is
    replicated once per bucket, so an equi-join on the bucket spreads the
    product evenly over tasks without broadcasting either side.
    """
    buckets = buckets or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = right.withColumn("_b", F.pmod(F.xxhash64(*right.columns), F.lit(buckets)))
    l = left.withColumn("_b", F.explode(F.sequence(F.lit(0).cast("long"),
                                                   F.lit(buckets - 1).cast("long"))))
    return l.join(r, "_b").drop("_b")


def pipeline_action_flags(perms: DataFrame) -> list[Column]:
    return [F.bool_or(F.col("action") == F.lit(a)).alias(name)
            for a, name in PIPELINE_ACTIONS.items()]
