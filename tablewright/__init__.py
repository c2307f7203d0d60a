"""tablewright: everyday data-pipeline jobs written as Spark DataFrame plans.

The library reads raw feeds (customers, purchases, car listings), cleans them,
joins and aggregates them, publishes versioned snapshots, loads constraint-checked
tables, profiles columns, and reports on task-run logs, dataset update events and
access grants.  Every job is a plain function from a SparkSession and paths to a
DataFrame, so Catalyst plans the whole job and the work scales with the cluster.
"""

__all__ = ["session"]
