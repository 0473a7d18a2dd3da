"""A versioned repository as tables in one folder: commits, snapshot entries and branch heads.

Publishing goes in a fixed order: commit rows and snapshots first, and only then a new version of the heads that point
to them. A run that stops half-way leaves rows that no branch refers to, and a second run doesn't write them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.session import materialize, path_exists
from brickyard.sinks.tables import read_current, write_new_version


def append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose key the table doesn't have yet."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = materialize(rows.join(spark.read.parquet(path).select(key).distinct(), key, "left_anti"))
    rows.write.mode("append").parquet(path)


def publish(path: str, commits: DataFrame, entries: DataFrame, moved: DataFrame, heads: DataFrame) -> DataFrame:
    """Write new commits with their snapshots, then move branches to them; returns all heads afterwards.

    `moved(repo, branch, commit_id)` are the branches that change; `heads` are those of all branches so far, for a
    repository folder that has none yet.
    """
    spark = commits.sparkSession
    append_new(entries, f"{path}/entries", "commit_id")
    append_new(commits, f"{path}/commits", "commit_id")
    key = ["repo", "branch"]
    before = read_current(spark, f"{path}/heads") if path_exists(spark, f"{path}/heads") else heads.select(*key, "commit_id")
    after = before.join(moved.select(*key, F.col("commit_id").alias("new")), key, "left")
    write_new_version(after.select(*key, F.coalesce("new", "commit_id").alias("commit_id")), f"{path}/heads")
    return read_current(spark, f"{path}/heads")
