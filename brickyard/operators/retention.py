"""Where the files at branch heads come from, and which stored objects nothing recent needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.operators.snapshots import heads, snapshots
from brickyard.session import checkpoint_counted


def expired_objects(refs: DataFrame, commits: DataFrame, entries: DataFrame, keep_days: int = 14) -> DataFrame:
    """`physical_address, size, commits, last_used` of objects that neither a branch head nor a recent commit lists.

    A commit is recent when it is at most `keep_days` older than the latest one, whether or not a branch reaches it.
    """
    since = commits.agg((F.max("created_at") - F.make_dt_interval(F.lit(keep_days))).alias("since")).scalar()
    known = commits.select("commit_id", "created_at", (F.col("created_at") >= since).alias("kept"))
    pointed = refs.select("commit_id", F.lit(None).cast("timestamp").alias("created_at"), F.lit(True).alias("kept"))
    ages = known.union(pointed).groupBy("commit_id").agg(F.max("created_at").alias("created_at"), F.bool_or("kept").alias("kept"))
    listed = entries.groupBy("physical_address", "commit_id").agg(F.max("size").alias("size"))
    objects = listed.join(ages, "commit_id", "left").groupBy("physical_address").agg(
        F.max("size").alias("size"), F.count(F.lit(1)).alias("commits"), F.max("created_at").alias("last_used"),
        F.coalesce(F.bool_or("kept"), F.lit(False)).alias("kept"),
    )
    return objects.where("not kept").drop("kept")


def file_origins(refs: DataFrame, commits: DataFrame, entries: DataFrame) -> DataFrame:
    """For every file at each branch head, the commit that gave it its present content, and whether that added or changed it.

    Each file of a commit points to the first parent with the same content at the same path. Following a pointer
    doubles its reach every round, so a thousand commits without a change take ten rounds. What still moves after as many
    steps as there are commits goes in a circle, and has no origin.
    """
    known = commits.dropDuplicates(["commit_id"])
    parents = known.select("commit_id", F.posexplode("parents").alias("nth", "parent"))
    files = snapshots(entries).select("commit_id", "path", "checksum")
    older = files.toDF("parent", "path", "old")
    same = F.when(F.col("checksum") == F.col("old"), F.struct("nth", "parent"))
    before = files.join(parents, "commit_id").join(older, ["parent", "path"]).groupBy("commit_id", "path").agg(F.min(same)["parent"].alias("same_in"), F.lit("changed").alias("change"))
    walked, left = checkpoint_counted(
        files.join(before, ["commit_id", "path"], "left").select(
            "commit_id", "path", F.coalesce("same_in", "commit_id").alias("origin"), F.coalesce("change", F.lit("added")).alias("change"), F.col("same_in").isNull().alias("settled")
        ),
        ~F.col("settled"),
    )
    n_commits, steps = known.count(), 1
    while left and steps <= n_commits:
        ahead = walked.toDF("origin", "path", "next_origin", "next_change", "next_settled")
        moved = walked.where("not settled").join(ahead, ["origin", "path"]).select("commit_id", "path", "next_origin", "next_change", "next_settled")
        walked, left = checkpoint_counted(walked.where("settled").union(moved), ~F.col("settled"))
        steps *= 2
    found = heads(refs).select("repo", "branch", "commit_id").join(walked, "commit_id").select(
        "repo", "branch", "path", F.when(F.col("settled"), F.col("origin")).alias("commit_id"), F.when(F.col("settled"), F.col("change")).alias("change")
    )
    return found.join(known.select("commit_id", "committer", "created_at", "message"), "commit_id", "left").select(
        "repo", "branch", "path", "commit_id", "committer", "created_at", "message", "change"
    )
