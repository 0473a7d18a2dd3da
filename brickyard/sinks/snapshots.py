"""Snapshot sinks: new commits from snapshots, merge commits, and carrying out transfer plans."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.session import broadcast_if_small, checkpoint_counted, materialize


class MergeConflictError(RuntimeError):
    """A merge without a strategy met conflicting changes, so no merge commit is written."""


def _content_digest(snapshot: DataFrame, key: list[str]) -> DataFrame:
    """Order-independent digest of each snapshot: a sum of per-entry hashes, aggregated before shuffling."""
    h = F.xxhash64("path", "size", "checksum")
    return snapshot.groupBy(*key).agg(F.sum(h.cast("decimal(38,0)")).cast("string").alias("_digest"), F.count(F.lit(1)).alias("_n"))


def commit_snapshots(next_snapshot: DataFrame, refs: DataFrame, message: str, committer: str, created_at: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New commits for branches' next snapshots, each with the branch head as parent.

    `next_snapshot(repo, branch, path, size, checksum, mtime)`; `refs(repo, branch, commit_id)`.
    Returns (commits, snapshot entries, moved refs). The commit id is a SHA-256 of the parent,
    branch and content digest, so writing the same change twice yields the same commit.
    """
    key = ["repo", "branch"]
    digest = _content_digest(next_snapshot, key)
    heads = refs.select(*key, F.col("commit_id").alias("parent"))
    commits, n_commits = checkpoint_counted(heads.join(digest, key, "left").select(
        *key,
        F.sha2(F.concat_ws("|", "parent", "branch", F.coalesce("_digest", F.lit("0"))), 256).alias("commit_id"),
        "parent",
    ))
    new_commits = commits.select(
        "commit_id", "repo", F.array("parent").alias("parents"), F.lit(committer).alias("committer"), F.lit(message).alias("message"),
        F.create_map().cast("map<string,string>").alias("metadata"), F.to_timestamp(F.lit(created_at)).alias("created_at"),
    )
    entries = next_snapshot.join(broadcast_if_small(commits.select(*key, "commit_id"), n_commits), key).select(
        "commit_id", "path", "size", "checksum", F.col("mtime"),
    )
    moved = commits.select("repo", "branch", "commit_id")
    return new_commits, entries, moved


def merge_snapshot(merged: DataFrame, strategy: str | None) -> DataFrame:
    """The snapshot a merge commit would hold: paths whose chosen side has them. Refuses on conflicts without a strategy."""
    if strategy is None and not merged.where(F.col("outcome") == "conflict").isEmpty():
        raise MergeConflictError("conflicting changes; choose 'source-wins' or 'dest-wins'")
    return merged.where("present").drop("present")


def _copy_partition(source_root: str, dest_root: str):
    def run(batches):
        import pyarrow.fs as pafs

        src_fs, src_base = pafs.FileSystem.from_uri(source_root) if "://" in source_root else (pafs.LocalFileSystem(), source_root)
        dst_fs, dst_base = pafs.FileSystem.from_uri(dest_root) if "://" in dest_root else (pafs.LocalFileSystem(), dest_root)
        for pdf in batches:
            status, messages = [], []
            for path, action in zip(pdf["path"], pdf["action"]):
                try:
                    if action in ("copy", "move"):
                        target = f"{dst_base.rstrip('/')}/{path}"
                        parent = os.path.dirname(target)
                        tmp = f"{parent}/.{os.path.basename(target)}.partial"
                        dst_fs.create_dir(parent, recursive=True)
                        with src_fs.open_input_stream(f"{src_base.rstrip('/')}/{path}", compression=None) as inp, dst_fs.open_output_stream(tmp, compression=None) as out:
                            while True:
                                chunk = inp.read(8 << 20)
                                if not chunk:
                                    break
                                out.write(chunk)
                        dst_fs.move(tmp, target)
                    status.append("done")
                    messages.append(None)
                except Exception as exc:  # one failed object is reported, the others go on
                    status.append("error")
                    messages.append(str(exc)[:500])
            yield pd.DataFrame({"path": pdf["path"], "action": pdf["action"], "status": status, "message": messages})

    return run


RESULT_SCHEMA = "path string, action string, status string, message string"


def execute_transfer(plan: DataFrame, source_root: str, dest_root: str, partitions: int | None = None) -> DataFrame:
    """Carry out the copies of a transfer plan; one result row per object.

    Copies run in parallel, each written under a hidden temporary name and renamed into place, so a
    retried task simply writes again. This library never removes files it did not create, so the
    plan's deletions ('delete', 'delete_source' and the sources of moves) are returned with status
    'pending' for the store's own tooling to carry out once every copy is done; they come from a
    plan made on a complete destination listing. Skipped and excluded paths are reported as done.
    """
    spark = plan.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    # The plan is fixed as a dry-run table first: its listings must not be re-read while files change.
    plan = materialize(plan)
    work = plan.where(F.col("action").isin("copy", "move")).repartition(n, "path")
    copied = materialize(work.mapInPandas(_copy_partition(source_root, dest_root), RESULT_SCHEMA))
    pending = plan.where(F.col("action").isin("delete", "delete_source")).select(
        "path", "action", F.lit("pending").alias("status"), F.lit(None).cast("string").alias("message")
    )
    untouched = plan.where(F.col("action").isin("skip", "exclude")).select(
        "path", "action", F.lit("done").alias("status"), F.lit(None).cast("string").alias("message")
    )
    return copied.unionByName(pending).unionByName(untouched)
