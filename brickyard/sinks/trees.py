"""Mirror files from a table into a file tree of the job's own.

A transfer runs in two phases: the plan is stored first, then copies run, and deletions start only once every copy has
ended. A file is written under a temporary name outside the tree and moved into place, so that a retried task does no
harm and no reader sees half a file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators.snapshots import plan_transfer
from brickyard.session import materialize, scratch_path
from brickyard.sources.store import open_root, scan_objects

RESULT = "path string, action string, result string, bytes long, message string"


def _inside(path: str) -> str:
    """A path that cannot leave the tree."""
    if not path or any(part in ("", ".", "..") for part in path.split("/")):
        raise ValueError(f"not a path below a tree: {path!r}")
    return path


@dataclass(frozen=True)
class OwnTree:
    """A file tree that `new_tree` made in this run; only such a tree is ever deleted from."""

    root: str

    def files(self, spark: SparkSession) -> DataFrame:
        """path, size, checksum and modified_time of all files that are there now."""
        return materialize(scan_objects(spark, f"{self.root}/files"))

    def write(self, rows: DataFrame) -> DataFrame:
        """Write the `body` of every row to its `path`; a NULL body can't be read, and its row is an error."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            files, base = open_root(self.root)
            files.create_dir(f"{base}/parts", recursive=True)
            for batch in batches:
                for path, body in zip(batch["path"], batch["body"]):
                    try:
                        if body is None:
                            raise ValueError("the source can't be read")
                        target, part = f"{base}/files/{_inside(path)}", f"{base}/parts/{uuid.uuid4().hex}"
                        files.create_dir(target.rpartition("/")[0], recursive=True)
                        with files.open_output_stream(part, compression=None) as out:
                            out.write(body)
                        files.move(part, target)
                        row = (path, "copy", "done", len(body), None)
                    except (OSError, ValueError) as problem:  # one failed object stops no other
                        row = (path, "copy", "error", 0, str(problem)[:500])
                    yield pd.DataFrame([row], columns=["path", "action", "result", "bytes", "message"])

        return materialize(rows.select("path", "body").mapInPandas(run, RESULT))

    def delete(self, rows: DataFrame) -> DataFrame:
        """Delete the files at every `path`; one that is gone already, as after a retry, counts as deleted."""

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            files, base = open_root(self.root)
            for batch in batches:
                for path in batch["path"]:
                    try:
                        files.delete_file(f"{base}/files/{_inside(path)}")
                        problem = None
                    except FileNotFoundError:
                        problem = None
                    except (OSError, ValueError) as found:
                        problem = str(found)[:500]
                    row = (path, "delete", "error" if problem else "done", 0, problem)
                    yield pd.DataFrame([row], columns=["path", "action", "result", "bytes", "message"])

        return materialize(rows.select("path").mapInPandas(run, RESULT))


def new_tree(spark: SparkSession) -> OwnTree:
    """An empty tree in a new folder of the session's shared folder."""
    return OwnTree(scratch_path(spark, "tree"))


def sync_tree(source: DataFrame, tree: OwnTree, **options) -> DataFrame:
    """Make the tree hold what `source(path, size, checksum, modified_time, body)` lists: a result per path on either side.

    `options` are those of `plan_transfer`. Returns path, action, result, bytes copied, an error's message, and the
    checksum of the tree's file afterwards, NULL if there is none.
    """
    spark = source.sparkSession
    path = scratch_path(spark, "transfer-plan")
    plan_transfer(source.drop("body"), tree.files(spark), **options).write.parquet(path)
    plan = spark.read.parquet(path)
    chosen = lambda action: plan.where(F.col("action") == action).select("path")
    copied = tree.write(source.select("path", "body").join(chosen("copy"), "path", "left_semi"))
    deleted = tree.delete(chosen("delete"))
    rest = plan.where(~F.col("action").isin("copy", "delete")).selectExpr("path", "action", "'done' result", "0L bytes", "cast(null as string) message")
    after = tree.files(spark).select("path", "checksum")
    return copied.union(deleted).union(rest).join(after, "path", "left")
