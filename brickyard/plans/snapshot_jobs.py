"""Snapshot and transfer jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators import retention
from brickyard.operators import snapshots as snap
from brickyard.session import materialize, scratch_path
from brickyard.sinks.repository import publish
from brickyard.sinks.snapshots import commit_snapshots
from brickyard.sinks.trees import new_tree, sync_tree
from brickyard.sources import tables

CACHE_STORE = "brick-cache"
MIRROR_STORE = "brick-mirror"
COMMITTER = "brickyard"
COMMITTED_AT = "2024-07-01 00:00:00"  # the reference time of the jobs; commits do not depend on when they run
DEPOT, DEPOT_COPY = "depot", "depot-copy"
LEFTOVERS = [("exclude", "**.tmp")]


def _heads(spark, data_dir, branch=None):
    return snap.head_snapshots(tables.repo_refs(spark, data_dir), tables.snapshot_entries(spark, data_dir), branch)


def snapshot_at(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.snapshot_at(tables.repo_refs(spark, data_dir), tables.snapshot_entries(spark, data_dir))


def list_objects_prefix(spark: SparkSession, data_dir: str, prefix: str = "brick/", delimiter: str = "/", after: str = "", amount: int | None = None) -> DataFrame:
    return snap.list_objects(_heads(spark, data_dir, "main"), prefix=prefix, delimiter=delimiter, after=after, amount=amount).select(
        "repo", "name", "kind", "size", "checksum"
    )


def storage_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.storage_size(_heads(spark, data_dir, "main")).select("repo", "prefix", "objects", "bytes")


def snapshot_diff(spark: SparkSession, data_dir: str, left: str = "main", right: str = "dev") -> DataFrame:
    return snap.diff(_heads(spark, data_dir, left), _heads(spark, data_dir, right), ["repo"])


def commit_history(spark: SparkSession, data_dir: str, after: int | None = None, amount: int | None = None) -> DataFrame:
    return snap.commit_history(tables.repo_refs(spark, data_dir), tables.repo_commits(spark, data_dir), after=after, amount=amount)


def merge_base(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.merge_base(tables.repo_refs(spark, data_dir), tables.repo_commits(spark, data_dir))


def three_way_merge(spark: SparkSession, data_dir: str, strategy: str | None = None) -> DataFrame:
    """Merge of dev (source) into main (dest) from their merge base, per repository."""
    refs = tables.repo_refs(spark, data_dir)
    entries = snap.snapshots(tables.snapshot_entries(spark, data_dir))
    dest = snap.heads(refs, "main").select("repo", "commit_id")
    source = snap.heads(refs, "dev").select("repo", "commit_id")
    repos = dest.join(source, "repo", "left_semi").select("repo")
    base = snap.merge_base(refs, tables.repo_commits(spark, data_dir)).join(repos, "repo", "left_semi")

    def listing(commits):
        return commits.join(repos, "repo", "left_semi").join(entries, "commit_id").select("repo", "path", "size", "checksum")

    return snap.three_way_merge(listing(base), listing(source), listing(dest), strategy=strategy).drop("present")


def _store(spark, data_dir, name):
    return tables.store_objects(spark, data_dir).where(F.col("store") == name)


def check_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.compare_stores(_store(spark, data_dir, CACHE_STORE), _store(spark, data_dir, MIRROR_STORE))


def sync_stores(spark: SparkSession, data_dir: str, mode: str = "sync", filters=None) -> DataFrame:
    return snap.plan_transfer(_store(spark, data_dir, CACHE_STORE), _store(spark, data_dir, MIRROR_STORE), mode=mode, filters=filters)


def repo_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects, bytes and distinct checksums of every commit's snapshot."""
    entries = snap.snapshots(tables.snapshot_entries(spark, data_dir))
    per = entries.groupBy("commit_id").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"), F.countDistinct("checksum").alias("distinct_checksums")
    )
    return tables.repo_commits(spark, data_dir).select("commit_id", "repo", "created_at").join(per, "commit_id", "left").select(
        "commit_id",
        "repo",
        "created_at",
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("distinct_checksums", F.lit(0)).cast("bigint").alias("distinct_checksums"),
    )


def _staged(spark, data_dir, branches):
    """Heads and staged changes of the given branches, and the objects that can be imported."""
    key = ["repo", "branch"]
    head = _heads(spark, data_dir).join(branches, key, "left_semi").select(*key, "path", "size", "checksum", "mtime")
    changes = tables.object_changes(spark, data_dir).dropDuplicates(["change_id"]).join(branches, key, "left_semi")
    return head, changes, _store(spark, data_dir, CACHE_STORE).select("object_uri", "size", "checksum")


def commit_staged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next snapshot of every branch after applying its staged changes to its head."""
    refs = snap.heads(tables.repo_refs(spark, data_dir))
    return snap.apply_changes(*_staged(spark, data_dir, refs.select("repo", "branch"))).select("repo", "branch", "path", "size", "checksum", "mtime")


def _files(spark, data_dir, store):
    """Files with their content; a file that can't be read has neither content, size nor checksum."""
    body = F.col("body")
    return tables.sync_files(spark, data_dir).where(F.col("store") == store).select(
        "path", F.octet_length(body).cast("long").alias("size"), F.md5(body).alias("checksum"), "modified_time", "body"
    )


def sync_preview(spark: SparkSession, data_dir: str, filters=LEFTOVERS) -> DataFrame:
    """What a sync of the depot would do to each path when files are compared by time, by checksum, or not at all."""
    source, dest = _files(spark, data_dir, DEPOT), _files(spark, data_dir, DEPOT_COPY)
    rules = {"by_time": {"checksum": False, "times": True}, "by_checksum": {}, "ignore_times": {"ignore_times": True}}
    plans = [
        snap.plan_transfer(source, dest, filters=filters, delete_excluded=True, **options).select("path", F.col("action").alias(name))
        for name, options in rules.items()
    ]
    return plans[0].join(plans[1], "path").join(plans[2], "path")


def sync_results(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Sync the depot to a tree that starts as its copy, as often as `runs` says: one result per run and path.

    Each run works on what the one before left, so after the first only files that can't be read are tried again.
    """
    tree = new_tree(spark)
    tree.write(_files(spark, data_dir, DEPOT_COPY).where("body is not null"))
    source = _files(spark, data_dir, DEPOT)
    results = [sync_tree(source, tree).select(F.lit(n + 1).alias("run"), "path", "action", "result", "bytes", "checksum") for n in range(runs)]
    return reduce(DataFrame.union, results)


def browse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What differs between main and dev, folder by folder."""
    return snap.browse(snapshot_diff(spark, data_dir))


def merge_commit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge dev into main in every repository, publish the merge commits, and show each main branch afterwards.

    Nothing is written for a repository with a conflict or without anything new. The repository tables go to `path`, a
    new folder by default; a second run there finds its commits and adds none.
    """
    path = path or scratch_path(spark, "repository")
    refs, entries = tables.repo_refs(spark, data_dir), tables.snapshot_entries(spark, data_dir)
    merges, snapshot = snap.merge_branches(refs, tables.repo_commits(spark, data_dir), entries)
    merged = merges.where("status = 'merged'")
    commits = merged.select(
        "commit_id", "repo", F.array("old_head", "source_head").alias("parents"), F.lit(COMMITTER).alias("committer"),
        F.lit("Merge dev into main").alias("message"), F.create_map().cast("map<string,string>").alias("metadata"),
        F.to_timestamp(F.lit(COMMITTED_AT)).alias("created_at"),
    )
    heads = publish(path, commits, snapshot, merged.select("repo", F.lit("main").alias("branch"), "commit_id"), snap.heads(refs))
    # Read back what is there now: new commits from the repository, old heads from their snapshots.
    written = spark.read.parquet(f"{path}/commits").select("commit_id", F.col("parents")[0].alias("parent_1"), F.col("parents")[1].alias("parent_2"))
    listed = snap.snapshots(entries).select("commit_id", "path", "size", "checksum")
    listed = listed.union(spark.read.parquet(f"{path}/entries").select(*listed.columns))
    mains = heads.where("branch = 'main'").join(merges.select("repo", "status"), "repo")
    return mains.join(written, "commit_id", "left").join(listed, "commit_id", "left").select(
        "repo", "status", "commit_id", "parent_1", "parent_2", "path", "size", "checksum"
    )


def staged_commits(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Commit the staged changes of every branch that has some, move the branches, and describe each commit.

    The repository tables go to `path`, a new folder by default. Branches whose changes were committed there before are
    left alone: a commit's id follows from its parent and content, and no branch moves twice.
    """
    path = path or scratch_path(spark, "repository")
    refs = snap.heads(tables.repo_refs(spark, data_dir))
    key = ["repo", "branch"]
    changed = materialize(refs.join(tables.object_changes(spark, data_dir).select(*key).distinct(), key, "left_semi"))
    before, changes, cache = _staged(spark, data_dir, changed.select(*key))
    named, fresh = snap.next_snapshots(before, changes, cache)
    after = named.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True)))
    commits, entries, moved = commit_snapshots(after, changed, "Apply staged changes", COMMITTER, COMMITTED_AT)
    publish(path, commits, entries, moved, refs)
    # Fresh paths are on no head, so they are added without a comparison.
    kinds = snap.diff(before, named, key).groupBy(*key).agg(*[F.count_if(F.col("change") == c).alias(c) for c in ("added", "changed", "removed")])
    sizes = after.groupBy(*key).agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"), F.count_if("fresh").alias("fresh"))
    rows = changed.withColumnRenamed("commit_id", "parent").join(sizes, key, "left").join(kinds, key, "left")
    rows = rows.withColumn("added", F.coalesce("added", F.lit(0)) + F.coalesce("fresh", F.lit(0)))
    counts = ["objects", "bytes", "added", "changed", "removed"]
    return rows.select(*key, "parent", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def expired_objects(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the list of stored objects that no branch head and no commit of the last 14 days needs; deletes nothing."""
    found = retention.expired_objects(tables.repo_refs(spark, data_dir), tables.repo_commits(spark, data_dir), tables.snapshot_entries(spark, data_dir))
    path = path or scratch_path(spark, "expired-objects")
    found.write.parquet(path)
    return spark.read.parquet(path)


def file_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who last changed each file at each branch head, and when."""
    return retention.file_origins(tables.repo_refs(spark, data_dir), tables.repo_commits(spark, data_dir), tables.snapshot_entries(spark, data_dir))
