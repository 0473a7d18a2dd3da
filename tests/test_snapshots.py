"""Snapshots: staged changes against a sequential replay, merges, diffs and transfer plans."""

from collections import defaultdict

from pyspark.sql import functions as F

from brickyard.operators import snapshots as snap
from brickyard.plans import snapshot_jobs
from brickyard.sources import tables


def replay(head_rows, changes, cache):
    """Sequential reference: apply each branch's changes in (seq, change_id) order."""
    state = defaultdict(dict)
    for r in head_rows:
        state[(r.repo, r.branch)][r.path] = (r.size, r.checksum, r.mtime)
    seen = set()
    for c in sorted(changes, key=lambda c: (c.repo, c.branch, c.seq, c.change_id)):
        if c.change_id in seen:
            continue
        seen.add(c.change_id)
        key = (c.repo, c.branch)
        if key not in state:
            state[key] = {}
        cur = state[key]
        if c.op == "put":
            cur[c.path] = (c.size, c.checksum, c.staged_at)
        elif c.op == "delete":
            cur.pop(c.path, None)
        elif c.op in ("copy", "move"):
            if c.source_path in cur:
                size, ck, _ = cur[c.source_path]
                cur[c.path] = (size, ck, c.staged_at)
            if c.op == "move":
                cur.pop(c.source_path, None)
        elif c.op == "import":
            for uri, size, ck in cache:
                if uri.startswith(c.source_path):
                    cur[c.path + uri[len(c.source_path):]] = (size, ck, c.staged_at)
    return {(k[0], k[1], p): v for k, paths in state.items() for p, v in paths.items()}


def test_staged_changes_match_replay(spark, odd_dir):
    refs = snap.heads(tables.repo_refs(spark, odd_dir))
    head = snap.head_snapshots(tables.repo_refs(spark, odd_dir), tables.snapshot_entries(spark, odd_dir)).select(
        "repo", "branch", "path", "size", "checksum", "mtime"
    )
    changes = tables.object_changes(spark, odd_dir).join(refs.select("repo", "branch"), ["repo", "branch"], "left_semi").collect()
    cache = [(r.object_uri, r.size, r.checksum) for r in tables.store_objects(spark, odd_dir).where(F.col("store") == "brick-cache").collect()]
    want = replay(head.collect(), changes, cache)
    heads_keys = {(r.repo, r.branch) for r in refs.collect()}
    want = {k: v for k, v in want.items() if (k[0], k[1]) in heads_keys}
    got = {(r.repo, r.branch, r.path): (r.size, r.checksum, r.mtime) for r in snapshot_jobs.commit_staged_changes(spark, odd_dir).collect()}
    assert got == want


def test_copy_chains_and_missing_sources(spark):
    head = spark.createDataFrame([("r", "main", "a", 1, "ca", None)], "repo string, branch string, path string, size long, checksum string, mtime timestamp")
    rows = [
        (1, "r", "main", 1, "copy", "b", "a", None, None),
        (2, "r", "main", 2, "move", "c", "b", None, None),
        (3, "r", "main", 3, "copy", "d", "zz", None, None),
        (4, "r", "main", 4, "put", "a", None, 9, "c9"),
        (5, "r", "main", 5, "copy", "e", "c", None, None),
        (6, "r", "main", 6, "delete", "nothing", None, None, None),
    ]
    changes = spark.createDataFrame(rows, "change_id long, repo string, branch string, seq long, op string, path string, source_path string, size long, checksum string").withColumn(
        "staged_at", F.current_timestamp()
    )
    cache = spark.createDataFrame([], "object_uri string, size long, checksum string")
    got = {r.path: (r.size, r.checksum) for r in snap.apply_changes(head, changes, cache).collect()}
    assert got == {"a": (9, "c9"), "c": (1, "ca"), "e": (1, "ca")}


def test_imports_are_not_moved_and_meet_other_changes(spark):
    head = spark.createDataFrame([("r", "main", "in/h", 1, "old", None)], "repo string, branch string, path string, size long, checksum string, mtime timestamp")
    rows = [
        (1, "put", "in/a", None, "early"),
        (2, "import", "in/", "s3://c/1", None),
        (3, "copy", "copied", "in/b", None),
        (4, "delete", "in/a", None, None),
        (5, "import", "in/", "s3://c/2", None),  # the same folder again, and a folder in it
        (6, "import", "in/x/", "s3://c/3", None),
        (7, "put", "in/x/late", None, "late"),
        (8, "import", "other/", "s3://c/2", None),
    ]
    changes = spark.createDataFrame([(i, "r", "main", i, op, path, source, 5, ck) for i, op, path, source, ck in rows], "change_id long, repo string, branch string, seq long, op string, path string, source_path string, size long, checksum string")
    store = ["1a", "1b", "1h", "1x/y", "1x/late", "2b", "2c", "3y", "3z"]
    cache = spark.createDataFrame([(f"s3://c/{o}", 7, o) for o in store], "object_uri string, size long, checksum string")
    named, fresh = snap.next_snapshots(head, changes.withColumn("staged_at", F.current_timestamp()), cache)
    assert {r.path: r.checksum for r in named.collect()} == {"in/h": "1h", "in/b": "2b", "copied": "1b", "in/x/late": "late"}
    assert {r.path: r.checksum for r in fresh.collect()} == {"in/c": "2c", "in/x/y": "3y", "in/x/z": "3z", "other/b": "2b", "other/c": "2c"}


def test_diff_then_apply_gives_right_side(spark, odd_dir):
    left = snap.head_snapshots(tables.repo_refs(spark, odd_dir), tables.snapshot_entries(spark, odd_dir), "main")
    right = snap.head_snapshots(tables.repo_refs(spark, odd_dir), tables.snapshot_entries(spark, odd_dir), "dev")
    repos = {r.repo for r in right.select("repo").distinct().collect()} & {r.repo for r in left.select("repo").distinct().collect()}
    d = {(r.repo, r.path): r for r in snap.diff(left, right, ["repo"]).collect()}
    state = {(r.repo, r.path): r.checksum for r in left.collect() if r.repo in repos}
    for (repo, path), ch in d.items():
        if ch.change == "removed":
            del state[(repo, path)]
        else:
            state[(repo, path)] = ch.right_checksum
    assert state == {(r.repo, r.path): r.checksum for r in right.collect() if r.repo in repos}


def test_merge_outcomes(spark):
    cols = "repo string, path string, size long, checksum string"
    base = spark.createDataFrame([("r", "same", 1, "a"), ("r", "src", 1, "a"), ("r", "dst", 1, "a"), ("r", "both", 1, "a"), ("r", "del", 1, "a")], cols)
    source = spark.createDataFrame([("r", "same", 1, "a"), ("r", "src", 2, "b"), ("r", "dst", 1, "a"), ("r", "both", 3, "c"), ("r", "new", 4, "n")], cols)
    dest = spark.createDataFrame([("r", "same", 1, "a"), ("r", "src", 1, "a"), ("r", "dst", 5, "d"), ("r", "both", 6, "e"), ("r", "del", 1, "a")], cols)
    got = {r.path: (r.outcome, r.checksum) for r in snap.three_way_merge(base, source, dest).collect()}
    assert got == {"same": ("same", "a"), "src": ("source", "b"), "dst": ("dest", "d"), "both": ("conflict", None), "del": ("source", None), "new": ("source", "n")}
    wins = {r.path: r.outcome for r in snap.three_way_merge(base, source, dest, strategy="dest-wins").collect()}
    assert wins["both"] == "dest"


def test_second_sync_plans_nothing(spark, odd_dir):
    objs = tables.store_objects(spark, odd_dir)
    src = objs.where(F.col("store") == "brick-cache")
    dst = objs.where(F.col("store") == "brick-mirror")
    plan = snap.plan_transfer(src, dst)
    after = plan.where(F.col("action").isin("copy", "skip")).select("path", "size", "checksum")
    again = snap.plan_transfer(src, after)
    assert again.where(F.col("action") != "skip").count() == 0
    filtered = snap.plan_transfer(src, dst, filters=[("exclude", "files/md5/0*/**")])
    assert filtered.where(F.col("path").startswith("files/md5/0") & (F.col("action") != "exclude")).count() == 0


def test_merge_base_and_history(spark, odd_dir):
    commits = {r.commit_id: r for r in tables.repo_commits(spark, odd_dir).collect()}

    def ancestors(c):
        out, stack = set(), [c]
        while stack:
            x = stack.pop()
            if x in out or x not in commits:
                continue
            out.add(x)
            stack.extend(commits[x].parents)
        return out

    heads = {(r.repo, r.branch): r.commit_id for r in tables.repo_refs(spark, odd_dir).collect()}
    want = {}
    for (repo, branch), c in heads.items():
        if branch == "main" and (repo, "dev") in heads:
            common = ancestors(c) & ancestors(heads[(repo, "dev")])
            parents = {p for x in common for p in commits[x].parents}
            cands = [x for x in common if x not in parents]
            if cands:
                want[repo] = min(cands, key=lambda x: (-commits[x].created_at.timestamp(), x))
    got = {r.repo: r.commit_id for r in snapshot_jobs.merge_base(spark, odd_dir).collect()}
    assert got == want
    hist = snapshot_jobs.commit_history(spark, odd_dir).collect()
    for (repo, branch), c in heads.items():
        rows = sorted((r.pos, r.commit_id) for r in hist if r.repo == repo and r.branch == branch)
        expect = sorted(ancestors(c), key=lambda x: (-commits[x].created_at.timestamp(), x))
        assert [cid for _, cid in rows] == expect


def test_listing_pages_match_python(spark, odd_dir):
    listing = snap.head_snapshots(tables.repo_refs(spark, odd_dir), tables.snapshot_entries(spark, odd_dir), "main")
    rows = listing.collect()
    full = snap.list_objects(listing, prefix="brick/", delimiter="/").collect()
    names = defaultdict(set)
    for r in rows:
        if r.path.startswith("brick/"):
            rest = r.path[len("brick/"):]
            names[r.repo].add("brick/" + rest.split("/")[0] + "/" if "/" in rest else r.path)
    assert {(r.repo, r.name) for r in full} == {(k, n) for k, v in names.items() for n in v}
    page = snap.list_objects(listing, prefix="brick/", delimiter="/", after="brick/b", amount=3).collect()
    want = {(k, n) for k, v in names.items() for n in sorted(x for x in v if x.encode() > b"brick/b")[:3]}
    assert {(r.repo, r.name) for r in page} == want


def test_merge_keeps_objects_without_checksum(spark):
    from brickyard.sinks.snapshots import merge_snapshot

    columns = "repo string, path string, size long, checksum string"
    base = spark.createDataFrame([("r", "gone", 1, "x"), ("r", "kept", 1, None)], columns)
    source = spark.createDataFrame([("r", "kept", 1, None), ("r", "new", 2, None)], columns)
    merged = merge_snapshot(snap.three_way_merge(base, source, base), None)
    assert sorted(r.path for r in merged.collect()) == ["kept", "new"]
