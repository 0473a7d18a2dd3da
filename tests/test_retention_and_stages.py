"""Outdated stages, expired objects and file origins against plain Python."""

from collections import defaultdict
from datetime import datetime, timedelta

from brickyard.operators import retention, stages
from brickyard.plans import catalog_jobs, snapshot_jobs
from brickyard.sources import tables
from brickyard.sources.locks import frozen_stages, read_locks


def outdated_in_python(entries, frozen):
    """`entries`: (ref, stage, side, path, hash, repo)."""
    found = {}
    for ref in {e[0] for e in entries}:
        outs = [(s, p, h) for r, s, side, p, h, _ in entries if r == ref and side == "out"]
        deps = [(s, p, h) for r, s, side, p, h, repo in entries if r == ref and side == "dep" and repo is None and (r, s) not in frozen]
        changed, uses = defaultdict(set), defaultdict(set)
        for s, p, h in deps:
            hashes = [made for other, path, made in outs if other != s and path == p]
            if hashes and (h is None or h not in hashes):
                changed[s].add(p)
            for other, path, _ in outs:
                if other != s and (ref, other) not in frozen and (p == path or p.startswith(path + "/") or path.startswith(p + "/")):
                    uses[other].add(s)
        level, distance, seen = set(changed), 0, set()
        while level:
            found |= {(ref, s): (len(changed.get(s, ())), distance) for s in level}
            seen |= level
            level, distance = {b for a in level for b in uses[a]} - seen, distance + 1
    return found


def origins_in_python(refs, commits, entries):
    files = defaultdict(dict)
    for r in entries:
        files[r.commit_id][r.path] = r.checksum
    found = {}
    for repo, branch, head in refs:
        for path, checksum in files[head].items():
            at, seen = head, set()
            while at and at not in seen:
                seen.add(at)
                parents = commits[at].parents if at in commits else []
                following = next((p for p in parents if files[p].get(path) == checksum), None)
                if following is None:
                    c = commits.get(at)
                    change = "changed" if any(path in files[p] for p in parents) else "added"
                    found[repo, branch, path] = (at, c and c.committer, c and c.created_at, c and c.message, change)
                at = following
            found.setdefault((repo, branch, path), (None,) * 5)
    return found


def test_outdated_stages(spark, odd_dir, sf_dir):
    for folder in (odd_dir, sf_dir):
        entries = [(r.ref, r.stage, r.side, r.path, r.effective_hash, r.repo) for r in catalog_jobs.stage_files(spark, folder).collect()]
        frozen = {tuple(r) for r in frozen_stages(read_locks(tables.lock_files(spark, folder))).collect()}
        found = catalog_jobs.outdated_stages(spark, folder).collect()
        assert {(r.ref, r.stage): (r.changed_inputs, r.distance) for r in found} == outdated_in_python(entries, frozen)


def test_stages_in_a_circle_and_frozen_ones(spark):
    # Made-up stages: b's input changed, c reads a folder that b writes into, d and c use each other, e is frozen before f.
    rows = [("a", "out", "x", "1"), ("b", "dep", "x", "2"), ("b", "out", "y/z/1", "3"), ("c", "dep", "y", None), ("c", "out", "c", "4"), ("c", "dep", "d/1", "5")]
    rows += [("d", "dep", "c", "4"), ("d", "out", "d", "6"), ("e", "dep", "x", None), ("e", "out", "e", "7"), ("f", "dep", "e", "7"), ("a", "dep", "x", "9"), ("g", "dep", "yy", "1")]
    entries = [("r", s, side, p, h, None) for s, side, p, h in rows]
    df = spark.createDataFrame(entries, "ref string, stage string, side string, path string, effective_hash string, repo string")
    found = stages.outdated_stages(df, spark.createDataFrame([("r", "e")], "ref string, stage string")).collect()
    want = outdated_in_python(entries, {("r", "e")})
    assert {(r.ref, r.stage): (r.changed_inputs, r.distance) for r in found} == want == {("r", "b"): (1, 0), ("r", "c"): (0, 1), ("r", "d"): (0, 2)}


def test_expired_objects(spark, odd_dir, out_dir):
    commits, refs, entries = (t(spark, odd_dir).collect() for t in (tables.repo_commits, tables.repo_refs, tables.snapshot_entries))
    made = {c.commit_id: c.created_at for c in commits}
    now = max(made.values())
    kept = {r.commit_id for r in refs} | {c for c, at in made.items() if now - at <= timedelta(days=14)}
    users, sizes = defaultdict(set), defaultdict(int)
    for r in entries:
        users[r.physical_address].add(r.commit_id)
        sizes[r.physical_address] = max(sizes[r.physical_address], r.size)
    want = {(a, sizes[a], len(ids), max((made[c] for c in ids if c in made), default=None)) for a, ids in users.items() if not ids & kept}
    found = [tuple(r) for r in snapshot_jobs.expired_objects(spark, odd_dir, out_dir + "/expired").collect()]
    assert set(found) == want and len(found) == len(want)


def test_file_origins(spark, odd_dir):
    refs = {(r.repo, r.branch, r.commit_id) for r in tables.repo_refs(spark, odd_dir).collect()}
    commits = {r.commit_id: r for r in tables.repo_commits(spark, odd_dir).collect()}
    want = origins_in_python(refs, commits, tables.snapshot_entries(spark, odd_dir).collect())
    found = snapshot_jobs.file_origins(spark, odd_dir).collect()
    assert want and len(found) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == want


def test_origins_in_long_lines_and_circles(spark):
    # Made-up commits: a line of 40 in which x never changes, and two that are each other's parents.
    at = datetime(2024, 1, 1)
    rows = [(f"c{i}", [f"c{i - 1}"] if i else []) for i in range(40)] + [("o1", ["o2"]), ("o2", ["o1"])]
    commits = spark.createDataFrame([(c, p, "me", at, "m") for c, p in rows], "commit_id string, parents array<string>, committer string, created_at timestamp, message string")
    files = [(c, "x", "same") for c, _ in rows] + [(f"c{i}", "y", str(i // 20)) for i in range(5, 40)]
    entries = spark.createDataFrame(files, "commit_id string, path string, checksum string")
    refs = spark.createDataFrame([("r", "main", "c39"), ("r", "round", "o1")], "repo string, branch string, commit_id string")
    found = {(r.branch, r.path): (r.commit_id, r.change) for r in retention.file_origins(refs, commits, entries).collect()}
    assert found == {("main", "x"): ("c0", "added"), ("main", "y"): ("c20", "changed"), ("round", "x"): (None, None)}
