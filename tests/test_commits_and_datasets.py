"""Merge commits, staged commits, folder browsing, dataset links and load records against plain Python."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from brickyard.operators import snapshots as snap
from brickyard.plans import catalog_jobs, ledger_jobs, snapshot_jobs
from brickyard.sources import rdf, tables


def listings(spark, folder):
    out = defaultdict(dict)
    for r in tables.snapshot_entries(spark, folder).collect():
        out[r.commit_id][r.path] = (r.size, r.checksum)
    return out


def test_merge_commits_and_refusals(spark, odd_dir, out_dir):
    entries = listings(spark, odd_dir)
    heads = {(r.repo, r.branch): r.commit_id for r in tables.repo_refs(spark, odd_dir).collect()}
    want = {}
    for r in snapshot_jobs.merge_base(spark, odd_dir).collect():
        old, dev = heads[r.repo, "main"], heads[r.repo, "dev"]
        base, ours, theirs = entries[r.commit_id], entries[old], entries[dev]
        result, refused = {}, False
        for path in base.keys() | ours.keys() | theirs.keys():
            sums = [side[path][1] if path in side else "absent" for side in (base, ours, theirs)]
            refused |= len(set(sums)) == 3 or (sums[1] != sums[2] and sums[0] not in sums[1:])
            taken = theirs if sums[1] == sums[0] != sums[2] else ours
            if path in taken:
                result[path] = taken[path]
        status = "unchanged" if r.commit_id == dev else "refused" if refused else "merged"
        want[r.repo] = (status, result if status == "merged" else ours, (old, dev) if status == "merged" else (None, None), old)
    known = {r.commit_id for r in tables.repo_commits(spark, odd_dir).collect()}
    for _ in range(2):
        rows = snapshot_jobs.merge_commit(spark, odd_dir, out_dir + "/repo").collect()
        assert {r.repo for r in rows} == want.keys() and len(rows) == sum(max(1, len(w[1])) for w in want.values())
        ids = {r.repo: r.commit_id for r in rows}
        assert len(set(ids.values())) == len(ids)
        for r in rows:
            status, result, parents, old = want[r.repo]
            assert (r.status, (r.parent_1, r.parent_2)) == (status, parents)
            assert (r.commit_id == old) == (status != "merged") and (r.commit_id in known) == (status != "merged")
            assert r.path is None and not result or result[r.path] == (r.size, r.checksum)
    written = spark.read.parquet(out_dir + "/repo/commits")
    assert written.count() == sum(w[0] == "merged" for w in want.values())


def test_merge_takes_the_changed_side(spark):
    # Made-up repositories: one merges, one conflicts, one has nothing new and one loses all its files.
    commits = [(f"{r}{i}", r, [f"{r}0"] if i != "0" else []) for r in "abcd" for i in "012"]
    commits = spark.createDataFrame(commits, "commit_id string, repo string, parents array<string>").withColumn("created_at", F.current_timestamp())
    refs = [(r, "main", f"{r}1") for r in "abcd"] + [(r, "dev", f"{r}2" if r != "c" else "c0") for r in "abcd"]
    files = {"a0": "x1 y1", "a1": "x2 y1", "a2": "x1 y3 z1", "b0": "x1", "b1": "x2", "b2": "x3", "c0": "x1", "c1": "x2", "d0": "x1", "d1": "x1", "d2": ""}
    rows = [(c, f[0], 1, f[1], None, "at", "t") for c, text in files.items() for f in text.split()]
    entries = spark.createDataFrame(rows, "commit_id string, path string, size long, checksum string, mtime timestamp, physical_address string, content_type string")
    merges, snapshot = snap.merge_branches(spark.createDataFrame(refs, "repo string, branch string, commit_id string"), commits, entries)
    found = {r.repo: r for r in merges.collect()}
    assert {k: r.status for k, r in found.items()} == {"a": "merged", "b": "refused", "c": "unchanged", "d": "merged"}
    assert {(r.commit_id, r.path, r.checksum) for r in snapshot.collect()} == {(found["a"].commit_id, p, c) for p, c in ("x2", "y3", "z1")}


def test_staged_commits_describe_the_new_snapshot(spark, odd_dir, out_dir):
    entries = listings(spark, odd_dir)
    heads = {(r.repo, r.branch): r.commit_id for r in tables.repo_refs(spark, odd_dir).collect()}
    staged = {(r.repo, r.branch) for r in tables.object_changes(spark, odd_dir).collect()} & heads.keys()
    after = {key: {} for key in staged}
    for r in snapshot_jobs.commit_staged_changes(spark, odd_dir).collect():
        if (r.repo, r.branch) in after:
            after[r.repo, r.branch][r.path] = (r.size, r.checksum)
    want = set()
    for key, new in after.items():
        old = entries[heads[key]]
        changed = sum(old[p][1] != new[p][1] for p in old.keys() & new.keys())
        want.add((*key, heads[key], len(new), sum(s or 0 for s, _ in new.values()), len(new.keys() - old.keys()), changed, len(old.keys() - new.keys())))
    for _ in range(2):
        found = snapshot_jobs.staged_commits(spark, odd_dir, out_dir + "/repo").collect()
        assert set(map(tuple, found)) == want and len(found) == len(want)
    assert spark.read.parquet(out_dir + "/repo/commits").count() == len(want)


def test_browsing_counts_every_level(spark, odd_dir):
    diff = snapshot_jobs.snapshot_diff(spark, odd_dir).collect()
    names = defaultdict(Counter)
    for r in diff:
        folders = [""] + [r.path[:i + 1] for i, c in enumerate(r.path) if c == "/"]
        for folder in folders:
            head, slash, _ = r.path[len(folder):].partition("/")
            names[r.repo, folder][(folder + head + slash, "common_prefix", None) if slash else (r.path, "object", r.change)] += 1
    want = set()
    for (repo, folder), found in names.items():
        ordered = sorted(found.items(), key=lambda x: x[0][0].encode())
        want |= {(repo, folder, pos, *name, n) for pos, (name, n) in enumerate(ordered)}
    rows = snapshot_jobs.browse_diff(spark, odd_dir).collect()
    assert want and set(map(tuple, rows)) == want and len(rows) == len(want)


def dependencies(spark, folder):
    rows = catalog_jobs.stage_files(spark, folder).where("side = 'dep' and repo is not null").collect()
    return {(r.ref, r.repo.rpartition("/")[2].removesuffix(".git"), r.repo, r.rev_lock) for r in rows}


def test_requested_datasets_come_pinned_or_from_the_registry(spark, odd_dir, out_dir):
    deps = dependencies(spark, odd_dir)
    registry = {r.name: r for r in tables.brick_registry(spark, odd_dir).collect()}
    paths = [r.path for r in tables.store_objects(spark, odd_dir).where("store = 'workspace'").collect()]
    refs = {r.ref for r in catalog_jobs.read_locks(tables.lock_files(spark, odd_dir)).where("doc is not null").collect()}
    want = set()
    for ref in refs:
        rows = []
        for name in {d[1] for d in deps if d[0].split("#")[0] == ref.split("#")[0]}:
            known = registry.get(name)
            root = next((r for r in ("brick", "data") if any(p.startswith(f"{name}/{r}/") for p in paths)), None)
            error = "not in registry" if not known else None if root else "no data directory"
            rest = (known and known.path, root, error)
            pinned = [(name, d[2], d[3], "pinned", *rest) for d in deps if d[:2] == (ref, name)]
            rows += pinned or [(name, known and known.url, None, "registry", *rest)]
        last = lambda v: (v is None, (v or "").encode())
        want |= {(ref, i + 1, *r) for i, r in enumerate(sorted(rows, key=lambda r: (last(r[1]), last(r[0]), last(r[2]))))}
    found = catalog_jobs.requested_datasets(spark, odd_dir, manifests=out_dir + "/manifests").collect()
    assert want and set(map(tuple, found)) == want and len(found) == len(want)


def test_downstream_datasets_by_fewest_links(spark, odd_dir):
    links = defaultdict(set)
    for ref, name, *_ in dependencies(spark, odd_dir):
        links[name].add(ref.split("#")[0].rpartition("/")[2])
    want = {}
    for start in links:
        level, distance = {start}, 0
        while level:
            distance += 1
            level = {d for x in level for d in links.get(x, ())} - {d for s, d in want if s == start}
            want |= {(start, d): distance for d in level}
    found = catalog_jobs.downstream_datasets(spark, odd_dir).collect()
    assert want and {(r.dataset, r.dependent): r.distance for r in found} == want and len(found) == len(want)


def test_completed_jobs_come_back_from_json(spark, odd_dir, out_dir):
    want = ledger_jobs.refresh_load_ledger(spark, odd_dir).where("status = 'completed'").drop("added_seq")
    found = ledger_jobs.completed_job_records(spark, odd_dir, out_dir + "/jobs")
    assert found.columns == want.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    assert all(set(json.loads(r.value)) == set(want.columns) for r in spark.read.text(out_dir + "/jobs").collect())


def test_missing_files_are_loaded_once(spark, odd_dir, out_dir):
    files = catalog_jobs.catalogued_files(spark, odd_dir)
    staged = defaultdict(set)
    for r in ledger_jobs.loads.plan_staging(files).collect():
        staged[r.source_uri].add(r.staged_uri)
    lines, parsed = Counter(), defaultdict(list)
    for r in tables.rdf_lines(spark, odd_dir).select("source_uri").collect():
        lines[r.source_uri] += 1
    for r in rdf.parse_lines(tables.rdf_lines(spark, odd_dir)).collect():
        parsed[r.source_uri].append(r)
    want, store = {}, set()
    for r in ledger_jobs.pending_loads(spark, odd_dir).collect():
        uri = min(staged.get(r.source, {r.source}))
        bad = sum(x.reject is not None for x in parsed[uri])
        if r.format not in ("ntriples", "nquads"):
            row = ("skipped", 0, 0)
        elif not lines[uri]:
            row = ("missing", 0, 0)
        else:
            row = ("failed" if bad else "completed", len(parsed[uri]) - bad, bad)
        if row[0] == "completed":
            store |= {(x.s, x.p, x.o, x.g) for x in parsed[uri]}
        want[r.source, r.format] = (uri, *row)
    folders = out_dir + "/ledger", out_dir + "/store"
    found = ledger_jobs.load_missing_files(spark, odd_dir, *folders).collect()
    assert {(r.source, r.format): tuple(r)[2:] for r in found} == want and len(found) == len(want)
    held = spark.read.parquet(folders[1] + "/statements").select("s", "p", "o", "graph").collect()
    assert {tuple(r) for r in held} == store and len(held) == len(store)
    again = {(r.source, r.format) for r in ledger_jobs.load_missing_files(spark, odd_dir, *folders).collect()}
    assert again == {k for k, v in want.items() if v[1] != "completed"}
    assert spark.read.parquet(folders[1] + "/statements").count() == len(store)
