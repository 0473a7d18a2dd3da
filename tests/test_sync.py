"""Syncs of file trees against plain Python."""

import hashlib

from pyspark.sql import functions as F

from brickyard.plans import snapshot_jobs
from brickyard.sinks.trees import new_tree, sync_tree
from brickyard.sources import tables
from brickyard.sources.store import scan_objects


def trees(spark, folder):
    rows = tables.sync_files(spark, folder).collect()
    return [{r.path: r for r in rows if r.store == store} for store in ("depot", "depot-copy")]


def test_preview_under_each_comparison_rule(spark, odd_dir):
    source, dest = trees(spark, odd_dir)
    want = {}
    for path in source.keys() | dest.keys():
        a, b = source.get(path), dest.get(path)
        if path.endswith(".tmp"):
            want[path] = ("delete",) * 3 if b else ("exclude",) * 3
        elif not (a and b):
            want[path] = ("copy" if a else "delete",) * 3
        else:
            size = lambda r: None if r.body is None else len(r.body)
            same_time = size(a) == size(b) and a.modified_time == b.modified_time
            want[path] = ("skip" if same_time else "copy", "skip" if a.body == b.body else "copy", "copy")
    found = snapshot_jobs.sync_preview(spark, odd_dir).collect()
    assert {r.path: tuple(r[1:]) for r in found} == want and len(found) == len(want)


def test_sync_copies_deletes_and_then_settles(spark, odd_dir):
    source, dest = trees(spark, odd_dir)
    md5 = lambda body: hashlib.md5(body).hexdigest()
    mirror, want = {p: bytes(r.body) for p, r in dest.items() if r.body is not None}, {}
    for run in (1, 2):
        left = dict(mirror)
        for path in source.keys() | mirror.keys():
            body = source[path].body if path in source else None
            if path not in source:
                action, result, size = "delete", "done", 0
                del left[path]
            elif body is None:
                action, result, size = "copy", "error", 0
            elif mirror.get(path) == body:
                action, result, size = "skip", "done", 0
            else:
                action, result, size = "copy", "done", len(body)
                left[path] = bytes(body)
            want[run, path] = (action, result, size, md5(left[path]) if path in left else None)
        mirror = left
    found = snapshot_jobs.sync_results(spark, odd_dir).collect()
    assert {(r.run, r.path): tuple(r[2:]) for r in found} == want and len(found) == len(want)
    assert not any(a == "delete" or (a, b) == ("copy", "done") for (run, _), (a, b, *_) in want.items() if run == 2)


def test_listing_sees_every_file_and_paths_stay_inside(spark):
    # Made-up files: empty, hidden, deep, and one that tries to leave the tree.
    names = ["a", ".hidden", "_x/.y/z", "d e/ü.bin", "empty", "../outside", "a/below-a-file"]
    rows = [(n, b"" if n == "empty" else n.encode()) for n in names]
    source = spark.createDataFrame(rows, "path string, body binary").select(
        "path", F.octet_length("body").cast("long").alias("size"), F.md5("body").alias("checksum"), "body"
    ).coalesce(1)
    tree = new_tree(spark)
    assert scan_objects(spark, tree.root).count() == 0
    results = {r.path: r.result for r in sync_tree(source, tree).collect()}
    assert {p for p, r in results.items() if r == "error"} == set(names[-2:])
    listed = {r.path: (r.size, r.checksum, bytes(r.body)) for r in scan_objects(spark, f"{tree.root}/files", with_content=True).collect()}
    assert listed == {n: (len(b), hashlib.md5(b).hexdigest(), b) for n, b in rows[:-2]}
    assert {r.action for r in sync_tree(source.limit(0), tree).collect()} == {"delete"}
    assert tree.files(spark).count() == 0
