"""Sinks: exports read back, graph files, sorted text, transfers, commits and merges."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from brickyard.operators import graph as G
from brickyard.operators import snapshots as snap
from brickyard.plans import catalog_jobs, graph_jobs
from brickyard.sinks import catalog as cat_sink
from brickyard.sinks import snapshots as snap_sink
from brickyard.sinks import tables as table_sink
from brickyard.sources import tables
from brickyard.sources.store import scan_objects


def test_new_versions_never_replace_old_ones(spark, out_dir):
    df = spark.range(3)
    first = table_sink.write_new_version(df, out_dir + "/ledger")
    second = table_sink.write_new_version(df.where("id > 0"), out_dir + "/ledger")
    assert first != second and os.path.isdir(first)
    assert table_sink.read_current(spark, out_dir + "/ledger").count() == 2
    with pytest.raises(Exception):
        table_sink.write_table(df, first)


def test_catalog_exports_round_trip(spark, odd_dir, out_dir):
    rows = cat_sink.export_rows(catalog_jobs.revision_catalog(spark, odd_dir)).cache()
    cat_sink.write_csv(rows, out_dir + "/csv")
    back = spark.read.option("header", True).option("escape", '"').csv(out_dir + "/csv")
    assert back.columns == cat_sink.EXPORT_COLUMNS and back.count() == rows.count()
    cat_sink.write_json_lines(rows, out_dir + "/json")
    first = next(line for p in sorted(glob.glob(out_dir + "/json/part-*")) for line in open(p) if line.strip())
    assert '"from_directory":' in first
    cat_sink.write_checksums(rows, out_dir + "/md5")
    line = spark.read.text(out_dir + "/md5").first().value
    assert "  " in line


def test_graph_files_round_trip(spark, odd_dir, out_dir):
    dictionary, ids = graph_jobs.encoded_graph(spark, odd_dir)
    header = G.header_counts(G.decode(dictionary, ids))
    table_sink.write_graph(dictionary, ids, header, out_dir + "/g")
    d2, i2 = table_sink.read_graph(spark, out_dir + "/g")
    assert sorted(map(tuple, G.decode(d2, i2).collect())) == sorted(map(tuple, G.decode(dictionary, ids).collect()))
    ops = spark.read.parquet(out_dir + "/g/triples_ops").collect()
    assert len(ops) == ids.count()


def test_sorted_text_is_byte_ordered(spark, odd_dir, out_dir):
    table_sink.write_sorted_text(graph_jobs.sort_lines(spark, odd_dir), out_dir + "/sorted")
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(out_dir + "/sorted/part-*")))
    lines = data.split(b"\n")[:-1]
    assert lines == sorted(lines)
    assert len(lines) == tables.rdf_lines(spark, odd_dir).count()


def test_transfer_then_second_plan_is_empty(spark, out_dir):
    src, dst = os.path.join(out_dir, "src"), os.path.join(out_dir, "dst")
    for root, files in ((src, {"a/x.txt": b"one", "b.txt": b"two", "keep/z.txt": b"same"}), (dst, {"old.txt": b"gone", "keep/z.txt": b"same"})):
        for rel, body in files.items():
            os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
            with open(os.path.join(root, rel), "wb") as fh:
                fh.write(body)
    source, dest = scan_objects(spark, src), scan_objects(spark, dst)
    plan = snap.plan_transfer(source, dest)
    results = {r.path: (r.action, r.status) for r in snap_sink.execute_transfer(plan, src, dst).collect()}
    assert results == {"a/x.txt": ("copy", "done"), "b.txt": ("copy", "done"), "keep/z.txt": ("skip", "done"), "old.txt": ("delete", "pending")}
    assert os.path.exists(os.path.join(dst, "old.txt"))
    again = {r.path: r.action for r in snap.plan_transfer(scan_objects(spark, src), scan_objects(spark, dst)).collect()}
    assert again == {"a/x.txt": "skip", "b.txt": "skip", "keep/z.txt": "skip", "old.txt": "delete"}


def test_commit_and_merge(spark):
    cols = "repo string, path string, size long, checksum string"
    base = spark.createDataFrame([("r", "a", 1, "x")], cols)
    source = spark.createDataFrame([("r", "a", 2, "y")], cols)
    dest = spark.createDataFrame([("r", "a", 3, "z")], cols)
    merged = snap.three_way_merge(base, source, dest)
    with pytest.raises(snap_sink.MergeConflictError):
        snap_sink.merge_snapshot(merged, None)
    assert snap_sink.merge_snapshot(snap.three_way_merge(base, source, dest, "source-wins"), "source-wins").first().checksum == "y"
    nxt = spark.createDataFrame([("r", "main", "a", 1, "x", None)], "repo string, branch string, path string, size long, checksum string, mtime timestamp")
    refs = spark.createDataFrame([("r", "main", "c0")], "repo string, branch string, commit_id string")
    commits, entries, moved = snap_sink.commit_snapshots(nxt, refs, "apply staged changes", "bot", "2024-07-01 00:00:00")
    c = commits.first()
    assert c.parents == ["c0"] and moved.first().commit_id == c.commit_id == entries.first().commit_id
    again, _, _ = snap_sink.commit_snapshots(nxt, refs, "apply staged changes", "bot", "2024-07-01 00:00:00")
    assert again.first().commit_id == c.commit_id


def test_status_report_tsv_header(spark, odd_dir, out_dir):
    from brickyard.plans import ledger_jobs
    from brickyard.sinks.reports import STATUS_TSV_HEADER, write_status_report

    write_status_report(ledger_jobs.observations(spark, odd_dir), out_dir + "/tsv", "tsv")
    back = spark.read.option("header", True).option("sep", "\t").csv(out_dir + "/tsv")
    assert back.columns == STATUS_TSV_HEADER and back.count() == ledger_jobs.loader_status_report(spark, odd_dir).count()


def test_copy_staged_once(spark, out_dir):
    from brickyard.sinks.reports import copy_staged

    import gzip

    src = os.path.join(out_dir, "cache", "files", "ab")
    os.makedirs(src)
    payload = gzip.compress(b"<http://e/s> <http://e/p> <http://e/o> .\n")
    with open(os.path.join(src, "cdef"), "wb") as fh:
        fh.write(payload)
    uri = "file://" + os.path.join(src, "cdef")
    staged = "file://" + os.path.join(out_dir, "stage", "files", "ab", "cdef.nt.gz")
    plan = spark.createDataFrame([(uri, staged, ".nt.gz"), (uri, staged, ".nt.gz")], "source_uri string, staged_uri string, suffix string")
    res = copy_staged(plan).collect()
    assert [r.status for r in res] == ["done"]
    # Copied byte for byte: the staged name ends in .gz but nothing is compressed again.
    assert open(staged[len("file://"):], "rb").read() == payload


def test_ledger_map_round_trip(spark, odd_dir, out_dir):
    from brickyard.plans import ledger_jobs

    jobs = ledger_jobs.refresh_load_ledger(spark, odd_dir)
    table_sink.write_ledger_map(jobs, out_dir + "/map")
    schema = ", ".join(f"{n}: {t}" for n, t in jobs.dtypes)
    back = table_sink.read_ledger_map(spark, out_dir + "/map", schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, jobs.collect()), key=str)


def test_raw_files_and_fingerprints(spark, out_dir):
    import bz2
    import gzip
    import hashlib

    from brickyard.operators import graph as G
    from brickyard.sources import rdf
    from brickyard.sources.store import fingerprint_files

    os.makedirs(out_dir + "/nt")
    body = b"<http://e/s> <http://e/p> <rel> .\n_:b <http://e/p> \"x\" .\n"
    with gzip.open(out_dir + "/nt/a.nt.gz", "wb") as fh:
        fh.write(body)
    with bz2.open(out_dir + "/nt/b.nt.bz2", "wb") as fh:
        fh.write(body)
    lines = rdf.read_rdf_files(spark, out_dir + "/nt")
    st = rdf.statements(lines, base="http://base.example/")
    triples = {tuple(r) for r in G.merge_graphs(st).collect()}
    assert ("<http://e/s>", "<http://e/p>", "<http://base.example/rel>") in triples
    assert len(triples) == 3  # the blank node is scoped to each file
    sums = {os.path.basename(r.path): r.checksum for r in fingerprint_files(spark, out_dir + "/nt").collect()}
    assert sums["a.nt.gz"] == hashlib.md5(open(out_dir + "/nt/a.nt.gz", "rb").read()).hexdigest()
