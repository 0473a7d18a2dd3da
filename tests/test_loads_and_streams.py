"""Bulk load report against a sequential replay; streams against their batch equivalents."""

import os

from pyspark.sql import functions as F

from brickyard.operators.bulk_load import bulk_load_report, load_requests
from brickyard.operators import ledger as led
from brickyard.plans import graph_jobs, ledger_jobs, stream_jobs
from brickyard.sinks.tables import append_loaded_statements
from brickyard.operators.bulk_load import loaded_quads
from brickyard.sources import polls, rdf, tables


def test_bulk_load_matches_replay(spark, odd_dir):
    requests = load_requests(tables.load_jobs(spark, odd_dir)).collect()
    parsed = rdf.parse_lines(tables.rdf_lines(spark, odd_dir)).collect()
    by_source = {}
    for r in parsed:
        by_source.setdefault(r.source_uri, []).append(r)
    store = set()
    want = {}
    for req in sorted(requests, key=lambda r: r.added_seq):
        if req.format not in ("ntriples", "nquads"):
            want[req.load_id] = ("skipped", 0, 0, 0)
            continue
        rows = sorted(by_source.get(req.source_uri, []), key=lambda r: (r.line_no, r.line_id))
        errors = sum(1 for r in rows if r.reject is not None)
        ok = [r for r in rows if r.reject is None]
        if errors:
            want[req.load_id] = ("failed", len(ok), 0, errors)
            continue
        dups = 0
        for r in ok:
            q = (r.s, r.p, r.o, r.g if r.g is not None else req.graph_uri)
            if q in store:
                dups += 1
            store.add(q)
        want[req.load_id] = ("loaded", len(ok), dups, 0)
    got = {r.load_id: (r.status, r.total_records, r.duplicates, r.parse_errors) for r in graph_jobs.bulk_load_graphs(spark, odd_dir).collect()}
    assert got == want


def test_store_append_skips_loaded_requests(spark, odd_dir, out_dir):
    requests = load_requests(tables.load_jobs(spark, odd_dir))
    lines = tables.rdf_lines(spark, odd_dir)
    report = bulk_load_report(requests, lines)
    quads = loaded_quads(requests, lines)
    store = os.path.join(out_dir, "store")
    first = append_loaded_statements(spark, report, quads, store).count()
    n = spark.read.parquet(store + "/statements").count()
    second = append_loaded_statements(spark, report, quads, store).count()
    assert first > 0 and second == 0
    assert spark.read.parquet(store + "/statements").count() == n == quads.count()


def test_ingest_stream_equals_batch_and_restarts(spark, odd_dir, out_dir):
    table = os.path.join(out_dir, "obs")
    ckpt = os.path.join(out_dir, "ckpt")
    first = stream_jobs.ingest_loader_polls_stream(spark, odd_dir, table, ckpt)
    batch = polls.distinct_observations(tables.loader_polls(spark, odd_dir))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, batch.collect()))
    # A second run with a fresh checkpoint over the same input must not duplicate any poll.
    again = stream_jobs.ingest_loader_polls_stream(spark, odd_dir, table, ckpt + "-2")
    assert again.count() == batch.count()


def test_track_stream_equals_batch_fold(spark, odd_dir, out_dir):
    got = {r.load_id: r for r in stream_jobs.track_loads_stream(spark, odd_dir, out_dir + "/t", out_dir + "/tc").collect()}
    jobs = tables.load_jobs(spark, odd_dir).dropDuplicates(["load_id"])
    obs = polls.distinct_observations(tables.loader_polls(spark, odd_dir))
    batch = {r.load_id: r for r in led.apply_observations(jobs, led.fold_observations(obs)).join(obs.select("load_id").distinct(), "load_id", "left_semi").collect()}
    assert set(got) == set(batch)
    for k, b in batch.items():
        g = got[k]
        assert (g.status, g.started_at, g.completed_at, g.failed_at, g.total_records, g.loaded_records, g.error_details) == (
            b.status, b.started_at, b.completed_at, b.failed_at, b.total_records, b.loaded_records, b.error_details), k


def test_ledger_reports_compose(spark, sf_dir):
    current = ledger_jobs.refresh_load_ledger(spark, sf_dir)
    keys = current.select("source_uri", "graph_uri").distinct().count()
    assert keys == current.count()
    assert ledger_jobs.remove_failed_jobs(spark, sf_dir).count() + current.where("status = 'failed'").count() == current.count()


def test_track_stream_ignores_arrival_order(spark, odd_dir, out_dir):
    from pyspark.sql.window import Window

    from brickyard.streaming import polls as ps

    raw = tables.loader_polls(spark, odd_dir)
    # Deliver the polls in four files, newest first, one file per micro-batch, with some polls twice.
    src = os.path.join(out_dir, "polls-in")
    bucket = F.ntile(4).over(Window.orderBy(F.col("observed_at").desc()))
    staged = raw.withColumn("b", bucket)
    for b in range(1, 5):
        part = staged.where(F.col("b") == b).drop("b")
        if b == 4:
            part = part.unionByName(raw.limit(20))
        part.coalesce(1).write.parquet(os.path.join(src, f"part{b}"))
    stream = spark.readStream.schema(ps.POLL_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(src)
    ps.track_loads(stream, tables.load_jobs(spark, odd_dir), out_dir + "/t", out_dir + "/tc")
    got = {r.load_id: (r.status, r.started_at, r.completed_at, r.failed_at, r.changes, r.timed_out) for r in ps.current_states(spark, out_dir + "/t").collect()}
    once = {r.load_id: (r.status, r.started_at, r.completed_at, r.failed_at, r.changes, r.timed_out)
            for r in stream_jobs.track_loads_stream(spark, odd_dir, out_dir + "/t2", out_dir + "/tc2").collect()}
    assert got == once


def test_streams_read_a_table_of_part_files_like_a_single_file(spark, odd_dir, out_dir):
    spark.read.parquet(f"{odd_dir}/loader_polls.parquet").repartition(3).write.parquet(f"{out_dir}/loader_polls.parquet")
    whole, parts = (stream_jobs.ingest_loader_polls_stream(spark, d).select("poll_id") for d in (odd_dir, out_dir))
    assert sorted(r.poll_id for r in parts.collect()) == sorted(r.poll_id for r in whole.collect()) != []


def test_tracker_emits_every_status_change_once(spark, odd_dir, out_dir):
    stream_jobs.track_loads_stream(spark, odd_dir, out_dir + "/t", out_dir + "/tc")
    stream_jobs.track_loads_stream(spark, odd_dir, out_dir + "/t", out_dir + "/tc")  # a restart repeats nothing
    rows = spark.read.parquet(out_dir + "/t")
    emitted = {r.load_id: r.n for r in rows.groupBy("load_id").agg(F.count("changed_at").alias("n")).collect()}
    final = stream_jobs.ps.current_states(spark, out_dir + "/t")
    assert emitted == {r.load_id: r.changes for r in final.collect()} and sum(emitted.values()) > len(emitted)
