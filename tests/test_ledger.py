"""Load ledger: status folding, metrics, last write wins, already-loaded checks.

Jobs and loader responses are made up for the tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from brickyard.operators import ledger as led
from brickyard.sources import polls

JOB_COLS = ("load_id string, source_uri string, graph_uri string, format string, file_path string, repo string, stage string, "
            "status string, error_details string, errors string, submitted_at long, started_at long, completed_at long, "
            "failed_at long, total_records long, loaded_records long, added_seq long")


def job(load_id, source, graph=None, status="submitted", seq=1, **kw):
    base = dict(load_id=load_id, source_uri=source, graph_uri=graph, format="ntriples", file_path=None, repo=None, stage="s",
                status=status, error_details=None, errors=None, submitted_at=1000, started_at=None, completed_at=None,
                failed_at=None, total_records=None, loaded_records=None, added_seq=seq)
    base.update(kw)
    return tuple(base.values())


def poll(pid, load_id, minute, status=None, **fields):
    overall = {"status": status, **fields} if status is not None or fields else {}
    payload = {"status": "200 OK", "payload": {"overallStatus": overall}}
    if "errors" in fields:
        payload["payload"]["errors"] = fields.pop("errors")
        overall.pop("errors", None)
    ts = dt.datetime(2024, 1, 1, 0, minute, 0)
    return (pid, load_id, ts, pid, json.dumps(payload))


def frames(spark, jobs, ps):
    j = spark.createDataFrame(jobs, JOB_COLS)
    p = spark.createDataFrame(ps, "poll_id long, load_id string, observed_at timestamp, seq long, payload string")
    return j, polls.distinct_observations(p)


def test_status_transitions(spark):
    jobs = [job("q", "s3://b/q.nt"), job("r", "s3://b/r.nt"), job("c", "s3://b/c.nt"), job("f", "s3://b/f.nt"), job("n", "s3://b/n.nt")]
    ps = [
        poll(1, "q", 1, "LOAD_IN_QUEUE"),
        poll(2, "r", 1, "LOAD_IN_QUEUE"), poll(3, "r", 2, "LOAD_IN_PROGRESS", totalRecords=1000, loadedRecords=250),
        poll(4, "c", 1, "LOAD_IN_PROGRESS"), poll(5, "c", 3, "LOAD_COMPLETED", totalRecords=10, loadedRecords=10),
        poll(6, "f", 1, "LOAD_FAILED", errorDetails="S3 access denied", errors={"code": 403}),
        poll(6, "f", 1, "LOAD_FAILED", errorDetails="S3 access denied", errors={"code": 403}),
    ]
    j, o = frames(spark, jobs, ps)
    rows = {r.load_id: r for r in led.refresh_ledger(j, o).collect()}
    assert rows["q"].status == "queued"
    assert rows["r"].status == "running" and rows["r"].started_at == dt.datetime(2024, 1, 1, 0, 2).replace(tzinfo=dt.timezone.utc).timestamp()
    assert rows["c"].status == "completed" and rows["c"].completed_at is not None and rows["c"].started_at is not None
    assert rows["f"].status == "failed" and rows["f"].error_details == "S3 access denied" and json.loads(rows["f"].errors) == {"code": 403}
    assert rows["f"].failed_at is not None
    assert rows["n"].status == "submitted"
    metrics = {r.load_id: r for r in led.job_metrics(led.refresh_ledger(j, o), now=2000000000).collect()}
    assert metrics["r"].progress == 25 and metrics["r"].is_active and not metrics["r"].is_finished
    assert "Progress: 25%" in metrics["r"].summary
    assert metrics["f"].summary.endswith("Error: S3 access denied")


def test_no_status_is_final_and_order_not_arrival(spark):
    jobs = [job("x", "s3://b/x.nt")]
    ps = [poll(2, "x", 5, "LOAD_FAILED", errorDetails="late failure"), poll(1, "x", 3, "LOAD_COMPLETED")]
    j, o = frames(spark, jobs, ps)
    row = led.refresh_ledger(j, o).first()
    assert row.status == "failed" and row.completed_at is not None and row.failed_at is not None


def test_progress_rounding(spark):
    df = spark.createDataFrame([(100, 29), (1000, 500), (1000, 1000), (None, 5), (0, 0)], "t long, l long")
    got = [r.p for r in df.select(led.progress(F.col("t"), F.col("l")).alias("p")).collect()]
    assert got == [28, 50, 100, 0, 0]


def test_status_counts_and_expiry(spark):
    jobs = [job("a", "s1", status="completed", seq=1, completed_at=100), job("b", "s2", status="failed", seq=2, failed_at=5000),
            job("c", "s3", status="completed", seq=3, completed_at=None, submitted_at=0)]
    j, o = frames(spark, jobs, [])
    current = led.refresh_ledger(j, o)
    counts = {r.status: r.jobs for r in led.status_counts(current).collect()}
    assert counts == {"completed": 2, "failed": 1}
    kept = {r.load_id for r in led.expire_jobs(current, now=6000, max_age=2000).collect()}
    assert kept == {"b", "c"}


def test_status_report_shortens_sources(spark):
    long_uri = "s3://bucket/" + "k" * 45 + "/tail-of-the-key.nt"
    ps = [poll(1, "a", 1, "LOAD_COMPLETED", fullUri=long_uri, totalRecords=5, parsingErrors=1, insertErrors=2, startTime=1704067200),
          poll(2, "b", 1, None, fullUri=None)]
    _, o = frames(spark, [], ps)
    rows = {r.load_id: r for r in led.status_report(o).collect()}
    assert rows["a"].source == "s3://bucket/..." + long_uri[-20:]
    assert rows["a"].errors == 3 and rows["a"].started == "2024-01-01 00:00:00"
    assert rows["b"].status == "UNKNOWN" and rows["b"].source == "N/A" and rows["b"].started == "Not started"


def test_iso_start_time(spark):
    ps = [poll(1, "a", 1, "LOAD_IN_PROGRESS", startTime="2024-03-01T10:00:00Z"), poll(2, "b", 1, "LOAD_IN_PROGRESS", startTime=0),
          poll(3, "c", 1, "LOAD_IN_PROGRESS", startTime="2024-03-01 10:00:00"), poll(4, "d", 1, "LOAD_IN_PROGRESS", startTime="2024-03-01T12:00:00+02:00")]
    expected = {"a": dt.datetime(2024, 3, 1, 10, 0), "b": None, "c": dt.datetime(2024, 3, 1, 10, 0), "d": dt.datetime(2024, 3, 1, 10, 0)}
    for zone in ("UTC", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            _, o = frames(spark, [], ps)
            got = {r.load_id: r.start_ts for r in o.select("load_id", F.unix_seconds("start_time").alias("start_ts")).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = {k: (int(v.replace(tzinfo=dt.timezone.utc).timestamp()) if v else None) for k, v in expected.items()}
        assert got == want, zone


def test_reports_do_not_depend_on_session_zone(spark, odd_dir):
    from brickyard.plans import ledger_jobs

    def run():
        return (
            sorted(map(tuple, ledger_jobs.loader_status_report(spark, odd_dir).collect())),
            sorted(map(tuple, ledger_jobs.load_outcomes_by_day(spark, odd_dir).collect())),
        )

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
