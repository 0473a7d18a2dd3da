"""Bulk-load ledger: current job per key, folded loader responses, metrics and reports.

The fold of a job's observations is an aggregation, not a loop: the latest status, the first time
each state was seen and the last reported counts are `max_by`/`min` aggregates over the
(observed_at, seq) order. Partial aggregation runs before the shuffle, so a load with very many
polls never gathers its rows in one place, and the result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import utc_wall_clock

LEDGER_COLUMNS = [
    "load_id", "source_uri", "graph_uri", "format", "file_path", "repo", "stage", "status", "error_details", "errors",
    "submitted_at", "started_at", "completed_at", "failed_at", "total_records", "loaded_records", "added_seq",
]
DEFAULT_GRAPH = "default"
ACTIVE_STATUSES = ["queued", "running", "LOAD_IN_QUEUE", "LOAD_IN_PROGRESS"]
# Loader status → ledger status; any other text is kept as it is.
STATUS_MAP = {
    "LOAD_IN_QUEUE": "queued",
    "LOAD_IN_PROGRESS": "running",
    "LOAD_COMPLETED": "completed",
    "LOAD_FAILED": "failed",
}
DEFAULT_MAX_AGE = 30 * 24 * 3600
QUEUE_FULL_THRESHOLD = 60


def graph_key(graph_uri: Column) -> Column:
    return F.coalesce(graph_uri, F.lit(DEFAULT_GRAPH))


def map_status(status: Column) -> Column:
    expr = None
    for src, dst in STATUS_MAP.items():
        expr = F.when(status == src, F.lit(dst)) if expr is None else expr.when(status == src, F.lit(dst))
    return expr.otherwise(status)


def latest_jobs(load_jobs: DataFrame) -> DataFrame:
    """Per key (source_uri, graph_uri with NULL as 'default') the row added last, whatever its status."""
    rows = load_jobs.dropDuplicates(["load_id"]).select(*LEDGER_COLUMNS)
    latest = rows.groupBy(F.col("source_uri").alias("_src"), graph_key(F.col("graph_uri")).alias("_graph")).agg(
        F.max_by(F.struct(*LEDGER_COLUMNS), F.col("added_seq")).alias("j")
    )
    return latest.select("j.*")


def fold_observations(observations: DataFrame) -> DataFrame:
    """Per load_id the effect of its observations, order-independent (by observed_at, then seq)."""
    t = F.unix_seconds(F.col("observed_at"))
    order = F.struct(F.col("observed_at"), F.col("seq"))

    def last_where(value: Column, cond: Column) -> Column:
        return F.max_by(value, F.when(cond & value.isNotNull(), order))

    st = F.col("status")
    return observations.groupBy("load_id").agg(
        last_where(map_status(st), st.isNotNull()).alias("o_status"),
        F.min(F.when(st == "LOAD_IN_PROGRESS", t)).alias("o_started"),
        F.min(F.when(st == "LOAD_COMPLETED", t)).alias("o_completed"),
        F.min(F.when(st == "LOAD_FAILED", t)).alias("o_failed"),
        last_where(F.col("error_details"), st == "LOAD_FAILED").alias("o_error_details"),
        last_where(F.col("errors"), st == "LOAD_FAILED").alias("o_errors"),
        last_where(F.col("total_records"), F.lit(True)).alias("o_total"),
        last_where(F.col("loaded_records"), F.lit(True)).alias("o_loaded"),
    )


def _set_once(saved: Column, seen: Column) -> Column:
    return F.when(saved.isNull() | (saved == 0), F.coalesce(seen, saved)).otherwise(saved)


def apply_observations(jobs: DataFrame, folded: DataFrame) -> DataFrame:
    """Jobs updated by their folded observations; a job without observations keeps its row."""
    j = jobs.join(folded, "load_id", "left")
    return j.select(
        "load_id", "source_uri", "graph_uri", "format", "file_path", "repo", "stage",
        F.coalesce("o_status", "status").alias("status"),
        F.coalesce("o_error_details", "error_details").alias("error_details"),
        F.coalesce("o_errors", "errors").alias("errors"),
        "submitted_at",
        _set_once(F.col("started_at"), F.col("o_started")).alias("started_at"),
        _set_once(F.col("completed_at"), F.col("o_completed")).alias("completed_at"),
        _set_once(F.col("failed_at"), F.col("o_failed")).alias("failed_at"),
        F.coalesce("o_total", "total_records").alias("total_records"),
        F.coalesce("o_loaded", "loaded_records").alias("loaded_records"),
        "added_seq",
    )


def refresh_ledger(load_jobs: DataFrame, observations: DataFrame) -> DataFrame:
    """One current job per key with status, times and counts updated from its observations."""
    return apply_observations(latest_jobs(load_jobs), fold_observations(observations))


def select_jobs(jobs: DataFrame, status: str | None = None, keys: list[tuple[str, str | None]] | None = None) -> DataFrame:
    """Jobs by status, by (source_uri, graph_uri) keys, or by default the active ones."""
    if keys is not None:
        spark = jobs.sparkSession
        wanted = spark.createDataFrame(
            [(s, g if g is not None else DEFAULT_GRAPH) for s, g in keys], "source_uri string, graph string"
        )
        return jobs.join(
            wanted, (jobs["source_uri"] == wanted["source_uri"]) & (graph_key(jobs["graph_uri"]) == wanted["graph"]), "left_semi"
        )
    if status is not None:
        return jobs.where(F.col("status") == status)
    return jobs.where(F.col("status").isin(*ACTIVE_STATUSES))


def remove_keys(jobs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop jobs by key; `keys` has source_uri and graph_uri."""
    k = keys.select(F.col("source_uri").alias("_s"), graph_key(F.col("graph_uri")).alias("_g")).distinct()
    return jobs.join(k, (jobs["source_uri"] == k["_s"]) & (graph_key(jobs["graph_uri"]) == k["_g"]), "left_anti")


def remove_failed(jobs: DataFrame) -> DataFrame:
    failed = jobs.where(F.col("status") == "failed").select("source_uri", "graph_uri")
    return remove_keys(jobs, failed)


def expire_jobs(jobs: DataFrame, now: int, max_age: int = DEFAULT_MAX_AGE) -> DataFrame:
    """Keep jobs whose completed, failed or submitted time (first set) is unknown, 0, or not before now - max_age."""
    t = F.coalesce("completed_at", "failed_at", "submitted_at")
    return jobs.where(t.isNull() | (t == 0) | (t >= F.lit(now - max_age)))


def progress(total: Column, loaded: Column) -> Column:
    ok = total.isNotNull() & loaded.isNotNull() & (total != 0) & (loaded != 0)
    return F.when(ok, F.floor((loaded.cast("double") / total.cast("double")) * 100)).otherwise(F.lit(0)).cast("bigint")


def duration(now: int) -> Column:
    """Seconds from the start (or submission) to completion, failure or `now`; unknown times count as 0."""
    end = F.coalesce(F.col("completed_at"), F.col("failed_at"), F.lit(now).cast("bigint"))
    start = F.coalesce(F.col("started_at"), F.col("submitted_at"), F.lit(0).cast("bigint"))
    return (end - start).cast("bigint")


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def job_metrics(jobs: DataFrame, now: int) -> DataFrame:
    """Progress, duration, activity flags and a one-line summary per job."""
    prog = progress(F.col("total_records"), F.col("loaded_records"))
    file_ok = _non_empty(F.col("repo")) & (F.col("repo") != "0") & _non_empty(F.col("file_path")) & (F.col("file_path") != "0")
    running_with_total = (F.col("status") == "running") & F.col("total_records").isNotNull() & (F.col("total_records") != 0)
    failed_with_details = (F.col("status") == "failed") & _non_empty(F.col("error_details"))
    summary = F.concat_ws(
        ", ",
        F.concat(F.lit("Load ID: "), F.coalesce("load_id", F.lit(""))),
        F.concat(F.lit("Status: "), F.coalesce("status", F.lit(""))),
        F.when(file_ok, F.concat(F.lit("File: "), F.col("repo"), F.lit("/"), F.col("file_path"))).otherwise(
            F.concat(F.lit("Source: "), F.coalesce("source_uri", F.lit("")))
        ),
        F.when(_non_empty(F.col("graph_uri")), F.concat(F.lit("Graph: "), F.col("graph_uri"))),
        F.when(F.coalesce(running_with_total, F.lit(False)), F.concat(F.lit("Progress: "), prog.cast("string"), F.lit("%"))),
        F.when(F.coalesce(failed_with_details, F.lit(False)), F.concat(F.lit("Error: "), F.col("error_details"))),
    )
    return jobs.select(
        "load_id",
        "source_uri",
        "graph_uri",
        prog.alias("progress"),
        duration(now).alias("duration"),
        F.coalesce(F.col("status").isin("queued", "running"), F.lit(False)).alias("is_active"),
        F.coalesce(F.col("status").isin("completed", "failed"), F.lit(False)).alias("is_finished"),
        summary.alias("summary"),
    )


def status_counts(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("status").agg(F.count(F.lit(1)).alias("jobs"))


def completed_jobs(jobs: DataFrame, now: int) -> DataFrame:
    return jobs.where(F.col("status") == "completed").select(
        "load_id", "source_uri", "graph_uri", "status", duration(now).alias("duration")
    )


def failed_load_errors(jobs: DataFrame) -> DataFrame:
    return (
        jobs.where(F.col("status") == "failed")
        .groupBy("error_details")
        .agg(F.count(F.lit(1)).alias("jobs"), F.countDistinct("source_uri").alias("sources"))
    )


def _utc_day(epoch_seconds: Column, zone: str) -> Column:
    return F.to_date(utc_wall_clock(F.timestamp_seconds(epoch_seconds), zone))


def load_outcomes_by_day(jobs: DataFrame) -> DataFrame:
    zone = jobs.sparkSession.conf.get("spark.sql.session.timeZone")
    completed = jobs.where((F.col("status") == "completed") & F.col("completed_at").isNotNull() & (F.col("completed_at") != 0)).select(
        _utc_day(F.col("completed_at"), zone).alias("day"), F.lit(1).alias("c"), F.lit(0).alias("f"),
        F.coalesce("loaded_records", F.lit(0)).alias("r"),
    )
    failed = jobs.where((F.col("status") == "failed") & F.col("failed_at").isNotNull() & (F.col("failed_at") != 0)).select(
        _utc_day(F.col("failed_at"), zone).alias("day"), F.lit(0).alias("c"), F.lit(1).alias("f"), F.lit(0).cast("bigint").alias("r")
    )
    return completed.unionByName(failed).groupBy("day").agg(
        F.sum("c").cast("bigint").alias("completed"),
        F.sum("f").cast("bigint").alias("failed"),
        F.sum("r").cast("bigint").alias("records_loaded"),
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Per load_id its latest observation (greatest observed_at, then seq)."""
    cols = [c for c in observations.columns]
    latest = observations.groupBy("load_id").agg(F.max_by(F.struct(*cols), F.struct("observed_at", "seq")).alias("o"))
    return latest.select("o.*")


def loads_by_source(observations: DataFrame) -> DataFrame:
    """All (load_id, latest status) pairs per source file, sorted by load_id."""
    latest = latest_observations(observations).where(F.col("full_uri").isNotNull())
    pairs = latest.select("full_uri", F.struct("load_id", F.coalesce("status", F.lit("UNKNOWN")).alias("status")).alias("l"))
    return pairs.groupBy("full_uri").agg(
        F.count(F.lit(1)).alias("n_loads"), F.sort_array(F.collect_list("l")).alias("loads")
    )


def shorten_source(uri: Column) -> Column:
    """A source longer than 60 characters of the form s3://bucket/<40+ characters> becomes s3://bucket/...<last 20>."""
    pattern = "^s3://([^/]+)/(.{40,})$"
    short = F.concat(F.lit("s3://"), F.regexp_extract(uri, pattern, 1), F.lit("/..."), F.substring(uri, -20, 20))
    return (
        F.when(uri.isNull(), F.lit("N/A"))
        .when((F.char_length(uri) > 60) & uri.rlike(pattern), short)
        .otherwise(uri)
    )


def status_report(observations: DataFrame, load_ids: list[str] | None = None, limit: int | None = None) -> DataFrame:
    """Per load from its latest observation: records, errors, duplicates, time, start time and source."""
    obs = observations
    if load_ids is not None:
        obs = obs.where(F.col("load_id").isin(*load_ids))
    latest = latest_observations(obs)
    if limit is not None:
        latest = latest.orderBy(F.col("observed_at").desc(), F.col("seq").desc(), F.col("load_id")).limit(limit)
    return latest.select(
        "load_id",
        F.coalesce("status", F.lit("UNKNOWN")).alias("status"),
        F.coalesce("total_records", F.lit(0)).alias("records"),
        (F.coalesce("parsing_errors", F.lit(0)) + F.coalesce("insert_errors", F.lit(0))).alias("errors"),
        F.coalesce("duplicates", F.lit(0)).alias("duplicates"),
        F.coalesce("time_spent", F.lit(0)).alias("time_spent"),
        F.coalesce(
            F.date_format(utc_wall_clock(F.col("start_time"), observations.sparkSession.conf.get("spark.sql.session.timeZone")), "yyyy-MM-dd HH:mm:ss"),
            F.lit("Not started"),
        ).alias("started"),
        shorten_source(F.col("full_uri")).alias("source"),
    )


def queue_summary(history: DataFrame, threshold: int = QUEUE_FULL_THRESHOLD) -> DataFrame:
    """Counters of the latest queue poll with counters; no row without one."""
    polls = history.where(F.col("total_jobs").isNotNull())
    latest = polls.groupBy().agg(F.max_by(F.struct(*polls.columns), F.struct("observed_at", "poll_id")).alias("q"))
    return latest.where(F.col("q").isNotNull()).select(
        F.col("q.observed_at").alias("observed_at"),
        F.col("q.total_jobs").alias("total"),
        F.col("q.running_jobs").alias("running"),
        F.col("q.queued_jobs").alias("queued"),
        F.col("q.succeeded_jobs").alias("succeeded"),
        F.col("q.failed_jobs").alias("failed"),
        (F.col("q.queued_jobs") >= threshold).alias("is_full"),
    )
