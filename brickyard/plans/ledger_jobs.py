"""Load-ledger jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.operators import ledger as led
from brickyard.operators import loads
from brickyard.plans.catalog_jobs import catalogued_files
from brickyard.session import materialize, path_exists, scratch_path
from brickyard.sinks.reports import copy_staged
from brickyard.sinks.tables import append_loaded_statements, read_current, write_new_version
from brickyard.sources import polls, tables

# Reference time of the reports: 2024-07-01T00:00:00Z in epoch seconds.
REPORT_NOW = 1719792000


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.distinct_observations(tables.loader_polls(spark, data_dir))


def refresh_load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current job per key after folding every loader response into the ledger."""
    return led.refresh_ledger(tables.load_jobs(spark, data_dir), observations(spark, data_dir)).select(*led.LEDGER_COLUMNS)


def active_jobs(spark: SparkSession, data_dir: str, status: str | None = None, keys=None) -> DataFrame:
    return led.select_jobs(refresh_load_ledger(spark, data_dir), status=status, keys=keys)


def remove_failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.remove_failed(refresh_load_ledger(spark, data_dir))


def expire_jobs(spark: SparkSession, data_dir: str, now: int = REPORT_NOW, max_age: int = led.DEFAULT_MAX_AGE) -> DataFrame:
    return led.expire_jobs(refresh_load_ledger(spark, data_dir), now=now, max_age=max_age)


def job_metrics(spark: SparkSession, data_dir: str, now: int = REPORT_NOW) -> DataFrame:
    return led.job_metrics(refresh_load_ledger(spark, data_dir), now=now)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.status_counts(refresh_load_ledger(spark, data_dir))


def export_completed_jobs(spark: SparkSession, data_dir: str, now: int = REPORT_NOW) -> DataFrame:
    return led.completed_jobs(refresh_load_ledger(spark, data_dir), now=now)


def failed_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.failed_load_errors(refresh_load_ledger(spark, data_dir))


def load_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.load_outcomes_by_day(refresh_load_ledger(spark, data_dir))


def queue_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return polls.queue_status_history(tables.loader_polls(spark, data_dir))


def queue_summary(spark: SparkSession, data_dir: str, threshold: int = led.QUEUE_FULL_THRESHOLD) -> DataFrame:
    return led.queue_summary(queue_status_history(spark, data_dir), threshold=threshold)


def loads_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.loads_by_source(observations(spark, data_dir))


def loader_status_report(spark: SparkSession, data_dir: str, load_ids=None, limit: int | None = None) -> DataFrame:
    return led.status_report(observations(spark, data_dir), load_ids=load_ids, limit=limit)


def plan_loads(spark: SparkSession, data_dir: str, graph_uri: str | None = None) -> DataFrame:
    return loads.plan_loads(catalogued_files(spark, data_dir), graph_uri=graph_uri)


def plan_staging(spark: SparkSession, data_dir: str, prefix: str = loads.DEFAULT_STAGING_PREFIX) -> DataFrame:
    return loads.plan_staging(catalogued_files(spark, data_dir), prefix=prefix)


def pending_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.pending_loads(plan_loads(spark, data_dir), refresh_load_ledger(spark, data_dir))


def load_coverage_by_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    files = catalogued_files(spark, data_dir)
    return loads.load_coverage(files, loads.plan_staging(files), refresh_load_ledger(spark, data_dir)).select(
        "ref", "rdf_files", "loaded", "pending"
    )


def completed_job_records(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every completed current job as a JSON record with all its saved fields, NULL ones included, and read them back."""
    path = path or scratch_path(spark, "completed-jobs")
    records = refresh_load_ledger(spark, data_dir).where("status = 'completed'").drop("added_seq")
    records.write.option("ignoreNullFields", False).json(path)
    return spark.read.schema(records.schema).json(path)


def load_missing_files(spark: SparkSession, data_dir: str, ledger: str | None = None, store: str | None = None, copy_files: bool = False) -> DataFrame:
    """Load every catalogued file without a completed load into the graph store, and record each attempt in the ledger.

    A file that needs a suffix is read from its staged copy; `copy_files` makes these copies first, for stores that this
    session reaches. `ledger` and `store` are folders, new ones by default. A second run on the same ledger finds the
    completed files done and tries only the others again.
    """
    ledger, store = ledger or scratch_path(spark, "ledger"), store or scratch_path(spark, "graph-store")
    jobs = read_current(spark, ledger) if path_exists(spark, ledger) else materialize(refresh_load_ledger(spark, data_dir))
    files = materialize(catalogued_files(spark, data_dir))
    staging = loads.plan_staging(files)
    waiting = loads.pending_loads(loads.plan_loads(files), jobs).select("source", "format").distinct()
    staged = staging.groupBy(F.col("source_uri").alias("source")).agg(F.min("staged_uri").alias("staged_uri"))
    requests = waiting.join(staged, "source", "left").select(
        F.sha2(F.concat_ws("|", "source", "format"), 256).alias("load_id"), "source", "format", F.coalesce("staged_uri", "source").alias("load_uri")
    )
    requests = materialize(requests)
    if copy_files:
        copy_staged(requests.where("load_uri != source").select(F.col("source").alias("source_uri"), F.col("load_uri").alias("staged_uri")))
    outcomes, statements = loads.load_files(requests, tables.rdf_lines(spark, data_dir))
    append_loaded_statements(spark, outcomes, statements, store)
    tried = outcomes.where(F.col("status").isin("completed", "failed")).select(
        "load_id", F.col("source").alias("source_uri"), "format", "status", "total_records",
        F.when(F.col("status") == "completed", F.col("total_records")).otherwise(0).alias("loaded_records"), F.lit("load").alias("stage"),
    )
    last = jobs.agg(F.coalesce(F.max("added_seq"), F.lit(0))).first()[0]
    tried = tried.withColumn("added_seq", F.lit(last + 1).cast("long"))
    kept = jobs.join(tried.select("source_uri"), (jobs["source_uri"] == tried["source_uri"]) & jobs["graph_uri"].isNull(), "left_anti")
    write_new_version(kept.unionByName(tried, allowMissingColumns=True), ledger)
    return outcomes.select("source", "format", "load_uri", "status", "total_records", "parse_errors")
