"""Loader polls as a stream: typed observations and per-load tracking.

`ingest_polls` appends one typed row per distinct poll to an observations table. Each micro-batch
drops poll ids the table already holds, so a batch replayed after a stop, or a redelivered poll,
is written once.

`track_loads` keeps per-load state with `applyInPandasWithState`: the saved job row and the load's
observations keyed by poll id. The state is re-folded in (observed_at, seq) order on every update,
so late rows count and arrival order never changes the result, which equals the batch fold. Every
status change is emitted once, as a row of its own with the time of the poll that made it
(`changed_at`); a row without that time follows if the load's state differs from the last row.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from brickyard.operators.ledger import STATUS_MAP
from brickyard.session import path_exists
from brickyard.sources.polls import OBSERVATION_COLUMNS, observations

POLL_SCHEMA = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("load_id", StringType()),
        StructField("observed_at", TimestampType()),
        StructField("seq", LongType()),
        StructField("payload", StringType()),
    ]
)
TIMEOUT_SECONDS = 3600
FINAL_STATUSES = ("completed", "failed")


def poll_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw polls from the Parquet files of a folder.

    With `file_glob`, from the entries of the folder that match it: single files, or tables made of part files.
    """
    reader = spark.readStream.schema(POLL_SCHEMA)
    if file_glob:
        # In braces even a plain name is a pattern, and a stream takes a pattern for files and folders alike.
        source_dir = f"{source_dir.rstrip('/')}/{{{file_glob}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def ingest_polls(polls: DataFrame, table_path: str, checkpoint_path: str) -> None:
    """Append the typed observations of a poll stream to `table_path`; runs until the input is consumed."""
    spark = polls.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        obs = observations(batch.dropDuplicates(["poll_id"])).select(*OBSERVATION_COLUMNS)
        if path_exists(spark, table_path):
            obs = obs.join(spark.read.parquet(table_path).select("poll_id"), "poll_id", "left_anti")
        obs.write.mode("append").parquet(table_path)

    query = (
        polls.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


TRACK_OUTPUT = StructType(
    [
        StructField("load_id", StringType()),
        StructField("status", StringType()),
        StructField("started_at", LongType()),
        StructField("completed_at", LongType()),
        StructField("failed_at", LongType()),
        StructField("total_records", LongType()),
        StructField("loaded_records", LongType()),
        StructField("error_details", StringType()),
        StructField("changes", LongType()),
        StructField("timed_out", BooleanType()),
        StructField("changed_at", LongType()),
        StructField("version", LongType()),
    ]
)
STATE_FIELDS = [name for name in TRACK_OUTPUT.names if name not in ("load_id", "changed_at", "version")]
TRACK_STATE = StructType([StructField("blob", StringType())])
SAVED_FIELDS = ["status", "started_at", "completed_at", "failed_at", "total_records", "loaded_records", "error_details", "errors"]


def _none(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def fold_load(saved: dict, obs: list[list]) -> tuple[dict, list[tuple[str, dict]]]:
    """Fold a load's observations (lists of [observed_us, seq, status, t, total, loaded, details, errors]) into its saved row.

    Returns the final state, and for each status change a key that names it and the state right after it.
    """
    cur = dict(saved)
    changes, steps = 0, []
    ordered = sorted(obs, key=lambda o: (o[0], o[1]))
    for observed_us, seq, status, t, total, loaded, details, errors in ordered:
        before = cur["status"]
        if status is not None:
            new = STATUS_MAP.get(status, status)
            if new != cur["status"]:
                changes += 1
            cur["status"] = new
            if status == "LOAD_IN_PROGRESS" and not cur["started_at"]:
                cur["started_at"] = t
            if status == "LOAD_COMPLETED" and not cur["completed_at"]:
                cur["completed_at"] = t
            if status == "LOAD_FAILED":
                if not cur["failed_at"]:
                    cur["failed_at"] = t
                if details is not None:
                    cur["error_details"] = details
                if errors is not None:
                    cur["errors"] = errors
        if total is not None:
            cur["total_records"] = total
        if loaded is not None:
            cur["loaded_records"] = loaded
        if cur["status"] != before:
            steps.append((f"{observed_us} {seq} {cur['status']}", {**cur, "changes": changes, "timed_out": False, "changed_at": t}))
    span = (ordered[-1][0] - ordered[0][0]) if ordered else 0
    cur["changes"] = changes
    cur["timed_out"] = bool(ordered) and cur["status"] not in FINAL_STATUSES and span > TIMEOUT_SECONDS * 1_000_000
    return cur, steps


def _track(key, pdfs, state):
    blob = json.loads(state.get[0]) if state.exists else {"saved": None, "obs": {}, "emitted": [], "last": None, "version": 0}
    for pdf in pdfs:
        for row in pdf.itertuples(index=False):
            if blob["saved"] is None:
                blob["saved"] = {f: _none(getattr(row, "saved_" + f)) for f in SAVED_FIELDS}
            us = int(row.observed_us)
            blob["obs"][str(int(row.poll_id))] = [
                us, int(row.seq), _none(row.status), us // 1_000_000, _none(row.total_records), _none(row.loaded_records),
                _none(row.error_details), _none(row.errors),
            ]
    cur, steps = fold_load(blob["saved"], list(blob["obs"].values()))
    rows = []

    def emit(step: dict) -> None:
        blob["version"] += 1
        blob["last"] = [step[f] for f in STATE_FIELDS]
        rows.append([key[0], *blob["last"], step.get("changed_at"), blob["version"]])

    for name, step in steps:
        if name not in blob["emitted"]:
            blob["emitted"].append(name)
            emit(step)
    if [cur[f] for f in STATE_FIELDS] != blob["last"]:
        emit(cur)
    state.update((json.dumps(blob, default=int),))
    if rows:
        yield pd.DataFrame(rows, columns=TRACK_OUTPUT.names, dtype=object)


def track_changes(polls: DataFrame, load_jobs: DataFrame) -> DataFrame:
    """Streaming DataFrame of per-load rows: one for each status change, and one for each other change of state.

    Of several saved rows of a load, the last added one counts.
    """
    last = load_jobs.groupBy("load_id").agg(F.max_by(F.struct(*SAVED_FIELDS), "added_seq").alias("saved"))
    saved = last.select("load_id", *[F.col(f"saved.{f}").alias("saved_" + f) for f in SAVED_FIELDS])
    obs = observations(polls).join(saved, "load_id")
    # Epoch microseconds are computed here, so no time-zone conversion happens on the way to pandas.
    obs = obs.select("load_id", "poll_id", F.unix_micros("observed_at").alias("observed_us"), "seq", "status", "total_records",
                     "loaded_records", "error_details", "errors", *["saved_" + f for f in SAVED_FIELDS])
    return obs.groupBy("load_id").applyInPandasWithState(
        _track, TRACK_OUTPUT, TRACK_STATE, outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout
    )


def track_loads(polls: DataFrame, load_jobs: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Run the tracker until the input is consumed, appending change rows to `output_path` (exactly once)."""
    query = (
        track_changes(polls, load_jobs)
        .writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_states(spark: SparkSession, output_path: str) -> DataFrame:
    """Latest emitted state per load from the tracker's output."""
    rows = spark.read.parquet(output_path)
    latest = rows.groupBy("load_id").agg(F.max_by(F.struct(*STATE_FIELDS), "version").alias("s"))
    return latest.select("load_id", *[F.col("s." + c).alias(c) for c in STATE_FIELDS])
