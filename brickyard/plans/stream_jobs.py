"""Streaming jobs over a folder of input tables. Each runs its stream until the input is consumed
(an `availableNow` trigger), then returns the table the stream wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brickyard.session import scratch_path
from brickyard.sources import tables
from brickyard.streaming import polls as ps

POLLS_FILE = "loader_polls.parquet"


def ingest_loader_polls_stream(spark: SparkSession, data_dir: str, table_path: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    table_path = table_path or scratch_path(spark, "observations")
    checkpoint_path = checkpoint_path or scratch_path(spark, "observations-checkpoint")
    ps.ingest_polls(ps.poll_stream(spark, data_dir, POLLS_FILE), table_path, checkpoint_path)
    return spark.read.parquet(table_path)


def track_loads_stream(spark: SparkSession, data_dir: str, output_path: str | None = None, checkpoint_path: str | None = None) -> DataFrame:
    output_path = output_path or scratch_path(spark, "load-tracking")
    checkpoint_path = checkpoint_path or scratch_path(spark, "load-tracking-checkpoint")
    ps.track_loads(ps.poll_stream(spark, data_dir, POLLS_FILE), tables.load_jobs(spark, data_dir), output_path, checkpoint_path)
    return ps.current_states(spark, output_path)
