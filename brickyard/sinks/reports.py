"""Report sinks: loader status report, dependency manifests, staged copies."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.operators.ledger import latest_observations, shorten_source
from brickyard.session import materialize

STATUS_TSV_HEADER = ["LOAD_ID", "STATUS", "TOTAL_RECORDS", "PARSING_ERRORS", "INSERT_ERRORS", "DUPLICATES", "TIME_SPENT", "SOURCE"]


def write_status_report(observations: DataFrame, path: str, fmt: str = "json") -> None:
    """Latest response per load as JSON records or as TSV with the loader report's header."""
    latest = latest_observations(observations)
    if fmt == "json":
        latest.select(
            "load_id", F.coalesce("status", F.lit("UNKNOWN")).alias("status"), "total_records", "parsing_errors", "insert_errors",
            "duplicates", "time_spent", "start_time", "full_uri",
        ).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    elif fmt == "tsv":
        cols = [
            F.col("load_id"), F.coalesce("status", F.lit("UNKNOWN")), F.coalesce("total_records", F.lit(0)),
            F.coalesce("parsing_errors", F.lit(0)), F.coalesce("insert_errors", F.lit(0)), F.coalesce("duplicates", F.lit(0)),
            F.coalesce("time_spent", F.lit(0)), shorten_source(F.col("full_uri")),
        ]
        latest.select(*[c.cast("string").alias(n) for c, n in zip(cols, STATUS_TSV_HEADER)]).write.mode("errorifexists").option(
            "header", True
        ).option("sep", "\t").csv(path)
    else:
        raise ValueError(f"unknown report format: {fmt}")


def write_dependency_manifests(deps: DataFrame, path: str) -> None:
    """One manifest per revision: its dependency URLs in `pos` order, in a folder per revision."""
    rows = deps.withColumn("revision", F.sha2("ref", 256)).repartition("revision").sortWithinPartitions("revision", "pos")
    rows.select("revision", F.concat_ws(" ", "url", F.coalesce("rev", F.lit("")), F.coalesce("path", F.lit(""))).alias("value")).write.mode(
        "errorifexists"
    ).partitionBy("revision").text(path)


def _copy_uris(batches):
    import pyarrow.fs as pafs

    for pdf in batches:
        status, messages = [], []
        for src, dst in zip(pdf["source_uri"], pdf["staged_uri"]):
            try:
                src_fs, src_path = pafs.FileSystem.from_uri(src)
                dst_fs, dst_path = pafs.FileSystem.from_uri(dst)
                parent = os.path.dirname(dst_path)
                tmp = f"{parent}/.{os.path.basename(dst_path)}.partial"
                dst_fs.create_dir(parent, recursive=True)
                with src_fs.open_input_stream(src_path, compression=None) as inp, dst_fs.open_output_stream(tmp, compression=None) as out:
                    while True:
                        chunk = inp.read(8 << 20)
                        if not chunk:
                            break
                        out.write(chunk)
                dst_fs.move(tmp, dst_path)
                status.append("done")
                messages.append(None)
            except Exception as exc:  # one failed copy is reported, the others go on
                status.append("error")
                messages.append(str(exc)[:500])
        yield pd.DataFrame({"source_uri": pdf["source_uri"], "staged_uri": pdf["staged_uri"], "status": status, "message": messages})


def copy_staged(staging: DataFrame, partitions: int | None = None) -> DataFrame:
    """Copy each source to its staged address once (the plan has one row per pair); retries rewrite safely."""
    spark = staging.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    plan = staging.select("source_uri", "staged_uri").dropDuplicates(["source_uri", "staged_uri"]).repartition(n, "staged_uri")
    return materialize(plan.mapInPandas(_copy_uris, "source_uri string, staged_uri string, status string, message string"))
