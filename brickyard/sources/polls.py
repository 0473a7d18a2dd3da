"""Loader status responses (JSON) as typed observation and queue-counter tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OBSERVATION_COLUMNS = [
    "poll_id", "load_id", "observed_at", "seq", "status", "full_uri", "start_time", "total_records",
    "loaded_records", "parsing_errors", "insert_errors", "duplicates", "time_spent", "error_details", "errors",
]


def _payload_variant(payload: Column) -> Column:
    return F.try_parse_json(payload)


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def start_time_of(value: Column, session_zone: str = "UTC") -> Column:
    """A start time given as epoch seconds or as ISO-8601 UTC text; NULL when absent, 0 or unreadable.

    Text with a zone or offset is read as written; text without one is taken as UTC, not as the
    session's zone.
    """
    as_number = F.try_variant_get(value, "$", "bigint")
    text = F.try_variant_get(value, "$", "string")
    zoned = text.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$")
    wall = F.try_to_timestamp(text).cast("timestamp_ntz")
    from_plain = F.convert_timezone(F.lit("UTC"), F.lit(session_zone), wall).cast("timestamp")
    from_text = F.when(zoned, F.try_to_timestamp(text)).otherwise(from_plain)
    return F.when(as_number.isNotNull(), F.when(as_number != 0, F.timestamp_seconds(as_number))).otherwise(from_text)


def observations(polls: DataFrame) -> DataFrame:
    """One typed row per distinct poll of a load whose payload has an object at payload.overallStatus.

    Works on a batch or a streaming DataFrame (it is a projection and a filter); deduplication of
    redelivered polls is left to the caller so streams can choose how to keep that state.
    """
    v = _payload_variant(F.col("payload"))
    os_ = F.try_variant_get(v, "$.payload.overallStatus", "variant")
    base = polls.where(F.col("load_id").isNotNull()).select(
        "poll_id", "load_id", "observed_at", "seq", "payload", os_.alias("os")
    ).where(_is_object(F.col("os")))

    def field(name: str, type_: str = "string") -> Column:
        return F.try_variant_get(F.col("os"), f"$.{name}", type_)

    return base.select(
        "poll_id",
        "load_id",
        "observed_at",
        "seq",
        field("status").alias("status"),
        field("fullUri").alias("full_uri"),
        start_time_of(F.try_variant_get(F.col("os"), "$.startTime", "variant"), polls.sparkSession.conf.get("spark.sql.session.timeZone")).alias(
            "start_time"
        ),
        field("totalRecords", "bigint").alias("total_records"),
        field("loadedRecords", "bigint").alias("loaded_records"),
        field("parsingErrors", "bigint").alias("parsing_errors"),
        field("insertErrors", "bigint").alias("insert_errors"),
        field("totalDuplicates", "bigint").alias("duplicates"),
        field("totalTimeSpent", "bigint").alias("time_spent"),
        field("errorDetails").alias("error_details"),
        F.get_json_object(F.col("payload"), "$.payload.errors").alias("errors"),
    )


def distinct_observations(polls: DataFrame) -> DataFrame:
    """Observations of a batch of polls, a redelivered poll_id once."""
    return observations(polls.dropDuplicates(["poll_id"]))


QUEUE_COUNTERS = [
    ("total_jobs", "fullQueueSize"),
    ("running_jobs", "runningJobs"),
    ("queued_jobs", "queuedJobs"),
    ("succeeded_jobs", "succeededJobs"),
    ("failed_jobs", "failedJobs"),
]


def queue_status_history(polls: DataFrame) -> DataFrame:
    """Queue counters of every queue-status poll (no load_id) whose payload parses; missing counters are 0."""
    v = _payload_variant(F.col("payload"))
    base = (
        polls.dropDuplicates(["poll_id"])
        .where(F.col("load_id").isNull())
        .select("poll_id", "observed_at", v.alias("v"))
        .where(F.col("v").isNotNull())
        .withColumn("os", F.try_variant_get(F.col("v"), "$.payload.overallStatus", "variant"))
        .withColumn("os_ok", _is_object(F.col("os")))
    )
    cols = [F.col("poll_id"), F.col("observed_at")]
    for out, key in QUEUE_COUNTERS:
        cols.append(
            F.when(F.col("os_ok"), F.coalesce(F.try_variant_get(F.col("os"), f"$.{key}", "bigint"), F.lit(0)))
            .cast("bigint")
            .alias(out)
        )
    ids = F.try_variant_get(F.col("v"), "$.payload.loadIds", "array<string>")
    cols.append(F.coalesce(ids, F.array().cast("array<string>")).alias("recent_loads"))
    return base.select(*cols)
