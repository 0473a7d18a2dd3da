"""Directory manifests (JSON) as a table of entries.

A manifest is a bare array or an object with a `files` array. Each element becomes a VARIANT of its own,
as a single VARIANT could not hold the listing of a large directory. The array is exploded with positions; elements that are not objects are skipped but still counted in
`pos`. Unreadable documents give no entries and are reported by `manifest_status`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.session import parse_partitions

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def manifest_status(dir_manifests: DataFrame) -> DataFrame:
    """One row per distinct dir_hash: `dir_hash, entries (array<variant>), readable`."""
    # An explicit partition count keeps adaptive execution from folding the parse into one task.
    docs = dir_manifests.select("dir_hash", "content").repartition(parse_partitions(dir_manifests), "dir_hash").dropDuplicates(["dir_hash"])
    entries = F.coalesce(
        F.from_json("content", "array<variant>", STRICT_JSON),
        F.from_json("content", "files array<variant>", STRICT_JSON)["files"],
    )
    return docs.select("dir_hash", entries.alias("entries")).withColumn("readable", F.col("entries").isNotNull())


def parse_dir_manifests(dir_manifests: DataFrame) -> DataFrame:
    """`dir_hash, pos, relpath, md5, size` for every object element of every readable manifest."""
    status = manifest_status(dir_manifests).where("readable")
    exploded = status.select("dir_hash", F.posexplode("entries").alias("pos", "e"))
    is_object = F.schema_of_variant(F.col("e")).startswith("OBJECT")
    return exploded.where(is_object).select(
        "dir_hash",
        F.col("pos").cast("int").alias("pos"),
        F.try_variant_get(F.col("e"), "$.relpath", "string").alias("relpath"),
        F.try_variant_get(F.col("e"), "$.md5", "string").alias("md5"),
        F.coalesce(F.try_variant_get(F.col("e"), "$.size", "bigint"), F.lit(0)).cast("bigint").alias("size"),
    )


def manifest_rows(dir_manifests: DataFrame) -> DataFrame:
    """One parse of each distinct manifest: `dir_hash, readable, pos, is_object, relpath, md5, size`.

    Unreadable and empty manifests keep one row with a NULL `pos`, so a single pass tells missing,
    unreadable, empty and listed directories apart.
    """
    status = manifest_status(dir_manifests)
    exploded = status.select("dir_hash", "readable", F.posexplode_outer("entries").alias("pos", "e"))
    e = F.col("e")
    return exploded.select(
        "dir_hash",
        "readable",
        F.col("pos").cast("int").alias("pos"),
        F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.try_variant_get(e, "$.relpath", "string").alias("relpath"),
        F.try_variant_get(e, "$.md5", "string").alias("md5"),
        F.coalesce(F.try_variant_get(e, "$.size", "bigint"), F.lit(0)).cast("bigint").alias("size"),
    )


def directory_totals(dir_manifests: DataFrame) -> DataFrame:
    """Files and bytes per readable manifest, empty ones included with zeros."""
    status = manifest_status(dir_manifests).where("readable").select("dir_hash")
    entries = parse_dir_manifests(dir_manifests)
    totals = entries.groupBy("dir_hash").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    return status.join(totals, "dir_hash", "left").select(
        "dir_hash",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )
