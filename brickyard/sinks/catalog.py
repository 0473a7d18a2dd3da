"""Catalogue sinks: CSV, JSON lines, checksum lines and a fixed-width text report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.text import catalog_text_line, size_text

EXPORT_COLUMNS = ["ref", "stage", "path", "type", "hash", "uri", "from_directory", "size"]


def export_rows(catalog: DataFrame) -> DataFrame:
    """Rows of the catalogue without errors with their checksum line, size text and report line."""
    files = catalog.where(F.col("error").isNull())
    st = size_text(F.col("size"))
    return files.select(
        *EXPORT_COLUMNS,
        F.concat(F.coalesce("hash", F.lit("")), F.lit("  "), F.coalesce("path", F.lit(""))).alias("checksum_line"),
        catalog_text_line(F.col("stage"), F.col("path"), F.col("type"), F.col("hash"), st).alias("text_line"),
        st.alias("size_text"),
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """CSV with a header and the catalogue column names; every field quoted, blanks kept."""
    (
        rows.select(*EXPORT_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_lines(rows: DataFrame, path: str) -> None:
    """JSON lines with NULL fields kept."""
    rows.select(*EXPORT_COLUMNS).write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def write_checksums(rows: DataFrame, path: str) -> None:
    rows.select(F.col("checksum_line").alias("value")).write.mode("errorifexists").text(path)


def report_lines(rows: DataFrame, catalog: DataFrame, stage_counts: DataFrame) -> DataFrame:
    """Report text ordered by ref, stage, path, with a summary line per ref after its files.

    `stage_counts(ref, stages)`. Each line carries (ref, kind, stage, path) sort keys so the writer
    can order globally with a distributed sort.
    """
    files = rows.select("ref", F.lit(0).alias("kind"), "stage", "path", F.col("text_line").alias("value"))
    totals = rows.groupBy("ref").agg(F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("size", F.lit(0))).alias("bytes"))
    summary = totals.join(stage_counts, "ref", "left").select(
        "ref",
        F.lit(1).alias("kind"),
        F.lit(None).cast("string").alias("stage"),
        F.lit(None).cast("string").alias("path"),
        F.format_string("Total: %d files, %s, %d stages in %s", F.col("files"), size_text(F.col("bytes")), F.coalesce("stages", F.lit(0)), F.col("ref")).alias("value"),
    )
    return files.unionByName(summary)


def write_text_report(lines: DataFrame, path: str) -> None:
    lines.orderBy("ref", "kind", "stage", "path").select("value").write.mode("errorifexists").text(path)
