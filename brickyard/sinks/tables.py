"""Table sinks: ledger, graph files, sorted text, shards, snapshots and load logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import broadcast_if_small, checkpoint_counted, materialize, path_exists


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table; by default refuse to write over existing data."""
    df.write.mode(mode).parquet(path)


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and name[len("version="):].isdigit():
            out.append(int(name[len("version="):]))
    return sorted(out)


def write_new_version(df: DataFrame, path: str) -> str:
    """Write `df` as the next version of the table at `path` (`<path>/version=<n>`) and return its folder.

    The previous versions stay as they are, so a job may read the current version while writing the
    next one, and a rerun after a stop simply writes another version. `read_current` reads the newest.
    """
    spark = df.sparkSession
    versions = _versions(spark, path)
    target = f"{path.rstrip('/')}/version={(versions[-1] + 1) if versions else 1}"
    df.write.mode("errorifexists").parquet(target)
    return target


def read_current(spark: SparkSession, path: str) -> DataFrame:
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table versions under {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}")


def write_ledger_map(jobs: DataFrame, path: str) -> None:
    """Key → job JSON, one entry per line: {"<source_uri>|<graph or default>": {job fields}}."""
    key = F.concat(F.col("source_uri"), F.lit("|"), F.coalesce(F.col("graph_uri"), F.lit("default")))
    jobs.select(F.to_json(F.create_map(key, F.struct(*[F.col(c) for c in jobs.columns]))).alias("value")).write.mode("errorifexists").text(path)


def read_ledger_map(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a key → job JSON export back into job rows (`schema` is the job columns' DDL)."""
    raw = spark.read.text(path).select(F.from_json("value", f"map<string, struct<{schema}>>").alias("m"))
    return raw.select(F.explode("m").alias("key", "job")).select("job.*")


def write_completed_csv(completed: DataFrame, path: str) -> None:
    completed.select("load_id", "source_uri", "graph_uri", "status", "duration").write.mode("errorifexists").option("header", True).option(
        "quoteAll", True
    ).option("escape", '"').csv(path)


def write_graph(dictionary: DataFrame, id_triples: DataFrame, header: DataFrame, path: str) -> None:
    """Dictionary, triples in subject order, an object-ordered copy and the header counts."""
    base = path.rstrip("/")
    dictionary.repartitionByRange("role", "id").sortWithinPartitions("role", "id").write.mode("errorifexists").parquet(f"{base}/dictionary")
    id_triples.repartitionByRange("s", "p", "o").sortWithinPartitions("s", "p", "o").write.mode("errorifexists").parquet(f"{base}/triples_spo")
    id_triples.repartitionByRange("o", "p", "s").sortWithinPartitions("o", "p", "s").write.mode("errorifexists").parquet(f"{base}/triples_ops")
    header.write.mode("errorifexists").json(f"{base}/header")


def read_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    base = path.rstrip("/")
    return spark.read.parquet(f"{base}/dictionary"), spark.read.parquet(f"{base}/triples_spo")


def write_sorted_text(sorted_lines: DataFrame, path: str) -> None:
    """Lines in their `pos` order as text split on LF only; range-partitioned so part files concatenate in order."""
    sorted_lines.repartitionByRange("pos").sortWithinPartitions("pos").select(F.col("line").alias("value")).write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(path)


def write_shards(shards: DataFrame, lines: DataFrame, path: str) -> None:
    """One folder per (file, shard) of whole lines; its part files, in name order, hold them in line order."""
    rows = shards.join(lines.select("line_id", "line_no", "line"), "line_id").withColumn("file", F.md5("source_uri"))
    rows.repartitionByRange("file", "shard", "line_no").sortWithinPartitions("file", "shard", "line_no").select(
        "file", "shard", F.col("line").alias("value")
    ).write.mode("errorifexists").partitionBy("file", "shard").text(path)


def append_triples(triples: DataFrame, path: str) -> None:
    """Append the (s, p, o) that the graph table at `path` doesn't hold yet; the table is made if there is none."""
    new = triples.select("s", "p", "o").distinct()
    if path_exists(triples.sparkSession, path):
        new = materialize(new.join(triples.sparkSession.read.parquet(path), ["s", "p", "o"], "left_anti"))
    new.write.mode("append").parquet(path)


def append_loaded_statements(spark: SparkSession, report: DataFrame, quads: DataFrame, store_path: str) -> DataFrame:
    """Append the statements of newly loaded requests to the graph store; requests already logged are skipped.

    The store is `<store>/statements` (s, p, o, graph, and load_id and source_uri of the request that added it) and
    `<store>/loaded` (load_id). A rerun after a stop neither loses nor repeats statements: new statements are
    anti-joined with the store first, and the log is written after them. Returns the requests loaded by this call.
    """
    base = store_path.rstrip("/")
    loaded = report.where(F.col("status").isin("loaded", "completed")).select("load_id")
    if path_exists(spark, f"{base}/loaded"):
        loaded = loaded.join(spark.read.parquet(f"{base}/loaded"), "load_id", "left_anti")
    loaded, n_loaded = checkpoint_counted(loaded)
    new = quads.join(broadcast_if_small(loaded, n_loaded), "load_id", "left_semi").select("s", "p", "o", "graph", "load_id", "source_uri")
    if path_exists(spark, f"{base}/statements"):
        existing = spark.read.parquet(f"{base}/statements")
        new = materialize(new.join(existing, [new[c].eqNullSafe(existing[c]) for c in ["s", "p", "o", "graph"]], "left_anti"))
    new.write.mode("append").parquet(f"{base}/statements")
    loaded.write.mode("append").parquet(f"{base}/loaded")
    return loaded
