"""Session helpers: table loading, checkpoint folder, and the settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings every job expects. Adaptive execution re-plans joins at run time, splits skewed join
# partitions and coalesces small shuffle partitions; UTC keeps epoch-second arithmetic stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Tables with up to this many rows are small enough to pass through the driver and to each executor.
BROADCAST_ROWS = 200_000


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def local_session(app_name: str = "brickyard", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs; clusters build their own session."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for reliable checkpoints and intermediate tables.

    Uses the folder the cluster names in `spark.checkpoint.dir`. Only a local-mode session without one
    gets a fresh temporary folder, since there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="brickyard-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for a job's own intermediate output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/brickyard-out/{uuid.uuid4().hex}/{name}"


def to_local_path(path: str) -> str:
    """Strip a `file:` scheme so that Python file APIs can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_dir(path: str) -> None:
    os.makedirs(to_local_path(path), exist_ok=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any filesystem Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread CPU-heavy per-row work (parsing) over the cluster when the input has fewer partitions than cores.

    Large inputs already arrive in many file splits and pass through untouched; a small input that a
    single file split (or adaptive coalescing) left in one partition is redistributed round-robin,
    with an explicit count that adaptive execution keeps.
    """
    spark = df.sparkSession
    target = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parse_partitions(df: DataFrame) -> int:
    """Partitions for a CPU-heavy parse of `df`: as many as its input splits, and at least one per core."""
    return max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's checkpoint folder (see `checkpoint_dir`): cuts lineage and
    fixes the rows, so a lost executor recomputes from the checkpoint, not from the start."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write rows as a Parquet table below the checkpoint folder and read them back.

    For large intermediate tables: columns are compressed, and later reads take only those they need. Unlike
    `materialize` it keeps neither partitions nor their order.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a side of a join for broadcast if its known row count is small; others are joined as Spark plans it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def checkpoint_counted(df: DataFrame, condition: Column | None = None, times: Column | None = None) -> tuple[DataFrame, int]:
    """Reliable checkpoint plus a row count (of rows meeting `condition`, if given), gathered by the
    checkpoint's own job through an observation instead of a second job. With `times` each row counts that often."""
    checkpoint_dir(df.sparkSession)
    obs = Observation()
    metric = F.count_if(condition) if condition is not None else F.count(F.lit(1))
    if times is not None:
        metric = F.sum(F.when(F.lit(True) if condition is None else condition, times))
    saved = df.observe(obs, metric.alias("rows")).checkpoint(eager=True)
    return saved, int(obs.get["rows"] or 0)
