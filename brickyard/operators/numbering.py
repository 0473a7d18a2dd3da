"""Dense row numbers in a global order without a single-task window.

The rows are range-partitioned on (group, order) and sorted within partitions, then materialised
with a reliable checkpoint so that partition contents stay fixed. Per (partition, group) counts give
each partition's starting offset through a small window over those counts (one row per partition and
group), and each row adds its position inside its partition. A group larger than a partition simply
spans several partitions, so no key, however large, lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickyard.session import checkpoint_counted, materialize

# Offset tables up to this many rows are broadcast to the numbered rows.
BROADCAST_ROWS = 1_000_000


def number_rows(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None, num_partitions: int | None = None,
                name: str = "row_index", with_totals: bool = False):
    """Add `name`: 0-based position of each row within its group in the given order (ties keep an arbitrary but fixed order).

    With `with_totals` also return {group values: row count}, read from the small offsets table;
    meant for a handful of groups.
    """
    group_cols = list(group_cols or [])
    keys = group_cols + list(order_cols)
    # Without an explicit count adaptive execution sizes the range partitions to the data; the
    # numbering is correct for any partitioning because the partitions are fixed by the checkpoint.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys)
    ordered = materialize(ordered.withColumn("_pid", F.spark_partition_id()))
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    counts = ordered.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    starts = counts.withColumn("_start", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cnt"))
    # One row per (partition, group present in it): at most partitions + groups rows. Broadcast it
    # when that count is small, so the numbered rows are not shuffled again.
    starts, n_starts = checkpoint_counted(starts.select("_pid", *group_cols, "_start", "_first", "_cnt"))
    totals = None
    if with_totals:
        rows = starts.groupBy(*group_cols).agg(F.sum("_cnt").alias("n")).collect()
        totals = {tuple(r[c] for c in group_cols): int(r["n"]) for r in rows}
    starts = starts.drop("_cnt")
    if n_starts <= BROADCAST_ROWS:
        starts = F.broadcast(starts)
    numbered = ordered.join(starts, ["_pid", *group_cols])
    result = numbered.withColumn(name, (F.col("_start") + F.col("_mid") - F.col("_first")).cast("bigint")).drop("_pid", "_mid", "_start", "_first")
    return (result, totals) if with_totals else result
