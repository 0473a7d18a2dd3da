"""Which stages of a dataset revision must run again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.closure import reachable
from brickyard.session import materialize


def path_and_parents(path: Column) -> Column:
    """A path and all folders above it, as written."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def outdated_stages(entries: DataFrame, frozen: DataFrame) -> DataFrame:
    """`ref, stage, changed_inputs, distance` of the stages with changed inputs and all stages that use their results.

    `entries` are stage entries (see `sources.locks`), `frozen` the (ref, stage) that never rerun. An input has changed
    when other stages of its revision write exactly its path, but none with the same hash. A stage uses another one when
    a path of its inputs equals, contains or lies below one of the other's outputs.
    """
    live = materialize(entries.join(frozen, ["ref", "stage"], "left_anti").select("ref", "stage", "side", "path", "effective_hash", "repo"))
    outs = entries.where("side = 'out'").select("ref", F.col("stage").alias("maker"), "path", F.col("effective_hash").alias("made")).distinct()
    deps = live.where("side = 'dep' and repo is null").select("ref", "stage", "path", "effective_hash").distinct()
    same = F.coalesce(F.col("made") == F.col("effective_hash"), F.lit(False))
    inputs = deps.join(outs, ["ref", "path"]).where("maker != stage").groupBy("ref", "stage", "path", "effective_hash").agg(F.bool_or(same).alias("current"))
    changed = materialize(inputs.where("not current").groupBy("ref", "stage").agg(F.countDistinct("path").alias("changed_inputs")))

    made = live.where("side = 'out'").select("ref", F.col("stage").alias("maker"), "path").distinct()
    needed = deps.select("ref", "stage", "path").distinct()
    above = lambda df: df.withColumn("path", F.explode(path_and_parents(F.col("path"))))
    uses = above(needed).join(made, ["ref", "path"]).unionByName(needed.join(above(made), ["ref", "path"]))
    links = uses.where("maker != stage").select(F.struct("ref", F.col("maker").alias("stage")).alias("src"), F.struct("ref", "stage").alias("dst"))
    later = reachable(links, changed.select(F.col("ref").alias("key"), F.struct("ref", "stage").alias("node")))
    distances = changed.select("ref", "stage", F.lit(0).alias("distance")).union(later.select("node.ref", "node.stage", "depth"))
    return distances.groupBy("ref", "stage").agg(F.min("distance").alias("distance")).join(changed, ["ref", "stage"], "left").select(
        "ref", "stage", F.coalesce("changed_inputs", F.lit(0).cast("long")).alias("changed_inputs"), "distance"
    )
