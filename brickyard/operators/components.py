"""Connected components of a link table, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from brickyard.session import checkpoint_dir


# Up to this many links are joined and grouped in one task, which needs no shuffle at all.
FEW_LINKS = 50_000


def settle(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Distinct links on reliable storage, with their number and a sum of hashes to tell two rounds apart."""
    checkpoint_dir(links.sparkSession)
    seen = Observation()
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    saved = links.distinct().observe(seen, F.count(F.lit(1)).alias("n"), total.alias("hashes")).checkpoint(eager=True)
    return saved, (seen.get["n"], seen.get["hashes"])


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` (its smallest member) for every node of the links (a, b).

    A round points each node's larger neighbours, then its smaller ones, at the smallest it knows. Every round
    is a sum over links, so a hub with many links is combined before the shuffle and split by the join. Few links
    stay in one task: dozens of shuffles of small tables would leave thousands of small files.
    """
    links, before = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b"))
    while True:
        near = (lambda df: df.coalesce(1)) if before[0] <= FEW_LINKS else (lambda df: df)
        both = near(links.union(links.select("b", "a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = near(large.where("a != b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = near(large.join(least, "a")).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links, after = settle(small.select("l.a", "l.b").where("a != b"))
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
