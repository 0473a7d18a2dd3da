"""Bulk loading of requested source files into named graphs, as set operations.

Requests apply in `added_seq` order to an empty store. A statement belongs to the first request that has it in the same
graph, by (added_seq, load_id); all its other occurrences are duplicates. Many requests may load one file into different
graphs, so the store can be much larger than the lines. Which request comes first depends only on the places of a
statement: the files that hold it, and its graph labels there. So statements are grouped by their places, and only the
groups meet the requests, not every statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.operators.ledger import latest_jobs
from brickyard.session import broadcast_if_small, checkpoint_counted, materialize, store_table
from brickyard.sources import rdf

LOADABLE_FORMATS = ["ntriples", "nquads"]
QUAD_COLS = ["s", "p", "o", "graph"]


def load_requests(load_jobs: DataFrame) -> DataFrame:
    """Per key the latest request: `load_id, source_uri, graph_uri, format, added_seq`."""
    return latest_jobs(load_jobs).select("load_id", "source_uri", "graph_uri", "format", "added_seq")


def first_owners(places: DataFrame, requests: DataFrame) -> DataFrame:
    """Per group of statements and graph the request that adds them: `places, n, graph, load_id, source_uri`.

    `places(places, n)` are the distinct places with their number of statements; a label of '' is none.
    """
    groups = materialize(places).withColumn("id", F.monotonically_increasing_id())
    asked = groups.select("id", F.inline("places")).join(requests, "source_uri")
    graph = F.when(F.col("label") != "", F.col("label")).otherwise(F.concat(F.lit("<"), F.col("graph_uri"), F.lit(">")))
    first = F.min_by(F.struct("load_id", "source_uri"), F.struct("added_seq", "load_id"))
    owners = asked.groupBy("id", graph.alias("graph")).agg(first.alias("first"))
    return groups.join(owners, "id").select("places", "n", "graph", "first.*")


def bulk_load(requests: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, statements): per request its status, records, duplicates and parse errors; and what the loaded ones add.

    Status is loaded, failed or skipped. The statements are distinct (s, p, o, graph), each with load_id and source_uri
    of the request that has it first.
    """
    parsed = store_table(rdf.parse_lines(lines).select("source_uri", "s", "p", "o", "g", F.col("reject").isNotNull().alias("rejected")), "parsed-lines")
    per_source = parsed.groupBy("source_uri").agg(F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("parse_errors"))
    counted = requests.join(per_source, "source_uri", "left").fillna(0, ["accepted", "parse_errors"])
    loadable, failed = F.col("format").isin(*LOADABLE_FORMATS), F.col("parse_errors") > 0
    status = F.when(~loadable, "skipped").when(loadable & failed, "failed").otherwise("loaded")
    counted = materialize(counted.withColumn("status", status))
    loaded = counted.where(loadable & ~failed)
    sources, n_sources = checkpoint_counted(loaded.select("source_uri").distinct())

    place = F.struct("source_uri", F.coalesce("g", F.lit("")).alias("label"))
    held = parsed.where("not rejected").join(broadcast_if_small(sources, n_sources), "source_uri", "left_semi")
    held = store_table(held.groupBy("s", "p", "o").agg(F.sort_array(F.collect_set(place)).alias("places")), "statements")
    owners, n_owners = checkpoint_counted(first_owners(held.groupBy("places").agg(F.count(F.lit(1)).alias("n")), loaded))
    added = owners.groupBy("load_id").agg(F.sum("n").alias("added"))
    count = lambda c, when=loadable: F.when(when, c).otherwise(0).cast("bigint")
    report = counted.join(added, "load_id", "left").select(
        "source_uri",
        "graph_uri",
        "load_id",
        "status",
        count(F.col("accepted")).alias("total_records"),
        count(F.col("accepted") - F.coalesce("added", F.lit(0)), loadable & ~failed).alias("duplicates"),
        count(F.col("parse_errors")).alias("parse_errors"),
    )
    quads = held.join(broadcast_if_small(owners.drop("n"), n_owners), "places").select(*QUAD_COLS, "load_id", "source_uri")
    return report, quads


def bulk_load_report(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Per request: status (loaded, failed or skipped), records, duplicates and parse errors."""
    return bulk_load(requests, lines)[0]


def loaded_quads(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct (s, p, o, graph) added by the loaded requests, each with load_id and source_uri of the request that has it first."""
    return bulk_load(requests, lines)[1]
