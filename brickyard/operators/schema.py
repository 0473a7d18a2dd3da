"""What a graph says about its own structure: classes of entities, links between classes, and how well entities are linked."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions import terms as T
from brickyard.operators.closure import reachable
from brickyard.session import broadcast_if_small, checkpoint_counted, materialize, store_table

RDFS_SUBCLASS_OF = T.iri("rdfs:subClassOf")
DAMPING = 0.85
RANK_ERROR = 0.001  # largest relative error of a rank


def stated_types(triples: DataFrame) -> DataFrame:
    return triples.where(F.col("p") == T.RDF_TYPE).select(F.col("s").alias("x"), F.col("o").alias("c")).distinct()


def infer_types(triples: DataFrame) -> DataFrame:
    """`x, c, distance`: every class of every entity, with the fewest subclass links from a stated type.

    The hierarchy is walked from the classes in use only, once for each, not once for each of their members.
    """
    stated = materialize(stated_types(triples))
    links = triples.where(F.col("p") == RDFS_SUBCLASS_OF).select(F.col("s").alias("src"), F.col("o").alias("dst"))
    used = stated.select(F.col("c").alias("key"), F.col("c").alias("node")).distinct()
    above = reachable(links, used).withColumnRenamed("key", "c")
    inherited = stated.join(above, "c").select("x", F.col("node").alias("c"), F.col("depth").alias("distance"))
    own = stated.withColumn("distance", F.lit(0))
    return own.union(inherited).groupBy("x", "c").agg(F.min("distance").cast("int").alias("distance"))


def literal_range(term: Column) -> Column:
    """The datatype of a literal, as an IRI in angle brackets."""
    tail = F.substring_index(term, '"', -1)  # neither IRIs nor language tags hold quotes
    typed = F.when(tail.startswith("^^"), F.substring(tail, 3, 1 << 30))
    return typed.when(tail.startswith("@"), T.iri("rdf:langString")).otherwise(T.iri("xsd:string"))


def used_schema(triples: DataFrame) -> DataFrame:
    """`class, p, range, statements, subjects`: which classes are linked to which classes or datatypes.

    A statement counts for every type of its subject with every type of its object; a term without a type has the type
    NULL. Statements are counted by subject, predicate and range before they meet the subject's types.
    """
    types = materialize(stated_types(triples))
    facts = triples.where(F.col("p") != T.RDF_TYPE)
    to_literals = facts.where(T.is_literal(F.col("o"))).select("s", "p", literal_range(F.col("o")).alias("range"))
    to_entities = facts.where(~T.is_literal(F.col("o"))).join(types.toDF("o", "range"), "o", "left").select("s", "p", "range")
    by_subject = to_literals.union(to_entities).groupBy("s", "p", "range").agg(F.count(F.lit(1)).alias("n"))
    return by_subject.join(types.toDF("s", "class"), "s", "left").groupBy("class", "p", "range").agg(
        F.sum("n").alias("statements"), F.count(F.lit(1)).alias("subjects")
    )


def rank_entities(triples: DataFrame) -> DataFrame:
    """`entity, rank, links_in, links_out`: PageRank over the links between entities; types and literals are no links.

    Ranks are in proportion to the weights w = 1 + DAMPING * (what the links pass on of w), since entities without links
    share their rank evenly. Each round passes on what entities have received since they last did so, if it is more than
    a small part of their weight. An entity's weight is at least 1 and all weights together are at most
    n / (1 - DAMPING), which bounds what all that is held back could still add to RANK_ERROR; the walk ends when nobody
    has more to pass on. Entities go by numbers meanwhile, and rounds with few of them leave the links where they are.
    """
    linked = triples.where((F.col("p") != T.RDF_TYPE) & ~T.is_literal(F.col("o")))
    links = store_table(linked.select(F.col("s").alias("src"), F.col("o").alias("dst")).distinct(), "links")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    ends = links.groupBy(F.col("src").alias("entity")).agg(F.sum(none).alias("i"), F.sum(one).alias("o")).union(
        links.groupBy(F.col("dst").alias("entity")).agg(F.sum(one).alias("i"), F.sum(none).alias("o"))
    )
    entities = ends.groupBy("entity").agg(F.sum("i").alias("links_in"), F.sum("o").alias("links_out"))
    entities, n = checkpoint_counted(entities)
    entities = store_table(entities.withColumn("id", F.monotonically_increasing_id()), "entities")
    number = lambda end: entities.select(F.col("entity").alias(end), F.col("id").alias(f"{end}_id"))
    links = store_table(links.join(number("src"), "src").join(number("dst"), "dst").select("src_id", "dst_id"), "numbered-links")
    rounds_that_count = math.log(max(n, 1) / (1 - DAMPING)) / -math.log(DAMPING) + 1 / (1 - DAMPING)
    least = RANK_ERROR / 2 / rounds_that_count
    passes = (F.col("links_out") > 0) & (F.col("held") > least * F.col("weight"))
    ranks = entities.select("id", "links_out", F.lit(1.0).alias("weight"), F.lit(1.0).alias("held"))
    ranks, left = checkpoint_counted(ranks, passes, times=F.col("links_out"))
    while left:  # the number of links in use, so of those who pass and receive there are no more
        passed = ranks.where(passes).select(F.col("id").alias("src_id"), (DAMPING * F.col("held") / F.col("links_out")).alias("part"))
        received = links.join(broadcast_if_small(passed, left), "src_id").groupBy(F.col("dst_id").alias("id")).agg(F.sum("part").alias("added"))
        ranks = ranks.join(broadcast_if_small(received, left), "id", "left").withColumn("added", F.coalesce("added", F.lit(0.0)))
        ranks = ranks.select("id", "links_out", (F.col("weight") + F.col("added")).alias("weight"), (F.when(passes, 0.0).otherwise(F.col("held")) + F.col("added")).alias("held"))
        ranks, left = checkpoint_counted(ranks, passes, times=F.col("links_out"))
    total = ranks.agg(F.sum("weight")).first()[0] or 1.0
    return entities.join(ranks.select("id", "weight"), "id").select("entity", (F.col("weight") / total).alias("rank"), "links_in", "links_out")
