"""RDF graph jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame.

Queries that only need statements with known IRIs pass those IRIs down as a pre-filter on the raw
lines, so the parse runs only on lines that can match; every query still reads the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickyard.functions import terms as T
from brickyard.operators import graph as G
from brickyard.operators import schema
from brickyard.operators.bulk_load import bulk_load, bulk_load_report, load_requests
from brickyard.operators.closure import transitive_closure
from brickyard.operators.numbering import number_rows
from brickyard.plans.catalog_jobs import revision_catalog
from brickyard.session import broadcast_if_small, checkpoint_counted, materialize, scratch_path, store_table
from brickyard.sinks.tables import append_loaded_statements, append_triples
from brickyard.sources import rdf, tables

EX_COMPOUND = T.iri("ex:Compound")
EX_TARGET = T.iri("ex:Target")
EX_PATHWAY = T.iri("ex:Pathway")
EX_HAS_TARGET = T.iri("ex:hasTarget")
EX_TARGET_OF = T.iri("ex:targetOf")
EX_PART_OF = T.iri("ex:partOf")
EX_SMILES = T.iri("ex:smiles")
EX_COUNT = T.iri("ex:count")
EX_VALUE = T.iri("ex:value")
RDFS_LABEL = T.iri("rdfs:label")
RDFS_SUBCLASS_OF = T.iri("rdfs:subClassOf")
SKOS_BROADER = T.iri("skos:broader")
PROV_DERIVED = T.iri("prov:wasDerivedFrom")
SAME_AS = T.iri("owl:sameAs")
ALT_LABEL = T.iri("skos:altLabel")
IDENTIFIER = T.iri("dcterms:identifier")
RDF_FILE_TYPES = ["N-Triples", "N-Quads"]
XSD_INTEGER = T.NAMESPACES["xsd"] + "integer"
XSD_DECIMAL = T.NAMESPACES["xsd"] + "decimal"
XSD_DOUBLE = T.NAMESPACES["xsd"] + "double"


def _hint(term: str) -> str:
    """Raw text any line stating `term` must contain: the IRI, or for the base namespace its relative tail."""
    inner = term[1:-1]
    if inner.startswith(T.DEFAULT_BASE):
        return inner[len(T.DEFAULT_BASE):]
    return inner


def statements(spark: SparkSession, data_dir: str, *terms_needed: str) -> DataFrame:
    hints = [_hint(t) for t in terms_needed] or None
    return rdf.statements(tables.rdf_lines(spark, data_dir), must_contain=hints)


def graph(spark: SparkSession, data_dir: str, *predicates: str) -> DataFrame:
    """The distinct (s, p, o) set, optionally only the statements with the given predicates."""
    st = statements(spark, data_dir, *predicates)
    if predicates:
        st = st.where(F.col("p").isin(*predicates))
    return G.triples(st)


def pattern(spark: SparkSession, data_dir: str, s: str, p: str, o: str) -> DataFrame:
    """Bindings of one pattern with a constant predicate, parsing only lines that can state it
    (and, for a constant IRI object, only lines that also name that object)."""
    extra = [_hint(o)] if o.startswith("<") else None
    st = rdf.statements(tables.rdf_lines(spark, data_dir), must_contain=[_hint(p)], must_contain_all=extra).where(F.col("p") == p)
    return G.match(G.triples(st), s=s, p=p, o=o)


def parse_rdf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements(spark, data_dir).select("line_id", "source_uri", "s", "p", "o", "g")


def rejected_rdf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rdf.rejected_lines(tables.rdf_lines(spark, data_dir))


def match_type_instances(spark: SparkSession, data_dir: str, cls: str = EX_COMPOUND) -> DataFrame:
    return pattern(spark, data_dir, "?x", T.RDF_TYPE, cls)


def match_named_graph_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    st = statements(spark, data_dir, EX_PART_OF).where(F.col("p") == EX_PART_OF)
    return G.match(G.quads(st), s="?s", p=EX_PART_OF, o="?o", g="?g")


def page_subjects(spark: SparkSession, data_dir: str, offset: int = 1000, limit: int = 100) -> DataFrame:
    """One page of the distinct typed subjects: blank nodes first, then IRIs, each by code point order."""
    subjects = G.match(graph(spark, data_dir, T.RDF_TYPE), s="?s", p=T.RDF_TYPE, o="?c").select("s").distinct()
    top = subjects.withColumn("_k", G.term_order_kind(F.col("s"))).orderBy("_k", "s").limit(offset + limit)
    w = Window.orderBy("_k", "s")
    paged = top.withColumn("pos", (F.row_number().over(w) - 1).cast("bigint"))
    return paged.where(F.col("pos") >= offset).select("pos", "s")


def match_star_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.join_all(
        pattern(spark, data_dir, "?x", T.RDF_TYPE, EX_COMPOUND),
        pattern(spark, data_dir, "?x", RDFS_LABEL, "?label"),
        pattern(spark, data_dir, "?x", EX_HAS_TARGET, "?target"),
    ).select("x", "label", "target")


def match_chain_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.join_all(
        pattern(spark, data_dir, "?b", EX_PART_OF, "?c"),
        pattern(spark, data_dir, "?a", EX_HAS_TARGET, "?b"),
        pattern(spark, data_dir, "?c", T.RDF_TYPE, "?k"),
    ).select("a", "b", "c", "k").distinct()


def is_english(term: Column) -> Column:
    lang = T.language(term)
    return (lang == "en") | lang.startswith("en-")


def optional_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    left = pattern(spark, data_dir, "?x", T.RDF_TYPE, EX_TARGET)
    labels = pattern(spark, data_dir, "?x", RDFS_LABEL, "?label").where(is_english(F.col("label")))
    return G.optional(left, labels).select("x", "label")


def union_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.union(
        pattern(spark, data_dir, "?x", EX_PART_OF, "?y"), pattern(spark, data_dir, "?x", PROV_DERIVED, "?z")
    ).select("x", "y", "z")


def minus_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.minus(pattern(spark, data_dir, "?x", T.RDF_TYPE, EX_COMPOUND), pattern(spark, data_dir, "?x", RDFS_LABEL, "?l"))


def filter_integer_values(spark: SparkSession, data_dir: str, threshold: int = 4000) -> DataFrame:
    """Counts at or above a threshold, compared as integers; non-integers are type errors and drop out."""
    b = pattern(spark, data_dir, "?x", EX_COUNT, "?n")
    typed = b.select("x", "n", T.lexical_form(F.col("n")).alias("_lex"), T.datatype(F.col("n")).alias("_dt"))
    ok = typed.where((F.col("_dt") == XSD_INTEGER) & F.col("_lex").rlike(r"^[+-]?[0-9]+$"))
    valued = ok.withColumn("_v", F.col("_lex").try_cast("decimal(38,0)"))
    return valued.where(F.col("_v") >= threshold).select("x", "n", F.col("_v").try_cast("bigint").alias("value"))


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_DOUBLE = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?INF|NaN)$"


def filter_decimal_range(spark: SparkSession, data_dir: str, low: float = 100.0, high: float = 1000.0) -> DataFrame:
    """Measurements typed decimal or double with a valid lexical form and low <= value < high."""
    b = pattern(spark, data_dir, "?x", EX_VALUE, "?v")
    typed = b.select("x", "v", T.lexical_form(F.col("v")).alias("_lex"), T.datatype(F.col("v")).alias("_dt"))
    lex, dt = F.col("_lex"), F.col("_dt")
    valid = typed.where(((dt == XSD_DECIMAL) & lex.rlike(_DECIMAL)) | ((dt == XSD_DOUBLE) & lex.rlike(_DOUBLE)))
    number = (
        F.when(lex.endswith("INF"), F.when(lex.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .when(lex == "NaN", F.lit(float("nan")))
        .otherwise(lex.try_cast("double"))
    )
    return valid.withColumn("value", number).where((F.col("value") >= low) & (F.col("value") < high)).select("x", "v", "value")


def instances_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    b = G.match(graph(spark, data_dir, T.RDF_TYPE), s="?x", p=T.RDF_TYPE, o="?c")
    return b.groupBy("c").agg(F.count_distinct("x").alias("instances"))


def top_classes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    top = instances_per_class(spark, data_dir).orderBy(F.col("instances").desc(), F.col("c")).limit(n)
    w = Window.orderBy(F.col("instances").desc(), F.col("c"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "c", "instances")


def labels_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    b = G.match(graph(spark, data_dir, RDFS_LABEL), s="?x", p=RDFS_LABEL, o="?l")
    return b.groupBy("x").agg(
        F.count_distinct("l").alias("n_labels"), F.array_join(F.array_sort(F.collect_set("l")), " | ").alias("labels")
    )


def reachable_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = G.match(graph(spark, data_dir, RDFS_SUBCLASS_OF), s="?src", p=RDFS_SUBCLASS_OF, o="?dst")
    return transitive_closure(edges).select(F.col("src").alias("sub"), F.col("dst").alias("super"), F.col("depth").cast("int"))


def broader_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = G.match(graph(spark, data_dir, SKOS_BROADER), s="?src", p=SKOS_BROADER, o="?dst")
    return transitive_closure(edges).select(F.col("src").alias("x"), F.col("dst").alias("ancestor"), F.col("depth").cast("int"))


def construct_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    b = G.match(graph(spark, data_dir, EX_HAS_TARGET), s="?x", p=EX_HAS_TARGET, o="?t")
    return b.where(~T.is_literal(F.col("t"))).select(F.col("t").alias("s"), F.lit(EX_TARGET_OF).alias("p"), F.col("x").alias("o")).distinct()


def ask_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    compounds = pattern(spark, data_dir, "?x", T.RDF_TYPE, EX_COMPOUND)
    smiles = pattern(spark, data_dir, "?x", EX_SMILES, "?v").where(T.is_literal(F.col("v"))).select("x")
    hit = compounds.join(smiles, "x", "left_semi").limit(1)
    return hit.agg((F.count(F.lit(1)) > 0).alias("answer"))


def describe_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    g = G.triples(statements(spark, data_dir))
    subjects = pattern(spark, data_dir, "?s", T.RDF_TYPE, EX_PATHWAY)
    return g.join(subjects, "s", "left_semi").select("s", "p", "o")


def graph_header_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.header_counts(G.triples(statements(spark, data_dir)))


def predicate_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    g = G.triples(statements(spark, data_dir))
    return g.groupBy("p").agg(
        F.count(F.lit(1)).alias("triples"),
        F.count_distinct("s").alias("subjects"),
        F.count_distinct("o").alias("objects"),
        F.count_if(T.is_literal(F.col("o"))).alias("literals"),
    )


def encoded_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return G.encode(statements(spark, data_dir))


def build_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary, _ = encoded_graph(spark, data_dir)
    return dictionary.select("role", "id", "term")


def decode_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary, ids = encoded_graph(spark, data_dir)
    return G.decode(dictionary, ids)


def merge_encoded_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the largest source file and all other files separately, then merge the two encodings."""
    lines = tables.rdf_lines(spark, data_dir)
    top = lines.groupBy("source_uri").count().orderBy(F.col("count").desc(), F.col("source_uri")).limit(1).collect()
    biggest = top[0]["source_uri"] if top else None
    part_a = rdf.statements(lines.where(F.col("source_uri") == biggest))
    part_b = rdf.statements(lines.where(~F.col("source_uri").eqNullSafe(biggest)))
    encoded = []
    for part in (part_a, part_b):
        try:
            encoded.append(G.encode(part))
        except G.EmptyGraphError:
            continue  # a part without statements adds nothing to the merge
    if not encoded:
        raise G.EmptyGraphError("the graph has no statement")
    merged, _ = G.merge_encoded(*encoded) if len(encoded) > 1 else encoded[0]
    return merged.select("role", "id", "term")


def sort_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines in unsigned byte order of their UTF-8 text, duplicates kept, with their position."""
    lines = tables.rdf_lines(spark, data_dir).select("line", "line_id")
    return number_rows(lines, ["line", "line_id"], name="pos").select("pos", "line")


def shard_lines(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Consecutive shards of ceil(count / n) lines per file, in line order."""
    lines = tables.rdf_lines(spark, data_dir).select("line_id", "source_uri", "line_no")
    sizes = lines.groupBy("source_uri").agg(F.ceil(F.count(F.lit(1)) / F.lit(n)).alias("_size"))
    ranked = number_rows(lines, ["line_no", "line_id"], ["source_uri"], name="_rank")
    return ranked.join(sizes, "source_uri").select(
        "line_id", "source_uri", F.floor(F.col("_rank") / F.col("_size")).cast("int").alias("shard")
    )


def write_bindings(spark: SparkSession, data_dir: str, fmt: str = "json", path: str | None = None) -> DataFrame:
    """Write the star-pattern bindings as result records and return them read back."""
    from brickyard.sinks.bindings import read_bindings
    from brickyard.sinks.bindings import write_bindings as _write

    target = path or scratch_path(spark, "bindings")
    _write(match_star_pattern(spark, data_dir), target, fmt)
    return read_bindings(spark, target, ["x", "label", "target"], fmt)


def bulk_load_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per latest load request: loaded, failed or skipped, with records, duplicates and parse errors."""
    return bulk_load_report(load_requests(tables.load_jobs(spark, data_dir)), tables.rdf_lines(spark, data_dir))


def graph_store_contents(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the requested files into the graph store (a new one by default) and read back what it holds.

    Each statement comes with the request that first added it. Requests that the store has loaded before add nothing.
    """
    store = store or scratch_path(spark, "graph-store")
    requests = materialize(load_requests(tables.load_jobs(spark, data_dir)))
    report, quads = bulk_load(requests, tables.rdf_lines(spark, data_dir))
    append_loaded_statements(spark, report, quads, store)
    return spark.read.parquet(f"{store}/statements").select("s", "p", "o", F.col("graph").alias("g"), "load_id", "source_uri")


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A name for every target in use: its English label, else an alternative label, else an identifier, else none."""
    used = pattern(spark, data_dir, "?y", EX_HAS_TARGET, "?x").select("x").distinct()
    replaced = pattern(spark, data_dir, "?x", SAME_AS, "?z").select("x").distinct()
    targets = pattern(spark, data_dir, "?x", T.RDF_TYPE, EX_TARGET).join(used, "x", "left_semi")
    named = G.exists(targets, replaced, negate=True).withColumn("name", F.lit(None).cast("string"))
    for predicate in (RDFS_LABEL, ALT_LABEL, IDENTIFIER):
        names = pattern(spark, data_dir, "?x", predicate, "?name")
        names = names.where(is_english(F.col("name"))) if predicate == RDFS_LABEL else names
        named = G.optional_unbound(named, names, ["name"])
    return named.select("x", "name")


def merge_same_entities(spark: SparkSession, data_dir: str, names_path: str | None = None) -> DataFrame:
    """The whole graph with one name for all entities that are declared the same; writes the table of names too."""
    merged, names = G.merge_terms(statements(spark, data_dir), SAME_AS)
    names.toDF("term", "name").write.parquet(names_path or scratch_path(spark, "entity-names"))
    return merged


def revision_graphs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Build one encoded graph per dataset revision from its N-Triples and N-Quads files, and count what each holds.

    Writes `<path>/dictionary` and `<path>/triples`, both with the revision as `graph`. A file's lines are found by the
    content hash in their address, staged copies with a suffix included.
    """
    path = path or scratch_path(spark, "revision-graphs")
    catalog = revision_catalog(spark, data_dir).where(F.col("error").isNull() & F.col("type").isin(*RDF_FILE_TYPES))
    files, n_files = checkpoint_counted(catalog.select("ref", "hash").distinct())
    address = r"/files/md5/([^/]{2})/([^/.]+)(?:\.[^/]*)?$"
    part = lambda n: F.regexp_extract("source_uri", address, n)
    # Only the list of sources is matched with the files; lines stay where they are read.
    lines = tables.rdf_lines(spark, data_dir)
    sources = lines.select("source_uri").distinct().withColumn("hash", F.concat(part(1), part(2)))
    sources, n_sources = checkpoint_counted(sources.join(files.select("hash").distinct(), "hash", "left_semi"))
    sources = broadcast_if_small(sources, n_sources)
    # A line is parsed once, however many revisions list its file.
    parsed = rdf.parse_lines(lines.join(sources, "source_uri", "left_semi")).join(sources, "source_uri")
    parsed = store_table(parsed.select("hash", "s", "p", "o", "reject"), "parsed-lines")
    read = sources.select("hash").distinct().withColumn("read", F.lit(1))
    rejected = parsed.where("reject is not null").groupBy("hash").agg(F.count(F.lit(1)).alias("rejected"))
    counts = files.join(read, "hash", "left").join(rejected, "hash", "left").groupBy("ref").agg(
        F.count(F.lit(1)).alias("files"), F.count("read").alias("files_read"), F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected_lines")
    )
    content = parsed.where("reject is null").join(broadcast_if_small(files, n_files), "hash")
    dictionary, ids = G.encode_graphs(content.select(F.col("ref").alias("graph"), "s", "p", "o"))
    dictionary.write.parquet(f"{path}/dictionary")
    ids.write.parquet(f"{path}/triples")
    held = spark.read.parquet(f"{path}/triples").groupBy(F.col("graph").alias("ref")).agg(F.count(F.lit(1)).alias("triples"))
    subjects = spark.read.parquet(f"{path}/dictionary").where(F.col("role").isin(G.SHARED, G.SUBJECT))
    held = held.join(subjects.groupBy(F.col("graph").alias("ref")).agg(F.count(F.lit(1)).alias("subjects")), "ref")
    none = F.lit(0).cast("long")
    return counts.join(held, "ref", "left").select(
        "ref", "files", "files_read", F.coalesce("triples", none).alias("triples"), F.coalesce("subjects", none).alias("subjects"), "rejected_lines"
    )


def inferred_types(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """All classes of every entity, superclasses included; adds the type statements that the graph lacks to the table at `path`."""
    types = materialize(schema.infer_types(graph(spark, data_dir, T.RDF_TYPE, RDFS_SUBCLASS_OF)))
    lacking = types.where("distance > 0").select(F.col("x").alias("s"), F.lit(T.RDF_TYPE).alias("p"), F.col("c").alias("o"))
    append_triples(lacking, path or scratch_path(spark, "inferred-types"))
    return types


def graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classes the graph links by which predicates to which classes or datatypes, and how often."""
    return schema.used_schema(materialize(graph(spark, data_dir)))


def rank_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every linked entity, with its links in and out."""
    return schema.rank_entities(graph(spark, data_dir))
