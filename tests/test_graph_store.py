"""The graph store, merged entities, names and revision graphs against plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brickyard.functions import terms as T
from brickyard.operators import graph as G
from brickyard.operators.bulk_load import bulk_load
from brickyard.plans import catalog_jobs, graph_jobs
from brickyard.sources import rdf, tables

iri = T.iri


@pytest.fixture(scope="module")
def parsed(spark, odd_dir):
    return rdf.parse_lines(tables.rdf_lines(spark, odd_dir)).collect()


def test_store_holds_each_statement_once_under_its_first_load(spark, odd_dir, out_dir, parsed):
    latest = {}
    for r in tables.load_jobs(spark, odd_dir).collect():
        key = (r.source_uri, r.graph_uri)
        if key not in latest or r.added_seq > latest[key].added_seq:
            latest[key] = r
    lines = defaultdict(list)
    for r in sorted(parsed, key=lambda r: (r.line_no, r.line_id)):
        lines[r.source_uri].append(r)
    want = {}
    for q in sorted(latest.values(), key=lambda r: (r.added_seq, r.load_id)):
        rows = lines[q.source_uri]
        if q.format in ("ntriples", "nquads") and not any(r.reject for r in rows):
            for r in rows:
                want.setdefault((r.s, r.p, r.o, r.g or (q.graph_uri and f"<{q.graph_uri}>")), (q.load_id, q.source_uri))
    for _ in range(2):  # a second load into the same store adds nothing
        found = graph_jobs.graph_store_contents(spark, odd_dir, out_dir + "/store").collect()
        assert len(found) == len(want) and {tuple(r)[:4]: tuple(r)[4:] for r in found} == want
    report = {r.load_id: r for r in graph_jobs.bulk_load_graphs(spark, odd_dir).where("status = 'loaded'").collect()}
    assert all(sum(v[0] == i for v in want.values()) == r.total_records - r.duplicates for i, r in report.items())


def test_many_graphs_of_one_file_are_loaded_without_moving_each_statement(spark):
    # Made-up files: the second one repeats a statement of the first and names one of its graphs.
    text = [("a.nq", "<x:1> <x:p> <x:2> ."), ("a.nq", "<x:1> <x:p> <x:3> ."), ("b.nq", "<x:1> <x:p> <x:2> ."), ("b.nq", "<x:1> <x:p> <x:3> <g:0> .")]
    lines = spark.createDataFrame([(i, f, i, t) for i, (f, t) in enumerate(text)], "line_id long, source_uri string, line_no long, line string")
    asked = [(f"a{i}", "a.nq", f"g:{i}", "nquads", 10 + i) for i in range(50)] + [("b", "b.nq", "g:1", "nquads", 5)]
    requests = spark.createDataFrame(asked, "load_id string, source_uri string, graph_uri string, format string, added_seq long")
    report, quads = bulk_load(requests, lines)
    found = {(r.o, r.graph): r.load_id for r in quads.collect()}
    want = {(o, f"<g:{i}>"): f"a{i}" for i in range(50) for o in ("<x:2>", "<x:3>")} | {("<x:2>", "<g:1>"): "b", ("<x:3>", "<g:0>"): "b"}
    assert found == want
    assert {r.load_id: r.duplicates for r in report.collect()} == {f"a{i}": int(i < 2) for i in range(50)} | {"b": 0}
    assert "hashpartitioning" not in quads._jdf.queryExecution().executedPlan().toString()


def test_display_names_fill_only_what_is_unbound(spark, odd_dir, parsed):
    graph = {(r.s, r.p, r.o) for r in parsed if not r.reject}
    values = defaultdict(set)
    for s, p, o in graph:
        values[s, p].add(o)
    used = {o for _, p, o in graph if p == iri("ex:hasTarget")}
    want = set()
    for s, p, o in graph:
        if p == T.RDF_TYPE and o == iri("ex:Target") and s in used and not values[s, iri("owl:sameAs")]:
            english = {v for v in values[s, iri("rdfs:label")] if v.rpartition('"')[2].split("-")[0] == "@en"}
            names = english or values[s, iri("skos:altLabel")] or values[s, iri("dcterms:identifier")] or {None}
            want |= {(s, n) for n in names}
    found = [tuple(r) for r in graph_jobs.display_names(spark, odd_dir).collect()]
    assert want and set(found) == want and len(found) == len(want)


def merged_in_python(graph):
    same, parent = iri("owl:sameAs"), {}

    def root(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    for s, p, o in graph:
        if p == same and not o.startswith('"'):
            a, b = sorted((root(s), root(o)), key=str.encode)
            parent[b] = a
    return {(root(s), p, o if o.startswith('"') else root(o)) for s, p, o in graph if p != same or o.startswith('"')}


def test_entities_declared_the_same_get_one_name(spark, odd_dir, out_dir, parsed):
    graph = {(r.s, r.p, r.o) for r in parsed if not r.reject}
    found = [tuple(r) for r in graph_jobs.merge_same_entities(spark, odd_dir, out_dir + "/names").collect()]
    assert set(found) == merged_in_python(graph) and len(found) == len(set(found))
    # A made-up chain with a link to itself, a literal, and a statement that repeats once names are merged.
    same = iri("owl:sameAs")
    rows = [("<c>", same, "<b>"), ("<a>", same, "<b>"), ("<d>", same, "<d>"), ("<c>", same, '"x"'), ("<c>", "<p>", "<b>"), ("<a>", "<p>", "<a>")]
    merged, names = G.merge_terms(spark.createDataFrame(rows, "s string, p string, o string"), same)
    assert {tuple(r) for r in merged.collect()} == merged_in_python(set(rows)) == {("<a>", same, '"x"'), ("<a>", "<p>", "<a>")}
    assert {r.node: r.component for r in names.collect() if r.node != "<d>"} == {"<a>": "<a>", "<b>": "<a>", "<c>": "<a>"}


def test_graph_of_every_revision(spark, odd_dir, out_dir, parsed):
    files = defaultdict(set)
    for r in catalog_jobs.revision_catalog(spark, odd_dir).collect():
        if r.error is None and r.type in ("N-Triples", "N-Quads"):
            files[r.ref].add(r.hash)
    has_lines = {r.source_uri for r in tables.rdf_lines(spark, odd_dir).select("source_uri").distinct().collect()}

    def belongs(uri, h):
        before, found, suffix = uri.rpartition(f"/files/md5/{h[:2]}/{h[2:]}")
        return bool(found) and (suffix == "" or suffix[0] == "." and "/" not in suffix)

    want = {}
    for ref, hashes in files.items():
        sources = {u for u in has_lines if any(belongs(u, h) for h in hashes)}
        rows = [r for r in parsed if r.source_uri in sources]
        graph = {(r.s, r.p, r.o) for r in rows if not r.reject}
        read = sum(any(belongs(u, h) for u in has_lines) for h in hashes)
        want[ref] = (len(hashes), read, len(graph), len({s for s, _, _ in graph}), sum(r.reject is not None for r in rows))
    path = out_dir + "/graphs"
    found = {r.ref: tuple(r)[1:] for r in graph_jobs.revision_graphs(spark, odd_dir, path).collect()}
    assert found == want
    dictionary = spark.read.parquet(path + "/dictionary").groupBy("graph", "role").agg(F.min("id"), F.max("id"), F.count("*")).collect()
    shared = {r.graph: r[4] for r in dictionary if r.role == "shared"}
    for graph, role, low, high, n in dictionary:
        first = 1 + (shared.get(graph, 0) if role in ("subject", "object") else 0)
        assert (low, high) == (first, first + n - 1)


def test_unbound_variables_agree_with_everything(spark):
    left = spark.createDataFrame([("a", "1"), ("a", None), ("b", None), ("c", "3")], "x string, n string")
    right = spark.createDataFrame([("a", "1", "p"), ("a", "2", "q"), ("a", None, "r"), ("c", "4", "s")], "x string, n string, v string")
    found = sorted(map(str, map(tuple, G.optional_unbound(left, right, ["n"]).select("x", "n", "v").collect())))
    want = [("a", "1", "p"), ("a", "1", "r"), ("a", "1", "p"), ("a", "2", "q"), ("a", None, "r"), ("b", None, None), ("c", "3", None)]
    assert found == sorted(map(str, want))
    assert sorted(str(r.n) for r in G.exists(left, right, ["n"]).collect()) == ["1", "None"]
    assert {r.x for r in G.exists(left, right, ["n"], F.col("v") == "q", negate=True).collect()} == {"a", "b", "c"}
