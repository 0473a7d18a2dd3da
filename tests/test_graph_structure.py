"""Inferred types, the schema in use and entity ranks against plain Python."""

from collections import Counter, defaultdict

import pytest

from brickyard.functions import terms as T
from brickyard.operators import schema
from brickyard.plans import graph_jobs
from brickyard.sources import rdf, tables

SUBCLASS = T.iri("rdfs:subClassOf")


@pytest.fixture(scope="module")
def triples(spark, odd_dir):
    return {(r.s, r.p, r.o) for r in rdf.parse_lines(tables.rdf_lines(spark, odd_dir)).where("reject is null").collect()}


def types_in_python(triples):
    above, found = defaultdict(set), {}
    for s, p, o in triples:
        if p == SUBCLASS:
            above[s].add(o)
    for s, p, o in triples:
        if p == T.RDF_TYPE:
            level, distance, seen = {o}, 0, set()
            while level:
                for c in level:
                    found[s, c] = min(distance, found.get((s, c), distance))
                seen |= level
                level, distance = {b for a in level for b in above[a]} - seen, distance + 1
    return found


def schema_in_python(triples):
    types = defaultdict(set)
    for s, p, o in triples:
        if p == T.RDF_TYPE:
            types[s].add(o)
    statements, subjects = Counter(), defaultdict(set)
    for s, p, o in triples:
        if p != T.RDF_TYPE:
            tail = o.rpartition('"')[2]
            literal = tail[2:] if tail.startswith("^^") else T.iri("rdf:langString") if tail else T.iri("xsd:string")
            for key in ((c, p, r) for c in types[s] or {None} for r in ({literal} if o.startswith('"') else types[o] or {None})):
                statements[key] += 1
                subjects[key].add(s)
    return {(*key, n, len(subjects[key])) for key, n in statements.items()}


def ranks_in_python(triples):
    links = {(s, o) for s, p, o in triples if p != T.RDF_TYPE and not o.startswith('"')}
    entities = {x for link in links for x in link}
    n_out, n_in = Counter(s for s, _ in links), Counter(o for _, o in links)
    rank = dict.fromkeys(entities, 1 / max(len(entities), 1))
    for _ in range(200):
        loose = sum(r for x, r in rank.items() if not n_out[x])
        following = dict.fromkeys(entities, (0.15 + 0.85 * loose) / len(entities))
        for s, o in links:
            following[o] += 0.85 * rank[s] / n_out[s]
        rank = following
    return {x: (r, n_in[x], n_out[x]) for x, r in rank.items()}


def assert_ranks(rows, want):
    assert len(rows) == len(want) and {r.entity: (r.links_in, r.links_out) for r in rows} == {x: w[1:] for x, w in want.items()}
    assert all(abs(r["rank"] - want[r.entity][0]) <= 0.001 * want[r.entity][0] for r in rows)


def test_given_graph(spark, odd_dir, out_dir, triples):
    want = types_in_python(triples)
    for _ in range(2):  # the second run adds nothing
        found = graph_jobs.inferred_types(spark, odd_dir, out_dir + "/types").collect()
        assert len(found) == len(want) and {(r.x, r.c): r.distance for r in found} == want
        added = spark.read.parquet(out_dir + "/types").collect()
        assert len(added) == len(set(added)) == sum(d > 0 for d in want.values()) > 0
    found = [tuple(r) for r in graph_jobs.graph_schema(spark, odd_dir).collect()]
    assert set(found) == schema_in_python(triples) and len(found) == len(set(found))
    assert_ranks(graph_jobs.rank_entities(spark, odd_dir).collect(), ranks_in_python(triples))


def test_circles_and_several_types(spark):
    # A made-up graph: classes in a circle, a page that links to itself, entities with several types or none.
    made = {("a", T.RDF_TYPE, "C1"), ("a", T.RDF_TYPE, "C3"), ("b", T.RDF_TYPE, "C2"), ("C1", SUBCLASS, "C2"), ("C2", SUBCLASS, "C3"), ("C3", SUBCLASS, "C1")}
    made |= {("a", "p", "b"), ("a", "q", "b"), ("b", "p", "b"), ("c", "p", "a"), ("a", "p", '"x"@en'), ("c", "p", '"1"^^<t>'), ("b", "p", "d"), ("b", "p", '"x"')}
    graph = spark.createDataFrame(sorted(made), "s string, p string, o string")
    assert {(r.x, r.c): r.distance for r in schema.infer_types(graph).collect()} == types_in_python(made)
    assert {tuple(r) for r in schema.used_schema(graph).collect()} == schema_in_python(made)
    assert_ranks(schema.rank_entities(graph).collect(), ranks_in_python(made))


def test_empty_graph(spark):
    graph = spark.createDataFrame([], "s string, p string, o string")
    for job in (schema.infer_types, schema.used_schema, schema.rank_entities):
        assert job(graph).collect() == []


def test_rounds_with_few_links_leave_all_others_in_place(spark, monkeypatch):
    plans, count = [], schema.checkpoint_counted

    def noted(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return count(df, *args, **options)

    monkeypatch.setattr(schema, "checkpoint_counted", noted)
    made = [(f"<x:{a}>", "<x:p>", f"<x:{b}>") for a, b in ((1, 2), (2, 1), (3, 1), (4, 4))]
    assert schema.rank_entities(spark.createDataFrame(made, "s string, p string, o string")).count() == 4
    assert len(plans) > 5 and not any("SortMergeJoin" in p for p in plans[2:])
