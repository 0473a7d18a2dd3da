"""Graph build and query: encoding round trip, partition independence, merge, brute-force checks."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from brickyard.operators import graph as G
from brickyard.operators import closure
from brickyard.operators.closure import transitive_closure
from brickyard.plans import graph_jobs
from brickyard.sources import rdf, tables
from brickyard.sinks.bindings import read_bindings, write_bindings


@pytest.fixture(scope="module")
def odd_triples(spark, odd_dir):
    return G.triples(rdf.statements(tables.rdf_lines(spark, odd_dir))).checkpoint(eager=True)


def brute_dictionary(triples):
    subjects = {t[0] for t in triples}
    objects = {t[2] for t in triples}
    preds = {t[1] for t in triples}

    def key(term):
        return term.encode("utf-8")

    shared = sorted(subjects & objects, key=key)
    out = {("shared", i + 1): t for i, t in enumerate(shared)}
    k = len(shared)
    for role, terms in (("subject", subjects - objects), ("object", objects - subjects)):
        for i, t in enumerate(sorted(terms, key=key)):
            out[(role, k + 1 + i)] = t
    for i, t in enumerate(sorted(preds, key=key)):
        out[("predicate", i + 1)] = t
    return out


def test_dictionary_matches_brute_force_and_round_trips(spark, odd_triples):
    rows = [tuple(r) for r in odd_triples.collect()]
    dictionary, ids = G.encode(odd_triples)
    got = {(r.role, r.id): r.term for r in dictionary.collect()}
    assert got == brute_dictionary(rows)
    decoded = {tuple(r) for r in G.decode(dictionary, ids).collect()}
    assert decoded == set(rows)
    assert ids.count() == len(rows)


def test_ids_do_not_depend_on_partitioning(spark, odd_triples):
    first, _ = G.encode(odd_triples.repartition(1))
    second, _ = G.encode(odd_triples.repartition(13, "o"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_merge_equals_encoding_the_union(spark, odd_triples):
    a = odd_triples.where(F.xxhash64("s") % 3 == 0)
    b = odd_triples.where(F.xxhash64("s") % 3 != 0).unionByName(odd_triples.limit(50))
    merged_dict, merged_ids = G.merge_encoded(G.encode(a), G.encode(b))
    whole_dict, whole_ids = G.encode(odd_triples)
    assert sorted(map(tuple, merged_dict.collect())) == sorted(map(tuple, whole_dict.collect()))
    assert sorted(map(tuple, merged_ids.collect())) == sorted(map(tuple, whole_ids.collect()))


def test_empty_graph_is_an_error(spark):
    empty = spark.createDataFrame([], "s string, p string, o string")
    with pytest.raises(G.EmptyGraphError):
        G.encode(empty)


def brute_closure(edges):
    nxt = defaultdict(set)
    for a, b in edges:
        nxt[a].add(b)
    out = {}
    for start in nxt:
        frontier, depth, seen = {start}, 0, {}
        while frontier:
            depth += 1
            new = set()
            for n in frontier:
                for m in nxt.get(n, ()):
                    if m not in seen:
                        seen[m] = depth
                        new.add(m)
            frontier = new
        for m, d in seen.items():
            out[(start, m)] = d
    return out


def test_closure_with_cycle(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "y"), ("a", "b")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r.src, r.dst): r.depth for r in transitive_closure(df).collect()}
    assert got == brute_closure(edges)
    assert got[("a", "a")] == 3


def test_closures_on_odd_graph(spark, odd_dir, odd_triples):
    rows = [tuple(r) for r in odd_triples.collect()]
    for fn, pred in ((graph_jobs.reachable_classes, graph_jobs.RDFS_SUBCLASS_OF), (graph_jobs.broader_ancestors, graph_jobs.SKOS_BROADER)):
        edges = [(s, o) for s, p, o in rows if p == pred]
        got = {(r[0], r[1]): r[2] for r in fn(spark, odd_dir).collect()}
        assert got == brute_closure(edges)


def test_patterns_against_python(spark, odd_dir, odd_triples):
    rows = [tuple(r) for r in odd_triples.collect()]
    rdf_type, label, has_target = graph_jobs.T.RDF_TYPE, graph_jobs.RDFS_LABEL, graph_jobs.EX_HAS_TARGET
    compounds = {s for s, p, o in rows if p == rdf_type and o == graph_jobs.EX_COMPOUND}
    labels = defaultdict(set)
    targets = defaultdict(set)
    for s, p, o in rows:
        if p == label:
            labels[s].add(o)
        if p == has_target:
            targets[s].add(o)
    star = {(x, l, t) for x in compounds for l in labels[x] for t in targets[x]}
    assert {tuple(r) for r in graph_jobs.match_star_pattern(spark, odd_dir).collect()} == star
    assert {r.x for r in graph_jobs.minus_pattern(spark, odd_dir).collect()} == {x for x in compounds if not labels[x]}
    instances = defaultdict(set)
    for s, p, o in rows:
        if p == rdf_type:
            instances[o].add(s)
    top = sorted(instances.items(), key=lambda kv: (-len(kv[1]), kv[0].encode()))[:10]
    got = [(r.rank, r.c, r.instances) for r in graph_jobs.top_classes(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, c, len(xs)) for i, (c, xs) in enumerate(top)]
    typed = sorted({s for s, p, o in rows if p == rdf_type}, key=lambda s: (0 if s.startswith("_:") else 1, s.encode()))
    page = [(r.pos, r.s) for r in graph_jobs.page_subjects(spark, odd_dir, offset=10, limit=5).orderBy("pos").collect()]
    assert page == [(10 + i, s) for i, s in enumerate(typed[10:15])]


def test_header_counts_fail_on_empty(spark):
    empty = spark.createDataFrame([], "s string, p string, o string")
    with pytest.raises(Exception):
        G.header_counts(empty).collect()


def test_bindings_round_trip(spark, odd_dir, out_dir):
    got = sorted(map(tuple, graph_jobs.write_bindings(spark, odd_dir, path=out_dir + "/b").collect()))
    want = sorted(map(tuple, graph_jobs.match_star_pattern(spark, odd_dir).collect()))
    assert got == want


def test_merge_with_one_empty_part(spark, odd_triples):
    empty = odd_triples.where("false")
    with pytest.raises(G.EmptyGraphError):
        G.encode(empty)
    whole, _ = G.encode(odd_triples)
    merged, _ = G.merge_encoded(G.encode(odd_triples))
    assert merged.count() == whole.count()


def test_written_bindings_read_back_in_every_format(spark, out_dir):
    # Made-up terms with characters that the formats have to escape.
    terms = ["<http://a.example/x?a=1&b=2>", "_:b0", '"plain"', '" two, \\"three\\"\\n<four>\t& five "@en', '"7"^^<http://www.w3.org/2001/XMLSchema#integer>', '"back\\\\slash\\r"', None]
    rows = list(zip(terms, reversed(terms)))
    plain = {t: t and t.strip("<>").removeprefix("_:") for t in terms[:2]} | {
        terms[2]: "plain", terms[3]: ' two, "three"\n<four>\t& five ', terms[4]: "7", terms[5]: "back\\slash\r", None: None}
    bindings = spark.createDataFrame(rows, "x string, y string")
    for fmt in ("json", "xml", "csv", "tsv"):
        write_bindings(bindings, f"{out_dir}/{fmt}", fmt)
        got = {tuple(r) for r in read_bindings(spark, f"{out_dir}/{fmt}", ["x", "y"], fmt).collect()}
        assert got == ({(plain[x], plain[y]) for x, y in rows} if fmt in ("csv", "tsv") else set(rows)), fmt


def test_numbers_are_ordered_by_value(spark):
    number = '"{}"^^<http://www.w3.org/2001/XMLSchema#integer>'.format
    bindings = spark.createDataFrame([(number(n),) for n in (10, 9, -3, 100)] + [('"text"',), (None,)], "x string")
    assert [r.x for r in G.select(bindings, order_by=["x"]).collect()] == [None, '"text"', *map(number, (-3, 9, 10, 100))]
    ends = G.aggregate(bindings.where("x like '%integer%' or x is null"), [], {"low": ("min", "x"), "high": ("max", "x")})
    assert tuple(ends.first()) == (number(-3), number(100))


def test_closure_sends_no_large_edge_list_through_the_driver(spark, monkeypatch):
    plans, count = [], closure.checkpoint_counted

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return count(df, *args)

    monkeypatch.setattr(closure, "checkpoint_counted", noted)
    edges = spark.range(700_000).selectExpr("concat('<http://example.org/child/', id, '>') src", "concat('<http://example.org/parent/', id, '>') dst")
    assert transitive_closure(edges).count() == 700_000
    assert "BroadcastExchange" not in plans[1]
