"""Catalogue summaries, graph queries and load plans, recomputed row by row in plain Python."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from brickyard.functions import terms as T
from brickyard.operators.closure import reachable, reachable_by_doubling
from brickyard.plans import catalog_jobs, graph_jobs, ledger_jobs
from brickyard.sources import rdf, tables

iri = T.iri


def same_rows(found, want):
    found = Counter(tuple(r) for r in found.collect())
    assert want and found == Counter(want), sorted(map(str, (found - Counter(want)) + (Counter(want) - found)))[:5]


@pytest.fixture(scope="module")
def catalog(spark, odd_dir):
    return [r for r in catalog_jobs.revision_catalog(spark, odd_dir).collect()]


@pytest.fixture(scope="module")
def files(catalog):
    return [r for r in catalog if r.error is None]


@pytest.fixture(scope="module")
def objects(spark, odd_dir):
    return tables.store_objects(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def graph(spark, odd_dir):
    rows = rdf.statements(tables.rdf_lines(spark, odd_dir)).collect()
    return {(r.s, r.p, r.o) for r in rows}, {(r.s, r.p, r.o, r.g) for r in rows if r.g is not None}


def test_files_against_the_store(spark, odd_dir, files, objects):
    stored = {r.object_uri: r for r in objects}
    same_rows(catalog_jobs.store_presence(spark, odd_dir), [(r.ref, r.stage, r.path, r.uri, r.uri in stored) for r in files])

    def status(r):
        found = stored.get(r.uri)
        if found is None:
            return "missing"
        listed = hashlib.md5(found.body).hexdigest() if found.body is not None else (found.checksum or "").lower()
        if listed == r.hash.lower():
            return "ok"
        return "mismatch" if re.fullmatch("[0-9a-f]{32}", listed) else "unverified"

    same_rows(catalog_jobs.verify_checksums(spark, odd_dir), [(r.ref, r.stage, r.path, r.hash, status(r)) for r in files])


def test_totals_by_revision_type_and_dataset(spark, odd_dir, catalog, files, objects):
    types, datasets, n_files = defaultdict(lambda: [0, 0]), defaultdict(list), Counter(r.ref for r in files)
    for r in files:
        types[r.ref, r.type][0] += 1
        types[r.ref, r.type][1] += r.size or 0
        datasets[r.ref.split("#")[0]].append(r)
    same_rows(catalog_jobs.catalog_type_breakdown(spark, odd_dir), [(*k, *v) for k, v in types.items()])
    stages = defaultdict(set)
    for r in catalog_jobs.read_locks(tables.lock_files(spark, odd_dir)).select("ref", "n_stages").collect():
        stages[r.ref] = r.n_stages or 0
    errors = Counter(r.ref for r in catalog if r.error)
    size = lambda ref: sum(r.size or 0 for r in files if r.ref == ref)
    same_rows(catalog_jobs.catalog_summary(spark, odd_dir), [(ref, n_files[ref], size(ref), n, errors[ref]) for ref, n in stages.items()])
    cached = {r.object_uri: r.size for r in objects if r.store == "brick-cache"}
    revisions = Counter(ref.split("#")[0] for ref in stages)
    want = []
    for dataset, n in revisions.items():
        rows = datasets[dataset]
        uris = {r.hash: r.uri for r in rows if r.hash}
        want.append((dataset, n, len(rows), sum(r.size or 0 for r in rows), len(uris), sum(cached.get(u, 0) for u in uris.values())))
    same_rows(catalog_jobs.dataset_storage_footprint(spark, odd_dir), want)


def test_repeated_and_unused_content(spark, odd_dir, files, objects):
    by_hash = defaultdict(list)
    for r in files:
        by_hash[r.hash].append(r)
    want = []
    for h, rows in by_hash.items():
        if h is not None and len({r.path for r in rows}) > 1:
            want.append((h, len(rows), len({r.path for r in rows}), len({r.ref for r in rows}), max((r.size for r in rows if r.size is not None), default=None)))
    same_rows(catalog_jobs.duplicate_content(spark, odd_dir), want)
    used = {r.effective_hash for r in catalog_jobs.stage_files(spark, odd_dir).collect()} | {r.md5 for r in catalog_jobs.parse_dir_manifests(spark, odd_dir).collect()}
    keys = {f"files/md5/{h[:2]}/{h[2:]}" for h in used if h}
    same_rows(catalog_jobs.orphan_cache_objects(spark, odd_dir), [(r.object_uri, r.size, r.modified_time) for r in objects if r.store == "brick-cache" and r.path not in keys])


def test_graphs_to_build_and_stale_ones(spark, odd_dir, files):
    built = tables.graph_builds(spark, odd_dir).collect()
    known, names = {r.name for r in built}, defaultdict(list)
    for r in files:
        base = r.path.rpartition("/")[2]
        if r.hash and re.search(r"\.(hdt|nt|ttl|rdf|owl)$", base, re.I):
            names[re.sub(r"[^A-Za-z0-9._-]", "_", base) + "_md5-" + r.hash].append(r.hash)
    same_rows(catalog_jobs.graph_build_backlog(spark, odd_dir), [(n, h[0], len(h)) for n, h in names.items() if n not in known])
    listed = {r.hash for r in files}
    same_rows(catalog_jobs.stale_graph_builds(spark, odd_dir), list({(r.name, r.md5, r.created_at) for r in built if r.md5 not in listed}))


def test_patterns_join_and_unite(spark, odd_dir, graph):
    g, quads = graph
    pairs = lambda p: {(s, o) for s, q, o in g if q == iri(p)}
    same_rows(graph_jobs.match_named_graph_pattern(spark, odd_dir), [(s, o, n) for s, p, o, n in quads if p == iri("ex:partOf")])
    parts, kinds = defaultdict(set), defaultdict(set)
    for index, predicate in ((parts, "ex:partOf"), (kinds, "rdf:type")):
        for s, o in pairs(predicate):
            index[s].add(o)
    same_rows(graph_jobs.match_chain_pattern(spark, odd_dir), list({(a, b, c, k) for a, b in pairs("ex:hasTarget") for c in parts.get(b, ()) for k in kinds.get(c, ())}))
    same_rows(graph_jobs.union_patterns(spark, odd_dir), [(x, y, None) for x, y in pairs("ex:partOf")] + [(x, None, z) for x, z in pairs("prov:wasDerivedFrom")])
    english = lambda o: re.search(r'"@en(-[^"]*)?$', o)
    labels = defaultdict(set)
    for s, o in pairs("rdfs:label"):
        labels[s].add(o)
    targets = [s for s, o in pairs("rdf:type") if o == iri("ex:Target")]
    same_rows(graph_jobs.optional_labels(spark, odd_dir), [(x, name) for x in targets for name in ({o for o in labels[x] if english(o)} or {None})])
    same_rows(graph_jobs.labels_per_subject(spark, odd_dir), [(x, len(v), " | ".join(sorted(v, key=str.encode))) for x, v in labels.items() if v])
    inverse = [(o, iri("ex:targetOf"), s) for s, o in pairs("ex:hasTarget") if not o.startswith('"')]
    same_rows(graph_jobs.construct_inverse(spark, odd_dir), inverse)
    pathways = {s for s, o in pairs("rdf:type") if o == iri("ex:Pathway")}
    same_rows(graph_jobs.describe_subjects(spark, odd_dir), [t for t in g if t[0] in pathways])
    compounds = {s for s, o in pairs("rdf:type") if o == iri("ex:Compound")}
    same_rows(graph_jobs.ask_pattern(spark, odd_dir), [(any(s in compounds and o.startswith('"') for s, o in pairs("ex:smiles")),)])


def test_typed_numbers_are_compared_by_value(spark, odd_dir, graph):
    literal = re.compile(r'"(.*)"\^\^<http://www.w3.org/2001/XMLSchema#(\w+)>', re.S)
    counts, values = [], []
    for s, p, o in graph[0]:
        lex, kind = (m.groups() if (m := literal.fullmatch(o)) else (None, None))
        if p == iri("ex:count") and kind == "integer" and re.fullmatch(r"[+-]?[0-9]+", lex) and int(lex) >= 4000:
            counts.append((s, o, int(lex)))
        decimal = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
        valid = {"decimal": decimal, "double": decimal + "([eE][+-]?[0-9]+)?"}.get(kind)
        if p == iri("ex:value") and valid and re.fullmatch(valid, lex) and 100 <= float(lex) < 1000:
            values.append((s, o, float(lex)))
    same_rows(graph_jobs.filter_integer_values(spark, odd_dir), counts)
    same_rows(graph_jobs.filter_decimal_range(spark, odd_dir), values)


def test_graph_statistics(spark, odd_dir, graph):
    g, _ = graph
    by_predicate = defaultdict(list)
    for t in g:
        by_predicate[t[1]].append(t)
    want = [(p, len(v), len({s for s, _, _ in v}), len({o for *_, o in v}), sum(o.startswith('"') for *_, o in v)) for p, v in by_predicate.items()]
    same_rows(graph_jobs.predicate_statistics(spark, odd_dir), want)
    subjects, objects = {s for s, _, _ in g}, {o for *_, o in g}
    same_rows(graph_jobs.graph_header_counts(spark, odd_dir), [(len(g), len(subjects), len(by_predicate), len(objects), len(subjects & objects))])


def test_load_plans_and_coverage(spark, odd_dir, files):
    formats = {"nt": "ntriples", "t": "ntriples", "nq": "nquads", "ttl": "turtle", "rdf": "rdfxml", "xml": "rdfxml", "owl": "rdfxml", "hdt": "unsupported"}
    want = []
    for r in files:
        name = re.sub(r"\.(gz|bz2|xz|zip)$", "", r.path.lower()).rpartition("/")[2]
        kind = formats.get(name.rpartition(".")[2] if "." in name else "", "ntriples")
        rest = (None,) * 6 if kind == "unsupported" else (r.uri, True, "MEDIUM", False, False, None)
        want.append((r.ref, r.stage, r.path, kind, kind == "unsupported", *rest))
    same_rows(ledger_jobs.plan_loads(spark, odd_dir), want)
    done = {r.source_uri for r in ledger_jobs.refresh_load_ledger(spark, odd_dir).collect() if r.status == "completed"}
    done |= {r.source_uri for r in ledger_jobs.plan_staging(spark, odd_dir).collect() if r.staged_uri in done}
    found = defaultdict(list)
    for r in files:
        if r.type in ("N-Triples", "N-Quads", "Turtle", "RDF/XML"):
            found[r.ref].append(r.uri in done)
    same_rows(ledger_jobs.load_coverage_by_revision(spark, odd_dir), [(ref, len(v), sum(v), len(v) - sum(v)) for ref, v in found.items()])


def test_doubling_reaches_what_a_level_by_level_walk_does(spark):
    # A made-up line of 300 links with side branches that meet again.
    links = [(i, i + 1) for i in range(300)] + [(i, i + 7) for i in range(0, 290, 11)] + [(500, 3), (None, 4)]
    edges = spark.createDataFrame(links, "src long, dst long").coalesce(1)
    starts = spark.createDataFrame([("a", 290), ("b", 500), ("b", 295), ("c", 999)], "key string, node long").coalesce(1)
    found = {tuple(r) for r in reachable_by_doubling(edges, starts).collect()}
    assert found == {("a", i) for i in range(291, 301)} | {("b", i) for i in range(3, 301)}
    near = starts.where("key = 'a'")
    assert {tuple(r)[:2] for r in reachable(edges, near).collect()} == {x for x in found if x[0] == "a"}
