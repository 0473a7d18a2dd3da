"""Generic binding operators on small inline graphs (made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from brickyard.functions import terms as T
from brickyard.operators import graph as G

XSD = T.NAMESPACES["xsd"]
TRIPLES = [
    ("<http://e/a>", "<http://e/p>", '"3"^^<' + XSD + 'integer>'),
    ("<http://e/b>", "<http://e/p>", '"1.5"^^<' + XSD + 'decimal>'),
    ("_:x", "<http://e/p>", '"word"@en'),
    ("<http://e/a>", "<http://e/q>", "<http://e/b>"),
    ("<http://e/b>", "<http://e/q>", "<http://e/a>"),
]


@pytest.fixture(scope="module")
def g(spark):
    return spark.createDataFrame(TRIPLES, "s string, p string, o string")


def test_select_orders_kinds_and_pages(spark, g):
    b = G.match(g, s="?s", p="<http://e/p>", o="?o")
    rows = G.select(b, ["s"], distinct=True, order_by=["s"], offset=1, limit=5).orderBy("pos").collect()
    assert [(r.pos, r.s) for r in rows] == [(1, "<http://e/a>"), (2, "<http://e/b>")]


def test_values_bind_filter_aggregate(spark, g):
    b = G.match(g, s="?s", p="<http://e/p>", o="?o")
    v = G.values(b, [{"s": "<http://e/a>"}, {"s": "<http://e/b>", "tag": "<http://e/t>"}])
    assert {(r.s, r.tag) for r in v.collect()} == {("<http://e/a>", None), ("<http://e/b>", "<http://e/t>")}
    lit = G.where_term(b, "o", kind="literal", lang="en")
    assert [r.s for r in lit.collect()] == ["_:x"]
    total = G.aggregate(b.withColumn("k", F.lit(1)), ["k"], {"n": ("count", "o"), "sum": ("sum", "o"), "words": ("group_concat", "o")}).first()
    assert total.n == 3 and total.sum == 4.5 and total.words == "1.5 3 word"
    bound = G.bind(b, "kind", G.term_order_kind(F.col("o")))
    assert {r.kind for r in bound.collect()} == {3}


def test_construct_ask_describe(spark, g):
    b = G.match(g, s="?x", p="<http://e/q>", o="?y")
    built = G.construct(b, [("?y", "<http://e/inv>", "?x")])
    assert {tuple(r) for r in built.collect()} == {("<http://e/b>", "<http://e/inv>", "<http://e/a>"), ("<http://e/a>", "<http://e/inv>", "<http://e/b>")}
    assert G.ask(b).first().answer is True
    assert G.ask(b.where("false")).first().answer is False
    terms = spark.createDataFrame([("_:x",)], "term string")
    assert G.describe(g, terms).count() == 1
    joined = G.join_all(G.match(g, s="?x", p="<http://e/q>", o="?y"), G.match(g, s="?y", p="<http://e/p>", o="?v"))
    assert joined.count() == 2
    assert G.optional(G.match(g, s="?x", p="<http://e/q>", o="?y"), G.match(g, s="?y", p="<http://e/none>", o="?z")).count() == 2
