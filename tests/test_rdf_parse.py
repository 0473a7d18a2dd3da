"""N-Triples and N-Quads parsing: normal forms, escapes, blank-node scope, quarantine.

The lines are made up for the tests; several are deliberately malformed.
"""

import hashlib

from brickyard.sources import rdf

LINES = [
    (1, "s3://c/a.nt", 1, '<http://x/s> <http://x/p> "tab\\there" .'),
    (2, "s3://c/a.nt", 2, '<http://x/s> <http://x/p> "caf\\u00e9 \\"q\\" \\\\ \\n" .'),
    (3, "s3://c/a.nt", 3, '_:b1 <http://x/p> "Hello"@EN-gb .\r'),
    (4, "s3://c/b.nt", 1, "_:b1 <http://x/p> <rel/path> ."),
    (5, "s3://c/a.nt", 4, "# a comment"),
    (6, "s3://c/a.nt", 5, "   \t "),
    (7, "s3://c/a.nt", 6, "<http://x/s> <http://x/p> <http://x/o>"),
    (8, "s3://c/a.nt", 7, '<http://x/s> <http://x/p> "unterminated .'),
    (9, "s3://c/a.nt", 8, "<http://x/has space> <http://x/p> <http://x/o> ."),
    (10, "s3://c/q.nq.gz", 1, '<http://x/s>\t<http://x/p>  "007"^^<http://www.w3.org/2001/XMLSchema#integer> <http://x/g> .'),
    (11, "s3://c/a.nt", 9, "<http://x/s> <http://x/p> <http://x/o> <http://x/g> ."),
    (12, "s3://c/a.nt", 10, '<http://x/s> <http://x/p> "' + "long " * 50000 + '" .'),
    (13, "s3://c/a.nt", 11, '<http://x/s> <http://x/p> "bad \\x escape" .'),
]


def _parsed(spark):
    df = spark.createDataFrame(LINES, "line_id long, source_uri string, line_no long, line string")
    return {r.line_id: r for r in rdf.parse_lines(df).collect()}


def test_normal_forms(spark):
    rows = _parsed(spark)
    assert rows[1].o == '"tab\there"'
    assert rows[2].o == '"café \\"q\\" \\\\ \\n"'
    key_a = hashlib.md5(b"s3://c/a.nt").hexdigest()
    key_b = hashlib.md5(b"s3://c/b.nt").hexdigest()
    assert rows[3].s == f"_:{key_a}#b1" and rows[3].o == '"Hello"@en-gb'
    assert rows[4].s == f"_:{key_b}#b1" and rows[4].o == "<http://data.example.org/rel/path>"
    assert rows[10].o == '"007"^^<http://www.w3.org/2001/XMLSchema#integer>' and rows[10].g == "<http://x/g>"
    assert rows[12].reject is None and len(rows[12].o) == len("long ") * 50000 + 2


def test_skips_and_rejects(spark):
    rows = _parsed(spark)
    assert 5 not in rows and 6 not in rows
    for lid in (7, 8, 9, 11, 13):
        assert rows[lid].reject is not None, lid
    assert rows[11].reject == rdf.REJECT_GRAPH_IN_TRIPLES


def test_escapes_and_control_characters_never_stop_the_parse(spark):
    line = lambda text: f'<http://a/s> <http://a/p> "{text}" .'
    cases = {
        line("\\uD83D\\uDE00"): '"\U0001F600"', line("\\U0001F600"): '"\U0001F600"', line("\\u00e9"): '"é"',
        line("\\uD800"): None, line("\\uDE00\\uD83D"): None, line("\\UFFFFFFFF"): None, line("\\U0000D800"): None, line("\\U00110000"): None,
        line("a\x01b\x1fc"): '"a\x01b\x1fc"', line("x") + "\u2028": None, line("x\ny"): None,
    }
    rows = spark.createDataFrame([(i, "http://f/x.nq", i, t) for i, t in enumerate(cases)], "line_id long, source_uri string, line_no long, line string")
    parsed = {r.line_id: r for r in rdf.parse_lines(rows).collect()}
    for i, want in enumerate(cases.values()):
        assert parsed[i].o == want and (parsed[i].reject is None) == (want is not None), list(cases)[i]
