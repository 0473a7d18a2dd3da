"""Property tests: numbering against Python enumeration, literal normal forms against a Python encoder."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brickyard.operators.numbering import number_rows
from brickyard.sources import rdf

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.text(alphabet="xyzé\u00ff\u4e00", max_size=4)), min_size=1, max_size=60),
    parts=st.integers(min_value=1, max_value=7),
)
def test_number_rows_matches_python(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v string").repartition(parts)
    got = sorted((r.g, r.v, r.i) for r in number_rows(df, ["v"], ["g"], num_partitions=parts, name="i").collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        vals = sorted((r[1] for r in rows if r[0] == g), key=lambda s: s.encode())
        want += [(g, v, i) for i, v in enumerate(vals)]
    assert got == sorted(want)


def nt_escape(text: str) -> str:
    """Write text as an N-Triples literal body using every escape form."""
    out = []
    for ch in text:
        code = ord(ch)
        if ch == "\t":
            out.append("\\t")
        elif ch == "\n":
            out.append("\\n")
        elif ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif ch == "\r":
            out.append("\\r")
        elif code > 0xFFFF:
            out.append(f"\\U{code:08X}")
        elif code > 0x7E or code < 0x20:
            out.append(f"\\u{code:04X}")
        else:
            out.append(ch)
    return "".join(out)


def normal_form(text: str) -> str:
    return text.replace("\\", "\\\\").replace('"', '\\"').replace("\n", "\\n").replace("\r", "\\r")


@SETTINGS
@given(texts=st.lists(st.text(alphabet=st.characters(blacklist_categories=["Cs"], max_codepoint=0x1F600), max_size=12), min_size=1, max_size=10))
def test_literal_escapes_decode_to_normal_form(spark, texts):
    lines = [(i, "s3://c/x.nt", i, f'<http://e/s> <http://e/p> "{nt_escape(t)}" .') for i, t in enumerate(texts)]
    df = spark.createDataFrame(lines, "line_id long, source_uri string, line_no long, line string")
    got = {r.line_id: r.o for r in rdf.statements(df).collect()}
    assert got == {i: f'"{normal_form(t)}"' for i, t in enumerate(texts)}
