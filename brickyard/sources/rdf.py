"""N-Triples and N-Quads lines → normalised statements, plus quarantined lines.

One regular expression pass per line does the parse: `regexp_replace` rewrites a matching line into
its term tokens joined by a separator, so each line is scanned once, inside generated JVM code, and
no Python runs. Literals with escapes are decoded token by token with `regexp_extract_all` and
`transform`. Quantifiers on literal text are possessive, so literals of hundreds of kilobytes
cannot exhaust the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.functions.terms import DEFAULT_BASE
from brickyard.session import spread

# A line holds no line feed, so line feeds mark and separate the tokens of a parsed one.
_SEP = "\n"
_MARK = "\n"
_IRI = r'<[^ <>"\n]*+>'
_BNODE = r"_:[\p{L}\p{N}_](?:[\p{L}\p{N}_.\-]*[\p{L}\p{N}_\-])?"
# Escapes name a character: no lone half of a surrogate pair, nothing above 10FFFF.
_PAIR = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
_HEX4 = r"(?:[0-9A-CEFa-cef][0-9A-Fa-f]{3}|[Dd][0-7][0-9A-Fa-f]{2})"
_HEX8 = rf"(?:0000{_HEX4}|000[1-9A-Fa-f][0-9A-Fa-f]{{4}}|0010[0-9A-Fa-f]{{4}})"
_LEX = rf'"(?:[^"\\\n]++|\\[tbnrf"\'\\]|{_PAIR}|\\u{_HEX4}|\\U{_HEX8})*+"'
_LANG = r"@[a-zA-Z]+(?:-[a-zA-Z0-9]+)*"
_WS = r"[ \t]"
STATEMENT_PATTERN = (
    rf"^({_IRI}|{_BNODE}){_WS}+({_IRI}){_WS}+(?:({_IRI}|{_BNODE})|({_LEX})(?:({_LANG})|\^\^({_IRI}))?)"
    rf"(?:{_WS}+({_IRI}))?{_WS}*\.\z"
)
_REPLACEMENT = _MARK + _SEP.join(f"${i}" for i in range(1, 8))
_ESCAPE_TOKEN = _PAIR + r"|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\.|[^\\]+"

REJECT_SYNTAX = "syntax error"
REJECT_GRAPH_IN_TRIPLES = "graph label in an N-Triples file"


def normalize_iri(token: Column, base: str = DEFAULT_BASE) -> Column:
    """`<text>` stays when text has a ':'; otherwise the base IRI is put in front."""
    return F.when(token.contains(":"), token).otherwise(F.concat(F.lit("<" + base), F.substring(token, 2, 1 << 30)))


def normalize_node(token: Column, file_key: Column, base: str = DEFAULT_BASE) -> Column:
    """IRI or blank node token → normal form; blank labels are scoped to their file."""
    return F.when(token.startswith("_:"), F.concat(F.lit("_:"), file_key, F.lit("#"), F.substring(token, 3, 1 << 30))).otherwise(
        normalize_iri(token, base)
    )


def _decode_escape(tok: Column) -> Column:
    hex4 = F.substring(tok, 3, 4)
    hex8 = F.substring(tok, 3, 8)
    pair = F.concat(hex4, F.substring(tok, 9, 4))  # the second half is empty for a single escape
    uni = F.when(tok.startswith("\\u"), F.decode(F.unhex(pair), "UTF-16BE")).otherwise(F.decode(F.unhex(hex8), "UTF-32"))
    reescaped = (
        F.when(uni == F.lit("\\"), F.lit("\\\\"))
        .when(uni == F.lit('"'), F.lit('\\"'))
        .when(uni == F.lit("\n"), F.lit("\\n"))
        .when(uni == F.lit("\r"), F.lit("\\r"))
        .otherwise(uni)
    )
    return (
        F.when(~tok.startswith("\\"), tok)
        .when(tok == F.lit("\\t"), F.lit("\t"))
        .when(tok == F.lit("\\b"), F.lit("\b"))
        .when(tok == F.lit("\\f"), F.lit("\f"))
        .when(tok == F.lit("\\'"), F.lit("'"))
        .when(tok.isin("\\n", "\\r", '\\"', "\\\\"), tok)
        .otherwise(reescaped)
    )


def normalize_lexical(lex: Column) -> Column:
    """Decode every escape, then escape only backslash, double quote, LF and CR."""
    toks = F.regexp_extract_all(lex, F.lit(_ESCAPE_TOKEN), 0)
    return F.when(lex.contains("\\"), F.array_join(F.transform(toks, _decode_escape), "")).otherwise(lex)


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r"))


def parse_lines(
    lines: DataFrame, must_contain: list[str] | None = None, must_contain_all: list[str] | None = None, base: str = DEFAULT_BASE
) -> DataFrame:
    """Parse raw lines (`line_id, source_uri, line_no, line`).

    Returns `line_id, source_uri, line_no, s, p, o, g, reject` where `reject` is NULL for a statement
    and a reason for a quarantined line. Blank and comment lines give no row. `must_contain` lists
    texts of which a line must hold at least one to be worth parsing (a pushed-down pre-filter for
    jobs that only need statements with given IRIs); lines without any are skipped, not rejected.
    `must_contain_all` lists texts a line must hold every one of.
    """
    src = lines
    if must_contain:
        cond = None
        for text in must_contain:
            c = F.col("line").contains(text)
            cond = c if cond is None else (cond | c)
        src = src.where(cond)
    for text in must_contain_all or []:
        src = src.where(F.col("line").contains(text))
    src = spread(src)
    t = _trimmed(F.col("line"))
    body = src.select("line_id", "source_uri", "line_no", t.alias("t")).where((F.col("t") != "") & ~F.col("t").startswith("#"))
    rewritten = F.when(F.col("t").contains("\n"), "").otherwise(F.regexp_replace(F.col("t"), STATEMENT_PATTERN, _REPLACEMENT))
    parsed = body.select(
        "line_id", "source_uri", "line_no", rewritten.alias("r")
    ).select(
        "line_id", "source_uri", "line_no",
        F.col("r").startswith(_MARK).alias("ok"),
        F.split(F.substring(F.col("r"), 2, 1 << 30), _SEP, -1).alias("parts"),
    )
    quads_allowed = F.lower(F.col("source_uri")).rlike(r"\.nq(\.gz)?$")
    file_key = F.md5(F.col("source_uri"))
    s_tok, p_tok, o_node, o_lex, o_lang, o_dt, g_tok = (F.col("parts")[i] for i in range(7))
    literal = F.concat(
        F.lit('"'),
        normalize_lexical(F.substring(o_lex, 2, F.length(o_lex) - 2)),
        F.lit('"'),
        F.when(o_lang != "", F.lower(o_lang))
        .when(o_dt != "", F.concat(F.lit("^^"), normalize_iri(o_dt, base)))
        .otherwise(F.lit("")),
    )
    has_graph = F.col("ok") & (g_tok != "")
    reject = (
        F.when(~F.col("ok"), F.lit(REJECT_SYNTAX))
        .when(has_graph & ~quads_allowed, F.lit(REJECT_GRAPH_IN_TRIPLES))
    )
    # The terms come out of a one-row generator: filters on them cannot be pushed below it, which
    # keeps the optimizer from inlining the whole parse expression into every later predicate.
    terms = F.struct(
        F.when(F.col("ok"), normalize_node(s_tok, file_key, base)).alias("s"),
        F.when(F.col("ok"), normalize_iri(p_tok, base)).alias("p"),
        F.when(F.col("ok"), F.when(o_node != "", normalize_node(o_node, file_key, base)).otherwise(literal)).alias("o"),
        F.when(has_graph, normalize_iri(g_tok, base)).alias("g"),
        reject.alias("reject"),
    )
    return parsed.select("line_id", "source_uri", "line_no", F.inline(F.array(terms)))


def statements(
    lines: DataFrame, must_contain: list[str] | None = None, must_contain_all: list[str] | None = None, base: str = DEFAULT_BASE
) -> DataFrame:
    """Accepted statements: `line_id, source_uri, line_no, s, p, o, g`; repeated lines repeat rows."""
    return parse_lines(lines, must_contain, must_contain_all, base).where(F.col("reject").isNull()).drop("reject")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantined lines with their reason: `line_id, source_uri, line_no, line, reason`."""
    parsed = parse_lines(lines).where(F.col("reject").isNotNull()).select("line_id", F.col("reject").alias("reason"))
    return lines.select("line_id", "source_uri", "line_no", "line").join(parsed, "line_id")


def read_rdf_files(spark, paths: str | list[str]) -> DataFrame:
    """Raw N-Triples / N-Quads files (plain, .gz or .bz2, decoded by suffix) as lines ready to parse.

    Lines are split on LF only. `source_uri` is the file's address as Spark reports it; `line_no`
    follows the read order within each file split and `line_id` is unique but not dense.
    """
    df = spark.read.option("lineSep", "\n").text(paths)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_uri"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
