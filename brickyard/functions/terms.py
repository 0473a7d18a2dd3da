"""RDF terms in their normal N-Triples text: constructors, tests and value accessors.

A term is `<iri>`, `_:label`, or a literal `"lexical"` optionally followed by `@lang` or
`^^<datatype>`; term equality is string equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The usual namespaces of the vocabularies the jobs query, and the project's own `ex` namespace.
NAMESPACES = {
    "rdf": "http://www.w3.org/1999/02/22-rdf-syntax-ns#",
    "rdfs": "http://www.w3.org/2000/01/rdf-schema#",
    "owl": "http://www.w3.org/2002/07/owl#",
    "skos": "http://www.w3.org/2004/02/skos/core#",
    "dcterms": "http://purl.org/dc/terms/",
    "prov": "http://www.w3.org/ns/prov#",
    "xsd": "http://www.w3.org/2001/XMLSchema#",
    "ex": "http://data.example.org/onto/",
}
# Base for IRIs written without a scheme.
DEFAULT_BASE = "http://data.example.org/"


def iri(curie_or_iri: str) -> str:
    """`prefix:local` or a full IRI → its normal term text `<...>`."""
    if curie_or_iri.startswith("<"):
        return curie_or_iri
    prefix, _, local = curie_or_iri.partition(":")
    if prefix in NAMESPACES:
        return f"<{NAMESPACES[prefix]}{local}>"
    return f"<{curie_or_iri}>"


RDF_TYPE = iri("rdf:type")


def is_iri(t: Column) -> Column:
    return t.startswith("<")


def is_blank(t: Column) -> Column:
    return t.startswith("_:")


def is_literal(t: Column) -> Column:
    return t.startswith('"')


_LITERAL = r'^"((?:[^"\\]++|\\.)*+)"(?:@([^@^]+)|\^\^<([^>]*)>)?$'


def lexical_form(t: Column) -> Column:
    return F.when(is_literal(t), F.regexp_extract(t, _LITERAL, 1))


def language(t: Column) -> Column:
    lang = F.regexp_extract(t, _LITERAL, 2)
    return F.when(is_literal(t) & (lang != ""), lang)


def datatype(t: Column) -> Column:
    """Datatype IRI text (without brackets) of a typed literal, else NULL."""
    dt = F.regexp_extract(t, _LITERAL, 3)
    return F.when(is_literal(t) & (dt != ""), dt)


def iri_text(t: Column) -> Column:
    """Text inside the angle brackets of an IRI term, else NULL."""
    return F.when(is_iri(t), F.regexp_extract(t, "^<(.*)>$", 1))


def unescape_lexical(lex: Column) -> Column:
    """Normal-form lexical text (escapes \\\\, \\", \\n, \\r) → the plain string."""
    toks = F.regexp_extract_all(lex, F.lit(r'\\[\\"nr]|[^\\]+|\\'), 0)
    return F.when(
        lex.contains("\\"),
        F.array_join(
            F.transform(
                toks,
                lambda x: F.when(x == F.lit("\\\\"), F.lit("\\"))
                .when(x == F.lit('\\"'), F.lit('"'))
                .when(x == F.lit("\\n"), F.lit("\n"))
                .when(x == F.lit("\\r"), F.lit("\r"))
                .otherwise(x),
            ),
            "",
        ),
    ).otherwise(lex)


def escape_lexical(text: Column) -> Column:
    """Plain string → normal-form lexical text, escaping only backslash, double quote, LF and CR."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))
