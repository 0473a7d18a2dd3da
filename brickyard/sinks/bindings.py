"""Result-set sinks: SPARQL JSON results (one record per binding), XML, CSV and TSV, in part files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from brickyard.functions import terms as T

_BINDING = StructType(
    [
        StructField("type", StringType()),
        StructField("value", StringType()),
        StructField("xml:lang", StringType()),
        StructField("datatype", StringType()),
    ]
)


def term_to_binding(t: Column) -> Column:
    """Normal term text → SPARQL JSON binding struct; NULL stays NULL (unbound)."""
    lex = T.unescape_lexical(T.lexical_form(t))
    return F.when(t.isNull(), F.lit(None).cast(_BINDING)).otherwise(
        F.struct(
            F.when(T.is_iri(t), F.lit("uri")).when(T.is_blank(t), F.lit("bnode")).otherwise(F.lit("literal")).alias("type"),
            F.when(T.is_iri(t), T.iri_text(t)).when(T.is_blank(t), F.substring(t, 3, 1 << 30)).otherwise(lex).alias("value"),
            T.language(t).alias("xml:lang"),
            T.datatype(t).alias("datatype"),
        )
    )


def binding_to_term(b: Column) -> Column:
    kind = b.getField("type")
    value = b.getField("value")
    lang = b.getField("xml:lang")
    dt = b.getField("datatype")
    literal = F.concat(
        F.lit('"'), T.escape_lexical(value), F.lit('"'),
        F.when(lang.isNotNull(), F.concat(F.lit("@"), lang)).when(dt.isNotNull(), F.concat(F.lit("^^<"), dt, F.lit(">"))).otherwise(F.lit("")),
    )
    return F.when(kind == "uri", F.concat(F.lit("<"), value, F.lit(">"))).when(kind == "bnode", F.concat(F.lit("_:"), value)).when(
        kind == "literal", literal
    )


# Line ends are escaped too, so that a record stays on one line.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\n": "&#10;", "\r": "&#13;"}


def _xml_escape(c: Column) -> Column:
    for char, entity in _XML_ESCAPES.items():
        c = F.replace(c, F.lit(char), F.lit(entity))
    return c


def _xml_unescape(c: Column) -> Column:
    for char, entity in reversed(_XML_ESCAPES.items()):
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def _xml_binding(name: str, t: Column) -> Column:
    b = term_to_binding(t)
    v = _xml_escape(b.getField("value"))
    inner = (
        F.when(b.getField("type") == "uri", F.concat(F.lit("<uri>"), v, F.lit("</uri>")))
        .when(b.getField("type") == "bnode", F.concat(F.lit("<bnode>"), v, F.lit("</bnode>")))
        .otherwise(
            F.concat(
                F.lit("<literal"),
                F.when(b.getField("xml:lang").isNotNull(), F.concat(F.lit(' xml:lang="'), b.getField("xml:lang"), F.lit('"'))).otherwise(F.lit("")),
                F.when(b.getField("datatype").isNotNull(), F.concat(F.lit(' datatype="'), _xml_escape(b.getField("datatype")), F.lit('"'))).otherwise(F.lit("")),
                F.lit(">"), v, F.lit("</literal>"),
            )
        )
    )
    return F.when(t.isNotNull(), F.concat(F.lit(f'<binding name="{name}">'), inner, F.lit("</binding>")))


def _xml_term(record: Column, name: str) -> Column:
    """The term that a result record binds to `name`; NULL if it binds none."""
    binding = f'<binding name="{re.escape(name)}"><(uri|bnode|literal)([^>]*+)>([^<]*+)<'

    def attribute(key: str) -> Column:
        return F.nullif(_xml_unescape(F.regexp_extract(F.regexp_extract(record, binding, 2), f'{key}="([^"]*+)"', 1)), F.lit(""))

    return binding_to_term(
        F.struct(
            F.regexp_extract(record, binding, 1).alias("type"),
            _xml_unescape(F.regexp_extract(record, binding, 3)).alias("value"),
            attribute("xml:lang").alias("xml:lang"),
            attribute("datatype").alias("datatype"),
        )
    )


def _table_options(fmt: str) -> dict[str, str | bool]:
    return {"header": True, "sep": "," if fmt == "csv" else "\t", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_bindings(bindings: DataFrame, path: str, fmt: str = "json") -> None:
    """Write bindings in part files: 'json' (default), 'xml', 'csv' or 'tsv'."""
    cols = bindings.columns
    if fmt == "json":
        record = F.to_json(F.struct(*[term_to_binding(F.col(c)).alias(c) for c in cols]))
        bindings.select(record.alias("value")).write.mode("errorifexists").text(path)
    elif fmt == "xml":
        record = F.concat(F.lit("<result>"), F.concat_ws("", *[_xml_binding(c, F.col(c)) for c in cols]), F.lit("</result>"))
        bindings.select(record.alias("value")).write.mode("errorifexists").text(path)
    elif fmt in ("csv", "tsv"):
        # Plain values: IRIs without brackets, literals as their text, unbound as empty.
        vals = [F.coalesce(term_to_binding(F.col(c)).getField("value"), F.lit("")).alias(c) for c in cols]
        bindings.select(*vals).write.mode("errorifexists").options(**_table_options(fmt), quoteAll=fmt == "csv", emptyValue="", nullValue="").csv(path)
    else:
        raise ValueError(f"unknown result format: {fmt}")


def read_bindings(spark: SparkSession, path: str, variables: list[str], fmt: str = "json") -> DataFrame:
    """Read written bindings back, one column per variable.

    JSON and XML give the terms that were written. CSV and TSV hold plain values only, so IRIs come back without
    brackets, literals as their text, and empty values as NULL.
    """
    if fmt == "xml":
        return spark.read.text(path).select(*[_xml_term(F.col("value"), v).alias(v) for v in variables])
    if fmt in ("csv", "tsv"):
        table = spark.read.options(**_table_options(fmt), multiLine=True).csv(path)
        return table.select(*[F.nullif(F.col(v), F.lit("")).alias(v) for v in variables])
    if fmt != "json":
        raise ValueError(f"unknown result format: {fmt}")
    schema = MapType(StringType(), _BINDING)
    raw = spark.read.text(path).select(F.from_json("value", schema).alias("m"))
    return raw.select(*[binding_to_term(F.col("m").getItem(v)).alias(v) for v in variables])
