"""Column expressions over file paths: parts, file type, RDF filter and bulk-load format.

All are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File types by name ending, in the order they are tried. The first group may carry one more
# compression suffix (.gz, .bz2 or .xz); the second group must match exactly.
COMPRESSIBLE_TYPES = [
    ("nt", "N-Triples"),
    ("ttl", "Turtle"),
    ("rdf|owl", "RDF/XML"),
    ("nq", "N-Quads"),
    ("trig", "TriG"),
    ("jsonld", "JSON-LD"),
    ("csv", "CSV"),
    ("tsv", "TSV"),
    ("json", "JSON"),
    ("xml", "XML"),
    ("txt", "Text"),
]
EXACT_TYPES = [
    ("hdt", "HDT"),
    ("parquet", "Parquet"),
    ("zip", "ZIP"),
    ("tar", "TAR"),
    ("tar\\.gz", "TAR.GZ"),
    ("tar\\.bz2", "TAR.BZ2"),
    ("tar\\.xz", "TAR.XZ"),
    ("7z", "7Z"),
    ("db|sqlite|sqlite3", "SQLite"),
    ("bin", "Binary"),
    ("dat", "Data"),
]
OTHER_TYPE = "Other"

# Suffixes the directory RDF filter accepts (uncompressed only).
RDF_FILTER_SUFFIXES = ["hdt", "nt", "ttl", "rdf", "owl"]

# Bulk-load formats by the last extension, after one compression suffix is removed.
LOAD_FORMATS = [
    (["nt", "t"], "ntriples"),
    (["nq"], "nquads"),
    (["ttl"], "turtle"),
    (["rdf", "xml", "owl"], "rdfxml"),
    (["hdt"], "unsupported"),
]
DEFAULT_LOAD_FORMAT = "ntriples"


def file_type(path: Column) -> Column:
    """File type label of a path, case-insensitive, first matching rule wins, else 'Other'."""
    expr = None
    for pattern, label in COMPRESSIBLE_TYPES:
        cond = path.rlike(f"(?i)\\.(?:{pattern})(?:\\.(?:gz|bz2|xz))?$")
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    for pattern, label in EXACT_TYPES:
        expr = expr.when(path.rlike(f"(?i)\\.(?:{pattern})$"), F.lit(label))
    return F.when(path.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(OTHER_TYPE)))


def segments(path: Column) -> Column:
    """Path split on '/', empty segments dropped."""
    return F.filter(F.split(path, "/"), lambda s: s != F.lit(""))


def basename_of(path: Column) -> Column:
    segs = segments(path)
    return F.when(F.size(segs) > 0, F.element_at(segs, -1))


def dirname_of(path: Column) -> Column:
    """All segments but the last joined by '/', '' for a single segment."""
    segs = segments(path)
    n = F.size(segs)
    return F.when(n > 1, F.array_join(F.slice(segs, F.lit(1), n - 1), "/")).when(n >= 0, F.lit(""))


def extension_of(path: Column) -> Column:
    """Text after the basename's last dot, NULL without a dot."""
    base = basename_of(path)
    return F.when(base.contains("."), F.substring_index(base, ".", -1))


def normalize_path(path: Column) -> Column:
    """Drop empty '/' segments; '.' segments are kept."""
    return F.array_join(segments(path), "/")


def is_rdf_by_directory_filter(path: Column) -> Column:
    """True for paths ending in .hdt, .nt, .ttl, .rdf or .owl, any case; compressed files do not count."""
    return F.coalesce(path.rlike("(?i)\\.(?:" + "|".join(RDF_FILTER_SUFFIXES) + ")$"), F.lit(False))


def load_format(path: Column) -> Column:
    """Bulk-load format from a file name: strip one compression suffix, then map the last extension."""
    stripped = F.regexp_replace(F.lower(path), "\\.(?:gz|bz2|xz|zip)$", "")
    last = F.regexp_extract(stripped, "([^/]*)$", 1)
    ext = F.when(last.contains("."), F.substring_index(last, ".", -1))
    expr = None
    for exts, fmt in LOAD_FORMATS:
        cond = ext.isin(*exts)
        expr = F.when(cond, F.lit(fmt)) if expr is None else expr.when(cond, F.lit(fmt))
    return expr.otherwise(F.lit(DEFAULT_LOAD_FORMAT))


def graph_build_name(basename: Column, file_hash: Column) -> Column:
    """Name a built graph: basename with every character outside [A-Za-z0-9._-] as '_', then '_md5-<hash>'."""
    return F.concat(F.regexp_replace(basename, "[^a-zA-Z0-9._-]", "_"), F.lit("_md5-"), file_hash)
