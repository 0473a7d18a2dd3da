"""Pipeline lock documents (YAML) as a typed table.

YAML has no Spark reader, so one small vectorised helper turns each document into JSON text with
every scalar kept as text (hashes such as `0123` must not become numbers). Everything after that is
JVM-side: the JSON becomes a VARIANT and the stages, outputs and dependencies are walked with
`variant_get`, so one malformed entry never loses the whole document.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from brickyard.functions.hashing import effective_hash, is_directory_hash
from brickyard.session import parse_partitions

UNREADABLE_LOCK = "unreadable lock"


def _yaml_doc_to_json(text):
    import yaml

    try:
        loader = yaml.CBaseLoader
    except AttributeError:  # libyaml missing: the pure-Python loader keeps scalars as text too
        loader = yaml.BaseLoader
    if text is None or not text.strip():
        return None
    try:
        doc = yaml.load(text, Loader=loader)
    except yaml.YAMLError:
        return None
    if not isinstance(doc, dict):
        return None
    return json.dumps(doc)


@F.pandas_udf(StringType())
def _yaml_to_json(texts: pd.Series) -> pd.Series:
    return texts.map(_yaml_doc_to_json)


# YAML document → JSON text with all scalars as strings; NULL when empty or not a mapping. The
# function is deterministic, but declaring it otherwise keeps the optimizer from copying the call
# into pushed-down filters, so each document is parsed once.
yaml_to_json = _yaml_to_json.asNondeterministic()


def read_locks(lock_files: DataFrame) -> DataFrame:
    """One row per distinct ref: `ref, schema, doc (variant), n_stages, error`.

    Rows with the same ref are copies of one fetched document, so one is kept. `error` is set when the
    document is NULL, empty or not parsable YAML.
    """
    # An explicit partition count keeps adaptive execution from folding the parse into one task.
    locks = lock_files.select("ref", "content").repartition(parse_partitions(lock_files), "ref").dropDuplicates(["ref"])
    parsed = locks.withColumn("_json", yaml_to_json(F.col("content")))
    doc = F.try_parse_json(F.col("_json"))
    stages = F.try_variant_get(F.col("doc"), "$.stages", "map<string,variant>")
    return (
        parsed.select("ref", doc.alias("doc"))
        .withColumn("schema", F.coalesce(F.try_variant_get(F.col("doc"), "$.schema", "string"), F.lit("2.0")))
        .withColumn("n_stages", F.when(F.col("doc").isNotNull(), F.coalesce(F.size(stages), F.lit(0))).otherwise(F.lit(0)))
        .withColumn("error", F.when(F.col("doc").isNull(), F.lit(UNREADABLE_LOCK)))
    )


def _field(entry: Column, name: str, type_: str = "string") -> Column:
    return F.try_variant_get(entry, f"$.{name}", type_)


def stage_entries(locks: DataFrame) -> DataFrame:
    """Every output and dependency of every stage of each readable lock.

    Columns: ref, stage, cmd, side ('out' or 'dep'), pos, path, hash, md5, checksum, etag,
    effective_hash, is_directory, size, nfiles, repo, rev, rev_lock.
    """
    readable = locks.where(F.col("doc").isNotNull())
    stages = readable.select(
        "ref",
        F.explode(F.try_variant_get(F.col("doc"), "$.stages", "map<string,variant>")).alias("stage", "sdoc"),
    )
    sides = stages.select(
        "ref",
        "stage",
        _field(F.col("sdoc"), "cmd").alias("cmd"),
        F.explode(
            F.array(
                F.struct(F.lit("out").alias("side"), F.try_variant_get(F.col("sdoc"), "$.outs", "array<variant>").alias("items")),
                F.struct(F.lit("dep").alias("side"), F.try_variant_get(F.col("sdoc"), "$.deps", "array<variant>").alias("items")),
            )
        ).alias("s"),
    )
    entries = sides.select(
        "ref", "stage", "cmd", F.col("s.side").alias("side"), F.posexplode(F.col("s.items")).alias("pos", "e")
    )
    is_dep = F.col("side") == F.lit("dep")
    out = entries.select(
        "ref",
        "stage",
        "cmd",
        "side",
        F.col("pos").cast("int").alias("pos"),
        _field(F.col("e"), "path").alias("path"),
        _field(F.col("e"), "hash").alias("hash"),
        _field(F.col("e"), "md5").alias("md5"),
        _field(F.col("e"), "checksum").alias("checksum"),
        _field(F.col("e"), "etag").alias("etag"),
        _field(F.col("e"), "size", "bigint").alias("size"),
        _field(F.col("e"), "nfiles", "bigint").alias("nfiles"),
        F.when(is_dep, _field(F.col("e"), "repo")).alias("repo"),
        F.when(is_dep, _field(F.col("e"), "rev")).alias("rev"),
        F.when(is_dep, _field(F.col("e"), "rev_lock")).alias("rev_lock"),
    )
    eff = effective_hash(F.col("hash"), F.col("md5"), F.col("checksum"), F.col("etag"))
    return out.withColumn("effective_hash", eff).withColumn("is_directory", is_directory_hash(F.col("effective_hash")))


def frozen_stages(locks: DataFrame) -> DataFrame:
    """`ref, stage` of the stages that their lock marks as frozen."""
    stages = F.try_variant_get(F.col("doc"), "$.stages", "map<string,variant>")
    frozen = F.lower(_field(F.col("sdoc"), "frozen")) == "true"
    return locks.where(F.col("doc").isNotNull()).select("ref", F.explode(stages).alias("stage", "sdoc")).where(frozen).select("ref", "stage")
