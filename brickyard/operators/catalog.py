"""Dataset catalogue: every leaf file of every dataset revision.

The listing is a chain of joins instead of one request per directory and per file:

* directory trees are expanded once per distinct directory hash, level by level, with one join per
  level against the manifest entries (work grows with distinct directories, not with revisions);
* each revision's directory outputs then join the expanded trees by hash;
* sizes come from one left join against the cache listing.

Unreadable locks, missing or unreadable manifests and files without a hash become error rows and the
listing goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.functions.hashing import DEFAULT_CACHE_BASE, hash_uri, is_directory_hash
from brickyard.functions.paths import file_type, normalize_path
from brickyard.sources.locks import read_locks, stage_entries
from brickyard.session import checkpoint_counted, materialize
from brickyard.sources.manifests import manifest_rows

MISSING_MANIFEST = "missing manifest"
UNREADABLE_MANIFEST = "unreadable manifest"
MISSING_HASH = "missing hash"
CYCLE = "directory contains itself"
CACHE_STORE = "brick-cache"

CATALOG_COLUMNS = ["ref", "stage", "path", "type", "hash", "uri", "from_directory", "size", "error"]


def _join_path(parent, child):
    return F.when(parent.isNull(), child).otherwise(F.concat(parent, F.lit("/"), child))


def expand_directory_trees(roots: DataFrame, dir_manifests: DataFrame) -> DataFrame:
    """Leaf files below each root directory hash, recursively.

    `roots` has one column `root`. Result: `root, rel_path, rel_parent, hash, manifest_size, error`,
    where `rel_path` is relative to the root (NULL for an error about the root itself) and
    `rel_parent` is the relative path of the immediate parent directory (NULL at the root).

    Every manifest is parsed once, into a table of entries that each level joins; the joined rows are checkpointed,
    so the final union reads checkpoints.
    Nesting has no limit: `trail` holds the hashes on the way down, and a directory found below itself
    gives one error row and is not entered again.
    """
    spark = roots.sparkSession
    entries = materialize(manifest_rows(dir_manifests))
    frontier = roots.select("root", F.col("root").alias("dir_hash"), F.lit(None).cast("string").alias("rel_dir"), F.array("root").alias("trail")).distinct()
    outputs = []
    pending = 1  # the roots themselves; an empty set of roots gives an empty first level
    while pending > 0:
        level, pending = checkpoint_counted(
            frontier.join(entries, "dir_hash", "left"),
            F.coalesce(F.col("readable") & F.col("is_object") & is_directory_hash(F.col("md5")) & ~F.array_contains("trail", F.col("md5")), F.lit(False)),
        )
        outputs.append(
            level.where(~F.coalesce("readable", F.lit(False))).select(
                "root",
                F.col("rel_dir").alias("rel_path"),
                F.lit(None).cast("string").alias("rel_parent"),
                F.lit(None).cast("string").alias("hash"),
                F.lit(None).cast("bigint").alias("manifest_size"),
                F.when(F.col("readable").isNull(), F.lit(MISSING_MANIFEST)).otherwise(F.lit(UNREADABLE_MANIFEST)).alias("error"),
            )
        )
        children = level.where(F.col("readable") & F.col("is_object")).select(
            "root",
            _join_path(F.col("rel_dir"), F.coalesce(F.col("relpath"), F.lit(""))).alias("rel_path"),
            F.col("rel_dir").alias("rel_parent"),
            F.nullif(F.col("md5"), F.lit("")).alias("hash"),
            F.col("size").alias("manifest_size"),
            "trail",
        ).withColumn("again", F.coalesce(F.array_contains("trail", F.col("hash")), F.lit(False)))
        is_dir = F.coalesce(is_directory_hash(F.col("hash")), F.lit(False))
        error = F.when(F.col("hash").isNull(), F.lit(MISSING_HASH)).when(F.col("again"), F.lit(CYCLE))
        outputs.append(children.where(~is_dir | F.col("again")).withColumn("error", error).drop("trail", "again"))
        frontier = children.where(is_dir & ~F.col("again")).select(
            "root", F.col("hash").alias("dir_hash"), F.col("rel_path").alias("rel_dir"), F.concat("trail", F.array("hash")).alias("trail")
        )
    if not outputs:
        return spark.createDataFrame([], "root string, rel_path string, rel_parent string, hash string, manifest_size bigint, error string")
    result = outputs[0]
    for part in outputs[1:]:
        result = result.unionByName(part)
    return result


def list_catalog(
    lock_files: DataFrame,
    dir_manifests: DataFrame,
    store_objects: DataFrame,
    base_uri: str = DEFAULT_CACHE_BASE,
    cache_store: str = CACHE_STORE,
) -> DataFrame:
    """Every leaf file of every dataset revision → `ref, stage, path, type, hash, uri, from_directory, size, error`.

    Top-level outputs keep their path as written; expanded paths drop empty segments. Size is the
    cache object's size; else the lock's size (0 when absent) for a top-level file, or the top-level
    output's size when it lists exactly one file, for a file inside a directory.
    """
    # Parsed once: the lock documents feed both the error rows and the outputs.
    locks = materialize(read_locks(lock_files))
    lock_errors = locks.where(F.col("error").isNotNull()).select(
        "ref", F.lit(None).cast("string").alias("stage"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("hash"), F.lit(None).cast("string").alias("from_directory"),
        F.lit(None).cast("bigint").alias("fallback_size"), "error",
    )
    outs = stage_entries(locks).where(F.col("side") == "out").select(
        "ref", "stage", "path", F.col("effective_hash").alias("hash"), "is_directory", "size", "nfiles"
    )
    top_files = outs.where(~F.col("is_directory")).select(
        "ref", "stage", "path", "hash", F.lit(None).cast("string").alias("from_directory"),
        F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("fallback_size"),
        F.when(F.col("hash").isNull(), F.lit(MISSING_HASH)).alias("error"),
    )
    top_dirs = outs.where(F.col("is_directory"))
    trees = expand_directory_trees(top_dirs.select(F.col("hash").alias("root")), dir_manifests)
    expanded = top_dirs.join(trees, top_dirs["hash"] == trees["root"]).select(
        "ref",
        "stage",
        F.when(F.col("rel_path").isNull(), F.col("path"))
        .otherwise(normalize_path(F.concat(F.col("path"), F.lit("/"), F.col("rel_path"))))
        .alias("path"),
        trees["hash"].alias("hash"),
        F.when(F.col("rel_path").isNull(), F.lit(None).cast("string"))
        .when(F.col("rel_parent").isNull(), F.col("path"))
        .otherwise(normalize_path(F.concat(F.col("path"), F.lit("/"), F.col("rel_parent"))))
        .alias("from_directory"),
        F.when(F.col("nfiles") == 1, F.col("size")).cast("bigint").alias("fallback_size"),
        "error",
    )
    rows = lock_errors.unionByName(top_files).unionByName(expanded)
    rows = rows.withColumn("uri", F.when(F.col("error").isNull(), hash_uri(F.col("hash"), base_uri)))
    cache = store_objects.where(F.col("store") == cache_store).select(
        F.col("object_uri").alias("uri"), F.col("size").alias("store_size")
    )
    sized = rows.join(cache, "uri", "left")
    return sized.select(
        "ref",
        "stage",
        "path",
        F.when(F.col("error").isNull(), file_type(F.col("path"))).alias("type"),
        "hash",
        "uri",
        "from_directory",
        F.when(F.col("error").isNull(), F.coalesce(F.col("store_size"), F.col("fallback_size"))).cast("bigint").alias("size"),
        "error",
    )


def catalog_files(catalog: DataFrame) -> DataFrame:
    """Catalogue rows without an error."""
    return catalog.where(F.col("error").isNull())


def catalog_summary(catalog: DataFrame, locks: DataFrame) -> DataFrame:
    """Files, bytes, stages and errors per revision; a NULL size counts as 0."""
    per_ref = catalog.groupBy("ref").agg(
        F.count_if(F.col("error").isNull()).alias("files"),
        F.coalesce(F.sum(F.when(F.col("error").isNull(), F.coalesce(F.col("size"), F.lit(0)))), F.lit(0)).alias("bytes"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
    )
    return locks.select("ref", F.col("n_stages").alias("stages")).join(per_ref, "ref", "left").select(
        "ref",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.col("stages").cast("bigint").alias("stages"),
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
    )


def type_breakdown(catalog: DataFrame) -> DataFrame:
    return catalog_files(catalog).groupBy("ref", "type").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.coalesce("size", F.lit(0))).cast("bigint").alias("bytes")
    )


def store_presence(catalog: DataFrame, store_objects: DataFrame) -> DataFrame:
    """Every catalogued file with `present`: an object with exactly its uri exists in the store."""
    objects = store_objects.select(F.col("object_uri").alias("uri")).distinct().withColumn("present", F.lit(True))
    return catalog_files(catalog).join(objects, "uri", "left").select(
        "ref", "stage", "path", "uri", F.coalesce("present", F.lit(False)).alias("present")
    )


def present_files(catalog: DataFrame, store_objects: DataFrame) -> DataFrame:
    objects = store_objects.select(F.col("object_uri").alias("uri"))
    return catalog_files(catalog).join(objects, "uri", "left_semi")


def missing_files(catalog: DataFrame, store_objects: DataFrame) -> DataFrame:
    objects = store_objects.select(F.col("object_uri").alias("uri"))
    return catalog_files(catalog).join(objects, "uri", "left_anti")


def verify_checksums(catalog: DataFrame, store_objects: DataFrame) -> DataFrame:
    """ok, mismatch, missing or unverified per catalogued file, comparing case-insensitively.

    With a body the MD5 of the body decides; without one a 32-digit hex checksum decides, and a
    NULL or multipart checksum leaves the file unverified.
    """
    objects = store_objects.select(
        F.col("object_uri").alias("uri"),
        F.lower("checksum").alias("obj_checksum"),
        F.md5("body").alias("body_md5"),
        F.lit(True).alias("has_object"),
    )
    h = F.lower(F.col("hash"))
    status = (
        F.when(F.col("has_object").isNull(), F.lit("missing"))
        .when(F.col("body_md5").isNotNull(), F.when(F.col("body_md5") == h, "ok").otherwise("mismatch"))
        .when(F.col("obj_checksum") == h, "ok")
        .when(F.col("obj_checksum").rlike("^[0-9a-f]{32}$"), "mismatch")
        .otherwise("unverified")
    )
    return catalog_files(catalog).join(objects, "uri", "left").select("ref", "stage", "path", "hash", status.alias("status"))


def duplicate_content(catalog: DataFrame) -> DataFrame:
    """Hashes listed under at least two distinct paths, with rows, paths, revisions and largest size."""
    return (
        catalog_files(catalog)
        .where(F.col("hash").isNotNull())
        .groupBy("hash")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("path").alias("n_paths"),
            F.countDistinct("ref").alias("n_refs"),
            F.max("size").alias("size"),
        )
        .where(F.col("n_paths") >= 2)
    )


def dataset_of_ref(ref):
    return F.substring_index(ref, "#", 1)


def storage_footprint(catalog: DataFrame, lock_files: DataFrame, store_objects: DataFrame, cache_store: str = CACHE_STORE) -> DataFrame:
    """Per dataset: revisions, files, logical bytes, distinct hashes and bytes stored once per hash."""
    files = catalog_files(catalog).withColumn("dataset", dataset_of_ref(F.col("ref")))
    revisions = lock_files.select(dataset_of_ref(F.col("ref")).alias("dataset"), "ref").groupBy("dataset").agg(
        F.countDistinct("ref").alias("revisions")
    )
    listed = files.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.coalesce("size", F.lit(0))).alias("logical_bytes"),
        F.countDistinct("hash").alias("distinct_hashes"),
    )
    cache = store_objects.where(F.col("store") == cache_store).select(F.col("object_uri").alias("uri"), F.col("size").alias("obj_size"))
    hashes = files.where(F.col("hash").isNotNull()).select("dataset", "hash", "uri").distinct()
    stored = hashes.join(cache, "uri", "left").groupBy("dataset").agg(F.sum(F.coalesce("obj_size", F.lit(0))).alias("stored_bytes"))
    return revisions.join(listed, "dataset", "left").join(stored, "dataset", "left").select(
        "dataset",
        F.col("revisions").cast("bigint"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("logical_bytes", F.lit(0)).cast("bigint").alias("logical_bytes"),
        F.coalesce("distinct_hashes", F.lit(0)).cast("bigint").alias("distinct_hashes"),
        F.coalesce("stored_bytes", F.lit(0)).cast("bigint").alias("stored_bytes"),
    )


def orphan_cache_objects(stage_files: DataFrame, manifest_entries: DataFrame, store_objects: DataFrame, cache_store: str = CACHE_STORE) -> DataFrame:
    """Cache objects whose path is not the hash path of any referenced hash (lock entries or manifest entries)."""
    referenced = (
        stage_files.select(F.col("effective_hash").alias("h"))
        .unionByName(manifest_entries.select(F.col("md5").alias("h")))
        .where(F.col("h").isNotNull())
        .select(F.concat(F.lit("files/md5/"), F.substring("h", 1, 2), F.lit("/"), F.substr(F.col("h"), F.lit(3))).alias("path"))
        .distinct()
    )
    cache = store_objects.where(F.col("store") == cache_store)
    return cache.join(referenced, "path", "left_anti").select("object_uri", "size", "modified_time")
