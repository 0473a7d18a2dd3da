"""Catalogue jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brickyard.functions import paths, urls
from brickyard.operators import catalog as cat
from brickyard.operators.closure import transitive_closure
from brickyard.operators.stages import outdated_stages as _outdated_stages
from brickyard.session import materialize, scratch_path
from brickyard.sinks.reports import write_dependency_manifests
from brickyard.sources import tables
from brickyard.sources.locks import frozen_stages, read_locks, stage_entries
from brickyard.sources.manifests import directory_totals as _directory_totals
from brickyard.sources.manifests import parse_dir_manifests as _parse_dir_manifests

DEFAULT_PATTERN = r"\.txt$"


def revision_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf file of every dataset revision, with error rows for unreadable parts."""
    return cat.list_catalog(
        tables.lock_files(spark, data_dir), tables.dir_manifests(spark, data_dir), tables.store_objects(spark, data_dir)
    ).select(*cat.CATALOG_COLUMNS)


def catalogued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_files(revision_catalog(spark, data_dir))


def stage_files(spark: SparkSession, data_dir: str, stage: str | None = None) -> DataFrame:
    """Outputs and dependencies of every stage with effective hash and directory flag."""
    entries = stage_entries(read_locks(tables.lock_files(spark, data_dir)))
    if stage is not None:
        entries = entries.where(F.col("stage") == stage)
    return entries.select(
        "ref", "stage", "side", "pos", "path", "effective_hash", "is_directory", "size", "nfiles", "repo", "rev", "rev_lock"
    )


def outdated_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages whose inputs have changed since they ran, and all that must rerun after them."""
    locks = materialize(read_locks(tables.lock_files(spark, data_dir)))
    return _outdated_stages(stage_entries(locks), frozen_stages(locks))


def parse_dir_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_dir_manifests(tables.dir_manifests(spark, data_dir))


def directory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _directory_totals(tables.dir_manifests(spark, data_dir))


def find_files_by_pattern(spark: SparkSession, data_dir: str, pattern: str | None = DEFAULT_PATTERN) -> DataFrame:
    """Manifest entries whose relpath contains a match of `pattern`; a NULL pattern matches nothing."""
    entries = parse_dir_manifests(spark, data_dir)
    if pattern is None:
        return entries.where(F.lit(False))
    return entries.where(F.col("relpath").rlike(pattern))


def find_file_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first entry (lowest pos) per directory and exact relative path."""
    entries = parse_dir_manifests(spark, data_dir).where(F.col("relpath").isNotNull())
    first = entries.groupBy("dir_hash", "relpath").agg(F.min_by(F.struct("pos", "md5", "size"), "pos").alias("f"))
    return first.select("dir_hash", "relpath", "f.pos", "f.md5", "f.size")


def rdf_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_dir_manifests(spark, data_dir).where(paths.is_rdf_by_directory_filter(F.col("relpath")))


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """File type and path parts of every distinct snapshot path."""
    p = F.col("path")
    return (
        tables.snapshot_entries(spark, data_dir)
        .select("path")
        .distinct()
        .select(
            "path",
            paths.file_type(p).alias("type"),
            paths.basename_of(p).alias("basename"),
            paths.dirname_of(p).alias("dirname"),
            paths.extension_of(p).alias("extension"),
            paths.segments(p).alias("segments"),
        )
    )


def store_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.store_presence(revision_catalog(spark, data_dir), tables.store_objects(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    locks = read_locks(tables.lock_files(spark, data_dir))
    return cat.catalog_summary(revision_catalog(spark, data_dir), locks)


def catalog_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.type_breakdown(revision_catalog(spark, data_dir))


def object_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """MD5 of every object body at hand and whether it equals the listed checksum."""
    objs = tables.store_objects(spark, data_dir).where(F.col("body").isNotNull())
    md5 = F.md5("body")
    return objs.select(
        "object_uri", md5.alias("md5"), F.coalesce(md5 == F.lower("checksum"), F.lit(False)).alias("matches")
    )


def verify_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.verify_checksums(revision_catalog(spark, data_dir), tables.store_objects(spark, data_dir))


def normalize_repo_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner, repo, ref, path, validity and canonical URLs of every registered repository URL."""
    df = tables.brick_registry(spark, data_dir).select("url").distinct()
    parts = urls.parse_repo_url(F.col("url"))
    canon = urls.canonical_urls(parts["owner"], parts["repo"], parts["ref"], parts["path"])
    valid = parts["valid"]
    cols = [F.col("url"), valid.alias("valid")]
    for name in ["owner", "repo", "ref", "path"]:
        cols.append(F.when(valid, parts[name]).alias(name))
    for name in ["clone_url", "web_url", "api_url", "raw_url"]:
        cols.append(F.when(valid, canon[name]).alias(name))
    return df.select(*cols)


def _dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """ref, name, url and pinned rev of every dataset that a readable revision depends on."""
    entries = stage_entries(read_locks(tables.lock_files(spark, data_dir))).where((F.col("side") == "dep") & F.col("repo").isNotNull())
    name = urls.dataset_name_from_repo(F.col("repo"))
    return entries.select("ref", name.alias("name"), F.col("repo").alias("url"), F.col("rev_lock").alias("rev")).distinct()


def _with_data_roots(deps: DataFrame, objects: DataFrame, workspace_store: str) -> DataFrame:
    """Add the data root of each dataset's checkout, and what is missing."""
    ws = objects.where(F.col("store") == workspace_store).select(
        F.regexp_extract("path", "^([^/]*)/", 1).alias("name"),
        F.regexp_extract("path", "^[^/]*/([^/]*)/", 1).alias("root"),
    ).where(F.col("root").isin("brick", "data"))
    # 'brick' comes before 'data', and is the one to use where both exist.
    roots = ws.groupBy("name").agg(F.min("root").alias("data_root"))
    error = F.when(F.col("path").isNull(), F.lit("not in registry")).when(F.col("data_root").isNull(), F.lit("no data directory"))
    return deps.join(roots, "name", "left").withColumn("error", error)


def resolve_dependencies(spark: SparkSession, data_dir: str, workspace_store: str = "workspace") -> DataFrame:
    """Pinned dependencies of every readable revision with checkout path and data root, as an ordered manifest."""
    deps = _dependencies(spark, data_dir).join(tables.brick_registry(spark, data_dir).select("name", "path"), "name", "left")
    w = Window.partitionBy("ref").orderBy("url", "name", F.col("rev").asc_nulls_first())
    return _with_data_roots(deps, tables.store_objects(spark, data_dir), workspace_store).select(
        "ref", F.row_number().over(w).cast("int").alias("pos"), "name", "url", "rev", "path", "data_root", "error"
    )


def requested_datasets(spark: SparkSession, data_dir: str, workspace_store: str = "workspace", manifests: str | None = None) -> DataFrame:
    """The sources of each revision: every dataset that any revision of its repository asks for, as an ordered manifest.

    A dataset that the revision itself depends on comes at the version it pins, all others from the registry. Writes one
    manifest of addresses per revision to `manifests`, a new folder by default.
    """
    deps = materialize(_dependencies(spark, data_dir))
    refs = read_locks(tables.lock_files(spark, data_dir)).where("doc is not null").select("ref")
    repo = F.substring_index("ref", "#", 1).alias("repo")
    asked = refs.select("ref", repo).join(deps.select(repo, "name").distinct(), "repo").select("ref", "name")
    registry = tables.brick_registry(spark, data_dir).select("name", "path", F.col("url").alias("known_url"))
    rows = asked.join(deps.withColumn("origin", F.lit("pinned")), ["ref", "name"], "left").join(registry, "name", "left")
    rows = rows.withColumn("url", F.when(F.col("origin").isNull(), F.col("known_url")).otherwise(F.col("url")))
    w = Window.partitionBy("ref").orderBy(*[F.col(c).asc_nulls_last() for c in ("url", "name", "rev")])
    found = materialize(_with_data_roots(rows, tables.store_objects(spark, data_dir), workspace_store).select(
        "ref", F.row_number().over(w).cast("int").alias("pos"), "name", "url", "rev", F.coalesce("origin", F.lit("registry")).alias("origin"),
        "path", "data_root", "error",
    ))
    write_dependency_manifests(found, manifests or scratch_path(spark, "dataset-manifests"))
    return found


def downstream_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dataset, all that depend on it, directly or through others, with the fewest links between them."""
    dataset = F.regexp_extract("ref", "([^/#]*)#", 1)
    links = _dependencies(spark, data_dir).select(F.col("name").alias("src"), dataset.alias("dst")).distinct()
    return transitive_closure(links).select(F.col("src").alias("dataset"), F.col("dst").alias("dependent"), F.col("depth").cast("int").alias("distance"))


def duplicate_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.duplicate_content(revision_catalog(spark, data_dir))


def dataset_storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.storage_footprint(
        revision_catalog(spark, data_dir), tables.lock_files(spark, data_dir), tables.store_objects(spark, data_dir)
    )


def orphan_cache_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    locks = read_locks(tables.lock_files(spark, data_dir))
    return cat.orphan_cache_objects(
        stage_entries(locks), _parse_dir_manifests(tables.dir_manifests(spark, data_dir)), tables.store_objects(spark, data_dir)
    )


def graph_build_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """RDF files whose graph is not built yet, under the name the build would give them."""
    files = catalogued_files(spark, data_dir).where(F.col("hash").isNotNull())
    base = paths.basename_of(F.col("path"))
    named = files.where(paths.is_rdf_by_directory_filter(base)).select(
        paths.graph_build_name(base, F.col("hash")).alias("name"), "hash"
    )
    built = tables.graph_builds(spark, data_dir).select("name")
    return named.join(built, "name", "left_anti").groupBy("name", "hash").agg(F.count(F.lit(1)).alias("n_files"))


def stale_graph_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built graphs whose content hash no longer appears in any revision."""
    hashes = catalogued_files(spark, data_dir).where(F.col("hash").isNotNull()).select(F.col("hash").alias("md5"))
    builds = tables.graph_builds(spark, data_dir).select("name", "md5", "created_at").distinct()
    return builds.join(hashes, "md5", "left_anti").select("name", "md5", "created_at")


def export_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with their checksum line, fixed-width report line and readable size."""
    from brickyard.sinks.catalog import export_rows

    return export_rows(revision_catalog(spark, data_dir)).select("ref", "stage", "path", "checksum_line", "text_line", "size_text")


def list_revision_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return revision_catalog(spark, data_dir)


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-width text report as numbered lines: files by ref, stage and path, then each ref's summary line."""
    from brickyard.operators.numbering import number_rows
    from brickyard.sinks.catalog import export_rows, report_lines

    catalog = revision_catalog(spark, data_dir)
    locks = read_locks(tables.lock_files(spark, data_dir)).select("ref", F.col("n_stages").alias("stages"))
    # The rows feed both the file lines and the per-ref totals and are sampled for range partitioning:
    # materialise them once.
    rows = materialize(export_rows(catalog))
    lines = report_lines(rows, catalog, locks)
    numbered = number_rows(lines, ["ref", "kind", "stage", "path"], name="pos")
    return numbered.select("pos", "ref", F.col("value").alias("line"))
