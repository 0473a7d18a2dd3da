"""Live object stores or file trees as an `objects` table, through any filesystem that `pyarrow.fs` reaches.

Folders are listed in parallel, level by level, so that every file is seen: empty ones and names that start with '.'
or '_' too, which Spark's own file readers pass over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.session import checkpoint_counted, materialize, to_local_path

CHUNK_BYTES = 8 << 20
LISTED = "path string, folder boolean, size long, modified long"


def open_root(root: str) -> tuple[pafs.FileSystem, str]:
    """The filesystem of an address, and the path there without a closing slash."""
    local = to_local_path(root)
    files, base = (pafs.LocalFileSystem(), local) if "://" not in local else pafs.FileSystem.from_uri(local)
    return files, base.rstrip("/")


def _list_folders(root: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = open_root(root)
        for batch in batches:
            for folder in batch["path"]:
                found = files.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                rows = [(f.path[len(base) + 1:], f.type == pafs.FileType.Directory, f.size or 0, (f.mtime_ns or 0) // 1000) for f in found]
                yield pd.DataFrame(rows, columns=["path", "folder", "size", "modified"])

    return run


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """path (below `root`), size and modified_time of every file; a root that does not exist has none."""
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while True:
        found, left = checkpoint_counted(folders.mapInPandas(_list_folders(root), LISTED), F.col("folder"))
        levels.append(found.where("not folder"))
        if not left:
            return reduce(DataFrame.union, levels).select("path", "size", F.timestamp_micros("modified").alias("modified_time"))
        folders = found.where("folder").select("path").repartition(min(left, spark.sparkContext.defaultParallelism))


def _read_files(root: str, with_content: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, base = open_root(root)
        for batch in batches:
            for path in batch["path"]:
                digest, body = hashlib.md5(), []
                try:
                    with files.open_input_stream(f"{base}/{path}", compression=None) as stream:
                        while chunk := stream.read(CHUNK_BYTES):
                            digest.update(chunk)
                            body += [chunk] * with_content
                    row = (path, digest.hexdigest(), b"".join(body) if with_content else None)
                except OSError:  # an unreadable file is listed without checksum and content
                    row = (path, None, None)
                yield pd.DataFrame([row], columns=["path", "checksum", "body"])

    return run


def scan_objects(spark: SparkSession, root: str, with_content: bool = False, checksums: bool = True) -> DataFrame:
    """Every file below `root`: `path`, `object_uri`, `size`, `checksum` (MD5 hex), `modified_time`, and `body` if asked.

    Files are hashed in chunks, so their size does not matter unless `with_content` is set. Without checksums and
    content only folders are read.
    """
    listing = list_files(spark, root)
    if checksums or with_content:
        read = listing.select("path").repartition(spark.sparkContext.defaultParallelism, "path")
        read = materialize(read.mapInPandas(_read_files(root, with_content), "path string, checksum string, body binary"))
        listing = listing.join(read, "path")
    else:
        listing = listing.withColumn("checksum", F.lit(None).cast("string"))
    uri = F.concat(F.lit(root.rstrip("/") + "/"), "path")
    return listing.select("path", uri.alias("object_uri"), "size", "checksum", "modified_time", *(["body"] if with_content else []))


def fingerprint_files(spark: SparkSession, root: str) -> DataFrame:
    """MD5 of every file below `root`, streamed in chunks by the executors, so files of any size work."""
    return scan_objects(spark, root).select("object_uri", "path", "size", "checksum")
