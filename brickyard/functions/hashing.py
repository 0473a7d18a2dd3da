"""Content-hash rules: effective hash of a lock entry and the hash-addressed storage location."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CACHE_BASE = "s3://brick-cache"


def _truthy(value: Column) -> Column:
    # A hash field counts only when it is set and not '' or '0'.
    return value.isNotNull() & (value != F.lit("")) & (value != F.lit("0"))


def effective_hash(hash_: Column, md5: Column, checksum: Column, etag: Column) -> Column:
    """If `hash` is 'md5' the md5 field (even NULL); else the first of md5, hash, checksum, etag that is set."""
    first_set = (
        F.when(_truthy(md5), md5)
        .when(_truthy(hash_), hash_)
        .when(_truthy(checksum), checksum)
        .when(_truthy(etag), etag)
    )
    return F.when(hash_.eqNullSafe(F.lit("md5")), md5).otherwise(first_set)


def is_directory_hash(h: Column) -> Column:
    return F.coalesce(h.endswith(".dir"), F.lit(False))


def hash_key(h: Column) -> Column:
    """Key of a hash in the cache: files/md5/<first two characters>/<rest>."""
    return F.concat(F.lit("files/md5/"), F.substring(h, 1, 2), F.lit("/"), F.substr(h, F.lit(3)))


def hash_uri(h: Column, base: str = DEFAULT_CACHE_BASE) -> Column:
    """Storage address of a content hash, NULL without a hash."""
    return F.when(h.isNotNull(), F.concat(F.lit(base.rstrip("/") + "/"), hash_key(h)))
