"""The catalogue listing against a plain-Python listing of the odd-row tables."""

import json
import os
import re

import pytest
import yaml

from brickyard.functions.paths import COMPRESSIBLE_TYPES, EXACT_TYPES, OTHER_TYPE
from brickyard.plans import catalog_jobs
from brickyard.sources import tables


def file_type(path):
    for pattern, label in COMPRESSIBLE_TYPES:
        if re.search(rf"(?i)\.(?:{pattern})(?:\.(?:gz|bz2|xz))?$", path):
            return label
    for pattern, label in EXACT_TYPES:
        if re.search(rf"(?i)\.(?:{pattern})$", path):
            return label
    return OTHER_TYPE


def effective_hash(e):
    def s(k):
        v = e.get(k)
        return v if isinstance(v, str) else None

    if s("hash") == "md5":
        return s("md5")
    for k in ("md5", "hash", "checksum", "etag"):
        v = s(k)
        if v not in (None, "", "0"):
            return v
    return None


def as_int(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


def norm(path):
    return "/".join(p for p in path.split("/") if p)


def python_listing(lock_rows, manifest_rows, cache):
    manifests = {}
    for r in manifest_rows:
        manifests.setdefault(r.dir_hash, r.content)
    out = set()
    seen_refs = {}
    for r in lock_rows:
        seen_refs.setdefault(r.ref, r.content)
    for ref, content in seen_refs.items():
        try:
            doc = yaml.load(content, Loader=yaml.BaseLoader) if content and content.strip() else None
        except yaml.YAMLError:
            doc = None
        if not isinstance(doc, dict):
            out.add((ref, None, None, None, None, None, None, True))
            continue
        stages = doc.get("stages") if isinstance(doc.get("stages"), dict) else {}
        for stage, sdoc in stages.items():
            outs = sdoc.get("outs") if isinstance(sdoc, dict) and isinstance(sdoc.get("outs"), list) else []
            for e in outs:
                e = e if isinstance(e, dict) else {}
                path = e.get("path") if isinstance(e.get("path"), str) else None
                h = effective_hash(e)
                size, nfiles = as_int(e.get("size")), as_int(e.get("nfiles"))
                if h is None:
                    out.add((ref, stage, path, None, None, None, None, True))
                elif not h.endswith(".dir"):
                    uri = f"s3://brick-cache/files/md5/{h[:2]}/{h[2:]}"
                    out.add((ref, stage, path, h, uri, None, cache.get(uri, size if size is not None else 0), False))
                else:
                    fallback = size if nfiles == 1 else None
                    expand(out, ref, stage, path, None, h, manifests, cache, fallback, (h,))
    return out


def expand(out, ref, stage, top, rel_dir, dir_hash, manifests, cache, fallback, trail):
    here = top if rel_dir is None else norm(top + "/" + rel_dir)
    content = manifests.get(dir_hash)
    try:
        doc = json.loads(content) if content is not None else None
        ok = True
    except ValueError:
        doc, ok = None, False
    entries = doc if isinstance(doc, list) else (doc.get("files") if isinstance(doc, dict) and isinstance(doc.get("files"), list) else None)
    if content is None or not ok or entries is None:
        out.add((ref, stage, here, None, None, None, None, True))
        return
    for e in entries:
        if not isinstance(e, dict):
            continue
        relpath = e.get("relpath")
        relpath = relpath if isinstance(relpath, str) else ("" if relpath is None else json.dumps(relpath))
        rel = relpath if rel_dir is None else rel_dir + "/" + relpath
        path = norm(top + "/" + rel)
        h = e.get("md5") if isinstance(e.get("md5"), str) and e.get("md5") != "" else None
        if h in trail:
            out.add((ref, stage, path, None, None, None, None, True))
        elif h is not None and h.endswith(".dir"):
            expand(out, ref, stage, top, rel, h, manifests, cache, fallback, (*trail, h))
        elif h is None:
            out.add((ref, stage, path, None, None, None, None, True))
        else:
            uri = f"s3://brick-cache/files/md5/{h[:2]}/{h[2:]}"
            out.add((ref, stage, path, h, uri, here, cache.get(uri, fallback), False))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_listing_matches_python(spark, data_root, which):
    odd_dir = os.path.join(data_root, which)
    if not os.path.isdir(odd_dir):
        pytest.skip(f"no {which} tables")
    cache = {r.object_uri: r.size for r in tables.store_objects(spark, odd_dir).where("store = 'brick-cache'").select("object_uri", "size").collect()}
    want = python_listing(tables.lock_files(spark, odd_dir).collect(), tables.dir_manifests(spark, odd_dir).collect(), cache)
    rows = catalog_jobs.list_revision_catalog(spark, odd_dir).collect()
    got = set()
    for r in rows:
        if r.error is not None:
            got.add((r.ref, r.stage, r.path, None, None, None, None, True))
        else:
            assert r.type == file_type(r.path)
            got.add((r.ref, r.stage, r.path, r.hash, r.uri, r.from_directory, r.size, False))
    assert got == want
