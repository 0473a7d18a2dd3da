"""Catalogue rules on small inline inputs: locks, manifests, paths, types, sizes, URLs.

All documents here are made up for the tests, including the deliberately broken YAML and JSON.
"""

from pyspark.sql import functions as F

from brickyard.functions import hashing, paths, text
from brickyard.operators import catalog as cat
from brickyard.sources.locks import read_locks, stage_entries
from brickyard.sources.manifests import directory_totals, manifest_status, parse_dir_manifests

LOCK_ONE = """schema: '2.0'
stages:
  prepare:
    cmd: python prepare.py
    deps:
    - path: data/input.csv
      md5: 0123
    outs:
    - path: data/prepared.csv
      md5: def456
      size: 2048
"""
LOCK_TWO = """schema: '2.0'
stages:
  download:
    cmd: curl
    outs:
    - path: data.zip
      md5: aaa111
  extract:
    deps:
    - path: data.zip
      md5: aaa111
    outs:
    - path: data_dir
      md5: abc123.dir
      nfiles: 100
      size: 1024000
    - path: other.txt
      hash: md5
      md5: 90be4417fa
    - path: only_checksum.txt
      checksum: etag-77
    - path: skip_empty.txt
      md5: ''
      etag: etag1
"""


def _locks(spark, rows):
    return spark.createDataFrame(rows, "ref string, lock_path string, content string")


def test_lock_parsing_and_errors(spark):
    df = _locks(
        spark,
        [("r1", "dvc.lock", LOCK_ONE), ("r2", "dvc.lock", LOCK_TWO), ("bad", "dvc.lock", "stages: [unclosed"),
         ("empty", "dvc.lock", ""), ("null", "dvc.lock", None), ("crlf", "dvc.lock", LOCK_ONE.replace("\n", "\r\n"))],
    )
    locks = {r.ref: r for r in read_locks(df).collect()}
    assert locks["r1"].schema == "2.0" and locks["r1"].n_stages == 1 and locks["r1"].error is None
    assert locks["r2"].n_stages == 2
    assert locks["crlf"].n_stages == 1 and locks["crlf"].error is None
    for ref in ("bad", "empty", "null"):
        assert locks[ref].error is not None and locks[ref].n_stages == 0


def test_hashes_stay_text_and_precedence(spark):
    entries = stage_entries(read_locks(_locks(spark, [("r1", "l", LOCK_ONE), ("r2", "l", LOCK_TWO)])))
    rows = {(r.ref, r.side, r.path): r for r in entries.collect()}
    assert rows[("r1", "dep", "data/input.csv")].effective_hash == "0123"
    assert rows[("r1", "out", "data/prepared.csv")].size == 2048
    assert rows[("r2", "out", "other.txt")].effective_hash == "90be4417fa"
    assert rows[("r2", "out", "only_checksum.txt")].effective_hash == "etag-77"
    assert rows[("r2", "out", "skip_empty.txt")].effective_hash == "etag1"
    d = rows[("r2", "out", "data_dir")]
    assert d.is_directory and d.nfiles == 100 and d.size == 1024000
    assert sum(1 for k in rows if k[1] == "out") == 6


def test_hash_md5_without_md5_is_null(spark):
    df = spark.createDataFrame([("md5", None, "c", None)], "hash string, md5 string, checksum string, etag string")
    row = df.select(hashing.effective_hash(F.col("hash"), F.col("md5"), F.col("checksum"), F.col("etag")).alias("h")).first()
    assert row.h is None


def _manifests(spark, rows):
    return spark.createDataFrame(rows, "dir_hash string, content string")


def test_manifest_shapes_and_totals(spark):
    m = _manifests(
        spark,
        [
            ("a.dir", '[{"relpath": "x.csv", "md5": "m1", "size": 100}, {"relpath": "y.csv", "md5": "m2", "size": 200}]'),
            ("b.dir", '{"files": [{"relpath": "z", "md5": "m3", "size": 500}]}'),
            ("c.dir", ""),
            ("d.dir", "invalid json"),
            ("e.dir", '{"not": "array"}'),
            ("f.dir", "[]"),
            ("g.dir", '[{"relpath": "s", "md5": "m4"}, {"relpath": "t", "md5": "m5", "size": null}]'),
            ("h.dir", '[{"relpath": "p", "md5": "m6", "size": 100}, "not a hash", {"relpath": "q", "md5": "m7", "size": 200}]'),
            ("i.dir", '[{"relpath": "trunc'),
        ],
    )
    totals = {r.dir_hash: (r.files, r.bytes) for r in directory_totals(m).collect()}
    assert totals == {"a.dir": (2, 300), "b.dir": (1, 500), "f.dir": (0, 0), "g.dir": (2, 0), "h.dir": (2, 300)}
    entries = {(r.dir_hash, r.pos): r.relpath for r in parse_dir_manifests(m).collect()}
    assert entries[("h.dir", 2)] == "q" and ("h.dir", 1) not in entries


def test_pattern_and_rdf_filters(spark):
    df = spark.createDataFrame([(p,) for p in ["data.csv", "script.py", "output.txt", "data.txt", "data.nt", "schema.ttl", "output.hdt", "x.nt.gz", "x.nq"]], "p string")
    txt = [r.p for r in df.where(F.col("p").rlike(r"\.txt$")).collect()]
    assert txt == ["output.txt", "data.txt"]
    rdf = [r.p for r in df.where(paths.is_rdf_by_directory_filter(F.col("p"))).collect()]
    assert rdf == ["data.nt", "schema.ttl", "output.hdt"]


def test_hash_locations(spark):
    df = spark.createDataFrame([("abcdef123456",), ("12",), ("0123456789abcdef",), (None,)], "h string")
    got = [r.u for r in df.select(hashing.hash_uri(F.col("h"), "s3://test-bucket").alias("u")).collect()]
    assert got == [
        "s3://test-bucket/files/md5/ab/cdef123456",
        "s3://test-bucket/files/md5/12/",
        "s3://test-bucket/files/md5/01/23456789abcdef",
        None,
    ]


def test_path_parts_and_types(spark):
    df = spark.createDataFrame([(p,) for p in ["test.csv", "data.tar.gz", "noextension", ".hidden", "data/subdir/test.csv", "a//b/c.NT.GZ", "x.sqlite3", "y.json"]], "p string")
    rows = df.select(
        "p", paths.extension_of(F.col("p")).alias("e"), paths.dirname_of(F.col("p")).alias("d"), paths.file_type(F.col("p")).alias("t"),
        paths.normalize_path(F.col("p")).alias("n"),
    ).collect()
    by = {r.p: r for r in rows}
    assert [by[p].e for p in ["test.csv", "data.tar.gz", "noextension", ".hidden"]] == ["csv", "gz", None, "hidden"]
    assert by["data/subdir/test.csv"].d == "data/subdir" and by["test.csv"].d == ""
    assert by["data.tar.gz"].t == "TAR.GZ" and by["a//b/c.NT.GZ"].t == "N-Triples" and by["x.sqlite3"].t == "SQLite"
    assert by["y.json"].t == "JSON" and by["noextension"].t == "Other"
    assert by["a//b/c.NT.GZ"].n == "a/b/c.NT.GZ"


def test_size_texts(spark):
    df = spark.createDataFrame([(1024,), (1536,), (0,), (None,), (1025,), (1280,), (1048576,), (100,)], "s long")
    got = [r.t for r in df.select(text.size_text(F.col("s")).alias("t")).collect()]
    # 1280 / 1024 = 1.25 exactly: C rounds the tie to even.
    assert got == ["1024.0 B", "1.5 KB", "0.0 B", "N/A", "1.0 KB", "1.2 KB", "1024.0 KB", "100.0 B"]
    short = [r.t for r in df.select(text.short_size(F.col("s")).alias("t")).collect()]
    assert short[0] == "1.0K" and short[6] == "1.0M" and short[7] == "100"


def test_text_line_cuts_long_paths(spark):
    long_path = "p" * 60
    df = spark.createDataFrame([("stage", long_path, "CSV", "h", None)], "st string, p string, t string, h string, s long")
    line = df.select(text.catalog_text_line(F.col("st"), F.col("p"), F.col("t"), F.col("h"), text.size_text(F.col("s"))).alias("l")).first().l
    assert line == f"{'stage':<20} {'p' * 47 + '...':<50} {'CSV':<12} {'h':<32} {'N/A':>10}"
    wide = df.select(text.catalog_text_line(F.lit("🙂é"), F.lit("x"), F.lit(None), F.col("h"), F.lit("1"))).first()[0]
    assert wide == f"{'🙂é':<20} {'x':<50} {'':<12} {'h':<32} {'1':>10}"


def test_load_formats(spark):
    names = ["a.nt", "a.ttl", "a.rdf", "a.nq", "a.hdt", "a.txt", "a.nt.gz", "a.ttl.bz2", "a.rdf.xz", "noext", "A.OWL.ZIP"]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = [r.f for r in df.select(paths.load_format(F.col("p")).alias("f")).collect()]
    assert got == ["ntriples", "turtle", "rdfxml", "nquads", "unsupported", "ntriples", "ntriples", "turtle", "rdfxml", "ntriples", "rdfxml"]


def test_catalog_expansion_and_sizes(spark):
    lock = """stages:
  build:
    outs:
    - path: top.csv
      md5: aa0001
      size: 7
    - path: dir
      md5: dd0001.dir
      nfiles: 1
      size: 50
    - path: big
      md5: dd0002.dir
      nfiles: 3
    - path: gone
      md5: dd0404.dir
    - path: nohash.txt
"""
    locks = _locks(spark, [("r", "dvc.lock", lock), ("r", "dvc.lock", lock)])
    manifests = _manifests(
        spark,
        [
            ("dd0001.dir", '[{"relpath": "only.nt", "md5": "bb0001", "size": 3}]'),
            ("dd0002.dir", '[{"relpath": "./a.txt", "md5": "cc0001"}, {"relpath": "sub", "md5": "dd0003.dir"}, {"relpath": "x"}]'),
            ("dd0003.dir", '[{"relpath": "deep.ttl", "md5": "ee0001", "size": 9}]'),
            ("dd0002.dir", '[{"relpath": "./a.txt", "md5": "cc0001"}, {"relpath": "sub", "md5": "dd0003.dir"}, {"relpath": "x"}]'),
        ],
    )
    store = spark.createDataFrame(
        [("s3://brick-cache/files/md5/cc/0001", "brick-cache", "files/md5/cc/0001", 11)],
        "object_uri string, store string, path string, size long",
    )
    rows = {r.path: r for r in cat.list_catalog(locks, manifests, store).collect()}
    assert rows["top.csv"].size == 7 and rows["top.csv"].from_directory is None and rows["top.csv"].type == "CSV"
    assert rows["dir/only.nt"].size == 50 and rows["dir/only.nt"].from_directory == "dir"
    assert rows["big/./a.txt"].size == 11
    assert rows["big/sub/deep.ttl"].size is None and rows["big/sub/deep.ttl"].from_directory == "big/sub"
    assert rows["big/x"].error is not None
    assert rows["gone"].error is not None
    assert rows["nohash.txt"].error is not None
    assert len(rows) == 7


def test_directories_nest_without_limit_and_may_contain_themselves(spark):
    lock = "stages:\n  build:\n    outs:\n    - path: deep\n      md5: d0.dir\n    - path: loop\n      md5: c0.dir\n"
    nested = [(f"d{i}.dir", f'[{{"relpath": "n", "md5": "d{i + 1}.dir"}}]') for i in range(40)]
    nested += [("d40.dir", '[{"relpath": "leaf.nt", "md5": "ff0001"}]'), ("c0.dir", '[{"relpath": "in", "md5": "c1.dir"}, {"relpath": "f", "md5": "aa02"}]')]
    nested += [("c1.dir", '[{"relpath": "back", "md5": "c0.dir"}]')]
    store = spark.createDataFrame([], "object_uri string, store string, path string, size long")
    rows = {r.path: r.error for r in cat.list_catalog(_locks(spark, [("r", "dvc.lock", lock)]), _manifests(spark, nested), store).collect()}
    assert rows == {"deep/" + "n/" * 40 + "leaf.nt": None, "loop/f": None, "loop/in/back": cat.CYCLE}


def test_manifests_read_strict_json(spark):
    # Deliberately broken documents, made up for the test.
    docs = ['[{"relpath": "a", "md5": "x1"}, 2, "{}", null]', '{"files": [{"relpath": "b"}]}', "[]", "[{'relpath': 'c'}]", '[{"size": NaN}]', '[{"relpath": "d"}', "7", None]
    rows = spark.createDataFrame([(f"{i}.dir", d) for i, d in enumerate(docs)], "dir_hash string, content string")
    assert {r.dir_hash for r in manifest_status(rows).where("readable").collect()} == {"0.dir", "1.dir", "2.dir"}
    assert sorted((r.dir_hash, r.pos, r.relpath) for r in parse_dir_manifests(rows).collect()) == [("0.dir", 0, "a"), ("1.dir", 0, "b")]
