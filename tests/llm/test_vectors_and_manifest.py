"""Approximate search, clustering and the manifest of documents against plain Python."""

import hashlib
import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from brickyard.llm import centroid_clusters, merkle_manifest, one_bit_search

SCHEMA = "vec_id long, embedding array<double>, block string"


def odd_vectors(width):
    # Made-up vectors for the test: ordinary ones, copies, and some that have to be left out.
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=width).tolist(), "x") for i in range(400)] + [(i, [0.5] * width, "x") for i in range(400, 480)]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [float("inf")] * width, [None] * width, [1.0, 2.0]]
    return rows + [(1000 + i, v, "x") for i, v in enumerate(odd)] + rows[:2]


def exact_neighbours(rows, k, every):
    usable = [(i, np.array(v, dtype=float)) for i, v, *_ in rows if v and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    dot = lambda a, b: float((a[:len(b)] * b[:len(a)]).sum())
    return {q: sorted((-dot(x, y), i) for i, y in usable if i != q)[:k] for q, x in usable if q % every == 0}


def test_search_finds_nearly_all_neighbours(spark, corpus_dirs):
    made_up = spark.createDataFrame(odd_vectors(24), SCHEMA)
    for vectors in [made_up, *(spark.read.parquet(f"{folder}/embeddings.parquet") for folder in corpus_dirs)]:
        want = exact_neighbours([tuple(r) for r in vectors.collect()], 20, 20)
        found = {}
        for r in one_bit_search.nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
            assert r.rank == len(found[r.query_id])
        assert found.keys() == want.keys() and all(len(found[q]) == len(want[q]) and found[q] == sorted(found[q]) for q in want)
        hits = sum(len({i for _, i in found[q]} & {i for _, i in want[q]}) for q in want)
        assert hits >= 0.97 * sum(map(len, want.values()))
        exact = {(q, i): s for q in want for s, i in want[q]}
        assert all(abs(exact.get((q, i), s) - s) < 1e-9 for q in found for s, i in found[q])


def test_a_small_or_empty_table_of_vectors(spark):
    few = spark.createDataFrame([(20, [1.0, 0.0], ""), (21, [1.0, 0.0], ""), (22, [0.0, -1.0], ""), (19, [1.0, 0.0], "")], SCHEMA)
    assert [tuple(r) for r in one_bit_search.nearest(few, F.col("vec_id") == 20).orderBy("rank").collect()] == [(20, 1, 19, 1.0), (20, 2, 21, 1.0), (20, 3, 22, 0.0)]
    assert one_bit_search.nearest(few.limit(0), F.lit(True)).count() == 0
    assert centroid_clusters.cluster_vectors(few.limit(0)).count() == 0


def clusters(rows, k, rounds, width):
    kept = [(i, [int(np.floor(np.float64(x) * 64)) for x in v]) for i, v, *_ in rows if v and len(v) == width and None not in v and np.isfinite(v).all()]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for step in range(rounds + 1):
        placed = [(i, v, *min((apart(v, c), j) for j, c in enumerate(centroids))) for i, v in kept]
        if step < rounds:
            for j in range(len(centroids)):
                own = [v for _, v, _, at in placed if at == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    inertia = {j: sum(d for _, _, d, at in placed if at == j) for j in range(k)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, _, d, j in placed)


def test_clusters_equal_those_of_plain_arithmetic(spark, corpus_dirs):
    made_up = spark.createDataFrame(odd_vectors(64), SCHEMA)
    for vectors in [made_up, made_up.limit(5), *(spark.read.parquet(f"{folder}/embeddings.parquet") for folder in corpus_dirs)]:
        vectors = vectors.persist()
        found = centroid_clusters.cluster_vectors(vectors).collect()
        assert sorted(map(tuple, found)) == clusters([tuple(r) for r in vectors.collect()], 16, 3, 64)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_manifest(docs):
    """Every document's row, by rebuilding the tree and walking its levels."""
    def leaf(r, text):
        values = [r.doc_id, r.source, r.lang, r.n_chars, text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def build(hashes):
        levels = [hashes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
        return levels

    def climb(levels, pos, value):
        proof = ""
        for level in levels[:-1]:
            start = pos - pos % 8
            before, after = "".join(level[start:pos]), "".join(level[pos + 1:start + 8])
            proof, value, pos = proof + before + after, sha(before + value + after), pos // 8
        return proof, value

    def present(r):
        changed = r.doc_id is not None and r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        return leaf(r, "".join(c.lower() if "A" <= c <= "Z" else c for c in r.text) if changed else r.text)

    key = lambda r: b"" if r.lang is None else b"=" + r.lang.encode()
    rows = sorted(docs, key=lambda r: (key(r), r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
    trees = [(list(part), ) for _, part in groupby(rows, key)]
    trees = [(part, build([leaf(r, r.text) for r in part])) for (part,) in trees]
    top = build([levels[-1][0] for _, levels in trees])
    out = []
    for rank, (part, levels) in enumerate(trees):
        for pos, r in enumerate(part):
            below, value = climb(levels, pos, present(r))
            above, value = climb(top, rank, value)
            out.append((r.doc_id, leaf(r, r.text), levels[-1][0], top[-1][0], sha(below + above), value, value == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("n,langs", [(1, ["en"]), (9, ["en"]), (70, ["en", None]), (700, [None, "", "de", "é", "DE", "a", "b", "c", "d", "=x"])])
def test_manifest_equals_a_tree_built_in_python(spark, n, langs):
    # Made-up documents; the first one has a language of its own and is given twice.
    rows = [(i if i % 50 else None, f"Text {i} É" if i % 7 else None, langs[i * i % len(langs)], "s", i, "x") for i in range(n)]
    docs = spark.createDataFrame(rows + rows[:1] * (n > 9), "doc_id long, text string, lang string, source string, n_chars long, tree string")
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    assert sorted(map(tuple, merkle_manifest.manifest(docs, third).collect()), key=str) == plain_manifest(docs.collect())


def test_manifest_of_the_corpus_and_of_an_empty_table(spark, corpus_dirs):
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    for folder in corpus_dirs:
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        assert sorted(map(tuple, merkle_manifest.manifest(docs, third).collect()), key=str) == plain_manifest(docs.collect())
    assert merkle_manifest.manifest(docs.limit(0), third).count() == 0
