import random
import re

import numpy as np

from brickyard.llm import near_duplicates
from brickyard.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, width, percent):
    """doc_id, set size and smallest reachable doc_id, by comparing all pairs that share a shingle."""
    sets, owners = {}, {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        sets[i] = runs
        for run in runs:
            owners.setdefault(run, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in {(a, b) for ids in owners.values() for a in ids for b in ids if a < b}:
        if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            a, b = sorted((find(i), find(j)))
            root[b] = a
    return sorted((i, len(sets[i]), find(i), find(i) == i) for i in sets)


def groups(docs):
    return sorted(tuple(r)[:4] for r in near_duplicates.group_near_duplicates(docs, 3, 85).collect())


def test_groups_match_brute_force(spark, corpus_dirs):
    for folder in corpus_dirs:
        docs = spark.read.parquet(f"{folder}/documents.parquet").dropDuplicates(["doc_id"])
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        assert groups(docs) == brute_force(rows, 3, 85)


def test_chains_and_odd_texts(spark):
    # Made-up texts for the test: a chain in which only neighbours are alike, and a crowd around one text.
    pick = random.Random(5)
    words = [f"w{i}" for i in range(120)]
    texts = [None, "", " \n", "one", "ONE", "one two", "x " * 500]
    for i in range(20):
        texts.append(" ".join(words[2 * i:2 * i + 80]))
    for _ in range(40):
        crowd = [f"c{i}" for i in range(90)]
        for k in pick.sample(range(90), 2):
            crowd[k] = str(pick.random())
        texts.append(" ".join(crowd))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    assert groups(docs) == brute_force(rows, 3, 85)
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (1, "other text")], "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(odd).count() == 4
    assert near_duplicates.without_near_duplicates(odd).count() == 2


def test_signatures_estimate_the_similarity():
    pick = np.random.default_rng(3)
    errors = []
    for n in (5, 60, 400):
        for _ in range(30):
            both = pick.integers(0, 2**63, n, dtype=np.uint64)
            a, b = (np.concatenate([both, pick.integers(0, 2**63, n // 4, dtype=np.uint64)]) for _ in range(2))
            same = near_duplicates.super_minhash(a, 80) == near_duplicates.super_minhash(b, 80)
            errors.append(same.mean() - n / (n + 2 * (n // 4)))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_bitmaps_rule_out_only_pairs_below_the_threshold(spark):
    pick = np.random.default_rng(4)
    rows = []
    for n in (3, 40, 300, 5000):
        for only in (0, n // 40, n // 12, n // 11, n // 4, n):
            both = pick.integers(0, 2**63, n, dtype=np.uint64)
            a, b = (np.concatenate([both, pick.integers(0, 2**63, only, dtype=np.uint64)]) for _ in range(2))
            marks = [near_duplicates.parity_marks(x).tolist() for x in (a, b)]
            rows.append((n, only, n + only, *marks))
    pairs = spark.createDataFrame(rows, "n long, only long, size long, x array<long>, y array<long>")
    similar = near_duplicates.may_be_similar(pairs.size, pairs.size, pairs.x, pairs.y, 85)
    found = {(r.n, r.only): r.similar for r in pairs.select("n", "only", similar.alias("similar")).collect()}
    assert all(found[n, k] for n, k in found if 100 * n >= 85 * (n + 2 * k))
    assert not found[40, 40] and not found[300, 75]


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(1, i) for i in range(2, 60)] + [(7, 7), (500, 501), (501, 500)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 100 for i in range(100, 161)} | {i: 1 for i in range(1, 60)} | {500: 500, 501: 500}
