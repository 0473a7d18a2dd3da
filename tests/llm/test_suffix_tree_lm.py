import math
import re
import zlib
from collections import Counter

import numpy as np

from brickyard.llm import suffix_tree_lm as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_scores(rows):
    """Token counts and word-model scores in plain Python."""
    split = lambda t: [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    seen = Counter(w for i, t in rows if not held(i) for w in split(t))
    total = sum(seen.values())
    out = []
    for i, t in rows:
        found = split(t)
        score = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in found)
        out.append((str(i), held(i), len(found), sum(w in seen for w in found), total, round(score, 4)))
    return sorted(out)


def check(docs):
    found = lm.score_texts(docs).collect()
    rows = [(str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found]
    for got, want in zip(sorted(rows), base_scores([(r.doc_id, r.text) for r in docs.collect()]), strict=True):
        assert got[:5] == want[:5] and abs(got[5] - want[5]) < 1e-3
    return found


def test_base_scores_match_and_held_out_texts_are_predicted_better(spark, corpus_dirs, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 50)
    monkeypatch.setattr(lm, "FREQUENT_RUNS", 5000)
    for folder in corpus_dirs:
        found = check(spark.read.parquet(f"{folder}/documents.parquet"))
        held = [r for r in found if r.held_out]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)
        assert all(r.score < 0 for r in found)


def test_odd_texts(spark):
    # Made-up texts for the test.
    texts = [None, "", " ", "A a", "é\x1cb", "word " * 3000, "A a", "x" * 2000]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)] + [(None, "a", 1.0), (3, "A a", 1.0)], "doc_id long, text string, score double")
    found = check(docs)
    assert len({round(r.score, 6) for r in found if r.n_tokens == 1}) == 1
    assert lm.score_texts(docs.limit(0)).count() == 0


def test_probabilities_add_up_to_one():
    found, _, _ = lm.byte_runs([lm.tokens(b"abra cadabra " * 50)])
    seen, n = np.unique(found, return_counts=True)
    learnt = dict(zip(seen.tolist(), n.tolist()))
    contexts = np.unique(np.append(seen >> 8, int.from_bytes(b"zabra", "big")))
    runs = (contexts[:, None] << 8 | np.arange(256)).ravel()
    last, at = np.unique(seen & 0xFFFFFF, return_inverse=True)
    short = lm.ShortContexts(last, np.bincount(at, n))
    log_p = lm.grown(runs, np.array([learnt.get(r, 0) for r in runs.tolist()]), short)
    assert len(contexts) > 5 and np.allclose((10.0 ** log_p).reshape(-1, 256).sum(axis=1), 1, atol=1e-4)


def test_contexts_count_however_rare_they_are_in_the_corpus(spark):
    # Made-up texts for the test: 60 short ones among 3 MB of others.
    rows = [(i, "kv kw " * 5000) for i in range(100)] + [(1000 + i, "qzjkvx") for i in range(60)]
    found = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()
    assert len(found) == 60 and all(r.score > r.base_score + 2 for r in found)


def test_scores_do_not_depend_on_what_tasks_hold(spark, corpus_dirs, monkeypatch):
    docs = spark.read.parquet(f"{corpus_dirs[0]}/documents.parquet")
    scores = lambda: np.array([r.score for r in lm.score_texts(docs).orderBy("doc_id", "n_tokens", "score").collect()])
    whole = scores()
    monkeypatch.setattr(lm, "FREQUENT_RUNS", 300)
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 20)
    assert np.allclose(scores(), whole, rtol=1e-5)
