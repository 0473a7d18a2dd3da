import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from brickyard.llm import chat_format, top_k_search


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns for the test.
    log = {
        1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", "bye"], 4: ["hi", "hello", "bye"], 5: ["hi", "no"], 6: ["other"], 7: [None], 8: ["a<|im_end|>"],
    }
    rows = [(c, i, "user" if i % 2 == 0 else None, t, 0) for c, texts in log.items() for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows + rows[:3], "conv_id long, turn long, role string, text string, n_turns int")
    out = {r.conv_id: r for r in chat_format.format_chats(turns).collect()}
    assert sorted(out) == [3, 5, 6, 7, 8]
    assert out[3].n_copies == 2 and out[3].n_turns == 3
    assert out[5].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>unknown\nno<|im_end|>\n"
    assert out[8].text.count("<|im_end|>") == 1
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def test_turns_without_a_conversation_stay_apart(spark):
    # Made-up chat turns for the test.
    rows = [(None, 0, "user", "a"), (None, 1, "user", "b"), (None, 2, "user", "b"), (None, 0, "user", "c"), (5, 0, "user", "c"), (6, 0, "user", "d"), (6, 1, "user", "e"), (None, 0, "user", "d")]
    out = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id or 0, r.n_turns, r.n_copies, r.text[17:18]) for r in out) == [(0, 1, 1, "a"), (0, 1, 2, "b"), (5, 1, 2, "c"), (6, 2, 1, "d")]


def test_corpus_conversations_match_plain_python(spark, corpus_dirs):
    for folder in corpus_dirs:
        turns = spark.read.parquet(f"{folder}/conversations.parquet")
        logs = defaultdict(set)
        for r in turns.collect():
            logs[r.conv_id].add((-1 if r.turn is None else r.turn, r.role or "unknown", r.text or ""))
        whole = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in logs.items()}
        inner = {w[:k] for w in whole.values() for k in range(1, len(w))}
        first = {}
        for c in sorted(whole):
            first.setdefault(whole[c], c)
        want = {c for w, c in first.items() if w not in inner}
        assert {r.conv_id for r in chat_format.format_chats(turns).collect()} == want


def brute_force(rows, k):
    usable = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids], dtype=np.int64)
    for q in ids[ids % 100 == 0]:
        scores = matrix @ np.array(usable[q], dtype=np.int64)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        yield from ((int(q), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1))


def test_search_matches_brute_force(spark, corpus_dirs):
    for folder in corpus_dirs:
        vectors = spark.read.parquet(f"{folder}/embeddings.parquet").dropDuplicates(["vec_id"])
        found = top_k_search.top_k(vectors, F.col("vec_id") % 100 == 0, 10, n_pivots=7, block_rows=50)
        assert sorted(map(tuple, found.collect())) == sorted(brute_force(vectors.collect(), 10))


def test_search_over_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    # Two clusters far apart, ties, and vectors that take no part.
    rows = [(i, [1.0 + i % 3, 0.0]) for i in range(40)] + [(100 + i, [-50.0, i % 2 * 1.0]) for i in range(40)]
    rows += [(200, None), (300, []), (400, [nan, 1.0]), (500, [inf, 0.0]), (600, [None, 1.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, cell int")
    found = top_k_search.top_k(vectors, F.col("vec_id") % 100 == 0, 10, n_pivots=4, block_rows=8)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(vectors.collect(), 10))
    assert top_k_search.top_k(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0
    few = vectors.where("vec_id in (0, 1, 2)")
    assert top_k_search.top_k(few, F.col("vec_id") % 100 == 0).count() == 2
