import hashlib
import random
from collections import Counter

from brickyard.llm import repeated_passages


def brute_force(rows, length=200):
    """Rows as the job returns them, by counting every window."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        covered, end = bytearray(len(t)), 0
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                covered[max(k, end):k + length] = b"\1" * (k + length - max(k, end))
                end = k + length
        kept = bytes(b for b, c in zip(t, covered) if not c)
        runs = sum(c and not (k and covered[k - 1]) for k, c in enumerate(covered))
        out.append((i, len(t), sum(covered), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(docs):
    return sorted(map(tuple, repeated_passages.repeated_passages(docs).collect()), key=str)


def test_odd_texts_match_brute_force(spark):
    # Made-up texts for the test.
    pick = random.Random(11)
    prose = lambda n: "".join(pick.choice("abcdefgh é\n") for _ in range(n))
    shared, exact, short = prose(500), prose(200), prose(199)
    texts = [None, "", "x" * 150, "x" * 199, "y" * 200, "z" * 201, "ab" * 2000, prose(3000)]
    texts += [prose(300) + shared + prose(100), shared + prose(50), prose(10) + shared[:320] + prose(20) + shared[150:]]
    texts += [exact + "1", "2" + exact, short + "3", "4" + short, "é" * 99 + "ab" + prose(9), "é" * 99 + "ab" + prose(9)]
    texts += [texts[7], texts[7], texts[7][:1000] + "!" + texts[7][1001:]]
    texts += [prose(40) + exact + exact + prose(3)]
    rows = list(enumerate(texts)) + [(3, "again"), (None, texts[7])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_bytes int")
    assert found(docs) == brute_force(rows)
    assert found(docs.limit(0)) == []
    kept = repeated_passages.without_repeated_passages(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows)


def test_corpus_texts_match_brute_force(spark, corpus_dirs):
    for folder in corpus_dirs:
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        assert found(docs) == brute_force([tuple(r) for r in docs.collect()])
