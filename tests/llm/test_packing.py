import os
import zlib

import pytest
from tokenizers import Tokenizer

from brickyard.llm import packing

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
# Made-up texts for the test.
TEXTS = [
    None, "", " \t\n", "Two words.", "two WORDS.", "don't STOP, it's... (fine)?!", "Éé é x\x1cy\x85z　q", "a" * 3000,
    "long text, with Words. " * 4000, "İstanbul ΣΑΣ ς 12,345.67", "<|endoftext|>", "Two words.", "x,.y ,z ...",
]


def packed(spark, docs, capacity=packing.Capacity()):
    tokenizer = Tokenizer.from_file(MODEL)
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, MODEL, 1, capacity).collect()
    want = []
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        for k, at in enumerate(range(0, len(ids), capacity.tokens)):
            part = ids[at:at + capacity.tokens]
            want.append((r.doc_id, k, at, len(part), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))))
    assert sorted((r.doc_id or 0, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted((d or 0, *x) for d, *x in want)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        at = sequences.setdefault(r.sequence_id, [0, 0, 0])
        assert r.offset == at[0]
        at[0], at[1], at[2] = at[0] + r.length, at[1] + 1, at[2] + r.length**2
    for tokens, documents, attention in sequences.values():
        assert tokens <= capacity.tokens and documents <= capacity.documents and attention <= capacity.attention
    return sequences


def test_ids_and_places_of_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(TEXTS)] + [(3, "Two words.", 9), (None, "x", 9)], "doc_id long, text string, offset int")
    packed(spark, docs)
    assert packing.pack_documents(docs.limit(0), MODEL).count() == 0


def test_corpus_sequences_are_nearly_full(spark, corpus_dirs):
    for folder in corpus_dirs:
        sequences = packed(spark, spark.read.parquet(f"{folder}/documents.parquet"))
        assert len(sequences) <= -(-sum(s[0] for s in sequences.values()) // 4096) + 1


def test_every_capacity_holds(spark, corpus_dirs):
    docs = spark.read.parquet(f"{corpus_dirs[0]}/documents.parquet")
    packed(spark, docs, packing.Capacity(tokens=2048, documents=3, attention=2048 * 2048))


def test_repeated_rows_spread_over_all_groups(spark):
    rows = spark.range(4000).selectExpr("1L doc_id", "0 piece", "0L start", "100L length", "7L ids_crc32")
    found = packing.pack(packing.materialize(rows), group_pieces=500).collect()
    assert len(found) == 4000 and len({r.sequence_id >> 32 for r in found}) == 8
