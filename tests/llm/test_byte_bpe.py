import base64
import hashlib
import os

import pytest
import tiktoken

from brickyard.llm import byte_bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="no tokenizer files")


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


# Made-up texts for the test.
TEXTS = [
    None, "", " ", "\n", "  two  gaps\n\n here ", "plain words here", "it's we'll THEY'RE 12 345", "naïve café ñandú 東京 🙂🙂",
    "tab\there\r\n x", "a" * 5000, "ab" * 3000 + " " + "\t " * 50, "<|endoftext|> is text", "x  y z 　",
    "\x1c a \x85b", "one,two;three...four!?", "plain words here", "été́ é", "\u0000 zero",
]


def test_ids_match_the_tokenizer_library_and_decode_to_the_text(spark, reference):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = {r.doc_id: r for r in byte_bpe.byte_bpe_round_trip(docs, RANKS).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = reference.encode_ordinary(text or "")
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert rows[i].n_tokens == len(ids), repr(text)[:50]
        assert rows[i].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_corpus_texts_match_the_tokenizer_library(spark, reference, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    codec = byte_bpe.load_codec(spark, RANKS)
    for row in byte_bpe.encode(docs, codec).toLocalIterator():
        assert memoryview(row.token_ids).cast("I").tolist() == reference.encode_ordinary(row.text)


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.byte_bpe_round_trip(docs, RANKS).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(3000))
