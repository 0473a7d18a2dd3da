"""Byte-level BPE encoding and decoding of whole texts.

A pre-token is looked up in two tiers. A minimal perfect hash over the vocabulary resolves pre-tokens that are
tokens themselves; every other pre-token is merged byte by byte, with a heap of candidate merges over a linked
list. Every distinct word of many texts is looked up once, and known words stay in arrays of bounded size.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import itertools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.word_ids import WordIds, gather, per_text, slices

# How texts are cut into pre-tokens before any merge; the published pattern of the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MEMO_PIECES = 100_000
MEMO_PIECE_CHARS = 32
SLICE_BYTES = 8 << 20  # text that is encoded at once
ID_BITS = 32
LOW_BITS = (1 << ID_BITS) - 1


class PerfectHash:
    """Minimal perfect hash: n keys to slots 0..n-1, through one displacement per bucket of keys."""

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.n_buckets = max(1, self.size // 2)
        buckets: list[list[bytes]] = [[] for _ in range(self.n_buckets)]
        for key in keys:
            buckets[xxhash.xxh3_64_intdigest(key) % self.n_buckets].append(key)
        self.displacement = array("q", [0]) * self.n_buckets
        taken = bytearray(self.size)
        order = sorted(range(self.n_buckets), key=lambda b: -len(buckets[b]))
        for b in order:
            if len(buckets[b]) < 2:
                break
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(k, seed) % self.size for k in buckets[b]}
                if len(slots) == len(buckets[b]) and not any(taken[s] for s in slots):
                    break
                seed += 1
            self.displacement[b] = seed
            for s in slots:
                taken[s] = 1
        free = (s for s in range(self.size) if not taken[s])
        for b in order:
            if len(buckets[b]) == 1:
                self.displacement[b] = -next(free) - 1  # a bucket of one key names its slot directly

    def slot(self, key: bytes) -> int:
        """The key's slot; a key outside the set gets some slot too, so compare what is stored there."""
        if not self.size:
            return -1
        d = self.displacement[xxhash.xxh3_64_intdigest(key) % self.n_buckets]
        return -d - 1 if d < 0 else xxhash.xxh3_64_intdigest(key, d) % self.size


class ByteBpe:
    """Encoder and decoder for one vocabulary of byte strings by rank; a token's id is its rank."""

    def __init__(self, tokens: dict[bytes, int]):
        self.name = xxhash.xxh3_128_hexdigest(b"".join(b"%d:%d:%b" % (i, len(t), t) for t, i in tokens.items()))
        self.by_id = {i: t for t, i in tokens.items()}
        self.hash = PerfectHash(list(tokens))
        self.slots: list[tuple[bytes, int]] = [(b"", -1)] * len(tokens)
        for token, i in tokens.items():
            self.slots[self.hash.slot(token)] = (token, i)
        self.byte_ids = [tokens[bytes([b])] for b in range(256)]
        self.merges = {
            tokens[t[:k]] << ID_BITS | tokens[t[k:]]: i
            for t, i in tokens.items()
            for k in range(1, len(t))
            if t[:k] in tokens and t[k:] in tokens
        }

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        token, i = self.slots[self.hash.slot(piece)]
        return [i] if token == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until none is left.

        `pair[i]` is what the part at i and the one after it merge into; a heap entry that differs from it is out of date.
        """
        rank, ids = self.merges.get, [self.byte_ids[b] for b in piece]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = [rank(a << ID_BITS | b) for a, b in zip(ids, ids[1:])]
        pair.append(None)
        heap = [m << ID_BITS | i for i, m in enumerate(pair) if m is not None]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            i, merged = entry & LOW_BITS, entry >> ID_BITS
            if pair[i] != merged:
                continue
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j], pair[j], pair[i] = merged, -1, None, None
            if k < n:
                before[k] = i
                pair[i] = m = rank(merged << ID_BITS | ids[k])
                if m is not None:
                    heapq.heappush(heap, m << ID_BITS | i)
            h = before[i]
            if h >= 0:
                pair[h] = m = rank(ids[h] << ID_BITS | merged)
                if m is not None:
                    heapq.heappush(heap, m << ID_BITS | h)
        return [i for i in ids if i >= 0]

    def decode(self, ids: bytes) -> bytes:
        """Text bytes of packed little-endian 32-bit ids."""
        return b"".join(map(self.by_id.__getitem__, memoryview(ids).cast("I")))


# A space beside other white space: only there does a pre-token depend on more than one space-separated chunk.
WIDE_GAP = r" \s|\s "
# Latin letters with symbols after them, which are a pre-token of their own.
CLOSED_WORD = "^(?P<core>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<closing>[,.;:!?*#$%&|<>]+)$"


class TextEncoder:
    """Encodes texts by the chunks between single spaces, each distinct word once; others by their pre-tokens.

    Arrow splits and numbers the chunks of many texts at once. Every chunk but a text's first begins with its space, and
    symbols that close a word are looked up by themselves.
    """

    def __init__(self, codec: ByteBpe):
        self.codec = codec
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.wide_gap = re.compile(WIDE_GAP).search
        self.pieces: dict[str, list[int]] = {}
        self.known = WordIds(self.tokenize)

    def ids(self, text: str) -> list[int]:
        """Ids of a whole text or chunk, by its pre-tokens; short ones are kept in a table of bounded size."""
        out: list[int] = []
        for piece in self.split(text):
            found = self.pieces.get(piece)
            if found is None:
                found = self.codec.encode_piece(piece.encode())
                if len(piece) <= MEMO_PIECE_CHARS:
                    if len(self.pieces) >= MEMO_PIECES:
                        self.pieces.clear()
                    self.pieces[piece] = found
            out += found
        return out

    def tokenize(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self.ids(chunk) for chunk in chunks]
        return np.fromiter(itertools.chain.from_iterable(found), dtype=np.uint32), np.fromiter(map(len, found), dtype=np.int64)

    def encode_all(self, texts: pd.Series) -> Iterator[bytes]:
        """Packed ids of each text, worked out for some megabytes of text at a time."""
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
        for part in slices(batch, 0, SLICE_BYTES):
            yield from self.encode(part[0])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Packed ids of each text."""
        self.known.trim()
        rows = texts.to_pylist()
        wide = [self.wide_gap(text) is not None for text in rows]
        plain = pc.if_else(pa.array(wide, pa.bool_()), "", texts)
        split = pc.split_pattern(plain, " ")
        n_chunks = pc.list_value_length(split).to_numpy()
        first = np.cumsum(n_chunks) - n_chunks
        words = split.flatten().dictionary_encode()
        chunk = words.indices.to_numpy()
        later = np.ones(len(chunk), dtype=bool)
        later[first] = False
        used = np.unique(chunk[later])  # chunks that only begin texts are not needed with a space
        texts_used = words.dictionary.take(pa.array(used, pa.int64()))
        parts = pc.extract_regex(texts_used, CLOSED_WORD)
        core = self.known.places(pc.binary_join_element_wise(" ", pc.coalesce(pc.struct_field(parts, "core"), texts_used), ""))
        closing = self.known.places(pc.fill_null(pc.struct_field(parts, "closing"), ""))
        starts, lengths = self.known.runs(np.stack([core, closing], axis=1).ravel())
        ids, sizes = gather(self.known.ids, starts, lengths), np.zeros(len(words.dictionary), dtype=np.int64)
        sizes[used] = lengths.reshape(-1, 2).sum(axis=1)
        counts = np.where(later, sizes[chunk], 0)
        packed, ends = gather(ids, (np.cumsum(sizes) - sizes)[chunk], counts).tobytes(), np.cumsum(4 * per_text(split, counts)).tolist()
        out = []
        for text, is_wide, a, b in zip(rows, wide, [0, *ends], ends):
            head = self.ids(text if is_wide else text.partition(" ")[0])
            out.append(array("I", head).tobytes() + packed[a:b])
        return out


_encoders: dict[str, TextEncoder] = {}


def shared_encoder(broadcast, name: str) -> TextEncoder:
    """One encoder per vocabulary and worker process, so that later tasks find its words in memory."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = TextEncoder(broadcast.value)
    return _encoders[name]


def load_codec(spark: SparkSession, ranks_path: str):
    """Read a rank file (base64 token, space, rank; a line each) into a broadcast codec.

    The broadcast is as large as the vocabulary, which the file fixes.
    """
    with open(ranks_path, "rb") as lines:
        tokens = {base64.b64decode(t): int(i) for t, i in (line.split() for line in lines if line.strip())}
    return spark.sparkContext.broadcast(ByteBpe(tokens))


def encode(df: DataFrame, codec, text: str | Column = "text", into: str = "token_ids") -> DataFrame:
    """Add the ids of every whole text as packed little-endian unsigned 32-bit integers.

    NULL counts as empty text and gives no ids. A column already named `into` is replaced. Special-token
    strings in a text are ordinary text. Rows are independent, so repeated rows give repeated results.
    """
    name = codec.value.name

    @F.pandas_udf("binary")
    def encode_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shared_encoder(codec, name)
        for texts in batches:
            yield pd.Series(list(encoder.encode_all(texts)), dtype=object)

    column = F.col(text) if isinstance(text, str) else text
    return df.withColumn(into, encode_texts(F.coalesce(column, F.lit(""))))


def decode(df: DataFrame, codec, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that packed ids stand for; NULL ids give empty bytes. `into` is replaced if it exists."""

    @F.pandas_udf("binary")
    def decode_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for packed in batches:
            yield pd.Series([codec.value.decode(x) for x in packed], dtype=object)

    return df.withColumn(into, decode_ids(F.coalesce(F.col(ids), F.lit(b""))))


def byte_bpe_round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text and decode it again: token counts with digests of the ids and of the decoded bytes.

    Both happen in one pass, so that ids and decoded texts, which are larger than the texts, never leave the task.
    """
    codec = load_codec(docs.sparkSession, ranks_path)
    name = codec.value.name

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, sha256 = shared_encoder(codec, name), hashlib.sha256
        for texts in batches:
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(encoder.codec.decode(ids)).hexdigest()) for ids in encoder.encode_all(texts)]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
