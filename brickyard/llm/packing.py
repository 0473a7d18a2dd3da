"""Pack documents into training sequences: vector best fit over tokens, documents and attention cost."""

from __future__ import annotations

import math
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brickyard.llm.word_ids import WordIds, gather, per_text, slices
from brickyard.session import materialize

SLICE_BYTES = 8 << 20  # text that is tokenized at once
# A word with symbols at its end; after a letter or digit the tokenizer takes them by themselves.
CLOSED_WORD = r"(?s)^(?P<core>.*[\p{L}\p{N}])(?P<closing>[,.;:!?*#$%&|<>]+)$"
GROUP_PIECES = 16_384  # pieces that one task packs; groups are hashed, so their sizes hardly differ


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold. Attention cost is the sum of squared piece lengths."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096


class WordTokenizer:
    """Ids of texts by a tokenizer that drops white space, so that a word's ids do not depend on its neighbours.

    Arrow splits and numbers the words of many texts at once, and the tokenizer reads each distinct word once. It
    ignores case and takes closing symbols by themselves, so words are told apart by what is left without them.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.known = WordIds(self.tokenize)

    def tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, dtype=np.uint32), np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has."""
        self.known.trim()
        split = pc.split_pattern(pc.replace_substring(pc.ascii_lower(texts), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = pc.extract_regex(words.dictionary, CLOSED_WORD)
        core = self.known.places(pc.coalesce(pc.struct_field(parts, "core"), words.dictionary))
        closing = self.known.places(pc.fill_null(pc.struct_field(parts, "closing"), ""))
        starts, lengths = self.known.runs(np.stack([core, closing], axis=1).ravel())
        ids, sizes = gather(self.known.ids, starts, lengths), lengths.reshape(-1, 2).sum(axis=1)
        word = words.indices.to_numpy()
        return gather(ids, (np.cumsum(sizes) - sizes)[word], sizes[word]), per_text(split, sizes[word])


_tokenizers: dict[int, WordTokenizer] = {}


def shared_tokenizer(model: str) -> WordTokenizer:
    """One tokenizer per model and worker process, so that later tasks find its words in memory."""
    key = zlib.crc32(model.encode())
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(model)
    return _tokenizers[key]


def cut_pieces(docs: DataFrame, model_path: str, end_id: int, capacity: Capacity, keep_ids: bool = False) -> DataFrame:
    """One row per piece: every document's ids and `end_id`, cut only where they exceed a sequence.

    NULL and empty texts give the end id alone. The ids themselves are kept, packed as little-endian 32-bit
    integers, when `keep_ids` is set; otherwise only their CRC-32.
    """
    with open(model_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end, width = array("I", [end_id]).tobytes(), 4 * capacity.tokens
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = ["piece int", "start bigint", "length bigint", "ids_crc32 bigint", *(["ids binary"] if keep_ids else [])]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(columns)}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(model.value)
        for batch in batches:
            for rows in slices(batch, 1, SLICE_BYTES):
                ids, counts = tokenizer.encode(rows[1])
                packed, to, found = ids.tobytes(), np.cumsum(4 * counts).tolist(), []
                for i, (a, b) in enumerate(zip([0, *to], to)):
                    whole = packed[a:b] + end
                    for k, at in enumerate(range(0, len(whole), width)):
                        part = whole[at:at + width]
                        found.append((i, k, at // 4, len(part) // 4, zlib.crc32(part), *([part] if keep_ids else [])))
                row, *values = zip(*found)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [rows[0].take(pa.array(row)), *(pa.array(v, t) for v, t in zip(values, types))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", *(c.split()[0] for c in columns)])

    return texts.mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the open bin that it fits best.

    A bin's residual capacities are a vector of tokens, documents and attention cost, as shares of the whole.
    Among the bins with room in every dimension, a piece takes the one with the smallest norm of what would be
    left, weighted by how much of each capacity the pieces need in total; ties go to the oldest bin.
    """
    limit = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    sizes = lengths.astype(np.float64)
    need = np.stack([sizes, np.ones_like(sizes), sizes * sizes], axis=1)
    weight = need.sum(axis=0) / limit
    weight /= max(weight.max(), 1e-12)
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    least = need.min(axis=0) if len(need) else limit
    residual, names, n_open, n_bins = np.empty((64, 3)), np.empty(64, dtype=np.int64), 0, 0
    for i in np.lexsort((np.arange(len(lengths)), -lengths)):
        left = residual[:n_open] - need[i]
        fits = (left >= 0).all(axis=1)
        if fits.any():
            norm = ((left / limit) ** 2 * weight).sum(axis=1)
            at = int(np.where(fits, norm, np.inf).argmin())
        else:
            if n_open == len(residual):
                residual, names = np.concatenate([residual, np.empty_like(residual)]), np.concatenate([names, np.empty_like(names)])
            at, n_open = n_open, n_open + 1
            residual[at], names[at] = limit, n_bins
            n_bins += 1
        bins[i], offsets[i] = names[at], capacity.tokens - residual[at, 0]
        residual[at] -= need[i]
        if (residual[at] < least).any():  # not even the smallest piece would fit
            n_open -= 1
            residual[at:n_open], names[at:n_open] = residual[at + 1:n_open + 1].copy(), names[at + 1:n_open + 1].copy()
    return bins, offsets


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` of at most a sequence.

    Pieces are dealt by hash into groups of about `group_pieces`, each packed by one task. A group leaves at
    most a few sequences less than full, so the share of unused room falls with the group size. Full-length
    pieces are sequences of their own. Repeated rows are packed as often as they occur; their row numbers spread
    them over the groups, so `pieces` has to be a stored table, whose rows keep their places.
    """
    n_groups = max(1, math.ceil(pieces.count() / group_pieces))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = pieces.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        return rows[columns].assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(n_groups))
    return pieces.select(*columns, group.alias("_group")).groupBy("_group").applyInPandas(pack_group, schema)


def pack_documents(docs: DataFrame, model_path: str, end_id: int = 1, capacity: Capacity = Capacity()) -> DataFrame:
    """Place of every document's tokens in sequences of at most `capacity.tokens`."""
    pieces = cut_pieces(docs, model_path, end_id, capacity)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack(materialize(pieces), capacity).select(*columns)
