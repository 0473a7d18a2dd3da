"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, and grouping.

Texts with the same set of shingles form a class, so copies cost one comparison at most. Classes that share a
band of their signatures are candidates. Within a band's bucket, a few pivots at a time are compared with the
members that they are not yet grouped with. A pivot then leaves the bucket: all its links there are known. No
round builds all pairs, and none stops before every bucket is down to one group.

Each set also leaves a parity bitmap: bit i tells whether an odd number of its shingles fall on i. Two bitmaps
differ in at most as many bits as the sets differ in shingles, so a pair whose bitmaps differ too much cannot be
linked, and its texts are never fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.components import components
from brickyard.session import checkpoint_counted, materialize

BANDS, ROWS = 20, 4  # a pair at similarity 0.8 shares no band with probability 3e-5, at 0.85 with 2e-6
MARK_WORDS = 16  # 64-bit words of a parity bitmap
PIVOT_GROWTH = 16  # each round compares this many times more pivots per bucket than the one before
MEMO_ENTRIES = 400_000
MEMO_BYTES = 16 << 20
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, kept in memory up to a limit."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[word] = value
        return value


WORD_HASHES = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words, A-Z lower-cased; of the whole text if it has fewer."""
    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        runs = mix(runs + hashes[k:len(hashes) - width + 1 + k])
    return np.unique(runs)


def super_minhash(elements: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signature: each element visits the positions in its own random order, one per step.

    The value it leaves is the step number plus a random fraction, so once every position holds a value below
    the step number, no later step can change the signature and it stops.
    """
    signature = np.full(size, np.inf)
    order, rows, state = None, None, elements
    for step in range(size):
        if signature.max() < step:
            break
        state = mix(state + GOLDEN)
        value = (state >> np.uint64(11)) * 2.0**-53 + step
        pick = step + (mix(state) % np.uint64(size - step)).astype(np.int64)
        if step == 0:
            position = first = pick
        else:
            if order is None:
                rows = np.arange(len(elements))
                order = np.tile(np.arange(size, dtype=np.int32), (len(elements), 1))
                order[rows, first] = 0
            position = order[rows, pick]
            order[rows, pick] = order[:, step]
        np.minimum.at(signature, position, value)
    return signature


def parity_marks(elements: np.ndarray) -> np.ndarray:
    """Bitmap of the positions on which an odd number of elements fall, as 64-bit integers."""
    bits = MARK_WORDS * 64
    counts = np.bincount((elements % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(n_a: Column, n_b: Column, marks_a: Column, marks_b: Column, percent: int) -> Column:
    """False only for sets that cannot reach the similarity, judged by their sizes and parity bitmaps.

    With s = n_a + n_b and d shingles in one set only, 100 * |both| >= percent * |either| means
    (100 + percent) * d <= (100 - percent) * s, and d is at least the number of differing bits.
    """
    differing = sum((F.bit_count(marks_a[i].bitwiseXOR(marks_b[i])) for i in range(MARK_WORDS)), F.lit(0))
    sizes = 100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)
    return sizes & ((100 + percent) * differing <= (100 - percent) * (n_a + n_b))


def sketch(docs: DataFrame, width: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, text_key, n_shingles, shingle_set (digest of the whole set), bands and marks of every row."""

    @F.pandas_udf("n_shingles bigint, shingle_set binary, bands array<bigint>, marks array<bigint>")
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = []
            for text in texts:
                elements = shingles(text, width)
                if not len(elements):
                    out.append((0, None, None, None))
                    continue
                values = super_minhash(elements, bands * rows).reshape(bands, rows)
                hashes = [xxhash.xxh3_64_intdigest(v.tobytes(), k) - (1 << 63) for k, v in enumerate(values)]
                out.append((len(elements), xxhash.xxh3_128_digest(elements.tobytes()), hashes, parity_marks(elements)))
            yield pd.DataFrame(out, columns=["n_shingles", "shingle_set", "bands", "marks"])
        WORD_HASHES.clear()  # the process may serve other jobs next

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketches(text).alias("s")).select("doc_id", "text_key", "s.*")


class ShingleSets(dict):
    """Shingle sets of texts, kept in memory up to a limit in bytes."""

    def __init__(self, width: int):
        self.width, self.size = width, 0

    def __missing__(self, text: bytes) -> np.ndarray:
        found = shingles(text, self.width)
        if self.size + len(text) + found.nbytes > MEMO_BYTES:
            self.clear()
            self.size = 0
        self.size += len(text) + found.nbytes
        self[text] = found
        return found


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose full sets reach the similarity: 100 * |both| >= percent * |either|."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        elements = ShingleSets(width)
        for left, right in batches:
            out = []
            for a, b in zip(left, right):
                x, y = elements[a], elements[b]
                both = len(np.intersect1d(x, y, assume_unique=True))
                out.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pd.Series(out, dtype=bool)

    side = lambda c: texts.select(F.col("shingle_set").alias(c), F.col("text").alias(f"text_{c}"))
    whole = pairs.join(side("b"), "b").join(side("a"), "a")
    return whole.where(similar("text_a", "text_b")).select("a", "b")


def similar_classes(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """node, component: the classes that are linked to another one, and the group they belong to."""
    classes = sketches.where("n_shingles > 0").groupBy("shingle_set").agg(F.min(F.struct("doc_id", "text_key", "n_shingles", "bands", "marks")).alias("one"))
    members = classes.select(F.explode("one.bands").alias("band"), "shingle_set", F.col("one.n_shingles").alias("n"))
    shared = members.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    # A member's place is uniform over its bucket's size, so about k members have places below k.
    place = F.pmod(F.xxhash64("shingle_set"), F.lit(1 << 40)) / F.lit(1 << 40) * F.col("size")
    buckets = materialize(members.join(shared, "band").select("band", "shingle_set", "n", place.alias("place")))

    # One bitmap and one text for each candidate class.
    candidates = materialize(buckets.select("shingle_set").distinct().join(classes, "shingle_set").select("shingle_set", "one.doc_id", "one.text_key", "one.marks"))
    marks = candidates.select("shingle_set", "marks")
    keyed = docs.select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), F.col("text").cast("binary").alias("text"))
    same = keyed["_id"].eqNullSafe(candidates["doc_id"]) & (keyed["_key"] == candidates["text_key"])
    texts = materialize(keyed.join(candidates.drop("marks"), same).select("shingle_set", "text").dropDuplicates(["shingle_set"]))

    groups = docs.sparkSession.createDataFrame([], "node binary, component binary")
    done, n_pivots = 0, 1
    while True:
        known = groups.withColumnRenamed("node", "shingle_set")
        named = buckets.where(F.col("place") >= done).join(known, "shingle_set", "left").withColumn("component", F.coalesce("component", "shingle_set"))
        spans = named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
        buckets, left = checkpoint_counted(named.join(marks, "shingle_set").join(spans, "band"))
        if not left:
            return groups
        done += n_pivots
        columns = ("shingle_set", "n", "component", "marks")
        pivots = buckets.where(F.col("place") < done).select("band", *(F.col(c).alias(f"pivot_{c}") for c in columns))
        similar = may_be_similar(F.col("n"), F.col("pivot_n"), F.col("marks"), F.col("pivot_marks"), percent)
        pairs = (
            buckets.join(pivots, "band").where((F.col("component") != F.col("pivot_component")) & similar)
            .select(F.greatest("shingle_set", "pivot_shingle_set").alias("a"), F.least("shingle_set", "pivot_shingle_set").alias("b")).distinct()
        )
        new, found = checkpoint_counted(verified(pairs, texts, width, percent))
        if found:
            groups = materialize(components(groups.toDF("a", "b").union(new)))
        buckets = buckets.select("band", "shingle_set", "n", "place")
        n_pivots *= PIVOT_GROWTH


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_key (xxhash64 of the text) for every document.

    Documents are linked when their sets of `width`-word shingles overlap by `percent` or more of their union.
    component_id is the smallest doc_id reachable over links, and `kept` marks that document. NULL, empty and
    blank texts have no shingles and are linked with nothing. Rows that repeat with their doc_id get equal
    results, `kept` included.
    """
    sketches = materialize(sketch(docs, width))
    groups = similar_classes(docs, sketches, width, percent)
    grouped = sketches.select("doc_id", "text_key", "n_shingles", "shingle_set").join(groups.withColumnRenamed("node", "shingle_set"), "shingle_set", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "shingle_set"))
    first = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    out = grouped.join(first, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")


def without_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, and all others, with all their columns as they were.

    A document given twice with equal doc_id and text stays once. NULL, empty and blank texts are in no group and stay.
    """
    kept = group_near_duplicates(docs, width, percent).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    rows = docs.select(F.struct("*").alias("whole_row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_key"))
    same = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_key") == F.col("kept_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["row_id", "row_key"]).select("whole_row.*")
