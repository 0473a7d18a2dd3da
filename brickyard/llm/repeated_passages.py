"""Remove passages that occur more than once in a corpus, by sparse distributed prefix doubling.

Prefix doubling ranks all positions of a text by growing prefixes and drops those whose prefix is unique. Ranks
only have to tell equal prefixes from different ones, so 64-bit names serve: the name of a prefix of twice the
length combines the names of two positions at an offset, which needs no shuffle. Spark groups the names and
drops unique positions, at growing lengths:

1. 40 bytes, at sampled positions only. Every window of `length` bytes picks its smallest 40-byte name, so equal
   windows pick equal names, and neighbouring windows mostly share one pick: about one row per 80 bytes. Where a
   whole stretch of windows with the same pick repeats, as in copies, it is settled at once.
2. 184 bytes, sampled alike, for windows in the stretches that only repeat in part.
3. The full length, for the windows that are then still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.near_duplicates import mix
from brickyard.session import scratch_path

SAMPLE_BYTES, LONG_SAMPLE_BYTES = 40, 184
CHUNK_BYTES = 1 << 17  # small enough for its arrays to stay in a core's cache
PLACE = np.uint64(511)
BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of prefixes made of two others."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def prefix_names(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Names of the prefixes of each length, at every position that has one, by doubling."""
    names, width, out = BYTE_NAMES[data], 1, {}
    for length in sorted(lengths):
        while 2 * width <= length:
            names, width = combine(names[:-width], names[width:]), 2 * width
        rest = length - width
        out[length] = combine(names[:-rest], names[rest:]) if rest else names
    return [out[n] for n in lengths]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` values in a row."""
    low, have = values, 1
    while 2 * have <= width:
        low, have = np.minimum(low[:-have], low[have:]), 2 * have
    rest = width - have
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def stretches(data: np.ndarray, sizes: np.ndarray, length: int, sample: int = SAMPLE_BYTES) -> tuple[pd.DataFrame, np.ndarray]:
    """Stretches of windows with the same pick, over texts laid end to end; and the names of all windows.

    A stretch has its text's number, first window, number of windows, pick, a name for all its bytes, and how
    often it counts: twice if some window holds its pick twice, as only then can it repeat a window itself.
    """
    n_windows = np.maximum(sizes - length + 1, 0)
    total = int(n_windows.sum())
    if not total:
        return pd.DataFrame({c: np.empty(0, dtype=np.int64) for c in ("text", "first", "windows", "pick", "stretch", "weight")}), np.empty(0, dtype=np.uint64)
    span = length - sample + 1
    short, full = prefix_names(data, (sample, length))
    # Two minima, whose last bits tell the position from the left and from the right, differ where a pick recurs.
    place = np.arange(len(short), dtype=np.uint64) & PLACE
    low, low_right = sliding_min(short & ~PLACE | place, span), sliding_min(short & ~PLACE | (PLACE - place), span)
    recurs = (low & PLACE) != PLACE - (low_right & PLACE)
    text = np.repeat(np.arange(len(sizes)), n_windows)
    at = np.arange(total) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(n_windows) - n_windows), n_windows)
    pick = low[at] & ~PLACE
    changes = np.flatnonzero((pick[1:] != pick[:-1]) | (text[1:] != text[:-1])) + 1
    begin = np.concatenate([[0], changes])
    count = np.diff(np.append(begin, total))
    # Periodic text can repeat one pick for long. Parts of `span` windows keep both end windows overlapping.
    parts = -(-count // span)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(begin, parts) + nth * span
    count = np.minimum(np.repeat(count, parts) - nth * span, span)
    first = at[begin]
    weight = 1 + np.logical_or.reduceat(recurs[at], begin)
    name = combine(combine(full[first], full[first + count - 1]), count.astype(np.uint64))
    found = {"text": text[begin], "first": first, "windows": count, "pick": pick[begin].view(np.int64), "stretch": name.view(np.int64), "weight": weight}
    return pd.DataFrame(found), full


def chunks(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows in pieces of about CHUNK_BYTES of text, so that memory does not depend on the batch."""
    size = rows["text"].map(len).to_numpy()
    for _, part in rows.groupby(np.cumsum(size) // CHUNK_BYTES, sort=False):
        yield part


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the session's shared folder and read it from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled_stretches(texts: DataFrame, length: int) -> DataFrame:
    """text_key, pick, stretch and weight for every stretch of every text."""

    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in chunks(batch):
                sizes = rows["text"].map(len).to_numpy()
                found, _ = stretches(np.frombuffer(b"".join(rows["text"]), dtype=np.uint8), sizes, length)
                keys = rows["text_key"].to_numpy()[found["text"].to_numpy()]
                yield pd.DataFrame({"text_key": keys, "pick": found["pick"], "stretch": found["stretch"], "weight": found["weight"]})

    return texts.mapInPandas(survey, "text_key long, pick long, stretch long, weight byte")


def stretches_to_settle(found: DataFrame) -> DataFrame:
    """Per text: `whole`, its stretches that repeat as a whole, and `parts`, those to compare window by window."""
    repeated = found.groupBy("pick").agg(F.sum("weight").alias("n")).where("n > 1").select("pick")
    live = found.join(repeated, "pick").groupBy("text_key", "pick", "stretch").agg(F.count(F.lit(1)).alias("n"), F.max("weight").alias("weight"))
    live = stored(live, "live-stretches")
    kinds = live.groupBy("pick", "stretch").agg(F.sum("n").alias("copies"), F.min("text_key").alias("shown_by"))
    mixed = kinds.groupBy("pick").agg(F.count(F.lit(1)).alias("kinds"))
    marked = live.join(kinds, ["pick", "stretch"]).join(mixed, "pick")
    whole = F.col("copies") > 1
    # One text shows the windows of a repeated stretch to the others.
    parts = ((F.col("kinds") > 1) | (F.col("weight") > 1)) & (~whole | (F.col("text_key") == F.col("shown_by")))
    chosen = lambda test: F.collect_set(F.when(test, F.col("stretch")))
    return marked.where(whole | parts).groupBy("text_key").agg(chosen(whole).alias("whole"), chosen(parts).alias("parts"))


def laid_out(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The texts of some rows end to end, and their sizes."""
    return np.frombuffer(b"".join(rows["text"]), dtype=np.uint8), rows["text"].map(len).to_numpy()


def named(found: pd.DataFrame, lists: pd.Series) -> np.ndarray:
    """Which stretches any of the lists names.

    Names stand for content, so what a list says of a stretch in one text holds for its neighbours' texts too.
    """
    lists = [x for x in lists if x is not None and len(x)]
    return np.isin(found["stretch"].to_numpy(), np.concatenate(lists)) if lists else np.zeros(len(found), dtype=bool)


def windows_of(found: pd.DataFrame, chosen: np.ndarray) -> np.ndarray:
    """Positions of all windows of the chosen stretches."""
    counts = found["windows"].to_numpy()[chosen]
    return np.repeat(found["first"].to_numpy()[chosen], counts) + inner_index(counts)


def long_stretches(texts: DataFrame, length: int) -> DataFrame:
    """text_key, pick, stretch and weight by the longer sample, for stretches with windows in `parts`."""

    def survey(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in chunks(batch):
                data, sizes = laid_out(rows)
                short, _ = stretches(data, sizes, length)
                found, _ = stretches(data, sizes, length, LONG_SAMPLE_BYTES)
                at = windows_of(short, named(short, rows["parts"]))
                found = found.iloc[np.unique(np.searchsorted(found["first"].to_numpy(), at, side="right") - 1)]
                keys = rows["text_key"].to_numpy()[found["text"].to_numpy()]
                yield pd.DataFrame({"text_key": keys, "pick": found["pick"], "stretch": found["stretch"], "weight": found["weight"]})

    open_texts = texts.where(F.size("parts") > 0).select("text_key", "text", "parts")
    return open_texts.mapInPandas(survey, "text_key long, pick long, stretch long, weight byte")


def window_names(texts: DataFrame, length: int) -> DataFrame:
    """text_key and name of every window in the `long_parts` of each text."""

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in chunks(batch):
                found, full = stretches(*laid_out(rows), length, LONG_SAMPLE_BYTES)
                chosen = named(found, rows["long_parts"])
                keys = np.repeat(rows["text_key"].to_numpy()[found["text"].to_numpy()[chosen]], found["windows"].to_numpy()[chosen])
                yield pd.DataFrame({"text_key": keys, "window": full[windows_of(found, chosen)].view(np.int64)})

    return texts.where(F.size("long_parts") > 0).select("text_key", "text", "long_parts").mapInPandas(name, "text_key long, window long")


def inner_index(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for each n of `counts`, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def covered_spans(rows: pd.DataFrame, length: int) -> list[np.ndarray]:
    """For each row, start and end of the maximal runs of bytes that repeated stretches and windows cover."""
    data, sizes = laid_out(rows)
    short, full = stretches(data, sizes, length)
    longer, _ = stretches(data, sizes, length, LONG_SAMPLE_BYTES)
    repeated = np.zeros(len(data), dtype=bool)
    repeated[windows_of(short, named(short, rows["whole"]))] = True
    repeated[windows_of(longer, named(longer, rows["long_whole"]))] = True
    names = [x for x in rows["windows"] if x is not None]
    if names:
        within = windows_of(short, np.ones(len(short), dtype=bool))
        repeated[within[np.isin(full[within].view(np.int64), np.concatenate(names))]] = True
    at = np.flatnonzero(repeated)
    text = np.searchsorted(np.cumsum(sizes), at, side="right")
    new = np.flatnonzero((np.diff(at) > length) | (np.diff(text) > 0)) + 1
    first, last = np.concatenate([[0], new]).astype(int), np.append(new - 1, len(at) - 1).astype(int)
    if not len(at):
        return [np.empty((0, 2), dtype=np.int64)] * len(rows)
    spans = np.stack([at[first], at[last] + length], axis=1) - (np.cumsum(sizes) - sizes)[text[first]][:, None]
    return np.split(spans, np.searchsorted(text[first], np.arange(1, len(rows))))


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """For each distinct text with repeated passages: text_key, `spans` (start, end) and `kept`, the other bytes.

    A byte is covered when it lies in a string of `length` bytes that also starts anywhere else in the corpus,
    the same text included. NULL and short texts have no such string. `text_key` is xxhash64(text).
    """
    if not LONG_SAMPLE_BYTES < length <= int(PLACE):
        raise ValueError(f"length must be between {LONG_SAMPLE_BYTES + 1} and {PLACE} bytes")
    texts = docs.select(F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text")).where(F.octet_length("text") >= length)
    found = stored(sampled_stretches(texts, length), "stretches")
    affected = stored(texts.dropDuplicates(["text_key"]).join(stretches_to_settle(found), "text_key"), "affected-texts")
    longer = stored(long_stretches(affected, length), "long-stretches")
    lists = stored(stretches_to_settle(longer).toDF("text_key", "long_whole", "long_parts"), "long-stretches-to-settle")
    windows = stored(window_names(affected.select("text_key", "text").join(lists, "text_key"), length), "windows")
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    by_text = windows.join(again, "window").groupBy("text_key").agg(F.collect_set("window").alias("windows"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in chunks(batch):
                out = []
                for key, text, spans in zip(rows["text_key"], rows["text"], covered_spans(rows, length)):
                    edges = [0, *spans.ravel().tolist(), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append((key, [{"start": a, "end": b} for a, b in spans.tolist()], kept))
                yield pd.DataFrame(out, columns=["text_key", "spans", "kept"])

    names = lists.select("text_key", "long_whole").join(by_text, "text_key", "left")
    whole = affected.select("text_key", "text", "whole").join(names, "text_key", "left")
    return whole.mapInPandas(cut, "text_key long, spans array<struct<start: bigint, end: bigint>>, kept binary").where(F.size("spans") > 0)


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Bytes, removed bytes and spans of every document, and a digest of the bytes that stay."""
    spans = F.col("spans")
    removed = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cut = repeated_spans(docs, length).select("text_key", removed.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text.cast("binary"), 256).alias("whole"))
    none = F.lit(0).cast("long")
    return sizes.join(cut, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "whole").alias("kept_sha256"),
    )


def without_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """The documents with every repeated passage taken out of `text`.

    A character that a span covers in part goes as a whole, so texts stay valid UTF-8. All other columns stay as
    they are, whatever their names. A row that repeats counts as a second text, so both lose what they share; NULL
    texts stay NULL.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            edges = [0, *(x for s in found for x in (s["start"], s["end"])), len(text)]
            out.append("".join(text[a:b].decode("utf-8", "ignore") for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(out, dtype=object)

    spans = repeated_spans(docs, length).select("text_key", "spans")
    rows = docs.select(F.struct("*").alias("whole_row"), F.xxhash64("text").alias("text_key")).join(spans, "text_key", "left")
    plain = rows.where("spans is null").select("whole_row.*")
    edited = rows.where("spans is not null").select("whole_row", cut(F.col("whole_row.text").cast("binary"), "spans").alias("rest"))
    return plain.union(edited.select(F.col("whole_row").withField("text", F.col("rest")).alias("whole_row")).select("whole_row.*"))
