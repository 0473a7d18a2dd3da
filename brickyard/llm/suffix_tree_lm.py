"""Score texts with a probabilistic suffix tree over bytes, beside an add-one word model.

The tree holds contexts of varying length. A context is kept when what follows it differs enough from what
follows its own suffix, and each next-byte distribution is smoothed with that of the suffix. The tree spells a
word byte by byte, each predicted by the longest kept suffix of what precedes it. As the tree knows little of
whole words, a token's probability is the mean of the tree's and the word model's.

The tree is a table that grows with the corpus: every run of DEPTH + 1 bytes with the probability of its last one.
Tasks hold the most frequent runs and words; tokens that need others get them by joins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.repeated_passages import chunks, stored

DEPTH = 5  # bytes of the longest context
SHORT = 2  # bytes of contexts that are few enough for every task, whatever the corpus
DIVERGENCE = 0.01  # nats between a context's distribution and its suffix's
FREQUENT_WORDS = 250_000  # words whose counts every task holds; the others are joined
FREQUENT_BYTES = 64
FREQUENT_RUNS = 2_000_000  # runs whose probabilities every task holds; the others are joined
GUESS_BITS, SPREAD = 22, np.uint64(0x9E3779B97F4A7C15)  # slots of their hash table, and its multiplier (2^64 / golden ratio)
RUN_BITS = 8 * (DEPTH + 1)
HELD_RUNS = 1 << 21  # runs that a task counts at once
HELD_WORDS = 200_000  # distinct words that it counts at once
END = b""  # the token that closes a text; words are never empty
STOP = b"\n"  # its byte; every word is followed by a space instead
LN10, LOG_HALF = math.log(10), math.log10(0.5)
HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by its id alone; a NULL id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False))


def tokens(text: bytes) -> list[bytes]:
    """Words, A-Z lower-cased and split at ASCII white space, and the end."""
    return [*text.lower().split(), END]


def byte_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of texts, given by their tokens, with the DEPTH before it as one integer, over texts laid end to end; first run and number of runs per text.

    Every word is closed by a space, and the text by STOP. Before a text stand DEPTH such marks, so that no
    context reaches into another text; runs that predict those marks lie between the texts.
    """
    bodies = [b" ".join(found) + STOP for found in texts]
    data = np.frombuffer(b"".join(STOP * DEPTH + b for b in bodies), dtype=np.uint8)
    runs = np.zeros(len(data) - DEPTH, dtype=np.int64)
    for k in range(DEPTH + 1):
        runs = runs << 8 | data[k:len(data) - DEPTH + k]
    sizes = np.fromiter(map(len, bodies), dtype=np.int64, count=len(bodies))
    return runs, np.cumsum(sizes + DEPTH) - sizes - DEPTH, sizes


def between_texts(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of the runs that belong to no text."""
    return ((first + sizes)[:-1, None] + np.arange(DEPTH)).ravel()


def count_words(texts: DataFrame) -> DataFrame:
    """word, n over all texts, the end included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > HELD_WORDS:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    return texts.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def counted(runs: list[np.ndarray]) -> pd.DataFrame:
    run, n = np.unique(np.concatenate(runs), return_counts=True)
    return pd.DataFrame({"run": run, "n": n})


def count_runs(texts: DataFrame) -> DataFrame:
    """run, n_train and n over all texts: each byte with the DEPTH before it, in texts not held out and in all."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_held = [], 0
        for batch in batches:
            for rows in chunks(batch):
                runs, first, sizes = byte_runs(list(map(tokens, rows["text"])))
                runs |= np.repeat(rows["held_out"].to_numpy(dtype=np.int64) << RUN_BITS, sizes + DEPTH)[:len(runs)]
                held.append(np.delete(runs, between_texts(first, sizes)))
                n_held += len(held[-1])
                if n_held > HELD_RUNS:
                    yield counted(held)
                    held, n_held = [], 0
        if held:
            yield counted(held)

    n_train = F.when(F.col("run") < 1 << RUN_BITS, F.col("n")).otherwise(0)
    return (
        texts.select("text", "held_out").mapInPandas(count, "run long, n long")
        .select(F.col("run").bitwiseAND(F.lit((1 << RUN_BITS) - 1)).alias("run"), n_train.alias("n_train"), "n")
        .groupBy("run").agg(F.sum("n_train").alias("n_train"), F.sum("n").alias("n"))
    )


class ShortContexts:
    """Probability of each next byte after the contexts of SHORT bytes, all of which are kept."""

    def __init__(self, runs: np.ndarray, n: np.ndarray):
        """`runs`: distinct runs of SHORT + 1 bytes; `n`: how often each occurs."""
        ids, row = np.unique(runs >> 8, return_inverse=True)
        counts = np.zeros((len(ids), 256))
        counts[row, runs & 255] = n
        after_one = np.zeros((256, 256))
        np.add.at(after_one, ids & 255, counts)
        root = self.smoothed(after_one.sum(axis=0, keepdims=True), np.full((1, 256), 1 / 256))
        after_one = self.smoothed(after_one, root)
        self.p = np.concatenate([after_one, self.smoothed(counts, after_one[ids & 255])]).astype(np.float32)
        self.row = np.arange(1 << 8 * SHORT, dtype=np.int32) & 255
        self.row[ids] = 256 + np.arange(len(ids))

    @staticmethod
    def smoothed(counts: np.ndarray, before: np.ndarray) -> np.ndarray:
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        return np.where(total > 0, (counts + kinds * before) / np.maximum(total + kinds, 1), before)

    def after(self, runs: np.ndarray) -> np.ndarray:
        return self.p[self.row[runs >> 8 & (1 << 8 * SHORT) - 1], runs & 255].astype(np.float64)


def grown(runs: np.ndarray, n: np.ndarray, short: ShortContexts) -> np.ndarray:
    """log10 probability of the last byte of each run after the longest kept suffix of the others.

    Runs are distinct, and those that share the SHORT + 1 bytes before the last one come together. `n` is how often
    each was learnt, which may be never.
    """
    p, levels = short.after(runs), []
    result = p
    for length in range(SHORT + 1, DEPTH + 1):
        pairs, at, pair = np.unique(runs & (1 << 8 * (length + 1)) - 1, return_index=True, return_inverse=True)
        _, context = np.unique(pairs >> 8, return_inverse=True)
        count, before = np.bincount(pair, n), p[at]
        seen = count > 0
        total, kinds = np.bincount(context, count), np.bincount(context, seen)
        rest = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)  # share that the suffix gives
        after = count / np.maximum(total + kinds, 1)[context] + rest[context] * before
        unseen = np.maximum(1 - np.bincount(context, seen * before), 0)
        divergence = np.bincount(context, seen * after * np.log(after / before)) + unseen * rest * np.log(rest)
        levels.append((context[pair], divergence >= DIVERGENCE, after[pair]))
        p = after[pair]
    for (context, kept, _), (longer, longer_kept, _) in zip(levels[-2::-1], levels[:0:-1]):
        kept[context[longer_kept[longer]]] = True  # a kept context keeps its suffixes
    for context, kept, after in levels:
        result = np.where(kept[context], after, result)
    return np.log10(result)


def learn_runs(texts: DataFrame) -> DataFrame:
    """run, n and log_p of every run in the texts, by the tree that those not held out give."""
    runs = stored(count_runs(texts), "run-counts")
    last = F.col("run").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    pairs = runs.where("n_train > 0").groupBy(last.alias("run")).agg(F.sum("n_train").alias("n")).toArrow()
    short = texts.sparkSession.sparkContext.broadcast(ShortContexts(pairs["run"].to_numpy(), pairs["n"].to_numpy()))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def score(parts: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(parts)
            log_p = grown(rows["run"].to_numpy(), rows["n_train"].to_numpy(), short.value)
            return pd.DataFrame({"run": rows["run"], "n": rows["n"], "log_p": log_p.astype(np.float32)})

        held = []
        for batch in batches:
            cut = int(batch["suffix"].searchsorted(batch["suffix"].max()))  # the last suffix may go on in the next batch
            if cut:
                yield score([*held, batch[:cut]])
                held = []
            held.append(batch[cut:])
        if held:
            yield score(held)

    suffix = F.shiftright("run", 8).bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1))
    dealt = runs.withColumn("suffix", suffix).repartition("suffix").sortWithinPartitions("suffix")
    return stored(dealt.mapInPandas(grow, "run long, n long, log_p float"), "runs")


class FrequentRuns:
    """The log10 probabilities of the runs that every task holds."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, log_p: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.log_p = runs[order], log_p[order]
        self.guess = np.zeros(1 << GUESS_BITS, dtype=np.int32)
        by_frequency = np.argsort(n[order], kind="stable")
        self.guess[self.slots(self.runs[by_frequency])] = by_frequency  # of runs that share a slot, the most frequent stays

    @staticmethod
    def slots(runs: np.ndarray) -> np.ndarray:
        return (runs.astype(np.uint64) * SPREAD >> np.uint64(64 - GUESS_BITS)).astype(np.int64)

    def of(self, runs: np.ndarray) -> np.ndarray:
        """log10 probability of each run's last byte; NaN for runs that are not held."""
        if not len(self.runs):
            return np.full(len(runs), np.nan)
        at = self.guess[self.slots(runs)]
        wrong = np.flatnonzero(self.runs[at] != runs)
        at[wrong] = np.minimum(np.searchsorted(self.runs, runs[wrong]), len(self.runs) - 1)
        log_p = self.log_p[at].astype(np.float64)
        log_p[wrong[self.runs[at[wrong]] != runs[wrong]]] = np.nan
        return log_p


def frequent_runs(runs: DataFrame) -> FrequentRuns:
    """The most frequent runs, FREQUENT_RUNS at most."""
    kinds = runs.groupBy("n").agg(F.count(F.lit(1)).alias("runs")).toArrow().to_pandas().sort_values("n", ascending=False)
    fit = kinds["n"][kinds["runs"].cumsum() <= FREQUENT_RUNS]
    held = runs.where(F.col("n") >= int(fit.min())) if len(fit) else runs.limit(0)
    rows = held.select("run", "n", "log_p").toArrow()
    return FrequentRuns(*[rows[c].to_numpy() for c in ("run", "n", "log_p")])


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin when laid end to end, and the end of the last one."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def token_places(runs: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of each token begin and end. A token ends with its space, and the last one of a text with STOP."""
    closes = runs & 255 == ord(" ")
    closes[first + sizes - 1] = True
    end = np.flatnonzero(closes) + 1
    at = np.concatenate([[0], end[:-1]])
    at[np.searchsorted(end, first)] = first
    return at, end


def score_texts(docs: DataFrame) -> DataFrame:
    """Token counts, the word model's score and the whole model's log10 probability of every document.

    Both models learn from the documents that are not held out. The word model adds one to every count and has
    one more word for all it has not seen. NULL and empty texts consist of the end alone. Repeated rows count
    as often as they occur.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), is_held_out(F.col("doc_id")).alias("held_out"))
    training = texts.where(~F.col("held_out"))
    words = stored(count_words(training), "word-counts")
    n_train, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.where(F.octet_length("word") <= FREQUENT_BYTES).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    per_word = math.log10(n_train + n_words + 1)
    known = spark.sparkContext.broadcast({w: math.log10(n + 1) - per_word for w, n in zip(common["word"].to_pylist(), common["n"].to_pylist())})
    all_runs = learn_runs(texts)
    frequent = spark.sparkContext.broadcast(frequent_runs(all_runs))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch.to_pandas()):
                ids = batch["doc_id"].take(pa.array(rows.index))
                found = list(map(tokens, rows["text"]))
                runs, first, sizes = byte_runs(found)
                at, end = token_places(runs, first, sizes)
                n_tokens = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
                words_found = list(chain.from_iterable(found))
                begin = np.cumsum(n_tokens) - n_tokens
                log_p = frequent.value.of(runs)
                log_p[between_texts(first, sizes)] = 0
                lacks = np.isnan(log_p)
                lacking = np.concatenate([[0], np.cumsum(lacks)])
                total = np.concatenate([[0.0], np.cumsum(np.where(lacks, 0, log_p))])
                spelled = total[end] - total[at]
                base = np.array(list(map(known.value.get, words_found)), dtype=np.float64)
                rare = np.isnan(base)
                base[rare] = 0
                mean = np.logaddexp(base * LN10, spelled * LN10) / LN10 + LOG_HALF
                n_lacking = lacking[end] - lacking[at]
                unsettled = np.flatnonzero(rare | (n_lacking > 0))
                mean[unsettled] = 0
                left = pa.StructArray.from_arrays([
                    pa.array([words_found[i] if is_rare else None for i, is_rare in zip(unsettled, rare[unsettled])], pa.binary()),
                    pa.array(base[unsettled]), pa.array(spelled[unsettled]),
                    pa.ListArray.from_arrays(pa.array(offsets(n_lacking[unsettled])), pa.array(runs[lacks])),
                ], ["word", "base", "spelled", "runs"])
                per_text = np.diff(np.searchsorted(unsettled, [*begin, len(base)]))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(rows["held_out"]), pa.array(n_tokens),
                    pa.array(np.add.reduceat(base, begin)), pa.array(np.add.reduceat(mean, begin)),
                    pa.ListArray.from_arrays(pa.array(offsets(per_text)), left),
                ], ["doc_id", "held_out", "n_tokens", "base", "score", "unsettled"])

    schema = "doc_id long, held_out boolean, n_tokens long, base double, score double, unsettled array<struct<word: binary, base: double, spelled: double, runs: array<long>>>"
    scored = stored(texts.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    unsettled = scored.select("row", F.posexplode("unsettled").alias("at", "t")).select("row", "at", "t.*")
    spelled = unsettled.select("row", "at", F.explode("runs").alias("run")).join(all_runs, "run").groupBy("row", "at").agg(F.sum("log_p").alias("more"))
    is_rare = F.col("word").isNotNull()
    word_score = F.when(is_rare, F.log10(F.coalesce("n", F.lit(0)) + 1) - per_word).otherwise(F.col("base"))
    mean = F.log10((F.pow(F.lit(10.0), "word_score") + F.pow(F.lit(10.0), F.col("spelled") + F.coalesce("more", F.lit(0.0)))) / 2)
    rest = (
        unsettled.join(spelled, ["row", "at"], "left").join(words, "word", "left").withColumn("word_score", word_score)
        .groupBy("row").agg(
            F.count_if(is_rare & F.col("n").isNull()).alias("unknown"), F.sum(F.when(is_rare, F.col("word_score"))).alias("rare_base"), F.sum(mean).alias("rare_score"),
        )
    )
    zero = F.lit(0)
    return scored.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", zero)).alias("n_known"), F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", zero)).alias("base_score"), (F.col("score") + F.coalesce("rare_score", zero)).alias("score"),
    )
