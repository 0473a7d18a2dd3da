"""Approximate nearest neighbours by inner product, from randomly rotated one-bit codes.

Every vector is turned by a random rotation into CODE_BITS coordinates, of which only the signs are kept, with two
scalars: the vector's length, and how far its direction agrees with its signs. They give an unbiased estimate of any
inner product and a bound on its error. Within a chunk of vectors, only those that the bound leaves among the best k
are compared exactly. Chunks of vectors stay in place and blocks of queries travel to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.llm.top_k_search import best, stacked
from brickyard.session import materialize

CODE_BITS = 512  # more bits than components: the error falls with the root of the code's length
CHUNK_ROWS = 8192
QUERY_ROWS = 1024
ERROR_WIDTH = 2.5  # error bounds, in standard deviations of the estimate
SEED = 17


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector in double precision, without those that are NULL, zero, or hold NULL, NaN or infinite parts."""
    x = F.col("embedding").cast("array<double>")
    finite = lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)
    return vectors.select("vec_id", x.alias("vector")).where(
        F.col("vector").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda v: v != 0)
    )


def rotation(width: int) -> np.ndarray:
    """A random map of `width` components to at least CODE_BITS coordinates that keeps inner products."""
    rows = max(CODE_BITS, -(-width // 8) * 8)
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((rows, width)))[0].T


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the turned vectors, the scalar that corrects estimates, and that which bounds their error."""
    turned = vectors @ turn
    bits = turned.shape[1]
    length = np.linalg.norm(vectors, axis=1)
    agreement = np.abs(turned).sum(axis=1) / (length * np.sqrt(bits))
    spread = length * np.sqrt(np.maximum(1 - agreement**2, 0)) / (agreement * np.sqrt(max(bits - 1, 1)))
    return np.packbits(turned > 0, axis=1), length / (agreement * np.sqrt(bits)), spread


def nearest_in_chunk(ids, vectors, codes, correction, spread, query_ids, queries, turn, k: int) -> pd.DataFrame:
    """The k best vectors of a chunk for every query, by exact scores of those that the bounds cannot rule out."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    estimate = (signs @ (queries @ turn).T.astype(np.float32)).T * correction
    error = ERROR_WIDTH * np.linalg.norm(queries, axis=1)[:, None] * spread
    least = np.full(len(queries), -np.inf)
    if len(ids) > k:  # one more than k, as one of them may be the query itself
        least = np.partition(estimate - error, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1]
    found = []
    for query_id, query, row in zip(query_ids, queries, estimate + error >= least[:, None]):
        at = np.flatnonzero(row & (ids != query_id))
        scores = (vectors[at] * query).sum(axis=1)
        top = best(ids[at], scores, k)
        found.append((np.full(len(top), query_id), ids[at][top], scores[top]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def packed(vectors: DataFrame, rows: int, width: int) -> DataFrame:
    """Vectors in rows of up to `rows` each: a number, the ids and the matrix as bytes."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = pd.DataFrame({"vec_id": [], "vector": []})
        for batch in batches:
            waiting = pd.concat([waiting, batch]) if len(waiting) else batch
            while len(waiting) >= rows:
                yield block(waiting[:rows])
                waiting = waiting[rows:]
        if len(waiting):
            yield block(waiting)

    def block(part: pd.DataFrame) -> pd.DataFrame:
        ids = part["vec_id"].to_numpy(dtype=np.int64)
        return pd.DataFrame({"ids": [ids.tobytes()], "matrix": [stacked(part["vector"], width).tobytes()]})

    return vectors.mapInPandas(pack, "ids binary, matrix binary").withColumn("block", F.monotonically_increasing_id())


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k vectors with the highest inner product found for every query: query_id, rank, vec_id, score.

    Scores are exact, in double precision; ties go to the smaller vec_id. A query with fewer candidates gets them all.
    NULL and zero vectors, and those with NULL, NaN or infinite parts, take no part; shorter vectors count as filled up
    with zeros. Rows with the query's vec_id are the query itself: repeated, they make one query. Rows without a vec_id
    are left out. Every vector is coded and estimated for every query; only the exact comparison is selective.
    """
    usable = materialize(usable_vectors(vectors).where("vec_id is not null"))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    turn = rotation(width)
    sent = usable.sparkSession.sparkContext.broadcast(turn)  # width x max(width, CODE_BITS) numbers

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, correction, spread = encode(np.frombuffer(row["matrix"]).reshape(-1, width), sent.value)
                row |= {"codes": codes.tobytes(), "correction": correction.tobytes(), "spread": spread.tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema([(n, pa.int64() if n == "block" else pa.binary()) for n in row]))

    layout = "ids binary, matrix binary, block long, codes binary, correction binary, spread binary"
    index = materialize(packed(usable, CHUNK_ROWS, width).mapInArrow(add_codes, layout))
    asked = usable.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = materialize(packed(asked, QUERY_ROWS, width)).select(F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = lambda row, name: np.frombuffer(row[name]).reshape(-1, width)
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.frombuffer(row["ids"], dtype=np.int64)
                found = nearest_in_chunk(
                    ids, table(row, "matrix"), np.frombuffer(row["codes"], dtype=np.uint8).reshape(len(ids), -1),
                    np.frombuffer(row["correction"]), np.frombuffer(row["spread"]),
                    np.frombuffer(row["query_ids"], dtype=np.int64), table(row, "queries"), sent.value, k,
                )
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    # Each block of queries meets each chunk once: the rows joined here are blocks, not vectors.
    places = index.select(F.col("block").alias("to_block"))
    meetings = places.crossJoin(asked)
    found = index.join(meetings, F.col("block") == F.col("to_block")).drop("block", "to_block").mapInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
