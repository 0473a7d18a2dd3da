"""Exact top-k search by inner product, as a join over Voronoi cells.

Vectors belong to the cell of their nearest pivot. A query is answered in its own cell first. The k-th score
found there, and each other cell's radius, tell which cells can hold a better vector; only those see the query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brickyard.session import materialize

PIVOTS = 64
BLOCK_ROWS = 8192  # vectors or queries that one task compares at once
SCALE = 1024
FOUND = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the components as floor(1024 * x); vectors that are NULL, empty, or hold NULL, NaN or infinite parts go."""
    x = F.col("embedding")
    finite = lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v)
    usable = x.isNotNull() & (F.size(x) > 0) & F.forall(x, finite)
    scaled = F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("double"))
    return vectors.where(usable).select("vec_id", scaled.alias("vector"))


def stacked(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as a matrix; shorter ones are filled with zeros, which leaves inner products as they are."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def assign_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot's number and the distance to it."""

    @F.pandas_udf("cell int, distance double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        norms = (pivots**2).sum(axis=1)
        for batch in batches:
            x = stacked(batch, pivots.shape[1])
            cell = (norms - 2 * x @ pivots.T).argmin(axis=1)
            yield pd.DataFrame({"cell": cell.astype(np.int32), "distance": np.linalg.norm(x - pivots[cell], axis=1)})

    return vectors.withColumn("at", nearest("vector")).select("vec_id", "vector", "at.*")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, n_pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k other vectors with the highest inner product for every query: query_id, rank, vec_id, score.

    Ties go to the smaller vec_id; a query with fewer candidates gets them all. Rows with the query's vec_id are
    the query itself. A repeated vec_id makes one query, and as many candidates as it has rows. Pivots are a
    sample of fixed size; cells of any size are cut into blocks, so that no task holds more than a block.
    """
    usable = materialize(integer_vectors(vectors))
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = usable.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(n_pivots).toPandas()["vector"]
    pivots = stacked(sample, width) if len(sample) else np.zeros((1, width))
    placed = materialize(assign_cells(usable, pivots))

    cells = placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).toPandas()
    n_blocks = {int(c): math.ceil(n / block_rows) for c, n in zip(cells["cell"], cells["n"])}
    queries = placed.where(is_query).groupBy("vec_id").agg(F.min(F.struct("vector", "cell")).alias("q")).select(F.col("vec_id").alias("query_id"), "q.*")
    query_blocks = math.ceil(queries.count() / block_rows) or 1

    blocks_of = F.create_map(*[F.lit(x) for pair in n_blocks.items() for x in pair]) if n_blocks else F.create_map(F.lit(0), F.lit(1))
    part = F.pmod(F.xxhash64("vec_id"), blocks_of[F.col("cell")].cast("long"))
    data = placed.select("vec_id", "vector", "cell", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("queries"))

    def solve(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, matrix, found = rows["vec_id"].to_numpy(), stacked(rows["vector"], width), []
        for query, vector in zip(asked["query_id"], asked["vector"]):
            others = ids != query
            scores = (matrix[:, :len(vector)] @ vector)[others]
            at = best(ids[others], scores, k)
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[others][at], "score": scores[at].astype(np.int64)}))
        return pd.concat(found)

    def search(asked: DataFrame) -> DataFrame:
        """Answer (query_id, vector, cell) rows, each within all blocks of its cell."""
        block = F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("queries")
        spread = asked.select("query_id", "vector", "cell", block, F.explode(F.sequence(F.lit(0).cast("long"), blocks_of[F.col("cell")].cast("long") - 1)).alias("part"))
        key = ["cell", "part", "queries"]
        return data.groupBy(*key).cogroup(spread.groupBy(*key)).applyInPandas(solve, FOUND)

    def highest(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    at_home = materialize(highest(search(queries)))
    reached = at_home.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("reached"))
    cell_ids, radii = cells["cell"].to_numpy(), cells["radius"].to_numpy()

    @F.pandas_udf("array<int>")
    def worth_asking(vector: pd.Series, home: pd.Series, floor: pd.Series) -> pd.Series:
        """Cells whose best possible score, q.p + |q| * radius, reaches the score already found."""
        q = stacked(vector, width)
        bound = q @ pivots[cell_ids].T + np.linalg.norm(q, axis=1)[:, None] * radii
        least = floor.astype("float64").fillna(-np.inf).to_numpy()[:, None]
        useful = (bound + 1e-9 * np.abs(bound) + 1 >= least) & (cell_ids != home.to_numpy()[:, None])
        return pd.Series([cell_ids[row].tolist() for row in useful], dtype=object)

    asked = queries.join(reached, "query_id", "left").select("query_id", "vector", F.explode(worth_asking("vector", "cell", "reached")).alias("cell"))
    return highest(at_home.drop("rank").unionByName(search(asked))).select("query_id", "rank", "vec_id", "score")
