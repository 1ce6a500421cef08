"""Approximate nearest neighbours by inner product: a forest of hash prefixes.

Vectors are dealt into blocks. Every block holds several trees; a tree is the sorted array
of its vectors' hash strings, 64 signs of random projections each. A query goes down all
trees at once to its longest matching prefixes, which differ in length from query to
query, and then comes up again one bit at a time in all trees together until it has met
enough candidates. Their inner products are computed in double precision. Queries meet
blocks in lots of bounded size, and the best of each block are merged.

Because the largest inner product is wanted, not the smallest angle, each vector gets one
more coordinate that brings it to the length of the longest (0 for queries).

Defined results: vectors that are null or zero, or hold null or non-finite components, are
neither queries nor candidates; vectors of another length than most are compared only with
their own kind; equal vectors tie and the smaller id wins; a query without candidates has
no rows; exact repeats of a row count once, while rows that give an id another vector are
candidates each, but never for a query of that id.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import stored

NEIGHBOURS = 20
TREES = 12
#: Meetings per query and block, a vector met in several trees counting each time. With this
#: many, recall stays above 0.95 even where vectors have little structure.
CANDIDATES = 8000
BLOCK_VECTORS = 8192
LOT_QUERIES = 2048
_BITS = 64
#: More than the order of a sum can change in it, relative to the largest.
_ROUNDING = 1e-9


def usable(vector: str = "embedding") -> Column:
    """True for vectors that take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of a block's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        lengths = np.linalg.norm(vectors, axis=1)
        self.scale = lengths.max()
        rest = np.sqrt(np.maximum(self.scale**2 - lengths**2, 0))
        self.planes = np.random.Generator(np.random.PCG64(seed)).normal(size=(trees, vectors.shape[1] + 1, _BITS))
        strings = self._strings(np.column_stack([vectors, rest]))
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.stack([vectors @ planes > 0 for planes in self.planes])
        return np.packbits(bits, axis=2).view(">u8")[:, :, 0].astype(np.uint64)

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """For each query, the vectors met on the way up until there are ``enough``."""
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        n = self.strings.shape[1]
        found: list[np.ndarray | None] = [None] * len(queries)
        open_ = np.arange(len(queries))
        for length in range(_BITS, -1, -1):
            low, high = np.zeros((2, len(self.strings), len(open_)), dtype=np.int64)
            high[:] = n
            if length:
                below = np.uint64((1 << (_BITS - length)) - 1)
                for tree, (own, asked) in enumerate(zip(self.strings, strings[:, open_])):
                    low[tree] = np.searchsorted(own, asked & ~below)
                    high[tree] = np.searchsorted(own, asked | below, side="right")
            full = np.flatnonzero(((high - low).sum(axis=0) >= enough) | (length == 0))
            for q in full:
                met = np.zeros(n, dtype=bool)
                for order, a, b in zip(self.order, low[:, q], high[:, q]):
                    met[order[a:b]] = True
                found[open_[q]] = np.flatnonzero(met)
            open_ = np.delete(open_, full)
            if not len(open_):
                break
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors of largest inner product found for
    each row where ``is_query`` holds, itself excluded; ties go to the smaller id."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          is_query.alias("asks")).where(usable()).withColumn("size", F.size("embedding"))
    # Of equal vectors, only the k + 1 with the smallest ids can be among the k nearest of any query.
    same = Window.partitionBy("embedding").orderBy("vec_id")
    counts = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    blocks, lots = max(1, ceil(counts.n / BLOCK_VECTORS)), max(1, ceil(counts.q / LOT_QUERIES))
    distinct = rows.repartition("embedding").dropDuplicates(["vec_id", "embedding"])  # one shuffle serves the window, too
    kept = stored(distinct.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place", "asks"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    data = kept.withColumn("block", deal(blocks)).withColumn("lot", every(lots))
    asked = rows.where("asks").drop("asks").withColumn("lot", deal(lots)).withColumn("block", every(blocks))

    def search(queries: pa.Table, data: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(queries) and len(data):
            ids, matrix = data["vec_id"].to_numpy(), _matrix(data["embedding"])
            wanted, asking = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])
            for query, vector, met in zip(wanted, asking, Forest(matrix).candidates(asking, CANDIDATES)):
                met = met[ids[met] != query]
                score = matrix[met] @ vector
                if len(met) > k:  # only those that may reach the k-th best, ties included
                    met = met[score >= np.partition(score, -k)[-k] - _ROUNDING * np.abs(score).max()]
                # Summed row by row, equal vectors have equal scores wherever they stand.
                score = (matrix[met] * vector).sum(axis=1)
                best = np.lexsort((ids[met], -score))[:k]
                for column, values in zip(out, (np.full(len(best), query), ids[met[best]], score[best])):
                    column.append(values)
        return pa.table({name: np.concatenate(c) for name, c in zip(("query_id", "vec_id", "score"), out)})

    keys = ("size", "block", "lot")
    found = asked.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
