"""Exact top-k search by inner product over impact-ordered posting segments.

Vectors are dealt into blocks. In each block, every dimension is a posting
list cut into segments of similar values. For a query, the segments of all
dimensions are processed by descending impact, score at a time. A vector that
a dimension has not reached yet can gain no more than that dimension's next
impact, which bounds all final scores. The scan stops only once the bounds
prove that few vectors can still be among the best; those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, queries that one task takes through a block, and segments of a posting list.
BLOCK, QUERIES, SEGMENTS = 16384, 4096, 16
#: Queries that go through a block together, and how often they look for a proof.
TOGETHER, CHECKS = 32, 6


class ImpactIndex:
    """Posting segments of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, dims = vectors.shape
        cuts = np.unique(np.linspace(0, n, min(SEGMENTS, n) + 1).astype(int))
        columns = np.ascontiguousarray(vectors.T)
        order = np.argsort(columns, axis=1, kind="stable")
        self.postings = [[np.sort(order[d, a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for d in range(dims)]
        ranked = np.take_along_axis(columns, order, axis=1)
        self.low, self.high = ranked[:, cuts[:-1]], ranked[:, cuts[1:] - 1]  # by dimension and segment

    def top(self, queries: np.ndarray, k: int, ids: np.ndarray, without: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, rows and scores of the ``k`` best vectors, ties to smaller ids.

        ``ids`` names the vectors; each query leaves out the one named in
        ``without``. The queries go through the segments together, in the
        order of the highest impact on any of them.
        """
        weight = queries.T[:, None]  # dimension, segment, query
        low, high = self.low[:, :, None] * weight, self.high[:, :, None] * weight
        least, most = np.minimum(low, high), np.maximum(low, high)
        base = least.min(axis=1, keepdims=True)
        impact, most = least - base, most - base  # what the vectors of a segment gain, at least and at most
        error = (most - impact).max(axis=1)
        order = np.argsort(-most.max(axis=2), axis=None, kind="stable")
        ahead = np.ones(most.shape[:2], bool)
        gained = np.zeros((len(self.vectors), len(queries)), np.int64)
        own = ids[:, None] == without
        waiting, found = np.arange(len(queries)), {}
        for part in np.array_split(order, CHECKS):
            for d, s in zip(*np.unravel_index(part, ahead.shape), strict=True):
                rows = self.postings[d][s]
                gained[rows] = gained.take(rows, axis=0) + impact[d, s]  # twice as fast as +=
                ahead[d, s] = False
            # A vector can still gain what is ahead where it is unseen, and a segment's width where it was seen.
            open_ = np.maximum(np.where(ahead[:, :, None], most, 0).max(axis=1), error).sum(axis=0)
            for q in waiting:
                others = gained[~own[:, q], q]
                least_best = np.partition(others, len(others) - k)[-k] if len(others) > k else -1
                possible = np.flatnonzero((gained[:, q] + open_[q] >= least_best) & ~own[:, q])
                if len(possible) <= max(64, 4 * k) or not ahead.any():
                    scores = self.vectors[possible] @ queries[q]
                    best = np.lexsort((ids[possible], -scores))[:k]
                    found[q] = possible[best], scores[best]
            waiting = np.array([q for q in waiting if q not in found], int)
            if not len(waiting):
                break
        return [found[q] for q in range(len(queries))]


def quantised(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x); null for vectors that are null or hold null, NaN or infinity."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole & (F.size(vector) > 0), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query: ``query_id, rank, vec_id, score``.

    Both tables have an integer ``id`` and a ``vector`` of integers; rows with
    a null vector take no part, nor do vectors of another length than the
    query's. A query never finds the row with its own id. Ties go to the
    smaller id; fewer rows come back if there are fewer candidates.
    """
    vectors = vectors.where("vector IS NOT NULL")
    queries = queries.where("vector IS NOT NULL")
    count = lambda df, size: max(1, -(-df.count() // size))
    blocks, parts = count(vectors, BLOCK), count(queries, QUERIES)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "vector", F.size("vector").alias("dims"), deal(blocks).alias("block"), every(parts).alias("part"))
    right = queries.select("id", "vector", F.size("vector").alias("dims"), every(blocks).alias("block"), deal(parts).alias("part"))

    def scan(found: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(found) and len(asked):
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            ids, index = found["id"].to_numpy(), ImpactIndex(matrix(found))
            names, wanted = asked["id"].to_numpy(), matrix(asked)
            for start in range(0, len(names), TOGETHER):
                part = slice(start, start + TOGETHER)
                for i, (rows, scores) in zip(names[part], index.top(wanted[part], k, ids, names[part]), strict=True):
                    out.append((np.full(len(rows), i), ids[rows], scores))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    keys = ("block", "part", "dims")
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(scan, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_of_sample(embeddings: DataFrame, k: int = 5, scale: int = 256, every: int = 50) -> DataFrame:
    """The ``k`` best matches, among all embeddings, of each one whose id is divisible by ``every``."""
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), quantised(F.col("embedding"), scale).alias("vector"))
    return search(vectors, vectors.where(F.col("id") % every == 0), k)
