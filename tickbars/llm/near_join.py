"""Similarity join of texts by the Jaccard index of their word n-grams.

Candidates share a band of MinHash values. Pairs are then compared a few
values at a time and dropped once the posterior probability that their
similarity reaches the threshold is below a tolerance. What remains is
verified on the full n-gram sets.

Groups of near copies can hold a large part of a corpus, so pairs are never
written out: buckets yield only a spanning forest of their surviving pairs,
and verification yields a count of links and a forest for each text. Large
groups are compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.components import components
from tickbars.llm.text import mix, shingles, slices, text_bytes
from tickbars.operators.ranking import ensure_checkpoint_dir

WORDS = 5
SIMILARITY = 0.8

BANDS, ROWS = 25, 5
VALUES = BANDS * ROWS
STEP = 25
#: Pairs are dropped when they reach the threshold with less than this probability.
TOLERANCE = 1e-4
#: Texts of a bucket, and n-grams and texts of a group, that are compared in one piece.
BUCKET, GROUP, TEXTS = 4096, 1_000_000, 1536

_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``VALUES`` MinHash values of 16 bits for each set; sets without members get zeros."""
    out = np.zeros((len(bounds) - 1, VALUES), np.uint16)
    full = np.flatnonzero(np.diff(bounds))
    if len(full):
        for k, seed in enumerate(_SEEDS):
            least = np.minimum.reduceat((sets ^ (seed >> np.uint64(7))) * seed, bounds[:-1][full])
            out[full, k] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return out


def least_matches(similarity: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After so many compared values, the matches a pair needs to stay.

    With a uniform prior, the posterior probability of ``similarity`` or more
    after m matches in n values is P(Binomial(n + 1, similarity) <= m).
    """
    needed = {}
    for n in range(STEP, VALUES + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed[n] = m
    return needed


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Edges that connect the same members as all links do.

    ``linked(i, others)`` tells which of ``others`` link to ``i``. Members
    already reached are not compared again, so a group in which nearly all
    are linked takes little more than one comparison each.
    """
    edges, left = [], np.arange(n)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = linked(i, left)
            near = left[hit].tolist()
            edges += [(i, j) for j in near]
            queue += near
            left = left[~hit]
    return edges


def _blocks(df: DataFrame, size: str) -> DataFrame:
    """Deal rows with a block count over 1 to every pair of blocks ``(low, high)`` that needs them."""
    return (df.withColumn("blocks", F.expr(size).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))


def candidates(signed: DataFrame, similarity: float) -> DataFrame:
    """Edges ``(a, b)`` that connect all pairs of ``signed (id, signature)`` that may be similar."""
    needed = least_matches(similarity)
    width = 2 * ROWS
    bands = signed.select("id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("signature", k * width + 1, F.lit(width))))).alias("band", "bucket"))
    sizes = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = bands.select("id", "bucket").join(sizes, "bucket").join(signed, "id")

    def compare(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint16).reshape(-1, VALUES)

        def linked(i: int, others: np.ndarray) -> np.ndarray:
            alive, matches = np.arange(len(others)), np.zeros(len(others), np.int32)
            for n, least in needed.items():
                part = slice(n - STEP, n)
                matches = matches + (values[others[alive], part] == values[i, part]).sum(axis=1)
                alive, matches = alive[matches >= least], matches[matches >= least]
            hit = np.zeros(len(others), bool)
            hit[alive] = True
            return hit

        edges = np.array(forest(len(ids), linked), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[edges[:, 0]], "b": ids[edges[:, 1]]})

    return (_blocks(met, f"ceil(size / {BUCKET})").select("bucket", "low", "high", "id", "signature")
            .groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long"))


def verify(group: pa.Table, words: int, similarity: float) -> pa.Table:
    """Exact links among the texts of a group: documents linked to each text, and a forest.

    If the group consists of two blocks, pairs inside one block are left to
    the group of that block alone.
    """
    parts = [shingles(*text_bytes(part["text"]), words)
             for part in slices(group.select(["text"]).combine_chunks().to_batches(), "text")]
    grams = np.concatenate([part for part, _ in parts])
    row = np.repeat(np.arange(len(group)), np.concatenate([np.diff(cuts) for _, cuts in parts]))
    order = np.lexsort((row, grams))
    grams, row = grams[order], row[order]
    new = np.concatenate([[True], (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])])
    grams, row = grams[new], row[new]
    sizes = np.bincount(row, minlength=len(group))
    column = np.cumsum(np.concatenate([[0], grams[1:] != grams[:-1]]))
    common = np.zeros((len(group), len(group)), np.float32)
    wide = 4096
    for start in range(0, int(column[-1]) + 1, wide):
        low, high = np.searchsorted(column, [start, start + wide])
        part = np.zeros((len(group), wide), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        common += part @ part.T
    links = np.empty(common.shape, bool)
    for i, shared in enumerate(common):
        links[i] = shared >= similarity * (sizes[i] + sizes - shared) - 1e-9
    np.fill_diagonal(links, False)
    block = group["block"].to_numpy()
    if group["low"][0] != group["high"][0]:
        links &= block[:, None] != block[None, :]
    ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
    parent = ids.copy()
    edges = forest(len(ids), lambda i, others: links[i, others])
    for i, j in edges:
        parent[j] = ids[i]
    return pa.table({"id": ids, "links": links @ copies, "parent": parent})


def near_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose sets of ``words``-grams have
    a Jaccard index of at least ``similarity`` with the document's own. A
    class holds all documents that such links connect, and is named by its
    smallest key. A text of fewer words has one shorter n-gram; texts without
    any word, null included, are copies of each other. Keys are integers
    without repeats; other columns are ignored.
    """
    bodies = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))

    def sign(batches):
        for batch in slices(batches, "text"):
            grams, cuts = shingles(*text_bytes(batch["text"]), words)
            values = signatures(grams, cuts)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(set_hashes(grams, cuts)), pa.array([v.tobytes() for v in values], pa.binary())],
                ["id", "grams", "signature"])

    ensure_checkpoint_dir(docs.sparkSession)
    signed = bodies.mapInArrow(sign, "id long, grams long, signature binary").checkpoint()
    kinds = signed.groupBy("grams").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = signed.select("id", "grams").join(kinds, "grams").select("id", "first", "copies").checkpoint()
    firsts = members.where("id = first").select("id", "copies")

    groups = components(candidates(signed.join(firsts, "id", "left_semi").select("id", "signature"), similarity))
    sized = (groups.join(firsts, "id").join(bodies, "id")
             .withColumn("size", F.greatest(F.length("text") / 6, F.lit(GROUP / TEXTS))))
    totals = sized.groupBy("component").agg(F.sum("size").alias("total"))
    verified = (_blocks(sized.join(totals, "component"), f"ceil((total + 1) / {GROUP})")
                .select("component", "low", "high", "block", "id", "copies", "text")
                .groupBy("component", "low", "high")
                .applyInArrow(lambda group: verify(group, words, similarity), "id long, links long, parent long")
                .checkpoint())
    links = verified.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(verified.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    found = links.join(classes, "id", "left").withColumnRenamed("id", "first")
    return members.join(found, "first", "left").select(
        F.col("id").alias(key), F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def set_hashes(grams: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A hash of each text's set of n-grams, whatever their order and repeats."""
    row = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    total = np.zeros(len(cuts) - 1, np.uint64)
    np.add.at(total, row[new], mix(grams[new] + np.uint64(1)))
    return mix(total).view(np.int64)


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the document with the smallest key stays."""
    kept = near_classes(docs, key, text).where(F.col(key) == F.col("class_id")).select(key)
    return docs.join(kept, key, "left_semi")
