"""Align the tokens of two tokenizers, and count which tokens stand for the same text.

Both tokenizers cut the same bytes. Wherever tokens of both end at one place,
a group ends; inside it, every token overlaps some of the other side. Each pair
of overlapping tokens is a link. Over all texts, the links of each pair of ids
are counted, which tells how often one tokenizer's token stands for the other's.

The texts are encoded once. A first pass over the ids finds the different pairs,
which get places in arrays without gaps by a minimal perfect hash. Tasks count
their links in dense arrays and sum these as a tree. A second pass aligns the
texts again and looks up the counts. Arrays hold at most ``BLOCK`` slices of pairs at once;
where there are more, the passes run once for each block of them, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.config import fresh_dir
from tickbars.llm.pair_index import SLICE, PairIndex, build, slice_of
from tickbars.llm.text import slices

#: Slices of the pair index held in memory at once, 4 million pairs on average.
BLOCK = 64
#: Arrays added up by one task of the tree.
FAN = 16
#: Different pairs a task holds back before it passes them on.
HOLD = 1 << 21
_PAIR_BITS = 32
_ENCODED = "a binary, b binary"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokens:
    """The bytes of each id, end to end, with their bounds."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        digits = [str(i).encode() for i in range(len(tokens))]
        self.digits = np.zeros((len(tokens), max(map(len, digits), default=1) + 1), np.uint8)
        self.digit_counts = np.array([len(d) for d in digits], np.int64)
        for i, d in enumerate(digits):
            self.digits[i, : len(d)] = list(d)

    def spell(self, ids: np.ndarray) -> bytes:
        """The joined bytes of the tokens."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.data[at].tobytes()


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """A byte-level BPE tokenizer file (JSON) as ``(encode, tokens)``; special tokens are ordinary text to it."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Bytes that do not print have letters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids do not follow the order of merges")
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return encoding.encode_ordinary, Tokens(table)


@lru_cache(maxsize=2)
def piece_encoder(path: str):
    """A SentencePiece model as ``(encode, tokens)``; it puts a space before each text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model))]
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return model.encode, Tokens(table)


def _encode_texts(batches: Iterator[pa.RecordBatch], keep: list[str], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    (encode_a, tokens_a), (encode_b, tokens_b) = byte_encoder(path_a), piece_encoder(path_b)
    types = [np.min_scalar_type(len(t.sizes)).newbyteorder("<") for t in (tokens_a, tokens_b)]
    for batch in slices(batches, "_text"):
        sides = [], []
        for text in batch["_text"].to_pylist():
            a = b = np.zeros(0, np.int64)
            if text:
                spaced = " " + text
                a, b = np.array(encode_a(spaced), np.int64), np.array(encode_b(text), np.int64)
                whole = spaced.encode()
                if tokens_a.spell(a) != whole or tokens_b.spell(b) != whole:
                    a = b = np.zeros(0, np.int64)
            for side, ids, kind in zip(sides, (a, b), types, strict=True):
                side.append(ids.astype(kind).tobytes())
        yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], *[pa.array(s, pa.binary()) for s in sides]], [*keep, "a", "b"])


class Aligned:
    """The links of a batch of encoded texts: ``pair`` of each link, and the bounds of each text's tokens and links."""

    def __init__(self, batch: pa.RecordBatch, tokens_a: Tokens, tokens_b: Tokens):
        self.a, self.bounds_a = _ids(batch["a"], tokens_a)
        self.b, self.bounds_b = _ids(batch["b"], tokens_b)
        ends_a, ends_b = np.cumsum(tokens_a.sizes[self.a]), np.cumsum(tokens_b.sizes[self.b])
        last = int(ends_a[-1]) if len(ends_a) else 0
        mark = np.zeros(last + 1, np.uint8)
        mark[ends_a] = 1
        mark[ends_b] |= 2
        ends = np.flatnonzero(mark)  # each stretch between two ends lies in one token of either side
        mark = mark[ends]
        self.in_a = np.cumsum(mark & 1) - (mark & 1)
        self.in_b = np.cumsum(mark >> 1) - (mark >> 1)
        self.pair = self.a[self.in_a] << _PAIR_BITS | self.b[self.in_b]
        both = mark == 3
        text_ends = np.concatenate([[0], ends_a])[self.bounds_a]
        self.bounds = np.searchsorted(ends, text_ends, side="right")
        groups = np.concatenate([[0], np.cumsum(both)])
        self.group_bounds = groups[self.bounds]
        # The group of a token is the number of groups that end before it.
        ended = groups[:-1]
        self.group_a = ended[np.flatnonzero(mark & 1)]
        self.group_b = ended[np.flatnonzero(mark >> 1)]

    def digests(self, tokens_a: Tokens, tokens_b: Tokens) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
        n_a, n_b = len(self.a), len(self.b)
        before_b = np.searchsorted(self.group_b, self.group_a, side="left")
        before_a = np.searchsorted(self.group_a, self.group_b, side="right")
        place_a, place_b = np.arange(n_a) + before_b, np.arange(n_b) + before_a
        width = max(tokens_a.digits.shape[1], tokens_b.digits.shape[1])
        cells, sizes = np.zeros((n_a + n_b, width), np.uint8), np.zeros(n_a + n_b, np.int64)
        for tokens, ids, place, group, stop in ((tokens_a, self.a, place_a, self.group_a, b"|"), (tokens_b, self.b, place_b, self.group_b, b";")):
            cells[place, : tokens.digits.shape[1]] = tokens.digits[ids]
            counts = tokens.digit_counts[ids]
            last = np.append(group[1:] != group[:-1], True) if len(group) else np.zeros(0, bool)
            cells[place, counts] = np.where(last, stop[0], ord(","))
            sizes[place] = counts + 1
        flat = cells[np.arange(width) < sizes[:, None]].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[self.bounds_a + self.bounds_b]
        return [hashlib.sha256(flat[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def _ids(column: pa.Array, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    kind = np.min_scalar_type(len(tokens.sizes)).newbyteorder("<")
    values = column.to_pylist()
    bounds = np.concatenate([[0], np.cumsum([len(v) for v in values])]) // kind.itemsize
    return np.frombuffer(b"".join(values), kind).astype(np.int64), bounds.astype(np.int64)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values between each two bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def _different_pairs(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    tokens_a, tokens_b = byte_encoder(path_a)[1], piece_encoder(path_b)[1]
    held = np.zeros(0, np.int64)
    for batch in slices(batches, "a"):
        held = np.union1d(held, Aligned(batch, tokens_a, tokens_b).pair)
        if len(held) > HOLD:
            yield pa.RecordBatch.from_arrays([pa.array(held)], ["pair"])
            held = held[:0]
    yield pa.RecordBatch.from_arrays([pa.array(held)], ["pair"])


def _index_slice(table: pa.Table) -> pa.Table:
    """The index of the pairs of one slice."""
    sizes, kept, keys = build(table["pair"].to_numpy())
    return pa.table({"slice": table["slice"][:1], "sizes": pa.array([sizes], pa.list_(pa.int64())),
                     "kept": [np.packbits(kept).tobytes()], "keys": [keys.tobytes()]})


def _load(slice_count: int, rows: list) -> PairIndex:
    return PairIndex(slice_count, ((r["slice"], list(r["sizes"]), np.unpackbits(
        np.frombuffer(r["kept"], np.uint8), count=sum(r["sizes"])).astype(bool), np.frombuffer(r["keys"], np.int64)) for r in rows))


def _count_links(batches: Iterator[pa.RecordBatch], index, path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """The links of a task's texts, as one dense array for each slice."""
    tokens_a, tokens_b = byte_encoder(path_a)[1], piece_encoder(path_b)[1]
    index = index.value
    counts = np.zeros(len(index.keys), np.int64)
    for batch in slices(batches, "a"):
        pairs, n = np.unique(Aligned(batch, tokens_a, tokens_b).pair, return_counts=True)
        at = index.find(pairs)
        counts[at[at >= 0]] += n[at >= 0]
    task = TaskContext.get().partitionId()
    for i, j, number in zip(index.bounds[:-1].tolist(), index.bounds[1:].tolist(), index.ids, strict=True):
        if counts[i:j].any():
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([task]), pa.array([counts[i:j].tobytes()], pa.binary())],
                                             ["slice", "part", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(v.as_buffer(), np.int64) for v in table["counts"])
    return pa.table({"slice": table["slice"][:1], "part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def _tree_sum(vectors: DataFrame, parts: int) -> DataFrame:
    """One array a slice: arrays are added up ``FAN`` at a time."""
    while True:
        parts = -(-parts // FAN)
        vectors = vectors.withColumn("part", F.floor(F.col("part") / FAN)).groupBy("slice", "part").applyInArrow(
            _add, "slice long, part long, counts binary")
        if parts <= 1:
            return vectors


def _best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The highest count of each id of the second tokenizer, slice by slice."""
    for batch in batches:
        for keys, counts in zip(batch["keys"], batch["counts"], strict=True):
            keys, counts = np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int64)
            ids, at = np.unique(keys & ((1 << _PAIR_BITS) - 1), return_inverse=True)
            top = np.zeros(len(ids), np.int64)
            np.maximum.at(top, at, counts)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(top)], ["b_id", "top"])


def _look_up(batches: Iterator[pa.RecordBatch], keep: list[str], table, path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    """Align the texts again and add what the counts of this block say of their links."""
    tokens_a, tokens_b = byte_encoder(path_a)[1], piece_encoder(path_b)[1]
    index, counts, top = table.value
    best = counts == top[index.keys & ((1 << _PAIR_BITS) - 1)]
    for batch in slices(batches, "a"):
        links = Aligned(batch, tokens_a, tokens_b)
        pairs, back = np.unique(links.pair, return_inverse=True)
        at = index.find(pairs)
        n = np.where(at >= 0, counts[at] if len(counts) else 0, 0)[back]
        is_best = np.where(at >= 0, best[at] if len(counts) else False, False)[back]
        columns = {c: batch[c] for c in [*keep, "a", "b"]}
        columns["n_best"] = pa.array(np.asarray(batch["n_best"]) + _sums(is_best, links.bounds))
        columns["count_sum"] = pa.array(np.asarray(batch["count_sum"]) + _sums(n, links.bounds))
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _describe(batches: Iterator[pa.RecordBatch], keep: list[str], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    tokens_a, tokens_b = byte_encoder(path_a)[1], piece_encoder(path_b)[1]
    for batch in slices(batches, "a"):
        links = Aligned(batch, tokens_a, tokens_b)
        columns = {c: batch[c] for c in keep}
        for name, bounds in (("n_a", links.bounds_a), ("n_b", links.bounds_b), ("n_groups", links.group_bounds), ("n_links", links.bounds)):
            columns[name] = pa.array(np.diff(bounds).astype(np.int64))
        columns |= {"n_best": batch["n_best"], "count_sum": batch["count_sum"], "groups_sha256": pa.array(links.digests(tokens_a, tokens_b), pa.string())}
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def pair_counts(encoded: DataFrame, folder: str, path_a: str, path_b: str) -> tuple[int, DataFrame]:
    """Count the links of every pair of ids: the number of slices, and a row ``slice, sizes, kept, keys, counts`` of each."""
    spark = encoded.sparkSession
    found = encoded.select("a", "b").mapInArrow(lambda batches: _different_pairs(batches, path_a, path_b), "pair long")
    pairs = _stored(found.distinct(), f"{folder}/pairs")
    slice_count = -(-pairs.count() // SLICE) or 1
    sliced = pairs.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays(
        [b["pair"], pa.array(slice_of(b["pair"].to_numpy(), slice_count))], ["pair", "slice"]) for b in batches), "pair long, slice long")
    index = _stored(sliced.groupBy("slice").applyInArrow(_index_slice, "slice long, sizes array<long>, kept binary, keys binary"), f"{folder}/index")
    counted = None
    for start in range(0, slice_count, BLOCK):
        block = spark.sparkContext.broadcast(_load(slice_count, _block(index, start)))
        dense = encoded.select("a", "b").mapInArrow(lambda batches, block=block: _count_links(batches, block, path_a, path_b),
                                                    "slice long, part long, counts binary")
        total = _tree_sum(dense, encoded.rdd.getNumPartitions())
        counted = total if counted is None else counted.unionByName(total)
    return slice_count, _stored(index.join(counted.select("slice", "counts"), "slice"), f"{folder}/counts")


def _block(table: DataFrame, start: int) -> list:
    """The rows of one block of slices; their size is bounded by ``BLOCK`` times ``SLICE`` pairs on average."""
    return table.where(F.col("slice").between(start, start + BLOCK - 1)).collect()


def align(docs: DataFrame, path_a: str, path_b: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Align two tokenizers over all texts: one row a text with ``keep`` and what its tokens have in common.

    ``path_a`` names a byte-level BPE file, which encodes a space and the text; ``path_b`` a
    SentencePiece model, which adds that space itself. Returns ``n_a``, ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the commonest
    of its second id in all texts, ties included), ``count_sum`` (over links, how many links in all texts have the
    same pair) and ``groups_sha256``. Null and empty texts, and texts that one
    tokenizer cannot give back byte for byte, have zeros and ''. Repeated rows count as often as they stand.
    Other columns are ignored, whatever their names.
    """
    spark: SparkSession = docs.sparkSession
    folder, keep = fresh_dir(spark, "alignment"), list(keep)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    rows = docs.select(*keep, F.col(text).alias("_text"))
    encoded = _stored(rows.mapInArrow(lambda batches: _encode_texts(batches, keep, path_a, path_b), f"{kept}, {_ENCODED}"), f"{folder}/encoded")
    slice_count, counted = pair_counts(encoded, folder, path_a, path_b)
    top = np.zeros(len(piece_encoder(path_b)[1].sizes), np.int64)
    # At most one row for each id of the second tokenizer.
    for row in counted.select("keys", "counts").mapInArrow(_best, "b_id long, top long").groupBy("b_id").agg(F.max("top").alias("top")).collect():
        top[row["b_id"]] = row["top"]
    zero = F.lit(0).cast("long")
    rows = encoded.withColumns({"n_best": zero, "count_sum": zero})
    for start in range(0, slice_count, BLOCK):
        if start:  # the next block adds to what was found so far
            rows = _stored(rows, f"{folder}/before-{start}")
        found = sorted(_block(counted, start), key=lambda r: r["slice"])
        counts = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(r["counts"], np.int64) for r in found]])
        table = spark.sparkContext.broadcast((_load(slice_count, found), counts, top))
        rows = rows.mapInArrow(lambda batches, table=table: _look_up(batches, keep, table, path_a, path_b),
                               f"{kept}, {_ENCODED}, n_best long, count_sum long")
    return rows.mapInArrow(lambda batches: _describe(batches, keep, path_a, path_b),
                           f"{kept}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
