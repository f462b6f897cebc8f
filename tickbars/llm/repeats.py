"""Remove long passages that occur more than once, found by suffix sorting.

A passage of ``width`` bytes is a repeat if it also starts anywhere else in
the corpus, the same text included. Sorting every suffix of a large corpus
is out of reach, so only suffixes that can share a repeat are compared:

1. Each window of ``width`` bytes has an anchor: its piece of ``PIECE``
   bytes with the smallest hash, the leftmost on ties. Equal windows have
   equal anchors at the same offset, and neighbouring windows mostly share
   one, so there is about one anchor to 80 bytes. Every window that holds an
   anchor lies inside the anchor's surroundings.
2. Anchors meet by the hash of their piece. Where whole surroundings are
   equal, all of them repeat; one of each kind stays for comparison.
3. The different surroundings of a piece are compared by sorting their
   suffixes deep-shallow: multikey quicksort up to a few bytes, then a blind
   trie for each group with a longer common prefix. Suffixes that start left of
   the anchor follow from that order. The longest common prefix with a
   neighbour tells how far a repeat reaches.

Spans found are joined back to the texts, merged and cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.text import SpanHashes, slices, text_bytes
from tickbars.operators.ranking import ensure_checkpoint_dir

PIECE = 40
SHALLOW = 16

ANCHOR_SCHEMA = "key long, around long, id long, at int, before int, after int"


def anchors(data: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Text number, place, bytes before and after, and hashes of piece and surroundings, of each anchor."""
    n = len(data) - width + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.int64, np.int64))
    hashes = SpanHashes(data)
    pieces = hashes.every(PIECE)
    bits = np.uint64(max(len(pieces) - 1, 1).bit_length())
    low = np.arange(len(pieces), dtype=np.uint64)
    least, span = ((pieces >> bits) << bits) | low, 1  # the place in the low bits breaks ties
    choices = width - PIECE + 1
    while span * 2 <= choices:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < choices:
        least = np.minimum(least[: len(least) - (choices - span)], least[choices - span :])
    where = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.zeros(n + 1, np.int32)  # windows that lie inside one text
    sizes = np.diff(bounds)
    long = sizes >= width
    np.add.at(whole, bounds[:-1][long], 1)
    np.add.at(whole, bounds[1:][long] - width + 1, -1)
    where = where[np.cumsum(whole[:n]).astype(bool)]
    where = where[np.concatenate([[True], where[1:] != where[:-1]])] if len(where) else where
    text = np.searchsorted(bounds, where, side="right") - 1
    before = np.minimum(width - PIECE, where - bounds[text])
    after = np.minimum(width, bounds[text + 1] - where)
    around = hashes(where - before, where + after) + before.astype(np.uint64)
    return text, where - bounds[text], before, after, pieces[where].view(np.int64), around.view(np.int64)


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


class BlindTrie:
    """Orders strings with long common prefixes; nodes hold only branching depths and bytes.

    A new string first follows its bytes at the branching depths without
    looking at those between, is compared once with the string found there,
    and then branches off at the first difference.
    """

    def __init__(self, strings: list[bytes], members: list[int]):
        self.strings, self.root = strings, [members[0]]  # a leaf: members with the same string
        for m in members[1:]:
            self._insert(m)

    def _insert(self, member: int) -> None:
        text, node = self.strings[member], self.root
        while isinstance(node, tuple):
            depth, branches = node
            byte = text[depth] if depth < len(text) else -1
            node = branches[byte] if byte in branches else next(iter(branches.values()))
        other = self.strings[node[0]]
        common = common_prefix(text, other)
        if common == len(text) == len(other):
            node.append(member)
            return
        parent, place, node = None, None, self.root
        while isinstance(node, tuple) and node[0] < common:
            parent, place = node[1], text[node[0]]
            node = parent[place]
        byte = text[common] if common < len(text) else -1
        if isinstance(node, tuple) and node[0] == common:
            node[1][byte] = [member]
            return
        branch = (common, {other[common] if common < len(other) else -1: node, byte: [member]})
        if parent is None:
            self.root = branch
        else:
            parent[place] = branch

    def ordered(self) -> list[tuple[int, int]]:
        """Members in order, each with its common prefix with the one before (-1: the first)."""
        out: list[tuple[int, int]] = []
        stack: list[tuple[object, int]] = [(self.root, -1)]
        while stack:
            node, common = stack.pop()
            if isinstance(node, tuple):
                depth, branches = node
                first, *rest = sorted(branches)
                stack += [(branches[b], depth) for b in reversed(rest)]
                stack.append((branches[first], common))
            else:
                out.append((node[0], common))
                out += [(m, len(self.strings[m])) for m in node[1:]]
        return out


def sort_suffixes(strings: list[bytes], members: list[int], depth: int = 0) -> list[tuple[int, int]]:
    """Members in the order of their strings, each with its common prefix with the one before.

    Multikey quicksort splits by one byte at a time up to ``SHALLOW`` bytes;
    what still stands together then goes through a blind trie. Groups of a
    few strings go there at once.
    """
    out: list[tuple[int, int]] = []
    stack = [(members, depth)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= 8 or depth >= SHALLOW:
            found = BlindTrie(strings, group).ordered()
        else:
            byte = [strings[m][depth] if depth < len(strings[m]) else -1 for m in group]
            pivot = sorted((byte[0], byte[len(byte) // 2], byte[-1]))[1]
            low = [m for m, b in zip(group, byte, strict=True) if b < pivot]
            same = [m for m, b in zip(group, byte, strict=True) if b == pivot]
            high = [m for m, b in zip(group, byte, strict=True) if b > pivot]
            if pivot >= 0:
                stack += [(high, depth)] * bool(high) + [(same, depth + 1)] + [(low, depth)] * bool(low)
                continue
            stack += [(high, depth)] * bool(high)  # the strings that end here are equal
            found = [(same[0], -1), *((m, depth) for m in same[1:])]
        if out:
            found[0] = (found[0][0], common_prefix(strings[out[-1][0]], strings[found[0][0]]))
        out += found
    return out


def covered(groups: list[list[bytes]], before: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes left and right of its anchor each text repeats from another of its group; 0 and 0 if none.

    A group holds the different surroundings of one piece; ``before`` counts
    the bytes ahead of the anchor of each text, group after group. The suffixes
    from the anchors on are sorted deep-shallow. Those that start one byte
    further left are then in order by that byte, and by the order so far on
    ties; their common prefixes are one byte longer than the shortest between
    them before. So each step to the left takes one pass over all groups.
    """
    texts = [t for group in groups for t in group]
    order, common, first = [], [], 0
    for group in groups:
        suffixes = [t[before[first + i] :] for i, t in enumerate(group)]
        found = sort_suffixes(suffixes, list(range(len(group))))
        order += [first + m for m, _ in found]
        common += [0, *(c for _, c in found[1:])]
        first += len(group)
    order, common = np.array(order), np.array(common, np.int32)
    data = np.frombuffer(b"".join(texts), np.uint8)
    anchor = np.cumsum([0, *map(len, texts[:-1])]) + before
    left, right = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for start in range(width - PIECE + 1):
        longest = np.maximum(common, np.append(common[1:], 0))
        hit = longest >= width
        members = order[hit]
        left[members], right[members] = start, np.maximum(right[members], longest[hit] - start)
        place = np.flatnonzero(before[order] > start)
        if not len(place):
            break
        byte = data[anchor[order[place]] - start - 1]
        by_byte = np.argsort(byte, kind="stable")
        place, byte = place[by_byte], byte[by_byte]
        between = np.stack([place[:-1] + 1, place[1:] + 1], axis=1).ravel()
        least = np.minimum.reduceat(np.append(common, 0), between)[::2] if len(between) else common[:0]
        common = np.zeros(len(place), np.int32)
        common[1:] = np.where(byte[1:] == byte[:-1], least + 1, 0)
        order = order[place]
    return left, right


def repeated_spans(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """Spans ``(id, start, end)`` of bytes that lie in repeated windows; they may overlap."""
    bodies = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))

    def find(batches):
        for batch in slices(batches, "text"):
            row, at, before, after, piece, around = anchors(*text_bytes(batch["text"]), width)
            ids = batch["id"].take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(around), ids, *(pa.array(x.astype(np.int32)) for x in (at, before, after))],
                ["key", "around", "id", "at", "before", "after"])

    same_piece, same_around = Window.partitionBy("key"), Window.partitionBy("key", "around")
    met = (bodies.mapInArrow(find, ANCHOR_SCHEMA)
           .withColumn("copies", F.count(F.lit(1)).over(same_around))
           .withColumn("first", F.row_number().over(same_around.orderBy("id", "at")) == 1)
           .withColumn("all", F.count(F.lit(1)).over(same_piece))
           .where("all > 1"))
    ensure_checkpoint_dir(docs.sparkSession)
    met = met.checkpoint()
    whole = met.where("copies > 1").select("id", (F.col("at") - F.col("before")).alias("start"),
                                           (F.col("at") + F.col("after")).alias("end"))
    rest = met.where("first AND all > copies").join(bodies, "id").select(
        "key", "id", "at", "before",
        F.expr("substring(CAST(text AS BINARY), at - before + 1, before + after)").alias("around"))

    def compare(batches):
        for groups in _groups(batches):
            ids, at, before = (np.concatenate([g[c] for g in groups]) for c in ("id", "at", "before"))
            left, right = covered([g["around"] for g in groups], before, width)
            hit = right > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[hit]), *(pa.array(x[hit].astype(np.int32)) for x in (at - left, at + right))], ["id", "start", "end"])

    parts = rest.repartition("key").sortWithinPartitions("key")
    return whole.unionByName(parts.mapInArrow(compare, "id long, start int, end int"))


def _groups(batches, rows: int = 20_000):
    """Lists of whole groups of rows with the same key, of about ``rows`` rows together."""
    held, ready, size = None, [], 0
    for batch in batches:
        columns, keys = batch.to_pydict(), np.asarray(batch["key"])
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)] if len(keys) else []
        for start, end in zip(cuts, cuts[1:], strict=False):
            part = {c: v[start:end] for c, v in columns.items()}
            if held and held["key"][0] == part["key"][0]:
                for c, v in part.items():
                    held[c] += v
                continue
            if held and len(held["key"]) > 1:
                ready.append(held)
                size += len(held["key"])
            if size >= rows:
                yield ready
                ready, size = [], 0
            held = part
    if held and len(held["key"]) > 1:
        ready.append(held)
    if ready:
        yield ready


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and the number of maximal runs they form."""
    kept, end, runs = [], 0, 0
    for start, stop in sorted(spans):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
        end = max(end, stop)
    return b"".join([*kept, text[end:]]), runs


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 200, readable: bool = False) -> DataFrame:
    """Each text without every byte that lies in a repeated passage of ``width`` bytes.

    Returns ``key``, ``kept`` (binary UTF-8, which may be cut inside a
    character; ``readable`` leaves such a character out), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed
    runs). Passages are judged on the texts as they come, so all copies go.
    Keys are integers without repeats; a null text counts as empty.
    """
    spans = (repeated_spans(docs, key, text, width)
             .groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    bodies = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("text"))

    def apply(batches):
        for batch in slices(batches, "text"):
            rows = []
            for i, body, found in zip(*(batch[c].to_pylist() for c in ("id", "text", "spans")), strict=True):
                body = (body or "").encode()
                kept, runs = cut(body, [(s["start"], s["end"]) for s in found or ()])
                removed = len(body) - len(kept)
                rows.append((i, kept.decode(errors="ignore").encode() if readable else kept, len(body), removed, runs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _CUT.types, strict=True)], _CUT.names)

    out = bodies.join(spans, "id", "left").mapInArrow(
        apply, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.withColumnRenamed("id", key)


_CUT = pa.schema([("id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                  ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 200) -> DataFrame:
    """The rows of ``docs`` with the repeated passages cut out of their text; rows with nothing left go.

    Bytes of a character that a cut leaves incomplete go too. A column
    ``n_chars`` is counted anew.
    """
    cuts = remove_repeats(docs, key, text, width, readable=True).where("n_removed > 0").select(F.struct(F.col(key).alias("id"), "kept").alias("cut"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # so that no column of theirs can clash
    joined = rows.join(cuts, F.col(f"row.{key}") == F.col("cut.id"), "left").where("cut IS NULL OR length(cut.kept) > 0")
    kept = F.when(F.col("cut").isNull(), F.col(f"row.{text}")).otherwise(F.col("cut.kept").cast("string"))
    left = joined.select(*[kept.alias(text) if c == text else F.col(f"row.{c}") for c in docs.columns])
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def kept_digests(docs: DataFrame, width: int = 200) -> DataFrame:
    """Sizes, removed bytes and the SHA-256 of what stays of each document."""
    return remove_repeats(docs, width=width).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
