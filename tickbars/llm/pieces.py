"""Encode texts into the pieces of a SentencePiece model, and decode them back.

Encoding is a Viterbi search over the pieces that spell a text. Pieces never
run from one word into the next, so each different word is solved once; long
words are cut further where no piece holds both neighbouring characters. Words
of equal length advance together, byte by byte. Hashes of their substrings
probe the sorted hashes of all pieces, and the last piece of the best path to
each prefix is kept as a back pointer.

In a byte-pair model the scores only order the merges, so their sum does not
rank paths. What counts is whether two pieces may stand side by side, that is,
whether merging would have left them apart (``Vocabulary.apart``). Exactly one
path has only such neighbours: the model's own encoding. Characters without a
piece become byte pieces, so decoding restores every text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickbars.llm.text import SpanHashes, mix, slices, text_bytes

#: Slices of text whose new words are solved together.
TOGETHER = 8
#: Different words whose pieces a task remembers, and places for pairs of neighbours.
REMEMBER, PAIRS = 1_000_000, 1 << 20
#: Rows decoded together.
DECODE_ROWS = 256
#: Bytes from which a word is cut where no piece can cross.
LONG = 64
_SIEVE = np.uint64((1 << 20) - 1)
_NEVER = np.iinfo(np.int64).max


def halves(piece: str, rank: dict[str, int]) -> tuple[str, str] | None:
    """The two parts whose merge makes a piece; none if merging does not lead to it."""
    parts = list(piece)
    while len(parts) > 2:
        joined = [rank.get(a + b, _NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        if (least := min(joined)) == _NEVER:
            return None
        at = joined.index(least)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return tuple(parts) if len(parts) == 2 else None


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a model, with a space for the sign that marks one; small enough for every task."""

    keys: np.ndarray  # sorted hashes of the normal pieces
    ids: np.ndarray
    sieve: np.ndarray  # whether any piece's hash ends in these bits
    longest: int
    rank: np.ndarray  # of each id, when it is merged; -1: a single character
    left: np.ndarray  # the parts that each id is merged from
    right: np.ndarray
    byte_ids: np.ndarray  # id of the piece of each byte
    spelling: np.ndarray  # bytes of all pieces, one after the other
    bounds: np.ndarray
    inside: np.ndarray  # sorted hashes of two characters that stand side by side in some piece

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a byte-pair SentencePiece model that has byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        spelled, normal, byte_ids = [], {}, np.zeros(256, np.int32)
        for i in range(n):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                spelled.append(bytes([int(piece[3:5], 16)]))
                byte_ids[spelled[-1][0]] = i
            elif model.is_control(i) or model.is_unknown(i):
                spelled.append(b"")
            else:
                piece = piece.replace("▁", " ")
                spelled.append(piece.encode())
                normal[piece] = i
        order = sorted((p for p in normal if len(p) > 1), key=lambda p: -model.get_score(normal[p]))
        ranks = {p: k for k, p in enumerate(order)}
        rank, left, right = np.full(n, -1, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for piece, k in ranks.items():
            i = normal[piece]
            if parts := halves(piece, ranks):
                if all(p in normal for p in parts):
                    rank[i], left[i], right[i] = k, normal[parts[0]], normal[parts[1]]
                    continue
            del normal[piece]
        data, bounds = text_bytes(pa.array(spelled, pa.binary()))
        ids = np.array(sorted(normal.values()), np.int64)
        keys = SpanHashes(data)(bounds[ids], bounds[ids + 1])
        by_key = np.argsort(keys)
        sieve = np.zeros(int(_SIEVE) + 1, bool)
        sieve[(keys & _SIEVE).astype(np.int64)] = True
        neighbours = sorted({(a + b).encode() for piece in normal for a, b in zip(piece, piece[1:], strict=False)})
        letters, ends = text_bytes(pa.array(neighbours, pa.binary()))
        return cls(keys[by_key], ids[by_key], sieve, int(np.diff(bounds)[ids].max()), rank, left, right, byte_ids,
                   data.copy(), bounds, np.sort(SpanHashes(letters)(ends[:-1], ends[1:])))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Ids of the pieces with these hashes, -1 for none."""
        out = np.full(keys.shape, -1, np.int64)
        likely = np.nonzero(self.sieve[(keys & _SIEVE).astype(np.int64)])  # spares most searches
        keys = keys[likely]
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        out[likely] = np.where(self.keys[at] == keys, self.ids[at], -1)
        return out

    def joined(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """When two pieces merge into one, never if no piece is spelled like both."""
        sizes = np.stack([self.bounds[first + 1] - self.bounds[first], self.bounds[second + 1] - self.bounds[second]], 1)
        ends = np.cumsum(sizes.ravel())
        begin = np.stack([self.bounds[first], self.bounds[second]], 1).ravel() - (ends - sizes.ravel())
        data = self.spelling[np.repeat(begin, sizes.ravel()) + np.arange(ends[-1])] if len(ends) else self.spelling[:0]
        found = self.find(SpanHashes(data)(ends[1::2] - sizes.sum(axis=1), ends[1::2]))
        return np.where(found >= 0, self.rank[found], _NEVER)

    def apart(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging leaves each pair of pieces as it is.

        Goes back in time over the symbols that met at the border: undo
        whichever was merged last, and see whether the two symbols that stood
        there before would have merged first. On equal ranks the left one does.
        """
        good = np.ones(len(first), bool)
        rows, a, b = np.arange(len(first)), first, second
        next_a = next_b = np.full(len(first), _NEVER)
        while len(rows):
            merge = self.joined(a, b)
            crossed = (merge < next_a) & (merge <= next_b) & (merge < _NEVER)
            good[rows[crossed]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            undo_a = rank_a > rank_b
            more = ~crossed & (np.maximum(rank_a, rank_b) >= 0)
            next_a, next_b = np.where(undo_a, rank_a, next_a)[more], np.where(undo_a, next_b, rank_b)[more]
            a, b = np.where(undo_a, self.right[a], a)[more], np.where(undo_a, b, self.left[b])[more]
            rows = rows[more]
        return good

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        """The texts spelled by each list of ids."""
        sizes = self.bounds[ids + 1] - self.bounds[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.spelling[np.repeat(self.bounds[ids] - ends[:-1], sizes) + np.arange(ends[-1])].tobytes()
        cuts = ends[bounds]
        return [data[a + 1 : b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]  # without the leading space


class Encoder:
    """Encodes batches of texts and remembers the words it has solved."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pairs, self.apart = np.full(PAIRS, -1, np.int64), np.zeros(PAIRS, bool)
        self._forget()

    def _forget(self) -> None:
        self.words, self.at = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def encode(self, batches: list[pa.Array]) -> list[tuple[np.ndarray, np.ndarray]]:
        """All piece ids, and the bounds of each text's, for each array of texts.

        New words of all arrays are solved together.
        """
        if len(self.words) > REMEMBER:
            self._forget()
        read = [self._read(texts) for texts in batches]
        self._learn(*(np.concatenate([x[k] for x in read]) for k in (2, 3, 4)))
        out = []
        for hashes, bounds, *_ in read:
            place = np.searchsorted(self.words, hashes)
            sizes, at = self.sizes[place], self.at[place]
            total = np.concatenate([[0], np.cumsum(sizes)])
            out.append((self.ids[np.repeat(at - total[:-1], sizes) + np.arange(total[-1])], total[bounds]))
        return out

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Hashes of all words, the bounds of each text's; hashes, lengths and letters of the new ones."""
        empty = pa.scalar(b"", pa.large_binary())
        spaced = pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), pc.fill_null(texts.cast(pa.large_binary()), b""), empty)
        data, bounds = text_bytes(spaced)
        space = data == 32
        first = space.copy()  # a word starts at a space after another character, and with each text
        first[1:] &= ~space[:-1]
        first[bounds[:-1]] = True
        spans = SpanHashes(data)
        self._cut(data, first, spans)
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        hashes = spans(starts, ends)
        new, index = np.unique(hashes, return_index=True)
        index = index[~np.isin(new, self.words, assume_unique=True)]
        lengths = ends[index] - starts[index]
        letters = data[np.repeat(starts[index] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]
        return hashes, np.append(np.searchsorted(starts, bounds[:-1]), len(starts)), hashes[index], lengths, letters

    def _cut(self, data: np.ndarray, first: np.ndarray, spans: SpanHashes) -> None:
        """Mark more starts in long words, such as texts without spaces: between characters that no piece holds side by side."""
        sizes = np.diff(np.append(np.flatnonzero(first), len(data)))
        if not (sizes > LONG).any():
            return
        letters = np.flatnonzero(np.repeat(sizes > LONG, sizes) & (data & 0xC0 != 0x80))
        before, after = letters[:-1], letters[1:]
        before, after = before[~first[after]], after[~first[after]]
        lead = data[after]
        found = spans(before, after + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0))
        known = self.vocabulary.inside
        first[after[known[np.minimum(np.searchsorted(known, found), len(known) - 1)] != found]] = True

    def _may_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """``Vocabulary.apart``, remembered for the pairs met last; anything may follow a byte or the start (-1)."""
        pair = first * len(self.vocabulary.rank) + second
        place = (mix(pair.astype(np.uint64)) & np.uint64(PAIRS - 1)).astype(np.int64)
        good = np.where(self.pairs[place] == pair, self.apart[place], True)
        new = np.flatnonzero((self.pairs[place] != pair) & (first >= 0))
        if len(new):
            good[new] = self.vocabulary.apart(first[new], second[new])
            self.pairs[place[new]] = -1
            self.apart[place[new]], self.pairs[place[new]] = good[new], pair[new]
        return good

    def _solve(self, data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The piece that ends at each byte of each word, and which of them are on the best path.

        ``data`` holds words of equal length, one after the other.
        """
        known, hashes = self.vocabulary, SpanHashes(data)
        starts = np.arange(0, len(data), length)
        n = len(starts)
        size, piece = np.ones((length + 1, n), np.int64), np.full((length + 1, n), -1, np.int64)
        normal = np.full((length + 1, n), -1, np.int64)  # the last piece, -1 if it is a byte
        for end in range(1, length + 1):
            piece[end] = known.byte_ids[data[starts + end - 1]]
            begin = np.arange(max(0, end - known.longest), end)
            found = known.find(hashes(starts + begin[:, None], starts + end))
            at, word = np.nonzero(found >= 0)
            found, at = found[at, word], begin[at]
            good = self._may_follow(normal[at, word], found)
            found, at, word = found[good], at[good], word[good]
            size[end, word], piece[end, word], normal[end, word] = end - at, found, found
        ends = np.zeros((n, length + 1), bool)
        rows, here = np.arange(n), np.full(n, length)
        while len(rows):
            ends[rows, here] = True
            here = here - size[here, rows]
            rows, here = rows[here > 0], here[here > 0]
        return piece.T, ends

    def _learn(self, hashes: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> None:
        hashes, index = np.unique(hashes, return_index=True)
        starts, lengths = (np.cumsum(lengths) - lengths)[index], lengths[index]
        words, at, sizes, ids, total = [self.words], [self.at], [self.sizes], [self.ids], len(self.ids)
        for length in np.unique(lengths):
            group = np.flatnonzero(lengths == length)
            letters = data[(starts[group, None] + np.arange(length)).ravel()]
            piece, last = self._solve(letters, int(length))
            count = last.sum(axis=1)
            words.append(hashes[group])
            sizes.append(count)
            at.append(total + np.cumsum(count) - count)
            ids.append(piece[last].astype(np.int32))
            total += int(count.sum())
        order = np.argsort(merged := np.concatenate(words))
        self.words, self.at, self.sizes = merged[order], np.concatenate(at)[order], np.concatenate(sizes)[order]
        self.ids = np.concatenate(ids)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``pieces`` (array of ids) of each row, in the order of the rows.

    A null or empty text is one piece, a space.
    """
    vocabulary = Vocabulary.load(model_file)
    kept = [f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep]

    def run(batches):
        encoder = Encoder(vocabulary)
        for group in batched(slices(batches, "_text"), TOGETHER):
            for batch, (ids, bounds) in zip(group, encoder.encode([x["_text"] for x in group]), strict=True):
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), lists], [*keep, "pieces"])

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, ", ".join([*kept, "pieces array<int>"]))


def decode_pieces(encoded: DataFrame, model_file: str, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """Add ``text``, the text that each row's pieces spell. A null list gives an empty text."""
    vocabulary = Vocabulary.load(model_file)

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), DECODE_ROWS):
                part = batch.slice(start, DECODE_ROWS)
                sizes = pc.fill_null(pc.list_value_length(part[pieces]), 0).to_numpy()
                texts = vocabulary.decode(part[pieces].flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*part.schema.names, text])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(text, T.StringType())]))
