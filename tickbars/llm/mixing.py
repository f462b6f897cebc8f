"""Interleave sources so that every prefix of the mix keeps their target weights.

Pfair scheduling: a source of weight w must have its i-th block between slot
floor((i - 1) / w) and slot ceil(i / w). Giving each slot to the released block
with the earliest deadline keeps every source less than one block from its
exact share at all times, for any weights.

A block has one row, or more if the table has more rows than ``BLOCKS``, so that the
schedule stays small. The blocks of a large table are not laid end to end: the slots
are cut into frames, and a frame takes one row of each of its blocks in turn. Sources
so alternate row by row. Between the ends of a frame, a source's distance from its share
is a mean of distances below one block, so it stays below one block too.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.ranking import global_position

#: Blocks that the schedule has at most, besides one for each source.
BLOCKS = 100_000
#: Most slots of a frame, whose blocks are taken row by row.
FRAME = 1000


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> dict[str, list[int]]:
    """The slots of each source's blocks, from 0: always the released block with the earliest deadline.

    A source that has run out leaves its slots empty, so the others keep their proportions.
    """
    exact = {s: Fraction(str(weights[s])) for s in blocks}
    total = sum(exact.values())
    gaps = {s: total / w for s, w in exact.items()}
    slots: dict[str, list[int]] = {s: [] for s in blocks}
    coming, ready, now = [(0, s) for s in sorted(blocks) if blocks[s]], [], 0
    while coming or ready:
        if not ready:
            now = max(now, coming[0][0])
        while coming and coming[0][0] <= now:
            source = heapq.heappop(coming)[1]
            gap = gaps[source]
            heapq.heappush(ready, (-(-(len(slots[source]) + 1) * gap.numerator // gap.denominator), source))
        source = heapq.heappop(ready)[1]
        slots[source].append(now)
        now += 1
        done = len(slots[source])
        if done < blocks[source]:
            heapq.heappush(coming, (done * gaps[source].numerator // gaps[source].denominator, source))
    return slots


def row_places(slots: dict[str, list[int]], size: int) -> dict[str, list[tuple[int, int]]]:
    """For each block of ``size`` rows, the slot of its first row and the step to the next one.

    A frame also ends where a source does, as shares change there.
    """
    cuts = sorted({0} | {own[-1] + 1 for own in slots.values()})

    def place(slot: int) -> tuple[int, int]:
        k = bisect_right(cuts, slot)
        start = max(slot // FRAME * FRAME, cuts[k - 1])
        end = min((slot // FRAME + 1) * FRAME, *cuts[k : k + 1])
        return start * size + slot - start, end - start

    return {s: [place(slot) for slot in own] for s, own in slots.items()}


def mix_order(rows: DataFrame, key: str, source: str, weights: dict[str, float] | None = None,
              evenness: float = 0.3, blocks: int = BLOCKS) -> DataFrame:
    """``key``, ``source`` and ``slot`` of each row; read by ascending slot, the rows are mixed.

    ``weights`` gives the share of each source; without it, a source with n
    rows weighs n to the power 1 - ``evenness``, so that small ones come
    earlier. Until a source comes to its last block, each is less than one block
    from its share in every prefix; a block is one row in tables of at most ``blocks``
    rows, and a ``blocks``-th of the table, rounded up, in larger ones. When a source runs out, its slots stay
    empty and the others keep their proportions. Rows of sources without a
    weight, or with none above 0, follow at the end. Within a source, rows come in the order of a hash of their
    key. A null source counts as an empty name. The sources are counted on the
    driver, so there should be thousands of them, not millions.
    """
    named = rows.select(rows[key].alias("key"), F.coalesce(rows[source].cast("string"), F.lit("")).alias("source"))
    numbered = global_position(named, [F.col("source"), F.xxhash64("key"), F.col("key")], "place")
    counts = {r["source"]: r["count"] for r in named.groupBy("source").count().orderBy("source").collect()}
    if weights is None:
        weights = {s: n ** (1 - evenness) for s, n in counts.items()}
    size = max(1, -(-sum(counts.values()) // blocks))
    slots = schedule({s: -(-n // size) for s, n in counts.items() if weights.get(s, 0) > 0}, weights)
    places = row_places(slots, size)
    end = size * (1 + max((own[-1] for own in slots.values()), default=-1))
    sources, before = [], 0
    for s, n in sorted(counts.items(), key=lambda x: x[0].encode()):
        sources.append((s, before + 1, places.get(s)))
        before += n
    table = rows.sparkSession.createDataFrame(sources, "source string, start long, places array<struct<first: long, step: long>>")
    blocks_of = table.select("source", F.posexplode("places").alias("block", "place_of")).select("source", "block", "place_of.*")
    number = F.col("place") - F.col("start")
    placed = (numbered.join(F.broadcast(table.select("source", "start")), "source")
              .withColumns({"block": F.floor(number / size).cast("int"), "row": number % size})
              .join(F.broadcast(blocks_of), ["source", "block"], "left"))
    slot = F.coalesce(F.col("first") + F.col("row") * F.col("step"), F.lit(end) + F.col("place"))
    return placed.select(F.col("key").alias(key), F.col("source").alias(source), slot.alias("slot"))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All rows of ``docs`` with their ``slot``, which replaces a column of that name, in mixed order.

    Part files and the rows in them follow the slots, but readers may take
    files in another order; sorting by ``slot`` restores the mix.
    """
    slots = mix_order(docs, "doc_id", "source", weights).select("doc_id", "slot")
    rest = docs.drop("slot")
    return rest.join(slots, "doc_id").repartitionByRange("slot").sortWithinPartitions("slot").select(*rest.columns, "slot")
