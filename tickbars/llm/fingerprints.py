"""Fingerprints of texts by consistent weighted sampling.

The terms of a text are its runs of five words, weighted by their length in
characters times the number of places where they stand. For a term of weight w, gamma and uniform variables that depend
on the term alone give a quantised weight y <= w and a rank a; the term with the
smallest rank is the sample. Two texts draw the same sample with a probability
equal to their generalised Jaccard similarity, the sum of the smaller weights of
all terms over the sum of the larger ones.

One such sample uses a single number of a term, so each term takes part in one
of ``SAMPLES`` draws only, chosen by its hash. A fingerprint then costs one
pass over the text. Draws that no term falls into stay empty. A term that stands
often would weigh on one draw alone; each ``PART`` of its places therefore count
as a term of their own, which leaves the sums of smaller and larger weights as they are.

Everything here is column expressions and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
WORDS = 5
PART = 4


def _uniform(term: str, salt: int) -> Column:
    """A number in (0, 1) from a term's hash."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col(term), F.lit(salt)), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def sample_rank(term: str, weight: Column) -> Column:
    """Rank and quantised weight of a term as one number whose smallest value is the sample.

    r and c are gamma variables of shape 2, b is uniform. The upper half holds
    the rank as the bits of a float, which sort like its value plus 64; the
    lower half identifies the term and its quantised weight.
    """
    r = -F.log(_uniform(term, 1) * _uniform(term, 2))
    c = -F.log(_uniform(term, 3) * _uniform(term, 4))
    b = _uniform(term, 5)
    t = F.floor(F.log(weight) / r + b)
    rank = F.log(c) - r * (t - b) - r  # the log of c / (y * exp(r)), where log y = r * (t - b)
    fixed = F.floor((F.greatest(F.least(rank, F.lit(100.0)), F.lit(-100.0)) + 100) * float(1 << 23)).cast("long")
    return F.shiftleft(fixed, 32).bitwiseOR(F.xxhash64(F.col(term), t).bitwiseAND(F.lit(0xFFFFFFFF)))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` of each text: for each draw, its number and sample in hex.

    Equal texts have equal fingerprints. Words are what white space separates;
    a text of fewer than five is one term. A null text
    counts as empty. If ``texts`` is partitioned by some of ``keys``, nothing is shuffled.
    """
    words = F.split(F.coalesce(texts[text], F.lit("")), r"\s+")
    split = texts.select(*keys, words.alias("_words"))

    def term(start: Column) -> Column:
        run = [F.get("_words", start + k) for k in range(WORDS)]
        return F.struct(F.xxhash64(*run).alias("term"), sum((F.coalesce(F.length(w), F.lit(0)) for w in run), F.lit(1)).alias("length"))

    # Equal terms are counted as runs of a sorted array: grouping rows would spill several times the texts.
    last = F.greatest(F.size("_words") - WORDS, F.lit(0))
    ordered = split.select(*keys, F.sort_array(F.transform(F.sequence(F.lit(0), last), term)).alias("_terms"))
    at = lambda k: F.get("_terms", k)
    starts = F.filter(F.sequence(F.lit(0), F.size("_terms") - 1), lambda k: (k == 0) | (at(k)["term"] != at(k - 1)["term"]))
    runs = ordered.select(*keys, "_terms", starts.alias("_starts")).select(*keys, F.explode(F.transform("_starts", lambda k, i: F.struct(
        at(k).alias("term"), (F.coalesce(F.get("_starts", i + 1), F.size("_terms")) - k).alias("n")))).alias("_run"))
    counted = runs.select(*keys, F.col("_run.term.term").alias("_term"), F.col("_run.term.length").alias("_length"), F.col("_run.n").cast("long").alias("_n"))
    parts = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / PART))).alias("_part"))
    terms = parts.select(*keys, F.when(F.col("_part") == 0, F.col("_term")).otherwise(F.xxhash64("_term", "_part")).alias("_term"),
                         (F.col("_length") * F.least(F.lit(PART), F.col("_n") - PART * F.col("_part"))).alias("_weight"))
    draw = F.shiftrightunsigned(F.xxhash64("_term", F.lit(0)), 32) % SAMPLES
    least = terms.groupBy(*keys, draw.cast("int").alias("_draw")).agg(F.min(sample_rank("_term", F.col("_weight"))).alias("_least"))
    code = F.col("_draw") * 65536 + F.col("_least").bitwiseAND(F.lit(0xFFFF))
    drawn = least.groupBy(*keys).agg(F.sort_array(F.collect_list(code)).alias("_codes"))
    return drawn.select(*keys, F.array_join(F.transform("_codes", lambda c: F.lpad(F.hex(c), 6, "0")), " ").alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated similarity (0 to 1) of two texts: the share of draws, of those not empty in both, that agree."""
    a, b = F.split(a, " "), F.split(b, " ")
    draws = F.array_distinct(F.transform(F.concat(a, b), lambda code: F.substring(code, 1, 2)))
    return F.size(F.array_intersect(a, b)) / F.size(draws)
