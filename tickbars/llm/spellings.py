"""Group the spellings of a word: rare ones that are one letter away from a far commoner one.

The search for neighbours walks a trie kept as a table of edges. A state is a
word, the word that it would be after one edit, and how many letters of that
one the trie has confirmed. States move on level by level, each time by a join
with the edges; those without an edge end, and those that reach the end of a
word have found a neighbour.

Only edits in the second half of a word are tried there, where few edges leave a
node. A second trie of the words spelled backwards does the same for the first
half. Each word length has its own tries, so an edge exists only if it leads to
a word of the length that is looked for. An edge carries two letters: a changed
letter must already be followed by the right one.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.config import fresh_dir

#: Shortest word, fewest occurrences, and how many times commoner a form is than its variant.
LETTERS, OCCURRENCES, COMMONER = 7, 2, 10


def word_runs(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """``keep`` and ``word`` for each place of a run of at least ``LETTERS`` Latin letters, A-Z in lower case. Null texts have none."""
    runs = docs.select(*keep, F.explode(F.regexp_extract_all(text, F.lit(f"([A-Za-zÀ-ÿ]{{{LETTERS},}})"), F.lit(1))).alias("_run"))
    return runs.select(*keep, F.translate("_run", ascii_uppercase, ascii_lowercase).alias("word"))


def count_words(runs: DataFrame, word: str = "word") -> DataFrame:
    """``word, n`` of all words long and frequent enough to be grouped."""
    counted = runs.where(F.length(word) >= LETTERS).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") >= OCCURRENCES)


def _letters(text: str, start: Column | int, n: Column | int) -> Column:
    """``n`` letters after the first ``start``."""
    return F.substring(F.col(text), F.lit(start) + 1, F.lit(n))


def _node(spelled: str, depth: Column) -> Column:
    """The trie node that ``depth`` letters lead to; the trie is one of a length and a direction."""
    return F.xxhash64("backward", F.length(spelled), _letters(spelled, 0, depth))


def _places(words: DataFrame) -> DataFrame:
    """Each word in both directions, with every place of its second half."""
    half = F.floor(F.length("word") / 2).cast("int")
    both = words.select(F.explode(F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("spelled"), half.alias("first")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("spelled"), (F.length("word") - half).alias("first")))).alias("s")).select("s.*")
    return both.select("backward", "spelled", F.explode(F.sequence("first", F.length("spelled") - 1)).alias("at"))


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States that an edge leads on, two letters further."""
    at = states.withColumns({"node": _node("near", F.col("seen")), "letter": _letters("near", F.col("seen"), 1),
                             "following": _letters("near", F.col("seen") + 1, 1)})
    return at.join(edges, ["node", "letter", "following"], "left_semi").select("backward", "spelled", "near", (F.col("seen") + 2).alias("seen"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of different ``words`` that one inserted, deleted or replaced letter turns into each other.

    Each pair stands once, the longer word first or, of equally long ones, either.
    """
    folder = fresh_dir(words.sparkSession, "spellings")
    places = _places(words)
    edges = places.select(_node("spelled", F.col("at")).alias("node"), _letters("spelled", F.col("at"), 1).alias("letter"),
                          _letters("spelled", F.col("at") + 1, 1).alias("following")).distinct()
    edges.write.parquet(f"{folder}/edges")
    edges = words.sparkSession.read.parquet(f"{folder}/edges")
    # A deleted letter: of equal letters in a row, the last one in reading order.
    beside = F.when(F.col("backward"), F.when(F.col("at") > 0, _letters("spelled", F.col("at") - 1, 1)).otherwise("")).otherwise(
        _letters("spelled", F.col("at") + 1, 1))
    tail = F.length("spelled")
    deleted = places.where(_letters("spelled", F.col("at"), 1) != beside).select(
        "backward", "spelled", F.concat(_letters("spelled", 0, F.col("at")), _letters("spelled", F.col("at") + 1, tail)).alias("near"), F.col("at").alias("seen"))
    # A replaced letter: edges of the same node that are followed by the word's own next letter.
    here = places.select("*", _node("spelled", F.col("at")).alias("node"), _letters("spelled", F.col("at") + 1, 1).alias("following"))
    replaced = here.join(edges, ["node", "following"]).where(F.col("letter") > _letters("spelled", F.col("at"), 1)).select(
        "backward", "spelled", F.concat(_letters("spelled", 0, F.col("at")), "letter", _letters("spelled", F.col("at") + 1, tail)).alias("near"),
        (F.col("at") + 2).alias("seen"))
    ended = F.col("seen") >= F.length("near")
    # A word that lost its last letter has no edge left to take; whether it is a word shows in the end.
    states, found, level = _advance(deleted.where(~ended), edges).unionByName(replaced).unionByName(deleted.where(ended)), None, 0
    while True:
        states.write.parquet(f"{folder}/{level}")
        states = words.sparkSession.read.parquet(f"{folder}/{level}")
        done = states.where(ended)
        found = done if found is None else found.unionByName(done)
        states = states.where(~ended)
        if states.isEmpty():
            break
        states, level = _advance(states, edges), level + 1
    turned = lambda c: F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c))
    links = found.select(turned("spelled").alias("word"), turned("near").alias("near"))
    return links.join(words.select(F.col("word").alias("near")), "near", "left_semi").select("word", "near")


def group_spellings(counts: DataFrame) -> DataFrame:
    """The common form of each word of ``counts (word, n)``.

    A word's form is its commonest neighbour, if that is at least ``COMMONER``
    times as common; of equally common ones the first in code-point order. Returns
    ``word, form, root, n, n_near, form_n``: ``root`` is reached by following
    forms to the last, ``n_near`` counts the neighbours. A word without a form is its own root.
    Words must differ; null words have no row.
    """
    spark, folder = counts.sparkSession, fresh_dir(counts.sparkSession, "forms")
    counts.where("word IS NOT NULL").select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    pairs = neighbours(words)
    both = pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")
    near = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= COMMONER * F.col("n")
    joined = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"))
    joined.write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    steps = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each form is ten times commoner than the one before, so few steps lead to the last one; their length doubles.
    most = forms.agg(F.max("n")).first()[0] or 1
    for step in range(math.ceil(math.log2(math.log(most, COMMONER) + 1))):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        steps.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")).write.parquet(f"{folder}/{step}")
        steps = spark.read.parquet(f"{folder}/{step}")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
