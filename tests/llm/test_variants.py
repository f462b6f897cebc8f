"""Spelling variants against all pairs of words."""

import random


from corpora import documents, odd_texts
from pyspark.sql import functions as F

from tickbars.llm.spellings import count_words, group_spellings, neighbours, word_runs


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    i = 0
    while i < len(b) and a[i] == b[i]:
        i += 1
    return a != b and a[i + 1 :] == b[i + (len(a) == len(b)) :]


def made_up_words():
    """Words of few letters, so that many are one edit apart, with runs of one letter and long words."""
    r = random.Random(5)
    words = {"".join(r.choice("abé") for _ in range(r.randint(7, 9))) for _ in range(500)}
    return sorted(words | {"x" * 3000, "x" * 2999, "y" + "x" * 40, "z" + "x" * 40, "x" * 40, "x" * 41})


def test_neighbours_are_all_pairs_one_letter_apart(spark):
    words = made_up_words()
    table = spark.createDataFrame([(w,) for w in words], "word string")
    found = [frozenset(r) for r in neighbours(table).collect()]
    expected = {frozenset((a, b)) for i, a in enumerate(words) for b in words[:i] if one_edit(a, b)}
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_forms_and_roots(spark):
    # "meadowx" is near both others; ties go to the first in code-point order.
    counts = {"meadows": 5000, "meadowx": 300, "meadovx": 2, "harbour": 50, "harbout": 50, "harbouy": 5, "lonesome": 9, "harbous": 6}
    rows = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    got = {r.word: (r.form, r.root, r.n_near, r.form_n) for r in rows}
    assert got["meadovx"] == ("meadowx", "meadows", 1, 300)
    assert got["meadowx"] == ("meadows", "meadows", 2, 5000)
    assert got["harbouy"] == ("harbour", "harbour", 3, 50)
    assert got["harbous"] == (None, "harbous", 3, None)  # 50 is less than ten times 6
    assert got["lonesome"] == (None, "lonesome", 0, None)


def test_words_of_odd_texts(spark, odd_texts):
    docs = documents(spark, [*odd_texts, "Straßenbahn STRASSEN ÉCLAIRE éclaire éclaire ab12cdefghi"]).withColumn("word", F.lit(1)).withColumn("n", F.lit(1))
    counts = {r.word: r.n for r in count_words(word_runs(docs)).collect()}
    assert counts["éclaire"] == 2 and "Éclaire" not in counts and "straßenbahn" not in counts
    assert group_spellings(count_words(word_runs(docs.limit(0)))).collect() == []


def test_null_words_have_no_row(spark):
    table = spark.createDataFrame([(None, 5), ("letters", 3)], "word string, n long")
    assert [r.word for r in group_spellings(table).collect()] == ["letters"]
