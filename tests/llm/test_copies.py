"""Near copies and repeated passages against brute force."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import documents, odd_texts, prose, words

from tickbars.llm import near_join, repeats
from tickbars.llm.components import components


def near_copies(r, texts, n):
    """Made-up near copies: some words of a text replaced."""
    out = []
    for _ in range(n):
        parts = r.choice(texts).split(" ")
        for _ in range(r.randint(0, max(1, len(parts) // 25))):
            parts[r.randrange(len(parts))] = prose(r, 1)
        out.append(" ".join(parts))
    return out


def brute_links(texts, similarity=0.8):
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(t)) else frozenset() for t in texts]
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and (a == b or len(a & b) >= similarity * len(a | b) - 1e-9):
                links[i].add(j)
    return links


def test_links_and_classes_equal_brute_force(spark, odd_texts):
    r = random.Random(11)
    base = [prose(r, r.choice([3, 8, 40, 200])) for _ in range(12)]
    texts = base + near_copies(r, base, 60) + odd_texts
    links = brute_links(texts)
    rows = near_join.near_classes(documents(spark, texts)).collect()
    assert {x.doc_id: x.n_links for x in rows} == {i: len(links[i]) for i in range(len(texts))}
    smallest = {i: i for i in range(len(texts))}
    for _ in texts:
        smallest = {i: min([smallest[i], *(smallest[j] for j in links[i])]) for i in smallest}
    assert {x.doc_id: x.class_id for x in rows} == smallest


@pytest.mark.parametrize(("limit", "size"), [("GROUP", 5000), ("TEXTS", 16)])
def test_large_groups_are_compared_in_blocks(spark, monkeypatch, limit, size):
    r = random.Random(5)
    base = prose(r, 300)
    texts = near_copies(r, [base], 80)
    monkeypatch.setattr(near_join, "BUCKET", 16)
    monkeypatch.setattr(near_join, limit, size)
    rows = near_join.near_classes(documents(spark, texts)).collect()
    links = brute_links(texts)
    assert {x.doc_id: x.n_links for x in rows} == {i: len(links[i]) for i in range(len(texts))}


def test_pruning_keeps_pairs_at_the_threshold():
    r = np.random.default_rng(0)
    needed = near_join.least_matches(0.8)
    for n, least in needed.items():
        assert (r.binomial(n, 0.8, 20000) < least).mean() < 0.002
        assert least > n * 0.4


def test_one_document_of_each_class_stays(spark):
    docs = documents(spark, ["a b c d e f g", "A b c d e f g!", "other words stand here", None, ""])
    assert sorted(x.doc_id for x in near_join.drop_near_copies(docs).collect()) == [0, 2, 3]


def test_empty_table(spark):
    docs = documents(spark, [])
    assert near_join.near_classes(docs).count() == 0
    assert repeats.kept_digests(docs).count() == 0


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {x.id: x.component for x in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100), 200: 200, 201: 200}


def brute_removed(texts, width):
    """Whether each byte of each text lies in a passage that starts elsewhere too."""
    count = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    marks = []
    for t in texts:
        mark = np.zeros(len(t), bool)
        for i in range(len(t) - width + 1):
            if count[t[i : i + width]] > 1:
                mark[i : i + width] = True
        marks.append(mark)
    return marks


@pytest.mark.parametrize("letters", ["ab", "abcd efg"])
def test_removed_bytes_equal_brute_force(spark, odd_texts, letters):
    """Made-up texts pasted together from shared passages, with typing errors and periodic runs."""
    r = random.Random(len(letters))
    base = ["".join(r.choice(letters) for _ in range(r.randint(0, 900))) for _ in range(6)]
    texts = list(odd_texts[:7])
    for _ in range(40):
        parts = []
        for _ in range(r.randint(0, 4)):
            passage = r.choice(base)
            start = r.randint(0, len(passage))
            parts += [passage[start : start + r.randint(0, 500)], "é" * r.choice([0, 1, 30]), "ab " * r.choice([0, 0, 0, 120])]
        text = list("".join(parts))
        for _ in range(r.choice([0, 2])):
            if text:
                text[r.randrange(len(text))] = "#"
        texts.append("".join(text))
    raw = [(t or "").encode() for t in texts]
    marks = brute_removed(raw, 200)
    rows = {x.doc_id: x for x in repeats.remove_repeats(documents(spark, texts)).collect()}
    for i, (text, mark) in enumerate(zip(raw, marks, strict=True)):
        kept = bytes(b for b, gone in zip(text, mark, strict=True) if not gone)
        runs = int((np.diff(np.concatenate([[0], mark.astype(int)])) == 1).sum())
        assert (bytes(rows[i].kept), rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans) == (kept, len(text), int(mark.sum()), runs)


def test_suffixes_are_sorted_with_their_common_prefixes():
    r = random.Random(2)
    for _ in range(200):
        texts = [bytes(r.choice(b"ab") for _ in range(r.randint(0, 40))) for _ in range(r.randint(1, 40))]
        texts += [b"a" * 25 + t for t in texts]
        order = repeats.sort_suffixes(texts, list(range(len(texts))))
        strings = [texts[m] for m, _ in order]
        assert strings == sorted(texts)
        for a, b, (_, common) in zip(strings, strings[1:], order[1:], strict=False):
            assert common == repeats.common_prefix(a, b)


def test_documents_lose_repeats_and_empty_ones_go(spark):
    shared = "".join(chr(97 + (i * i) % 26) for i in range(250)) + "é"
    docs = documents(spark, [shared, "before " + shared + " after", "alone", None])
    rows = {x.doc_id: x for x in repeats.without_repeats(docs).collect()}
    assert {i: x.text for i, x in rows.items()} == {1: "before  after", 2: "alone", 3: None}
    assert rows[1].n_chars == 13


def test_repeats_are_cut_whatever_the_columns_are_called(spark):
    """Rows keep columns named like the operator's own."""
    shared = "é" * 150  # 300 bytes; the space before it repeats as well
    docs = documents(spark, [f"one {shared} end", f"two {shared}", shared, None, "alone"])
    for name in ("_key", "_text", "kept", "id", "cut", "row"):
        docs = docs.withColumn(name, docs["doc_id"] * 2)
    rows = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert {i: r.text for i, r in rows.items()} == {0: "one end", 1: "two", 3: None, 4: "alone"}
    assert all(r["kept"] == r["row"] == 2 * i for i, r in rows.items()) and rows[0].n_chars == 7
