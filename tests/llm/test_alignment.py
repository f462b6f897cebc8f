"""Tokenizer alignment against a loop over all tokens."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from corpora import documents, odd_texts

from tickbars.llm import alignment
from tickbars.llm.pair_index import PairIndex, build, slice_of


def groups_of(a, b):
    """Links and written groups of two token lists ``[(id, size)]``."""
    links, groups, i, j, end_a, end_b, left, right = [], [], 0, 0, 0, 0, [], []
    while i < len(a) and j < len(b):
        links.append((a[i][0], b[j][0]))
        stop_a, stop_b = end_a + a[i][1], end_b + b[j][1]
        if stop_a <= stop_b:
            left.append(str(a[i][0]))
            end_a, i = stop_a, i + 1
        if stop_b <= stop_a:
            right.append(str(b[j][0]))
            end_b, j = stop_b, j + 1
        if stop_a == stop_b:
            groups.append(f"{','.join(left)}|{','.join(right)}")
            left, right = [], []
    return links, groups


@pytest.mark.parametrize("block", [alignment.BLOCK, 1])
def test_alignment_equals_a_loop_over_tokens(spark, odd_texts, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK", block)
    if block == 1:  # several slices, one block for each
        monkeypatch.setattr(alignment, "SLICE", 500)
    folder = os.environ["TOKENIZER_DIR"]
    path_a, path_b = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    texts = [*odd_texts, "<|endoftext|> </s> plain", "The cat's  hat, 1999!", "日本語 and é", "looks like a space: ▁"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in alignment.align(docs.withColumnRenamed("n_chars", "a").withColumnRenamed("lang", "n_best"), path_a, path_b).collect()}
    (encode_a, tokens_a), (encode_b, tokens_b) = alignment.byte_encoder(path_a), alignment.piece_encoder(path_b)
    expected, counts = {}, Counter()
    for i, text in enumerate(texts):
        a, b = (encode_a(" " + text), encode_b(text)) if text and "▁" not in text else ([], [])
        links, groups = groups_of([(t, tokens_a.sizes[t]) for t in a], [(t, tokens_b.sizes[t]) for t in b])
        counts.update(links)
        expected[i] = a, b, links, groups
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    assert len(rows) == len(texts)
    for i, (a, b, links, groups) in expected.items():
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links))
        assert r.groups_sha256 == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    assert alignment.align(docs.limit(0), path_a, path_b).collect() == []


def test_index_gives_each_key_a_place_of_its_own():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**45, 20000))
    parts = [(s, *build(keys[slice_of(keys, 7) == s])) for s in range(7)]
    index = PairIndex(7, parts)
    assert sorted(index.find(keys)) == list(range(len(keys)))
    assert (index.find(np.setdiff1d(np.arange(5000), keys)) == -1).all()
    assert (PairIndex(7, parts[:3]).find(keys) >= 0).sum() == sum(len(p[3]) for p in parts[:3])
