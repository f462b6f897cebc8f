"""Operators on single texts, chats, URLs and vectors, against plain Python."""

import hashlib
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpora import documents, model_file, odd_texts, prose, words
from pyspark.sql import functions as F

import corpus_pipeline
from tickbars.llm import chat, fingerprints, licenses, mixing, pieces, quality, topk, urls


def test_licence_phrases_and_words(spark, odd_texts):
    texts = [*odd_texts, "The MIT License. permit license; mit-LICENSE, xmit license",
             "GNU General Public License, version 3 and the Apache\nLicense, Version 2.0", "général public license"]
    rows = {x.doc_id: x for x in licenses.scan(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = words(text)
        places = [(k, label) for k in range(len(own)) for phrase, label in licenses.BASE.items()
                  if own[k : k + len(phrase.split())] == phrase.split()]
        x = rows[i]
        assert (x.n_words, x.n_base) == (len(own), len(places))
        assert (x.first_word, x.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert x.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, x.base_labels.split(","))) <= set(x.labels.split(","))
    assert rows[len(odd_texts) + 1].labels == "apache,apache-2.0,gpl,gpl-3.0"
    assert rows[0].score == 0.0 and rows[len(odd_texts) + 1].score > 0.8


def test_signature_rules_are_many_and_suppress_contained_matches():
    assert len(licenses.rules()) > 200
    found = licenses.detect(b"licensed under the apache license, version 2.0")
    assert [rule.label for _, _, rule in found] == ["apache-2.0"]


#: Excerpts of licences, notices, addresses or identifiers, without the plain name of the licence.
EXCERPTS = {
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    "afl-3.0": "to the public, under any license of your choice that does not contradict the terms and conditions, including Licensor's reserved rights and remedies",
    "agpl-3.0": "if you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network",
    "apache-1.1": '"This product includes software developed by the\n *    Apache Software Foundation (http://www.apache.org/)."',
    "apache-2.0": "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
    "artistic-2.0": "This license establishes the terms under which a given free software Package may be copied, modified, distributed",
    "bsd": "Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:",
    "bsd-2-clause": "in the documentation and/or other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    "bsd-3-clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
    "bsl-1.0": "free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    **{f"cc-{kind}-{v}": f"https://creativecommons.org/licenses/{kind}/{v}/" for kind, v in (
        ("by", "2.0"), ("by", "3.0"), ("by", "4.0"), ("by-sa", "3.0"), ("by-sa", "4.0"), ("by-nc", "4.0"), ("by-nd", "4.0"),
        ("by-nc-sa", "4.0"), ("by-nc-nd", "4.0"))},
    "cc0-1.0": "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders",
    "cddl-1.0": "(c) the combination of files containing Original Software with files containing Modifications",
    "cpl-1.0": 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS COMMON PUBLIC LICENSE ("AGREEMENT")',
    "ecl-2.0": "Contributions by an individual employed by an institution or organization is limited to patent claims",
    "epl-1.0": "http://www.eclipse.org/legal/epl-v10.html", "epl-2.0": "https://www.eclipse.org/legal/epl-2.0/",
    "eupl-1.2": "Licensed under the EUPL, Version 1.2",
    "gfdl-1.3": '(or "MMC Site") means any World Wide Web server that publishes copyrightable works',
    "gpl-2.0": "You must cause the modified files to carry prominent notices stating that you changed the files and the date of any change.",
    "gpl-3.0": "the GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "isc": "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "lgpl-2.1": "applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party",
    "lgpl-3.0": "The object code form of an Application may incorporate material from a header file that is part of the Library.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\")",
    "mpl-1.1": '"Commercial Use" means distribution or otherwise making the Covered Code available to a third party.',
    "mpl-2.0": '"Executable Form" means any form of the work other than Source Code Form.',
    "ms-pl": "SPDX: MS-PL",
    "odbl-1.0": "text, or sounds) resulting from using the whole or a Substantial part of the Contents",
    "ofl-1.1": "can be bundled, embedded, redistributed and/or sold with any software provided that any reserved names are not used by derivative works",
    "openssl": '"This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit"',
    "osl-3.0": "that You distribute or communicate shall be licensed under this Open Software License",
    "php-3.01": '"This product includes PHP software, freely available from <http://www.php.net/software/>".',
    "postgresql": "for any purpose, without fee, and without a written agreement is hereby granted",
    "psf-2.0": "PSF hereby grants Licensee a nonexclusive, royalty-free, world-wide license to reproduce",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "upl-1.0": "free of charge and under any and all copyright rights in the Software",
    "wtfpl": "0. You just DO WHAT THE FUCK YOU WANT TO.",
    "zlib": "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
}


def labels_of(text):
    return {rule.label for _, _, rule in licenses.detect(text.lower().encode())}


def test_every_licence_is_found_without_its_plain_name():
    assert EXCERPTS.keys() == licenses.NAMES.keys() | licenses.WORDING.keys()
    for label, text in EXCERPTS.items():
        plain = [licenses.phrase_pattern(name) for name in licenses.NAMES.get(label, ())]
        assert not any(licenses.places(p, text.lower().encode()) for p in plain), label
        assert labels_of(text) == {label}


@pytest.mark.parametrize("text, label", [
    ("GPL-3.0-or-later", "gpl-3.0"), ("license = Apache-2.0", "apache-2.0"), ("the MIT licence", "mit"),
    ("LGPL-2.1+", "lgpl-2.1"), ("AGPL-3.0-only", "agpl-3.0"), ("licensed under the ISC Licence", "isc")])
def test_short_identifiers_and_spellings(text, label):
    assert labels_of(text) == {label}


def test_pieces_equal_the_library_and_decode_exactly(spark, model_file, odd_texts):
    import sentencepiece

    r = random.Random(4)
    texts = [*odd_texts, "The quick  brown fox, unbelievable internationalization!", "aaaa bbbb\r\n  x", prose(r, 400)]
    docs = documents(spark, texts)
    rows = pieces.decode_pieces(pieces.encode_texts(docs, model_file), model_file).collect()
    assert {x.doc_id: x.text for x in rows} == {i: t or "" for i, t in enumerate(texts)}
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    for x in rows:
        if texts[x.doc_id] and "▁" not in texts[x.doc_id]:
            assert x.pieces == library.encode(texts[x.doc_id])


def test_quality_is_learned_from_labels_of_whole_texts(spark):
    """Made-up texts: good ones are prose, poor ones hold one passage of shouted or repeated words."""
    r = random.Random(1)
    good = [prose(r, r.randint(30, 400)) for _ in range(300)]
    poor = []
    for k in range(100):
        text = prose(r, 64) if k % 4 == 0 else ""
        poor.append(text + " " + ("spam " * 60 if k % 2 else prose(r, 60).upper().replace(" ", "!! ")))
    texts = good + poor + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 300), 0) for i in range(400)] + [(401, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality.judge_quality(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= x.score <= 1 for x in rows)
    unseen = [x for x in rows if x.held_out and x.doc_id < 400]
    assert 40 < len(unseen) < 140
    assert np.mean([x.predicted == int(x.doc_id < 300) for x in unseen]) > 0.95
    kept = {x.doc_id for x in quality.drop_poor(docs, labels).collect()}
    assert kept == {x.doc_id for x in rows if x.predicted}
    assert quality.judge_quality(docs, labels.limit(0)).count() == len(texts)


def test_mix_stays_within_one_row_of_the_weights(spark):
    counts = {"a": 700, "b": 200, "c": 95, None: 5}
    rows = [(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    weights = {"a": 0.7, "b": 0.2, "c": 0.095, "": 0.005}
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    out = mixing.mix_order(docs, "doc_id", "source", weights).orderBy("slot").collect()
    assert sorted(x.doc_id for x in out) == list(range(1000)) and len({x.slot for x in out}) == 1000
    seen = dict.fromkeys(weights, 0)
    for n, x in enumerate(out, 1):
        seen[x.source] += 1
        assert all(abs(seen[s] - w * n) < 1 for s, w in weights.items())


@pytest.mark.parametrize("weights", [
    {f"s{k:02}": (1_000_000 if k == 0 else 100_000 + 6_533 * k) ** 0.7 for k in range(16)},
    {"hot": 1 / 3, "rare": 0.0001, "rest": 2 / 3 - 0.0001},
    {"hot": 2500.0} | {f"s{k}": 0.5 + k / 5000 for k in range(5000)},
    {"x": 1}, {"x": 1, "y": 1e-6}, {f"s{k}": k + 1 for k in range(37)}])
def test_blocks_stay_between_release_and_deadline(weights):
    total, length = sum(weights.values()), 50_000
    slots = mixing.schedule({s: int(w / total * length) + 2 for s, w in weights.items()}, weights)
    taken = sorted(slot for own in slots.values() for slot in own)
    assert taken[:length] == list(range(length))
    for s, own in slots.items():
        i, share = np.arange(len(own)), weights[s] / total
        assert np.all(own > i / share - 1 - 1e-6) and np.all(np.array(own) < (i + 1) / share + 1e-6)


def test_large_uneven_sources_stay_within_one_block(spark):
    """Sources of different sizes, in blocks of several rows, against their exact shares."""
    counts = {"a": 7000, "b": 2411, "c": 907, "d": 13, None: 311}
    rows = [(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    weights = {s or "": n ** 0.7 for s, n in counts.items()}
    total, size = sum(weights.values()), -(-len(rows) // 1500)
    out = mixing.mix_order(spark.createDataFrame(rows, "doc_id long, source string"), "doc_id", "source", blocks=1500).orderBy("slot").collect()
    assert sorted(x.doc_id for x in out) == list(range(len(rows))) and len({x.slot for x in out}) == len(rows)
    seen, longest, before = dict.fromkeys(weights, 0), 0, None
    for n, x in enumerate(out, 1):
        if x.slot != n - 1:  # the last block of a source has fewer rows
            break
        seen[x.source] += 1
        assert all(abs(seen[s] - w / total * n) < size for s, w in weights.items())
        longest, before = (longest + 1 if x.source == before else 1), x.source
        assert longest < 12
    assert n > 1000 and len(seen) == 5


def test_rows_of_unweighted_sources_follow_at_the_end(spark):
    rows = [(i, ("a", "b", None, "other")[min(i % 7 // 2, 3)]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    for blocks in (7, 100_000):
        out = mixing.mix_order(docs, "doc_id", "source", {"a": 2 ** 0.5, "b": 1.0, "": 0.01, "other": 0.0}, blocks=blocks).orderBy("slot").collect()
        others = sum(s == "other" for _, s in rows)
        assert len({x.slot for x in out}) == len(rows) and {x.source for x in out[-others:]} == {"other"}


def test_mix_of_nothing_and_of_sources_without_weight(spark):
    docs = documents(spark, ["a", "b"])
    assert mixing.mix_order(docs.limit(0), "doc_id", "source").count() == 0
    assert mixing.mix_order(docs, "doc_id", "source", {"other": 1.0}).count() == 2
    assert sorted(x.doc_id for x in mixing.mixed(docs).collect()) == [0, 1]


@pytest.mark.parametrize("letters", [(0x4E00, 0x4FFF), (0x3041, 0x3096), (0x430, 0x44F), (0x61, 0x7A), (0x1F600, 0x1F640)])
def test_long_texts_without_spaces(model_file, letters):
    """Made-up texts of random letters of one script."""
    import sentencepiece

    text = "".join(map(chr, np.random.default_rng(2).integers(*letters, 2000)))
    ids, _ = pieces.Encoder(pieces.Vocabulary.load(model_file)).encode([pa.array([text, "a b", text[:99]])])[0]
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    assert ids.tolist() == library.encode(text) + library.encode("a b") + library.encode(text[:99])


def test_pieces_keep_the_mix_over_several_files(spark, model_file, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(model_file))
    r = random.Random(2)
    docs = documents(spark, [prose(r, r.randint(1, 300)) for _ in range(200)])
    docs = docs.withColumn("source", F.when(docs.doc_id % 5 == 0, "books").otherwise("web"))
    expected = [x.doc_id for x in mixing.mix_order(docs, "doc_id", "source").orderBy("slot").collect()]
    path = str(tmp_path / "mix")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        corpus_pipeline.mix_sources(spark, docs, "").write.parquet(path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    mix = spark.read.parquet(path)
    assert len(mix.inputFiles()) > 1
    assert [x.doc_id for x in corpus_pipeline.encode(spark, mix, "").orderBy("slot").collect()] == expected


def test_fingerprints_estimate_weighted_jaccard(spark, odd_texts):
    r = random.Random(8)
    texts, pairs = [*odd_texts], []
    for share in (0.0, 0.3, 0.7, 0.9, 1.0):
        for _ in range(12):
            own = prose(r, 600).split()
            other = own[: int(600 * share)] + prose(r, 600).split()[int(600 * share) :]
            pairs.append((len(texts), len(texts) + 1))
            texts += [" ".join(own), " ".join(other)]

    def terms(text):
        parts = re.split(r"\s+", text or "")
        return {tuple(parts[i : i + 5]): 1 + sum(map(len, parts[i : i + 5])) for i in range(max(1, len(parts) - 4))}

    docs = documents(spark, texts)
    codes = {x.doc_id: x.fingerprint for x in fingerprints.fingerprints(docs, ["doc_id"]).collect()}
    assert len(codes) == len(texts) and codes[0] == codes[1] and codes[4] == codes[5]
    rows = spark.createDataFrame([(a, codes[a], codes[b]) for a, b in pairs], "a long, x string, y string")
    found = {x.a: x.s for x in rows.select("a", fingerprints.likeness(rows.x, rows.y).alias("s")).collect()}
    errors = []
    for a, b in pairs:
        x, y = terms(texts[a]), terms(texts[b])
        exact = sum(min(w, y.get(t, 0)) for t, w in x.items()) / sum(max(x.get(t, 0), y.get(t, 0)) for t in x.keys() | y.keys())
        errors.append(found[a] - exact)
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.08


def test_fingerprints_count_repeated_terms(spark):
    """Made-up texts in which one line stands once or many times."""
    r = random.Random(5)
    texts, exact = [], []
    for often, other in [(60, 60), (60, 1), (60, 30), (3, 2)] * 12:
        line, rests = prose(r, 40), (prose(r, 200), prose(r, 200))
        pair = [" ".join([line] * n + [rest]) for n, rest in zip((often, other), rests, strict=True)]
        x, y = (Counter(tuple(p[i : i + 5]) for i in range(len(p) - 4)) for p in map(str.split, pair))
        size = lambda found: sum(n * (1 + sum(map(len, term))) for term, n in found.items())
        texts += pair
        exact.append(size(x & y) / size(x | y))
    codes = {x.doc_id: x.fingerprint for x in fingerprints.fingerprints(documents(spark, texts), ["doc_id"]).collect()}
    rows = spark.createDataFrame([(k, codes[2 * k], codes[2 * k + 1]) for k in range(len(exact))], "k long, x string, y string")
    found = [x.s for x in rows.select("k", fingerprints.likeness(rows.x, rows.y).alias("s")).orderBy("k").collect()]
    errors = np.subtract(found, exact).reshape(-1, 4)
    assert np.all(np.abs(errors.mean(axis=0)) < 0.05) and errors.std() < 0.08


def test_search_equals_brute_force(spark):
    """Made-up vectors with ties, negative values, nulls and values that are not finite."""
    r = np.random.default_rng(6)
    vectors = np.round(r.normal(0, 0.02, (300, 6)), 2).tolist() + [None, [0.1] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [0.5]]
    table = spark.createDataFrame([(3 * i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    found = {}
    for x in topk.nearest_of_sample(table, k=5, every=50).collect():
        found.setdefault(x.query_id, []).append((x.rank, x.vec_id, x.score))
    whole = {3 * i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors[:300])}
    assert set(found) == {i for i in whole if i % 50 == 0}
    for i, rows in found.items():
        best = sorted((-int(v @ whole[i]), j) for j, v in whole.items() if j != i)[:5]
        assert sorted(rows) == [(k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert topk.nearest_of_sample(table.limit(0)).count() == 0


def test_urls_follow_rules_and_templates(spark):
    rules = {"org/": "allow", "a.org/x/": "block", "bad.com/ads/": "block", "bad.com/news/": "allow"}
    pages = ["https://A.org/x/1", "http://b.org/y?q=/z", "https://www.a.org", "no scheme", None, "x://h.com:80#frag", "https://notorg/"]
    pages += [f"https://bad.com/ads/{i}" for i in range(30)] + [f"https://bad.com/news/{i}" for i in range(30)]
    pages += [f"https://m.bad.com/ads/{i}.html" for i in range(30)] + ["https://bad.com/ads", "https://bad.com/other/9"]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
    rows = {x.page_id: x for x in urls.judge_urls(table, rules).collect()}
    assert len(rows) == len(pages)
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(7)] == [
        ("a.org", "/x/1", "a.org/x/"), ("b.org", "/y", "org/"), ("www.a.org", "", None), ("", "", None), ("", "", None),
        ("h.com:80", "", None), ("notorg", "/", None)]
    assert all(x.verdict in ("allow", "block") for x in rows.values())
    assert rows[0].verdict == "block" and rows[1].verdict == "allow" and rows[10].verdict == "block"
    assert rows[7].template == "/ads/*" and rows[40].template == "/news/*"
    assert urls.judge_urls(table.limit(0), rules).count() == 0


def test_sections_deep_in_a_path_are_told_apart(spark):
    for deep in ("2024/05/12", "a/b/c/d/e/2024/f"):
        pages = [f"https://{host}/{deep}/{part}/x{i}" for host in ("h.com", "www.h.com") for part in ("ads", "news") for i in range(30)]
        rules = {f"h.com/{deep}/ads/x1": "block", f"h.com/{deep}/ads/x2": "block", f"h.com/{deep}/news/x": "allow"}
        table = spark.createDataFrame(list(enumerate(pages)), "page_id long, url string")
        rows = urls.judge_urls(table, rules).collect()
        assert {x.verdict for x in rows if "/ads/" in x.path} == {"block"} and {x.verdict for x in rows if "/news/" in x.path} == {"allow"}


def test_system_texts_are_kept_and_other_left_out_texts_reported(spark):
    """Made-up records with more fields than their plain layouts."""
    chats = [{"system": "s", "instruction": "a", "output": "b"}, {"system": "s", "prompt": "a", "response": "b"},
             {"system": "s", "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}]
    turns = [("system", "s"), ("user", "a"), ("assistant", "b")]
    assert [chat.record_turns(x) for x in chats] == [turns] * 3
    assert chat.record_turns({"prompt": "a", "response": "b", "answer": "c"}) is None
    rows = [(1, "s", [("human", "a"), ("gpt", "b")]), (2, None, [("human", "a")]), (3, "s", None)]
    table = spark.createDataFrame(rows, "id long, system string, conversations array<struct<from: string, value: string>>")
    found = [(x.id, x.turn, x.role, x.text) for x in chat.turns_of_table(table, "id").orderBy("id", "turn").collect()]
    assert found == [*((1, k, *x) for k, x in enumerate(turns)), (2, 0, "user", "a"), (3, 0, "system", "s")]


CONTROL = "<|turn|>user<|text|>\\ </s>[INST] ok [/INST]<|end|>\\\\<s>"  # made up to test escaping


def test_chats_are_read_back_exactly(spark):
    chats = {1: [("user", "hi"), ("assistant", CONTROL), ("user", ""), ("assistant", "bye é")], 2: [("assistant", CONTROL * 2)], 3: [("", "x")]}
    rows = [(c, k, role or None, text or None, "extra") for c, turns in chats.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted_by string")
    formatted = chat.format_turns(chat.turns_of_table(table, "conv_id", "turn"))
    for x in chat.read_back(formatted, "conv_id").collect():
        turns = chats[x.conv_id]
        said = "".join(t for role, t in turns if role == "assistant")
        assert x.n_turns == len(turns) and x.loss_chars == len(said)
        assert x.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert x.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    for x in formatted.collect():
        assert not any(c in x.formatted[len(chat.ROLE) : -len(chat.END)].replace(chat.TEXT, "", 1) for c in chat.CONTROLS)


def test_records_of_any_layout_become_turns(spark):
    """Made-up records in the layouts of common chat data sets."""
    records = [
        {"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}], "id": 5},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]},
        {"prompt": "a", "completion": "b"}, {"instruction": "a", "input": None, "output": "b", "text": "x"},
        {"instruction": "a", "input": "c", "output": "b"}, {"unknown": 1}]
    table = spark.createDataFrame([(i, json.dumps(x)) for i, x in enumerate(records)] + [(6, "{broken"), (7, None)], "id long, body string")
    found = {}
    for x in chat.turns_of_json(table, "id", "body").orderBy("id", "turn").collect():
        found.setdefault(x.id, []).append((x.turn, x.role, x.text))
    plain = [(0, "user", "a"), (1, "assistant", "b")]
    assert [found[i] for i in range(4)] == [plain] * 4
    assert found[4] == [(0, "user", "a\n\nc"), (1, "assistant", "b")]
    assert found[5] == found[6] == found[7] == [(None, None, None)]
    typed = spark.createDataFrame([(1, "a", None, "b")], "id long, instruction string, input string, output string")
    assert [(x.turn, x.role, x.text) for x in chat.turns_of_table(typed, "id").orderBy("turn").collect()] == plain
