"""Find licence statements in texts with ordered signature rules.

Each rule is a regular expression for one way of naming one licence, or for a
sentence that only this licence or its usual notice has (``WORDING``), so that
texts which never name their licence are found too. A rule
runs only on texts that hold its keyword. Where matches overlap, the rule of
higher priority wins and matches inside it are dropped, so "GNU General
Public License, version 3" is not reported as an unversioned GPL as well.

Three plain phrases (``BASE``) are counted wherever they stand, whatever the
rules make of them. Words are runs of ASCII letters, digits and any other
non-ASCII characters, in lower case.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickbars.llm.text import IN_WORD, LOWER, slices, text_bytes, word_spans

#: Phrase and label of the licences that are always counted.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and the names that licence texts and headers use for it.
NAMES = {
    "0bsd": ["zero clause bsd license", "0bsd"],
    "afl-3.0": ["academic free license version 3.0"],
    "agpl-3.0": ["gnu affero general public license version 3", "agpl v3", "agplv3"],
    "apache-1.1": ["apache software license version 1.1"],
    "apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache 2.0 license"],
    "artistic-2.0": ["artistic license 2.0"],
    "bsd-2-clause": ["bsd 2 clause license", "simplified bsd license", "freebsd license"],
    "bsd-3-clause": ["bsd 3 clause license", "new bsd license", "revised bsd license"],
    "bsl-1.0": ["boost software license version 1.0", "boost software license"],
    "cc-by-2.0": ["cc by 2.0", "creative commons attribution 2.0"],
    "cc-by-3.0": ["cc by 3.0", "creative commons attribution 3.0"],
    "cc-by-4.0": ["cc by 4.0", "creative commons attribution 4.0"],
    "cc-by-sa-3.0": ["cc by sa 3.0", "creative commons attribution sharealike 3.0"],
    "cc-by-sa-4.0": ["cc by sa 4.0", "creative commons attribution sharealike 4.0"],
    "cc-by-nc-4.0": ["cc by nc 4.0", "creative commons attribution noncommercial 4.0"],
    "cc-by-nd-4.0": ["cc by nd 4.0", "creative commons attribution noderivatives 4.0"],
    "cc-by-nc-sa-4.0": ["cc by nc sa 4.0", "creative commons attribution noncommercial sharealike 4.0"],
    "cc-by-nc-nd-4.0": ["cc by nc nd 4.0", "creative commons attribution noncommercial noderivatives 4.0"],
    "cc0-1.0": ["cc0 1.0", "cc0"],
    "cddl-1.0": ["common development and distribution license"],
    "cpl-1.0": ["common public license version 1.0"],
    "ecl-2.0": ["educational community license version 2.0"],
    "epl-1.0": ["eclipse public license version 1.0", "eclipse public license v1.0"],
    "epl-2.0": ["eclipse public license version 2.0", "eclipse public license v2.0"],
    "eupl-1.2": ["european union public licence", "eupl v1.2"],
    "gfdl-1.3": ["gnu free documentation license"],
    "gpl-2.0": ["gnu general public license version 2", "gnu general public license v2", "gplv2", "gpl v2"],
    "gpl-3.0": ["gnu general public license version 3", "gnu general public license v3", "gplv3", "gpl v3"],
    "isc": ["isc license"],
    "lgpl-2.1": ["gnu lesser general public license version 2.1", "lgpl v2.1"],
    "lgpl-3.0": ["gnu lesser general public license version 3", "lgpl v3", "lgplv3"],
    "mit": ["mit license", "expat license"],
    "mpl-1.1": ["mozilla public license version 1.1"],
    "mpl-2.0": ["mozilla public license version 2.0", "mozilla public license v2.0", "mpl 2.0"],
    "ms-pl": ["microsoft public license"],
    "odbl-1.0": ["open database license"],
    "ofl-1.1": ["sil open font license"],
    "openssl": ["openssl license"],
    "osl-3.0": ["open software license version 3.0"],
    "php-3.01": ["php license version 3.01"],
    "postgresql": ["postgresql license"],
    "psf-2.0": ["python software foundation license"],
    "unlicense": ["the unlicense"],
    "upl-1.0": ["universal permissive license"],
    "wtfpl": ["wtfpl"],
    "zlib": ["zlib license"],
}

#: Label and what stands in the licence, in its usual notice or in its address.
WORDING = {
    "0bsd": ["distribute this software for any purpose with or without fee is hereby granted the software is provided as is"],
    "afl-3.0": ["under any license of your choice that does not contradict the terms and conditions including licensor"],
    "agpl-3.0": ["gnu affero general public license as published by the free software foundation either version 3",
                 "your modified version must prominently offer all users interacting with it remotely through a computer network"],
    "apache-1.1": ["this product includes software developed by the apache software foundation"],
    "apache-2.0": ["apache org licenses license 2.0",
                   "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"],
    "artistic-2.0": ["this license establishes the terms under which a given free software package may be copied"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted"],
    "bsd-2-clause": ["other materials provided with the distribution this software is provided by the copyright holders"],
    "bsd-3-clause": ["nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "bsl-1.0": ["to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "cc-by-2.0": ["creativecommons org licenses by 2.0"],
    "cc-by-3.0": ["creativecommons org licenses by 3.0"],
    "cc-by-4.0": ["creativecommons org licenses by 4.0"],
    "cc-by-sa-3.0": ["creativecommons org licenses by sa 3.0"],
    "cc-by-sa-4.0": ["creativecommons org licenses by sa 4.0"],
    "cc-by-nc-4.0": ["creativecommons org licenses by nc 4.0"],
    "cc-by-nd-4.0": ["creativecommons org licenses by nd 4.0"],
    "cc-by-nc-sa-4.0": ["creativecommons org licenses by nc sa 4.0"],
    "cc-by-nc-nd-4.0": ["creativecommons org licenses by nc nd 4.0"],
    "cc0-1.0": ["creativecommons org publicdomain zero 1.0",
                "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders"],
    "cddl-1.0": ["the combination of files containing original software with files containing modifications"],
    "cpl-1.0": ["the accompanying program is provided under the terms of this common public license"],
    "ecl-2.0": ["contributions by an individual employed by an institution or organization is limited to patent claims"],
    "epl-1.0": ["eclipse org legal epl v10"],
    "epl-2.0": ["eclipse org legal epl 2.0", "eclipse org legal epl v20"],
    "eupl-1.2": ["eupl version 1.2"],
    "gfdl-1.3": ["means any world wide web server that publishes copyrightable works"],
    "gpl-2.0": ["gnu general public license as published by the free software foundation either version 2",
                "gnu general public license as published by the free software foundation version 2", "gpl version 2",
                "you must cause the modified files to carry prominent notices stating that you changed the files"],
    "gpl-3.0": ["gnu general public license as published by the free software foundation either version 3",
                "gnu general public license as published by the free software foundation version 3", "gpl version 3",
                "section 13 concerning interaction through a network will apply to the combination as such"],
    "isc": ["for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear"],
    "lgpl-2.1": ["gnu lesser general public license as published by the free software foundation either version 2.1",
                 "applies to any software library or other program which contains a notice placed by the copyright holder"],
    "lgpl-3.0": ["gnu lesser general public license as published by the free software foundation either version 3",
                 "the object code form of an application may incorporate material from a header file that is part of the library"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl-1.1": ["means distribution or otherwise making the covered code available to a third party"],
    "mpl-2.0": ["mozilla org mpl 2.0", "means any form of the work other than source code form"],
    "odbl-1.0": ["opendatacommons org licenses odbl", "resulting from using the whole or a substantial part of the contents"],
    "ofl-1.1": ["can be bundled embedded redistributed and or sold with any software provided that any reserved names are not used"],
    "openssl": ["this product includes software developed by the openssl project"],
    "osl-3.0": ["that you distribute or communicate shall be licensed under this open software license"],
    "php-3.01": ["this product includes php software freely available from"],
    "postgresql": ["for any purpose without fee and without a written agreement is hereby granted"],
    "psf-2.0": ["psf hereby grants licensee a nonexclusive royalty free world wide license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "upl-1.0": ["free of charge and under any and all copyright rights in the software"],
    "wtfpl": ["you just do what the fuck you want to"],
    "zlib": ["altered source versions must be plainly marked as such and must not be misrepresented as being the original software"],
}

#: Phrase around a name, priority, and how surely it grants that licence.
FORMS = [
    ("spdx license identifier {label}", 4, 0.99),
    ("licensed under the {name}", 3, 0.95),
    ("licensed under {name}", 3, 0.95),
    ("released under the {name}", 3, 0.95),
    ("distributed under the terms of the {name}", 3, 0.95),
    ("under the terms of the {name}", 2, 0.9),
    ("{name}", 1, 0.6),
]

_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_WORD = re.compile(r"[0-9a-z]+")


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    certainty: float


def phrase_pattern(phrase: str, spellings: bool = False) -> re.Pattern:
    """Matches the words of ``phrase`` next to each other in lower-cased UTF-8; see ``places``.

    With ``spellings``, "licence" and "license" are the same.
    """
    words = [re.escape(w.encode()) for w in _WORD.findall(phrase)]
    if spellings:
        words = [re.sub(b"^licen[cs]e", b"licen[cs]e", w) for w in words]
    return re.compile(_GAP.join(words) + rb"(?![0-9a-z\x80-\xff])")


def places(pattern: re.Pattern, text: bytes) -> list[tuple[int, int]]:
    """Start and end of each match that begins a word.

    The pattern itself starts with plain letters, which ``re`` searches for
    several times faster than for a look-behind.
    """
    return [m.span() for m in pattern.finditer(text) if not m.start() or not IN_WORD[text[m.start() - 1]]]


@cache
def rules() -> tuple[Rule, ...]:
    """All signature rules: every form of every name, identifiers with a version, and wordings."""
    common = {"license", "licence", "public", "general", "version", "software", "the", "open"}
    found = []

    def keyword_of(phrase: str) -> bytes:
        return max(_WORD.findall(phrase), key=lambda w: (w not in common, len(w))).encode()

    for label, phrases in WORDING.items():
        found += [Rule(label, keyword_of(x), phrase_pattern(x, spellings=True), 3, 0.95) for x in phrases]
    for label in NAMES:
        if "-" in label:  # others are common words or names of products
            pattern = re.compile(re.escape(label.encode()) + rb"(?:-only|-or-later|\+)?(?![0-9a-z\x80-\xff])")
            found.append(Rule(label, label.encode(), pattern, 2, 0.8))
    for label, names in NAMES.items():
        for form, priority, certainty in FORMS:
            for name in names if "{name}" in form else [label]:
                phrase = form.format(name=name, label=label)
                found.append(Rule(label, keyword_of(name), phrase_pattern(phrase, spellings=True), priority, certainty))
    return tuple(found)


def detect(text: bytes) -> list[tuple[int, int, Rule]]:
    """Start, end and rule of each detection that no stronger one contains."""
    present: dict[bytes, bool] = {}
    matches = []
    for rule in rules():
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in text
        if present[rule.keyword]:
            matches += [(start, end, rule) for start, end in places(rule.pattern, text)]
    kept: list[tuple[int, int, Rule]] = []
    reach, last = -1, None
    # A match lies inside an earlier one exactly if it ends before the furthest end so far.
    for start, end, rule in sorted(matches, key=lambda m: (m[0], -m[1], -m[2].priority)):
        if end > reach:
            kept.append((start, end, rule))
            reach, last = end, rule
        elif rule.priority > last.priority:
            kept.append((start, end, rule))
    return kept


SCAN_SCHEMA = ("n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its key and the licences its whole text names.

    ``n_base`` counts the places of the ``BASE`` phrases; ``first_word`` and
    ``last_word`` are their smallest and largest word position (null without
    one). ``labels`` adds what the rules found. ``score`` is the certainty
    that the text grants some licence, 0 without any detection. Null texts
    count as empty; other columns are ignored.
    """
    base = [(phrase_pattern(p), p.split()[0].encode(), label) for p, label in BASE.items()]

    def run(batches):
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch["text"])
            starts, _, words = word_spans(data, bounds)
            lower, rows = LOWER[data].tobytes(), []
            for i in range(len(batch)):
                text = lower[bounds[i] : bounds[i + 1]]
                base_at = [(start, label) for p, word, label in base if word in text for start, _ in places(p, text)]
                found = detect(text)
                at = np.searchsorted(starts, [bounds[i] + p for p, _ in base_at]) - words[i]
                labels = {label for _, label in base_at}
                rows.append({
                    "n_words": int(words[i + 1] - words[i]), "n_base": len(base_at),
                    "first_word": int(at.min()) if len(at) else None, "last_word": int(at.max()) if len(at) else None,
                    "base_labels": ",".join(sorted(labels)),
                    "labels": ",".join(sorted(labels | {rule.label for _, _, rule in found})),
                    "score": 1.0 - float(np.prod([1 - rule.certainty for _, _, rule in found])),
                })
            out = pa.RecordBatch.from_pylist(rows, schema=_ARROW)
            yield pa.RecordBatch.from_arrays([batch["key"], *out.columns], ["key", *out.schema.names])

    chosen = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return chosen.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, {SCAN_SCHEMA}").withColumnRenamed("key", key)


_ARROW = pa.schema([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64())])
