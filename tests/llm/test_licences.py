from __future__ import annotations

import random
import re

from histloom.llm import licences as lc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICES = ["Released under the MIT License.", "Licensed under the Apache License, Version 2.0", "cc-by-nc", "CC BY\nNC", "under the MIT Licenses",
           "This work is licensed under the GNU General Public License, version 3."]


def expected(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in lc.PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_match_plain_python(documents):
    rng = random.Random(2)
    texts = [None, "", "...", "cc by nc by nc cc by nc", "é ü ÀB", "x " * 20000 + NOTICES[0]]
    for _ in range(60):
        parts = [rng.choice([*NOTICES, "the river", "2.0", "by", "under the", "license"]) for _ in range(rng.randrange(1, 9))]
        texts.append(rng.choice([" ", "\n", "; "]).join(parts))
    docs = documents(list(enumerate(texts)))
    got = {r.doc_id: r for r in lc.scan_licences(docs, lc.notice_index(docs)).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_templates_find_more_than_phrases(documents):
    filler = "the survey of the river and the lake was made by the town in the summer and it is free for you to use"
    rows = [(i, f"{filler} {i}") for i in range(50)]
    rows += [(100, f"{filler}. {NOTICES[5]} {filler}"),
             (101, "Permission is hereby granted, free of charge, to any individual obtaining a copy of this software and associated documentation "
                   "files (the 'Software'), to deal in the Software without restriction"),
             (102, "the general public had no license to use version 3 of the software"),
             (103, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.")]
    docs = documents(rows)
    got = {r.doc_id: r.labels for r in lc.scan_licences(docs, lc.notice_index(docs)).where("labels != ''").collect()}
    assert got == {100: "gpl-3", 101: "mit", 103: "cc-by-sa"}


def test_finds_each_of_several_notices(documents):
    # made-up files, each with two or more notices of the usual wording
    whole = {t.label: t.text for t in lc.TEMPLATES if t.label in ("mit", "bsd") and len(t.text) > 100}
    gpl = "Licensed under the GNU General Public License version 3"
    files = {1: (f"{whole['mit']}. {gpl}", "gpl-3,mit"), 2: (f"{whole['bsd']}. {gpl}", "bsd,gpl-3"),
             3: ("\n".join(t.text for t in lc.TEMPLATES), ",".join(sorted({t.label for t in lc.TEMPLATES})))}
    filler = "the survey of the river and the lake was made by the town under the general plan of the public office"
    docs = documents([(i, text) for i, (text, _) in files.items()] + [(i, f"{filler} {i} version 3 licensed") for i in range(10, 400)])
    got = {r.doc_id: r.labels for r in lc.scan_licences(docs, lc.notice_index(docs)).where("labels != ''").collect()}
    assert got == {i: labels for i, (_, labels) in files.items()}


def laid_everywhere(index, words):
    """Best fit per label with every template laid at every place of the text."""
    found = {}
    for number, template in enumerate(index.templates):
        for start in range(-lc.SHIFT - len(index.words[number]), len(words)):
            fit = min(1.0, index.fit(number, words, start))
            if fit >= lc.FIT and index.has_keys(number, words, start):
                found[template.label] = max(fit, found.get(template.label, 0))
    return found


def test_search_equals_every_template_at_every_place():
    rng = random.Random(5)
    having = {w: rng.randrange(1, 900) for t in lc.TEMPLATES for w in lc.words_of(t.text.encode())}
    index = lc.NoticeIndex(lc.TEMPLATES, 1000, having)
    labels = set()
    for _ in range(120):
        words = []
        for _ in range(rng.randrange(1, 4)):
            part = list(index.words[rng.randrange(len(lc.TEMPLATES))])
            for _ in range(rng.randrange(5)):
                at = rng.randrange(len(part) + 1)
                part[at : at + rng.randrange(2)] = [rng.choice([b"river", b"the", b"license", b"2"])] * rng.randrange(3)
            words += [b"by"] * rng.randrange(3) + part
        got = index.search(words)
        assert got == laid_everywhere(index, words), words
        labels |= got.keys()
    assert labels == {t.label for t in lc.TEMPLATES}


def test_common_licences_and_changed_notices(documents):
    # made-up files with notices in the usual wording
    mit = next(t.text for t in lc.TEMPLATES if t.label == "mit")
    files = {1: ("# SPDX-License-Identifier: LGPL-3.0-or-later", "lgpl-3"), 2: ("// SPDX-License-Identifier: GPL-2.0-only\nint x;", "gpl-2"),
             3: (mit.replace("obtaining a copy", "obtaining a full and complete copy"), "mit"), 4: (mit.replace("free of charge ", ""), "mit"),
             5: ("Licensed under the GNU Lesser General Public License, version 3", "lgpl-3"),
             6: ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
                 "that the above copyright notice and this permission notice appear in all copies.", "isc")}
    filler = "the survey of the river and the lake was made by the town under the general plan of the public office"
    docs = documents([(i, text) for i, (text, _) in files.items()] + [(i, f"{filler} {i} license 2 0 identifier") for i in range(10, 400)])
    got = {r.doc_id: r.labels for r in lc.scan_licences(docs, lc.notice_index(docs)).where("labels != ''").collect()}
    assert got == {i: labels for i, (_, labels) in files.items()}


def test_empty_table(documents):
    assert lc.scan_licences(documents([]), lc.notice_index(documents([]))).count() == 0
