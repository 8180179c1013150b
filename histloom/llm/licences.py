"""Licence notices in texts, found by a positional index of their rare words.

Templates hold the wording of common notices.  The index lists where each template
has its rarest words, rare meaning few documents of the corpus have them.  Each
template has its own, so notices in one file do not hide each other.  Where enough of them
stand about as far apart as in a template, the template is laid over the text there.  It counts
as found if most of its words fit, in order and with a few words added or left out, and
its key phrases are all there.  A template lists so many words that no place where it fits
is missed.

A few phrases name a licence by themselves; all places of them are counted too.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histloom.llm.common import table, utf8_values

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Template:
    """Wording of a notice, and phrases without which it is another licence's."""

    label: str
    text: str
    keys: tuple[str, ...]


TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction", ("permission is hereby granted", "without restriction")),
    Template("mit", "released under the mit license", ("mit license",)),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
             ("apache license version 2",)),
    Template("apache-2", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
             "conditions are met", ("source and binary forms", "with or without modification")),
    Template("gpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
             "published by the free software foundation either version 3 of the license", ("gnu general public license", "version 3")),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
             ("attribution noncommercial",)),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", ("attribution sharealike",)),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
    Template("gpl-2", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
             "published by the free software foundation either version 2 of the license", ("gnu general public license", "version 2")),
    Template("gpl-2", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Template("lgpl-3", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
             "published by the free software foundation either version 3 of the license", ("gnu lesser general public license", "version 3")),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3", ("gnu lesser general public license version 3",)),
    Template("lgpl-2.1", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as "
             "published by the free software foundation either version 2 1 of the license", ("gnu lesser general public license", "version 2 1")),
    Template("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", ("gnu lesser general public license version 2 1",)),
    Template("agpl-3", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as "
             "published by the free software foundation either version 3 of the license", ("gnu affero general public license", "version 3")),
    Template("agpl-3", "licensed under the gnu affero general public license version 3", ("gnu affero general public license version 3",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the "
             "above copyright notice and this permission notice appear in all copies", ("with or without fee", "appear in all copies")),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
    Template("cc0-1", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
             ("waived all copyright",)),
    Template("bsl-1", "distributed under the boost software license version 1 0", ("boost software license",)),
    Template("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0",
             ("eclipse public license",)),
)
#: Labels of the identifiers that follow ``SPDX-License-Identifier:``, as words.
IDENTIFIERS = {
    "mit": "mit", "apache 2 0": "apache-2", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3", "agpl 3 0": "agpl-3", "mpl 2 0": "mpl-2", "isc": "isc", "unlicense": "unlicense", "cc0 1 0": "cc0-1", "bsl 1 0": "bsl-1",
    "epl 2 0": "epl-2", "cc by 4 0": "cc-by", "cc by sa 4 0": "cc-by-sa", "cc by nc 4 0": "cc-by-nc",
}
TEMPLATES += tuple(Template(label, f"spdx license identifier {name}", (f"license identifier {name}",)) for name, label in IDENTIFIERS.items())
#: Share of a template's rarity that must fit where it is laid over the text.
FIT = 0.8
#: So many words a notice may have gained or lost at any place, against the template.
SHIFT = 3

#: Lower-case letters, digits and all characters beyond ASCII make words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class NoticeIndex:
    """Where each template has its rarest words, and how rare each word is."""

    def __init__(self, templates: tuple[Template, ...], documents: int, having: Mapping[bytes, int]):
        self.templates = templates
        self.words = [words_of(t.text.encode()) for t in templates]
        self.rarity = {w: math.log((1 + documents) / (1 + having.get(w, 0))) + 0.01 for ws in self.words for w in ws}
        self.total = [sum(self.rarity[w] for w in words) for words in self.words]
        self.postings = defaultdict(list)
        #: Rarity of its listed words that must be found wherever a template fits.
        self.needed = []
        for number, words in enumerate(self.words):
            listed = self._rarest(number)
            for place in listed:
                self.postings[words[place]].append((number, place))
            self.needed.append(sum(self.rarity[words[p]] for p in listed) - (1 - FIT) * self.total[number] - 1e-9)

    def _rarest(self, number: int) -> list[int]:
        """Places of a template's rarest words, of which at least two fit wherever the template does."""
        words, found, listed = self.words[number], [], 0.0
        for place in sorted(range(len(words)), key=lambda i: (-self.rarity[words[i]], i)):
            found.append(place)
            listed += self.rarity[words[place]]
            # without all but the rarest of them, too little would be left to fit
            if listed - self.rarity[words[found[0]]] > (1 - FIT) * self.total[number] + 1e-9:
                break
        return found

    def _starts(self, number: int, votes: dict[int, set[int]]) -> set[int]:
        """Where the template may start, given the listed places that vote for each start."""
        starts, ordered = set(), sorted(votes)
        for k, first in enumerate(ordered):
            near = takewhile(lambda start: start <= first + SHIFT, ordered[k:])
            places = set().union(*(votes[start] for start in near))
            if sum(self.rarity[self.words[number][p]] for p in places) >= self.needed[number]:
                starts.update(range(first - SHIFT, first + 1))
        return starts

    def fit(self, number: int, words: list[bytes], start: int) -> float:
        """Share of the template's rarity that ``words`` have in order, each up to ``SHIFT`` words after its place from ``start`` on."""
        best = [0.0] * (SHIFT + 2)
        for at, word in enumerate(self.words[number], start):
            now = [0.0] * (SHIFT + 2)
            for k in range(SHIFT + 1):
                # the template's word is missing here, or the text's is extra, or both are the same
                now[k] = max(best[k + 1], now[k - 1] if k else 0.0)
                if 0 <= at + k < len(words) and words[at + k] == word:
                    now[k] = max(now[k], best[k] + self.rarity[word])
            best = now
        return max(best) / self.total[number]

    def has_keys(self, number: int, words: list[bytes], start: int) -> bool:
        there = words[max(0, start) : max(0, start + len(self.words[number]) + SHIFT)]
        text = b" " + b" ".join(there) + b" "
        return all(b" " + k.encode() + b" " in text for k in self.templates[number].keys)

    def search(self, words: list[bytes]) -> dict[str, float]:
        """Labels of the templates found, each with the best fit."""
        if self.postings.keys().isdisjoint(words):
            return {}
        votes: dict[int, dict[int, set[int]]] = defaultdict(lambda: defaultdict(set))
        for at, word in enumerate(words):
            if word in self.postings:
                for number, place in self.postings[word]:
                    votes[number][at - place].add(place)
        found: dict[str, float] = {}
        for number, voted in votes.items():
            label = self.templates[number].label
            for start in self._starts(number, voted):
                if self.has_keys(number, words, start):
                    fit = min(1.0, self.fit(number, words, start))
                    if fit >= FIT and fit > found.get(label, 0):
                        found[label] = fit
        return found


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(number of the first word, label) of each place of a phrase."""
    text, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at = text.find(wanted)
        while at >= 0:
            found.append((text.count(b" ", 0, at), label))
            at = text.find(wanted, at + 1)
    return found


def _count_words(wanted: frozenset[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having: Counter = Counter()
        for batch in batches:
            having[b""] += batch.num_rows
            for text in utf8_values(batch.column(0)):
                having.update(wanted.intersection(words_of(text)))
        yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in having], pa.string()), "n": pa.array(list(having.values()), pa.int64())})

    return run


def notice_index(docs: DataFrame, text_column: str = "text", templates: tuple[Template, ...] = TEMPLATES) -> NoticeIndex:
    """An index of ``templates`` with the rarity of their words over all of ``docs``."""
    wanted = frozenset(w for t in templates for w in words_of(t.text.encode()))
    counted = docs.select(text_column).mapInArrow(_count_words(wanted), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    having = {r.word.encode(): r.n for r in counted.collect()}  # at most one row for each word of the templates
    return NoticeIndex(templates, having.pop(b"", 0), having)


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def scan_licences(docs: DataFrame, index: NoticeIndex, text_column: str = "text", phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """The other columns of ``docs`` with the notices found in each text.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and ``last_word`` are the
    first and last of their starts, null without any.  ``labels`` adds those of the
    templates; ``score`` is the best fit, 1 for a phrase.  Null texts count as empty.
    Columns called like a result column are replaced.
    """
    names = [f.split()[0] for f in RESULT.split(", ")]
    rest = [c for c in docs.columns if c != text_column and c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8_values(batch.column(0)):
                words = words_of(text)
                places, found = phrase_places(words, phrases), index.search(words)
                starts, base = [at for at, _ in places], {label for _, label in places}
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | found.keys())), 1.0 if base else min(1.0, max(found.values(), default=0.0))))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], names=[*rest, *names])

    added = [F.lit(None).cast(f.split()[1]).alias(f.split()[0]) for f in RESULT.split(", ")]
    return docs.select(text_column, *rest).mapInArrow(run, docs.select(*rest, *added).schema)


def documents_with_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the licence phrases and notices in its text."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licences(docs, notice_index(docs))
