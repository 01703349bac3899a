"""Licence notices and texts, found by matching template markup word by word.

A template is a licence's wording with two kinds of regions marked as in the
public licence-list templates: optional text between <<beginOptional>> and
<<endOptional>>, and replaceable text, <<var;...>>, which stands for any words
(a name, a year). A place in a text matches if all mandatory words stand in
order with nothing else between them.

A replaceable region has no greatest length: it ends where the wording after it
begins. So a template is cut at its regions, and each piece is compiled into an
automaton over words. A region that states a length itself, <<var;words=N>>, is
part of its piece's automaton; such regions may also stand in optional text.

Defined results: a null or empty text has no words and no matches; repeated rows
give repeated results; templates that overlap are all reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)([^>]*)>>")
_LENGTH = re.compile(r";words=([0-9]+)")


class Template(NamedTuple):
    name: str
    label: str
    text: str


#: Bare mentions of a licence.
MENTIONS = [
    Template("mit mention", "mit", "MIT License"),
    Template("apache mention", "apache", "Apache License"),
    Template("gpl mention", "gpl", "General Public License"),
]

#: Sentences that grant a licence, and whole licence texts.
NOTICES = [
    Template("mit notice", "mit",
             "<<beginOptional>>released<<endOptional>> under the <<beginOptional>>terms of the"
             "<<endOptional>> MIT License"),
    Template("apache notice", "apache",
             "licensed under the Apache License <<beginOptional>>Version 2.0<<endOptional>>"),
    Template("gpl notice", "gpl",
             "licensed under the GNU <<beginOptional>>Lesser<<endOptional>> <<beginOptional>>Affero"
             "<<endOptional>> General Public License <<beginOptional>>version "
             "<<var;name=version;words=24>> or later<<endOptional>>"),
    Template("gpl terms", "gpl",
             "redistribute it and/or modify it under the terms of the GNU <<beginOptional>>Lesser"
             "<<endOptional>> <<beginOptional>>Affero<<endOptional>> General Public License as "
             "published by the Free Software Foundation"),
    Template("creative commons notice", "cc-by",
             "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> "
             "CC BY <<beginOptional>>NC<<endOptional>> <<beginOptional>>SA<<endOptional>> "
             "<<beginOptional>>ND<<endOptional>> <<beginOptional>>4.0<<endOptional>>"),
    Template("creative commons long notice", "cc-by",
             "licensed under <<beginOptional>>a<<endOptional>> <<beginOptional>>the<<endOptional>> "
             "Creative Commons Attribution <<var;name=terms;words=24>> License"),
    Template("mit text", "mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name=software>> and associated documentation files (the "Software"), to deal in the
        Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<beginOptional>>(including the next
        paragraph)<<endOptional>> shall be included in all copies or substantial portions of the
        Software."""),
    Template("isc text", "isc", """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies."""),
    Template("bsd text", "bsd", """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: <<beginOptional>>1<<endOptional>>
        Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. <<beginOptional>>2<<endOptional>> Redistributions
        in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the
        distribution."""),
]


def words(text: str | None) -> list[bytes]:
    """A text's words as UTF-8, with A-Z in lower case."""
    return _WORD.findall((text or "").encode().lower())


def pieces(template: str) -> list[str]:
    """A template cut at its replaceable regions without a length."""
    cuts, depth = [0], 0
    for mark in _MARKUP.finditer(template):
        depth += {"beginOptional": 1, "endOptional": -1, "var": 0}[mark[1]]
        if mark[1] == "var" and not _LENGTH.search(mark[2]):
            if depth:
                raise ValueError("a replaceable region in optional text must state its length in words")
            cuts += [mark.start(), mark.end()]
    cuts.append(len(template))
    return [template[a:b] for a, b in zip(cuts[::2], cuts[1::2])]


class Automaton:
    """Accepts word sequences that fit a piece of a template.

    steps[state] maps a word to the next states; anything[state] are the next
    states after any word. States already include those reached by leaving out
    optional and replaceable text.
    """

    def __init__(self, template: str):
        steps: list[dict[bytes, int]] = [{}]
        anything: list[int | None] = [None]
        skips: dict[int, set[int]] = defaultdict(set)
        open_regions = []

        def new_state() -> int:
            steps.append({})
            anything.append(None)
            return len(steps) - 1

        at, parts = 0, _MARKUP.split(template)
        for text, kind, options in zip(parts[::3], [None] + parts[1::3], [None] + parts[2::3]):
            if kind == "beginOptional":
                open_regions.append(at)
            elif kind == "endOptional":
                skips[open_regions.pop()].add(at)
            elif kind == "var":
                region = [at]
                for _ in range(int(_LENGTH.search(options)[1])):
                    anything[at] = at = new_state()
                    region.append(at)
                for state in region[:-1]:
                    skips[state].add(at)
            for word in words(text):
                steps[at][word] = at = new_state()
        self.accept = at

        def reached(state: int) -> frozenset[int]:
            found, queue = {state}, [state]
            while queue:
                for other in skips[queue.pop()] - found:
                    found.add(other)
                    queue.append(other)
            return frozenset(found)

        reach = [reached(s) for s in range(len(steps))]
        self.start = reach[0]
        self.steps = [{w: reach[s] for w, s in own.items()} for own in steps]
        self.anything = [reach[s] if s is not None else frozenset() for s in anything]
        if self.accept in self.start or any(self.anything[s] for s in self.start):
            raise ValueError("a template, and what follows a replaceable region, must begin with a word of its own")
        self.first_words = {w for s in self.start for w in self.steps[s]}

    def match(self, text: list[bytes], at: int) -> int | None:
        """The end of the longest accepted sequence that starts at a word, if any."""
        states, end = self.start, None
        for i in range(at, len(text)):
            states = frozenset().union(*(self.steps[s].get(text[i], ()) for s in states),
                                       *(self.anything[s] for s in states))
            if not states:
                break
            if self.accept in states:
                end = i + 1
        return end


class Matcher:
    """Finds all places of a template in a text, in time linear in the text."""

    def __init__(self, template: str):
        self.first, *self.later = map(Automaton, pieces(template))

    def complete(self, text: list[bytes], begun: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The places (start, end) of the template, from those of its first piece."""
        for piece in self.later:
            if not begun:
                break
            own = [(i, end) for i in range(begun[0][1], len(text)) if text[i] in piece.first_words
                   and (end := piece.match(text, i)) is not None]
            starts = [i for i, _ in own]
            follow = ((start, bisect_left(starts, end)) for start, end in begun)
            begun = [(start, own[at][1]) for start, at in follow if at < len(own)]
        return begun

    def find(self, text: list[bytes]) -> list[tuple[int, int]]:
        return self.complete(text, [(i, end) for i, word in enumerate(text) if word in self.first.first_words
                                    and (end := self.first.match(text, i)) is not None])


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """doc_id, n_words and matches (template, label, first and end word) of every document."""
    templates = MENTIONS + NOTICES if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = defaultdict(list)
        for template in templates:
            matcher = Matcher(template.text)
            for word in matcher.first.first_words:
                by_word[word].append((template, matcher))
        kind = pa.list_(pa.struct([("template", pa.string()), ("label", pa.string()),
                                   ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                own = words(text)
                counts.append(len(own))
                begun = defaultdict(list)
                for i, word in enumerate(own):
                    for template, matcher in by_word.get(word, ()):
                        if (end := matcher.first.match(own, i)) is not None:
                            begun[template, matcher].append((i, end))
                found.append(sorted(
                    ({"template": t.name, "label": t.label, "start": start, "end": end}
                     for (t, matcher), places in begun.items()
                     for start, end in matcher.complete(own, places)), key=itemgetter("start")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, kind)],
                ["doc_id", "n_words", "matches"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, "
              "matches array<struct<template: string, label: string, start: long, end: long>>")
