"""License notices by diagonal voting on word k-grams, verified word by word.

Runs of GRAM words that a text shares with a template vote for their diagonal, the offset between text
and template.  Neighbouring diagonals, as words added or dropped make them, are merged into a span.
Where enough of the template's places are voted for, the words themselves are aligned, and of templates
that claim the same words only the best one counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import words

GRAM = 3
#: Diagonals that far apart at most belong to one span.
DRIFT = 6
#: A word in common outweighs that many words that stand between others in the text only.
WORTH = 8


@dataclass(frozen=True)
class Template:
    """``share`` is the part of the text that must be there; at 1 it must stand whole.

    ``telling`` has words that tell similar licenses apart: a notice holds those that ``text`` has, and no others.
    """

    label: str
    text: str
    share: float = 0.6
    telling: str = ""


def _creative_commons() -> list[Template]:
    """The six licenses, in the usual spellings of their terms."""
    spellings = {
        "nc": ["NonCommercial", "Non-Commercial"],
        "sa": ["ShareAlike", "Share Alike"],
        "nd": ["NoDerivatives", "No Derivatives", "NoDerivs"],
    }
    telling = " ".join(sum(spellings.values(), []))
    return [
        Template(
            "-".join(["cc-by", *terms]),
            f"licensed under a Creative Commons {'-'.join(['Attribution', *spelled])} 4.0 International License",
            telling=telling,
        )
        for terms in [(), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")]
        for spelled in product(*[spellings[term] for term in terms])
    ]


def _gnu(label: str, name: str) -> Template:
    return Template(
        label,
        f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation",
        telling="Lesser Library Affero",
    )


PHRASES = [
    Template("mit", "under the MIT License", share=1),
    Template("apache-2", "Apache License, Version 2", share=1),
    Template("cc-by-nc", "CC BY-NC", share=1),
]
#: Opening words and grant lines of common public licenses.
NOTICES = [
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
        telling="1",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    Template("gpl-3", "GNU General Public License, version 3", share=1),
    Template("gpl-2", "GNU General Public License, version 2", share=1),
    _gnu("gpl", "GNU General Public License"),
    _gnu("lgpl", "GNU Lesser General Public License"),
    _gnu("lgpl", "GNU Library General Public License"),
    _gnu("agpl", "GNU Affero General Public License"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", telling="1"),
    *_creative_commons(),
]


def _words(text: str | None) -> np.ndarray:
    return words.word_hashes(text, words.LETTERS_AND_DIGITS)


def _best_end(text: np.ndarray, template: np.ndarray) -> tuple[int, int]:
    """Where the best alignment with the template ends in the text, and its score.

    Words in common count WORTH each, words between them in the text only count -1.
    """
    steps = np.arange(len(text) + 1)
    best = np.zeros(len(text) + 1, np.int64)
    for word in template:
        best[1:] = np.maximum(best[1:], np.where(text == word, best[:-1] + WORTH, 0))
        best = np.maximum.accumulate(best + steps) - steps
    return int(best.argmax()), int(best.max())


def _align(text: np.ndarray, template: np.ndarray) -> tuple[int, int, int]:
    """Start and end of the passage most like the template, and its score."""
    end, _ = _best_end(text, template)
    length, score = _best_end(text[:end][::-1], template[::-1])
    return end - length, end, score


class _Finder:
    """Notices of one template in texts given as word hashes."""

    def __init__(self, template: Template):
        self.template = template
        self.words = _words(template.text)
        self.grams = words.runs_of(self.words, GRAM)
        self.telling = _words(template.telling)

    def find(self, text: np.ndarray, at: np.ndarray, grams: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Score of the alignment, start, end and share of each notice; ``grams`` are the k-grams ``at`` some places."""
        match, place = np.nonzero(grams[:, None] == self.grams)
        at, needed = at[match], self.template.share * len(self.grams)
        if len(at) < needed:
            return
        diagonals = at - place
        if self.template.share == 1:
            firsts, votes = np.unique(diagonals, return_counts=True)
            for first in firsts[votes == len(self.grams)].tolist():
                yield WORTH * len(self.words), first, first + len(self.words), 1.0
            return
        order = np.argsort(diagonals, kind="stable")
        spans = np.split(order, np.flatnonzero(np.diff(diagonals[order]) > DRIFT) + 1)
        left = [(s, max(diagonals[s[0]], 0), min(diagonals[s[-1]] + len(self.words), len(text))) for s in spans]
        while left:
            span, low, high = left.pop()
            if len(np.unique(place[span])) < needed:
                continue
            start, end, score = _align(text[low:high], self.words)
            start, end = int(low + start), int(low + end)
            share = (score + end - start) // (WORTH + 1) / len(self.words)
            told = np.isin(self.telling, text[start:end]) == np.isin(self.telling, self.words)
            if share >= self.template.share and told.all():
                yield score, start, end, share
            # A span may hold further notices on both sides of this one.
            left += [(span[at[span] + GRAM <= start], low, start), (span[at[span] >= end], end, high)]


def _notices(text: np.ndarray, finders: list[_Finder], known: np.ndarray) -> Iterator[tuple[str, str, int, float]]:
    """label, template, first word and share; ``known`` has the k-grams of all templates in order."""
    grams = words.runs_of(text, GRAM)
    at = np.flatnonzero(known[np.searchsorted(known[:-1], grams)] == grams)
    taken = np.zeros(len(text) if len(at) else 0, bool)
    found = [(f.template, *notice) for f in finders if len(at) for notice in f.find(text, at, grams[at])]
    for template, _, start, end, share in sorted(found, key=lambda notice: -notice[1]):
        if template.share == 1 or not taken[start:end].any():
            taken[start:end] |= template.share < 1
            yield template.label, template.text, start, share


def count_words(docs: DataFrame) -> DataFrame:
    """doc_id and n_words of every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for text in batch.column("text"):
                inside = words.LETTERS_AND_DIGITS[np.frombuffer((text.as_py() or "").encode(), np.uint8)]
                counts.append(np.count_nonzero(inside[1:] > inside[:-1]) + int(inside[:1].any()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long")


def find_licenses(docs: DataFrame, templates: list[Template] = PHRASES + NOTICES) -> DataFrame:
    """License notices in whole texts: doc_id, label, template, first_word, score.

    Words are runs of ASCII digits, letters and characters beyond ASCII, counted from 0.  ``score`` is the
    part of the template's words that the notice holds in their order, 1 for phrases.  Templates that must stand
    whole are reported wherever they do; of the others, no two claim the same words.  Null texts and those of
    fewer than GRAM words hold none.  Rows that repeat a doc_id with the same text count once.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [_Finder(template) for template in templates]
        known = np.unique(np.concatenate([finder.grams for finder in finders]))
        for batch in batches:
            rows = [
                (doc_id.as_py(), *notice)
                for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                for notice in _notices(_words(text.as_py()), finders, known)
            ]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)], ["doc_id", "label", "template", "first_word", "score"]
            )

    schema = "doc_id long, label string, template string, first_word long, score double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema).distinct()
