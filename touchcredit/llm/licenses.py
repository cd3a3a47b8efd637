"""License scan: exact phrases, and text blocks that contain most of a license notice.

Notices are sets of words. All words of notices are counted in the corpus, and
each notice lists its words from the rarest on. A block can hold the required
share of a notice only if it has one of the notice's first words (prefix), has
enough different words (length), and enough of the notice is left after the
first word found (position); blocks that pass are compared exactly.

A block also has to hold the words that tell the notice from similar ones, in a row.

A block is ``BLOCK`` words in a row, or three times the notice if that is longer.
Blocks overlap by half, so a whole notice always lies within one, also if some words
are put in. Words are runs of letters and digits with
A-Z lower-cased. Null and empty texts have no words and no labels. Repeated rows
get equal results; an empty table gives an empty one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.words import ALPHANUMERIC, Texts, slices

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Common notices by label.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0 you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "licensed under a creative commons attribution sharealike 4 0 international license",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "proprietary": "all rights reserved no part of this may be reproduced without permission",
}
#: Words, by label, without which a notice is another one.
DECIDING = {
    "apache-2.0": "version 2 0", "cc-by-nc": "by nc", "cc-by-sa": "sharealike", "gpl-3.0": "version 3", "mpl-2.0": "mozilla public license",
}
BLOCK = 64
#: Least share of a notice's different words, in percent, that a block must hold.
CONTAINED = 85


def word_hashes(phrase: str) -> np.ndarray:
    """Hashes of a phrase's words, as in texts."""
    texts = next(slices(pa.array([phrase])))
    starts, ends, _ = texts.words(ALPHANUMERIC)
    return texts.hasher(folded=True)(starts, ends)


def corpus_counts(documents: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How often each wanted word stands in all texts together."""
    wanted = np.unique(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted) + 1, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                starts, ends, _ = texts.words(ALPHANUMERIC)
                words = texts.hasher(folded=True)(starts, ends)
                at = np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)
                total += np.bincount(np.where(wanted[at] == words, at, len(wanted)), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total[:-1])], ["at", "times"])

    rows = documents.select("text").mapInArrow(run, "at long, times long").groupBy("at").agg(F.sum("times").alias("times")).toArrow()
    times = dict(zip(rows["at"].to_pylist(), rows["times"].to_pylist(), strict=True))
    return {int(word): times.get(i, 0) for i, word in enumerate(wanted)}


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of a phrase stand in a row."""
    size = max(0, len(words) - len(phrase) + 1)
    return bool(np.logical_and.reduce([words[k : k + size] == word for k, word in enumerate(phrase)]).any())


class Notices:
    """Notices with their words in order of corpus frequency."""

    def __init__(self, notices: dict[str, str], counts: dict[int, int], deciding: dict[str, str] = DECIDING, contained: int = CONTAINED):
        self.words = {label: sorted(set(word_hashes(text).tolist()), key=lambda w: (counts.get(w, 0), w)) for label, text in notices.items()}
        self.needed = {label: -(-contained * len(words) // 100) for label, words in self.words.items()}
        self.deciding = {label: word_hashes(deciding[label]) for label in notices if label in deciding}
        self.half = {label: max(BLOCK, 3 * len(word_hashes(text))) // 2 for label, text in notices.items()}
        self.first: dict[int, list[tuple[str, int]]] = {}
        for label, words in self.words.items():
            for position, word in enumerate(words[: len(words) - self.needed[label] + 1]):
                self.first.setdefault(word, []).append((label, position))
        self.prefixes = np.array(sorted(self.first), np.uint64)

    def find(self, words: np.ndarray, owner: np.ndarray, first_word: np.ndarray) -> dict[int, dict[str, float]]:
        """Per text number, the labels of notices that a block contains and the best share of each."""
        at = np.minimum(np.searchsorted(self.prefixes, words), len(self.prefixes) - 1)
        # Per text, half a block's length and number of the block: notices and the position of their first word found.
        blocks: dict[tuple[int, int, int], dict[str, int]] = {}
        for place in np.flatnonzero(self.prefixes[at] == words).tolist():
            text = int(owner[place])
            for label, position in self.first[int(words[place])]:
                half = self.half[label]
                number = (place - int(first_word[text])) // half
                for block in (number - 1, number) if number else (0,):
                    candidates = blocks.setdefault((text, half, block), {})
                    candidates[label] = min(position, candidates.get(label, position))
        found: dict[int, dict[str, float]] = {}
        for (text, half, block), candidates in blocks.items():
            start = int(first_word[text]) + block * half
            row = words[start : min(start + 2 * half, int(first_word[text + 1]))]
            inside = None
            for label, position in candidates.items():
                if len(self.words[label]) - position < self.needed[label]:
                    continue
                if inside is None:
                    inside = set(row.tolist())
                if len(inside) < self.needed[label]:
                    continue
                shared = len(inside.intersection(self.words[label]))
                if shared >= self.needed[label] and (label not in self.deciding or holds(row, self.deciding[label])):
                    best = found.setdefault(text, {})
                    best[label] = max(best.get(label, 0.0), shared / len(self.words[label]))
        return found


def phrase_places(words: np.ndarray, owner: np.ndarray, phrases: dict[str, str]) -> list[tuple[np.ndarray, str]]:
    """Numbers of the words at which each phrase begins."""
    places = []
    for phrase, label in phrases.items():
        wanted = word_hashes(phrase)
        size = max(0, len(words) - len(wanted) + 1)
        same = owner[:size] == owner[len(wanted) - 1 :][:size]
        for k, word in enumerate(wanted):
            same &= words[k : k + size] == word
        places.append((np.flatnonzero(same), label))
    return places


def scan(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, deciding: dict[str, str] = DECIDING) -> DataFrame:
    """One row per row of ``documents``.

    n_words; n_base, first_word and last_word of the phrases' places;
    base_labels, labels (with those of notices) and the best score, 1 for a phrase.
    """
    known = Notices(notices, corpus_counts(documents, np.concatenate([word_hashes(t) for t in notices.values()])), deciding)
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def judge(texts: Texts) -> list[pa.Array]:
        starts, ends, owner = texts.words(ALPHANUMERIC)
        words, n = texts.hasher(folded=True)(starts, ends), len(texts)
        sizes = np.bincount(owner, minlength=n)
        first_word = np.concatenate([[0], np.cumsum(sizes)])
        count, low, high = np.zeros(n, np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        base: dict[int, set[str]] = {}
        for places, label in phrase_places(words, owner, phrases):
            who = owner[places]
            count += np.bincount(who, minlength=n)
            np.minimum.at(low, who, places - first_word[who])
            np.maximum.at(high, who, places - first_word[who])
            for text in np.unique(who).tolist():
                base.setdefault(text, set()).add(label)
        found = known.find(words, owner, first_word) if len(words) else {}
        none = count == 0
        return [
            pa.array(sizes), pa.array(count), pa.array(low, mask=none), pa.array(high, mask=none),
            pa.array([",".join(sorted(base.get(i, ()))) for i in range(n)]),
            pa.array([",".join(sorted({*base.get(i, ()), *found.get(i, ())})) for i in range(n)]),
            pa.array([1.0 if i in base else max(found.get(i, {"": 0.0}).values()) for i in range(n)]),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(texts.first, len(texts)), *judge(texts)], names)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
