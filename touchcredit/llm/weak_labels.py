"""Quality classifier trained without labels, from overlapping heuristic labellers.

Each labeller votes good or bad on a text's counts, or not at all. Expectation
maximisation over the vote patterns of all documents estimates how often each
labeller is right, and from that how likely each pattern is to be a good text.
These posterior labels train a hashed linear scorer on a bounded sample of
texts; it then scores every whole text.

Null and empty texts score 0 and are not kept. Repeated rows are scored alike.
An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.linear import LinearModel, fit, logistic
from touchcredit.llm.quality import sample_texts, text_counts
from touchcredit.llm.words import Texts, slices

#: Labellers that vote "bad" if a rate is above their limit. Each kind of junk meets at least two of them.
BAD_ABOVE = {
    "symbols per word character": 0.08,
    "marks in runs of three per word": 0.20,
    "capitals per word character": 0.30,
    "exclamation marks per word": 0.25,
    "share of words in repeated passages": 0.35,
    "share of words equal to the one before": 0.20,
    "repeated lines per line": 0.25,
    "missing words out of twenty": 0.50,
}
#: Labellers that vote "good": all rates are under a quarter of their limits; some words end a sentence, not most, and no symbols.
GOOD = ["plain prose", "sentences"]
#: Share of good texts before any vote, how often a vote is thought right before the data are seen, and how many votes that weighs.
SHARE, BELIEF, BELIEF_VOTES = 0.5, np.array([0.9] * len(BAD_ABOVE) + [0.8, 0.6]), 20.0
SIGNS = np.array([-1.0] * len(BAD_ABOVE) + [1.0, 1.0])
KEEP_FROM = 0.5
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 4_000_000


def votes(texts: Texts) -> np.ndarray:
    """Which labellers vote: one row per text, one column per labeller."""
    counts = text_counts(texts)
    words, characters = np.maximum(1, counts["n_words"]), np.maximum(1, counts["word_chars"])
    data = texts.data
    marks = np.zeros(len(data), bool)
    marks[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] > 0x20) & (data[2:] < 0x30)
    starts, ends, owner = texts.words()
    hashes = texts.hasher()(starts, ends)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))
    rates = np.stack([
        counts["n_symbols"] / characters,
        texts.per_text(marks) / words,
        texts.per_text((data >= 0x41) & (data <= 0x5A)) / characters,
        texts.per_text(data == 0x21) / words,
        counts["n_repeat_words"] / words,
        np.bincount(owner[again], minlength=len(texts)) / words,
        counts["n_dup_lines"] / (texts.per_text(data == 0x0A) + 1),
        np.maximum(0, 20 - counts["n_words"]) / 20,
    ], 1)
    limits = np.array(list(BAD_ABOVE.values()))
    stops = np.bincount(owner[data[ends - 1] == 0x2E], minlength=len(texts)) / words
    good = np.stack([(rates <= limits / 4).all(1), (stops >= 0.02) & (stops <= 0.35) & (counts["n_symbols"] == 0)], 1)
    return np.concatenate([rates > limits, good], 1)


def estimate(patterns: np.ndarray, times: np.ndarray, steps: int = 100) -> np.ndarray:
    """How often each labeller's votes are right."""
    right = BELIEF.copy()
    for _ in range(steps):
        good = posterior(patterns, right)
        agreed = np.where(SIGNS > 0, good[:, None], 1 - good[:, None])
        voted = times @ patterns
        right = np.clip((times @ (patterns * agreed) + BELIEF_VOTES * BELIEF) / (voted + BELIEF_VOTES), 0.5, 0.999)
    return right


def posterior(patterns: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Probability that a text with these votes is good; a labeller that doesn't vote says nothing."""
    return logistic(np.log(SHARE / (1 - SHARE)) + patterns @ (SIGNS * np.log(right / (1 - right))))


def pattern_counts(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Every vote pattern among all documents and how many have it: at most 2 to the number of labellers."""
    places = 2 ** np.arange(len(SIGNS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 ** len(SIGNS), np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                total += np.bincount(votes(texts) @ places, minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pattern", "times"])

    rows = documents.select("text").mapInArrow(run, "pattern long, times long").groupBy("pattern").agg(F.sum("times").alias("times")).toArrow()
    return rows["pattern"].to_numpy()[:, None] // places % 2, rows["times"].to_numpy()


def fit_scorer(documents: DataFrame) -> LinearModel | None:
    """The scorer trained on posterior labels; None for an empty table."""
    patterns, times = pattern_counts(documents)
    if not len(times):
        return None
    right = estimate(patterns, times)
    batches, _ = sample_texts(documents)
    return fit(batches, np.concatenate([posterior(votes(t), right) for t in batches])) if batches else None


def score(documents: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and kept, one row per row of ``documents``."""
    model = fit_scorer(documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = model.probability(texts) if model else np.zeros(len(texts))
                found = np.where(np.diff(texts.offsets) > 0, found, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(found), pa.array(found >= KEEP_FROM)], ["doc_id", "score", "kept"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, kept boolean")
