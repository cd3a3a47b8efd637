"""Toxicity from maximum-scoring passages.

Words get log-odds of toxic against other documents, shrunk by a Dirichlet prior
of fixed weight, whatever the amount of text; only clear ones count, and every word costs a little, so
a text's total drifts down. A linear scan finds all maximal passages that rise
against the drift. The extreme-value law for such passages in clean text of the
same length says how surprising each one is; a text's surprises are added up and
calibrated to a probability.

Words are runs of letters and digits, with A-Z lower-cased. A word scores as the
better of itself and its stem; both are hashed to a fixed number of counters. Labels are learnt from the rows given for it only. Null and
empty texts have no passage and score like any text without one. Repeated rows
score alike; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.linear import calibrate, logistic
from touchcredit.llm.quality import sample_texts
from touchcredit.llm.words import ALPHANUMERIC, Texts, mix, slices

BITS = 18
#: Characters of a word's stem, which inflected forms share.
STEM = 4
#: Weight of the prior in words, least z-score of a word that counts, and cost of every word.
PRIOR, LEAST_Z, DRIFT = 1.0, 4.0, 0.15
#: Expected number of equally good passages in clean text, below which a passage is significant.
SIGNIFICANT = 0.05
TOXIC_FROM = 0.3
#: Intercept of the score if no label says how common toxic texts are: without evidence, a text counts as clean.
UNLABELLED = -2.0
#: Labels up to this number are sent to the texts; more are joined by moving both.
SENT_LABELS = 2_000_000


def counters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The counters of each word, one for the word and one for its stem, and the number of its text."""
    starts, ends, owner = texts.words(ALPHANUMERIC)
    hashes = texts.hasher(folded=True)
    characters = np.append(np.flatnonzero(texts.code_points()), len(texts.data))
    stem_end = characters[np.minimum(np.searchsorted(characters, starts) + STEM, len(characters) - 1)]
    keys = [hashes(starts, ends), mix(hashes(starts, np.minimum(ends, stem_end)) + np.uint64(1))]
    return np.stack([(k >> np.uint64(64 - BITS)).astype(np.int64) for k in keys]), owner


@dataclass
class PassageModel:
    """Word scores and the law of the best passage in clean text."""

    scores: np.ndarray
    decay: float
    scale: float
    slope: float = 1.0
    intercept: float = UNLABELLED

    def passages(self, texts: Texts) -> list[tuple[int, int, int, float]]:
        """Significant passages: text number, first and last word, and surprise (negative log of the expected number)."""
        at, owner = counters(texts)
        gains = self.scores[at].max(0)
        sizes, found = np.bincount(owner, minlength=len(texts)), []
        first_word = np.concatenate([[0], np.cumsum(sizes)])
        rising = np.flatnonzero(gains > DRIFT)
        cuts = np.flatnonzero(np.diff(owner[rising])) + 1
        for group in np.split(rising, cuts) if len(rising) else []:
            text = int(owner[group[0]])
            places = group - first_word[text]
            for first, last, gain in maximal_segments(places.tolist(), gains[group].tolist()):
                surprise = self.decay * gain - np.log(self.scale * max(1, sizes[text]))
                if surprise > -np.log(SIGNIFICANT):
                    found.append((text, first, last, float(surprise)))
        return found

    def evidence(self, texts: Texts) -> np.ndarray:
        """Per text, the logarithm of one plus its summed surprise."""
        total = np.zeros(len(texts))
        for text, _, _, surprise in self.passages(texts):
            total[text] += surprise
        return np.log1p(total)

    def probability(self, texts: Texts) -> np.ndarray:
        return logistic(self.slope * self.evidence(texts) + self.intercept)


def maximal_segments(places: list[int], gains: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs of words, in one pass; words between the given places only cost ``DRIFT``.

    Each candidate keeps the running total before and after it, and where the
    nearest earlier one stands that starts lower. A new one joins that, if it also ends lower.
    """
    runs: list[tuple[int, int, float, float, int]] = []
    total, seen = 0.0, 0
    for place, gain in zip(places, gains, strict=True):
        total -= DRIFT * (place - seen)
        before, total, seen = total, total + gain - DRIFT, place + 1
        first, at = place, len(runs) - 1
        while True:
            while at >= 0 and runs[at][2] >= before:
                at = runs[at][4]
            if at < 0 or runs[at][3] >= total:
                runs.append((first, place, before, total, at))
                break
            first, _, before, _, lower = runs[at]
            del runs[at:]
            at = lower
    return [(first, last, after - before) for first, last, before, after, _ in runs]


def word_totals(texts: DataFrame) -> np.ndarray:
    """Counts of hashed words in clean and toxic rows (text, toxic): a table of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 << BITS, np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch["text"]):
                at, owner = counters(part)
                total += np.bincount((at + (toxic[part.first + owner] << BITS)).ravel(), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["at", "times"])

    rows = texts.select("text", "toxic").mapInArrow(run, "at long, times long").groupBy("at").agg(F.sum("times").alias("times")).toArrow()
    total = np.zeros(2 << BITS)
    total[rows["at"].to_numpy()] = rows["times"].to_numpy()
    return total.reshape(2, -1)


def word_scores(totals: np.ndarray) -> np.ndarray:
    """Log-odds of toxic against clean, shrunk by a prior of fixed weight; 0 unless clearly positive.

    Clearly positive is judged by the likelihood ratio, which also holds for words that clean text never has.
    """
    share = totals.sum(1, keepdims=True) / max(1.0, totals.sum())
    if not share.all():
        return np.zeros(totals.shape[1])
    expected = share * totals.sum(0)
    surprise = 2 * (totals * np.log(np.where(totals > 0, totals, 1) / np.where(totals > 0, expected, 1))).sum(0)
    odds = np.log((totals + PRIOR * share) / share)
    return np.where(surprise > LEAST_Z**2, np.maximum(odds[1] - odds[0], 0), 0.0)


def law(scores: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Decay and scale of the best passage's tail in clean text.

    The decay solves ``E[exp(decay * gain)] = 1`` over clean words; the scale is
    the usual bound for gains that rise in steps, the chance of a rising word.
    """
    rising = scores > DRIFT
    chance = np.append(clean[rising], clean[~rising].sum()) + 1e-3
    gain, chance = np.append(scores[rising], 0.0) - DRIFT, chance / chance.sum()
    low, high = 1e-6, 50.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (low, middle) if (chance * np.exp(np.minimum(middle * gain, 500))).sum() > 1 else (middle, high)
    return low, float(max(chance[:-1].sum(), 1e-9)) if rising.any() else 1.0


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> PassageModel:
    """Learn from all labelled rows; the last calibration uses a bounded sample of them."""
    marked = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sent = F.broadcast(marked) if marked.count() <= SENT_LABELS else marked
    totals = word_totals(documents.select("doc_id", "text").join(sent, "doc_id"))
    scores = word_scores(totals)
    model = PassageModel(scores, *law(scores, totals[0]))
    batches, targets = sample_texts(documents, marked.withColumnRenamed("toxic", "target"))
    if len(targets):
        evidence = np.concatenate([model.evidence(t) for t in batches])
        model.slope, model.intercept = calibrate(evidence, targets, 1.0, -2.0)
    return model


def score(documents: DataFrame, model: PassageModel) -> DataFrame:
    """doc_id, score, predicted and the number of significant passages, one row per row of ``documents``."""
    names = ["doc_id", "score", "predicted", "passages"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = model.passages(texts)
                who = np.array([p[0] for p in found], np.int64)
                evidence = np.log1p(np.bincount(who, [p[3] for p in found], len(texts)))
                chance = logistic(model.slope * evidence + model.intercept)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(chance), pa.array((chance >= TOXIC_FROM).astype(np.int32)),
                     pa.array(np.bincount(who, minlength=len(texts)))], names)

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int, passages long")


def held_out(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from three quarters of the ids and score all documents; ``held_out`` marks the other quarter."""
    quarter = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(documents, labels.where(~quarter))
    return score(documents, model).select("doc_id", F.coalesce(quarter, F.lit(False)).alias("held_out"), "score", "predicted", "passages")
