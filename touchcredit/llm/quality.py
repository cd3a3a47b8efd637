"""Quality rules: fixed limits on counts, and a calibrated classifier of words and characters.

A document is kept if it has enough words, is not mostly repeated passages, and
the classifier finds it likely enough to be good. The classifier is a hashed
logistic regression fitted to a bounded sample of labelled documents; the counts
and the score cover every whole text.

Null and empty texts have no words and are rejected. Repeated rows are judged
alike. Without labelled rows only the limits decide. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.linear import LinearModel, fit
from touchcredit.llm.words import Texts, mix, ngrams, slices

MIN_WORDS = 50
#: Most words, in percent, that may lie in three-word passages found more than once.
MAX_REPEATED = 50
#: Least probability of being good.
KEEP_FROM = 0.5
#: Labelled documents, and characters of them, that the classifier is fitted to at most.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 2000, 4_000_000

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, repeated lines, and words in repeated passages.

    A line counts as repeated if it has a word and equals an earlier one. A
    passage is three words in a row; all its occurrences count.
    """
    starts, ends, owner = texts.words()
    hashes = texts.hasher()
    inside = np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    in_word = np.cumsum(inside[:-1]).astype(bool)

    line_start, line_end, line_owner = texts.lines()
    worded = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_owner = line_owner[worded]
    different = np.unique(mix(hashes(line_start[worded], line_end[worded]) + line_owner.astype(np.uint64)), return_index=True)[1]

    passages, first = ngrams(hashes(starts, ends), owner, 3)
    _, same, times = np.unique(mix(passages + owner[first].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(starts), bool)
    again = first[times[same] > 1]
    for k in range(3):
        repeated[again + k] = True
    n = len(texts)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": texts.per_text(in_word & texts.code_points()),
        "n_symbols": texts.per_text(SYMBOLS[texts.data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(line_owner[different], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
    }


def sample_texts(documents: DataFrame, targets: DataFrame | None = None, most: int = SAMPLE_DOCUMENTS,
                 characters: int = SAMPLE_CHARACTERS) -> tuple[list[Texts], np.ndarray]:
    """A bounded random sample of different texts, with their targets, for fitting a model on the driver.

    ``targets`` has doc_id and target; without it all documents are drawn from, with
    target 0. The draw looks at sizes and hashes only, so just the chosen texts
    move. At most ``most`` texts are taken, and bytes up to ``characters``; a text
    that doesn't fit is skipped.
    """
    sizes = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("same"), F.octet_length("text").alias("size"))
    if targets is not None:
        sizes = sizes.join(targets.select("doc_id", "target").where("target is not null"), "doc_id")
    target = F.lit(0.0) if targets is None else F.avg("target").cast("double")
    drawn = sizes.where(F.col("size") <= characters).groupBy("same").agg(target.alias("target"), F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    chosen, left = [], characters
    for row in drawn.where("doc_id is not null").orderBy("same").limit(most).collect():
        if row["size"] <= left:
            chosen.append((row["doc_id"], row["same"], row["target"]))
            left -= row["size"]
    if not chosen:
        return [], np.zeros(0)
    wanted = documents.sparkSession.createDataFrame(chosen, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, same long, target double")
    rows = documents.select("doc_id", "text").withColumn("same", F.xxhash64("text")).join(F.broadcast(wanted), ["doc_id", "same"])
    rows = rows.dropDuplicates(["same"]).select("text", "target", "same").toArrow().sort_by("same")
    return list(slices(rows["text"].combine_chunks())), rows["target"].to_numpy()


def fit_quality(documents: DataFrame, labels: DataFrame, **sample: int) -> LinearModel | None:
    """The classifier of ``labels.quality``; None if no document is labelled. ``sample`` goes to ``sample_texts``."""
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("target"))
    batches, targets = sample_texts(documents, marked, **sample)
    return fit(batches, targets) if len(targets) else None


def verdict(texts: Texts, model: LinearModel | None) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its counts, whether they fail the limits, whether it is kept, and the classifier's score."""
    counts = text_counts(texts)
    failed = (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])
    score = model.probability(texts) if model else np.ones(len(texts))
    return counts, failed, ~failed & (score >= KEEP_FROM), score


def judge(documents: DataFrame, model: LinearModel | None) -> DataFrame:
    """doc_id, the counts, base_failed, kept and the classifier's score, one row per row of ``documents``."""
    names = ["doc_id", *COUNTS, "base_failed", "kept", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                counts, failed, kept, score = verdict(texts, model)
                columns = [batch["doc_id"].slice(texts.first, len(texts)), *[pa.array(counts[c].astype(np.int64)) for c in COUNTS],
                           pa.array(failed), pa.array(kept), pa.array(score.astype(np.float64))]
                yield pa.RecordBatch.from_arrays(columns, names)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, {counts}, base_failed boolean, kept boolean, score double")


def keep_good(documents: DataFrame, model: LinearModel | None) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [verdict(texts, model)[2] for texts in slices(batch["text"])]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return documents.mapInArrow(run, documents.schema)
