"""Ranked lexical search: the documents that share the most telling words with an item.

A document's score for an item sums, over the item's words that it has, the
word's weight (rare words weigh more) times a share that rises with the word's
count in the document and falls with the document's length.

Documents are taken in blocks. For each item, a block's documents are grouped by
which of the item's words they have, as a bit mask. A mask's documents can't
score more than its words allow, so masks are gone through from the most
promising on, and only until the best documents known beat all that is left.

Items are taken in groups of bounded size, and each group is sought in all
documents. A null text has no words; a document without words is not counted and
never found. Rows of one item_id make one item with the words of all its
different texts. Repeated documents are found as often as they stand there, and a
document without an id comes after equal ones that have one. Without documents or
items the result is empty. Other columns are not looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.stored import stored
from touchcredit.llm.words import ALPHANUMERIC, slices

#: Bytes of item text that are sought at once; they are held by the driver and every task.
ITEM_BYTES = 4_000_000
#: Documents scored at first for an item in a block; each further turn takes twice as many.
FIRST_SCORED = 64
_NO_ID = np.iinfo(np.int64).max

_POSTINGS = "doc_id long, words long, terms array<int>, counts array<int>"


def item_words(texts: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """All different words of the items as sorted hashes, and per item the numbers and repeats of its own."""
    found = []
    for part in slices(pa.array(texts, pa.string())):
        starts, ends, owner = part.words(ALPHANUMERIC)
        found.append((part.hasher(folded=True)(starts, ends), owner + part.first))
    hashes, owner = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    vocabulary, number = np.unique(hashes, return_inverse=True)
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    return vocabulary, [np.unique(number[a:b], return_counts=True) for a, b in zip(ends, ends[1:], strict=False)]


def postings(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a word: doc_id, number of words, and numbers and counts of those in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for part in slices(batch.column("text")):
                starts, ends, owner = part.words(ALPHANUMERIC)
                hashes = part.hasher(folded=True)(starts, ends)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                pairs, counts = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
                ends_of = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)), pa.int32())
                words = np.bincount(owner, minlength=len(part))
                rows = pa.RecordBatch.from_arrays([
                    ids.slice(part.first, len(part)), pa.array(words, pa.int64()),
                    pa.ListArray.from_arrays(ends_of, pa.array(pairs % len(vocabulary), pa.int32())),
                    pa.ListArray.from_arrays(ends_of, pa.array(counts, pa.int32()))], ["doc_id", "words", "terms", "counts"])
                yield rows.filter(pa.array(words > 0))

    return stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(count, _POSTINGS), "postings")


class Block:
    """Some documents' words, with the share each word gets of its weight."""

    def __init__(self, rows: pa.RecordBatch, documents: int, words: int, terms: int) -> None:
        self.ids = rows.column("doc_id").fill_null(_NO_ID).to_numpy()
        self.starts = rows.column("terms").offsets.to_numpy().astype(np.int64)
        first, last = self.starts[0], self.starts[-1]
        self.starts -= first
        self.terms = rows.column("terms").values.to_numpy()[first:last]
        count = rows.column("counts").values.to_numpy()[first:last].astype(np.int64)
        length = 25 + 75 * rows.column("words").to_numpy() * documents // words
        owner = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        self.shares = 1_000_000_000 * count // (1000 * count + 8 * length[owner])
        # Documents of each term, and the largest share that one of them gets.
        order = np.argsort(self.terms, kind="stable")
        self.having, self.having_at = owner[order], np.searchsorted(self.terms[order], np.arange(terms + 1))
        self.most = np.zeros(terms, np.int64)
        np.maximum.at(self.most, self.terms, self.shares)

    def masks(self, terms: np.ndarray) -> np.ndarray:
        """One row per document: a bit for each of the terms that it has, 64 to a column."""
        bits = np.zeros((len(self.ids), -(-len(terms) // 64)), np.uint64)
        for i, term in enumerate(terms):
            bits[self.having[self.having_at[term] : self.having_at[term + 1]], i // 64] |= np.uint64(1 << (i % 64))
        return bits

    def scores(self, documents: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Score of some documents, given every term's weight times its repeats in the item."""
        sizes = self.starts[documents + 1] - self.starts[documents]
        owner = np.repeat(np.arange(len(documents)), sizes)
        at = np.arange(len(owner)) + np.repeat(self.starts[documents] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        totals = np.zeros(len(documents), np.int64)
        np.add.at(totals, owner, gains[self.terms[at]] * self.shares[at])
        return totals

    def best(self, terms: np.ndarray, gains: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The k best of ``best`` and this block, as (-score, doc_id)."""
        masks, group = np.unique(self.masks(terms), axis=0, return_inverse=True) if len(terms) > 64 else np.unique(self.masks(terms)[:, 0], return_inverse=True)
        masks = masks.reshape(len(masks), -1)
        limits = np.zeros(len(masks), np.int64)
        for i, term in enumerate(terms):
            limits += ((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).astype(np.int64) * gains[term] * self.most[term]
        promising = np.argsort(-limits, kind="stable")
        members = np.argsort(group.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(group.ravel(), minlength=len(masks)))
        done, wanted = 0, FIRST_SCORED
        while done < len(promising):
            bar = -best[-1][0] if len(best) == k else 1
            taken = []
            while done < len(promising) and limits[promising[done]] >= bar and sum(map(len, taken)) < wanted:
                mask = promising[done]
                taken.append(members[ends[mask - 1] if mask else 0 : ends[mask]])
                done += 1
            if not taken:
                break
            documents = np.concatenate(taken)
            totals = self.scores(documents, gains)
            better = totals >= bar
            best = sorted([*best, *zip((-totals[better]).tolist(), self.ids[documents[better]].tolist(), strict=True)])[:k]
            wanted *= 2
        return best


def _search(documents: DataFrame, texts: list[str], k: int) -> DataFrame:
    """Best documents of some items: item (its number), doc_id and score, from every task."""
    vocabulary, own = item_words(texts)
    if not len(vocabulary):
        return documents.sparkSession.createDataFrame([], "item int, doc_id long, score long")
    rows = postings(documents, vocabulary)
    total = rows.agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("words")).first()
    having = np.zeros(len(vocabulary), np.int64)
    for term, n in rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        having[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in own]
        gains = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            if batch.num_rows:
                block = Block(batch, total.documents, total.words, len(vocabulary))
                for item, (terms, repeats) in enumerate(own):
                    telling = weights[terms] > 0
                    gains[terms] = weights[terms] * repeats
                    if telling.any():
                        best[item] = block.best(terms[telling], gains, best[item], k)
                    gains[terms] = 0
        found = [(item, d, -s) for item, rows in enumerate(best) for s, d in rows]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    return rows.mapInArrow(find, "item int, doc_id long, score long")


def ranked(documents: DataFrame, items: DataFrame, k: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """The k best documents of every item: item_id, rank from 1, doc_id and score.

    ``documents`` has doc_id and text, ``items`` item_id and text.
    """
    spark = documents.sparkSession
    whole = stored(items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text")), "items")
    groups = max(1, -(-(whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // item_bytes))
    item_id = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    found = []
    for group in range(groups):
        part = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        if part:
            names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(part)], f"item int, {item_id}")
            order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
            rows = _search(documents, [item.text for item in part], k).withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            found.append(rows.join(names, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))
    if not found:
        return spark.createDataFrame([], f"{item_id}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
