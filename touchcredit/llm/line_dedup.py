"""Remove passages that stand elsewhere in the corpus.

A run of ``PASSAGE`` words or more that also stands at an earlier place (by doc_id,
then by position) goes, in any text, but for the limit below. Shorter passages go if
they are whole chunks of lines. The first copy stays.

Two kinds of runs are looked up by hash. Anchors have ``GRAM`` words; of all that
begin and end in a passage's length, the one with the lowest hash is used, so every
passage has an anchor that depends on its own words only. Chunks are some lines,
cut where a hash that rolls over neighbouring lines is lowest. Runs that occur once
are ruled out by a filter of bounded size. Each other one is laid over its first
place and compared byte by byte, an anchor with the words around it, up to where
the texts part. A text that says the same over and over has a run at thousands of
places; they stay in one row and share one copy of the words to compare. Only first places are compared: a passage can stay if the first place
of its anchor is in a text that has most of the passage's words, but not all.

What is not repeated stays, however short; only white space between removed passages
goes with them. Null and empty texts stay as they are. Repeated rows (equal doc_id
and text) are one document: none is a repeat of the other. An empty table gives an
empty one. Other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.hash_filter import key_filter, passes
from touchcredit.llm.stored import stored, stored_alone
from touchcredit.llm.words import SLICE_BYTES, SPACED, Texts, mix, slices

#: Words of a passage that always goes, and of an anchor.
PASSAGE, GRAM = 50, 25
#: Least words of a chunk of lines.
MIN_WORDS = 10

_RANGE = ["chunk_from", "chunk_to", "chunk_around"]


def line_breaks(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each line; a break stays with the line before it."""
    data = texts.data
    ends_here = data == 0x0A
    ends_here[1:] |= (data[1:] == 0x20) & np.isin(data[:-1], (0x2E, 0x21, 0x3F))
    starts = np.union1d(texts.offsets[:-1][np.diff(texts.offsets) > 0], np.flatnonzero(ends_here) + 1)
    starts = starts[starts < len(data)]
    return starts, np.append(starts[1:], len(data)).astype(np.int64), texts.text_of(starts)


def chunks(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and hash of each chunk with enough words."""
    starts, ends, owner = line_breaks(texts)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = texts.hasher()
    lines = hashes(starts, ends)
    # rolling[i] covers lines i-1 and i; the highest value stands at the first and after the last line of a text.
    highest = np.uint64(2**64 - 1)
    rolling = np.full(len(lines) + 1, highest)
    rolling[1:-1] = np.minimum(mix(lines[:-1] + mix(lines[1:])), highest - np.uint64(1))
    first = np.append(True, owner[1:] != owner[:-1])
    rolling[:-1][first] = highest
    cut = np.zeros(len(lines), bool)
    cut[1:] = (rolling[1:-1] < rolling[:-2]) & (rolling[1:-1] <= rolling[2:])
    # Not after a text's first line or before its last one.
    cut[1:] &= ~first[:-1]
    cut[:-1] &= ~first[1:]
    cut[-1] = False
    begin = np.flatnonzero(cut | first)
    chunk_start, chunk_end, chunk_owner = starts[begin], np.append(starts[begin[1:]], len(texts.data)), owner[begin]
    several = np.diff(np.append(begin, len(lines))) > 1
    word_starts = texts.words()[0]
    words = np.searchsorted(word_starts, chunk_end) - np.searchsorted(word_starts, chunk_start)
    used = several & (words >= MIN_WORDS)
    return chunk_start[used], chunk_end[used], chunk_owner[used], hashes(chunk_start[used], chunk_end[used])


def over_windows(values: np.ndarray, size: int, best: Callable) -> np.ndarray:
    """The lowest or highest of each ``size`` values in a row, as ``best`` of two chooses."""
    step = 1
    while 2 * step <= size:
        values = best(values[:-step], values[step:])
        step *= 2
    return best(values[: len(values) - size + step], values[size - step :])


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and hash of each anchor."""
    starts, ends, owner = texts.words()
    size = max(0, len(starts) - GRAM + 1)
    same = np.flatnonzero(owner[:size] == owner[GRAM - 1 :][:size])
    if not len(same):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    starts, ends, owner = starts[same], ends[same + GRAM - 1], owner[same]
    found = texts.hasher()(starts, ends)
    window = PASSAGE - GRAM + 1
    # No window crosses two texts.
    lowest = over_windows(np.append(found, np.zeros(window - 1, np.uint64)), window, np.minimum)
    lowest[np.append(owner, np.full(window - 1, -1))[window - 1 :] != owner] = 0
    chosen = over_windows(np.append(np.zeros(window - 1, np.uint64), lowest), window, np.maximum) == found
    return starts[chosen], ends[chosen], owner[chosen], found[chosen]


def run_rows(documents: DataFrame, passing: np.ndarray | None = None) -> DataFrame:
    """The hash of each anchor and chunk; with a filter, only those that pass it, once per text, with their places and the words to compare around them."""
    names = ["chunk_hash"] + ["doc_id", "chunk_text", "chunk_length", "chunk_around", "chunk_starts"] * (passing is not None)
    bits = documents.sparkSession.sparkContext.broadcast(passing) if passing is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                for kind, around in ((anchors, PASSAGE), (chunks, 0)):
                    start, end, owner, found = kind(texts)
                    # The same run can be both.
                    found = found ^ np.uint64(around)
                    places = []
                    if bits is not None:
                        used = passes(bits.value, found)
                        start, end, owner, found = start[used], end[used], owner[used], found[used]
                        order = np.lexsort((start, found, owner))
                        start, end, owner, found = start[order], end[order], owner[order], found[order]
                        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[: len(found)])
                        starts = pa.ListArray.from_arrays(np.append(first, len(start)).astype(np.int32), pa.array(start - texts.offsets[owner]))
                        length, owner, found = (end - start)[first], owner[first], found[first]
                        rows = pa.array(owner + texts.first)
                        places = [batch["doc_id"].take(rows), batch["chunk_text"].take(rows), pa.array(length), pa.array(np.full(len(first), around)), starts]
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *places], names)

    return documents.select("doc_id", "chunk_text", "text").mapInArrow(run, ", ".join(f"{n} {'array<long>' if n == 'chunk_starts' else 'long'}" for n in names))


def matches(documents: DataFrame) -> DataFrame:
    """Texts laid over earlier ones: both texts, from where to where the earlier one has equal runs, and how far the later one is shifted, each time it has them."""
    often = run_rows(documents).groupBy("chunk_hash").count().where("count > 1").select("chunk_hash")
    places = stored(run_rows(documents, key_filter(stored(often, "repeated-runs"), "chunk_hash")), "run-places")
    first = places.groupBy("chunk_hash").agg(F.min(F.struct("doc_id", "chunk_text", F.col("chunk_starts")[0].alias("chunk_start"))).alias("first"))
    # Runs that no other text has and this one has once are no repeats.
    later = places.join(stored(first, "first-places"), "chunk_hash").where("chunk_text != first.chunk_text or size(chunk_starts) > 1").select(
        "chunk_text", F.col("first.chunk_text").alias("chunk_first"), F.col("first.chunk_start").alias("chunk_from"), "chunk_length", "chunk_around", "chunk_starts")
    # Rows of two texts move once; both groupings find them together.
    pairs = later.repartition("chunk_text", "chunk_first").withColumn("chunk_start", F.explode("chunk_starts")).where(
        "chunk_text != chunk_first or chunk_start != chunk_from")
    laid = pairs.groupBy("chunk_text", "chunk_first", (F.col("chunk_start") - F.col("chunk_from")).alias("chunk_shift"), "chunk_around").agg(
        F.min("chunk_from").alias("chunk_from"), F.max(F.col("chunk_from") + F.col("chunk_length")).alias("chunk_to"))
    return laid.groupBy("chunk_text", "chunk_first", *_RANGE).agg(F.collect_list("chunk_shift").alias("chunk_shifts"))


def with_texts_of(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Documents whose text may be among ``keys``, so that few others are sent to a join."""
    bits = documents.sparkSession.sparkContext.broadcast(key_filter(keys, "chunk_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits.value, batch["chunk_text"].to_numpy())))

    return documents.select("chunk_text", "text").mapInArrow(run, "chunk_text long, text string")


def excerpts(documents: DataFrame, found: DataFrame) -> DataFrame:
    """The bytes of earlier texts to compare: the equal runs and the words around them."""
    ranges = found.groupBy(F.col("chunk_first").alias("chunk_text")).agg(F.collect_set(F.struct(*_RANGE)).alias("ranges"))
    ranges = stored(ranges, "excerpt-ranges")
    names = ["chunk_first", *_RANGE, "chunk_start", "chunk_bytes"]
    types = [pa.int64()] * 5 + [pa.binary()]

    def cut(key: int, text: str, wanted: list[dict[str, int]]) -> Iterator[tuple[int | bytes, ...]]:
        texts = next(slices(pa.array([text])))
        starts, data = texts.words()[0], texts.data.tobytes()
        # White space after a word belongs to it.
        borders = np.append(starts, len(data))
        for r in wanted:
            first, last = np.searchsorted(starts, (r["chunk_from"], r["chunk_to"])).tolist()
            begin, end = borders[max(first - r["chunk_around"], 0)], borders[min(last + r["chunk_around"], len(starts))]
            yield key, *(r[name] for name in _RANGE), int(begin), data[begin:end]

    def together(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for i in range(len(batch)):
                for row in cut(*(batch[c][i].as_py() for c in ("chunk_text", "text", "ranges"))):
                    rows.append(row)
                    size += len(row[-1])
                    if size > SLICE_BYTES:
                        yield together(rows)
                        rows, size = [], 0
            if rows:
                yield together(rows)

    # One of repeated rows is enough; they are together after the join.
    texts = with_texts_of(documents, ranges).join(ranges, "chunk_text").dropDuplicates(["chunk_text"])
    return texts.mapInArrow(run, ", ".join(f"{n} long" for n in names[:-1]) + ", chunk_bytes binary")


def repeated_spans(text: str, laid_over: list[tuple[np.ndarray, bytes, int]]) -> list[tuple[int, int]]:
    """Start and end, in bytes, of the passages of a text that an excerpt laid over it at some bytes also has, if they have enough words."""
    texts = next(slices(pa.array([text])))
    data, (starts, ends, _) = texts.data, texts.words()
    next_start = np.append(starts[1:], len(data))
    # Excerpts may begin before the text or end after it.
    margin = max((len(piece) for _, piece, _ in laid_over), default=0)
    padded = np.pad(data, margin)
    spans: list[tuple[int, int]] = []
    for places, piece, least in laid_over:
        size = len(piece)
        other = np.frombuffer(piece, np.uint8)
        # A word is the same if it also begins and ends in the excerpt.
        apart = np.concatenate([[True], ~SPACED[other], [True]])
        windows = np.lib.stride_tricks.sliding_window_view(padded, size)
        step = max(1, SLICE_BYTES // size)
        places = np.sort(places)
        # If the text repeats itself, a few places far apart mostly cover what those between them would.
        apart_enough = np.append(True, np.diff(places // (size // 2 + 1)) > 0)
        parts = [part[i : i + step] for part in (places[apart_enough], places[~apart_enough]) for i in range(0, len(part), step)]
        for at in parts:
            spans = joined_spans(spans)
            at = at[~covered(np.maximum(at, 0), np.minimum(at + size, len(data)), spans)]
            # Equal bytes end at a byte that differs, or with the excerpt.
            unlike = np.ones((len(at), size + 1), bool)
            np.not_equal(windows[at + margin], other, out=unlike[:, :-1])
            stop = np.flatnonzero(unlike)
            start = np.append(-1, stop[:-1])[: len(stop)] + 1
            # Words have a byte or more, and one between them.
            long = stop - start >= 2 * least - 1
            row = stop[long] // (size + 1)
            shift = at[row] - row * (size + 1)
            low, high = np.maximum(start[long] + shift, 0), np.minimum(stop[long] + shift, len(data))
            whole = (high - low == size) & (least < PASSAGE)
            spans += zip(low[whole].tolist(), high[whole].tolist(), strict=True)
            row, low, high = row[~whole], low[~whole], high[~whole]
            first, last = np.searchsorted(starts, low), np.searchsorted(ends, high, side="right") - 1
            some = last - first + 1 >= least
            row, high, first, last = row[some], high[some], first[some], last[some]
            first, last = first + ~apart[starts[first] - at[row]], last - ~apart[ends[last] - at[row] + 1]
            until = np.minimum(next_start[last], at[row] + size)
            until = np.where(until <= high, until, ends[last])
            enough = last - first + 1 >= least
            spans += zip(starts[first[enough]].tolist(), until[enough].tolist(), strict=True)
    return joined_spans(spans)


def covered(low: np.ndarray, high: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which ranges lie within one of the joined ``spans``."""
    borders = np.array([(-1, -1), *spans])
    return borders[np.searchsorted(borders[:, 0], low, side="right") - 1, 1] >= high


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that overlap or touch as one."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without some of its bytes; white space alone does not stay."""
    data = text.encode()
    borders = zip([0, *(b for _, b in spans)], [*(a for a, _ in spans), len(data)], strict=True)
    return b"".join(piece for a, b in borders if (piece := data[a:b]).strip()).decode()


def spans_of(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Start and end of the repeated passages of each text: (chunk_text, chunk_spans).

    Each text is followed by the excerpts laid over it, which are compared one after another and not kept.
    """
    pieces = found.join(excerpts(documents, found), ["chunk_first", *_RANGE]).select(
        "chunk_text", F.transform("chunk_shifts", lambda shift: shift + F.col("chunk_start")).alias("at"), F.col("chunk_bytes").alias("piece"),
        F.when(F.col("chunk_around") > 0, PASSAGE).otherwise(MIN_WORDS).alias("least"))
    texts = with_texts_of(documents, stored(found.select("chunk_text").distinct(), "later-texts"))
    rows = texts.unionByName(pieces, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, text = None, ""
        for batch in batches:
            keys, is_text = batch["chunk_text"].to_pylist(), batch["text"].is_valid().to_pylist()
            at, least = batch["at"], batch["least"].to_pylist()
            spans, start = [], 0
            while start < len(keys):
                if is_text[start]:
                    key, text = keys[start], batch["text"][start].as_py()
                    start += 1
                    continue
                end = start
                while end < len(keys) and not is_text[end]:
                    end += 1
                laid_over = [(at[i].values.to_numpy(), batch["piece"][i].as_py(), least[i]) for i in range(start, end)]
                spans += [(key, *span) for span in repeated_spans(text, laid_over)]
                start = end
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in spans], pa.int64()) for i in range(3)], ["chunk_text", "start", "end"])

    rows = rows.repartition("chunk_text").sortWithinPartitions("chunk_text", F.col("text").isNull())
    spans = rows.mapInArrow(run, "chunk_text long, start long, end long")
    return spans.groupBy("chunk_text").agg(F.collect_set(F.struct("start", "end")).alias("chunk_spans"))


def remove_repeated(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, and ``chunk_count``, how many were (in place of a column of that name)."""
    documents = documents.drop("chunk_count")
    names = documents.columns
    key, found_spans = (name + "_" * max(map(len, names)) for name in ("chunk_key", "chunk_spans"))
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("chunk_text"))
    spark = documents.sparkSession
    found = stored_alone(spark, lambda: matches(keyed), "passage-matches")
    spans = stored_alone(spark, lambda: spans_of(keyed, found), "passage-spans").toDF(key, found_spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch["text"], np.zeros(len(batch), np.int64)
            changed = batch[found_spans].is_valid().to_numpy(zero_copy_only=False)
            left = []
            for row in np.flatnonzero(changed).tolist():
                cut = joined_spans([(s["start"], s["end"]) for s in batch[found_spans][row].as_py()])
                counts[row] = len(cut)
                left.append(without_spans(texts[row].as_py(), cut))
            if left:
                texts = pc.replace_with_mask(texts, pa.array(changed), pa.array(left, texts.type))
            columns = [texts if name == "text" else batch[name] for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], [*names, "chunk_count"])

    schema = documents.limit(0).withColumn("chunk_count", F.lit(0).cast("long")).schema
    rows = documents.withColumn(key, F.xxhash64("doc_id", "text")).join(spans, key, "left")
    return rows.select(*names, found_spans).mapInArrow(run, schema)


def without_repeated(documents: DataFrame) -> DataFrame:
    """``documents`` after removal, with their own columns; texts of which nothing is left are dropped.

    ``n_chars``, if there is such a column, is counted anew.
    """
    left = remove_repeated(documents).where("chunk_count = 0 or text != ''").drop("chunk_count")
    if "n_chars" in left.columns:
        left = left.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return left
