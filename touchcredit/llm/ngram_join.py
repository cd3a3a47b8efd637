"""Join documents whose n-gram sets have a high Jaccard similarity, exactly.

All n-grams have one global order, rare ones first. Documents with equal sets are
one set from the start. Two similar sets lack so few of each other's n-grams that
they share one among the first of either: with a class of sizes, these are the keys
under which sets meet.
Common phrases stand late in the order, so they bring few unlike sets together.
Counts for the order come from a table of bounded size, in which several n-grams
share a place; that can only make keys less telling, as any order gives all links.

Sets that share a key are compared with the most shared one among them: the others
form a prefix tree in the order of their hashes, and a walk down the tree counts
common n-grams once for all sets that begin alike, leaving every branch whose
remaining length can't bring enough. Sets under a key that are still in different
groups are compared too, so no link is lost: each with each if they are few. Of many,
two can only be similar if they differ from the centre in some of the same n-grams,
and only pairs that do are compared.

Each set also has a bitmap with a few bits per n-gram. Two sets differ in at least
as many n-grams as their bitmaps differ in bits, so most unlike pairs are ruled out by
their bitmaps, and only the sets of the others are read and compared. That bound needs
a similarity of 50 percent or more.

Words are parted by ASCII white space, with A-Z lower-cased. A text with fewer
words than an n-gram has its whole sequence as one; without words, the set is
empty and linked with nothing. Null texts count as empty. Repeated rows have equal
sets; a null doc_id never names a group. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.components import connected_components
from touchcredit.llm.hash_filter import key_filter, passes
from touchcredit.llm.stored import delete_stored, stored, stored_alone
from touchcredit.llm.words import Texts, mix, ngrams, slices

#: Bits of the shortest bitmap.
LEAST_BITS = 512

#: Places in the table of n-gram counts, a power of two.
PLACES = 1 << 20
#: Places whose counts are added up together.
BLOCK = 1 << 12

#: Of up to this many sets under a key, all pairs of different groups are tried.
FEW_SETS = 32

#: Sets that one prefix tree holds at most; larger groups are split, each with its own copy of the centre.
TREE_SETS = 2000


def ngram_sets(texts: Texts, n: int) -> list[np.ndarray]:
    """The sorted hashes of each text's different n-grams."""
    starts, ends, owner = texts.words()
    words = texts.hasher(folded=True)(starts, ends)
    grams, first = ngrams(words, owner, n)
    sizes = np.bincount(owner, minlength=len(texts))
    places = np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=len(texts)))])
    word_places = np.concatenate([[0], np.cumsum(sizes)])
    sets = []
    for i, size in enumerate(sizes.tolist()):
        if 0 < size < n:
            own = words[word_places[i] : word_places[i + 1]]
            sets.append(ngrams(own, np.zeros(size, np.int64), size)[0])
        else:
            sets.append(np.unique(grams[places[i] : places[i + 1]]))
    return sets


def set_hash(grams: np.ndarray) -> np.uint64:
    return mix(np.add.reduce(mix(grams), dtype=np.uint64, keepdims=True) + np.uint64(len(grams)))[0]


def bitmap(grams: np.ndarray) -> np.ndarray:
    """One bit per n-gram hash, in 64-bit words; their number is a power of two, with two to four bits per n-gram."""
    size = max(LEAST_BITS, 2 << max(0, len(grams) - 1).bit_length())
    bits = np.zeros(size, np.uint8)
    bits[grams & np.uint64(size - 1)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def may_be_similar(percent: int) -> Column:
    """Whether sizes and bitmaps (size, bits, other_size, other_bits) leave room for the similarity.

    Of two bitmaps, the longer one has twice the words at most, and its halves are laid over each other.
    """
    words = "least(size(bits), size(other_bits))"
    one, two = (f"zip_with(slice({b}, 1, {words}), slice({b}, size({b}) - {words} + 1, {words}), (x, y) -> x | y)" for b in ("bits", "other_bits"))
    apart = f"aggregate(zip_with({one}, {two}, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    return F.expr(f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)") & F.expr(
        f"(100 + {percent}) * {apart} <= (100 - {percent}) * (size + other_size)")


def gram_levels(documents: DataFrame, n: int) -> np.ndarray:
    """How common the n-grams of each place in a table of ``PLACES`` are, as a logarithm of their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PLACES, np.int64)
        for batch in batches:
            for texts in slices(batch["text"]):
                starts, ends, owner = texts.words()
                grams, _ = ngrams(texts.hasher(folded=True)(starts, ends), owner, n)
                counts += np.bincount((grams % np.uint64(PLACES)).astype(np.int64), minlength=PLACES)
        yield blocks_of(counts)

    def blocks_of(counts: np.ndarray) -> pa.RecordBatch:
        parts = np.split(counts, PLACES // BLOCK)
        used = [i for i, part in enumerate(parts) if part.any()]
        # Most counts of a task are small, so that their bytes compress well.
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["block", "counts"])

    def add(block: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for counts in block["counts"]:
            total += np.frombuffer(counts.as_buffer(), np.int64)
        levels = np.floor(4 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        return pa.table({"block": block["block"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})

    counted = documents.select("text").mapInArrow(run, "block int, counts binary").groupBy("block").applyInArrow(add, "block int, levels binary").toArrow()
    levels = np.zeros((PLACES // BLOCK, BLOCK), np.uint8)
    for block, found in zip(counted["block"].to_pylist(), counted["levels"].to_pylist(), strict=True):
        levels[block] = np.frombuffer(found, np.uint8)
    return levels.ravel()


def size_classes(percent: int) -> np.ndarray:
    """The least size of each class; a set has similar ones in its own class and in those beside it."""
    lows = [1]
    while lows[-1] < 2**40:
        lows.append(max(lows[-1] + 1, lows[-1] * 10_000 // percent**2))
    return np.array(lows)


def meeting_keys(grams: np.ndarray, levels: np.ndarray, lows: np.ndarray, percent: int) -> np.ndarray:
    """Keys under which a set meets every similar one: the n-grams that come first in the global order, by size class.

    The smaller set of a pair also has keys for the class of the larger one.
    """
    order = np.argsort(levels[grams % np.uint64(len(levels))], kind="stable")
    first = grams[order[: len(grams) * (100 - percent) // 100 + 1]]
    own, last = np.searchsorted(lows, (len(grams), 100 * len(grams) // percent), side="right") - 1
    return mix(first + mix(np.arange(own, last + 1))[:, None]).ravel()


def similar(centre: np.ndarray, sets: list[np.ndarray], percent: int) -> list[int]:
    """Numbers of the sets that are similar enough to ``centre``, by a walk down their prefix tree.

    Sets in the order of their n-grams hold each branch of the tree as a stretch
    of neighbours, whose shared beginning is that of its first and last set.
    """
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    found, size = [], len(centre)
    branches = [(0, len(order), 0, 0)]
    while branches:
        low, high, depth, common = branches.pop()
        first, last = sets[order[low]], sets[order[high - 1]]
        shared = min(len(first), len(last))
        if high - low > 1:
            apart = np.flatnonzero(first[depth:shared] != last[depth:shared])
            shared = depth + int(apart[0]) if len(apart) else shared
        stretch = first[depth:shared]
        if len(stretch):
            at = np.searchsorted(centre, stretch)
            common += int((centre[np.minimum(at, size - 1)] == stretch).sum())
            depth = shared
        left = size - int(np.searchsorted(centre, first[depth - 1], side="right")) if depth else size
        inside = order[low:high]
        lengths = [len(sets[i]) for i in inside]
        if all((100 + percent) * (common + min(n - depth, left)) < percent * (n + size) for n in {min(lengths), max(lengths)}) and (
            (100 + percent) * (common + left) < percent * (min(lengths) + size) or max(lengths) == min(lengths)
        ):
            continue
        # Sets that end here come first; the others part by their next n-gram.
        while low < high and len(sets[order[low]]) == depth:
            if (100 + percent) * common >= percent * (depth + size):
                found.append(order[low])
            low += 1
        start = low
        for place in range(low + 1, high + 1):
            if place == high or sets[order[place]][depth] != sets[order[start]][depth]:
                branches.append((start, place, depth, common))
                start = place
    return found


def _sets(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: doc_id, size of its set, hash of its set (null if empty), bitmap and keys."""
    levels, lows = documents.sparkSession.sparkContext.broadcast(gram_levels(documents, n)), size_classes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                sets = ngram_sets(texts, n)
                sizes = np.array([len(s) for s in sets], np.int64)
                nodes = np.array([set_hash(s) for s in sets], np.uint64).view(np.int64)
                keys = [meeting_keys(s, levels.value, lows, percent).view(np.int64) if len(s) else s.view(np.int64) for s in sets]
                lists = [_list_array([bitmap(s) for s in sets]), _list_array(keys)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(texts.first, len(texts)), pa.array(sizes), pa.array(nodes, mask=sizes == 0), *lists],
                    ["doc_id", "n_shingles", "node", "bits", "keys"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, node long, bits array<long>, keys array<long>")


def _list_array(lists: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32), np.concatenate(lists))


def _shared_keys(rows: DataFrame) -> DataFrame:
    """Keys that sets of different hash have in common: (key, node, sets), each once, with the number of sets that have the key.

    Most keys belong to one set. They are ruled out by counting short hashes of all
    keys, where equal sets count once, so that few keys are moved along with their sets.
    """
    context = rows.sparkSession.sparkContext
    rows = rows.where("node is not null")
    firsts = stored(rows.groupBy("node").agg(F.min("row").alias("row")).select("row"), "first-rows")
    first = context.broadcast(key_filter(firsts, "row"))

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.filter(pa.array(passes(first.value, batch["row"].to_numpy())))["keys"]
            yield pa.RecordBatch.from_arrays([pa.array(lists.flatten().to_numpy().astype(np.int32))], ["short"])

    often = rows.select("row", "keys").mapInArrow(short, "short int").groupBy("short").count().where("count > 1")
    bits = context.broadcast(key_filter(stored(often.select(F.col("short").cast("long").alias("key")), "met-keys"), "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(first.value, batch["row"].to_numpy())))
            lists = batch["keys"]
            keys, nodes = lists.flatten().to_numpy(), np.repeat(batch["node"].to_numpy(), lists.value_lengths().to_numpy())
            used = passes(bits.value, keys)
            yield pa.RecordBatch.from_arrays([pa.array(keys[used]), pa.array(nodes[used])], ["key", "node"])

    passed = rows.select("row", "keys", "node").mapInArrow(run, "key long, node long").repartition("key").distinct()
    return stored(passed.withColumn("sets", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("sets > 1"), "shared-keys")


def _grams_of(documents: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """The n-gram sets of some set hashes: (node, grams)."""
    bits = documents.sparkSession.sparkContext.broadcast(key_filter(nodes, "node"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch["text"]):
                found = {int(set_hash(s).view(np.int64)): s for s in ngram_sets(texts, n) if len(s)}
                used = [k for k in found if passes(bits.value, np.array([k]))[0]]
                yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array([found[k].tobytes() for k in used], pa.binary())], ["node", "grams"])

    sets = documents.select("text").mapInArrow(run, "node long, grams binary").join(nodes, "node", "left_semi")
    return stored(sets.dropDuplicates(["node"]), "ngram-sets")


def _beside_centres(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of pairs (centre, node), those of one centre together and behind it; large groups are split."""
    trees = pairs.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / F.lit(TREE_SETS)).alias("trees"))
    centres = trees.join(sets.withColumnRenamed("node", "centre"), "centre").select(
        "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)).alias("tree"), F.lit(None).cast("long").alias("node"), "grams")
    members = pairs.join(sets, "node").join(trees, "centre").select("centre", F.pmod("node", "trees").alias("tree"), "node", "grams")
    return centres.union(members).repartition("centre", "tree").sortWithinPartitions("centre", "tree", F.asc_nulls_first("node"))


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, np.ndarray, list[int], list[np.ndarray]]]]:
    """Per batch of ``_beside_centres``: each centre, its n-grams, and the hashes and n-grams of the sets behind it."""
    centre, grams = None, np.zeros(0, np.uint64)
    for batch in batches:
        # A tree that goes on in the next batch is continued there with the same centre.
        nodes, groups, found = batch["node"].to_pylist(), batch["centre"].to_pylist(), []
        start = 0
        for row in range(len(nodes) + 1):
            if row == len(nodes) or nodes[row] is None:
                if row > start:
                    found.append((centre, grams, nodes[start:row], [np.frombuffer(batch["grams"][i].as_buffer(), np.uint64) for i in range(start, row)]))
                if row < len(nodes):
                    centre, grams = groups[row], np.frombuffer(batch["grams"][row].as_py(), np.uint64)
                start = row + 1
        yield found


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (centre, node) that are similar enough, as edges (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees in _trees(batches):
            edges = [(centre, nodes[i]) for centre, grams, nodes, held in trees for i in similar(grams, held, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)], ["a", "b"])

    return _beside_centres(pairs, sets).mapInArrow(run, "a long, b long")


def telling_differences(centre: np.ndarray, grams: np.ndarray, percent: int) -> tuple[np.ndarray, int, bool]:
    """N-grams in which a set differs from its centre, one of which any similar set of another group has too.

    Returns them, how many of the first are enough if the other set isn't similar to the centre, and whether this one is.

    Let S and T be similar and S not similar to the centre C. The differences of S and T from C overlap in
    ``(|S^C| + |T^C| - |S^T|) / 2`` n-grams, which is more than half of ``|T^C| + r * (|C| - |T|)`` with
    ``r = (100 - percent) / (100 + percent)``, and at least ``|T^C| - |S^T|`` and ``|S^C| - |S^T|``. In one order for all sets
    of a centre, two sets with that overlap share one of their first n-grams. Those that the centre lacks come first, as
    fewer sets have them.
    """
    added, missing = np.setdiff1d(grams, centre, assume_unique=True), np.setdiff1d(centre, grams, assume_unique=True)
    apart, both = len(added) + len(missing), len(grams) + len(centre)
    linked = (100 + percent) * apart <= (100 - percent) * both
    most = min(apart, len(grams) * (100 - percent) // percent + 1)
    overlap = ((100 + percent) * apart + (100 - percent) * (len(centre) - len(grams))) // (2 * (100 + percent))
    first = min(most, apart - overlap)
    return np.concatenate([added, missing])[: first if linked else most], first, linked


def parities(grams: np.ndarray) -> np.ndarray:
    """For each of 256 classes of n-grams, whether the set has an odd number of them; two sets differ in at least as many n-grams as bits."""
    odd = np.bincount((grams & np.uint64(255)).astype(np.int64), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _other_pairs(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (centre, node) that may be similar, of sets (centre, node, component) of one centre and different components."""
    odds = [f"odd{i}" for i in range(4)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees in _trees(batches):
            for centre, grams, nodes, held in trees:
                found = [telling_differences(grams, h, percent) for h in held]
                sizes = [len(f[0]) for f in found]
                odd = np.repeat(np.array([parities(h) for h in held]), sizes, axis=0)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(sum(sizes), centre, np.int64)), pa.array(np.repeat(np.array(nodes, np.int64), sizes)),
                    pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                    pa.array(np.concatenate([np.arange(len(f[0])) < f[1] for f in found])), pa.array(np.repeat([f[2] for f in found], sizes)),
                    pa.array(np.repeat([len(h) for h in held], sizes)), *(pa.array(odd[:, i]) for i in range(4))],
                    ["centre", "node", "gram", "first", "linked", "size", *odds])

    told = _beside_centres(placed.select("centre", "node"), sets).mapInArrow(
        run, "centre long, node long, gram long, first boolean, linked boolean, size long, " + ", ".join(f"{o} long" for o in odds))
    told = stored(told.join(placed, ["centre", "node"]), "differences")
    # Only n-grams in which sets of different components differ from their centre can bring a new link.
    met = told.groupBy("centre", "gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    told = told.join(met.select("centre", "gram"), ["centre", "gram"])
    other = told.select(*[F.col(c).alias(f"other_{c}") for c in told.columns])
    apart = " + ".join(f"bit_count({o} ^ other_{o})" for o in odds)
    pairs = told.join(other, F.expr(
        "centre = other_centre and gram = other_gram and component < other_component and (first or other_linked) and (other_first or linked) "
        f"and (100 + {percent}) * ({apart}) <= (100 - {percent}) * (size + other_size)"))
    return pairs.select(F.greatest("node", "other_node").alias("centre"), F.least("node", "other_node").alias("node")).distinct()


def _nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select("node").union(pairs.select("centre")).distinct()


def similar_sets(documents: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, n_shingles, node) and components (node, component) of sets linked by similarity."""
    spark = documents.sparkSession
    rows = stored(_sets(documents, n, percent).withColumn("row", F.xxhash64(F.monotonically_increasing_id())), "set-keys")
    shared = _shared_keys(rows)
    bitmaps = rows.where("node is not null").groupBy("node").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    bitmaps = stored(bitmaps.join(shared.select("node").distinct(), "node", "left_semi"), "bitmaps")
    keyed, rows = rows, stored(rows.select("doc_id", "n_shingles", "node"), "set-ids")
    delete_stored(keyed)
    # The set that shares most is the centre of its keys: in a group of near copies, the text they come from.
    weight = shared.groupBy("node").agg(F.sum("sets").alias("weight"))
    weighed = shared.join(weight, "node")
    centres = weighed.groupBy("key").agg(F.max(F.struct("weight", "node"))["node"].alias("centre"))
    shared = stored(shared.join(centres, "key").where("node != centre"), "centred-keys")
    pairs = shared.select("centre", "node").distinct()

    def near(pairs: DataFrame) -> DataFrame:
        others = bitmaps.select(F.col("node").alias("centre"), F.col("size").alias("other_size"), F.col("bits").alias("other_bits"))
        return pairs.join(bitmaps, "node").join(others, "centre").where(may_be_similar(percent)).select("centre", "node")

    pairs = stored(near(pairs), "centre-pairs")
    links = stored_alone(spark, lambda: _compare(pairs, _grams_of(documents, _nodes(pairs), n), percent), "set-links")
    groups = stored_alone(spark, lambda: connected_components(links), "set-groups")

    # A centre has met all sets under its key; the others may still have links among them.
    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_keys = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    placed = stored(placed.join(open_keys, "key"), "open-sets")
    few = placed.where(F.col("sets") <= FEW_SETS).select("key", "node", "component")
    others = few.toDF("key", "centre", "other")
    few = stored(near(few.join(others, "key").where("component < other").select(F.greatest("centre", "node").alias("centre"), F.least("centre", "node").alias("node")).distinct()), "open-pairs")
    many = placed.where(F.col("sets") > FEW_SETS).select("centre", "node", "component").distinct()
    needed = stored(_nodes(few).union(_nodes(many)).distinct(), "open-nodes")
    if not needed.isEmpty():
        sets = _grams_of(documents, needed, n)
        rest = stored(few.union(near(_other_pairs(many, sets, percent))).distinct(), "open-pairs")
        more = stored(_compare(rest, sets, percent), "set-links")
        if not more.isEmpty():
            groups = connected_components(groups.toDF("a", "b").union(more))
    return rows, groups


def components(documents: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links lead to, per row of ``documents``."""
    rows, groups = similar_sets(documents, n, percent)
    # One row per set first, so that many equal texts don't meet in one task.
    named = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("lowest"))
    placed = named.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("lowest").alias("component_id"))
    by_set = placed.join(names, "component").select("node", "component_id")
    return rows.join(by_set, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def representatives(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Of repeated rows of that document, all stay. Documents without words stay.
    """
    groups = components(documents, n, percent).where("doc_id != component_id").select(F.col("doc_id").alias("near_id")).distinct()
    return documents.join(groups, documents["doc_id"] == groups["near_id"], "left_anti")
