"""Mix sources to target weights.

Each document gets a hash-random key. Keys are cut into ranges, so the running
total of sizes within a source is a sum over whole ranges plus a sum inside one
range, and no task sees a whole source. A source is taken in key order up to
its exact target; a target above the source's own size repeats the source for
a further epoch.

A null text has size 0 and is never taken; a null source is a source of its
own. Each repeated row counts as a document of its own; which of two equal rows
meets the cut makes no difference to the result. An empty table gives an empty
result, and columns other than doc_id, text and source may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.stored import stored

#: Weights of the sources in code point order, null last, repeating.
WEIGHTS = (3, 1, 2)
#: All targets together as a share of all sizes, and the most epochs of one source.
SHARE, EPOCHS = 1.5, 2
#: Documents in one key range, about.
RANGE_ROWS = 50_000

_SOURCE = ["named", "source_name"]


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, share: float = SHARE, epochs: float = EPOCHS) -> DataFrame:
    """Adds ``target``, the words to take, to one row per source with its ``source_size``.

    ``share`` of all sizes is split by weight; a source stops at ``epochs`` times
    its size and the others share the excess. Sources are put in the order in
    which a rising level of words per weight fills them, so the level that the
    unfilled ones reach follows from running sums. All windows run over one row
    per source.
    """
    number = F.row_number().over(Window.orderBy(F.desc("named"), "source_name")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (number % len(weights) + 1).cast("int"))
    total = Window.partitionBy(F.lit(0))
    before = total.orderBy("full_at", "named", "source_name").rowsBetween(Window.unboundedPreceding, -1)

    def remaining(column: str, whole: Column) -> Column:
        return whole - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    weighed = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(epochs)))
    levels = weighed.withColumn("full_at", F.col("most") / F.col("weight")).withColumn(
        "level",
        remaining("most", F.sum("source_size").over(total) * F.lit(float(share))) / remaining("weight", F.sum("weight").over(total)),
    )
    # The first source that its level doesn't fill sets the level of all that follow.
    reached = F.min_by(F.when(F.col("level") < F.col("full_at"), F.col("level")),
                       F.when(F.col("level") < F.col("full_at"), F.col("full_at"))).over(total)
    target = F.least("most", F.coalesce(reached * F.col("weight"), F.col("most")))
    return levels.withColumn("target", target).drop("weight", "most", "full_at", "level")


def mix(documents: DataFrame, size: Column, weights=WEIGHTS, share: float = SHARE, epochs: float = EPOCHS,
        range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per document: doc_id, text_hash, size, source_size, target and taken.

    ``taken`` counts words with repeats: whole epochs of the source, then what
    the target still needs of one more. The document at the cut is taken in
    part, so each source meets its target to the word.
    """
    sized = stored(
        documents.select(
            "doc_id", F.col("source").isNotNull().alias("named"), F.coalesce("source", F.lit("")).alias("source_name"),
            size.alias("size"), F.xxhash64("text").alias("text_hash"),
        ),
        "mix-sizes",
    )
    ranges = max(1, -(-sized.count() // range_rows))
    keyed = sized.withColumn("key", F.xxhash64("doc_id", "text_hash", F.lit("mix")))
    # The high bits of the key choose its range, so ranges are in key order.
    keyed = keyed.withColumn("key_range", F.floor((F.shiftrightunsigned("key", 33) * ranges) / F.lit(2.0**31)))
    sums = keyed.groupBy(*_SOURCE, "key_range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy(*_SOURCE).orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    targets = source_targets(sums.groupBy(*_SOURCE).agg(F.sum("range_size").alias("source_size")), weights, share, epochs)
    layout = starts.drop("range_size").join(targets, _SOURCE)

    inside = Window.partitionBy(*_SOURCE, "key_range").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return keyed.join(layout, [*_SOURCE, "key_range"]).select(
        "doc_id", "text_hash", "size", "source_size", "target", (whole * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, whole documents only.

    A document taken in part is kept if at least half of it is taken. Equal rows
    get the same number of copies, their mean.
    """
    shares = mix(documents, word_count(F.col("text")), **options)
    copies = shares.where("taken > 0").groupBy(F.col("doc_id").alias("mix_id"), F.col("text_hash").alias("mix_hash")).agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("mix_copies")).where("mix_copies > 0")
    once = documents.withColumn("mix_hash", F.xxhash64("text"))
    joined = once.join(copies, once["doc_id"].eqNullSafe(copies["mix_id"]) & (once["mix_hash"] == copies["mix_hash"]))
    return joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*[documents[c] for c in documents.columns])
