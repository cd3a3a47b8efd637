"""Each visitor's touches and conversions on one time line, with running totals.

A touch is credited by every conversion at or after it. Summed per touch, that
credit is the visitor's total less what came before, so one sorted pass gives
every touch the revenue it shares in, and every conversion the number of touches
before it. Nothing is paired: the work is that of the touches plus the
conversions, not of their combinations.

Rows are sorted within (user_id, slice). For heavy visitors, totals of the
earlier slices are added afterwards; they have one row per slice.

conversion_id names one conversion: rows that repeat it are copies, which share
its visitor, time and revenue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.skew import CONVERSION, ORDER, TOUCH, heavy_rows, placed, with_slices

_COUNT, _MONEY, _CREDIT = "long", "decimal(30,2)", "decimal(36,8)"

_TOUCH_COLUMNS = ["log_id", "timestamp", "channel", "campaign"]
CREDIT_COLUMNS = ["first_credit", "last_credit", "linear_credit"]


def linear_weight(total: Column) -> Column:
    """1 / total touches, rounded half up to 6 places."""
    return F.round(F.lit(1).cast("decimal(20,0)") / total.cast("decimal(20,0)"), 6).cast("decimal(7,6)")


def fold_copies(conversions: DataFrame) -> DataFrame:
    """Conversion rows that can follow a touch, with identical rows folded into one carrying ``copies``.

    Partial aggregation folds copies before the shuffle, so a replayed export,
    however large, costs one row per conversion.
    """
    return (
        conversions.where(F.col("user_id").isNotNull() & F.col("converted_at").isNotNull())
        .groupBy("conversion_id", "user_id", "converted_at", "revenue")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def with_totals(rows: DataFrame, measures: dict[str, tuple[Column, str]], heavy: DataFrame | None) -> DataFrame:
    """Adds to each row ``<name>_so_far``, its own included, and ``<name>_in_all`` of its visitor, per measure.

    ``measures`` maps a name to a column and the type of its sum. All of one
    visitor's rows have the same totals, whatever slices they are in.
    """
    order = Window.partitionBy("user_id", "slice").orderBy(*ORDER)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def total(measure: Column, window, kind: str) -> Column:
        return F.coalesce(F.sum(measure).over(window), F.lit(0)).cast(kind)

    found = rows.select("*", *[total(m, so_far, kind).alias(f"{name}_so_far") for name, (m, kind) in measures.items()],
                        *[total(m, whole, kind).alias(f"{name}_in_all") for name, (m, kind) in measures.items()])
    if heavy is None:
        return found
    # Only the rows of heavy visitors are computed twice.
    slices = heavy_rows(rows, heavy).groupBy("user_id", "slice").agg(*[F.sum(m).alias(name) for name, (m, _) in measures.items()])
    visitor = Window.partitionBy("user_id")
    earlier = visitor.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("user_id", "slice", *[total(F.col(name), earlier, kind).alias(f"{name}_earlier") for name, (_, kind) in measures.items()],
                           *[total(F.col(name), visitor, kind).alias(f"{name}_visitor") for name, (_, kind) in measures.items()])
    zero = F.lit(0)
    return found.join(slices, ["user_id", "slice"], "left").select(
        *rows.columns,
        *[(F.col(f"{name}_so_far") + F.coalesce(f"{name}_earlier", zero)).cast(kind).alias(f"{name}_so_far") for name, (_, kind) in measures.items()],
        *[F.coalesce(f"{name}_visitor", f"{name}_in_all").alias(f"{name}_in_all") for name, (_, kind) in measures.items()],
    )


def visitor_timeline(touches: DataFrame, conversions: DataFrame, heavy: DataFrame | None) -> DataFrame:
    """Known visitors' deduplicated touches and folded conversions in order, with their totals.

    ``kind`` tells them apart. Totals are those of touches, revenue, priced
    (conversions with a revenue) and conversions.
    """
    moves = touches.where("user_id is not null").select("user_id", *placed("timestamp", TOUCH, "log_id"), *_TOUCH_COLUMNS)
    orders = conversions.select("user_id", *placed("converted_at", CONVERSION, "conversion_id"), "conversion_id", "converted_at", "revenue", "copies")
    rows = with_slices(moves.unionByName(orders, allowMissingColumns=True), heavy)
    return with_totals(rows, {
        "touches": ((F.col("kind") == TOUCH).cast("int"), _COUNT),
        "revenue": (F.col("revenue") * F.col("copies").cast("decimal(11,0)"), _MONEY),
        "priced": (F.col("revenue").isNotNull().cast("int"), _COUNT),
        "conversions": (F.col("kind").cast("int"), _COUNT),
    }, heavy)


def later(name: str) -> Column:
    """A total over the rows after this one."""
    return F.col(f"{name}_in_all") - F.col(f"{name}_so_far")


def followed_conversions(line: DataFrame) -> DataFrame:
    """Folded conversions with a touch at or before them, with ``touches_before``, the number of these touches."""
    return line.where((F.col("kind") == CONVERSION) & (F.col("touches_so_far") > 0)).select(
        "user_id", "slice", "is_heavy", "conversion_id", "converted_at", "revenue", "copies", F.col("touches_so_far").alias("touches_before"))


def touch_credit(line: DataFrame, heavy: DataFrame | None, cents: bool = False) -> DataFrame:
    """Per touch with a later conversion: what the three models credit it, and the later conversions.

    Numbers run over the visitor's whole history. With ``cents``, linear credit is
    rounded to 2 places per conversion, as in the attribution fact.
    """
    weight = linear_weight(F.col("touches_in_all"))
    if cents:
        each = F.when(F.col("touches_in_all") > 0, F.round(F.col("revenue") * weight, 2) * F.col("copies").cast("decimal(11,0)"))
        line = with_totals(line, {"linear": (each, _CREDIT)}, heavy)
    credit = later("revenue").cast(_MONEY)
    seq, total = F.col("touches_so_far"), F.col("touches_in_all")

    def given(value: Column) -> Column:
        return F.when(later("priced") > 0, value).cast(_CREDIT)

    return line.where((F.col("kind") == TOUCH) & (later("conversions") > 0)).select(
        "user_id", "slice", "is_heavy", *_TOUCH_COLUMNS,
        given(F.when(seq == 1, credit).otherwise(0)).alias("first_credit"),
        given(F.when((seq == total) & (seq > 1), credit).otherwise(0)).alias("last_credit"),
        given(later("linear") if cents else credit * weight).alias("linear_credit"),
        later("conversions").alias("later_conversions"),
    )


def full_touch_credit(line: DataFrame, heavy: DataFrame | None) -> DataFrame:
    """As ``touch_credit``, but each conversion counts only the touches up to it, and is credited in full.

    Credit for the last touch stands on a row of its own per conversion, since
    the touch is known once the conversion is reached.
    """
    copies = F.col("copies").cast("decimal(11,0)")
    touch = F.when(F.col("kind") == TOUCH, F.struct(*_TOUCH_COLUMNS))
    each = F.when(F.col("touches_so_far") > 0, F.col("revenue") * linear_weight(F.col("touches_so_far")) * copies)
    line = with_totals(with_last(line, touch, heavy), {"linear": (each, _CREDIT)}, heavy)
    none = F.lit(None).cast(_CREDIT)

    def given(value: Column) -> Column:
        return F.when(later("priced") > 0, value).cast(_CREDIT)

    own = line.where((F.col("kind") == TOUCH) & (later("conversions") > 0) | (F.col("kind") == CONVERSION) & (F.col("touches_so_far") > 0))
    is_touch = F.col("kind") == TOUCH
    return own.select(
        "user_id", "slice", "is_heavy", *[F.col(f"latest.{c}").alias(c) for c in _TOUCH_COLUMNS],
        F.when(is_touch, given(F.when(F.col("touches_so_far") == 1, later("revenue")).otherwise(0))).otherwise(none).alias("first_credit"),
        F.when(is_touch, given(F.lit(0))).otherwise((F.col("revenue") * copies).cast(_CREDIT)).alias("last_credit"),
        F.when(is_touch, given(later("linear"))).otherwise(none).alias("linear_credit"),
        F.when(is_touch, later("conversions")).alias("later_conversions"),
    )


def with_last(rows: DataFrame, value: Column, heavy: DataFrame | None, own: bool = True) -> DataFrame:
    """Adds ``latest``: the last non-null ``value`` of the visitor up to each row, with or without its own."""
    until = Window.currentRow if own else -1
    so_far = Window.partitionBy("user_id", "slice").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, until)
    found = rows.withColumn("latest", F.last(value, ignorenulls=True).over(so_far))
    if heavy is None:
        return found
    ends = heavy_rows(rows, heavy).withColumn("value", value).groupBy("user_id", "slice").agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.struct(*ORDER))).alias("value"))
    earlier = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("user_id", "slice", F.last("value", ignorenulls=True).over(earlier).alias("earlier"))
    return found.join(ends, ["user_id", "slice"], "left").withColumn("latest", F.coalesce("latest", "earlier")).select(*rows.columns, "latest")
