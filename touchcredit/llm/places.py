"""Places of rows in a long order, found without putting a whole order into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.stored import stored

#: Rows in one range, about.
RANGE_ROWS = 100_000


def with_places(rows: DataFrame, within: str, order: list[str], range_rows: int = RANGE_ROWS) -> DataFrame:
    """Adds ``place``, from 0, to each row of its group by ``order``, and ``group_rows``, the rows of the group.

    ``rows`` is read several times, so it should be a stored table; ``within``
    must not be null. Rows are sorted in ranges, so that a group of any size is
    spread; a range starts where the earlier ranges of its group end.
    """
    ranges = max(1, -(-rows.count() // range_rows))
    sorted_rows = stored(rows.repartitionByRange(ranges, within, *order).withColumn("range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(within)
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sorted_rows.groupBy(within, "range").agg(F.count(F.lit(1)).alias("range_rows")).select(
        within, "range", F.coalesce(F.sum("range_rows").over(earlier), F.lit(0)).alias("start"), F.sum("range_rows").over(whole).alias("group_rows"))
    inside = Window.partitionBy(within, "range").orderBy(*order)
    return (sorted_rows.withColumn("inside", F.row_number().over(inside) - 1).join(starts, [within, "range"])
            .withColumn("place", F.col("start") + F.col("inside")).drop("range", "start", "inside"))
