"""Unify spellings of channels and campaigns that differ only in case and white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tidy(text: Column) -> Column:
    """Without outer white space, and with one space for each inner run of it; white space is Unicode's."""
    return F.regexp_replace(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def spellings(touch_logs: DataFrame, column: str, blank: str | None = None) -> DataFrame:
    """Each text of ``column`` with its label: column_name, spelling, label.

    Spellings are of one label if their tidied forms are equal in lower case. The
    label is the most frequent tidied form, ties going to the lowest in
    code-point order. Null and blank texts count as ``blank``; without it they have
    no label. Copies of a row (equal log_id) count once.
    """
    counts = touch_logs.groupBy(F.col(column).alias("spelling")).agg(F.count_distinct("log_id").alias("rows"))
    form = tidy(F.col("spelling"))
    formed = counts.withColumn("form", F.when(F.coalesce(form, F.lit("")) == "", F.lit(blank)).otherwise(form))
    label = Window.partitionBy("key")
    of_form = Window.partitionBy("key", "form")
    best = F.min(F.struct(-F.col("form_rows"), F.col("form"))).over(label)
    return (formed.withColumn("key", F.lower("form")).withColumn("form_rows", F.sum("rows").over(of_form))
            .select(F.lit(column).alias("column_name"), "spelling", best["form"].alias("label")))


def with_labels(touch_logs: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """``touch_logs`` with the labels of ``mapping`` in place of the texts of ``column``."""
    own = mapping.where(F.col("column_name") == column).select(F.col("spelling").alias("given"), F.col("label").alias("unified"))
    joined = touch_logs.join(own, touch_logs[column].eqNullSafe(own["given"]), "left")
    return joined.withColumn(column, F.col("unified")).select(*touch_logs.columns)
