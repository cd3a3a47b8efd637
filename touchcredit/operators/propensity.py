"""Conversion propensity: each visitor's chance of buying soon, from touch history.

The model learns at a cutoff ``horizon`` days before the last touch: features
come only from what happened before the cutoff, and the label is whether the
visitor completed a conversion after it. It then scores every visitor as of the
last touch, with the same features over the whole history. Neither label nor
length of history gives the outcome away, since buyers and others are cut alike.

A logistic regression (Spark ML, distributed L-BFGS) is fitted on a hash-chosen
share of the visitors; ``holdout_auc`` measures it on the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig

PROPENSITY_COLUMNS = ["user_id", "propensity"]
_DAY = 86_400_000_000


def visitor_features(touches: DataFrame, conversions: DataFrame, as_of: dt.datetime, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per visitor seen before ``as_of``: numeric features of its touches and orders until then.

    ``touches`` are deduplicated and ``conversions`` folded. A touch without a time counts, but has no age.
    """
    now = F.unix_micros(F.lit(as_of))

    def age(instant: str, pick) -> Column:
        # In days, on a log scale; a visitor without such a row is as old as can be.
        return F.log1p(F.coalesce((now - pick(F.unix_micros(instant))) / _DAY, F.lit(3650.0)))

    listed = F.coalesce(F.col("channel").isin(*config.channel_names), F.lit(False))
    seen = touches.where(F.col("user_id").isNotNull() & (F.col("timestamp").isNull() | (F.col("timestamp") < F.lit(as_of)))).groupBy("user_id").agg(
        *[F.log1p(F.count_if(F.col("channel") == name)).alias(f"channel_{key}") for key, name, _, _ in config.channels],
        F.log1p(F.count_if(~listed)).alias("channel_other"), F.log1p(F.count(F.lit(1))).alias("touches"),
        F.log1p(F.count_if(F.col("timestamp") >= F.lit(as_of - dt.timedelta(days=7)))).alias("touches_last_week"),
        age("timestamp", F.min).alias("first_age"), age("timestamp", F.max).alias("last_age"))
    bought = conversions.where(F.col("converted_at") < F.lit(as_of)).groupBy("user_id").agg(
        F.log1p(F.count("conversion_id")).alias("orders"), age("converted_at", F.max).alias("order_age"))
    return seen.join(bought, "user_id", "left").fillna(0.0, ["orders"]).fillna(8.2, ["order_age"])


def labelled(features: DataFrame, conversions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Adds ``label``, 1.0 for visitors with a conversion at or after ``as_of``, and ``held_out`` for a fifth of them all."""
    buyers = conversions.where(F.col("converted_at") >= F.lit(as_of)).select("user_id").distinct().withColumn("bought", F.lit(1.0))
    return features.join(buyers, "user_id", "left").fillna(0.0, ["bought"]).withColumnRenamed("bought", "label").withColumn(
        "held_out", F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0)


def fit(rows: DataFrame) -> PipelineModel:
    """A model of ``label`` on the rows that aren't held out."""
    names = [c for c in rows.columns if c not in ("user_id", "label", "held_out")]
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ]).fit(rows.where(~F.col("held_out")))


def holdout_auc(model: PipelineModel, rows: DataFrame) -> float:
    """Area under the ROC curve on the held-out visitors."""
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(rows.where("held_out")))


def last_touch_at(touches: DataFrame) -> dt.datetime:
    """When the last touch was."""
    return touches.agg(F.max("timestamp")).first()[0] or dt.datetime(2000, 1, 1)


def conversion_propensity(touches: DataFrame, conversions: DataFrame, config: AttributionConfig = DEFAULT_CONFIG, horizon: int = 30) -> DataFrame:
    """user_id and propensity of every visitor with a touch: its chance of buying in the ``horizon`` days after the last touch.

    If no visitor, or every one, bought after the cutoff, that share is everyone's propensity.
    """
    now = last_touch_at(touches) + dt.timedelta(microseconds=1)
    cutoff = now - dt.timedelta(days=horizon)
    rows = labelled(visitor_features(touches, conversions, cutoff, config), conversions, cutoff)
    share = rows.where(~F.col("held_out")).agg(F.avg("label")).first()[0] or 0.0
    everyone = visitor_features(touches, conversions, now, config)
    if share in (0.0, 1.0):
        return everyone.select("user_id", F.lit(share).alias("propensity"))
    return fit(rows).transform(everyone).select("user_id", vector_to_array("probability")[1].alias("propensity"))
