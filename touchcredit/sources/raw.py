"""The three raw inputs, read with declared schemas and canonical column names.

Inputs may come as Parquet (the default) or headed CSV. CSV exports of the
tracker and CRM use display headers such as ``User ID`` or ``Timestamp``;
``rename_columns`` maps them to the canonical names used everywhere else.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOUCH_LOGS_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("touch_time", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("landing_url", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CRM_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("conversion_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("conversion_time", T.StringType()),
        T.StructField("revenue", T.DecimalType(18, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("order_ref", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)

SPEND_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("total_spend", T.DecimalType(18, 2)),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
    ]
)

# Display headers of tracker and CRM exports -> canonical raw column names.
TOUCH_HEADERS = {"User ID": "user_id", "Timestamp": "touch_time", "Channel": "channel", "Campaign": "campaign"}
CRM_HEADERS = {"User ID": "user_id", "conversion_timestamp": "conversion_time"}

#: CSV fields that mean a missing value.
MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
           "NULL", "NaN", "None", "n/a", "nan", "null"]
#: Columns without which a table can't be used.
KEYS = {"user_id", "touch_time", "conversion_time", "total_spend"}


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the headers of ``mapping`` that are present; others pass through."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order and type.

    A column that the input lacks is null, but a missing key column is an error.
    Visitor ids that are text stay text, so '007' and '7' are two visitors; only
    outer white space is dropped, and a blank id is missing.
    """
    if absent := sorted(KEYS.intersection(schema.names) - set(df.columns)):
        raise ValueError(f"missing columns: {', '.join(absent)}")

    def column(f: T.StructField) -> Column:
        if f.name not in df.columns:
            return F.lit(None).cast(f.dataType)
        value = df[f"`{f.name}`"]
        cast = value.try_cast(f.dataType)
        if f.name == "user_id" and isinstance(df.schema[f.name].dataType, T.StringType):
            return F.nullif(F.trim(value), F.lit(""))
        return cast

    return df.select([column(f).alias(f.name) for f in schema.fields])


def _read(spark: SparkSession, path: str, schema: T.StructType, headers: dict[str, str], fmt: str) -> DataFrame:
    if fmt == "parquet":
        return _conform(rename_columns(spark.read.parquet(path), headers), schema)
    if fmt == "csv":
        # Text columns stay text; numbers and instants are cast to the declared types. As cells may hold
        # line breaks, a file is read by one task: large inputs should come as many files.
        text = spark.read.csv(path, header=True, inferSchema=False, ignoreLeadingWhiteSpace=False,
                              ignoreTrailingWhiteSpace=False, escape='"', multiLine=True)
        text = text.select([F.when(~text[f"`{c}`"].isin(MISSING), text[f"`{c}`"]).alias(c) for c in text.columns])
        return _conform(rename_columns(text, headers), schema)
    raise ValueError(f"unsupported input format {fmt!r}")


def read_touch_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw touch logs with the declared schema."""
    return _read(spark, path, TOUCH_LOGS_SCHEMA, TOUCH_HEADERS, fmt)


def read_crm_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw CRM conversion records with the declared schema."""
    return _read(spark, path, CRM_RECORDS_SCHEMA, CRM_HEADERS, fmt)


def read_spend_summary(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Per-channel ad spend with the declared schema."""
    return _read(spark, path, SPEND_SUMMARY_SCHEMA, {}, fmt)


@dataclass
class RawInputs:
    """The three raw tables of one data folder, read lazily."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict)

    def _path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ".csv"
        return f"{self.folder.rstrip('/')}/{name}{suffix}"

    @property
    def touch_logs(self) -> DataFrame:
        if "t" not in self._cache:
            self._cache["t"] = read_touch_logs(self.spark, self._path("touch_logs"), self.fmt)
        return self._cache["t"]

    @property
    def crm_records(self) -> DataFrame:
        if "c" not in self._cache:
            self._cache["c"] = read_crm_records(self.spark, self._path("crm_records"), self.fmt)
        return self._cache["c"]

    @property
    def spend_summary(self) -> DataFrame:
        if "s" not in self._cache:
            self._cache["s"] = read_spend_summary(self.spark, self._path("spend_summary"), self.fmt)
        return self._cache["s"]
