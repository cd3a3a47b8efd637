"""Quarantine checks on the raw inputs.

Flagged rows are reported, not removed: the cleaners keep them (a touch with a
bad time still counts towards its visitor's journey).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, KNOWN_STATUSES, AttributionConfig
from touchcredit.functions import parse_wall_time


def validate_raw_touches(raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per log_id with a missing visitor id or an unparseable touch time."""
    missing_user = F.col("user_id").isNull()
    bad_time = parse_wall_time("touch_time", config.source_tz).isNull()
    flagged = raw.select("log_id", F.col("touch_time").alias("raw_time"), missing_user.alias("missing_user"),
                         bad_time.alias("bad_time"))
    # Rows equal in log_id are copies, so one survivor per log_id suffices.
    return flagged.where(F.col("missing_user") | F.col("bad_time")).dropDuplicates(["log_id"])


def validate_crm_records(raw: DataFrame, config: AttributionConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per conversion_id with a missing buyer, bad time, missing revenue or unknown status."""
    flags = raw.select(
        "conversion_id",
        F.col("user_id").isNull().alias("missing_user"),
        parse_wall_time("conversion_time", config.source_tz).isNull().alias("bad_time"),
        F.col("revenue").isNull().alias("missing_revenue"),
        (~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))).alias("bad_status"),
    )
    any_flag = F.col("missing_user") | F.col("bad_time") | F.col("missing_revenue") | F.col("bad_status")
    return flags.where(any_flag).dropDuplicates(["conversion_id"])
