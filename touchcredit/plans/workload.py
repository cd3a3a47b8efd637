"""The attribution workload of one input folder, built lazily step by step.

``Workload`` names each intermediate table once, so a query asks for what it
needs (say ``kpi_master``) and gets one logical plan from the raw scans, which
Catalyst prunes and pushes down as a whole.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.config import DEFAULT_CONFIG, AttributionConfig
from touchcredit.operators import cleaning, journeys, kpis, models, star, timeline
from touchcredit.operators.skew import TOUCH, heavy_layout, placed, with_slices
from touchcredit.sources import RawInputs, TableStore, default_store


class Workload:
    """Lazily built tables of the attribution workload over one input folder."""

    def __init__(self, spark: SparkSession, folder: str, config: AttributionConfig = DEFAULT_CONFIG,
                 fmt: str = "parquet", store: TableStore | None = None):
        self.spark = spark
        self.folder = folder
        self.config = config
        self.fmt = fmt
        self.raw = RawInputs(spark, folder, fmt)
        self._store = store

    @property
    def store(self) -> TableStore:
        """Tables stored for this input folder, in a namespace named after it."""
        if self._store is None:
            base = default_store(self.spark)
            leaf = re.sub(r"[^A-Za-z0-9_.-]", "_", self.folder.rstrip("/").rsplit("/", 1)[-1]) or "default"
            self._store = TableStore(self.spark, f"{base.root}/{leaf}")
        return self._store

    # -- cleaned tables -------------------------------------------------------
    @cached_property
    def parsed_touches(self) -> DataFrame:
        return cleaning.parse_touches(self.raw.touch_logs, self.config)

    @cached_property
    def kept_touches(self) -> DataFrame:
        return cleaning.dedupe_touches(self.parsed_touches)

    @cached_property
    def first_touch_at(self) -> dt.datetime:
        """When the first touch of all was (an instant long ago if there is none)."""
        return self.parsed_touches.agg(F.min("timestamp")).first()[0] or dt.datetime(2000, 1, 1)

    @cached_property
    def heavy(self) -> DataFrame | None:
        """Layout of heavy visitors that all steps share; None if there are none."""
        return heavy_layout(self.parsed_touches, self.folded_conversions, self.config)

    @cached_property
    def sequenced(self) -> DataFrame:
        """Touchpoints plus their slice, for joins that reuse the sequencing layout."""
        return cleaning.sequence_touches(self.kept_touches, self.heavy, keep_slice=True)

    @cached_property
    def touchpoints(self) -> DataFrame:
        return self.sequenced.drop("slice", "is_heavy")

    @cached_property
    def conversions(self) -> DataFrame:
        return cleaning.clean_conversions(self.raw.crm_records, self.config)

    @cached_property
    def folded_conversions(self) -> DataFrame:
        """Conversions that can follow a touch, repeated rows folded into a ``copies`` column."""
        return timeline.fold_copies(self.conversions)

    @cached_property
    def ad_spend(self) -> DataFrame:
        return cleaning.clean_spend(self.raw.spend_summary)

    # -- journeys and models --------------------------------------------------
    @cached_property
    def line(self) -> DataFrame:
        """Touches and conversions of each visitor in order, with running totals."""
        return timeline.visitor_timeline(self.kept_touches, self.folded_conversions, self.heavy)

    @cached_property
    def followed(self) -> DataFrame:
        """Folded conversions with a touch before them, and how many."""
        return timeline.followed_conversions(self.line)

    @cached_property
    def credit(self) -> DataFrame:
        """What the models credit each touch, numbered over the whole history."""
        return timeline.touch_credit(self.line, self.heavy)

    @cached_property
    def full_credit(self) -> DataFrame:
        """What the models credit each touch when every conversion is credited in full."""
        return timeline.full_touch_credit(self.line, self.heavy)

    @cached_property
    def dated_credit(self) -> DataFrame:
        """Credit per touch as the attribution fact adds it up, with the touch's date."""
        return star.dated_credit(timeline.touch_credit(self.line, self.heavy, cents=True))

    @cached_property
    def journeys(self) -> DataFrame:
        return journeys.user_journeys(self.sequenced, self.folded_conversions, self.heavy)

    @cached_property
    def journeys_per_conversion(self) -> DataFrame:
        return journeys.user_journeys(self.sequenced, self.followed, self.heavy)

    @cached_property
    def models(self) -> DataFrame:
        return models.attribute(self.credit)

    @cached_property
    def models_per_conversion(self) -> DataFrame:
        return models.attribute(self.full_credit)

    @cached_property
    def channel_revenue(self) -> DataFrame:
        return models.channel_revenue(self.credit)

    @cached_property
    def channels(self) -> DataFrame:
        return models.channel_table(self.spark, self.config.channels)

    # -- KPIs -----------------------------------------------------------------
    @cached_property
    def kpi_master(self) -> DataFrame:
        return kpis.kpi_master(self.raw.spend_summary, self.channel_revenue)

    @cached_property
    def kpi_master_per_conversion(self) -> DataFrame:
        return kpis.kpi_master(self.raw.spend_summary, models.linear_revenue(self.models_per_conversion))

    # -- star schema ----------------------------------------------------------
    @cached_property
    def dim_campaign(self) -> DataFrame:
        return star.dim_campaign(self.touchpoints, self.config)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.touchpoints)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_attribution(self.journeys)


class CleanedWorkload(Workload):
    """A workload that starts from cleaned tables instead of cleaning the raw ones."""

    def __init__(self, w: Workload, touchpoints: DataFrame, conversions: DataFrame, ad_spend: DataFrame):
        super().__init__(w.spark, w.folder, w.config, w.fmt, w._store)
        self.touchpoints = self.kept_touches = touchpoints
        self.conversions, self.ad_spend = conversions, ad_spend

    @cached_property
    def heavy(self) -> DataFrame | None:
        return heavy_layout(self.touchpoints, self.folded_conversions, self.config)

    @cached_property
    def sequenced(self) -> DataFrame:
        return with_slices(self.touchpoints.select("*", *placed("timestamp", TOUCH, "log_id")), self.heavy)
