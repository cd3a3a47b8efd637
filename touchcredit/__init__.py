"""touchcredit: marketing attribution as Spark DataFrame jobs.

Cleans touch logs, CRM conversions and ad spend; sequences customer journeys;
credits revenue to channels under first-touch, last-touch, linear and Markov
models; computes channel KPIs; and publishes a star schema for BI tools.

Modules:
    functions   column expressions (time parsing, exact rounding, ratios)
    sources     raw readers with declared schemas, the versioned table store, file exports
    operators   DataFrame -> DataFrame steps (cleaning, journeys, models, KPIs, star, profiles)
    plans       whole jobs and one query function per published dataset
    streaming   Structured Streaming jobs that keep the tables current
"""

from touchcredit.config import AttributionConfig, DEFAULT_CONFIG

__all__ = ["AttributionConfig", "DEFAULT_CONFIG"]
