"""Parameters of the attribution workload, with the vocabularies it ships with."""

from __future__ import annotations

from dataclasses import dataclass, field

# The six marketing channels, in key and display order: (channel_key, channel, channel_type, channel_group).
CHANNELS: tuple[tuple[int, str, str, str], ...] = (
    (1, "Email", "Owned", "CRM"),
    (2, "Search Ads", "Paid", "Performance"),
    (3, "Social Media", "Paid", "Awareness"),
    (4, "Display Ads", "Paid", "Awareness"),
    (5, "Referral", "Earned", "Referral"),
    (6, "Direct Traffic", "Organic", "Organic"),
)

# Campaign name -> funnel stage; any other campaign text is in stage "Unknown".
FUNNEL_STAGES: dict[str, str] = {
    "Brand Awareness": "Awareness",
    "New Product Launch": "Awareness",
    "Winter Sale": "Consideration",
    "Discount Offer": "Conversion",
    "Retargeting": "Conversion",
    "Organic_Direct": "Organic",
}

# Model labels, in the order the stacked model table lists them.
FIRST_TOUCH = "First Touch"
LAST_TOUCH = "Last Touch"
LINEAR = "Linear"
MODEL_LABELS = (FIRST_TOUCH, LAST_TOUCH, LINEAR)

# CRM statuses a record may carry; only the first one is a conversion.
KNOWN_STATUSES = ("Completed", "Refunded", "Pending", "Cancelled")


@dataclass(frozen=True)
class AttributionConfig:
    """Everything a job can be told; defaults follow the shipped workload.

    heavy_user_rows: a visitor with more touches or conversions than this is
        heavy. Its rows are dealt into slices of about this many, so no single
        task holds a whole heavy journey.
    heavy_broadcast_rows: the layout of heavy visitors is broadcast when it has
        at most this many rows, and shuffled otherwise.
    """

    source_tz: str = "Asia/Kolkata"
    completed_status: str = "Completed"
    missing_campaign: str = "unknown"
    unknown_stage: str = "Unknown"
    channels: tuple[tuple[int, str, str, str], ...] = CHANNELS
    funnel_stages: dict[str, str] = field(default_factory=lambda: dict(FUNNEL_STAGES))
    roas_break_even: float = 1.0
    roas_target: float = 2.0
    equal_share: float = 16.7
    heavy_user_rows: int = 1_000_000
    heavy_broadcast_rows: int = 1_000_000

    @property
    def channel_names(self) -> list[str]:
        return [c[1] for c in self.channels]


DEFAULT_CONFIG = AttributionConfig()
