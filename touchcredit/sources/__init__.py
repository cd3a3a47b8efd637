"""Readers of the raw inputs, the versioned table store and file exports."""

from touchcredit.sources.raw import (
    CRM_RECORDS_SCHEMA,
    RawInputs,
    SPEND_SUMMARY_SCHEMA,
    TOUCH_LOGS_SCHEMA,
    read_crm_records,
    read_spend_summary,
    read_touch_logs,
    rename_columns,
)
from touchcredit.sources.store import TableStore, default_store

__all__ = [
    "CRM_RECORDS_SCHEMA",
    "RawInputs",
    "SPEND_SUMMARY_SCHEMA",
    "TOUCH_LOGS_SCHEMA",
    "TableStore",
    "default_store",
    "read_crm_records",
    "read_spend_summary",
    "read_touch_logs",
    "rename_columns",
]
