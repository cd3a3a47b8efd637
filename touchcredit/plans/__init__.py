"""Whole jobs and one query function per published dataset.

Every query function takes (spark, data_folder) and returns a DataFrame; the
folder holds touch_logs, crm_records and spend_summary.
"""
