"""Readers for the stored tables and the raw capture layouts, all with explicit schemas."""

from fanpulse.sources.archive import (
    MONTH_NUMBERS,
    archive_posts,
    page_layout,
    read_archive_json,
    read_archive_periods,
)
from fanpulse.sources.envelopes import flatten_envelopes, read_envelopes
from fanpulse.sources.tables import read_table
from fanpulse.sources.timeline import read_timeline_json

__all__ = [
    "MONTH_NUMBERS",
    "archive_posts",
    "flatten_envelopes",
    "page_layout",
    "read_archive_json",
    "read_archive_periods",
    "read_envelopes",
    "read_table",
    "read_timeline_json",
]
