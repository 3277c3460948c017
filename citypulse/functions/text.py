"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Agency prefix the realtime feed puts in front of timetable route ids.
AGENCY_TOKEN = "NVT_"


def strip_token(c: Column, token: str = AGENCY_TOKEN) -> Column:
    """Remove every case-sensitive occurrence of ``token``: 'NVT_1NVT_2' -> '12'."""
    return F.replace(c, F.lit(token), F.lit(""))


def normalize_route(c: Column, token: str = AGENCY_TOKEN) -> Column:
    """Feed route id to timetable route id (NULL stays NULL)."""
    return strip_token(c, token)
