"""Normalization of free-text labels in the station registry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label, returning ``unknown`` if it is null or empty."""
    normalized = F.lower(F.trim(label))
    return F.when(normalized != "", normalized).otherwise(UNKNOWN)
