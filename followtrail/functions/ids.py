"""Deterministic IDs for batches and requests that arrive without one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derive_id(*columns: Column | str) -> Column:
    """Hash the columns into an ID, always negative to avoid collisions with sequential IDs."""
    return F.xxhash64(*columns).bitwiseOR(-(2**63))
