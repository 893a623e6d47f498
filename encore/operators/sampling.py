"""Listener sampling for quick trials.

A listener is kept when a seeded 64-bit hash of its id falls below the
fraction, so the draw is independent per listener, the same seed always gives
the same sample, and the filter needs no shuffle: every row decides on its
own whether its listener is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.sources.listens import USER

_HASH_SPACE = 2 ** 62


def sample_users(events: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Every row of a seeded random ``fraction`` of the non-NULL users."""
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(USER)), F.lit(_HASH_SPACE))
    threshold = int(fraction * _HASH_SPACE)
    return events.where(F.col(USER).isNotNull() & (bucket < F.lit(threshold)))
