"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpanel.operators.profile import heavy_keys

DEFAULT_HEAVY_THRESHOLD = 100_000
BROADCAST_ROW_LIMIT = 1_000_000


def skew_safe_join(big: DataFrame, small: DataFrame, key: str, how: str = "left",
                   heavy_threshold: int = DEFAULT_HEAVY_THRESHOLD) -> DataFrame:
    """Join ``big`` to ``small`` on ``key`` without sending a hot key to one task.

    Keys with more than ``heavy_threshold`` rows in ``big`` (a list bounded by
    rows / threshold) are joined separately against just their rows of
    ``small``, broadcast when that slice is small (checked by count), so their
    rows stay spread over the tasks that read them.  The other keys take the
    ordinary shuffled join.
    """
    heavy = heavy_keys(big, key, heavy_threshold)
    if not heavy:
        return big.join(small, key, how)
    hot = F.col(key).isin(heavy)
    light = big.where(~hot | F.col(key).isNull()).join(small, key, how)
    small_hot = small.where(hot)
    if small_hot.count() <= BROADCAST_ROW_LIMIT:
        small_hot = F.broadcast(small_hot)
    return light.unionByName(big.where(hot).join(small_hot, key, how))
