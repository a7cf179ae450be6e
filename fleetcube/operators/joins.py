"""Join helpers that broadcast a side only after its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is sent whole to every task. Sides broadcast here are narrow
# (an id and a short key, under 200 bytes a row), so this keeps a broadcast under about 50 MB.
BROADCAST_ROW_LIMIT = 250_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one cheap job over the side's own columns. Above the limit
    the side is left to a shuffle join, which adaptive execution may still
    split where a key is skewed.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
