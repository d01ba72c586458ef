"""Join helpers: broadcast only what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound for a broadcast side.  The catalogue tables (products, brands,
# categories, stores, staff) have a fixed size of a few thousand rows; the
# bound leaves head room while keeping a broadcast well under executor memory.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the frame turns out to be large; a large frame is returned unmarked and
    Spark plans a shuffle join (or adaptive execution picks one at run time).
    Every call measures anew, because the files behind a frame can change.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
