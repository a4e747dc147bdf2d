"""Join helpers that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every executor: in rows for tables of a few
# numbers each, in bytes for all others.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 100_000_000
# Rows that one task of a shuffle join takes, so that its memory does not grow with the table.
ROWS_PER_TASK = 100_000


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast-hint ``df`` when its known row count is within the limit."""
    return F.broadcast(df) if rows <= max_rows else df


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Return ``df`` hinted for broadcast only when its rows take at most ``max_bytes`` as JSON.

    The lookup is measured by a distributed sum (it is a dimension or an aggregate,
    far smaller than the side it is joined to).  Beyond the limit the frame is
    returned unhinted and the join becomes a shuffle join, with adaptive execution
    splitting skewed keys.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def tasks_for(df: DataFrame) -> int:
    """Into how many parts to deal the stored table ``df`` for a join, one at least per core.

    Adaptive execution merges small shuffle partitions until there is one per core, or
    until they hold 64 MB of compressed rows, which take over ten times as much when
    they are sorted and hashed.  A number given to ``repartition`` stays as it is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
