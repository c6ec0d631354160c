"""Small tables that large ones are joined with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdmbundle.operators.cohort import DEFAULT_BROADCAST_ROWS
from cdmbundle.session import fresh_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that it is computed once."""
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def lookup(df: DataFrame, label: str, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` computed once, and broadcast if it was counted to have ``broadcast_rows`` at most."""
    kept = stored(df, label)
    return F.broadcast(kept) if kept.count() <= broadcast_rows else kept
