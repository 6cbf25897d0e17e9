"""Replay a stored table as a stream in arrival order.

The rows are appended to a landing folder in consecutive slices of an arrival-time column, and
a file-stream query over that folder processes each slice before the next one lands. This is
how a stored log (page requests, loads or cache writes) is fed through the same streaming job
that runs on live arrivals, for backfills and restart drills.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def slice_bounds(df: DataFrame, order_col: str, slices: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """Equal-width arrival-time slices covering the table (two scalars are read to size them)."""
    lo, hi = df.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return []
    step = (hi - lo) / max(slices, 1)
    edges = [lo + step * i for i in range(slices)] + [hi]
    return list(zip(edges[:-1], edges[1:]))


def replay(df: DataFrame, order_col: str, landing_dir: str, slices: int,
           start_query: Callable[[], StreamingQuery], restart_after: int | None = None) -> StreamingQuery | None:
    """Land the slices of `df` in order; after each, let the query process everything available.

    With `restart_after`, the query is stopped after that slice and started again from its
    checkpoint, as after a lost driver. Returns the running query (None for an empty table).
    """
    query = None
    bounds = slice_bounds(df, order_col, slices)
    for i, (lo, hi) in enumerate(bounds):
        last = i == len(bounds) - 1
        upper = F.col(order_col) <= F.lit(hi) if last else F.col(order_col) < F.lit(hi)
        df.where((F.col(order_col) >= F.lit(lo)) & upper).write.mode("append").parquet(landing_dir)
        if query is None:
            query = start_query()
        query.processAllAvailable()
        if restart_after is not None and i == restart_after and not last:
            query.stop()
            query = start_query()
    return query
