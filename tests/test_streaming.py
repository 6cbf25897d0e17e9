"""The sink of the headcount stream, fed batch by batch."""

from __future__ import annotations

import datetime as dt

from hr_metrics.plans.workspace import new_run_dir
from hr_metrics.sources.tables import SCHEMAS
from hr_metrics.streaming.sinks import HeadcountTotalsSink

DAY = dt.date(2024, 3, 1)


def _row(team: str | None, headcount: int | None, hour: int, date: dt.date = DAY) -> tuple:
    return date, "Data", team, "IC1", "full_time", headcount, dt.datetime(2024, 4, 1, hour, tzinfo=dt.timezone.utc)


def test_headcount_totals_follow_restatements_and_replayed_batches(spark):
    sink = HeadcountTotalsSink(spark, new_run_dir(spark, "test_totals"))
    # Rows made up for the test.
    batches = [
        [_row("a", 5, 1), _row(None, 2, 1), _row("a", None, 9)],
        [_row("a", 3, 2), _row("b", 1, 2, dt.date(2024, 3, 2))],
        [_row(None, 9, 0), _row("c", 4, 3)],
    ]
    expected = [{DAY: 7}, {DAY: 5, dt.date(2024, 3, 2): 1}, {DAY: 9, dt.date(2024, 3, 2): 1}]
    for i, (rows, totals) in enumerate(zip(batches, expected)):
        for _ in range(2):
            sink(spark.createDataFrame(rows, SCHEMAS["headcount_daily"]), i)
            assert {r["date"]: r["headcount"] for r in sink.result().collect()} == totals
