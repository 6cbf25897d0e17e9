"""Headcount, attrition and retention from a log of personnel events.

A person's standing changes only on the dates of their events. Each date on which it does becomes
one row with the standing from then on and the one before (`standings`); every report adds up
these changes per group first and then carries the running totals over the calendar. The work
grows with the events, not with persons times days.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import DateLike, half_up_ratio, percent, to_date_value

PLACE = ["department", "level", "employment_type"]
MOVEMENTS = ["hires", "moves_in", "moves_out", "exits"]
# Person-days over the days of a month, for months of any length, are whole numbers of this part.
DAY_PARTS = math.lcm(28, 29, 30, 31)
# Tenure bands by the years after which each one starts.
TENURE_BANDS = {0: "<1y", 1: "1-3y", 3: "3-5y", 5: "5y+"}


def standings(events: DataFrame) -> DataFrame:
    """employee_id, date, now, before and termination_type: where each person works from `date` on
    and where they did until then (department, level and employment type; null when not employed).

    `events` holds one valid row per event. Of several events on one date the greatest id counts.
    """
    order = Window.partitionBy("employee_id").orderBy("effective_date", "event_id")
    next_date = F.lead("effective_date").over(order)
    last_of_day = events.withColumn("next_date", next_date).where("next_date is null or next_date > effective_date")
    place = F.when(F.col("event_type") != "termination", F.struct(*PLACE))
    return last_of_day.withColumn("now", place).withColumn("before", F.lag("now").over(order)).select(
        "employee_id", F.col("effective_date").alias("date"), "now", "before", "termination_type")


def tenured_standings(events: DataFrame) -> DataFrame:
    """The same with tenure_band in `now` and `before`, and a row more for each date on which a
    person enters a band; `until` is the person's next date. Tenure runs from the first day of an
    unbroken run of employed days."""
    order = Window.partitionBy("employee_id").orderBy("date")
    started = F.when(F.col("now").isNotNull() & F.col("before").isNull(), F.col("date"))
    spans = standings(events).select(
        "employee_id", "date", "now", "termination_type", F.last(started, ignorenulls=True).over(order).alias("start"),
        F.lead("date").over(order).alias("end"))
    entered = F.array(*[F.add_months("start", 12 * years) for years in TENURE_BANDS])
    within = F.filter(entered, lambda d: (d > F.col("date")) & (F.col("end").isNull() | (d < F.col("end"))))
    dates = F.when(F.col("now").isNull(), F.array("date")).otherwise(F.concat(F.array("date"), within))
    band = F.lit(None).cast("string")
    for years, name in TENURE_BANDS.items():
        band = F.when(F.col("day") >= F.add_months("start", 12 * years), name).otherwise(band)
    place = F.when(F.col("now").isNotNull(), F.struct(*[F.col(f"now.{c}").alias(c) for c in PLACE], band.alias("tenure_band")))
    steps = spans.withColumn("day", F.explode(dates)).select("employee_id", F.col("day").alias("date"), place.alias("now"), "termination_type")
    return steps.withColumns({"before": F.lag("now").over(order), "until": F.lead("date").over(order)})


def headcount_by_day(events: DataFrame, first_date: DateLike, last_date: DateLike) -> DataFrame:
    """Persons employed per date, department, level and employment type, for groups with anyone."""
    first, last = to_date_value(first_date), to_date_value(last_date)
    steps = F.array(
        F.struct(F.col("now").alias("place"), F.lit(1).alias("step")),
        F.struct(F.col("before").alias("place"), F.lit(-1).alias("step")))
    changes = (
        standings(events).where(F.col("date") <= last)
        .select(F.greatest("date", first).alias("date"), F.inline(steps)).where("place is not null")
        .groupBy("date", *[F.col(f"place.{c}").alias(c) for c in PLACE]).agg(F.sum("step").alias("step"))
    )
    order = Window.partitionBy(*PLACE).orderBy("date")
    runs = changes.select(
        "date", *PLACE, F.sum("step").over(order).alias("headcount"),
        F.coalesce(F.date_sub(F.lead("date").over(order), 1), last).alias("until"))
    return runs.where("headcount > 0").select(F.explode(F.sequence("date", "until")).alias("date"), *PLACE, "headcount")


def _month_days(month: Column) -> Column:
    return F.day(F.last_day(month))


def group_months(steps: DataFrame, first_month: str, last_month: str, by: list[str]) -> DataFrame:
    """Per month (its first day) and group, the values of `by` in the standings `steps`: persons at
    its opening and closing, hires, moves in and out, exits in all and by type, and person-days
    employed. Months in which a group has nobody and nothing happens may appear with zeros."""
    first, last = to_date_value(f"{first_month}-01"), to_date_value(f"{last_month}-01")
    now, before = (F.struct(*[F.col(f"{side}.{c}").alias(c) for c in by]) for side in ("now", "before"))
    here, was = F.col("now").isNotNull(), F.col("before").isNotNull()
    left = was & ~here

    def change(group: Column, step: int, **happened: Column) -> Column:
        counts = [F.coalesce(happened.get(c, F.lit(False)), F.lit(False)).cast("int").alias(c)
                  for c in (*MOVEMENTS, "voluntary", "involuntary")]
        return F.struct(*[group[c].alias(c) for c in by], F.lit(step).alias("step"), *counts)

    into = change(now, 1, hires=~was, moves_in=was)
    out_of = change(before, -1, moves_out=here, exits=left, voluntary=left & (F.col("termination_type") == "voluntary"),
                    involuntary=left & (F.col("termination_type") == "involuntary"))
    stays = here & was & now.eqNullSafe(before)
    changes = (
        steps.where((F.col("date") <= F.last_day(last)) & ~stays)
        .select("date", F.inline(F.filter(F.array(F.when(here, into), F.when(was, out_of)), lambda c: c.isNotNull())))
    )
    # All that happened before the first month only sets its opening.
    month = F.greatest(F.trunc("date", "MM"), F.add_months(first, -1)).alias("changed")
    rest_of_month = F.datediff(F.last_day("date"), "date") + 1
    counts = [*MOVEMENTS, "voluntary", "involuntary"]
    by_month = changes.groupBy(*by, month).agg(
        F.sum("step").alias("step"), F.sum(F.col("step") * rest_of_month).alias("person_days"),
        *[F.sum(c).alias(c) for c in counts])
    order = Window.partitionBy(*by).orderBy("changed")
    runs = by_month.withColumn("closing", F.sum("step").over(order)).withColumn(
        "until", F.coalesce(F.add_months(F.lead("changed").over(order), -1), last))
    months = runs.withColumn("month", F.explode(F.sequence("changed", "until", F.expr("interval 1 month"))))
    changed = F.col("month") == F.col("changed")

    def then(c: str) -> Column:
        return F.when(changed, F.col(c)).otherwise(F.lit(0))

    opening = F.col("closing") - then("step")
    return months.where(F.col("month") >= first).select(
        "month", *by, opening.alias("opening"), *[then(c).alias(c) for c in counts], "closing",
        (opening * _month_days(F.col("month")) + then("person_days")).alias("person_days"))


def headcount_movements(events: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """How each department got from its opening to its closing headcount in each month."""
    counts = ["opening", *MOVEMENTS, "closing"]
    rows = group_months(standings(events), first_month, last_month, ["department"]).where(F.greatest(*counts) > 0)
    return rows.select(F.date_format("month", "yyyy-MM").alias("year_month"), "department", *counts)


def attrition_by_month(events: DataFrame, first_month: str, last_month: str, by_tenure: bool = False) -> DataFrame:
    """Terminations and attrition rates per month and department, or department and tenure band.

    A rate is the terminations as a percentage of the mean number employed over the month's days;
    the rolling one takes the group's rows of the last 12 months. Rates are exact until they are
    rounded, half up to two decimals, and null where nobody was employed.
    """
    by = ["department", "tenure_band"] if by_tenure else ["department"]
    steps = tenured_standings(events) if by_tenure else standings(events)
    rows = group_months(steps, first_month, last_month, by).where("person_days > 0 or exits > 0")
    month, total = F.col("month"), F.col("exits")
    days = _month_days(month)
    year = Window.partitionBy(*by).orderBy(F.year(month) * 12 + F.month(month)).rangeBetween(-11, 0)
    parts = F.sum(F.col("person_days") * (F.lit(DAY_PARTS) / days).cast("bigint")).over(year)
    rolling = F.sum(total).over(year) * F.count(F.lit(1)).over(year) * DAY_PARTS
    return rows.select(
        F.date_format(month, "yyyy-MM").alias("year_month"), *by,
        F.col("voluntary").alias("voluntary_terminations"), F.col("involuntary").alias("involuntary_terminations"),
        total.alias("total_terminations"),
        half_up_ratio(total * days * 100, F.col("person_days"), 2).cast("decimal(38,6)").alias("attrition_rate_pct"),
        half_up_ratio(rolling * 100, parts, 2).cast("decimal(38,6)").alias("rolling_12m_attrition_rate_pct"))


def attrition_mix_adjusted(events: DataFrame, first_date: DateLike, last_date: DateLike) -> DataFrame:
    """Per department: person_days, exits, expected_exits and their ratio.

    Persons employed on a day can be gone on the next one, a date of the range. Each group of one
    level, employment type and tenure band has its own rate of exits over all departments; a
    department's expected exits are what these rates make of its person-days. A ratio above 1 means
    more exits than the department's mix explains.
    """
    first, last = to_date_value(first_date), to_date_value(last_date)
    start, stop = F.greatest("date", F.date_sub(first, 1)), F.least(F.coalesce("until", last), last)
    gone = F.col("before").isNotNull() & F.col("now").isNull() & F.col("date").between(first, last)
    steps = tenured_standings(events)
    counted = F.array(
        F.struct(F.col("now").alias("place"), F.greatest(F.datediff(stop, start), F.lit(0)).alias("days"), F.lit(0).alias("gone")),
        F.struct(F.col("before").alias("place"), F.lit(0).alias("days"), gone.cast("int").alias("gone")))
    group = ["level", "employment_type", "tenure_band"]
    cells = (
        steps.select(F.inline(counted)).where("place is not null and (days > 0 or gone > 0)").select("place.*", "days", "gone")
        .groupBy("department", *group).agg(F.sum("days").alias("days"), F.sum("gone").alias("gone"))
    )
    alike = Window.partitionBy(*group)
    expected = F.sum("gone").over(alike) * F.col("days") / F.sum("days").over(alike)
    return (
        cells.withColumn("expected", expected).groupBy("department")
        .agg(F.sum("days").alias("person_days"), F.sum("gone").alias("exits"), F.sum("expected").alias("expected_exits"))
        .withColumn("ratio", F.col("exits") / F.when(F.col("expected_exits") > 0, F.col("expected_exits")))
    )


def new_hire_retention(events: DataFrame, months: int, last_date: DateLike) -> DataFrame:
    """Per department and month of hire: persons hired, and those employed without a break until
    the same day `months` months later. Hires whose day lies after `last_date` are left out."""
    if months < 1:
        raise ValueError("months must be >= 1")
    # What is left alternates between a person's starts and exits.
    turns = standings(events).where(F.col("now").isNull() != F.col("before").isNull())
    exit_date = F.lead("date").over(Window.partitionBy("employee_id").orderBy("date"))
    due = F.add_months("date", months)
    starts = turns.withColumn("exit_date", exit_date).where(F.col("now").isNotNull() & (due <= to_date_value(last_date)))
    stayed = F.col("exit_date").isNull() | (F.col("exit_date") > due)
    return (
        starts.groupBy(F.col("now.department").alias("department"), F.date_format("date", "yyyy-MM").alias("hire_month"))
        .agg(F.count(F.lit(1)).alias("hires"), F.count_if(stayed).alias("retained"))
        .withColumn("retained_pct", percent(F.col("retained"), F.col("hires"), 1))
    )
