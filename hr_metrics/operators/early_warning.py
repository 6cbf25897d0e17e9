"""Attrition early warning: will a department have a hot spot next month?

A hot spot is a month whose conformed monthly rate lies more than two standard deviations above
the department's mean over all its months (attrition_hotspots); that is the outcome to predict.
The features of a department-month use only that month and earlier ones:

- `recent_z`: the mean over the last three calendar months of each month's rate standardised by
  the department's mean and population deviation of the months up to it (an expanding window);
- `headcount_change_3m`: month-end headcount minus the month-end three months earlier;
- `hires_3m`: hires over the last three months.

The model is a frequency table learned from the history of every department: a department-month
falls in the bucket of its recent_z (half-unit steps) and whether its headcount shrank, and its
outcome is whether the next calendar month was a hot spot. The predicted risk is the smoothed
share of past cases in the bucket that were followed by a hot spot, (hits + base rate) /
(cases + 1). `early_warning_backtest` learns the table from months before a split and scores the
months after it, so the model's held-out accuracy can be compared with simple baselines.

Everything is grouped and windowed per department over month positions (one row per month) and
aggregated per bucket; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hr_metrics.functions.expressions import month_index, year_month_of_index
from hr_metrics.operators.attrition import attrition_hotspots
from hr_metrics.operators.workforce import headcount_monthly_average


def early_warning_features(attrition: DataFrame, headcount: DataFrame, funnel: DataFrame,
                           conformed: bool = False) -> DataFrame:
    """Per department and month: causal features and whether the next calendar month was a hot
    spot (null when that month is not known). `conformed` says `headcount` is already the
    conformed mart."""
    hot = attrition_hotspots(attrition).select("department", "year_month", "rate", "hotspot")
    hot = hot.withColumn("m", month_index(F.col("year_month")))
    upto = Window.partitionBy("department").orderBy("m").rangeBetween(Window.unboundedPreceding, 0)
    sd = F.stddev_pop("rate").over(upto)
    z_now = F.when(sd > 0, (F.col("rate") - F.avg("rate").over(upto)) / sd).otherwise(F.lit(0.0))
    hot = hot.withColumn("z_now", z_now)
    w3 = Window.partitionBy("department").orderBy("m").rangeBetween(-2, 0)
    nxt = Window.partitionBy("department").orderBy("m").rangeBetween(1, 1)
    feats = hot.select(
        "department",
        "year_month",
        "m",
        F.avg("z_now").over(w3).alias("recent_z"),
        F.max(F.col("hotspot").cast("int")).over(nxt).alias("next_hotspot"),
    )
    ends = headcount_monthly_average(headcount, conformed).select(
        "department", month_index(F.col("year_month")).alias("m"), "month_end_headcount"
    )
    back3 = Window.partitionBy("department").orderBy("m").rangeBetween(-3, -3)
    ends = ends.withColumn("earlier", F.max("month_end_headcount").over(back3))
    hires = funnel.groupBy("department", month_index(F.col("year_month")).alias("m")).agg(
        F.sum("hired_count").alias("hires")
    )
    hires = hires.withColumn("hires_3m", F.sum("hires").over(w3))
    out = feats.join(ends, ["department", "m"], "left").join(
        hires.select("department", "m", "hires_3m"), ["department", "m"], "left"
    )
    out = out.select(
        "department",
        "year_month",
        "m",
        "recent_z",
        (F.col("month_end_headcount") - F.col("earlier")).alias("headcount_change_3m"),
        F.coalesce(F.col("hires_3m"), F.lit(0)).alias("hires_3m"),
        "next_hotspot",
    )
    return out.withColumn("z_bucket", F.floor(F.col("recent_z") * 2) / 2).withColumn(
        "shrinking", F.coalesce(F.col("headcount_change_3m") < 0, F.lit(False))
    )


def _learn(history: DataFrame) -> tuple[DataFrame, object]:
    """Frequency table per bucket and the base rate (a scalar subquery) of labelled cases."""
    base_rate = history.agg(F.avg("next_hotspot")).scalar()
    table = history.groupBy("z_bucket", "shrinking").agg(
        F.count(F.lit(1)).alias("cases"), F.sum("next_hotspot").alias("hits")
    )
    return table, base_rate


def _score(rows: DataFrame, table: DataFrame, base_rate) -> DataFrame:
    scored = rows.join(table, ["z_bucket", "shrinking"], "left")
    risk = (F.coalesce(F.col("hits"), F.lit(0)) + F.coalesce(base_rate, F.lit(0.0))) / (
        F.coalesce(F.col("cases"), F.lit(0)) + F.lit(1)
    )
    return scored.withColumn("risk", risk.cast("double"))


def attrition_early_warning(headcount: DataFrame, attrition: DataFrame, funnel: DataFrame,
                            threshold: float = 0.3, conformed: bool = False) -> DataFrame:
    """Per department at its latest month: features, the learned risk of a hot spot next month
    and predicted_hotspot = risk >= threshold."""
    feats = early_warning_features(attrition, headcount, funnel, conformed)
    table, base_rate = _learn(feats.where(F.col("next_hotspot").isNotNull()))
    latest = feats.withColumn(
        "rn", F.row_number().over(Window.partitionBy("department").orderBy(F.col("m").desc()))
    ).where(F.col("rn") == 1)
    scored = _score(latest, table, base_rate)
    return scored.select(
        "department",
        F.col("year_month").alias("as_of_month"),
        year_month_of_index(F.col("m") + 1).alias("next_month"),
        "recent_z",
        "headcount_change_3m",
        F.col("hires_3m").cast("bigint").alias("hires_3m"),
        "risk",
        (F.col("risk") >= F.lit(threshold)).alias("predicted_hotspot"),
    )


def early_warning_backtest(headcount: DataFrame, attrition: DataFrame, funnel: DataFrame, split_month: str,
                           threshold: float = 0.3, conformed: bool = False) -> DataFrame:
    """Held-out check: learn from department-months whose outcome month is before `split_month`,
    score those whose outcome month is at or after it. One row: test cases, positives, predicted
    positives, true positives, accuracy, the accuracy of always predicting no hot spot, and the
    Brier score of the model against that of the training base rate."""
    feats = early_warning_features(attrition, headcount, funnel, conformed).where(F.col("next_hotspot").isNotNull())
    split = month_index(F.lit(split_month))
    train = feats.where(F.col("m") + 1 < split)
    test = feats.where(F.col("m") + 1 >= split)
    table, base_rate = _learn(train)
    scored = _score(test, table, base_rate).withColumn("predicted", (F.col("risk") >= threshold).cast("int"))
    y = F.col("next_hotspot")
    return scored.agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum(y).alias("positives"),
        F.sum("predicted").alias("predicted_positives"),
        F.sum(F.col("predicted") * y).alias("true_positives"),
        F.avg((F.col("predicted") == y).cast("double")).alias("accuracy"),
        F.avg((y == 0).cast("double")).alias("always_no_accuracy"),
        F.avg((F.col("risk") - y) ** 2).alias("brier"),
        F.avg((F.coalesce(base_rate, F.lit(0.0)) - y) ** 2).alias("base_rate_brier"),
    )
