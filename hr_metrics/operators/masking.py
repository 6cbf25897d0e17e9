"""Column masking by role, driven by the column policy table.

Masking is a projection: each maskable column becomes `CASE WHEN <column is masked for the role>
THEN NULL ELSE column END`. Which columns are masked is read from the policy table inside the
plan, as one scalar subquery (the array of masked column names), so policies never pass through
the driver. This hides values in results; it is not access control.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def masked_columns(policies: DataFrame, role: str | None, table_name: str) -> Column:
    """Scalar subquery: the column names masked for `role` on `table_name` (empty for no role)."""
    rows = policies.where(
        (F.col("role") == F.lit(role)) & (F.col("table_name") == F.lit(table_name)) & (F.col("action") == "mask")
    )
    return rows.agg(F.coalesce(F.collect_set("column_name"), F.array().cast("array<string>"))).scalar()


def mask_columns(df: DataFrame, policies: DataFrame, role: str | None, table_name: str) -> DataFrame:
    """Replace every column of `df` masked for `role` with a null of its type and add
    `restricted`, true when at least one column was masked."""
    if role is None:
        return df.withColumn("restricted", F.lit(False))
    masked = masked_columns(policies, role, table_name)
    cols = []
    hit = F.lit(False)
    for field in df.schema.fields:
        c = F.col(field.name)
        is_masked = F.array_contains(masked, F.lit(field.name))
        hit = hit | is_masked
        cols.append(F.when(is_masked, F.lit(None).cast(field.dataType)).otherwise(c).alias(field.name))
    return df.select(*cols, hit.alias("restricted"))


def mask_restricted(by_department: DataFrame, policies: DataFrame, role: str | None) -> DataFrame:
    """Per-department termination counts with the role's restricted columns nulled."""
    return mask_columns(by_department, policies, role, "attrition_monthly")


def masked_roles(policies: DataFrame) -> DataFrame:
    """Roles with at least one masking rule."""
    return policies.where(F.col("action") == "mask").select("role").distinct().withColumn("masked", F.lit(True))
