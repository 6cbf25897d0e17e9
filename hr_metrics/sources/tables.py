"""Declared schemas of the workforce marts and the reporting layer's tables, and readers for them.

A column that the upstream drops fails the read instead of silently changing a result. Columns are
selected in declared order with explicit casts (the conform step), which also pins decimal scales
for later arithmetic; casts to the type that a column has already cost nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RATE = DecimalType(38, 6)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "headcount_daily": _schema(
        ("date", DateType()),
        ("department", StringType()),
        ("team", StringType()),
        ("level", StringType()),
        ("employment_type", StringType()),
        ("headcount", LongType()),
        ("loaded_at", TimestampType()),
    ),
    "attrition_monthly": _schema(
        ("year_month", StringType()),
        ("department", StringType()),
        ("voluntary_terminations", LongType()),
        ("involuntary_terminations", LongType()),
        ("total_terminations", LongType()),
        ("attrition_rate_pct", RATE),
        ("rolling_12m_attrition_rate_pct", RATE),
        ("loaded_at", TimestampType()),
    ),
    "attrition_tenure": _schema(
        ("year_month", StringType()),
        ("department", StringType()),
        ("tenure_band", StringType()),
        ("voluntary_terminations", LongType()),
        ("involuntary_terminations", LongType()),
        ("total_terminations", LongType()),
    ),
    "recruiting_funnel": _schema(
        ("year_month", StringType()),
        ("department", StringType()),
        ("job_title", StringType()),
        ("requisition_id", LongType()),
        ("applied_count", LongType()),
        ("phone_screen_count", LongType()),
        ("interview_count", LongType()),
        ("offer_count", LongType()),
        ("hired_count", LongType()),
        ("application_to_hire_days_avg", RATE),
        ("offer_acceptance_rate_pct", RATE),
    ),
    "saved_views": _schema(
        ("view_id", LongType()),
        ("page", StringType()),
        ("departments", ArrayType(StringType(), True)),
        ("levels", ArrayType(StringType(), True)),
        ("employment_type", StringType()),
        ("start_date", StringType()),
        ("end_date", StringType()),
        ("owner", StringType()),
        ("created_at", TimestampType()),
    ),
    "cache_puts": _schema(
        ("cache_key", StringType()),
        ("data_json", StringType()),
        ("row_count", IntegerType()),
        ("computed_at", TimestampType()),
        ("expires_at", TimestampType()),
    ),
    "page_requests": _schema(
        ("request_id", LongType()),
        ("requested_at", TimestampType()),
        ("received_at", TimestampType()),
        ("view_id", LongType()),
        ("page", StringType()),
        ("role", StringType()),
    ),
    "view_refreshes": _schema(
        ("refresh_id", LongType()),
        ("view_id", LongType()),
        ("started_at", TimestampType()),
        ("stored_at", TimestampType()),
        ("row_count", LongType()),
        ("expires_at", TimestampType()),
    ),
    "employment_events": _schema(
        ("event_id", LongType()),
        ("employee_id", LongType()),
        ("event_type", StringType()),
        ("effective_date", DateType()),
        ("department", StringType()),
        ("level", StringType()),
        ("employment_type", StringType()),
        ("termination_type", StringType()),
        ("recorded_at", TimestampType()),
    ),
    "column_policies": _schema(
        ("role", StringType()),
        ("table_name", StringType()),
        ("column_name", StringType()),
        ("action", StringType()),
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table: a Parquet file or folder named `<name>.parquet` inside `tables_dir`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project `df` onto the declared schema of table `name`, in declared order, with casts.

    A missing column raises an AnalysisException instead of producing a silently narrower table.
    """
    schema = SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one mart and conform it to its declared schema; a missing column is an error.

    Filters and projections applied later are pushed into the Parquet scan by Catalyst.
    """
    # The files' own schema is read: with a given one, Spark would fill a missing column with nulls.
    stored = spark.read.parquet(table_path(tables_dir, name))
    missing = set(SCHEMAS[name].fieldNames()) - set(stored.columns)
    if missing:
        raise ValueError(f"table {name} lacks the columns {sorted(missing)}")
    return conform(stored, name)


def stored_maximum(spark: SparkSession, tables_dir: str, name: str, column: str) -> DataFrame:
    """One row with the greatest value of a numeric or date column, taken from the statistics in the
    files' footers, so no rows are read. Only Spark's newer Parquet reader does that; it is switched
    on for this one query, in a session of its own, so its result can't be joined with others."""
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session.read.parquet(table_path(tables_dir, name)).agg(F.max(column).alias(column))


def latest_stored_date(spark: SparkSession, tables_dir: str, name: str, column: str = "date") -> dt.date | None:
    """The latest date of a table; None if it has none. Files written without statistics are
    scanned."""
    try:
        return stored_maximum(spark, tables_dir, name, column).first()[0]
    except (PySparkException, Py4JJavaError):
        return read_table(spark, tables_dir, name).agg(F.max(column)).first()[0]


def read_catalog_table(spark: SparkSession, qualified_name: str, name: str) -> DataFrame:
    """Read a mart registered in the session catalog (e.g. `hr.fct_headcount_daily`) and conform
    it to the declared schema of `name`."""
    return conform(spark.read.table(qualified_name), name)


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a mart over JDBC and conform it. With a numeric or date partition column and its
    bounds, Spark issues `num_partitions` range queries in parallel instead of one; the declared
    schema is passed as `customSchema` so unbounded numerics keep their scale."""
    schema = SCHEMAS[name]
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("customSchema", custom)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return conform(reader.load(), name)


def read_headcount_source(spark: SparkSession, tables_dir: str, mart_dir: str | None = None) -> tuple[DataFrame, bool]:
    """The headcount rows a report should start from, and whether they are already conformed:
    the conformed mart a load wrote to `mart_dir` when given, else the raw table."""
    if mart_dir is None:
        return read_table(spark, tables_dir, "headcount_daily"), False
    schema = SCHEMAS["headcount_daily"]
    return spark.read.schema(schema).parquet(mart_dir).select(*schema.fieldNames()), True
