"""CSV export that survives a round trip.

The written text has one header line, comma separators and no index column. A field holding a
comma, quote or line break is quoted with quotes doubled; leading and trailing spaces are kept;
null is an empty unquoted field and an empty string is "". Reading back uses the same options
and the declared schema. Each task writes its own part file, so exports scale with the data;
one sorted file is available for small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, sort_by: list[str] | None = None) -> str:
    """Write `df` as CSV part files under `path` (which must not exist yet)."""
    out = df
    if single_file:
        out = out.coalesce(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by write_csv with the declared schema."""
    read_opts = dict(CSV_OPTIONS)
    # The parser hands an unquoted empty field over as its null marker and a quoted "" as the
    # empty value; a marker that never occurs in text keeps the two apart, so null stays null
    # and "" stays an empty string.
    read_opts["nullValue"] = "\u0000"
    read_opts["emptyValue"] = ""
    return spark.read.schema(schema).options(**read_opts).csv(path)
