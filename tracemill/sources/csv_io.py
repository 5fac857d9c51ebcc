"""CSV export and import of event logs.

Exports are standard quoted CSV with one header row: commas, quotes, line breaks
and non-ASCII text survive a round trip, and times are written with whole
seconds. The files are compressed with gzip, as the many empty and repeated fields of a
log take several times the room otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.functions.time import TIME_TEXT_FORMAT, parse_time_text
from tracemill.sources.stages import publish


def write_log_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write ``df`` as CSV with a header, as a new version below ``path``, and return the version's folder.

    With ``order_by`` the files are written in that global order (a range-partitioned
    sort, so part files concatenate in order); without it, rows keep no order. Tables read from
    earlier exports keep working.
    """
    out = df.orderBy(*order_by) if order_by else df
    version = uuid.uuid4().hex
    (
        out.write
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("timestampNTZFormat", TIME_TEXT_FORMAT)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("compression", "gzip")
        .csv(f"{path}/{version}")
    )
    publish(df.sparkSession, path, version)
    return f"{path}/{version}"


def read_log_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV log written by :func:`write_log_csv`; without a schema, types are inferred."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampNTZFormat", TIME_TEXT_FORMAT)
        .option("nullValue", "")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True).option("preferDate", False)
    return reader.csv(path)


def read_log_columns(spark: SparkSession, path: str, case: str, activity: str, ts: str) -> DataFrame:
    """Case, activity and time of any CSV log with a header, by the names of their columns.

    Case and activity are text; a time that can't be read is null. Other columns are not looked at.
    """
    rows = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return rows.select(case, activity, parse_time_text(ts).alias(ts))
