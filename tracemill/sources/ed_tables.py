"""The six emergency-department source tables: declared schemas and readers.

Every table is read with its declared schema, so nothing is inferred. Times stay
text here; the event constructors parse them with
:func:`tracemill.functions.parse_time_text`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared source schemas, columns in file order.
SCHEMAS: dict[str, T.StructType] = {
    "edstays": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("intime", _S), ("outtime", _S),
        ("gender", _S), ("race", _S), ("arrival_transport", _S), ("disposition", _S),
    ),
    "triage": _schema(
        ("subject_id", _L), ("stay_id", _L), ("temperature", _D), ("heartrate", _D),
        ("resprate", _D), ("o2sat", _D), ("sbp", _D), ("dbp", _D), ("pain", _S),
        ("acuity", _D), ("chiefcomplaint", _S),
    ),
    "diagnosis": _schema(
        ("subject_id", _L), ("stay_id", _L), ("seq_num", _I), ("icd_code", _S),
        ("icd_version", _I), ("icd_title", _S),
    ),
    "vitalsign": _schema(
        ("subject_id", _L), ("stay_id", _L), ("charttime", _S), ("temperature", _D),
        ("heartrate", _D), ("resprate", _D), ("o2sat", _D), ("sbp", _D), ("dbp", _D),
        ("rhythm", _S), ("pain", _S),
    ),
    "medrecon": _schema(
        ("subject_id", _L), ("stay_id", _L), ("charttime", _S), ("name", _S), ("gsn", _S),
        ("ndc", _S), ("etc_rn", _I), ("etccode", _D), ("etcdescription", _S),
    ),
    "pyxis": _schema(
        ("subject_id", _L), ("stay_id", _L), ("charttime", _S), ("med_rn", _I), ("name", _S),
        ("gsn_rn", _I), ("gsn", _D),
    ),
}

TABLES = tuple(SCHEMAS)
DETAIL_TABLES = ("triage", "diagnosis", "vitalsign", "medrecon", "pyxis")
TIMED_DETAIL_TABLES = ("vitalsign", "medrecon", "pyxis")
# Time-text columns of each table.
TIME_COLUMNS: dict[str, tuple[str, ...]] = {
    "edstays": ("intime", "outtime"),
    "triage": (),
    "diagnosis": (),
    "vitalsign": ("charttime",),
    "medrecon": ("charttime",),
    "pyxis": ("charttime",),
}


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def stream_source_path(base_dir: str, table: str) -> str:
    """Path a file stream can watch for one table.

    A table stored as a folder of Parquet files is watched as that folder. A table
    stored as a single local file is matched by a glob that names only that file,
    since a stream source watches folders or globs rather than single files.
    """
    import os

    path = table_path(base_dir, table)
    if "://" in path or os.path.isdir(path):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one source table stored as Parquet under ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(base_dir, table))


def read_source_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read one source table from standard quoted CSV files with a header each, by column position.

    A quote inside a quoted field is written twice, and fields may hold line breaks. An empty field without quotes is
    null. A row with too few or too many fields, or a value that isn't of its column's type, fails the read, also when
    a plan uses only other columns. A file is read by one task, so a large delivery should come in many files.
    """
    rows = (
        spark.read.schema(SCHEMAS[table])
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("columnPruning", False)
        .csv(path)
    )
    # Spark converts only the columns that a plan uses. This condition always holds and uses all of them.
    return rows.where(F.size(F.array(*[F.col(c).isNull() for c in rows.columns])) > 0)


class EDSource:
    """Lazy handles on the six tables of one folder, by default stored as Parquet."""

    def __init__(self, spark: SparkSession, base_dir: str, read: Callable[[SparkSession, str, str], DataFrame] = read_table):
        self.spark = spark
        self.base_dir = base_dir
        self.read = read

    def __getattr__(self, table: str) -> DataFrame:
        if table in SCHEMAS:
            return self.read(self.spark, self.base_dir, table)
        raise AttributeError(table)


def csv_source(spark: SparkSession, folder: str) -> EDSource:
    """The six tables of a CSV delivery: a sub-folder of files, named as the table, for each."""
    return EDSource(spark, folder, lambda session, base_dir, table: read_source_csv(session, table, f"{base_dir}/{table}"))
