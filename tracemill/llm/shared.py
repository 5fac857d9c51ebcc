"""Intermediate results in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.sources.stages import output_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that no other run uses, under the session's shared output folder."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back, which ends its lineage there."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with a column ``_doc``, unique and never null, that orders the rows as ``key`` does.

    It is the key itself where that serves. Otherwise the rows are sorted and stored once, as their
    numbers must be the same whenever they are read; rows of one key follow a checksum of their content.
    """
    shared = docs.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1))
    if shared.isEmpty():
        return docs.withColumn("_doc", F.col(key))
    ordered = docs.orderBy(key, F.xxhash64(F.to_json(F.struct(*docs.columns))))
    return stored(ordered.withColumn("_doc", F.monotonically_increasing_id()), "numbered-docs")


def mounted_path(uri: str) -> str:
    """Local path of a folder in shared storage that every machine has mounted.

    Raises ValueError for storage that is reached by a client only, such as an object store.
    """
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{uri} is not on a mounted file system; name one in spark.tracemill.outputDir")
    return unquote(parts.path)
