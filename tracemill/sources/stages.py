"""Stored stage tables and shared folders.

A stage is a named intermediate result written as Parquet, so later jobs read a short
lineage instead of recomputing joins. It is built anew when its source files change, each
time in a new folder: tables that were read before keep working. A small file beside the versions names
the current one and is switched in one step, so any application can read a stage by its name. Stages, exports
and stream state live in one fixed folder that the driver and all executors share.
"""

from __future__ import annotations

import hashlib
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tracemill.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
CURRENT = "current-version"


def output_root(spark: SparkSession) -> str:
    """Root folder of everything the jobs write; the same one for every application with the same settings.

    It is ``spark.tracemill.outputDir``, or a folder in ``spark.checkpoint.dir``. Only a session on one
    machine may do without both and then writes to its warehouse; a cluster raises ValueError.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"Set {OUTPUT_DIR_CONF} or {CHECKPOINT_CONF} to a folder that all machines share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tracemill"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set in the output folder only when the session names none."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{output_root(spark)}/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def dataset_tag(base_dir: str) -> str:
    """Short stable tag naming the source folder, so stages of different inputs never collide."""
    return hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]


def stage_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{output_root(spark)}/{dataset_tag(base_dir)}/{name}"


def _folder(spark: SparkSession, path: str):
    """Hadoop's handle on a folder, and the file system it is on."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    folder, files = _folder(spark, path)
    return files.exists(folder)


def publish(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version`` the current one of the versions below ``path``; readers see the old name or the new one."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder, files = _folder(spark, path)
    draft = hadoop.Path(folder, f"{CURRENT}-{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(version.encode()))
    out.close()
    replace = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(draft), files.makeQualified(hadoop.Path(folder, CURRENT)), replace)


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the current version below ``path``."""
    named = spark.read.text(f"{path}/{CURRENT}").first()
    return f"{path}/{named['value']}"


def save_stage(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version below ``path``, make it the current one and return its folder."""
    version = uuid.uuid4().hex
    df.write.parquet(f"{path}/{version}")
    publish(df.sparkSession, path, version)
    return f"{path}/{version}"


def save_buckets(df: DataFrame, path: str, key: str, n_buckets: int) -> str:
    """Like ``save_stage``, with the rows of a key in one of ``n_buckets`` buckets; returns the name of a table.

    Jobs that group, order or join rows by the key read such tables without a shuffle.
    """
    version = uuid.uuid4().hex
    table = f"stage_{version}"
    df.write.bucketBy(n_buckets, key).sortBy(key).option("path", f"{path}/{version}").format("parquet").saveAsTable(table)
    publish(df.sparkSession, path, version)
    return table


def read_stage(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The current version of stage ``name`` of a source folder, whichever application wrote it."""
    return spark.read.parquet(current_version(spark, stage_path(spark, base_dir, name)))


def source_state(spark: SparkSession, base_dir: str) -> tuple[str, ...]:
    """Names, sizes and times of the Parquet files in a table folder."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    top = hadoop.Path(base_dir)
    files = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for pattern in ("*.parquet", "*.parquet/*.parquet"):
        for status in files.globStatus(hadoop.Path(top, pattern)) or ():
            if status.isFile():
                found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return tuple(sorted(found))


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Size of all files at or below the given paths."""
    return sum(files.getContentSummary(folder).getLength() for folder, files in (_folder(spark, p) for p in paths))


_MATERIALIZED: dict[tuple[str, str, str], tuple[tuple[str, ...], str]] = {}
_LOCKS: dict[tuple[str, str, str], threading.Lock] = {}
_GUARD = threading.Lock()


def materialized(
    spark: SparkSession, base_dir: str, name: str, build, refresh: bool = False, buckets: tuple[str, int] | None = None
) -> DataFrame:
    """Read stage ``name`` for ``base_dir``, building it if this application has none of the source as it is now.

    ``refresh`` builds it in any case. ``buckets`` names a key and the number of buckets to keep its rows in.
    """
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), name)
    with _GUARD:
        lock = _LOCKS.setdefault(key, threading.Lock())
    # Jobs started from several threads of one application build each stage once.
    with lock:
        state = source_state(spark, base_dir)
        known, path = _MATERIALIZED.get(key, ((), ""))
        if refresh or not path or known != state:
            folder = stage_path(spark, base_dir, name)
            path = save_buckets(build(), folder, *buckets) if buckets else save_stage(build(), folder)
            _MATERIALIZED[key] = state, path
    return spark.table(path) if buckets else spark.read.parquet(path)
