"""Token counts per document from flat files of token ids without an index.

A token file holds the ids of many documents one after the other, each document
closed by a separator id. The scan reads the files in blocks, finds separators
with one vectorised comparison per block and joins documents that cross block
borders with a running sum over the blocks' separator counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.llm import bpe
from tracemill.llm.shared import mounted_path, stored

BLOCK_BYTES = 8 << 20


def write_token_files(
    docs: DataFrame, folder: str, rank_file: bytes, separator: int, dtype: str = "<u2", key: str = "doc_id"
) -> DataFrame:
    """Encode ``text`` of all documents into token files under ``folder``.

    Returns one row per document: ``file``, ``position`` in the file and the key. A null
    text writes a separator only. A repeated task writes a file of its own, and the
    returned rows name only files of tasks that counted.
    """
    target = mounted_path(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = bpe.encoder(rank_file)
        os.makedirs(target, exist_ok=True)
        name, position = f"{uuid.uuid4().hex}.bin", 0
        with open(os.path.join(target, name), "wb") as out:
            for batch in batches:
                for text in batch.column(1):
                    for part in bpe.encode(enc, text.as_py() or ""):
                        out.write(np.asarray(part, dtype=dtype).tobytes())
                    out.write(np.asarray([separator], dtype=dtype).tobytes())
                n = batch.num_rows
                out.flush()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n, pa.string()), pa.array(range(position, position + n), pa.int64()),
                     batch.column(0)],
                    names=["file", "position", key],
                )
                position += n

    kind = docs.schema[key].dataType.simpleString()
    return stored(
        docs.select(key, "text").mapInArrow(write, f"file string, position long, `{key}` {kind}"), "token-index"
    )


def token_file_blocks(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The blocks of all ``.bin`` files in a folder: ``file``, ``block`` and its first byte."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(folder).where("length > 0")
    return files.select(
        F.element_at(F.split("path", "/"), -1).alias("file"),
        F.explode(F.expr(f"sequence(0L, (length - 1) div {block_bytes})")).alias("block"),
    )


def count_tokens(
    blocks: DataFrame, folder: str, separator: int, dtype: str = "<u2", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokens of every document: ``file``, ``position`` in the file, ``n_tokens`` without the separator.

    Two separators in a row enclose a document of no tokens. Ids after a file's last
    separator count as one more document; a file that ends with its separator has none.
    """
    source = mounted_path(folder)
    width = np.dtype(dtype).itemsize
    if block_bytes % width:
        raise ValueError("block_bytes must be a multiple of the token width")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.fromfile(
                    os.path.join(source, file), dtype=dtype, count=block_bytes // width, offset=block * block_bytes
                )
                ends = np.flatnonzero(ids == separator)
                lengths = np.diff(np.concatenate(([-1], ends, [len(ids)]))) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), pa.array([block], pa.int64()), pa.array([lengths], pa.list_(pa.int64()))],
                    names=["file", "block", "lengths"],
                )

    spread = blocks.repartition(F.col("file"), F.col("block"))
    scanned = stored(spread.mapInArrow(scan, "file string, block long, lengths array<bigint>"), "token-blocks")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = scanned.select("file", "block", (F.size("lengths") - 1).alias("n")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")
    )
    pieces = scanned.join(starts, ["file", "block"]).select(
        "file", "first", (F.size("lengths") - 1).alias("last"), F.posexplode("lengths").alias("i", "n")
    )
    # The piece after a block's last separator runs on into the next block, or is the empty end of the file.
    return (
        pieces.groupBy("file", (F.col("first") + F.col("i")).alias("position"))
        .agg(F.sum("n").alias("n_tokens"), F.max(F.col("i") < F.col("last")).alias("closed"))
        .where("closed or n_tokens > 0")
        .drop("closed")
    )
