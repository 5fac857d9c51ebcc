"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Fingerprints that differ in at most ``max_bits`` bits are found by equality joins:
the 64 bits are cut into so few segments that one of them differs by at most one bit,
and every segment is indexed once per bit with that bit deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.llm.components import connected_components
from tracemill.llm.shared import stored

BITS = 64
SEED = 42


def text_fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text: a bit is set when over half of the shingle hashes have it."""
    import xxhash

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    pairs = zip(begins[: len(words) - span].tolist(), ends[span:].tolist())
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in pairs), dtype="<u8", count=len(words) - span)
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[i : i + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of whole texts.

    ASCII letters are lower-cased, words are separated by ASCII white space and shingles are
    words joined by one space. A text of fewer words is one shingle; null and empty texts get zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [text_fingerprint(t.as_py() or "", shingle_words) for t in batch.column(1)]
            signed = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], names=[key, "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(hashed, f"`{key}` {kind}, fingerprint long")


def deletion_masks(max_bits: int) -> list[int]:
    """One mask per bit, which keeps the bit's segment without the bit itself, as signed longs.

    With ``max_bits // 2 + 1`` segments, at most ``max_bits`` differences leave one segment
    with at most one difference; that segment is equal under the mask that deletes it.
    """
    n = max_bits // 2 + 1
    borders = [BITS * i // n for i in range(n + 1)]
    masks = []
    for low, high in zip(borders, borders[1:]):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def linked_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of different fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint`` with its ``node``; the result has the
    nodes ``a`` and ``b`` of each pair, possibly more than once.

    Each fingerprint has an index row per mask, far more than Spark expects from the size of ``prints``, so the
    join is told to shuffle: a broadcast would pass the whole index through the driver.
    """
    variants = prints.select(
        "node",
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in deletion_masks(max_bits)])).alias(
            "mask", "variant"
        ),
    )
    x, y = variants.alias("x"), variants.alias("y")
    near = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_bits
    same = (F.col("x.mask") == F.col("y.mask")) & (F.col("x.variant") == F.col("y.variant"))
    return x.hint("merge").join(y, same & (F.col("x.node") < F.col("y.node")) & near).select(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: the key, ``fingerprint`` and ``component``, the smallest key
    that can be reached. Documents of equal fingerprints are one node, so copies cost one
    aggregation and never meet in pairs. Repeated keys keep their rows; the key must be an integer.
    """
    prints = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("node")), "fingerprint-nodes")
    linked = connected_components(linked_pairs(nodes, max_bits))
    groups = nodes.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component")
