"""Exact top-k search by inner product over vectors sorted by length.

Vectors are rotated onto the principal axes of all candidates, so their first components hold
most of the product. Candidates are visited in blocks of falling length. What the first components
leave open is bounded by the lengths of the remainders (Cauchy-Schwarz); only candidates whose bound
reaches a query's k-th best score so far are multiplied out in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm.shared import stored

BLOCK_ROWS = 16384  # candidates in a block
CHUNK_ROWS = 8192  # queries that meet a block at once
SEED_ROWS = 1024  # longest candidates, from which every query gets its first bound
STEP = 1024  # candidates between two updates of the bounds
_EXACT = float(1 << 52)

_RESULT = "query_id long, vec_id long, score long"


def scaled_vector(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null for vectors that are null or hold null, NaN or infinite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers, short vectors filled with zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Orthonormal axes by falling energy, from the sum of outer products over all vectors."""

    def products(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for part in parts:
            m = _matrix(part["vector"], width).astype(float)
            total += m.T @ m
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    cells = vectors.select("vector").mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value"))
    total = np.zeros(width * width)
    for cell, value in cells.collect():  # width * width numbers
        total[cell] = value
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indices of the k highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= floor)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
    axes: np.ndarray, k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its k best candidates in one block: position, candidate ids and scores.

    ``floors`` are scores that k other candidates reach already; lower ones may be left out.
    """
    head = max(1, axes.shape[0] // 4)
    order = np.argsort(-np.linalg.norm(vectors.astype(float), axis=1), kind="stable")
    vectors, ids = vectors[order], ids[order]
    turned_q, turned_v = queries @ axes, vectors @ axes
    rest_q, rest_v = (np.linalg.norm(t[:, head:], axis=1) for t in (turned_q, turned_v))
    slack = 1e-9 * np.linalg.norm(queries.astype(float), axis=1)
    floors = floors.astype(float).copy()
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in query_ids]
    longest = np.linalg.norm(vectors.astype(float), axis=1)
    exact_in_float = len(vectors) and np.abs(queries).max(initial=0) * longest.max() * queries.shape[1] < _EXACT
    for at in range(0, len(vectors), STEP):
        part = slice(at, at + STEP)
        bound = turned_q[:, :head] @ turned_v[part, :head].T + np.outer(rest_q, rest_v[part])
        open_pairs = bound + (slack[:, None] * (1 + longest[at])) + 1e-6 >= floors[:, None]
        rows = np.flatnonzero(open_pairs.any(axis=1))
        if exact_in_float and len(rows):
            products = (queries[rows].astype(float) @ vectors[part].T.astype(float)).astype(np.int64)
        for n, row in enumerate(rows):
            columns = np.flatnonzero(open_pairs[row])
            columns = columns[ids[part][columns] != query_ids[row]]
            scores = products[n, columns] if exact_in_float else vectors[part][columns] @ queries[row]
            all_ids = np.concatenate((found[row][0], ids[part][columns]))
            all_scores = np.concatenate((found[row][1], scores))
            best = _best(all_scores, all_ids, k)
            found[row] = all_ids[best], all_scores[best]
            if len(best) == k:
                floors[row] = max(floors[row], float(all_scores[best[-1]]))
    for row, (best_ids, scores) in enumerate(found):
        if len(best_ids):
            yield row, best_ids, scores


def top_k(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The k candidates of highest integer inner product for every row that ``is_query`` marks.

    Components count as floor(scale * x). Every other usable row is a candidate; a row is never its
    own match. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id
    and queries with fewer candidates have fewer rows. Rows with a null key or an unusable vector take no
    part; shorter vectors count as filled with zeros. Keys must be unique integers, scores must fit 64 bits.
    """
    scaled = vectors.select(F.col(key).alias("id"), scaled_vector(F.col(vector), scale).alias("vector"), is_query.alias("asks"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    usable = scaled.where("id is not null and vector is not null").withColumn("length", length)
    n_rows, width = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = max(1, -(-n_rows // BLOCK_ROWS))
    # Range partitions of falling length are the blocks; the id splits runs of equal vectors.
    blocks = stored(
        usable.repartitionByRange(n_blocks, F.desc("length"), "id").withColumn("block", F.spark_partition_id()),
        "vector-blocks",
    )
    width = max(1, width or 0)
    axes = _principal_axes(blocks, width)
    tops = {b: m for b, m in blocks.groupBy("block").agg(F.max("length")).collect()}  # one row per block
    seed = blocks.orderBy(F.desc("length"), "id").limit(SEED_ROWS).select("id", "vector").toPandas()
    seed_ids, seed_matrix = seed["id"].to_numpy(dtype=np.int64), _matrix(seed["vector"], width)
    lowest = np.iinfo(np.int64).min

    def reach(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query with its first floor and the blocks whose longest vector can still reach it."""
        for part in parts:
            queries, ids = _matrix(part["vector"], width), part["id"].to_numpy()
            floors = np.full(len(ids), lowest)
            for row, _, scores in search_block(queries, ids, floors, seed_matrix, seed_ids, axes, k):
                if len(scores) == k:
                    floors[row] = scores[-1]
            blocks_of = [
                [b for b, top in tops.items() if size * top * (1 + 1e-9) + 1e-6 >= floor]
                for size, floor in zip(part["length"], floors)
            ]
            yield part.assign(floor=floors, blocks=blocks_of)[["id", "vector", "floor", "blocks"]]

    asking = blocks.where("asks")
    n_chunks = max(1, -(-asking.count() // CHUNK_ROWS))
    queries = (
        asking.select("id", "vector", "length")
        .mapInPandas(reach, "id long, vector array<long>, floor long, blocks array<int>")
        .select("id", "vector", "floor", F.explode("blocks").alias("block"))
        .withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(n_chunks)).cast("int"))
    )
    chunks = F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk")
    candidates = blocks.select("id", "vector", "block", chunks)

    def match(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids = asked["id"].to_numpy()
        found = search_block(
            _matrix(asked["vector"], width), ids, asked["floor"].to_numpy(),
            _matrix(block["vector"], width), block["id"].to_numpy(), axes, k,
        )
        rows = [(np.full(len(best), ids[row]), best, scores) for row, best, scores in found]
        columns = [np.concatenate(c) for c in zip(*rows)] if rows else [np.zeros(0, dtype=np.int64)] * 3
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    matches = queries.groupBy("block", "chunk").cogroup(candidates.groupBy("block", "chunk")).applyInPandas(match, _RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
