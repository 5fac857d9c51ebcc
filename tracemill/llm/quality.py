"""Document quality as an ordinal grade: a cumulative-link regression on hashed text.

All grades share one weight per hashed text feature; ordered thresholds cut the weighted sum
into grades. The model gives each document its expected grade and the probability of reaching a
given grade, by which documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemill.llm import word_hashes as wh

N_WEIGHTS = 1 << 16
FIT_ROWS = 2000  # rated documents that the weights are fitted on
_SAME = np.arange(256, dtype=np.uint8)


def text_features(texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of an Arrow string array, three per word, and each text's number of words.

    A word counts by itself, by its last two bytes with their case, and, if it repeats the word
    before it, as a repeat.
    """
    data, starts = wh.text_buffer(texts)
    begin, end = wh.word_spans(data, starts)
    words = wh.span_hashes(data, begin, end)
    endings = wh.span_hashes(data, np.maximum(begin, end - 2), end, fold=_SAME)
    counts = np.diff(np.searchsorted(begin, starts))
    repeats = np.zeros(len(words), dtype=bool)
    repeats[1:] = words[1:] == words[:-1]
    first = np.cumsum(counts) - counts
    repeats[first[counts > 0]] = False
    half = np.uint64(N_WEIGHTS // 2 - 1)
    features = np.stack((words % half, endings % half + half, 2 * half + repeats), axis=1)
    return features.astype(np.int32), counts


def _means(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Mean of each run of values; empty runs have 0."""
    totals = np.concatenate(([0.0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return (totals[ends] - totals[ends - counts]) / np.maximum(counts, 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class OrdinalModel:
    """Grades in ascending order, shared weights, and one threshold below each grade but the lowest."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def reach(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each text to reach each grade above the lowest: one row per text."""
        merit = _means(self.weights[features].sum(axis=1), counts)
        return _sigmoid(merit[:, None] - self.thresholds[None, :])


def fit_ordinal(features: np.ndarray, counts: np.ndarray, grades: np.ndarray, steps: int = 150) -> OrdinalModel:
    """Maximum-likelihood weights and thresholds, by gradient steps with a small ridge penalty."""
    levels = np.unique(grades)
    level = np.searchsorted(levels, grades)
    n_cuts = len(levels) - 1
    if not n_cuts:
        return OrdinalModel(levels.tolist(), np.zeros(N_WEIGHTS), np.zeros(0))
    share = np.array([(level > c).mean() for c in range(n_cuts)])
    cuts = -np.log(share / (1 - share))
    # The lowest threshold and the logarithms of the gaps above it keep the thresholds in order.
    state = np.concatenate((np.zeros(N_WEIGHTS), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))))
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    per_word = np.repeat(1.0 / np.maximum(counts, 1), counts)
    rows = np.arange(len(level))
    for step in range(1, steps + 1):
        weights, gaps = state[:N_WEIGHTS], np.exp(state[N_WEIGHTS + 1 :])
        cuts = state[N_WEIGHTS] + np.concatenate(([0.0], np.cumsum(gaps)))
        merit = _means(weights[features].sum(axis=1), counts)
        above = np.ones((len(level), n_cuts + 2))
        above[:, 1:-1] = _sigmoid(merit[:, None] - cuts[None, :])
        above[:, -1] = 0
        slope = above * (1 - above)
        chance = np.maximum(above[rows, level] - above[rows, level + 1], 1e-12)
        merit_grad = (slope[rows, level] - slope[rows, level + 1]) / chance
        cut_grad = np.zeros((len(level), n_cuts + 2))
        cut_grad[rows, level] -= slope[rows, level] / chance
        cut_grad[rows, level + 1] += slope[rows, level + 1] / chance
        cut_grad = cut_grad[:, 1:-1].sum(axis=0)
        tail = np.cumsum(cut_grad[::-1])[::-1]
        spent = np.repeat(merit_grad, counts) * per_word
        grad = np.zeros_like(state)
        for column in features.T:
            grad[:N_WEIGHTS] += np.bincount(column, spent, minlength=N_WEIGHTS)
        grad[N_WEIGHTS] = tail[0]
        grad[N_WEIGHTS + 1 :] = tail[1:] * gaps
        grad /= len(level)
        grad[:N_WEIGHTS] -= 1e-6 * weights
        mean = 0.9 * mean + 0.1 * grad
        spread = 0.99 * spread + 0.01 * grad**2
        state = state + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    cuts = state[N_WEIGHTS] + np.concatenate(([0.0], np.cumsum(np.exp(state[N_WEIGHTS + 1 :]))))
    return OrdinalModel(levels.tolist(), state[:N_WEIGHTS], cuts)


def rated_texts(docs: DataFrame, ratings: DataFrame, rating: str, key: str, text: str, max_rows: int) -> DataFrame:
    """``rating`` and ``text`` of at most ``max_rows`` rated documents; the ratings are picked first, so few rows move."""
    picked = ratings.where(F.col(rating).isNotNull()).orderBy(F.xxhash64(key), key).limit(max_rows)
    picked = picked.select(F.col(key).alias("_key"), F.col(rating).cast("int").alias("rating"))
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(F.broadcast(picked), "_key").select(
        "rating", "text"
    )


def fit_quality(
    docs: DataFrame, ratings: DataFrame, grade: str = "quality", key: str = "doc_id", text: str = "text",
    max_rows: int = FIT_ROWS,
) -> OrdinalModel:
    """Fit the model on at most ``max_rows`` rated documents, picked by a hash of their key.

    ``ratings`` has the documents' key and grade; rows without a grade are not used. With fewer than
    two different grades every document gets the grade there is, or 0.
    """
    picked = rated_texts(docs, ratings, grade, key, text, max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts = text_features(batch.column(1))
            parts = np.split(found, np.cumsum(counts)[:-1]) if len(counts) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.tobytes() for p in parts], pa.binary())], names=["grade", "features"]
            )

    rows = picked.mapInArrow(features, "grade int, features binary").collect()  # at most max_rows
    if not rows:
        return OrdinalModel([0], np.zeros(N_WEIGHTS), np.zeros(0))
    found = [np.frombuffer(r["features"], dtype=np.int32).reshape(-1, 3) for r in rows]
    return fit_ordinal(np.concatenate(found), np.array([len(f) for f in found]), np.array([r["grade"] for r in rows]))


def score_quality(docs: DataFrame, model: OrdinalModel, reach: int, text: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``reach_probability``, the chance of grade ``reach`` or better.

    Null and empty texts are scored by the thresholds alone. Columns of these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("expected_grade", "reach_probability")]
    grades = np.array(model.grades, dtype=float)
    cut = int(np.searchsorted(grades, reach))  # the lowest grade that is good enough

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(names.index(text))
            for a, b in wh.slices_by_size(texts):
                above = model.reach(*text_features(texts[a:b]))
                expected = grades[0] + above @ np.diff(grades)
                fixed = np.full(b - a, float(cut == 0))
                chance = above[:, cut - 1] if 0 < cut < len(grades) else fixed
                columns = [c[a:b] for c in batch.columns]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(expected), pa.array(chance)], names=[*names, "expected_grade", "reach_probability"]
                )

    kept = docs.select(*names)
    new = StructType.fromDDL("expected_grade double, reach_probability double")
    return kept.mapInArrow(score, StructType(kept.schema.fields + new.fields))
