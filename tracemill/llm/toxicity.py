"""Toxic words and documents, tagged by a linear-chain conditional random field.

The field labels every word of a text as toxic or not. Its word labels for training come from
documents rated as a whole: words and word beginnings that occur in toxic documents far too often
for chance. Forward-backward marginals give the offending words and, summed up, the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tracemill.llm import word_hashes as wh
from tracemill.llm.quality import rated_texts

N_WEIGHTS = 1 << 18
FIT_ROWS = 2000  # rated documents that the field is fitted on
BEGINNINGS = (4, 5, 6)  # bytes
_GAP = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def word_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of every word (itself and its beginnings), words per text, and each word's bytes in its text."""
    data, starts = wh.text_buffer(texts)
    begin, end = wh.word_spans(data, starts, _GAP)
    hashes = wh.span_hashes(data, begin, end, *[np.minimum(end, begin + n) for n in BEGINNINGS])
    features = (hashes + np.arange(len(hashes), dtype=np.uint64)[:, None]) % np.uint64(N_WEIGHTS)
    counts = np.diff(np.searchsorted(begin, starts))
    offset = np.repeat(starts[:-1], counts)
    return features.T.astype(np.int32, order="C"), counts, begin - offset, end - offset


class Chain:
    """Forward-backward over many texts at once, with two states per word.

    The words of all texts form one sequence that is cut into blocks of equal width. All blocks
    advance together, word by word; what enters each block comes from the products of the blocks
    beside it. A state is kept as its odds, toxic against not.
    """

    def __init__(self, counts: np.ndarray):
        self.n = int(counts.sum())
        self.width = max(1, int(np.sqrt(self.n) / 2))
        self.blocks = -(-self.n // self.width)
        # Words that fill up the last block count as texts of their own.
        first = np.ones(self.blocks * self.width, dtype=bool)
        first[: self.n] = False
        first[(np.cumsum(counts) - counts)[counts > 0]] = True
        self.first = self._by_step(first)

    def _by_step(self, values: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(values.reshape(self.blocks, self.width).T)

    def _by_word(self, values: np.ndarray) -> np.ndarray:
        return values.T.reshape(-1)[: self.n]

    def marginals(self, scores: np.ndarray, moves: np.ndarray, changes: bool = False):
        """Chance of each word to be toxic, and with ``changes`` the expected number of each state change.

        ``scores`` are the words' log-odds by their features, ``moves`` the weights of (state before, state).
        """
        if not self.n:
            return (np.zeros(0), np.zeros((2, 2))) if changes else np.zeros(0)
        padded = np.zeros(self.blocks * self.width)
        padded[: self.n] = np.clip(scores, -30, 30)
        odds = np.exp(self._by_step(padded))
        # Into state 0 and, times the word's odds, into state 1; a text's first word comes from nowhere.
        (m00, m01), (m10, m11) = [[np.where(self.first, 1.0, w) for w in row] for row in moves]
        m01 *= odds
        m11 *= odds
        p00, p01, p10, p11 = (np.full(self.blocks, x) for x in (1.0, 0.0, 0.0, 1.0))
        for i in range(self.width):
            p00, p10 = m00[i] * p00 + m10[i] * p10, m01[i] * p00 + m11[i] * p10
            p01, p11 = m00[i] * p01 + m10[i] * p11, m01[i] * p01 + m11[i] * p11
            if i % 8 == 7:
                size = 1 / (p00 + p01 + p10 + p11)
                p00, p01, p10, p11 = p00 * size, p01 * size, p10 * size, p11 * size
        products = np.stack((p00, p01, p10, p11), axis=1).tolist()
        ahead, behind = [1.0], [1.0]
        for a, b, c, d in products[:-1]:
            ahead.append((c + d * ahead[-1]) / (a + b * ahead[-1]))
        for a, b, c, d in products[:0:-1]:
            behind.append((b + d * behind[-1]) / (a + c * behind[-1]))
        before, after = np.empty_like(odds), np.empty_like(odds)
        state = np.array(ahead)
        for i in range(self.width):
            before[i] = state
            state = (m01[i] + m11[i] * state) / (m00[i] + m10[i] * state)
        state = np.array(behind[::-1])
        for i in range(self.width - 1, -1, -1):
            after[i] = state
            state = (m10[i] + m11[i] * state) / (m00[i] + m01[i] * state)
        stay, enter, leave, remain = m00, m01 * after, before * m10, before * m11 * after
        total = stay + enter + leave + remain
        chances = self._by_word((enter + remain) / total)
        if not changes:
            return chances
        inner = ~self.first
        sums = [float((part[inner] / total[inner]).sum()) for part in (stay, enter, leave, remain)]
        return chances, np.array(sums).reshape(2, 2)


@dataclass
class ToxicityModel:
    """Word weights with their bias, state-change weights, and the line from summed marginals to a score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    level: float
    slope: float

    def tag(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Chance of each word to be toxic."""
        return Chain(counts).marginals(self.weights[features].sum(axis=1) + self.bias, self.moves)

    def score(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Score between 0 and 1 of each text from its words' chances."""
        return 0.5 * (1 + np.tanh((self.level + self.slope * _log_sums(chances, counts)) / 2))


def _log_sums(chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logarithm of each text's toxic words; squares keep many faint chances from adding up in long texts."""
    totals = np.concatenate(([0.0], np.cumsum(chances**2)))
    ends = np.cumsum(counts)
    return np.log(np.maximum(totals[ends] - totals[ends - counts], 0) + 0.01)


def label_words(features: np.ndarray, counts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label the words of toxic texts that have a feature seen in toxic texts only, too often for chance.

    A feature in n texts is all-toxic by chance with the toxic share to the power n; it counts where
    less than half a feature would be expected to get there among all features of n texts.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    seen = np.zeros((2, N_WEIGHTS), dtype=np.int64)
    for column in features.T:
        pairs = np.unique(text.astype(np.int64) * N_WEIGHTS + column)
        marked = toxic[pairs // N_WEIGHTS].astype(bool)
        for i in (0, 1):
            seen[i] += np.bincount(pairs[marked == i] % N_WEIGHTS, minlength=N_WEIGHTS)
    in_texts = seen.sum(axis=0)
    as_common = np.bincount(in_texts)
    by_chance = as_common * toxic.mean() ** np.arange(len(as_common))
    telling = (seen[0] == 0) & (in_texts > 0) & (by_chance[in_texts] < 0.5)
    return telling[features].any(axis=1) & toxic[text].astype(bool)


def fit_field(features: np.ndarray, counts: np.ndarray, toxic: np.ndarray, steps: int = 40) -> ToxicityModel:
    """Maximum-likelihood weights by gradient steps with a small ridge penalty."""
    labels = label_words(features, counts, toxic).astype(np.int64)
    chain = Chain(counts)
    starts = np.cumsum(counts) - counts
    inner = np.ones(len(labels), dtype=bool)
    inner[starts[counts > 0]] = False
    pairs = np.bincount((2 * labels[:-1] + labels[1:])[inner[1:]], minlength=4).reshape(2, 2)
    # Weights of features, then the bias, then the logarithms of the state-change weights.
    state = np.zeros(N_WEIGHTS + 5)
    state[N_WEIGHTS] = np.log((labels.sum() + 1) / (len(labels) + 2))
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        scores = state[:N_WEIGHTS][features].sum(axis=1) + state[N_WEIGHTS]
        chances, moves = chain.marginals(scores, np.exp(state[-4:]).reshape(2, 2), changes=True)
        grad = np.zeros_like(state)
        error = labels - chances
        for column in features.T:
            grad[:N_WEIGHTS] += np.bincount(column, error, minlength=N_WEIGHTS)
        grad[N_WEIGHTS] = error.sum()
        grad[-4:] = (pairs - moves).ravel()
        grad = grad / max(1, len(counts)) - 1e-6 * state
        mean = 0.9 * mean + 0.1 * grad
        spread = 0.99 * spread + 0.01 * grad**2
        state = state + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    model = ToxicityModel(state[:N_WEIGHTS], state[N_WEIGHTS], np.exp(state[-4:]).reshape(2, 2), 0.0, 1.0)
    sums = _log_sums(model.tag(features, counts), counts)
    for _ in range(25):  # Newton steps for the two numbers of the document score
        chance = 0.5 * (1 + np.tanh((model.level + model.slope * sums) / 2))
        x = np.stack((np.ones_like(sums), sums))
        weight = chance * (1 - chance) + 1e-9
        move = np.linalg.solve((x * weight) @ x.T + np.eye(2), x @ (toxic - chance) - [model.level, model.slope - 1])
        model.level, model.slope = model.level + move[0], model.slope + move[1]
    return model


def fit_toxicity(
    docs: DataFrame, ratings: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
    max_rows: int = FIT_ROWS,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` rated documents, picked by a hash of their key.

    ``ratings`` has the documents' key and label; rows without a label are not used. Without any toxic
    document nothing is toxic.
    """
    picked = rated_texts(docs, ratings, label, key, text, max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, counts, _, _ = word_features(batch.column(1))
            parts = np.split(found, np.cumsum(counts)[:-1]) if len(counts) else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([p.tobytes() for p in parts], pa.binary())], names=["label", "features"]
            )

    rows = picked.mapInArrow(features, "label int, features binary").collect()  # at most max_rows
    found = [np.frombuffer(r["features"], dtype=np.int32).reshape(-1, 1 + len(BEGINNINGS)) for r in rows]
    labels = np.array([r["label"] > 0 for r in rows], dtype=np.int64)
    if not labels.any() or not sum(map(len, found)):
        return ToxicityModel(np.zeros(N_WEIGHTS), -30.0, np.ones((2, 2)), -5.0, 1.0)
    return fit_field(np.concatenate(found), np.array([len(f) for f in found]), labels)


def tag_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, the bytes of each offending word in the text.

    Null and empty texts have no words and the score of a text without any toxic word. Columns of
    these names are replaced.
    """
    names = [c for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    at = names.index(text)
    span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in wh.slices_by_size(batch.column(at)):
                features, counts, begin, end = word_features(batch.column(at)[a:b])
                chances = model.tag(features, counts)
                bad = np.flatnonzero(chances >= 0.5)
                borders = np.searchsorted(bad, np.concatenate(([0], np.cumsum(counts))))
                spans = pa.StructArray.from_arrays([pa.array(begin[bad]), pa.array(end[bad])], fields=list(span))
                lists = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), spans)
                yield pa.RecordBatch.from_arrays(
                    [*[c[a:b] for c in batch.columns], pa.array(model.score(chances, counts)), lists],
                    names=[*names, "toxicity", "toxic_spans"],
                )

    kept = docs.select(*names)
    out = StructType(kept.schema.fields + StructType.fromDDL(
        "toxicity double, toxic_spans array<struct<begin: bigint, end: bigint>>").fields)
    return kept.mapInArrow(tag, out)
