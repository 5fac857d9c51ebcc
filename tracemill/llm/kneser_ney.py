"""Perplexity of texts under an interpolated modified Kneser-Ney model of word pairs.

Spark counts the words and word pairs of the training texts. The model is a folder of sorted hash
arrays, cut into shards by hash range, that every worker maps into memory instead of loading; it grows
with the corpus, and no single task or machine ever holds all of it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracemill.llm import word_hashes as wh
from tracemill.llm.shared import mounted_path, new_folder

SHARD_TOKENS = 3_000_000  # training tokens for each shard of the model
BUFFER_TOKENS = 2_000_000  # tokens a task gathers before it counts them
END = np.uint64(0)  # closes a text, and stands before its first word
_WORD_BITS = np.uint64(32)


def text_tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of an Arrow string array with ``END`` after each text, and the tokens per text."""
    data, starts = wh.text_buffer(texts)
    begin, end = wh.word_spans(data, starts)
    counts = np.diff(np.searchsorted(begin, starts))
    tokens = np.full(len(begin) + len(counts), END)
    tokens[np.arange(len(begin)) + np.repeat(np.arange(len(counts)), counts)] = wh.span_hashes(data, begin, end)
    return tokens, counts + 1


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sum of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def _shard_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each hash; shards hold consecutive ranges."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)


@dataclass
class HashShards:
    """Sorted hash arrays on disk with one count per hash, in shards of consecutive hash ranges."""

    folder: str
    files: list[str] = field(default_factory=list)
    sizes: list[int] = field(default_factory=list)

    def starts(self) -> np.ndarray:
        """Number of the first hash in each shard, counting through all shards."""
        return np.concatenate(([0], np.cumsum(self.sizes))).astype(np.int64)

    def mapped(self, shard: int, part: str, dtype: str) -> np.ndarray:
        return np.memmap(os.path.join(self.folder, f"{self.files[shard]}.{part}"), dtype=dtype, mode="r")

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each hash, or -1, and its count, or 0."""
        wanted, back = np.unique(hashes, return_inverse=True)
        numbers = np.full(len(wanted), -1, dtype=np.int64)
        counts = np.zeros(len(wanted), dtype=np.int64)
        borders = np.searchsorted(_shard_of(wanted, len(self.files)), np.arange(len(self.files) + 1))
        for shard, start in enumerate(self.starts()[:-1]):
            part = slice(borders[shard], borders[shard + 1])
            if self.sizes[shard] and part.start < part.stop:
                keys = self.mapped(shard, "keys", "<u8")
                at = np.minimum(np.searchsorted(keys, wanted[part]), len(keys) - 1)
                known = keys[at] == wanted[part]
                numbers[part] = np.where(known, start + at, -1)
                counts[part] = np.where(known, self.mapped(shard, "counts", "<u8")[at], 0)
        return numbers[back], counts[back]


def _write(folder: str, **parts: np.ndarray) -> str:
    """Write arrays under a new name of their own, so a repeated task never touches a finished file."""
    os.makedirs(folder, exist_ok=True)
    name = uuid.uuid4().hex
    for part, values in parts.items():
        values.tofile(os.path.join(folder, f"{name}.{part}"))
    return name


def _packed(keys: np.ndarray, counts: np.ndarray, shards: np.ndarray) -> pd.DataFrame:
    """One row per shard with its keys and counts as bytes."""
    order = np.argsort(shards, kind="stable")
    names, first = np.unique(shards[order], return_index=True)
    parts = [(k.tobytes(), c.astype("<u4").tobytes()) for k, c in zip(
        np.split(keys[order], first[1:]), np.split(counts[order], first[1:]))]
    return pd.DataFrame({"shard": names.astype(np.int32), "keys": [p[0] for p in parts], "counts": [p[1] for p in parts]})


def _unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(rows["keys"]), dtype="<u8")
    return _add_up(keys, np.frombuffer(b"".join(rows["counts"]), dtype="<u4").astype(np.int64))


def _counted(arrays: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values with their counts, in runs of bounded size."""
    held: list[np.ndarray] = []
    for values in arrays:
        held.append(values)
        if sum(map(len, held)) >= BUFFER_TOKENS:
            yield np.unique(np.concatenate(held), return_counts=True)
            held = []
    if held:
        yield np.unique(np.concatenate(held), return_counts=True)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        for a, b in wh.slices_by_size(batch.column(0)):
            yield batch.column(0)[a:b]


def _count_words(texts: DataFrame, folder: str, n_shards: int) -> tuple[HashShards, int]:
    """The words with their counts, and the number of all tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _counted(text_tokens(t)[0] for t in _texts(batches)):
            yield pa.RecordBatch.from_pandas(_packed(keys, counts, _shard_of(keys, n_shards)), preserve_index=False)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _unpacked(rows)
        name = _write(folder, keys=keys, counts=counts.astype("<u8"))
        return pd.DataFrame({"shard": [rows["shard"].iloc[0]], "file": [name], "size": [len(keys)], "n": [counts.sum()]})

    parts = texts.mapInArrow(count, "shard int, keys binary, counts binary")
    merged = parts.groupBy("shard").applyInPandas(merge, "shard int, file string, size long, n long")
    done = {r["shard"]: r for r in merged.collect()}  # one row per shard
    words = HashShards(
        folder,
        [done[i]["file"] if i in done else "" for i in range(n_shards)],
        [done[i]["size"] if i in done else 0 for i in range(n_shards)],
    )
    return words, sum(r["n"] for r in done.values())


def _word_pairs(words: HashShards, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers and counts of the tokens of some texts, the same for the token before each, and tokens per text."""
    tokens, lengths = text_tokens(texts)
    numbers, counts = words.find(np.append(tokens, END))
    before = np.roll(np.arange(len(tokens)), 1)
    before[np.cumsum(lengths) - lengths] = len(tokens)  # the END that was added stands before each text
    return numbers[:-1], counts[:-1], numbers[before], counts[before], lengths


def _pair_keys(before: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return (before.astype(np.uint64) << _WORD_BITS) | numbers.astype(np.uint64)


def _count_pairs(texts: DataFrame, words: HashShards, n_shards: int) -> tuple[HashShards, list[str], np.ndarray]:
    """The word pairs, a file of per-word figures for each word shard, and how many pairs have each small count.

    The last result has two rows, for the counts of pairs and for the words' numbers of different words
    before them: entries with 1, 2, 3 and 4, and as fifth number all pairs, or the words with 5 and more.

    The figures of a word are the different words that follow it once, twice and more often, and
    the different words before it.
    """
    folder, starts = words.folder, words.starts()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def keys() -> Iterator[np.ndarray]:
            for part in _texts(batches):
                numbers, _, before, _, _ = _word_pairs(words, part)
                yield _pair_keys(before, numbers)

        for pairs, counts in _counted(keys()):
            rows = _packed(pairs, counts, _shard_of(wh.mix(pairs), n_shards))
            yield pa.RecordBatch.from_pandas(rows, preserve_index=False)

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, counts = _unpacked(rows)
        hashes = wh.mix(pairs)  # one to one, so different pairs never meet
        order = np.argsort(hashes)
        name = _write(folder, keys=hashes[order], counts=counts[order].astype("<u8"))
        small = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        shard = int(rows["shard"].iloc[0])
        out = [(-1 - shard, name, np.append(small, len(pairs)).astype("<i8").tobytes())]
        before, after = (pairs >> _WORD_BITS).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        for column, numbers in ((0, before), (3, after)):
            kinds = column + (np.minimum(counts, 3) - 1 if column == 0 else 0)
            figures, totals = np.unique(numbers * 4 + kinds, return_counts=True)
            for i, (a, b) in enumerate(zip(*(np.searchsorted(figures, 4 * s) for s in (starts[:-1], starts[1:])))):
                if a < b:
                    packed = np.stack((figures[a:b] - 4 * starts[i], totals[a:b])).astype("<u4")
                    out.append((i, "", packed.tobytes()))
        return pd.DataFrame(out, columns=["part", "file", "figures"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        if part < 0:
            return rows
        total = np.zeros(4 * words.sizes[part], dtype="<u4")
        for packed in rows["figures"]:
            at, counts = np.frombuffer(packed, dtype="<u4").reshape(2, -1)
            total[at] += counts
        endings = np.bincount(np.minimum(total[3::4], 5), minlength=6)[1:].astype("<i8")
        return pd.DataFrame({"part": [part], "file": [_write(folder, figures=total)], "figures": [endings.tobytes()]})

    schema = "part int, file string, figures binary"
    counted = texts.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard").applyInPandas(merge, schema)
    rows = {r["part"]: r for r in counted.groupBy("part").applyInPandas(gather, schema).collect()}
    numbers = {i: np.frombuffer(r["figures"], dtype="<i8") for i, r in rows.items()}
    pairs = HashShards(
        folder, [rows[-1 - i]["file"] if -1 - i in rows else "" for i in range(n_shards)],
        [int(numbers[-1 - i][4]) if -1 - i in rows else 0 for i in range(n_shards)],
    )
    small = np.zeros((2, 5), dtype=np.int64)
    for i, n in numbers.items():
        small[int(i >= 0)] += n
    return pairs, [rows[i]["file"] if i in rows else "" for i in range(len(words.files))], small


def discounts(n: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from the number of entries with counts 1 to 4."""
    n = np.maximum(n.astype(float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    cuts = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    # Very small corpora have gaps in these numbers; half a count is then a fair discount.
    return np.array([0.0, *[c if 0 < c < k else 0.5 * k for k, c in zip((1, 2, 3), cuts)]])


@dataclass
class PairModel:
    """Where the model's arrays lie, its totals and its discounts for pairs and for single words."""

    words: HashShards
    pairs: HashShards
    figures: list[str]
    n_tokens: int
    pair_cuts: np.ndarray
    word_cuts: np.ndarray
    endings: np.ndarray  # words with 1, 2 and more different words before them

    def _figures(self, numbers: np.ndarray) -> np.ndarray:
        """The four figures of each numbered word; zeros for unknown words."""
        out = np.zeros((len(numbers), 4), dtype=np.int64)
        starts = self.words.starts()
        shard = np.searchsorted(starts, numbers, side="right") - 1
        for i in np.unique(shard[numbers >= 0]):
            rows = np.flatnonzero((shard == i) & (numbers >= 0))
            stored = np.memmap(os.path.join(self.words.folder, f"{self.figures[i]}.figures"), dtype="<u4", mode="r")
            out[rows] = stored.reshape(-1, 4)[numbers[rows] - starts[i]]
        return out

    def score(self, texts) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and base-10 log-probability of each text by counts alone and by the model."""
        numbers, counts, before, before_counts, lengths = _word_pairs(self.words, texts)
        vocabulary = sum(self.words.sizes)
        n_pairs = max(1, sum(self.pairs.sizes))
        both = (numbers >= 0) & (before >= 0)
        pair_counts = np.zeros(len(numbers), dtype=np.int64)
        pair_counts[both] = self.pairs.find(wh.mix(_pair_keys(before[both], numbers[both])))[1]
        known, back = np.unique(np.concatenate((numbers, before)), return_inverse=True)
        figures = self._figures(known)
        ending = figures[back[: len(numbers)], 3]
        followers = figures[back[len(numbers) :], :3]
        left = float(self.endings @ self.word_cuts[1:]) / n_pairs
        single = (ending - self.word_cuts[np.minimum(ending, 3)]) / n_pairs + (left or 1.0) / (vocabulary + 1)
        context = np.maximum(before_counts, 1)
        passed_on = np.where(before >= 0, followers @ self.pair_cuts[1:] / context, 1.0)
        chance = (pair_counts - self.pair_cuts[np.minimum(pair_counts, 3)]) / context + passed_on * single
        base = np.log10((counts + 1) / (self.n_tokens + vocabulary + 1))
        first = np.cumsum(lengths) - lengths
        return {
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0).astype(np.int64), first),
            "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(np.log10(chance), first),
        }


def fit_pairs(docs: DataFrame, text: str = "text") -> PairModel:
    """Count all texts and store the model in a new folder of the shared storage.

    ASCII letters are lower-cased, words are separated by ASCII white space, and every text, null and
    empty ones too, closes with an end token. The storage must be mounted on all machines. The corpus may
    have up to 2**32 different words.
    """
    texts = docs.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_shards = max(1, -(-size // (6 * SHARD_TOKENS)))
    folder = mounted_path(new_folder(docs.sparkSession, "word-pairs"))
    words, n_tokens = _count_words(texts, folder, n_shards)
    if sum(words.sizes) >> 32:
        raise ValueError("more than 2**32 different words")
    pairs, figures, small = _count_pairs(texts, words, n_shards)
    endings = np.array([small[1, 0], small[1, 1], small[1, 2:].sum()])
    return PairModel(words, pairs, figures, n_tokens, discounts(small[0]), discounts(small[1]), endings)


def score_texts(docs: DataFrame, model: PairModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` but with its ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Scores are base-10 log-probabilities of whole texts with their end token: ``base_score`` by word
    counts plus one, ``score`` by the model; ``perplexity`` is per token. Null and empty texts are scored
    as an end token alone. Columns of these names are replaced.
    """
    new = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double", "perplexity": "double"}
    names = [c for c in docs.columns if c != text and c not in new]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in wh.slices_by_size(batch.column(0)):
                scores = model.score(batch.column(0)[a:b])
                scores["perplexity"] = 10 ** np.minimum(-scores["score"] / scores["n_tokens"], 300)
                yield pa.RecordBatch.from_arrays(
                    [*[c[a:b] for c in batch.columns[1:]], *[pa.array(scores[n]) for n in new]], names=[*names, *new]
                )

    kept = docs.select(*names)
    schema = StructType(kept.schema.fields + StructType.fromDDL(", ".join(map(" ".join, new.items()))).fields)
    return docs.select(text, *names).mapInArrow(score, schema)
