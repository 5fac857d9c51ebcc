"""Frequent phrases of a corpus, and those whose words occur together more than apart.

Phrases are mined by partitioning: every shard of the documents is mined completely at a support lowered
in proportion to its words. A phrase that is frequent in the corpus is then frequent in one shard at least, so
the union of what the shards find holds every frequent phrase, and a last pass counts just these exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm import word_hashes as wh
from tracemill.llm.shared import stored

#: Shards of the documents. More of them lower the support within each and let more phrases through to the last pass.
SHARDS = 6
#: Bits of the table that marks found phrases by their hash. Phrases may share a bit, which costs time but changes no result.
MARK_BITS = 26
BUFFER_BYTES = 2 << 20  # text that a task scans at once
HELD_PHRASES = 1_500_000  # phrase hashes that a task gathers before it counts them
TOP_SLICES = 64  # slices of a language's phrases that are ranked apart before all of them are

_BREAK = np.zeros(256, dtype=bool)
_BREAK[list(b".,;:!?\n\v\f\r")] = True
_GAP = _BREAK.copy()
_GAP[list(b" \t")] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PhraseText:
    """Some texts as word hashes, with the number of words from each one to the end of its piece."""

    def __init__(self, texts: pa.Array):
        self.data, starts = wh.text_buffer(texts)
        self.begin, self.end = wh.word_spans(self.data, starts, _GAP)
        self.words = wh.span_hashes(self.data, self.begin, self.end)
        self.first_words = np.searchsorted(self.begin, starts)  # of each text, and the number of all words
        piece = np.cumsum(np.isin(np.arange(len(self.begin)), self.first_words))
        piece += np.searchsorted(np.flatnonzero(_BREAK[self.data]), self.begin)
        after = np.searchsorted(piece, piece, side="right")  # pieces are numbered in ascending order
        self.room = after - np.arange(len(piece))

    def phrases(self, lengths: range, marks: np.ndarray, marked: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each of ``lengths``: the first words and hashes of phrases all of whose parts may be frequent.

        ``marks`` tells that of phrases of up to ``marked`` words.
        """
        at, hashes = np.arange(len(self.words)), self.words
        for length in range(1, lengths.stop):
            if length > 1:
                # A phrase needs both of its parts that lack one word; ``at`` holds where those begin.
                fits = np.append(at[1:] == at[:-1] + 1, False)[: len(at)] & (self.room[at] >= length)
                at, hashes = at[fits], wh.mix(hashes[fits] * _STEP + self.words[at[fits] + (length - 1)])
            if length <= marked:
                known = _is_marked(marks, hashes)
                at, hashes = at[known], hashes[known]
            if length in lengths:
                yield length, at, hashes

    def string(self, first: int, length: int) -> str:
        """The words of a phrase, lower-cased and joined by one space."""
        words = self.data[self.begin[first] : self.end[first + length - 1]].tobytes().lower().replace(b"\t", b" ")
        return b" ".join(filter(None, words.split(b" "))).decode("utf-8", "replace")


def _is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = hashes >> np.uint64(64 - MARK_BITS)
    return (marks[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _marks_of(phrases: DataFrame) -> np.ndarray:
    """A table of 2**MARK_BITS bits in which the bit of every ``phrase`` hash is set."""
    slot = F.shiftrightunsigned("phrase", 64 - MARK_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    found = phrases.groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), dtype="<i8")  # as many rows come back at most
    table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def _runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[list[tuple], list[int], pa.Array]]:
    """Texts sorted by the columns ``by``, about BUFFER_BYTES at a time; a longer text stands alone.

    Gives the distinct values of ``by``, the first text of each with the number of all texts, and the texts.
    """

    def cut(held: list[pa.RecordBatch]) -> tuple[list[tuple], list[int], pa.Array]:
        rows = pa.Table.from_batches(held).sort_by([(c, "ascending") for c in by])
        keys = list(zip(*(rows.column(c).to_pylist() for c in by)))
        first = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
        return [keys[i] for i in first], [*first, len(keys)], rows.column("text")

    held, size = [], 0
    for batch in batches:
        for a, b in wh.slices_by_size(batch.column("text"), BUFFER_BYTES):
            held.append(batch.slice(a, b - a))
            size += int(wh.text_buffer(held[-1].column("text"))[1][-1])
            if size >= BUFFER_BYTES:
                yield cut(held)
                held, size = [], 0
    if held:
        yield cut(held)


def _found_in(
    batches: Iterator[pa.RecordBatch], by: list[str], lengths: range, marks: np.ndarray, marked: int
) -> Iterator[tuple[tuple, PhraseText, int, np.ndarray, np.ndarray]]:
    """Phrases per run of texts with equal values of ``by``: these values, the texts, length, first words and hashes."""
    for keys, borders, texts in _runs(batches, by):
        text = PhraseText(texts)
        word_borders = text.first_words[borders]
        for length, at, hashes in text.phrases(lengths, marks, marked):
            cuts = np.searchsorted(at, word_borders)
            for key, a, b in zip(keys, cuts, cuts[1:]):
                if a < b:
                    yield key, text, length, at[a:b], hashes[a:b]


def _shard_counts(texts: DataFrame, lengths: range, marks: np.ndarray, marked: int) -> DataFrame:
    """How often each phrase hash occurs in each shard and language."""

    def counted(held: dict[tuple, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for (shard, lang), hashes in held.items():
            phrases, counts = np.unique(np.concatenate(hashes), return_counts=True)
            n = len(phrases)
            columns = [pa.repeat(pa.scalar(shard, pa.int32()), n), pa.repeat(lang, n), pa.array(phrases.view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["shard", "lang", "phrase", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = defaultdict(list), 0
        for key, _, _, _, hashes in _found_in(batches, ["shard", "lang"], lengths, marks, marked):
            held[key].append(hashes)
            n += len(hashes)
            if n >= HELD_PHRASES:
                yield from counted(held)
                held, n = defaultdict(list), 0
        yield from counted(held)

    parts = texts.mapInArrow(count, "shard int, lang string, phrase long, n long")
    return parts.groupBy("shard", "lang", "phrase").agg(F.sum("n").alias("n"))


def _exact_counts(texts: DataFrame, most: int, marks: np.ndarray) -> DataFrame:
    """``lang``, ``phrase``, ``length`` and number of occurrences of every marked phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (lang,), text, length, at, hashes in _found_in(batches, ["lang"], range(1, most + 1), marks, most):
            _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            strings = pa.array([text.string(i, length) for i in at[first].tolist()], pa.string())
            n = len(first)
            columns = [pa.repeat(lang, n), strings, pa.repeat(pa.scalar(length, pa.int32()), n), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "length", "a"])

    parts = texts.mapInArrow(count, "lang string, phrase string, length int, a long")
    return parts.groupBy("lang", "phrase", "length").agg(F.sum("a").alias("a"))


def frequent_phrases(
    docs: DataFrame, support: int, most: int = 4, text: str = "text", lang: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``most`` words that occur ``support`` times or more in a language, and each language's words.

    The first table has ``lang``, ``phrase`` (lower-cased words joined by one space), ``length`` and ``a``, the
    occurrences; the second ``lang`` and ``n``, the number of all words. Only ASCII letters are lower-cased. Words
    lie between spaces and tabs; phrases never run over the signs ``.,;:!?`` or a line break. A null language is
    ``und``; null and empty texts hold nothing, repeated rows count each time.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    sharded = texts.withColumn("shard", F.pmod(F.xxhash64("text", "lang"), F.lit(SHARDS)).cast("int"))
    marks = np.zeros(1 << (MARK_BITS - 3), dtype=np.uint8)
    words = stored(_shard_counts(sharded, range(1, 2), marks, 0), "shard-words")
    in_shard = words.groupBy("shard", "lang").agg(F.sum("n").alias("in_shard"))
    in_lang = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "language-words")
    # Rounding must not raise a shard's support above its exact share.
    shares = in_shard.join(in_lang, "lang").select(
        "shard", "lang", (F.col("in_shard") / F.col("n") * (support * (1 - 1e-12))).alias("least")
    )
    shares = stored(shares, "shard-supports")

    def mined(counts: DataFrame) -> np.ndarray:
        return marks | _marks_of(counts.join(shares, ["shard", "lang"]).where("n >= least"))

    marks = mined(words)
    marks = mined(_shard_counts(sharded, range(2, 3), marks, 1))
    marks = mined(_shard_counts(sharded, range(3, most + 1), marks, 2))
    return _exact_counts(texts, most, marks).where(F.col("a") >= support), in_lang


def collocations(
    docs: DataFrame, support: int = 30, top: int = 2000, scale: int = 2_000_000, contained: int = 80,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to 4 words by how rarely their parts occur apart.

    A phrase of ``a`` occurrences cut into parts of ``l`` and ``r`` occurrences scores floor(scale * a / (l + r));
    its lowest cut counts, of equal ones that after the fewest words. Phrases that lie inside a longer frequent one with at
    least ``contained`` percent of their occurrences are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` (words of the language) and ``score``; ties are ranked by falling ``a``, then by phrase.
    See ``frequent_phrases`` for what a phrase is.
    """
    found, in_lang = frequent_phrases(docs, support, 4, text, lang)
    found = stored(found, "frequent-phrases")
    phrases = found.where("length > 1").withColumn("words", F.split("phrase", " "))
    count_of = found.select("lang", "phrase", "a")

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("right")
    )
    scored = (
        cuts.join(count_of.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
        .join(count_of.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr(f"cast({scale} as decimal(19, 0)) * cast(a as decimal(19, 0)) div (l + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    )
    inner = F.explode(F.expr("flatten(transform(sequence(2, length - 1), k -> transform(sequence(1, length - k + 1), i -> array_join(slice(words, i, k), ' '))))"))
    longer = phrases.where("length > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained)
    )
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    sliced = free.withColumn("slice", F.pmod(F.xxhash64("phrase"), F.lit(TOP_SLICES)))
    best = sliced.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "slice").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(in_lang, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
