"""Benchmark passages inside documents, found with a Wu-Manber search over words.

Every run of ``window_words`` consecutive words of a test item is a search string; a
shorter item is one string of its own length. The search looks at the last two words of
its window: a shift table says how far the window may move on, and where it may not move,
a bucket picked by those two words and narrowed by the first word holds the few strings
that are then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Test texts broadcast at once; a larger test set is searched in several passes.
BATCH_BYTES = 16 << 20

_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of anything beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_TO_WORDS).split()


class PatternSet:
    """Search strings of one length with their shift table and buckets."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.strings: dict[tuple[bytes, ...], set[str]] = {}
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[bytes, ...]]]] = {}

    def add(self, words: tuple[bytes, ...], item: str | None) -> None:
        known = words in self.strings
        items = self.strings.setdefault(words, set())
        if item is not None:
            items.add(item)
        if known:
            return
        for end in range(self.block, self.length + 1):
            block = words[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.buckets.setdefault(words[-self.block :], {}).setdefault(words[0], []).append(words)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """End position and items of every occurrence in a list of words."""
        shift, length, block = self.shift.get, self.length, self.block
        jump = length - block + 1
        end, n = length, len(words)
        while end <= n:
            last = (words[end - 2], words[end - 1]) if block == 2 else (words[end - 1],)
            move = shift(last, jump)
            if move:
                end += move
                continue
            found = tuple(words[end - length : end])
            for string in self.buckets[last].get(found[0], ()):
                if string == found:
                    yield end, self.strings[string]
            end += 1


def pattern_sets(items: list[tuple[str | None, str | None]], window_words: int) -> list[PatternSet]:
    """The search strings of (item id, text) pairs, grouped by length."""
    sets: dict[int, PatternSet] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window_words, len(words))
        if length:
            patterns = sets.setdefault(length, PatternSet(length))
            for i in range(len(words) - length + 1):
                patterns.add(tuple(words[i : i + length]), item)
    return list(sets.values())


def _covered(ends: list[tuple[int, int]]) -> int:
    """Positions inside any (begin, end) span."""
    total, reached = 0, 0
    for begin, end in sorted(ends):
        total += max(0, end - max(begin, reached))
        reached = max(reached, end)
    return total


def _passage_search(items: list[tuple[str | None, str | None]], window_words: int):
    """A pandas function that searches texts for one batch of test items."""
    ready: list[list[PatternSet]] = []

    def search(texts: pd.Series) -> pd.DataFrame:
        if not ready:
            ready.append(pattern_sets(items, window_words))
        rows = []
        for text in texts:
            words = words_of(text)
            spans, hit = set(), set()
            for patterns in ready[0]:
                for end, names in patterns.search(words):
                    spans.add((end - patterns.length, end))
                    hit |= names
            rows.append((len(words), [{"begin": a, "end": b} for a, b in sorted(spans)], sorted(hit)))
        return pd.DataFrame(rows, columns=["n_words", "hit_spans", "hit_items"])

    return F.pandas_udf(search, "n_words long, hit_spans array<struct<begin: int, end: int>>, hit_items array<string>")


def find_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, text: str = "text", batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """``docs`` with what they share with the test items, which have ``item_id`` and ``text``.

    Adds ``n_words``, ``hit_spans`` (word positions, end exclusive, of each occurrence) and
    ``hit_items`` (ids as text, sorted). Null or wordless documents and items have no words and
    no hits; an item without id marks words but is not listed. Columns of these names are replaced.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = -(-size // batch_bytes) or 1
    found = []
    for batch in range(n_batches):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n_batches)) == batch)
        items = [tuple(r) for r in part.select(F.col("item_id").cast("string"), "text").distinct().collect()]
        found.append(_passage_search(items, window_words)(F.col(text)))
    names = [f"_found_{i}" for i in range(n_batches)]
    searched = docs.drop("n_words", "hit_spans", "hit_items").withColumns(dict(zip(names, found)))

    def merged(field: str) -> Column:
        return F.array_sort(F.array_distinct(F.concat(*[F.col(f"{n}.{field}") for n in names])))

    return searched.withColumns(
        {"n_words": F.col("_found_0.n_words"), "hit_spans": merged("hit_spans"), "hit_items": merged("hit_items")}
    ).drop(*names)


def hit_words() -> Column:
    """Number of words inside any of a row's ``hit_spans``, which are sorted by begin."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reached"))

    def extend(state: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], state["reached"]))
        return F.struct(
            (state["total"] + fresh).alias("total"), F.greatest(state["reached"], span["end"]).alias("reached")
        )

    return F.aggregate("hit_spans", start, extend, lambda state: state["total"]).cast("long")


def contaminated(one_in: int = 20) -> Column:
    """Whether benchmark passages cover at least one in so many words of a document, and any at all."""
    return (hit_words() > 0) & (one_in * hit_words() >= F.col("n_words"))
