"""Removal of lines that repeat, exactly or nearly, a line further up in the corpus.

Two lines match when the Jaccard similarity of their word sets reaches a threshold. The
matches are found with a set-similarity join: words are ordered from rare to common, each
line is indexed under the first few of its words only, and length, position and parity
filters leave few pairs to verify on the words themselves.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemill.llm.shared import numbered, stored

COUNT_SLOTS = 1 << 16
#: Lines of at least this many words have 128 parity bits, as 64 say little about them.
WIDE_WORDS = 90
#: Lookup tables of up to this many rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
_LINE = ["doc", "line"]
_AT = [*_LINE, "n", "i", "parity", "parity2"]


def _split(text: Column) -> Column:
    """Words between ASCII white space, as they are written; the array may hold empty words."""
    other = "\t\n\r\f\v"
    found = reduce(or_, [text.contains(c) for c in other])
    plain = F.when(found, F.translate(text, other, " " * len(other))).otherwise(text)
    return F.split(plain, " ")


def words_in(line: Column) -> Column:
    """Distinct lower-cased words of a line."""
    return F.array_remove(F.array_distinct(F.transform(_split(line), F.lower)), "")


def _word_hashes(line: Column) -> Column:
    """Hashes of the distinct lower-cased words of a line."""
    # Single words are lower-cased faster than whole lines, as most of them are plain ASCII.
    hashes = F.transform(_split(line), lambda w: F.xxhash64(F.lower(w)))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _lookup(small: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if its size allows that."""
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def _first_of_several(rows: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """The smallest ``columns`` as ``first``, for each value of ``by`` that several rows have.

    Rows are combined before the shuffle, so a value that a large part of them has stays cheap.
    """
    found = rows.groupBy(*by).agg(F.min(F.struct(*columns)).alias("first"), F.count("*").alias("rows"))
    return found.where("rows > 1").drop("rows")


def _rarity(docs: DataFrame) -> Column:
    """Array of word counts, in powers of two, by the words' hash slots over all texts.

    Any fixed order of the words gives exact results; from rare to common is the fast one. So words next
    to a line break or tab may count as one here.
    """
    words = docs.select(F.explode(F.split("text", " ")).alias("word"))
    slots = words.groupBy(F.xxhash64(F.lower("word")).bitwiseAND(COUNT_SLOTS - 1).cast("int").alias("slot")).count()
    classes = [0] * COUNT_SLOTS
    for slot, bits in slots.select("slot", F.length(F.bin("count"))).collect():  # at most COUNT_SLOTS rows
        classes[slot] = bits
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<tinyint>")


def _indexed_lines(docs: DataFrame, lines: DataFrame, threshold: float, min_words: int) -> DataFrame:
    """Every line with what the join needs to know of it; ``repeated`` marks all but the first of a word sequence.

    ``index`` holds the words, as hashes below their count, that a similar line must share one of: the
    rarest, and one more than the words it may miss. ``parity`` has a bit for each of 64 word classes of
    which the line holds an odd number; two sets differ by at least as many words as their parities do in
    bits. Long lines have one parity for each half of all words, the second in ``parity2``. Lines of fewer than ``min_words`` words never count as repeated and have no index.
    """
    rarity = _rarity(docs)
    low = (1 << 40) - 1

    def ranked(word: Column) -> Column:
        count = F.get(rarity, word.bitwiseAND(COUNT_SLOTS - 1).cast("int")).cast("long")
        return F.shiftleft(count, 40).bitwiseOR(word.bitwiseAND(low))

    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")

    def parity(words: Column) -> Column:
        def flip(bits: Column, word: Column) -> Column:
            return bits.bitwiseXOR(F.call_function("shiftleft", one, word.bitwiseAND(63).cast("int")))

        return F.aggregate(words, zero, flip)

    def half(which: int) -> Column:
        return F.filter("words", lambda w: w.bitwiseAND(1 << 20) == which << 20)

    n = F.size("words")
    keyed = lines.select(*_LINE, _word_hashes(F.col("content")).alias("words")).select(
        *_LINE,
        F.when(n >= min_words, F.xxhash64("words")).alias("k1"),
        F.when(n >= min_words, F.xxhash64(F.lit(1), "words")).alias("k2"),
        n.alias("n"),
        F.when(n < WIDE_WORDS, parity(F.col("words"))).otherwise(parity(half(0))).alias("parity"),
        F.when(n >= WIDE_WORDS, parity(half(1))).otherwise(zero).alias("parity2"),
        F.when(
            n >= min_words,
            F.slice(F.sort_array(F.transform("words", ranked)), F.lit(1), (n - F.ceil(n * threshold - 1e-9) + 1).cast("int")),
        ).alias("index"),
    )
    keyed = stored(keyed, "keyed-lines")
    firsts = stored(_first_of_several(keyed.where("k1 is not null"), ["k1", "k2"], _LINE), "first-lines")
    repeated = F.coalesce(F.struct(*_LINE) > F.col("first"), F.lit(False))
    marked = keyed.join(_lookup(firsts), ["k1", "k2"], "left").withColumn("repeated", repeated)
    return marked.drop("k1", "k2", "first").withColumn("index", F.when(~F.col("repeated"), F.col("index")))


def _may_match(x: Column, y: Column, threshold: float) -> Column:
    """Whether the length, position and parity filters let lines ``x`` and ``y`` match.

    This runs for every pair under an index word, so it is kept short: the words that the two lines can
    share at most, by position and by parity, are held against the number they must share.
    """
    both = x["n"] + y["n"]
    first = x["parity"].bitwiseXOR(y["parity"])
    second = x["parity2"].bitwiseXOR(y["parity2"])
    # Both halves together give the parity of all words, which is all that a short line has.
    differing = F.when(
        F.least(x["n"], y["n"]) >= WIDE_WORDS, F.bit_count(first) + F.bit_count(second)
    ).otherwise(F.bit_count(first.bitwiseXOR(second)))
    shared = F.least(x["n"], y["n"], x["n"] - x["i"], y["n"] - y["i"], F.shiftright(both - differing, 1))
    return shared >= both * (threshold / (1 + threshold)) - 1e-9


def _with_first_of_word(entries: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``x``, ``y`` of the earliest line under an index word and each later one that may match it."""
    firsts = stored(_first_of_several(entries, ["word"], _AT), "first-of-words")
    later = F.struct(*_LINE) > F.struct("first.doc", "first.line")
    pairs = entries.join(_lookup(firsts), "word").where(later).select(F.col("first").alias("x"), F.struct(*_AT).alias("y"))
    return pairs.where(_may_match(F.col("x"), F.col("y"), threshold))


def _under_same_word(earlier: DataFrame, later: DataFrame, threshold: float) -> DataFrame:
    """All pairs of a line ``x`` of ``earlier`` and one further down, ``y`` of ``later``, that share an index word and may match."""
    x, y = earlier.alias("x"), later.alias("y")

    def side(name: str) -> dict[str, Column]:
        return {c: F.col(f"{name}.{c}") for c in _AT}

    in_order = F.struct("x.doc", "x.line") < F.struct("y.doc", "y.line")
    pairs = x.join(y, (F.col("x.word") == F.col("y.word")) & _may_match(side("x"), side("y"), threshold) & in_order)
    return pairs.select(*[F.struct(*[F.col(f"{c}.{k}") for k in _LINE]).alias(c) for c in ("x", "y")])


def _verified(candidates: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """The later lines (``doc``, ``line``) of the pairs ``x``, ``y`` whose words are similar enough."""
    place = [F.struct(F.col(f"{c}.doc"), F.col(f"{c}.line")).alias(c) for c in ("x", "y")]
    pairs = stored(candidates.select(*place).distinct(), "line-pairs")
    ends = stored(pairs.select(F.explode(F.array("x", "y")).alias("at")).distinct().select("at.*"), "pair-ends")
    texts = stored(
        lines.join(_lookup(ends), _LINE, "left_semi").select(F.struct(*_LINE).alias("at"), "content"), "pair-lines"
    )
    similar = (
        pairs.join(texts.select(F.col("at").alias("x"), F.col("content").alias("a")), "x")
        .join(texts.select(F.col("at").alias("y"), F.col("content").alias("b")), "y")
        .select("y", words_in(F.col("a")).alias("a"), words_in(F.col("b")).alias("b"))
        .where(F.size(F.array_intersect("a", "b")) >= F.size(F.array_union("a", "b")) * threshold - 1e-9)
    )
    return stored(similar.select("y.doc", "y.line").distinct(), "line-matches")


def repeated_lines(
    docs: DataFrame, threshold: float = 0.8, min_words: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc`` and ``line`` (from 0) of the lines that repeat an earlier one; see ``dedup_lines``.

    Keys must be unique and not null here, as they tell the lines apart.
    The first pass compares each line with the earliest line under each of its index words only.
    That settles groups of many near copies at a cost that grows with the group, not with its square;
    the second pass compares the lines that are left with all earlier ones, those of the first pass included.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    lines = docs.select("doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    indexed = stored(_indexed_lines(docs, lines, threshold, min_words), "indexed-lines")

    def entries(of: DataFrame) -> DataFrame:
        return of.select(*[c for c in _AT if c != "i"], F.posexplode("index").alias("i", "word"))

    near = _verified(_with_first_of_word(entries(indexed), threshold), lines, threshold)
    once, found = indexed.where("not repeated"), _lookup(near)
    left, gone = (entries(once.join(found, _LINE, how)) for how in ("left_anti", "left_semi"))
    # Two joins, as lines that are gone need not meet each other; both read the same shuffle of the lines left.
    pairs = _under_same_word(left, left, threshold).unionByName(_under_same_word(gone, left, threshold))
    matched = _verified(pairs, lines, threshold)
    return indexed.where("repeated").select(*_LINE).unionByName(near).unionByName(matched)


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, min_words: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one.

    Earlier means a smaller key, or further up in the same text. Two lines match when the Jaccard
    similarity of their sets of lower-cased words is at least ``threshold``. A line is removed exactly if it
    matches an earlier line of the corpus, whether that one stays or not. Lines of fewer than
    ``min_words`` distinct words always stay, by default only blank ones; so does every document, if with an
    empty text. Null texts
    stay null. Adds ``n_lines`` and ``n_removed``; columns of these names are replaced. Keys may be null,
    which is before all others, or repeated: each row is a document of its own.
    """
    docs = numbered(docs, key)
    repeated = repeated_lines(docs, threshold, min_words, "_doc", text)
    by_doc = stored(repeated.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("line").alias("_gone")), "repeated-lines")
    names = [c for c in docs.columns if c not in ("_doc", "n_lines", "n_removed")]
    n_lines = F.coalesce(F.size(F.split(text, "\n")), F.lit(0))

    def without_gone(lines: Column) -> Column:
        stay = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # The outer transform splits each text once, not once for every line.
    rebuilt = F.get(F.transform(F.array(F.split(text, "\n")), without_gone), 0)
    return (
        docs.select("_doc", *names)
        .join(_lookup(by_doc), "_doc", "left")
        .withColumns(
            {
                "n_lines": n_lines,
                "n_removed": F.coalesce(F.size("_gone"), F.lit(0)),
                text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(rebuilt),
            }
        )
        .select(*names, "n_lines", "n_removed")
    )
