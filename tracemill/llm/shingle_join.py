"""Groups of documents whose sets of word n-grams are alike, by a join over prefix trees.

Every document is a set of shingles in one global order, from rare to common. Two sets that are similar
enough share some of their rarest shingles, so the sets under one such shingle meet in a group. Each group
is stored as a prefix tree, common shingles first, in which near copies share long paths. A set runs down the tree once
for all sets below a node, and leaves a subtree when the shingles still to come cannot make up the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.llm import word_hashes as wh
from tracemill.llm.components import connected_components
from tracemill.llm.prefix_tree import spanning_links
from tracemill.llm.shared import numbered, stored

SLOT_BITS = 18  # shingles are counted in 2**SLOT_BITS slots of their hash, which tells common ones from rare ones
MARK_BITS = 27  # size of the table that marks shingles under which several sets meet; they may share a bit
GROUP_SHINGLES = 500_000  # shingles of the sets that one prefix tree holds
BROADCAST_DOCS = 300_000  # a table of up to so many documents is sent to every task, so that sets aren't shuffled
BROADCAST_IDS = 2_000_000  # the same for a table that holds nothing but their numbers
SLICE_BYTES = 1 << 20  # of texts or sets that a task works on at once; the arrays made for them take many times as much
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT_SHIFT = np.uint64(64 - SLOT_BITS)
_LOW = np.uint64((1 << 56) - 1)

Sets = list[np.ndarray]


def shingle_sets(texts: pa.Array, words: int) -> Sets:
    """Distinct shingle hashes of each text.

    ASCII letters are lower-cased and words lie between ASCII white space. A text of fewer words is one
    shingle, one without words has none.
    """
    data, starts = wh.text_buffer(texts)
    begin, end = wh.word_spans(data, starts)
    hashes = np.concatenate((wh.span_hashes(data, begin, end), np.zeros(words, dtype=np.uint64)))
    total = hashes[: len(begin)]
    for i in range(1, words):
        total = wh.mix(total * _STEP + hashes[i : i + len(begin)])
    first = np.searchsorted(begin, starts).tolist()
    return [_one_shingle(hashes[a:b]) if 0 < b - a < words else np.unique(total[a : max(a, b - words + 1)]) for a, b in zip(first, first[1:])]


def _one_shingle(hashes: np.ndarray) -> np.ndarray:
    total = hashes[:1]
    for word in hashes[1:]:
        total = wh.mix(total * _STEP + word)
    return total


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc``, the size ``n`` of its set, a 128-bit ``digest`` of it, null for an empty set, and its ``shingles``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for batch in batches:
            for a, b in wh.slices_by_size(batch.column("text"), SLICE_BYTES):
                packed = [s.tobytes() for s in shingle_sets(batch.column("text")[a:b], words)]
                digests = [xxhash.xxh3_128_digest(s) if s else None for s in packed]
                sizes = pa.array([len(s) // 8 for s in packed], pa.int64())
                columns = [batch.column("doc")[a:b], sizes, pa.array(digests, pa.binary()), pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "n", "digest", "shingles"])

    return docs.mapInArrow(found, "doc long, n long, digest binary, shingles binary")


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Sets]]:
    """Slices of the batches with the sets in their column ``shingles``."""
    for batch in batches:
        for a, b in wh.slices_by_size(batch.column("shingles"), SLICE_BYTES):
            part = batch.slice(a, b - a)
            yield part, [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in part.column("shingles")]


def _rarity(docs: DataFrame) -> np.ndarray:
    """How many shingles each hash slot has, in powers of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for _, sets in _with_sets(batches):
            slots += np.bincount((np.concatenate(sets) >> _SLOT_SHIFT).astype(np.int64), minlength=len(slots))
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], names=["slot", "n"])

    found = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    classes = np.zeros(1 << SLOT_BITS, dtype=np.uint8)  # as many rows come back at most
    classes[found.column("slot").to_numpy()] = np.frexp(found.column("n").to_numpy().astype(float))[1]
    return classes


def _in_order(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """A set as ascending numbers, from shingles of rare slots to those of common ones."""
    classes = rarity[(shingles >> _SLOT_SHIFT).astype(np.int64)].astype(np.uint64)
    return np.sort((classes << np.uint64(56)) | (wh.mix(shingles) & _LOW))


def _short(shingles: np.ndarray) -> np.ndarray:
    """32 bits of each shingle, enough to find most that stand alone; the upper MARK_BITS are its slot."""
    return (wh.mix(shingles) >> np.uint64(32)).astype(np.uint32)


def _slot(short: np.ndarray) -> np.ndarray:
    return short >> np.uint32(32 - MARK_BITS)


def _overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares at least with any similar one, which is also the size of the smallest of these."""
    return -(-n * percent // 100)


def _shared_of_rarest(n: int, percent: int) -> int:
    """How many shingles two sets of ``n`` share at least among the rarest of each; see ``_rarest``."""
    return 1 + (_overlap(n, percent) - 1) // 8


def _rarest(docs: DataFrame, percent: int, rarity: np.ndarray, marks: np.ndarray | None) -> DataFrame:
    """The rarest shingles of each set, in such number that similar sets share several of them, as ``short`` hashes.

    With ``marks``, whole as ``shingle``, but only those whose slot is marked, each with its ``doc``, the size ``n`` of the set and the number
    ``least`` of them that any similar set has too. Sets with fewer marked ones are left out, as nothing is similar to them.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _with_sets(batches):
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            # A similar set lacks at most n - overlap shingles, so it has all but that many of any selection.
            counts = [n - _overlap(n, percent) + _shared_of_rarest(n, percent) if n else 0 for n in sizes.tolist()]
            shingles = np.concatenate([_in_order(s, rarity)[:c] for s, c in zip(sets, counts)])
            if marks is None:
                yield pa.RecordBatch.from_arrays([pa.array(_short(shingles).view(np.int32))], names=["short"])
                continue
            of = np.repeat(np.arange(len(sets)), counts)
            slots = _slot(_short(shingles))
            kept = (marks[slots >> np.uint32(3)] >> (slots & np.uint32(7)).astype(np.uint8)) & 1 == 1
            least = np.array([_shared_of_rarest(_overlap(n, percent), percent) for n in sizes.tolist()], dtype=np.int64)
            kept &= (np.bincount(of[kept], minlength=len(sets)) >= least)[of]
            of = of[kept]
            columns = [pa.array(shingles[kept].view(np.int64)), part.column("doc").take(pa.array(of)), pa.array(sizes[of]), pa.array(least[of])]
            yield pa.RecordBatch.from_arrays(columns, names=["shingle", "doc", "n", "least"])

    return docs.mapInArrow(rarest, "short int" if marks is None else "shingle long, doc long, n long, least long")


def _marks_of_shared(shingles: DataFrame) -> np.ndarray:
    """A table of 2**MARK_BITS bits in which the bit of every repeated ``short`` hash is set."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = _slot(batch.column(0).to_numpy().view(np.uint32)).astype(np.uint64)
            cells, bits = (slots >> np.uint64(6)).astype(np.int32), np.uint64(1) << (slots & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(bits.view(np.int64))], names=["cell", "bits"])

    shared = shingles.groupBy("short").count().where("count > 1").select("short")
    found = shared.mapInArrow(mark, "cell int, bits long").groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(1 << (MARK_BITS - 6), dtype="<i8")  # as many rows come back at most
    table[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint8)


def _led(entries: DataFrame) -> DataFrame:
    """Entries of shingles that several sets have, each with the first of these sets as ``leader``."""
    leaders = entries.groupBy("shingle").agg(F.min("doc").alias("leader"), F.count("*").alias("rows")).where("rows > 1")
    return entries.join(leaders.drop("rows"), "shingle")


def _for_sets(small: DataFrame, most: int) -> DataFrame:
    """A stored table to join texts or sets with, marked for broadcast if it has ``most`` rows or fewer."""
    return F.broadcast(small) if small.count() <= most else small


def _without(docs: DataFrame, copies: DataFrame, name: str) -> DataFrame:
    """``docs`` but for those in ``copies``."""
    return docs.join(_for_sets(stored(copies.select("doc"), name), BROADCAST_IDS), "doc", "left_anti")


def _slices(size: str) -> Column:
    """Into how many slices a group of so many shingles is cut."""
    return F.ceil(F.coalesce(F.col(size), F.lit(0)) / GROUP_SHINGLES + 1e-9).cast("int")


def _slice_of(slices: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc"), slices).cast("int")


def _groups(led: DataFrame) -> DataFrame:
    """The sets under each shared shingle, by their leader: ``leader``, ``doc``, ``n`` and the ``slices`` of the group.

    All shingles with one leader make one group, so near copies meet in few groups and not once for every shingle.
    Sets that share fewer than the ``least`` shingles with others drop out. The rest leave the groups that they are in
    for their fewest shingles, together under half of that number: even if two similar sets do so, one group is left in
    which they meet.
    """
    members = led.groupBy("leader", "doc", "n", "least").agg(F.count("*").alias("rows"))
    of_doc = Window.partitionBy("doc")
    upwards = of_doc.orderBy("rows", "leader").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {"up_to": F.sum("rows").over(upwards), "total": F.sum("rows").over(of_doc)}
    members = members.withColumns(sums).where("total >= least and 2 * up_to >= least").select("leader", "doc", "n")
    members = stored(members, "set-groups")
    sizes = members.groupBy("leader").agg(F.sum("n").alias("size"), F.count("*").alias("sets")).where("sets > 1")
    return stored(members.join(sizes.select("leader", _slices("size").alias("slices")), "leader"), "sized-groups")


def _tree_places(groups: DataFrame) -> DataFrame:
    """The trees that each set of a group joins: one for each slice of a large group, the leader being in all of them."""
    everywhere = F.when(F.col("doc") == F.col("leader"), F.sequence(F.lit(0), F.col("slices") - 1))
    slices = F.explode(F.coalesce(everywhere, F.array(_slice_of(F.col("slices"), 0))))
    return groups.select("doc", F.col("doc").alias("label"), "leader", slices.alias("i"), F.lit(0).alias("j"))


def _places_of_rest(led: DataFrame, groups: DataFrame, components: DataFrame) -> DataFrame:
    """The trees for the pairs of sets that large groups left apart.

    Under a shingle, only sets of different components still have to meet. All but those of its largest component
    lead the new groups. These are cut both ways, so that each of the others meets every set of the group once.
    """
    large = stored(groups.where("slices > 1").select("leader").distinct(), "large-groups")
    known = led.join(large, "leader", "left_semi").drop("leader").join(
        components.select(F.col("node").alias("doc"), "component"), "doc", "left"
    )
    known = stored(known.withColumn("label", F.coalesce("component", "doc")).drop("component"), "labelled-sets")
    parts = known.groupBy("shingle", "label").agg(F.count("*").alias("rows"), F.min("doc").alias("first"))
    largest = parts.groupBy("shingle").agg(F.max(F.struct("rows", "label")).alias("top"), F.count("*").alias("parts"))
    apart = largest.where("parts > 1").select("shingle", F.col("top.label").alias("top"))
    leaders = parts.join(apart, "shingle").where("label <> top").groupBy("shingle", "top").agg(F.min("first").alias("leader"))
    members = known.join(leaders, "shingle").groupBy("leader", "doc", "label", "n").agg(F.max(F.col("label") != F.col("top")).alias("few"))
    members = stored(members, "rest-groups")
    sizes = members.groupBy("leader").agg(F.sum("n").alias("all"), F.sum(F.when(F.col("few"), F.col("n"))).alias("part"))
    cut = members.join(sizes.select("leader", _slices("all").alias("rows"), _slices("part").alias("columns")), "leader")

    def span(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    as_any = F.transform(span("columns"), lambda j: F.struct(_slice_of(F.col("rows"), 0).alias("i"), j.alias("j")))
    as_few = F.transform(span("rows"), lambda i: F.struct(i.alias("i"), _slice_of(F.col("columns"), 1).alias("j")))
    trees = F.when(F.col("few"), F.array_union(as_any, as_few)).otherwise(as_any)
    return cut.select("doc", "label", "leader", F.explode(trees).alias("tree")).select("doc", "label", "leader", "tree.*")


def _links(docs: DataFrame, places: DataFrame, percent: int, rarity: np.ndarray) -> DataFrame:
    """Links ``a``, ``b`` between similar sets that meet in a tree, as few as connect them."""

    def ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _with_sets(batches):
            columns = [part.column(c) for c in ("doc", "label", "trees")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([_in_order(s, rarity).tobytes() for s in sets], pa.binary())],
                names=["doc", "label", "trees", "shingles"],
            )

    def link(tree: pa.Table) -> pa.Table:
        docs, labels = (tree.column(c).to_numpy() for c in ("doc", "label"))
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in tree.column("shingles")]
        found = np.array(spanning_links(sets, labels, percent), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": docs[found[:, 0]], "b": docs[found[:, 1]]})

    trees = "array<struct<leader:long,i:int,j:int>>"
    by_doc = places.groupBy("doc", "label").agg(F.collect_list(F.struct("leader", "i", "j")).alias("trees"))
    wanted = docs.join(_for_sets(stored(by_doc, "tree-places"), BROADCAST_DOCS), "doc").select("doc", "shingles", "label", "trees")
    sets = wanted.mapInArrow(ordered, f"doc long, label long, trees {trees}, shingles binary")
    members = sets.select("doc", "label", "shingles", F.explode("trees").alias("tree")).select("doc", "label", "shingles", "tree.*")
    return members.groupBy("leader", "i", "j").applyInArrow(link, "a long, b long")


def linked_sets(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Connected components of similar sets: ``node`` and ``component``, for sets that are linked at all.

    ``docs`` has a unique ``doc`` and its ``shingles``, different ones in every row. It is read several times.
    """
    rarity = _rarity(docs)
    marks = _marks_of_shared(_rarest(docs, percent, rarity, None))
    led = stored(_led(stored(_rarest(docs, percent, rarity, marks), "marked-shingles")), "shared-shingles")
    groups = _groups(led)
    links = stored(_links(docs, _tree_places(groups), percent, rarity), "set-links")
    components = connected_components(links)
    rest = _links(docs, _places_of_rest(led, groups, components), percent, rarity)
    return connected_components(links.unionByName(rest))


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, also through others.

    A set holds the distinct runs of ``words`` words; see ``shingle_sets``. Returns one row per document: the
    key, ``n_shingles`` and ``component``, the smallest key that can be reached. Documents without words are
    linked with nothing. Keys are integers; repeated ones keep their rows, and a null key is a component's
    smallest only if it has no other.
    """
    rows = numbered(docs.select(key, text), key).select(F.col(key).alias("key"), F.col("_doc").alias("doc"), F.col(text).alias("text"))
    # One document stands for all that have its text, so that words are read once for every text.
    texts = stored(rows.select("key", "doc", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("text")), "text-digests")
    different = texts.groupBy("text").agg(F.min("doc").alias("first"), F.min("key").alias("key"), F.count("*").alias("rows"))
    different = stored(different, "different-texts")
    copies = texts.join(different.where("rows > 1").select("text", "first"), "text").where("doc <> first")
    sets = stored(_sets(_without(rows.select("doc", "text"), copies, "copied-texts"), words), "shingle-sets")
    # Of these, one stands for all that have its set.
    digests = different.drop("rows").join(sets.drop("shingles"), F.col("first") == F.col("doc"))
    digests = stored(digests.select("text", "key", "doc", "n", "digest"), "set-digests")
    equal = digests.where("digest is not null").groupBy("digest").agg(
        F.min("doc").alias("node"), F.min("key").alias("key"), F.count("*").alias("rows")
    )
    equal = stored(equal, "different-sets")
    copies = digests.join(equal.where("rows > 1"), "digest").where("doc <> node")
    once = _without(sets.where("digest is not null").select("doc", "shingles"), copies, "copied-sets")
    groups = equal.join(linked_sets(once, percent), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("key").alias("smallest"))
    named = groups.join(smallest, "component").select("digest", "smallest")
    named = digests.select("text", "n", "digest").join(named, "digest", "left")
    return texts.join(named, "text").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("smallest", "key").alias("component")
    )
