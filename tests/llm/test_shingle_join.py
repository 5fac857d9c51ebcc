"""The prefix-tree join against comparing all pairs; all texts are made up for the tests."""

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tracemill.llm import prefix_tree, queries, shingle_join


def _sets(text, words=5):
    found = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def _components(sets, percent):
    """Smallest index reachable from each set by links between similar ones."""
    parent = list(range(len(sets)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return [root(i) for i in range(len(sets))]


def _edited(rng, words, text, edits):
    parts = text.split(" ")
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = rng.choice(words)
    return " ".join(parts)


@pytest.mark.parametrize("seed", range(4))
def test_tree_links_connect_what_all_pairs_do(seed):
    rng = np.random.default_rng(seed)
    base = [np.sort(rng.choice(60, size=rng.integers(1, 30), replace=False)) for _ in range(12)]
    sets = {tuple(s.tolist()) for s in base}
    for _ in range(150):
        old = set(base[rng.integers(len(base))].tolist())
        for _ in range(rng.integers(1, 4)):
            old ^= {int(rng.integers(60))}
        if old:
            sets.add(tuple(sorted(old)))
    sets = list(sets)
    links = prefix_tree.spanning_links([np.array(s, dtype=np.uint64) for s in sets], np.arange(len(sets)), 80)
    parent = list(range(len(sets)))
    for a, b in links:
        assert 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))
        x, y = sorted((parent[a], parent[b]))
        assert x != y  # no link is superfluous
        parent = [x if p == y else p for p in parent]
    assert parent == _components([set(s) for s in sets], 80)


@pytest.mark.parametrize("group_shingles", [500_000, 400])
def test_components_equal_all_pairs(spark, monkeypatch, group_shingles):
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", group_shingles)
    monkeypatch.setattr(shingle_join, "MARK_BITS", 12)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    plain = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))  # stands in many texts that are else different
    texts = plain + [f"{passage} {' '.join(rng.choices(words, k=rng.randint(3, 40)))}" for _ in range(40)]
    texts += [_edited(rng, words, plain[i % 7], rng.randint(0, 3)) for i in range(120)]
    texts += [None, "", " \n ", "One Word", "one\tword", "one word more", "a " * 40_000, "b c " * 20_000, texts[3], texts[3].upper()]
    df = spark.createDataFrame([(i + 5, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, doc string")
    got = {r["doc_id"]: (r["n_shingles"], r["component"]) for r in shingle_join.similar_documents(df).collect()}
    sets = [_sets(t) for t in texts]
    assert got == {i + 5: (len(s), c + 5) for i, (s, c) in enumerate(zip(sets, _components(sets, 80)))}


def test_null_and_repeated_keys_and_no_rows(spark):
    text = "the same nine words stand in all of these"
    df = spark.createDataFrame([(None, text), (7, text), (7, text), (3, "others"), (None, "alone")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component"] or 0) for r in shingle_join.similar_documents(df).collect())
    assert got == [(0, 0), (0, 7), (3, 3), (7, 7), (7, 7)]
    assert shingle_join.similar_documents(df.limit(0)).collect() == []


def test_table_of_linked_documents(spark, tmp_path):
    df = spark.createDataFrame([(2, "a b c d e f"), (9, "A b c d e f"), (4, None)], "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.linked_documents(spark, str(tmp_path))
    assert out.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint")]
    assert sorted(map(tuple, out.collect())) == [(2, 2, 2), (4, 0, 4), (9, 2, 2)]


def test_words_are_read_once_for_every_text(spark, monkeypatch):
    read = spark.sparkContext.accumulator(0)
    whole = shingle_join.shingle_sets

    def counted(texts, words):
        read.add(len(texts))
        return whole(texts, words)

    monkeypatch.setattr(shingle_join, "shingle_sets", counted)
    texts = ["one text that stands here many times"] * 30 + ["another one that stands here only once", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component"] for r in shingle_join.similar_documents(df).collect()}
    assert got == {i: 0 if i < 30 else i for i in range(33)}
    assert read.value == 3


def test_sets_of_a_large_batch_are_made_in_little_memory():
    class Docs:
        def mapInArrow(self, function, schema):
            return function

    batch = pa.RecordBatch.from_pydict({"doc": range(8000), "text": ["one of many words " * 60] * 8000})
    tracemalloc.start()
    rows = sum(part.num_rows for part in shingle_join._sets(Docs(), 5)([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 8000 and peak < 40 << 20, peak >> 20
