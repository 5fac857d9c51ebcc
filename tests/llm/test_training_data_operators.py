"""The training-data operators against brute force, exact round trips or held-out accuracy on small rows.

All texts here are made up for the tests.
"""

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tracemill.llm import (
    bpe, components, contamination, kneser_ney, line_dedup, quality, sharding, simhash, token_files, top_k_search,
    toxicity,
)
from tracemill.llm.queries import FREE_ID, rank_file
from tracemill.llm.shared import new_folder, stored

WORDS = "river stone lantern market quiet copper window garden thunder velvet harbor meadow".split()


def texts(seed, n, words=WORDS, length=(0, 40)):
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=rng.randint(*length))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and blank texts, repeated rows, one very long text, and columns with names the operators use."""
    rows = [None, "", "  \n\t ", "One river ran.", "One river ran.", "x" * 50_000, "river stone\n" * 20_000]
    rows += texts(1, 30)
    data = [(i, t, "n_tokens", i) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, score string, n_words int")


# --- exact top-k search


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=6).round(1).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(20)]  # ties
    vectors += [(400, None), (401, [None] * 6), (402, [math.nan] * 6), (403, [1.0, 2.0]), (404, []), (None, [9.0] * 6)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in top_k_search.top_k(df, F.col("vec_id") % 10 == 0, k=4).collect()}
    usable = {i: [math.floor(256 * x) for x in v] for i, v in vectors if i is not None and i not in (400, 401, 402)}
    want = set()
    for q in (i for i in usable if i % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:4], 1)}
    assert got == want


def test_top_k_of_few_or_no_rows(spark):
    schema = "vec_id long, embedding array<float>, score int"
    assert top_k_search.top_k(spark.createDataFrame([], schema), F.lit(True), k=3).count() == 0
    two = spark.createDataFrame([(1, [1.0], 0), (2, [2.0], 0)], schema)
    assert sorted(map(tuple, top_k_search.top_k(two, F.lit(True), k=3).collect())) == [(1, 1, 2, 131072), (2, 1, 1, 131072)]


# --- byte-level BPE and token files


def test_bpe_equals_the_library_and_round_trips(spark, odd_docs):
    enc = bpe.encoder(rank_file())
    got = bpe.with_decoded_bytes(bpe.with_token_ids(odd_docs, rank_file()), rank_file()).collect()
    assert len(got) == odd_docs.count()
    for row in got:
        assert row["token_ids"] == enc.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]).decode() == (row["text"] or "")


def test_token_ids_of_many_texts_stay_small():
    import tracemalloc

    enc = bpe.encoder(rank_file())
    texts = pa.array([None, ""] + [f"{i} numbers and some words made up for the test " * 20 for i in range(2000)])
    tracemalloc.start()
    ids = bpe.token_lists(enc, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ids[0].as_py() == ids[1].as_py() == [] and ids[2].as_py() == enc.encode_ordinary(texts[2].as_py())
    assert peak < 12 * len(ids.values)


def test_bpe_cuts_long_texts_where_the_pattern_does(monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_CHARS", 4)
    monkeypatch.setattr(bpe, "_GAP", re.compile(f"[{bpe._SPACE}]{{3,}}"))
    enc, rng = bpe.encoder(rank_file()), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice(" \n\t's1aé漢  -") for _ in range(rng.randint(0, 30)))
        assert [i for part in bpe.encode(enc, text) for i in part] == enc.encode_ordinary(text)


def test_bpe_survives_endless_white_space():
    enc = bpe.encoder(rank_file())
    text = " " * 300_000 + "end" + "\n" * 300_000
    ids = [i for part in bpe.encode(enc, text) for i in part]
    assert enc.decode_bytes(ids).decode() == text


@pytest.mark.parametrize("block_bytes", [16, 1 << 20])
def test_token_files_give_back_every_length(spark, odd_docs, block_bytes):
    folder = new_folder(spark, "test-tokens")
    index = token_files.write_token_files(odd_docs.where("doc_id not in (5, 6)"), folder, rank_file(), FREE_ID)
    blocks = token_files.token_file_blocks(spark, folder, block_bytes)
    counts = token_files.count_tokens(blocks, folder, FREE_ID, block_bytes=block_bytes)
    got = {r["doc_id"]: r["n_tokens"] for r in index.join(counts, ["file", "position"]).collect()}
    enc = bpe.encoder(rank_file())
    rows = odd_docs.where("doc_id not in (5, 6)").collect()
    assert got == {r["doc_id"]: len(enc.encode_ordinary(r["text"] or "")) for r in rows}


def test_token_file_without_a_last_separator(spark):
    from tracemill.llm.shared import mounted_path

    folder = new_folder(spark, "test-tokens")
    os.makedirs(mounted_path(folder))
    np.array([7, 7, 1, 1, 7, 7, 7], dtype="<u2").tofile(os.path.join(mounted_path(folder), "a.bin"))
    counts = token_files.count_tokens(token_files.token_file_blocks(spark, folder, 4), folder, 1, block_bytes=4)
    assert sorted((r["position"], r["n_tokens"]) for r in counts.collect()) == [(0, 2), (1, 0), (2, 3)]


# --- line dedup


def _similar(a, b):
    a, b = set(a.lower().split()), set(b.lower().split())
    return len(a & b) >= 0.8 * len(a | b) - 1e-9


@pytest.mark.parametrize("min_words", [1, 5])
def test_line_dedup_removes_only_and_all_later_matches(spark, min_words):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)]
    lines = [" ".join(rng.sample(words, rng.randint(3, 14))) for _ in range(60)]
    near = []
    for line in rng.choices(lines, k=150):
        parts = line.split()
        parts[rng.randrange(len(parts))] = rng.choice(words)
        near.append(" ".join(parts))
    pool = lines + near
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 6)))) for i in range(120)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    gone = [(r["doc"], r["line"]) for r in line_dedup.repeated_lines(df, min_words=min_words).collect()]
    assert len(gone) == len(set(gone))
    every = [(i, n, line) for i, t in docs for n, line in enumerate(t.split("\n"))]
    compared = [x for x in every if len(set(x[2].split())) >= min_words]
    later = {y[:2] for at, y in enumerate(compared) if any(_similar(x[2], y[2]) for x in compared[:at])}
    assert set(gone) == later
    kept = {x[:2] for x in every} - set(gone)
    cleaned = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.dedup_lines(df, min_words=min_words).collect()}
    for i, t in docs:
        stay = [line for n, line in enumerate(t.split("\n")) if (i, n) in kept]
        assert cleaned[i] == ("\n".join(stay), t.count("\n") + 1 - len(stay))
    long_kept = [x for x in every if x[:2] in kept and len(set(x[2].split())) >= min_words]
    for at, (i, n, line) in enumerate(every):
        if (i, n) not in kept:
            assert len(set(line.split())) >= min_words
            assert any(_similar(line, other) for _, _, other in every[:at])
    for (_, _, a), (_, _, b) in itertools.combinations(long_kept, 2):
        assert not _similar(a, b)


def test_line_dedup_keeps_rows_columns_and_short_lines(spark, odd_docs):
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(odd_docs, min_words=5).collect()}
    before = {r["doc_id"]: r for r in odd_docs.collect()}
    assert got.keys() == before.keys()
    assert got[0]["text"] is None and got[0]["n_lines"] == 0
    assert all(got[i]["text"] == before[i]["text"] for i in range(1, 7))
    assert got[3]["score"] == "n_tokens"
    assert line_dedup.dedup_lines(odd_docs.limit(0)).count() == 0


def test_line_dedup_removes_repeats_of_short_and_unspaced_lines(spark):
    lines = ["Read more", "", "the " * 150, "河流和石头在安静的市场里", " \t"]
    df = spark.createDataFrame([(i, "\n".join(lines)) for i in range(2)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(df).collect()}
    assert got == {0: "\n".join(lines), 1: "\n \t"}


def test_line_dedup_never_gathers_all_copies_of_a_line(spark, monkeypatch):
    plans = []

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(line_dedup, "stored", recorded)
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", 0)
    hot = " ".join(WORDS)
    df = spark.createDataFrame([(i, f"{hot}\nw{i}") for i in range(50)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(df).collect()}
    assert got == {i: f"w{i}" if i else f"{hot}\nw0" for i in range(50)}
    assert plans and not any("Window" in plan for plan in plans)


def test_line_dedup_of_repeated_and_null_keys(spark):
    line, other = " ".join(WORDS[:6]), " ".join(WORDS[6:])
    docs = [(7, line, "a"), (7, line, "a"), (None, other, "b"), (None, other, "b"), (8, f"{other}\n{line}", "c")]
    got = line_dedup.dedup_lines(spark.createDataFrame(docs, "doc_id long, text string, lang string"))
    assert got.columns == ["doc_id", "text", "lang", "n_lines", "n_removed"]
    rows = collections.Counter(map(tuple, got.collect()))
    first = {(7, line, "a", 1, 0): 1, (None, other, "b", 1, 0): 1}
    assert rows == first | {(7, "", "a", 1, 1): 1, (None, "", "b", 1, 1): 1, (8, "", "c", 2, 2): 1}


# --- quality


def test_ordinal_model_orders_four_grades(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        grade = i % 4
        good = [rng.choice(WORDS) for _ in range(10 * grade + 5)]
        bad = [rng.choice(["$$$", "!!!", "###"]) for _ in range(30 - 10 * grade + 5)]
        rows.append((i, " ".join(rng.sample(good + bad, len(good + bad))), grade))
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_quality(df.where("doc_id < 400").select("doc_id", "text"), df, "grade")
    assert list(model.thresholds) == sorted(model.thresholds)
    held = quality.score_quality(df.where("doc_id >= 400"), model, reach=2).collect()
    assert np.mean([round(r["expected_grade"]) == r["grade"] for r in held]) > 0.85
    assert np.mean([(r["reach_probability"] >= 0.5) == (r["grade"] >= 2) for r in held]) > 0.9


def test_quality_without_ratings_or_with_one_grade(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    one = spark.createDataFrame([(3, 1), (4, None)], "doc_id long, quality int")
    for ratings, grade in ((none, 0.0), (one, 1.0)):
        scored = quality.score_quality(odd_docs, quality.fit_quality(odd_docs, ratings), reach=1).collect()
        assert {(r["expected_grade"], r["reach_probability"]) for r in scored} == {(grade, grade)}
        assert len(scored) == odd_docs.count()


# --- SimHash


def _fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    got = {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in simhash.fingerprints(odd_docs, 3).collect()}
    assert got == {r["doc_id"]: _fingerprint(r["text"], 3) for r in odd_docs.collect()}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_linked_fingerprints_equal_brute_force(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(40):
        base = rng.getrandbits(64)
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(5)}
    nodes = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(sorted(prints))]
    df = spark.createDataFrame(nodes, "node long, fingerprint long")
    got = {tuple(r) for r in simhash.linked_pairs(df, max_bits).collect()}
    near = lambda x, y: ((x ^ y) % (1 << 64)).bit_count() <= max_bits
    assert got == {(a, b) for (a, x), (b, y) in itertools.combinations(nodes, 2) if near(x, y)}


def test_linked_fingerprints_never_pass_the_index_through_the_driver(spark, tmp_path, capsys):
    spark.range(50).selectExpr("id as node", "xxhash64(id) as fingerprint").write.parquet(f"{tmp_path}/prints")
    simhash.linked_pairs(spark.read.parquet(f"{tmp_path}/prints"), max_bits=2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, None), (3, 2), (2, 3)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    want = {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 130)} | {2: 2, 3: 2}
    assert got == want
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_keep_every_row(spark, odd_docs):
    got = {r["doc_id"]: r["component"] for r in simhash.near_duplicates(odd_docs).collect()}
    assert len(got) == odd_docs.count()
    assert [got[i] for i in range(5)] == [0, 0, 0, 3, 3]


def test_pipeline_keeps_one_of_each_group_with_null_and_repeated_ids(spark):
    a, b, c, d = texts(12, 4, length=(40, 40))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, c), (5, d), (6, d), (7, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = collections.Counter(map(tuple, corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()))
    assert got == {(None, a): 1, (None, b): 1, (5, c): 1, (5, d): 1}


# --- benchmark contamination


def test_contamination_equals_brute_force(spark):
    words = [*WORDS[:4], "Éclair"]
    items = [(i, t) for i, t in enumerate(texts(4, 25, words, (0, 12)))] + [(3, "lantern"), (None, "stone stone"), (90, None)]
    docs = [(i, t.replace(" ", rng)) for i, (t, rng) in enumerate(zip(texts(5, 80, words, (0, 60)), itertools.cycle(" -_")))]
    docs.append((99, None))
    length = 5
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found = contamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        window_words=length, batch_bytes=400,
    ).withColumn("n_hit", contamination.hit_words())
    for row in found.collect():
        doc, hit, hit_items = split(row["text"]), set(), set()
        for item, text in items:
            test = split(text)
            n = min(length, len(test))
            for i in range(len(test) - n + 1) if n else ():
                for j in range(len(doc) - n + 1):
                    if doc[j : j + n] == test[i : i + n]:
                        hit |= set(range(j, j + n))
                        hit_items |= {str(item)} - {"None"}
        assert (row["n_words"], row["n_hit"], row["hit_items"]) == (len(doc), len(hit), sorted(hit_items))


def test_contamination_without_test_items(spark, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    got = contamination.find_passages(odd_docs, none).where(contamination.contaminated())
    assert got.count() == 0


# --- sharding


def test_shards_are_even_and_places_gapless(spark):
    rng = random.Random(6)
    rows = [(i, rng.randint(1, 400)) for i in range(3000)] + [(None, 5)] * 3
    records = spark.createDataFrame(rows, "doc_id long, size long").withColumn("text", F.lit("t"))
    records = records.withColumn("slot", sharding.slot_of("doc_id", n_slots=512))
    sizes = sharding.slot_sizes(records, 512)
    first = sharding.balanced_map(sizes, 8)
    placed = sharding.place_records(records, first, sizes, ["doc_id", "size"]).collect()
    assert len(placed) == len(rows)
    loads, places = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        loads[r["shard"]] += r["size"]
        places[r["shard"]].append(r["place"])
    assert max(loads.values()) < 1.01 * min(loads.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())

    grown = sharding.balanced_map(sizes, 9, current=first)
    old, new = ({r["slot"]: r["shard"] for r in m.collect()} for m in (first, grown))
    assert grown.agg(F.max("version")).first()[0] == 2
    assert set(new.values()) == set(range(9))
    moved = sum(r["bytes"] for r in sizes.collect() if old[r["slot"]] != new[r["slot"]])
    assert moved < 1.1 / 9 * sum(loads.values())


def test_shards_of_an_empty_table(spark):
    none = spark.createDataFrame([], "slot int, size long")
    assert sharding.balanced_map(sharding.slot_sizes(none, 16), 4).count() == 16


# --- toxicity


def test_toxic_words_are_found_in_held_out_texts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        words = rng.choices([a + b for a in WORDS for b in WORDS], k=rng.randint(5, 60))
        if i % 5 == 0:  # made-up insults: one word, and one stem with many endings
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["grumblat", "snorfle" + rng.choice(WORDS)]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = df.drop("toxic")
    model = toxicity.fit_toxicity(docs, df.where("doc_id < 600"))
    held = toxicity.tag_toxicity(df.where("doc_id >= 600"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in held]) > 0.97
    spans = [r["text"].encode()[s["begin"] : s["end"]].decode() for r in held for s in r["toxic_spans"]]
    assert spans and np.mean([s.startswith(("grumblat", "snorfle")) for s in spans]) > 0.95


def test_toxicity_of_odd_texts_and_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.tag_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, none)).collect()
    assert len(got) == odd_docs.count()
    assert all(0 <= r["toxicity"] < 0.5 and r["toxic_spans"] == [] for r in got)


def test_chain_marginals_equal_brute_force():
    rng = np.random.default_rng(0)
    counts, moves = np.array([3, 0, 5, 1, 7]), np.exp(rng.normal(size=(2, 2)))
    scores = rng.normal(size=counts.sum())
    want, changes, at = [], np.zeros((2, 2)), 0
    for n in counts[counts > 0]:
        weights = {}
        for path in itertools.product((0, 1), repeat=int(n)):
            weights[path] = math.exp(scores[at : at + n] @ path) * math.prod(moves[a, b] for a, b in zip(path, path[1:]))
        total = sum(weights.values())
        want += [sum(w for p, w in weights.items() if p[i]) / total for i in range(n)]
        for path, w in weights.items():
            for a, b in zip(path, path[1:]):
                changes[a, b] += w / total
        at += n
    got, moved = toxicity.Chain(counts).marginals(scores, moves, changes=True)
    assert np.allclose(got, want) and np.allclose(moved, changes)


# --- language model


def test_pair_model_equals_the_textbook_formula(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SHARD_TOKENS", 100)
    train = [(i, t) for i, t in enumerate(texts(9, 120, WORDS[:9], (0, 25)) + [None, "River  STONE\nriver"])]
    model = kneser_ney.fit_pairs(spark.createDataFrame(train, "doc_id long, text string"))
    pairs, words = collections.Counter(), collections.Counter()
    split = lambda t: [*(t or "").lower().split(), None]
    for _, t in train:
        tokens = split(t)
        words.update(tokens)
        pairs.update(zip([None, *tokens], tokens))
    before = collections.Counter(w for _, w in pairs)

    def cuts(counts):
        n = [max(1e-9, sum(c == k for c in counts)) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        return [0.0, *[c if 0 < c < k else k / 2 for k, c in zip((1, 2, 3), raw)]]

    d, e = cuts(pairs.values()), cuts(before.values())
    left = sum(e[min(n, 3)] for n in before.values()) / len(pairs)

    def chance(v, w):
        single = (before[w] - e[min(before[w], 3)]) / len(pairs) + left / (len(words) + 1)
        if v not in words:
            return single
        passed = sum(d[min(n, 3)] for (a, _), n in pairs.items() if a == v) / words[v]
        return (pairs[v, w] - d[min(pairs[v, w], 3)]) / words[v] + passed * single

    assert sum(chance("river", w) for w in [*words, "unseen"]) == pytest.approx(1)
    held = [(0, None), (1, "unseen river stone"), (2, "quiet"), *[(i + 3, t) for i, t in enumerate(texts(10, 20))]]
    total = sum(words.values())
    for row in kneser_ney.score_texts(
        spark.createDataFrame([(i, t, t) for i, t in held], "doc_id long, text string, copy string"), model
    ).collect():
        tokens = split(row["copy"])
        assert row["n_tokens"] == len(tokens) and row["n_known"] == sum(t in words for t in tokens)
        assert row["score"] == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip([None, *tokens], tokens)))
        assert row["base_score"] == pytest.approx(sum(math.log10((words[t] + 1) / (total + len(words) + 1)) for t in tokens))


def test_pair_model_of_an_empty_corpus(spark, odd_docs):
    model = kneser_ney.fit_pairs(odd_docs.limit(0))
    scored = kneser_ney.score_texts(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(r["score"] == 0 for r in scored)


def test_merged_counts_pass_32_bits(tmp_path):
    import pandas as pd

    keys, counts = np.array([1, 5], dtype="<u8"), np.array([2**32 - 1, 3], dtype="<u4")
    parts = pd.DataFrame({"keys": [keys.tobytes()] * 4, "counts": [counts.tobytes()] * 4})
    merged = kneser_ney._unpacked(parts)
    name = kneser_ney._write(str(tmp_path), keys=merged[0], counts=merged[1].astype("<u8"))
    stored_words = kneser_ney.HashShards(str(tmp_path), [name], [2])
    assert stored_words.find(np.array([5, 1, 2], dtype=np.uint64))[1].tolist() == [12, 4 * (2**32 - 1), 0]


def test_workers_need_no_copy_of_the_library(tmp_path):
    """A session started elsewhere, without the library on the workers' path, runs the operators."""
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    code = f"""
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config(
    "spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", {str(tmp_path / "shared")!r}).getOrCreate()
from tracemill.llm import kneser_ney, phrases, quality, shingle_join, toxicity
docs = spark.createDataFrame([(i, "river stone " * (i % 5 + 1), "en") for i in range(20)], "doc_id long, text string, lang string")
labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(20)], "doc_id long, quality int, toxic int")
print("rows", quality.score_quality(docs, quality.fit_quality(docs, labels), reach=1).count(),
      toxicity.tag_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count(),
      kneser_ney.score_texts(docs, kneser_ney.fit_pairs(docs)).count(),
      shingle_join.similar_documents(docs).count(), phrases.frequent_phrases(docs, 2)[0].count() > 0)
"""
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=600)
    assert "rows 20 20 20 20 True" in run.stdout, run.stderr[-3000:]
