"""Phrase mining against brute force; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tracemill.llm import phrases, queries


def _pieces(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\n-\r]", text)]


def _by_hand(rows, support, top):
    """What ``collocations`` returns, from counts of all phrases."""
    out, counts = [], defaultdict(Counter)
    for lang, text in rows:
        for words in _pieces(text):
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        covered = defaultdict(int)
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * covered[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(out)


@pytest.mark.parametrize("shards", [1, 6])
def test_collocations_equal_counting_everything(spark, monkeypatch, shards):
    monkeypatch.setattr(phrases, "SHARDS", shards)
    monkeypatch.setattr(phrases, "BUFFER_BYTES", 3000)
    rng = random.Random(2)
    words = "Stone river élan the OF garden 漢字 a b thunder".split()
    fixed = ["copper window of the moon", "a b a b a", "New\tYork   city"]
    signs = [" ", "  ", "\t", " ", " ", ", ", ".", "\n", "\r\n", "! "]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        return "".join(p + rng.choice(signs) for p in parts)

    rows = [(rng.choice(["en", "en", "fr", None]), text()) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, " .\n"), ("xx", "once only"), ("en", "window of the moon " * 3000)]
    rows += [("en", "exact copy of one text")] * 40
    df = spark.createDataFrame([(i, *r, 1, "n") for i, r in enumerate(rows)], "doc_id int, lang string, text string, a int, score string")
    got = sorted(tuple(r) for r in phrases.collocations(df, support=12, top=25).collect())
    assert got == _by_hand(rows, 12, 25)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_table_of_collocations(spark, tmp_path):
    rows = [("en", "green tea and milk")] * 30 + [("en", "green tea")] * 10 + [(None, "green tea")] * 29
    spark.createDataFrame(rows, "lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    out = queries.phrase_collocations(spark, str(tmp_path))
    kinds = {"lang": "string", "phrase": "string"}
    assert out.dtypes == [(c, kinds.get(c, "bigint")) for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")]
    assert [tuple(r) for r in out.orderBy("rank").collect()] == [
        ("en", 1, "green tea", 40, 40, 40, 140, 1_000_000),
        ("en", 2, "green tea and milk", 30, 40, 30, 140, 857_142),
    ]
