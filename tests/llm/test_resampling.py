"""Importance resampling against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from stratalake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(rows, target, percent, min_words):
    corpus = Counter(b for _, t in rows for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    all_corpus, all_wanted = sum(corpus.values()), sum(wanted.values())
    scored = []
    for doc_id, text in rows:
        words, buckets = features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + 10_000) / ((corpus[b] + 1) * (all_wanted + 10_000))))
                 for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(words), len(buckets), weight,
                       weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fit = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(fit[:percent * len(fit) // 100])}
    return sorted((*r, ranks.get(r[0])) for r in scored)


def made_up(n):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdeéß日", k=rng.randint(1, 5))) for _ in range(300)]
    join = lambda words: "".join(w + rng.choice([" ", ", ", "\n", "'"]) for w in words)
    rows = [(i, join(rng.choices(vocabulary[:200 if i % 2 else 300], k=rng.randint(1, 60)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "?!"), (n + 3, "Á2 B" * 30), (-5, "Same " * 25)], [
        join(rng.choices(vocabulary[200:], k=30)) for _ in range(20)] + [None]


def test_draw_equals_the_plain_one(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_BLOCK_BYTES", 16)  # texts of many blocks
    rows, target = made_up(400)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, min_words in ((25, 20), (100, 1), (0, 0)):
        got = resampling.importance_draw(docs, wanted, percent, min_words).collect()
        assert sorted(map(tuple, got)) == plain_draw(rows, target, percent, min_words)
    drawn = resampling.resampled(docs, wanted).collect()
    assert len(drawn) == sum(r[-1] is not None for r in plain_draw(rows, target, 25, 20)) and drawn[0].score == "x"


def test_repeated_missing_and_no_ids(spark):
    text = "one two three " * 10
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 3 + [(2, text + str(i)) for i in range(7)], "doc_id long, text string")
    got = resampling.importance_draw(docs, docs).collect()
    assert len(got) == 40 and sorted(r.rank for r in got if r.rank) == list(range(1, 11))
    assert resampling.importance_draw(docs.limit(0), docs.limit(0)).count() == 0


def test_value_at_any_place(spark):
    values = [-(1 << 62), -3, 5, 5, 5, 9, (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    assert [resampling.value_at(rows, "v", i + 1) for i in range(len(values))] == values
