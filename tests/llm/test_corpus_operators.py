"""The corpus operators against plain-Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratalake.llm import (language_id, markov_lm, ngram_join, packing, pivot_index, quality_rules,
                            sentence_pieces, sharding, substring_dedup, warc)

SCHEMA = "doc_id long, text string, lang string, source string, starts string"


@pytest.fixture(scope="module")
def rows():
    """Random prose with copies, near copies, shared passages, odd white space and nulls."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    passage = " ".join(prose(30))
    texts = [" ".join(prose(rng.randint(1, 120))) for _ in range(50)]
    texts += texts[:5] + [t + " End" for t in texts[5:12]]
    texts += [" ".join(prose(15)) + "\n" + passage + "\t " + " ".join(prose(9)) for _ in range(6)]
    texts += [None, "", " \n", "One", "A  B", " ".join(["again and"] * 60), "é ñ x " * 9]
    return [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else f"s{i % 2}", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return (text or "").encode().split()


def test_links_equal_brute_force(docs, rows):
    for size, percent in ((3, 90), (5, 80)):
        sets = []
        for _, text, *_ in rows:
            w = [x.lower() for x in words(text)]
            sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
        least = list(range(len(rows)))
        for _ in rows:
            for i, a in enumerate(sets):
                for j, b in enumerate(sets):
                    if a and b and 100 * len(a & b) >= percent * len(a | b):
                        least[i] = min(least[i], least[j])
        got = ngram_join.link_documents(docs, size, percent).collect()
        assert sorted(map(tuple, got)) == [(i, len(s), least[i]) for i, s in enumerate(sets)]


def test_large_groups_are_searched_in_blocks(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    base = [word() for _ in range(60)]
    families = [base, base[:40] + [word() for _ in range(20)], base[:35] + [word() for _ in range(25)]]
    texts = []
    for i in range(70):  # near copies in three families that share a passage, most in the first
        own = list(families[0 if i % 7 > 1 else i % 7 + 1])
        own[rng.choice((0, 1, 58, 59))] = word()
        texts.append(own)
    sets = [{tuple(t[i:i + 3]) for i in range(58)} for t in texts]
    least = list(range(len(sets)))
    for _ in range(5):
        for i, a in enumerate(sets):
            least[i] = min(least[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 80 * len(a | b))
    assert len(set(least)) > 1
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = ngram_join.link_documents(df, 3, 80, block_shingles=1_000).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == least


def test_tasks_of_a_large_group_are_bounded_and_complete(spark):
    members = spark.range(2_000).selectExpr("7L as head", "id as key", "10L as n_shingles")
    large = spark.createDataFrame([(7, 20)], "head long, blocks long")
    rest = members.where("key < 300")
    first = ngram_join.first_tasks(members, large)
    assert first.select("key").distinct().count() == 2_000
    tasks = ngram_join.rest_tasks(members, rest, large, 1_000).select("task", "key").collect()
    for held in (Counter(r.task for r in first.collect()), Counter(r.task for r in tasks)):
        assert len(held) >= 20 and max(held.values()) < 300
    at = {}
    for r in tasks:
        at.setdefault(r.key, set()).add(r.task)
    assert all(at[a] & at[b] for a in range(0, 300, 7) for b in range(2_000))


def test_long_texts_are_hashed_in_parts():
    import pyarrow as pa
    from stratalake.llm.shingles import texts_words
    texts = ["ab  c" * 40, "x" * 90 + " y ", None, "", "one two\tthree", "é " * 50 + "end", " " * 70]
    want = [h for _, counts, words in texts_words(pa.array(texts)) for h in np.split(words, np.cumsum(counts)[:-1])]
    for chunk_bytes in (1, 16, 64):
        got = [h for _, counts, words in texts_words(pa.array(texts), chunk_bytes=chunk_bytes)
               for h in np.split(words, np.cumsum(counts)[:-1])]
        assert [g.tolist() for g in got] == [w.tolist() for w in want]


def test_repeats_equal_brute_force(docs, rows):
    seen, want = set(), []
    for doc_id, text, *_ in rows:
        w = words(text)
        gone = set()
        for s in range(len(w) - 19):
            if tuple(w[s:s + 20]) in seen:
                gone |= set(range(s, s + 20))
            seen.add(tuple(w[s:s + 20]))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want.append((doc_id, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    cut = substring_dedup.remove_repeats(docs)
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    got = cut.select("doc_id", "n_words", "n_removed", substring_dedup.kept_words_digest(F.col("text"))).collect()
    assert sorted(map(tuple, got)) == want


def test_unigram_scores_and_total_probability(docs, rows):
    got = markov_lm.score_texts(docs.withColumn("held", F.col("doc_id") % 7 == 2), n_classes=64, iterations=2).collect()
    tokens = [[w.lower() for w in words(t)] + [None] for _, t, *_ in rows]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    total = sum(counts.values())
    for row in got:
        t = tokens[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(t), sum(w in counts for w in t), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    # The probabilities of all class sequences of one length add up to one.
    model = markov_lm.MarkovModel.random(3, 4, 1)
    every = np.array([[a, b, c] for a in range(4) for b in range(4) for c in range(4)]).ravel()
    p = markov_lm.log10_likelihoods(model, every, np.full(64, 3))
    assert (10 ** p).sum() == pytest.approx(1)


def test_quality_measures_and_exact_bound(docs, rows):
    got = {r.doc_id: r._measures for r in quality_rules.measured(docs).collect()}
    for doc_id, text, *_ in rows:
        w = words(text)
        windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = Counter(windows)
        covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(w), len(covered))
    bound = docs.sparkSession.range(1, 400, 37).select(
        "id", quality_rules.permitted_rejections(F.col("id"), 0.1, 0.05).alias("k")).collect()
    for n, k in bound:
        cdf = lambda m: sum(math.comb(n, i) * 0.1 ** i * 0.9 ** (n - i) for i in range(m + 1))
        assert (k < 0 or cdf(k) <= 0.05) and cdf(k + 1) > 0.05


def test_shards_hold_every_source_in_proportion(docs, rows):
    got = sharding.interleaved_shards(docs, "source", ["doc_id"], 7).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for source, n in Counter(r.source for r in got).items():
        per_shard = Counter(r.shard for r in got if r.source == source)
        assert all(abs(per_shard[s] - n / 7) <= 2 for s in range(7))
    for s in range(7):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s]))


def test_packed_ids_round_trip(docs, rows):
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, folder, capacity=64, keep_ids=True).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        texts.setdefault(p.doc_id, []).extend(p.ids)
    assert texts == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t, *_ in rows}
    fill = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    assert max(fill.values()) <= 64


def test_pieces_decode_to_the_text_and_score_best(rows):
    v = sentence_pieces.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in [t for _, t, *_ in rows if t] + ["日本 😀  ok ", "x" * 100, "▁a ▁", "a  b\n c", "=-" * 200]:
        ids = v.encode(text)
        assert v.decode(ids) == text
        spaced = " " + text
        assert list(v.stream(spaced)) == ids.tolist()
        best = [0.0]
        for end in range(1, len(spaced) + 1):
            pieces = {s: spaced[s:end] for s in range(max(0, end - v.longest), end)}
            best.append(max(best[s] + (v.endings[p] if p in v.pieces else v.unknown_score)
                            for s, p in pieces.items() if p in v.pieces or s == end - 1))
        if all(c in v.pieces for c in spaced):
            names = {i: p for p, i in v.pieces.items()}
            assert sum(v.endings[names[i]] for i in ids.tolist()) == pytest.approx(best[-1])


def test_archives_give_every_page_back(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1 " + "é" * 100
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "u", None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.resolve_revisits(df), str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    assert {r.page_id: r.payload.decode() for r in records.where("record_type = 'response'").collect()} == {
        1: long, 3: "short", 4: "short", 5: ""}
    got = {r.page_id: r for r in warc.resolved_records(records).collect()}
    assert got[2].record_type == "revisit" and got[2].refers_to == 1
    assert got[2].payload_digest == hashlib.sha256(long.encode()).hexdigest() == got[1].payload_digest


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(40, 8))
    x = np.concatenate([x, x[:20] + rng.normal(scale=0.05, size=(20, 8)), x[:3]]).astype(np.float32)
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<float>")
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = (y @ y.T >= 0.95).sum(axis=1) - 1
    got = [r.n_links for r in pivot_index.link_vectors(df).orderBy("vec_id").collect()]
    assert got[len(x):] == [0] * 4
    assert sum(got) >= 0.9 * want.sum() and all(g <= w for g, w in zip(got, want.tolist()))


def test_every_link_in_a_large_group_of_similar_vectors_is_found(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3_000, 64))
    x[:1_000] = x[0] + 0.2 * rng.normal(size=(1_000, 64))
    x = x.astype(np.float32)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    want = (y @ y.T >= 0.95).sum(axis=1) - 1
    assert want[:1_000].mean() > 500
    for share in (5_000, 300):  # the group's list in one task, and in blocks
        got = pivot_index.link_vectors(df, list_share=share).orderBy("vec_id").collect()
        assert [r.n_links for r in got] == want.tolist()
        assert {r.component_id for r in got[:1_000] if r.n_links} == {int(np.flatnonzero(want)[0])}


def test_network_tells_held_out_texts_apart(spark):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    texts = [(make("abcde"), "one") for _ in range(80)] + [(make("vwxyz"), "two") for _ in range(80)]
    network = language_id.fit_languages(spark.createDataFrame(texts, "text string, lang string"))
    new = spark.createDataFrame([(make("abcde"),), (make("vwxyz"),), ("123",), (None,)], "text string")
    assert [r.lang_pred for r in language_id.identify(new, network).collect()] == ["one", "two", "und", "und"]


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    texts = [(f"text {i}", lang) for i in range(30) for lang in ("one", "two") for _ in range(5)]
    monkeypatch.setattr(language_id, "train", lambda texts, languages, seed: list(zip(texts, languages)))
    learned = language_id.fit_languages(spark.createDataFrame(texts, "text string, lang string"), texts_per_language=20)
    assert len(learned) == len(set(learned)) == 40


def test_empty_tables(docs):
    none = docs.limit(0)
    assert ngram_join.link_documents(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert sharding.interleaved_shards(none, "source", ["doc_id"], 3).count() == 0
    assert packing.pack_documents(none).count() == 0
