"""Every stage of the corpus pipeline on small made-up documents that carry columns named like those
the stages add themselves."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ["kept", "base_failed", "_stratum", "_copy", "a.b", "lang_pred", "n_words", "_measures", "_doc", "key", "component_id"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    word = lambda letters: "".join(rng.choices(letters, k=rng.randint(3, 7)))
    prose = lambda letters, n=60: " ".join(word(letters) for _ in range(n))
    texts = {i: (prose("abcdefg"), "one") if i % 2 else (prose("tuvwxyz"), "two") for i in range(40)}
    passage = prose("abcdefg", 55)
    return texts | {
        50: (texts[1][0] + " again", "one"), 60: ("only a few words", "one"), 61: (None, None), 62: ("", "one"), 63: (" ".join(map(str, range(60))), "two"),
        70: (prose("abcdefg") + " " + passage, "one"), 71: (passage + " " + prose("abcdefg"), "one")}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, lang, len(t or ""), *EXTRA) for i, (t, lang) in texts.items()], SCHEMA)


def test_last_stage_packs_every_document(spark, docs, texts, folder):
    pieces = corpus_pipeline.packed(spark, docs, folder)
    assert {r.doc_id for r in pieces.collect()} == set(texts)
