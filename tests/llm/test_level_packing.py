"""Online packing: exact round trip, full windows, few cuts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from stratalake.llm.level_packing import OpenWindows, Piece, pack_online


def test_ids_round_trip_without_padding(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["some", "words", "é", "2024", "\n\n", "<|endoftext|>"], k=rng.randint(0, 150))) for _ in range(200)]
    texts += [None, "", "x" * 3_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    pieces = pack_online(docs.repartition(3), capacity=128, keep_ids=True).collect()
    ids: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(ids.setdefault(p.doc_id, [])) and p.length == len(p.ids)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        ids[p.doc_id].extend(p.ids)
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    fill = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    assert all(n <= 128 and n & (n - 1) == 0 for n in fill.values())
    assert sum(n < 128 for n in fill.values()) <= 3 * 7
    assert pack_online(docs.limit(0)).count() == 0


def test_levels_follow_the_least_sum_of_squares():
    rng = random.Random(6)
    windows = OpenWindows(32, 1_000)
    for i in range(500):
        size = rng.randint(1, 31)
        before = windows.levels.copy()

        def squares(level):
            after = before.copy()
            after[level] -= bool(level)
            after[level + size] += level + size < 32
            return int((after ** 2).sum())

        list(windows.place(Piece(i, 0, np.zeros(size, "<u4"), size)))
        assert int((windows.levels ** 2).sum()) == min(squares(v) for v in range(33 - size) if not v or before[v])


@pytest.mark.parametrize("sizes, most_cut", [(range(1, 60), 0.05), (range(70, 100), 0.6)])
def test_few_documents_are_cut_and_few_windows_stay_open(sizes, most_cut):
    rng = random.Random(1)
    windows, done = OpenWindows(128, 20), []
    for i in range(3_000):
        size = rng.choice(sizes)
        done += windows.place(Piece(i, 0, np.zeros(size, "<u4"), size))
        assert windows.n_open == windows.levels.sum() <= 20
    assert all(sum(len(p.ids) for p in w) == 128 for w in done)
    cuts = Counter(p.doc_id for w in [*done, *windows.finish()] for p in w)
    assert len(cuts) == 3_000 and sum(n > 1 for n in cuts.values()) <= most_cut * 3_000
