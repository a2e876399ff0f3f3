"""Packing against the tokenizers library and a plain count of what fits.  All texts are made up for the tests."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.llm import packing

SCHEMA = "doc_id long, text string, piece string, shard int, size long, pieces string"


def noise(seed, words):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abeino éß漢字12.,'\t") for _ in range(rnd.randint(1, 9))) for _ in range(words))


TEXTS = [None, "", " ", "<|endoftext|>", "a\r\nb", "x" * 9000, noise(1, 3000), "the same text", "the same text", *[noise(i, i * 7 % 200) for i in range(80)]]


def table(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "x", 7, 8, "y") for i, t in zip(ids or range(len(texts)), texts, strict=True)], SCHEMA)


def by_sequence(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append((r.offset, r.length))
    return found


@pytest.mark.parametrize("capacity", [64, 2048])
def test_every_id_has_one_place(spark, capacity):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    rows = packing.pack_documents(table(spark, TEXTS).repartition(5), capacity=capacity, with_ids=True).collect()
    docs = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert (r.start, r.piece, r.length) == (sum(map(len, docs[r.doc_id])), len(docs[r.doc_id]), len(r.token_ids))
        assert r.length == capacity or r.piece == 0
        docs[r.doc_id].append(r.token_ids)
    assert {i: sum(x, []) for i, x in docs.items()} == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for places in by_sequence(rows).values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity


def test_merged_shards_leave_little_room(spark):
    rows = packing.pack_documents(table(spark, [noise(i, 1 + i % 90) for i in range(4000)]).repartition(20)).collect()
    assert len(by_sequence(rows)) <= 1.01 * math.ceil(sum(r.length for r in rows) / packing.SEQUENCE_TOKENS)


def test_rows_without_or_with_the_same_id_and_no_rows(spark):
    docs = table(spark, ["one", "one", None, "two"], [3, 3, None, None])
    assert sorted((r.doc_id or -1, r.piece) for r in packing.pack_documents(docs).collect()) == [(-1, 0), (-1, 0), (3, 0), (3, 0)]
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_room():
    sequence, offset = packing.best_fit(np.array([6, 7, 3, 4, 10, 1]), 10)
    assert len(set(sequence.tolist())) == 4
    assert sequence[2] == sequence[1] and sequence[3] == sequence[0]
    assert (offset[4], offset[2], offset[3]) == (0, 7, 6)


def test_more_items_than_a_task_holds(monkeypatch):
    monkeypatch.setattr(packing, "ITEMS", 50)
    import pyarrow as pa

    sizes = np.random.default_rng(1).integers(1, 100, 1000)
    items = ((sizes[a : a + 20], np.ones(20, np.int64), pa.table({"n": sizes[a : a + 20], "offset": np.zeros(20, np.int64)})) for a in range(0, 1000, 20))
    made = [r for b in packing._fitted(0, items, 100) for r in b.to_pylist()]
    assert sorted(p["n"] for r in made for p in r["pieces"]) == sorted(sizes.tolist())
    assert all(r["size"] == sum(p["n"] for p in r["pieces"]) <= 100 for r in made)
