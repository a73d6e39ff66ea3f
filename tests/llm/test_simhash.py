import random

import numpy as np
import xxhash

from barflow.llm.components import components
from barflow.llm.simhash import drop_near_duplicates, links, near_duplicates


def brute(text, shingle=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    h = [xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle]), 42) for i in range(max(1, len(words) - shingle + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(nodes, near):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in nodes:
        for b in nodes:
            if a < b and near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_components_of_long_chains(spark):
    pairs = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 150), (7, 7), (300, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 150: 100, 200: 100}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    random.seed(3)
    vocabulary = [f"w{i}É" for i in range(300)]
    texts = [None, "", " \n ", "one", "One two", "One\ttwo", "ONE TWO three four five"]
    for _ in range(12):
        words = random.choices(vocabulary, k=150)
        for _ in range(8):
            words = list(words)
            words[random.randrange(150)] = "changed"
            texts.append(" ".join(words))
    rows = [(i + 5, t, "x") for i, t in enumerate(texts)] + [(9, "One two", "again"), (None, "one", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp string")
    fp = {i: brute(t) for i, t, _ in rows if i is not None}
    want = groups(sorted(fp), lambda a, b: (fp[a] ^ fp[b]).bit_count() <= 4)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None and r.doc_id != 9:
            assert int(r.fingerprint, 16) == fp[r.doc_id] and len(r.fingerprint) == 16
            assert r.component_id == want[r.doc_id]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())
    assert near_duplicates(docs.limit(0)).count() == 0


def test_crowded_keys_are_compared_in_blocks(spark):
    rng = np.random.default_rng(1)
    fps = {0}
    while len(fps) < 300:  # a chain of values in which many share segments
        fps.add(int(rng.choice(list(fps))) ^ (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(8))))
    fps |= {int(x) for x in rng.integers(1 << 62, size=50)}
    signed = [x - (1 << 64) if x >> 63 else x for x in fps]
    want = groups(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    table = spark.createDataFrame([(x,) for x in signed], "fp long")
    for block in (40, 10_000):
        got = {r.node: r.root for r in components(links(table, block=block)).collect()}
        assert {n: got.get(n, n) for n in signed} == want


def test_groups_without_any_id_keep_one_row(spark):
    words = [f"w{i}" for i in range(400)]
    near = " ".join([*words[:-1], "changed"])
    assert 0 < (brute(" ".join(words)) ^ brute(near)).bit_count() <= 4
    rows = [(None, " ".join(words), "a"), (None, near, "b"), (None, "a text of its own", "c"), (None, None, "d"), (1, "this one has an id", "e"), (None, "this one has an id", "f")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    assert sorted(r.fp for r in kept if r.fp not in "ab") == ["c", "d", "e"]
    assert len(kept) == 4
