import hashlib
import random
import re

from barflow.llm.decontaminate import build_index, contamination, drop_contaminated, search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=13):
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            part = w[i:i + window]
            for s in range(len(own) - len(part) + 1):
                if own[s:s + len(part)] == part:
                    hit |= set(range(s, s + len(part)))
                    found.add(item)
    digest = hashlib.sha256(",".join(sorted(map(str, found - {None}))).encode()).hexdigest()
    return len(own), len(hit), len(found - {None}), digest, bool(hit) and 20 * len(hit) >= len(own)


def test_contamination_matches_brute_force(spark):
    random.seed(5)
    text = lambda n: " ".join(random.choices(["a", "b", "Über", "d-e", "f3", "rare", "x.y"], [9, 9, 2, 1, 1, .2, 1], k=n))
    items = [(i, text(n)) for i, n in enumerate([30, 14, 13, 5, 9, 20])] + [(2, text(16)), (None, text(13)), (90, ""), (91, None), (10, "F3 only")]
    rows = [(i, text(random.randrange(80)), 1) for i in range(40)]
    rows += [(100 + i, f"{text(9)}, {t} {text(200)}", 1) for i, (_, t) in enumerate(items)]
    rows += [(200, None, 1), (201, "", 1), (202, items[0][1][:40], 1), (203, items[0][1][40:], 1), (None, "f3 only", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string").repartition(2)
    got = {r.doc_id: tuple(r)[1:] for r in contamination(build_index(docs), tests).collect()}
    assert got == {i: brute(t, items) for i, t, _ in rows}
    left = {r.doc_id for r in drop_contaminated(docs, tests).collect()}
    assert left == {i for i, t, _ in rows if i is None or not brute(t, items)[4]}
    assert {r.n_hit for r in contamination(build_index(docs), tests.limit(0)).collect()} == {0}
    assert contamination(build_index(docs.limit(0)), tests).count() == 0


def test_search_finds_phrases_and_near_words(spark):
    docs = spark.createDataFrame([(1, "the quick brown fox the quick"), (2, "brown the very Quick"), (3, "fox"), (4, "quick")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", "The quick!"), ("b", "quick brown"), ("none", "")], "item_id string, text string")
    index = build_index(docs)
    rows = lambda df: sorted((r.id, r.item, r.position) for r in df.collect())
    assert rows(search(index, items)) == [(1, "b", 1), (1, "q", 0), (1, "q", 4)]
    assert {(i, q) for i, q, _ in rows(search(index, items, slop=1))} == {(1, "b"), (1, "q"), (2, "q")}
    assert (2, "b") in {(i, q) for i, q, _ in rows(search(index, items, slop=2))}
