import re
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm.phrases import build_index, collocations, frequent_bits, shard_phrases, suffix_order


def restated(docs, longest, least, inside_percent, top):
    """The same phrases by counting every stretch of words in dictionaries."""
    count, n = defaultdict(Counter), Counter()
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for m in range(1, longest + 1):
                for i in range(len(words) - m + 1):
                    count[lang or "und"][tuple(words[i:i + m])] += 1
    rows = []
    for lang, f in count.items():
        found = []
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        for p, a in frequent.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            inside = any(len(q) > len(p) and 100 * b >= inside_percent * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                         for q, b in frequent.items())
            if not inside:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(rows)


def test_phrases_equal_plain_counts(spark):
    rng = np.random.default_rng(3)
    words = ["the", "of", "New", "york", "city", "über", "a", "b", "漢字", "x\x00y"]
    weights = np.arange(len(words), 0, -1) / sum(range(len(words) + 1))
    ends = np.array([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"])
    texts = ["".join(w + e for w, e in zip(rng.choice(words, n, p=weights), rng.choice(ends, n))) for n in rng.integers(0, 80, 60)]
    docs = [(t, ["en", "fr", None][i % 3]) for i, t in enumerate(texts)]
    docs += [(None, "en"), ("", None), (" . ,", "xx"), ("one two three four " * 400, "en"), ("new york city", "en")] + [("same text here", "de")] * 7
    frame = spark.createDataFrame([(t, g, 1, "x") for t, g in docs], "text string, lang string, rank int, phrase string").repartition(3)
    for longest, least, percent, top in ((3, 4, 50, 2000), (4, 3, 80, 12), (2, 2, 50, 5)):
        found = collocations(frame, longest, least, percent, top, shard_bytes=500)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == restated(docs, longest, least, percent, top)
    assert collocations(frame.limit(0)).count() == 0


def test_only_frequent_phrases_are_passed_on_as_text(spark):
    """Rare pairs of frequent words are most of a corpus, and would fill the memory of its tasks."""
    words = [f"w{i}" for i in range(40)]
    texts = [f"{a} {b}" for a in words for b in words if a != b] + ["new york"] * 12
    index = build_index(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string").repartition(3), shard_bytes=2000)
    single = frequent_bits(shard_phrases(index, 1, None), 10)
    pairs = shard_phrases(index, 2, single)
    assert pairs.agg({"count": "sum"}).first()[0] == len(texts)
    passed = shard_phrases(index, 2, single, frequent_bits(pairs, 10)).collect()
    assert {(r.lang, r.phrase) for r in passed} == {("en", "new york")} and sum(r["count"] for r in passed) == 12


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=12), max_size=8))
def test_suffixes_are_in_order(pieces):
    text = np.array([x for i, piece in enumerate(pieces) for x in [*(v + len(pieces) for v in piece), i]], np.int64)
    assert suffix_order(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
