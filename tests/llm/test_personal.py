import random
import re

from barflow.llm.personal import KINDS, find_personal_data

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(d):
    return sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(d))) % 10 == 0


def brute(text):
    out = []
    for kind, pattern in zip(KINDS, (EMAIL, IP, CARD, PHONE), strict=True):
        for m in pattern.finditer(text or ""):
            d = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else False,
                "card": 14 <= len(d) <= 19 and luhn(d), "phone": 10 <= len(d) <= 15}[kind]:
                out.append((m.start(), KINDS.index(kind), m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(out)]


def test_strict_spans_match_plain_patterns(spark):
    # Every address and number here is made up.
    random.seed(8)
    parts = ["a.b+c@mail.example.com", "x@y", "@", ".", "-", " ", "é", "😀", "+1 (555) 010-9999", "+", "4111 1111-1111 1111", "4111111111111112",
             "10.0.0.255", "1.2.3.256", "0001.2.3.4", "7", "19", "tel ", "(", ")", "user@host.example@other.example.org", "\n", "w"]
    texts = ["".join(random.choices(parts, k=random.randrange(1, 14))) for _ in range(400)]
    texts += [None, "", "a" * 100_000, "1" * 50_000, "1.2" * 20_000, "a@b" + ".c" * 20_000, "+1" + " " * 50_000, "1 " * 3000, "x@y.zz " * 2000]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)] + [(None, texts[0], [2]), (1, texts[1], [3])],
                                 "doc_id long, text string, base array<int>").repartition(4)
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = texts[r.doc_id or 0]
        assert [tuple(s) for s in r.base] == brute(text), text and text[:200]
        assert all(a.end <= b.start or b.end <= a.start for a in r.added for b in r.base)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_unlabelled_votes_add_numbers_that_stand_like_personal_data(spark):
    # Made-up numbers: some beside an address after a cue word, some after counter-cues.
    rows = []
    for i in range(300):
        n = 2_000_000 + 7919 * i
        rows.append((i, f"mail jo{i}@example.com phone 1 555 {n}" if i % 2 else f"see isbn 97{n}{n}{n}9 for more"))
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(bool(r.added) == bool(r.doc_id % 2) for r in found) > 280
