import random

import pyarrow as pa

from barflow.llm.repeats import remove_repeats
from barflow.llm.words import hashes, words_of


def split(text, longest=16):
    """Sentences of a text whose words are separated by single spaces or line breaks."""
    out = []
    for line in text.split("\n"):
        own = []
        for word in line.split(" "):
            own.append(word)
            if word[-1:] in ".!?" or len(own) == longest:
                out.append(own)
                own = []
        out += [own] * bool(own)
    return out


def passages(words, window=16, size=32):
    """Where passages begin: at the smallest hash of any 16 words, if 32 words follow."""
    h = hashes(words_of(pa.array([" ".join(words)]))).tolist()
    return {a for i in range(len(h) - window + 1) for a in [min(range(i, i + window), key=h.__getitem__)] if a + size <= len(h)}


def brute(rows, run=3, least=12):
    first, gone, parts = {}, {}, {}
    for i, text in sorted(rows):
        s = parts[i] = split(text) if text else []
        words = [w.lower() for x in s for w in x]
        at = [sum(map(len, s[:k])) for k in range(len(s) + 1)]
        # Longer runs consist of these, since every sentence has a word.
        runs = [(at[k], at[m], "s") for k in range(len(s)) for m in range(k + run, min(k + run + least, len(s)) + 1) if at[m] - at[k] >= least]
        for a, b, kind in sorted(runs + [(a, a + 32, "p") for a in passages(words)]):
            if first.setdefault((kind, *words[a:b]), (i, a)) != (i, a):
                gone.setdefault(i, set()).update(range(a, b))
    result = {}
    for i, text in rows:
        if text:
            numbered = list(enumerate(w for x in parts[i] for w in x))
            sentence = [k for k, x in enumerate(parts[i]) for _ in x]
            lost = gone.get(i, set())
            result[i] = " ".join(w for n, w in numbered if n not in lost), len({sentence[n] for n in lost})
    return result


def test_later_copies_go_and_the_first_stays(spark):
    random.seed(2)
    sentence = lambda: " ".join(random.choices("abcdefghijklmnopqrstuvwxyzéü", k=random.randrange(1, 25))).capitalize() + random.choice(". ! ?".split())
    shared = [" ".join(sentence() for _ in range(6)) for _ in range(4)]
    rows = [(i, " ".join(random.choices([sentence() for _ in range(8)] + shared, k=9)) + "\nthe end") for i in range(40)]
    rows += [(50, None), (51, ""), (52, "One."), (53, rows[0][1])]
    docs = spark.createDataFrame([(i, t, [i], "x") for i, t in rows], "doc_id long, text string, start array<int>, h string").repartition(4)
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    want = brute(rows)
    assert len(got) == len(rows)
    for i, (text, n) in want.items():
        assert (" ".join(got[i].text.split()), got[i].sentences_removed) == (text, n)
    assert sum(n > 0 for _, n in want.values()) > 20 and want[53] == ("", len(split(rows[0][1])))
    assert got[50].text is None and got[51].text == "" and got[7].start == [7]


def test_rows_that_share_or_lack_an_id(spark):
    text = "One two three four five. Six seven eight nine ten. Eleven twelve thirteen."
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "x. " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in remove_repeats(docs).collect())
    assert got == [(0, "x. " + text), (1, ""), (1, ""), (2, "")]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_copies_are_found_wherever_they_begin(spark):
    random.seed(5)
    words = lambda n: [f"w{random.randrange(10_000)}" for _ in range(n)]
    long, short = words(1000), words(50)
    ends = lambda n: " ".join(words(n)) + " "
    rows = [(1, " ".join(long)), (2, ends(5) + " ".join(long)), (3, ends(9) + " ".join(short) + " " + ends(7)), (4, ends(20) + " ".join(short) + " " + ends(30))]
    got = {r.doc_id: len(r.text.split()) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == 1000 and got[3] == 66
    assert got[2] < 5 + 2 * 16 and got[4] <= 100 - 32


def test_passages_of_short_sentences_are_found(spark):
    menu = "\n".join(f"Dish {i}." for i in range(9))
    rows = [(1, f"Lunch today.\n{menu}\nSee you."), (2, f"We also have this.\n{menu}\nCome soon."), (3, "Dish 1.\nDish 2.\nDish 3.\nNo more.")]
    got = {r.doc_id: (r.text, r.sentences_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("We also have this.\nCome soon.", 9), 3: (rows[2][1], 0)}


def test_short_sentences_match_brute_force(spark):
    random.seed(6)
    sentences = [" ".join(random.choices("abcdefgh", k=random.randrange(1, 5))) + "." for _ in range(12)]
    blocks = [" ".join(random.choices(sentences, k=7)) for _ in range(6)]
    rows = [(i, " ".join(random.choices(blocks + sentences, k=6))) for i in range(60)]
    got = {r.doc_id: (" ".join(r.text.split()), r.sentences_removed) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute(rows)
