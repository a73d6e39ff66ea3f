import random
from collections import defaultdict

from barflow.llm.boilerplate import remove_widespread_lines


def brute(rows, sites=5):
    where, first = defaultdict(set), {}
    for i, text, site, _ in rows:
        for line in (text or "").split("\n"):
            where[line.strip(" ")] |= {site} - {None}
            if i is not None:
                first[line.strip(" ")] = min(i, first.get(line.strip(" "), i))
    drop = lambda i, x: i is not None and x.strip() and len(where[x]) >= sites and first[x] != i
    return {(i, n): text if text is None else "\n".join(x for x in text.split("\n") if not drop(i, x.strip(" "))) for i, text, _, n in rows}


def test_matches_brute_force(spark):
    random.seed(4)
    common = [f"a line that stands on {n} sites" for n in range(3, 9)]
    rows = []
    for i in range(200):
        lines = [f"only in document {i}, once", "short"]
        site = random.randrange(30)
        lines += [line + " " * (i % 2) for n, line in enumerate(common, 3) if site < n]
        random.shuffle(lines)
        rows.append((i, "\n".join(lines), f"s{site}", "x"))
    rows += [(300, None, "s1", "x"), (301, "", None, "x"), (302, common[5], None, "x"), (None, common[5], "s2", "x"), (303, common[5] + "\n\n", "s2", "x"),
             (303, common[5] + "\n", "s2", "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    for sites in (1, 5):
        got = remove_widespread_lines(docs, sites)
        assert got.columns == [*docs.columns, "lines_removed"]
        assert {(r.doc_id, r.line): r.text for r in got.collect()} == brute(rows, sites)
    assert remove_widespread_lines(docs.limit(0)).count() == 0


def test_short_lines_count_and_blank_ones_stay(spark):
    text = "Share this article\n\n \t\r\n\u00a0\nOK\nonly on page {}"
    docs = spark.createDataFrame([(i, text.format(i), f"s{i}") for i in range(5)], "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_widespread_lines(docs).collect()}
    assert got == {0: (text.format(0), 0), **{i: (f"\n \t\r\n\u00a0\nonly on page {i}", 2) for i in range(1, 5)}}
