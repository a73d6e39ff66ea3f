import random

from barflow.llm.toxicity import drop_toxic, fit, score


def corpus(n, seed):
    """Made-up texts: category a shows in words of its own, b in others, c where both are."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = rng.choices([f"plain{j}" for j in range(200)], k=40)
        a, b = rng.random() < 0.4, rng.random() < 0.4
        words += rng.choices(["grumbling", "GRUMBLES"], k=2) * a + ["snarl", "snarling"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(a), int(b), int(a and b)))
    return rows


def test_held_out_accuracy_and_odd_rows(spark):
    train = spark.createDataFrame(corpus(600, 1), "doc_id long, text string, a int, b int, c int")
    labels = train.select("doc_id", "a", "b", "c").unionByName(
        spark.createDataFrame([(None, 1, 1, 1), (5000, 1, 1, 1), (1, None, 0, 0)], "doc_id long, a int, b int, c int"))
    chain = fit(train.select("doc_id", "text"), labels, ["a", "b", "c"])
    assert [len(w) - len(chain.terms) for w in chain.weights] == [0, 1, 2]
    rows = corpus(300, 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t, *_ in rows] + [(900, None, "x"), (901, "", "x"), (None, rows[0][1], "x")],
                                 "doc_id long, text string, p_a string")
    got = {r.doc_id: r for r in score(docs, chain).collect()}
    assert len(got) == 303
    for k, c in enumerate("abc"):
        right = sum((got[r[0]][f"p_{c}"] >= 0.5) == bool(r[2 + k]) for r in rows)
        assert right >= 285, (c, right)
    left = drop_toxic(docs, chain)
    assert left.columns == docs.columns
    kept = {r.doc_id for r in left.collect()}
    assert {900, 901, None} <= kept and 190 < len(kept) < 290
    assert score(docs.limit(0), chain).count() == 0


def test_alike_labels_and_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, bad int")
    assert drop_toxic(docs, fit(docs, labels, ["bad"])).count() == 2
    assert drop_toxic(docs, fit(docs, labels.limit(0), ["bad"])).count() == 2
