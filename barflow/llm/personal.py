"""Personal data in texts: strict patterns, and a classifier for what they miss.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Looser candidates are judged by labelers that vote without any labelled data: patterns of
their shape, lists of number prefixes, and the words around them.  Expectation-maximisation
estimates from the votes alone how reliable each labeler is; the resulting probabilities
train the span classifier that decides which candidates are added.
"""

from __future__ import annotations

from math import exp, log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Possessive forms (++) match the same as plain ones here and stay linear on long runs.  An
# address begins where its run of characters begins, or right after the match before.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Numbers of seven or more digits with any usual separators, and spelled-out addresses.
LOOSE = (r"[0-9](?:[ ().-]{0,2}+[0-9]){6,}+"
         r"|(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++")
# First digits of payment cards, and of international numbers in North America and Europe.
CARD_PREFIXES = "^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
DIAL_PREFIXES = "^(?:00)?(?:1|3[0-9]|4[0-9])"
# Words before a span that speak for personal data (English, German, French, Spanish) ...
CUES = r"\b(?:e-?mail|mail|contact|kontakt|call|phone|tel|telefon|téléphone|teléfono|mobile|fax|card|visa|karte|carte|tarjeta|ip|host)\b"
# ... or against it.
COUNTER_CUES = r"\b(?:isbn|issn|version|page|seite|token|key|hash|sha|id|nr|no|order|invoice)\b|[$€£#=]\s*$"
CONTEXT = 24
NEARBY = 60
SPAN = "array<struct<start:int,end:int,value:string>>"
LABELERS = ("shape", "prefix", "context", "neighbour", "checksum")
FEATURES = ("is_email", "is_ip", "is_card", "is_phone", "separated", "near", "cue", "counter", "luhn")


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point offsets (end exclusive), from
    the matches and the stretches of text between them."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value")))
        return F.struct(end.alias("at"), F.when(part["hit"].isNull(), done["out"]).otherwise(F.concat(done["out"], new)).alias("out"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out")), step, lambda done: done["out"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits pass the card checksum: from the right, every second one doubled."""
    figures = F.reverse(F.split(digits(value), ""))
    worth = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        (d.try_cast("int") * 2) % 10 + F.floor(d.try_cast("int") / 5).cast("int")))
    return F.aggregate(worth, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def strict_spans(text: Column, kind: str) -> Column:
    """Matches of a kind's pattern that pass its check."""
    worth_a_look = {"email": F.contains(text, F.lit("@")), "ip": text.rlike(r"[0-9]\.[0-9]"),
                    "card": text.rlike("(?:[0-9][ -]?){13}[0-9]"), "phone": F.contains(text, F.lit("+"))}[kind]
    size = lambda s: F.length(digits(s["value"]))
    check = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.right(p, F.lit(3)).try_cast("int") <= 255)),
        "card": lambda s: size(s).between(14, 19) & luhn(s["value"]),
        "phone": lambda s: size(s).between(10, 15),
    }[kind]
    return F.when(worth_a_look, F.filter(spans(text, PATTERNS[kind]), check)).otherwise(F.array().cast(SPAN))


def _judged(text: Column, base: Column, span: Column) -> Column:
    """A candidate's kind, the labelers' votes (1 for, 0 against, -1 none) and features."""
    value, figures = span["value"], digits(span["value"])
    size = F.length(figures)
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1, F.least(span["start"], F.lit(CONTEXT))))
    kind = (F.when(value.rlike("[A-Za-z]"), "email").when(value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"), "ip")
            .when(size >= 13, "card").otherwise("phone"))
    near = F.exists(base, lambda b: (b["start"] != span["start"]) & (b["start"] <= span["end"] + NEARBY) & (b["end"] >= span["start"] - NEARBY))
    cue, counter = before.rlike(CUES), before.rlike(COUNTER_CUES)
    vote = lambda good, bad: F.when(good, 1).when(bad, 0).otherwise(-1)
    passes = luhn(value)
    number = kind.isin("card", "phone")
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind"),
        vote((kind == "email") | size.isin(10, 11, 16) & number, number & ((size > 19) | (size < 9))).alias("shape"),
        vote((kind == "card") & figures.rlike(CARD_PREFIXES) | (kind == "phone") & figures.rlike(DIAL_PREFIXES), number).alias("prefix"),
        vote(cue, counter).alias("context"), vote(near, F.lit(False)).alias("neighbour"),
        vote((kind == "card") & passes, kind == "card").alias("checksum"),
        *((kind == k).cast("int").alias(f"is_{k}") for k in KINDS),
        value.rlike("[ ().-]").cast("int").alias("separated"), near.cast("int").alias("near"), cue.cast("int").alias("cue"),
        counter.cast("int").alias("counter"), passes.cast("int").alias("luhn"))


def reliabilities(votes: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """Probability that each vote pattern means personal data, by expectation-maximisation
    over patterns and their counts.  Starts from the share of votes in favour; each labeler
    has a rate of voting for, against or not at all for either class."""
    share = lambda v: (1 + v.count(1)) / (2 + v.count(1) + v.count(0))
    belief = [share(v) for v, _ in votes]
    total = sum(n for _, n in votes)
    for _ in range(rounds):
        sides = []
        for weight in ([b * n for b, (_, n) in zip(belief, votes, strict=True)], [(1 - b) * n for b, (_, n) in zip(belief, votes, strict=True)]):
            whole = sum(weight)
            rate = [{x: (1 + sum(w for w, (v, _) in zip(weight, votes, strict=True) if v[k] == x)) / (3 + whole) for x in (1, 0, -1)}
                    for k in range(len(LABELERS))]
            sides.append((log((1 + whole) / (2 + total)), rate))
        for i, (v, _) in enumerate(votes):
            good, bad = (prior + sum(log(rate[k][x]) for k, x in enumerate(v)) for prior, rate in sides)
            belief[i] = 1 / (1 + exp(min(700.0, bad - good)))
    return belief


def _classifier(candidates: DataFrame) -> tuple[list[float], float]:
    """Weights and intercept of the span classifier.  Works on counts of distinct votes and
    features, a table whose size does not depend on the corpus."""
    spark = candidates.sparkSession
    rows = candidates.groupBy(*LABELERS, *FEATURES).count().collect()
    if not rows:
        return [0.0] * len(FEATURES), -1.0
    patterns: dict[tuple[int, ...], int] = {}
    for r in rows:
        v = tuple(r[k] for k in LABELERS)
        patterns[v] = patterns.get(v, 0) + r["count"]
    belief = dict(zip(patterns, reliabilities(list(patterns.items())), strict=True))
    data = [(*(float(r[f]) for f in FEATURES), label, r["count"] * (p if label else 1 - p))
            for r in rows for p in [belief[tuple(r[k] for k in LABELERS)]] for label in (1.0, 0.0)]
    table = spark.createDataFrame(data, ", ".join([*(f"{f} double" for f in FEATURES), "label double, weight double"])).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(
        VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table).select("features", "label", "weight"))
    return [float(w) for w in model.coefficients], float(model.intercept)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the strict spans in ``base`` and the added ones
    in ``added``, both arrays of (start, end, kind) in order; ``end`` is exclusive.

    A null text counts as empty.  An added span never overlaps a strict one.  Other columns
    are not read; repeated rows and rows without an id are treated like any other."""
    text = F.col("text")
    named = lambda kind: F.transform(F.col(kind), lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), s["end"].alias("end"), s["value"].alias("value")))
    found = (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .select("id", "text", *(strict_spans(text, k).alias(k) for k in KINDS))
             .select("id", "text", F.array_sort(F.concat(*map(named, KINDS))).alias("base")))
    loose = F.when(text.rlike(r"[0-9](?:[ ().-]{0,2}[0-9]){6}|[\[(]at[\])]"), spans(text, LOOSE)).otherwise(F.array().cast(SPAN))
    overlaps = lambda s: F.exists("base", lambda b: (b["start"] < s["end"]) & (b["end"] > s["start"]))
    found = found.withColumn("loose", F.filter(loose, lambda s: ~overlaps(s)))
    found = materialize(found.select(
        "id", F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"), F.element_at(F.array(*map(F.lit, KINDS)), b["rank"] + 1).alias("kind"))).alias("base"),
        F.transform("base", lambda b: _judged(text, F.col("base"), b)).alias("sure"),
        F.transform("loose", lambda s: _judged(text, F.col("base"), s)).alias("loose")), "personal-data")
    weights, intercept = _classifier(found.select(F.explode(F.concat("sure", "loose")).alias("c")).select("c.*"))
    score = lambda c: sum((c[f] * w for f, w in zip(FEATURES, weights, strict=True)), F.lit(intercept))
    return found.select(
        F.col("id").alias(id_col), "base",
        F.transform(F.filter("loose", lambda c: score(c) > 0), lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), c["kind"].alias("kind"))).alias("added"))
