"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other.  Each model sees the words of the text
and the probabilities of the categories before it; when it is trained, those come from
models that had not seen the document (out-of-fold), as they will when it scores new text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.words import ALPHANUMERIC, hash_spans, slices, words_of
from barflow.session import materialize

# Labelled documents the models are fitted on at most.
TRAIN_ROWS = 20_000
FOLDS = 3
# Words and word beginnings used as features at most, and in how many of the training
# documents one must be.
FEATURES = 20_000
LEAST_DOCUMENTS = 5
PREFIXES = (4, 5, 6)
REJECT = 0.5


@dataclass
class Chain:
    """``weights[k]`` holds the weights of the features, then of the categories before ``k``."""

    categories: list[str]
    terms: np.ndarray  # sorted hashes of the features
    weights: list[np.ndarray]
    intercepts: list[float]


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of all words and of the first bytes of longer words."""
    words = words_of(texts, ALPHANUMERIC)
    doc, size = np.repeat(np.arange(len(texts)), words.counts), words.end - words.start
    docs, found = [doc], [hash_spans(words.data, words.start, words.end)]
    for n in PREFIXES:
        long = size > n
        docs.append(doc[long])
        found.append(hash_spans(words.data, words.start[long], words.start[long] + n) ^ np.uint64(n))
    return np.concatenate(docs), np.concatenate(found)


def _known(texts: pa.Array, terms: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature number) pairs; ``seen`` marks the terms' lowest bits."""
    doc, h = _terms(texts)
    maybe = seen[h & np.uint64(len(seen) - 1)]
    doc, h = doc[maybe], h[maybe]
    at = np.minimum(np.searchsorted(terms, h), len(terms) - 1)
    hit = terms[at] == h
    pairs = np.unique(doc[hit] << 32 | at[hit])
    return pairs >> 32, pairs & 0xFFFFFFFF


def _marks(terms: np.ndarray) -> np.ndarray:
    seen = np.zeros(1 << 22, bool)
    seen[terms & np.uint64(len(seen) - 1)] = True
    return seen


def _select_terms(sample: DataFrame, categories: Sequence[str]) -> np.ndarray:
    """The features whose presence tells most about any category (largest squared
    difference from independence), among those in enough documents."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            doc, h = _terms(batch.column("text"))
            order = np.lexsort((h, doc))
            doc, h = doc[order], h[order]
            new = np.ones(len(h), bool)
            new[1:] = (doc[1:] != doc[:-1]) | (h[1:] != h[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[new].view(np.int64)), *(batch.column(c).take(pa.array(doc[new])) for c in categories)],
                ["h", *categories])

    rates = sample.agg(*(F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in categories)).first()
    score = [F.pow(F.sum(c) - F.count("*") * F.lit(rates[c]), F.lit(2)) / (F.count("*") * F.lit(rates[c] * (1 - rates[c]) + 1e-9))
             for c in categories]
    terms = (sample.select("text", *categories).mapInArrow(scan, ", ".join(["h long", *(f"{c} double" for c in categories)]))
             .groupBy("h").agg(F.count("*").alias("n"), F.greatest(*score, F.lit(0.0)).alias("score"))
             .filter(F.col("n") >= LEAST_DOCUMENTS).orderBy(F.desc("score"), "h").limit(FEATURES))
    return np.sort(np.array([r.h for r in terms.collect()], np.int64).view(np.uint64))


def fit(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_col: str = "doc_id",
        text_col: str = "text", rows: int = TRAIN_ROWS) -> Chain:
    """Train the chain on at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has the id and a 0/1 column for each category, in the order of prediction.
    Rows with a null id, text or label are not used.  A category whose labels are all alike
    is predicted as such."""
    known = labels.select(F.col(id_col).alias("id"), *(F.col(c).cast("double").alias(f"y{k}") for k, c in enumerate(categories)))
    known = known.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(rows)
    names = [f"y{k}" for k in range(len(categories))]
    sample = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
                         .join(known, "id"), "labelled")
    terms = _select_terms(sample, names)
    if not len(terms):
        terms = np.zeros(1, np.uint64)
    seen, size = _marks(terms), len(terms)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            doc, at = _known(batch.column("text"), terms, seen)
            edges = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(batch.column(c) for c in names),
                 pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(at.astype(np.int32)))],
                ["id", *names, "at"])

    sparse = F.udf(lambda at, before: Vectors.sparse(size + len(before), [*at, *range(size, size + len(before))],
                                                     [1.0] * len(at) + list(before)), VectorUDT())
    kind = sample.schema["id"].dataType.simpleString()
    table = (sample.mapInArrow(scan, ", ".join([f"id {kind}", *(f"{c} double" for c in names), "at array<int>"]))
             .withColumns({"fold": F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS)), "before": F.array().cast("array<double>")}))
    weights, intercepts = [], []
    for k, name in enumerate(names):
        table = materialize(table, "chain")
        model = LogisticRegression(featuresCol="x", labelCol=name, weightCol="weight", regParam=0.0005, maxIter=40, standardization=False)
        share = table.agg(F.avg(name)).first()[0] or 0.0
        # Rare categories weigh as much as the rest.
        data = table.withColumns({"x": sparse("at", "before"), "weight": F.when(F.col(name) == 1, 0.5 / max(share, 1e-9)).otherwise(0.5 / max(1 - share, 1e-9))})
        if share in (0.0, 1.0):
            weights.append(np.zeros(size + k))
            intercepts.append(30.0 if share > 0.5 else -30.0)
            table = table.withColumn("before", F.concat("before", F.array(F.lit(share))))
            continue
        final = model.fit(data)
        weights.append(np.array(final.coefficients.toArray()))
        intercepts.append(float(final.intercept))
        if k + 1 < len(names):
            parts = []
            for fold in range(FOLDS):
                rest = data.filter(F.col("fold") != fold)
                own = (model.fit(rest) if rest.select(name).distinct().count() == 2 else final).transform(data.filter(F.col("fold") == fold))
                parts.append(own.withColumn("before", F.concat("before", F.slice(vector_to_array("probability"), 2, 1)))
                             .select(table.columns))
            table = parts[0]
            for part in parts[1:]:
                table = table.unionByName(part)
    return Chain(list(categories), terms, weights, intercepts)


def score(docs: DataFrame, chain: Chain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and text of every row and the probability of each category in ``p_<category>``.
    A null text is scored as an empty one.  Other columns are not read."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen = _marks(model.terms)
        for batch in slices(batches, "text"):
            doc, at = _known(batch.column("text"), model.terms, seen)
            before: list[np.ndarray] = []
            for w, b in zip(model.weights, model.intercepts, strict=True):
                z = b + np.bincount(doc, w[at], batch.num_rows)
                for value, extra in zip(before, w[len(model.terms):], strict=True):
                    z = z + extra * value
                before.append(1 / (1 + np.exp(-np.clip(z, -500, 500))))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, before)], ["id", *names])

    names = [f"p_{c}" for c in chain.categories]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(scan, ", ".join([f"id {kind}", *(f"`{n}` double" for n in names)]))
            .withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, chain: Chain, reject: float = REJECT, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``docs`` without those whose last category is at least ``reject`` likely; rows
    without an id are kept."""
    bad = score(docs, chain, id_col, text_col).filter(F.col(f"p_{chain.categories[-1]}") >= reject).select(id_col)
    return docs.join(bad, id_col, "left_anti")
