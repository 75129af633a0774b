"""Toxicity from a factorization machine over hashed terms.

A term is the beginning of a word, so inflected forms share terms. The machine
adds a weight per term and a learned interaction per pair of terms: two harmless
terms may be toxic together. It is fitted on a bounded sample of labelled rows and
scores whole texts with array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import saved
from lotwise.llm.words import SLICE, Words, text_slices
from lotwise.session import ship_package

PREFIXES = (4, 5, 6, 7, 9)
BUCKETS = 1 << 18
SAMPLE_ROWS = 20_000
TERMS = 768


def _terms(words: Words, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and term, for terms whose bucket has an ``index`` of 0 or more."""
    doc, pairs = words.documents(), []
    for length in PREFIXES:
        term = index[words.hashes(fold=True, prefix=length) & np.uint64(BUCKETS - 1)].astype(np.int64)
        hit = term >= 0
        pairs.append(doc[hit] * BUCKETS + term[hit])
    pairs = np.unique(np.concatenate(pairs))
    return pairs // BUCKETS, pairs % BUCKETS


def _term_counts(batches):
    """Per bucket, how many texts of each label have the term; one partial row per bucket and task."""
    totals = np.zeros((2, BUCKETS), np.int64)
    everything = np.arange(BUCKETS)
    for batch in batches:
        for labels, data, offsets in text_slices([batch.select([1, 0])], SLICE):
            doc, term = _terms(Words(data, offsets), everything)
            toxic = labels.to_numpy()[doc]
            for y in (0, 1):
                totals[y] += np.bincount(term[toxic == y], minlength=BUCKETS)
    seen = np.flatnonzero(totals.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0, seen]), pa.array(totals[1, seen])],
                                     ["term", "clean", "toxic"])


@dataclass
class Machine:
    """Weights of a factorization machine; ``index`` maps buckets to rows of ``weights`` and ``factors``."""

    index: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, doc: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of ``n`` texts, given their distinct terms."""
        out = self.bias + np.bincount(doc, self.weights[term], n)
        for v in self.factors.T:
            out += (np.bincount(doc, v[term], n) ** 2 - np.bincount(doc, v[term] ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def fit_machine(index: np.ndarray, x: np.ndarray, y: np.ndarray, rank: int = 4, epochs: int = 30,
                decay: float = 3e-4, rate: float = 0.03) -> Machine:
    """Fit by Adam on the logistic loss, with an absolute penalty on term weights."""
    random = np.random.default_rng(11)
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3))
    size = x.shape[1]
    theta = np.concatenate([[np.log(share / (1 - share))], np.zeros(size), random.normal(0, 0.05, size * rank)])
    m, s, t = np.zeros_like(theta), np.zeros_like(theta), 0
    for _ in range(epochs):
        order = random.permutation(len(y))
        for at in range(0, len(y), 512):
            rows = x[order[at:at + 512]].astype(np.float64)
            w, v = theta[1:size + 1], theta[size + 1:].reshape(size, rank)
            inner = rows @ v
            z = theta[0] + rows @ w + ((inner ** 2).sum(1) - rows @ (v ** 2).sum(1)) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -50, 50))) - y[order[at:at + 512]]) / len(rows)
            by_term = rows.T @ error
            grad = np.concatenate([[error.sum()], by_term + decay * np.sign(w),
                                   (rows.T @ (error[:, None] * inner) - by_term[:, None] * v + decay * v).ravel()])
            t += 1
            m, s = 0.9 * m + 0.1 * grad, 0.999 * s + 0.001 * grad ** 2
            theta -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.999 ** t)) + 1e-8)
    return Machine(index, float(theta[0]), theta[1:size + 1], theta[size + 1:].reshape(size, rank))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, terms: int = TERMS) -> Machine | None:
    """Fit on at most ``sample_rows`` labelled rows, chosen by a hash of the id; None without both labels.

    ``labels`` holds ``(doc_id, label)``; those of other documents do not count. The ``terms`` whose frequency differs most clearly between
    the labels become features.
    """
    ship_package(docs.sparkSession)
    chosen = saved(labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("long").alias("label"))
                   .join(docs.select("doc_id"), "doc_id", "left_semi")
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    counts = (rows.mapInArrow(_term_counts, "term long, clean long, toxic long").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    n = chosen.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    if not n[0] or not n[1]:
        return None
    ratio = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * ((n[0] + 1) / (n[1] + 1)))
    weight = F.abs(ratio) * F.sqrt(F.col("toxic") + F.col("clean"))
    kept = [r.term for r in counts.orderBy(weight.desc(), "term").limit(terms).collect()]
    index = np.full(BUCKETS, -1, np.int32)
    index[kept] = np.arange(len(kept))

    def hits(batches):
        for batch in batches:
            for label, data, offsets in text_slices([batch.select([1, 0])], SLICE):
                doc, term = _terms(Words(data, offsets), index)
                at = np.searchsorted(doc, np.arange(len(label) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [label, pa.ListArray.from_arrays(pa.array(at), pa.array(term.astype(np.int32)))], ["label", "terms"])

    found = rows.mapInArrow(hits, "label long, terms array<int>").toArrow().combine_chunks()
    if not len(found):
        return None
    x = np.zeros((len(found), len(kept)), np.int8)
    lists = found["terms"].combine_chunks()
    x[np.repeat(np.arange(len(found)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = 1
    return fit_machine(index, x, found["label"].to_numpy().astype(float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS,
                    known: DataFrame | None = None) -> DataFrame:
    """Score every whole text: ``(doc_id, score)``, higher when label 1 is likelier.

    ``known`` holds the documents that ``labels`` speak of, by default ``docs`` themselves.
    Null and empty texts get the score of a text without terms. Without labelled rows of
    both kinds every score is 0.
    """
    model = train(docs if known is None else known, labels, sample_rows)
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def score(batches):
        for ids, data, offsets in text_slices(batches, SLICE):
            doc, term = _terms(Words(data, offsets), model.index)
            yield pa.RecordBatch.from_arrays([ids, pa.array(model.scores(doc, term, len(ids)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
