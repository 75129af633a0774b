"""Document quality from a sparse ensemble of rules over text statistics.

Small trees are grown on a bounded sample of labelled rows. Every path of a tree is a rule:
a conjunction of comparisons of statistics. A lasso-penalised logistic model
weighs the rules; most weights become zero. The remaining rules are compiled
into one Spark column expression, which scores all documents.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import saved
from lotwise.llm.words import Words, text_slices
from lotwise.session import ship_package

STATISTICS = ("log_words", "mean_word", "upper", "digits", "symbols", "bars", "breaks", "distinct", "repeated",
              "ended", "capitals")
SAMPLE_ROWS = 20_000


def _class(*members: object) -> np.ndarray:
    table = np.zeros(256, np.int64)
    for m in members:
        table[[m] if isinstance(m, int) else list(m)] = 1
    return table


_UPPER, _DIGIT = _class(range(65, 91)), _class(range(48, 58))
_SYMBOL = _class(b"!#$%&*+/<=>@[]^_`{}~\\")
_BAR, _BREAK, _STOP = _class(b"|"), _class(b"\n"), _class(b".,;:?")


def _statistics(batches):
    for ids, data, offsets in text_slices(batches):
        words = Words(data, offsets)
        n, size = np.maximum(words.counts, 1), np.maximum(np.diff(offsets), 1)

        def share(table: np.ndarray, of: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(table[data])])
            return np.diff(total[offsets]) / of

        doc, h = words.documents(), words.hashes(fold=True)
        order = np.lexsort((h, doc))
        fresh = np.ones(len(h), bool)
        fresh[1:] = (h[order][1:] != h[order][:-1]) | (doc[order][1:] != doc[order][:-1])
        again = np.zeros(len(h), bool)
        again[1:] = (h[1:] == h[:-1]) & (doc[1:] == doc[:-1])
        count = lambda mask, at: np.bincount(at[mask], minlength=len(n)) / n
        last, begin = data[words.ends - 1], data[words.starts]
        columns = (np.log1p(words.counts), np.bincount(doc, words.ends - words.starts, len(n)) / n, share(_UPPER, size),
                   share(_DIGIT, size), share(_SYMBOL, size), share(_BAR, n), share(_BREAK, n), count(fresh, doc[order]),
                   count(again, doc), count(_STOP[last] > 0, doc), count(_UPPER[begin] > 0, doc))
        yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *STATISTICS])


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of the whole text; a null or empty text has zeros."""
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _statistics, f"doc_id {dict(docs.dtypes)['doc_id']}, " + ", ".join(f"{c} double" for c in STATISTICS))


def _grow(x: np.ndarray, y: np.ndarray, columns: np.ndarray, depth: int, path: tuple = ()) -> list[tuple]:
    """All paths of a tree that splits squared error greedily, each a tuple of ``(column, above, cut)``."""
    found = [path] if path else []
    if not depth or len(y) < 20 or y.min() == y.max():
        return found
    best = None
    for c in columns:
        order = np.argsort(x[:, c], kind="stable")
        v, s = x[order, c], np.cumsum(y[order])
        k = np.arange(1, len(y))
        gain = np.where(v[1:] > v[:-1], s[:-1] ** 2 / k + (s[-1] - s[:-1]) ** 2 / (len(y) - k), -1)
        i = int(gain.argmax())
        if best is None or gain[i] > best[0]:
            best = gain[i], c, (v[i] + v[i + 1]) / 2
    if best[0] < 0:
        return found
    _, c, cut = best
    above = x[:, c] > cut
    return (found + _grow(x[above], y[above], columns, depth - 1, (*path, (int(c), True, float(cut))))
            + _grow(x[~above], y[~above], columns, depth - 1, (*path, (int(c), False, float(cut)))))


def _holds(rule: tuple, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, c] > cut) == above for c, above, cut in rule])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 24, depth: int = 3, penalty: float = 1e-3,
              steps: int = 600) -> tuple[float, list[tuple[float, tuple]]]:
    """Grow trees on random statistics and rows, then weigh their paths: ``(intercept, [(weight, rule)])``."""
    random = np.random.default_rng(7)
    rules: dict[tuple, None] = {}
    for _ in range(trees):
        rows = random.integers(0, len(y), min(len(y), 4000))
        columns = random.permutation(x.shape[1])[:max(2, x.shape[1] // 2)]
        rules.update(dict.fromkeys(_grow(x[rows], y[rows], columns, depth)))
    names = list(rules)
    base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    if not names:
        return base, []
    z = np.stack([_holds(r, x) for r in names], 1).astype(float)
    weights, bias, ahead, t = np.zeros(len(names)), base, np.zeros(len(names)), 1.0
    rate = 4 / np.linalg.eigvalsh(z.T @ z / len(y))[-1]
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(z @ ahead + bias))) - y
        step = ahead - rate * (z.T @ error) / len(y)
        new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)
        nt = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, weights, t = new + (t - 1) / nt * (new - weights), new, nt
        bias -= error.mean()
    return float(bias), [(float(w), r) for w, r in zip(weights, names, strict=True) if w]


def compile_rules(bias: float, rules: list[tuple[float, tuple]]) -> Column:
    """The model's probability as a column expression over the statistics."""
    def rule(weight: float, path: tuple) -> Column:
        tests = [F.col(STATISTICS[c]) > cut if above else F.col(STATISTICS[c]) <= cut for c, above, cut in path]
        return F.when(reduce(Column.__and__, tests), weight).otherwise(0.0)

    return 1 / (1 + F.exp(-sum((rule(w, r) for w, r in rules), F.lit(bias))))


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document: ``(doc_id, score)``, higher when label 1 is likelier.

    ``labels`` holds ``(doc_id, label)`` of the rows to learn from; at most ``sample_rows`` of them,
    chosen by a hash of the id, reach the fit. Null labels are ignored. Without labels
    every score is 0.5. Empty and null texts are scored like others.
    """
    facts = saved(text_statistics(docs))
    known = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("double"))
    rows = (facts.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
            .select("label", *STATISTICS).toPandas().to_numpy(float))
    if not len(rows):
        return facts.select("doc_id", F.lit(0.5).alias("score"))
    return facts.select("doc_id", compile_rules(*fit_rules(rows[:, 1:], rows[:, 0])).alias("score"))
