"""Runs of words, BPE by tables and centroid clusters against brute-force versions. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from lotwise.llm import centroids, merge_bpe, queries, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The odd columns must change nothing.
SCHEMA = "doc_id long, text string, ids string, runs string"


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _repeating_texts() -> list[str | None]:
    pick = random.Random(11)
    texts = [None, "", " \n\t ", "one", "a " * 23, "a " * 24, "a\n" * 25 + "b", "a b " * 400 + "a", "x" * 9000, "aa bb aab b " * 9]
    for _ in range(150):
        words: list[str] = []
        for _ in range(pick.randrange(1, 6)):
            unit = [pick.choice("a b the of 1 2 3".split()) for _ in range(pick.choice([1, 2, 3, 7, 8, 9, 40]))]
            words += unit * pick.choice([1, 2, 3, 4, 9, 20]) + [pick.choice("ab")] * pick.randrange(3)
            words += [str(pick.randrange(10**6)) for _ in range(pick.choice([0, 0, 50]))]
        texts.append(pick.choice([" ", "\n", " \t"]).join(words))
    return texts


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Walk along each period, smallest first."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                if at + period - start >= max(24, 3 * period):
                    found.setdefault((start, at + period - start), period)
                start = at + 1
    return sorted((*place, period) for place, period in found.items())


def test_runs_are_found_and_collapsed(spark):
    texts = _repeating_texts()
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)] + [(None, "a " * 30, "", ""), (5, texts[5], "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = word_runs.collapse_runs(docs)
    report = sorted(map(tuple, word_runs.run_report(got).collect()), key=repr)
    expected, reports = [], []
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        runs = _runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((i, runs, left))
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        reports.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                        _sha("".join("%d,%d,%d\n" % r for r in runs).encode()), _sha(left.encode())))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.text) for r in got.collect()), key=repr) == sorted(expected, key=repr)
    assert report == sorted(reports, key=repr)
    assert word_runs.run_report(word_runs.collapse_runs(docs.limit(0))).count() == 0


def test_common_prefixes_of_places():
    import numpy as np
    pick = np.random.default_rng(4)
    line = np.concatenate([np.repeat(pick.integers(0, 2, 40), 20), np.tile([1, 0, 1], 90), np.arange(5, 5 + word_runs.PADDING)])
    size = len(line) - word_runs.PADDING
    x, y = pick.integers(0, size, (2, 4000))
    x, y = x[x != y], y[x != y]
    expected = [next(k for k in range(len(line)) if line[a + k] != line[b + k]) for a, b in zip(x, y, strict=True)]
    assert word_runs.CommonPrefixes(line)(x, y).tolist() == expected


@pytest.fixture(scope="module")
def tokenizer_path():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def _texts_to_encode() -> list[str | None]:
    pick = random.Random(2)
    parts = ["a", "th", "ing", " ", "  ", "\n", "\x85", "\xa0", "　", "\x1c", "é", "日本", "🙂", "'s", "'ll", "<|endoftext|>",
             "<|endof", "text|>", "12", "...", "aaaa", "--"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(50))) for _ in range(2000)]
    return [None, "", "a" * 20_001, "ab" * 9000, " " * 999, "<|endoftext|>" * 3, *texts]


def test_ids_are_those_of_the_tokenizer(spark, tokenizer_path):
    texts = _texts_to_encode()
    docs = spark.createDataFrame([(i, t, "clash", "") for i, t in enumerate(texts)] + [(None, "x", "", ""), (1, "", "", "")], SCHEMA)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    model = Tokenizer.from_file(tokenizer_path)
    encoded = merge_bpe.encode_texts(docs, spec)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in merge_bpe.decode_ids(encoded, spec).collect()}
    digests = {r.doc_id: tuple(r)[1:] for r in merge_bpe.round_trip(docs, spec).collect()}
    for i, text in enumerate(texts):
        known = model.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == known
        assert decoded[i] == (text or "")
        assert digests[i] == (len(known), _sha(b"".join(k.to_bytes(4, "little") for k in known)), _sha((text or "").encode()))
    assert ids[None] == model.encode("x").ids
    assert merge_bpe.round_trip(docs.limit(0), spec).count() == merge_bpe.encode_texts(docs.limit(0), spec).count() == 0


def test_other_tokenizers_are_refused(spark):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file, pytest.raises(ValueError):
        merge_bpe.MergeBpe(file.read())


def _clustered(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict:
    """Plain k-means on integers."""
    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centres))
    first = sorted(vectors, key=lambda i: _sha(f"1:{i}".encode()))[:clusters]
    centres = [vectors[i] for i in first]
    for _ in range(rounds):
        groups: dict[int, list] = {}
        for v in vectors.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c for k, c in enumerate(centres)]
    placed = {i: nearest(v) for i, v in vectors.items()}
    inertia = {k: sum(d for d, c in placed.values() if c == k) for k in range(clusters)}
    return {i: (k, d, inertia[k], sum(inertia.values()), _sha(",".join(map(str, centres[k])).encode())) for i, (d, k) in placed.items()}


@pytest.mark.parametrize("count", [3, 120])
def test_clusters_equal_plain_rounds(spark, count):
    pick = random.Random(count)
    good = {i: [pick.choice([-1.5, -0.3, 0.0, 0.01, 0.7]) + i % 3 for _ in range(4)] for i in range(count)}
    good[count] = good[1]
    odd = [None, [], [1.0] * 3, [1.0] * 5, [1.0, None, 1.0, 1.0], [math.nan, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0], [3e38, 0.0, 0.0, 0.0]]
    rows = [*good.items(), *((1000 + i, v) for i, v in enumerate(odd))]
    vectors = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(3)
    got = centroids.centroid_clusters(vectors, clusters=5, width=4)
    expected = _clustered({i: [math.floor(64 * x) for x in v] for i, v in good.items()}, min(5, len(good)), 3)
    assert {r.vec_id: tuple(r)[1:] for r in got.collect()} == expected
    none = centroids.centroid_clusters(vectors.limit(0), clusters=5, width=4)
    assert none.count() == 0 and none.dtypes == got.dtypes


def test_vectors_without_an_id_and_repeated_ones_are_placed(spark):
    vectors = spark.createDataFrame([(None, [1.0]), (None, [5.0]), (1, [1.0]), (1, [1.0]), (2, [5.0])], "vec_id long, embedding array<float>")
    rows = centroids.centroid_clusters(vectors, clusters=3, width=1).collect()
    assert len(rows) == 5 and {r.inertia for r in rows} == {0}


def test_queries_read_whole_tables(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet").count()
    assert queries.merge_bpe_round_trip(spark, tables).count() == docs
    assert queries.embedding_clusters(spark, tables).count() > 0
