"""Whitening, language model scores and spelling variants against plain Python, odd rows included.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import tempfile
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapfold.llm import perplexity, secrets, spelling, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, n long, x string, component int"
DOCS = "doc_id long, text string, word string, n long, score double"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x", 7) for i, v in enumerate(rows)], EMBEDDINGS)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "w", 0, 0.0) for i, t in enumerate(texts)], DOCS)


def test_rank_one_updates_keep_the_decomposition_exact():
    rng = np.random.default_rng(5)
    for size in (1, 2, 9):
        x = np.floor(rng.normal(size=(300, size)) * 20)
        x[::5], x[:, -1] = x[0], x[:, 0]                        # copies, and a flat direction
        one, other = whitening.Spectrum.empty(size), whitening.Spectrum.empty(size)
        for i, row in enumerate(x):
            (one if i < 100 else other).add(row)
        one.combine(other)
        scatter = (x - x.mean(0)).T @ (x - x.mean(0))
        assert np.allclose((one.vectors * one.values) @ one.vectors.T, scatter, atol=1e-9 * scatter.max())
        assert np.allclose(one.vectors.T @ one.vectors, np.eye(size), atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(6)
    good = (rng.normal(size=(80, 6)) * [3, 2, 1, .5, .2, .1]).astype(np.float32).tolist()
    good += [good[0]] * 30 + [[-0.0] * 6]
    odd = [None, [], [1.0] * 5, [None, *good[0][1:]], [math.nan, *good[0][1:]], [math.inf, *good[0][1:]], [3e38, *good[0][1:]]]
    rows = whitening.whiten(vectors(spark, good + odd)).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in rows] == [(i, c) for i in range(len(good)) for c in range(1, 5)]
    x = np.floor(256 * np.array(good, float)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - total / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in rows]).reshape(-1, 4)
    assert np.allclose(np.abs(found), np.abs(expected), atol=1e-9)
    assert [r.deviation for r in rows[::4]] == ((n * x - total) ** 2).sum(1).tolist()
    assert np.allclose([r.explained for r in rows[:4]], values[::-1][:4] / values.sum())
    assert all(r.n == n and r.identity_error < 1e-9 for r in rows)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]] * 3])
def test_vectors_without_variance_have_no_components(spark, rows):
    assert whitening.whiten(vectors(spark, rows)).count() == 0


def test_text_scores(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "COMMON_WORDS", 20)           # so that most words are rare
    random.seed(8)
    pool = [f"w{i}" for i in range(60)]
    texts = [None, "", " \t", "The the THE", "x" * 3000, *(" ".join(random.choices(pool, range(60, 0, -1), k=40)) for _ in range(60))]
    texts += [texts[9]] * 20
    docs, held_out = documents(spark, texts), F.col("doc_id") % 3 == 2
    found = perplexity.score_texts(docs, held_out).orderBy("doc_id").collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None] for t in texts]
    counts = Counter(t for i, own in enumerate(tokens) if i % 3 != 2 for t in own)
    n, base = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    assert [(r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens) for r in found] == [
        (i, i % 3 == 2, len(own), sum(counts[t] > 0 for t in own), n) for i, own in enumerate(tokens)]
    for r, own in zip(found, tokens):
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / base) for t in own), rel_tol=1e-9)
        assert r.score < 0
    learned = [r for r in found if not r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in learned) > sum(r.base_score for r in learned)
    by_parts = perplexity.score_texts(docs, held_out, broadcast_bytes=0).orderBy("doc_id").collect()
    assert np.allclose([r.score for r in found], [r.score for r in by_parts])
    assert perplexity.score_texts(docs.limit(0), held_out).count() == 0


def test_many_texts_ask_for_their_counts_together(spark):
    random.seed(4)
    pool = [f"w{i}" for i in range(300)]
    docs = documents(spark, [" ".join(random.choices(pool, k=i % 7)) for i in range(3000)]).coalesce(1)
    held_out = F.col("doc_id") % 3 == 2
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    assert perplexity._tokenised(rows).count() == 1
    whole, by_parts = (perplexity.score_texts(docs, held_out, broadcast_bytes=n).orderBy("doc_id").collect()
                       for n in (perplexity.BROADCAST_BYTES, 0))
    assert [r[:5] for r in whole] == [r[:5] for r in by_parts]
    assert np.allclose([r.score for r in whole], [r.score for r in by_parts])


def test_counts_come_back_from_the_filter():
    rng = np.random.default_rng(9)
    keys = np.unique(rng.integers(0, 2 ** 63, 20000, dtype=np.uint64))
    counts = rng.integers(1, 1000, len(keys))
    blocks = perplexity.build_filter(keys[::2], counts[::2])
    found = perplexity.probe(blocks, np.zeros(len(keys), int), np.full(len(keys), len(blocks)), keys)
    true = perplexity.levels_of_counts(counts)
    assert (found[::2] >= true[::2]).all() and (found[::2] == true[::2]).mean() > 0.95
    assert (found[1::2] == 0).mean() > 0.95


def near(a, b):
    """By trying every edit."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("list_words", [spelling.LIST_WORDS, 3])
def test_spelling_variants(spark, monkeypatch, list_words):
    monkeypatch.setattr(spelling, "LIST_WORDS", list_words)      # 3 cuts lists into blocks
    random.seed(10)
    roots = ["anaanaanaana", "straße-über", "colorful", "zzzzzzzz", "y" * 80, "étéétéété", "tablespoon"]
    words = []
    for root in roots:
        words += [root] * 60
        for _ in range(60):
            i, c = random.randrange(len(root)), random.choice("anaez")
            word = random.choice([root[:i] + root[i + 1:], root[:i] + c + root[i:], root[:i] + c + root[i + 1:]])
            words += [word] * random.choice([1, 2, 2, 5])
    texts = [None, "", "12 34", "Short words only", *(" ".join(words[i::7]) for i in range(7))]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    neighbours = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in neighbours.items() if v}
    forms = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root_of(word):
        return root_of(forms[word]) if word in forms else word

    found = spelling.spelling_variants(documents(spark, texts)).collect()
    assert {tuple(r) for r in found} == {
        (w, forms.get(w), root_of(w), n, len(neighbours[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert len(found) == len(counts) and forms
    assert spelling.spelling_variants(documents(spark, [])).count() == 0


def test_a_ledger_without_files_and_texts_with_many_secrets(spark):
    ledger = tempfile.mkdtemp(prefix="ledger-test-")             # as a failed first write leaves it
    docs = documents(spark, ["é password = hunter22 " * 20000, None, "é password = hunter22"])
    start = time.time()
    found = {r.doc_id: r.secrets for r in secrets.scan_versions(docs, ledger).collect()}
    assert time.time() - start < 60
    assert [(s.start, s.end) for s in found[0]] == [(22 * i + 2, 22 * i + 21) for i in range(20000)]
    assert found[1] == [] and [(s.start, s.end) for s in found[2]] == [(2, 21)]
    files = {f for f in os.listdir(ledger) if f.endswith(".parquet")}
    secrets.scan_versions(docs, ledger).count()
    more = [os.path.join(ledger, f) for f in os.listdir(ledger) if f.endswith(".parquet") and f not in files]
    assert not more or spark.read.parquet(*more).count() == 0
