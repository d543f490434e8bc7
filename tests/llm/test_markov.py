"""The hidden Markov model against sums over all paths, and its counts against a plain count."""

from __future__ import annotations

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from lineagebook.llm import markov


@pytest.fixture(scope="module")
def model():
    r = np.random.default_rng(1)
    one = lambda *shape: (x := r.random(shape)) / x.sum(-1, keepdims=True)
    return markov.StateModel(one(2), one(2, 2), one(2, 5))


def paths(model, text):
    """Probability of every path of states through a text."""
    for path in itertools.product(range(2), repeat=len(text)):
        p = model.start[path[0]]
        for i, (s, t) in enumerate(zip(path, text)):
            p *= model.emits[s, t] * (model.moves[path[i - 1], s] if i else 1)
        yield path, p


def test_likelihood_and_expected_counts_equal_sums_over_all_paths(model, monkeypatch):
    monkeypatch.setattr(markov, "ROW", 3)  # so that texts cross rows
    r = np.random.default_rng(2)
    texts = [r.integers(0, 5, n) for n in (1, 7, 2, 3, 8, 1)]
    tokens, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    firsts = markov._firsts(lengths)
    start, moves, emits = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 5))
    want = []
    for text in texts:
        total = sum(p for _, p in paths(model, text))
        want.append(math.log10(total))
        for path, p in paths(model, text):
            start[path[0]] += p / total
            for i, (s, t) in enumerate(zip(path, text)):
                emits[s, t] += p / total
                if i:
                    moves[path[i - 1], s] += p / total
    logs = model.forward(tokens, firsts)
    assert np.allclose(np.add.reduceat(logs, np.cumsum(lengths) - lengths), want)
    got = model.expected(tokens, firsts)
    assert np.allclose(got[0], start) and np.allclose(got[1], moves) and np.allclose(got[2], emits) and np.isclose(got[3], sum(want))


def test_long_texts_do_not_underflow(model):
    tokens = np.random.default_rng(3).integers(0, 5, 50_000)
    logs = model.forward(tokens, markov._firsts(np.array([50_000])))
    assert np.isfinite(logs).all() and -1.5 < logs.mean() < 0


def scores(docs):
    return markov.score(docs.select("doc_id", "text", markov.held_out().alias("held_out"))).collect()


def test_counts_and_held_out_scores(spark):
    r = random.Random(5)
    words = {s: [f"{s}{i}" for i in range(40)] for s in "ab"}
    rows = [(i, " ".join(r.choices(words["ab"[i % 2]], k=r.randint(5, 60)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, " \t\v "), (None, "A0 no id"), (3, "B1\x0bb1 a repeated id"), (604, "É b1 " * 4000)]
    got = scores(spark.createDataFrame([(*x, "kept") for x in rows], "doc_id long, text string, score string").repartition(5))
    tokens = lambda t: [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [""]
    out = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, t in rows if not out(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or -1, out(i), len(tokens(t)), sum(w in counts for w in tokens(t)), n,
                   round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 5)) for i, t in rows)
    assert sorted((x.doc_id or -1, x.held_out, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 5)) for x in got) == want
    # Two vocabularies that never mix: knowing which one a text uses halves the choice of every word.
    unseen = [x for x in got if x.held_out and x.n_tokens > 5]
    assert sum(x.score - x.base_score for x in unseen) > 0.2 * sum(x.n_tokens for x in unseen)


def test_nothing_to_learn_from_and_no_rows(spark, no_docs):
    held = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    got = markov.score(held.selectExpr("*", "true held_out")).collect()
    assert [(x.n_known, x.train_tokens) for x in got] == [(0, 0)] * 2 and all(math.isfinite(x.score) for x in got)
    assert scores(no_docs) == []
