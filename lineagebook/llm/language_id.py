"""Identify the language of texts with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of bytes from both sides and gives every position a probability
for each language; a text's probabilities are the means over its letters, so no part is skipped. It
is trained here, by backpropagation through time, on a bounded number of windows per language.

A null text, or one without letters, is ``und`` with score 0. Rows with a null language, or kept
out by the caller, teach nothing. Repeated rows are scored alike. With fewer than two languages to
learn, that language is given to every text with letters; with none, every text is ``und``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lineagebook.llm.tokenizing import batches
from lineagebook.sources.tables import read_table

WINDOW = 64
HIDDEN = 8
LANES = 1024  # windows read side by side; a step's arrays then stay in the processor's cache
WINDOWS_PER_LANGUAGE = 2000
SHARES = 4
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents, kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _squash(x: np.ndarray, scratch: np.ndarray) -> None:
    """x / (1 + |x|) in place: between -1 and 1 like tanh, at a tenth of its cost."""
    np.abs(x, out=scratch)
    scratch += 1
    x /= scratch


class ByteNetwork:
    """One gated recurrent layer in each direction, then a softmax at every position.

    ``inputs[d]`` holds what each byte adds to the three gates in direction d, so reading a byte is a
    table look-up; ``loops[d]`` is the recurrent matrix. Lanes, the texts read side by side, are the
    last axis of every array."""

    def __init__(self, languages: list[str], seed: int = 0, hidden: int = HIDDEN):
        r, self.languages, self.hidden = np.random.default_rng(seed), languages, hidden
        make = lambda *shape: (r.standard_normal(shape) * 0.3).astype(np.float32)
        self.weights = [make(2, 3 * hidden, 256), make(2, 3 * hidden, hidden),
                        make(len(languages), 2 * hidden), np.zeros((len(languages), 1), np.float32)]

    def _read(self, data: np.ndarray, direction: int, states: np.ndarray, tape: list | None = None) -> None:
        """Fill ``states`` (steps x hidden x lanes) with the state after each byte of ``data`` (steps x
        lanes); ``tape`` keeps what training needs. Every step works in the same few arrays."""
        inputs, loops, k = self.weights[0][direction], self.weights[1][direction], self.hidden
        x, u, scratch = (np.empty((3 * k, data.shape[1]), np.float32) for _ in range(3))
        h, n = np.zeros((2, k, data.shape[1]), np.float32)
        gates, z, r = x[:2 * k], x[:k], x[k:2 * k]
        for t in range(len(data))[::-1 if direction else 1]:
            inputs.take(data[t], 1, out=x, mode="clip")
            np.matmul(loops, h, out=u)
            gates += u[:2 * k]
            _squash(gates, scratch[:2 * k])
            gates *= 0.5
            gates += 0.5
            np.multiply(r, u[2 * k:], out=n)
            n += x[2 * k:]
            _squash(n, scratch[:k])
            if tape is not None:
                tape.append((t, *(a.copy() for a in (h, u[2 * k:], z, r, n))))
            h -= n
            h *= z
            h += n
            states[t] = h

    def probabilities(self, data: np.ndarray, tapes: tuple = (None, None)) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities (steps x languages x lanes) and the states behind them."""
        states = np.empty((len(data), 2 * self.hidden, data.shape[1]), np.float32)
        for d in (0, 1):
            self._read(data, d, states[:, d * self.hidden:(d + 1) * self.hidden], tapes[d])
        p = self.weights[2] @ states
        p += self.weights[3]
        np.exp(np.clip(p, -40, 40, out=p), out=p)
        p /= p.sum(1, keepdims=True)
        return p, states

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over all positions."""
        tapes, k = ([], []), self.hidden
        p, states = self.probabilities(data, tapes)
        p[:, labels, np.arange(len(labels))] -= 1
        p /= data.size
        grads = [np.zeros_like(w) for w in self.weights]
        grads[2] = np.einsum("tcl,thl->ch", p, states, optimize=True)
        grads[3] = p.sum((0, 2))[:, None]
        back = self.weights[2].T @ p
        for d in (0, 1):
            loops, carry = self.weights[1][d], 0
            for t, h, un, z, r, n in reversed(tapes[d]):
                g = back[t, d * k:(d + 1) * k] + carry
                gn = g * (1 - z) * (1 - np.abs(n)) ** 2
                gz = g * (h - n) * 0.5 * (1 - np.abs(2 * z - 1)) ** 2
                gr = gn * un * 0.5 * (1 - np.abs(2 * r - 1)) ** 2
                np.add.at(grads[0][d].T, data[t], np.concatenate([gz, gr, gn]).T)
                gu = np.concatenate([gz, gr, gn * r])
                grads[1][d] += gu @ h.T
                carry = g * z + loops.T @ gu
        return grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 160, lanes: int = 256,
            rate: float = 0.02, seed: int = 0) -> ByteNetwork:
        """Adam over random batches of ``windows`` (n x bytes)."""
        r = np.random.default_rng(seed)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            pick = r.integers(0, len(windows), lanes)
            for w, g, (m, v) in zip(self.weights, self.gradients(windows[pick].T, labels[pick]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - 0.9 * step / steps) * (m / (1 - 0.9 ** step)) / (
                    np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        return self

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Each text's mean probabilities over the bytes of its letters."""
        counts = np.array([-(-len(t) // WINDOW) for t in texts])
        data = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts)), np.uint8)
        data = data.reshape(-1, WINDOW)
        sums = np.zeros((len(data) + 1, len(self.languages)))
        for a in range(0, len(data), LANES):
            part = np.ascontiguousarray(data[a:a + LANES].T)
            letters = (part >= 128) | ((part | 32) - np.uint8(97) < 26)
            p, _ = self.probabilities(part)
            sums[a + 1:a + 1 + part.shape[1]] = np.einsum("tcl,tl->lc", p, letters.astype(np.float32), optimize=True)
        ends = np.concatenate(([0], np.cumsum(counts)))
        total = np.cumsum(sums, axis=0)[ends]
        found = total[1:] - total[:-1]
        return found / np.maximum(found.sum(1, keepdims=True), 1e-9)


def training_windows(docs: DataFrame, per_language: int = WINDOWS_PER_LANGUAGE) -> DataFrame:
    """At most ``per_language`` windows of each language in ``docs`` (text, lang), taken at hashed places of
    hashed texts. Copies of a text give one."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    windows = docs.where("lang is not null and text rlike '\\\\p{L}'").select(
        "lang", F.xxhash64("text", F.lit(1)).alias("order"), F.substring("text", place, F.lit(WINDOW)).alias("window")).distinct()
    # A few hashed shares per language keep each limit small enough for Spark to apply before its shuffle.
    first = Window.partitionBy("lang", F.pmod("order", F.lit(SHARES))).orderBy("order", "window")
    return windows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= per_language // SHARES)


def train(docs: DataFrame, per_language: int = WINDOWS_PER_LANGUAGE) -> ByteNetwork:
    """A network for the languages in ``docs`` (text, lang), from their :func:`training_windows`."""
    rows = training_windows(docs, per_language).orderBy("lang", "order", "window").collect()
    languages = sorted({r["lang"] for r in rows})
    network = ByteNetwork(languages)
    if len(languages) > 1:
        data = b"".join(r["window"].encode()[:WINDOW].ljust(WINDOW, b" ") for r in rows)
        labels = np.array([languages.index(r["lang"]) for r in rows])
        # Languages weigh alike, however many documents each has.
        order = np.concatenate([np.resize(np.flatnonzero(labels == c), per_language) for c in range(len(languages))])
        network.fit(np.frombuffer(data, np.uint8).reshape(-1, WINDOW)[order], labels[order])
    return network


def identify(docs: DataFrame, network: ByteNetwork, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with all its columns, then the ``language`` and its probability, ``score``. Columns of these names
    are replaced."""
    names = np.array([*network.languages, UNKNOWN], object)

    def run(stream):
        for batch in batches(stream, max_bytes=2 << 20):
            texts = batch.column("text").to_pylist()
            known = np.array([has_letter(t) for t in texts]) & (len(names) > 1)
            best, chance = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.any():
                p = network.pooled([t.encode() for t, k in zip(texts, known) if k])
                best[known], chance[known] = p.argmax(1), p.max(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best]), pa.array(np.clip(chance, 0, 1))],
                                             [*batch.schema.names, language, score])

    docs = docs.drop(language, score)
    schema = StructType([*docs.schema, StructField(language, StringType()), StructField(score, DoubleType())])
    return docs.mapInArrow(run, schema)


def identify_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    network = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), network).drop("text")
