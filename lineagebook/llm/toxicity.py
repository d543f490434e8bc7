"""Score texts for toxicity by their nearest labelled examples.

Terms that set toxic and clean examples apart make up the vocabulary; texts are compared by the
cosine of their TF-IDF vectors over it, with document frequencies of the whole corpus. The examples
lie in an inverted index cut into blocks, each with the largest weight of every term in it. That
bounds the similarity of a whole block, so blocks that can't hold a nearer neighbour are skipped and
the neighbours found are exactly the nearest. Their labels vote by similarity; votes are calibrated on
the examples themselves, each scored without itself. The neighbours are returned as evidence.

Null and empty texts, and texts without a term of the vocabulary, have no neighbours and get the
examples' rate for such texts. Ties go to the example listed first (by text hash). Repeated labels of
a document count once, and toxic if one of them says so; null labels teach nothing. Without examples
every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.llm.language_id import held_out
from lineagebook.llm.tokenizing import batches
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

MAX_EXAMPLES = 10_000
NEIGHBOURS = 15
BLOCK = 64
LEAST_ASSOCIATION = 25.0  # chi-squared with one degree of freedom
THRESHOLD = 0.3
WORDS = re.compile(r"[^\W\d_]+").findall


def examples(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> DataFrame:
    """At most ``most`` labelled documents (doc_id, text, toxic), the first by the hash of their text.
    Copies of a text are one example, toxic if one of them is."""
    marks = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("order"))
    # The choice is made on hashes; only the chosen texts are fetched.
    chosen = cut_lineage(texts.select("doc_id", "order").join(marks, "doc_id").groupBy("order").agg(
        F.min("doc_id").alias("first"), F.max("toxic").alias("toxic")).orderBy("order").limit(most))
    return texts.join(chosen, "order").where(F.col("doc_id") == F.col("first")).dropDuplicates(["order"]).select("doc_id", "text", "toxic")


def telling_terms(rows: DataFrame, least: float = LEAST_ASSOCIATION) -> list[str]:
    """Words of the examples whose presence and label depend on each other, by chi-squared."""
    rows = rows.dropDuplicates(["text"])  # copies say no more than one of them
    toxic, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))))
    counts = rows.select("toxic", word.alias("word")).groupBy("word").agg(F.sum("toxic").alias("a"), F.count("*").alias("n"))
    a, n = F.col("a").cast("double"), F.col("n").cast("double")
    expected = n * toxic / max(total, 1)
    spread = expected * (1 - F.lit(toxic / max(total, 1))) * (1 - n / total)
    found = counts.where((n >= 5) & (spread > 0) & ((a - expected) ** 2 / spread >= least))
    return sorted(r["word"] for r in found.select("word").collect())


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``docs`` (with a column ``text``) with that column replaced by ``terms`` and ``counts``: which
    of ``terms`` the text has, and how often."""
    place = {t: i for i, t in enumerate(terms)}

    def run(stream):
        for batch in batches(stream):
            found = [Counter(map(place.get, WORDS(t.lower()))) if t else {} for t in batch.column("text").to_pylist()]
            kept = [sorted(k for k in f if k is not None) for f in found]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(kept, pa.list_(pa.int32())),
                 pa.array([[f[k] for k in ks] for f, ks in zip(found, kept)], pa.list_(pa.int32()))],
                [*rest.schema.names, "terms", "counts"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{types}, terms array<int>, counts array<int>")


class ExampleIndex:
    """Unit vectors of labelled examples in blocks of similar ones, with each block's largest weights."""

    def __init__(self, rows: list, idf: np.ndarray, neighbours: int = NEIGHBOURS):
        self.idf, self.neighbours = idf, neighbours
        vectors = np.zeros((len(rows), len(idf)), np.float64)
        for i, r in enumerate(rows):
            vectors[i, r["terms"]] = self.vector(r["terms"], r["counts"])
        has = vectors.any(1)
        labels = np.array([r["toxic"] for r in rows], float)
        self.rest = float(labels[~has].mean()) if (~has).any() else 0.0
        order = np.flatnonzero(has)
        order = order[np.lexsort((order, vectors[order].argmax(1) if len(order) else order))]
        self.vectors, self.labels, self.rank = vectors[order], labels[order], order
        self.ids = [rows[i]["doc_id"] for i in order]
        self.starts = np.arange(0, len(order), BLOCK)
        self.most = np.maximum.reduceat(self.vectors, self.starts, 0) if len(order) else np.zeros((0, len(idf)))
        self._calibrate()

    def vector(self, terms: list[int], counts: list[int]) -> np.ndarray:
        """The unit TF-IDF weights of these terms."""
        v = (1 + np.log(np.array(counts, float))) * self.idf[terms]
        return v / np.sqrt((v * v).sum()) if len(v) else v

    def nearest(self, terms: list[int], weights: np.ndarray, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the nearest examples that share a term, nearest first."""
        bounds = self.most[:, terms] @ weights
        places, near = np.zeros(0, int), np.zeros(0)
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or len(near) == self.neighbours and bounds[b] < near[-1] - 1e-9:
                break
            start = self.starts[b]
            s = self.vectors[start:start + BLOCK][:, terms] @ weights
            at = np.flatnonzero((s > 0) & (np.arange(start, start + len(s)) != without))
            places, near = np.concatenate([places, start + at]), np.concatenate([near, s[at]])
            best = np.lexsort((self.rank[places], -near.round(9)))[:self.neighbours]
            places, near = places[best], near[best]
        return places, near

    def vote(self, places: np.ndarray, near: np.ndarray) -> float:
        return float(near @ self.labels[places] / near.sum()) if len(near) else self.rest

    def _calibrate(self) -> None:
        """Pool adjacent violators: the rising step function from votes to labels that fits best."""
        votes = []
        for i, v in enumerate(self.vectors):
            terms = np.flatnonzero(v)
            votes.append(self.vote(*self.nearest(terms, v[terms], i)))
        steps: list[list[float]] = []
        for vote, label in sorted(zip(votes, self.labels)):
            steps.append([vote, label, 1.0])
            while len(steps) > 1 and steps[-2][1] / steps[-2][2] >= steps[-1][1] / steps[-1][2]:
                _, total, n = steps.pop()
                steps[-1][1] += total
                steps[-1][2] += n
        self.steps = np.array([s[0] for s in steps])
        self.values = np.array([(s[1] + self.rest) / (s[2] + 1) for s in steps])

    def score(self, terms: list[int], counts: list[int]) -> tuple[float, list[tuple[int, float, int]]]:
        """The calibrated probability of a toxic text, and its three nearest examples."""
        places, near = self.nearest(terms, self.vector(terms, counts)) if terms else (np.zeros(0, int), np.zeros(0))
        if not len(places):
            return self.rest, []
        step = max(int(np.searchsorted(self.steps, self.vote(places, near), "right")) - 1, 0)
        return float(self.values[step]), [(self.ids[p], float(c), int(self.labels[p]))
                                          for p, c in zip(places[:3], near[:3])]


def score(docs: DataFrame, labelled: DataFrame, most: int = MAX_EXAMPLES) -> DataFrame:
    """``docs`` with its text replaced by ``score``, ``predicted`` and ``evidence``, learned from the
    rows of ``labelled`` (doc_id, text, toxic)."""
    chosen = cut_lineage(labelled)
    terms = telling_terms(chosen)
    # One scan reads every text; what remains of each is a few numbers, used twice.
    counted = cut_lineage(term_counts(docs, terms))
    frequency = {r["t"]: r["n"] for r in counted.groupBy("terms").count().select(
        F.explode("terms").alias("t"), "count").groupBy("t").agg(F.sum("count").alias("n")).collect()}
    total = counted.count()
    idf = np.array([np.log((1 + total) / (1 + frequency.get(i, 0))) + 1 for i in range(len(terms))])
    rows = term_counts(chosen, terms).orderBy("doc_id").collect()
    index = ExampleIndex(rows, idf)

    def run(stream):
        seen: dict[tuple, tuple] = {}
        for batch in stream:
            keys = [(tuple(t), tuple(c)) for t, c in zip(batch.column("terms").to_pylist(), batch.column("counts").to_pylist())]
            for key in keys:
                if key not in seen:
                    seen[key] = index.score(*map(list, key))
            found = [seen[k] for k in keys]
            rest = batch.drop_columns(["terms", "counts"])
            scores = [f[0] for f in found]
            evidence = pa.array([[{"doc_id": i, "cosine": c, "toxic": y} for i, c, y in f[1]] for f in found],
                                pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(scores, pa.float64()),
                 pa.array([int(s >= THRESHOLD) for s in scores], pa.int32()), evidence],
                [*rest.schema.names, "score", "predicted", "evidence"])
            if len(seen) > 200_000:
                seen.clear()

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return counted.mapInArrow(run, f"{types}, score double, predicted int, "
                                   "evidence array<struct<doc_id: bigint, cosine: double, toxic: int>>")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    docs = read_table(spark, sf_dir, "documents")
    labelled = examples(docs.where(~held_out()), read_table(spark, sf_dir, "labels"))
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), labelled)
