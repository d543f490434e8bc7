"""Align the tokens of two tokenizers and find each token's usual partner in the corpus.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends; two tokens are *linked* if they share
a group. How often a pair is linked is counted in documents, over the whole corpus.

The pairs of a block of texts are sorted by radix partition and first token into compressed runs, one per
partition. A k-way heap merge of runs counts every pair; since all pairs of a first token follow each other, its
highest count is known as it ends. The counts then go back along the runs to the documents that hold the pairs.
Large corpora have many runs, so batches of them are merged first: no task holds more than a batch of short
runs, or one partition's distinct pairs, which the vocabularies bound.

Neither tokenizer joins bytes across a single space between other characters, so texts are cut there and each
distinct stretch is aligned once per worker.

A text that is null or empty, or that a tokenizer does not give back byte for byte, has no tokens: all its numbers are 0
and its hash is ''. Rows that repeat, or have no id, count each on its own; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineagebook.llm.blocks import blocks, one_list, packed, unpacked
from lineagebook.llm.tokenizing import ranges
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
PARTITIONS = 64
BATCH = 1024   # blocks whose runs are merged at once
NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
_CUT = re.compile(r"(?<=\S) (?=\S)").split


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable bytes are themselves, the others
    are numbered from 256 on."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns stretches of text, remembering up to ``most`` of them."""

    def __init__(self, byte_level: str, pieces: str, most: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b, self.most = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces), most
        self.a.encode_special_tokens = True
        of_char = byte_level_characters()
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(of_char[c] for c in token) if all(c in of_char for c in token) else token.encode()
        self.b_bytes = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.shown: list[str | None] = []              # the groups as text; None if a tokenizer changes the bytes
        self.numbers = np.zeros((0, len(NUMBERS)), np.int64)
        self.pairs, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Align new stretches; each follows a space."""
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        sizes = np.zeros(len(words), np.int64)
        for i, (w, x, y) in enumerate(zip(words, a, b)):
            data = b" " + w.encode()
            if b"".join([self.a_bytes[t] for t in x]) == data == b"".join([self.b_bytes[t] for t in y]):
                sizes[i] = len(data)
            else:
                a[i] = b[i] = []
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (a, b))
        # Ends of tokens along all stretches laid end to end; common ends cut the groups.
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = np.intersect1d(a_ends, b_ends)
        a_in, b_in = (np.bincount(np.searchsorted(cuts, ends), minlength=len(cuts)) for ends in (a_ends, b_ends))
        a_first, b_first = np.cumsum(a_in) - a_in, np.cumsum(b_in) - b_in
        links = a_in * b_in
        group = np.repeat(np.arange(len(cuts)), links)
        place = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
        pairs = pair_codes(a[a_first[group] + place // b_in[group]], b[b_first[group] + place % b_in[group]])
        last = np.searchsorted(cuts, np.cumsum(sizes), "right")
        groups = np.diff(last, prepend=0)
        n_links = np.diff(np.concatenate(([0], np.cumsum(links)))[last], prepend=0)
        sides = [[",".join(map(str, side[f:f + n])) for f, n in zip(first.tolist(), many.tolist())]
                 for side, first, many in ((a.tolist(), a_first, a_in), (b.tolist(), b_first, b_in))]
        shown = [f"{x}|{y}" for x, y in zip(*sides)]
        self.shown += [";".join(shown[e - n:e]) if s else None for e, n, s in zip(last.tolist(), groups.tolist(), sizes.tolist())]
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.numbers = np.concatenate([self.numbers, np.stack([n_a, n_b, groups, n_links], 1)])
        self.starts = np.concatenate([self.starts, len(self.pairs) + np.cumsum(n_links) - n_links])
        self.pairs = np.concatenate([self.pairs, pairs])

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text its numbers and the hash of its groups; and for every link its text and its pair."""
        stretches = [_CUT(t) if t else [] for t in texts]
        if len(self.index) > self.most:
            self._forget()
        if new := list(set(chain.from_iterable(stretches)).difference(self.index)):
            self._learn(new)
        lengths = np.array([len(s) for s in stretches], np.int64)
        rows = np.fromiter(map(self.index.__getitem__, chain.from_iterable(stretches)), np.int64, int(lengths.sum()))
        of_text = np.repeat(np.arange(len(texts)), lengths)
        hashes, at = [], 0
        for n in lengths.tolist():
            shown = [self.shown[r] for r in rows[at:at + n].tolist()]
            hashes.append(hashlib.sha256(";".join(shown).encode()).hexdigest() if shown and None not in shown else "")
            at += n
        good = np.array([h != "" for h in hashes], bool)[of_text]
        rows, of_text = rows[good], of_text[good]
        numbers = np.stack([np.bincount(of_text, self.numbers[rows, i], len(texts)) for i in range(len(NUMBERS))], 1).astype(np.int64)
        links = self.numbers[rows, 3]
        return numbers, hashes, np.repeat(of_text, links), self.pairs[ranges(self.starts[rows], links)]


def pair_codes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Codes that sort pairs by partition (the last bits of a), then by a, then by b."""
    return a % PARTITIONS << 48 | a // PARTITIONS << 24 | b


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    return Aligner(byte_level, pieces)


def aligned_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per block: its documents' numbers, the pairs that each document holds, and the block's runs."""
    def run(stream):
        for block, batch in blocks(stream):
            numbers, hashes, of_link, pairs = aligner(byte_level, pieces).align(batch.column("text").to_pylist())
            codes, place = np.unique(pairs, return_inverse=True)
            held, times = np.unique(of_link * max(len(codes), 1) + place, return_counts=True)
            of_doc, place = np.divmod(held, max(len(codes), 1))
            docs_with = np.bincount(place, minlength=len(codes))
            cuts = np.searchsorted(codes >> 48, np.arange(PARTITIONS + 1))
            spans = [(p, a, b) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
            yield pa.RecordBatch.from_pydict({
                "block": [block], "doc_ids": one_list(batch.column("doc_id")), "numbers": [packed(numbers)], "hashes": [hashes],
                "n_pairs": [packed(np.bincount(of_doc, minlength=len(hashes)))], "places": [packed(place.astype(np.int32))],
                "times": [packed(times)], "runs": pa.array([[
                    {"part": p, "pairs": packed(codes[a:b]), "n": packed(docs_with[a:b])} for p, a, b in spans]], RUNS)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "block long, doc_ids array<long>, numbers binary, hashes array<string>, n_pairs binary, places binary, times binary, "
             "runs array<struct<part: int, pairs: binary, n: binary>>")


RUNS = pa.list_(pa.struct([("part", pa.int32()), ("pairs", pa.binary()), ("n", pa.binary())]))


def _merged(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of sorted runs, ascending, and the sums of their counts, by a k-way heap merge."""
    streams = [zip(unpacked(p, np.int64).tolist(), unpacked(n, np.int64).tolist())
               for p, n in zip(runs["pairs"].to_pylist(), runs["n"].to_pylist())]
    pairs, counts, last = [], [], None
    for pair, n in heapq.merge(*streams) if len(streams) > 1 else streams[0]:
        if pair == last:
            counts[-1] += n
        else:
            pairs.append(pair)
            counts.append(n)
            last = pair
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def merge_batch(key: tuple, runs: pa.Table) -> pa.Table:
    pairs, counts = _merged(runs)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "pairs": [packed(pairs)], "n": [packed(counts)]})


def merge_partition(key: tuple, runs: pa.Table) -> pa.Table:
    """A partition's pairs with their counts, and whether a count is the highest of its first token."""
    pairs, counts = _merged(runs)
    first = np.flatnonzero(np.diff(pairs >> 24, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(first, append=len(pairs)))
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "pairs": [packed(pairs)], "n": [packed(counts)],
                     "best": [packed(counts == highest)]})


def send_back(runs: pa.Table, totals: pa.Table) -> pa.Table:
    """For each run of a batch, the corpus-wide figures of its pairs in its own order."""
    pairs, counts, best = (unpacked(totals[c][0].as_py(), t) for c, t in (("pairs", np.int64), ("n", np.int64), ("best", bool)))
    at = [np.searchsorted(pairs, unpacked(p, np.int64)) for p in runs["pairs"].to_pylist()]
    return pa.table({"block": runs["block"], "part": runs["part"], "n": pa.array([packed(counts[i]) for i in at], pa.binary()),
                     "best": pa.array([packed(best[i]) for i in at], pa.binary())})


def summed(texts: pa.Table, figures: pa.Table) -> pa.Table:
    """One row per document of a block."""
    row, figures = texts.to_pylist()[0], sorted(figures.to_pylist(), key=lambda r: r["part"])
    counts = np.concatenate([np.zeros(0, np.int64), *(unpacked(f["n"], np.int64) for f in figures)])
    best = np.concatenate([np.zeros(0, bool), *(unpacked(f["best"], bool) for f in figures)])
    n_pairs, place, times = (unpacked(row[c], t) for c, t in (("n_pairs", np.int64), ("places", np.int32), ("times", np.int64)))
    bounds = np.concatenate(([0], np.cumsum(n_pairs)))
    total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x, dtype=np.int64)))[bounds])
    numbers = unpacked(row["numbers"], np.int64).reshape(-1, len(NUMBERS))
    return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64())} | {c: numbers[:, i] for i, c in enumerate(NUMBERS)} | {
        "n_best": total(times * best[place]), "count_sum": total(times * counts[place]), "groups_sha256": row["hashes"]})


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the tokens of both tokenizers, groups and links; ``n_best``, the links whose
    pair is the most common one of its first token; ``count_sum``, the sum of all links' counts; and a hash of the groups."""
    texts = cut_lineage(aligned_texts(docs, byte_level, pieces))
    batches = texts.count() // BATCH + 1
    runs = texts.select("block", F.explode("runs").alias("r")).select(
        F.col("block"), F.pmod(F.xxhash64("block"), F.lit(batches)).alias("batch"), "r.*")
    schema = "part int, pairs binary, n binary"
    part_runs = runs.select("part", "batch", "pairs", "n").groupBy("part", "batch").applyInArrow(merge_batch, schema)
    totals = cut_lineage(part_runs.groupBy("part").applyInArrow(merge_partition, schema + ", best binary"))
    per_batch = totals.select(F.col("part").alias("of_part"), "pairs", "n", "best",
                              F.explode(F.sequence(F.lit(0).cast("long"), F.lit(batches - 1).cast("long"))).alias("of_batch"))
    figures = runs.select("block", "part", "batch", "pairs").groupBy("part", "batch").cogroup(
        per_batch.groupBy("of_part", "of_batch")).applyInArrow(
        lambda left, right: send_back(left, right) if left.num_rows else BACK.empty_table(), "block long, part int, n binary, best binary")
    return texts.drop("runs").groupBy("block").cogroup(figures.withColumnRenamed("block", "of_block").groupBy("of_block")).applyInArrow(
        summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


BACK = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("n", pa.binary()), ("best", pa.binary())])


def vocabulary_paths(folder: str | None = None) -> tuple[str, str]:
    """The two vocabulary files in ``folder``, by default the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES)


def align_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus, with the byte-level tokenizer's tokens aligned to the word-piece one's."""
    return align(read_table(spark, sf_dir, "documents"), *vocabulary_paths())
