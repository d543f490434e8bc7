"""Token ids in grammar-compressed files with random access.

Documents are sorted by id, encoded, and written as *shards* of about a million ids. Each shard
is compressed by Re-Pair: frequent pairs of adjacent symbols are replaced by a new symbol, again
and again, so repeated passages shrink to a few symbols. A shard row holds

* ``symbols``: the compressed sequence, unsigned 16-bit;
* ``rules``: for each new symbol its left and right part, and ``rule_lengths``: how many ids it
  stands for, from which any id position is found without decoding what lies before it;
* ``doc_ids``, ``doc_symbols``, ``doc_tokens``: the documents, in order, with their extents.

Shards are Parquet rows, so they can be written to and read from any store Spark knows, a failed
task leaves nothing behind, and reading only some shards or columns costs only those.

Texts: null and empty texts become the end id alone. Repeated rows each keep their own place.
Null ids sort first. An empty table gives no shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook.llm.tokenizing import batches, ids_crc32, ranges, vocabulary_path, word_encoder
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

SHARD_TOKENS = 1 << 20
PASSES = 6
FIRST_RULE = 49408
MAX_RULES = (1 << 16) - FIRST_RULE
SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<bigint>, doc_symbols array<int>, "
                "doc_tokens array<int>, rules binary, rule_lengths binary, symbols binary")


def _frequent_pairs(pairs: np.ndarray, most: int, least: int) -> np.ndarray:
    ordered = np.sort(pairs)
    at = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    counts = np.diff(at, append=len(ordered))
    often = np.flatnonzero(counts >= least)
    return ordered[at[often[np.argsort(-counts[often], kind="stable")[:most]]]]


def re_pair(ids: np.ndarray, ends: np.ndarray, passes: int = PASSES, least: int = 8):
    """Compress ``ids`` (below 49,408): symbols, rules (n x 2), and the new places of ``ends``.

    Each pass replaces the most frequent pairs, all at once and from left to right. Symbols at
    ``ends`` (the end of each document) join no pair, so documents stay separate."""
    symbols, ends = ids.astype(np.uint32), np.asarray(ends)
    rules = [np.zeros((0, 2), np.uint32)]
    made = 0
    for _ in range(passes):
        if len(symbols) < 2:
            break
        pairs = symbols[:-1] << 16 | symbols[1:]
        free = np.ones(len(pairs), bool)
        free[ends[ends < len(pairs)]] = False
        free[ends[ends > 0] - 1] = False
        chosen = _frequent_pairs(pairs[free], MAX_RULES // passes, least) if free.any() else pairs[:0]
        if not len(chosen):
            break
        # A small hash table from pair to rule; of two pairs in one slot the more frequent stays.
        slot = lambda p: (p * np.uint32(2654435761)) >> np.uint32(12)
        table = np.zeros(1 << 20, np.uint16)
        table[slot(chosen[::-1])] = np.arange(len(chosen))[::-1]
        rule = table[slot(pairs)]
        at = np.flatnonzero((chosen[rule] == pairs) & free)
        place = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, place, 0))
        at = at[(place - run) % 2 == 0]
        symbols[at] = FIRST_RULE + made + rule[at]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        ends = ends - np.searchsorted(at, ends)
        symbols = symbols[keep]
        rules.append(np.stack([chosen >> 16, chosen & 0xFFFF], 1))
        made += len(chosen)
    return symbols.astype(np.uint16), np.concatenate(rules).astype(np.uint16), ends


def expansion(rules: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids every symbol stands for: flat ids, and each symbol's start and length there."""
    flat = np.concatenate([np.arange(FIRST_RULE), FIRST_RULE + np.arange(len(rules))]).astype(np.uint32)
    lengths = np.ones(len(flat), np.int64)
    while (big := flat >= FIRST_RULE).any():
        owner = np.repeat(np.arange(len(lengths)), lengths)
        wide = np.repeat(flat, 1 + big)
        at = np.cumsum(1 + big) - 1
        wide[at[big] - 1] = rules[flat[big] - FIRST_RULE, 0]
        wide[at[big]] = rules[flat[big] - FIRST_RULE, 1]
        lengths = np.bincount(np.repeat(owner, 1 + big), minlength=len(lengths))
        flat = wide
    return flat, np.cumsum(lengths) - lengths, lengths


def rule_lengths(rules: np.ndarray) -> np.ndarray:
    return expansion(rules)[2][FIRST_RULE:]


def decode(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """All ids behind ``symbols``."""
    flat, starts, lengths = expansion(rules)
    return flat[ranges(starts[symbols], lengths[symbols])]


def decode_span(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ids from position ``start`` to before ``stop`` of a shard, decoding only the symbols that
    hold them. ``lengths`` are the shard's stored rule lengths."""
    each = np.ones(len(symbols), np.int64)
    big = symbols >= FIRST_RULE
    each[big] = lengths[symbols[big] - FIRST_RULE]
    ends = np.cumsum(each)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    before = int(ends[a - 1]) if a else 0
    return decode(symbols[a:b], rules)[start - before:stop - before]


def token_shards(docs: DataFrame, vocabulary: str, end_id: int = 2) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into compressed shards.

    A range partition splits the order over tasks; the text's hash as second key splits even one
    id that repeats without end."""
    def encode(stream):
        encoder, part, shard = word_encoder(vocabulary), TaskContext.get().partitionId(), 0
        ids, doc_ids, sizes = [], [], []

        def full():
            ends = np.cumsum(sizes) - 1
            symbols, rules, at = re_pair(np.concatenate(ids), ends)
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()),
                "n_tokens": pa.array([int(ends[-1]) + 1], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_symbols": pa.array([np.diff(at, prepend=-1)], pa.list_(pa.int32())),
                "doc_tokens": pa.array([sizes], pa.list_(pa.int32())),
                "rules": [rules.astype("<u2").tobytes()],
                "rule_lengths": [rule_lengths(rules).astype("<u4").tobytes()],
                "symbols": [symbols.astype("<u2").tobytes()]})

        for batch in batches(stream, max_bytes=4 << 20):
            flat, bounds = encoder.encode(batch.column("text"))
            with_end = np.insert(flat, bounds[1:], end_id)
            ids.append(with_end)
            doc_ids += batch.column("doc_id").to_pylist()
            sizes += (np.diff(bounds) + 1).tolist()
            if sum(map(len, ids)) >= SHARD_TOKENS:
                yield full()
                ids, doc_ids, sizes, shard = [], [], [], shard + 1
        if ids:
            yield full()

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, SHARD_SCHEMA)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 2) -> None:
    """Write ``docs`` as token files in the folder ``path``, which must not exist yet."""
    token_shards(docs, vocabulary, end_id).write.mode("errorifexists").parquet(path)


def read_shard(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules and rule lengths of one shard row."""
    return (np.frombuffer(row["symbols"], "<u2"), np.frombuffer(row["rules"], "<u2").reshape(-1, 2),
            np.frombuffer(row["rule_lengths"], "<u4"))


def documents_in(shards: DataFrame) -> DataFrame:
    """Decode shards to one row per document: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32, plus the shard that holds it (part, shard)."""
    def digest(stream):
        for batch in stream:
            for row in batch.to_pylist():
                symbols, rules, _ = read_shard(row)
                ids = decode(symbols, rules)
                bounds = np.cumsum([0, *row["doc_tokens"]])
                n = len(row["doc_ids"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "within": pa.array(bounds[:-1], pa.int64()),
                    "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                    "ids_crc32": pa.array([ids_crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])], pa.int64()),
                    "part": pa.array([row["part"]] * n, pa.int32()),
                    "shard": pa.array([row["shard"]] * n, pa.int32())})

    found = shards.mapInArrow(
        digest, "doc_id long, within long, n_tokens long, ids_crc32 long, part int, shard int")
    # Sums per part first, so that the one ordered pass sees a row per write task, not per shard.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start"))
    starts = shards.select("part", "shard", F.coalesce(
        F.sum("n_tokens").over(before.partitionBy("part").orderBy("shard")), F.lit(0)).alias("shard_start"))
    return found.join(starts.join(parts, "part"), ["part", "shard"]).select(
        "doc_id", (F.col("part_start") + F.col("shard_start") + F.col("within")).alias("start"),
        "n_tokens", "ids_crc32", "part", "shard")


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back, and describe every document."""
    docs = read_table(spark, sf_dir, "documents")
    return documents_in(cut_lineage(token_shards(docs, vocabulary_path())))
