"""Pack documents into training sequences of a fixed number of tokens.

Each task packs the documents it reads, a few megabytes of text at a time. Whole windows are cut
from documents first. The remainders are packed by *plan*: their lengths form a histogram, every
combination of up to four length classes that fills a window is a column, and non-negative least
squares finds how often to repeat each combination so that the histogram is used up. The counts
are rounded down; documents left over fill what the planned windows have free, cut where a window
ends. Only the last window of each group of documents can have padding.

Every id of every document lies in exactly one piece. Null and empty texts are one end id. Rows
with the same id, or a null id, are packed each on its own. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lineagebook.llm.tokenizing import batches, vocabulary_path, word_encoder
from lineagebook.sources.tables import read_table

WINDOW = 2048
CLASSES = 32
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


@lru_cache
def combinations(classes: int = CLASSES, depth: int = 4) -> np.ndarray:
    """Columns of class counts: every way to fill ``classes`` units with up to ``depth`` lengths."""
    found = []

    def extend(left: int, largest: int, parts: tuple[int, ...]):
        if not left:
            found.append(np.bincount(parts, minlength=classes + 1)[1:])
        elif len(parts) < depth:
            for part in range(min(left, largest), 0, -1):
                extend(left - part, part, (*parts, part))

    extend(classes, classes, ())
    return np.array(found, float).T


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    scale = max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= tolerance * scale:
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if (trial[active] > 0).all():
                break
            low = active & (trial <= 0)
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            active &= x > tolerance
        x = trial
    return x


def pack(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Pieces (document, start, length, sequence, offset) for documents of these lengths."""
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    for d in np.flatnonzero(lengths >= window):
        for k in range(lengths[d] // window):
            pieces.append((d, k * window, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    kind = -(-rest * CLASSES // window)
    waiting = [np.flatnonzero((kind == c) & (rest > 0)).tolist() for c in range(1, CLASSES + 1)]
    columns = combinations()
    repeats = np.floor(non_negative_least_squares(columns, np.array([len(w) for w in waiting], float)) + 1e-6)
    planned = []
    for c in np.flatnonzero(repeats):
        wanted = np.repeat(np.arange(CLASSES), columns[:, c].astype(int))
        for _ in range(int(repeats[c])):
            taken = []
            for k in wanted:
                if not waiting[k]:
                    break
                taken.append(waiting[k].pop())
            planned.append(taken)
    spare = [(d, int(lengths[d] - rest[d]), int(rest[d])) for w in waiting for d in w]
    while planned or spare:
        free = window
        if planned:
            for d in planned.pop(0):
                pieces.append((d, int(lengths[d] - rest[d]), int(rest[d]), sequence, window - free))
                free -= int(rest[d])
        while free and (spare or planned):
            if not spare:
                spare += [(d, int(lengths[d] - rest[d]), int(rest[d])) for d in planned.pop()]
                continue
            d, start, length = spare.pop()
            used = min(free, length)
            pieces.append((d, start, used, sequence, window - free))
            free -= used
            if used < length:
                spare.append((d, start + used, length - used))
        sequence += 1
    return np.array(pieces, np.int64).reshape(-1, 5)


def packed_pieces(docs: DataFrame, vocabulary: str, end_id: int = 1, window: int = WINDOW) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in sequences of ``window`` tokens.

    Needs no shuffle: sequence numbers carry the task's number in their upper bits, as Spark's
    own increasing ids do."""
    def place(stream):
        encoder, first = word_encoder(vocabulary), TaskContext.get().partitionId() << 33
        for batch in batches(stream):
            flat, bounds = encoder.encode(batch.column("text"))
            ids = np.insert(flat, bounds[1:], end_id).astype("<u4")
            lengths = np.diff(bounds) + 1
            starts = np.cumsum(lengths) - lengths
            doc, start, length, sequence, offset = pack(lengths, window).T
            at = starts[doc] + start
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "start": start, "length": length,
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at + length)], pa.int64()),
                "doc_tokens": lengths[doc], "sequence_id": first + sequence, "offset": offset})
            first += int(sequence.max()) + 1

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(place, PIECE_SCHEMA)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus, packed."""
    return packed_pieces(read_table(spark, sf_dir, "documents"), vocabulary_path())
