"""Texts as numbered words, a few megabytes at a time.

A *block* is what one task reads in one step: the distinct words of its texts and, per text, their
numbers. Jobs that need a corpus-wide figure for every word of every text look it up once per block and
distinct word. A very common word then costs one row per block, not one per use, and no table of all words
is ever sent to every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext

from lineagebook.llm.tokenizing import batches

BLOCK_BYTES = 4 << 20


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def unpacked(data: bytes, dtype) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype)


def blocks(stream, max_bytes: int = BLOCK_BYTES):
    """(block number, record batch) for every stretch of about ``max_bytes`` of text in a task's ``stream``.
    Numbers are unique across tasks: the task's own number is in their upper bits."""
    first = TaskContext.get().partitionId() << 32
    for i, batch in enumerate(batches(stream, max_bytes=max_bytes)):
        yield first + i, batch


def one_list(values: pa.Array) -> pa.Array:
    """``values`` as the single element of a list array."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def lower_case(texts: pa.Array) -> pa.Array:
    """A-Z in lower case, all else as it is; null counts as empty."""
    # In this order: on a slice that was cast first, Arrow's ascii_lower reads from the wrong place.
    return pc.fill_null(pc.ascii_lower(texts), "").cast(pa.large_string())


def numbered_words(parts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Numbers of the non-empty words in a list array, the n + 1 bounds between its lists, and the distinct
    words that the numbers stand for."""
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    offsets = np.asarray(parts.offsets)
    found = words.filter(real).dictionary_encode()
    return found.indices.to_numpy(), before[offsets - offsets[0]], found.dictionary
