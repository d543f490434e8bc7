"""Fast, exact token ids for columns of text with the ``tokenizers`` library.

The word-level BPE vocabulary never merges across white space, so a text's ids are the ids of
its space-separated words in order. :class:`WordEncoder` therefore encodes each distinct word
once per worker and gathers the rest from a table, which gives the library's own ids several
times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
# Words of Latin letters, and behind them ASCII punctuation without apostrophes, which may belong to the letters.
_LATIN = "[a-zA-ZÀ-ÖØ-öø-ÿ]+"
_MARKS = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum() and c != "'")
_PLAIN = f"^{_LATIN}[{re.escape(_MARKS)}]*$"
_letters = re.compile(_LATIN).fullmatch


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every (start, length) span, one span after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between successive ``bounds``; an empty span sums to 0."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


class WordEncoder:
    """Encodes string arrays word by word, remembering about ``max_words`` distinct words.

    Latin letters need no Unicode normalisation beyond lower case, and punctuation behind them is a piece of its own.
    So such words are put together from the ids of their lower-case letters, which the library's model encodes
    directly, and of their punctuation; only these parts are remembered. Other words go through the whole tokenizer."""

    def __init__(self, path: str, max_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self.max_words = max_words
        self.index = {"": 0}  # each word's row in the arrays below, in order
        self.ids = np.zeros(0, np.uint32)
        self.starts, self.lengths, self.uses = np.zeros((3, 1), np.int64)

    def _forget(self) -> None:
        """Keep the quarter of ``max_words`` that most steps have used."""
        kept = np.union1d([0], np.argsort(-self.uses, kind="stable")[:self.max_words // 4])
        words = list(self.index)
        self.index = {words[row]: i for i, row in enumerate(kept.tolist())}
        self.ids = self.ids[ranges(self.starts[kept], self.lengths[kept])]
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _add(self, words: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.index.update(zip(words, range(len(self.index), len(self.index) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])
        self.ids = np.concatenate([self.ids, ids])

    def _learn(self, words: list[str]) -> None:
        letters = [bool(_letters(w)) for w in words]
        stems, other = list(compress(words, letters)), [w for w, is_stem in zip(words, letters) if not is_stem]
        runs = self.letters.encode_batch_fast(
            [" ".join(stems[i:i + 2000]) for i in range(0, len(stems), 2000)], add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.asarray(e.ids, np.uint32) for e in runs)])
        self._add(stems, ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        ids = [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self._add(other, np.concatenate([np.zeros(0, np.uint32), *ids]), np.array([len(x) for x in ids], np.int64))

    def _rows(self, words: pa.Array) -> np.ndarray:
        """The row of each of ``words``; new ones are learned."""
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in distinct if w not in self.index]:
            self._learn(new)
        rows = np.fromiter(map(self.index.__getitem__, distinct), np.int64, len(distinct))
        self.uses[rows] += 1
        return rows[words.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order and the n + 1 bounds between texts; null counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        parts = pc.split_pattern(texts, " ")
        words = parts.flatten().dictionary_encode()
        if len(self.index) > self.max_words:
            self._forget()
        distinct = words.dictionary
        plain, lower = pc.match_substring_regex(distinct, _PLAIN), pc.utf8_lower(distinct)
        stems = pc.if_else(plain, pc.utf8_rtrim(lower, _MARKS), distinct)
        marks = pc.if_else(plain, pc.replace_substring_regex(lower, f"^{_LATIN}", ""), "")
        rows = np.stack([self._rows(stems), self._rows(marks)], 1)
        lengths = self.lengths[rows]
        ids = self.ids[ranges(self.starts[rows].ravel(), lengths.ravel())]  # of the distinct words
        lengths = lengths.sum(1)
        starts, of = np.cumsum(lengths) - lengths, words.indices.to_numpy()
        ids, lengths = ids[ranges(starts[of], lengths[of])], lengths[of]
        bounds = np.asarray(parts.offsets) - parts.offsets[0].as_py()
        return ids, np.concatenate(([0], np.cumsum(lengths)))[bounds]


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``. Spark reuses its Python workers, so the words that one task
    has learned serve the next."""
    return WordEncoder(path)


def batches(stream, column: str = "text", max_bytes: int = 8 << 20):
    """Record batches cut into slices of about ``max_bytes`` of text, so that memory per step is
    bounded by that size or the longest single text."""
    for batch in stream:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
