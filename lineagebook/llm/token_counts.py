"""Count tokens with a finite-state transducer compiled from the tokenizer's merge table.

Byte-pair encoding of a word can be read left to right: the last token of every prefix is the one
token that ends there and stays separate from the last token before it. So a state needs only the
suffix that can still become part of a token, with the last tokens at its positions, and there are
finitely many. Reading a byte moves to the next state and adds a number of tokens (which may be
negative where a longer token replaces several). States are compiled when first reached and
kept in one table.

A batch of texts is read as many chunks at once. What a chunk does to a state is a map from states
to states; a chunk in which a word begins maps every state to the same one, so these are read at once.
Chunks inside a longer word are read one after another. That gives each chunk its first state, and then
all chunks are read in parallel.

Null and empty texts have no tokens. Repeated rows each get a row.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lineagebook.llm.tokenizing import batches, sums_between, vocabulary_path
from lineagebook.sources.tables import read_table

CHUNK = 256
LETTER, NUMBER, OTHER, SPACE, UNSEEN = range(5)
SHORTENED = re.compile("'(?:s|t|re|ve|m|ll|d)")


class Transducer:
    """Compiled states of the vocabulary file at ``path``.

    ``moves[state, column[byte]]`` is the next state times 256 plus the tokens added plus 128;
    ``closing[state]`` is what the end of the word adds. Bytes get columns as they occur. At
    ``max_states``, which bounds the memory, the table starts afresh."""

    def __init__(self, path: str, max_states: int = 250_000):
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        tokenizer = Tokenizer.from_file(path)
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.tokens = set(model["vocab"])
        texts = {t.removesuffix("</w>") for t in self.tokens}
        self.beginnings = {t[:i] for t in texts for i in range(len(t) + 1)}
        # The vocabulary writes bytes as characters: printable ones as they are, the rest from 256 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = iter(range(256, 512))
        self.characters = [chr(b if b in plain else next(rest)) for b in range(256)]
        self.classes = np.full(0x110000, UNSEEN, np.uint8)
        self.apart: dict[tuple[str, str], bool] = {}
        self.max_states = max_states
        self._restart()

    def _restart(self) -> None:
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        self.columns = np.zeros(0, np.int64)
        self.column = np.full(256, -1, np.int64)
        self.moves = np.full((1024, 32), -1, np.int32)
        self.closing = np.zeros(1024, np.int8)
        self._state(("", ((None, 0),)))

    def _separate(self, left: str | None, right: str) -> bool:
        """Whether merging the letters of ``left`` then ``right`` ends in just these two tokens."""
        if left is None:
            return True
        if (left, right) not in self.apart:
            end = right.endswith("</w>")
            letters = [*left, *right.removesuffix("</w>")]
            letters[-1] += "</w>" * end
            while len(letters) > 1:
                rank, i = min((self.ranks.get(p, len(self.ranks)), i) for i, p in enumerate(zip(letters, letters[1:])))
                if rank == len(self.ranks):
                    break
                letters[i:i + 2] = ["".join(letters[i:i + 2])]
            self.apart[left, right] = letters == [left, right]
        return self.apart[left, right]

    def _last(self, suffix: str, tokens: tuple, ending: str) -> tuple[str, int]:
        """The last token where ``suffix`` ends, and the tokens up to it, counted as ``tokens`` are."""
        for i in range(len(suffix)):
            token = suffix[i:] + ending
            if tokens[i] and token in self.tokens and self._separate(tokens[i][0], token):
                return token, tokens[i][1] + 1
        raise ValueError(f"the vocabulary has no token for the end of {suffix!r}")

    def _state(self, key: tuple) -> int:
        if key not in self.states:
            if len(self.keys) == len(self.closing):
                self.moves = np.concatenate([self.moves, np.full_like(self.moves, -1)])
                self.closing = np.concatenate([self.closing, np.zeros_like(self.closing)])
            self.states[key] = len(self.keys)
            if key[0]:
                self.closing[len(self.keys)] = self._last(*key, "</w>")[1]
            self.keys.append(key)
        return self.states[key]

    def _columns(self, data: np.ndarray) -> np.ndarray:
        if (new := np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.column < 0))).size:
            self.column[new] = len(self.columns) + np.arange(len(new))
            self.columns = np.concatenate([self.columns, new])
            if (more := len(self.columns) - self.moves.shape[1]) > 0:
                self.moves = np.pad(self.moves, ((0, 0), (0, more + 8)), constant_values=-1)
        return self.column[data].astype(np.uint8)

    def _compile(self, state: int, column: int) -> None:
        suffix, tokens = self.keys[state]
        suffix += self.characters[self.columns[column]]
        token, count = self._last(suffix, tokens, "")
        tokens = (*tokens, (token, count))
        cut = next(i for i in range(len(suffix) + 1) if suffix[i:] in self.beginnings)
        # Where no token can begin any more, what came before no longer matters.
        tokens = tuple((t, n - count) if suffix[i:] in self.beginnings else None
                       for i, (t, n) in enumerate((x or (None, 0) for x in tokens[cut:]), cut))
        target = self._state((suffix[cut:], tokens))
        self.moves[state, column] = target * 256 + count + 128

    def _step(self, state: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self.moves[state, column]
        if (found < 0).any():
            for pair in np.unique(state[found < 0] * 256 + column[found < 0]).tolist():
                self._compile(*divmod(pair, 256))
            found = self.moves[state, column]
        return found >> 8, (found & 255) - 128

    def _classes(self, points: np.ndarray) -> np.ndarray:
        """Letter, number, white space or other, as the tokenizer's own splitting tells them."""
        found = self.classes[points]
        if (found == UNSEEN).any():
            split = lambda s: len(self.pre_tokenizer.pre_tokenize_str(s))
            for c in map(int, np.unique(points[found == UNSEEN])):
                self.classes[c] = (LETTER if split("a" + chr(c)) == 1 and split(chr(c)) else
                                   SPACE if not split(chr(c)) else OTHER if split("!" + chr(c)) == 1 else NUMBER)
            found = self.classes[points]
        return found

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.keys) > self.max_states:
            self._restart()
        extra = np.zeros(len(texts), np.int64)
        plain = []
        for i, text in enumerate(texts):
            if "<|" in text:  # the vocabulary's two special strings are one token each, found first
                pieces = re.split(r"<\|startoftext\|>|<\|endoftext\|>", text)
                extra[i], text = len(pieces) - 1, " ".join(pieces)
            plain.append(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        joined = " ".join([*plain, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self._classes(points)
        begins = np.ones(len(points), bool)
        begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)
        for m in SHORTENED.finditer(joined) if "'" in joined else ():
            if begins[m.start()]:
                begins[m.start() + 1:m.end()] = False
                begins[m.end()] = True
        width = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
        at = np.cumsum(width, dtype=np.int64) - width
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        first, space = np.zeros(len(data) + 1, bool), np.repeat(kinds == SPACE, width)
        first[at[begins]] = True
        first[-1] = True
        sizes = np.fromiter(map(len, plain), np.int64, len(plain)) + 1
        starts = np.concatenate([at, [len(data)]])[np.concatenate(([0], np.cumsum(sizes)))]
        return sums_between(self._run(self._columns(data), first, space), starts) + extra

    def _run(self, data: np.ndarray, first: np.ndarray, space: np.ndarray) -> np.ndarray:
        """Tokens added at each byte; ``first`` marks where words begin, ``space`` what is skipped."""
        n = -(-len(data) // CHUNK)
        pad = lambda x, fill: np.ascontiguousarray(np.concatenate(
            [x, np.full(n * CHUNK - len(x), fill, x.dtype)]).reshape(n, CHUNK).T)
        last = pad(first[1:], True)
        data, first, space = pad(data, 0), pad(first[:-1], True), pad(space, True)

        def read(chunks: np.ndarray, state: np.ndarray, begin: np.ndarray, keep: np.ndarray | None = None):
            for i in range(int(begin.min(initial=CHUNK)), CHUNK):
                on = chunks if keep is not None else np.flatnonzero(begin <= i)
                lanes = slice(None) if keep is not None else on
                where = on if keep is None else slice(None)
                source = chunks[lanes] if keep is None else chunks
                now = np.where(first[i, source], 0, state[lanes])
                moved, added = self._step(now, data[i, source])
                blank = space[i, source]
                moved[blank] = 0
                state[where] = moved
                if keep is not None:
                    added += np.where(last[i], self.closing[moved], 0)
                    added[blank] = 0
                    keep[i] = added
            return state

        # First states: chunks where a word begins end in a state of their own, from that word's start;
        # the others pass on what they are given, in order.
        word = np.where(first.any(0), CHUNK - 1 - first[::-1].argmax(0), -1)
        after = np.zeros(n, np.int64)
        own = np.flatnonzero(word >= 0)
        after[own] = read(own, np.zeros(len(own), np.int64), word[own])
        for chunk in np.flatnonzero(word < 0):
            after[chunk] = read(np.array([chunk]), after[[chunk - 1]], np.zeros(1, np.int64))[0]
        added = np.empty((CHUNK, n), np.int16)
        read(np.arange(n), np.concatenate(([0], after[:-1])), np.zeros(1, np.int64), added)
        return added.T.reshape(-1)


@lru_cache(maxsize=1)
def compiled(path: str) -> Transducer:
    """The worker's transducer for ``path``; states that one task has compiled serve the next."""
    return Transducer(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): UTF-8 bytes, tokens, and whether they exceed ``limit``."""
    def run(stream):
        transducer = compiled(vocabulary)
        for batch in batches(stream, max_bytes=2 << 20):
            texts = pc.fill_null(batch.column("text"), "")
            tokens = transducer.count(texts.to_pylist())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": tokens, "over_limit": tokens > limit})

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document of the corpus."""
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary_path())
