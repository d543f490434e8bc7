"""Score texts with a hidden Markov language model trained on the corpus.

A latent state moves from token to token, and every state has its own distribution of tokens. A token's
probability is that of its class (one of 65,536, by hash) in the state, times its share of the class by
corpus counts, so the model's size is fixed while every distinct token has its own exact count. Training
starts from states fitted to a few hundred texts; then Baum-Welch passes read every training text, and
each task's expected counts are summed over the corpus. A text's likelihood is exact: the scaled forward
recursion sums over all paths of states.

The recursion has no sequential loop over a long text. Tokens lie in rows of 128; the product of a row's
matrices tells what state distribution enters the next row, and then all rows advance side by side.

Tokens are words between spaces and the characters 9 to 13, A-Z in lower case, then one end. A null or empty
text is one end. Rows that repeat, or have no id, are scored each on its own; an empty table gives no rows.
If there is nothing to learn from, every token counts as unseen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook.llm.blocks import blocks, lower_case, numbered_words, one_list, packed, unpacked
from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

STATES = 6
CLASSES = 1 << 16
ROW = 128          # tokens that advance one after another
STEP = 1 << 18     # tokens that are read at a time, or one longer text
STARTING_TEXTS = 400
STARTING_PASSES = 25
PASSES = 2
END = ""           # no word is empty


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed seventh of the documents, kept for measuring the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


class StateModel:
    """``start`` (states), ``moves`` (states x states) and ``emits`` (states x classes) probabilities."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    def _rows(self, tokens: np.ndarray, firsts: np.ndarray):
        # The last row is filled with tokens that any state emits and that each start a text of their own.
        n, k = -(-len(tokens) // ROW), len(self.start)
        chance = np.ones((n * ROW, k))
        chance[:len(tokens)] = self.emits.T[tokens]
        fresh = np.ones(n * ROW, bool)
        fresh[:len(tokens)] = firsts
        return chance.reshape(n, ROW, k).swapaxes(0, 1), fresh.reshape(n, ROW).T

    def _products(self, chance: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Per row, what each state before it leads to, up to a factor."""
        n, k = chance.shape[1:]
        out = np.broadcast_to(np.eye(k), (n, k, k)).copy()
        for i in range(ROW):
            ahead = (out.reshape(-1, k) @ self.moves).reshape(n, k, k)
            at = np.flatnonzero(fresh[i])
            ahead[at] = out[at].sum(2, keepdims=True) * self.start
            out = ahead * chance[i][:, None, :]
            if i % 8 == 7:
                out /= out.sum((1, 2), keepdims=True)
        return out

    def forward(self, tokens: np.ndarray, firsts: np.ndarray, keep: bool = False):
        """log10 of each token's probability given those before it in its text. ``firsts`` marks where texts
        begin. With ``keep``, also what :meth:`expected` needs."""
        chance, fresh = self._rows(tokens, firsts)
        products = self._products(chance, fresh)
        n, k = chance.shape[1:]
        enter = np.empty((n, k))
        state = self.start
        for i in range(n):
            enter[i] = state
            state = state @ products[i]
            state = state / state.sum()
        scale, after = np.empty((ROW, n)), np.empty((ROW, n, k)) if keep else None
        state = enter
        for i in range(ROW):
            state = np.where(fresh[i][:, None], self.start, state @ self.moves) * chance[i]
            scale[i] = state.sum(1)
            state = state / scale[i][:, None]
            if keep:
                after[i] = state
        logs = np.log10(scale.T.reshape(-1)[:len(tokens)])
        return (logs, (chance, fresh, products, enter, after)) if keep else logs

    def expected(self, tokens: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected counts of starts, moves and emissions over these texts, and their log10 likelihood."""
        logs, (chance, fresh, products, enter, after) = self.forward(tokens, firsts, keep=True)
        n, k = enter.shape
        leave, state = np.empty((n, k)), np.ones(k)
        for i in range(n - 1, -1, -1):
            leave[i] = state
            state = products[i] @ state
            state = state / state.sum()
        held = np.empty((ROW, n, k))
        moves, state = np.zeros((k, k)), leave
        for i in range(ROW - 1, -1, -1):
            held[i] = after[i] * state
            held[i] /= held[i].sum(1, keepdims=True)
            ahead = chance[i] * state
            before = after[i - 1] if i else enter
            weight = ((before @ self.moves) * ahead).sum(1)
            # A text's first token has no move before it.
            moves += before.T @ (ahead * np.where(fresh[i], 0, 1 / np.maximum(weight, 1e-300))[:, None])
            state = np.where(fresh[i][:, None], (ahead @ self.start)[:, None], ahead @ self.moves.T)
            state = state / state.sum(1, keepdims=True)
        held = held.swapaxes(0, 1).reshape(-1, k)[:len(tokens)]
        emits = np.stack([np.bincount(tokens, held[:, s], self.emits.shape[1]) for s in range(k)])
        return held[firsts].sum(0), moves * self.moves, emits, float(logs.sum())


def fitted(start: np.ndarray, moves: np.ndarray, emits: np.ndarray, usual: np.ndarray, weight: float) -> StateModel:
    """The model of these expected counts. Each state also has ``weight`` tokens spread as ``usual``, so that
    it can emit every class."""
    emits = emits + weight * usual
    return StateModel((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True),
                      emits / emits.sum(1, keepdims=True))


def first_model(tokens: np.ndarray, firsts: np.ndarray, usual: np.ndarray, states: int = STATES, seed: int = 5) -> StateModel:
    """States fitted to a few texts, from a random start that keeps each text in one state."""
    of_text = np.random.default_rng(seed).integers(0, states, int(firsts.sum()))[np.cumsum(firsts) - 1]
    emits = np.stack([np.bincount(tokens[of_text == s], minlength=len(usual)) for s in range(states)]) if len(tokens) else \
        np.zeros((states, len(usual)))
    model = fitted(np.ones(states), 20.0 * np.eye(states), emits, usual, max(len(tokens) / states, 1))
    for _ in range(STARTING_PASSES if len(tokens) else 0):
        start, moves, emits, _ = model.expected(tokens, firsts)
        model = fitted(start, moves, emits, usual, max(len(tokens) / states / 20, 1))
    return model


def word_classes(words: pa.Array) -> np.ndarray:
    """Each word's class: a hash of its bytes, the same in every process."""
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer(b"".join(words.cast(pa.large_binary()).to_pylist()), np.uint8).astype(np.uint64)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = (data + np.uint64(1)) * (np.uint64(0x9E3779B97F4A7C15) * (inside.astype(np.uint64) * np.uint64(2) + np.uint64(1)))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(32)), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    found = total[ends] - total[ends - sizes]
    return ((found ^ (found >> np.uint64(31))) % np.uint64(CLASSES)).astype(np.uint16)


def numbered_texts(docs: DataFrame) -> DataFrame:
    """One row per block: its documents with their tokens as numbers, and its distinct words with their
    classes and how often its training documents hold them. ``docs`` has doc_id, held_out and text."""
    def run(stream):
        for block, batch in blocks(stream):
            flat, bounds, words = numbered_words(pc.ascii_split_whitespace(lower_case(batch.column("text"))))
            tokens = np.insert(flat, bounds[1:], len(words)).astype(np.int32)
            words = pa.concat_arrays([words, pa.array([END], words.type)])
            lengths = np.diff(bounds) + 1
            taught = np.repeat(~batch.column("held_out").to_numpy(zero_copy_only=False), lengths)
            yield pa.RecordBatch.from_pydict({
                "block": [block], "doc_ids": one_list(batch.column("doc_id")), "held_out": one_list(batch.column("held_out")),
                "lengths": [packed(lengths)], "tokens": [packed(tokens)], "classes": one_list(pa.array(word_classes(words).astype(np.int32))),
                "words": one_list(words.cast(pa.string())),
                "counts": one_list(pa.array(np.bincount(tokens[taught], minlength=len(words))))})

    return docs.select(F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(
        run, "block long, doc_ids array<long>, held_out array<boolean>, lengths binary, tokens binary, classes array<int>, "
             "words array<string>, counts array<long>")


def _steps(lengths: np.ndarray):
    """(first, last) spans of texts with about ``STEP`` tokens, so that memory per step is bounded."""
    group = np.cumsum(lengths) // STEP
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _firsts(lengths: np.ndarray) -> np.ndarray:
    marks = np.zeros(int(lengths.sum()), bool)
    marks[np.cumsum(lengths) - lengths] = True
    return marks


def _training(stream):
    """(class of each token, marks of first tokens) of the training texts, a step at a time."""
    for batch in stream:
        for row in batch.to_pylist():
            lengths, taught = unpacked(row["lengths"], np.int64), ~np.array(row["held_out"], bool)
            classes = np.array(row["classes"])[unpacked(row["tokens"], np.int32)]
            ends = np.cumsum(lengths)
            for a, b in _steps(lengths):
                own = lengths[a:b][taught[a:b]]
                if len(own):
                    part = classes[ends[a] - lengths[a]:ends[b - 1]]
                    yield part[np.repeat(taught[a:b], lengths[a:b])], _firsts(own)


def improved(texts: DataFrame, model: StateModel, usual: np.ndarray, weight: float) -> StateModel:
    """One Baum-Welch pass over all training texts. Each task adds up its own expected counts, one row per
    class; their sums over the corpus have the fixed size of the model."""
    k = len(model.start)

    def run(stream):
        start, moves, emits = np.zeros(k), np.zeros((k, k)), np.zeros((k, CLASSES))
        for tokens, firsts in _training(stream):
            s, m, e, _ = model.expected(tokens, firsts)
            start, moves, emits = start + s, moves + m, emits + e
        rows = np.concatenate([emits.T, start[None], moves])
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_pydict({"row": used} | {f"s{i}": rows[used, i].astype(np.float32) for i in range(k)})

    names = [f"s{i}" for i in range(k)]
    parts = texts.select("held_out", "lengths", "tokens", "classes").mapInArrow(run, "row long, " + ", ".join(n + " float" for n in names))
    sums = parts.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    total = np.zeros((CLASSES + 1 + k, k))
    total[sums["row"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], 1)
    return fitted(total[CLASSES], total[CLASSES + 1:], total[:CLASSES].T, usual, weight)


def _starting_texts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Tokens (as classes) of at most ``STARTING_TEXTS`` training texts, chosen by a hash of their ids."""
    order = F.xxhash64(F.col("doc_id"), F.lit(11))
    taught = docs.where(~F.col("held_out"))
    last = [r[0] for r in taught.select(order.alias("o")).orderBy("o").limit(STARTING_TEXTS).collect()]
    if not last:
        return np.zeros(0, np.int64), np.zeros(0, bool)
    texts = taught.where(order <= last[-1]).select("text").limit(STARTING_TEXTS).toArrow()["text"].combine_chunks()
    flat, bounds, words = numbered_words(pc.ascii_split_whitespace(lower_case(texts)))
    words = pa.concat_arrays([words, pa.array([END], words.type)])
    return word_classes(words)[np.insert(flat, bounds[1:], len(words) - 1)].astype(np.int64), _firsts(np.diff(bounds) + 1)


def score(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, held_out): n_tokens, n_known (tokens that training texts hold),
    train_tokens, base_score (log10 probability by counts alone) and score (by the model)."""
    texts = cut_lineage(numbered_texts(docs))
    by_word = Window.partitionBy("w.words")
    words = cut_lineage(texts.select(F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("words", "classes", "counts")).alias("place", "w"))
                        .select("of_block", "place", F.col("w.classes").alias("class"), F.col("w.counts").alias("own"),
                                F.sum("w.counts").over(by_word).alias("n"), F.min("of_block").over(by_word).alias("first_block"))
                        .where("n > 0"))
    sizes = words.groupBy("class").agg(F.sum("own").alias("n"), F.count_if(F.col("of_block") == F.col("first_block")).alias("v")).toArrow()
    in_class, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    in_class[sizes["class"].to_numpy()], kinds[sizes["class"].to_numpy()] = sizes["n"].to_numpy(), sizes["v"].to_numpy()
    n, v = int(in_class.sum()), int(kinds.sum())
    usual = (in_class + kinds + 1) / (in_class + kinds + 1).sum()

    model = first_model(*_starting_texts(docs), usual)
    for _ in range(PASSES if n else 0):
        model = improved(texts, model, usual, max(v / STATES, 1))

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        lengths, tokens = unpacked(row["lengths"], np.int64), unpacked(row["tokens"], np.int32)
        classes = np.array(row["classes"])
        taught = np.repeat(~np.array(row["held_out"], bool), lengths)
        known = np.bincount(tokens[taught], minlength=len(classes)).astype(float)
        known[right["place"].to_numpy()] = right["n"].to_numpy()
        base = np.log10((known + 1) / (n + v + 1))
        share = np.log10((known + 1) / (in_class + kinds + 1)[classes])
        starts = np.cumsum(lengths) - lengths
        logs = np.concatenate([model.forward(classes[tokens[starts[a]:starts[b - 1] + lengths[b - 1]]], _firsts(lengths[a:b]))
                               for a, b in _steps(lengths)])
        per_text = lambda x: np.add.reduceat(x, starts)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": lengths,
            "n_known": per_text((known > 0)[tokens].astype(np.int64)), "train_tokens": np.full(len(lengths), n),
            "base_score": per_text(base[tokens]), "score": per_text(logs + share[tokens])})

    # A block knows the words that no other block has.
    places = words.where("n != own").select("of_block", "place", "n")
    return texts.drop("words", "counts").groupBy("block").cogroup(places.groupBy("of_block")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the corpus, scored by a model of those not held out."""
    return score(read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out().alias("held_out")))
