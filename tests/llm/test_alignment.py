"""Token alignment against a plain walk over whole texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from lineagebook.llm import alignment

PARTS = ["a", "the", "The", "é", "é", " ", " ", " ", "  ", "\n", " \n", "\t", "\xa0", "12", "'s", "...", ",", "<|endoftext|>", "<s>", "中", "👍",
         "ing", "▁", "\x00", "\x1c", " ", "ﬁ", "thereabouts"]


@pytest.fixture(scope="module")
def plain():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    byte_level, pieces = alignment.vocabulary_paths()
    a, b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
    a.encode_special_tokens = True
    chars = alignment.byte_level_characters()

    def groups(text):
        if not text:
            return []
        sides = [[(i, bytes(chars[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                 [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                  for i in b.encode(text)]]
        if any(b"".join(t for _, t in s) != (" " + text).encode() for s in sides):
            return []
        ends = []
        for s in sides:
            at, own = 0, []
            for _, t in s:
                own.append(at := at + len(t))
            ends.append(own)
        out, low = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            out.append([[i for (i, _), e in zip(s, own) if low < e <= cut] for s, own in zip(sides, ends)])
            low = cut
        return out

    def run(rows):
        found = [(i, groups(t)) for i, t in rows]
        links = [[(x, y) for a, b in g for x in a for y in b] for _, g in found]
        count = Counter(p for own in links for p in set(own))
        top = {}
        for (x, _), n in count.items():
            top[x] = max(top.get(x, 0), n)
        return [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own), sum(count[p] == top[p[0]] for p in own),
                 sum(count[p] for p in own), hashlib.sha256(";".join(
                     ",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode()).hexdigest() if g else "")
                for (i, g), own in zip(found, links)]
    return run


def test_alignment_equals_a_plain_walk(spark, plain):
    r = random.Random(4)
    rows = [(i, "".join(r.choices(PARTS[:-6] if i % 3 else PARTS, k=r.randint(0, 25)))) for i in range(1500)]
    rows += [(5, "a second text of this id"), (None, "no id"), (7, None), (8, ""), (9, " "), (10, "word " * 9000), (11, "x" * 3000)]
    docs = spark.createDataFrame([(*x, "kept") for x in rows], "doc_id long, text string, n string").repartition(5)
    got = alignment.align(docs, *alignment.vocabulary_paths()).collect()
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(plain(rows), key=key)


def test_a_small_memory_and_many_batches_change_nothing(spark, plain, monkeypatch):
    texts = [f"some {w} words, again and again" for w in ("red", "green", "blue", "red")]
    small = alignment.Aligner(*alignment.vocabulary_paths(), most=3)
    for t in texts:
        numbers, hashes, _, _ = small.align([t])
        want = plain([(0, t)])[0]
        assert numbers[0].tolist() == list(want[1:5]) and hashes[0] == want[-1]
    monkeypatch.setattr(alignment, "BATCH", 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, alignment.align(docs, *alignment.vocabulary_paths()).collect())) == plain(list(enumerate(texts)))


def test_an_empty_table_gives_no_rows(spark, no_docs):
    assert alignment.align(no_docs, *alignment.vocabulary_paths()).collect() == []
